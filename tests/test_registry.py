"""Ticker registration over made-up company rows and requests."""

from __future__ import annotations

import datetime as dt

from finpanel.sources.registry import register, register_tickers


def test_known_tickers_keep_ids_and_new_ones_get_stable_ids(spark):
    # Made-up companies and ticker requests for the test.
    companies = spark.createDataFrame(
        [(10, "ACME", "Acme Ltd", "IT"), (11, "BOLT", "Bolt Ltd", "AUTO")],
        "company_id long, ticker string, company_name string, sector_code string")
    t = dt.datetime(2025, 1, 1)
    requests = spark.createDataFrame(
        [(1, " acme ", "Acme again", "it", t),
         (2, "NOVA", " Nova Corp ", "fin", t + dt.timedelta(days=1)),
         (3, "nova ", "Nova Later", "bank", t + dt.timedelta(days=2)),
         (4, "ZETA", "Zeta", "pharma", t)],
        "request_id long, ticker string, company_name string, sector_code string, "
        "received_at timestamp")
    out = {r.ticker: r for r in register_tickers(companies, requests).collect()}
    assert set(out) == {"ACME", "NOVA", "ZETA"}
    assert out["ACME"].company_id == 10 and not out["ACME"].is_new
    assert out["NOVA"].is_new and out["NOVA"].company_name == "Nova Corp"
    assert out["NOVA"].sector_code == "FIN" and out["NOVA"].n_requests == 2
    assert out["NOVA"].company_id not in (10, 11) and out["NOVA"].company_id != out["ZETA"].company_id
    again = {r.ticker: r.company_id for r in register_tickers(companies, requests).collect()}
    assert again == {k: v.company_id for k, v in out.items()}


def test_registering_again_finds_what_the_first_run_added(spark, tmp_path):
    # Made-up companies and ticker requests for the test.
    path, t = str(tmp_path / "companies"), dt.datetime(2025, 1, 1)
    spark.createDataFrame(
        [(10, "ACME", " Acme Ltd", None, t)], "company_id long, ticker string, company_name string, "
        "sector_code string, registered_at timestamp").write.parquet(path)
    requests = spark.createDataFrame(
        [(1, "acme", "A", "it", t), (2, " nova", "Nova", "fin", t), (3, "ZETA", "Zeta", None, t)],
        "request_id long, ticker string, company_name string, sector_code string, received_at timestamp")
    first = {r.ticker: r for r in register(spark, path, requests).collect()}
    second = {r.ticker: r for r in register(spark, path, requests).collect()}
    assert {k: r.is_new for k, r in first.items()} == {"ACME": False, "NOVA": True, "ZETA": True}
    assert not any(r.is_new for r in second.values())
    assert {k: r.company_id for k, r in first.items()} == {k: r.company_id for k, r in second.items()}
    stored = {r.ticker: r for r in spark.read.parquet(path).collect()}
    assert len(stored) == 3 and stored["ACME"].company_name == " Acme Ltd"
