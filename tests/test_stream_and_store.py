"""Stream maintenance, keyed replacement and upserts on stored tables."""

from __future__ import annotations

import datetime as dt
import os

from frames import assert_same_rows
import pytest
from pyspark.sql import functions as F

from finpanel.sources.statements import statement_panel
from finpanel.sources import store
from finpanel.sources.store import replace_companies, upsert_latest
from finpanel.sources.tables import read_table
from finpanel.streaming.statement_stream import read_maintained_panel, start_statement_stream


def test_stream_with_restart_equals_batch_panel(spark, data_dir, tmp_path):
    lines = read_table(spark, os.path.join(data_dir, "odd"), "statement_lines")
    # Split the lines into four files by a hash, so later uploads of a cell can
    # arrive before earlier ones; one file is delivered twice.
    part = F.pmod(F.xxhash64("upload_id", "metric_name", "value_text"), F.lit(4))
    source = tmp_path / "incoming"
    parts = [lines.where(part == i) for i in (3, 1, 0, 2)]
    state = str(tmp_path / "state")

    def deliver(i, df):
        df.coalesce(1).write.parquet(str(source / f"batch{i}"))

    deliver(0, parts[0])
    deliver(1, parts[1])
    q = start_statement_stream(spark, str(source / "*"), state, max_files_per_trigger=1, buckets=8)
    q.awaitTermination()
    deliver(2, parts[2])
    deliver(3, parts[3])
    deliver(4, parts[0])
    q = start_statement_stream(spark, str(source / "*"), state, max_files_per_trigger=1, buckets=8)
    q.awaitTermination()
    got = read_maintained_panel(spark, state).toPandas()
    want = statement_panel(lines).toPandas()
    assert_same_rows(got, want, ["company_id", "year"])


def test_replace_companies_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "table")
    stored = spark.createDataFrame(
        [(1, 2020, 1.0), (1, 2021, 2.0), (2, 2020, 3.0), (3, 2020, 4.0)],
        "company_id long, year int, v double")
    batch = spark.createDataFrame([(1, 2022, 9.0), (3, 2020, None)],
                                  "company_id long, year int, v double")
    replace_companies(spark, path, stored, buckets=4)
    replace_companies(spark, path, batch, buckets=4)
    once = sorted(tuple(r) for r in spark.read.parquet(path).select("company_id", "year", "v").collect())
    replace_companies(spark, path, batch, buckets=4)
    twice = sorted(tuple(r) for r in spark.read.parquet(path).select("company_id", "year", "v").collect())
    assert once == twice == [(1, 2022, 9.0), (2, 2020, 3.0), (3, 2020, None)]


@pytest.mark.parametrize("buckets", [1, 64])
def test_named_companies_without_new_rows_lose_theirs(spark, tmp_path, buckets):
    path, schema = str(tmp_path / "table"), "company_id long, year int, v double"
    replace_companies(spark, path, spark.createDataFrame([(i, 2020, 1.0) for i in range(4)], schema), buckets=buckets)
    named = spark.createDataFrame([(1,), (2,), (9,)], "company_id long")
    for batch, want in (([(2, 2021, 5.0)], {(0, 2020), (2, 2021), (3, 2020)}), ([], {(0, 2020), (3, 2020)})):
        for _ in range(2):
            replace_companies(spark, path, spark.createDataFrame(batch, schema), buckets=buckets, companies=named)
            assert {(r["company_id"], r["year"]) for r in spark.read.parquet(path).collect()} == want


def test_upsert_keeps_latest_version_in_any_order(spark, tmp_path):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)
    schema = "company_id long, year int, metric string, uploaded_at timestamp, upload_id long, value double"
    old = spark.createDataFrame([(1, 2020, "sales", t1, 5, 10.0), (2, 2020, "sales", t1, 5, 1.0)], schema)
    new = spark.createDataFrame([(1, 2020, "sales", t2, 6, None), (2, 2020, "sales", t1, 4, 7.0)], schema)
    version = F.struct("uploaded_at", "upload_id", "value")
    key = ["company_id", "year", "metric"]
    results = []
    for order in ((old, new), (new, old), (new, old, new)):
        path = str(tmp_path / f"cells{len(results)}")
        for batch in order:
            upsert_latest(spark, path, batch, key, version, buckets=4)
        results.append(sorted(tuple(r) for r in spark.read.parquet(path).select(
            "company_id", "upload_id", "value").collect()))
    assert results[0] == results[1] == results[2] == [(1, 6, None), (2, 5, 1.0)]


def test_buckets_follow_the_table(spark, tmp_path, monkeypatch):
    """The table is dealt anew while its buckets are too large; then a batch leaves other buckets alone."""
    path, schema = str(tmp_path / "table"), "company_id long, year int, v double"
    replace_companies(spark, path, spark.createDataFrame([(i, 2020, i / 7) for i in range(3000)], schema), buckets=2)
    assert store.bucket_count(spark, path) == 2
    monkeypatch.setattr(store, "BUCKET_BYTES", 4000)
    replace_companies(spark, path, spark.createDataFrame([(5, 2021, 1.0)], schema), buckets=2)
    grown = store.bucket_count(spark, path)
    assert grown > 2
    monkeypatch.setattr(store, "BUCKET_BYTES", 1 << 20)
    files = set(os.listdir(path)), {str(x): x.stat().st_mtime_ns for x in (tmp_path / "table").rglob("part-*")}
    replace_companies(spark, path, spark.createDataFrame([(6, 2021, 1.0)], schema), buckets=2)
    same = [x for x, t in files[1].items() if os.path.exists(x) and os.stat(x).st_mtime_ns == t]
    assert set(os.listdir(path)) == files[0] and len({os.path.dirname(x) for x in same}) == grown - 1
    rows = {(r["company_id"], r["year"]) for r in spark.read.parquet(path).collect()}
    assert rows == {(i, 2020) for i in range(3000) if i not in (5, 6)} | {(5, 2021), (6, 2021)}


def test_a_growing_stream_keeps_both_tables_in_step(spark, data_dir, tmp_path, monkeypatch):
    lines = read_table(spark, os.path.join(data_dir, "odd"), "statement_lines")
    source, state = str(tmp_path / "incoming"), str(tmp_path / "state")
    monkeypatch.setattr(store, "BUCKET_BYTES", 50_000)
    for part in range(2):
        lines.where(F.pmod(F.xxhash64("upload_id"), F.lit(2)) == part).coalesce(1).write.parquet(f"{source}/{part}")
        start_statement_stream(spark, f"{source}/*", state, buckets=2).awaitTermination()
    assert store.bucket_count(spark, f"{state}/panel") == store.bucket_count(spark, f"{state}/cells") > 2
    assert_same_rows(read_maintained_panel(spark, state).toPandas(), statement_panel(lines).toPandas(),
                     ["company_id", "year"])


class Stopped(Exception):
    """Stands for the end of the process in the middle of a write."""


@pytest.fixture
def stop_before_move(monkeypatch):
    """Ends the next write after it has deleted the table's buckets, before the staged ones are in place."""
    move = store._move_buckets

    def stopped(spark, staging, path):
        monkeypatch.setattr(store, "_move_buckets", move)
        staged = spark.read.parquet(staging)
        staged.limit(0).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
            store.BUCKET).parquet(path)
        raise Stopped

    return lambda: monkeypatch.setattr(store, "_move_buckets", stopped)


def test_a_stopped_reload_loses_no_rows(spark, tmp_path, stop_before_move):
    schema = "company_id long, year int, v double"
    path = str(tmp_path / "table")
    replace_companies(spark, path, spark.createDataFrame([(i, 2020, 1.0) for i in range(9)], schema), buckets=1)
    batch = spark.createDataFrame([(1, 2021, 2.0)], schema)
    stop_before_move()
    with pytest.raises(Stopped):
        replace_companies(spark, path, batch, buckets=1)
    other = spark.createDataFrame([(2, 2022, 3.0)], schema)
    for _ in range(2):
        replace_companies(spark, path, other, buckets=1)
    rows = sorted(tuple(r) for r in spark.read.parquet(path).select("company_id", "year", "v").collect())
    assert rows == sorted([(i, 2020, 1.0) for i in (0, *range(3, 9))] + [(1, 2021, 2.0), (2, 2022, 3.0)])


def test_a_stopped_stream_batch_loses_no_line(spark, data_dir, tmp_path, stop_before_move):
    lines = read_table(spark, os.path.join(data_dir, "odd"), "statement_lines")
    source, state = str(tmp_path / "incoming"), str(tmp_path / "state")
    for half in (0, 1):
        lines.where(F.pmod(F.xxhash64("upload_id"), F.lit(2)) == half).coalesce(1).write.parquet(f"{source}/{half}")
        if half:
            stop_before_move()
            with pytest.raises(Exception):
                start_statement_stream(spark, f"{source}/*", state, buckets=2).awaitTermination()
        start_statement_stream(spark, f"{source}/*", state, buckets=2).awaitTermination()
    assert_same_rows(read_maintained_panel(spark, state).toPandas(), statement_panel(lines).toPandas(),
                     ["company_id", "year"])
