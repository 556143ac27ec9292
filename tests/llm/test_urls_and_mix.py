"""Url rules and exact host lists; source targets against filling up step by step."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from finpanel.llm import queries, source_mix, url_cascade
from finpanel.llm.url_cascade import Rule, build_cascade, judge_urls

from made_up import documents, texts, words_of

RULES = (Rule("block", "net/"), Rule("allow", "example.net/en/"), Rule("block", "example.com/de/"), Rule("allow", "org/fr/"))
URLS = {
    "http://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
    "https://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
    "https://example.net": ("example.net", "", None, "allow"),
    "x://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
    "x://m.example.com/de/#a": ("m.example.com", "/de/", "example.com/de/", "block"),
    "http://spam.org/fr/?q=://b": ("spam.org", "/fr/", "org/fr/", "allow"),
    "http://spam.org?fr": ("spam.org", "", None, "block"),
    "http://ÄB.org/a\nb": ("Äb.org", "/a\nb", None, "allow"),
    "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
}


def test_rules_and_listed_hosts(spark):
    rows = [(i, url, "x") for i, url in enumerate(URLS)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    listed = spark.createDataFrame([("spam.org",), ("elsewhere.org",), (None,), ("spam.org",)], "key string")
    got = judge_urls(pages, RULES, listed).collect()
    assert len(got) == 2 * len(URLS)
    assert {r["page_id"]: tuple(r[1:]) for r in got} == dict(enumerate(URLS.values()))
    assert judge_urls(pages.where("false"), RULES, listed).count() == 0


def test_a_long_list_is_dealt_to_several_cascades(spark, monkeypatch):
    monkeypatch.setattr(url_cascade, "MAX_LISTED", 100)
    pages = spark.range(900).select(F.col("id").alias("page_id"), F.concat(F.lit("http://h"), "id", F.lit(".org/")).alias("url"))
    listed = spark.range(0, 900, 3).select(F.concat(F.lit("h"), "id", F.lit(".org")).alias("key"))
    got = judge_urls(pages, RULES, listed).collect()
    assert {r["page_id"]: r["verdict"] for r in got} == {i: "allow" if i % 3 else "block" for i in range(900)}


def test_hosts_of_every_unwanted_kind_are_blocked(spark, tmp_path):
    kinds = ("ads", "adult", "bets", "casino", "pills", "spam", "news")
    rows = [(i, f"http://m.{x}-x.example.org/a") for i, x in enumerate(kinds)]
    spark.createDataFrame(rows, "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r["page_id"]: r["verdict"] for r in queries.url_verdicts(spark, str(tmp_path)).collect()}
    assert [got[i] for i in range(7)] == ["block"] * 6 + ["allow"]


@pytest.mark.parametrize("every", [1, 3, 1000, 10**9])
def test_cascade_is_exact(spark, every):
    universe = spark.range(20_000).select(F.concat(F.lit("host"), "id").alias("key"), (F.col("id") % every == 1).alias("in"))
    listed = build_cascade(universe.where("in"), universe).contains(F.col("key"))
    assert universe.where(listed != F.col("in")).count() == 0


def targets(sizes: list[int], weights: list[float]) -> list[float]:
    """Shares by weight; what is above a cap is shared again among the rest."""
    budget, out, open_ = 1.5 * sum(sizes), [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        level = budget / sum(weights[i] for i in open_)
        full = {i for i in open_ if level * weights[i] >= 2 * sizes[i]}
        for i in full or open_:
            out[i] = 2.0 * sizes[i] if full else level * weights[i]
            budget -= out[i]
        open_ -= full or open_
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_sources_reach_their_targets(spark, seed, monkeypatch):
    monkeypatch.setattr(source_mix, "GROUP_ROWS", 10)
    made = texts(seed, 200)
    sizes = {3 * i + 3: len(words_of(text)) for i, text in enumerate(made)}
    docs = documents(spark, made, 0)
    rows = source_mix.mix_sources(docs, carry=("text", "pack", "size")).drop("text").collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, source_mix.mix_sources(docs.repartition(3), carry=(
        "pack", "size")).collect()))
    order = ["B", "a", "b", None]
    held = [sum(sizes[r["doc_id"]] for r in rows if r["source"] == s) for s in order]
    want = dict(zip(order, targets(held, [5, 2, 1, 5])))
    assert all(r[2] == sizes[r["doc_id"]] and 0 <= r["copies"] <= 2 for r in rows)
    for source in order:
        own = [r for r in rows if r["source"] == source]
        assert own[0]["target"] == pytest.approx(want[source])
        taken = sum(r[2] * r["copies"] for r in own)
        assert abs(taken - want[source]) <= max(r[2] for r in own) / 2 + 1


def test_odd_sources(spark):
    assert source_mix.mix_sources(documents(spark, []).where("false")).count() == 0
    assert {r["copies"] for r in source_mix.mix_sources(documents(spark, [None, "", " "])).collect()} <= {0, 1, 2}
