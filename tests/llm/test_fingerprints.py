"""Fingerprints: equal for equal texts, alike for texts with common parts, wherever these stand."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest

from finpanel.llm.phrase_fingerprint import compare_with_next, fingerprints, likeness

from made_up import documents, texts


def prints(*values: str | None) -> list:
    return fingerprints(pa.array(values, pa.string()))


def test_common_parts_count_at_any_offset():
    rng = random.Random(1)
    a, b, c = ("".join(rng.choice("abcdefg hij") for _ in range(20_000)) for _ in range(3))
    whole, shifted, half, other = prints(a, "new start " + a, a[:10_000] + b[:10_000], c)
    assert likeness(whole, whole) == 1
    assert likeness(whole, shifted) > 0.9
    assert 0.15 < likeness(whole, half) < 0.55
    assert likeness(whole, other) < 0.1


def test_runs_and_short_texts():
    values = [None, "", "a", "ab", "aaaa", "b" * 100_000, "ab" * 50_000]
    found = prints(*values)
    assert [len(x) for x in found[:2]] == [0, 0]
    assert all(len(x) for x in found[2:])
    assert all((x == y).all() for x, y in zip(found, prints(*values)))
    assert likeness(found[0], found[1]) == 1 and likeness(found[0], found[2]) == 0


@pytest.mark.parametrize("ranges", [1, 7])
def test_every_document_meets_the_next(spark, ranges, monkeypatch):
    made = texts(6, 60)
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    try:
        rows = compare_with_next(documents(spark, made, 0)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    got = {r["doc_id"]: r for r in rows}
    assert len(rows) == len(made)
    for i, text in enumerate(made):
        own, after = text or "", made[i - 1] or ""
        half = len(own) // 2
        edited = own[:len(own) - half] + after[:half]
        row = got[3 * i + 3]
        assert (row["n_chars"], row["edited_sha256"]) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        a, b, c = prints(own, edited, after)
        assert (row["near_edited"], row["near_next"]) == (likeness(a, b), likeness(a, c))
    by_text = {(made[d // 3 - 1] or "", r["fingerprint"]) for d, r in got.items()}
    assert len(by_text) == len({x for x, _ in by_text})


def test_odd_rows(spark):
    made = texts(7, 20)
    assert compare_with_next(documents(spark, made, 3, nameless=2)).count() == len(made) + 5
    assert compare_with_next(documents(spark, []).where("false")).count() == 0
    only = compare_with_next(documents(spark, ["one text"], 0)).collect()
    assert [(r["near_next"], r["n_chars"]) for r in only] == [(1, 8)]
