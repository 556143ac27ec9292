"""Repeated passages and byte strings against plain searches over all texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from finpanel.llm import anchor_dedup, suffix_dedup
from finpanel.llm.suffix_array import suffix_array

from made_up import documents, texts, words_of


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize("seed", [1, 2])
def test_passages_of_earlier_documents_are_removed(spark, seed):
    made = texts(seed)
    first: dict[tuple[str, ...], int] = {}
    windows = []
    for doc, text in enumerate(made):
        words = words_of(text)
        windows.append([tuple(words[i:i + 13]) for i in range(len(words) - 12)])
        for window in windows[-1]:
            first.setdefault(window, doc)
    want = {}
    for doc, text in enumerate(made):
        words = words_of(text)
        gone = {i + k for i, window in enumerate(windows[doc]) if first[window] < doc for k in range(13)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        want[3 * doc + 3] = (len(words), len(gone), sha256(kept.encode()))
    rows = anchor_dedup.repeat_digests(anchor_dedup.remove_repeats(documents(spark, made))).collect()
    assert len(rows) == len(made) + 3
    assert {r[0]: tuple(r[1:]) for r in rows} == want
    assert sum(x[1] for x in want.values()) > 300


def test_untouched_texts_keep_their_white_space_and_columns(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    docs = documents(spark, [f"a\n\n{passage}  b", f" c\t{passage}\n d "], 0)
    rows = sorted(anchor_dedup.remove_repeats(docs, ("source", "pack", "size")).collect())
    assert [r["kept_text"] for r in rows] == [f"a\n\n{passage}  b", " c\td "]
    assert [(r["source"], r["pack"], r["size"]) for r in rows] == [(None, 1, "big"), ("a", 1, "big")]


@pytest.mark.parametrize("seed", [3, 4])
def test_byte_strings_that_occur_twice_are_removed(spark, seed):
    made = [*texts(seed, 60), "x" * 500, "ab" * 200, "é" * 100]
    rows = [*made, *made[:3]]
    counts = Counter(raw[i:i + 200] for raw in ((t or "").encode() for t in rows) for i in range(len(raw) - 199))
    want = {}
    for doc, text in enumerate(made):
        raw = (text or "").encode()
        gone, until = bytearray(len(raw)), 0
        for i in range(len(raw) - 199):
            if counts[raw[i:i + 200]] > 1:
                gone[max(i, until):i + 200] = b"\1" * (i + 200 - max(i, until))
                until = i + 200
        spans = bytes(gone).replace(b"\0", b" ").split()
        want[3 * doc + 3] = (len(raw), sum(gone), len(spans), sha256(bytes(b for b, g in zip(raw, gone) if not g)))
    got = suffix_dedup.repeat_digests(suffix_dedup.remove_repeated_bytes(documents(spark, made))).collect()
    assert len(got) == len(rows)
    assert {r[0]: tuple(r[1:]) for r in got} == want


@pytest.mark.parametrize("text", ["", "a", "aaaa", "banana", "abab" * 9, "mississippi" * 3, "zyxwv", "abcde"])
def test_suffix_array_is_sorted(text):
    assert suffix_array(text.encode()) == sorted(range(len(text)), key=lambda i: text[i:])


def test_segments_do_not_depend_on_the_order_of_texts():
    """Texts are read in slices; where these end must not show."""
    rng = random.Random(3)
    raw = [bytes(rng.choices(b"abcdef ", k=150_000)) for _ in range(4)]

    def found(order: list[bytes]) -> list[tuple[int, int, int]]:
        parts = suffix_dedup.segments(np.frombuffer(b"".join(order), np.uint8), np.arange(5) * 150_000)
        return sorted(zip(parts.keys.tolist(), parts.counts.tolist(), parts.leads.tolist()))

    assert found(raw) == found(raw[::-1])


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, []).where("false")
    assert anchor_dedup.remove_repeats(none).count() == 0
    assert suffix_dedup.remove_repeated_bytes(none).count() == 0
