"""Remove word sequences that already occur in an earlier document.

Fixed-block anchors: every document is cut into blocks of ``BLOCK`` words that
don't overlap, and their hashes are indexed.  Every rolling window of ``BLOCK``
words of every document probes the index.  A repeat of ``WINDOW`` words or more
always covers a whole block, so nothing else needs a closer look.  Around the
hits, windows of ``WINDOW`` words are compared and the ones that an earlier
document has too are joined to maximal exact repeats.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpanel.llm import packs
from finpanel.llm.carried import packed, result_type, unpacked, with_carried
from finpanel.llm.texts import Words, released, split_words, texts_array, window_hashes, word_hashes

WINDOW = 13
#: The longest block of which any window holds a whole one.
BLOCK = (WINDOW + 1) // 2

_LAST = np.iinfo(np.int64).max


class _Probes(NamedTuple):
    words: Words
    hashes: np.ndarray
    left: np.ndarray
    blocks: np.ndarray


def _probes(table: pa.Table) -> _Probes:
    words = split_words(table["text"])
    hashes = word_hashes(words)
    return _Probes(words, hashes, words.left(), window_hashes(hashes, BLOCK))


def _ask_blocks(table: pa.Table, buckets: int) -> pa.Table:
    """Asks about each distinct probe; notes: 1 where it is an indexed block, plus 2 where it repeats."""
    words, _, left, blocks = _probes(table)
    whole = left >= BLOCK
    keys, counts = np.unique(blocks[whole], return_counts=True)
    notes = np.where(counts > 1, 2, 0).astype(np.uint8)
    place = np.arange(len(left)) - np.repeat(words.firsts[:-1], np.diff(words.firsts))
    notes[np.searchsorted(keys, np.unique(blocks[whole & (place % BLOCK == 0)]))] |= 1
    return packs.ask(table["pack"][0].as_py(), keys, notes, buckets, np.uint32)


def _repeated_blocks(keys: np.ndarray, notes: np.ndarray) -> np.ndarray:
    """1 for keys that are indexed and that occur twice or more."""
    distinct, at, counts = np.unique(keys, return_inverse=True, return_counts=True)
    indexed, again = np.zeros(len(distinct), bool), counts > 1
    indexed[at[notes & 1 > 0]] = True
    again[at[notes > 1]] = True
    return (indexed & again)[at].astype(np.uint8)


def _near_hits(probes: _Probes, replies: pa.Table) -> np.ndarray:
    """First words of the windows that hold a repeated block."""
    whole = probes.left >= BLOCK
    keys = np.unique(probes.blocks[whole])
    hits = packs.found_in(probes.blocks, keys[packs.answers(replies, np.uint8) > 0]) & whole
    near = hits.copy()
    for i in range(1, WINDOW - BLOCK + 1):
        near[:-i] |= hits[i:]
    return np.flatnonzero(near & (probes.left >= WINDOW))


def _order_of(table: pa.Table) -> np.ndarray:
    """Document ids as numbers; a document without one comes after all others."""
    return table["doc_id"].combine_chunks().fill_null(_LAST).to_numpy(zero_copy_only=False)


def _windows(table: pa.Table, probes: _Probes, near: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct windows in order, the first document with each, and for every place in ``near``
    its document and the number of its window."""
    found = window_hashes(probes.hashes, WINDOW)[near]
    docs = _order_of(table)[probes.words.text_of()[near]]
    keys, at = np.unique(found, return_inverse=True)
    first = np.full(len(keys), _LAST)
    np.minimum.at(first, at, docs)
    return keys, first, docs, at


def _ask_windows(table: pa.Table, replies: pa.Table, buckets: int) -> pa.Table:
    probes = _probes(table)
    keys, first, _, _ = _windows(table, probes, _near_hits(probes, replies))
    return packs.ask(table["pack"][0].as_py(), keys, first, buckets)


def _in_earlier_pack(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """1 where another pack has the window in a document before the asking pack's first."""
    distinct, at = np.unique(keys, return_inverse=True)
    earliest = np.full(len(distinct), _LAST)
    np.minimum.at(earliest, at, first)
    return (earliest[at] < first).astype(np.uint8)


def _without_repeats(table: pa.Table, replies: pa.Table) -> pa.Table:
    """Each text without the words that a repeat covers and the white space behind them."""
    probes = _probes(table)
    words = probes.words
    by_step = [replies.filter(pc.equal(replies["step"], step)) for step in (1, 2)]
    near = _near_hits(probes, by_step[0])
    _, first, docs, at = _windows(table, probes, near)
    repeats = near[(packs.answers(by_step[1], np.uint8)[at] > 0) | (docs > first[at])]
    change = np.zeros(len(words.starts) + 1, np.int32)
    np.add.at(change, repeats, 1)
    np.add.at(change, repeats + WINDOW, -1)
    gone = np.flatnonzero(np.cumsum(change[:-1]))

    text_of = words.text_of()[gone]
    starts = words.starts[gone]
    ends = np.minimum(np.append(words.starts, len(words.data))[gone + 1], words.offsets[text_of + 1])
    edge = np.zeros(len(words.data) + 1, np.int8)
    edge[starts] += 1
    edge[ends] -= 1
    count = len(table)
    lengths = np.diff(words.offsets) - np.bincount(text_of, ends - starts, count).astype(np.int64)
    return pa.table(with_carried({
        "doc_id": table["doc_id"], "n_words": pa.array(np.diff(words.firsts), pa.int64()),
        "n_removed": pa.array(np.bincount(text_of, minlength=count), pa.int64()),
        "kept_text": texts_array(words.data[np.cumsum(edge[:-1], dtype=np.int8) == 0], lengths).cast(pa.string())
    }, table))


def remove_repeats(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` of every document.

    ``docs`` needs ``doc_id`` and ``text``; of other columns those named in
    ``carry`` are returned too.  A word goes, with the white space behind it, if a
    window of 13 words covers it that also starts in a document with a smaller id;
    windows are those of the given texts, not of what is left.  Null and empty
    texts have no words; rows with the same id don't remove each other's words; a
    null id counts as the largest.  Windows are told apart by 64-bit hashes.
    """
    layout = packs.layout(docs)
    dealt = packs.in_packs(docs, layout.packs, *packed(carry))

    def ask_blocks(table: pa.Table) -> pa.Table:
        return released(_ask_blocks(table, layout.buckets))

    def ask_windows(table: pa.Table, replies: pa.Table) -> pa.Table:
        return released(_ask_windows(table, replies, layout.buckets))

    def without_repeats(table: pa.Table, replies: pa.Table) -> pa.Table:
        return released(_without_repeats(table, replies))

    blocks = packs.answer(dealt.groupBy("pack").applyInArrow(ask_blocks, packs.ASKED),
                          _repeated_blocks, np.uint8, np.uint32)
    asked = dealt.groupBy("pack").cogroup(blocks.groupBy("pack")).applyInArrow(ask_windows, packs.ASKED)
    windows = packs.answer(asked, _in_earlier_pack, np.int64)
    replies = blocks.withColumn("step", F.lit(1)).unionByName(windows.withColumn("step", F.lit(2)))
    return unpacked(dealt.groupBy("pack").cogroup(replies.groupBy("pack")).applyInArrow(
        without_repeats,
        result_type(docs, "doc_id long, n_words long, n_removed long, kept_text string", carry)), carry)


def repeat_digests(cleaned: DataFrame) -> DataFrame:
    """The counts and a digest of the kept words joined by one space."""
    joined = F.trim(F.regexp_replace("kept_text", r"[\x20\x09-\x0D]+", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(joined, 256).alias("kept_sha256"))
