"""Quality rules with line frequencies across documents.

Lines that many documents of one source share are menus, licences and other
boilerplate.  They are found by the hash of the normalised line, counted over the
distinct texts of each source, and taken out of every document; a document that
has little else is rejected.  Rules on the single document come first.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpanel.llm.texts import (Words, mixed, span_hashes, split_words, text_slices, texts_array, window_hashes,
                                word_hashes)

#: A line is boilerplate if more than this share of its source's distinct texts have it, and more than a few.
MAX_TEXTS, MAX_SHARE = 5, 0.01
#: A document is depleted if less than this share of its words is outside boilerplate lines.
MIN_LEFT = 0.6
MIN_WORDS, MAX_REPEAT_PERCENT, REPEAT_WINDOW = 20, 30, 8

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_NORMAL = np.arange(256, dtype=np.uint8)
_NORMAL[65:91] += 32
_NORMAL[48:58] = 48

_PROFILE = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_common_words long, clean_text string")


class Lines(NamedTuple):
    """All lines with words: their bytes, normalised hashes and numbers of words; text ``i`` has the
    lines ``cuts[i]`` to ``cuts[i + 1]``."""

    begin: np.ndarray
    end: np.ndarray
    keys: np.ndarray
    sizes: np.ndarray
    cuts: np.ndarray


def _per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many ``marks`` each text has, given where texts begin and end."""
    sums = np.zeros(len(marks) + 1, np.int64)
    np.cumsum(marks, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _lines(words: Words) -> Lines:
    data, starts, ends, text_of = words.data, words.starts, words.ends, words.text_of()
    breaks = np.flatnonzero(data == 10)
    line_of = np.searchsorted(breaks, starts)
    new = np.ones(len(starts), bool)
    new[1:] = (line_of[1:] != line_of[:-1]) | (text_of[1:] != text_of[:-1])
    head = np.flatnonzero(new)
    tail = np.append(head[1:], len(starts))
    edges = np.concatenate(([-1], breaks, [len(data)]))
    begin = np.maximum(edges[line_of[head]] + 1, words.offsets[text_of[head]])
    end = np.minimum(edges[line_of[head] + 1], words.offsets[text_of[head] + 1])
    keys = span_hashes(_NORMAL[data], starts[head], ends[tail - 1]).view(np.int64)
    return Lines(begin, end, keys, tail - head, np.searchsorted(text_of[head], np.arange(len(words.firsts))))


def _line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        lines = _lines(split_words(batch["text"]))
        yield pa.RecordBatch.from_pydict({
            "source": batch["source"], "text_key": batch["text_key"],
            "lines": pa.ListArray.from_arrays(pa.array(lines.cuts, pa.int32()), pa.array(lines.keys))})


def _profile(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(batch["text"])
    data, starts, firsts = words.data, words.starts, words.firsts
    text_of = words.text_of()
    characters = (data & 0xC0) != 0x80
    in_gaps = np.isin(data, np.frombuffer(b" \t\n\v\f\r", np.uint8))

    windows = window_hashes(word_hashes(words), REPEAT_WINDOW)
    whole = np.flatnonzero(words.left() >= REPEAT_WINDOW)
    own = windows[whole] ^ mixed(text_of[whole].astype(np.uint64) + np.uint64(1))
    order = np.argsort(own)
    same = own[order][1:] == own[order][:-1]
    twice = np.zeros(len(whole), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    change = np.zeros(len(starts) + REPEAT_WINDOW + 1, np.int32)
    change[whole[twice]] += 1
    change[whole[twice] + REPEAT_WINDOW] -= 1
    repeated = np.cumsum(change)[:len(starts)] > 0

    lines = _lines(words)
    exact = span_hashes(data, lines.begin, lines.end)
    repeats = [b - a - len(set(exact[a:b].tolist())) for a, b in zip(lines.cuts[:-1], lines.cuts[1:])]

    common = np.zeros(len(lines.keys), bool)
    for i in np.flatnonzero(batch["common"].is_valid()):
        own = slice(lines.cuts[i], lines.cuts[i + 1])
        common[own] = np.isin(lines.keys[own], batch["common"][i].values.to_numpy())
    line_words = np.where(common, lines.sizes, 0)
    change = np.zeros(len(data) + 2, np.int8)
    change[lines.begin[common]] += 1
    text_ends = np.repeat(words.offsets[1:], np.diff(lines.cuts))
    change[np.minimum(lines.end + 1, text_ends)[common]] -= 1
    gone = np.cumsum(change, dtype=np.int8)[:len(data)] > 0
    left = texts_array(data[~gone], np.diff(words.offsets) - _per_text(gone, words.offsets)).cast(pa.string())

    columns = {"doc_id": batch["doc_id"], "n_words": np.diff(firsts),
               "word_chars": _per_text(characters & ~in_gaps, words.offsets),
               "n_symbols": _per_text(_SYMBOL[data], words.offsets),
               "n_dup_lines": pa.array(repeats, pa.int64()), "n_repeat_words": _per_text(repeated, firsts),
               "n_common_words": _per_text(line_words, lines.cuts),
               "clean_text": pc.if_else(batch["text"].is_valid(), left, None)}
    return pa.RecordBatch.from_pydict(columns)


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return map(_profile, text_slices(batches))


def remove_boilerplate(docs: DataFrame) -> DataFrame:
    """The columns of ``line_quality`` and ``clean_text``, the text without its boilerplate lines.

    A line goes together with the line break after it; all else stays as it is.
    A null text stays null.
    """
    kinds = {f.name: f.dataType.simpleString() for f in docs.schema.fields}
    keyed = docs.select("doc_id", "source", F.col("text").cast("string").alias("text")).withColumn(
        "text_key", F.xxhash64(F.coalesce("text", F.lit(""))))
    texts = keyed.select("source", "text_key", "text").mapInArrow(
        _line_keys, f"source {kinds['source']}, text_key long, lines array<long>").dropDuplicates(
        ["source", "text_key"]).checkpoint()
    once = texts.select("source", "text_key", F.explode(F.array_distinct("lines")).alias("line"))
    limits = texts.groupBy("source").agg(
        F.greatest(F.lit(MAX_TEXTS), F.count("*") * MAX_SHARE).alias("limit")).withColumnRenamed("source", "_source")
    common = (once.groupBy("source", "line").agg(F.count("*").alias("texts"))
              .where(F.col("texts") > MAX_TEXTS)
              .join(limits, F.col("source").eqNullSafe(F.col("_source"))).where(F.col("texts") > F.col("limit"))
              .select("_source", F.col("line").alias("_line")))
    held = (once.join(common, F.col("source").eqNullSafe(F.col("_source")) & (F.col("line") == F.col("_line")))
            .groupBy("_source", F.col("text_key").alias("_text")).agg(F.collect_list("line").alias("common")))
    profiles = keyed.join(
        held, F.col("source").eqNullSafe(F.col("_source")) & (F.col("text_key") == F.col("_text")), "left").select(
        "doc_id", "text", "common").mapInArrow(_profiles, f"doc_id {kinds['doc_id']}, {_PROFILE}")
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    left = F.col("n_words") - F.col("n_common_words")
    return profiles.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           failed.alias("base_failed"), (~failed & (left >= MIN_LEFT * F.col("n_words"))).alias("kept"),
                           "n_common_words", "clean_text")


def line_quality(docs: DataFrame) -> DataFrame:
    """One row per document with its counts, ``base_failed``, ``n_common_words`` and ``kept``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored.
    ``base_failed`` documents have under 20 words or over 30 % of their words in
    8-word windows that repeat within the text.  The others are kept unless
    boilerplate lines hold over 40 % of their words.  Lines are compared trimmed,
    in lower case and with all digits alike.  Exact copies of a text count once,
    so copies alone don't make a line boilerplate.  A null text has no words and
    fails; null sources form one source.
    """
    return remove_boilerplate(docs).drop("clean_text")
