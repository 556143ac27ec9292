"""Language identification by a recurrent network that labels every byte.

The network learns from a bounded sample of labelled documents.  To predict, a
text is read in segments; each letter's probabilities count the same towards the
document's.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finpanel.llm.carried import packed, result_type, unpacked, with_carried
from finpanel.llm.recurrent import Labeller, Network, train
from finpanel.llm.texts import release_memory, text_bytes, text_slices

#: Bytes that the network reads in one go.
SEGMENT = 192
#: Training takes this many documents per language at most, and this many characters of each.
SAMPLE_DOCS, SAMPLE_CHARS = 500, 1200
UNKNOWN = "und"

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def _segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes (step, segment) of all texts, which of them are letters, and each text's first segment."""
    counts = -(-np.diff(offsets) // SEGMENT)
    firsts = np.concatenate(([0], np.cumsum(counts)))
    text_of = np.repeat(np.arange(len(counts)), counts)
    starts = offsets[text_of] + SEGMENT * (np.arange(firsts[-1]) - firsts[text_of])
    places = starts + np.arange(SEGMENT)[:, None]
    inside = places < offsets[text_of + 1]
    values = np.append(data, np.uint8(0))[np.where(inside, places, len(data))]
    return values, _LETTER[values], firsts


def fit(docs: DataFrame) -> tuple[Network | None, list[str]]:
    """A network and its labels, from documents with ``text`` and ``lang`` that are neither null.

    The sample holds the ``SAMPLE_DOCS`` distinct texts of each language with the
    lowest hashes, read from a place in the text that the hash picks.  Without any
    such document there is no network and no label.
    """
    known = docs.where("lang is not null and text is not null")
    counts = {r["lang"]: r["texts"] for r in known.groupBy("lang").agg(
        F.approx_count_distinct("text").alias("texts")).collect()}
    if not counts:
        return None, []
    pick = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    # Twice the share that is needed on average, so that enough texts are left to take the lowest from.
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, 2 * SAMPLE_DOCS / max(n, 1))))
    start = (pick % F.greatest(F.lit(1), F.length("text") - SAMPLE_CHARS + 1) + 1).cast("int")
    near = known.where(pick < share[F.col("lang")] * (1 << 30)).select(
        "lang", pick.alias("pick"), F.xxhash64("text").alias("key"),
        F.substring("text", start, F.lit(SAMPLE_CHARS)).alias("text")).dropDuplicates(["lang", "key"])
    lowest = F.row_number().over(Window.partitionBy("lang").orderBy("pick", "key"))
    rows = near.withColumn("place", lowest).where(F.col("place") <= SAMPLE_DOCS).select("lang", "text").collect()
    labels = sorted({r["lang"] for r in rows})
    rows.sort()
    values, letters, firsts = _segments(*text_bytes(pa.array([r["text"] for r in rows], pa.string())))
    of_text = np.array([labels.index(r["lang"]) for r in rows])
    return train(values.T, np.repeat(of_text, np.diff(firsts)), letters.T, len(labels)), labels


def predict(docs: DataFrame, network: Network | None, labels: list[str], carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the mean probability over the text's letters).

    ``docs`` needs ``doc_id`` and ``text``; of other columns those named in
    ``carry`` are returned too.  A null text and one without letters are ``und``
    with score 0, and so are all texts without a network.
    """
    def rows(batch: pa.RecordBatch, labeller: Labeller) -> pa.RecordBatch:
        values, letters, firsts = _segments(*text_bytes(batch["text"]))
        sums = np.zeros((firsts[-1] + 1, len(labels)))
        weight = letters.astype(np.float32)
        for start in range(0, firsts[-1], 2048):
            part = slice(start, min(start + 2048, firsts[-1]))
            sums[part] = labeller.pooled(np.ascontiguousarray(values[:, part]), weight[:, part])
        totals = np.add.reduceat(sums, firsts[:-1])
        totals[np.diff(firsts) == 0] = 0
        best = totals.argmax(1)
        lettered = batch["lettered"].to_numpy(zero_copy_only=False).astype(bool)
        score = np.where(lettered, totals.max(1) / np.maximum(totals.sum(1), 1e-9), 0.0)
        found = [labels[i] if known else UNKNOWN for i, known in zip(best, lettered)]
        return pa.RecordBatch.from_pydict(with_carried({
            "doc_id": batch["doc_id"], "lang_pred": pa.array(found, pa.string()),
            "score": np.round(np.clip(score, 0, 1), 4)}, batch))

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = Labeller(network)
        for batch in text_slices(batches, 2 << 20):
            yield rows(batch, labeller)
        release_memory()

    kind = docs.schema["doc_id"].dataType.simpleString()
    text = F.col("text").cast("string")
    read = docs.select("doc_id", text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("lettered"),
                       *packed(carry))
    if network is None:
        unknown = read.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)}).drop("text", "lettered")
        return unpacked(unknown, carry)
    return unpacked(read.mapInArrow(predicted, result_type(
        docs, f"doc_id {kind}, lang_pred string, score double", carry)), carry)


def identify(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Languages of all documents as by ``predict``, learned from those that aren't ``held_out``."""
    network, labels = fit(docs.where(~held_out(F.col("doc_id"))))
    found = predict(docs, network, labels, carry)
    return found.select("doc_id", held_out(found["doc_id"]).alias("held_out"), *found.columns[1:])
