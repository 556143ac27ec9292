"""Ask about hashed keys across all documents, in packs instead of rows.

Documents are dealt into packs by their id.  A pack asks about each of its
distinct keys once: it sends every key bucket one row with the keys as packed
numbers.  A bucket answers all packs that asked it, one value per key, and a
pack puts the answers beside its sorted keys again.  A key that occurs in a
third of all documents thus reaches its bucket once per pack, and a shuffle
moves a few bytes per distinct key.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finpanel.llm.texts import released

#: Text bytes of a pack and words whose keys a bucket holds; both bound a task's memory.
#: A pack sends a bucket about PACK_BYTES * BUCKET_WORDS / (all text bytes) keys in one
#: row: raise both together for a corpus of many terabytes, so that rows stay well filled.
PACK_BYTES = 8 << 20
BUCKET_WORDS = 1 << 20

ASKED = "bucket int, pack int, keys binary, notes binary"
ANSWERED = "pack int, bucket int, answers binary"


class Layout(NamedTuple):
    packs: int
    buckets: int


def layout(docs: DataFrame) -> Layout:
    """Numbers of packs and buckets for the volume of ``text``."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return Layout(max(tasks, -(-size // PACK_BYTES)), max(tasks, size // 6 // BUCKET_WORDS))


def in_packs(docs: DataFrame, packs: int, *more: Column) -> DataFrame:
    """``pack``, ``doc_id``, ``text`` and ``more`` of every document."""
    return docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(packs)).cast("int").alias("pack"),
                       F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *more)


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The upper half of a key picks its bucket, in the order of the keys."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def ask(pack: int, keys: np.ndarray, notes: np.ndarray, buckets: int, width: type = np.uint64) -> pa.Table:
    """One row per bucket with the pack's sorted ``keys`` and a note on each.

    With ``width`` 32 bits only the lower half of a key travels.
    """
    cuts = np.searchsorted(bucket_of(keys, buckets), np.arange(buckets + 1))
    filled = np.flatnonzero(np.diff(cuts))
    cuts = np.append(cuts[filled], len(keys))

    def packed(values: np.ndarray) -> pa.Array:
        return pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(filled),
            [None, pa.py_buffer(cuts * values.itemsize), pa.py_buffer(np.ascontiguousarray(values))]
        ).cast(pa.binary())

    return pa.table({"bucket": pa.array(filled, pa.int32()), "pack": pa.array(np.full(len(filled), pack), pa.int32()),
                     "keys": packed(keys.astype(width)), "notes": packed(notes)})


def answer(asked: DataFrame, reply: Callable[[np.ndarray, np.ndarray], np.ndarray],
           notes: type, width: type = np.uint64) -> DataFrame:
    """``reply`` gets all keys and notes that reached a bucket and returns a value for each."""

    def of_bucket(table: pa.Table) -> pa.Table:
        table = table.sort_by("pack")
        lengths = [len(x.as_buffer()) // width().itemsize for x in table["keys"]]
        keys, noted = (np.frombuffer(b"".join(x.as_buffer() for x in table[name]), kind)
                       for name, kind in (("keys", width), ("notes", notes)))
        found = reply(keys, noted)
        parts = np.split(found, np.cumsum(lengths)[:-1])
        return pa.table({"pack": table["pack"], "bucket": table["bucket"],
                         "answers": pa.array([x.tobytes() for x in parts], pa.binary())})

    def bucket_answers(table: pa.Table) -> pa.Table:
        return released(of_bucket(table))

    return asked.groupBy("bucket").applyInArrow(bucket_answers, ANSWERED)


def answers(table: pa.Table, kind: type) -> np.ndarray:
    """A pack's answers in the order of its sorted keys."""
    rows = table.select(["bucket", "answers"]).sort_by("bucket")
    return np.frombuffer(b"".join(x.as_buffer() for x in rows["answers"]), kind)


def found_in(values: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Which ``values`` are among the sorted ``chosen`` hashes, with a quick look at 22 bits first."""
    if not len(chosen):
        return np.zeros(len(values), bool)
    low = np.uint64((1 << 22) - 1)
    seen = np.zeros(1 << 22, bool)
    seen[chosen & low] = True
    out = seen[values & low]
    maybe = np.flatnonzero(out)
    at = np.minimum(np.searchsorted(chosen, values[maybe]), len(chosen) - 1)
    out[maybe] = chosen[at] == values[maybe]
    return out
