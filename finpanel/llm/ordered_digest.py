"""SHA-256 of texts that lie in many rows, without putting them together in memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def joined_digests(parts: DataFrame, keys: Sequence[str], order: Sequence[str], separator: str) -> DataFrame:
    """``keys`` and ``sha256``, the lower-case hex digest of each key's ``part`` strings joined in order.

    A digest reads its text from front to back, so one task reads all parts of a
    key; it holds one batch at a time, whatever their number.
    """
    between = separator.encode()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *key, part in zip(*(column.to_pylist() for column in batch.columns)):
                if key != current:
                    if current is not None:
                        done.append((*current, state.hexdigest()))
                    current, state = key, hashlib.sha256()
                else:
                    state.update(between)
                state.update(part.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], [*keys, "sha256"])
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*current, state.hexdigest())], [*keys, "sha256"])

    kinds = ", ".join(f"{k} {parts.schema[k].dataType.simpleString()}" for k in keys)
    dealt = parts.repartition(*keys).sortWithinPartitions(*keys, *order)
    return dealt.select(*keys, "part").mapInArrow(digest, f"{kinds}, sha256 string")
