"""Byte-level BPE encoding and decoding with a local rank file.

Texts are encoded in Arrow batches inside Spark tasks by ``tiktoken``; every
match of the split pattern is merged on its own, so a text may be cut wherever
the pattern always starts a new match and the ids stay the same.  Long texts
are cut that way, which bounds what one regular-expression call has to handle.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpanel.llm.texts import release_memory

#: Split pattern that belongs to the rank files.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Characters after which a text is cut at the next safe place.
LONG_TEXT = 100_000
#: Characters of text per output batch.
BATCH_CHARS = 1 << 20

# No match of the pattern holds white space after another character, and none looks
# back: a new match always starts at white space that follows something else.
_SAFE_CUT = re.compile(r"(?<=\S)[ \t\r\n]")
# White space as the pattern knows it, in runs that are too long for its backtracking.
_LONG_GAP = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


@lru_cache(maxsize=4)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("local", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})


def safe_pieces(text: str, size: int = LONG_TEXT) -> Iterator[str]:
    """Pieces of a text, about ``size`` characters each, whose ids joined are the text's ids.

    Where no safe cut follows, the rest stays one piece.
    """
    start = 0
    while cut := _SAFE_CUT.search(text, start + size):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text of any length.

    A long run of white space is one match of the pattern, but for its last
    character if more follows; it is merged without the pattern.
    """
    if len(text) <= LONG_TEXT:
        return encoding.encode_ordinary(text)
    ids, start = [], 0
    for gap in _LONG_GAP.finditer(text):
        stop = gap.end() - (gap.end() < len(text))
        ids += [i for piece in safe_pieces(text[start:gap.start()]) for i in encoding.encode_ordinary(piece)]
        ids += encoding._encode_single_piece(text[gap.start():stop])
        start = stop
    return ids + [i for piece in safe_pieces(text[start:]) for i in encoding.encode_ordinary(piece)]


def _rows(batch: pa.RecordBatch, encoding: tiktoken.Encoding) -> Iterator[pa.RecordBatch]:
    ids, decoded, start, held = [], [], 0, 0
    texts = batch.column(1).cast(pa.binary())
    for i, raw in enumerate(texts):
        text = (raw.as_py() or b"").decode("utf-8", "replace")
        tokens = encode_text(encoding, text)
        ids.append(np.array(tokens, np.int32))
        decoded.append(encoding.decode_bytes(tokens))
        held += len(text)
        if held >= BATCH_CHARS or i + 1 == len(texts):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, i + 1 - start), pa.array(ids, pa.list_(pa.int32())),
                 pa.array(decoded, pa.binary())], ["doc_id", "token_ids", "decoded"])
            ids, decoded, start, held = [], [], i + 1, 0


def encode_and_decode(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """``doc_id``, the ``token_ids`` of the text and the bytes they ``decode`` to, per row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    text counts as empty and has no tokens; repeated rows each give a row.
    ``ranks_file`` defaults to ``byte_bpe_multi_50k.tiktoken`` in the folder that
    the environment variable ``TOKENIZER_DIR`` names.  The file (under 1 MB) is
    read once where the job is planned and travels with the tasks.
    """
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for batch in batches:
            yield from _rows(batch, encoding)
        release_memory()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        encode, f"doc_id {kind}, token_ids array<int>, decoded binary")


def token_digests(encoded: DataFrame) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, per row."""
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
