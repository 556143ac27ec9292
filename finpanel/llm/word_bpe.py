"""BPE with word ends: texts to token ids and back, with a lexicon of the corpus's frequent words.

Most words of a corpus are few different ones.  Their ids are worked out once and
compiled into an automaton, which all words of a batch walk through together;
what it doesn't know is merged by the tokenizer's own model.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from finpanel.llm.byte_bpe import safe_pieces
from finpanel.llm.mapped_arrays import mapped, share
from finpanel.llm.texts import release_memory, span_hashes, text_slices
from finpanel.llm.word_lexicon import LONGEST, Lexicon, compile_lexicon

#: One in so many words of all documents must be a word that enters the lexicon, so it can't have more.
LEXICON_WORDS = 300_000
#: Characters that are split and looked up together.
TOGETHER = 1 << 20

SPACE, LETTER, NUMBER, OTHER, MARKER = range(5)
#: Characters above have no letters, numbers or white space among them.
_CHARACTERS = 0x40000
#: Stand for special tokens in a text; no text has such characters.
_FIRST_MARKER = 0xD800
#: Endings that stay with their apostrophe.
_ENDINGS = ("s", "t", "m", "d", "re", "ve", "ll")


class Vocabulary(NamedTuple):
    """A tokenizer with the strings of its tokens and of its special ones."""

    tokenizer: Tokenizer
    tokens: pa.Array
    special: dict[str, int]

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word, by the tokenizer's merges."""
        spelled = _BYTES.pre_tokenize_str(word.decode("utf-8"))
        return [token.id for part, _ in spelled for token in self.tokenizer.model.tokenize(part)]


_BYTES = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)


@lru_cache(maxsize=2)
def vocabulary(content: str) -> Vocabulary:
    tokenizer = Tokenizer.from_str(content)
    special = {x["content"]: x["id"] for x in json.loads(content)["added_tokens"]}
    size = tokenizer.get_vocab_size(with_added_tokens=True)
    return Vocabulary(tokenizer, pa.array([tokenizer.id_to_token(i) for i in range(size)]), special)


def character_tables(markers: int) -> tuple[np.ndarray, np.ndarray]:
    """Each character's kind and how far away its lower case is, as the tokenizers library sees them."""
    codes = np.delete(np.arange(_CHARACTERS), np.s_[0xD800:0xE000])
    every = "".join(map(chr, codes))
    kinds, lower = np.full(_CHARACTERS, OTHER), np.zeros(_CHARACTERS, np.int64)
    for kind, pattern in ((SPACE, r"\s"), (LETTER, r"\p{L}"), (NUMBER, r"\p{N}")):
        for _, (start, end) in pre_tokenizers.Split(Regex(f"{pattern}+"), "removed", invert=True).pre_tokenize_str(every):
            kinds[codes[start:end]] = kind
    # This letter's lower case has two characters: see normal_text.
    lowered = normalizers.Lowercase().normalize_str(every.replace("İ", "i"))
    lower[codes] = np.frombuffer(lowered.encode("utf-32-le"), np.uint32).astype(np.int64) - codes
    kinds[_FIRST_MARKER:_FIRST_MARKER + markers] = MARKER
    return kinds, lower


def normal_text(text: str, special: dict[str, int]) -> str:
    """``text`` in composed form, with a marker for each special token; letters keep their case."""
    if text.isascii() and "<|" not in text:
        return text
    pieces = re.split(f"({'|'.join(map(re.escape, special))})", text) if special else [text]
    markers = {name: chr(_FIRST_MARKER + i) for i, name in enumerate(special)}
    return "".join(markers.get(x) or (x if unicodedata.is_normalized("NFC", x) else normalizers.NFC().normalize_str(x))
                   for x in pieces).replace("İ", "i̇")


class Split(NamedTuple):
    """Words ``data[start:end]`` of several texts; text i has the words ``firsts[i]`` to ``firsts[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray


def split_texts(texts: list[str], kinds: np.ndarray, lower: np.ndarray) -> Split:
    """The lower-cased words of normal texts: letters, single numbers, other characters, or an ending."""
    joined = "\n".join(["", *texts, "\n\n\n"])
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.int32)
    places = np.minimum(codes, _CHARACTERS - 1)
    kind, codes = kinds[places], codes + lower[places]
    begins = kind != SPACE
    begins[1:] &= (kind[1:] != kind[:-1]) | (kind[1:] == NUMBER) | (kind[1:] == MARKER)
    marks = np.flatnonzero(begins & (codes == ord("'")))
    for ending in _ENDINGS:
        found = marks[np.all([codes[marks + 1 + i] == ord(x) for i, x in enumerate(ending)], axis=0)]
        begins[found + 1] = False
        after = found + 1 + len(ending)
        begins[after] = kind[after] != SPACE
    starts = np.flatnonzero(begins)
    closes = kind[:-1] != SPACE
    closes &= begins[1:] | (kind[1:] == SPACE)
    ends = np.flatnonzero(closes) + 1
    offsets = np.zeros(len(codes) + 1, np.int64)
    np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF), out=offsets[1:])
    encoded = codes.astype(np.int32).tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass")
    edges = np.cumsum([1, *(len(x) + 1 for x in texts)])
    return Split(np.frombuffer(encoded, np.uint8), offsets[starts], offsets[ends], np.searchsorted(starts, edges))


def _distinct(split: Split, chosen: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The different words among the ``chosen``, which of them each is, and how often each comes."""
    starts, ends = split.starts[chosen], split.ends[chosen]
    _, first, which, counts = np.unique(span_hashes(split.data, starts, ends), return_index=True, return_inverse=True,
                                        return_counts=True)
    return [split.data[s:e].tobytes() for s, e in zip(starts[first], ends[first])], which, counts


def encode_texts(texts: list[str], words: Vocabulary, tables: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all ``texts`` one behind the other, and where each text's begin."""
    lexicon, (kinds, lower) = Lexicon(*tables[:-2]), tables[-2:]
    split = split_texts([normal_text(x, words.special) for x in texts], kinds, lower)
    number = lexicon.find(split.data, split.starts, split.ends)
    unseen = np.flatnonzero(number < 0)
    new, which, _ = _distinct(split, unseen)
    merged = [words.merge(x) for x in new]
    number[unseen] = len(lexicon.first) - 1 + which
    ids = np.concatenate([lexicon.ids, np.array([i for x in merged for i in x], np.int32)])
    first = np.concatenate([lexicon.first, lexicon.first[-1] + np.cumsum([len(x) for x in merged], dtype=np.int64)])
    counts = first[number + 1] - first[number]
    ends = np.concatenate([[0], np.cumsum(counts)])
    places = np.repeat(first[number] - ends[:-1], counts) + np.arange(ends[-1])
    return ids[places].astype(np.int32), ends[split.firsts]


def _together(texts: list[str]) -> Iterator[list[str]]:
    """Runs of neighbouring texts with about ``TOGETHER`` characters; a longer text stands alone."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > TOGETHER:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def _texts(batch: pa.RecordBatch) -> list[str]:
    return [(x.as_py() or b"").decode("utf-8", "replace") for x in batch["text"].cast(pa.binary())]


def frequent_words(docs: DataFrame, tables: tuple[np.ndarray, np.ndarray], rarest: int) -> list[bytes]:
    """The words that make up one in ``rarest`` words or more of all documents, as far as the lexicon takes them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, TOGETHER):
            pieces = [y for x in _texts(batch) for y in safe_pieces(normal_text(x, {}), TOGETHER)]
            for texts in _together(pieces):
                split = split_texts(texts, *tables)
                short = np.flatnonzero(split.ends - split.starts <= LONGEST)
                words, _, counts = _distinct(split, short)
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(counts, pa.int64())], ["word", "n"])
        release_memory()

    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word binary, n long")
    words = counted.groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    total = words.agg(F.sum("n")).first()[0] or 0
    return [bytes(row["word"]) for row in words.where(F.col("n") * rarest >= total).select("word").collect()]


def encode_and_decode(docs: DataFrame, tokenizer_file: str | None = None, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """``doc_id``, the ``token_ids`` of the text and the text they ``decode`` to, per row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null text
    counts as empty and has no tokens; repeated rows each give a row.  The file is
    one of the tokenizers library with a BPE model that has word ends and drops
    white space; it defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.  The size of the lexicon changes
    the speed, never an id.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        content = file.read()
    known = vocabulary(content)
    tables = character_tables(len(known.special))
    entries = {word: known.merge(word) for word in frequent_words(docs, tables, lexicon_words)}
    entries |= {chr(_FIRST_MARKER + i).encode("utf-8", "surrogatepass"): [x] for i, x in enumerate(known.special.values())}
    name = share(docs.sparkSession, [*compile_lexicon(entries), *tables], "word-lexicon")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shared = vocabulary(content), mapped(name)
        for batch in text_slices(batches, TOGETHER):
            start = 0
            for texts in _together(_texts(batch)):
                pieces = [list(safe_pieces(x, TOGETHER)) for x in texts]
                found = [encode_texts(group, words, shared) for group in _together([y for x in pieces for y in x])]
                ids = np.concatenate([x for x, _ in found])
                ends = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(x) for _, x in found]))])
                edges = ends[np.cumsum([0, *map(len, pieces)])]
                offsets = pa.array(edges, pa.int32())
                tokens = pa.ListArray.from_arrays(offsets, words.tokens.take(pa.array(ids)))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(start, len(texts)), pa.ListArray.from_arrays(offsets, pa.array(ids)),
                     pc.binary_join(tokens, " ")], ["doc_id", "token_ids", "decoded"])
                start += len(texts)
        release_memory()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        encode, f"doc_id {kind}, token_ids array<int>, decoded string")


def token_digests(encoded: DataFrame) -> DataFrame:
    """Token count and digests of the ids, joined by spaces, and of the decoded text, per row."""
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
