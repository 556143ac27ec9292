"""Document fingerprints by locally consistent parsing.

A text is cut into short phrases, each phrase gets a name, and the sequence of
names is cut again, level by level.  Where a phrase begins depends only on a few
neighbours: deterministic coin tossing turns a symbol and the one before it into
a small label, and phrases begin at the highest labels around.  Two texts with a
common part thus agree on the phrases inside it, wherever it stands.  The
fingerprint keeps the smallest phrase names, so comparing two fingerprints
estimates the share of phrases that the texts have in common.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpanel.llm import packs
from finpanel.llm.texts import mixed, text_bytes

#: Phrase names in a fingerprint; eight hexadecimal digits each.
NAMES = 64
#: Names count from this level on, where a phrase covers about ten bytes.
FIRST_LEVEL = 2

_STEP = np.uint64(0xD6E8FEB86659FD93)
_RUN = np.uint64(0x9E3779B97F4A7C15)
_LOWEST = np.iinfo(np.int64).min


def _toss(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Labels from the lowest bit in which a symbol differs from the one before, and its value there.

    Symbols that differ from their neighbours get labels that do, from far fewer values.
    """
    differ = np.ones_like(symbols)
    differ[1:] = symbols[1:] ^ symbols[:-1]
    differ[first] = 1
    one = symbols.dtype.type(1)
    place = np.bitwise_count((differ & (~differ + one)) - one)
    return (2 * place + ((symbols >> place.astype(symbols.dtype)) & one).astype(np.uint8)).astype(np.uint8)


def parse_level(names: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cuts each text's names into phrases; returns the phrases' names and each text's first."""
    new = np.ones(len(names), bool)
    new[1:] = names[1:] != names[:-1]
    new[firsts[:-1][np.diff(firsts) > 0]] = True
    heads = np.flatnonzero(new)
    runs = np.diff(np.append(heads, len(names)))
    symbols, first_symbol = names[heads], np.searchsorted(heads, firsts)
    begins = first_symbol[:-1][np.diff(first_symbol) > 0]
    labels = symbols
    for _ in range(3):
        labels = _toss(labels, begins)
    cut = np.zeros(len(symbols), bool)
    cut[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    # The last symbol of a text has no neighbour to be higher than.
    cut[begins[1:] - 1] = False
    cut[begins] = True
    starts = np.flatnonzero(cut)
    sizes = np.diff(np.append(starts, len(symbols)))
    values = symbols.astype(np.uint64) + runs.astype(np.uint64) * _RUN
    phrases = values[starts]
    rest, place = np.arange(len(starts)), 0
    while len(rest := rest[sizes[rest] > place + 1]):
        place += 1
        phrases[rest] = phrases[rest] * _STEP + values[starts[rest] + place]
    return mixed(phrases), np.searchsorted(starts, first_symbol)


def fingerprints(column: pa.Array) -> list[np.ndarray]:
    """Each text's smallest phrase names, sorted; an empty text has none."""
    names, firsts = text_bytes(column)
    found, owners, level = [], [], 0
    count = np.diff(firsts)
    while len(names):
        names, firsts = parse_level(names, firsts)
        level += 1
        # A text that has come down to one name is through; shorter texts count with that name alone.
        single = np.diff(firsts) == 1
        use = (count > 0) & (single | (level >= FIRST_LEVEL))
        owner = np.repeat(np.arange(len(count)), np.diff(firsts))
        found.append((names[use[owner]] >> np.uint64(32)).astype(np.uint32))
        owners.append(owner[use[owner]])
        left = ~single[owner]
        names = names[left]
        count = np.where(single, 0, np.diff(firsts))
        firsts = np.concatenate(([0], np.cumsum(count)))
    if not found:
        return [np.zeros(0, np.uint32)] * len(column)
    key = np.sort((np.concatenate(owners).astype(np.uint64) << np.uint64(32)) | np.concatenate(found))
    key = key[np.append(True, key[1:] != key[:-1])]
    cuts = np.searchsorted(key >> np.uint64(32), np.arange(len(column) + 1))
    return [key[a:min(b, a + NAMES)].astype(np.uint32) for a, b in zip(cuts[:-1], cuts[1:])]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of common phrases that two fingerprints suggest; 1 for two empty ones."""
    both = np.sort(np.concatenate([a, b]))
    twice = both[1:][both[1:] == both[:-1]]
    if not len(both):
        return 1.0
    size = min(NAMES, len(both) - len(twice))
    distinct = both[np.append(True, both[1:] != both[:-1])][:size]
    return float(np.searchsorted(twice, distinct[-1], "right") / size)


def as_text(fingerprint: np.ndarray) -> str:
    return fingerprint.astype(">u4").tobytes().hex()


def _compare(table: pa.Table) -> pa.Table:
    """Fingerprints of a range of documents, of their edited texts and their likeness."""
    table = table.sort_by([("guest", "ascending"), ("order", "descending"), ("text", "ascending")])
    own = len(table) - int(pc.sum(table["guest"]).as_py())
    texts = [x or "" for x in table["text"].to_pylist()]
    following = [*range(1, own), own if own < len(texts) else 0]
    edited = [text[:len(text) - len(text) // 2] + texts[after][:len(text) // 2]
              for text, after in zip(texts[:own], following)]
    prints, edited_prints = fingerprints(pa.array(texts, pa.large_string())), fingerprints(pa.array(edited, pa.large_string()))
    return pa.table({
        "doc_id": table["doc_id"].slice(0, own), "n_chars": pa.array([len(x) for x in texts[:own]], pa.int64()),
        "edited_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in edited],
        "fingerprint": [as_text(x) for x in prints[:own]], "edited_fingerprint": [as_text(x) for x in edited_prints],
        "near_edited": [likeness(a, b) for a, b in zip(prints, edited_prints)],
        "near_next": [likeness(prints[i], prints[j]) for i, j in enumerate(following)]})


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document, of its edited text, and how alike they and the next one's are.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  The next
    document is the one with the next smaller id, and the largest after the
    smallest.  The edited text has its last half replaced by the beginning of the
    next document.  Documents are dealt into ranges of ids; the largest of each
    range is also given to the range above, where it comes next.  A null text
    counts as empty, a null id as the smallest; rows with the same id follow
    each other in the order of their texts.
    """
    ranges = packs.layout(docs).packs
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LOWEST))
    shares = [i / ranges for i in range(1, ranges + 1)]
    tops = docs.select(order.alias("order")).agg(F.percentile_approx("order", shares, 20 * ranges), F.max("order")).first()
    largest = np.unique([*(tops[0] or []), *([] if tops[1] is None else [tops[1]])]).astype(np.int64)

    @F.pandas_udf("array<int>")
    def places(ids: pd.Series) -> pd.Series:
        """The range of an id and, for its largest, the range above."""
        values = ids.to_numpy()
        at = np.searchsorted(largest, values)
        top = (largest[at] == values) & (len(largest) > 1)
        return pd.Series([[a, (a + 1) % len(largest)] if t else [a] for a, t in zip(at, top)])

    dealt = docs.select(F.col("doc_id").cast("long").alias("doc_id"), order.alias("order"),
                        F.col("text").cast("string").alias("text")).select(
        "*", F.posexplode(places("order")).alias("copy", "range"))
    return dealt.select("doc_id", "order", "text", "range", F.col("copy").cast("boolean").alias("guest")).groupBy(
        "range").applyInArrow(_compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                        "edited_fingerprint string, near_edited double, near_next double")
