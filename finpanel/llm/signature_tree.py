"""Link documents whose word shingles overlap, with signature trees.

Two documents link if the Jaccard similarity of their sets of 5-word shingles is
0.75 or more.  Counting each shingle across all documents first settles most of
them: two that link must share one of the rarest shingles of each, so a document
whose rarest quarter occurs nowhere else has no partner.  Documents that share
one form families.  Within a family a tree is built over the shingle sets: each
node holds the OR of its documents' token bitmaps and the range of their sizes.
Two trees are descended together, leaving out pairs of nodes whose largest
possible overlap is too small, and the sets of the remaining pairs are compared.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finpanel.llm import packs
from finpanel.llm.components import connected_components
from finpanel.llm.texts import released, split_words, window_hashes, word_hashes

SHINGLE = 5
#: Documents link from this similarity on, in percent.
MIN_PERCENT = 75
#: Documents that one task compares with each other; larger families are split.
BLOCK_ROWS = 1024
#: Sizes of sets that link differ by less than this factor.
BAND = 100 / MIN_PERCENT + 0.01
#: Keys that a large family is spread over where its sets learn their blocks.
SPREAD = 64
SIGNATURE_BITS, FANOUT = 2048, 8


def shingle_sets(column: pa.ChunkedArray) -> list[np.ndarray]:
    """Each text's sorted distinct shingle hashes; a shorter text is one shingle."""
    words = split_words(column, lower=True)
    hashes = word_hashes(words)
    windows = window_hashes(hashes, SHINGLE)
    sets = []
    for first, last in zip(words.firsts[:-1], words.firsts[1:]):
        size = last - first
        if size >= SHINGLE:
            sets.append(np.unique(windows[first:last - SHINGLE + 1]))
        else:
            sets.append(window_hashes(hashes[first:last], size)[:1] if size else windows[:0])
    return sets


def _joined(sets: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *sets])


def _ask_counts(table: pa.Table, buckets: int) -> pa.Table:
    keys, counts = np.unique(_joined(shingle_sets(table["text"])), return_counts=True)
    return packs.ask(table["pack"][0].as_py(), keys, counts.astype(np.uint32), buckets, np.uint32)


def _rarity(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """0 for shingles of a single document, else the bits of their number of documents."""
    _, at = np.unique(keys, return_inverse=True)
    total = np.bincount(at, counts)
    return (np.frexp(total)[1] - 1).astype(np.uint8)[at]


def _possible_links(table: pa.Table, replies: pa.Table) -> pa.Table:
    """Each document's set size and, if it may have a partner, its set and its rarest shared shingles."""
    sets = shingle_sets(table["text"])
    joined = _joined(sets)
    keys = np.unique(joined)
    rarity = packs.answers(replies, np.uint8)
    shared = packs.found_in(joined, keys[rarity > 0])
    ends = np.cumsum([len(x) for x in sets])
    rare_keys, kept_sets = [], []
    for values, end in zip(sets, ends):
        common = values[shared[end - len(values):end]]
        overlap = -(-len(values) * MIN_PERCENT // 100)
        take = len(values) - overlap + 1 - (len(values) - len(common))
        if len(values) and take > 0:
            order = np.lexsort((common, rarity[np.searchsorted(keys, common)]))
            rare_keys.append(common[order[:take]].view(np.int64))
            kept_sets.append(values.tobytes())
        else:
            rare_keys.append(None)
            kept_sets.append(None)
    return pa.table({"doc_id": table["doc_id"], "n_shingles": pa.array([len(x) for x in sets], pa.int64()),
                     "rare": pa.array(rare_keys, pa.list_(pa.int64())), "shingles": pa.array(kept_sets, pa.binary())})


class SignatureTree:
    """Levels of nodes over documents, from single documents up to one root."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        sizes = np.array([len(x) for x in sets])
        bits = np.zeros((len(sets), SIGNATURE_BITS), bool)
        bits[np.repeat(np.arange(len(sets)), sizes), _joined(sets) & np.uint64(SIGNATURE_BITS - 1)] = True
        maps = np.packbits(bits, axis=1).view(np.uint64)
        # Tokens beyond the first of a bit: what an overlap may exceed the common bits by.
        spare = sizes - np.bitwise_count(maps).sum(1)
        self.levels = [(maps, sizes, sizes, spare)]
        while len(maps) > 1:
            cuts = np.arange(0, len(maps), FANOUT)
            maps, least, most, spare = (
                np.bitwise_or.reduceat(maps, cuts), np.minimum.reduceat(self.levels[-1][1], cuts),
                np.maximum.reduceat(self.levels[-1][2], cuts), np.maximum.reduceat(spare, cuts))
            self.levels.append((maps, least, most, spare))

    def _may_link(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        maps, least, most, spare = self.levels[level]
        overlap = np.bitwise_count(maps[a] & maps[b]).sum(1) + np.minimum(spare[a], spare[b])
        overlap = np.minimum(overlap, np.minimum(most[a], most[b]))
        return (100 + MIN_PERCENT) * overlap >= MIN_PERCENT * (least[a] + least[b])

    def pairs(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every pair of documents that may link, in the order of its first one; not those within one of ``groups``."""
        stack = [(len(self.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        none = np.zeros(0, np.int64)
        found = [(none, none)]
        while stack:
            level, a, b = stack.pop()
            if level == 0:
                apart = (a < b) & (groups[a] != groups[b])
                a, b = a[apart], b[apart]
            near = self._may_link(level, a, b)
            a, b = a[near], b[near]
            if level == 0:
                found.append((a, b))
                continue
            below = len(self.levels[level - 1][0])
            step = np.arange(FANOUT)
            for start in range(0, len(a), 64):
                left = (a[start:start + 64, None, None] * FANOUT + step[:, None] + 0 * step).ravel()
                right = (b[start:start + 64, None, None] * FANOUT + 0 * step[:, None] + step).ravel()
                valid = (left <= right) & (right < below)
                stack.append((level - 1, left[valid], right[valid]))
        a, b = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((b, a))
        return a[order], b[order]


def all_links(sets: list[np.ndarray], groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of ``sets`` that links, but for those within one of ``groups``."""
    order = np.array(sorted(range(len(sets)), key=lambda i: (len(sets[i]), sets[i][0])))
    sets = [sets[i] for i in order]
    a, b = SignatureTree(sets).pairs(groups[order])
    sizes = np.array([len(x) for x in sets])
    ends = np.cumsum(sizes)
    keys, places = np.unique(_joined(sets), return_inverse=True)
    own = np.zeros(len(keys), bool)
    overlap = np.zeros(len(a), np.int64)
    cuts = np.flatnonzero(np.diff(a, prepend=-1, append=-1))
    for start, stop in zip(cuts[:-1], cuts[1:]):
        i, others = a[start], b[start:stop]
        mine = places[ends[i] - sizes[i]:ends[i]]
        own[mine] = True
        first = ends[others[0]] - sizes[others[0]]
        common = np.add.reduceat(own[places[first:ends[others[-1]]]], ends[others[0]:others[-1] + 1]
                                 - sizes[others[0]:others[-1] + 1] - first, dtype=np.int64)
        overlap[start:stop] = common[others - others[0]]
        own[mine] = False
    linked = 100 * overlap >= MIN_PERCENT * (sizes[a] + sizes[b] - overlap)
    return order[a[linked]], order[b[linked]]


def lowest_linked(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` places the lowest one that the links ``a``, ``b`` lead to."""
    low = np.arange(count)
    while (low[a] != low[b]).any():
        x, y = low[a], low[b]
        np.minimum.at(low, np.maximum(x, y), np.minimum(x, y))
        while (low[low] != low).any():
            low = low[low]
    return low


def _links_in_task(table: pa.Table) -> pa.Table:
    """For each row the documents that it links with, and a node that these links lead to."""
    table = table.sort_by("family")
    families = table["family"].to_numpy()
    cuts = [0, *(np.flatnonzero(np.diff(families)) + 1).tolist(), len(table)]
    nodes, copies, groups = (table[name].to_numpy() for name in ("node", "copies", "part"))
    low, links = nodes.copy(), np.zeros(len(table), np.int64)
    for start, stop in zip(cuts[:-1], cuts[1:]):
        rows = slice(start, stop)
        a, b = all_links([np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"][rows]], groups[rows])
        np.add.at(links[rows], a, copies[rows][b])
        np.add.at(links[rows], b, copies[rows][a])
        low[rows] = nodes[rows][lowest_linked(stop - start, a, b)]
    return pa.table({"node": nodes, "low": low, "links": links})


def _blocks(families: DataFrame) -> DataFrame:
    """Each ``node`` with its ``family``, its ``block`` and the blocks that it has to meet, ``others``.

    Sets of one family whose sizes differ too much to link are in bands that are not neighbours.  A
    band holds as many blocks as it needs; sets of small families are all in block 0.
    """
    banded = families.select("node", F.col("component").alias("family"),
                             F.floor(F.log("size") / math.log(BAND)).cast("int").alias("band"))
    held = banded.groupBy("family", "band").agg(F.count("*").alias("rows"))
    family, bands = Window.partitionBy("family"), Window.partitionBy("family").orderBy("band")
    # A family has some fifty bands at most, however many sets it has.
    large = held.withColumn("all", F.sum("rows").over(family)).where(F.col("all") > BLOCK_ROWS).withColumn(
        "last", F.sum(F.ceil(F.col("rows") / BLOCK_ROWS)).over(bands))
    near = bands.rangeBetween(-1, 1)
    large = large.select(
        "family", "band", F.ceil(F.col("rows") / BLOCK_ROWS).alias("blocks"), "last",
        F.min(F.col("last") - F.ceil(F.col("rows") / BLOCK_ROWS)).over(near).alias("from"),
        F.max("last").over(near).alias("to"),
        F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("spread"))
    # A large family is spread over several keys, so that its sets don't meet in one task here.
    return banded.withColumn("spread", F.pmod(F.xxhash64("node"), F.lit(SPREAD)).cast("int")).join(
        large, ["family", "band", "spread"], "left").select(
        "family", "node",
        F.coalesce(F.col("last") - 1 - F.pmod(F.xxhash64("node", F.lit(1)), "blocks"), F.lit(0)).alias("block"),
        F.coalesce(F.sequence("from", F.col("to") - 1), F.array(F.lit(-1).cast("long"))).alias("others"))


def _linked(sets: DataFrame, families: DataFrame) -> DataFrame:
    """``node``, ``low`` (a node that links lead to) and ``links`` (documents that it links with), to be
    summed by node.

    A family of more than ``BLOCK_ROWS`` sets is split into blocks; every block is
    compared with itself and with every other one of similar sizes, each time in a
    task of its own.
    """
    tasks = families.count() // BLOCK_ROWS * 4 + 1
    met = _blocks(families).join(sets, "node").withColumn("other", F.explode("others"))
    whole = F.col("other") < 0
    task = F.when(whole, F.pmod(F.xxhash64("family"), F.lit(tasks))).otherwise(
        F.xxhash64("family", F.least("block", "other"), F.greatest("block", "other")))
    part = F.when(whole | (F.col("block") == F.col("other")), F.col("node")).otherwise(F.col("block"))
    return met.select(task.alias("task"), "family", "node", "copies", part.alias("part"), "shingles").groupBy(
        "task").applyInArrow(_links_in_task, "node long, low long, links long")


def link_similar(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Shingles
    are five words in a row, with A-Z in lower case; a text of fewer words is one
    shingle.  The component is the smallest id that links lead to, the document's
    own included; ``n_links`` is the number of other documents that it links with
    itself.  Texts without words link with nothing, and neither do rows without an
    id.  Copies of a set are compared once, whatever their number, and each counts
    as a link; a row that is repeated counts once.
    """
    layout = packs.layout(docs)
    dealt = packs.in_packs(docs, layout.packs)

    def ask_counts(table: pa.Table) -> pa.Table:
        return released(_ask_counts(table, layout.buckets))

    def possible_links(table: pa.Table, replies: pa.Table) -> pa.Table:
        return released(_possible_links(table, replies))

    counts = packs.answer(dealt.groupBy("pack").applyInArrow(ask_counts, packs.ASKED), _rarity, np.uint32, np.uint32)
    known = dealt.groupBy("pack").cogroup(counts.groupBy("pack")).applyInArrow(
        possible_links, "doc_id long, n_shingles long, rare array<long>, shingles binary").withColumn(
        "content", F.md5("shingles")).checkpoint()

    open_sets = known.where("shingles is not null and doc_id is not null")
    copies = open_sets.select("content", "doc_id", F.col("n_shingles").alias("size")).distinct().groupBy("content").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.min("size").alias("size")).checkpoint()
    sets = open_sets.join(copies.select("content", F.col("node").alias("doc_id"), "copies"), ["content", "doc_id"]
                          ).dropDuplicates(["content", "doc_id"]).withColumnRenamed("doc_id", "node")
    keys = sets.select("node", F.explode("rare").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    near = keys.join(hubs, "key").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    families = connected_components(near).join(copies.select("node", "size"), "node")
    found = _linked(sets.select("node", "copies", "shingles"), families).checkpoint()
    components = connected_components(found.select(F.col("node").alias("a"), F.col("low").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = copies.join(components, "node", "left").join(links, "node", "left").select(
        F.col("content").alias("_content"), F.coalesce("component", "node").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    named = F.col("doc_id").isNotNull()
    return known.join(classes, F.col("content") == F.col("_content"), "left").select(
        "doc_id", "n_shingles", F.when(named, F.coalesce("component", "doc_id")).alias("component_id"),
        F.when(named, F.coalesce("links", F.lit(0))).otherwise(0).alias("n_links"))
