"""The trie of conversation beginnings, with what sharing each beginning saves.

Every distinct sequence of first turns is a node.  The trie is walked around
once: each node has an arc that enters it and one that leaves it, and each arc
names the next.  The arcs' positions in that tour turn sums over subtrees into
differences of running sums, however deep or wide the trie is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finpanel.llm.list_ranking import positions
from finpanel.llm.ordered_digest import joined_digests
from finpanel.llm.turns import numbered_turns, running

#: Children of a node are lined up in so many parts.
PARTS = 256
#: Levels of one conversation that first come into one block of the tour.
LEVELS = 10_000
#: Arcs whose sums are run up together, as a power of two.
RUN_BITS = 16

NODE = ["conv_id", "depth"]
EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
RESULT = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
          "saved_tokens long, ends_sha256 string")


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: its depth, two hashes of the turns up to it and of those before it.

    A turn is hashed with its position, so the exclusive or over a conversation's
    first turns stands for their sequence.
    """
    rows = numbered_turns(turns).select(
        "conv_id", "span", F.col("at").alias("depth"), F.octet_length("text").cast("long").alias("bytes"),
        F.xxhash64("at", "hash_a", "hash_b").alias("own_a"), F.xxhash64("hash_b", "at", "hash_a").alias("own_b"))
    rows = rows.withColumns({"key_a": F.col("own_a"), "key_b": F.col("own_b")}).checkpoint()
    hashed = running(rows, ["key_a", "key_b"], F.bit_xor, lambda a, b: a.bitwiseXOR(b), ["depth"])
    return hashed.select("conv_id", "depth", "bytes", "key_a", "key_b", F.col("key_a").bitwiseXOR(F.col("own_a")).alias("up_a"),
                         F.col("key_b").bitwiseXOR(F.col("own_b")).alias("up_b"))


def _nodes(prefixes: DataFrame, smallest: int, total: int) -> DataFrame:
    """Every node but for the root's parent: the root stands for the ``total`` conversations."""
    nodes = prefixes.groupBy("depth", "key_a", "key_b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *(F.min(x).alias(x) for x in ("bytes", "up_a", "up_b"))).checkpoint()
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key_a").alias("up_a"), F.col("key_b").alias("up_b"),
                         F.col("conv_id").alias("parent_conv_id"))
    columns = [*NODE, "parent_conv_id", "n_convs", "bytes", "key_a", "key_b"]
    first = nodes.where("depth = 1").withColumn("parent_conv_id", F.lit(smallest).cast("long"))
    deeper = nodes.where("depth > 1").join(above, ["depth", "up_a", "up_b"])
    root = prefixes.sparkSession.createDataFrame(
        [(smallest, 0, None, total, 0, 0, 0)], ", ".join(f"{x} long" for x in columns))
    return root.unionByName(first.select(*columns)).unionByName(deeper.select(*columns))


def _with_relatives(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``n_children``, the first child and the next sibling.

    Siblings stand in any fixed order: by part, then by ``conv_id``.  A node that
    a third of all others hang on is thus lined up in many tasks.
    """
    children = nodes.where("depth > 0").select(
        *NODE, "parent_conv_id", F.pmod(F.xxhash64("conv_id"), F.lit(PARTS)).alias("part"))
    part = ["parent_conv_id", "depth", "part"]
    parts = children.groupBy(*part).agg(F.min("conv_id").alias("first"), F.count("*").alias("size"))
    in_parent = Window.partitionBy("parent_conv_id", "depth").orderBy("part")
    siblings = children.join(parts.withColumn("after", F.lead("first").over(in_parent)), part).select(
        *NODE, F.coalesce(F.lead("conv_id").over(Window.partitionBy(*part).orderBy("conv_id")), "after").alias("sibling"))
    families = parts.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.min_by("first", "part").alias("child"), F.sum("size").alias("n_children"))
    return nodes.join(siblings, NODE, "left").join(families, NODE, "left").fillna(0, ["n_children"])


def _tour(nodes: DataFrame) -> DataFrame:
    """The arcs that enter (``b`` = 2 * depth) and leave (2 * depth + 1) each node, each with the next arc."""
    c, enter, leave = F.col, F.col("depth") * 2, F.col("depth") * 2 + 1

    def link(b, next_a, next_b):
        return F.struct(c("conv_id").alias("a"), b.alias("b"), next_a.alias("next_a"), next_b.alias("next_b"))

    has_child, has_sibling = c("child").isNotNull(), c("sibling").isNotNull()
    after = F.coalesce("sibling", "parent_conv_id")
    return nodes.select(F.inline(F.array(
        link(enter, F.coalesce("child", "conv_id"), F.when(has_child, enter + 2).otherwise(leave)),
        link(leave, after, F.when(has_sibling, enter).when(after.isNotNull(), enter - 1)))))


def _subtree_sums(nodes: DataFrame, placed: DataFrame) -> DataFrame:
    """``n_leaves`` and ``saved_tokens`` of each node's subtree, from running sums along the tour."""
    own = {"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("bytes")}
    values = nodes.select(F.col("conv_id").alias("a"), (F.col("depth") * 2).alias("b"), *(v.alias(k) for k, v in own.items()))
    arcs = placed.join(values, ["a", "b"], "left").fillna(0, [*own]).withColumn(
        "run", F.shiftright("position", RUN_BITS))
    runs = arcs.groupBy("run").agg(*(F.sum(x).alias(x) for x in own))
    earlier = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    before = runs.select("run", *(F.coalesce(F.sum(x).over(earlier), F.lit(0)).alias(f"{x}_before") for x in own))
    upto = Window.partitionBy("run").orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = arcs.join(before, "run").select("a", "b", *own, *((F.sum(x).over(upto) + F.col(f"{x}_before")).alias(f"{x}_sum") for x in own))
    # A node's own value is in the sum of the arc that enters it.
    return summed.groupBy(F.col("a").alias("conv_id"), F.floor(F.col("b") / 2).alias("depth")).agg(
        *((F.max(f"{x}_sum") - F.min(f"{x}_sum") + F.max(x)).alias(x) for x in own))


def _ends(prefixes: DataFrame) -> DataFrame:
    """Digest of the ids of the conversations that end at a node, by its hashes.

    Neighbouring ids are written out together first, so that a node where a third
    of all conversations end gets few long texts.
    """
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", "key_a", "key_b")).alias("end")).select("conv_id", "end.*")
    return _joined_ids(last, ["depth", "key_a", "key_b"])


def _joined_ids(rows: DataFrame, keys: list[str]) -> DataFrame:
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    parts = rows.groupBy(*keys, F.shiftright("conv_id", 16).alias("range")).agg(ids.alias("part"))
    return joined_digests(parts, keys, ["range"], ",").withColumnRenamed("sha256", "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns (``role``, ``text``) in ``turns``.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  ``conversations`` lists every ``conv_id`` where some have no turns.  A
    node is known by its smallest ``conv_id`` and its ``depth``; the root has depth 0.

    - ``n_convs``, ``n_children``: conversations that begin so; longer nodes by one turn
    - ``n_leaves``: nodes without children in its subtree, itself included
    - ``saved_tokens``: bytes of text that a cache of beginnings saves in its subtree
    - ``ends_sha256``: digest of the ids of the conversations that end there

    Order and nulls are as in ``numbered_turns``; repeated rows are turns of their
    own.  No conversations give no nodes.
    """
    spark = turns.sparkSession
    ids = turns.select(F.col("conv_id").cast("long").alias("conv_id"))
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")))
    ids = ids.where("conv_id is not null").distinct()
    smallest, total = ids.agg(F.min("conv_id"), F.count("*")).first()
    if not total:
        return spark.createDataFrame([], RESULT)
    prefixes = _prefixes(turns).checkpoint()
    nodes = _with_relatives(_nodes(prefixes, smallest, total)).checkpoint()
    placed = positions(_tour(nodes), F.struct("a", F.floor(F.col("b") / (2 * LEVELS))))
    turnless = ids.join(prefixes.select("conv_id"), "conv_id", "left_anti")
    at_root = [F.lit(0).cast("long").alias(x) for x in ("depth", "key_a", "key_b")]
    ends = _ends(prefixes).unionByName(_joined_ids(turnless.select("conv_id", *at_root), ["depth", "key_a", "key_b"]))
    return (nodes.join(_subtree_sums(nodes, placed), NODE).join(ends, ["depth", "key_a", "key_b"], "left")
            .select(*NODE, "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256")))
