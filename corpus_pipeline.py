"""From raw documents to token ids for training, in stages that each write a table.

Each stage takes the table that the one before wrote, so a stopped run has every
finished stage on disk, and returns documents of the same columns; the last one
returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finpanel.llm import anchor_dedup, byte_bpe, language_id, signature_tree, source_mix
from finpanel.session import scratch_dir
from finpanel.sources.tables import read_table

#: Columns of ``documents``.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: A document stays if its letters belong to one language with this probability, on average.  Of the
#: documents of known languages, one in a thousand falls below, mostly single words and lists.
MIN_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose text is in no language, or in none for certain; fills in a missing ``lang``."""
    found = language_id.identify(docs, COLUMNS[1:]).where(
        (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= MIN_SCORE))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id; of repeated rows one."""
    others = signature_tree.link_similar(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*COLUMNS)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out passages that an earlier document has."""
    cleaned = anchor_dedup.remove_repeats(docs, ("lang", "source"))
    return cleaned.withColumn("text", F.col("kept_text")).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*COLUMNS)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that each source has its share of the words.

    Documents that have no words left are left out.
    """
    mix = source_mix.mix_sources(docs, carry=("text", "lang", "n_chars")).where("copies > 0 and size > 0")
    return mix.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(*COLUMNS)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``token_ids`` and ``n_bytes``, the length of what these decode to."""
    return byte_bpe.encode_and_decode(docs).select(
        "doc_id", "token_ids", F.octet_length("decoded").alias("n_bytes"))


STAGES = [
    ("known_language", known_language),
    ("one_of_each_group", one_of_each_group),
    ("without_repeats", without_repeats),
    ("mixed", mixed),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of the mix made from ``documents`` in ``sf_dir``.

    Each stage's table is written to a new folder under ``spark.checkpoint.dir``.
    """
    docs, folder = read_table(spark, sf_dir, "documents"), scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
