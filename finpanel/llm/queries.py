"""Named queries over the text tables: each a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finpanel.llm import (anchor_dedup, byte_bpe, language_id, line_frequency, main_text, phrase_fingerprint,
                          signature_tree, source_mix, suffix_dedup, url_cascade, word_bpe)
from finpanel.llm.url_cascade import Rule
from finpanel.sources.tables import read_table

#: Rules on hosts and paths that go before the host list.
URL_RULES = (Rule("block", "net/"), Rule("allow", "example.net/en/"),
             Rule("block", "example.com/de/"), Rule("allow", "org/fr/"))
#: A host is listed if a part of its name, between dots and hyphens, is one of these.
LISTED_HOST_PARTS = ("adult", "ads", "bets", "casino", "pills", "spam")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, by a network that learned from two thirds of the labelled ones."""
    return language_id.identify(read_table(spark, root, "documents"))


def line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the rules on words, repeats and boilerplate lines, with their counts."""
    return line_frequency.line_quality(read_table(spark, root, "documents"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents with digests that tie down ids and decoded bytes."""
    return byte_bpe.token_digests(byte_bpe.encode_and_decode(read_table(spark, root, "documents")))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and how alike they are."""
    return phrase_fingerprint.compare_with_next(read_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document repeat an earlier one, and a digest of the rest."""
    return anchor_dedup.repeat_digests(anchor_dedup.remove_repeats(read_table(spark, root, "documents")))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """How many bytes of each document lie in strings that occur more than once, and a digest of the rest."""
    return suffix_dedup.repeat_digests(suffix_dedup.remove_repeated_bytes(read_table(spark, root, "documents")))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each page."""
    pages = read_table(spark, root, "pages")
    return main_text.extract(pages, main_text.fit(pages))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's url may be used, by rules and by the list of unwanted hosts."""
    pages = read_table(spark, root, "pages")
    hosts = pages.select(url_cascade.url_host(F.col("url")).alias("key")).distinct()
    listed = hosts.where(F.arrays_overlap(F.split("key", "[.-]"), F.array(*map(F.lit, LISTED_HOST_PARTS))))
    return url_cascade.judge_urls(pages, URL_RULES, listed)


def source_mix_plan(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    mix = source_mix.mix_sources(read_table(spark, root, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return signature_tree.link_similar(read_table(spark, root, "documents"))


def word_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents by BPE with word ends, with digests that tie down ids and decoded texts."""
    return word_bpe.token_digests(word_bpe.encode_and_decode(read_table(spark, root, "documents")))
