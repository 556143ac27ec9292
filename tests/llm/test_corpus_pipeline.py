"""The stages in a row on a small table."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline

from made_up import documents, texts


def stages(spark, docs, folder):
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, "").write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        yield name, docs


def test_each_stage_works_on_what_the_one_before_kept(spark, tmp_path):
    made = [*(x for x in texts(8, 60) if len(x or "") < 9000), "a copy of the same words " * 5, "A copy of the same words " * 5, "123"]
    docs = documents(spark, made, nameless=1).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "en"))
    got = dict(stages(spark, docs, tmp_path))
    assert all(got[name].columns == list(corpus_pipeline.COLUMNS) for name in list(got)[:-1])
    letters = docs.where(F.col("text").rlike(r"\p{L}"))
    assert got["known_language"].count() == letters.count()
    single = got["one_of_each_group"]
    assert single.count() == single.select("doc_id", "text").distinct().count() < letters.count()
    assert single.where(F.col("doc_id") == 3 * len(made) - 3).count() == 0
    cleaned = got["without_repeats"]
    assert cleaned.count() == single.count()
    assert cleaned.where("n_chars != length(text)").count() == 0
    total = cleaned.agg(F.sum(F.length("text"))).first()[0]
    assert 1.2 * total < got["mixed"].agg(F.sum(F.length("text"))).first()[0] < 1.8 * total
    assert got["token_ids"].count() == got["mixed"].count()


def test_empty_table(spark, tmp_path):
    assert [x.count() for _, x in stages(spark, documents(spark, []).where("false"), tmp_path)] == [0] * 5


def test_uncertain_languages_and_emptied_texts_go(spark, monkeypatch):
    """Made-up scores stand for the network's; a text without words is in no mix."""
    rows = [(i, text, None, "a", 5) for i, text in enumerate(["one two", "", " \n", "three four"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    scored = docs.withColumns({"lang_pred": F.lit("en"), "score": F.when(F.col("doc_id") == 3, 0.4).otherwise(0.9)})
    monkeypatch.setattr(corpus_pipeline.language_id, "identify", lambda docs, carry: scored)
    assert {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {0, 1, 2}
    assert {r["doc_id"] for r in corpus_pipeline.mixed(spark, docs, "").collect()} == {0, 3}
