"""The two recurrent networks: held-out accuracy, pages of known main text, and odd rows."""

from __future__ import annotations

import html
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from finpanel.llm import language_id, main_text, recurrent
from finpanel.llm.html_blocks import text_blocks
from finpanel.sources.tables import read_table

from made_up import documents


def test_languages_of_held_out_documents(spark, data_dir):
    docs = read_table(spark, f"{data_dir}/sf0.01", "documents")
    found = language_id.identify(docs, ("lang",)).where("lang is not null").toPandas()
    held = found[found.held_out]
    assert len(held) > 200
    assert (held.lang == held.lang_pred).mean() > 0.97
    assert found.score.between(0, 1).all()


def test_texts_without_letters_have_no_language(spark):
    texts = [None, "", "123 ... !", "×÷ 5", "the words of one language", "x" * 300_000]
    docs = documents(spark, texts).withColumn("lang", F.when(F.length("text") > 8, F.lit("en")))
    network, labels = language_id.fit(docs)
    assert labels == ["en"]
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language_id.predict(docs, network, labels).collect()}
    assert got == {3: ("und", 0), 6: ("und", 0), 9: ("und", 0), 12: ("und", 0), 15: ("en", 1), 18: ("en", 1)}
    unlabelled = language_id.identify(documents(spark, texts, nameless=1), ("text", "pack"))
    assert {(r["lang_pred"], r["held_out"] is None, r["pack"]) for r in unlabelled.collect()} == {("und", False, 1)}
    assert language_id.identify(docs.where("false")).count() == 0


def test_sample_is_bounded_and_has_each_text_once(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(language_id, "train", lambda values, *_: sizes.append(len(values)))
    rows = [("same text", "a")] * 300 + [(f"text {i}", "a") for i in range(100)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    for most in (500, 60):
        monkeypatch.setattr(language_id, "SAMPLE_DOCS", most)
        language_id.fit(docs)
    assert sizes == [101, 60]


def test_gradient_is_that_of_small_changes():
    rng = np.random.default_rng(1)
    net = recurrent.new_network(3, 2, rng)
    net = recurrent.Network(*(recurrent.Direction(*(x.astype(np.float64) for x in d)) for d in net[:2]),
                            *(x.astype(np.float64) for x in net[2:]))
    values, labels, weight = rng.integers(0, 256, (6, 4)), np.array([0, 1, 1, 0]), np.ones((6, 4))

    def loss() -> float:
        states = np.concatenate([recurrent._run(net.forward, values)[0],
                                 recurrent._run(net.backward, values[::-1])[0][::-1]], 2)
        scores = states @ net.output + net.bias
        odds = scores - np.log(np.exp(scores).sum(2, keepdims=True))
        return -odds[:, np.arange(4), labels].mean()

    found = recurrent._step_gradient(net, values, labels, weight)
    for weights, slopes in zip(recurrent._arrays(net), recurrent._arrays(found)):
        at = np.unravel_index(np.abs(slopes).argmax(), slopes.shape)
        before = weights[at]
        weights[at] = before + 1e-3
        up = loss()
        weights[at] = before - 1e-3
        assert (up - loss()) / 2e-3 == pytest.approx(slopes[at], rel=0.02)
        weights[at] = before


LAYOUTS = (
    "<nav><ul><li><a href='/'>{menu}</a></li></ul></nav><article><h1>{a}</h1><p>{b}</p></article><footer>{c}</footer>",
    "<div class=header>{menu}</div><div id='content'><h2>{a}</h2><p>{b}<br></div><div class='comments'><p>{c}</p></div>",
    "<body><main><p>{a}<p>{b}</main><aside class='sidebar'><h3>{menu}</h3><p>{c}</p></aside>",
    "<div class='cookie-notice'><p>{c}</p></div><div class='article-body'><p>{a}</p><blockquote>{b}</blockquote></div>"
    "<form><label>{menu}</label><input></form><script>var x = '<p>no</p>';</script>")


def test_main_text_of_pages(spark, data_dir):
    """Layouts that were made up for this test, filled with invented text of the page table."""
    pages = read_table(spark, f"{data_dir}/sf0.01", "pages")
    network = main_text.fit(pages)
    rng = random.Random(4)
    words = [w for w in html.unescape(" ".join(r[0] for r in pages.select(F.regexp_extract("html", "(?s)<p>([^<]+)", 1))
                                               .limit(50).collect())).split() if "<" not in w]

    def some(low: int, high: int) -> str:
        return " ".join(rng.choice(words) for _ in range(rng.randint(low, high)))

    made = []
    for number in range(200):
        parts = {"menu": some(1, 3), "a": some(4, 20) + " &amp;", "b": some(15, 90) + ".", "c": some(5, 25) + "."}
        made.append((number, "u", LAYOUTS[number % 4].format(**{k: html.escape(v) if k != "a" else v.replace("& ", "") for k, v in parts.items()}),
                     html.unescape(parts["a"].replace("& ", "")) + "\n\n" + parts["b"]))
    table = spark.createDataFrame(made, "page_id long, url string, html string, text string")
    got = {r["page_id"]: r for r in main_text.extract(table, network).collect()}
    right = [got[n]["text"] == text for n, _, _, text in made]
    assert np.mean(right) > 0.95
    assert all(r["n_chars"] == len(r["text"]) for r in got.values())


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "u", ""), (2, "u", ""), (3, "u", "<"), (None, "u", "<article><p>" + "some words " * 40_000),
            (4, "u", "<div>" * 5000 + "deep"), (5, "u", "<p>unclosed <a href='x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = main_text.extract(pages, main_text.fit(pages)).collect()
    assert sorted((r["page_id"] or 0) for r in found) == [0, 1, 2, 2, 3, 4, 5]
    assert {r["page_id"]: r["text"] for r in found}[1] == ""
    none = pages.where("false")
    assert main_text.extract(none, main_text.fit(none)).count() == 0


def test_unclosed_tags_take_linear_time():
    start = time.monotonic()
    for part in ("<a <b ", "<div></x>", "<p class='a\">", "<!-- <i ", "x<"):
        text_blocks("<p>Begin</p>" + part * (1_000_000 // len(part)))
    assert time.monotonic() - start < 20
    assert [x.text for x in text_blocks("<p>One <b two")] == ["One <b two"]
    assert [x.text for x in text_blocks("<p>One <b <!-- two")] == ["One <b"]
    assert [x.text for x in text_blocks("<div><ul><li>a<li>b</div>c<script>d")] == ["a", "b", "c"]
