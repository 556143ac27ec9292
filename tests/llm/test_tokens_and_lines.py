"""Token ids against whole-text encoding, line rules against plain counts."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pytest

from finpanel.llm import byte_bpe, line_frequency

from made_up import documents, texts, words_of


@pytest.fixture(scope="module")
def encoding():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return byte_bpe._encoding(file.read())


def test_ids_are_those_of_the_whole_text_and_decode_to_it(spark, encoding):
    made = [*texts(1, 40), "x" * 150_000, "<|endoftext|> it's 12345   \n\n  end  ", "a   b　c 👩‍👩‍👧"]
    rows = {r["doc_id"]: r for r in byte_bpe.encode_and_decode(documents(spark, made)).collect()}
    for i, text in enumerate(made):
        row = rows[3 * i + 3]
        assert row["token_ids"] == encoding.encode_ordinary(text or "")
        assert row["decoded"] == (text or "").encode()


def test_long_texts_are_cut_without_changing_ids(encoding):
    text = "".join(x or "" for x in texts(2, 30))[:60_000] + "  \n x  y 's"
    for size in (1, 7, 1000):
        pieces = list(byte_bpe.safe_pieces(text, size))
        assert "".join(pieces) == text
        assert [i for x in pieces for i in encoding.encode_ordinary(x)] == encoding.encode_ordinary(text)


def normal(line: str) -> str:
    return re.sub("[0-9]", "0", line.strip(" \t\v\f\r")).translate({i: i + 32 for i in range(65, 91)})


def test_counts_and_boilerplate(spark):
    menu = "Home 12 | Shop | Contact us now or later | " + " ".join("abcdefghijklmnopqrst")
    body = ("word" + " and more words to fill a line of this kind" * 3 + " {}\n")
    made = texts(5, 60)
    made += [f"{menu.replace('12', str(i))}\nheading {i} #\n" + "".join(body.format(f"{i}-{k}" if i % 3 else "x")
             for k in range(i % 4)) for i in range(200)]
    profiles = line_frequency.remove_boilerplate(documents(spark, made, nameless=2)).collect()
    assert len(profiles) == len(made) + 5
    by_source: dict[str | None, set[str]] = defaultdict(set)
    for i, text in enumerate(made):
        by_source[(None, "a", "b", "B")[i % 4]].add(text or "")
    lines = {s: Counter(x for t in group for x in {normal(y) for y in t.split("\n") if words_of(y)})
             for s, group in by_source.items()}
    got = {r["doc_id"]: r for r in profiles}
    for i, text in enumerate(made):
        source, row, words = (None, "a", "b", "B")[i % 4], got[3 * i + 3], words_of(text)
        own = [x for x in (text or "").split("\n") if words_of(x)]
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        twice = {x for x, n in Counter(windows).items() if n > 1}
        repeated = {k + j for k, x in enumerate(windows) if x in twice for j in range(8)}
        limit = max(line_frequency.MAX_TEXTS, line_frequency.MAX_SHARE * len(by_source[source]))
        common = sum(len(words_of(x)) for x in own if lines[source][normal(x)] > limit)
        clean = text and "".join(x for x in re.findall("[^\n]*\n|[^\n]+", text)
                                 if not words_of(x) or lines[source][normal(x.rstrip("\n"))] <= limit)
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        assert row.asDict() == {
            "doc_id": 3 * i + 3, "n_words": len(words), "word_chars": sum(map(len, words)),
            "n_symbols": sum((text or "").count(x) for x in "#*$%&|<>"), "n_dup_lines": len(own) - len(set(own)),
            "n_repeat_words": len(repeated), "base_failed": failed, "n_common_words": common, "clean_text": clean,
            "kept": not failed and len(words) - common >= line_frequency.MIN_LEFT * len(words)}
    assert any(r["n_common_words"] for r in profiles)
    assert line_frequency.line_quality(documents(spark, made)).columns == [
        x for x in profiles[0].asDict() if x != "clean_text"]
    assert len({(r["base_failed"], r["kept"]) for r in profiles}) == 3


def test_kept_documents_lose_their_boilerplate_lines(spark):
    own = [" ".join(chr(0x4E00 + i) + chr(97 + k) for k in range(25)) + "\n" for i in range(100)]
    rows = line_frequency.remove_boilerplate(documents(spark, [f"Home {i % 9} | Shop\n{x}" for i, x in enumerate(own)], 0))
    assert {r["doc_id"]: (r["kept"], r["clean_text"]) for r in rows.collect()} == {
        3 * i + 3: (True, x) for i, x in enumerate(own)}


def test_empty_tables(spark):
    none = documents(spark, []).where("false")
    assert byte_bpe.token_digests(byte_bpe.encode_and_decode(none)).count() == 0
    assert line_frequency.line_quality(none).count() == 0


def test_very_long_white_space(encoding):
    for gap in (" " * 2_000_000, "\n" * 1_200_000, " \n\x85" * 10_000):
        text = f"a{gap}b's {gap}"
        ids = byte_bpe.encode_text(encoding, text)
        assert encoding.decode(ids) == text
        # The last character of a gap goes with what follows it.
        assert ids[-1] == byte_bpe.encode_text(encoding, gap)[-1]
    short = "a" + " \n" * 8_000 + "b" + " " * 12_000
    assert byte_bpe.encode_text(encoding, short + "x" * byte_bpe.LONG_TEXT) == encoding.encode_ordinary(
        short + "x" * byte_bpe.LONG_TEXT)


def test_boilerplate_alone_rejects_documents(spark):
    """In the given documents, some have too few words outside lines that many texts of their source share."""
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet"))
    rows = line_frequency.line_quality(docs).where("not base_failed")
    assert 0 < rows.where("not kept").count() < 0.01 * rows.count()
