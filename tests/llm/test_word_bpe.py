"""Ids and decoded texts of BPE with word ends against the tokenizers library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from finpanel.llm import word_bpe
from finpanel.llm.word_lexicon import LONGEST, compile_lexicon

from made_up import documents, texts

#: Characters and strings that the split pattern, case or composition treat in their own way.
ODD = ["'", "s", "S", "t", "re", "LL", "ve", "d", " ", "\n", "1", "२", "é", "é", "İ", "Σ", "̸", "<|endoftext|>",
       "<|startoftext|>", "<|", "中", "👩‍👩‍👧", "!?", "the", "ẞ", "\x1c", "\x85", "​", "H̱", "가", "\U0010ffff"]


@pytest.fixture(scope="module")
def library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return word_bpe.vocabulary(file.read()).tokenizer


@pytest.mark.parametrize("size", [0, 100])
def test_ids_are_those_of_the_library(spark, library, monkeypatch, size):
    """With hardly any known word and with some; long texts are cut."""
    monkeypatch.setattr(word_bpe, "TOGETHER", 5000)
    rng = random.Random(3)
    made = texts(1, 40) + ["".join(rng.choice(ODD) for _ in range(rng.randint(0, 30))) for _ in range(300)]
    rows = word_bpe.encode_and_decode(documents(spark, made), lexicon_words=size).collect()
    assert len(rows) == len(made) + 3
    for row in rows:
        ids = library.encode(made[row["doc_id"] // 3 - 1] or "", add_special_tokens=False).ids
        assert row["token_ids"] == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_lexicon_finds_its_words_only():
    rng = random.Random(1)
    entries = {bytes(rng.choice(b"abcde\xc3") for _ in range(rng.randint(1, 7))): [rng.randrange(9)] * rng.randint(1, 3)
               for _ in range(5000)}
    asked = [*entries, b"", b"a" * (LONGEST + 1), *(bytes(rng.choice(b"abcdef\xff") for _ in range(6)) for _ in range(5000))]
    ends = np.cumsum([len(x) for x in asked])
    lexicon = compile_lexicon(entries)
    found = lexicon.find(np.frombuffer(b"".join(asked), np.uint8), ends - [len(x) for x in asked], ends)
    for word, n in zip(asked, found):
        assert (n >= 0) == (word in entries)
        assert n < 0 or lexicon.ids[lexicon.first[n]:lexicon.first[n + 1]].tolist() == entries[word]
    # A common end is stored once.
    assert len(compile_lexicon({b"walking": [1], b"talking": [2], b"king": [3]}).base) == 8


def test_empty_table(spark):
    assert word_bpe.token_digests(word_bpe.encode_and_decode(documents(spark, []).where("false"))).count() == 0
