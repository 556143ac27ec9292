"""Linked documents against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from finpanel.llm import components as components_module
from finpanel.llm import signature_tree

from made_up import documents, texts, words_of

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = words_of((text or "").translate(_LOWER))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(made: list[str | None]) -> dict[int, tuple[int, int, int]]:
    sets = [shingles(x) for x in made]
    low, links = list(range(len(made))), [0] * len(made)

    def root(i: int) -> int:
        while low[i] != i:
            i = low[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                x, y = sorted((root(i), root(j)))
                low[y] = x
                links[i] += 1
                links[j] += 1
    return {3 * i + 3: (len(x), 3 * root(i) + 3, links[i]) for i, x in enumerate(sets)}


def found(spark, made: list[str | None]) -> dict[int, tuple[int, int, int]]:
    rows = signature_tree.link_similar(documents(spark, made)).collect()
    assert len(rows) == len(made) + 3
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["n_links"]) for r in rows}


@pytest.mark.parametrize("seed", [1, 2])
def test_components_are_those_of_all_pairs(spark, seed):
    made = texts(seed)
    assert found(spark, made) == components(made)


def test_chains_and_families_beyond_one_block(spark, monkeypatch):
    """Each text differs from the next by a few words, so links lead far."""
    monkeypatch.setattr(signature_tree, "BLOCK_ROWS", 8)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    made = []
    for i in range(70):
        words[rng.randrange(60)] = f"n{i}"
        made.append(" ".join(words))
    rng.shuffle(made)
    assert found(spark, made) == components(made)


def test_large_family_of_many_sizes(spark, monkeypatch):
    """Texts that begin alike and end sooner or later link only with those of similar length."""
    monkeypatch.setattr(signature_tree, "BLOCK_ROWS", 4)
    monkeypatch.setattr(components_module, "TASK_ROWS", 20)
    words = [f"w{i}" for i in range(200)]
    made = [" ".join(words[:n]) for n in (*range(5, 12), *range(12, 60, 2), *range(60, 200, 9))]
    random.Random(3).shuffle(made)
    assert found(spark, made) == components(made)


def test_every_link_counts_also_between_connected_documents(spark):
    """Three texts that are all alike have three links, and a copy adds one for each of them."""
    words = [f"w{i}" for i in range(100)]
    made = [" ".join([*words, f"end{i}"]) for i in range(3)]
    assert [x[2] for x in found(spark, made).values()] == [2, 2, 2]
    assert [x[2] for x in found(spark, [*made, made[0]]).values()] == [3, 3, 3, 3]


def test_rows_without_id_link_with_nothing(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = signature_tree.link_similar(documents(spark, [text, text], 0, nameless=1)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in rows) == [(0, None), (3, 3), (6, 3)]


def test_empty_table(spark):
    assert signature_tree.link_similar(documents(spark, []).where("false")).count() == 0
