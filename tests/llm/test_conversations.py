"""Shared beginnings and structure repair of made-up conversations against plain Python."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from finpanel.llm import list_ranking, prefix_trie, structure_repair, turns

SCHEMA = "conv_id long, turn int, role string, text string, at int, span string, letter int"
WORDS = re.compile(r"[^\x20\x09-\x0D]")


def table(spark, conversations):
    """The turns of each conversation with gaps between their numbers, and columns that operators use inside."""
    rows = [(c, 7 * i, role, text, 1, "s", 2) for c, own in conversations.items() for i, (role, text) in enumerate(own)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def ids(spark, conversations):
    return spark.createDataFrame([(c,) for c in conversations], "conv_id long")


@pytest.fixture(scope="module")
def made_up():
    """Invented turns: conversations that start like others, empty and long ones."""
    rng, made = random.Random(4), {}
    for _ in range(150):
        begun = rng.choice(list(made.values())) if made and rng.random() < 0.7 else []
        own = [(rng.choice("ua"), rng.choice(["x", "héy", "", "z"])) for _ in range(rng.choice([0, 1, 2, 5, 40]))]
        made[rng.randrange(-50, 10**6)] = begun[:rng.randint(0, len(begun))] + own
    return made


def plain_trie(conversations):
    members, children, found = defaultdict(list), defaultdict(list), {}
    for c, own in conversations.items():
        for depth in range(len(own) + 1):
            members[tuple(own[:depth])].append(c)
    for start in members:
        if start:
            children[start[:-1]].append(start)
    for start in sorted(members, key=len, reverse=True):
        below = [found[x] for x in children[start]]
        saved = (len(members[start]) - 1) * len(start[-1][1].encode()) if start else 0
        ends = ",".join(str(c) for c in sorted(members[start]) if len(conversations[c]) == len(start))
        found[start] = (min(members[start]), len(start), min(members[start[:-1]]) if start else None, len(members[start]),
                        len(below), sum(x[5] for x in below) or 1, saved + sum(x[6] for x in below),
                        hashlib.sha256(ends.encode()).hexdigest())
    return set(found.values())


@pytest.mark.parametrize("last", [60_000, 100])
def test_trie(spark, made_up, monkeypatch, last):
    """Also with a tour that takes several passes to rank, and stretches of a few turns."""
    monkeypatch.setattr(prefix_trie, "positions", lambda links, near: list_ranking.positions(links, near, 200, last))
    monkeypatch.setattr(turns, "SPAN", 7 * last)
    got = prefix_trie.prefix_trie(table(spark, made_up), ids(spark, made_up)).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_trie(made_up)


def test_positions_of_any_list(spark):
    order = random.Random(1).sample(range(-500, 500), 700)
    rows = [(a, abs(a) % 3, b, None if b is None else abs(b) % 3) for a, b in zip(order, [*order[1:], None])]
    links = spark.createDataFrame(rows, "a long, b long, next_a long, next_b long")
    got = list_ranking.positions(links, F.col("b"), block=50, last=60).collect()
    assert {r["a"]: r["position"] for r in got} == {a: i for i, a in enumerate(order)}


def cheapest(rows):
    """Cost, edits and turns by a search over all edits."""
    after, places = {0: 2, 1: 2, 2: 3, 3: 2}, {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
    heap, seen = [(0, "", 0, 0, ())], set()
    while True:
        cost, edits, i, place, out = heapq.heappop(heap)
        if i == len(rows) and place in (0, 3):
            return cost, edits, out
        if (i, place) in seen:
            continue
        seen.add((i, place))
        new = "assistant" if after[place] == 3 else "user"
        heapq.heappush(heap, (cost + 5, edits + "I", i, after[place], (*out, (new, ""))))
        if i < len(rows):
            role, text, fault = rows[i]
            heapq.heappush(heap, (cost + 2, edits + "D", i + 1, place, out))
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                heapq.heappush(heap, (cost + 1 + more, edits + "R", i + 1, after[place], (*out, (new, text))))
                if (kept := places.get(role[:1], {}).get(place)) is not None:
                    heapq.heappush(heap, (cost + more, edits + "K", i + 1, kept, (*out, (role, text))))


def plain_repair(own):
    rows, seen = [], set()
    for role, text in own:
        marks = WORDS.findall(text)
        fault = "blank" if not marks else "duplicate" if (role, text) in seen else "truncated" if marks[-1] not in ".!?" else None
        rows.append((role, text, fault))
        seen.add((role, text))
    faults = [x[2] for x in rows]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, edits, out = cheapest(rows)
    digest = hashlib.sha256("\n".join(map(":".join, out)).encode()).hexdigest()
    gaps = 6 * (len(own) - 1) if own else 0
    return gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, edits, digest


def test_repair(spark):
    """Invented turns with every role and fault, in all short orders and some long ones."""
    rng = random.Random(9)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    made = {c: [(rng.choice(roles), rng.choice(["Yes.", "No!", f"{rng.random()}?", "cut", "so. \n", " \t", "", "ü"]))
                for _ in range(rng.choice([0, 1, 2, 3, 4, 5, 6, 60]))] for c in range(500)}
    made |= {c: made[c % 7] for c in range(500, 600)}
    got = {r["conv_id"]: tuple(r)[1:] for r in structure_repair.repair_report(table(spark, made), ids(spark, made)).collect()}
    assert got == {c: plain_repair(own) for c, own in made.items()}


def test_nulls_repeats_and_empty_tables(spark):
    odd = spark.createDataFrame([(1, None, None, "Hi."), (1, 2, "user", None), (1, 2, "user", None), (None, 1, "user", "x"),
                                 (2, 1, "user", "Hi.")], "conv_id long, turn int, role string, text string")
    rows = {(r["conv_id"], r["depth"]): r for r in prefix_trie.prefix_trie(odd).collect()}
    assert {k: r["n_convs"] for k, r in rows.items()} == {(1, 0): 2, (1, 1): 1, (1, 2): 1, (1, 3): 1, (2, 1): 1}
    report = {r["conv_id"]: r for r in structure_repair.repair_report(odd, odd).collect()}
    assert {k: (r["gaps"], r["blank"], r["audit"]) for k, r in report.items()} == {1: (0, 2, "DDD"), 2: (0, 0, "D")}
    none = odd.where("false")
    assert prefix_trie.prefix_trie(none).count() == structure_repair.repair_report(none, none).count() == 0
