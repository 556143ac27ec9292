"""The cheapest edits that give conversations a sound structure.

A sound conversation has no turns, or user and assistant take turns, user first
and assistant last, after a system turn if any.  What a turn costs depends only
on its role, its fault and the turns after it.  So each conversation is written
as a signature of one letter per turn, and the signatures form an automaton that
shares their ends: a node stands for one ending, and knows for each place in the
structure what the ending costs at least and which edit comes first.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finpanel.llm.ordered_digest import joined_digests
from finpanel.llm.prefix_trie import EMPTY_SHA256
from finpanel.llm.turns import numbered_turns

#: What edits cost, and a truncated turn that stays.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
#: A place in the structure: at the start, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Role letters (others are o) of sound, truncated, and blank or repeated turns.
SOUND, CUT, LOST = "suao", "SUAO", "1234"

_SPACE = r"[\x20\x09-\x0D]"
_NEXT = (USER, USER, ASSISTANT, USER)
_KEPT = {"s": (SYSTEM, None, None, None), "u": (USER, USER, None, USER), "a": (None, None, ASSISTANT, None), "o": (None,) * 4}
_EDITED = "array<struct<at: long, role: string>>"


class Choice(NamedTuple):
    """The edit to make first, by cost and then by letter, and the place after it."""

    cost: float
    edit: str
    place: int


def _with_inserts(choices: list[Choice]) -> tuple[Choice, ...]:
    """A new turn may come first: it leads from a place to the next one before the same ending."""
    def inserted(place: int, options: list[Choice]) -> Choice:
        after = _NEXT[place]
        return min(choices[place], Choice(INSERT + options[after].cost, "I", after))

    user, assistant = inserted(USER, choices), inserted(ASSISTANT, choices)
    options = [*choices[:2], user, assistant]
    return inserted(START, options), inserted(SYSTEM, options), user, assistant


#: The node of the empty ending: complete at the start and after assistant.
END = _with_inserts([Choice(0 if p in (START, ASSISTANT) else float("inf"), "", p) for p in range(4)])


def ending(letter: str, rest: tuple[Choice, ...]) -> tuple[Choice, ...]:
    """The node of the ending that starts with ``letter`` and goes on as ``rest``."""
    choices = []
    for place in range(4):
        options = [Choice(DELETE + rest[place].cost, "D", place)]
        if letter != "x":
            left = TRUNCATED if letter in CUT else 0
            kept, other = _KEPT[letter.lower()][place], _NEXT[place]
            options.append(Choice(REROLE + left + rest[other].cost, "R", other))
            if kept is not None:
                options.append(Choice(left + rest[kept].cost, "K", kept))
        choices.append(min(options))
    return _with_inserts(choices)


def _read_off(nodes: list[tuple[Choice, ...]]) -> tuple[int, str, list[dict]]:
    """Cost, edits and turns of the conversation whose longest ending is the last of ``nodes``."""
    place, left, audit, turns = START, len(nodes) - 1, [], []
    cost = int(nodes[left][place].cost)
    while edit := nodes[left][place].edit:
        place = nodes[left][place].place
        if edit != "D":
            turns.append({"at": None if edit == "I" else len(nodes) - left,
                          "role": None if edit == "K" else ROLES["a" if place == ASSISTANT else "u"]})
        left -= edit != "I"
        audit.append(edit)
    return cost, "".join(audit), turns


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signatures come sorted from their ends, so a node is made once and dropped when its ending is through."""
    nodes, before = [END], ""
    for batch in batches:
        found = []
        for signature in batch["backwards"].to_pylist():
            shared = len(os.path.commonprefix([before, signature]))
            del nodes[shared + 1:]
            for letter in signature[shared:]:
                nodes.append(ending(letter, nodes[-1]))
            found.append(_read_off(nodes))
            before = signature
        cost, audit, turns = zip(*found) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], pa.array(cost, pa.int64()), pa.array(audit, pa.string()),
             pa.array(turns, pa.list_(pa.struct([("at", pa.int64()), ("role", pa.string())])))],
            ["conv_id", "cost", "audit", "turns"])


def _letters(rows: DataFrame) -> DataFrame:
    """``rows`` with the ``fault`` of each turn and its ``letter``; the first fault counts."""
    turn = ["conv_id", "hash_a", "hash_b"]
    first = rows.groupBy(*turn).agg(F.min("at").alias("first"))
    last = F.regexp_extract("text", rf"(?s)([^\x20\x09-\x0D]){_SPACE}*\z", 1)
    fault = (F.when(last == "", "blank").when(F.col("at") > F.col("first"), "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated"))
    role = F.greatest(F.instr(F.lit(SOUND[:3]), F.substring("role", 1, 1)), F.lit(0))
    role = F.when((F.col("role") == "") | (role == 0), 4).otherwise(role)
    known = F.when(F.col("fault").isNull(), F.lit(SOUND)).when(F.col("fault") == "truncated", F.lit(CUT)).otherwise(F.lit(LOST))
    return rows.join(first, turn).withColumn("fault", fault).withColumn("letter", F.substring(known, role, F.lit(1)))


def _pairs(roles: Column, pair: str) -> Column:
    return F.length(roles) - F.length(F.replace(roles, F.lit(pair), F.lit(pair[0])))


def _signatures(rows: DataFrame) -> DataFrame:
    """Per conversation its faults, gaps and letters; a stretch of turns is put together before it meets the others."""
    letters = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "letter"))), lambda x: x["letter"]), "")
    faults = ("blank", "duplicate", "truncated")
    spans = rows.groupBy("conv_id", "span").agg(
        letters.alias("letters"), F.min("turn").alias("low"), F.max("turn").alias("high"), F.count_distinct("turn").alias("turns"),
        *(F.count_if(F.col("fault") == x).alias(x) for x in faults))
    whole = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("span", "letters"))), lambda x: x["letters"]), "")
    roles = F.translate("letters", SOUND + CUT + LOST, SOUND * 3)
    return spans.groupBy("conv_id").agg(
        whole.alias("letters"), F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"),
        *(F.sum(x).alias(x) for x in faults)).withColumn(
        "illegal", (F.length("letters") - 1 - _pairs(roles, "su") - _pairs(roles, "ua") - _pairs(roles, "au")).cast("long"))


class Repair(NamedTuple):
    """``report`` has a row per conversation, ``turns`` the rows of the repaired ones."""

    report: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame) -> Repair:
    """Finds faults in conversations and repairs their structure at the least cost.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored, order and nulls are as in ``numbered_turns``.  A turn is blank, else a
    duplicate of an earlier one in role and text, else truncated if it doesn't end
    in ``.``, ``!`` or ``?``.  Edits are Keep, Rerole (to user or assistant),
    Delete (a must for blank turns and duplicates) and Insert (an empty turn).

    - ``report``: ``conv_id``, ``gaps`` (missing turn numbers), ``blank``,
      ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles may not
      follow each other), ``cost`` and ``audit``, the initials of the edits; of
      equally cheap ones the first by letters
    - ``turns``: ``conv_id``, ``at`` (from 0), ``role`` and ``text``

    Conversations are dealt out by their endings, and equal ones by ``conv_id``.  A
    conversation travels as one letter per turn.
    """
    rows = _letters(numbered_turns(turns))
    signatures = _signatures(rows).withColumn(
        "backwards", F.reverse(F.translate("letters", LOST, "x" * len(LOST)))).checkpoint()
    dealt = signatures.select("conv_id", "backwards").repartitionByRange("backwards", "conv_id").sortWithinPartitions(
        "backwards", "conv_id")
    repairs = dealt.mapInArrow(_repairs, f"conv_id long, cost long, audit string, turns {_EDITED}").checkpoint()
    report = signatures.join(repairs, "conv_id").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    edited = repairs.select("conv_id", F.posexplode("turns").alias("place", "edit")).select(
        "conv_id", "place", "edit.at", F.col("edit.role").alias("new_role"))
    # An inserted turn has no row of its own: its place keeps such rows apart when they are dealt out.
    edited = edited.withColumn("at", F.coalesce("at", -F.col("place") - 1))
    repaired = edited.join(rows.select("conv_id", "at", "role", "text"), ["conv_id", "at"], "left").select(
        "conv_id", F.col("place").alias("at"), F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return Repair(report, repaired)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report on every ``conv_id`` of ``conversations``, with a digest of its repaired turns.

    ``repaired_sha256`` covers ``role:text`` of all turns, joined by line breaks.  A
    conversation without turns has no faults, costs nothing and stays empty.
    """
    repair = repair_conversations(turns)
    parts = repair.turns.select("conv_id", "at", F.concat_ws(":", "role", "text").alias("part"))
    digests = joined_digests(parts, ["conv_id"], ["at"], "\n").withColumnRenamed("sha256", "repaired_sha256")
    ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    return ids.join(repair.report, "conv_id", "left").join(digests, "conv_id", "left").fillna(0).fillna(
        {"audit": "", "repaired_sha256": EMPTY_SHA256})
