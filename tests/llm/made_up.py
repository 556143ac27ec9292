"""Small tables of invented documents with odd rows among them."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Column names beside those of documents that operators use inside.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "pack int, size string, key string, carried int, component string")


def texts(seed: int, count: int = 90) -> list[str | None]:
    """Invented texts: some share passages or are copies; null, empty, blank, short and very long ones."""
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in ("ka", "lo", "mé", "Nu", "pß") for b in ("ra", "te", "中", "x", ",", "s.")]

    def prose(size: int) -> str:
        return "".join(rng.choice(words) + rng.choice((" ", " ", " ", "\n", "\t ", "  ")) for _ in range(size))

    shared = [prose(60) for _ in range(3)]
    made: list[str | None] = [None, "", " \n\t ", "one", "two words", prose(30_000), "a\x0bb\x0cc\x85d " * 30]
    while len(made) < count:
        kind = rng.random()
        if kind < 0.2 and len(made) > 10:
            copy = rng.choice(made[7:]).split(" ")
            copy[rng.randrange(len(copy))] = "changed"
            made.append(" ".join(copy))
        elif kind < 0.3 and len(made) > 10:
            made.append(rng.choice(made[7:]))
        elif kind < 0.6:
            made.append(prose(rng.randint(0, 40)) + rng.choice(shared) + prose(rng.randint(0, 40)))
        else:
            made.append(prose(rng.randint(1, 200)))
    rng.shuffle(made)
    return made


def documents(spark: SparkSession, values: list[str | None], repeat: int = 3, nameless: int = 0) -> DataFrame:
    """One row per text with ids 3, 6, 9 ..., in three sources and none; the first ``repeat`` rows come
    twice and further ``nameless`` rows have no id."""
    rows = [(3 * i + 3, text, None, (None, "a", "b", "B")[i % 4], 0, 1, "big", "k", 5, "c")
            for i, text in enumerate(values)]
    rows += rows[:repeat] + [(None, *row[1:]) for row in rows[:nameless]]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def words_of(text: str | None) -> list[str]:
    return WORD.findall(text or "")
