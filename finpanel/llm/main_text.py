"""The main text of web pages, by a recurrent network that labels every block.

The network reads a page's blocks in both directions, so what stands around a
block counts as much as the block: its path of elements, its words and its links.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpanel.llm import block_network
from finpanel.llm.block_network import Blocks, Network
from finpanel.llm.html_blocks import PATH_SLOTS, Block, text_blocks
from finpanel.llm.page_layouts import MAIN_MARK, made_up_page
from finpanel.llm.texts import split_words, text_slices, word_hashes

#: Real pages whose text fills the made-up ones (so much of each), and made-up pages to learn from.
SAMPLE_PAGES, SAMPLE_CHARS, MADE_UP_PAGES = 100, 20_000, 1600
WORD_SLOTS = 2048
#: Pages that the network reads at once.
BATCH_PAGES = 64


def _arranged(pages: list[list[Block]]) -> Blocks:
    """The features of several pages' blocks, padded to the longest page."""
    steps, width = max(map(len, pages)), len(pages)
    order = [(step, page) for step in range(steps) for page in range(width) if step < len(pages[page])]
    blocks = [pages[page][step] for step, page in order]
    place = np.array([step * width + page for step, page in order])
    measures = np.zeros((steps * width, 3), np.float32)
    measures[place, 0] = np.log1p([len(x.text) for x in blocks]) / 5
    measures[place, 1] = [x.linked for x in blocks]
    measures[place, 2] = [x.text[-1] in ".!?…:;" for x in blocks]
    present = np.zeros(steps * width, np.float32)
    present[place] = 1
    words = split_words(pa.array([x.text for x in blocks], pa.large_string()), lower=True)
    return Blocks(measures.reshape(steps, width, 3), present.reshape(steps, width),
                  np.repeat(place, [len(x.path) for x in blocks]),
                  np.array([slot for x in blocks for slot in sorted(x.path)], np.int64),
                  place[words.text_of()], (word_hashes(words) % np.uint64(WORD_SLOTS)).astype(np.int64))


def fit(pages: DataFrame) -> Network:
    """A network that learned from made-up layouts with text from a bounded sample of ``pages``."""
    known = pages.where("html is not null").withColumn("pick", F.xxhash64("html"))
    picks = [row["pick"] for row in known.select("pick").distinct().orderBy("pick").limit(SAMPLE_PAGES).collect()]
    sample = sorted(known.where(F.col("pick").isin(picks)).select(
        "pick", F.substring("html", 1, SAMPLE_CHARS).alias("html")).dropDuplicates(["pick"]).collect())
    texts = [x.text for row in sample for x in text_blocks(row["html"])] or ["text"]
    rng = random.Random(11)
    batches = []
    made = sorted((text_blocks(made_up_page(texts, rng)) for _ in range(MADE_UP_PAGES)), key=len)
    for start in range(0, len(made), BATCH_PAGES):
        part = made[start:start + BATCH_PAGES]
        labels = np.zeros((max(map(len, part)), len(part)), np.float32)
        for page, blocks in enumerate(part):
            labels[:len(blocks), page] = [x.text.startswith(MAIN_MARK) for x in blocks]
        clean = [[x._replace(text=x.text.removeprefix(MAIN_MARK) or "-") for x in blocks] for blocks in part]
        batches.append((_arranged(clean), labels))
    return block_network.train(batches, PATH_SLOTS, WORD_SLOTS)


def _main_texts(pages: list[str], network: Network) -> list[str]:
    blocks = [text_blocks(page) for page in pages]
    out = [""] * len(pages)
    order = sorted((i for i, x in enumerate(blocks) if x), key=lambda i: len(blocks[i]))
    start = 0
    while start < len(order):
        # Few long pages at a time: padding and memory follow the longest.
        stop = start + 1
        while stop < len(order) and stop - start < BATCH_PAGES and (stop - start) * len(blocks[order[stop]]) < 20_000:
            stop += 1
        part = order[start:stop]
        found = block_network.scores(network, _arranged([blocks[i] for i in part])) > 0
        for column, i in enumerate(part):
            out[i] = "\n\n".join(x.text for x, main in zip(blocks[i], found[:, column]) if main)
        start = stop
    return out


def extract(pages: DataFrame, network: Network) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points of the text) of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    Blocks of main text are joined by an empty line.  A page that is null, empty
    or without main text has an empty text.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 4 << 20):
            texts = _main_texts([x or "" for x in batch["text"].to_pylist()], network)
            yield pa.RecordBatch.from_pydict({
                "page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string()),
                "n_chars": pa.array([len(x) for x in texts], pa.int64())})

    kinds = {f.name: f.dataType.simpleString() for f in pages.schema.fields}
    return pages.select("page_id", "url", F.col("html").cast("string").alias("text")).mapInArrow(
        rows, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")
