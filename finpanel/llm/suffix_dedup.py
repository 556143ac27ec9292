"""Remove byte strings that occur more than once, with suffix arrays.

Equal strings of 200 bytes have the same lowest 16-byte gram (by hash) at the same
place.  Each text is cut into segments of neighbouring windows with one lowest
gram, and the segments of a gram that occurs more than once meet in one task.
There the 16-byte blocks in line with the gram are the symbols of a string, whose
suffix array brings equal runs of blocks together; the few bytes around a run
settle each window exactly.  Equal segments are sent and sorted once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpanel.llm import packs
from finpanel.llm.suffix_array import suffix_array
from finpanel.llm.texts import gram_hashes, mixed, span_hashes, text_bytes

LENGTH = 200
GRAM = 16
#: Places in a window where its lowest gram may start.
REACH = LENGTH - GRAM + 1
#: Whole blocks that lie in a window behind any first one.
BLOCKS = REACH // GRAM
#: Symbols of one suffix array, unless a single gram needs more.
SYMBOLS = 20_000
#: Windows that a task compares at once, unless a single gram needs more.
WINDOWS = 1 << 19
_ANSWER = -(-REACH // 8)
_SLICE = 1 << 18
_SHIPPED = np.dtype([("key", np.uint64), ("content", np.uint64), ("count", np.int64), ("lead", np.int64),
                     ("weight", np.int64)])


class Segments(NamedTuple):
    """Runs of windows with the same lowest gram: its hash, the first window's place, how many
    windows, and how far behind the first window's start the gram is."""

    keys: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    leads: np.ndarray

    def ends(self) -> np.ndarray:
        return self.starts + self.counts + LENGTH - 1


def _lowest_grams(data: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, ...]:
    grams = gram_hashes(data, GRAM)
    order = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    padded = np.full(-(-len(grams) // REACH) * REACH, np.iinfo(np.uint64).max)
    padded[:len(grams)] = order
    grid = padded.reshape(-1, REACH)
    # A window spans two rows at most: the end of one and the beginning of the next.
    ahead = np.minimum.accumulate(grid, 1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], 1)[:, ::-1].ravel()
    windows = len(grams) - REACH + 1
    lowest = np.minimum(behind[:windows], ahead[REACH - 1:REACH - 1 + windows]) & np.uint64(0xFFFFFFFF)
    starts = np.flatnonzero(whole[:windows])
    lowest = lowest[starts].astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (lowest[1:] != lowest[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    # The lowest hashes lie close together; mixed again, they spread over all buckets.
    return mixed(grams[lowest[first]]), starts[first], np.diff(np.append(first, len(starts))), lowest[first] - starts[first]


def segments(data: np.ndarray, offsets: np.ndarray) -> Segments:
    """The segments of all texts; texts under 200 bytes have none."""
    whole = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data)) >= LENGTH
    parts = [(np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)]
    for base in range(0, len(data) - LENGTH + 1, _SLICE):
        part = slice(base, base + _SLICE + LENGTH - 1)
        keys, starts, counts, leads = _lowest_grams(data[part], whole[part])
        parts.append((keys, starts + base, counts, leads))
    keys, starts, counts, leads = (np.concatenate(x) for x in zip(*parts))
    # A segment that a slice has cut is put together again: segments depend on the texts alone.
    new = np.ones(len(keys), bool)
    new[1:] = (starts[1:] != starts[:-1] + counts[:-1]) | ((starts + leads)[1:] != (starts + leads)[:-1])
    first = np.flatnonzero(new)
    return Segments(keys[first], starts[first], np.add.reduceat(counts, first) if len(first) else counts, leads[first])


class _Distinct(NamedTuple):
    """Distinct segments in the order of their keys: one place of each, and each segment's number."""

    keys: np.ndarray
    contents: np.ndarray
    one: np.ndarray
    number: np.ndarray


def _distinct(data: np.ndarray, found: Segments) -> _Distinct:
    contents = span_hashes(data, found.starts, found.ends()) & ~np.uint64(1)
    order = np.lexsort((contents, found.keys))
    keys, contents = found.keys[order], contents[order]
    new = np.ones(len(order), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (contents[1:] != contents[:-1])
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(new) - 1
    return _Distinct(keys[new], contents[new], order[new], number)


def _ask(table: pa.Table, buckets: int) -> pa.Table:
    """Asks about each distinct segment; the lowest bit of its content says that the pack repeats it."""
    data, offsets = text_bytes(table["text"])
    mine = _distinct(data, segments(data, offsets))
    again = np.bincount(mine.number, minlength=len(mine.keys)) > 1
    return packs.ask(table["pack"][0].as_py(), mine.keys, mine.contents | again.astype(np.uint64), buckets)


def _who_sends(keys: np.ndarray, contents: np.ndarray) -> np.ndarray:
    """For segments whose gram occurs again: 1, or 2 for the pack that is to send it, or 3 if it occurs again itself."""
    order = np.lexsort((contents & ~np.uint64(1), keys))
    keys, contents = keys[order], contents[order]
    new_key = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
    new = new_key | np.append(True, (contents[1:] | np.uint64(1)) != (contents[:-1] | np.uint64(1)))[:len(keys)]
    weight = 1 + (contents & np.uint64(1)).astype(np.int64)

    def totals(first: np.ndarray) -> np.ndarray:
        return np.bincount(np.cumsum(first) - 1, weight)[np.cumsum(first) - 1]

    out = np.empty(len(keys), np.uint8)
    out[order] = np.where(totals(new_key) < 2, 0, np.where(new, np.where(totals(new) > 1, 3, 2), 1))
    return out


def _send(table: pa.Table, replies: pa.Table, buckets: int) -> pa.Table:
    """The segments that this pack is to send, by bucket: their records and their bytes."""
    data, offsets = text_bytes(table["text"])
    found = segments(data, offsets)
    mine = _distinct(data, found)
    role = packs.answers(replies, np.uint8)
    chosen = np.flatnonzero(role > 1)
    one = mine.one[chosen]
    records = np.empty(len(chosen), _SHIPPED)
    records["key"], records["content"] = mine.keys[chosen], mine.contents[chosen]
    records["count"], records["lead"], records["weight"] = found.counts[one], found.leads[one], role[chosen] - 1
    starts, ends = found.starts[one], found.ends()[one]
    bucket = packs.bucket_of(mine.keys[chosen], buckets)
    cuts = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[:len(bucket)]), len(bucket))
    parts = list(zip(cuts[:-1], cuts[1:]))
    raw = data.tobytes()
    return pa.table({
        "bucket": pa.array([bucket[a] for a, _ in parts], pa.int32()),
        "pack": pa.array([table["pack"][0].as_py()] * len(parts), pa.int32()),
        "keys": pa.array([records[a:b].tobytes() for a, b in parts], pa.binary()),
        "notes": pa.array([b"".join(raw[x:y] for x, y in zip(starts[a:b], ends[a:b])) for a, b in parts], pa.binary())})


def _runs_of_blocks(names: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A number for each block that ``BLOCKS`` blocks of its segment follow from, the same for equal runs.

    ``names`` are the blocks of several segments one behind the other.
    """
    text = np.zeros(len(names) + len(lengths), np.int64)
    place = np.arange(len(names)) + np.repeat(np.arange(len(lengths)), lengths)
    text[place] = np.unique(names, return_inverse=True)[1] + 1
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(names))
    starts = np.zeros(len(text), bool)
    starts[place[left >= BLOCKS]] = True
    order = np.array(suffix_array(text.tolist()), np.int64)
    order = order[starts[order]]
    same = np.ones(max(0, len(order) - 1), bool)
    for i in range(BLOCKS):
        same &= text[order[1:] + i] == text[order[:-1] + i]
    run = np.zeros(len(text), np.int64)
    run[order] = np.cumsum(np.append(1, ~same)[:len(order)])
    return run[place]


def _batches(keys: np.ndarray, lengths: np.ndarray, most: int) -> Iterator[slice]:
    """Runs of segments with up to ``most`` in total length; those of one key stay together."""
    heads = np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)]), len(keys))
    before = np.append(0, np.cumsum(lengths))[heads]
    at = 0
    while at < len(heads) - 1:
        stop = max(at + 1, int(np.searchsorted(before, before[at] + most, "right")) - 1)
        yield slice(heads[at], heads[stop])
        at = stop


def repeated_windows(records: np.ndarray, data: np.ndarray) -> np.ndarray:
    """For each window of all sent segments, in order, whether it occurs more than once."""
    sizes = records["count"] + LENGTH - 1
    starts = np.cumsum(sizes) - sizes
    skip = records["lead"] % GRAM
    lengths = (sizes - skip) // GRAM
    first_block = np.cumsum(lengths) - lengths
    segment = np.repeat(np.arange(len(records)), lengths)
    blocks = (starts + skip)[segment] + GRAM * (np.arange(lengths.sum()) - first_block[segment])
    names = span_hashes(data, blocks, blocks + GRAM)
    runs = np.zeros(len(names), np.int64)
    for part in _batches(records["key"], lengths, SYMBOLS):
        inside = slice(first_block[part.start], first_block[part.stop - 1] + lengths[part.stop - 1])
        runs[inside] = _runs_of_blocks(names[inside], lengths[part])

    counts = records["count"]
    owner = np.repeat(np.arange(len(records)), counts)
    offset = np.arange(counts.sum()) - (np.cumsum(counts) - counts)[owner]
    wait = (records["lead"][owner] - offset) % GRAM
    window = starts[owner] + offset
    run = runs[first_block[owner] + (offset + wait - skip[owner]) // GRAM]
    tail = window + wait + BLOCKS * GRAM
    identity = span_hashes(data, window, window + wait) + mixed(
        span_hashes(data, tail, window + LENGTH) + run.astype(np.uint64))
    identity = mixed(identity + mixed(records["key"][owner] + wait.astype(np.uint64)))
    _, at = np.unique(identity, return_inverse=True)
    return np.bincount(at, records["weight"][owner])[at] > 1


def _answer(asked: pa.Table, sent: pa.Table) -> pa.Table:
    """For each asked segment one bit per window that occurs again."""
    sent = sent.sort_by("pack")
    records = np.frombuffer(b"".join(x.as_buffer() for x in sent["keys"]), _SHIPPED)
    data = np.frombuffer(b"".join(x.as_buffer() for x in sent["notes"]), np.uint8)
    sizes = records["count"] + LENGTH - 1
    by_key = np.argsort(records["key"], kind="stable")
    starts = (np.cumsum(sizes) - sizes)[by_key]
    raw = data.tobytes()
    data = np.frombuffer(b"".join(raw[a:b] for a, b in zip(starts, starts + sizes[by_key])), np.uint8)
    records = records[by_key]
    bits = np.zeros((len(records) + 1, 8 * _ANSWER), bool)
    cuts = np.append(0, np.cumsum(records["count"] + LENGTH - 1))
    for part in _batches(records["key"], records["count"], WINDOWS):
        counts = records["count"][part]
        owner = np.repeat(np.arange(len(counts)), counts)
        offset = np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]
        bits[part.start + owner, offset] = repeated_windows(records[part], data[cuts[part.start]:cuts[part.stop]])
    found = np.packbits(bits, axis=1)
    known = mixed(records["key"] + mixed(records["content"].copy()))
    order = np.argsort(known)

    def bits_for(keys: pa.Scalar, notes: pa.Scalar) -> bytes:
        wanted = np.frombuffer(keys.as_buffer(), np.uint64) + mixed(
            np.frombuffer(notes.as_buffer(), np.uint64) & ~np.uint64(1))
        wanted = mixed(wanted)
        at = np.searchsorted(known[order], wanted)
        hit = np.append(order, len(records))[at]
        hit[np.append(known, 0)[hit] != wanted] = len(records)
        return found[hit].tobytes()

    return pa.table({"pack": asked["pack"], "bucket": asked["bucket"],
                     "answers": pa.array(map(bits_for, asked["keys"], asked["notes"]), pa.binary())})


def _without_repeats(table: pa.Table, replies: pa.Table) -> pa.Table:
    data, offsets = text_bytes(table["text"])
    found = segments(data, offsets)
    answers = packs.answers(replies, np.uint8).reshape(-1, _ANSWER)
    number = _distinct(data, found).number
    some = np.flatnonzero(answers.any(1)[number])
    segment, offset = np.nonzero(np.unpackbits(answers[number[some]], axis=1))
    repeats = found.starts[some][segment] + offset
    change = np.zeros(len(data) + 1, np.int32)
    change[repeats] += 1
    change[repeats + LENGTH] -= 1
    removed = np.cumsum(change[:-1]) > 0
    begins = removed.copy()
    begins[1:] &= ~removed[:-1]
    heads = offsets[:-1][np.diff(offsets) > 0]
    begins[heads] = removed[heads]

    def per_text(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(marks))[offsets])

    gone = per_text(removed)
    cuts = np.append(0, np.cumsum(np.diff(offsets) - gone))
    kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(table),
                                            [None, pa.py_buffer(cuts), pa.py_buffer(data[~removed])])
    return pa.table({"doc_id": table["doc_id"], "n_bytes": np.diff(offsets), "n_removed": gone,
                     "n_spans": per_text(begins), "kept": kept.cast(pa.binary())})


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and the ``kept`` bytes.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A byte of
    the UTF-8 text goes if a string of 200 bytes covers it that also starts
    anywhere else, in the same text or another row's.  Strings are those of the
    given texts and don't cross from one to the next.  Null texts are empty.
    """
    layout = packs.layout(docs)
    dealt = packs.in_packs(docs, layout.packs)

    def ask(table: pa.Table) -> pa.Table:
        return _ask(table, layout.buckets)

    def send(table: pa.Table, replies: pa.Table) -> pa.Table:
        return _send(table, replies, layout.buckets)

    # Sorting takes long for its bytes: a given number of tasks isn't merged into fewer by size.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = dealt.groupBy("pack").applyInArrow(ask, packs.ASKED).repartition(tasks, "bucket")
    roles = packs.answer(asked, _who_sends, np.uint64)
    sent = dealt.groupBy("pack").cogroup(roles.groupBy("pack")).applyInArrow(
        send, packs.ASKED).repartition(tasks, "bucket")
    found = asked.groupBy("bucket").cogroup(sent.groupBy("bucket")).applyInArrow(_answer, packs.ANSWERED)
    return dealt.groupBy("pack").cogroup(found.groupBy("pack")).applyInArrow(
        _without_repeats, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeat_digests(cleaned: DataFrame) -> DataFrame:
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
