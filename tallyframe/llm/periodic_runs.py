"""Runs of words that repeat with a period, such as a phrase written out over and over.

A run is a stretch of words that equals itself shifted by its period, is at
least four periods long and can't be extended. Every text is read whole.

Periods up to ``SMALL`` are found by comparing each word with its neighbours.
Longer ones are proposed by string synchronising sets, one for each scale: a
place belongs to the set of scale ``t`` when the least hash of the ``t``-word
strings that start in the next ``t + 1`` places stands at either end of them.
Whether a place belongs depends on the ``2 t`` words from it on alone, so a
run's places come back one period later with the same words, and such pairs
propose periods from ``t`` to ``2 t``. Strings that lie in a run of at most a
quarter of the scale are left out of the set; those runs are known by then.
What is proposed is extended as far as it goes and checked word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.hashing import BASE, batches, blocks, byte_values, mix, powers, text_bytes

#: Periods shorter than this are found by direct comparison; a power of two.
SMALL = 4
#: A run has at least so many words, and so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Words are split at white space; capitals count as they are.
EXACT = byte_values(b" \t\n\x0b\x0c\r", fold=False)


def extended(sums: np.ndarray, down: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
    """How many words from ``a`` and ``b`` on (or before them, with ``back``) are equal, at most ``most``."""

    def equal(n: np.ndarray) -> np.ndarray:
        x, y = (a - n, b - n) if back else (a, b)
        return (sums[x + n] - sums[x]) * down[x] == (sums[y + n] - sums[y]) * down[y]

    low, high = np.zeros(len(a), np.int64), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = equal(middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def small_periods(words: np.ndarray, end: np.ndarray) -> Iterator[np.ndarray]:
    """Stretches ``(start, end, period)`` with periods below ``SMALL``, from comparing neighbours."""
    for period in range(1, SMALL):
        same = np.zeros(len(words) + 1, np.int8)
        same[: max(0, len(words) - period)] = (words[period:] == words[:-period]) & (end[: max(0, len(words) - period)] == end[period:])
        edge = np.diff(same, prepend=np.int8(0))
        start, stop = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) + period
        yield np.stack([start, stop, np.full(len(start), period)], axis=1)


def synchronised(hashes: np.ndarray, scale: int, periodic: np.ndarray) -> np.ndarray:
    """The places of the synchronising set of a scale; ``hashes`` stands for the ``scale`` words from each place."""
    value = np.where(periodic, np.iinfo(np.uint64).max, hashes)
    least, span = value, 1
    while span * 2 <= scale:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    least = np.minimum(least[:-1], least[1:])  # over scale + 1 places
    n = len(least)
    return np.flatnonzero((least != np.iinfo(np.uint64).max) & ((least == value[:n]) | (least == value[scale : scale + n])))


def proposals(context: np.ndarray, places: np.ndarray, end: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a place and a period from ``scale`` to ``2 * scale``: the places of the set that have equal words ahead.

    Equal places stand more than a quarter of the scale apart, so only a few
    neighbours in the order by words and place can be near enough.
    """
    order = np.lexsort((places, context))
    key, place = context[order], places[order]
    found, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for ahead in range(1, len(place)):
        gap = place[ahead:] - place[:-ahead]
        near = (key[ahead:] == key[:-ahead]) & (gap < 2 * scale) & (end[place[ahead:]] == end[place[:-ahead]])
        if not near.any():
            break
        near &= gap >= scale
        found.append(place[:-ahead][near])
        periods.append(gap[near])
    return np.concatenate(found), np.concatenate(periods)


def periodic_stretches(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """All runs ``(start, end, period)`` of at least four periods, by start and period.

    ``words`` holds the hashes of all words of several texts, ``starts`` the
    first word of each text and the end. No run crosses two texts.
    """
    n = len(words)
    sizes = np.diff(starts)
    end, begin = np.repeat(starts[1:], sizes), np.repeat(starts[:-1], sizes)
    up, down = powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words * up[:n], out=sums[1:])
    runs = np.concatenate([np.empty((0, 3), np.int64), *small_periods(words, end)])
    runs = settled(runs)
    hashes, scale = words, 1
    while 4 * scale <= (sizes.max() if len(sizes) else 0):
        if scale >= SMALL:
            context = mix(hashes[:-scale] * np.uint64(BASE) + hashes[scale:])  # the 2 * scale words from each place
            periodic = np.zeros(len(hashes) + 1, np.int64)
            short = runs[(runs[:, 2] * 4 <= scale) & (runs[:, 1] - runs[:, 0] >= scale)]
            np.add.at(periodic, short[:, 0], 1)
            np.add.at(periodic, short[:, 1] - scale + 1, -1)
            places = synchronised(hashes, scale, np.cumsum(periodic[:-1]) > 0)
            places = places[places + 2 * scale <= end[places]]
            at, period = proposals(context[places], places, end, scale)
            if len(at):
                ahead = extended(sums, down, at, at + period, end[at] - at - period, False)
                behind = extended(sums, down, at, at + period, at - begin[at], True)
                runs = settled(np.concatenate([runs, np.stack([at - behind, at + period + ahead, period], axis=1)]))
        hashes, scale = mix(hashes[:-scale] * np.uint64(BASE) + hashes[scale:]), 2 * scale
    return settled(np.array([part for run in runs for part in confirmed(words, *run)], np.int64).reshape(-1, 3))


def confirmed(words: np.ndarray, start: int, end: int, period: int) -> list[tuple[int, int, int]]:
    """The stretch itself, or its periodic parts where different strings of words shared a hash."""
    same = words[start : end - period] == words[start + period : end]
    if same.all():
        return [(start, end, period)]
    edge = np.diff(np.concatenate([[0], same, [0]]).astype(np.int8))
    return [(start + int(a), start + int(b) + period, period) for a, b in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1))]


def settled(runs: np.ndarray) -> np.ndarray:
    """Runs that are long enough, each stretch once with its smallest period."""
    runs = runs[runs[:, 1] - runs[:, 0] >= LEAST_PERIODS * runs[:, 2]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def word_places(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every word of the batch, and the number of words before each row and the end."""
    _, rows = text_bytes(column)
    hashes, begin, end = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for block in blocks(column, EXACT):
        hashes.append(block.hashes(block.begin, block.end))
        begin.append(block.begin + block.at)
        end.append(block.end + block.at)
    end = np.concatenate(end)
    return np.concatenate(hashes), np.concatenate(begin), end, np.searchsorted(end, rows, "right")


def spaced(data: np.ndarray, begin: np.ndarray, end: np.ndarray, starts: np.ndarray) -> pa.Array:
    """One text for each row: its words, from the bytes of the batch, joined by one space."""
    last = np.zeros(len(begin), bool)
    last[starts[1:][np.diff(starts) > 0] - 1] = True
    sizes = end - begin + ~last
    ends = np.concatenate([[0], np.cumsum(sizes)])
    source = np.repeat(begin - ends[:-1], sizes) + np.arange(ends[-1])
    out = data[np.minimum(source, max(0, len(data) - 1))]
    out[ends[1:][~last] - 1] = 32
    offsets = pa.array(ends[starts], pa.int64())
    return pa.LargeStringArray.from_buffers(len(starts) - 1, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(out)))


def find_runs(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id``, ``runs`` and ``collapsed`` of each text."""
    for record in batches(records, "text", 2 << 20):
        words, begin, end, starts = word_places(record["text"])
        found = periodic_stretches(words, starts)
        found = found[found[:, 1] - found[:, 0] >= LEAST_WORDS]
        row = np.searchsorted(starts, found[:, 0], "right") - 1
        repeats = np.zeros(len(words) + 1, np.int64)
        np.add.at(repeats, found[:, 0] + found[:, 2], 1)
        np.add.at(repeats, found[:, 1], -1)
        kept = np.cumsum(repeats[:-1]) == 0
        before = np.concatenate([[0], np.cumsum(kept)])[starts]
        values = [found[:, 0] - starts[row], found[:, 1] - found[:, 0], found[:, 2]]
        runs = pa.StructArray.from_arrays([pa.array(v) for v in values], ["start", "length", "period"])
        cuts = pa.array(np.searchsorted(row, np.arange(len(record) + 1)), pa.int32())
        text = spaced(text_bytes(record["text"])[0], begin[kept], end[kept], before)
        yield pa.RecordBatch.from_arrays(
            [record["doc_id"], pa.ListArray.from_arrays(cuts, runs), text.cast(pa.string())], names=["doc_id", "runs", "collapsed"]
        )


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``runs`` and ``collapsed``.

    ``runs`` lists ``(start, length, period)`` by start and period, counted in
    words that white space separates: every stretch of at least 6 words and 4
    periods that no neighbouring word extends, with its smallest period.
    ``collapsed`` keeps the first period of every run and all words outside
    runs, joined by one space. NULL and empty texts have no runs and collapse
    to an empty text. Rows are handled one by one, so ids may repeat or be NULL.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(find_runs, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def densest(runs: Column) -> Column:
    """The run with the most repetitions, ``length / period`` compared exactly; the first of equals, NULL if there is none."""

    def better(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, F.lit(0)), better)


def listed(runs: Column) -> Column:
    """The runs as lines of ``start,length,period``, each ended by a line feed."""
    return F.array_join(F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
