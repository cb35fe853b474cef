"""Removing long byte strings that occur more than once in a corpus, by a sparse suffix array.

A string of 400 bytes is a window. Every window is known by its anchor, the
place in it where the least hash of 200 bytes begins, so equal windows have
their anchors at the same place. Only the suffixes at anchors are looked at,
about one in a hundred.

1. Anchors whose 200 bytes occur once have no repeated window. Anchors whose
   whole surroundings, all windows around them, occur again have nothing else.
2. For the rest, one text of each kind of surroundings is read again. The
   suffixes from the anchors on, and the texts before them read backwards, are
   sorted by a shallow multikey quicksort and blind tries. Two windows at the
   same distance from their anchors are equal when both orders put them
   together, so the lengths that neighbours share decide for all windows.
3. Anchors with the same 200 bytes may be spread over several tasks. Windows
   that are new in their task are then compared by hash between the tasks, as
   far as the neighbours in the orders of the whole corpus share enough.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.hashing import BASE, batches, byte_values, mix, powers, text_bytes
from tallyframe.llm.suffix_order import common, suffix_order
from tallyframe.llm.tables import read_table, stored

LENGTH = 400
BYTES = byte_values(b"", fold=False)
#: Windows looked at together, and the bits of a place among them; the other bits of a number are its hash.
BLOCK, PLACE_BITS = 1 << 21, 24

ANCHOR = "doc long, body int, at long, low int, high int, gram long, around long"
SURROUNDINGS = "gram long, around long, low int, high int, before binary, after binary"


def summed(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What :func:`hashed` needs to hash any part of ``data``."""
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTES[data] * up[: len(data)], out=sums[1:])
    return sums, down


def hashed(sums: np.ndarray, down: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((sums[end] - sums[begin]) * down[begin])


def anchored(data: np.ndarray, ends: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The anchors of texts that stand end to end: place, first and last window, hash of the anchor and of its surroundings.

    ``ends`` are the texts' ends. Equal anchors in a window count from the
    leftmost. Long texts are read in parts that overlap by a window.
    """
    gram = length // 2
    for at in range(0, len(data), BLOCK):
        part = data[at : at + BLOCK + length - 1]
        if len(part) < length:
            break
        sums, down = summed(part)
        begin = np.arange(len(part) - gram + 1)
        least = (hashed(sums, down, begin, begin + gram) >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | begin.astype(np.uint64)
        span, size = 1, length - gram + 1
        while span * 2 <= size:
            least, span = np.minimum(least[:-span], least[span:]), span * 2
        rest = size - span
        least = np.minimum(least[: len(least) - rest], least[rest:])
        window = np.arange(len(least))
        inside = np.ones(len(least), bool)
        for end in ends[(ends > at) & (ends < at + len(part))]:
            inside[max(0, end - at - length + 1) : end - at] = False
        window, place = window[inside], (least[inside] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        if not len(window):
            continue
        new = np.flatnonzero(np.diff(place, prepend=-1))
        first, last, place = window[new], window[np.append(new[1:], len(window)) - 1], place[new]
        around = hashed(sums, down, first, last + length)
        around = mix(around * np.uint64(BASE) + ((last - first) * length + place - first).astype(np.uint64))
        yield place + at, first + at, last + at, hashed(sums, down, place, place + gram), around


def find_anchors(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reads ``at``, the anchor's byte in its text, how far its windows begin before it (``low`` to ``high``) and the hashes."""

    def read(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in batches(records, "text", 2 << 20):
            data, rows = text_bytes(record["text"])
            data, rows = data[rows[0] : rows[-1]], rows - rows[0]
            for place, first, last, gram, around in anchored(data, rows[1:], length):
                row = np.searchsorted(rows, place, "right") - 1
                taken = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [
                        record["doc"].take(taken),
                        record["body"].take(taken),
                        pa.array(place - rows[row]),
                        pa.array((place - last).astype(np.int32)),
                        pa.array((place - first).astype(np.int32)),
                        pa.array(gram.view(np.int64)),
                        pa.array(around.view(np.int64)),
                    ],
                    names=["doc", "body", "at", "low", "high", "gram", "around"],
                )

    return read


def read_surroundings(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each wanted anchor of a text: the bytes before it, backwards, and those from it on, as far as its windows reach."""

    def read(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in batches(records, "text", 2 << 20):
            rows = []
            for text, wanted in zip(record["text"], record["wanted"].to_pylist()):
                data = text.as_buffer()
                for w in wanted:
                    at = w["at"]
                    before = data[at - w["high"] : at].to_pybytes()[::-1] if w["high"] else b""
                    rows.append((w["gram"], w["around"], w["low"], w["high"], before, data[at : at - w["low"] + length].to_pybytes()))
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
            columns = list(zip(*rows)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), k) for c, k in zip(columns, kinds)], names=["gram", "around", "low", "high", "before", "after"]
            )

    return read


def measure(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``reach``: how far back the text before an anchor is shared with any other of the same gram.

    The rows come in the order of these texts, so that a neighbour shares the
    most. At the ends of a batch, where it is out of sight, all may be shared.
    """
    for record in records:
        gram, before = record["gram"].to_numpy(), record["before"].to_pylist()
        shared = np.array([common(a, b) for a, b in zip(before, before[1:])], np.int64) * (gram[1:] == gram[:-1])
        reach = np.full(len(gram), np.iinfo(np.int32).max, np.int64)
        reach[1:-1] = np.maximum(shared[1:], shared[:-1])
        yield pa.RecordBatch.from_arrays([*record.columns, pa.array(reach.astype(np.int32))], names=[*record.schema.names, "reach"])


def together(order: np.ndarray, shared: np.ndarray, depth: int) -> np.ndarray:
    """A number for each string, the same for strings that begin with the same ``depth`` bytes."""
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(shared < depth)
    return number


def compare(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The repeated windows around each anchor of a batch, and one row per window that another batch may hold too.

    Rows with ``first`` and ``last`` say how far before the anchor the first
    and last repeated windows begin. Rows with ``window`` belong to the grams
    at the borders of the batch; they name an anchor (``around``) if the window
    occurs once in the batch. The rows come in the order of the texts from the
    anchors on, so neighbours tell how much of these any other text shares.
    """

    def read(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in records:
            if not len(record):
                continue
            gram, around, low, high, reach = (record[c].to_numpy() for c in ("gram", "around", "low", "high", "reach"))
            before, after = record["before"].to_pylist(), record["after"].to_pylist()
            orders = suffix_order(before), suffix_order(after)
            at_border = (gram == gram[0]) | (gram == gram[-1])
            order, shared = orders[1]
            ahead = np.empty(len(order), np.int64)
            ahead[order] = np.maximum(shared, np.append(shared[1:], 0))
            ahead[[0, -1]] = length
            texts = b"".join(x[::-1] + y for x, y in zip(before, after))
            sums, down = summed(np.frombuffer(texts, np.uint8))
            anchor = np.cumsum([len(x) + len(y) for x, y in zip(before, after)]) - [len(y) for y in after]
            first, last = np.full(len(gram), -1), np.full(len(gram), -1)
            open_ = []
            for distance in range(int(low.min()), int(high.max()) + 1):
                able = np.flatnonzero((low <= distance) & (distance <= high))
                pair = together(*orders[0], distance)[able] * len(gram) + together(*orders[1], length - distance)[able]
                _, one, number, count = np.unique(pair, return_index=True, return_inverse=True, return_counts=True)
                repeated = able[count[number] > 1]
                last[repeated] = distance
                first[repeated] = np.where(first[repeated] < 0, distance, first[repeated])
                shown, alone = able[one], count == 1
                meets = at_border[shown] & ~(alone & ((reach[shown] < distance) | (ahead[shown] < length - distance)))
                shown, alone = shown[meets], alone[meets]
                begin = anchor[shown] - distance
                open_.append((gram[shown], around[shown], alone, np.full(len(shown), distance), hashed(sums, down, begin, begin + length).view(np.int64)))
            found = first >= 0
            windows = [np.concatenate(c) for c in zip(*open_)]
            n, m = int(found.sum()), len(windows[0])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([gram[found], windows[0]])),
                    pa.array(np.concatenate([around[found], windows[1]]), mask=np.concatenate([np.zeros(n, bool), ~windows[2]])),
                    pa.array(np.concatenate([first[found], windows[3]]).astype(np.int32)),
                    pa.array(np.concatenate([last[found], windows[3]]).astype(np.int32)),
                    pa.array(np.concatenate([np.zeros(n, np.int64), windows[4]]), mask=np.arange(n + m) < n),
                ],
                names=["gram", "around", "first", "last", "window"],
            )

    return read


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and a key (``doc``, ``body``) that rows share only if both are equal."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc"),
        F.hash(F.col("doc_id").isNull(), F.coalesce("text", F.lit(""))).alias("body"),
    )


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc``, ``body``, ``begin`` and ``end``: stretches of bytes that repeated windows cover; they may overlap.

    ``docs`` is a table of :func:`keyed`.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    anchors = stored(docs.where(F.octet_length("text") >= length).select("doc", "body", "text").mapInArrow(find_anchors(length), ANCHOR), "text-anchors")
    met = stored(anchors.groupBy(F.col("gram").alias("_g")).count().where("count > 1").select("_g"), "repeated-grams")
    # Dealt out by place, so that the anchors of many copies lie in many files and a later join can split them.
    shared = anchors.join(met, F.col("gram") == F.col("_g"), "left_semi")
    shared = stored(shared.repartition(ranges, "doc", "at"), "shared-anchors")
    place = F.struct("doc", "body", "at", "low", "high")
    kinds = stored(shared.groupBy("gram", "around").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("place")), "surroundings")
    # Surroundings that occur once may share some of their windows with others of the same gram.
    undecided = stored(
        kinds.groupBy(F.col("gram").alias("_g")).agg(F.count(F.lit(1)).alias("_kinds"), F.min("n").alias("_least")).where("_kinds > 1 and _least = 1").select("_g"),
        "undecided-grams",
    )
    wanted = (
        kinds.join(undecided, F.col("gram") == F.col("_g"), "left_semi")
        .groupBy(F.col("place.doc").alias("_d"), F.col("place.body").alias("_b"))
        .agg(F.collect_list(F.struct("place.at", "place.low", "place.high", "gram", "around")).alias("wanted"))
    )
    same = (F.col("doc") == F.col("_d")) & (F.col("body") == F.col("_b"))
    texts = docs.select("doc", "body", "text").join(wanted, same).select("text", "wanted")
    surroundings = stored(texts.mapInArrow(read_surroundings(length), SURROUNDINGS), "anchor-texts")
    backwards = surroundings.repartitionByRange(ranges, "gram", "before", "around").sortWithinPartitions("gram", "before")
    measured = stored(backwards.mapInArrow(measure, f"{SURROUNDINGS}, reach int"), "measured-texts")
    forwards = measured.repartitionByRange(ranges, "gram", "after", "around").sortWithinPartitions("gram", "after")
    compared = stored(forwards.mapInArrow(compare(length), "gram long, around long, first int, last int, window long"), "compared-windows")
    windows = compared.where("window is not null")
    again = windows.groupBy(F.col("gram").alias("_g"), F.col("first").alias("_f"), F.col("window").alias("_w")).count().where("count > 1")
    across = windows.where("around is not null").join(
        again, (F.col("gram") == F.col("_g")) & (F.col("first") == F.col("_f")) & (F.col("window") == F.col("_w")), "left_semi"
    )
    partly = (
        compared.where("window is null").unionByName(across)
        .groupBy(F.col("gram").alias("_g"), F.col("around").alias("_a")).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    alone = kinds.where("n = 1").join(partly, (F.col("gram") == F.col("_g")) & (F.col("around") == F.col("_a")))
    wholly = kinds.where("n > 1").select(F.col("gram").alias("_g"), F.col("around").alias("_a"))
    copied = shared.join(wholly, (F.col("gram") == F.col("_g")) & (F.col("around") == F.col("_a")), "left_semi")
    return alone.select(
        "place.doc", "place.body", (F.col("place.at") - F.col("last")).alias("begin"), (F.col("place.at") - F.col("first") + length).alias("end")
    ).unionByName(copied.select("doc", "body", (F.col("at") - F.col("high")).alias("begin"), (F.col("at") - F.col("low") + length).alias("end")))


def cut(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its spans."""
    for record in batches(records, "text", 4 << 20):
        removed, kept, sizes = [], [], []
        for text, spans in zip(record["text"], record["spans"].to_pylist()):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            merged: list[list[int]] = []
            for begin, end in sorted((s["begin"], s["end"]) for s in spans or []):
                if merged and begin <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], end)
                else:
                    merged.append([begin, end])
            edges = [0, *(x for span in merged for x in span), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append([{"begin": a, "end": b} for a, b in merged])
            sizes.append(len(data))
        span = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [record["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, span), pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "removed", "kept"]
        )


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_bytes`` of its text, the ``removed`` stretches and the bytes ``kept``.

    Removed is every byte covered by a string of ``length`` bytes that starts
    at any other place of the corpus too, the same text included; strings never
    cross texts and may overlap. All copies go, none stays. ``removed`` lists
    ``(begin, end)`` in bytes; what is left may cut a character, so ``kept`` is
    binary. NULL texts count as empty. Rows that are repeated whole are copies
    of each other; ids may repeat or be NULL.
    """
    rows = keyed(docs)
    spans = repeated_spans(rows, length).groupBy(F.col("doc").alias("_d"), F.col("body").alias("_b")).agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    found = rows.join(spans, (F.col("doc") == F.col("_d")) & (F.col("body") == F.col("_b")), "left")
    return found.select("doc_id", "text", "spans").mapInArrow(cut, "doc_id long, n_bytes long, removed array<struct<begin: long, end: long>>, kept binary")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere in 400 bytes or more, and the SHA-256 of the rest."""
    found = without_repeats(read_table(spark, tables_dir, "documents"))
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return found.select("doc_id", "n_bytes", size.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
