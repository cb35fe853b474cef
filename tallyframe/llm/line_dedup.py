"""Removing lines that many documents repeat.

Line hashes are dealt into ranges and sorted by document, the latest first,
and position. A range boundary may fall inside a line that very many
documents hold, so no task has to take all of them. One pass over each range
finds the first document of every line; what leaves the pass is only which
lines go, packed into a small bitmap per document.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.hashing import batches
from tallyframe.llm.tables import read_table, stored

LEAST_CHARS = 20
LEAST_DOCS = 3
SPACE = b" \t\n\x0b\x0c\r"


def line_keys(least_chars: int):
    """A reader that returns ``h1``, ``h2``, ``doc`` and ``place`` for each line that is long enough to count."""

    def read(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in batches(records, "text", 4 << 20):
            digests, rows, places = [], [], []
            for row, text in enumerate(record["text"].to_pylist()):
                for place, line in enumerate((text or "").encode().lower().split(b"\n")):
                    line = line.strip(SPACE)
                    if len(line) >= least_chars and (line.isascii() or len(line.decode()) >= least_chars):
                        digests.append(hashlib.blake2b(line, digest_size=16).digest())
                        rows.append(row)
                        places.append(place)
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            doc = record["doc_id"].take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), doc, pa.array(places, pa.int64())], names=["h1", "h2", "doc", "place"]
            )

    return read


def changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before; the first row always does."""
    out = np.zeros(len(columns[0]), bool)
    out[:1] = True
    for c in columns:
        out[1:] |= c[1:] != c[:-1]
    return out


def repeated(rows: np.ndarray, least_docs: int) -> np.ndarray:
    """Which of the sorted rows (h1, h2, doc, place), with all rows of their lines, are lines to drop."""
    new_line = changes(rows[:, 0], rows[:, 1])
    doc_no = np.cumsum(changes(rows[:, 0], rows[:, 1], rows[:, 2]))
    first = np.flatnonzero(new_line)
    line = np.cumsum(new_line) - 1
    last = np.append(first[1:], len(rows)) - 1
    docs = doc_no[last] - doc_no[first] + 1
    return (doc_no > doc_no[first][line]) & (docs[line] >= least_docs)


def first_documents(least_docs: int):
    """One pass over a sorted range: the lines to drop, and the rows that the neighbouring ranges may continue."""

    def batch(rows: np.ndarray, settled: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [*(pa.array(np.ascontiguousarray(rows[:, c])) for c in range(4)), pa.array(np.full(len(rows), settled))],
            names=["h1", "h2", "doc", "place", "settled"],
        )

    def read(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []  # the rows of the line at the end of the last batch
        opening = None  # the line that the range begins with
        for record in records:
            rows = np.stack([record[c].to_numpy() for c in ("h1", "h2", "doc", "place")], axis=1)
            if not len(rows):
                continue
            opening = rows[0, :2].copy() if opening is None else opening
            of_opening = int(np.argmin((rows[:, :2] == opening).all(axis=1))) if not (rows[:, :2] == opening).all() else len(rows)
            if of_opening:
                yield batch(rows[:of_opening], False)
                rows = rows[of_opening:]
                if not len(rows):
                    continue
            starts = np.flatnonzero(changes(rows[:, 0], rows[:, 1]))
            if held and (held[-1][-1, :2] == rows[0, :2]).all() and len(starts) == 1:
                held.append(rows)
                continue
            whole = np.concatenate([*held, rows[: starts[-1]]])
            if len(whole):
                yield batch(whole[repeated(whole, least_docs)], True)
            held = [rows[starts[-1] :]]
        if held:
            yield batch(np.concatenate(held), False)

    return read


def line_bitmaps(docs: DataFrame, least_chars: int = LEAST_CHARS, least_docs: int = LEAST_DOCS) -> DataFrame:
    """``doc`` and ``dropped``, a compressed bitmap with one bit per line, for each document that loses lines.

    Lines of at least ``least_chars`` characters, trimmed and with A-Z in
    lower case, that at least ``least_docs`` documents hold stay only in the
    document with the largest ``doc_id``. Documents without an id take no part.
    """
    schema = "h1 long, h2 long, doc long, place long"
    named = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    keys = stored(named.mapInArrow(line_keys(least_chars), schema), "line-keys")
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["h1", "h2", F.col("doc").desc(), "place"]
    passed = keys.repartitionByRange(ranges, *order).sortWithinPartitions(*order).mapInArrow(first_documents(least_docs), f"{schema}, settled boolean")
    passed = stored(passed, "line-marks")
    # At most two lines of each range are open; their documents are counted over all ranges.
    open_ = passed.where("not settled")
    counted = open_.groupBy("h1", "h2", "doc").count().groupBy(F.col("h1").alias("_1"), F.col("h2").alias("_2"))
    counted = stored(counted.agg(F.max("doc").alias("keeper"), F.count(F.lit(1)).alias("docs")).where(F.col("docs") >= least_docs), "open-lines")
    late = open_.join(counted, (F.col("h1") == F.col("_1")) & (F.col("h2") == F.col("_2"))).where("doc < keeper")
    dropped = passed.where("settled").select("doc", "place").unionByName(late.select("doc", "place"))

    def pack(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in records:
            maps = []
            for places in record["places"]:
                at = places.values.to_numpy()
                bits = np.zeros(int(at.max()) + 1, bool)
                bits[at] = True
                maps.append(zlib.compress(np.packbits(bits).tobytes()))
            yield pa.RecordBatch.from_arrays([record["doc"], pa.array(maps, pa.binary())], names=["doc", "dropped"])

    return dropped.groupBy("doc").agg(F.collect_set("place").alias("places")).mapInArrow(pack, "doc long, dropped binary")


def without_lines(text: str | None, dropped: bytes | None) -> tuple[str, int, int]:
    """The text without the lines of the bitmap, how many lines it had and how many went."""
    lines = (text or "").split("\n")
    if dropped is None:
        return text or "", len(lines), 0
    bits = np.unpackbits(np.frombuffer(zlib.decompress(dropped), np.uint8))
    kept = [line for i, line in enumerate(lines) if i >= len(bits) or not bits[i]]
    return "\n".join(kept), len(lines), len(lines) - len(kept)


def cleaned(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` without repeated lines, ``n_lines`` before and ``n_dropped``, one row per input row."""
    bitmaps = line_bitmaps(docs)

    def read(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in batches(records, "text", 4 << 20):
            text, lines, gone = zip(*(without_lines(t, d) for t, d in zip(record["text"].to_pylist(), record["dropped"].to_pylist())))
            yield pa.RecordBatch.from_arrays(
                [record["doc_id"], pa.array(text, pa.string()), pa.array(lines, pa.int64()), pa.array(gone, pa.int64())],
                names=["doc_id", "text", "n_lines", "n_dropped"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.join(bitmaps, F.col("doc_id") == F.col("doc"), "left").select("doc_id", "text", "dropped").mapInArrow(
        read, "doc_id long, text string, n_lines long, n_dropped long"
    )


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document had and lost, and the SHA-256 of what is left."""
    return cleaned(read_table(spark, tables_dir, "documents")).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
