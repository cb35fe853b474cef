"""Benchmark decontamination by greedy string tiling.

A document leaks a benchmark item when non-overlapping passages they share,
in any order, cover most of the item's words. Both texts are read as lower
case words without punctuation. The rolling hashes of every five words are
the seeds; seeds that follow each other in both texts are one match, and the
longest matches are marked first.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.hashing import BY_PUNCTUATION, batches, shingles, word_hashes
from tallyframe.llm.tables import read_table, row_key, stored, without_rows

SEED_WORDS = 5
COVERAGE = 0.8
#: Slots of the filter that tells the scan which seeds the benchmark may have.
FILTER_SLOTS = 1 << 22


def seeds(column: str, key: str, only: np.ndarray | None = None):
    """A reader of record batches that returns ``key``, ``seed``, ``at`` (the seed's first word) and ``n_words``."""

    def read(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in batches(records, column, 4 << 20):
            words, starts = word_hashes(record[column], BY_PUNCTUATION)
            if len(words) < SEED_WORDS:
                continue
            rolled = shingles(words, SEED_WORDS)
            at = np.arange(len(rolled))
            row = np.searchsorted(starts, at, "right") - 1
            inside = at + SEED_WORDS <= starts[row + 1]
            if only is not None:
                inside &= only[rolled % np.uint64(len(only))]
            row = row[inside]
            yield pa.RecordBatch.from_arrays(
                [
                    record[key].take(pa.array(row)),
                    pa.array(rolled[inside].view(np.int64)),
                    pa.array(at[inside] - starts[row]),
                    pa.array(np.diff(starts)[row]),
                ],
                names=["id", "seed", "at", "n_words"],
            )

    return read


def tiles(doc: np.ndarray, item: np.ndarray, least: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Non-overlapping matches ``(place in the document, place in the item, words)``, the longest taken first.

    ``doc`` and ``item`` hold the places of the seeds that both texts share.
    A match that runs into words already marked is cut to its free parts.
    """
    order = np.lexsort((item, doc - item))
    d, i = doc[order], item[order]
    cuts = np.flatnonzero((np.diff(i) != 1) | (np.diff(d) != 1)) + 1
    runs = zip(np.concatenate([[0], cuts]), np.concatenate([cuts, [len(d)]]))
    heap = [(-int(b - a + SEED_WORDS - 1), int(d[a]), int(i[a])) for a, b in runs]
    heapq.heapify(heap)
    used_doc, used_item, taken = set(), set(), []
    while heap:
        length, at, place = heapq.heappop(heap)
        free = [at + k not in used_doc and place + k not in used_item for k in range(-length)]
        if all(free):
            taken.append((at, place, -length))
            used_doc.update(range(at, at - length))
            used_item.update(range(place, place - length))
            continue
        start = 0
        for k in range(len(free) + 1):
            if k == len(free) or not free[k]:
                if k - start >= least:
                    heapq.heappush(heap, (start - k, at + start, place + start))
                start = k + 1
    return taken


def tiled(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tiling of each (document, item) pair from its shared seeds."""
    for record in records:
        rows = []
        for doc_id, item_id, n, shared in zip(*(record[c].to_pylist() for c in ("doc_id", "item_id", "item_words", "shared"))):
            places = np.array([(s["doc_at"], s["item_at"]) for s in shared], np.int64)
            found = sorted(tiles(places[:, 0], places[:, 1]))
            matched = sum(t[2] for t in found)
            rows.append((doc_id, item_id, n, matched, matched / n, [dict(zip(("doc_word", "item_word", "words"), t)) for t in found]))
        columns = list(zip(*rows)) or [[]] * 6
        tile = pa.struct([("doc_word", pa.int64()), ("item_word", pa.int64()), ("words", pa.int64())])
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.list_(tile)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(c), k) for c, k in zip(columns, kinds)], names=["doc_id", "item_id", "item_words", "matched_words", "coverage", "tiles"]
        )


def telling_seeds(of_items: DataFrame, hits: DataFrame, coverage: float) -> DataFrame:
    """``item`` and ``telling``: the seeds of each item without its most common ones, enough to find every leak.

    A tile of ``w`` words holds ``w - 4`` seeds, at least a fifth of its words.
    A document that leaks an item so shares at least ``coverage / 5`` times its
    words in seeds, and one more than the seeds left out here. Phrases that very
    many documents hold are left out first, so they alone match nothing.
    """
    common = hits.groupBy(F.col("seed").alias("_s")).agg(F.count(F.lit(1)).alias("_hits"))
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.col("_hits").desc_nulls_last(), "seed", "at"))
    ranked = of_items.join(common, F.col("seed") == F.col("_s"), "left").select("id", "seed", "n_words", rank.alias("_rank"))
    return ranked.where(F.col("_rank") >= F.ceil(F.col("n_words") * F.lit(coverage / SEED_WORDS) - 1e-9)).select(F.col("id").alias("item"), F.col("seed").alias("telling")).distinct()


def leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Pairs of a document and a benchmark item it leaks.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. Returns ``doc_id``, ``item_id``, ``item_words``,
    ``matched_words``, ``coverage`` and ``tiles``. Items of fewer than five
    words have no seed and can't be leaked; NULL texts and rows without an id
    take no part. Rows that repeat an id count as one text with all their seeds.
    """
    schema = "id long, seed long, at long, n_words long"
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    of_items = stored(items.mapInArrow(seeds("text", "item_id"), schema), "benchmark-seeds")
    slots = of_items.select(F.expr(f"cast(seed & {FILTER_SLOTS - 1} as int)").alias("slot")).distinct().toPandas()["slot"]
    only = np.zeros(FILTER_SLOTS, bool)
    only[slots.to_numpy(np.int64)] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(only))

    def read(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return seeds("text", "doc_id", np.unpackbits(shared.value).astype(bool))(records)

    hits = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(read, schema)
    hits = stored(hits.select(F.col("id").alias("doc_id"), "seed", F.col("at").alias("doc_at")), "shared-seeds")
    telling = telling_seeds(of_items, hits, coverage)
    able = hits.join(telling, F.col("seed") == F.col("telling")).select(F.col("doc_id").alias("_d"), "item").distinct()
    met = hits.join(able, F.col("doc_id") == F.col("_d")).join(
        of_items.select(F.col("id").alias("item_id"), F.col("seed").alias("_s"), F.col("at").alias("item_at"), F.col("n_words").alias("item_words")),
        (F.col("item") == F.col("item_id")) & (F.col("seed") == F.col("_s")),
    )
    pairs = met.groupBy("doc_id", "item_id").agg(F.max("item_words").alias("item_words"), F.collect_set(F.struct("doc_at", "item_at")).alias("shared"))
    tile = "array<struct<doc_word: long, item_word: long, words: long>>"
    found = pairs.mapInArrow(tiled, f"doc_id long, item_id long, item_words long, matched_words long, coverage double, tiles {tile}")
    return found.where(F.col("coverage") >= coverage)


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with all its columns, without the documents that leak a benchmark item; ids may repeat or be NULL."""
    return without_rows(docs, leaks(docs.select(row_key(docs).alias("doc_id"), "text"), benchmark).select("doc_id"))


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that each document leaks, with the passages they share."""
    return leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
