"""Near-duplicate documents: SuperMinHash signatures, banding, verification on full sets, union-find.

A document's set holds its distinct shingles of five words. Two documents are
linked when their sets have a Jaccard similarity of a given percentage or more. Signatures
only propose pairs; every link is confirmed on the full sets.

Groups of thousands of similar texts are never expanded into all pairs. Every
bucket compares its members with one leader. What stays apart is compared
through its rarest shingles: two sets that are similar enough must share one
of them, early enough in both, so a document with enough shingles of its own
meets nobody.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.components import components
from tallyframe.llm.hashing import BASE, batches, mix, shingles, word_hashes
from tallyframe.llm.tables import read_table, row_key, row_rank, stored, without_rows

SHINGLE_WORDS = 5
PERCENT = 85
#: From this similarity on, a corpus keeps only one document of a group.
DROP_PERCENT = 80
#: Slots of a signature, a prime, and the largest chance that its bands miss a pair that is just similar enough.
SLOTS, MISSED = 181, 1e-6
#: Counters that estimate how frequent shingles are; they only decide an order.
COUNTERS = 1 << 20


def super_minhash(sets: list[np.ndarray]) -> np.ndarray:
    """One signature of ``SLOTS`` values for each non-empty set of hashes.

    Every element ranks all slots by a permutation of its own and offers each
    slot its rank plus a random fraction; a slot keeps the least offer. The
    ranks are tried in order for all elements at once, and a set is finished
    as soon as all its slots hold offers of the ranks tried so far, which
    larger ranks can't beat.
    """
    kept = np.full((len(sets), SLOTS), np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    element = np.concatenate([np.empty(0, np.uint64), *sets])
    seed = mix(element ^ np.uint64(BASE))
    place, step = (seed % np.uint64(SLOTS)).astype(np.int64), (mix(seed) % np.uint64(SLOTS - 1)).astype(np.int64) + 1
    flat = kept.reshape(-1)
    for rank in range(SLOTS):
        if not len(element):
            break
        fraction = mix(element + np.uint64((rank + 1) * BASE % 2**64)) >> np.uint64(8)
        np.minimum.at(flat, owner * SLOTS + place, (np.uint64(rank) << np.uint64(56)) | fraction)
        open_ = (kept == np.iinfo(np.uint64).max).any(axis=1)[owner]
        owner, element, place, step = owner[open_], element[open_], place[open_], step[open_]
        place = (place + step) % SLOTS
    return kept


def banding(percent: int) -> tuple[int, int]:
    """How many bands of how many slots: the longest bands that miss a pair at ``percent`` with a chance below ``MISSED``.

    That is 30 bands of 6 slots at 85 percent and 36 bands of 5 at 80.
    """
    able = (n for n in range(SLOTS, 1, -1) if (1 - (percent / 100) ** n) ** (SLOTS // n) < MISSED)
    rows = next(able, 1)
    return SLOTS // rows, rows


def band_keys(signatures: np.ndarray, percent: int) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    n, rows = banding(percent)
    bands = signatures[:, : n * rows].reshape(-1, n, rows)
    key = np.broadcast_to(np.arange(1, n + 1, dtype=np.uint64), bands.shape[:2]).copy()
    for row in range(rows):
        key = mix(key * np.uint64(BASE) + bands[:, :, row])
    return key


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, at = word_hashes(column)
    return [np.unique(shingles(words[a:b], SHINGLE_WORDS)) for a, b in zip(at[:-1], at[1:])]


def lists(values: np.ndarray, lengths: list[int]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(values.view(np.int64)))


def sign(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reads ``doc_id``, the size of its set, a digest of the set and its band keys."""

    def read(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in batches(records, "text", 2 << 20):
            sets = shingle_sets(record["text"])
            full = [s for s in sets if len(s)]
            keys = band_keys(super_minhash(full), percent)
            yield pa.RecordBatch.from_arrays(
                [
                    record["doc_id"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    lists(keys.reshape(-1), [keys.shape[1] if len(s) else 0 for s in sets]),
                ],
                names=["doc_id", "n_shingles", "set_key", "bands"],
            )

    return read


def full_sets(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id`` and its shingle set."""
    for record in batches(records, "text", 4 << 20):
        sets = shingle_sets(record["text"])
        yield pa.RecordBatch.from_arrays(
            [record["doc_id"], lists(np.concatenate(sets), [len(s) for s in sets])], names=["id", "shingles"]
        )


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("_l"), F.col("shingles").alias("_x"))
    right = sets.select(F.col("id").alias("_r"), F.col("shingles").alias("_y"))
    sized = F.size("_x") + F.size("_y")
    return (
        pairs.join(left, F.col("a") == F.col("_l"))
        .join(right, F.col("b") == F.col("_r"))
        .withColumn("_both", F.size(F.array_intersect("_x", "_y")))
        .where(F.col("_both") * 100 >= (sized - F.col("_both")) * percent)
        .select("a", "b")
    )


def rare_first(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each set, as many as one shared shingle of a similar set can hide behind.

    Returns ``shingle``, ``id``, ``part``, ``n`` and ``place``, counted from 0.
    Sets are ordered by a fixed number of counters, so what is sent to the
    tasks does not grow; any order gives right results, the better the
    counters tell rare shingles the fewer pairs meet.
    """
    slot = F.pmod(F.col("s"), F.lit(COUNTERS)).cast("int").alias("slot")
    counted = sets.select(F.explode("shingles").alias("s")).groupBy(slot).count().where("count > 1").toPandas()
    counts = np.zeros(COUNTERS, np.uint64)
    counts[counted["slot"].to_numpy(np.int64)] = counted["count"].to_numpy(np.uint64)
    shared = sets.sparkSession.sparkContext.broadcast(counts)

    def order(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in records:
            at = record["shingles"].offsets.to_numpy()
            values = record["shingles"].values.to_numpy()
            rows, places, found, size = [], [], [np.empty(0, np.int64)], []
            for i, (a, b) in enumerate(zip(at[:-1], at[1:])):
                s, n = values[a:b], int(b - a)
                first = n - -(-n * percent // 100) + 1
                ranked = s[np.lexsort((s, shared.value[s % COUNTERS]))][:first]
                found.append(ranked)
                places.append(np.arange(len(ranked)))
                rows.append(np.full(len(ranked), i))
                size.append(np.full(len(ranked), n))
            if not rows:
                continue
            row = pa.array(np.concatenate(rows))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate(found)),
                    record["id"].take(row),
                    record["part"].take(row),
                    pa.array(np.concatenate(size), pa.int64()),
                    pa.array(np.concatenate(places), pa.int64()),
                ],
                names=["shingle", "id", "part", "n", "place"],
            )

    return sets.select("id", "part", "shingles").mapInArrow(order, "shingle long, id long, part long, n long, place long")


def pairs_across(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of sets in different parts (column ``part``) that may be similar enough; none is missed.

    With the shingle at place ``i`` the first that two sets share, they share
    at most ``n - i``; the row stays only if that can suffice for the smallest
    partner among the rows of the shingle. The part with the most rows of a
    shingle is never paired with itself.
    """
    rows = stored(rare_first(sets, percent), "rare-shingles")
    by_part = rows.groupBy("shingle", "part").agg(F.count(F.lit(1)).alias("c"), F.min("n").alias("n"))
    meets = stored(
        by_part.groupBy(F.col("shingle").alias("_s"))
        .agg(F.max_by("part", F.struct("c", "part")).alias("main"), F.min("n").alias("least"), F.count(F.lit(1)).alias("parts"))
        .where("parts > 1"),
        "shared-shingles",
    )

    def share(n, other):  # how many shingles sets of these sizes must share
        return F.ceil((n + other) * percent / (100 + percent))

    least = F.greatest("least", F.ceil(F.col("n") * percent / 100))
    able = stored(rows.join(meets, F.col("shingle") == F.col("_s")).where(F.col("n") - F.col("place") >= share(F.col("n"), least)), "able-shingles")
    x = able.where("part <> main").select(F.col("shingle").alias("xs"), F.col("id").alias("x"), F.col("part").alias("xp"), F.col("n").alias("xn"), F.col("place").alias("xi"))
    y = able.select("shingle", F.col("id").alias("y"), F.col("part").alias("yp"), F.col("n").alias("yn"), F.col("place").alias("yi"))
    most = F.least(F.col("xn") - F.col("xi"), F.col("yn") - F.col("yi"))
    return (
        x.join(y, (F.col("xs") == F.col("shingle")) & (F.col("xp") != F.col("yp")) & (most >= share(F.col("xn"), F.col("yn"))))
        .select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b"))
        .distinct()
    )


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id linked to it in any number of steps.

    Texts without words, NULL included, have an empty set and are linked with
    nothing. Ids are integers; rows that repeat an id and its text are each
    returned, rows without an id belong to the group of their text.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = stored(docs.mapInArrow(sign(percent), "doc_id long, n_shingles long, set_key binary, bands array<long>"), "signatures")
    # Equal sets are one class, named by its smallest id; only classes are compared.
    classes = stored(
        signed.where("set_key is not null").groupBy(F.col("set_key").alias("_key")).agg(F.min("doc_id").alias("id"), F.any_value("bands").alias("bands")),
        "set-classes",
    )
    banded = classes.where("id is not null").select("id", F.explode("bands").alias("bucket"))
    shared = stored(banded.groupBy(F.col("bucket").alias("_b")).agg(F.count(F.lit(1)).alias("c")).where("c > 1"), "buckets")
    members = stored(banded.join(shared, F.col("bucket") == F.col("_b")).select("bucket", "id", "c"), "bucket-members")
    # The member that meets the most others leads, so that one leader serves a group in most of its buckets.
    met = stored(members.groupBy(F.col("id").alias("_i")).agg(F.sum("c").alias("met")), "members-met")
    leaders = stored(
        members.join(met, F.col("id") == F.col("_i")).groupBy(F.col("bucket").alias("_b")).agg(F.max_by("id", F.struct("met", -F.col("id"))).alias("a")),
        "bucket-leaders",
    )
    pairs = members.join(leaders, F.col("bucket") == F.col("_b")).where("id <> a").select("a", F.col("id").alias("b")).distinct()
    texts = docs.join(met.select("_i"), F.col("doc_id") == F.col("_i"), "left_semi").dropDuplicates(["doc_id"])
    sets = stored(texts.mapInArrow(full_sets, "id long, shingles array<long>"), "shingle-sets")
    links = stored(confirmed(pairs, sets, percent), "leader-links")
    parts = components(links).select(F.col("id").alias("_p"), F.col("component_id").alias("part"))
    # Buckets of more than two that still have several parts may hide links between members that don't lead.
    placed = members.where("c > 2").join(parts, F.col("id") == F.col("_p"), "left").select("bucket", "id", F.coalesce("part", "id").alias("part"))
    placed = stored(placed, "placed-members")
    mixed = stored(placed.groupBy(F.col("bucket").alias("_b")).agg(F.min("part").alias("lo"), F.max("part").alias("hi")).where("lo <> hi").select("_b"), "mixed-buckets")
    apart = placed.join(mixed, F.col("bucket") == F.col("_b")).select(F.col("id").alias("_i"), "part").distinct()
    apart = stored(sets.join(apart, F.col("id") == F.col("_i")).select("id", "part", "shingles"), "sets-apart")
    more = confirmed(pairs_across(apart, percent), apart, percent)
    joined = components(links.unionByName(more)).select(F.col("id").alias("_p"), "component_id")
    named = stored(classes.join(joined, F.col("id") == F.col("_p"), "left").select("_key", F.coalesce("component_id", "id").alias("component_id")), "set-components")
    alone = signed.where("set_key is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return signed.where("set_key is not null").join(named, F.col("set_key") == F.col("_key")).select("doc_id", "n_shingles", "component_id").unionByName(alone)


def drop_near_copies(docs: DataFrame, percent: int = DROP_PERCENT) -> DataFrame:
    """``docs`` with all its columns, one document of each group of near copies: the one with the smallest ``doc_id``.

    Ids may repeat or be NULL; such rows are compared like all others, and one
    without an id stays only if its group has none. Texts without words all stay.
    """
    groups = near_groups(docs.select(row_key(docs).alias("doc_id"), "text"), percent=percent)
    grouped = stored(groups.where("n_shingles > 0").select(F.col("doc_id").alias("_k"), "component_id").distinct(), "near-groups")
    company = grouped.groupBy(F.col("component_id").alias("_c")).count().where("count > 1").select("_c")
    grouped = grouped.join(company, F.col("component_id") == F.col("_c"), "left_semi")
    ranked = docs.select(row_rank(docs).alias("rank")).join(grouped, F.col("rank.key") == F.col("_k"))
    ranked = stored(ranked.select("rank", "component_id"), "ranked-copies")
    best = ranked.groupBy(F.col("component_id").alias("_c")).agg(F.min("rank").alias("best"))
    return without_rows(docs, ranked.join(best, F.col("component_id") == F.col("_c")).where("rank <> best").select("rank.key"))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it is the one that stays."""
    return near_groups(read_table(spark, tables_dir, "documents")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
