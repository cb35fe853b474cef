"""Toxicity scores learned from confirmed toxic texts and unlabelled text.

Only positive labels are used: everything else counts as unlabelled, which
may hide toxic texts. The classifier minimises the non-negative estimate of
the risk, in which the share of toxic texts (the class prior) corrects the
loss of the unlabelled texts, and which is kept from falling below zero.

A text's features are its words and how its words begin, present or not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.hashing import BY_PUNCTUATION, batches, blocks, text_bytes
from tallyframe.llm.labelled import drawn, remainder
from tallyframe.llm.tables import read_table, row_key, stored, without_rows

#: Features are hashed into so many slots; words count whole and by their first 4 to 10 bytes.
SLOTS = 1 << 22
BEGINNINGS = range(4, 11)
#: Texts to learn from, at most, unless a caller says otherwise.
MOST_TOXIC, MOST_UNLABELLED = 3000, 5000
TOXIC_FROM = 0.3
FOLDS, HELD_OUT = 4, 2


def features(column: pa.Array, only: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The rows and feature slots of a batch, each pair once; ``only`` tells which slots matter."""
    _, at = text_bytes(column)
    pairs = [np.empty(0, np.int64)]
    for block in blocks(column, BY_PUNCTUATION):
        row = np.searchsorted(at, block.begin + block.at, "right") - 1
        length = block.end - block.begin
        for size in (0, *BEGINNINGS):
            has = length > size if size else slice(None)
            begin = block.begin[has]
            slot = (block.hashes(begin, begin + size if size else block.end) >> np.uint64(42)).astype(np.int64)
            pair = row[has] * SLOTS + slot
            pairs.append(pair if only is None else pair[only[slot]])
    pair = np.unique(np.concatenate(pairs))
    return pair // SLOTS, pair % SLOTS


def sample_features(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for record in batches(records, "text", 4 << 20):
        row, slot = features(record["text"])
        ends = np.searchsorted(row, np.arange(len(record) + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [record["toxic"], record["key"], pa.ListArray.from_arrays(pa.array(ends), pa.array(slot.astype(np.int32)))], names=["toxic", "key", "slots"]
        )


def train(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, rounds: int = 600, rate: float = 0.05) -> tuple[np.ndarray, float]:
    """Weights per slot and a bias that minimise the non-negative positive-unlabelled risk with sigmoid loss.

    Only slots that toxic texts have at three times the rate of unlabelled
    ones, and four standard deviations more often, get a weight.
    """
    weights = np.zeros(SLOTS, np.float32)
    if not sum(map(len, toxic)) or not unlabelled:
        return weights, float(np.log(max(prior, 1e-3) / (1 - min(prior, 0.999))))
    slots, in_toxic = np.unique(np.concatenate(toxic), return_counts=True)
    in_rest = np.zeros(len(slots), np.int64)
    for text in unlabelled:
        at = np.searchsorted(slots, text)
        at[at == len(slots)] = 0
        in_rest[at[slots[at] == text]] += 1
    chance_of = (in_rest + 1) * (len(toxic) / len(unlabelled))
    kept = slots[(in_toxic >= 3 * chance_of) & (in_toxic - chance_of >= 4 * np.sqrt(chance_of + 0.5))]
    number = np.full(SLOTS, -1, np.int32)
    number[kept] = np.arange(len(kept))

    def matrix(texts):
        row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        column = number[np.concatenate(texts)]
        return row[column >= 0], column[column >= 0], len(texts)

    p, u = matrix(toxic), matrix(unlabelled)
    w, bias = np.zeros(len(kept)), float(np.log(prior / (1 - prior)))
    first, second = np.zeros(len(kept) + 1), np.zeros(len(kept) + 1)

    def margin(m):
        return np.bincount(m[0], w[m[1]], m[2]) + bias

    def gradient(m, slope):  # of the mean loss with these slopes per text
        return np.append(np.bincount(m[1], slope[m[0]], len(kept)), slope.sum()) / m[2]

    def chance(z):
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    for t in range(1, rounds + 1):
        zp, zu = margin(p), margin(u)
        cp, cu = chance(zp), chance(zu)
        negative = cu.mean() - prior * cp.mean()
        of_negative = gradient(u, cu * (1 - cu)) - prior * gradient(p, cp * (1 - cp))
        if negative >= 0:
            g = of_negative - prior * gradient(p, cp * (1 - cp))
        else:  # the estimate fell below zero, which only overfitting explains: step back
            g = -of_negative
        g += 1e-5 * np.append(w, 0)
        first, second = 0.9 * first + 0.1 * g, 0.999 * second + 0.001 * g * g
        move = rate * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.999**t)) + 1e-8)
        w, bias = w - move[:-1], bias - float(move[-1])
    weights[kept] = w
    return weights, bias


def learn(docs: DataFrame, labels: DataFrame, most_toxic: int = MOST_TOXIC, most_unlabelled: int = MOST_UNLABELLED) -> tuple[np.ndarray, float]:
    """The classifier for ``docs`` (``doc_id``, ``text``) from the rows of ``labels`` with ``toxic`` 1.

    At most ``most_toxic`` toxic and ``most_unlabelled`` unlabelled texts are
    read. The class prior is the share of toxic texts among labelled ones.
    """
    labels = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = labels.agg(F.avg("toxic")).first()[0]
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    toxic = texts.join(F.broadcast(drawn(labels.where("toxic = 1"), most_toxic).select("doc_id")), "doc_id", "left_semi").withColumn("toxic", F.lit(True))
    rest = texts.join(F.broadcast(drawn(texts.select("doc_id"), most_unlabelled)), "doc_id", "left_semi").withColumn("toxic", F.lit(False))
    sample = toxic.unionByName(rest).select("text", "toxic", F.xxhash64("doc_id", "text").alias("key")).mapInArrow(sample_features, "toxic boolean, key long, slots array<int>")
    found = stored(sample, "toxicity-sample").toArrow().sort_by([("toxic", "ascending"), ("key", "ascending")])
    flags = found["toxic"].to_numpy()
    column = found["slots"].combine_chunks()
    ends, values = column.offsets.to_numpy(), column.values.to_numpy()
    rows = [values[a:b] for a, b in zip(ends[:-1], ends[1:])]
    prior = min(0.9, max(0.001, share or 0.001))
    return train([r for r, f in zip(rows, flags) if f], [r for r, f in zip(rows, flags) if not f], prior)


def scored(docs: DataFrame, labels: DataFrame, most_toxic: int = MOST_TOXIC, most_unlabelled: int = MOST_UNLABELLED) -> DataFrame:
    """``doc_id`` and ``score``, the chance that the whole text is toxic, for every row; NULL texts count as empty."""
    return applied(docs, *learn(docs, labels, most_toxic, most_unlabelled))


def applied(docs: DataFrame, weights: np.ndarray, bias: float) -> DataFrame:
    """``doc_id`` and the ``score`` that a classifier gives the text, for every row."""
    used = np.flatnonzero(weights)
    model = docs.sparkSession.sparkContext.broadcast((used, weights[used], bias))

    def read(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, values, bias = model.value
        table = np.zeros(SLOTS, np.float32)
        table[slots] = values
        for record in batches(records, "text", 4 << 20):
            row, slot = features(record["text"], table != 0)
            z = np.bincount(row, table[slot], len(record)) + bias
            yield pa.RecordBatch.from_arrays([record["doc_id"], pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(read, "doc_id long, score double")


def training_labels(labels: DataFrame) -> DataFrame:
    return labels.where(remainder(FOLDS) != HELD_OUT)


def drop_toxic(docs: DataFrame, labels: DataFrame, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """``docs`` with all its columns, without the documents that score ``toxic_from`` or more; ids may repeat or be NULL."""
    found = applied(docs.select(row_key(docs).alias("doc_id"), "text"), *learn(docs, training_labels(labels)))
    return without_rows(docs, found.where(F.col("score") >= toxic_from).select("doc_id"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the documents is held out from learning."""
    labels = read_table(spark, tables_dir, "labels")
    return scored(read_table(spark, tables_dir, "documents"), training_labels(labels)).select(
        "doc_id", (remainder(FOLDS) == HELD_OUT).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )
