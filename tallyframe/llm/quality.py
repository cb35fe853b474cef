"""Quality scores from supervised subword embeddings.

Every word, pair of neighbouring words and run of two or three bytes has a
learned vector, shared by hash. Pairs are hashed by their difference, so all
immediate repeats of a word share one vector. A text is the average of its vectors, and a softmax over it
gives the chance of good quality. Vectors and output weights are learned
together by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.hashing import BLOCK, batches, blocks, byte_values, mix, text_bytes
from tallyframe.llm.labelled import drawn, remainder
from tallyframe.llm.tables import read_table, stored

SLOTS = 1 << 18
DIMENSIONS = 8
GRAMS = (2, 3)
#: Labelled texts to learn from, at most, unless a caller says otherwise.
MOST_LABELLED = 4000
GOOD_FROM = 0.5
FOLDS, HELD_OUT = 3, 1
#: Words are split at white space; capitals count as they are.
EXACT = byte_values(b" \t\n\x0b\x0c\r", fold=False)


def subwords(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows, in order, and slots of the words, word pairs and character runs of a batch, in parts."""
    _, at = text_bytes(column)
    for block in blocks(column, EXACT):
        size = block.stop - block.at
        edges = np.clip(at - block.at, 0, size)
        row_of = np.repeat(np.arange(len(column)), np.diff(edges))
        row, word = row_of[block.begin], block.hashes(block.begin, block.end)
        yield row, (word >> np.uint64(46)).astype(np.int64)
        follows = row[1:] == row[:-1]
        yield row[1:][follows], (mix(word[1:] - word[:-1])[follows] >> np.uint64(46)).astype(np.int64)
        for n in GRAMS:
            begin = np.arange(max(0, size - n + 1))
            begin = begin[row_of[begin] == row_of[begin + n - 1]]
            yield row_of[begin], (block.hashes(begin, begin + n) >> np.uint64(46)).astype(np.int64)


def sample_counts(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``quality``, the text's ``key``, and how often each slot occurs in it."""
    for record in batches(records, "text", BLOCK):
        pairs = np.concatenate([np.empty(0, np.int64), *(row * SLOTS + slot for row, slot in subwords(record["text"]))])
        pair, count = np.unique(pairs, return_counts=True)
        ends = pa.array(np.searchsorted(pair // SLOTS, np.arange(len(record) + 1)).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [
                record["quality"],
                record["key"],
                pa.ListArray.from_arrays(ends, pa.array((pair % SLOTS).astype(np.int32))),
                pa.ListArray.from_arrays(ends, pa.array(count.astype(np.int32))),
            ],
            names=["quality", "key", "slots", "counts"],
        )


def train(texts: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, rounds: int = 12, rate: float = 1.0) -> tuple[np.ndarray, float]:
    """The log-odds of good quality that each slot adds to a text's average, and a bias.

    ``texts`` holds the slots and counts of each text. The vectors only act
    through the output weights, so their product is all that scoring needs.
    """
    rng = np.random.default_rng(7)
    vectors = (rng.random((SLOTS, DIMENSIONS), np.float32) - 0.5) / DIMENSIONS
    output, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    steps, done = rounds * len(texts), 0
    for _ in range(rounds):
        for k in rng.permutation(len(texts)):
            slots, counts = texts[k]
            pace = rate * (1 - done / steps)
            done += 1
            share = (counts / max(1, counts.sum())).astype(np.float32)
            mean = share @ vectors[slots]
            z = mean @ output + bias
            odds = np.exp(z - z.max())
            miss = odds / odds.sum()
            miss[int(good[k])] -= 1
            back = output @ miss
            output -= pace * np.outer(mean, miss)
            bias -= 0.1 * pace * miss
            vectors[slots] -= pace * share[:, None] * back * np.float32(len(slots) ** 0.5)
    return vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0])


def learn(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> tuple[np.ndarray, float]:
    """The classifier for ``docs`` (``doc_id``, ``text``) from at most ``most_labelled`` rows of ``labels`` with a ``quality``.

    The texts are learned from in an order of their own, however the input is partitioned.
    """
    labels = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn(labels, most_labelled)), "doc_id").select("quality", F.xxhash64("doc_id", "text").alias("key"), "text")
    found = stored(sample.mapInArrow(sample_counts, "quality int, key long, slots array<int>, counts array<int>"), "quality-sample").toArrow()
    found = found.sort_by("key")
    slots, counts = found["slots"].combine_chunks(), found["counts"].combine_chunks()
    ends, s, c = slots.offsets.to_numpy(), slots.values.to_numpy(), counts.values.to_numpy()
    return train([(s[a:b], c[a:b]) for a, b in zip(ends[:-1], ends[1:])], found["quality"].to_numpy())


def scored(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> DataFrame:
    """``doc_id`` and ``score``, the chance that the whole text is of good quality; NULL texts count as empty."""
    model = docs.sparkSession.sparkContext.broadcast(learn(docs, labels, most_labelled))

    def read(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        added, bias = model.value
        for record in batches(records, "text", BLOCK):  # a text shares a block with whole texts, or has its own
            total, n = np.zeros(len(record)), np.zeros(len(record))
            for row, slot in subwords(record["text"]):
                total += np.bincount(row, added[slot], len(record))
                n += np.bincount(row, minlength=len(record))
            z = total / np.maximum(n, 1) + bias
            yield pa.RecordBatch.from_arrays([record["doc_id"], pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(read, "doc_id long, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a third of the documents is held out from learning."""
    labels = read_table(spark, tables_dir, "labels").where(remainder(FOLDS) != HELD_OUT)
    return scored(read_table(spark, tables_dir, "documents"), labels).select(
        "doc_id", (remainder(FOLDS) == HELD_OUT).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )
