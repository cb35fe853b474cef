"""From raw documents to a training mix: what is toxic, copied or leaked goes, the rest is mixed by source.

Each stage takes the session, the documents that the stage before kept and
the tables folder. All stages but the last return documents with the columns
they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.llm.decontamination import drop_leaks
from tallyframe.llm.exact_dedup import drop_exact_copies
from tallyframe.llm.mixing import mixed_blocks
from tallyframe.llm.near_dedup import drop_near_copies
from tallyframe.llm.tables import read_table, stored
from tallyframe.llm.toxicity import drop_toxic, training_labels


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a classifier learned from the ``labels`` table does not find toxic."""
    return drop_toxic(docs, training_labels(read_table(spark, sf_dir, "labels")))


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group of near copies."""
    return drop_near_copies(docs)


def without_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no item of the ``benchmark`` table."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blocks of 2,048 words from all sources in their target shares, dealt into output shards."""
    return mixed_blocks(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_leaks),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
