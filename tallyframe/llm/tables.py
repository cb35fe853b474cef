"""Small helpers shared by the text operators: reading tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import scratch_path

#: White space that is not one space already.
LONG_RUN = r"\x20[\x20\x09-\x0D]+|[\x09-\x0D][\x20\x09-\x0D]*"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a tables folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    Later steps read the files instead of repeating the work, also after an
    executor is lost, and joins see a plain scan, whose skewed partitions
    adaptive execution can split.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(docs: DataFrame) -> Column:
    """A key of a row's ``doc_id`` and ``text``, for tables whose ids may repeat or be NULL; rows equal in both share it."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def row_rank(docs: DataFrame) -> Column:
    """Orders rows by ``doc_id``, NULL last; the key of the row decides between equal ids and tells which row it is."""
    return F.struct(docs["doc_id"].isNull().alias("none"), docs["doc_id"].alias("id"), row_key(docs).alias("key"))


def without_rows(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` with all its columns, without the rows whose ``row_key`` is in the one column of ``gone``."""
    gone = gone.toDF("_gone").distinct()
    return docs.join(gone, row_key(docs) == gone["_gone"], "left_anti")


def without_repeats_of_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each ``doc_id`` and ``text``; only rows that are repeated are moved."""
    keys = docs.select(row_key(docs).alias("_k")).groupBy("_k").count().where("count > 1").select("_k")
    keys = stored(keys, "repeated-rows")
    once = docs.join(keys, row_key(docs) == keys["_k"], "left_anti")
    return once.unionByName(docs.join(keys, row_key(docs) == keys["_k"], "left_semi").dropDuplicates(["doc_id", "text"]))


def one_spaced(text: Column) -> Column:
    """``text`` with each run of white space as one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), LONG_RUN, " ")


def spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))
