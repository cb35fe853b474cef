"""Exact deduplication by progressive refinement.

Texts are equal when they are identical after every run of white space is
replaced by one space. Rows are grouped by length and the hash of a short
prefix first; the full text is hashed only for rows whose group has company.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.tables import one_spaced, read_table, row_rank, stored, without_repeats_of_rows, without_rows

#: Groups with company are marked in this many slots, so the broadcast table of marks has at most as many rows.
MARK_SLOTS = 1 << 20


def exact_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    prefix_chars: int = 256,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``extra`` columns.

    ``keep_id`` is the smallest id among the rows with an equal text and
    ``group_size`` their number. NULL texts count as empty; empty texts form
    one group like any other. Rows that repeat an id and its text are all
    marked kept if the id is the one that stays. Rows without an id never
    stay unless their whole group has none. ``extra`` holds expressions over
    the input that are carried into the result.

    1. One scan counts the rows of each (length, prefix hash) group.
    2. A second scan hashes the full text of rows in groups of two or more.
       The groups are marked in a fixed number of slots; a slot shared by
       chance only causes a hash that was not needed.
    3. The full hashes are counted with partial aggregation, so a group of
       copies of any size reaches the shuffle as one row per task.
    """
    text = one_spaced(F.col(text_col))
    shape = F.xxhash64(F.length(text), F.xxhash64(F.substring(text, 1, prefix_chars)))
    slot = F.pmod(shape, F.lit(MARK_SLOTS)).cast("int")
    company = docs.groupBy(shape.alias("shape")).count().where("count > 1")
    marks = company.select(F.pmod("shape", F.lit(MARK_SLOTS)).cast("int").alias("_slot")).distinct()
    carried = {f"_x{i}": e for i, e in enumerate((extra or {}).values())}
    hashed = stored(
        docs.select(F.col(id_col).alias("doc_id"), slot.alias("_at"), text.alias("_text"), *[e.alias(n) for n, e in carried.items()])
        .join(F.broadcast(marks), F.col("_at") == F.col("_slot"), "left")
        .select("doc_id", F.when(F.col("_slot").isNotNull(), F.sha2("_text", 256)).alias("_full"), *carried),
        "text-hashes",
    )
    groups = stored(
        hashed.where("_full is not null")
        .groupBy(F.col("_full").alias("_key"))
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1"),
        "text-groups",
    )
    alone = hashed.where("_full is null").select("*", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    compared = (
        hashed.where("_full is not null")
        .join(groups, F.col("_full") == F.col("_key"), "left")
        .select(
            *hashed.columns,
            F.when(F.col("_key").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        )
    )
    return alone.unionByName(compared).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        *[F.col(n).alias(name) for n, name in zip(carried, extra or {})],
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, one row of each text: the one with the smallest ``doc_id``.

    Ids may repeat or be NULL; a row without an id stays only if no other has its text.
    """
    single = without_repeats_of_rows(docs)
    groups = exact_groups(single.select(row_rank(single).alias("doc_id"), "text"))
    return without_rows(single, groups.where("not kept").select("doc_id.key"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for each document's text, with the text's SHA-256."""
    docs = read_table(spark, tables_dir, "documents")
    digest = F.sha2(one_spaced(F.col("text")), 256)
    return exact_groups(docs, extra={"text_sha256": digest})


#: The same result in SQL.
DOCUMENT_COPIES_SQL = r"""
WITH t AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body FROM documents
)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = min(doc_id) OVER g AS kept, sha256(body) AS text_sha256
FROM t WINDOW g AS (PARTITION BY body)
"""
