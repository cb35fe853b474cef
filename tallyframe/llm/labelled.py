"""Choosing documents to learn from, and held-out ones to test on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id, written as text, modulo ``folds``."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)), F.lit(0))


def drawn(docs: DataFrame, most: int, id_col: str = "doc_id") -> DataFrame:
    """About ``most`` rows and no more, the same in every run: those whose id has the smallest hash.

    Only rows below a hash that the number of all rows gives are sorted, so
    what meets in one task does not grow with the input.
    """
    share = min(1.0, 1.2 * most / max(1, docs.count()))
    number = F.xxhash64(id_col, F.lit(17))
    return docs.where(number <= F.lit(min(2**63 - 1, int(share * 2**64) - 2**63))).orderBy(number, id_col).limit(most)
