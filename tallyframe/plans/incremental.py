"""Stored count results that follow the extract files they were counted from.

Files are delivered again when they were corrected, and new ones are added. A
ledger knows the content of every file by a fingerprint, and the counts of
every file are kept by themselves. A delivery counts its new and changed files
only, adds their counts to the results and takes the old counts of the changed
files out. Everything lies under one folder, in one subfolder per delivery:

* ``ledger``: ``file_name``, its ``fingerprint`` and the delivery ``seq``,
* ``counts``: the counts of each file,
* ``results``: all results as they stand after the delivery.

A delivery's ledger is written last. What is left of one that was broken off is
not listed there, and the next delivery writes over it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.categories import check_names, quoted
from tallyframe.plans.store import key_text
from tallyframe.sources.extract import Header, csv_scan

LEDGER = "file_name string, fingerprint string"
RESULT = "categories string, values array<string>, count long"


def fingerprints(lines: DataFrame) -> DataFrame:
    """``file_name`` and a fingerprint of its numbered lines, whatever their order."""
    line = F.xxhash64("line_no", "line").cast("decimal(38,0)")
    other = F.xxhash64("line", "line_no", F.lit(1)).cast("decimal(38,0)")
    return lines.groupBy("file_name").agg(F.concat_ws(":", F.count(F.lit(1)), F.sum(line), F.sum(other)).alias("fingerprint"))


class IncrementalCounts:
    """Counts of extract files by several sets of categories, kept up to date under ``folder``.

    ``requests`` lists the sets by their header names; a folder always takes
    the same ones. One delivery is taken in at a time.
    """

    def __init__(self, spark: SparkSession, folder: str, header: Header, requests: Sequence[Sequence[str]]):
        self.spark, self.folder, self.header = spark, folder.rstrip("/"), header
        self.keys = [sorted(check_names(header.names, names)) for names in requests]
        # Writing no rows makes the folders, so that they can be read before the first delivery.
        for name, schema in (("ledger", LEDGER), ("counts", f"file_name string, {RESULT}"), ("results", RESULT)):
            spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{self.folder}/{name}/seq=0")

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(f"{schema}, seq long").parquet(f"{self.folder}/{name}")

    def _last(self) -> int:
        return self._read("ledger", LEDGER).agg(F.max("seq")).first()[0] or 0

    def ledger(self) -> DataFrame:
        """Every file's last ``fingerprint`` and the delivery ``seq`` that brought it."""
        newest = F.max_by("fingerprint", "seq").alias("fingerprint"), F.max("seq").alias("seq")
        return self._read("ledger", LEDGER).groupBy("file_name").agg(*newest)

    def counted(self, lines: DataFrame) -> DataFrame:
        """The counts of each file: ``file_name``, ``categories``, ``values``, ``count``, from one reading of the lines."""
        rows = csv_scan(lines, self.header, provenance=True)
        sets = [
            F.struct(F.lit(key_text(key)).alias("categories"), F.array(*[quoted(Header.column(n)) for n in key]).alias("values")) for key in self.keys
        ]
        return rows.select("file_name", F.explode(F.array(*sets)).alias("_s")).groupBy("file_name", "_s.categories", "_s.values").count()

    def take_in(self, lines: DataFrame) -> DataFrame:
        """Takes in a delivery of whole files (``file_name``, ``line_no``, ``line``) and returns the ``file_name`` of those new or changed.

        A file that is delivered again replaces its earlier content; one
        delivered unchanged is not counted again.
        """
        known = self.ledger().select(F.col("file_name").alias("_f"), F.col("fingerprint").alias("_before"), F.col("seq").alias("_since"))
        found = fingerprints(lines).join(known, F.col("file_name") == F.col("_f"), "left").where(~F.col("fingerprint").eqNullSafe(F.col("_before")))
        path = f"{self.folder}/{{}}/seq={self._last() + 1}"
        found.write.mode("overwrite").parquet(path.format("changes"))
        changes = self.spark.read.parquet(path.format("changes"))
        names = changes.select("file_name")
        if names.isEmpty():
            return names
        self.counted(lines.join(names, "file_name", "left_semi")).write.mode("overwrite").parquet(path.format("counts"))
        added = self.spark.read.parquet(path.format("counts"))
        replaced = changes.where("_since is not null").select(F.col("_f").alias("file_name"), F.col("_since").alias("seq"))
        removed = self._read("counts", f"file_name string, {RESULT}").join(replaced, ["file_name", "seq"]).withColumn("count", -F.col("count"))
        parts = [df.select("categories", "values", "count") for df in (self.results(), added, removed)]
        results = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("categories", "values").agg(F.sum("count").alias("count"))
        results.where("count > 0").write.mode("overwrite").parquet(path.format("results"))
        changes.select("file_name", "fingerprint").write.mode("overwrite").parquet(path.format("ledger"))
        return names

    def results(self) -> DataFrame:
        """All results after the last delivery: ``categories``, the names joined by one space, ``values`` in their order, ``count``."""
        return self.spark.read.schema(RESULT).parquet(f"{self.folder}/results/seq={self._last()}")
