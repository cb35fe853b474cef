"""A store of count results, so each set of categories is counted once.

Results live as Parquet under ``<directory>/results/<digest>/`` and a JSON
manifest under ``<directory>/manifest/`` lists them in the order they were
stored. The manifest entry is written after its result, so a result is only
listed once complete. A later session (or a later service start) opened on
the same folder serves the stored results without reading the source.

Requests are keyed by their sorted category names; ``(A, B)`` and ``(B, A)``
are one result, ``(A, A)`` is its own. Empty results are not stored, and
nothing is evicted or refreshed. One writer per store is assumed.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.categories import check_names
from tallyframe.operators.counts import count_by_positional, key_columns, named_result


MANIFEST_SCHEMA = "seq long, names array<string>, path string"



def key_text(key: Sequence[str]) -> str:
    """How a result is listed: its sorted names joined by one space."""
    return " ".join(key)


class CountStore:
    """Count results by category names, computed once and read back afterwards.

    ``source`` is the DataFrame counted (it may be None when only stored
    results are served). ``available`` lists the valid category names, and
    ``column_of`` maps a name to its column in ``source`` (identity by default).
    """

    def __init__(
        self,
        spark: SparkSession,
        directory: str,
        source: DataFrame | None = None,
        available: Sequence[str] | None = None,
        column_of: Callable[[str], str] | None = None,
    ):
        self.spark = spark
        self.directory = directory.rstrip("/")
        self.source = source
        self.available = list(available if available is not None else (source.columns if source is not None else []))
        self.column_of = column_of or (lambda n: n)
        self._entries = self._load_manifest()

    # -- manifest -----------------------------------------------------------
    def _load_manifest(self) -> list[dict]:
        try:
            manifest = self.spark.read.schema(MANIFEST_SCHEMA).json(f"{self.directory}/manifest")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return []  # a new store
        rows = manifest.collect()
        return [r.asDict() for r in sorted(rows, key=lambda r: r["seq"])]

    def _append_manifest(self, entry: dict) -> None:
        self.spark.createDataFrame([entry], MANIFEST_SCHEMA).coalesce(1).write.mode(
            "append"
        ).json(f"{self.directory}/manifest")
        self._entries.append(entry)

    def _find(self, key: tuple[str, ...]) -> dict | None:
        for e in self._entries:
            if tuple(e["names"]) == key:
                return e
        return None

    # -- requests -----------------------------------------------------------
    def stored(self) -> list[tuple[str, ...]]:
        """Keys of the stored results, in the order they were stored."""
        return [tuple(e["names"]) for e in self._entries]

    def computed(self) -> list[str]:
        """Stored results listed by their sorted names joined by a space."""
        return [key_text(k) for k in self.stored()]

    def computed_frame(self) -> DataFrame:
        return self.spark.createDataFrame([(c,) for c in self.computed()], "categories string")

    def validate(self, names: Sequence[str]) -> tuple[str, ...]:
        """Sorted key of a request; unknown names raise before any data is read.

        A store opened without a source or names serves stored keys only.
        """
        if not self.available and self.source is None:
            if not names:
                raise ValueError("no category names given")
            return tuple(sorted(names))
        return tuple(check_names(self.available, names))

    def columns(self, key: Sequence[str]) -> list[str]:
        """Key columns of a stored result: distinct columns in name order."""
        return key_columns(key, self.column_of)

    def counts(self, names: Sequence[str]) -> DataFrame:
        """``count_by`` for the names, from the store when it holds the result.

        A hit reads only the stored Parquet. A miss counts ``source``, writes the
        result and lists it if it has rows.
        """
        key = self.validate(names)
        hit = self._find(key)
        if hit is not None:
            return self._read(hit, key)
        if self.source is None:
            raise LookupError(f"no stored result for {key_text(key)!r} and no source to count")
        cols = self.columns(key)
        check_names(self.source.columns, cols)
        result = count_by_positional(self.source, cols)
        path = f"{self.directory}/results/{hashlib.sha1(json.dumps(list(key)).encode()).hexdigest()}"
        obs = Observation()
        result.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
        entry = {"seq": len(self._entries), "names": list(key), "path": path}
        if obs.get["rows"] > 0:
            self._append_manifest(entry)
        return self._read(entry, key)

    def _read(self, entry: dict, key: tuple[str, ...]) -> DataFrame:
        return named_result(self.spark.read.parquet(entry["path"]), self.columns(key))

    def results(self) -> list[tuple[tuple[str, ...], DataFrame]]:
        """Every stored result with its key, in stored order."""
        return [(tuple(e["names"]), self._read(e, tuple(e["names"]))) for e in self._entries]
