"""Session settings the jobs rely on: the shared checkpoint folder.

The cluster names a shared folder in ``spark.checkpoint.dir``; lineage is cut
there with ``DataFrame.checkpoint`` and intermediate tables are written under
it, so a lost executor never loses work that cannot be recomputed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises when none is set."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a folder shared by the cluster"
        )
    return d.rstrip("/")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))
    return df.checkpoint(eager=True)


#: Session setting: how many partitions CPU-heavy jobs deal their input into before parsing. Off unless set.
PARSE_PARTITIONS = "spark.tallyframe.parsePartitions"


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt into as many partitions as ``spark.tallyframe.parsePartitions`` says, by ``keys`` or in turn.

    Worth setting for a small file of one row group, which is read as one
    partition and would be parsed by a single task. Without the setting the
    input keeps its layout, whatever its size.
    """
    partitions = df.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return df.repartition(int(partitions), *keys) if partitions else df


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder path under the checkpoint folder, unique to this call."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
