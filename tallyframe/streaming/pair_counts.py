"""Pair counts kept current as extract files arrive.

The stream carries extract lines (``file_name``, ``line_no``, ``line``) from a
file source where each file arrives whole. Every micro-batch is parsed by the
standard reading against the shared header, and a streaming aggregate keeps
the counts in Spark's checkpointed state store, partitioned by the pair, so a
stop and restart from the checkpoint resumes without counting a file twice.
Each micro-batch replaces the result table with the complete current counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyframe.operators.categories import check_names
from tallyframe.operators.counts import count_by
from tallyframe.sources.extract import Header, csv_scan

PLACE = "Location Description"
OFFENCE = "Primary Type"


def pair_counts_stream(lines: DataFrame, header: Header, names: Sequence[str] = (PLACE, OFFENCE)) -> DataFrame:
    """Streaming counts of the named header columns over arriving lines."""
    key = check_names(header.names, names)
    return count_by(csv_scan(lines, header), [Header.column(n) for n in key])


def start_pair_counts(
    lines: DataFrame,
    header: Header,
    result_path: str,
    checkpoint_location: str,
    names: Sequence[str] = (PLACE, OFFENCE),
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the counting stream; every batch rewrites ``result_path`` as Parquet.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it runs every ``processing_time``.
    """
    counts = pair_counts_stream(lines, header, names)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_location)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "10 seconds")
    return writer.start()
