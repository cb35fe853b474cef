"""How outdated the counting service's replies are: what was published after a result was stored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.clock import DAY, clock_seconds, seconds
from tallyframe.operators.running import running_totals
from tallyframe.plans.service import classify, unique_requests


def happened_by(events: DataFrame, times: DataFrame) -> DataFrame:
    """``at`` and ``by``: how many ``events`` (``at``, ``n``) lie at or before each of the ``times`` (``at``), all in seconds.

    Whole days are summed up first, so a running total covers one day's
    seconds or one row for each day, however many events there are.
    """
    day = F.floor(F.col("at") / DAY)
    events = events.groupBy("at").agg(F.sum("n").alias("n"))
    times = times.where("at is not null").select("at").distinct()
    within = running_totals(events.withColumn("day", day), times.withColumn("day", day), ["day"], inclusive=True).select("at", "before")
    whole = running_totals(
        events.groupBy(day.alias("at")).agg(F.sum("n").alias("n")).withColumn("all", F.lit(0)), times.select(day.alias("at")).distinct().withColumn("all", F.lit(0)), ["all"]
    )
    whole = whole.select(F.col("at").alias("_day"), F.coalesce("before", F.lit(0)).alias("_days"))
    return within.join(whole, day == F.col("_day")).select("at", (F.coalesce("before", F.lit(0)) + F.col("_days")).alias("by"))


def state_at_request(requests: DataFrame, versions: DataFrame, header_names: Sequence[str], key: str = "id", version: str = "updated_on") -> DataFrame:
    """For each answered count request, when its result was computed and what had been published since.

    Returns ``request_id``, ``server_run``, ``categories``, ``computed_at``,
    ``known_reports`` (reports published by the request's time) and
    ``missed_versions`` (versions published after the result was computed, and
    by that time). A run computes a result at its first request, by id, and
    never refreshes it.
    """
    asked = classify(requests, header_names).where("outcome = 'counts'").select("request_id", "server_run", "key")
    asked = asked.join(unique_requests(requests).select("request_id", F.col("ts").cast("timestamp_ntz").alias("ts")), "request_id")
    first = asked.groupBy(F.col("server_run").alias("_r"), F.col("key").alias("_k")).agg(F.min_by("ts", "request_id").alias("computed_at"))
    asked = asked.join(first, (F.col("server_run") == F.col("_r")) & (F.col("key") == F.col("_k")))
    asked = asked.select("*", seconds(F.col("ts")).alias("_now"), seconds(F.col("computed_at")).alias("_then"))
    published = versions.select(F.col(key).alias("id"), clock_seconds(F.col(version)).alias("at")).where("at is not null").distinct()
    times = asked.select(F.col("_now").alias("at")).unionByName(asked.select(F.col("_then").alias("at")))
    reports = happened_by(published.groupBy("id").agg(F.min("at").alias("at")).select("at", F.lit(1).alias("n")), times)
    all_versions = happened_by(published.select("at", F.lit(1).alias("n")), times)

    for time, found, name in (("_now", reports, "known_reports"), ("_now", all_versions, "_by_now"), ("_then", all_versions, "_by_then")):
        asked = asked.join(found.select(F.col("at").alias(time), F.col("by").alias(name)), time)
    return asked.select(
        "request_id", "server_run", F.array_join("key", " ").alias("categories"), "computed_at", "known_reports", F.greatest(F.col("_by_now") - F.col("_by_then"), F.lit(0)).alias("missed_versions")
    )
