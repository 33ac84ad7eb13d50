"""Load bookkeeping: announced versus landed extract files, and late loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def extract_completeness(records: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per file seen in either the manifest or the records.

    Both sides are reduced to one row per file before a full outer join, so
    the join sees at most one row per file and side.
    """
    announced = manifest.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("announcements"), F.min("extract_date").alias("_announced_date")
    )
    landed = records.groupBy("source_file").agg(F.count(F.lit(1)).alias("_rows"), F.min("extract_date").alias("_landed_date"))
    joined = announced.join(landed, "source_file", "full_outer")
    return joined.select(
        "source_file",
        F.coalesce("_announced_date", "_landed_date").alias("extract_date"),
        F.coalesce("announcements", F.lit(0)).cast("bigint").alias("announcements"),
        F.col("_rows").isNotNull().alias("landed"),
        F.coalesce("_rows", F.lit(0)).cast("bigint").alias("rows"),
    )


def delay_hours(extract_date: str = "extract_date", loaded_at: str = "loaded_at"):
    """Hours from the start (00:00 UTC) of the day after the business date to the load.

    Computed on epoch values, so the result does not depend on the session
    time zone.
    """
    day_after_us = (F.unix_date(F.col(extract_date)).cast("bigint") + F.lit(1)) * F.lit(86_400_000_000)
    return (F.unix_micros(F.col(loaded_at)) - day_after_us).cast("double") / F.lit(3_600_000_000.0)


def late_extracts(records: DataFrame, allowance_hours: float = 48.0) -> DataFrame:
    """Files loaded more than ``allowance_hours`` after their business day ended."""
    per_file = records.groupBy("source_file").agg(
        F.min("extract_date").alias("extract_date"), F.min("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("rows")
    )
    return (
        per_file.withColumn("delay_hours", delay_hours())
        .where(F.col("delay_hours") > F.lit(float(allowance_hours)))
        .select("source_file", "extract_date", "loaded_at", "delay_hours", "rows")
    )


def sender_lateness(records: DataFrame, manifest: DataFrame, allowance_hours: float = 48.0) -> DataFrame:
    """Per sending system: files announced, landed and loaded late, and mean delay.

    Files are reduced to one row each on both sides before the join; a file
    announced by several senders counts for each of them, and an unannounced
    file counts under a null sender (as does a file announced without one).
    """
    announced = manifest.select("source_file", "sender").distinct().withColumn("_announced", F.lit(True))
    landed = records.groupBy("source_file").agg(F.min("extract_date").alias("extract_date"), F.min("loaded_at").alias("loaded_at"))
    landed = landed.withColumn("_delay", delay_hours())
    joined = announced.join(landed, "source_file", "full_outer")
    return joined.groupBy("sender").agg(
        F.count_distinct(F.when(F.col("_announced"), F.col("source_file"))).alias("files_announced"),
        F.count_distinct(F.when(F.col("_delay").isNotNull(), F.col("source_file"))).alias("files_landed"),
        F.count_distinct(F.when(F.col("_delay") > F.lit(float(allowance_hours)), F.col("source_file"))).alias("files_late"),
        F.avg("_delay").alias("mean_delay_hours"),
    )
