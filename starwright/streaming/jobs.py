"""Structured Streaming jobs over arriving extract files.

Sources are file streams: every new file in the landing folder is read once,
and the offsets of each micro-batch are logged in the query's checkpoint
before it runs.  Two patterns keep results exactly once across restarts:

* Record streams keep the records seen first in a table beside the offsets, in
  the query's checkpoint, one partition per batch.  A batch is compared with
  those of earlier batches as a Spark job that sends only hashes through the
  shuffle, so memory does not grow with the records seen.  Each batch
  reads all earlier records for this: let extracts arrive in few large batches.
* All ``foreachBatch`` jobs write every output keyed by the batch id or by the
  source file, replacing only those partitions.  A batch replayed after a
  stop carries the same rows (its offsets were logged), so it rewrites the
  same partitions instead of adding to them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starwright.model import FILL_DEFAULTS, IMPACT_RECORDS_SCHEMA, LANDED_LINES_SCHEMA, RECORD_COLUMNS, RECORD_SCHEMA, WORKFORCE
from starwright.operators import clean, dimensions
from starwright.operators.distinct import distinct_rows, new_rows
from starwright.operators.joins import join_small
from starwright.operators.ordered import slice_by_range, with_neighbour
from starwright.sources import files, landing, warehouse


def arriving_records(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New extract files under ``source`` as a stream of raw records."""
    reader = spark.readStream.schema(IMPACT_RECORDS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def arriving_lines(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New landed files under ``source`` (each holding one file's lines) as a stream."""
    reader = spark.readStream.schema(LANDED_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _store_first_seen(batch: DataFrame, batch_id: int, seen: str) -> DataFrame:
    """Store the batch's records that equal no earlier one in all record columns; return those of all batches so far.

    ``seen`` has a partition per batch, and a replayed batch replaces its own.
    """
    spark = batch.sparkSession
    stored = spark.read.schema(T.StructType([*RECORD_SCHEMA.fields, T.StructField("batch_id", T.LongType())]))
    records = batch.select(*RECORD_COLUMNS)
    listing = files.list_files(spark, seen, "*.parquet")
    if listing is None or listing.isEmpty():
        new = distinct_rows(records)
    else:
        new = new_rows(records, stored.parquet(seen).where(F.col("batch_id") < batch_id).select(*RECORD_COLUMNS))
    new.write.mode("overwrite").parquet(files.table_path(seen, f"batch_id={batch_id}"))
    return stored.parquet(seen).where(F.col("batch_id") <= batch_id)


def _start(writer, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _first_seen_stream(
    stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool, processing_time: str | None
) -> StreamingQuery:
    """Calls ``write`` after every batch with all distinct records so far, their batch_id included, and the batch's id."""

    def process(batch: DataFrame, batch_id: int) -> None:
        write(_store_first_seen(batch, batch_id, files.table_path(checkpoint, "first-seen")), batch_id)

    return _start(stream.select(*RECORD_COLUMNS).writeStream.foreachBatch(process), checkpoint, available_now, processing_time)


def status_counts_stream(
    stream: DataFrame, out: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Job status counts of distinct records, rewritten to ``out`` after every batch."""

    def write(records: DataFrame, batch_id: int) -> None:
        records.groupBy("job_status").agg(F.count(F.lit(1)).alias("count")).write.mode("overwrite").parquet(out)

    return _first_seen_stream(stream, write, checkpoint, available_now, processing_time)


def industry_productivity_stream(
    stream: DataFrame, out: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Mean productivity change per industry over distinct records (missing as 0)."""

    def write(records: DataFrame, batch_id: int) -> None:
        filled = clean.fill_defaults(records, FILL_DEFAULTS)
        filled.groupBy("industry").agg(F.avg("productivity_change_pct").alias("avg_productivity")).write.mode("overwrite").parquet(out)

    return _first_seen_stream(stream, write, checkpoint, available_now, processing_time)


def fact_append_stream(
    stream: DataFrame, out: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Fact rows of first-seen records appended to a Parquet table, exactly once.

    Each batch adds a partition; :func:`read_appended_facts` reads the rows of all.
    """

    def write(records: DataFrame, batch_id: int) -> None:
        facts = clean.with_salary_change(clean.fill_defaults(records.where(F.col("batch_id") == batch_id), FILL_DEFAULTS))
        facts.select(*WORKFORCE.fact_columns).write.mode("overwrite").parquet(files.table_path(out, f"batch_id={batch_id}"))

    return _first_seen_stream(stream, write, checkpoint, available_now, processing_time)


def read_appended_facts(spark: SparkSession, out: str) -> DataFrame:
    """Fact rows of every batch written so far."""
    return spark.read.parquet(out).select(*WORKFORCE.fact_columns)


def csv_ingest_stream(
    lines: DataFrame, out_base: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Parse each arriving landed file into records and quarantined lines.

    A file arrives whole in one batch, so its own header is in the batch.
    Both outputs are partitioned by file and each batch replaces only its
    files' partitions.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = landing.tag_landed_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            records, quarantine = landing.split_tagged(tagged)
            files.replace_partitions(records, files.table_path(out_base, "records"), "source_file")
            files.replace_partitions(quarantine, files.table_path(out_base, "quarantine"), "source_file")
        finally:
            tagged.unpersist()

    return _start(lines.writeStream.foreachBatch(write), checkpoint, available_now, processing_time)


def _epoch_micros_of_day_after(date_col: str):
    return (F.unix_date(F.col(date_col)).cast("bigint") + F.lit(1)) * F.lit(86_400_000_000)


def daily_extract_counts_stream(
    stream: DataFrame,
    out_base: str,
    checkpoint: str,
    allowance_days: int = 3,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Rows per extract date, with rows that arrive too late set aside.

    Rows arrive in loaded_at order.  A row's watermark is the greatest
    loaded_at among rows that arrived strictly before it, minus the
    allowance: within a batch that is the previous distinct load time, and
    across batches the greatest load time of all earlier batches (kept in a
    progress table keyed by batch id).  A row is late when the end of its
    extract date is at or before its watermark.  Counts, late rows and
    progress are each written to the batch's own partition, so a replayed
    batch replaces its own output and the result does not depend on how the
    arrivals were split into batches.
    """
    allowance_us = allowance_days * 86_400_000_000
    progress_path = files.table_path(out_base, "_progress")
    counts_path = files.table_path(out_base, "counts")
    late_path = files.table_path(out_base, "late_rows")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = None
        listing = files.list_files(spark, progress_path, "*.parquet")
        if listing is not None and not listing.isEmpty():
            earlier = spark.read.parquet(progress_path).where(F.col("batch_id") < batch_id).agg(F.max("max_loaded_us")).first()[0]
        stamps = batch.select(F.unix_micros("loaded_at").alias("_us")).distinct()
        stamps = with_neighbour(slice_by_range(stamps, [], ["_us"]), [], ["_us"], ["_us"], "_before").select("_us", F.col("_before._us").alias("_prev"))
        base = F.greatest(F.col("_prev"), F.lit(earlier).cast("bigint")) if earlier is not None else F.col("_prev")
        stamps = stamps.withColumn("_wm", base - F.lit(allowance_us))
        tagged = join_small(batch.withColumn("_us", F.unix_micros("loaded_at")), stamps.select("_us", "_wm"), ["_us"])
        late = F.coalesce(_epoch_micros_of_day_after("extract_date") <= F.col("_wm"), F.lit(False))
        tagged = tagged.withColumn("_late", late).withColumn("batch_id", F.lit(batch_id))
        files.replace_partitions(tagged.where("_late").drop("_us", "_wm", "_late"), late_path, "batch_id")
        per_date = tagged.groupBy("batch_id", "extract_date").agg(
            F.count_if(~F.col("_late")).alias("counted"), F.count_if(F.col("_late")).alias("late")
        )
        files.replace_partitions(per_date, counts_path, "batch_id")
        top = batch.agg(F.max(F.unix_micros("loaded_at"))).first()[0]
        seen = [v for v in (earlier, top) if v is not None]
        row = [(batch_id, max(seen) if seen else None)]
        files.replace_partitions(spark.createDataFrame(row, "batch_id bigint, max_loaded_us bigint"), progress_path, "batch_id")

    return _start(stream.writeStream.foreachBatch(write), checkpoint, available_now, processing_time)


def read_daily_extract_counts(spark: SparkSession, out_base: str) -> DataFrame:
    """Counted and late rows per extract date over every batch written so far."""
    counts = spark.read.parquet(files.table_path(out_base, "counts"))
    return counts.groupBy("extract_date").agg(F.sum("counted").alias("counted"), F.sum("late").alias("late"))


def dim_employee_upsert_stream(
    stream: DataFrame, target: str, base: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Merge each batch's latest attributes per employee into the catalog table ``target``.

    Every batch writes the merged dimension to a new folder and switches the
    table to it in one catalog operation.  A replayed batch merges the same
    rows again, which changes nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest = dimensions.to_published(dimensions.latest_attributes(batch))
        merged = dimensions.merge_latest(spark.table(target), latest, "EMPLOYEE_ID")
        warehouse.swap_table_data(spark, target, merged, files.table_path(base, f"batch-{batch_id}-{uuid.uuid4().hex[:8]}"))

    return _start(stream.writeStream.foreachBatch(write), checkpoint, available_now, processing_time)
