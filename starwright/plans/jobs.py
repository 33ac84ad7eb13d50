"""Batch jobs: the star build and its scheduled, checked form.

The star build reads the raw records, cleans and enriches them, writes the
three dimensions and the fact as Parquet (each replacing its folder), audits
the four folders, and returns the status counts read back from the written
fact.  Every write replaces, so a retry or a rerun after a stop leaves the
same tables as one clean run.
"""

from __future__ import annotations

import logging
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starwright.model import RECORD_COLUMNS, RECORD_SCHEMA, WORKFORCE, StarModel
from starwright.operators import clean, dimensions, star
from starwright.operators.joins import join_small
from starwright.sources import files, landing, warehouse
from starwright.sources.workspace import materialize

log = logging.getLogger(__name__)


def read_input(spark: SparkSession, uri: str, fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    """The raw record table: Parquet, or CSV with a header.

    CSV types are inferred, and each file is read by its own header, unless
    ``schema`` declares the columns, named and ordered as in every header.

    CSV headers name the columns in title case (``Employee_ID``,
    ``Productivity_Change_%``); they are renamed to the record column names
    by lower-casing and spelling ``%`` as ``pct``.
    """
    if fmt == "parquet":
        return spark.read.parquet(uri)
    if fmt == "csv":
        df = files.read_csv(spark, uri, schema) if schema else files.read_csv_by_header(spark, uri)
        return df.select(*[F.col(f"`{c}`").alias(c.lower().replace("%", "pct")) for c in df.columns])
    raise ValueError(f"unsupported input format {fmt!r}")


def run_star_build(
    spark: SparkSession,
    input_uri: str,
    base: str,
    model: StarModel = WORKFORCE,
    fmt: str = "parquet",
    files_per_table: int | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Check the input, build and write the star, audit it, and return status counts.

    Fails before writing any table if the input is missing, holds no data file,
    or has no rows.  CSV is parsed once and stored as Parquet, from which the
    four tables are built.
    """
    raw: list[DataFrame] = []

    def read(uri: str) -> DataFrame:
        records = read_input(spark, uri, fmt, schema)
        raw.append(records if fmt == "parquet" else materialize(records, "parsed-input"))
        return raw[0]

    checked = files.check_source(spark, input_uri, read)
    if checked.first()["rows"] == 0:
        raise files.MissingInputError(f"input has no rows: {input_uri}")
    tables = star.build_star(raw[0], model)
    files.write_tables(tables, base, files_per_table)
    files.audit_tables(spark, base, model.table_names, strict=True)
    fact = files.read_table(spark, base, model.fact_name)
    return fact.groupBy(model.status_column).agg(F.count(F.lit(1)).alias("count"))


def refresh_star_from_lines(spark: SparkSession, lines: DataFrame, base: str, model: StarModel = WORKFORCE) -> DataFrame:
    """Build and write the star from landed CSV lines; return the fact as read back.

    ``lines`` has source_file, line_no and line, as :func:`landing.read_lines` gives them.
    Every file is read by its own header with the declared types, so files may order
    their columns differently.  Lines that do not parse go to ``base``/quarantine with a
    reason.  Fails before writing if no file has landed; every write replaces its folder,
    so a rerun leaves the same tables.
    """
    if lines.isEmpty():
        raise files.MissingInputError("no extract file has landed")
    # Parsed once: the quarantine and all four tables come from the stored lines.
    records, quarantine = landing.split_tagged(materialize(landing.tag_landed_lines(lines), "parsed-lines"))
    files.write_table(quarantine, files.table_path(base, "quarantine"))
    files.write_tables(star.build_star(records, model), base)
    files.audit_tables(spark, base, model.table_names, strict=True)
    return files.read_table(spark, base, model.fact_name)


def refresh_star_from_csv(spark: SparkSession, uri: str, base: str, model: StarModel = WORKFORCE) -> DataFrame:
    """:func:`refresh_star_from_lines` for CSV files under ``uri``."""
    listing = files.list_files(spark, uri)
    if listing is None or listing.isEmpty():
        raise files.MissingInputError(f"no extract file has landed: {uri}")
    return refresh_star_from_lines(spark, landing.read_lines(spark, uri), base, model)


def scheduled_refresh(
    spark: SparkSession,
    input_uri: str,
    base: str,
    model: StarModel = WORKFORCE,
    attempts: int = 3,
    retry_delay_seconds: float = 0.0,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
) -> DataFrame:
    """The daily entry point: input check, star build, audit, with retries.

    The input is Parquet, or CSV with a header and optionally a declared schema.

    A missing or empty input fails at once (retrying cannot fix it).  Other
    failures are retried up to ``attempts`` times; each attempt rewrites
    every table, so the final state is that of one clean run.  Returns data
    files and rows read back per expected table.
    """
    last: Exception | None = None
    for attempt in range(1, attempts + 1):
        try:
            run_star_build(spark, input_uri, base, model, fmt, schema=schema)
            break
        except files.MissingInputError:
            raise
        except Exception as exc:
            last = exc
            log.warning("star build attempt %d of %d failed: %s", attempt, attempts, exc)
            if attempt < attempts and retry_delay_seconds:
                time.sleep(retry_delay_seconds)
    else:
        raise RuntimeError(f"star build failed after {attempts} attempts") from last
    files.audit_tables(spark, base, model.table_names, strict=True)
    return files.table_report(spark, base, model.table_names)


def extend_history_table(spark: SparkSession, previous: str | None, records: DataFrame, out_path: str, earlier: DataFrame | None = None) -> str:
    """Write the history extended with ``records`` to ``out_path``; return that path.

    ``previous`` is the path of the history written by the last run (None for
    the first run) and ``earlier`` the records it was built from, needed where
    extracts can arrive late.  The new history goes to a new folder, so the
    previous one stays readable until the new one is complete.
    """
    history = spark.read.parquet(previous) if previous else None
    files.write_table(dimensions.extend_history(history, records, earlier), out_path)
    return out_path


def upsert_dimension(spark: SparkSession, target: str, records: DataFrame, base: str) -> None:
    """Merge each id's latest attributes into the catalog dimension ``target``.

    The merged rows are written to a new folder and the table is switched to
    it in one catalog operation.  Merging the same records again yields the
    same rows.
    """
    current = spark.table(target)
    latest = dimensions.to_published(dimensions.latest_attributes(records))
    merged = dimensions.merge_latest(current, latest, "EMPLOYEE_ID")
    warehouse.swap_table_data(spark, target, merged, files.table_path(base, f"version-{uuid.uuid4().hex[:12]}"))


def publish_star(
    spark: SparkSession,
    base: str,
    namespace: str,
    model_rows: DataFrame,
    staging: str,
) -> DataFrame:
    """Publish the stored star to typed catalog tables, rejecting rows that do not fit.

    1. Every stored table is conformed to its target and split: rows with a text
       value over its declared length go to the target's reject table under
       ``staging``, all others to a new folder there.
    2. Only when all four are written is each target pointed at its new folder.
       Accepted rows are thus written once, and after a failed run the targets
       still hold their earlier rows.
    3. Rows are counted in each target after loading.

    A rerun repeats every step from the stored star, so a restart after a stop
    reloads each table fully and never doubles rows.
    """
    model = warehouse.column_model(model_rows)
    warehouse.create_namespace(spark, namespace)

    version = f"version-{uuid.uuid4().hex[:12]}"

    def stage(target: str) -> str:
        columns = model[target]
        rows = warehouse.conform(files.read_table(spark, base, warehouse.STAR_SOURCES[target]), columns)
        over = warehouse.too_long(columns)
        rows.where(over).write.mode("overwrite").parquet(files.table_path(staging, f"rejects/{target}"))
        path = files.table_path(staging, f"{version}/{target}")
        rows.where(~over).write.parquet(path)
        return path

    def load(target: str, path: str) -> tuple:
        name = f"{namespace}.{target}"
        warehouse.point_table(spark, namespace, target, model[target], path)
        total = files.read_table(spark, base, warehouse.STAR_SOURCES[target]).count()
        rejected = spark.read.parquet(files.table_path(staging, f"rejects/{target}")).count()
        target_rows = warehouse.count_rows(spark, name)
        return (target, total, rejected, total - rejected, target_rows, target_rows == total - rejected)

    targets = sorted(model)
    # Every table is written and checked before any target is touched; the
    # tables are independent, so each phase runs its four jobs side by side.
    with ThreadPoolExecutor(max_workers=len(targets)) as pool:
        staged = dict(zip(targets, pool.map(stage, targets)))
    with ThreadPoolExecutor(max_workers=len(targets)) as pool:
        report = list(pool.map(lambda t: load(t, staged[t]), targets))
    schema = "target_table string, source_rows bigint, rejected_rows bigint, loaded_rows bigint, target_rows bigint, matched boolean"
    return spark.createDataFrame(report, schema)


def load_checked(conformed: DataFrame, table: str, columns: list[warehouse.TargetColumn]) -> None:
    """Append conformed rows to a typed table, all or nothing.

    Lengths are checked first with one distributed filter, so a bad value
    fails the load before the target is touched; the insert itself is one
    Spark job whose output is committed only if every task succeeds.
    """
    if not conformed.where(warehouse.too_long(columns)).isEmpty():
        raise ValueError(f"rows exceed declared text lengths for {table}; nothing was loaded")
    warehouse.load_table(conformed, table)


def _ledger(spark: SparkSession, path: str, schema: str) -> DataFrame:
    listing = files.list_files(spark, path, "*.parquet")
    if listing is None or listing.isEmpty():
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def ingest_landed_files(spark: SparkSession, lines: DataFrame, out_base: str, max_files: int | None = None) -> DataFrame:
    """Parse landed files not ingested before; return every valid record so far.

    Valid records and quarantined lines are written partitioned by file, each
    write replacing only that file's partitions; the file is then recorded in
    a ledger.  A stop between the two leaves the file unrecorded, and the next
    run parses it again and replaces its partitions, so no file is lost or
    doubled.  ``max_files`` bounds one run's share of the backlog.
    """
    ledger_path = files.table_path(out_base, "_ledger")
    done = _ledger(spark, ledger_path, "source_file string, ingested_at timestamp")
    pending = lines.select("source_file").distinct().join(done.select("source_file"), "source_file", "left_anti")
    if max_files is not None:
        pending = pending.orderBy("source_file").limit(max_files)
    pending = materialize(pending, "pending-files")
    if not pending.isEmpty():
        todo = join_small(lines, pending, "source_file", "left_semi")
        # Both outputs come from one parse; the parsed lines are kept for the second write
        # (a lost block is parsed again from the same lines).
        tagged = landing.tag_landed_lines(todo).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            records, quarantine = landing.split_tagged(tagged)
            files.replace_partitions(records, files.table_path(out_base, "records"), "source_file")
            files.replace_partitions(quarantine, files.table_path(out_base, "quarantine"), "source_file")
        finally:
            tagged.unpersist()
        pending.select("source_file", F.current_timestamp().alias("ingested_at")).write.mode("append").parquet(ledger_path)
    return read_ingested(spark, out_base)


def read_ingested(spark: SparkSession, out_base: str) -> DataFrame:
    """Valid records ingested under ``out_base``, in record-column order."""
    # Declared, so that a file named like a number stays text and a table without rows can be read.
    schema = T.StructType([*RECORD_SCHEMA.fields, T.StructField("line_no", T.LongType()), T.StructField("source_file", T.StringType())])
    return spark.read.schema(schema).parquet(files.table_path(out_base, "records")).select(*RECORD_COLUMNS, "source_file", "line_no")


def load_new_extracts(spark: SparkSession, records: DataFrame, out_base: str, max_files: int | None = None) -> DataFrame:
    """Append cleaned fact rows of extract files not loaded before; return the load ledger.

    Files are taken in loaded_at order.  Each file is cleaned on its own
    (duplicates are removed within a file only, so a row re-sent in a later
    file is loaded again), the fact rows are written partitioned by file
    (replacing only that file's partition), and then the file is recorded
    with the rows it loaded.  A stop before the ledger entry makes the next
    run reload that file over its own partition, so nothing is lost or
    doubled however the work is split into runs.
    """
    ledger_path = files.table_path(out_base, "_loaded")
    fact_path = files.table_path(out_base, "fact")
    done = _ledger(spark, ledger_path, "source_file string, extract_date date, loaded_at timestamp, rows_loaded bigint")
    extracts = records.groupBy("source_file").agg(F.min("extract_date").alias("extract_date"), F.min("loaded_at").alias("loaded_at"))
    pending = extracts.join(done.select("source_file"), "source_file", "left_anti")
    if max_files is not None:
        pending = pending.orderBy("loaded_at", "source_file").limit(max_files)
    pending = materialize(pending, "pending-extracts")
    if not pending.isEmpty():
        todo = join_small(records, pending.select("source_file"), "source_file", "left_semi")
        cleaned = clean_per_file(todo)
        facts = star.fact(cleaned, (*WORKFORCE.fact_columns, "source_file"))
        files.replace_partitions(facts, fact_path, "source_file")
        loaded = join_small(spark.read.parquet(fact_path), pending.select("source_file"), "source_file", "left_semi")
        counts = loaded.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_loaded"))
        entries = pending.join(counts, "source_file", "left").select(
            "source_file", "extract_date", "loaded_at", F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded")
        )
        entries.write.mode("append").parquet(ledger_path)
    return spark.read.parquet(ledger_path)


def clean_per_file(records: DataFrame) -> DataFrame:
    """Cleaned records with duplicates removed within each source file only."""
    deduped = records.select("source_file", *RECORD_COLUMNS).distinct()
    return clean.with_salary_change(clean.fill_defaults(deduped))
