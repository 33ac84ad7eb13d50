"""File sources and sinks: CSV in, Parquet star tables out, and file checks.

Paths may be any Hadoop-compatible URI.  Listing is done by Spark's own file
sources (``binaryFile`` with only ``path`` and ``length`` selected, so no file
content is read), never by local directory walks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException


#: Size of a data file that readers scan in one or a few tasks.
TARGET_FILE_BYTES = 128 << 20


class MissingInputError(RuntimeError):
    """The job input does not exist or holds no data."""


class MissingTablesError(RuntimeError):
    """One or more expected output tables are absent or hold no data files."""

    def __init__(self, missing: list[str]):
        super().__init__("missing tables: " + ", ".join(missing))
        self.missing = missing


def table_path(base: str, name: str) -> str:
    return base.rstrip("/") + "/" + name


def read_csv(spark: SparkSession, uri: str, schema: T.StructType | None = None, **options: str) -> DataFrame:
    """Read CSV with a header.

    Without a schema, types are inferred (an extra pass over the input).  With
    one, the header is checked against it (``enforceSchema=false``), so a file
    whose columns are in another order fails instead of loading shifted
    values.
    """
    reader = spark.read.option("header", "true")
    for k, v in options.items():
        reader = reader.option(k, v)
    if schema is None:
        return reader.option("inferSchema", "true").csv(uri)
    return reader.schema(schema).option("enforceSchema", "false").csv(uri)


def read_csv_by_header(spark: SparkSession, uri: str) -> DataFrame:
    """Read CSV files whose headers may differ, each value under its own file's column name.

    Files with the same header are read together with inferred types; a column
    that is numeric in all of them is a double where they disagree, and a string
    otherwise.  A column that a file lacks is null in its rows.
    """
    lines = spark.read.text(uri).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("n"))
    first = lines.where("start = 0").groupBy("file").agg(F.min_by("value", "n").alias("header"))
    alike = first.groupBy(F.regexp_replace("header", "[\\uFEFF\\r]", "").alias("header")).agg(F.collect_list("file").alias("files")).orderBy("header")
    parts = []
    for row in alike.collect():
        part = spark.read.option("header", "true").option("inferSchema", "true").option("basePath", uri).csv([unquote(f) for f in row["files"]])
        parts.append(part.toDF(*[c.strip("\ufeff\r") for c in part.columns]))
    if not parts:
        return read_csv(spark, uri)
    kinds: dict[str, set[str]] = {}
    for part in parts:
        for name, kind in part.dtypes:
            kinds.setdefault(name, set()).add(kind)
    common = {n: next(iter(k)) if len(k) == 1 else "double" if k <= {"int", "bigint", "double"} else "string" for n, k in kinds.items()}
    typed = [part.select(*[F.col(f"`{c}`").cast(common[c]).alias(c) for c in part.columns]) for part in parts]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), typed)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A stored table: every Parquet data file of its folder, markers ignored."""
    return spark.read.parquet(table_path(base, name))


def write_table(df: DataFrame, path: str, files: int | None = None) -> None:
    """Replace the folder's contents with ``df`` as Parquet.

    ``files`` fixes the number of data files: the rows are spread evenly over
    that many output tasks by a round-robin shuffle (not ``coalesce``, which
    would pull the whole upstream computation into that many tasks).
    """
    out = df if files is None else df.repartition(files)
    out.write.mode("overwrite").parquet(path)


def replace_partitions(df: DataFrame, path: str, column: str) -> None:
    """Write ``df`` partitioned by ``column``, replacing only the partitions it holds.

    Writing the same partitions again therefore replaces their rows instead of
    adding a second copy.  Rows are first gathered by partition, and large
    partitions split, so a run writes few files for each.
    """
    df.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], base: str, files: int | Mapping[str, int] | None = None, concurrent: bool = True) -> None:
    """Write each named table to ``base/name``; ``files`` may differ by table.

    With ``concurrent``, the writes are submitted as parallel Spark jobs, so
    small tables (the dimensions) run in the gaps the large one (the fact)
    leaves instead of waiting for it.  Each write still replaces its folder on
    its own; the first failure is raised after all writes have finished.
    """
    counts = files if isinstance(files, Mapping) else dict.fromkeys(tables, files)
    if not concurrent or len(tables) < 2:
        for name, df in tables.items():
            write_table(df, table_path(base, name), counts[name])
        return
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = [pool.submit(write_table, df, table_path(base, name), counts[name]) for name, df in tables.items()]
    for f in futures:
        f.result()


def compact_tables(spark: SparkSession, source: str, base: str, names: Iterable[str], target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Rewrite the tables stored under ``source`` to ``base``, each in as few files as its size needs.

    A table up to ``target_bytes`` becomes one file; a larger one is written in
    parallel, so no task grows with the input.  Stored files are merged as they are
    read, without a shuffle, unless there are fewer of them than wanted.
    """
    names = sorted(names)
    listing = list_files(spark, source, "*.parquet")
    if listing is None:
        raise MissingTablesError(names)
    sizes = listing.agg(*[F.sum(F.when(F.col("path").contains(f"/{n}/"), F.col("length"))).alias(n) for n in names]).first()
    merged = {}
    for name in names:
        table, count = read_table(spark, source, name), max(1, ceil((sizes[name] or 0) / target_bytes))
        merged[name] = table.coalesce(count) if table.rdd.getNumPartitions() >= count else table.repartition(count)
    write_tables(merged, base)


def list_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame | None:
    """``path`` and ``length`` of the files under ``path``; None if it does not exist."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    try:
        return reader.load(path).select("path", "length")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def _data_files(listing: DataFrame) -> DataFrame:
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    return listing.where(~name.startswith("_") & ~name.startswith(".") & ~name.endswith(".crc"))


def check_source(spark: SparkSession, uri: str, reader: Callable[[str], DataFrame] | None = None) -> DataFrame:
    """Files, bytes and rows of the input; raises if it is missing or holds no data file.

    ``reader`` reads the input for the row count (Parquet by default, where
    the count comes from the file footers).
    """
    listing = list_files(spark, uri)
    if listing is None:
        raise MissingInputError(f"input location does not exist: {uri}")
    stats = _data_files(listing).agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("length"), F.lit(0)).alias("total_bytes")).first()
    if stats is None or stats["files"] == 0 or stats["total_bytes"] == 0:
        raise MissingInputError(f"input location holds no data: {uri}")
    rows = (reader or spark.read.parquet)(uri).count()
    schema = "files bigint, total_bytes bigint, rows bigint"
    return spark.createDataFrame([(int(stats["files"]), int(stats["total_bytes"]), int(rows))], schema)


def parquet_files_per_table(spark: SparkSession, base: str, names: Iterable[str]) -> dict[str, int]:
    """Number of ``*.parquet`` files in each named folder under ``base``, in one listing."""
    names = sorted(names)
    listing = list_files(spark, base, "*.parquet")
    if listing is None:
        return {n: 0 for n in names}
    path = F.col("path")
    counts = listing.agg(*[F.count_if(path.contains(f"/{n}/")).alias(n) for n in names]).first()
    return {n: int(counts[n] or 0) for n in names}


def audit_tables(spark: SparkSession, base: str, expected: Iterable[str], strict: bool = True) -> DataFrame:
    """Parquet data files per expected table folder.

    A folder that is absent or holds no ``*.parquet`` file marks its table
    missing.  With ``strict``, one error names every missing table; otherwise
    missing tables are reported with ``present = false``.
    """
    expected = sorted(expected)
    counts = parquet_files_per_table(spark, base, expected)
    missing = [n for n in expected if counts[n] == 0]
    if strict and missing:
        raise MissingTablesError(missing)
    rows = [(n, counts[n], counts[n] > 0) for n in expected]
    return spark.createDataFrame(rows, "table_name string, parquet_files bigint, present boolean")


def table_report(spark: SparkSession, base: str, names: Iterable[str]) -> DataFrame:
    """Data files and rows read back per stored table (one listing, one counting job)."""
    names = sorted(names)
    counts = parquet_files_per_table(spark, base, names)
    parts = [read_table(spark, base, n).agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(n)) for n in names]
    rows = {r.table_name: r.row_count for r in reduce(DataFrame.unionByName, parts).collect()}
    data = [(n, counts[n], int(rows[n])) for n in names]
    return spark.createDataFrame(data, "table_name string, data_files bigint, row_count bigint")
