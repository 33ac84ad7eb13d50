"""Parsing landed CSV extract files from their lines.

A landing table holds one row per line of each landed file (file, 1-based
line number, text).  Parsing happens per line with built-in string
functions, so it is fully parallel; each file's own header (line 1) says
which field is which column, and is joined to that file's lines.

Line clean-up: a leading byte-order mark on line 1 and a trailing carriage
return on any line are dropped.  Fields split on commas outside double
quotes; a quoted field loses its quotes and doubled quotes become one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starwright.model import RECORD_SCHEMA
from starwright.operators.joins import join_small
from starwright.sources.workspace import materialize

# Spellings of a missing value in landed files (besides the empty field).
NULL_TOKENS: tuple[str, ...] = ("", "N/A", "NULL", "NA")

# A comma outside double quotes: an even number of quotes follows it.
_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
WHOLE = r"^[+-]?[0-9]+$"
WHOLE_OR_POINT_ZERO = r"^[+-]?[0-9]+(\.0)?$"
DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

INT_COLUMNS: tuple[str, ...] = ("age", "years_experience", "work_hours_per_week", "job_satisfaction")
SALARY_COLUMNS: tuple[str, ...] = ("salary_before_ai", "salary_after_ai")
DECIMAL_COLUMNS: tuple[str, ...] = ("productivity_change_pct",)


def read_lines(spark: SparkSession, uri: str) -> DataFrame:
    """The lines of landed text files with their file and number: source_file, line_no, line.

    A large file is read by several tasks, so lines are numbered within each part and
    the lines of earlier parts are added, one row per part.
    """
    part = [F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("_start")]
    stored = materialize(spark.read.text(uri).select(*part, F.col("value").alias("line"), F.monotonically_increasing_id().alias("_n")), "landed-lines")
    parts = stored.groupBy("source_file", "_start").agg(F.min("_n").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("source_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0))).drop("_lines")
    numbered = join_small(stored, parts, ["source_file", "_start"])
    return numbered.select("source_file", (F.col("_before") + F.col("_n") - F.col("_first") + 1).alias("line_no"), "line")


def clean_line(line: Column, line_no: Column) -> Column:
    """Drop a trailing carriage return, and the byte-order mark of line 1."""
    no_cr = F.regexp_replace(line, "\r$", "")
    return F.when(line_no == F.lit(1), F.regexp_replace(no_cr, "^\ufeff", "")).otherwise(no_cr)


def split_fields(line: Column) -> Column:
    """The line's fields, split on unquoted commas and unquoted."""
    parts = F.split(line, _SPLIT, -1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= F.lit(2))
        inner = f.substr(F.lit(2), F.length(f) - F.lit(2))
        return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(f)

    return F.transform(parts, unquote)


def column_key(header_field: Column) -> Column:
    """Record column named by a header field: lower case, with % spelled pct."""
    return F.replace(F.lower(header_field), F.lit("%"), F.lit("pct"))


def prepared_lines(lines: DataFrame, columns: tuple[str, ...] = tuple(f.name for f in RECORD_SCHEMA.fields)) -> DataFrame:
    """Cleaned record lines with their fields and their file's header.

    Blank lines and repeated headers are removed; lines of a file without a
    header keep a null one.  Each file's header row is
    turned once into ``_pos_<column>``, the 1-based field position of every
    record column (0 when the header lacks it), and joined to the file's
    lines, so a line only needs one split and one lookup per column.
    """
    cleaned = lines.select("source_file", "line_no", "line", clean_line(F.col("line"), F.col("line_no")).alias("text"))
    header = split_fields(F.col("text"))
    keys = F.transform(header, column_key)
    headers = cleaned.where(F.col("line_no") == 1).select(
        F.col("source_file").alias("_h_file"),
        F.col("text").alias("header_line"),
        header.alias("header"),
        *[F.array_position(keys, F.lit(c)).cast("int").alias(f"_pos_{c}") for c in columns],
    )
    # Fields are split before the join, so the split runs once per line: the join
    # output carries them as a plain column for the per-column lookups that follow.
    body = cleaned.where((F.col("line_no") > 1) & (F.trim(F.col("text")) != F.lit(""))).withColumn("fields", split_fields(F.col("text")))
    joined = join_small(body, headers, body["source_file"] == headers["_h_file"], "left").drop("_h_file")
    return joined.where(F.col("header_line").isNull() | (F.col("text") != F.col("header_line")))


def _field_for(column: str) -> Column:
    pos = F.col(f"_pos_{column}")
    raw = F.when(pos > 0, F.try_element_at(F.col("fields"), pos))
    return F.when(raw.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(raw)


def _typed(column: str, raw: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(value, ok) for one record column's raw text."""
    if column in SALARY_COLUMNS:
        whole = F.regexp_replace(raw, r"\.0$", "")
        value = whole.try_cast("int")
        return value, raw.isNull() | (raw.rlike(WHOLE_OR_POINT_ZERO) & value.isNotNull())
    if column in INT_COLUMNS:
        value = raw.try_cast("int")
        return value, raw.isNull() | (raw.rlike(WHOLE) & value.isNotNull())
    if column in DECIMAL_COLUMNS:
        return raw.try_cast("double"), raw.isNull() | raw.rlike(DECIMAL)
    return raw.cast(dtype), F.lit(True)


def tag_landed_lines(lines: DataFrame, schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """Every record line with its typed record columns and a quarantine reason.

    ``reason`` is null for a valid record; otherwise it names the first
    problem found: a file without a header, a field count that differs from the
    header's, or a field that does not parse as its column's type.
    """
    prepared = prepared_lines(lines, tuple(f.name for f in schema.fields))
    raw = prepared.select("source_file", "line_no", "line", "fields", "header", *[_field_for(f.name).alias(f"_raw_{f.name}") for f in schema.fields])
    values, checks = [], []
    for f in schema.fields:
        value, ok = _typed(f.name, F.col(f"_raw_{f.name}"), f.dataType)
        values.append(value.alias(f.name))
        checks.append((f.name, ok))
    count_ok = F.size("fields") == F.size("header")
    reason = F.when(F.col("header").isNull(), F.lit("file without a header")).when(~count_ok, F.concat(F.lit("field count "), F.size("fields").cast("string"), F.lit(" != header "), F.size("header").cast("string")))
    for name, ok in checks:
        reason = reason.when(~ok, F.lit(f"unparsable {name}"))
    return raw.select("source_file", "line_no", "line", reason.alias("reason"), *values)


def split_tagged(tagged: DataFrame, schema: T.StructType = RECORD_SCHEMA) -> tuple[DataFrame, DataFrame]:
    """(records, quarantine) from tagged lines."""
    records = tagged.where(F.col("reason").isNull()).select(*[f.name for f in schema.fields], "source_file", "line_no")
    quarantine = tagged.where(F.col("reason").isNotNull()).select("source_file", "line_no", "line", "reason")
    return records, quarantine


def parse_landed_lines(lines: DataFrame, schema: T.StructType = RECORD_SCHEMA) -> tuple[DataFrame, DataFrame]:
    """(records, quarantine) from landed lines.

    Records carry the typed record columns (in ``schema`` order), source_file
    and line_no; quarantined lines keep their text and a reason.
    """
    return split_tagged(tag_landed_lines(lines, schema), schema)


def infer_file_types(lines: DataFrame) -> DataFrame:
    """Per file and header column: 1-based position, name and inferred type.

    A column is int when every present value is a whole number within 32
    bits, bigint within 64 bits, double when every value is a decimal number,
    otherwise string; a column with no present value is string.  Only empty
    fields are missing.  Values are reduced per (file, position) with
    partial aggregates, so a large file spreads over every task.
    """
    prepared = prepared_lines(lines)
    cells = prepared.select("source_file", F.size("header").alias("_width"), F.posexplode("fields").alias("_pos", "value"))
    cells = cells.where((F.col("_pos") < F.col("_width")) & (F.col("value") != F.lit("")))
    v = F.col("value")
    whole = v.rlike(WHOLE)
    stats = cells.groupBy("source_file", "_pos").agg(
        F.count(F.lit(1)).alias("_present"),
        F.bool_and(whole & v.try_cast("int").isNotNull()).alias("_int"),
        F.bool_and(whole & v.try_cast("bigint").isNotNull()).alias("_bigint"),
        F.bool_and(v.rlike(DECIMAL)).alias("_double"),
    )
    headers = lines.where(F.col("line_no") == 1).select(
        "source_file", F.posexplode(split_fields(clean_line(F.col("line"), F.col("line_no")))).alias("_pos", "column_name")
    )
    joined = headers.join(stats, ["source_file", "_pos"], "left")
    inferred = (
        F.when(F.coalesce(F.col("_present"), F.lit(0)) == 0, "string")
        .when(F.col("_int"), "int")
        .when(F.col("_bigint"), "bigint")
        .when(F.col("_double"), "double")
        .otherwise("string")
    )
    return joined.select("source_file", (F.col("_pos") + 1).cast("int").alias("position"), "column_name", inferred.alias("inferred_type"))

