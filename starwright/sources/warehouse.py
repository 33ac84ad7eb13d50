"""Publishing star tables to typed warehouse tables in a Spark catalog.

The published column model (one row per target column: table, position,
name, source column, declared type and text length) drives everything:
table DDL, renaming and casting by name, and the length check.  Targets are
catalog tables declared with ``VARCHAR(n)``, so Spark itself enforces the
declared lengths on every insert; a failed insert job commits nothing.

Rows travel executor to storage through Spark's writers (``insertInto``),
never through the driver.  For an external database the same conformed
frames can be written with :func:`write_jdbc`.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TargetColumn:
    position: int
    name: str
    source: str
    declared_type: str
    max_length: int | None

    @property
    def ddl_type(self) -> str:
        if self.declared_type == "VARCHAR":
            return f"VARCHAR({self.max_length})"
        if self.declared_type == "INT":
            return "INT"
        if self.declared_type == "FLOAT":
            return "DOUBLE"
        raise ValueError(f"unsupported declared type {self.declared_type!r}")

    @property
    def spark_type(self) -> str:
        return {"VARCHAR": "string", "INT": "int", "FLOAT": "double"}[self.declared_type]


ColumnModel = Mapping[str, list[TargetColumn]]

# Which stored star table feeds each published target.
STAR_SOURCES: dict[str, str] = {
    "DIM_EMPLOYEE": "dim_employee",
    "DIM_JOB": "dim_job",
    "DIM_AI": "dim_ai",
    "FACT_TABLE": "fact_table",
}


def column_model(model_rows: DataFrame) -> dict[str, list[TargetColumn]]:
    """The column model as plain values, one list per target in position order.

    The model is a small fixed table (one row per published column), so it is
    read to the driver; repeated copies of a row are dropped.
    """
    rows = model_rows.select("target_table", "position", "target_column", "source_column", "declared_type", "max_length").distinct().collect()
    model: dict[str, list[TargetColumn]] = {}
    for r in rows:
        model.setdefault(r.target_table, []).append(TargetColumn(int(r.position), r.target_column, r.source_column, r.declared_type, r.max_length))
    return {t: sorted(cols, key=lambda c: c.position) for t, cols in model.items()}


def fresh_namespace(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:10]}"


def create_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}{loc}")


def replace_table(spark: SparkSession, namespace: str, target: str, columns: list[TargetColumn]) -> DataFrame:
    """Create the namespace if absent, drop the table, and create it empty and typed.

    Returns the new table's columns as the catalog reports them.
    """
    create_namespace(spark, namespace)
    name = f"{namespace}.{target}"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    cols = ", ".join(f"`{c.name}` {c.ddl_type}" for c in columns)
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet")
    return describe_table(spark, name)


def point_table(spark: SparkSession, namespace: str, target: str, columns: list[TargetColumn], location: str) -> None:
    """Make a typed table hold the rows stored at ``location``.

    A table that already has these columns is switched in one catalog
    operation; any other is dropped and created over the stored rows.
    """
    name = f"{namespace}.{target}"
    wanted = [(c.name, c.ddl_type.lower()) for c in columns]
    if spark.catalog.tableExists(name) and [(r.column_name, r.data_type) for r in describe_table(spark, name).orderBy("position").collect()] == wanted:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({', '.join(f'`{c.name}` {c.ddl_type}' for c in columns)}) USING parquet LOCATION '{location}'")
    spark.catalog.refreshTable(name)


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """(position, column_name, data_type) of a catalog table, declared types included."""
    rows = []
    for i, r in enumerate(spark.sql(f"DESCRIBE TABLE {name}").collect()):
        if not r.col_name or r.col_name.startswith("#"):
            break
        rows.append((i + 1, r.col_name, r.data_type))
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def conform(df: DataFrame, columns: list[TargetColumn]) -> DataFrame:
    """Rename and retype by source column name, in published order.

    Text is passed through untouched (never truncated or trimmed); integers
    and floats are cast to the declared 32-bit and 64-bit types.
    """
    out = []
    for c in columns:
        src = F.col(f"`{c.source}`")
        out.append((src if c.declared_type == "VARCHAR" else src.cast(c.spark_type)).alias(c.name))
    return df.select(*out)


def too_long(columns: list[TargetColumn]) -> Column:
    """True for a conformed row holding a text value longer than its declared length."""
    checks = [F.coalesce(F.char_length(F.col(f"`{c.name}`")) > F.lit(c.max_length), F.lit(False)) for c in columns if c.declared_type == "VARCHAR"]
    return reduce(lambda a, b: a | b, checks) if checks else F.lit(False)


def violations(star_tables: Mapping[str, DataFrame], model: ColumnModel) -> DataFrame:
    """Every (target, column, value) longer than its declared length, with rows holding it.

    Lengths count Unicode code points.  Values are counted per table and
    column with a partial aggregate, so each task ships one row per distinct
    value it saw.
    """
    parts = []
    for target, columns in sorted(model.items()):
        df = star_tables[STAR_SOURCES[target]]
        for c in columns:
            if c.declared_type != "VARCHAR":
                continue
            v = F.col(f"`{c.source}`")
            over = df.where(F.char_length(v) > F.lit(c.max_length)).groupBy(v.alias("value")).agg(F.count(F.lit(1)).alias("rows"))
            parts.append(
                over.select(
                    F.lit(target).alias("target_table"),
                    F.lit(c.name).alias("target_column"),
                    "value",
                    F.char_length("value").cast("int").alias("length"),
                    "rows",
                )
            )
    return reduce(DataFrame.unionByName, parts)


def load_table(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Insert the conformed rows into a catalog table, matched by name.

    The frame is reordered to the table's own column order first, because
    ``insertInto`` matches by position.
    """
    order = df.sparkSession.table(table).columns
    df.select(*[F.col(f"`{c}`") for c in order]).write.insertInto(table, overwrite=overwrite)


def count_rows(spark: SparkSession, table: str) -> int:
    return spark.table(table).count()


def write_jdbc(df: DataFrame, url: str, table: str, columns: list[TargetColumn], properties: Mapping[str, str], partitions: int = 8) -> None:
    """Replace a JDBC table with the conformed rows, declared types in the DDL.

    Each of ``partitions`` tasks writes its own batch over its own
    connection.  The caller supplies the connection properties; none are
    stored here.  Check lengths with :func:`too_long` first: a failed JDBC
    overwrite leaves the target empty.
    """
    types = ", ".join(f"{c.name} {c.ddl_type if c.declared_type != 'FLOAT' else 'DOUBLE PRECISION'}" for c in columns)
    (
        df.repartition(partitions)
        .write.mode("overwrite")
        .option("createTableColumnTypes", types)
        .option("batchsize", "10000")
        .jdbc(url, table, properties=dict(properties))
    )


def create_table_from(spark: SparkSession, name: str, df: DataFrame, location: str) -> None:
    """Write ``df`` to ``location`` and register it as a catalog table there."""
    df.write.mode("overwrite").parquet(location)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    spark.sql(f"CREATE TABLE {name} ({schema}) USING parquet LOCATION '{location}'")


def swap_table_data(spark: SparkSession, name: str, df: DataFrame, location: str) -> None:
    """Replace a table's contents atomically.

    The new rows are written to a fresh folder first; the table is then
    pointed at it in one catalog operation, so readers see the old rows or
    the new ones, never a mix, and a failure before the switch changes
    nothing.  ``df`` may read the table itself.
    """
    df.write.mode("overwrite").parquet(location)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)
