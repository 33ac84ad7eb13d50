"""Order statistics within groups, without gathering any group in one task.

A window partitioned by the group key sends every row of a group to one
task, which fails when one group (a placeholder id, the largest industry)
holds a large share of the data.  Here the rows are instead range-partitioned
on (group, order) so a large group is cut into consecutive slices across
tasks.  Each task numbers its own slice; groups that cross a slice boundary
(at most two per slice) get the sums of their earlier slices as an offset.

The range-partitioned rows are stored to the shared work folder before both
passes read them, so the slices and their totals come from one materialized
copy even if tasks are retried or executors lost.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.sources.workspace import ensure_checkpoint_dir, materialize


def _ordered(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def running_sum_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight: str | None = None,
    out: str = "running",
    total: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add the inclusive running sum of ``weight`` (1 per row if None) within each group.

    ``order_cols`` should make the order total within a group (ties are
    numbered in an arbitrary but consistent way).  ``total`` optionally names
    a column holding the group's sum.  Nulls in group columns form a group.

    Rows are range-partitioned on (group, order) into slices and stored; one
    window per (slice, group) gives slice-local sums.  Only a group that
    crosses a slice boundary needs an offset from earlier slices, and there
    are at most two such (slice, group) pairs per slice, so that offset table
    is bounded by the slice count and is broadcast to the slices.
    """
    sliced = slice_by_range(df, group_cols, order_cols, partitions)
    return running_sum_over_slices(sliced, group_cols, order_cols, weight, out, total).drop("_slice")


def slice_by_range(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned on (group, order), stored, with their slice id in ``_slice``."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = df.repartitionByRange(n, *_ordered(group_cols), *_ordered(order_cols)).withColumn("_slice", F.spark_partition_id())
    return materialize(sliced, "slices")


def running_sum_over_slices(
    sliced: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight: str | None = None,
    out: str = "running",
    total: str | None = None,
) -> DataFrame:
    """Running sums over rows that already carry the slice ids of :func:`slice_by_range`.

    Any subset of sliced rows may be summed again this way (in the same
    order) without slicing anew; ``_slice`` is kept on the output.
    """
    order = _ordered(order_cols)
    sliced = sliced.withColumn("_w", (F.col(weight) if weight else F.lit(1)).cast("bigint"))
    in_slice = Window.partitionBy("_slice", *group_cols)
    local = sliced.withColumn("_local", F.sum("_w").over(in_slice.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    local = local.withColumn("_slice_sum", F.sum("_w").over(in_slice))

    per_slice = sliced.groupBy("_slice", *group_cols).agg(F.sum("_w").alias("_slice_sum"))
    spread = Window.partitionBy(*group_cols)
    crossing = per_slice.withColumn("_slices", F.count(F.lit(1)).over(spread)).where(F.col("_slices") > 1)
    before = spread.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = crossing.select(
        F.col("_slice").alias("_o_slice"),
        *[F.col(c).alias(f"_o_{c}") for c in group_cols],
        F.coalesce(F.sum("_slice_sum").over(before), F.lit(0)).alias("_offset"),
        F.sum("_slice_sum").over(spread).alias("_group_sum"),
    )
    cond = reduce(
        lambda a, b: a & b,
        [local["_slice"] == offsets["_o_slice"]] + [local[c].eqNullSafe(offsets[f"_o_{c}"]) for c in group_cols],
    )
    # At most 2 x slices rows: a proven bound, so the broadcast cannot grow with the data.
    joined = local.join(F.broadcast(offsets), cond, "left")
    joined = joined.withColumn(out, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local"))
    if total:
        joined = joined.withColumn(total, F.coalesce(F.col("_group_sum"), F.col("_slice_sum")))
    return joined.drop("_w", "_local", "_slice_sum", "_o_slice", "_offset", "_group_sum", *[f"_o_{c}" for c in group_cols])


def with_neighbour(
    sliced: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], values: Sequence[str], out: str, following: bool = False
) -> DataFrame:
    """Add a struct of ``values`` from the group's previous row (or the following one); null if there is none.

    Rows carry the slice ids of :func:`slice_by_range`.  Inside a slice this is
    a window function.  Across slices only the row next to the boundary matters:
    one row for each slice of a group that crosses one, broadcast as offsets are.
    """
    inside = Window.partitionBy("_slice", *group_cols).orderBy(*_ordered(order_cols))
    spread = Window.partitionBy(*group_cols)
    step, edge = (F.lead, F.min) if following else (F.lag, F.max)
    value = F.struct(*values)
    # Structs compare field by field with nulls first, as the rows are ordered.
    edges = sliced.groupBy("_slice", *group_cols).agg(edge(F.struct(F.struct(*order_cols).alias("at"), value.alias("value"))).alias("_edge"))
    crossing = edges.withColumn("_slices", F.count(F.lit(1)).over(spread)).where(F.col("_slices") > 1)
    carried = crossing.select(
        F.col("_slice").alias("_n_slice"),
        *[F.col(c).alias(f"_n_{c}") for c in group_cols],
        step(F.col("_edge.value")).over(spread.orderBy("_slice")).alias("_carried"),
    )
    local = sliced.withColumn(out, step(value).over(inside))
    cond = reduce(
        lambda a, b: a & b,
        [local["_slice"] == carried["_n_slice"]] + [local[c].eqNullSafe(carried[f"_n_{c}"]) for c in group_cols],
    )
    # At most 2 x slices rows, as in running_sum_over_slices.
    joined = local.join(F.broadcast(carried), cond, "left").withColumn(out, F.coalesce(F.col(out), F.col("_carried")))
    return joined.drop("_carried", "_n_slice", *[f"_n_{c}" for c in group_cols])


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    quantiles: Sequence[float],
    names: Sequence[str],
) -> DataFrame:
    """Exact quantiles by linear interpolation at position q x (n - 1), per group.

    Values are first counted per (group, value), so repeated values collapse
    map-side; ranks are then running sums of those counts.  Each group gets
    ``n`` (non-null values) and one column per quantile, null when n = 0.
    Every group present in ``df`` appears, including groups with no values.
    """
    v = F.col(value)
    # One pass over the input: value counts per group, missing values included so
    # that groups without any value still appear.  Everything after reads this.
    counted = materialize(df.groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_c")), "value-counts")
    present = counted.where(v.isNotNull() & ~F.isnan(v.cast("double")))
    ranked = running_sum_within_groups(present, group_cols, [value], weight="_c", out="_upto", total="_n")
    first_rank = F.col("_upto") - F.col("_c")
    aggs = [F.max("_n").alias("n")]
    for i, q in enumerate(quantiles):
        pos = F.lit(float(q)) * (F.col("_n") - F.lit(1)).cast("double")
        for side, idx in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hit = (first_rank <= idx) & (idx < F.col("_upto"))
            aggs.append(F.max(F.when(hit, v.cast("double"))).alias(f"_{side}{i}"))
    per_group = ranked.groupBy(*group_cols).agg(*aggs)
    groups = counted.select(*group_cols).distinct()
    joined = groups.alias("g").join(
        per_group.alias("p"), reduce(lambda a, b: a & b, [F.col(f"g.{c}").eqNullSafe(F.col(f"p.{c}")) for c in group_cols]), "left"
    )
    outs = []
    for i, (q, name) in enumerate(zip(quantiles, names)):
        pos = F.lit(float(q)) * (F.col("p.n") - F.lit(1)).cast("double")
        frac = pos - F.floor(pos)
        outs.append((F.col(f"p._lo{i}") + frac * (F.col(f"p._hi{i}") - F.col(f"p._lo{i}"))).alias(name))
    return joined.select(*[F.col(f"g.{c}").alias(c) for c in group_cols], F.coalesce(F.col("p.n"), F.lit(0)).cast("bigint").alias("n"), *outs)
