"""The checked broadcast join and the shared working folders."""

from __future__ import annotations

from pyspark.sql import functions as F

from starwright.operators.joins import join_small
from starwright.sources import workspace


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_side_is_broadcast_within_the_limit(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumn("k", F.col("id") % 10)
        small = spark.range(10).withColumnRenamed("id", "k")
        joined = join_small(big, small, "k", max_rows=10)
        assert joined.count() == 1000
        assert "BroadcastHashJoin" in _plan(joined)
        shuffled = join_small(big, small, "k", max_rows=5)
        assert shuffled.count() == 1000
        assert "BroadcastHashJoin" not in _plan(shuffled)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_work_folders_live_under_the_checkpoint_location(spark):
    root = workspace.shared_root(spark)
    a, b = workspace.work_dir(spark, "x"), workspace.work_dir(spark, "x")
    assert a != b and a.startswith(root.rstrip("/"))


def test_materialize_round_trips_rows(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "n int, s string")
    back = workspace.materialize(df, "roundtrip")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    assert "ReadSchema" in _plan(back) or "FileScan" in _plan(back)
