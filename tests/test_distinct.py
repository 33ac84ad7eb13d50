"""Distinct and repeated rows of made-up tables: the same as a plain distinct, with little shuffled."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from starwright.operators import distinct, profiles
from starwright.sources import files

ROWS = [(None, 1, 0.0), (1, None, 0.0), (1, None, -0.0), (2, 2, float("nan")), (2, 2, float("nan")), (None, None, None), (None, None, None), (3, 3, -0.0), (4, 4, 1.5)]


def test_rows_are_compared_whole(spark, monkeypatch):
    df = spark.createDataFrame(ROWS, "a int, b int, c double")
    want = sorted(map(str, df.distinct().collect()))
    assert sorted(map(str, distinct.distinct_rows(df).collect())) == want and len(want) == 6
    # With a filter of one row nearly all rows share a bit with others.
    monkeypatch.setattr(distinct, "FILTER_ROWS", 1)
    many = spark.range(2000).select((F.col("id") % 1500).alias("n"), F.lit("x").alias("s"))
    assert sorted(r.n for r in distinct.distinct_rows(many).collect()) == list(range(1500))


def test_rows_that_occur_once_are_not_compared(spark):
    df = spark.range(5000).select(F.when(F.col("id") < 4990, F.col("id")).otherwise(7).alias("n"), F.lit("f").alias("source_file"))
    once, others = distinct.split_by_repetition(df, ["n"])
    assert others.where("n = 7").count() == 11 and others.count() < 100 and once.count() + others.count() == 5000
    assert [tuple(r) for r in profiles.duplicate_rows(df, ["n"]).collect()] == [(7, 11, 1)]


def test_compaction_merges_files_without_a_shuffle(spark, scratch_dir):
    parts, out = os.path.join(scratch_dir, "parts"), os.path.join(scratch_dir, "merged")
    spark.range(1000).repartition(6).write.parquet(os.path.join(parts, "t"))
    files.compact_tables(spark, parts, out, ["t"])
    assert [tuple(r) for r in files.table_report(spark, out, ["t"]).collect()] == [("t", 1, 1000)]
    files.compact_tables(spark, parts, out + "-many", ["t"], target_bytes=500)
    report = files.table_report(spark, out + "-many", ["t"]).first()
    assert report.data_files > 6 and report.row_count == 1000
