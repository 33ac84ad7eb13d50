"""Star tables, storage round trips and checks."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starwright.model import IMPACT_RECORDS_SCHEMA, RECORD_COLUMNS, RECORD_SCHEMA, WORKFORCE
from starwright.operators import checks, star
from starwright.plans import jobs
from starwright.plans import star as star_plans
from starwright.sources import files
from tests.oracle import assert_same_rows

CASES = [
    ("dim_employee", star_plans.dim_employee, star_plans.DIM_EMPLOYEE_SQL),
    ("dim_job", star_plans.dim_job, star_plans.DIM_JOB_SQL),
    ("dim_ai", star_plans.dim_ai, star_plans.DIM_AI_SQL),
    ("fact_table", star_plans.fact_table, star_plans.FACT_TABLE_SQL),
    ("star_schema_etl", star_plans.star_schema_etl, star_plans.STAR_SCHEMA_ETL_SQL),
    ("parquet_sink", star_plans.parquet_sink, star_plans.PARQUET_SINK_SQL),
    ("parquet_scan", star_plans.parquet_scan, star_plans.PARQUET_SCAN_SQL),
    ("compact_output", star_plans.compact_output, star_plans.COMPACT_OUTPUT_SQL),
    ("schema_report", star_plans.schema_report, star_plans.SCHEMA_REPORT_SQL),
    ("star_integrity_check", star_plans.star_integrity_check, star_plans.STAR_INTEGRITY_CHECK_SQL),
    ("dimension_key_conflicts", star_plans.dimension_key_conflicts, star_plans.DIMENSION_KEY_CONFLICTS_SQL),
    ("star_with_surrogate_keys", star_plans.star_with_surrogate_keys, star_plans.STAR_WITH_SURROGATE_KEYS_SQL),
]


@pytest.mark.parametrize("name,plan,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_star_plan_matches_sql(spark, request, folder, name, plan, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(plan(spark, tables_dir), sql, tables_dir)


def test_status_counts_add_up_to_fact_rows(spark, small):
    counts = star_plans.star_schema_etl(spark, small)
    total = counts.agg(F.sum("count")).first()[0]
    assert total == star_plans.fact_table(spark, small).count()


def test_rerun_gives_same_tables(spark, small, scratch_dir):
    uri = os.path.join(small, "impact_records.parquet")
    base = os.path.join(scratch_dir, "star")
    jobs.run_star_build(spark, uri, base).collect()
    first = {n: sorted(files.read_table(spark, base, n).collect(), key=str) for n in WORKFORCE.table_names}
    jobs.run_star_build(spark, uri, base).collect()
    second = {n: sorted(files.read_table(spark, base, n).collect(), key=str) for n in WORKFORCE.table_names}
    assert first == second


def test_missing_input_fails_before_writing(spark, scratch_dir):
    base = os.path.join(scratch_dir, "star")
    with pytest.raises(files.MissingInputError):
        jobs.run_star_build(spark, os.path.join(scratch_dir, "absent"), base)
    assert not os.path.exists(base)


def test_empty_input_fails(spark, scratch_dir):
    empty = os.path.join(scratch_dir, "empty")
    os.makedirs(empty)
    with pytest.raises(files.MissingInputError):
        files.check_source(spark, empty)


def test_audit_names_every_missing_table(spark, small, scratch_dir):
    base = os.path.join(scratch_dir, "wh")
    raw = spark.read.parquet(os.path.join(small, "impact_records.parquet"))
    tables = star.build_star(raw)
    files.write_tables({"dim_ai": tables["dim_ai"], "dim_job": tables["dim_job"]}, base)
    os.makedirs(os.path.join(base, "fact_table"))
    with pytest.raises(files.MissingTablesError) as err:
        files.audit_tables(spark, base, WORKFORCE.table_names)
    assert err.value.missing == ["dim_employee", "fact_table"]


def test_sink_replaces_folder_and_compaction_sets_file_count(spark, small, scratch_dir):
    base = os.path.join(scratch_dir, "wh")
    raw = spark.read.parquet(os.path.join(small, "impact_records.parquet"))
    fact = star.fact_from_raw(raw)
    path = files.table_path(base, "fact_table")
    files.write_table(fact, path, files=3)
    files.write_table(fact, path, files=3)
    assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) == 3
    assert files.read_table(spark, base, "fact_table").count() == fact.count()
    files.write_table(fact, path, files=1)
    assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) == 1


def test_compaction_writes_large_tables_in_parallel(spark, small):
    whole = {r.table_name: r for r in star_plans.compact_output(spark, small).collect()}
    cut = {r.table_name: r for r in star_plans.compact_output(spark, small, target_bytes=20_000).collect()}
    assert {r.data_files for r in whole.values()} == {1} and cut["fact_table"].data_files > 1
    assert all(cut[name].row_count == r.row_count for name, r in whole.items())


def test_integrity_flags_orphans(spark):
    fact = spark.createDataFrame([("a", "x"), ("b", "x"), (None, "y")], "k string, job_status string")
    dim = spark.createDataFrame([("a",), ("a",), ("c",)], "k string")
    row = checks.link_integrity(fact, dim, "k", "t").first()
    assert (row.fact_rows, row.orphan_rows, row.key_values, row.max_rows_per_key) == (3, 2, 2, 2)


def test_star_build_from_csv_extract(spark, small, scratch_dir):
    raw = spark.read.parquet(os.path.join(small, "impact_records.parquet"))
    csv_dir = os.path.join(scratch_dir, "csv")
    title = {c: "_".join(p.capitalize() for p in c.split("_")) for c in raw.columns}
    title["productivity_change_pct"] = "Productivity_Change_%"
    # The writer trims outer spaces unless told not to; the extract keeps them.
    writer = raw.select(*[F.col(c).alias(title[c]) for c in raw.columns[:16]]).write.option("header", "true")
    writer.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(csv_dir)
    counts = jobs.run_star_build(spark, csv_dir, os.path.join(scratch_dir, "star"), fmt="csv")
    expected = star_plans.star_schema_etl(spark, small)
    assert sorted(map(tuple, counts.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_scheduled_refresh_from_csv_with_a_declared_schema(spark, small, scratch_dir):
    raw = spark.read.parquet(os.path.join(small, "impact_records.parquet")).select(*RECORD_COLUMNS)
    csv_dir = os.path.join(scratch_dir, "csv")
    raw.write.option("header", "true").option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(csv_dir)
    bases = {fmt: os.path.join(scratch_dir, fmt) for fmt in ("csv", "parquet")}
    jobs.scheduled_refresh(spark, csv_dir, bases["csv"], fmt="csv", schema=RECORD_SCHEMA)
    jobs.scheduled_refresh(spark, os.path.join(small, "impact_records.parquet"), bases["parquet"])
    for name in WORKFORCE.table_names:
        a, b = (files.read_table(spark, bases[fmt], name) for fmt in ("csv", "parquet"))
        assert a.schema == b.schema
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_scheduled_refresh_retries_to_one_clean_result(spark, small, scratch_dir, monkeypatch):
    uri = os.path.join(small, "impact_records.parquet")
    base = os.path.join(scratch_dir, "wh")
    real = files.write_tables
    calls = []

    def flaky(tables, target, *args, **kwargs):
        calls.append(1)
        if len(calls) == 1:
            real({"dim_ai": tables["dim_ai"]}, target)
            raise RuntimeError("made-up failure after a partial write")
        return real(tables, target, *args, **kwargs)

    monkeypatch.setattr(files, "write_tables", flaky)
    report = {r.table_name: r.row_count for r in jobs.scheduled_refresh(spark, uri, base).collect()}
    assert len(calls) == 2
    want = {r.table_name: r.row_count for r in star_plans.parquet_sink(spark, small).collect()}
    assert report == want


def test_scanned_fact_has_a_file_per_writing_task(spark, scratch_dir):
    rows = [[f"E{n}", *[None] * 15, "f", dt.date(2026, 1, 1), dt.datetime(2026, 1, 2)] for n in range(600)]
    spark.createDataFrame(rows, IMPACT_RECORDS_SCHEMA).repartition(7).write.parquet(os.path.join(scratch_dir, "scan", "impact_records.parquet"))
    limit = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        fact = star_plans.parquet_scan(spark, os.path.join(scratch_dir, "scan"))
        assert len(fact.inputFiles()) >= 7 and fact.count() == 600
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", limit)


def test_facts_are_narrow_when_the_largest_dimension_is_joined(spark, small, monkeypatch):
    joined = []

    def join(fact, dim, condition, *how):
        joined.append((dim.columns[0], dim.count(), fact.columns))
        return fact.join(dim, condition, *how)

    monkeypatch.setattr(star, "join_small", join)
    star.keyed_star(spark.read.parquet(os.path.join(small, "impact_records.parquet")))
    assert joined[-1][0] == "employee_key" and [n for _, n, _ in joined] == sorted(n for _, n, _ in joined)
    assert "Salary_Change" not in joined[-1][2]
