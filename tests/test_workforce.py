"""Employee plans against SQL, and the laws they keep.  All rows built here are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starwright.functions.text import canonical_text
from starwright.model import CATEGORY_COLUMNS, RECORD_COLUMNS, RECORD_SCHEMA, WORKFORCE
from starwright.operators import employees, spelling
from starwright.plans import jobs, workforce
from starwright.sources import files
from tests.oracle import assert_same_rows

CASES = [
    ("golden", workforce.employee_golden_records, workforce.EMPLOYEE_GOLDEN_RECORDS_SQL),
    ("snapshot", workforce.monthly_workforce_snapshot, workforce.MONTHLY_WORKFORCE_SNAPSHOT_SQL),
    ("release", workforce.anonymized_release, workforce.ANONYMIZED_RELEASE_SQL),
    ("adjusted", workforce.adjusted_adoption_effect, workforce.ADJUSTED_ADOPTION_EFFECT_SQL),
]


@pytest.mark.parametrize("name,plan,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_sql(request, spark, name, plan, sql, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(plan(spark, tables_dir), sql, tables_dir)


def test_each_meaning_has_one_spelling(spark, small):
    raw = spark.read.parquet(f"{small}/impact_records.parquet").select(*RECORD_COLUMNS)
    once = spelling.standardize(raw).persist()
    assert once.count() == raw.count()
    assert spelling.spelling_dictionary(once).isEmpty()
    for c in CATEGORY_COLUMNS:
        values = [r[0] for r in once.select(c).distinct().collect() if r[0] is not None]
        assert len({canonical_text(v) for v in values}) == len(values)
    rows = [(v,) for v in ["high", "High ", "High", "LOW", "low", None, "Café", "Café"]]
    got = [r[0] for r in spelling.standardize(spark.createDataFrame(rows, "level string"), ["level"]).collect()]
    assert sorted(map(str, got)) == sorted(["High"] * 3 + ["LOW"] * 2 + ["None"] + ["Café"] * 2)
    assert workforce.standardized_records(spark, small).columns == list(RECORD_COLUMNS)


def _record(employee: str | None, day: dt.date, **values) -> dict:
    loaded = dt.datetime.combine(day, dt.time(6))
    return dict.fromkeys(RECORD_COLUMNS) | {"employee_id": employee, "source_file": "f", "extract_date": day, "loaded_at": loaded} | values


def _frame(spark, rows):
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RECORD_SCHEMA.fields)
    return spark.createDataFrame(rows, schema + ", source_file string, extract_date date, loaded_at timestamp")


def test_late_extract_corrects_later_months_only(spark, scratch_dir):
    rows = [_record(f"E{n}", dt.date(2026, month, 10), salary_after_ai=100 * n + month) for n in range(3) for month in (1, 2, 5)]
    late = [_record("E1", dt.date(2026, 3, 2), salary_after_ai=7), _record("E9", dt.date(2026, 2, 20), salary_after_ai=9)]
    path = scratch_dir + "/snapshot"
    employees.write_monthly_snapshot(_frame(spark, rows), path)
    stored = lambda: {(r.month_end.month, r.employee_id): r.salary_after_ai for r in spark.read.parquet(path).collect()}
    names = lambda: {r.path for r in files.list_files(spark, path, "*.parquet").collect()}
    before, old_files = stored(), names()
    employees.write_monthly_snapshot(_frame(spark, rows + late), path, late=_frame(spark, late))
    after = stored()
    assert {k: v for k, v in after.items() if k[0] == 1} == {k: v for k, v in before.items() if k[0] == 1}
    assert {p for p in old_files if "2026-01-31" in p} <= names()
    assert after[3, "E1"] == 7 and after[5, "E1"] == 105 and after[2, "E9"] == after[5, "E9"] == 9 and after[3, "E2"] == 202
    assert len(after) == 3 * 1 + 4 * 3


def test_snapshot_carries_hidden_attributes_only_for_rows_that_tie(spark):
    day = dt.date(2026, 1, 10)
    tie = [_record("E1", day, age=age, gender="F", job_role=role) for age, role in ((40, "older"), (30, "younger"))]
    rows = _frame(spark, tie + [_record("E2", day, age=50, gender="M", job_role="alone")])
    carried = employees._only_needed(rows, employees.SNAPSHOT_COLUMNS).collect()
    assert sorted((r.job_role, r.age, r.gender) for r in carried if r.employee_id == "E1") == [("older", 40, "F"), ("younger", 30, "F")]
    assert [(r.job_role, r.age, r.gender) for r in carried if r.employee_id == "E2"] == [("alone", None, None)]
    assert {(r.employee_id, r.job_role, r.as_of) for r in employees.monthly_snapshot(rows).collect()} == {("E1", "younger", day), ("E2", "alone", day)}


def test_groups_are_shared_by_enough_different_employees(spark):
    sizes = {"many": 500, "enough": 40, "just": 10, "short": 9, None: 10}
    rows = [(name, f"E{n}") for name, size in sizes.items() for n in range(size)] * 2 + [("short", None), ("one", "E1")] * 30
    people = spark.createDataFrame(rows, "team string, _employee string")
    for k in (10, 100):
        found = [r["_g_team"] for r in employees.shared_groups(people, ["team"], k).collect()]
        assert sorted(map(str, found)) == sorted(str(name) for name, size in sizes.items() if size >= k)


def test_job_mix_does_not_count(spark):
    """Productivity depends on the job alone here, and high adoption is common in the productive one."""
    mix = {("coder", "Low"): 2, ("coder", "Medium"): 4, ("coder", "High"): 20, ("clerk", "Low"): 20, ("clerk", "Medium"): 4, ("clerk", "High"): 2, ("baker", "High"): 5}
    gains = {"coder": 10.0, "clerk": 1.0, "baker": 99.0}
    rows = [_record(f"E{job}{level}{n}", dt.date(2026, 1, 1), job_role=job, ai_adoption_level=level, productivity_change_pct=gains[job]) for (job, level), count in mix.items() for n in range(count)]
    got = {r.adoption_level: r for r in employees.adjusted_adoption_effect(_frame(spark, rows)).collect()}
    assert {r.productivity for r in got.values()} == {5.5} and got["High"].other_rows == 5 and got["High"].compared_rows == 22
    none = employees.adjusted_adoption_effect(_frame(spark, rows[:3])).collect()
    assert len(none) == 3 and {r.productivity for r in none} == {None}


def test_star_from_csv_equals_star_from_parquet(spark, small, scratch_dir):
    records = spark.read.parquet(f"{small}/impact_records.parquet").select(*RECORD_COLUMNS).where("not exists(array(employee_id, job_role, gender, education_level), x -> x rlike '[,\"]')")
    records = records.replace(float("nan"), None).distinct().limit(600).persist()
    title = {c: "_".join(w.capitalize() for w in c.split("_")).replace("Pct", "%") for c in RECORD_COLUMNS}
    orders = [list(RECORD_COLUMNS), list(reversed(RECORD_COLUMNS)), sorted(RECORD_COLUMNS)]
    for n, order in enumerate(orders):
        part = records.where(F.pmod(F.xxhash64("employee_id", "salary_after_ai"), F.lit(3)) == n)
        lines = part.select(F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in order]).alias("line")).collect()
        text = "\n".join([",".join(title[c] for c in order), *[r.line for r in lines], "not,a,record"])
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(f"{scratch_dir}/csv/part{n}")
    records.write.parquet(f"{scratch_dir}/records")
    jobs.run_star_build(spark, f"{scratch_dir}/records", f"{scratch_dir}/a")
    for _ in range(2):  # a rerun leaves the same tables
        jobs.refresh_star_from_csv(spark, f"{scratch_dir}/csv/*", f"{scratch_dir}/b")
    for name in WORKFORCE.table_names:
        a, b = (files.read_table(spark, f"{scratch_dir}/{x}", name) for x in "ab")
        assert a.columns == b.columns and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    rejected = spark.read.parquet(f"{scratch_dir}/b/quarantine").collect()
    assert [r.line for r in rejected] == ["not,a,record"] * 3 and {r.line_no > 1 for r in rejected} == {True}
    with pytest.raises(files.MissingInputError):
        jobs.refresh_star_from_csv(spark, f"{scratch_dir}/absent", f"{scratch_dir}/c")
    assert files.list_files(spark, f"{scratch_dir}/c") is None
