"""Exact quantiles, trimming, components, history and the dimension merge."""

from __future__ import annotations

import datetime as dt

import pytest

from starwright.operators import dimensions, ordered
from starwright.plans import analytics
from tests.oracle import assert_same_rows

CASES = [
    ("salary_change_quantiles_by_industry", analytics.salary_change_quantiles_by_industry, analytics.SALARY_CHANGE_QUANTILES_BY_INDUSTRY_SQL),
    ("robust_salary_change_by_industry", analytics.robust_salary_change_by_industry, analytics.ROBUST_SALARY_CHANGE_BY_INDUSTRY_SQL),
    ("role_industry_components", analytics.role_industry_components, analytics.ROLE_INDUSTRY_COMPONENTS_SQL),
    ("dim_employee_history", analytics.dim_employee_history, analytics.DIM_EMPLOYEE_HISTORY_SQL),
    ("dim_employee_upsert", analytics.dim_employee_upsert, analytics.DIM_EMPLOYEE_UPSERT_SQL),
    ("status_transitions", analytics.status_transitions, analytics.STATUS_TRANSITIONS_SQL),
    ("attribute_drift_report", analytics.attribute_drift_report, analytics.ATTRIBUTE_DRIFT_REPORT_SQL),
]


@pytest.mark.parametrize("name,plan,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_analytics_plan_matches_sql(spark, request, folder, name, plan, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(plan(spark, tables_dir), sql, tables_dir)


def test_running_sum_splits_a_hot_group(spark):
    # One group holds most rows; positions must still be 1..n in order.
    rows = [("hot", i) for i in range(500)] + [("cold", i) for i in range(7)] + [(None, i) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, v int")
    out = ordered.running_sum_within_groups(df, ["g"], ["v"], out="pos", total="n", partitions=6).collect()
    for r in out:
        assert r.pos == r.v + 1
        assert r.n == {"hot": 500, "cold": 7, None: 3}[r.g]


def test_exact_quantiles_match_interpolation(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 4.0), ("a", 10.0), ("b", None), ("c", 5.0)], "g string, v double")
    got = {r.g: r for r in ordered.exact_quantiles(df, ["g"], "v", [0.25, 0.5], ["q1", "q2"]).collect()}
    assert got["a"].n == 4 and abs(got["a"].q1 - 1.75) < 1e-12 and abs(got["a"].q2 - 3.0) < 1e-12
    assert got["b"].n == 0 and got["b"].q1 is None
    assert got["c"].q1 == 5.0


def test_neighbours_across_slices(spark):
    # One group holds most rows and crosses every slice boundary; another is null.
    rows = [("hot", i) for i in range(300)] + [("cold", 5), (None, 1), (None, 2)]
    sliced = ordered.slice_by_range(spark.createDataFrame(rows, "g string, v int"), ["g"], ["v"], partitions=6)
    assert sliced.select("_slice").distinct().count() > 1
    for following, step in ((False, -1), (True, 1)):
        for r in ordered.with_neighbour(sliced, ["g"], ["v"], ["v"], "near", following).collect():
            assert (r.near.v if r.near else None) == (r.v + step if (r.g, r.v + step) in rows else None)


def test_late_record_splits_a_closed_version(spark):
    # Made-up loads: the second brings a record dated between two of the first, and a newer one.
    schema = "employee_id string, extract_date date, loaded_at timestamp, age int, gender string, education_level string"
    at = lambda day, loaded, age, who="E1": (who, dt.date(2026, 1, day), dt.datetime(2026, 1, loaded), age, None, "PhD")
    first = spark.createDataFrame([at(1, 1, 30), at(9, 9, 30), at(10, 10, 31), at(1, 1, 50, "E2"), at(1, 1, 7, None)], schema)
    second = spark.createDataFrame([at(5, 11, 40), at(12, 12, 31), at(12, 12, 51, "E2"), at(12, 12, 20, "E3")], schema)
    history = dimensions.extend_history(None, first)
    assert [r.employee_id for r in dimensions.late_ids(first, second).collect()] == ["E1"]
    extended = sorted(map(tuple, dimensions.extend_history(history, second, first).collect()))
    assert extended == sorted(map(tuple, dimensions.extend_history(None, first.union(second)).collect()))
    assert [r[2] for r in extended if r[0] == "E1"] == [30, 40, 30, 31]


def test_merge_is_idempotent(spark):
    target = spark.createDataFrame(
        [("E1", 30, "F", "BA"), ("E1", 31, "F", "BA"), ("E9", 50, "M", "MA"), ("E9", 50, "M", "MA"), (None, 1, None, None)],
        "EMPLOYEE_ID string, AGE int, GENDER string, EDUCATION_LEVEL string",
    )
    latest = spark.createDataFrame([("E1", 32, "F", "MA"), ("E2", 20, None, "BA")], "EMPLOYEE_ID string, AGE int, GENDER string, EDUCATION_LEVEL string")
    once = dimensions.merge_latest(target, latest, "EMPLOYEE_ID")
    twice = dimensions.merge_latest(once, latest, "EMPLOYEE_ID")
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(
        [("E1", 32, "F", "MA"), ("E2", 20, None, "BA"), ("E9", 50, "M", "MA"), (None, 1, None, None)], key=str
    )


def test_groups_without_values_still_report(spark):
    from starwright.operators import trimming

    df = spark.createDataFrame([("a", None), ("b", None)], "g string, v double")
    q = {r.g: (r.n, r.q) for r in ordered.exact_quantiles(df, ["g"], "v", [0.5], ["q"]).collect()}
    assert q == {"a": (0, None), "b": (0, None)}
    t = {r.g: (r.kept, r.removed, r.rounds, r.mean) for r in trimming.trimmed_means(df, ["g"], "v").collect()}
    assert t == {"a": (0, 0, 0, None), "b": (0, 0, 0, None)}


def test_trimming_collects_no_groups(spark, monkeypatch):
    from starwright.operators import trimming

    df = spark.createDataFrame([(f"g{n % 50}", float(n % 7) if n else 1e6) for n in range(2000)], "g string, v double")
    with monkeypatch.context() as patched:
        patched.setattr(type(df), "collect", lambda self: pytest.fail("rows were collected to the driver"))
        trimmed = trimming.trimmed_means(df, ["g"], "v")
    assert {r.g: r.removed for r in trimmed.collect()} == {f"g{n}": int(n == 0) for n in range(50)}


def test_trimming_removes_a_far_outlier_in_rounds(spark):
    from starwright.operators import trimming

    values = [("g", float(x)) for x in [10, 11, 9, 10, 12, 8, 10, 11, 9, 10] * 3] + [("g", 1000.0)]
    row = trimming.trimmed_means(spark.createDataFrame(values, "g string, v double"), ["g"], "v").first()
    assert row.removed >= 1 and row.rounds >= 1 and abs(row.mean - 10.0) < 0.5
