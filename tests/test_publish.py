"""Publishing to typed warehouse tables."""

from __future__ import annotations

import pytest

from starwright.plans import publish
from starwright.sources import warehouse
from tests.oracle import assert_same_rows

CASES = [
    ("replace_table", publish.replace_table, publish.REPLACE_TABLE_SQL),
    ("bulk_load", publish.bulk_load, publish.BULK_LOAD_SQL),
    ("conform_schema", publish.conform_schema, publish.CONFORM_SCHEMA_SQL),
    ("publish_precheck", publish.publish_precheck, publish.PUBLISH_PRECHECK_SQL),
    ("warehouse_publish", publish.warehouse_publish, publish.WAREHOUSE_PUBLISH_SQL),
    ("load_counts", publish.load_counts, publish.LOAD_COUNTS_SQL),
]


@pytest.mark.parametrize("name,plan,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_publish_plan_matches_sql(spark, request, folder, name, plan, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(plan(spark, tables_dir), sql, tables_dir)


def _columns():
    return [
        warehouse.TargetColumn(1, "CODE", "code", "VARCHAR", 3),
        warehouse.TargetColumn(2, "N", "n", "INT", None),
        warehouse.TargetColumn(3, "X", "x", "FLOAT", None),
    ]


def test_long_value_fails_and_target_keeps_rows(spark):
    from starwright.plans import jobs

    namespace = warehouse.fresh_namespace("t")
    warehouse.replace_table(spark, namespace, "T", _columns())
    name = f"{namespace}.T"
    good = spark.createDataFrame([("abc", 1, 1.5), (None, None, None)], "code string, n int, x double")
    jobs.load_checked(warehouse.conform(good, _columns()), name, _columns())
    bad = spark.createDataFrame([("abcd", 2, 2.5)], "code string, n int, x double")
    with pytest.raises(ValueError):
        jobs.load_checked(warehouse.conform(bad, _columns()), name, _columns())
    with pytest.raises(Exception):
        warehouse.load_table(warehouse.conform(bad, _columns()), name)
    assert spark.table(name).count() == 2


def test_conform_maps_by_name_not_position(spark):
    a = spark.createDataFrame([("abc", 1, 1.5)], "code string, n int, x double")
    b = spark.createDataFrame([(1.5, 1, "abc")], "x double, n int, code string")
    assert warehouse.conform(a, _columns()).collect() == warehouse.conform(b, _columns()).collect()
    assert [f.dataType.simpleString() for f in warehouse.conform(a, _columns()).schema.fields] == ["string", "int", "double"]


def test_declared_types_reported(spark):
    namespace = warehouse.fresh_namespace("t")
    rows = warehouse.replace_table(spark, namespace, "T", _columns()).collect()
    assert [(r.position, r.column_name, r.data_type) for r in rows] == [(1, "CODE", "varchar(3)"), (2, "N", "int"), (3, "X", "double")]


def _published_star(spark, small, scratch_dir, label):
    from starwright.plans import jobs

    base, namespace = f"{scratch_dir}/star", warehouse.fresh_namespace(label)
    jobs.run_star_build(spark, f"{small}/impact_records.parquet", base)
    model = spark.read.parquet(f"{small}/publish_columns.parquet")
    return namespace, lambda: jobs.publish_star(spark, base, namespace, model, f"{scratch_dir}/staging").collect()


def test_a_short_target_is_flagged(spark, small, scratch_dir, monkeypatch):
    namespace, publish_again = _published_star(spark, small, scratch_dir, "short")
    point = warehouse.point_table

    def one_row_short(spark, namespace, target, columns, location):
        point(spark, namespace, target, columns, location)
        if target == "DIM_AI":
            rows = spark.table(f"{namespace}.{target}")
            warehouse.swap_table_data(spark, f"{namespace}.{target}", rows.limit(rows.count() - 1), f"{scratch_dir}/short")

    monkeypatch.setattr(warehouse, "point_table", one_row_short)
    assert {r.target_table: r.matched for r in publish_again()} == {"DIM_AI": False, "DIM_EMPLOYEE": True, "DIM_JOB": True, "FACT_TABLE": True}


def test_failed_publish_leaves_the_old_rows(spark, small, scratch_dir, monkeypatch):
    namespace, publish_again = _published_star(spark, small, scratch_dir, "failed")
    first = publish_again()
    assert publish_again() == first
    conform = warehouse.conform

    def failing(df, columns):
        if len(columns) > 4:
            raise RuntimeError("made-up failure while the fact is written")
        return conform(df, columns)

    monkeypatch.setattr(warehouse, "conform", failing)
    with pytest.raises(RuntimeError):
        publish_again()
    for row in first:
        assert spark.table(f"{namespace}.{row.target_table}").count() == row.target_rows
