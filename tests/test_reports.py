"""Report plans against their SQL statements, on generated and odd tables."""

from __future__ import annotations

import pytest

from starwright.plans import reports
from tests.oracle import assert_same_rows

CASES = [
    ("dedup_rows", reports.dedup_rows, reports.DEDUP_ROWS_SQL),
    ("fill_defaults", reports.fill_defaults, reports.FILL_DEFAULTS_SQL),
    ("salary_change", reports.salary_change, reports.SALARY_CHANGE_SQL),
    ("salary_change_percent", reports.salary_change_percent, reports.SALARY_CHANGE_PERCENT_SQL),
    ("age_group", reports.age_group, reports.AGE_GROUP_SQL),
    ("experience_level", reports.experience_level, reports.EXPERIENCE_LEVEL_SQL),
    ("enriched_records", reports.enriched_records, reports.ENRICHED_RECORDS_SQL),
    ("row_count", reports.row_count, reports.ROW_COUNT_SQL),
    ("status_counts", reports.status_counts, reports.STATUS_COUNTS_SQL),
    ("avg_salary_by_industry", reports.avg_salary_by_industry, reports.AVG_SALARY_BY_INDUSTRY_SQL),
    ("avg_productivity_by_industry", reports.avg_productivity_by_industry, reports.AVG_PRODUCTIVITY_BY_INDUSTRY_SQL),
    ("top_industries", reports.top_industries, reports.TOP_INDUSTRIES_SQL),
    ("status_by_industry", reports.status_by_industry, reports.STATUS_BY_INDUSTRY_SQL),
    ("salary_change_by_role", reports.salary_change_by_role, reports.SALARY_CHANGE_BY_ROLE_SQL),
    ("salary_change_by_experience_level", reports.salary_change_by_experience_level, reports.SALARY_CHANGE_BY_EXPERIENCE_LEVEL_SQL),
    ("productivity_by_adoption_risk", reports.productivity_by_adoption_risk, reports.PRODUCTIVITY_BY_ADOPTION_RISK_SQL),
    ("status_mix_by_age_group", reports.status_mix_by_age_group, reports.STATUS_MIX_BY_AGE_GROUP_SQL),
    ("upskilling_rate_by_industry", reports.upskilling_rate_by_industry, reports.UPSKILLING_RATE_BY_INDUSTRY_SQL),
    ("replacement_rate_by_role", reports.replacement_rate_by_role, reports.REPLACEMENT_RATE_BY_ROLE_SQL),
    ("status_pivot_by_adoption", reports.status_pivot_by_adoption, reports.STATUS_PIVOT_BY_ADOPTION_SQL),
    ("industry_status_rollup", reports.industry_status_rollup, reports.INDUSTRY_STATUS_ROLLUP_SQL),
    ("gender_pay_change_gap", reports.gender_pay_change_gap, reports.GENDER_PAY_CHANGE_GAP_SQL),
    ("work_hours_histogram_by_status", reports.work_hours_histogram_by_status, reports.WORK_HOURS_HISTOGRAM_BY_STATUS_SQL),
    ("role_rank_within_industry", reports.role_rank_within_industry, reports.ROLE_RANK_WITHIN_INDUSTRY_SQL),
    ("exploration_report", reports.exploration_report, reports.EXPLORATION_REPORT_SQL),
    ("preview", reports.preview, reports.PREVIEW_SQL),
    ("rebalance", reports.rebalance, reports.REBALANCE_SQL),
    ("salary_change_by_status_and_adoption", reports.salary_change_by_status_and_adoption, reports.SALARY_CHANGE_BY_STATUS_AND_ADOPTION_SQL),
]


@pytest.mark.parametrize("name,plan,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_report_matches_sql(spark, request, folder, name, plan, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(plan(spark, tables_dir), sql, tables_dir, ordered=name == "preview")


def test_rebalance_follows_the_session(spark, small):
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert reports.rebalance(spark, small).rdd.getNumPartitions() == width
    assert reports.rebalance(spark, small, n=3).rdd.getNumPartitions() == 3


def test_rebalance_places_rows_evenly_without_sorting_them(spark, small):
    df = reports.rebalance(spark, small, n=4)
    # Dealing rows in turn sorts every partition first; placing them by a hash does not.
    assert "RoundRobinPartitioning" not in df._jdf.queryExecution().executedPlan().toString()
    sizes = df.rdd.glom().map(len).collect()
    assert max(sizes) < 1.2 * min(sizes)
