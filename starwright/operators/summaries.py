"""Grouped summaries over cleaned or enriched records.

Every summary is a hash aggregate with a map-side partial step, so each task
ships at most one row per group it saw; skew in the low-cardinality keys
(status, industry, adoption level) is absorbed before the shuffle.  Groups use
raw values: null is its own group and spelling variants stay separate.
Windows and ordering run only on the aggregated rows, never on records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.model import STATUS_VALUES


def count_by(df: DataFrame, keys: Sequence[str], alias: str = "count") -> DataFrame:
    """Rows per key combination."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def row_count(df: DataFrame, alias: str = "rows") -> DataFrame:
    """A single row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def mean_by(df: DataFrame, keys: Sequence[str], measure: str, alias: str) -> DataFrame:
    """Mean of the non-null values of ``measure`` per key combination, as a double."""
    return df.groupBy(*keys).agg(F.avg(F.col(measure)).cast("double").alias(alias))


def top_by(df: DataFrame, measure: str, tie_break: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``measure`` descending (nulls last), ranked 1..k.

    ``orderBy(...).limit(k)`` plans as a bounded top-k (each task keeps k
    rows), so only k rows ever meet in one place; the rank is then numbered
    over those k rows alone.
    """
    order = [F.col(measure).desc_nulls_last(), *tie_break]
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def share_within(df: DataFrame, group: Sequence[str], count_col: str, alias: str = "share") -> DataFrame:
    """Add ``count / sum(count) over group`` to an already aggregated table."""
    total = F.sum(F.col(count_col)).over(Window.partitionBy(*group))
    return df.withColumn(alias, F.col(count_col) / total)


def status_counts(cleaned: DataFrame) -> DataFrame:
    return count_by(cleaned, ["job_status"], "count")


def status_by_industry(cleaned: DataFrame) -> DataFrame:
    """Rows per (industry, job_status) and their share of the industry."""
    counts = count_by(cleaned, ["industry", "job_status"], "rows")
    return share_within(counts, ["industry"], "rows", "share").select("industry", "job_status", "rows", "share")


def avg_salary_by_industry(cleaned: DataFrame) -> DataFrame:
    return mean_by(cleaned, ["industry"], "salary_after_ai", "avg_salary_after")


def avg_productivity_by_industry(cleaned: DataFrame) -> DataFrame:
    return mean_by(cleaned, ["industry"], "productivity_change_pct", "avg_productivity")


def top_industries(cleaned: DataFrame, k: int = 20) -> DataFrame:
    """Industries by mean productivity change, highest first; ties by name, null last."""
    means = avg_productivity_by_industry(cleaned)
    return top_by(means, "avg_productivity", [F.col("industry").asc_nulls_last()], k).select("rank", "industry", "avg_productivity")


def salary_change_by(enriched: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows, mean salary change and mean change percent per key combination."""
    return enriched.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("Salary_Change").cast("double").alias("mean_change"),
        F.avg("Salary_Change_Percent").alias("mean_change_percent"),
    )


def productivity_by_adoption_risk(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("ai_adoption_level", "automation_risk").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("productivity_change_pct").alias("mean_productivity")
    )


def status_mix_by_age_group(enriched: DataFrame) -> DataFrame:
    return count_by(enriched, ["Age_Group", "job_status"], "rows")


def upskilling_rate_by_industry(cleaned: DataFrame) -> DataFrame:
    """Share of rows whose upskilling flag is exactly 'Yes'."""
    return (
        cleaned.groupBy("industry")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("upskilling_required") == F.lit("Yes")).alias("upskilling"))
        .withColumn("rate", F.col("upskilling") / F.col("rows"))
    )


def replacement_rate_by_role(cleaned: DataFrame, k: int = 10, min_rows: int = 100) -> DataFrame:
    """Roles with the highest share of exactly 'Replaced' rows among roles with enough rows."""
    per_role = (
        cleaned.where(F.col("job_role").isNotNull())
        .groupBy("job_role")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("job_status") == F.lit("Replaced")).alias("replaced"))
        .where(F.col("rows") >= F.lit(min_rows))
        .withColumn("share", F.col("replaced") / F.col("rows"))
    )
    ranked = top_by(per_role, "share", [F.col("rows").desc(), F.col("job_role").asc()], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "job_role", "rows", "replaced", "share")


def status_pivot(cleaned: DataFrame, key: str = "ai_adoption_level", statuses: Sequence[str] = STATUS_VALUES) -> DataFrame:
    """One row per ``key`` with a count column per exact status, the rest, and the total.

    The status list is fixed, so the pivot is a set of conditional counts in
    one aggregate; no pass is spent discovering pivot values.
    """
    status = F.col("job_status")
    counts = [F.count_if(status == F.lit(s)).alias(s.lower()) for s in statuses]
    known = F.count_if(status.isin(*statuses))
    return cleaned.groupBy(key).agg(*counts, (F.count(F.lit(1)) - known).alias("other"), F.count(F.lit(1)).alias("total"))


def industry_status_rollup(cleaned: DataFrame) -> DataFrame:
    """Counts per (industry, status), per industry and overall, tagged by level.

    ``rollup`` expands each row into its three grouping levels before the
    partial aggregate, and ``grouping_id`` tells a subtotal from a real null.
    """
    rolled = cleaned.rollup("industry", "job_status").agg(F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("rows"))
    level = F.when(F.col("_gid") == 0, "industry_status").when(F.col("_gid") == 1, "industry").otherwise("total")
    return rolled.select(level.alias("level"), "industry", "job_status", "rows")


def gender_pay_change_gap(enriched: DataFrame) -> DataFrame:
    """Mean change percent of 'Female' and 'Male' rows per industry, and their gap."""
    pct = F.col("Salary_Change_Percent")
    gender = F.col("gender")
    return (
        enriched.groupBy("industry")
        .agg(
            F.avg(F.when(gender == F.lit("Female"), pct)).alias("female_mean"),
            F.avg(F.when(gender == F.lit("Male"), pct)).alias("male_mean"),
        )
        .withColumn("gap", F.col("female_mean") - F.col("male_mean"))
    )


def work_hours_histogram(cleaned: DataFrame, width: int = 5) -> DataFrame:
    """Rows per job status and ``width``-hour band of weekly hours."""
    band = (F.floor(F.col("work_hours_per_week") / F.lit(width)) * F.lit(width)).cast("int")
    return cleaned.withColumn("band_start", band).groupBy("job_status", "band_start").agg(F.count(F.lit(1)).alias("rows"))


def role_rank_within_industry(enriched: DataFrame) -> DataFrame:
    """Roles ranked within each industry by mean change percent; ties share a rank.

    The window runs over the aggregated (industry, role) rows, at most one row
    per role in an industry.  Roles with no mean are ranked separately and
    then given a null rank.
    """
    per_role = enriched.groupBy("industry", "job_role").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("Salary_Change_Percent").alias("mean_change_percent")
    )
    has_mean = F.col("mean_change_percent").isNotNull()
    w = Window.partitionBy("industry", has_mean).orderBy(F.col("mean_change_percent").desc())
    return per_role.withColumn("rank", F.when(has_mean, F.rank().over(w)).cast("int"))


def exploration_report(cleaned: DataFrame) -> DataFrame:
    """The three notebook summaries as (report, group_value, value).

    One aggregate with two grouping sets (per status, per industry) carries
    the counts and sums, and each result row is expanded into its report
    rows, so the cleaned records are aggregated once for all three reports.
    """
    sets = cleaned.groupingSets([["job_status"], ["industry"]], "job_status", "industry").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("salary_after_ai").cast("double")).alias("salary_sum"),
        F.count("salary_after_ai").alias("salary_n"),
        F.sum("productivity_change_pct").alias("prod_sum"),
    )

    def row(report: str, group: str, value) -> Column:
        return F.struct(F.lit(report).alias("report"), F.col(group).alias("group_value"), value.cast("double").alias("value"))

    per_status = F.array(row("status_count", "job_status", F.col("n")))
    per_industry = F.array(
        row("avg_salary_after", "industry", F.try_divide(F.col("salary_sum"), F.col("salary_n"))),
        row("avg_productivity", "industry", F.try_divide(F.col("prod_sum"), F.col("n"))),
    )
    # grouping_id is 1 when industry is rolled up (the per-status set).
    return sets.select(F.inline(F.when(F.col("_gid") == 1, per_status).otherwise(per_industry)))
