"""One row per employee or employee group: golden records, monthly snapshots, releases and adjusted comparisons."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.ids import employee_key, stripped
from starwright.model import RECORD_COLUMNS
from starwright.operators import clean
from starwright.operators.dimensions import EMPLOYEE_ATTRIBUTES
from starwright.operators.distinct import split_by_repetition
from starwright.operators.joins import join_small
from starwright.sources import files
from starwright.sources.workspace import materialize

PLACEHOLDER_IDS = ("E000000000",)
RELEASE_GROUP = ("Age_Group", "Experience_Level", "gender", "education_level", "industry")
RELEASED = (*RELEASE_GROUP, "ai_adoption_level", "automation_risk", "job_status", "Salary_Change_Percent", "productivity_change_pct")
ADOPTION_LEVELS = ("Low", "Medium", "High")
SNAPSHOT_COLUMNS = ("job_role", "industry", "ai_adoption_level", "job_status", "salary_after_ai")


def _newest_first(*values: str) -> Column:
    """A struct that is least for the greatest extract date, then load time, then the least values; a missing date comes last."""
    late = lambda c: F.coalesce(-c, F.lit(2**62).cast("bigint"))
    return F.struct(late(F.unix_date("extract_date").cast("bigint")).alias("_date"), late(F.unix_micros("loaded_at")).alias("_loaded"), *values)


def golden_records(records: DataFrame, placeholders: Sequence[str] = PLACEHOLDER_IDS, attributes: Sequence[str] = EMPLOYEE_ATTRIBUTES) -> DataFrame:
    """One row per real employee with the newest known value of each attribute.

    Spellings of an id that differ by case or outer white space are one employee;
    blank and placeholder ids are nobody.  All aggregates merge, first per raw
    spelling and then per employee, so no employee's rows meet in one task.
    """
    key = employee_key("employee_id")
    known = records.withColumn("_key", key).where((F.col("_key") != "") & ~F.col("_key").isin(*placeholders))
    newest = [F.min(F.when(F.col(a).isNotNull(), _newest_first(a))).alias(f"_{a}") for a in attributes]
    spelled = known.groupBy("_key", "employee_id").agg(*newest, F.count(F.lit(1)).alias("_rows"), F.max("extract_date").alias("_seen"))
    merged = spelled.groupBy("_key").agg(
        *[F.min(f"_{a}").alias(f"_{a}") for a in attributes],
        F.count(F.lit(1)).alias("raw_ids"),
        F.sum("_rows").alias("records"),
        F.max("_seen").alias("last_seen"),
    )
    return merged.select(F.col("_key").alias("employee_id"), *[F.col(f"_{a}.{a}").alias(a) for a in attributes], "raw_ids", "records", "last_seen")


def _only_needed(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``records`` with null in all attributes but ``columns`` where these decide nothing.

    They decide only between rows of an employee with the same extract date and load
    time.  Few rows have such a twin, so most travel with the shown columns alone.
    """
    alone, twins = split_by_repetition(records, ["employee_id", "extract_date", "loaded_at"])
    hidden = [c for c in RECORD_COLUMNS if c not in ("employee_id", *columns)]
    return alone.withColumns({c: F.lit(None).cast(records.schema[c].dataType) for c in hidden}).unionByName(twins)


def monthly_snapshot(records: DataFrame, columns: Sequence[str] = SNAPSHOT_COLUMNS) -> DataFrame:
    """The latest known row of every employee at the end of every month that holds an extract.

    An employee's rows are first reduced to the last one of each month.  Each of
    these is valid until the employee's next month and is repeated for the months
    between, which are taken from the short list of all months.
    """
    dated = records.where(F.col("employee_id").isNotNull() & F.col("extract_date").isNotNull()).withColumn("month_end", F.last_day("extract_date"))
    months = sorted(r.month_end for r in dated.select("month_end").distinct().collect())
    attributes = [c for c in RECORD_COLUMNS if c != "employee_id"]
    last = _only_needed(dated, columns).groupBy("employee_id", "month_end").agg(F.min(_newest_first(*attributes)).alias("best"))
    as_of = F.date_from_unix_date((-F.col("best._date")).cast("int")).alias("as_of")
    shown = last.select("month_end", "employee_id", *[F.col(f"best.{c}").alias(c) for c in columns], as_of)
    until = F.lead("month_end").over(Window.partitionBy("employee_id").orderBy("month_end"))  # at most one row per month
    every = F.lit(months) if months else F.array().cast("array<date>")
    covered = F.filter(every, lambda m: (m >= F.col("month_end")) & (F.col("until").isNull() | (m < F.col("until"))))
    valid = shown.withColumn("until", until).withColumn("covered", covered).drop("month_end", "until")
    return valid.withColumn("month_end", F.explode("covered")).select("month_end", "employee_id", *columns, "as_of")


def write_monthly_snapshot(records: DataFrame, path: str, late: DataFrame | None = None) -> None:
    """Store the snapshot of ``records``, one partition per month.

    Every task writes its employees' rows of all months.  They are not gathered by
    month first, as an employee has a row in nearly every month and files stay large.

    With ``late``, the rows of extracts among ``records`` that arrived after the last
    run, only the months from the earliest of their dates on are written again.
    """
    snapshot = monthly_snapshot(records)
    if late is None:
        snapshot.write.mode("overwrite").partitionBy("month_end").parquet(path)
        return
    since = late.agg(F.last_day(F.min("extract_date"))).first()[0]
    if since is not None:
        files.replace_partitions(snapshot.where(F.col("month_end") >= F.lit(since)), path, "month_end")


def shared_groups(people: DataFrame, group: Sequence[str], k: int) -> DataFrame:
    """The groups in which at least ``k`` different values of ``_employee`` occur, as columns ``_g_`` and the group's name.

    Each employee marks one of 64 bits, so ``k`` marks prove ``k`` employees.  Only
    groups with fewer marks have their employees made distinct and counted.
    """
    named = [F.col(c).alias(f"_g_{c}") for c in group]
    mark = F.expr("bit_or(shiftleft(1L, CAST(xxhash64(_employee) & 63 AS INT)))")
    marked = materialize(people.where("_employee is not null").groupBy(*named).agg(F.bit_count(mark).alias("_marks")), "release-groups")
    same = _same_group(group)
    few = join_small(people.where("_employee is not null"), marked.where(F.col("_marks") < k), same, "left_semi").select(*named, "_employee").distinct()
    names = [f"_g_{c}" for c in group]
    counted = few.groupBy(*names).agg(F.count(F.lit(1)).alias("_people")).where(F.col("_people") >= k)
    return materialize(marked.where(F.col("_marks") >= k).select(*names).unionByName(counted.select(*names)), "shared-groups")


def _same_group(group: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in group])


def anonymized_release(records: DataFrame, k: int = 10, group: Sequence[str] = RELEASE_GROUP, released: Sequence[str] = RELEASED) -> DataFrame:
    """Cleaned records without ids, of those groups that at least ``k`` different employees share."""
    # Repeated records name no further employee, so the groups are found without removing them.
    people = clean.enrich(clean.fill_defaults(records)).select(*group, employee_key("employee_id").alias("_employee"))
    return join_small(clean.enriched_records(records), shared_groups(people, group, k), _same_group(group), "left_semi").select(*released)


def adjusted_adoption_effect(records: DataFrame) -> DataFrame:
    """Productivity change and replacement per AI adoption level, as if all levels had the same mix of jobs.

    A job is a role, industry and experience level.  Jobs seen at all three levels
    are compared, and each counts by its rows at all levels together.
    """
    typed = lambda c: F.lower(stripped(c))
    rows = clean.enriched_records(records).select(
        typed("job_role").alias("role"), typed("industry").alias("industry"), "Experience_Level", typed("ai_adoption_level").alias("level"),
        "productivity_change_pct", F.coalesce(typed("job_status") == "replaced", F.lit(False)).cast("int").alias("replaced"),
    )
    names = {level.lower(): level for level in ADOPTION_LEVELS}
    cells = rows.where(F.col("level").isin(*names)).groupBy("role", "industry", "Experience_Level", "level")
    cells = cells.agg(F.count(F.lit(1)).alias("n"), F.avg("productivity_change_pct").alias("productivity"), F.avg("replaced").alias("replaced_share"))
    jobs = cells.groupBy("role", "industry", "Experience_Level").agg(F.collect_list(F.struct("level", "n", "productivity", "replaced_share")).alias("levels"), F.sum("n").alias("weight"))
    jobs = jobs.withColumn("compared", F.size("levels") == len(names)).select("compared", "weight", F.inline("levels"))
    weighted = lambda c: F.sum(F.when(F.col("compared"), F.col("weight") * F.col(c))) / F.sum(F.when(F.col("compared"), F.col("weight")))
    found = jobs.groupBy("level").agg(
        F.sum(F.when(F.col("compared"), F.col("n")).otherwise(0)).alias("compared_rows"),
        F.sum(F.when(F.col("compared"), 0).otherwise(F.col("n"))).alias("other_rows"),
        weighted("productivity").alias("productivity"),
        weighted("replaced_share").alias("replaced_share"),
    )
    every = records.sparkSession.createDataFrame(list(names.items()), "level string, adoption_level string")
    rows_or_none = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("compared_rows", "other_rows")]
    return every.join(found, "level", "left").select("adoption_level", *rows_or_none, "productivity", "replaced_share")
