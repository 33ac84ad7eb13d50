"""Maintaining the published employee dimension: diff, merge and history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.model import EDUCATION_ORDER
from starwright.operators.joins import join_small
from starwright.operators.ordered import running_sum_over_slices, slice_by_range, with_neighbour
from starwright.sources.workspace import materialize

EMPLOYEE_ATTRIBUTES: tuple[str, ...] = ("age", "gender", "education_level")
PUBLISHED_NAMES: dict[str, str] = {
    "employee_id": "EMPLOYEE_ID",
    "age": "AGE",
    "gender": "GENDER",
    "education_level": "EDUCATION_LEVEL",
}


def from_published(published: DataFrame) -> DataFrame:
    """The published employee dimension under the library's column names."""
    return published.select(*[F.col(up).alias(low) for low, up in PUBLISHED_NAMES.items()])


def to_published(dim: DataFrame) -> DataFrame:
    return dim.select(*[F.col(low).alias(up) for low, up in PUBLISHED_NAMES.items()])


def dimension_diff(new: DataFrame, old: DataFrame, key: str = "employee_id", attributes: Sequence[str] = EMPLOYEE_ATTRIBUTES) -> DataFrame:
    """Ids whose sets of distinct attribute rows differ between two dimensions.

    Both sides are tagged and unioned, then aggregated twice: once per
    (id, attributes) to mark which side holds each distinct row, once per id
    to compare the sets.  Only aggregates, no join, so an id with very many
    rows is reduced inside each task.
    """
    cols = [key, *attributes]
    tagged = (
        new.where(F.col(key).isNotNull()).select(*cols, F.lit(1).alias("_n"), F.lit(0).alias("_o"))
        .unionByName(old.where(F.col(key).isNotNull()).select(*cols, F.lit(0).alias("_n"), F.lit(1).alias("_o")))
    )
    per_row = tagged.groupBy(*cols).agg(F.max("_n").alias("_n"), F.max("_o").alias("_o"))
    per_id = per_row.groupBy(key).agg(
        F.sum("_n").cast("bigint").alias("new_rows"),
        F.sum("_o").cast("bigint").alias("old_rows"),
        F.count_if((F.col("_n") == 1) & (F.col("_o") == 1)).alias("_both"),
    )
    differs = ~((F.col("new_rows") == F.col("_both")) & (F.col("old_rows") == F.col("_both")))
    change = F.when(F.col("old_rows") == 0, "added").when(F.col("new_rows") == 0, "removed").otherwise("changed")
    return per_id.where(differs).select(key, change.alias("change"), "new_rows", "old_rows")


def latest_attributes(records: DataFrame, key: str = "employee_id", attributes: Sequence[str] = EMPLOYEE_ATTRIBUTES) -> DataFrame:
    """Each non-null id's latest attributes: greatest loaded_at, then extract_date,
    then the least attribute tuple (nulls first, text by code point).

    One aggregate: the minimum of a struct whose leading fields are the
    negated load time and date, so "latest" becomes "smallest" and the
    attributes break remaining ties in ascending order.  The minimum merges
    map-side, so an id holding a large share of rows is reduced inside
    every task before the shuffle.
    """
    order = F.struct(
        (-F.unix_micros(F.col("loaded_at"))).alias("_t"),
        (-F.unix_date(F.col("extract_date"))).alias("_d"),
        *[F.col(a).alias(a) for a in attributes],
    )
    best = records.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(order).alias("_best"))
    return best.select(key, *[F.col(f"_best.{a}").alias(a) for a in attributes])


def merge_latest(target: DataFrame, latest: DataFrame, key: str = "employee_id") -> DataFrame:
    """The target dimension with each latest id replacing all of its rows.

    Target rows whose id is null or absent from ``latest`` are kept once.
    Running the same merge on its own result gives the same result.
    """
    # Rows without an id match nothing; kept out of the join, they do not meet in one task.
    known = target.where(F.col(key).isNotNull()).join(latest.select(key), key, "left_anti").select(*target.columns)
    kept = known.unionByName(target.where(F.col(key).isNull())).distinct()
    return latest.select(*target.columns).unionByName(kept)


def late_ids(earlier: DataFrame, records: DataFrame, key: str = "employee_id", attributes: Sequence[str] = EMPLOYEE_ATTRIBUTES) -> DataFrame:
    """Ids with a new record that belongs before one of their earlier records.

    Only earlier records from the first new extract date on can follow a new
    one, so the scan of the earlier records is filtered by date.
    """
    place = F.struct("extract_date", "loaded_at", *attributes)
    since = records.agg(F.min("extract_date")).first()[0]
    first_new = records.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(place).alias("_first"))
    followed = earlier.where(F.col(key).isNotNull() & (F.col("extract_date") >= F.lit(since).cast("date")))
    last_earlier = followed.groupBy(key).agg(F.max(place).alias("_last"))
    return first_new.join(last_earlier, key).where(F.col("_first") < F.col("_last")).select(key)


def extend_history(
    history: DataFrame | None,
    records: DataFrame,
    earlier: DataFrame | None = None,
    key: str = "employee_id",
    attributes: Sequence[str] = EMPLOYEE_ATTRIBUTES,
) -> DataFrame:
    """Versioned attribute history, extended with more records.

    Rows per id are ordered by extract_date, loaded_at, then the attributes
    (nulls first); a row whose attributes differ from the previous row's
    starts a new version.  With an existing ``history``, each id's current
    version is the first row of its sequence: it continues unchanged unless a
    newer row differs, in which case it is closed.  Closed versions are never
    touched.

    ``earlier`` holds the records that ``history`` was built from.  An id with
    a late record, one that belongs before an earlier one, is built anew from
    all its records; a late record may split a version that was closed.
    Without ``earlier``, records must come in order.

    Positions come from range-partitioned slices (:mod:`ordered`), which split
    a large id across tasks.
    """
    order_cols = ["_phase", "extract_date", "loaded_at", *attributes]
    fields = [key, "extract_date", "loaded_at", *attributes]
    new_rows = records.where(F.col(key).isNotNull()).select(*fields)
    if history is not None and earlier is not None:
        late = materialize(late_ids(earlier, records, key, attributes), "late-ids")
        if not late.isEmpty():
            new_rows = new_rows.unionByName(join_small(earlier.select(*fields), late, [key], "left_semi"))
            history = join_small(history, late, [key], "left_anti")
    seq = new_rows.distinct().withColumn("_phase", F.lit(1)).withColumn("_weight", F.lit(1))
    if history is not None:
        current = history.where(F.col("is_current")).select(
            key,
            F.col("valid_from").alias("extract_date"),
            F.lit(None).cast("timestamp").alias("loaded_at"),
            *attributes,
            F.lit(0).alias("_phase"),
            F.col("version_no").alias("_weight"),
        )
        seq = current.unionByName(seq)
    rows = with_neighbour(slice_by_range(seq, [key], order_cols), [key], order_cols, attributes, "_previous")
    # Only rows that open a version are kept and numbered, an id's continuing version
    # among them: it carries its number as weight, every new version adds one.
    opening = rows.where(~F.col("_previous").eqNullSafe(F.struct(*attributes))).drop("_previous")
    opening = materialize(opening, "versions")
    numbered = running_sum_over_slices(opening, [key], order_cols, weight="_weight", out="version_no")
    open_versions = with_neighbour(numbered, [key], order_cols, ["extract_date"], "_next", following=True).select(
        key,
        F.col("version_no").cast("int").alias("version_no"),
        *attributes,
        F.col("extract_date").alias("valid_from"),
        F.col("_next.extract_date").alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
    )
    if history is None:
        return open_versions
    closed = history.where(~F.col("is_current")).select(*open_versions.columns)
    return closed.unionByName(open_versions)


def status_transitions(records: DataFrame, key: str = "employee_id") -> DataFrame:
    """Job status changes between consecutive distinct records of each id.

    Each id's distinct (extract_date, loaded_at, job_status, adoption level)
    rows are ordered in load order; every row after the first forms one
    transition from the previous row's status.  Counted per (from, to,
    adoption level of the later row), raw values with null as a value.
    The previous row comes from range-partitioned slices, so a hot id is split
    across tasks.
    """
    order = ["extract_date", "loaded_at", "job_status", "ai_adoption_level"]
    rows = records.where(F.col(key).isNotNull()).select(key, *order).distinct()
    pairs = with_neighbour(slice_by_range(rows, [key], order), [key], order, ["job_status"], "_previous").where(F.col("_previous").isNotNull())
    return pairs.groupBy(F.col("_previous.job_status").alias("from_status"), F.col("job_status").alias("to_status"), "ai_adoption_level").agg(
        F.count(F.lit(1)).alias("transitions")
    )


def attribute_drift(records: DataFrame, key: str = "employee_id") -> DataFrame:
    """Changes between an id's consecutive records that cannot be real.

    Rows are ordered as for the history.  Three kinds are counted: the age
    falling, the gender switching between two non-null values, and the
    education level falling (both levels among the ranked spellings).  Per
    kind: the ids showing it and the consecutive pairs showing it.
    """
    order = ["extract_date", "loaded_at", "age", "gender", "education_level"]
    rows = records.where(F.col(key).isNotNull()).select(key, *order).distinct()
    rows = rows.withColumn("_edu", F.array_position(F.array(*[F.lit(x) for x in EDUCATION_ORDER]), F.col("education_level")))
    pairs = with_neighbour(slice_by_range(rows, [key], order), [key], order, ["age", "gender", "_edu"], "_previous")
    kinds = F.array_compact(
        F.array(
            F.when(F.col("age") < F.col("_previous.age"), F.lit("age_decreased")),
            F.when(F.col("gender") != F.col("_previous.gender"), F.lit("gender_changed")),
            F.when((F.col("_edu") > 0) & (F.col("_previous._edu") > 0) & (F.col("_edu") < F.col("_previous._edu")), F.lit("education_fell")),
        )
    )
    flagged = pairs.select(key, F.explode(kinds).alias("drift_kind"))
    return flagged.groupBy("drift_kind").agg(F.countDistinct(key).alias("employees"), F.count(F.lit(1)).alias("pairs"))
