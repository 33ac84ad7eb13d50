"""Declarative table model for the workforce star schema.

The model names the raw record columns, the load metadata that rides along
with them, the default values filled after deduplication, and the shape of the
three dimensions and the fact.  Every operator in the library takes column
names from here (or from a caller-supplied model of the same shape), so the
same operators work on any wide table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The sixteen record columns of an HR extract, in table order, with their types.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("employee_id", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("education_level", T.StringType()),
        T.StructField("job_role", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("years_experience", T.IntegerType()),
        T.StructField("ai_adoption_level", T.StringType()),
        T.StructField("automation_risk", T.StringType()),
        T.StructField("upskilling_required", T.StringType()),
        T.StructField("job_status", T.StringType()),
        T.StructField("salary_before_ai", T.IntegerType()),
        T.StructField("salary_after_ai", T.IntegerType()),
        T.StructField("productivity_change_pct", T.DoubleType()),
        T.StructField("work_hours_per_week", T.IntegerType()),
        T.StructField("job_satisfaction", T.IntegerType()),
    ]
)

RECORD_COLUMNS: tuple[str, ...] = tuple(f.name for f in RECORD_SCHEMA.fields)

# Load metadata attached to every record by the landing process.
LOAD_COLUMNS: tuple[str, ...] = ("source_file", "extract_date", "loaded_at")

# Category (text) record columns: the ones whose spellings can drift.
CATEGORY_COLUMNS: tuple[str, ...] = (
    "gender",
    "education_level",
    "job_role",
    "industry",
    "ai_adoption_level",
    "automation_risk",
    "upskilling_required",
    "job_status",
)

# Numeric record columns, profiled for ranges and outliers.
NUMERIC_COLUMNS: tuple[str, ...] = (
    "age",
    "years_experience",
    "salary_before_ai",
    "salary_after_ai",
    "productivity_change_pct",
    "work_hours_per_week",
    "job_satisfaction",
)

# Values written into missing cells after deduplication.
FILL_DEFAULTS: dict[str, object] = {"job_satisfaction": 0, "productivity_change_pct": 0.0}

# The job status values the business reports on, spelled exactly.
STATUS_VALUES: tuple[str, ...] = ("Unchanged", "Modified", "Replaced")

# Education levels from lowest to highest, spelled exactly; other spellings have no rank.
EDUCATION_ORDER: tuple[str, ...] = ("High School", "Associate", "Bachelor", "Master", "PhD")


@dataclass(frozen=True)
class Dimension:
    """A dimension: the distinct combinations of ``columns``.

    ``declared_key`` is the column the schema diagram calls the key.  Nothing
    enforces it, so the dimension's true grain is all of ``columns``.
    """

    name: str
    columns: tuple[str, ...]
    declared_key: str


@dataclass(frozen=True)
class StarModel:
    """Shape of a star schema built from one cleaned wide table."""

    record_columns: tuple[str, ...]
    fill_defaults: dict[str, object]
    dimensions: tuple[Dimension, ...]
    fact_name: str
    fact_columns: tuple[str, ...]
    status_column: str = "job_status"
    fact_links: dict[str, tuple[str, str]] = field(default_factory=dict)

    @property
    def table_names(self) -> tuple[str, ...]:
        return tuple(sorted([d.name for d in self.dimensions] + [self.fact_name]))


DIM_EMPLOYEE = Dimension("dim_employee", ("employee_id", "age", "gender", "education_level"), "employee_id")
DIM_JOB = Dimension("dim_job", ("job_role", "industry", "years_experience"), "job_role")
DIM_AI = Dimension("dim_ai", ("ai_adoption_level", "automation_risk", "upskilling_required"), "ai_adoption_level")

# Fact columns in stored order: three dimension keys, the status and six measures.
FACT_COLUMNS: tuple[str, ...] = (
    "employee_id",
    "job_role",
    "ai_adoption_level",
    "job_status",
    "salary_before_ai",
    "salary_after_ai",
    "Salary_Change",
    "Salary_Change_Percent",
    "productivity_change_pct",
    "work_hours_per_week",
)

WORKFORCE = StarModel(
    record_columns=RECORD_COLUMNS,
    fill_defaults=FILL_DEFAULTS,
    dimensions=(DIM_EMPLOYEE, DIM_JOB, DIM_AI),
    fact_name="fact_table",
    fact_columns=FACT_COLUMNS,
    fact_links={"employee": ("employee_id", "dim_employee"), "job": ("job_role", "dim_job"), "ai": ("ai_adoption_level", "dim_ai")},
)


# The raw record table as landed: record columns, then load metadata.
IMPACT_RECORDS_SCHEMA = T.StructType(
    list(RECORD_SCHEMA.fields)
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("extract_date", T.DateType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# The landing table of raw file lines.
LANDED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
