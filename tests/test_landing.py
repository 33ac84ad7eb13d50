"""Landed CSV lines: parsing, quarantine, type inference and resumable ingest.

Each Spark result is compared with a plain-Python reading of the same lines
that follows the file format rules directly.
"""

from __future__ import annotations

import csv
import os
import re
import shutil
from collections import defaultdict

import duckdb
import pytest

from starwright.model import RECORD_COLUMNS, RECORD_SCHEMA
from starwright.plans import jobs, landing as landing_plans
from starwright.sources import landing

INTS = {"age", "years_experience", "work_hours_per_week", "job_satisfaction"}
SALARIES = {"salary_before_ai", "salary_after_ai"}
WHOLE = re.compile(r"[+-]?[0-9]+")
DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def _lines(tables_dir):
    path = os.path.join(tables_dir, "impact_csv_lines.parquet")
    return duckdb.sql(f"SELECT source_file, line_no, line FROM read_parquet('{path}')").fetchall()


def _split(text):
    return next(csv.reader([text])) if text else [""]


def _by_file(rows):
    files = defaultdict(dict)
    for f, n, line in rows:
        text = line[:-1] if line.endswith("\r") else line
        if n == 1 and text.startswith("﻿"):
            text = text[1:]
        files[f][n] = (line, text)
    return files


def _int32(s):
    return -(2**31) <= int(s) < 2**31


def brute_parse(rows):
    records, quarantined = [], set()
    for f, lines in _by_file(rows).items():
        header_line = lines[1][1]
        header = _split(header_line)
        keys = [h.lower().replace("%", "pct") for h in header]
        for n, (_, text) in sorted(lines.items()):
            if n == 1 or text.strip() == "" or text == header_line:
                continue
            fields = _split(text)
            if len(fields) != len(header):
                quarantined.add((f, n))
                continue
            rec, ok = [], True
            for col in RECORD_COLUMNS:
                raw = fields[keys.index(col)] if col in keys else None
                if raw in ("", "N/A", "NULL", "NA"):
                    raw = None
                if raw is None:
                    rec.append(None)
                elif col in SALARIES:
                    s = raw[:-2] if raw.endswith(".0") else raw
                    good = WHOLE.fullmatch(s) is not None and _int32(s)
                    rec.append(int(s) if good else None)
                    ok &= good
                elif col in INTS:
                    good = WHOLE.fullmatch(raw) is not None and _int32(raw)
                    rec.append(int(raw) if good else None)
                    ok &= good
                elif col == "productivity_change_pct":
                    good = DECIMAL.fullmatch(raw) is not None
                    rec.append(float(raw) if good else None)
                    ok &= good
                else:
                    rec.append(raw)
            if ok:
                records.append((*rec, f, n))
            else:
                quarantined.add((f, n))
    return records, quarantined


def brute_infer(rows):
    out = []
    for f, lines in _by_file(rows).items():
        header_line = lines[1][1]
        header = _split(header_line)
        values = defaultdict(list)
        for n, (_, text) in sorted(lines.items()):
            if n == 1 or text.strip() == "" or text == header_line:
                continue
            for i, v in enumerate(_split(text)[: len(header)]):
                if v != "":
                    values[i].append(v)
        for i, name in enumerate(header):
            vs = values[i]
            if not vs:
                t = "string"
            elif all(WHOLE.fullmatch(v) and _int32(v) for v in vs):
                t = "int"
            elif all(WHOLE.fullmatch(v) and -(2**63) <= int(v) < 2**63 for v in vs):
                t = "bigint"
            elif all(DECIMAL.fullmatch(v) for v in vs):
                t = "double"
            else:
                t = "string"
            out.append((f, i + 1, name, t))
    return out


def _key(row):
    return tuple("" if v is None else str(v) for v in row)


@pytest.mark.parametrize("folder", ["small", "medium", "odd"])
def test_parse_matches_plain_reading(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    lines = spark.read.parquet(os.path.join(tables_dir, "impact_csv_lines.parquet"))
    records, quarantine = landing.parse_landed_lines(lines)
    want_records, want_quarantine = brute_parse(_lines(tables_dir))
    assert sorted(map(_key, records.collect())) == sorted(map(_key, want_records))
    assert {(r.source_file, r.line_no) for r in quarantine.collect()} == want_quarantine
    assert all(r.reason for r in quarantine.collect())


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_inference_matches_plain_reading(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = landing_plans.csv_schema_inference(spark, tables_dir).collect()
    assert sorted(map(_key, got)) == sorted(map(_key, brute_infer(_lines(tables_dir))))


def test_ingest_resumes_without_loss_or_duplicates(spark, small, scratch_dir):
    lines = spark.read.parquet(os.path.join(small, "impact_csv_lines.parquet"))
    out = os.path.join(scratch_dir, "landing")
    jobs.ingest_landed_files(spark, lines, out, max_files=1)
    assert spark.read.parquet(os.path.join(out, "_ledger")).count() == 1
    all_once = jobs.ingest_landed_files(spark, lines, out)
    again = jobs.ingest_landed_files(spark, lines, out)
    want, _ = brute_parse(_lines(small))
    assert all_once.count() == len(want) == again.count()
    assert all_once.select("source_file", "line_no").distinct().count() == len(want)


def test_ingest_after_a_stop_before_the_ledger_entry(spark, small, scratch_dir):
    lines = spark.read.parquet(os.path.join(small, "impact_csv_lines.parquet"))
    out, stopped = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "stopped")
    whole = jobs.ingest_landed_files(spark, lines, out)
    # The state such a stop leaves: all rows written, no file recorded.
    for table in ("records", "quarantine"):
        shutil.copytree(os.path.join(out, table), os.path.join(stopped, table))
    again = jobs.ingest_landed_files(spark, lines, stopped)
    assert sorted(map(_key, again.collect())) == sorted(map(_key, whole.collect()))
    assert spark.read.parquet(os.path.join(stopped, "_ledger")).count() == lines.select("source_file").distinct().count()


def test_lines_without_a_header_and_numeric_file_names(spark, scratch_dir):
    # Made-up files: the first lacks its first line, the second has a number for a name.
    rows = [("a.csv", 2, "E1,30"), ("a.csv", 3, "E2,31"), ("20260101", 1, "Employee_ID,Age"), ("20260101", 2, "E3,x"), ("20260101", 3, "E4,32")]
    lines = spark.createDataFrame(rows, "source_file string, line_no bigint, line string")
    only_bad = jobs.ingest_landed_files(spark, lines.where("line_no = 2"), os.path.join(scratch_dir, "bad"))
    assert only_bad.count() == 0
    out = os.path.join(scratch_dir, "landing")
    assert [(r.source_file, r.employee_id) for r in jobs.ingest_landed_files(spark, lines, out).collect()] == [("20260101", "E4")]
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    assert sorted((r.line, r.reason) for r in quarantine.collect()) == [("E1,30", "file without a header"), ("E2,31", "file without a header"), ("E3,x", "unparsable age")]


def test_quoted_fields_and_null_tokens(spark):
    # Lines made up for the test: a file with a reordered header, quoted commas and null tokens.
    rows = [
        ("f", 1, "﻿Age,Employee_ID,Region,Productivity_Change_%\r"),
        ("f", 2, '41,E1,"East, Coastal",1.5\r'),
        ("f", 3, 'NA,"E""2",x,N/A\r'),
        ("f", 4, "65k,E3,y,2\r"),
        ("f", 5, "\r"),
        ("f", 6, "Age,Employee_ID,Region,Productivity_Change_%\r"),
        ("f", 7, "1,2\r"),
    ]
    lines = spark.createDataFrame(rows, "source_file string, line_no bigint, line string")
    records, quarantine = landing.parse_landed_lines(lines, RECORD_SCHEMA)
    got = {r.line_no: r for r in records.collect()}
    assert set(got) == {2, 3}
    assert got[2].age == 41 and got[2].employee_id == "E1" and got[2].productivity_change_pct == 1.5
    assert got[3].age is None and got[3].employee_id == 'E"2' and got[3].productivity_change_pct is None
    assert got[2].gender is None
    assert {r.line_no for r in quarantine.collect()} == {4, 7}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_incremental_load_matches_sql(spark, request, folder):
    from tests.oracle import assert_same_rows

    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(landing_plans.incremental_extract_load(spark, tables_dir), landing_plans.INCREMENTAL_EXTRACT_LOAD_SQL, tables_dir)


def test_incremental_load_rerun_adds_nothing(spark, small, scratch_dir):
    records = spark.read.parquet(os.path.join(small, "impact_records.parquet"))
    out = os.path.join(scratch_dir, "inc")
    first = jobs.load_new_extracts(spark, records, out, max_files=2)
    assert first.count() == 2
    full = jobs.load_new_extracts(spark, records, out)
    again = jobs.load_new_extracts(spark, records, out)
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, again.collect()))
    fact_rows = spark.read.parquet(os.path.join(out, "fact")).count()
    assert fact_rows == sum(r.rows_loaded for r in full.collect())
