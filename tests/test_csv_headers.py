"""CSV files with different headers, and models over many spellings.  All rows are made up."""

from __future__ import annotations
from starwright.sources import files


def test_values_stay_under_their_own_header(spark, scratch_dir):
    texts = {"a": "Id,Pay\nE1,10\nE2,20", "b b": "﻿Pay,Id,Region\n30,E3,North", "c": "Id,Pay\nE4,4.5"}
    for name, text in texts.items():
        spark.createDataFrame([(line,) for line in text.split("\n")], "value string").coalesce(1).write.text(f"{scratch_dir}/in/part={name}")
    df = files.read_csv_by_header(spark, f"{scratch_dir}/in")
    assert dict(df.dtypes)["Pay"] == "double"
    assert {(r.Id, r.Pay, r.Region) for r in df.collect()} == {("E1", 10.0, None), ("E2", 20.0, None), ("E3", 30.0, "North"), ("E4", 4.5, None)}
