"""Record streams over made-up records: counted once whatever batch they arrive in, without state in memory."""

from __future__ import annotations

import os

from starwright.model import IMPACT_RECORDS_SCHEMA
from starwright.streaming import jobs


def _land(spark, folder: str, records: list[tuple[str, str | None, float | None]]) -> None:
    names = IMPACT_RECORDS_SCHEMA.fieldNames()
    rows = [[{"employee_id": i, "job_status": s, "productivity_change_pct": p}.get(n) for n in names] for i, s, p in records]
    spark.createDataFrame(rows, IMPACT_RECORDS_SCHEMA).write.mode("append").parquet(folder)


def test_records_are_counted_once_without_a_state_store(spark, scratch_dir):
    landing, out, facts = (os.path.join(scratch_dir, n) for n in ("landing", "out", "facts"))
    nan = float("nan")
    waves = [
        [("a", "Replaced", nan), ("a", "Replaced", nan), ("b", None, 0.0), ("c", "Modified", None)],
        [("a", "Replaced", nan), ("b", None, -0.0), ("c", None, None), ("d", "Modified", 2.0), ("d", "Modified", 2.0)],
        [("d", "Modified", 2.0), ("c", "Modified", None)],
    ]
    for wave in waves:
        _land(spark, landing, wave)
        for start, target in ((jobs.status_counts_stream, out), (jobs.fact_append_stream, facts)):
            query = start(jobs.arriving_records(spark, landing), target, target + "-checkpoint")
            query.awaitTermination()
            assert all(not p["stateOperators"] for p in query.recentProgress)
    assert {r.job_status: r["count"] for r in spark.read.parquet(out).collect()} == {"Replaced": 1, None: 2, "Modified": 2}
    assert sorted(r.employee_id for r in jobs.read_appended_facts(spark, facts).collect()) == ["a", "b", "c", "c", "d"]


def test_a_replayed_batch_replaces_its_own_records(spark, scratch_dir):
    landing, seen = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "seen")
    _land(spark, landing, [("a", None, 1.0), ("b", None, 1.0)])
    batch = spark.read.parquet(landing)
    for batch_id in (0, 0, 1, 1):
        assert jobs._store_first_seen(batch, batch_id, seen).count() == 2
