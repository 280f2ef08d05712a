"""Change exports: merge laws, restarts, repeated files and micro-batch cuts."""

from __future__ import annotations

import datetime as dt
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import changes, cleaning
from cohortlens.plans import change_jobs
from cohortlens.plans.state import VersionedTable
from cohortlens.streaming import change_streams
from tests.helpers import rows_of
from tests.rows import delta_table, raw_table

T0 = dt.datetime(2025, 1, 3, 2, 0)


def _fixture(spark):
    raw = raw_table(
        spark,
        [
            {"incident_id": "A", "ingest_seq": 1, "state": "New"},
            {"incident_id": "A", "ingest_seq": 2, "state": "Resolved"},
            {"incident_id": "B", "ingest_seq": 3, "state": "New"},
            {"incident_id": " ", "ingest_seq": 4},
        ],
    )
    d = lambda i, b, day, seq, **kw: {"incident_id": i, "export_batch": b, "exported_at": T0 + dt.timedelta(days=day), "ingest_seq": seq, **kw}
    delta = delta_table(
        spark,
        [
            d("B", "chg_20250103", 0, 10, state="On Hold"),
            d("C", "chg_20250103", 0, 11, state="New"),
            d("B", "chg_20250104", 1, 20, state="Resolved"),
            d("B", "chg_20250104", 1, 21, state="Resolved"),  # the same file delivered twice
            d("D", "chg_20250104", 1, 22, state="New"),
            d("C", "chg_20250105", 2, 30, state="Closed"),
            d("D", "chg_20250103", 0, 31, state="In Progress"),  # late row of an older file
            d("", "chg_20250105", 2, 32),
        ],
    )
    return raw, delta


def test_current_state_newest_export_wins(spark):
    raw, delta = _fixture(spark)
    got = {r["incident_id"]: (r["state"], r["ingest_seq"]) for r in changes.ticket_current_state_upsert(raw, delta).collect()}
    assert got == {"A": ("Resolved", 2), "B": ("Resolved", 21), "C": ("Closed", 30), "D": ("New", 22)}


def test_keep_first_merge_equals_union_dedup(spark):
    raw, delta = _fixture(spark)
    got = {r["incident_id"]: (r["ingest_seq"], r["source"]) for r in changes.incremental_clean_merge(raw, delta).collect()}
    assert got == {"A": (1, "raw"), "B": (3, "raw"), "C": (11, "delta"), "D": (22, "delta")}


def _fail_in_second_append(monkeypatch):
    """A job that dies after writing its second file's rows and before recording them."""
    record, done = VersionedTable._record, []

    def stopped(self, commit):
        done.append(commit)
        if len(done) == 3:  # the base, the first file, the second file
            raise RuntimeError("stopped")
        return record(self, commit)

    monkeypatch.setattr(VersionedTable, "_record", stopped)


def test_batch_jobs_resume_and_ignore_batching(spark, work_dir, monkeypatch):
    raw, delta = _fixture(spark)
    for job, one_shot in (
        (change_jobs.incremental_clean_merge_job, changes.incremental_clean_merge),
        (change_jobs.ticket_current_state_job, changes.ticket_current_state_upsert),
    ):
        expected = rows_of(one_shot(raw, delta))
        root = os.path.join(work_dir, job.__name__)
        with monkeypatch.context() as broken:
            _fail_in_second_append(broken)
            with pytest.raises(RuntimeError, match="stopped"):
                job(spark, raw, delta, root)
        resumed = job(spark, raw, delta, root)
        assert rows_of(resumed) == expected
        again = job(spark, raw, delta, root)  # nothing left to apply
        assert rows_of(again) == expected
        grouped = job(spark, raw, delta, os.path.join(work_dir, job.__name__ + "-grouped"), batches_per_commit=2)
        assert rows_of(grouped) == expected


def test_reapplying_a_file_changes_nothing(spark):
    raw, delta = _fixture(spark)
    state = changes.ticket_current_state_upsert(raw, delta)
    batch = changes.delta_as_current_state(delta.where(F.col("export_batch") == "chg_20250104"))
    assert rows_of(changes.merge_newest(state, batch)) == rows_of(state)
    kept = changes.incremental_clean_merge(raw, delta)
    assert rows_of(changes.merge_keep_first(kept, changes.tag_source(delta, "delta"))) == rows_of(kept)


def _landing(spark, delta, folder):
    """One Parquet file per export file, as a landing folder would receive them."""
    for b in sorted(r["export_batch"] for r in delta.select("export_batch").distinct().collect()):
        delta.where(F.col("export_batch") == b).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, b))
    return os.path.join(folder, "*")


def test_streams_equal_batch_results_whatever_the_cut(spark, work_dir):
    raw, delta = _fixture(spark)
    src = _landing(spark, delta, os.path.join(work_dir, "landing"))
    state_one = change_streams.stream_current_state(spark, raw, src, os.path.join(work_dir, "s1"))
    state_many = change_streams.stream_current_state(spark, raw, src, os.path.join(work_dir, "s2"), max_files_per_trigger=1)
    expected = rows_of(changes.ticket_current_state_upsert(raw, delta))
    assert rows_of(state_one) == expected and rows_of(state_many) == expected

    kept = cleaning.clean_kept_sql(changes.incremental_clean_merge(raw, delta).drop("source"))
    expected_volume = rows_of(change_streams.monthly_volume(kept))
    vol = change_streams.stream_monthly_volume(spark, raw, src, os.path.join(work_dir, "v1"), max_files_per_trigger=1)
    assert rows_of(vol) == expected_volume
    act = change_streams.stream_cohort_activity(spark, raw, src, os.path.join(work_dir, "c1"), max_files_per_trigger=2)
    assert rows_of(act) == rows_of(change_streams.cohort_activity(kept))


def test_stream_restart_neither_loses_nor_repeats(spark, work_dir):
    raw, delta = _fixture(spark)
    src = _landing(spark, delta, os.path.join(work_dir, "landing"))
    root = os.path.join(work_dir, "restart")
    first = change_streams.stream_monthly_volume(spark, raw, src, root, max_files_per_trigger=1)
    first_rows = rows_of(first)
    second = change_streams.stream_monthly_volume(spark, raw, src, root, max_files_per_trigger=1)
    assert rows_of(second) == first_rows
    updates = spark.read.parquet(os.path.join(root, "updates"))
    assert updates.count() >= 1


def test_a_read_for_some_tickets_opens_only_their_folders(spark, work_dir):
    tickets = raw_table(spark, [{"incident_id": f"INC{i}", "ingest_seq": i} for i in range(2000)])
    table = VersionedTable(spark, work_dir, merge=changes.merge_keep_first, hash_by=["incident_id"])
    table.commit(changes.tag_source(tickets, "raw"), 0, [])
    few = tickets.where("ingest_seq IN (5, 700)")

    def opened(rows) -> int:
        return rows.select(F.input_file_name()).distinct().count()

    assert opened(table.read()) >= 60
    assert opened(table.read(keys=few)) <= 2
    assert "PartitionFilters: [_bucket" in table.read(keys=few)._jdf.queryExecution().toString()
    table.append(changes.tag_source(few.withColumn("ingest_seq", F.lit(-1).cast("long")), "delta"), ["late"])
    found = table.read(keys=few).join(few.select("incident_id"), "incident_id", "left_semi")
    assert sorted((r["incident_id"], r["ingest_seq"]) for r in found.collect()) == [("INC5", -1), ("INC700", -1)]


def test_a_large_table_is_seldom_rewritten(spark, work_dir):
    tickets = changes.tag_source(raw_table(spark, [{"incident_id": f"INC{i}", "ingest_seq": i} for i in range(15)]), "raw")
    table = VersionedTable(spark, work_dir, merge=changes.merge_keep_first, compact_every=3)
    table.commit(tickets.where("ingest_seq < 3"), 0, [])
    for i in range(12):
        table.append(tickets.where(F.col("ingest_seq").isin(i, i + 3)), [f"file {i}"])
        assert table.latest().batches[-1] == f"file {i}" and len(table.latest().parts) <= 5
    assert len({c.base for c in table.commits()}) == 2
    assert rows_of(table.read()) == rows_of(tickets)


@pytest.mark.parametrize("job", [change_jobs.incremental_clean_merge_job, change_jobs.ticket_current_state_job])
def test_change_files_leave_the_stored_export_as_it_is(spark, work_dir, job):
    raw = raw_table(spark, [{"incident_id": "A", "ingest_seq": 0}, {"incident_id": "A", "ingest_seq": 1}])
    files = [{"incident_id": f"B{i % 5}", "ingest_seq": 10 + i, "export_batch": f"chg_{i:02d}", "exported_at": datetime(2025, 1, 1 + i)} for i in range(17)]
    result = job(spark, raw, delta_table(spark, files), work_dir)
    assert sorted(r["incident_id"] for r in result.collect()) == ["A", "B0", "B1", "B2", "B3", "B4"]
    assert len({(c.base or c.parts[0]) for c in VersionedTable(spark, work_dir).commits()}) == 1


@pytest.mark.parametrize("stream", [change_streams.stream_cohort_activity, change_streams.stream_monthly_volume])
def test_streams_store_no_free_texts(spark, work_dir, stream):
    raw, delta = _fixture(spark)
    noted = [t.withColumn("close_notes", F.lit("made-up note")) for t in (raw, delta)]
    src = _landing(spark, noted[1], os.path.join(work_dir, "landing"))
    stream(spark, noted[0], src, os.path.join(work_dir, "v"))
    kept = VersionedTable(spark, os.path.join(work_dir, "v", "kept"), merge=changes.merge_keep_first, hash_by=["incident_id"]).read()
    assert kept.count() > 0 and kept.where("close_notes IS NOT NULL").count() == 0
