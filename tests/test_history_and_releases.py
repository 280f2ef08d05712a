"""Ticket histories, withdrawals and releases: expected rows written by hand, and stops at every step."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import changes, compare, directory, history, quality
from cohortlens.plans import batch_jobs, change_jobs
from cohortlens.plans.state import VersionedTable
from cohortlens.sources.tables import INCIDENT_WITHDRAWAL_SCHEMA, USER_DIRECTORY_SCHEMA
from tests.helpers import rows_of
from tests.rows import delta_table, raw_table

T0 = dt.datetime(2025, 1, 3, 2, 0)


def day(n: int) -> dt.datetime:
    return T0 + dt.timedelta(days=n)


def exported(ticket: str, on: int, seq: int, **labels) -> dict:
    return {"incident_id": ticket, "export_batch": f"chg_{day(on):%Y%m%d}", "exported_at": day(on), "ingest_seq": seq, **labels}


def versions(spark, raw: list[dict], delta: list[dict]) -> dict[str, list[tuple]]:
    out: dict[str, list[tuple]] = {}
    for r in history.ticket_history(raw_table(spark, raw), delta_table(spark, delta)).orderBy("incident_id", "version").collect():
        out.setdefault(r["incident_id"], []).append((r["version"], r["state"], r["valid_from"], r["valid_to"]))
    return out


def test_history_places_late_and_repeated_rows_by_time(spark):
    raw = [
        {"incident_id": "A", "ingest_seq": 1, "state": "New"},
        {"incident_id": "A", "ingest_seq": 2, "state": " in progress"},
        {"incident_id": " ", "ingest_seq": 3},
        {"incident_id": "B", "ingest_seq": 4, "state": "New"},
    ]
    delta = [
        exported("A", 1, 10, state="In Progress"),  # the same label, spelt otherwise
        exported("A", 2, 11, state="Resolved"),
        exported("A", 4, 12, state="Resolved"),
        exported("A", 4, 13, state="Resolved"),  # the same file delivered twice
        exported("A", 3, 14, state="On Hold"),  # late: splits the two resolved records
        exported("C", 2, 15, state="New"),
        exported("C", 2, 16, state="Closed"),  # of one time, the last to arrive counts
    ]
    expected = {
        "A": [(1, "In Progress", None, day(2)), (2, "Resolved", day(2), day(3)), (3, "On Hold", day(3), day(4)), (4, "Resolved", day(4), None)],
        "B": [(1, "New", None, None)],
        "C": [(1, "Closed", day(2), None)],
    }
    assert versions(spark, raw, delta) == expected
    assert versions(spark, raw, delta[::-1]) == expected
    assert versions(spark, raw, [])["A"] == [(1, "In Progress", None, None)]


def notices(spark, rows: list[tuple]):
    return spark.createDataFrame([(i, ticket, day(on), None) for i, (ticket, on) in enumerate(rows)], INCIDENT_WITHDRAWAL_SCHEMA)


def test_withdrawn_tickets_leave_the_stored_table_and_stay_away(spark, work_dir, monkeypatch):
    raw = raw_table(spark, [{"incident_id": t, "ingest_seq": i} for i, t in enumerate(["A", "B ", "C", "D"])])
    first = delta_table(spark, [exported("A", 1, 10), exported("C", 5, 11), exported("E", 1, 12)])
    gone = notices(spark, [(" A", 1), ("B", 0), ("C", 4), ("X", 2), (" ", 9), (None, 9), ("A", 0)])
    expected = ["C", "D", "E"]

    def stored() -> list[str]:
        table = VersionedTable(spark, work_dir)
        files = spark.read.parquet(f"{work_dir}/{table.latest().base}")
        return sorted(r["incident_id"] for r in files.where("withdrawn_at IS NULL").collect())

    record, calls = VersionedTable._record, []
    for stop_at in (2, 3, 4, 5):  # a file, the notices, the compaction; then nothing stops it

        def stopping(self, commit, stop_at=stop_at):
            calls.append(commit)
            if len(calls) == stop_at:
                raise RuntimeError("stopped")
            return record(self, commit)

        with monkeypatch.context() as broken:
            broken.setattr(VersionedTable, "_record", stopping)
            try:
                change_jobs.ticket_withdrawal_job(spark, raw, first, gone, work_dir)
            except RuntimeError:
                calls[:] = calls[: stop_at - 1]
    result = change_jobs.ticket_withdrawal_job(spark, raw, first, gone, work_dir)
    assert sorted(r["incident_id"] for r in result.collect()) == stored() == expected
    assert rows_of(result) == rows_of(changes.without_withdrawn(changes.ticket_current_state_upsert(raw, first), gone))

    later = first.unionByName(delta_table(spark, [exported("A", 0, 20), exported("B ", 3, 21)]))  # an older record, and one restored
    again = change_jobs.ticket_withdrawal_job(spark, raw, later.withColumn("export_batch", F.concat("export_batch", F.when(F.col("ingest_seq") >= 20, "b").otherwise(""))), gone, work_dir)
    assert sorted(r["incident_id"] for r in again.collect()) == stored() == ["B ", "C", "D", "E"]


def test_a_stopped_release_leaves_the_earlier_version_in_use(spark, work_dir, monkeypatch):
    raw = raw_table(spark, [{"incident_id": t, "ingest_seq": i, "state": "New"} for i, t in enumerate("ABC")])
    tickets = raw_table(
        spark,
        [
            {"incident_id": "A", "state": " NEW ", "ingest_seq": 9},  # other text, same clean values
            {"incident_id": "B", "state": "Closed", "opened_at": None},
            {"incident_id": "D"},
        ],
    )
    path = os.path.join(work_dir, "clean")
    before = rows_of(batch_jobs.store_clean_sql(spark, raw, path))

    def stopped(self, commit):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(VersionedTable, "_record", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            batch_jobs.release_clean_table(spark, tickets, path, "january")
    assert rows_of(batch_jobs.read_clean_sql(spark, path)) == before
    assert [batch_jobs.release_clean_table(spark, tickets, path, "january") for _ in range(2)] == [1, 1]
    assert rows_of(batch_jobs.read_clean_sql(spark, path, 0)) == before
    got = {r["incident_id"]: (r["change"], r["changed_columns"]) for r in batch_jobs.released_changes(spark, path, 1).collect()}
    dated = ["incident_month", "incident_month_num", "incident_year", "opened_at", "state"]
    assert got == {"B": ("changed", dated), "C": ("removed", []), "D": ("added", [])}


def test_clean_table_has_a_file_for_each_month_not_for_each_task(spark, work_dir):
    rows = [{"incident_id": f"T{i}", "opened_at": f"2023-{1 + i % 3:02d}-10 08:00:00"} for i in range(60)]
    batch_jobs.store_clean_sql(spark, raw_table(spark, rows).repartition(20), work_dir)
    files = [f for _, _, names in os.walk(work_dir) for f in names if f.endswith(".parquet")]
    assert len(files) == 3


def test_changed_figures_match_missing_keys(spark):
    columns = "cohort_month string, users long, rate double"
    old = spark.createDataFrame([("2023-01", 5, 1.5), (None, 2, None), ("2023-02", 1, 2.0)], columns)
    new = spark.createDataFrame([("2023-01", 6, 1.5), (None, 2, 3.0), ("2023-03", 4, None)], columns)
    got = compare.changed_figures(*(compare.figures(t, "r", "cohort_month") for t in (old, new))).collect()
    assert {(r["period"], r["figure"], r["published"], r["refreshed"]) for r in got} == {
        ("2023-01", "users", 5.0, 6.0),
        (None, "rate", None, 3.0),
        ("2023-02", "users", 1.0, None),
        ("2023-02", "rate", 2.0, None),
        ("2023-03", "users", None, 4.0),
    }


def test_cohorts_come_from_the_latest_directory_version(spark):
    def version(user: str, onboarded, updated: int) -> tuple:
        return (user, None, None, None, None, onboarded, None, day(updated))

    callers = [version("U1", dt.datetime(2022, 1, 31), 0), version("U1", dt.datetime(2023, 3, 31, 23), 1), version("U2", dt.datetime(2023, 1, 1), 0)]
    callers += [callers[1], version("U2", None, 5)]
    tickets = [("a", "U1", "2023-02"), ("b", "U1", "2024-03"), ("c", "U2", "2023-02"), ("d", None, "2023-02"), ("e", "u1", "2023-02"), (None, "U1", None)]
    clean = spark.createDataFrame(tickets, "incident_id string, user_id string, incident_month string")
    got = directory.cohort_labels(clean, spark.createDataFrame(callers, USER_DIRECTORY_SCHEMA)).collect()
    assert {r["incident_id"]: (r["cohort_month"], r["months_since_onboard"]) for r in got} == {
        "a": ("2023-03", -1), "b": ("2023-03", 12), "c": (None, None), "d": (None, None), "e": (None, None), None: ("2023-03", None),
    }


def test_callers_who_are_back_within_a_week(spark):
    def ticket(i: str, opened: str, resolved: str | None, user: str = "U1", state: str = "Resolved", category: str = "VPN") -> tuple:
        at = [dt.datetime.fromisoformat(t) if t else None for t in (opened, resolved)]
        return (i, user, category, "G", "2023-01", state, *at)

    clean = spark.createDataFrame(
        [
            ticket("a", "2023-01-02 08:00:00", "2023-01-04 10:00:00"),  # repeated by b, to the second
            ticket("b", "2023-01-11 10:00:00", "2023-01-11 10:00:00"),  # not by itself, nor by c a second too late
            ticket("c", "2023-01-18 10:00:01", None, state="New"),
            ticket("d", "2023-01-02 08:00:00", "2023-01-04 10:00:00", user="U2"),
            ticket("e", "2023-01-05 08:00:00", "2023-01-05 07:00:00", user="U2", category="EMAIL"),
            ticket("f", "2023-01-05 08:00:00", "2023-01-05 09:00:00", user="U3"),
            ticket("g", "2023-01-05 09:00:00", None, user="U3", state="New"),  # at the time of the fix, not after
        ],
        "incident_id string, user_id string, category string, assignment_group string, incident_month string, state string, "
        "opened_at timestamp_ntz, resolved_at timestamp_ntz",
    )
    assert [tuple(r) for r in quality.repeat_contact_rate(clean).collect()] == [("G", "2023-01", 4, 1, 25.0)]
