"""What was published when, tickets for publishing, improvement over time and the risk of a breach."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import os
from pathlib import Path

import numpy as np
import pytest

from cohortlens.operators import breach_risk, cleaning, history, improvement, publishing, quality, retention, trends
from cohortlens.plans import batch_jobs, queries
from cohortlens.sources.csv import write_small_csv_files
from cohortlens.sources.tables import INCIDENT_RAW_SCHEMA
from tests.helpers import rows_of
from tests.rows import delta_table, raw_table

SECRET = bytes(range(32))  # made up for the tests


def _day(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2024, 5, day, hour)


def test_trend_as_known_each_day(spark):
    raw = raw_table(spark, [{"incident_id": "A"}, {"incident_id": "B", "user_id": "U2", "sla_breached": "Yes"}])
    delta = delta_table(
        spark,
        [
            {"incident_id": "A", "export_batch": "1", "exported_at": _day(1), "sla_breached": "Yes"},
            {"incident_id": "C", "export_batch": "1", "exported_at": _day(1, 8)},
            {"incident_id": "B", "export_batch": "3", "exported_at": _day(3), "opened_at": "2023-02-01 00:00:00"},
            # Arrives last but was exported before the record above: it counts on its own day only.
            {"incident_id": "B", "export_batch": "3", "exported_at": _day(2), "user_id": "U1"},
        ],
    )
    notices = spark.createDataFrame(
        [(1, " A ", _day(1, 11)), (2, "C", _day(2)), (3, "C", _day(4)), (4, "A", _day(5)), (5, " ", _day(5))],
        "notice_seq long, incident_id string, withdrawn_at timestamp_ntz",
    )
    got = rows_of(history.published_trend_history(raw, delta, notices))
    days = [dt.date(2024, 5, d) for d in range(1, 6)]
    assert got == [
        (days[0], "2023-01", 3, 2, 2),
        (days[1], "2023-01", 2, 1, 1),
        (days[2], "2023-01", 1, 1, 1),
        (days[2], "2023-02", 1, 1, 0),
        (days[3], "2023-01", 1, 1, 1),
        (days[3], "2023-02", 1, 1, 0),
        (days[4], "2023-02", 1, 1, 0),
        (None, "2023-01", 2, 2, 1),
    ]


def test_latest_day_equals_the_current_tickets(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    trend = queries.published_trend_history(spark, folder).collect()
    last = max(r["as_of_day"] for r in trend if r["as_of_day"])
    current = cleaning.clean_kept_sql(queries._current_tickets(spark, folder)).where("incident_month IS NOT NULL")
    expected = current.groupBy("incident_month").agg({"incident_id": "count"})
    assert sorted((r["incident_month"], r["total_incidents"]) for r in trend if r["as_of_day"] == last) == rows_of(expected)


def test_pseudonyms_are_keyed_digests(spark):
    users = ["U1", "u1", "Ünal", "", None]
    rows = spark.createDataFrame([(u,) for u in users], "u string").select("u", publishing.pseudonym("u", SECRET)).collect()
    assert [r[1] for r in rows] == [None if u is None else hmac.new(SECRET, u.encode(), hashlib.sha256).hexdigest() for u in users]
    with pytest.raises(ValueError, match="32"):
        publishing.pseudonym("u", b"short")


def test_published_tickets_give_the_same_results(spark, data_dir, work_dir):
    clean = queries._export_clean(spark, os.path.join(data_dir, "odd"))
    rows = batch_jobs.publish_tickets_job(spark, clean, SECRET, work_dir)
    assert not {"user_id", "number", "short_description", "close_notes"} & set(rows.columns)
    again = rows.withColumnRenamed("caller", "user_id")
    for result in (trends.monthly_trend, quality.resolution_quality_export, retention.retention_long_export):
        assert rows_of(result(again)) == rows_of(result(clean))
    read = spark.read.options(header=True, multiLine=True, escape='"').csv(batch_jobs.dataset_path(work_dir, "tickets"))
    assert read.columns == rows.columns
    assert read.count() == rows.count() == clean.count()


def test_small_files_are_whole_and_within_their_size(spark, work_dir):
    texts = [f'"{i}",\n' * (i % 7) for i in range(3000)] + ["x" * 9000]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string")
    write_small_csv_files(rows, f"{work_dir}/t", 20_000)
    files = [str(f) for f in Path(f"{work_dir}/t").glob("*.csv")]
    assert len(files) > 5
    assert max(map(os.path.getsize, files)) <= 20_000
    read = [r for f in files for r in spark.read.options(header=True, multiLine=True, escape='"').csv(f).collect()]
    assert sorted((int(r["i"]), r["t"] or "") for r in read) == list(enumerate(texts))
    with pytest.raises(ValueError, match="too long"):
        write_small_csv_files(rows, f"{work_dir}/u", 9_000)
    write_small_csv_files(rows.limit(0), f"{work_dir}/v", 9_000)


def test_improvement_equals_least_squares(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(300):
        month, mix, hours = int(rng.integers(1, 13)), int(rng.integers(3)), int(rng.integers(1, 20))
        rows.append(
            {
                "incident_id": f"I{i}", "category": f"c{mix}", "opened_at": f"2023-{month:02}-01 00:00:00",
                "resolved_at": f"2023-{month:02}-02 {hours:02}:00:00", "cohort_month": "2023-1" if i % 2 else "2022-05",
                "sla_breached": "Yes" if hours + mix > 12 else "No",
            }
        )
    got = {(r["outcome"], r["axis"]): r for r in improvement.improvement_trend(cleaning.clean_incidents_sql(raw_table(spark, rows))).collect()}
    months = np.array([int(r["opened_at"][5:7]) for r in rows], float)
    hours = np.array([24 + int(r["resolved_at"][11:13]) for r in rows], float)
    design = np.column_stack([months, *([r["category"] == f"c{k}" for r in rows] for k in range(3))]).astype(float)
    solution, squares, *_ = np.linalg.lstsq(design, hours, rcond=None)
    error = np.sqrt(squares[0] / (300 - 3 - 1) * np.linalg.inv(design.T @ design)[0, 0])
    row = got["hours", "incident"]
    assert row["tickets"] == 300
    assert np.allclose(row[3:], [np.polyfit(months, hours, 1)[0], solution[0], error])
    assert tuple(got["breach", "cohort"][2:]) == (150, None, None, None)


def test_improvement_without_tickets(spark):
    empty = cleaning.clean_incidents_sql(spark.createDataFrame([], INCIDENT_RAW_SCHEMA))
    assert [tuple(r[2:]) for r in improvement.improvement_trend(empty).collect()] == [(0, None, None, None)] * 4


def _tickets(spark, finished: int, unfinished: int, **changes):
    """Made-up tickets: those of one group breach nine times in ten, the others once in ten."""
    rows = []
    for i in range(finished + unfinished):
        slow = i % 2 == 0
        breached = "Yes" if slow != (i // 2 % 10 == 0) else "No"
        row = {"incident_id": f"I{i}", "assignment_group": "Slow" if slow else "Quick", "sla_breached": breached}
        rows.append(row if i < finished else {**row, "state": "New", **changes})
    return cleaning.clean_incidents_sql(raw_table(spark, rows))


def test_breach_risk(spark, work_dir):
    clean = _tickets(spark, 1000, 40)
    scored = {r[0]: r[1] for r in batch_jobs.breach_risk_job(spark, clean, work_dir).collect()}
    assert len(scored) == 40
    assert all((0.8 < p < 0.95) if int(i[1:]) % 2 == 0 else (0.05 < p < 0.2) for i, p in scored.items())
    loss = spark.read.parquet(f"{work_dir}/held_out_loss").first()
    assert loss["tickets"] > 100
    assert loss["log_loss"] < 0.5 < loss["log_loss_of_common_share"]
    # What is known only at a ticket's end changes nothing.
    other = _tickets(spark, 1000, 40, sla_breached="No", resolved_at="", resolution_hrs="99", close_notes="late")
    assert {r[0]: r[1] for r in batch_jobs.score_open_tickets(other, f"{work_dir}/model").collect()} == scored


@pytest.mark.parametrize("finished", [0, 12])
def test_breach_risk_of_few_tickets(spark, finished):
    """Without finished tickets, or with one outcome only, estimates stay between 0 and 1."""
    clean = _tickets(spark, finished, 3).withColumn("sla_breached", cleaning.F.lit("Yes"))
    model = breach_risk.learn_breach_risk(breach_risk.finished_tickets(clean))
    scored = breach_risk.with_breach_probability(breach_risk.unfinished_tickets(clean), model).collect()
    assert len(scored) == 3
    assert all(0 < r["breach_probability"] < 1 for r in scored)
