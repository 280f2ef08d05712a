"""Hand-made rows for each cleaning rule and each place the two presets differ."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cohortlens.operators import cleaning
from tests.rows import raw_table


def _by_seq(df):
    return {r["ingest_seq"]: r for r in df.collect()}


def test_keep_first_by_arrival_not_position(spark):
    raw = raw_table(spark, [{"ingest_seq": 5, "state": "New"}, {"ingest_seq": 2, "state": "Closed"}])
    kept = cleaning.dedup_keep_first(raw).collect()
    assert [(r["ingest_seq"], r["state"]) for r in kept] == [(2, "Closed")]


def test_blank_ids_dropped_but_tokens_are_ids_sql(spark):
    raw = raw_table(spark, [{"incident_id": ""}, {"incident_id": "   "}, {"incident_id": None}, {"incident_id": "N/A"}, {"incident_id": "\t"}])
    ids = sorted(r["incident_id"] for r in cleaning.dedup_keep_first(raw).collect())
    assert ids == ["\t", "N/A"]


def test_missing_ids_form_one_ticket_export(spark):
    raw = raw_table(spark, [{"incident_id": ""}, {"incident_id": " NULL "}, {"incident_id": "N/A"}])
    out = cleaning.clean_text_export(raw).collect()
    assert [(r["ingest_seq"], r["incident_id"]) for r in out] == [(0, None)]


def test_padded_ids_two_tickets_sql_one_export(spark):
    raw = raw_table(spark, [{"incident_id": "A"}, {"incident_id": "A "}])
    assert cleaning.dedup_keep_first(raw).count() == 2
    assert cleaning.clean_text_export(raw).count() == 1


def test_tokens_become_null_only_in_export(spark):
    raw = raw_table(spark, [{"user_id": "TBD", "category": None}, {"incident_id": "B", "category": ""}, {"incident_id": "C", "category": " net "}])
    sql = {r["incident_id"]: r for r in cleaning.clean_incidents_sql(raw).collect()}
    exp = {r["incident_id"]: r for r in cleaning.clean_incidents_export(raw).collect()}
    assert sql["INC1"]["user_id"] == "TBD" and exp["INC1"]["user_id"] is None
    assert [sql[k]["category"] for k in ("INC1", "B", "C")] == ["UNKNOWN", "", "NET"]
    assert [exp[k]["category"] for k in ("INC1", "B", "C")] == [None, None, "net"]


def test_open_time_layouts(spark):
    cases = {
        "03/04/2023 10:30": (dt.datetime(2023, 4, 3, 10, 30), dt.datetime(2023, 4, 3, 10, 30)),
        "03-04-2023": (dt.datetime(2023, 3, 4), dt.datetime(2023, 3, 4)),
        "03/04/2023": (None, dt.datetime(2023, 4, 3)),
        "3/4/2023 9:05": (None, dt.datetime(2023, 4, 3, 9, 5)),
        "31/02/2023 10:00": (None, None),
        "2023-13-01": (None, None),
        "2023-01-01 10:00:60": (None, None),
        "2023-01-01 24:00:00": (None, None),
        " 2023-01-01": (None, dt.datetime(2023, 1, 1)),
        "2023-01-01T10:00": (None, None),
        "TBD": (None, None),
    }
    raw = raw_table(spark, [{"incident_id": f"I{i}", "opened_at": k} for i, k in enumerate(cases)])
    sql = {r["incident_id"]: r["opened_at"] for r in cleaning.clean_incidents_sql(raw).collect()}
    exp = {r["incident_id"]: r["opened_at"] for r in cleaning.clean_incidents_export(raw).collect()}
    for i, (text, (want_sql, want_export)) in enumerate(cases.items()):
        assert sql[f"I{i}"] == want_sql, text
        assert exp[f"I{i}"] == want_export, text


def test_resolve_time_and_elapsed_hours(spark):
    rows = [
        {"incident_id": "a", "opened_at": "2023-04-03 08:00:00", "resolved_at": "03-04-2023 10:30", "resolution_hrs": "7.5"},
        {"incident_id": "b", "opened_at": "2023-04-03 08:00:00", "resolved_at": "N/A", "resolution_hrs": "7.5"},
        {"incident_id": "c", "opened_at": "2023-04-03 08:00:00", "resolved_at": "03/04/2023 10:30", "resolution_hrs": "7.5"},
        {"incident_id": "d", "opened_at": "2023-04-03 10:00:00", "resolved_at": "2023-04-03", "resolution_hrs": "1"},
        {"incident_id": "e", "opened_at": "2023-04-03 10:00:00", "resolved_at": "2023-04-03T11:20", "resolution_hrs": "1"},
    ]
    raw = raw_table(spark, rows)
    sql = {r["incident_id"]: r["calc_resolution_hrs"] for r in cleaning.clean_incidents_sql(raw).collect()}
    exp = {r["incident_id"]: r["resolution_hrs_calc"] for r in cleaning.clean_incidents_export(raw).collect()}
    assert sql == {"a": 2.5, "b": 7.5, "c": None, "d": -10.0, "e": 1.33}
    assert exp == {"a": None, "b": None, "c": 2.5, "d": -10.0, "e": None}


def test_elapsed_hours_round_ties_by_preset(spark):
    # 30 seconds is 0.008333 h; 18 seconds is exactly 0.005 h, a tie at two decimals.
    raw = raw_table(spark, [{"opened_at": "2023-04-03 08:00:00", "resolved_at": "2023-04-03 08:00:18"}])
    assert cleaning.clean_incidents_sql(raw).first()["calc_resolution_hrs"] == 0.01
    assert cleaning.clean_incidents_export(raw).first()["resolution_hrs_calc"] == 0.0


def test_ages_by_preset(spark):
    ages = ["3.7", "6m", "", None, " 4 ", "-2", "1e1", "x"]
    raw = raw_table(spark, [{"incident_id": f"I{i}", "months_since_onboard": a} for i, a in enumerate(ages)])
    sql = {r["incident_id"]: r["months_since_onboard"] for r in cleaning.clean_incidents_sql(raw).collect()}
    exp = {r["incident_id"]: r["months_since_onboard"] for r in cleaning.clean_incidents_export(raw).collect()}
    assert [sql[f"I{i}"] for i in range(len(ages))] == [3, 6, 0, None, 4, -2, 1, 0]
    assert [exp[f"I{i}"] for i in range(len(ages))] == [3, 0, 0, 0, 4, -2, 10, 0]


def test_lenient_numbers_sql(spark):
    hrs = ["12.5h", "-3.5", "1e2", "N/A", "  ", None, "\t", ".5"]
    reopen = ["1.0", "one", "", None, " 2", "+3", "7x", "-1"]
    raw = raw_table(spark, [{"incident_id": f"I{i}", "resolution_hrs": h, "reopen_count": r} for i, (h, r) in enumerate(zip(hrs, reopen))])
    got = {r["incident_id"]: (r["resolution_hrs"], r["reopen_count"]) for r in cleaning.clean_incidents_sql(raw).collect()}
    assert [got[f"I{i}"][0] for i in range(8)] == [12.5, -3.5, 100.0, 0.0, None, None, 0.0, 0.5]
    assert [got[f"I{i}"][1] for i in range(8)] == [1, 0, 0, 0, 2, 3, 7, -1]


def test_labels(spark):
    pri = [" p1 ", "P4", "Moderate", "critical", "3 - moderate", None, "ｐ1"]
    state = ["resolved", " CLOSED ", "In  Progress", "on hold", "Cancelled", None, "NEW"]
    flag = [" YES ", "no", "Y", "maybe", "", None, "yes"]
    rows = [{"incident_id": f"I{i}", "priority": p, "state": s, "sla_breached": f} for i, (p, s, f) in enumerate(zip(pri, state, flag))]
    got = {r["incident_id"]: r for r in cleaning.clean_incidents_sql(raw_table(spark, rows)).collect()}
    assert [got[f"I{i}"]["priority"] for i in range(7)] == ["1 - Critical", "Unknown", "Unknown", "1 - Critical", "3 - Moderate", "Unknown", "Unknown"]
    assert [got[f"I{i}"]["state"] for i in range(7)] == ["Resolved", "Closed", "Unknown", "On Hold", "Unknown", "Unknown", "New"]
    assert [got[f"I{i}"]["sla_breached"] for i in range(7)] == ["Yes", "No", None, None, None, None, "Yes"]


def test_ascii_only_case_change(spark):
    # 'ı' (dotless i) upper-cases to 'I' in Unicode rules but is not an ASCII letter.
    raw = raw_table(spark, [{"priority": "crıtıcal", "category": "réseau"}])
    row = cleaning.clean_incidents_sql(raw).first()
    assert row["priority"] == "Unknown"
    assert row["category"] == "RéSEAU"


def test_export_strips_unicode_white_space(spark):
    raw = raw_table(spark, [{"location": " Harborview \n", "assignment_group": "\tDesk "}])
    row = cleaning.clean_text_export(raw).first()
    assert row["location"] == "Harborview" and row["assignment_group"] == "Desk"


def test_sql_clean_is_rerunnable_and_keyed(spark):
    raw = raw_table(spark, [{"incident_id": f"I{i % 3}", "ingest_seq": 10 - i} for i in range(7)])
    a = sorted(cleaning.clean_incidents_sql(raw).collect())
    b = sorted(cleaning.clean_incidents_sql(raw.repartition(3)).collect())
    assert a == b
    assert len({r["incident_id"] for r in a}) == len(a) == 3
    assert cleaning.clean_incidents_sql(raw).where(F.col("incident_id") == "I0").first() is not None


def test_elapsed_hours_ignore_the_session_time_zone(spark):
    # 02:30 on 2023-03-12 does not exist in New York; the times have no zone, so it still counts.
    raw = raw_table(spark, [{"opened_at": "2023-03-11 23:00:00", "resolved_at": "2023-03-12 02:30:00"}])
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        sql = cleaning.clean_incidents_sql(raw).first()["calc_resolution_hrs"]
        exp = cleaning.clean_incidents_export(raw).first()["resolution_hrs_calc"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert sql == exp == 3.5
