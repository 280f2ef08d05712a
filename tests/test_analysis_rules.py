"""Hand-made rows for the retention, trend, quality and measure rules."""

from __future__ import annotations

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortlens.functions.numbers import round_ratio
from cohortlens.operators import cleaning, measures, quality, retention, trends
from tests.rows import raw_table


def _half_up(n: int, d: int, digits: int) -> Fraction:
    x = Fraction(n, d) * 10**digits
    q = int(abs(x) + Fraction(1, 2))
    return Fraction(q if x >= 0 else -q, 10**digits)


def _half_even(n: int, d: int, digits: int) -> Fraction:
    x = Fraction(n, d) * 10**digits
    return Fraction(round(x), 10**digits)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**7)), min_size=1, max_size=30))
def test_round_ratio_matches_exact_fractions(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select(
        "n", "d",
        round_ratio("n", "d", 1, 100, "half_up").alias("up"),
        round_ratio("n", "d", 2, 1, "half_even").alias("even"),
    ).collect()
    for r in got:
        assert r["up"] == float(_half_up(100 * r["n"], r["d"], 1))
        assert r["even"] == float(_half_even(r["n"], r["d"], 2))


def test_round_ratio_zero_denominator_is_null(spark):
    r = spark.createDataFrame([(3, 0)], "n long, d long").select(round_ratio("n", "d").alias("x")).first()
    assert r["x"] is None


def _users(spark, cohort, ages_by_user):
    rows = []
    for u, ages in ages_by_user.items():
        for a in ages:
            rows.append({"incident_id": f"{u}-{a}-{len(rows)}", "user_id": u, "cohort_month": cohort, "months_since_onboard": str(a)})
    return raw_table(spark, rows)


def test_one_of_sixteen_rounds_by_preset(spark):
    users = {f"U{i}": [1] for i in range(16)}
    users["U0"] = [0, 1]
    raw = _users(spark, "2023-01", users)
    sql = {r["month_number"]: r["retention_pct"] for r in retention.retention_long(cleaning.clean_incidents_sql(raw)).collect()}
    exp = {
        r["months_since_onboard"]: r["retention_pct"]
        for r in retention.retention_long_export(cleaning.clean_incidents_export(raw)).collect()
    }
    assert sql[0] == 6.3 and exp[0] == 6.2
    assert sql[1] == 100.0


def test_cohort_with_nobody_at_age_six(spark):
    raw = _users(spark, "2023-02", {"U1": [0], "U2": [0, 3]})
    m = retention.retention_m0_vs_m6(cleaning.clean_incidents_sql(raw)).first()
    assert (m["m0_users"], m["m6_users"], m["retention_at_m6_pct"], m["users_lost_by_m6"]) == (2, 0, 0.0, 2)
    wide = retention.retention_wide(retention.retention_long_export(cleaning.clean_incidents_export(raw)))
    assert retention.retention_drop_points(wide).count() == 0
    assert wide.columns == ["cohort_month"] + [f"M{i}" for i in range(12)] + ["cohort_size"]


def test_top_users_keep_ties(spark):
    counts = {"A": 5, "B": 4, "C": 3, "D": 3, "E": 2}
    rows = [{"incident_id": f"{u}{i}", "user_id": u} for u, n in counts.items() for i in range(n)]
    out = retention.top_users_per_cohort(cleaning.clean_incidents_sql(raw_table(spark, rows))).collect()
    assert [(r["user_id"], r["rank_in_cohort"]) for r in out] == [("A", 1), ("B", 2), ("C", 3), ("D", 3)]


def _monthly(spark, months):
    rows = []
    for m, (total, breached) in months.items():
        for i in range(total):
            rows.append({"incident_id": f"{m}-{i}", "opened_at": f"{m}-05 10:00:00", "sla_breached": "Yes" if i < breached else "No"})
    return raw_table(spark, rows)


def test_rolling_mean_by_preset(spark):
    raw = _monthly(spark, {"2023-01": (1, 0), "2023-02": (6, 1)})
    sql = trends.rolling_breach_rate(cleaning.clean_incidents_sql(raw)).collect()
    exp = trends.monthly_trend(cleaning.clean_incidents_export(raw)).collect()
    assert [r["rolling_3m_breach_pct"] for r in sql] == [0.0, 8.3]
    assert [r["rolling_3m_breach_pct"] for r in exp] == [0.0, 8.4]
    assert [r["breach_rate_pct"] for r in exp] == [0.0, 16.7]


def test_previous_row_is_previous_month_with_data(spark):
    raw = _monthly(spark, {"2023-01": (4, 0), "2023-03": (6, 0)})
    rows = trends.monthly_volume_change(cleaning.clean_incidents_sql(raw)).collect()
    assert [r["mom_change_pct"] for r in rows] == [None, 50.0]
    yoy = trends.yoy_change(trends.monthly_trend(cleaning.clean_incidents_export(raw))).collect()
    assert all(r["prior_year_incidents"] is None for r in yoy)


def test_year_over_year_uses_calendar_month(spark):
    raw = _monthly(spark, {"2023-01": (4, 1), "2023-06": (5, 0), "2024-01": (6, 3)})
    yoy = {r["incident_month"]: r for r in trends.yoy_change(trends.monthly_trend(cleaning.clean_incidents_export(raw))).collect()}
    assert yoy["2024-01"]["prior_year_incidents"] == 4 and yoy["2024-01"]["yoy_change_pct"] == 50.0
    assert yoy["2023-06"]["prior_year_incidents"] is None
    pp = {r["incident_month"]: r["change_pp"] for r in trends.yoy_breach_rate(trends.monthly_trend(cleaning.clean_incidents_export(raw))).collect()}
    assert pp["2024-01"] == 25.0


def test_null_id_month_counts_by_preset(spark):
    raw = raw_table(spark, [{"incident_id": "N/A", "opened_at": "2023-05-01 09:00:00"}])
    sql = trends.monthly_volume_change(cleaning.clean_incidents_sql(raw)).first()
    exp = trends.monthly_trend(cleaning.clean_incidents_export(raw)).first()
    assert sql["total_incidents"] == 1
    assert exp["total_incidents"] == 0 and exp["breach_rate_pct"] is None


def test_quality_keeps_negative_durations(spark):
    rows = [
        {"incident_id": "a", "opened_at": "2023-01-02 10:00:00", "resolved_at": "2023-01-02 08:00:00", "state": "Closed"},
        {"incident_id": "b", "opened_at": "2023-01-02 10:00:00", "resolved_at": "2023-01-02 14:15:00", "state": "Resolved", "sla_breached": "yes"},
        {"incident_id": "c", "opened_at": "2023-01-02 10:00:00", "resolved_at": "2023-01-02 14:15:00", "state": "New"},
    ]
    q = quality.resolution_quality_sql(cleaning.clean_incidents_sql(raw_table(spark, rows))).first()
    assert (q["total_resolved"], q["min_hrs"], q["max_hrs"], q["avg_resolution_hrs"], q["breaches"], q["breach_rate_pct"]) == (2, -2.0, 4.3, 1.1, 1, 50.0)


def test_measures_over_known_trend(spark):
    trend = spark.createDataFrame(
        [("2023-01", 236, 164, 91, 18.0, 38.6), ("2023-02", 211, 156, 95, 19.5, 45.0), ("2023-03", 226, 162, 101, 17.4, 44.7)],
        "incident_month string, total_incidents long, active_users long, sla_breached_count long, avg_resolution_hrs double, breach_rate_pct double",
    )
    assert measures.measure_total_incidents(trend).first()[0] == 673
    assert abs(measures.measure_breach_rate(trend).first()[0] - 100 * 287 / 673) < 1e-12
    k = measures.trend_kpis(trend).first()
    assert (k["total_incidents"], k["user_months"]) == (673, 482)
    assert abs(k["avg_breach_rate"] - (38.6 + 45.0 + 44.7) / 3) < 1e-9
    empty = trend.where(F.lit(False))
    assert measures.measure_breach_rate(empty).first()[0] == 0.0
    assert measures.measure_total_incidents(empty).first()[0] is None


def test_key_findings_tie_to_earlier_period(spark):
    wide = spark.createDataFrame(
        [("2023-01", 50.0, 40.0, 10), ("2023-02", 60.0, 40.0, 12)], "cohort_month string, M0 double, M6 double, cohort_size long"
    )
    for i in range(12):
        if f"M{i}" not in wide.columns:
            wide = wide.withColumn(f"M{i}", F.lit(None).cast("double"))
    drops = retention.retention_drop_points(wide)
    trend = spark.createDataFrame([("2023-01", 5, 20.0), ("2023-02", 5, 30.0)], "incident_month string, total_incidents long, breach_rate_pct double")
    qual = spark.createDataFrame([("2023-01", 50.0, 3.0), ("2023-02", 50.0, 3.0)], "cohort_month string, breach_rate_pct double, avg_hrs double")
    got = {r["finding"]: (r["period"], r["value"]) for r in measures.key_findings(wide, drops, trend, qual).collect()}
    assert got["best_m6_retention"] == ("2023-01", 40.0)
    assert got["largest_m6_drop"] == ("2023-02", 20.0)
    assert got["peak_incident_month"] == ("2023-01", 5.0)
    assert got["highest_breach_cohort"] == ("2023-01", 50.0)
    assert got["fastest_cohort"] == ("2023-01", 3.0)
    assert got["avg_m6_retention"] == (None, 40.0)
    assert got["avg_breach_rate"] == (None, 25.0)


def test_sliced_detail_laws(spark):
    clean = cleaning.clean_incidents_export(
        raw_table(spark, [{"incident_id": "a", "state": "Closed"}, {"incident_id": "b", "state": None}, {"incident_id": "c", "priority": "P1"}])
    )
    assert measures.sliced_detail(clean, {}).count() == 3
    one = measures.sliced_detail(clean, {"state": ["Resolved", "Closed"]})
    two = measures.sliced_detail(clean, {"state": ["Resolved", "Closed"], "priority": ["1 - Critical"]})
    assert one.count() == 2 and two.count() == 1
    assert measures.sliced_detail(clean, {"state": ["Unknown"]}).count() == 1
