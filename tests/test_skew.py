"""Hot groups: one ticket id or one caller holding a large share of all rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortlens.operators import cleaning, retention, trends
from tests.helpers import rows_of
from tests.rows import raw_table


def _skewed(spark, n: int = 900):
    # Made-up tickets: one id and one integration caller dominate, as in a skewed export.
    rows = []
    for i in range(n):
        hot_id = i % 3 == 0  # a third of all rows share one id
        rows.append(
            {
                "ingest_seq": n - i,
                "incident_id": "HOT" if hot_id else f"I{i}",
                "user_id": "SVC0001" if i % 2 == 0 else f"U{i % 17}",  # half the tickets from one caller
                "months_since_onboard": str(i % 14),
                "opened_at": f"2023-{1 + i % 12:02d}-05 10:00:00",
                "state": "New" if hot_id and i > 3 else "Resolved",
            }
        )
    return raw_table(spark, rows)


def test_hot_id_keeps_its_first_arrival(spark):
    raw = _skewed(spark)
    kept = cleaning.dedup_keep_first(raw)
    hot = kept.where(F.col("incident_id") == "HOT").collect()
    first_seq = raw.where(F.col("incident_id") == "HOT").agg(F.min("ingest_seq")).first()[0]
    assert [r["ingest_seq"] for r in hot] == [first_seq]
    assert kept.count() == raw.select("incident_id").distinct().count()
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_hot_caller_does_not_change_results_with_partitioning(spark):
    raw = _skewed(spark)
    for build in (
        lambda r: retention.retention_long(cleaning.clean_incidents_sql(r)),
        lambda r: trends.monthly_volume_change(cleaning.clean_incidents_sql(r)),
        lambda r: retention.top_users_per_cohort(cleaning.clean_incidents_sql(r)),
    ):
        assert rows_of(build(raw)) == rows_of(build(raw.repartition(5, "user_id"))) == rows_of(build(raw.coalesce(1)))


def test_hot_caller_counts_once_per_cell(spark):
    raw = _skewed(spark)
    cells = retention.retention_long(cleaning.clean_incidents_sql(raw)).collect()
    for c in cells:
        assert c["active_users"] <= c["cohort_size"]
