"""Junk hours that are too large to sum exactly neither stop a query nor lose a ticket."""

from __future__ import annotations

import math

import pytest

from cohortlens.operators import cleaning, quality, trends
from tests.rows import raw_table


def _clean(spark, hours):
    # made-up tickets without a resolve time, so that the reported hours count
    return cleaning.clean_incidents_sql(
        raw_table(spark, [{"incident_id": f"T{i}", "resolved_at": "", "resolution_hrs": h} for i, h in enumerate(hours)])
    )


@pytest.mark.parametrize(("hours", "mean"), [("1e20", 1e20), ("1e27", 1e27), ("1e400", math.inf), ("12.25", 12.3)])
def test_means_of_one_value(spark, hours, mean):
    clean = _clean(spark, [hours]).cache()
    assert trends.monthly_volume_change(clean).first()["avg_resolution_hrs"] == pytest.approx(mean)
    assert trends.monthly_trend_by_group(clean).first()["avg_resolution_hrs"] == pytest.approx(mean)
    row = quality.resolution_quality_sql(clean).first()
    assert row["total_resolved"] == 1
    assert [row[c] for c in ("avg_resolution_hrs", "min_hrs", "max_hrs")] == pytest.approx([mean] * 3)


def test_mean_with_ordinary_hours(spark):
    row = quality.resolution_quality_sql(_clean(spark, ["1e27", "2.0"])).first()
    assert (row["total_resolved"], row["min_hrs"]) == (2, 2.0)
    assert row["avg_resolution_hrs"] == pytest.approx(5e26)


def test_reported_hours_far_from_computed(spark):
    # made-up tickets of 2.5 hours by their times
    raw = raw_table(spark, [{"incident_id": f"T{i}", "resolution_hrs": h} for i, h in enumerate(["1e27", "2.5"])])
    row = quality.reported_vs_computed_hours(cleaning.clean_incidents_sql(raw)).first()
    assert (row["compared"], row["agreeing"]) == (2, 1)
    assert row["mean_abs_diff_hrs"] == pytest.approx(5e26)
