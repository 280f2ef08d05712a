"""Verification row for a clean ticket table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def verify_clean(clean: DataFrame) -> DataFrame:
    """Size, distinct users and cohorts, and the open-time range of a clean table."""
    return clean.agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("cohort_month").alias("cohorts"),
        F.min("opened_at").alias("earliest"),
        F.max("opened_at").alias("latest"),
    )
