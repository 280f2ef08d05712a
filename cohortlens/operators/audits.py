"""Consistency audits of clean tickets against their own dates and the user directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.directory import user_directory_current

COHORT_TEXT = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"


def cohort_age_consistency_audit(clean: DataFrame) -> DataFrame:
    """Per cohort, tickets whose reported age differs from the age implied by the dates."""
    c = F.col("cohort_month")
    checked = clean.where(F.col("opened_at").isNotNull() & F.col("months_since_onboard").isNotNull() & c.rlike(COHORT_TEXT))
    expected = (F.year(F.to_date("opened_at")) - F.substring(c, 1, 4).cast("int")) * 12 + (
        F.month(F.to_date("opened_at")) - F.substring(c, 6, 2).cast("int")
    )
    return checked.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(F.col("months_since_onboard") != expected).alias("mismatched"),
    )


def cohort_directory_audit(clean: DataFrame, directory: DataFrame) -> DataFrame:
    """Each caller's ticket cohorts against the onboarding month in the user directory.

    Tickets are first reduced to one row per caller (cohort count and the single
    cohort), so the join with the directory is caller-to-caller and a caller
    with a huge number of tickets is already one row.
    """
    callers = (
        clean.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count_distinct("cohort_month").alias("ticket_cohorts"), F.min("cohort_month").alias("_cohort"))
    )
    current = user_directory_current(directory).select(
        "user_id", F.date_format(F.to_date("onboarded_at"), "yyyy-MM").alias("directory_month"), F.lit(True).alias("_listed")
    )
    j = callers.join(current, on="user_id", how="left")
    status = (
        F.when(F.col("_listed").isNull(), F.lit("missing"))
        .when(F.col("ticket_cohorts") != 1, F.lit("conflict"))
        .when(F.col("directory_month").isNull() | (F.col("_cohort") != F.col("directory_month")), F.lit("mismatch"))
        .otherwise(F.lit("ok"))
    )
    return j.select("user_id", "ticket_cohorts", "directory_month", status.alias("status"))
