"""The user directory: current version of each caller and department lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.trends import month_index

DIRECTORY_COLUMNS: tuple[str, ...] = (
    "user_id",
    "user_name",
    "email",
    "department",
    "location",
    "onboarded_at",
    "is_active",
    "updated_at",
)


def user_directory_current(directory: DataFrame) -> DataFrame:
    """One row per caller: the version with the latest ``updated_at`` plus a version count.

    Versions written at the same time are identical, so the maximum of
    (updated_at, other columns) picks the latest version exactly.  A single
    aggregate with map-side combining; no collection of a caller's versions.
    """
    rest = [c for c in DIRECTORY_COLUMNS if c not in ("user_id", "updated_at")]
    latest = F.max(F.struct("updated_at", *rest)).alias("_latest")
    g = directory.groupBy("user_id").agg(latest, F.count_distinct("updated_at").alias("versions"))
    return g.select(
        "user_id", *(F.col(f"_latest.{c}").alias(c) for c in rest), F.col("_latest.updated_at").alias("updated_at"), "versions"
    )


def ticket_caller_as_of(clean_export: DataFrame, directory: DataFrame) -> DataFrame:
    """Each ticket with its caller's department and site as they were when it was opened.

    A version holds until the caller's next one, so a ticket meets one version at
    most and a caller with very many tickets stays a plain join that Spark can split.
    """
    ordered = Window.partitionBy("caller").orderBy("version_at")
    versions = directory.dropDuplicates(["user_id", "updated_at"]).select(
        F.col("user_id").alias("caller"),
        F.col("department").alias("caller_department"),
        F.col("location").alias("caller_location"),
        F.col("updated_at").alias("version_at"),
    )
    versions = versions.withColumn("_until", F.lead("version_at").over(ordered))
    current = (F.col("opened_at") >= F.col("version_at")) & (F.col("_until").isNull() | (F.col("opened_at") < F.col("_until")))
    tickets = clean_export.select("incident_id", "user_id", "opened_at")
    return tickets.join(versions, (F.col("user_id") == F.col("caller")) & current, "left").select(
        "incident_id", "user_id", "opened_at", "caller_department", "caller_location", "version_at"
    )


def cohort_labels(clean_export: DataFrame, directory: DataFrame) -> DataFrame:
    """Each ticket with its caller's onboarding month from the directory, and its age in calendar months.

    For exports that lack both columns, or where they can't be trusted.  The month
    is that of the directory's latest version of the exact caller id.  The age is
    negative for tickets opened in a month before it.  Callers are one row each on
    the directory's side, so one with very many tickets stays a join that Spark can split.
    """
    latest = F.max(F.struct("updated_at", "onboarded_at"))["onboarded_at"]
    callers = directory.groupBy(F.col("user_id").alias("caller")).agg(F.date_format(F.to_date(latest), "yyyy-MM").alias("cohort_month"))
    tickets = clean_export.select("incident_id", "user_id", "incident_month")
    labelled = tickets.join(callers, F.col("user_id") == F.col("caller"), "left")
    age = month_index("incident_month") - month_index("cohort_month")
    return labelled.select("incident_id", "user_id", "incident_month", "cohort_month", age.alias("months_since_onboard"))
