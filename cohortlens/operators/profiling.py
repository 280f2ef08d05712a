"""Audits of the raw ticket export, run before any cleaning.

Each audit is one aggregate over the raw rows (duplicates included), so the
six of them can run as independent Spark jobs over the same scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.text import ascii_lower, is_blank, strip_whitespace, trim_spaces
from cohortlens.functions.vocab import SQL_RESOLVED_NULL_TOKENS, TICKET_TEXT_COLUMNS

BLANK_AUDIT_COLUMNS: tuple[str, ...] = (
    "user_id",
    "cohort_month",
    "opened_at",
    "resolved_at",
    "priority",
    "state",
    "resolution_hrs",
)


def profile_duplicates(raw: DataFrame) -> DataFrame:
    """Rows, distinct non-NULL ids and their difference (NULL ids count as duplicates)."""
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_distinct("incident_id").alias("unique_incident_ids")
    ).withColumn("duplicates", F.col("total_rows") - F.col("unique_incident_ids"))


def profile_blanks(raw: DataFrame) -> DataFrame:
    """Values that are NULL or only spaces, per key column; tokens are not blank."""
    return raw.agg(*(F.count_if(is_blank(c)).alias(f"null_{c}") for c in BLANK_AUDIT_COLUMNS))


def profile_value_counts(raw: DataFrame, column: str) -> DataFrame:
    """Frequency of each exact raw spelling of ``column``, most common first."""
    return raw.groupBy(column).agg(F.count(F.lit(1)).alias("cnt")).orderBy(F.col("cnt").desc())


def profile_priority_values(raw: DataFrame) -> DataFrame:
    return profile_value_counts(raw, "priority")


def profile_state_values(raw: DataFrame) -> DataFrame:
    return profile_value_counts(raw, "state")


def profile_cohorts(raw: DataFrame) -> DataFrame:
    """Distinct users and rows per raw cohort spelling, before deduplication."""
    return (
        raw.groupBy("cohort_month")
        .agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("incidents"))
        .orderBy("cohort_month")
    )


def profile_missing_resolution(raw: DataFrame) -> DataFrame:
    """Finished tickets whose resolve time is blank or a null token."""
    finished = ascii_lower(trim_spaces("state")).isin("resolved", "closed")
    missing = trim_spaces(F.coalesce(F.col("resolved_at"), F.lit(""))).isin(list(SQL_RESOLVED_NULL_TOKENS))
    return raw.agg(F.count_if(finished & missing).alias("resolved_missing_date"))


D2, D4 = "[0-9]{2}", "[0-9]{4}"

# Text shapes of time values; ``d`` in a name's comment stands for one digit.
TIME_SHAPES: tuple[tuple[str, str], ...] = (
    ("iso_seconds", rf"^{D4}-{D2}-{D2} {D2}:{D2}:{D2}\z"),  # dddd-dd-dd dd:dd:dd
    ("iso_t", rf"^{D4}-{D2}-{D2}T{D2}:{D2}(?::{D2})?\z"),  # dddd-dd-ddTdd:dd[:dd]
    ("ymd", rf"^{D4}-{D2}-{D2}\z"),  # dddd-dd-dd
    ("ymd_slash_hm", rf"^{D4}/{D2}/{D2} {D2}:{D2}\z"),  # dddd/dd/dd dd:dd
    ("dmy_hm", rf"^{D2}/{D2}/{D4} {D2}:{D2}\z"),  # dd/dd/dddd dd:dd
    ("dmy", rf"^{D2}/{D2}/{D4}\z"),  # dd/dd/dddd
    ("mdy", rf"^{D2}-{D2}-{D4}\z"),  # dd-dd-dddd
    ("dmy_dash_hm", rf"^{D2}-{D2}-{D4} {D2}:{D2}\z"),  # dd-dd-dddd dd:dd
)


def time_layout_class(column: str):
    """Shape class of a time text: one of TIME_SHAPES, ``blank`` or ``other``."""
    c = F.col(column)
    out = F.when(c.isNull() | (strip_whitespace(c) == ""), F.lit("blank"))
    for name, pattern in TIME_SHAPES:
        out = out.when(c.rlike(pattern), F.lit(name))
    return out.otherwise(F.lit("other"))


def time_layout_profile(raw: DataFrame) -> DataFrame:
    """How many open and resolve times use each text layout."""
    pairs = F.array(
        F.struct(F.lit("opened_at").alias("column_name"), time_layout_class("opened_at").alias("layout")),
        F.struct(F.lit("resolved_at").alias("column_name"), time_layout_class("resolved_at").alias("layout")),
    )
    return raw.select(F.inline(pairs)).groupBy("column_name", "layout").agg(F.count(F.lit(1)).alias("rows"))


def duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Ids exported more than once and the columns whose values differ between copies.

    A column differs when its minimum and maximum differ, or when some copies
    are NULL and others are not.  One aggregate, no per-column distinct counts.
    """
    others = sorted(c for c in TICKET_TEXT_COLUMNS if c != "incident_id")
    rows = raw.where(~is_blank("incident_id"))
    aggs = [F.count(F.lit(1)).alias("copies")]
    for c in others:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"), F.count(c).alias(f"_n_{c}")]
    g = rows.groupBy("incident_id").agg(*aggs).where(F.col("copies") > 1)

    def differs(c: str):
        n = F.col(f"_n_{c}")
        return (F.col(f"_min_{c}") != F.col(f"_max_{c}")) | ((n > 0) & (n < F.col("copies")))

    names = F.array_compact(F.array(*(F.when(differs(c), F.lit(c)) for c in others)))
    return g.select("incident_id", "copies", names.alias("differing_columns"))


def first_arrival_flags(raw: DataFrame) -> DataFrame:
    """Each raw row with ``is_first``: whether it is the earliest arrival of its non-blank id.

    The earliest arrival per id is found with a hash aggregate (combined on the
    map side, so a hot id shrinks before the shuffle) and joined back; the join
    on a skewed id is split by adaptive skew-join handling.
    """
    blank = is_blank("incident_id")
    firsts = raw.where(~blank).groupBy("incident_id").agg(F.min("ingest_seq").alias("_first_seq"))
    joined = raw.join(firsts, on="incident_id", how="left")
    is_first = (~blank) & (F.col("ingest_seq") == F.col("_first_seq"))
    return joined.withColumn("is_first", F.coalesce(is_first, F.lit(False))).drop("_first_seq")
