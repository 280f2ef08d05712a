"""Ticket cleaning under the two rule presets.

``sql`` preset: blank ids are dropped, ids are compared untrimmed, labels are
mapped from trimmed text, numbers are read leniently from their leading digits,
times are read from a few fixed two-digit layouts, and the elapsed hours fall
back to the reported hours when a time is missing.

``export`` preset: every value is stripped of white space and null tokens become
NULL before deduplication; times are read from six layouts with one- or
two-digit fields; the age must be a whole number; elapsed hours never fall back.

Both presets keep the first-arriving record of each ticket id, ordered by an
explicit arrival column (``ingest_seq``), never by physical row position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.cache import per_context
from cohortlens.functions.numbers import leading_int, leading_real, round_ratio, whole_number_truncated
from cohortlens.functions.text import (
    ascii_lower,
    ascii_upper,
    is_blank,
    lookup,
    null_if_token,
    strip_whitespace,
    trim_spaces,
)
from cohortlens.functions.times import (
    EXPORT_LAYOUTS,
    SQL_OPENED_LAYOUTS,
    SQL_RESOLVED_LAYOUTS,
    digit_runs,
    parse_first,
    seconds_between,
)
from cohortlens.functions.vocab import (
    CATEGORY_DEFAULT,
    DIMENSION_DEFAULT,
    EXPORT_NULL_TOKENS,
    PRIORITY_ALIASES,
    RAW_COLUMNS,
    SLA_FLAG_ALIASES,
    SQL_RESOLVED_NULL_TOKENS,
    STATE_ALIASES,
    TICKET_TEXT_COLUMNS,
    UNKNOWN_LABEL,
)

ARRIVAL = "ingest_seq"

# Column order of the SQL-preset clean table.
SQL_CLEAN_COLUMNS: tuple[str, ...] = (
    "incident_id",
    "number",
    "user_id",
    "cohort_month",
    "months_since_onboard",
    "opened_at",
    "resolved_at",
    "priority",
    "state",
    "category",
    "assignment_group",
    "location",
    "resolution_hrs",
    "sla_breached",
    "reopen_count",
    "incident_month",
    "incident_year",
    "incident_month_num",
    "calc_resolution_hrs",
)

# Column order of the export-preset clean table.
EXPORT_CLEAN_COLUMNS: tuple[str, ...] = RAW_COLUMNS + ("incident_month", "resolution_hrs_calc")


# --------------------------------------------------------------------------
# Deduplication
# --------------------------------------------------------------------------


def keep_first(df: DataFrame, key: str | Sequence[str], order: Sequence[str | Column] = (ARRIVAL,)) -> DataFrame:
    """Keep, for each value of ``key``, the row that sorts first by ``order``.

    Planned as a row-number window with a ``= 1`` filter, which Spark turns into a
    group limit on both sides of the shuffle: a hot key (say one id holding a third
    of all rows) is cut to one row per input partition before it is shuffled.
    NULL keys form one group.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")


def drop_blank_ids(df: DataFrame, key: str = "incident_id") -> DataFrame:
    """Drop rows whose id is NULL or only space characters (a tab is not a space)."""
    return df.where(~is_blank(key))


def dedup_keep_first(raw: DataFrame) -> DataFrame:
    """Drop blank ids, then keep the earliest-arriving record of each exact id."""
    return keep_first(drop_blank_ids(raw), "incident_id").select(*RAW_COLUMNS)


# --------------------------------------------------------------------------
# SQL preset: column rules
# --------------------------------------------------------------------------


@per_context
def priority_label(c: str | Column = "priority") -> Column:
    """Trimmed, upper-cased text mapped to a priority label, else ``Unknown``."""
    key = ascii_upper(trim_spaces(F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))))
    return lookup(key, PRIORITY_ALIASES, UNKNOWN_LABEL)


@per_context
def state_label(c: str | Column = "state") -> Column:
    """Trimmed, lower-cased text mapped to a state label, else ``Unknown``."""
    key = ascii_lower(trim_spaces(F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))))
    return lookup(key, STATE_ALIASES, UNKNOWN_LABEL)


@per_context
def sla_flag(c: str | Column = "sla_breached") -> Column:
    """``Yes`` or ``No`` from any case and padding; anything else is NULL."""
    key = ascii_upper(trim_spaces(F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))))
    return lookup(key, SLA_FLAG_ALIASES)


@per_context
def sql_label_columns() -> dict[str, Column]:
    return {
        "priority": priority_label("priority"),
        "state": state_label("state"),
        "sla_breached": sla_flag("sla_breached"),
        "category": ascii_upper(trim_spaces(F.coalesce(F.col("category"), F.lit(CATEGORY_DEFAULT)))),
        "assignment_group": trim_spaces(F.coalesce(F.col("assignment_group"), F.lit(DIMENSION_DEFAULT))),
        "location": trim_spaces(F.coalesce(F.col("location"), F.lit(DIMENSION_DEFAULT))),
    }


@per_context
def sql_number_columns() -> dict[str, Column]:
    return {
        "months_since_onboard": leading_int("months_since_onboard", default=0),
        "resolution_hrs": F.when(~is_blank("resolution_hrs"), leading_real("resolution_hrs", default=0.0)),
        "reopen_count": F.when(is_blank("reopen_count"), F.lit(0)).otherwise(leading_int("reopen_count", default=0)),
    }


def _sql_resolved_present() -> Column:
    return ~trim_spaces(F.coalesce(F.col("resolved_at"), F.lit(""))).isin(list(SQL_RESOLVED_NULL_TOKENS))


@per_context
def sql_parsed_time_columns() -> dict[str, Column]:
    """Typed open and resolve times and whether a resolve time was given (SQL preset)."""
    present = _sql_resolved_present()
    return {
        "opened_at": parse_first("opened_at", SQL_OPENED_LAYOUTS),
        "resolved_at": F.when(present, parse_first("resolved_at", SQL_RESOLVED_LAYOUTS)),
        "_resolved_given": present,
    }


@per_context
def sql_derived_time_columns() -> dict[str, Column]:
    """Calendar parts and elapsed hours from typed times (columns of the previous step).

    Elapsed hours fall back to the reported hours when either time is missing;
    a given but unreadable resolve time gives NULL.
    """
    opened = F.col("opened_at")
    elapsed = round_ratio(seconds_between(opened, "resolved_at"), F.lit(3600), digits=2, mode="half_up")
    return {
        "incident_month": F.date_format(F.to_date(opened), "yyyy-MM"),
        "incident_year": F.date_format(F.to_date(opened), "yyyy"),
        "incident_month_num": F.date_format(F.to_date(opened), "MM"),
        "calc_resolution_hrs": F.when(opened.isNotNull() & F.col("_resolved_given"), elapsed).otherwise(
            F.col("resolution_hrs")
        ),
    }


# --------------------------------------------------------------------------
# SQL preset: jobs over the deduplicated rows
# --------------------------------------------------------------------------


def clean_labels_sql(kept: DataFrame) -> DataFrame:
    """Label normalisation of priority, state, breach flag and the three dimensions."""
    return kept.select("incident_id", *(c.alias(n) for n, c in sql_label_columns().items()))


def clean_numbers_sql(kept: DataFrame) -> DataFrame:
    """Lenient numbers: onboarding age, reported hours and reopen count."""
    return kept.select("incident_id", *(c.alias(n) for n, c in sql_number_columns().items()))


def _typed_sql(kept: DataFrame, passthrough: tuple[str, ...]) -> DataFrame:
    """First step: every column typed; heavy parsing happens here, once per row."""
    cols = {c: F.col(c) for c in passthrough}
    cols.update(sql_number_columns())
    cols.update(sql_label_columns())
    cols.update(sql_parsed_time_columns())
    return kept.select(*(c.alias(n) for n, c in cols.items()))


def clean_times_sql(kept: DataFrame) -> DataFrame:
    """Open and resolve times, calendar parts and elapsed hours with fallback."""
    typed = kept.select(
        "incident_id",
        sql_number_columns()["resolution_hrs"].alias("resolution_hrs"),
        *(c.alias(n) for n, c in sql_parsed_time_columns().items()),
    )
    derived = sql_derived_time_columns()
    return typed.select(
        "incident_id", "opened_at", "resolved_at", *(derived[n].alias(n) for n in derived)
    )


def clean_rows_sql(rows: DataFrame) -> DataFrame:
    """SQL-preset cleaning of each row on its own, keeping ``ingest_seq``.

    Two projections: the first types every column (parsing each time once),
    the second derives calendar parts and elapsed hours from the typed times.
    Keeping them apart stops the parsing expressions from being copied into
    every expression that uses a time.
    """
    typed = _typed_sql(rows, (ARRIVAL, "incident_id", "number", "user_id", "cohort_month"))
    derived = sql_derived_time_columns()
    cols = {c: F.col(c) for c in SQL_CLEAN_COLUMNS if c not in derived}
    cols.update(derived)
    return typed.select(ARRIVAL, *(cols[n].alias(n) for n in SQL_CLEAN_COLUMNS))


def clean_kept_sql(kept: DataFrame) -> DataFrame:
    """SQL-preset cleaning of rows that are already one per ticket id."""
    return clean_rows_sql(kept).select(*SQL_CLEAN_COLUMNS)


def clean_incidents_sql(raw: DataFrame) -> DataFrame:
    """Raw ticket export -> one typed, normalised row per ticket id (SQL preset).

    Rows are cleaned before the deduplication window.  The window then stops
    later filters (on month, state or hours) from being pushed down into the
    cleaning expressions, so each value is parsed once, on the map side, and
    the shuffle carries compact typed values instead of raw text.
    """
    cleaned = clean_rows_sql(drop_blank_ids(raw))
    return keep_first(cleaned, "incident_id").select(*SQL_CLEAN_COLUMNS)


# --------------------------------------------------------------------------
# Export preset
# --------------------------------------------------------------------------


@per_context
def export_text(c: str) -> Column:
    """A text value stripped of white space, NULL when it is a null token."""
    return null_if_token(strip_whitespace(c), EXPORT_NULL_TOKENS)


def strip_export_text(raw: DataFrame) -> DataFrame:
    """Every text value stripped and null tokens made NULL, in two projections.

    The stripped value is both tested and returned; computing it in its own
    projection means it is stripped once, not twice.
    """
    stripped = raw.select(ARRIVAL, *_stripped_columns())
    return stripped.select(ARRIVAL, *_token_free_columns())


@per_context
def _stripped_columns() -> list[Column]:
    return [strip_whitespace(c).alias(c) for c in TICKET_TEXT_COLUMNS]


@per_context
def _token_free_columns() -> list[Column]:
    return [null_if_token(c, EXPORT_NULL_TOKENS).alias(c) for c in TICKET_TEXT_COLUMNS]


def clean_text_export(raw: DataFrame) -> DataFrame:
    """Strip every text value, turn null tokens into NULL, keep the first row per cleaned id.

    Only the id is cleaned before the deduplication shuffle; the other values
    are cleaned after it, on the kept rows only, since which row is kept
    depends on nothing but the cleaned id and the arrival order.
    """
    keyed = raw.withColumn("incident_id", export_text("incident_id"))
    kept = keep_first(keyed, "incident_id")
    return kept.select(
        ARRIVAL, *((F.col(c) if c == "incident_id" else export_text(c)).alias(c) for c in TICKET_TEXT_COLUMNS)
    )


def with_digit_runs(text: DataFrame) -> DataFrame:
    """Add the digit runs of both time texts, split once per row for all layouts."""
    return text.withColumns({"_opened_runs": digit_runs("opened_at"), "_resolved_runs": digit_runs("resolved_at")})


@per_context
def export_parsed_columns() -> dict[str, Column]:
    """Typed times and onboarding age of the export preset (needs ``with_digit_runs``)."""
    return {
        "opened_at": parse_first("opened_at", EXPORT_LAYOUTS, "_opened_runs"),
        "resolved_at": parse_first("resolved_at", EXPORT_LAYOUTS, "_resolved_runs"),
        "months_since_onboard": whole_number_truncated("months_since_onboard"),
    }


@per_context
def export_derived_columns() -> dict[str, Column]:
    """Month and strict elapsed hours from typed times (columns of the previous step)."""
    opened, resolved = F.col("opened_at"), F.col("resolved_at")
    elapsed = round_ratio(seconds_between(opened, resolved), F.lit(3600), digits=2, mode="half_even")
    return {"incident_month": F.date_format(F.to_date(opened), "yyyy-MM"), "resolution_hrs_calc": elapsed}


def parse_times_export(text: DataFrame) -> DataFrame:
    """Times, onboarding age, month and strict elapsed hours of the export preset."""
    typed = with_digit_runs(text).select("incident_id", *(c.alias(n) for n, c in export_parsed_columns().items()))
    derived = export_derived_columns()
    return typed.select(
        "incident_id", "opened_at", "resolved_at", derived["incident_month"].alias("incident_month"),
        "months_since_onboard", derived["resolution_hrs_calc"].alias("resolution_hrs_calc"),
    )


def clean_export_text_rows(text: DataFrame) -> DataFrame:
    """Export-preset typing and labels over rows whose text is already stripped."""
    columns: dict[str, Column] = {c: F.col(c) for c in RAW_COLUMNS}
    columns.update(
        {
            "priority": priority_label("priority"),
            "state": state_label("state"),
            "sla_breached": sla_flag("sla_breached"),
        }
    )
    columns.update(export_parsed_columns())
    typed = with_digit_runs(text).select(*(columns[n].alias(n) for n in RAW_COLUMNS))
    derived = export_derived_columns()
    return typed.select(*RAW_COLUMNS, *(derived[n].alias(n) for n in derived))


def clean_incidents_export(raw: DataFrame) -> DataFrame:
    """Raw ticket export -> one cleaned row per ticket id with parsed times (export preset).

    As in the SQL preset, rows are cleaned before the deduplication window.
    """
    return keep_first(clean_export_text_rows(strip_export_text(raw)), "incident_id").select(*EXPORT_CLEAN_COLUMNS)
