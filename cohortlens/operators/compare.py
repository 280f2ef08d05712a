"""Comparisons: of the two cleaning presets, of two runs' figures, and of two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def preset_trend_diff(volume_sql: DataFrame, rolling_sql: DataFrame, trend_export: DataFrame) -> DataFrame:
    """Monthly totals and breach rates under both presets, matched on the month text.

    All three inputs hold one row per month, so the full outer join is between
    tables of a few dozen rows.
    """
    sql = volume_sql.select("incident_month", F.col("total_incidents").alias("sql_total")).join(
        rolling_sql.select("incident_month", F.col("breach_rate_pct").alias("sql_breach_rate_pct")),
        on="incident_month",
        how="full_outer",
    )
    export = trend_export.select(
        "incident_month",
        F.col("total_incidents").alias("export_total"),
        F.col("breach_rate_pct").alias("export_breach_rate_pct"),
    )
    both = sql.join(export, on="incident_month", how="full_outer")
    return both.select(
        "incident_month",
        "sql_total",
        "export_total",
        (F.col("sql_total") - F.col("export_total")).alias("total_diff"),
        "sql_breach_rate_pct",
        "export_breach_rate_pct",
    )


def figures(result: DataFrame, report: str, period: str, month_number: str | None = None) -> DataFrame:
    """A result table as one row per figure: report, period, month_number, figure and its value as a number."""
    keys = [c for c in (period, month_number) if c]
    values = [F.struct(F.lit(c).alias("figure"), F.col(c).cast("double").alias("value")) for c in result.columns if c not in keys]
    number = F.col(month_number).cast("int") if month_number else F.lit(None).cast("int")
    return result.select(
        F.lit(report).alias("report"), F.col(period).alias("period"), number.alias("month_number"), F.inline(F.array(*values))
    )


def changed_figures(published: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Figures that differ between two runs, each with both values.

    Both inputs are ``figures`` rows.  They are grouped by their keys, where NULL
    matches NULL; a figure that one run lacks counts as NULL there.
    """
    sides = [rows.withColumn("_side", F.lit(side)) for side, rows in (("published", published), ("refreshed", refreshed))]
    both = sides[0].unionByName(sides[1]).groupBy("report", "period", "month_number", "figure")
    values = both.agg(*(F.max(F.when(F.col("_side") == side, F.col("value"))).alias(side) for side in ("published", "refreshed")))
    return values.where(~F.col("published").eqNullSafe(F.col("refreshed")))


def changed_rows(earlier: DataFrame, later: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Rows added, removed or changed between two versions of a table, with the columns that changed.

    ``key`` is unique and not NULL in both.  Values are compared exactly, NULL
    being equal to NULL only.
    """
    old, new = (rows.select(key, F.struct(*columns).alias(side)) for side, rows in (("_old", earlier), ("_new", later)))
    both = old.join(new, key, "full_outer")
    differing = [F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in sorted(columns)]
    one_sided = F.col("_old").isNull() | F.col("_new").isNull()
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    listed = both.select(
        key,
        change.alias("change"),
        F.when(one_sided, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differing))).alias("changed_columns"),
    )
    return listed.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))
