"""Dashboard measures and headline findings over the exported result tables.

Each measure is a small aggregate over one of the exported results (monthly
trend, wide retention matrix, resolution quality).  Means of one-decimal
values are taken over exact tenths so they do not depend on summation order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.numbers import tenths
from cohortlens.operators.retention import age_columns


def exact_mean_of_tenths(c: str) -> Column:
    """Unweighted mean of a one-decimal column, NULL when it has no value."""
    return F.try_divide(F.sum(tenths(c)).cast("double"), F.count(c) * 10.0)


def summary_headline(clean_export: DataFrame) -> DataFrame:
    """Clean tickets, users, cohorts and the first and last month with tickets."""
    return clean_export.agg(
        F.count(F.lit(1)).alias("total_incidents"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("cohort_month").alias("cohorts"),
        F.min("incident_month").alias("first_month"),
        F.max("incident_month").alias("last_month"),
    )


def _total_incidents() -> Column:
    return F.sum("total_incidents")


def _breach_rate() -> Column:
    n = _total_incidents()
    return F.when(n > 0, F.lit(100.0) * F.sum("sla_breached_count") / n).otherwise(F.lit(0.0))


def measure_total_incidents(trend: DataFrame, *by: str) -> DataFrame:
    """Tickets of the monthly trend, in total or for each value of ``by``."""
    return trend.groupBy(*by).agg(_total_incidents().alias("total_incidents"))


def measure_breach_rate(trend: DataFrame, *by: str) -> DataFrame:
    """Breaches over tickets, weighted by volume; 0.0 when there are no tickets."""
    return trend.groupBy(*by).agg(_breach_rate().alias("overall_breach_rate"))


def measure_resolution_hours(quality: DataFrame, *by: str) -> DataFrame:
    """Mean of the cohorts' mean hours, each cohort weighing the same."""
    return quality.groupBy(*by).agg(exact_mean_of_tenths("avg_hrs").alias("avg_resolution_hrs"))


def _periods(table: DataFrame, month: str) -> DataFrame:
    """Each row once for its month, its year and the total, which is there without rows too."""
    total = F.struct(F.lit("total").alias("level"), F.lit("all").alias("period"))
    levels = F.array(
        F.struct(F.lit("month").alias("level"), F.col(month).alias("period")),
        F.struct(F.lit("year").alias("level"), F.substring(month, 1, 4).alias("period")),
        total,
    )
    rows = table.select("*", F.inline(levels))
    empty = table.sparkSession.range(1).select(F.inline(F.array(total)))
    return rows.unionByName(empty, allowMissingColumns=True)


def dashboard_measures_by_period(trend: DataFrame, quality: DataFrame) -> DataFrame:
    """The three measures per month, per year and in total, as a table with subtotals shows them.

    Tickets and breach rate follow the month of the incident, hours the cohort's month.
    """
    by_incident = _periods(trend, "incident_month").groupBy("level", "period").agg(
        _total_incidents().alias("total_incidents"),
        _breach_rate().alias("overall_breach_rate"),
        F.lit(None).cast("double").alias("avg_resolution_hrs"),
    )
    by_cohort = measure_resolution_hours(_periods(quality, "cohort_month"), "level", "period").select(
        "level",
        "period",
        F.lit(None).cast("long").alias("total_incidents"),
        F.lit(None).cast("double").alias("overall_breach_rate"),
        "avg_resolution_hrs",
    )
    axes = (("incident", by_incident), ("cohort", by_cohort))
    first, second = (df.select(F.lit(axis).alias("axis"), "*") for axis, df in axes)
    return first.unionByName(second)


def best_retained_cohort(drops: DataFrame) -> DataFrame:
    """The cohort with the smallest drop; the earlier cohort wins ties."""
    return drops.orderBy(F.col("drop_pp").asc(), F.col("cohort_month").asc()).limit(1).select("cohort_month", "drop_pp")


def trend_kpis(trend: DataFrame) -> DataFrame:
    return trend.agg(
        F.sum("total_incidents").alias("total_incidents"),
        exact_mean_of_tenths("breach_rate_pct").alias("avg_breach_rate"),
        exact_mean_of_tenths("avg_resolution_hrs").alias("avg_resolution_hrs"),
        F.sum("active_users").alias("user_months"),
    )


def cohort_kpis(wide: DataFrame) -> DataFrame:
    """Total users, cohorts and the mean of every filled retention cell."""
    cells = age_columns()
    row_sum = sum((F.coalesce(tenths(c), F.lit(0)) for c in cells), F.lit(0))
    row_n = sum((F.col(c).isNotNull().cast("int") for c in cells), F.lit(0))
    return wide.agg(
        F.sum("cohort_size").alias("total_users"),
        F.count(F.lit(1)).alias("cohorts"),
        F.try_divide(F.sum(row_sum).cast("double"), F.sum(row_n) * 10.0).alias("avg_retention_pct"),
    )


def sliced_detail(table: DataFrame, selection: Mapping[str, Sequence[str]]) -> DataFrame:
    """Rows whose value in every selected column is one of its listed values.

    OR within a column, AND across columns; NULL never matches; an empty
    selection keeps every row.
    """
    out = table
    for column, values in selection.items():
        out = out.where(F.col(column).isin(list(values)))
    return out


def _pick(df: DataFrame, finding: str, period: str, value: str, prefer: str) -> DataFrame:
    """One finding row: the period with the extreme ``value``; the earlier period wins ties."""
    rows = df.where(F.col(value).isNotNull())
    key = F.col(value) if prefer == "min" else -F.col(value)
    best = F.min(F.struct(key.alias("k"), F.col(period).alias("p"), F.col(value).cast("double").alias("v")))
    return rows.agg(best.alias("b")).select(
        F.lit(finding).alias("finding"), F.col("b.p").alias("period"), F.col("b.v").alias("value")
    )


def _average(df: DataFrame, finding: str, value: str) -> DataFrame:
    return df.agg(exact_mean_of_tenths(value).alias("value")).select(
        F.lit(finding).alias("finding"), F.lit(None).cast("string").alias("period"), "value"
    )


def key_findings(wide: DataFrame, drops: DataFrame, trend: DataFrame, quality: DataFrame) -> DataFrame:
    """The seven headline findings as (finding, period, value) rows."""
    parts = [
        _average(wide, "avg_m6_retention", "M6"),
        _pick(drops, "largest_m6_drop", "cohort_month", "drop_pp", "max"),
        _pick(wide, "best_m6_retention", "cohort_month", "M6", "max"),
        _pick(trend, "peak_incident_month", "incident_month", "total_incidents", "max"),
        _average(trend, "avg_breach_rate", "breach_rate_pct"),
        _pick(quality, "highest_breach_cohort", "cohort_month", "breach_rate_pct", "max"),
        _pick(quality, "fastest_cohort", "cohort_month", "avg_hrs", "min"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
