"""Monthly series: volume, users, breaches, hours, change and rolling breach rate.

The month grouping shrinks the ticket table to one row per month with data
(a fixed calendar), so the ordered windows that follow run over a few dozen
rows; months are ordered as text and gaps are not filled, so "previous" means
the previous month that has data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.numbers import mean_of, round_ratio, tenths
from cohortlens.functions.vocab import DONE_STATES

MONTH = "incident_month"


def _month_order() -> Window:
    return Window.orderBy(MONTH)


def monthly_aggregates(
    tickets: DataFrame, hours: str, count_col: str | None = None, mode: str = "half_up"
) -> DataFrame:
    """Per month: tickets, distinct users, breaches and mean hours, rounded to tenths by ``mode``.

    ``count_col`` counts non-NULL values of that column instead of rows.
    """
    total = F.count(F.lit(1)) if count_col is None else F.count(count_col)
    return (
        tickets.where(F.col(MONTH).isNotNull())
        .groupBy(MONTH)
        .agg(
            total.alias("total"),
            F.count_distinct("user_id").alias("active_users"),
            F.count_if(F.col("sla_breached") == "Yes").alias("breached"),
            mean_of(hours, mode=mode).alias("_avg_hours"),
        )
    )


def monthly_volume_change(clean: DataFrame) -> DataFrame:
    """Monthly volume with change from the previous month that has data (SQL preset)."""
    m = monthly_aggregates(clean, "calc_resolution_hrs")
    w = _month_order()
    m = m.withColumnRenamed("_avg_hours", "avg_resolution_hrs")
    prev_total = F.lag("total").over(w)
    avg_t = tenths("avg_resolution_hrs")
    exact_delta = (avg_t - F.lag(avg_t).over(w)).cast("double") / 10.0
    delta = F.coalesce(exact_delta, F.col("avg_resolution_hrs") - F.lag("avg_resolution_hrs").over(w))
    return m.select(
        MONTH,
        F.col("total").alias("total_incidents"),
        "active_users",
        F.col("breached").alias("sla_breached_count"),
        "avg_resolution_hrs",
        round_ratio(F.col("total") - prev_total, prev_total, digits=1, factor=100).alias("mom_change_pct"),
        delta.alias("resolution_hrs_delta"),
    ).orderBy(MONTH)


def rolling_breach_rate(clean: DataFrame, months: int = 3) -> DataFrame:
    """Monthly breach rate and the mean of the unrounded rates of the last ``months`` rows."""
    m = (
        clean.where(F.col(MONTH).isNotNull())
        .groupBy(MONTH)
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("sla_breached") == "Yes").alias("breached"))
    )
    rate = F.lit(100.0) * F.col("breached") / F.col("total")
    rolling = F.avg(rate).over(_month_order().rowsBetween(-(months - 1), 0))
    return m.select(
        MONTH,
        "total",
        "breached",
        round_ratio("breached", "total", digits=1, factor=100).alias("breach_rate_pct"),
        F.round(rolling, 1).alias("rolling_3m_breach_pct"),
    ).orderBy(MONTH)


def monthly_trend(clean_export: DataFrame, months: int = 3) -> DataFrame:
    """The exported monthly trend of the export preset (ties to even on exact values)."""
    m = monthly_aggregates(clean_export, "resolution_hrs_calc", count_col="incident_id", mode="half_even")
    w = _month_order()
    m = m.withColumns(
        {
            "avg_resolution_hrs": F.col("_avg_hours"),
            "breach_rate_pct": round_ratio("breached", "total", digits=1, factor=100, mode="half_even"),
        }
    )
    prev_total = F.lag("total").over(w)
    frame = w.rowsBetween(-(months - 1), 0)
    rate_t = tenths("breach_rate_pct")
    rolling = round_ratio(F.sum(rate_t).over(frame), F.count(rate_t).over(frame) * 10, digits=1, mode="half_even")
    return m.select(
        MONTH,
        F.col("total").alias("total_incidents"),
        "active_users",
        F.col("breached").alias("sla_breached_count"),
        "avg_resolution_hrs",
        "breach_rate_pct",
        round_ratio(F.col("total") - prev_total, prev_total, digits=1, factor=100, mode="half_even").alias(
            "mom_incident_change_pct"
        ),
        rolling.alias("rolling_3m_breach_pct"),
    ).orderBy(MONTH)


def recent_months(trend: DataFrame, n: int = 6) -> DataFrame:
    """The ``n`` latest months of the trend, oldest first."""
    last = trend.orderBy(F.col(MONTH).desc()).limit(n)
    return last.select(MONTH, "total_incidents", "breach_rate_pct", "avg_resolution_hrs").orderBy(MONTH)


def month_index(c: str = MONTH):
    """Months since year 0 for a ``yyyy-MM`` text, so calendar offsets are integer steps."""
    return F.substring(c, 1, 4).try_cast("int") * 12 + F.substring(c, 6, 2).try_cast("int")


def _value_months_ago(c: str, months: int):
    w = Window.orderBy(month_index()).rangeBetween(-months, -months)
    return F.first(c).over(w)


def yoy_change(trend: DataFrame) -> DataFrame:
    """Ticket change against the same calendar month a year earlier (never the 12th previous row)."""
    prior = _value_months_ago("total_incidents", 12)
    t = trend.select(MONTH, "total_incidents", prior.alias("prior_year_incidents"))
    pct = F.when(
        F.col("prior_year_incidents") != 0,
        F.lit(100.0) * (F.col("total_incidents") - F.col("prior_year_incidents")) / F.col("prior_year_incidents"),
    )
    return t.withColumn("yoy_change_pct", pct)


def yoy_breach_rate(trend: DataFrame) -> DataFrame:
    """Breach-rate change in percentage points against the same month a year earlier."""
    prior = _value_months_ago("breach_rate_pct", 12)
    t = trend.select(MONTH, "breach_rate_pct", prior.alias("prior_year_rate"))
    change = (tenths("breach_rate_pct") - tenths("prior_year_rate")).cast("double") / 10.0
    return t.withColumn("change_pp", change)


def monthly_trend_by_group(clean: DataFrame, group: str = "assignment_group") -> DataFrame:
    """Monthly volume, breaches, breach rate and mean hours per value of ``group`` (SQL preset)."""
    m = (
        clean.where(F.col(MONTH).isNotNull())
        .groupBy(group, MONTH)
        .agg(
            F.count(F.lit(1)).alias("total_incidents"),
            F.count_if(F.col("sla_breached") == "Yes").alias("sla_breached_count"),
            mean_of("calc_resolution_hrs").alias("avg_resolution_hrs"),
        )
    )
    return m.select(
        group,
        MONTH,
        "total_incidents",
        "sla_breached_count",
        round_ratio("sla_breached_count", "total_incidents", digits=1, factor=100).alias("breach_rate_pct"),
        "avg_resolution_hrs",
    )


def breach_rate_by_priority_month(clean: DataFrame) -> DataFrame:
    """Monthly breach rate per normalised priority label (SQL preset)."""
    m = (
        clean.where(F.col(MONTH).isNotNull())
        .groupBy("priority", MONTH)
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("sla_breached") == "Yes").alias("breached"))
    )
    return m.withColumn("breach_rate_pct", round_ratio("breached", "total", digits=1, factor=100))


def _finished() -> Column:
    return F.col("state").isin(list(DONE_STATES))


def resolution_sla_by_group_month(clean: DataFrame) -> DataFrame:
    """Breach rate of finished tickets per assignment group and month of opening (SQL preset)."""
    m = (
        clean.where(_finished() & F.col(MONTH).isNotNull())
        .groupBy("assignment_group", MONTH)
        .agg(F.count(F.lit(1)).alias("total_resolved"), F.count_if(F.col("sla_breached") == "Yes").alias("breaches"))
    )
    return m.withColumn("breach_rate_pct", round_ratio("breaches", "total_resolved", digits=1, factor=100))


def open_backlog_by_group(clean: DataFrame) -> DataFrame:
    """Tickets opened, resolved and still open at each month's end, per assignment group (SQL preset).

    A finished ticket without a resolve time, or with one before its open time,
    can't be placed; it only counts in ``unknown_end``.
    """
    placed = F.col("resolved_at") >= F.col("opened_at")
    lost = _finished() & ~F.coalesce(placed, F.lit(False))
    ended = F.date_format(F.to_date("resolved_at"), "yyyy-MM")

    def event(month: Column, *counts: int) -> Column:
        names = ("opened", "resolved", "unknown_end")
        return F.struct(month.alias("month"), *(F.lit(n).alias(c) for c, n in zip(names, counts, strict=True)))

    start = F.col(MONTH)
    events = (
        F.when(lost, F.array(event(start, 0, 0, 1)))
        .when(_finished(), F.array(event(start, 1, 0, 0), event(ended, 0, 1, 0)))
        .otherwise(F.array(event(start, 1, 0, 0)))
    )
    counted = (
        clean.where(F.col("opened_at").isNotNull())
        .select("assignment_group", F.inline(events))
        .groupBy("assignment_group", "month")
        .agg(*(F.sum(c).alias(c) for c in ("opened", "resolved", "unknown_end")))
    )
    so_far = Window.partitionBy("assignment_group").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return counted.withColumn("backlog", F.sum(F.col("opened") - F.col("resolved")).over(so_far))


def user_lifecycle_by_month(clean: DataFrame) -> DataFrame:
    """Active users per month: new, retained from the month before, returning, and lost since then (SQL preset).

    Works on one row per user and active month, so a user's rows are bounded by the calendar.
    """
    active = clean.where(F.col("user_id").isNotNull() & F.col(MONTH).isNotNull()).select("user_id", MONTH).distinct()
    per_user = Window.partitionBy("user_id").orderBy(MONTH)
    following = F.date_format(F.add_months(F.to_date(F.concat(MONTH, F.lit("-01"))), 1), "yyyy-MM")
    moves = active.withColumn("_following", following).select(
        MONTH,
        "_following",
        F.lag("_following").over(per_user).alias("_expected"),
        F.lead(MONTH).over(per_user).alias("_next"),
    )
    kind = F.when(F.col("_expected").isNull(), "new").when(F.col("_expected") == F.col(MONTH), "retained").otherwise("returning")
    here = F.struct(F.col(MONTH), kind.alias("kind"))
    gone = F.struct(F.col("_following").alias(MONTH), F.lit("lost").alias("kind"))
    stays = F.col("_next").eqNullSafe(F.col("_following"))
    counts = (
        moves.select(F.inline(F.when(stays, F.array(here)).otherwise(F.array(here, gone))))
        .groupBy(MONTH)
        .agg(
            F.count_if(F.col("kind") != "lost").alias("active_users"),
            *(F.count_if(F.col("kind") == k).alias(f"{k}_users") for k in ("new", "retained", "returning", "lost")),
        )
    )
    last = F.max(F.when(F.col("active_users") > 0, F.col(MONTH))).over(Window.partitionBy())
    return counts.withColumn("_last", last).where(F.col(MONTH) <= F.col("_last")).drop("_last")
