"""Resolution quality per cohort: counts, hours and breach rates of finished tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.numbers import mean_of, round_ratio, round_value, to_units
from cohortlens.functions.times import seconds_between
from cohortlens.functions.vocab import DONE_STATES


def _quality(tickets: DataFrame, hours: str, count_col: str | None, mode: str) -> DataFrame:
    total = F.count(F.lit(1)) if count_col is None else F.count(count_col)
    return tickets.groupBy("cohort_month").agg(
        total.alias("_total"),
        mean_of(hours, mode=mode).alias("_avg"),
        F.min(hours).alias("_min"),
        F.max(hours).alias("_max"),
        F.count_if(F.col("sla_breached") == "Yes").alias("_breaches"),
    ).select(
        "cohort_month",
        F.col("_total"),
        F.col("_avg"),
        round_value("_min", 1, mode=mode).alias("min_hrs"),
        round_value("_max", 1, mode=mode).alias("max_hrs"),
        F.col("_breaches"),
        round_ratio("_breaches", "_total", digits=1, factor=100, mode=mode).alias("breach_rate_pct"),
    )


def resolution_quality_sql(clean: DataFrame) -> DataFrame:
    """Finished tickets with a duration, per cohort (NULL cohort one group); ties away from zero."""
    done = clean.where(F.col("state").isin(list(DONE_STATES)) & F.col("calc_resolution_hrs").isNotNull())
    q = _quality(done, "calc_resolution_hrs", None, "half_up")
    return q.select(
        "cohort_month",
        F.col("_total").alias("total_resolved"),
        F.col("_avg").alias("avg_resolution_hrs"),
        "min_hrs",
        "max_hrs",
        F.col("_breaches").alias("breaches"),
        "breach_rate_pct",
    ).orderBy("cohort_month")


def resolution_quality_export(clean_export: DataFrame) -> DataFrame:
    """Finished tickets with strict elapsed hours, per non-NULL cohort; ties to even."""
    done = clean_export.where(
        F.col("state").isin(list(DONE_STATES))
        & F.col("resolution_hrs_calc").isNotNull()
        & F.col("cohort_month").isNotNull()
    )
    q = _quality(done, "resolution_hrs_calc", "incident_id", "half_even")
    return q.select(
        "cohort_month",
        F.col("_total").alias("total_resolved"),
        F.col("_avg").alias("avg_hrs"),
        "min_hrs",
        "max_hrs",
        F.col("_breaches").alias("sla_breaches"),
        "breach_rate_pct",
    ).orderBy("cohort_month")


def top_breach_cohorts(quality: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` cohorts with the highest breach rate; the earlier cohort wins ties."""
    rated = quality.where(F.col("breach_rate_pct").isNotNull())
    return rated.orderBy(F.col("breach_rate_pct").desc(), F.col("cohort_month").asc()).limit(n).select(
        "cohort_month", "breach_rate_pct", "avg_hrs"
    )


def negative_duration_report(clean: DataFrame) -> DataFrame:
    """Per cohort, finished tickets whose computed duration is negative (SQL preset)."""
    done = clean.where(F.col("state").isin(list(DONE_STATES)) & F.col("calc_resolution_hrs").isNotNull())
    agg = done.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("with_hours"),
        F.count_if(F.col("calc_resolution_hrs") < 0).alias("negative"),
        F.min("calc_resolution_hrs").alias("min_hrs"),
    )
    return agg.select(
        "cohort_month",
        "with_hours",
        "negative",
        round_ratio("negative", "with_hours", digits=1, factor=100).alias("negative_pct"),
        "min_hrs",
    )


def reported_vs_computed_hours(clean: DataFrame) -> DataFrame:
    """Per assignment group, how often reported hours agree with hours computed from the times."""
    both = clean.where(
        F.col("opened_at").isNotNull() & F.col("resolved_at").isNotNull() & F.col("resolution_hrs").isNotNull()
    )
    calc_1dp = round_value("calc_resolution_hrs", 1, mode="half_up")
    diff_units = F.abs(to_units("calc_resolution_hrs") - to_units("resolution_hrs"))
    agg = both.groupBy("assignment_group").agg(
        F.count(F.lit(1)).alias("compared"),
        F.count_if(F.col("resolution_hrs") == calc_1dp).alias("agreeing"),
        F.sum(diff_units).alias("_u"),
        F.count(diff_units).alias("_n"),
        F.avg(F.abs(F.col("calc_resolution_hrs") - F.col("resolution_hrs"))).alias("_mean"),
    )
    exact = F.col("_u").cast("double") / (F.col("compared") * 1_000_000.0)
    mean_abs = F.when(F.col("_n") == F.col("compared"), exact).otherwise(F.col("_mean"))
    return agg.select("assignment_group", "compared", "agreeing", mean_abs.alias("mean_abs_diff_hrs"))


def reopen_rate_by_cohort(clean: DataFrame) -> DataFrame:
    """Per cohort, how many tickets were reopened at least once and the mean reopen count (SQL preset).

    Groups are exact cohort texts, NULL one group.  The rate is rounded to one
    decimal and the mean to two, both ties away from zero on exact values.
    """
    agg = clean.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("reopen_count") >= 1).alias("reopened"),
        F.sum("reopen_count").alias("_reopens"),
    )
    return agg.select(
        "cohort_month",
        "tickets",
        "reopened",
        round_ratio("reopened", "tickets", digits=1, factor=100).alias("reopen_rate_pct"),
        round_ratio("_reopens", "tickets", digits=2).alias("avg_reopen_count"),
    )


def resolution_hours_percentiles(clean: DataFrame) -> DataFrame:
    """Hours that half, 90 % and 95 % of finished tickets stay within, per priority and month (SQL preset).

    Each is an actual ticket's hours.  Tickets are counted per value first, so
    the ordered step sees each different value once, however many tickets have it.
    """
    group, hours = ["priority", "incident_month"], "calc_resolution_hrs"
    done = clean.where(F.col("state").isin(list(DONE_STATES)) & F.col(hours).isNotNull() & F.col("incident_month").isNotNull())
    values = done.groupBy(*group, hours).agg(F.count(F.lit(1)).alias("_n"))
    ranked = values.select(
        *group,
        hours,
        F.sum("_n").over(Window.partitionBy(*group)).alias("_total"),
        F.sum("_n").over(Window.partitionBy(*group).orderBy(hours).rowsBetween(Window.unboundedPreceding, 0)).alias("_within"),
    )
    return ranked.groupBy(*group).agg(
        F.max("_total").alias("total_resolved"),
        *(F.min(F.when(F.col("_within") * 100 >= F.col("_total") * p, F.col(hours))).alias(f"p{p}_hrs") for p in (50, 90, 95)),
    )


WEEK = 7 * 24 * 3600


def repeat_contact_rate(clean: DataFrame) -> DataFrame:
    """Share of fixed tickets whose caller was back with the same category within a week (SQL preset).

    Time is cut into weeks.  The week after a fix lies in the fix's own week and
    the next one, so a caller was back if the last ticket opened in the own week
    is later than the fix, or the first one of the next week is early enough.
    Two times per caller, category and week are all that the tickets are compared with.
    """
    epoch, person = F.lit("1970-01-01").cast("timestamp_ntz"), ["user_id", "category"]
    opened, fixed = seconds_between(epoch, "opened_at"), seconds_between(epoch, "resolved_at")
    weeks = (
        clean.where(F.col("user_id").isNotNull() & F.col("opened_at").isNotNull())
        .select(*person, opened.alias("_opened"))
        .groupBy(*person, F.floor(F.col("_opened") / WEEK).alias("_week"))
        .agg(F.min("_opened").alias("_first"), F.max("_opened").alias("_last"))
    )
    own = weeks.select(*person, "_week", "_last")
    following = weeks.select(*person, (F.col("_week") - 1).alias("_week"), "_first")
    done = clean.where(F.col("state").isin(list(DONE_STATES)) & F.col("user_id").isNotNull() & (F.col("resolved_at") >= F.col("opened_at")))
    done = done.select(*person, "assignment_group", "incident_month", fixed.alias("_fixed")).withColumn("_week", F.floor(F.col("_fixed") / WEEK))
    met = done.join(own, [*person, "_week"], "left").join(following, [*person, "_week"], "left")
    back = F.coalesce(F.col("_last") > F.col("_fixed"), F.lit(False)) | F.coalesce(F.col("_first") <= F.col("_fixed") + WEEK, F.lit(False))
    counted = met.groupBy("assignment_group", "incident_month").agg(
        F.count(F.lit(1)).alias("fixed_tickets"), F.count_if(back).alias("repeated_tickets")
    )
    return counted.withColumn("repeat_rate_pct", round_ratio("repeated_tickets", "fixed_tickets", digits=1, factor=100))


def open_share_by_hours(clean: DataFrame) -> DataFrame:
    """Share of tickets still open after so many hours, per priority (SQL preset).

    Unfinished tickets count for as long as they were seen open, up to the latest
    open time of all (the Kaplan-Meier estimate).  Tickets are counted per whole
    hour first, so the ordered steps see a row per hour, however many tickets there are.
    """
    done, opened = F.col("state").isin(list(DONE_STATES)), F.col("opened_at")
    tickets = clean.where(opened.isNotNull())
    seen = tickets.agg(F.max("opened_at")).scalar()
    lasted = F.when(done, F.coalesce("calc_resolution_hrs", "resolution_hrs")).otherwise(seconds_between(opened, seen) / 3600)
    timed = tickets.select("priority", done.alias("_done"), lasted.alias("_lasted")).where("_lasted >= 0")
    hours = timed.groupBy("priority", F.floor("_lasted").cast("double").alias("hours")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("_done").alias("finished")
    )
    longest_first = Window.partitionBy("priority").orderBy(F.col("hours").desc())
    shares = hours.withColumn("at_risk", F.sum("_n").over(longest_first)).where("finished > 0")
    so_far = Window.partitionBy("priority").orderBy("hours").rowsBetween(Window.unboundedPreceding, 0)
    share = F.product(1 - F.col("finished") / F.col("at_risk")).over(so_far)
    return shares.select("priority", "hours", "at_risk", "finished", share.alias("open_share"))
