"""The history of every ticket: which state, priority and group it had when.

The full export and the change exports hold a ticket's record at several times.
Runs of records with equal labels make one version, valid from its first record
until the next version begins.  From the same records follows what a report of
any earlier day has shown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.text import is_blank, trim_spaces
from cohortlens.operators.changes import newest_first
from cohortlens.operators.cleaning import (
    drop_blank_ids,
    keep_first,
    sql_derived_time_columns,
    sql_label_columns,
    sql_parsed_time_columns,
)

TRACKED: tuple[str, ...] = ("state", "priority", "assignment_group")


def ticket_records(raw: DataFrame, delta: DataFrame) -> DataFrame:
    """The tracked labels of every ticket at every export time; the full export's time is NULL and comes first.

    Of records with one time, the last to arrive counts.  A file delivered twice
    thus changes nothing, and an id that stands for very many records (a null
    token, say) is cut to one per time before it is shuffled.
    """
    labels = sql_label_columns()

    def part(rows: DataFrame, time) -> DataFrame:
        return drop_blank_ids(rows).select("incident_id", time.alias("at"), "ingest_seq", *(labels[c].alias(c) for c in TRACKED))

    records = part(raw, F.lit(None).cast("timestamp_ntz")).unionByName(part(delta, F.col("exported_at")))
    return keep_first(records, ["incident_id", "at"], (F.col("ingest_seq").desc(),))


def ticket_history(raw: DataFrame, delta: DataFrame) -> DataFrame:
    """One row per version of a ticket, numbered from 1, with the time it began and ended.

    Records take their place by export time, so a late row can split or move
    versions, but arrives in the same history whenever it is delivered.
    """
    in_time = Window.partitionBy("incident_id").orderBy(F.col("at").asc_nulls_first())
    tracked = F.struct(*TRACKED)
    before = F.lag(tracked).over(in_time)
    starts = ticket_records(raw, delta).withColumn("_same", tracked.eqNullSafe(before)).where(~F.col("_same"))
    return starts.select(
        "incident_id",
        F.row_number().over(in_time).alias("version"),
        *TRACKED,
        F.col("at").alias("valid_from"),
        F.lead("at").over(in_time).alias("valid_to"),
    )


def _daily_records(raw: DataFrame, delta: DataFrame) -> DataFrame:
    """The record of every ticket that counts at the end of each day it was exported on; the full export has no day."""

    def part(rows: DataFrame, time) -> DataFrame:
        return drop_blank_ids(rows).select(
            "incident_id",
            time.alias("exported_at"),
            "ingest_seq",
            "user_id",
            sql_label_columns()["sla_breached"].alias("sla_breached"),
            sql_parsed_time_columns()["opened_at"].alias("opened_at"),
        )

    exported = delta.where(F.col("exported_at").isNotNull())
    records = part(raw, F.lit(None).cast("timestamp_ntz")).unionByName(part(exported, F.col("exported_at")))
    dated = records.withColumn("day", F.to_date("exported_at")).withColumn("month", sql_derived_time_columns()["incident_month"])
    return keep_first(dated, ["incident_id", "day"], newest_first())


def ticket_periods(raw: DataFrame, delta: DataFrame, notices: DataFrame) -> DataFrame:
    """The days on which each record was a ticket's current one: from ``day`` to the day before ``until``.

    A record ends with the ticket's next one or with the first withdrawal that is
    not older than the record.  A NULL ``until`` means it never ended.
    """
    records = _daily_records(raw, delta).withColumns({"_ticket": trim_spaces("incident_id"), "_at": F.col("exported_at")})
    last_of_day = (
        notices.where(~is_blank("incident_id"))
        .groupBy(trim_spaces("incident_id").alias("_ticket"), F.to_date("withdrawn_at").alias("_gone"))
        .agg(F.max("withdrawn_at").alias("_at"))
    )
    both = records.unionByName(last_of_day, allowMissingColumns=True)
    backwards = Window.partitionBy("_ticket").orderBy(F.col("_at").desc_nulls_last(), F.col("_gone").desc_nulls_last())
    gone = F.last("_gone", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0))
    marked = both.withColumn("_withdrawn", gone).where(F.col("incident_id").isNotNull())
    following = F.lead("day").over(Window.partitionBy("_ticket", "incident_id").orderBy(F.col("day").asc_nulls_first()))
    periods = marked.withColumn("until", F.least(following, "_withdrawn"))
    return periods.where(F.coalesce(F.col("until") > F.col("day"), F.lit(True)))


def published_trend_history(raw: DataFrame, delta: DataFrame, notices: DataFrame) -> DataFrame:
    """Monthly tickets, users and breaches as known at the end of every day with exports or withdrawals.

    The day NULL stands for the full export alone.  Every record adds to its month
    on one day and is taken off on another; running sums of these changes give the
    figures of all days without computing any day anew.  A user counts while at
    least one ticket of theirs does.
    """
    steps = F.array(
        F.struct(F.col("day").alias("as_of_day"), F.lit(1).alias("n")), F.struct(F.col("until").alias("as_of_day"), F.lit(-1).alias("n"))
    )
    changes = (
        ticket_periods(raw, delta, notices)
        .where(F.col("month").isNotNull())
        .select("month", "user_id", (F.col("sla_breached") == "Yes").alias("breached"), F.inline(steps))
        .where((F.col("n") == 1) | F.col("as_of_day").isNotNull())
    )
    by_user = changes.groupBy("month", "user_id", "as_of_day").agg(
        F.sum("n").alias("tickets"), F.sum(F.when(F.col("breached"), F.col("n")).otherwise(0)).alias("breaches")
    )
    in_time = Window.orderBy(F.col("as_of_day").asc_nulls_first())
    held = F.sum("tickets").over(in_time.partitionBy("month", "user_id"))
    users = (held > 0).cast("int") - (held - F.col("tickets") > 0).cast("int")
    by_month = (
        by_user.withColumn("users", F.when(F.col("user_id").isNotNull(), users).otherwise(0))
        .groupBy("month", "as_of_day")
        .agg(*(F.sum(c).alias(c) for c in ("tickets", "users", "breaches")))
    )
    # The calendar: one row per day, numbered, so that figures can be carried on to days without changes.
    days = delta.select(F.to_date("exported_at").alias("as_of_day")).union(notices.select(F.to_date("withdrawn_at")))
    days = days.where(F.col("as_of_day").isNotNull()).union(raw.sparkSession.range(1).select(F.lit(None).cast("date"))).distinct()
    days = days.select("as_of_day", F.row_number().over(in_time).alias("number"), F.count(F.lit(1)).over(Window.partitionBy()).alias("last"))
    numbered = by_month.join(days.withColumnRenamed("as_of_day", "_day"), F.col("as_of_day").eqNullSafe(F.col("_day")))
    by_number = Window.partitionBy("month").orderBy("number")
    known = numbered.select(
        F.col("month").alias("incident_month"),
        *(F.sum(c).over(by_number).alias(c) for c in ("tickets", "users", "breaches")),
        F.sequence("number", F.coalesce(F.lead("number").over(by_number) - 1, F.col("last").cast("int"))).alias("numbers"),
    ).where(F.col("tickets") > 0)
    carried = known.withColumn("number", F.explode("numbers")).join(days, "number")
    return carried.select(
        "as_of_day",
        "incident_month",
        F.col("tickets").alias("total_incidents"),
        F.col("users").alias("active_users"),
        F.col("breaches").alias("sla_breached_count"),
    )
