"""Change exports: file audits, keep-first merges and newest-record upserts.

The full export (``incident_raw``) is followed by daily change files
(``incident_delta``).  Two ways of combining them are supported:

* keep-first: a ticket's first-arriving record is kept, as in the batch
  cleaning (``merge_keep_first``);
* current state: a ticket's newest exported record is kept; full-export rows
  count as older than every change row, and a late row never replaces a newer
  one (``merge_newest``).

Both merges are idempotent and order-insensitive (a minimum or maximum over a
total order), so re-applying a file changes nothing and the way arrivals are
cut into batches never affects the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.text import is_blank, trim_spaces
from cohortlens.functions.vocab import RAW_COLUMNS, TICKET_TEXT_COLUMNS
from cohortlens.operators.cleaning import keep_first

CURRENT_STATE_COLUMNS: tuple[str, ...] = RAW_COLUMNS + ("exported_at", "export_batch")
MERGED_COLUMNS: tuple[str, ...] = RAW_COLUMNS + ("source",)


def newest_first() -> tuple[Column, ...]:
    """Exported later wins; full-export rows (no export time) lose; then later arrival."""
    return (F.col("exported_at").desc_nulls_last(), F.col("ingest_seq").desc())


def raw_as_current_state(raw: DataFrame) -> DataFrame:
    """Full-export rows in current-state layout (no export time or batch)."""
    return raw.select(
        *RAW_COLUMNS,
        F.lit(None).cast("timestamp_ntz").alias("exported_at"),
        F.lit(None).cast("string").alias("export_batch"),
    )


def delta_as_current_state(delta: DataFrame) -> DataFrame:
    return delta.select(*CURRENT_STATE_COLUMNS)


def merge_newest(*parts: DataFrame) -> DataFrame:
    """The newest record of every non-blank ticket id over all ``parts``."""
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    rows = rows.where(~is_blank("incident_id"))
    return keep_first(rows, "incident_id", newest_first()).select(*CURRENT_STATE_COLUMNS)


def ticket_current_state_upsert(raw: DataFrame, delta: DataFrame) -> DataFrame:
    """Current record of every ticket from the full export and all change exports."""
    return merge_newest(raw_as_current_state(raw), delta_as_current_state(delta))


def tag_source(df: DataFrame, source: str) -> DataFrame:
    return df.select(*RAW_COLUMNS, F.lit(source).alias("source"))


def merge_keep_first(*parts: DataFrame) -> DataFrame:
    """The first-arriving record of every non-blank ticket id over all ``parts``."""
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    rows = rows.where(~is_blank("incident_id"))
    return keep_first(rows, "incident_id").select(*MERGED_COLUMNS)


def incremental_clean_merge(raw: DataFrame, delta: DataFrame) -> DataFrame:
    """Keep-first tickets over the full export followed by all change exports."""
    return merge_keep_first(tag_source(raw, "raw"), tag_source(delta, "delta"))


def batch_arrival_order(delta: DataFrame) -> DataFrame:
    """Export batches with their first arrival, earliest first (one row per file)."""
    return delta.groupBy("export_batch").agg(F.min("ingest_seq").alias("first_seq")).orderBy("first_seq")


def export_batch_audit(delta: DataFrame) -> DataFrame:
    """Per change file: rows, distinct ids, blank ids, verbatim repeats and late rows.

    A row is late when it arrived after the first row of some batch with a later
    name.  The per-batch first arrivals are one row per file, so the suffix
    minimum over them is a window over a tiny table that is then joined back.
    """
    firsts = delta.groupBy("export_batch").agg(F.min("ingest_seq").alias("_first"))
    later = Window.orderBy("export_batch").rowsBetween(1, Window.unboundedFollowing)
    bounds = firsts.select("export_batch", F.min("_first").over(later).alias("_later_first"))
    tagged = delta.join(bounds, on="export_batch", how="left")
    stats = tagged.groupBy("export_batch").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("incident_id").alias("distinct_ids"),
        F.count_if(is_blank("incident_id")).alias("blank_ids"),
        F.count_if(F.col("ingest_seq") > F.col("_later_first")).alias("late_rows"),
        F.min("exported_at").alias("first_exported_at"),
        F.max("exported_at").alias("last_exported_at"),
    )
    content = ["export_batch", "exported_at", *TICKET_TEXT_COLUMNS]
    distinct_rows = delta.select(*content).distinct().groupBy("export_batch").agg(F.count(F.lit(1)).alias("_distinct_rows"))
    out = stats.join(distinct_rows, on="export_batch", how="inner")
    return out.select(
        "export_batch",
        "rows",
        "distinct_ids",
        "blank_ids",
        (F.col("rows") - F.col("_distinct_rows")).alias("repeated_rows"),
        "late_rows",
        "first_exported_at",
        "last_exported_at",
    )


def without_withdrawn(state: DataFrame, notices: DataFrame) -> DataFrame:
    """Current tickets without those withdrawn at or after their last export.

    Ids are compared without leading and trailing spaces; blank notices match
    nothing.  Only a ticket's last notice matters, so repeated and late notices
    change nothing, and a ticket that is exported again later stays.
    """
    last = (
        notices.where(~is_blank("incident_id"))
        .groupBy(trim_spaces("incident_id").alias("_ticket"))
        .agg(F.max("withdrawn_at").alias("_withdrawn_at"))
    )
    gone = F.col("exported_at").isNull() | (F.col("_withdrawn_at") >= F.col("exported_at"))
    return state.join(last, (trim_spaces("incident_id") == F.col("_ticket")) & gone, "left_anti")


def as_tickets(state: DataFrame) -> DataFrame:
    """Current-state rows in the layout of a table that also holds withdrawal marks."""
    return state.select(*CURRENT_STATE_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("withdrawn_at"))


def as_marks(notices: DataFrame) -> DataFrame:
    """Withdrawal notices as marks in a current-state table: the ticket's id and the time, all else NULL."""
    return _marks(notices.where(~is_blank("incident_id")).select(trim_spaces("incident_id").alias("incident_id"), "withdrawn_at"))


def _marks(marks: DataFrame) -> DataFrame:
    typed = {"ingest_seq": "bigint", "exported_at": "timestamp_ntz"}
    empty = {c: F.lit(None).cast(typed.get(c, "string")) for c in CURRENT_STATE_COLUMNS if c != "incident_id"}
    return marks.withColumns(empty).select(*CURRENT_STATE_COLUMNS, "withdrawn_at")


def merge_with_marks(rows: DataFrame) -> DataFrame:
    """The newest record of every ticket that its mark leaves, and the last mark of every withdrawn ticket.

    Like the other merges it may be applied again and in any order: a ticket that
    a mark removed could only have come back by a newer export, which the mark
    leaves too.
    """
    marks = rows.where(F.col("withdrawn_at").isNotNull()).groupBy("incident_id").agg(F.max("withdrawn_at").alias("withdrawn_at"))
    tickets = merge_newest(rows.where(F.col("withdrawn_at").isNull()).drop("withdrawn_at"))
    return as_tickets(without_withdrawn(tickets, marks)).unionByName(_marks(marks))


def tickets_without_marks(table: DataFrame) -> DataFrame:
    """The tickets of a merged table with marks."""
    return table.where(F.col("withdrawn_at").isNull()).select(*CURRENT_STATE_COLUMNS)
