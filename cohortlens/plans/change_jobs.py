"""Batch jobs that apply the daily change exports to a stored ticket table.

The jobs process the export files in arrival order (first ``ingest_seq`` of
each file), apply each file once, and commit it atomically as a new version of
the stored table.  A restart reads the commit records and resumes with the
first file not yet applied.  Because the merges are order-insensitive, the
final table equals the one-shot merge over all files, whatever the batching.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import changes
from cohortlens.plans.state import VersionedTable

NOTICES = "notices up to "


def pending_batches(delta: DataFrame, applied: set[str]) -> list[str]:
    """Export files not yet applied, earliest arrival first.

    Only the list of file names (one row per export file) reaches the driver.
    """
    order = changes.batch_arrival_order(delta).select("export_batch").collect()
    return [r["export_batch"] for r in order if r["export_batch"] not in applied]


def _by_file(spark: SparkSession, delta: DataFrame, files: list[str], root: str) -> DataFrame:
    """The rows of the given export files, stored by file, so that applying one reads no other."""
    path = f"{root}/_pending/{uuid.uuid4().hex}"
    pending = delta.where(F.col("export_batch").isin(files)).hint("rebalance", F.col("export_batch"))
    pending.write.partitionBy("export_batch").parquet(path)
    return spark.read.schema(delta.schema).parquet(path)


def _apply_batches(
    table: VersionedTable,
    full: DataFrame,
    delta: DataFrame,
    prepare: Callable[[DataFrame], DataFrame],
    batches_per_commit: int,
) -> DataFrame:
    """Start the table with the full export once, then append each pending file's rows as one commit."""
    if table.latest() is None:
        table.start(full)
    todo = pending_batches(delta, table.applied_batches())
    if len(todo) > batches_per_commit:
        delta = _by_file(table.spark, delta, todo, table.root)
    for i in range(0, len(todo), batches_per_commit):
        group = todo[i : i + batches_per_commit]
        rows = delta.where(F.col("export_batch").isin(group))
        # No reduction before appending: reading merges the parts anyway.
        table.append(prepare(rows), group)
    return table.read()


def incremental_clean_merge_job(
    spark: SparkSession,
    raw: DataFrame,
    delta: DataFrame,
    root: str,
    batches_per_commit: int = 1,
) -> DataFrame:
    """Keep-first ticket table: the full export, then each change file once.

    The full export and each file's rows are committed as they are; reading keeps
    the earliest arrival per non-blank id over all of them.
    """
    table = VersionedTable(spark, root, merge=changes.merge_keep_first)
    return _apply_batches(
        table,
        changes.tag_source(raw, "raw"),
        delta,
        lambda rows: changes.tag_source(rows, "delta"),
        batches_per_commit,
    )


def ticket_current_state_job(
    spark: SparkSession,
    raw: DataFrame,
    delta: DataFrame,
    root: str,
    batches_per_commit: int = 1,
) -> DataFrame:
    """Current-state ticket table: newest exported record per ticket, upserted per file.

    A file's rows older than the stored record lose to it when the parts are
    merged, so a late row never overwrites a newer one.
    """
    table = VersionedTable(spark, root, merge=changes.merge_newest)
    return _apply_batches(
        table,
        changes.raw_as_current_state(raw),
        delta,
        changes.delta_as_current_state,
        batches_per_commit,
    )


def ticket_withdrawal_job(
    spark: SparkSession,
    raw: DataFrame,
    delta: DataFrame,
    notices: DataFrame,
    root: str,
    batches_per_commit: int = 1,
) -> DataFrame:
    """Current-state ticket table from which withdrawn tickets are removed.

    New notices are committed like an export file: as marks, one per withdrawn
    ticket.  Reading applies them, and the compaction that ends a run leaves the
    withdrawn tickets out of the stored table.  The marks stay, so an older record
    that arrives later can't bring a ticket back.  A restart goes on after the
    last file and the last notice applied.
    """
    table = VersionedTable(spark, root, merge=changes.merge_with_marks)
    _apply_batches(
        table,
        changes.as_tickets(changes.raw_as_current_state(raw)),
        delta,
        lambda rows: changes.as_tickets(changes.delta_as_current_state(rows)),
        batches_per_commit,
    )
    seen = [int(b.removeprefix(NOTICES)) for b in table.applied_batches() if b.startswith(NOTICES)]
    new = notices.where(F.col("notice_seq") > max(seen)) if seen else notices
    last = new.agg(F.max("notice_seq")).first()[0]
    if last is not None:
        new = new.where(F.col("notice_seq") <= last)  # those that arrive from here on are for the next run
        table.append(changes.as_marks(new), [f"{NOTICES}{last}"])
    table.compact()
    return changes.tickets_without_marks(table.read())
