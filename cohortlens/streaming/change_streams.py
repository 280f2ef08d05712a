"""Structured Streaming over the change exports.

The change exports are read as a file stream.  Every micro-batch is merged
into a versioned table (see ``cohortlens.plans.state``) inside
``foreachBatch``; Spark's checkpoint records which files each micro-batch
read, and the table's commit records name the micro-batch each version
applied.  A micro-batch that Spark replays after a restart is recognised and
skipped, so nothing is lost or counted twice.  Both merges are minimum or
maximum selections, so how the stream is cut into micro-batches never changes
the final table, and late rows are applied but never replace a newer record.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import changes, cleaning
from cohortlens.operators.cleaning import keep_first
from cohortlens.plans.state import VersionedTable
from cohortlens.sources.tables import INCIDENT_DELTA_SCHEMA


def stream_source_path(path: str) -> str:
    """A file stream watches a folder or a glob; a single dataset file becomes a one-name glob."""
    if path.endswith(".parquet"):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return f"{folder}/{{{name}}}"
    return path


def change_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change exports under ``path`` (a folder of files, or one dataset) as a stream of rows."""
    reader = spark.readStream.schema(INCIDENT_DELTA_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_source_path(path))


def _epoch_tag(epoch_id: int) -> str:
    return f"epoch-{epoch_id:08d}"


def _run(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> None:
    query = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def stream_current_state(
    spark: SparkSession,
    raw: DataFrame,
    delta_path: str,
    root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the current record of every ticket while change exports stream in.

    The table is seeded from the full export; each micro-batch is upserted
    (newest export wins, ties to the later arrival).  Returns the final table.
    """
    table = VersionedTable(spark, f"{root}/current_state", merge=changes.merge_newest)
    if table.latest() is None:
        table.start(changes.raw_as_current_state(raw))

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        tag = _epoch_tag(epoch_id)
        if tag in table.applied_batches():
            return
        table.append(changes.merge_newest(changes.delta_as_current_state(batch)), [tag])

    _run(change_stream(spark, delta_path, max_files_per_trigger), f"{root}/_checkpoint", upsert)
    return table.read()


@dataclass(frozen=True)
class KeptAggregate:
    """An aggregate over keep-first tickets that can be updated by signed changes.

    ``keys`` group the result; ``where`` selects the tickets that count;
    ``columns`` are the result columns kept.  Per (keys, user) the state holds
    ticket and breach counts; a key's result is the sum of its counts and the
    number of distinct non-NULL users with tickets.
    """

    keys: tuple[str, ...]
    where: Callable[[], Column]
    columns: tuple[str, ...]

    def pair_counts(self, clean: DataFrame, sign: Column) -> DataFrame:
        """Signed (keys, user) ticket and breach counts of cleaned tickets."""
        return (
            clean.where(self.where())
            .withColumn("_sign", sign)
            .groupBy(*self.keys, "user_id")
            .agg(
                F.sum("_sign").alias("tickets"),
                F.sum(F.when(F.col("sla_breached") == "Yes", F.col("_sign")).otherwise(F.lit(0))).alias("breached"),
            )
        )

    def merge_pairs(self, pairs: DataFrame) -> DataFrame:
        merged = pairs.groupBy(*self.keys, "user_id").agg(
            F.sum("tickets").alias("tickets"), F.sum("breached").alias("breached")
        )
        return merged.where(F.col("tickets") != 0)

    def results(self, pairs: DataFrame) -> DataFrame:
        """The aggregate per key from (keys, user) counts."""
        agg = pairs.groupBy(*self.keys).agg(
            F.sum("tickets").alias("total_incidents"),
            F.count_if(F.col("user_id").isNotNull() & (F.col("tickets") > 0)).alias("active_users"),
            F.sum("breached").alias("sla_breached_count"),
        )
        return agg.where(F.col("total_incidents") > 0).select(*self.keys, *self.columns)


MONTHLY_VOLUME = KeptAggregate(
    keys=("incident_month",),
    where=lambda: F.col("incident_month").isNotNull(),
    columns=("total_incidents", "active_users", "sla_breached_count"),
)

COHORT_ACTIVITY = KeptAggregate(
    keys=("cohort_month", "months_since_onboard"),
    where=lambda: F.col("cohort_month").isNotNull() & (F.col("months_since_onboard") >= 0),
    columns=("active_users",),
)


def monthly_volume(clean: DataFrame) -> DataFrame:
    """Tickets, distinct users and breaches per ticket month (batch form)."""
    return (
        clean.where(F.col("incident_month").isNotNull())
        .groupBy("incident_month")
        .agg(
            F.count(F.lit(1)).alias("total_incidents"),
            F.count_distinct("user_id").alias("active_users"),
            F.count_if(F.col("sla_breached") == "Yes").alias("sla_breached_count"),
        )
    )


def cohort_activity(clean: DataFrame) -> DataFrame:
    """Distinct active users per (cohort, age) for ages 0 and up (batch form)."""
    return (
        clean.where(F.col("cohort_month").isNotNull() & (F.col("months_since_onboard") >= 0))
        .groupBy("cohort_month", "months_since_onboard")
        .agg(F.count_distinct("user_id").alias("active_users"))
    )


#: Texts of a ticket that no aggregate reads.
FREE_TEXTS = ("short_description", "close_notes")


def _without_texts(tickets: DataFrame) -> DataFrame:
    """The same tickets with their free texts left empty, which are most of a ticket's length."""
    return tickets.withColumns({c: F.lit(None).cast("string") for c in FREE_TEXTS})


def _latest_per_key(keys: tuple[str, ...]) -> Callable[[DataFrame], DataFrame]:
    def merge(df: DataFrame) -> DataFrame:
        return keep_first(df, list(keys), (F.col("_epoch").desc(),))

    return merge


def stream_keep_first_aggregate(
    spark: SparkSession,
    raw: DataFrame,
    delta_path: str,
    root: str,
    spec: KeptAggregate,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """An aggregate over keep-first tickets, updated incrementally as change exports stream in.

    Per micro-batch: the batch's earliest arrival per ticket is compared with
    the stored ticket (read for those ids only); winners replace or add
    tickets, and the replaced tickets are subtracted.  These signed changes are
    written first, then applied to the kept tickets, to the (keys, user)
    counts, and to the result rows of the keys they touch; each of the three
    records the micro-batch it applied, so a replay after a stop skips what
    was done.  Free texts are not stored, as no aggregate reads them.  The updated result rows of each micro-batch are also written
    under ``updates/epoch=<n>``.  Returns the final aggregate.
    """
    # both are read for the tickets or keys of a micro-batch, so they are stored by a hash of these
    kept = VersionedTable(spark, f"{root}/kept", merge=changes.merge_keep_first, hash_by=["incident_id"])
    pairs = VersionedTable(spark, f"{root}/pair_counts", merge=spec.merge_pairs, hash_by=spec.keys)
    result = VersionedTable(spark, f"{root}/aggregate", merge=_latest_per_key(spec.keys))
    if kept.latest() is None:
        kept.commit(changes.tag_source(cleaning.dedup_keep_first(_without_texts(raw)), "raw"), 0, [])
    if pairs.latest() is None:
        pairs.commit(spec.pair_counts(cleaning.clean_kept_sql(kept.read()), F.lit(1)), 0, [])
    if result.latest() is None:
        result.commit(spec.results(pairs.read()).withColumn("_epoch", F.lit(-1)), 0, [])

    def update(batch: DataFrame, epoch_id: int) -> None:
        tag = _epoch_tag(epoch_id)
        changes_path = f"{root}/changes/epoch={epoch_id}"
        if tag not in kept.applied_batches():
            candidates = changes.merge_keep_first(changes.tag_source(_without_texts(batch), "delta"))
            stored = kept.read(keys=candidates).join(candidates.select("incident_id"), on="incident_id", how="left_semi")
            best = candidates.join(
                stored.select("incident_id", F.col("ingest_seq").alias("_stored_seq")), on="incident_id", how="left"
            )
            winners = best.where(F.col("_stored_seq").isNull() | (F.col("ingest_seq") < F.col("_stored_seq"))).drop(
                "_stored_seq"
            )
            replaced = stored.join(winners.select("incident_id"), on="incident_id", how="left_semi")
            signed = winners.withColumn("_sign", F.lit(1)).unionByName(replaced.withColumn("_sign", F.lit(-1)))
            signed.write.mode("overwrite").parquet(changes_path)
            kept.append(spark.read.parquet(changes_path).where(F.col("_sign") == 1).drop("_sign"), [tag])
        if tag not in pairs.applied_batches():
            signed = spark.read.parquet(changes_path)
            cleaned = cleaning.clean_rows_sql(signed).join(
                signed.select("ingest_seq", "_sign"), on="ingest_seq", how="inner"
            )
            pairs.append(spec.pair_counts(cleaned, F.col("_sign")), [tag])
        if tag not in result.applied_batches():
            touched = spark.read.parquet(changes_path)
            touched_keys = (
                cleaning.clean_rows_sql(touched).where(spec.where()).select(*spec.keys).distinct()
            )
            current = pairs.read(keys=touched_keys).join(touched_keys, on=list(spec.keys), how="left_semi")
            fresh = spec.results(current)
            # Keys whose tickets all moved away are written as empty rows so they drop out.
            emptied = touched_keys.join(fresh.select(*spec.keys), on=list(spec.keys), how="left_anti")
            blank = emptied.select(*spec.keys, *(F.lit(None).cast("bigint").alias(c) for c in spec.columns))
            rows = fresh.unionByName(blank).withColumn("_epoch", F.lit(epoch_id))
            updates = f"{root}/updates/epoch={epoch_id}"
            rows.write.mode("overwrite").parquet(updates)
            result.append(spark.read.parquet(updates), [tag])

    _run(change_stream(spark, delta_path, max_files_per_trigger), f"{root}/_checkpoint", update)
    final = result.read()
    return final.where(F.col(spec.columns[0]).isNotNull()).select(*spec.keys, *spec.columns)


def stream_monthly_volume(spark: SparkSession, raw: DataFrame, delta_path: str, root: str, **kw) -> DataFrame:
    return stream_keep_first_aggregate(spark, raw, delta_path, root, MONTHLY_VOLUME, **kw)


def stream_cohort_activity(spark: SparkSession, raw: DataFrame, delta_path: str, root: str, **kw) -> DataFrame:
    return stream_keep_first_aggregate(spark, raw, delta_path, root, COHORT_ACTIVITY, **kw)
