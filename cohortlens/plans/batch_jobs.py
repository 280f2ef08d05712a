"""Whole batch jobs: clean-and-store, audit runs, analysis runs, the export run.

Each job writes its results under a folder it is given, replacing earlier
output, and returns a small DataFrame that reads the written results back
(row counts, verification rows), so what it reports is what was stored.
Intermediate data that several results reuse is written once as Parquet and
read back, which also cuts the lineage before the job fans out.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.text import is_blank
from cohortlens.functions.times import SQL_OPENED_LAYOUTS, parse_first
from cohortlens.functions.vocab import RAW_COLUMNS
from cohortlens.operators import (
    breach_risk,
    cleaning,
    compare,
    directory,
    measures,
    profiling,
    publishing,
    quality,
    retention,
    trends,
)
from cohortlens.operators.retention import age_columns
from cohortlens.operators.verify import verify_clean
from cohortlens.plans.state import VersionedTable
from cohortlens.sources.csv import read_typed_csv, typed_raw_from_text, write_csv, write_small_csv_files
from cohortlens.sources.tables import INCIDENT_RAW_SCHEMA

#: Code hosts refuse files from 25 MB on.
PUBLISHED_FILE_BYTES = 24_000_000

# ---------------------------------------------------------------------------
# helpers
# ---------------------------------------------------------------------------


def _stored(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and read it back afresh."""
    df.write.mode("overwrite").parquet(path)
    spark.catalog.refreshByPath(path)
    return spark.read.parquet(path)


def _counts(parts: Mapping[str, DataFrame], label: str) -> DataFrame:
    """(label, row_count) rows, one per named DataFrame; counted by Spark, not the driver."""
    rows = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(label), "row_count") for name, df in parts.items()]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def _one_row(parts: list[DataFrame], columns: list[tuple[str, str]]) -> DataFrame:
    """Combine one-row (or empty) results into one row without a join.

    Every part supplies some of ``columns``; the others are NULL.  A global
    maximum then keeps each column's single value.
    """
    padded = []
    for p in parts:
        padded.append(p.select(*(F.col(n) if n in p.columns else F.lit(None).cast(t).alias(n) for n, t in columns)))
    rows = padded[0]
    for p in padded[1:]:
        rows = rows.unionByName(p)
    return rows.agg(*(F.max(n).alias(n) for n, _ in columns))


# ---------------------------------------------------------------------------
# SQL preset: clean, store, verify
# ---------------------------------------------------------------------------


def clean_table(spark: SparkSession, table_path: str) -> VersionedTable:
    """The stored clean table.

    A new version is written in full before readers switch to it in one step, and
    earlier versions stay readable.  Versions are stored by ticket month, so
    month-bounded reads open only those folders.
    """
    return VersionedTable(spark, table_path, folders_by="incident_month")


def store_clean_sql(spark: SparkSession, raw: DataFrame, table_path: str) -> DataFrame:
    """Replace the clean table at ``table_path`` as a whole and return it as stored."""
    clean_table(spark, table_path).replace(cleaning.clean_incidents_sql(raw))
    return read_clean_sql(spark, table_path)


def read_clean_sql(spark: SparkSession, table_path: str, version: int | None = None) -> DataFrame:
    """The clean table at ``version`` (default: newest)."""
    return clean_table(spark, table_path).read(version).select(*cleaning.SQL_CLEAN_COLUMNS)


def release_clean_table(spark: SparkSession, tickets: DataFrame, table_path: str, release: str) -> int:
    """Publish the records of ``tickets``, one per id, as the clean table's next version and return its number.

    ``release`` names it: a rerun after a stop completes the release, and one
    after its end changes nothing.
    """
    table = clean_table(spark, table_path)
    if release not in table.applied_batches():
        table.replace(cleaning.clean_kept_sql(tickets), [release])
    return next(c.version for c in table.commits() if release in c.batches)


def released_changes(spark: SparkSession, table_path: str, version: int) -> DataFrame:
    """Every ticket that differs between a version of the clean table and the one before."""
    earlier, later = (read_clean_sql(spark, table_path, v) for v in (version - 1, version))
    return compare.changed_rows(earlier, later, "incident_id", [c for c in cleaning.SQL_CLEAN_COLUMNS if c != "incident_id"])


def clean_incidents_sql_job(spark: SparkSession, raw: DataFrame, table_path: str) -> tuple[DataFrame, DataFrame]:
    """The SQL-preset cleaning job: stored clean table and its verification row."""
    stored = store_clean_sql(spark, raw, table_path)
    return stored, verify_clean(stored)


# ---------------------------------------------------------------------------
# raw audits
# ---------------------------------------------------------------------------

RAW_AUDITS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "profile_duplicates": profiling.profile_duplicates,
    "profile_blanks": profiling.profile_blanks,
    "profile_priority_values": profiling.profile_priority_values,
    "profile_state_values": profiling.profile_state_values,
    "profile_cohorts": profiling.profile_cohorts,
    "profile_missing_resolution": profiling.profile_missing_resolution,
}


def raw_profile_run(spark: SparkSession, raw: DataFrame, out_folder: str) -> DataFrame:
    """Run the six raw audits, write each under its name, and report their row counts."""
    written = {}
    for name, audit in RAW_AUDITS.items():
        written[name] = _stored(spark, audit(raw), os.path.join(out_folder, name))
    return _counts(written, "audit")


# ---------------------------------------------------------------------------
# SQL preset: analysis over the stored clean table
# ---------------------------------------------------------------------------

SQL_ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "cohort_sizes": retention.cohort_sizes,
    "retention_long": retention.retention_long,
    "retention_m0_vs_m6": retention.retention_m0_vs_m6,
    "monthly_volume_change": trends.monthly_volume_change,
    "resolution_quality_sql": quality.resolution_quality_sql,
    "top_users_per_cohort": retention.top_users_per_cohort,
    "rolling_breach_rate": trends.rolling_breach_rate,
}


def sql_analysis_run(
    spark: SparkSession,
    clean_table_path: str,
    out_folder: str,
    version: int | None = None,
    names: Iterable[str] = tuple(SQL_ANALYSES),
) -> DataFrame:
    """The SQL-preset analyses, read from the stored clean table and written by name."""
    clean = read_clean_sql(spark, clean_table_path, version)
    written = {name: _stored(spark, SQL_ANALYSES[name](clean), os.path.join(out_folder, name)) for name in names}
    return _counts(written, "query")


# Published results whose figures are compared after a refresh, with their key columns.
PUBLISHED_REPORTS: dict[str, tuple[str, ...]] = {
    "monthly_volume_change": ("incident_month",),
    "retention_long": ("cohort_month", "month_number"),
    "resolution_quality_sql": ("cohort_month",),
}


def refreshed_analysis_run(spark: SparkSession, tickets: DataFrame, table_path: str, out_folder: str, release: str) -> DataFrame:
    """Run all analyses again over refreshed tickets and list every published figure that changed.

    ``tickets`` become the clean table's next version, as in ``release_clean_table``.
    The results go to ``refreshed`` under ``out_folder``, those of the version
    before to ``published``.
    """
    version = release_clean_table(spark, tickets, table_path, release)
    sql_analysis_run(spark, table_path, os.path.join(out_folder, "refreshed"), version)
    sql_analysis_run(spark, table_path, os.path.join(out_folder, "published"), version - 1, PUBLISHED_REPORTS)

    def figures(side: str) -> DataFrame:
        parts = [
            compare.figures(spark.read.parquet(os.path.join(out_folder, side, name)), name, *keys)
            for name, keys in PUBLISHED_REPORTS.items()
        ]
        return parts[0].unionByName(parts[1]).unionByName(parts[2])

    return compare.changed_figures(figures("published"), figures("refreshed"))


# ---------------------------------------------------------------------------
# raw ingest validation
# ---------------------------------------------------------------------------


def ingest_reasons(raw: DataFrame) -> DataFrame:
    """Each raw row with the first reason that keeps it out of the clean table, or NULL."""
    flagged = profiling.first_arrival_flags(raw)
    reason = (
        F.when(is_blank("incident_id"), F.lit("blank_id"))
        .when(~F.col("is_first"), F.lit("duplicate"))
        .when(parse_first("opened_at", SQL_OPENED_LAYOUTS).isNull(), F.lit("bad_opened_at"))
    )
    return flagged.select(*RAW_COLUMNS, reason.alias("reason"))


def raw_ingest_quarantine_job(spark: SparkSession, raw: DataFrame, out_folder: str) -> DataFrame:
    """Accept one clean record per ticket and quarantine the rest with a reason.

    Writes ``clean`` (accepted rows, SQL-preset cleaned), ``quarantine`` (raw
    rows with their reason) and ``reason_counts``; returns every input row's
    (ingest_seq, incident_id, reason) as stored.
    """
    flagged = _stored(spark, ingest_reasons(raw), os.path.join(out_folder, "_flagged"))
    accepted = flagged.where(F.col("reason").isNull()).select(*RAW_COLUMNS)
    cleaning.clean_kept_sql(accepted).write.mode("overwrite").parquet(os.path.join(out_folder, "clean"))
    flagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(os.path.join(out_folder, "quarantine"))
    counts = flagged.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    write_csv(counts, os.path.join(out_folder, "reason_counts"), single_file=True)
    return flagged.select("ingest_seq", "incident_id", "reason")


# ---------------------------------------------------------------------------
# export preset: the batch export run
# ---------------------------------------------------------------------------

EXPORT_DATASETS = ("cohort_clean", "cohort_matrix_long", "cohort_matrix_wide", "monthly_trend", "resolution_quality")

_S, _L, _I, _D, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampNTZType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


def _clean_export_schema() -> T.StructType:
    typed = {"months_since_onboard": _I, "opened_at": _TS, "resolved_at": _TS}
    raw = [(f.name, typed.get(f.name, f.dataType)) for f in INCIDENT_RAW_SCHEMA.fields]
    return _struct(raw + [("incident_month", _S), ("resolution_hrs_calc", _D)])


EXPORT_SCHEMAS: dict[str, T.StructType] = {
    "cohort_clean": _clean_export_schema(),
    "cohort_matrix_long": _struct(
        [("cohort_month", _S), ("months_since_onboard", _I), ("active_users", _L), ("cohort_size", _L), ("retention_pct", _D)]
    ),
    "cohort_matrix_wide": _struct([("cohort_month", _S)] + [(m, _D) for m in age_columns()] + [("cohort_size", _L)]),
    "monthly_trend": _struct(
        [
            ("incident_month", _S),
            ("total_incidents", _L),
            ("active_users", _L),
            ("sla_breached_count", _L),
            ("avg_resolution_hrs", _D),
            ("breach_rate_pct", _D),
            ("mom_incident_change_pct", _D),
            ("rolling_3m_breach_pct", _D),
        ]
    ),
    "resolution_quality": _struct(
        [
            ("cohort_month", _S),
            ("total_resolved", _L),
            ("avg_hrs", _D),
            ("min_hrs", _D),
            ("max_hrs", _D),
            ("sla_breaches", _L),
            ("breach_rate_pct", _D),
        ]
    ),
}


def dataset_path(out_folder: str, name: str) -> str:
    return os.path.join(out_folder, f"{name}.csv")


def _clean_export_path(out_folder: str) -> str:
    return os.path.join(out_folder, "_clean.parquet")


def read_clean_export(spark: SparkSession, out_folder: str) -> DataFrame:
    """The clean tickets that an export run stored."""
    return spark.read.parquet(_clean_export_path(out_folder))


def run_counts(raw: DataFrame, clean: DataFrame, long: DataFrame, wide: DataFrame) -> DataFrame:
    """Run metrics: raw size and width, duplicates removed, clean rows, cohorts, oldest age tracked."""
    parts = [
        raw.agg(F.count(F.lit(1)).alias("raw_rows")),
        clean.agg(F.count(F.lit(1)).alias("clean_rows")),
        wide.agg(F.count(F.lit(1)).alias("cohorts")),
        long.agg(F.max("months_since_onboard").alias("max_month_tracked")),
    ]
    cols = [("raw_rows", "bigint"), ("clean_rows", "bigint"), ("cohorts", "bigint"), ("max_month_tracked", "int")]
    row = _one_row(parts, cols)
    return row.select(
        "raw_rows",
        F.lit(len(raw.columns)).alias("raw_columns"),
        (F.col("raw_rows") - F.col("clean_rows")).alias("duplicates_removed"),
        "clean_rows",
        "cohorts",
        "max_month_tracked",
    )


def cohort_export_run(spark: SparkSession, raw_text: DataFrame, out_folder: str) -> DataFrame:
    """The export-preset batch run over a raw export read as text.

    Cleans once (stored as Parquet and reused by all four results), builds the
    long and wide retention matrices, the monthly trend and the resolution
    quality, writes the five datasets as CSV under their fixed names, writes
    the run reports, and returns (dataset, row_count) read from the files.
    Columns that the raw export lacks are left out of the clean dataset.
    """
    raw = typed_raw_from_text(raw_text)
    missing = [c for c in RAW_COLUMNS if c not in raw_text.columns]
    clean = _stored(spark, cleaning.clean_incidents_export(raw).drop(*missing), _clean_export_path(out_folder))
    schemas = EXPORT_SCHEMAS | {"cohort_clean": T.StructType([f for f in EXPORT_SCHEMAS["cohort_clean"] if f.name not in missing])}
    long = _stored(spark, retention.retention_long_export(clean), os.path.join(out_folder, "_long.parquet"))
    wide = retention.retention_wide(long)
    trend = trends.monthly_trend(clean)
    quality_table = quality.resolution_quality_export(clean)

    results = {
        "cohort_clean": clean,
        "cohort_matrix_long": long,
        "cohort_matrix_wide": wide,
        "monthly_trend": trend,
        "resolution_quality": quality_table,
    }
    for name, df in results.items():
        write_csv(df.select(*schemas[name].fieldNames()), dataset_path(out_folder, name), single_file=name != "cohort_clean")
    written = {n: read_typed_csv(spark, dataset_path(out_folder, n), schemas[n]) for n in EXPORT_DATASETS}

    # Reports read the small written results instead of recomputing them.
    w_wide, w_trend, w_quality = written["cohort_matrix_wide"], written["monthly_trend"], written["resolution_quality"]
    reports = {
        "summary_headline": measures.summary_headline(clean),
        "retention_drop_points": retention.retention_drop_points(w_wide),
        "recent_months": trends.recent_months(w_trend),
        "top_breach_cohorts": quality.top_breach_cohorts(w_quality),
        "run_counts": run_counts(raw.drop(*missing), clean, long, w_wide),
    }
    for name, df in reports.items():
        write_csv(df, os.path.join(out_folder, "report", name), single_file=True)
    return _counts(written, "dataset")


def cohort_labels_job(spark: SparkSession, clean: DataFrame, callers: DataFrame, out_folder: str) -> DataFrame:
    """Derive every ticket's cohort and age from the user directory; writes them and the retention matrix over them."""
    labels = _stored(spark, directory.cohort_labels(clean, callers), os.path.join(out_folder, "cohort_labels"))
    _stored(spark, retention.retention_long_export(labels), os.path.join(out_folder, "cohort_matrix_long"))
    return labels


def publish_tickets_job(spark: SparkSession, clean_export: DataFrame, secret: bytes, out_folder: str) -> DataFrame:
    """Write the tickets for publishing as CSV files that a code host accepts; returns the stored rows."""
    rows = _stored(spark, publishing.publishable_tickets(clean_export, secret), os.path.join(out_folder, "_tickets.parquet"))
    write_small_csv_files(rows, dataset_path(out_folder, "tickets"), PUBLISHED_FILE_BYTES)
    return rows


def breach_risk_job(spark: SparkSession, clean: DataFrame, out_folder: str) -> DataFrame:
    """Learn the risk of a breach, store the model and its loss on held-out tickets, and score the unfinished tickets.

    ``score_open_tickets`` scores later tickets with the stored model.
    """
    finished = breach_risk.finished_tickets(clean)
    model = breach_risk.learn_breach_risk(finished)
    model.write().save(os.path.join(out_folder, "model"))
    breach_risk.held_out_loss(finished, model).write.parquet(os.path.join(out_folder, "held_out_loss"))
    return score_open_tickets(clean, os.path.join(out_folder, "model"))


def score_open_tickets(clean: DataFrame, model_path: str) -> DataFrame:
    """The probability of a breach for every unfinished ticket, by a model stored earlier."""
    scored = breach_risk.with_breach_probability(breach_risk.unfinished_tickets(clean), PipelineModel.load(model_path))
    return scored.select("incident_id", "breach_probability")


def dashboard_refresh(spark: SparkSession, out_folder: str) -> DataFrame:
    """Reload the exported datasets with typed schemas and compute the dashboard cards."""
    trend = read_typed_csv(spark, dataset_path(out_folder, "monthly_trend"), EXPORT_SCHEMAS["monthly_trend"])
    quality_table = read_typed_csv(spark, dataset_path(out_folder, "resolution_quality"), EXPORT_SCHEMAS["resolution_quality"])
    wide = read_typed_csv(spark, dataset_path(out_folder, "cohort_matrix_wide"), EXPORT_SCHEMAS["cohort_matrix_wide"])
    best = measures.best_retained_cohort(retention.retention_drop_points(wide)).select(
        F.col("cohort_month").alias("best_cohort"), F.col("drop_pp").alias("best_cohort_drop_pp")
    )
    parts = [
        measures.measure_total_incidents(trend),
        measures.measure_breach_rate(trend),
        measures.measure_resolution_hours(quality_table),
        measures.cohort_kpis(wide),
        best,
    ]
    cols = [
        ("total_incidents", "bigint"),
        ("overall_breach_rate", "double"),
        ("avg_resolution_hrs", "double"),
        ("total_users", "bigint"),
        ("cohorts", "bigint"),
        ("avg_retention_pct", "double"),
        ("best_cohort", "string"),
        ("best_cohort_drop_pp", "double"),
    ]
    return _one_row(parts, cols)
