"""Whole jobs: stored tables, reruns, audit and analysis runs, ingest quarantine laws."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cohortlens.operators import cleaning, profiling, retention
from cohortlens.plans import batch_jobs
from tests.helpers import rows_of


def _raw(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "odd", "incident_raw.parquet"))


def test_clean_table_is_replaced_whole_and_rerunnable(spark, data_dir, work_dir):
    raw = _raw(spark, data_dir)
    path = os.path.join(work_dir, "cohort_clean")
    first, verify = batch_jobs.clean_incidents_sql_job(spark, raw, path)
    first_rows = rows_of(first)
    v = verify.first()
    again, _ = batch_jobs.clean_incidents_sql_job(spark, raw, path)
    assert rows_of(again) == first_rows == rows_of(cleaning.clean_incidents_sql(raw))
    assert v["clean_rows"] == len(first_rows)
    distinct_ids = raw.where(F.trim(F.coalesce("incident_id", F.lit(""))) != "").select("incident_id").distinct().count()
    assert v["clean_rows"] == distinct_ids


def test_analysis_run_reads_the_stored_table(spark, data_dir, work_dir):
    raw = _raw(spark, data_dir)
    table = os.path.join(work_dir, "cohort_clean")
    batch_jobs.store_clean_sql(spark, raw, table)
    counts = {r["query"]: r["row_count"] for r in batch_jobs.sql_analysis_run(spark, table, os.path.join(work_dir, "out")).collect()}
    assert set(counts) == set(batch_jobs.SQL_ANALYSES)
    stored = spark.read.parquet(os.path.join(work_dir, "out", "retention_long"))
    assert rows_of(stored) == rows_of(retention.retention_long(cleaning.clean_incidents_sql(raw)))
    assert counts["retention_long"] == stored.count()


def test_profile_run_writes_every_audit(spark, data_dir, work_dir):
    raw = _raw(spark, data_dir)
    counts = {r["audit"]: r["row_count"] for r in batch_jobs.raw_profile_run(spark, raw, work_dir).collect()}
    assert counts["profile_duplicates"] == counts["profile_blanks"] == counts["profile_missing_resolution"] == 1
    assert counts["profile_cohorts"] == profiling.profile_cohorts(raw).count()
    cnt = spark.read.parquet(os.path.join(work_dir, "profile_priority_values")).agg(F.sum("cnt")).first()[0]
    assert cnt == raw.count()


def test_quarantine_laws(spark, data_dir, work_dir):
    raw = _raw(spark, data_dir)
    reasons = batch_jobs.raw_ingest_quarantine_job(spark, raw, work_dir)
    assert reasons.count() == raw.count()
    by_reason = {r["reason"]: r["n"] for r in reasons.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert sum(by_reason.values()) == raw.count()
    kept = cleaning.dedup_keep_first(raw).select("ingest_seq")
    accepted_or_bad = reasons.where(F.col("reason").isNull() | (F.col("reason") == "bad_opened_at")).select("ingest_seq")
    assert rows_of(accepted_or_bad) == rows_of(kept)
    stored_clean = spark.read.parquet(os.path.join(work_dir, "clean"))
    assert stored_clean.count() == by_reason.get(None, 0)
    assert stored_clean.where(F.col("opened_at").isNull()).count() == 0
