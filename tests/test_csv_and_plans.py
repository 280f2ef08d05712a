"""CSV round trips, typed reloads, approximate counts and physical plan checks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.vocab import RAW_COLUMNS, TICKET_TEXT_COLUMNS
from cohortlens.operators import cleaning, retention, slices, trends
from cohortlens.plans import batch_jobs, queries
from cohortlens.sources import csv
from cohortlens.sources.csv import read_text_csv, read_typed_csv, write_csv
from tests.helpers import rows_of
from tests.rows import raw_table

# Made-up free text for the test: quotes, commas, newlines, padding and non-ASCII text.
ODD_TEXT = ['say "hi", then leave', "line one\nline two", "  padded\t", "Müller – 東京", "", None, "a,b,,c"]


def _odd_raw(spark):
    rows = [{"incident_id": f"I{i}", "short_description": t, "close_notes": t, "location": t} for i, t in enumerate(ODD_TEXT)]
    return raw_table(spark, rows)


def test_raw_csv_reads_back_exactly(spark, work_dir):
    raw = _odd_raw(spark)
    text = raw.select(
        F.col("ingest_seq").cast("string").alias("ingest_seq"), *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in TICKET_TEXT_COLUMNS)
    )
    path = os.path.join(work_dir, "raw.csv")
    text.coalesce(1).write.options(
        header="true", quoteAll="true", escape='"', emptyValue='""', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"
    ).csv(path)
    back = read_text_csv(spark, path)
    assert back.columns == list(RAW_COLUMNS)
    assert rows_of(back) == rows_of(text)
    assert rows_of(read_text_csv(spark, path)) == rows_of(back)
    with_pos = read_text_csv(spark, path, with_position=True).orderBy("_source_position").collect()
    assert [r["ingest_seq"] for r in with_pos] == [str(i) for i in range(len(ODD_TEXT))]


def test_export_round_trip_and_header_check(spark, work_dir):
    clean = cleaning.clean_incidents_export(_odd_raw(spark))
    path = os.path.join(work_dir, "clean.csv")
    write_csv(clean, path)
    schema = batch_jobs.EXPORT_SCHEMAS["cohort_clean"]
    back = read_typed_csv(spark, path, schema)
    assert rows_of(back) == rows_of(clean.select(*schema.fieldNames()))
    bad = os.path.join(work_dir, "renamed.csv")
    write_csv(clean.withColumnRenamed("location", "site"), bad)
    with pytest.raises(Exception):
        read_typed_csv(spark, bad, schema).collect()


def test_large_datasets_are_written_in_files_of_bounded_length(spark, work_dir, monkeypatch):
    monkeypatch.setattr(csv, "ROWS_PER_FILE", 2)
    path = os.path.join(work_dir, "numbers.csv")
    write_csv(spark.range(7).coalesce(1), path)
    back = read_typed_csv(spark, path, spark.range(1).schema)
    assert len(back.inputFiles()) == 4 and sorted(r["id"] for r in back.collect()) == list(range(7))


def test_dashboard_refresh_equals_cards_before_writing(spark, data_dir, work_dir):
    folder = os.path.join(data_dir, "sf0.001")
    raw_text = spark.read.parquet(os.path.join(folder, "incident_raw.parquet")).select(
        F.col("ingest_seq").cast("string").alias("ingest_seq"), *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in TICKET_TEXT_COLUMNS)
    )
    counts = {r["dataset"]: r["row_count"] for r in batch_jobs.cohort_export_run(spark, raw_text, work_dir).collect()}
    assert set(counts) == set(batch_jobs.EXPORT_DATASETS)
    cards = batch_jobs.dashboard_refresh(spark, work_dir).first()
    clean = cleaning.clean_incidents_export(spark.read.parquet(os.path.join(folder, "incident_raw.parquet")))
    trend = trends.monthly_trend(clean)
    assert cards["total_incidents"] == trend.agg(F.sum("total_incidents")).first()[0]
    assert cards["cohorts"] == retention.retention_wide(retention.retention_long_export(clean)).count() == counts["cohort_matrix_wide"]


def test_approx_counts_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    clean = cleaning.clean_incidents_sql(spark.read.parquet(os.path.join(folder, "incident_raw.parquet")))
    exact = {r["cohort_month"]: r["cohort_size"] for r in retention.cohort_sizes(clean).collect()}
    approx = {r["cohort_month"]: r["approx_cohort_size"] for r in slices.approx_cohort_sizes(clean).collect()}
    assert set(exact) == set(approx)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v
    cells = {(r["cohort_month"], r["month_number"]): r for r in retention.retention_long(clean).collect()}
    for r in slices.approx_retention_long(clean).collect():
        e = cells[(r["cohort_month"], r["month_number"])]
        assert abs(r["approx_active_users"] - e["active_users"]) <= 0.05 * e["active_users"]
    assert len(cells) == slices.approx_retention_long(clean).count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_prune(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for name in ("retention_long", "monthly_trend", "clean_times_sql", "top_users_per_cohort", "duplicate_conflicts"):
        plan = _plan(getattr(queries, name)(spark, folder))
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
    dedup = _plan(queries.dedup_keep_first(spark, folder))
    assert "WindowGroupLimit" in dedup
    sizes = queries.cohort_sizes(spark, folder)
    sizes.collect()
    scan = sizes._jdf.queryExecution().executedPlan().toString()
    assert "short_description" not in scan and "close_notes" not in scan


def test_result_does_not_depend_on_partitioning(spark, data_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "odd", "incident_raw.parquet"))
    a = rows_of(retention.retention_long(cleaning.clean_incidents_sql(raw)))
    b = rows_of(retention.retention_long(cleaning.clean_incidents_sql(raw.repartition(7))))
    assert a == b


@pytest.mark.parametrize(
    "name", ["retention_long", "monthly_trend", "resolution_quality_export", "top_users_per_cohort", "cohort_directory_audit"]
)
def test_building_a_query_starts_no_job(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.001")
    group = f"build-{name}"
    sc = spark.sparkContext
    sc.setJobGroup(group, "plan building only")
    try:
        getattr(queries, name)(spark, folder)
    finally:
        sc.setJobGroup("", "")
    assert list(sc.statusTracker().getJobIdsForGroup(group)) == []
