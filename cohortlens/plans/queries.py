"""Named queries over a folder of ticket tables.

Every function here takes ``(spark, folder)``, reads the tables it needs from
``folder`` and returns a lazy DataFrame; nothing is collected to the driver.
They are the entry points a scheduler or notebook calls.
"""

from __future__ import annotations

from secrets import token_bytes

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import (
    audits,
    changes,
    cleaning,
    compare,
    directory,
    history,
    improvement,
    measures,
    profiling,
    quality,
    retention,
    slices,
    trends,
    verify,
)
from cohortlens.plans import batch_jobs, change_jobs
from cohortlens.session import new_work_folder
from cohortlens.sources.tables import (
    read_incident_delta,
    read_incident_raw,
    read_incident_withdrawal,
    read_user_directory,
    table_path,
)
from cohortlens.streaming import change_streams

# Slicer selection used by the ticket-detail query: finished, urgent tickets.
DETAIL_SELECTION = {"state": ["Resolved", "Closed"], "priority": ["1 - Critical", "2 - High"]}


def _sql_clean(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_incidents_sql(read_incident_raw(spark, folder))


def _export_clean(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_incidents_export(read_incident_raw(spark, folder))


# Columns of the export preset's clean tickets that the published results are computed from.
_RESULT_COLUMNS = (
    "incident_id", "user_id", "cohort_month", "months_since_onboard", "incident_month", "state", "sla_breached", "resolution_hrs_calc",
)


def _stored_export_clean(spark: SparkSession, folder: str) -> DataFrame:
    """The clean tickets, computed once and stored, for queries that build several results from them."""
    path = f"{new_work_folder(spark, 'clean-tickets')}/cohort_clean"
    clean = _export_clean(spark, folder).select(*_RESULT_COLUMNS)
    clean.write.parquet(path)
    return spark.read.schema(clean.schema).parquet(path)


def _wide(spark: SparkSession, folder: str) -> DataFrame:
    return retention.retention_wide(retention.retention_long_export(_export_clean(spark, folder)))


def _trend(spark: SparkSession, folder: str) -> DataFrame:
    return trends.monthly_trend(_export_clean(spark, folder))


def _quality_export(spark: SparkSession, folder: str) -> DataFrame:
    return quality.resolution_quality_export(_export_clean(spark, folder))


# ---- cleaning -------------------------------------------------------------


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.dedup_keep_first(read_incident_raw(spark, folder))


def clean_labels_sql(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_labels_sql(dedup_keep_first(spark, folder))


def clean_numbers_sql(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_numbers_sql(dedup_keep_first(spark, folder))


def clean_times_sql(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_times_sql(dedup_keep_first(spark, folder))


def clean_text_export(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_text_export(read_incident_raw(spark, folder))


def parse_times_export(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.parse_times_export(clean_text_export(spark, folder))


def verify_clean(spark: SparkSession, folder: str) -> DataFrame:
    return verify.verify_clean(_sql_clean(spark, folder))


# ---- raw audits -----------------------------------------------------------


def profile_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_duplicates(read_incident_raw(spark, folder))


def profile_blanks(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_blanks(read_incident_raw(spark, folder))


def profile_priority_values(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_priority_values(read_incident_raw(spark, folder))


def profile_state_values(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_state_values(read_incident_raw(spark, folder))


def profile_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_cohorts(read_incident_raw(spark, folder))


def profile_missing_resolution(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_missing_resolution(read_incident_raw(spark, folder))


def time_layout_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.time_layout_profile(read_incident_raw(spark, folder))


def duplicate_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.duplicate_conflicts(read_incident_raw(spark, folder))


def cohort_age_consistency_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.cohort_age_consistency_audit(_sql_clean(spark, folder))


def cohort_directory_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.cohort_directory_audit(_sql_clean(spark, folder), read_user_directory(spark, folder))


# ---- retention ------------------------------------------------------------


def cohort_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return retention.cohort_sizes(_sql_clean(spark, folder))


def retention_long(spark: SparkSession, folder: str) -> DataFrame:
    return retention.retention_long(_sql_clean(spark, folder))


def retention_long_export(spark: SparkSession, folder: str) -> DataFrame:
    return retention.retention_long_export(_export_clean(spark, folder))


def retention_wide(spark: SparkSession, folder: str) -> DataFrame:
    return _wide(spark, folder)


def retention_m0_vs_m6(spark: SparkSession, folder: str) -> DataFrame:
    return retention.retention_m0_vs_m6(_sql_clean(spark, folder))


def retention_drop_points(spark: SparkSession, folder: str) -> DataFrame:
    return retention.retention_drop_points(_wide(spark, folder))


def top_users_per_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return retention.top_users_per_cohort(_sql_clean(spark, folder))


def mean_retention_curve(spark: SparkSession, folder: str) -> DataFrame:
    return retention.mean_retention_curve(_wide(spark, folder))


def retention_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return slices.retention_by_category(_sql_clean(spark, folder))


def retention_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return slices.retention_by_department(_sql_clean(spark, folder), read_user_directory(spark, folder))


def retention_by_location(spark: SparkSession, folder: str) -> DataFrame:
    return slices.retention_by_location(_sql_clean(spark, folder), read_user_directory(spark, folder))


def approx_cohort_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return slices.approx_cohort_sizes(_sql_clean(spark, folder))


def approx_retention_long(spark: SparkSession, folder: str) -> DataFrame:
    return slices.approx_retention_long(_sql_clean(spark, folder))


def approx_monthly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return slices.approx_monthly_active_users(_sql_clean(spark, folder))


# ---- trends ---------------------------------------------------------------


def monthly_volume_change(spark: SparkSession, folder: str) -> DataFrame:
    return trends.monthly_volume_change(_sql_clean(spark, folder))


def rolling_breach_rate(spark: SparkSession, folder: str) -> DataFrame:
    return trends.rolling_breach_rate(_sql_clean(spark, folder))


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return _trend(spark, folder)


def recent_months(spark: SparkSession, folder: str) -> DataFrame:
    return trends.recent_months(_trend(spark, folder))


def yoy_change(spark: SparkSession, folder: str) -> DataFrame:
    return trends.yoy_change(_trend(spark, folder))


def yoy_breach_rate(spark: SparkSession, folder: str) -> DataFrame:
    return trends.yoy_breach_rate(_trend(spark, folder))


def monthly_trend_by_group(spark: SparkSession, folder: str) -> DataFrame:
    return trends.monthly_trend_by_group(_sql_clean(spark, folder))


def breach_rate_by_priority_month(spark: SparkSession, folder: str) -> DataFrame:
    return trends.breach_rate_by_priority_month(_sql_clean(spark, folder))


def preset_trend_diff(spark: SparkSession, folder: str) -> DataFrame:
    clean_sql = _sql_clean(spark, folder)
    return compare.preset_trend_diff(trends.monthly_volume_change(clean_sql), trends.rolling_breach_rate(clean_sql), _trend(spark, folder))


# ---- quality --------------------------------------------------------------


def resolution_quality_sql(spark: SparkSession, folder: str) -> DataFrame:
    return quality.resolution_quality_sql(_sql_clean(spark, folder))


def resolution_quality_export(spark: SparkSession, folder: str) -> DataFrame:
    return _quality_export(spark, folder)


def top_breach_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.top_breach_cohorts(_quality_export(spark, folder))


def negative_duration_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.negative_duration_report(_sql_clean(spark, folder))


def reopen_rate_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return quality.reopen_rate_by_cohort(_sql_clean(spark, folder))


def reported_vs_computed_hours(spark: SparkSession, folder: str) -> DataFrame:
    return quality.reported_vs_computed_hours(_sql_clean(spark, folder))


# ---- measures -------------------------------------------------------------


def summary_headline(spark: SparkSession, folder: str) -> DataFrame:
    return measures.summary_headline(_export_clean(spark, folder))


def measure_total_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return measures.measure_total_incidents(_trend(spark, folder))


def measure_breach_rate(spark: SparkSession, folder: str) -> DataFrame:
    return measures.measure_breach_rate(_trend(spark, folder))


def measure_resolution_hours(spark: SparkSession, folder: str) -> DataFrame:
    return measures.measure_resolution_hours(_quality_export(spark, folder))


def best_retained_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return measures.best_retained_cohort(retention.retention_drop_points(_wide(spark, folder)))


def trend_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return measures.trend_kpis(_trend(spark, folder))


def cohort_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return measures.cohort_kpis(_wide(spark, folder))


def sliced_detail(spark: SparkSession, folder: str) -> DataFrame:
    return measures.sliced_detail(_export_clean(spark, folder), DETAIL_SELECTION)


def key_findings(spark: SparkSession, folder: str) -> DataFrame:
    clean = _stored_export_clean(spark, folder)
    wide = retention.retention_wide(retention.retention_long_export(clean))
    drops = retention.retention_drop_points(wide)
    return measures.key_findings(wide, drops, trends.monthly_trend(clean), quality.resolution_quality_export(clean))


# ---- change exports and the directory -------------------------------------


def user_directory_current(spark: SparkSession, folder: str) -> DataFrame:
    return directory.user_directory_current(read_user_directory(spark, folder))


def export_batch_audit(spark: SparkSession, folder: str) -> DataFrame:
    return changes.export_batch_audit(read_incident_delta(spark, folder))


# ---- whole jobs (write under a fresh folder in the shared checkpoint root) --


def clean_incidents_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, replace the stored clean table, verify it; returns the stored table."""
    work = new_work_folder(spark, "clean-sql")
    stored, verification = batch_jobs.clean_incidents_sql_job(spark, read_incident_raw(spark, folder), f"{work}/cohort_clean")
    verification.write.mode("overwrite").parquet(f"{work}/verify_clean")
    return stored


def clean_incidents_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export-preset cleaning, stored once, with its run counts written beside it."""
    work = new_work_folder(spark, "clean-export")
    raw = read_incident_raw(spark, folder)
    cleaning.clean_incidents_export(raw).write.mode("overwrite").parquet(f"{work}/cohort_clean")
    stored = spark.read.parquet(f"{work}/cohort_clean")
    long = retention.retention_long_export(stored)
    batch_jobs.run_counts(raw, stored, long, retention.retention_wide(long)).write.mode("overwrite").parquet(
        f"{work}/run_counts"
    )
    return stored


def run_counts(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_incident_raw(spark, folder)
    clean = _stored_export_clean(spark, folder)
    long = retention.retention_long_export(clean)
    return batch_jobs.run_counts(raw, clean, long, retention.retention_wide(long))


def raw_profile_run(spark: SparkSession, folder: str) -> DataFrame:
    return batch_jobs.raw_profile_run(spark, read_incident_raw(spark, folder), new_work_folder(spark, "raw-profile"))


def sql_analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_folder(spark, "sql-analysis")
    batch_jobs.store_clean_sql(spark, read_incident_raw(spark, folder), f"{work}/cohort_clean")
    return batch_jobs.sql_analysis_run(spark, f"{work}/cohort_clean", f"{work}/results")


def raw_ingest_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return batch_jobs.raw_ingest_quarantine_job(spark, read_incident_raw(spark, folder), new_work_folder(spark, "ingest"))


def incremental_clean_merge(spark: SparkSession, folder: str) -> DataFrame:
    root = new_work_folder(spark, "incremental-merge")
    return change_jobs.incremental_clean_merge_job(
        spark, read_incident_raw(spark, folder), read_incident_delta(spark, folder), root
    )


def ticket_current_state_upsert(spark: SparkSession, folder: str) -> DataFrame:
    root = new_work_folder(spark, "current-state")
    return change_jobs.ticket_current_state_job(spark, read_incident_raw(spark, folder), read_incident_delta(spark, folder), root)


def streaming_current_state(spark: SparkSession, folder: str) -> DataFrame:
    root = new_work_folder(spark, "stream-current-state")
    return change_streams.stream_current_state(
        spark, read_incident_raw(spark, folder), table_path(folder, "incident_delta"), root
    )


def streaming_monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    root = new_work_folder(spark, "stream-monthly-volume")
    return change_streams.stream_monthly_volume(
        spark, read_incident_raw(spark, folder), table_path(folder, "incident_delta"), root
    )


def streaming_cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    root = new_work_folder(spark, "stream-cohort-activity")
    return change_streams.stream_cohort_activity(
        spark, read_incident_raw(spark, folder), table_path(folder, "incident_delta"), root
    )


# ---- tickets and callers over time ------------------------------------------


def resolution_sla_by_group_month(spark: SparkSession, folder: str) -> DataFrame:
    return trends.resolution_sla_by_group_month(_sql_clean(spark, folder))


def open_backlog_by_group(spark: SparkSession, folder: str) -> DataFrame:
    return trends.open_backlog_by_group(_sql_clean(spark, folder))


def user_lifecycle_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return trends.user_lifecycle_by_month(_sql_clean(spark, folder))


def resolution_hours_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return quality.resolution_hours_percentiles(_sql_clean(spark, folder))


def dashboard_measures_by_period(spark: SparkSession, folder: str) -> DataFrame:
    clean = _stored_export_clean(spark, folder)
    return measures.dashboard_measures_by_period(trends.monthly_trend(clean), quality.resolution_quality_export(clean))


def ticket_caller_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return directory.ticket_caller_as_of(_export_clean(spark, folder), read_user_directory(spark, folder))


def ticket_withdrawal_sync(spark: SparkSession, folder: str) -> DataFrame:
    """The maintained current-state table, from which withdrawn tickets are removed."""
    return change_jobs.ticket_withdrawal_job(
        spark,
        read_incident_raw(spark, folder),
        read_incident_delta(spark, folder),
        read_incident_withdrawal(spark, folder),
        new_work_folder(spark, "withdrawals"),
    )


def _current_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """The current record of every ticket that is not withdrawn, in one pass over all exports."""
    state = changes.ticket_current_state_upsert(read_incident_raw(spark, folder), read_incident_delta(spark, folder))
    return changes.without_withdrawn(state, read_incident_withdrawal(spark, folder))


def ticket_history_build(spark: SparkSession, folder: str) -> DataFrame:
    """Which state, priority and group every ticket had when."""
    return history.ticket_history(read_incident_raw(spark, folder), read_incident_delta(spark, folder))


def clean_table_release(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the current tickets as the clean table's next version; returns the tickets that differ."""
    table = f"{new_work_folder(spark, 'release')}/cohort_clean"
    batch_jobs.store_clean_sql(spark, read_incident_raw(spark, folder), table)
    version = batch_jobs.release_clean_table(spark, _current_tickets(spark, folder), table, "refresh")
    return batch_jobs.released_changes(spark, table, version)


def refreshed_analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    """Analyse the current tickets again; returns the published figures that changed."""
    work = new_work_folder(spark, "refreshed-analysis")
    batch_jobs.store_clean_sql(spark, read_incident_raw(spark, folder), f"{work}/cohort_clean")
    return batch_jobs.refreshed_analysis_run(
        spark, _current_tickets(spark, folder), f"{work}/cohort_clean", f"{work}/results", "refresh"
    )


def cohort_labels_build(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort and age of every ticket from the user directory, with the retention matrix over them."""
    return batch_jobs.cohort_labels_job(
        spark, _export_clean(spark, folder), read_user_directory(spark, folder), new_work_folder(spark, "cohort-labels")
    )


def repeat_contact_rate(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeat_contact_rate(_sql_clean(spark, folder))


def open_share_by_hours(spark: SparkSession, folder: str) -> DataFrame:
    return quality.open_share_by_hours(_sql_clean(spark, folder))


def published_trend_history(spark: SparkSession, folder: str) -> DataFrame:
    """What each day's refresh would have published."""
    return history.published_trend_history(
        read_incident_raw(spark, folder), read_incident_delta(spark, folder), read_incident_withdrawal(spark, folder)
    )


def improvement_trend(spark: SparkSession, folder: str) -> DataFrame:
    return improvement.improvement_trend(_sql_clean(spark, folder))


def publishable_dataset_export(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets for publishing; a new secret each time, kept nowhere, so that no two exports can be linked."""
    return batch_jobs.publish_tickets_job(spark, _export_clean(spark, folder), token_bytes(32), new_work_folder(spark, "publish"))


def open_ticket_breach_risk(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_folder(spark, "breach-risk")
    _sql_clean(spark, folder).write.parquet(f"{work}/cohort_clean")
    return batch_jobs.breach_risk_job(spark, spark.read.parquet(f"{work}/cohort_clean"), work)
