"""Builders for small hand-made ticket tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.vocab import TICKET_TEXT_COLUMNS
from cohortlens.sources.tables import INCIDENT_DELTA_SCHEMA, INCIDENT_RAW_SCHEMA

# Made-up ticket values for the tests; each test overrides the fields it is about.
BASE = {
    "incident_id": "INC1",
    "number": "TKT-1",
    "user_id": "U1",
    "cohort_month": "2023-01",
    "months_since_onboard": "0",
    "opened_at": "2023-01-10 08:00:00",
    "resolved_at": "2023-01-10 10:30:00",
    "priority": "2 - High",
    "state": "Resolved",
    "category": "network",
    "assignment_group": "Service Desk",
    "location": "Harborview",
    "resolution_hrs": "2.5",
    "sla_breached": "No",
    "reopen_count": "0",
    "short_description": "printer offline",
    "close_notes": "restarted spooler",
}


def raw_table(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """incident_raw rows: each dict overrides BASE; ingest_seq defaults to the position."""
    data = []
    for i, r in enumerate(rows):
        full = {**BASE, **r}
        data.append(tuple([full.get("ingest_seq", i)] + [full[c] for c in TICKET_TEXT_COLUMNS]))
    return spark.createDataFrame(data, INCIDENT_RAW_SCHEMA)


def delta_table(spark: SparkSession, rows: list[dict]) -> DataFrame:
    data = []
    for i, r in enumerate(rows):
        full = {**BASE, **r}
        data.append(
            tuple([full.get("ingest_seq", 1000 + i), full["export_batch"], full["exported_at"]] + [full[c] for c in TICKET_TEXT_COLUMNS])
        )
    return spark.createDataFrame(data, INCIDENT_DELTA_SCHEMA)
