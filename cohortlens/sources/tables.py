"""Typed readers for the ticket tables.

Each reader passes an explicit schema, so nothing is inferred and the scan only
reads the columns a query goes on to use (Parquet column pruning), with filters
pushed into the scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortlens.functions.vocab import TICKET_TEXT_COLUMNS

_S = T.StringType()

INCIDENT_RAW_SCHEMA = T.StructType(
    [T.StructField("ingest_seq", T.LongType())] + [T.StructField(c, _S) for c in TICKET_TEXT_COLUMNS]
)

INCIDENT_DELTA_SCHEMA = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("export_batch", _S),
        T.StructField("exported_at", T.TimestampNTZType()),
    ]
    + [T.StructField(c, _S) for c in TICKET_TEXT_COLUMNS]
)

USER_DIRECTORY_SCHEMA = T.StructType(
    [
        T.StructField("user_id", _S),
        T.StructField("user_name", _S),
        T.StructField("email", _S),
        T.StructField("department", _S),
        T.StructField("location", _S),
        T.StructField("onboarded_at", T.TimestampNTZType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

INCIDENT_WITHDRAWAL_SCHEMA = T.StructType(
    [
        T.StructField("notice_seq", T.LongType()),
        T.StructField("incident_id", _S),
        T.StructField("withdrawn_at", T.TimestampNTZType()),
        T.StructField("reason", _S),
    ]
)

SCHEMAS = {
    "incident_raw": INCIDENT_RAW_SCHEMA,
    "incident_delta": INCIDENT_DELTA_SCHEMA,
    "user_directory": USER_DIRECTORY_SCHEMA,
    "incident_withdrawal": INCIDENT_WITHDRAWAL_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (one Parquet dataset per table)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the ticket tables from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_incident_raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "incident_raw")


def read_incident_delta(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "incident_delta")


def read_user_directory(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_directory")


def read_incident_withdrawal(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "incident_withdrawal")
