"""CSV exports: reading raw ticket files as text and writing result datasets.

Raw exports are read with a header and no type inference; every column is
text and an empty field is empty text, never NULL.  Quoted fields may hold
commas, doubled quotes and newlines, so files are read in multi-line mode
(one task per file; a large export arrives as many files).

Result datasets are written with a header, missing values as empty fields,
untrimmed text and times as ``yyyy-MM-dd HH:mm:ss``.  Reading them back takes
an explicit typed schema and rejects a file whose header does not match it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.vocab import TICKET_TEXT_COLUMNS

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

#: Rows of a large dataset in one file, as a file is read by a single task.
ROWS_PER_FILE = 100_000

_READ_TEXT = {
    "header": "true",
    "inferSchema": "false",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}

_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIME_FORMAT,
    "timestampFormat": TIME_FORMAT,
    "encoding": "UTF-8",
}


def read_text_csv(spark: SparkSession, path: str, with_position: bool = False) -> DataFrame:
    """Every column as text; empty fields become ``''``.

    With ``with_position`` the source file and the row's position within its
    file are added (``_source_file``, ``_source_position``), so arrival order
    survives for exports that carry no sequence column.  In multi-line mode a
    file is one partition, so the position increases with the row order.
    """
    df = spark.read.options(**_READ_TEXT).csv(path)
    names = df.columns
    text = [F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in names]
    if with_position:
        positioned = df.select(
            *text,
            F.col("_metadata.file_path").alias("_source_file"),
            F.monotonically_increasing_id().alias("_source_position"),
        )
        return positioned
    return df.select(*text)


def typed_raw_from_text(text: DataFrame) -> DataFrame:
    """Raw ticket rows for the cleaning rules, from an export read as text.

    An export without ``ingest_seq`` is ordered by file name and position in the
    file, so it must be read with ``with_position``.  Other columns that it lacks
    are NULL, and further ones are left out.
    """
    arrival = F.col("ingest_seq").try_cast("long") if "ingest_seq" in text.columns else F.struct("_source_file", "_source_position")
    columns = (F.col(c) if c in text.columns else F.lit(None).cast("string").alias(c) for c in TICKET_TEXT_COLUMNS)
    return text.select(arrival.alias("ingest_seq"), *columns)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a dataset as CSV with a header, replacing earlier output at ``path``.

    ``single_file`` is for small aggregate results only; large tables are
    written in parallel, in files of at most ``ROWS_PER_FILE`` rows.
    """
    out = df.coalesce(1).write if single_file else df.write.option("maxRecordsPerFile", ROWS_PER_FILE)
    out.mode("overwrite").options(**_WRITE).csv(path)
    df.sparkSession.catalog.refreshByPath(path)


def write_small_csv_files(df: DataFrame, path: str, max_bytes: int) -> None:
    """Write a stored dataset as new CSV files of at most ``max_bytes`` each, all with a header.

    Rows are written in classes of similar length, each with as many rows to a
    file as surely fit, so one long row does not make all files small.  A single
    row that is longer than a file may be is an error.
    """
    written = (F.octet_length(F.replace(F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit('"'), F.lit('""'))) + 3 for c in df.columns)
    length = F.greatest(sum(written, F.lit(0)), F.lit(128))
    sized = df.withColumn("_bytes", F.pow(F.lit(2), F.ceil(F.log2(length))).cast("long"))
    header = sum(len(c.encode()) + 3 for c in df.columns)
    classes = sorted(r["_bytes"] for r in sized.select("_bytes").distinct().collect())
    if classes and classes[-1] > max_bytes - header:
        raise ValueError(f"a row is too long for files of {max_bytes} bytes")
    for i, size in enumerate(classes or [max_bytes - header]):
        rows = sized.where(F.col("_bytes") == size).drop("_bytes")
        limit = {"maxRecordsPerFile": (max_bytes - header) // size}
        rows.write.mode("append" if i else "error").options(**_WRITE, **limit).csv(path)


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an exported dataset with its schema; a header that does not match fails."""
    return (
        spark.read.schema(schema)
        .options(
            header="true",
            enforceSchema="false",
            mode="FAILFAST",
            multiLine="true",
            quote='"',
            escape='"',
            timestampNTZFormat=TIME_FORMAT,
            timestampFormat=TIME_FORMAT,
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
        )
        .csv(path)
    )
