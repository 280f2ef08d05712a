"""Exact duplicate detection by distributed radix partitioning.

Documents are split by their length and then by successive runs of bytes, most
significant first.  A group that holds one document is settled at once; a group
whose bytes have all been compared holds equal texts.  Texts themselves decide,
so no digest can collide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.work import WorkTables

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Bytes compared in the first round; each later round compares ``WIDEN`` times as many.
FIRST_BYTES = 48
WIDEN = 16


def comparable_text(text: Column) -> Column:
    """The bytes by which texts are compared: A-Z lower-cased, null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower()).cast("binary")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical after lower-casing A-Z only; a null
    text counts as empty.  Of equal texts the row with the largest id stays.

    Each round groups the open documents by (group, next bytes).  The grouping is
    aggregated before its shuffle, so a text with very many copies costs one row
    per task, and documents find their group by a join that Spark can split when
    one group is hot.  Only documents that still share a group carry their
    remaining bytes on, so most texts are read once and never moved again.

    Repeated rows are counted as often as they occur and share their fate.  A row
    without an id counts in its group and stays only where no equal row has an id.
    """
    tables = WorkTables(docs.sparkSession, "exact-dedup")
    rows = docs.select(F.col(id_col).alias("id"), comparable_text(F.col(text_col)).alias("rest")).select(
        "id", F.sha2("rest", 256).alias("sha"), F.octet_length("rest").cast("long").alias("grp"), "rest"
    )
    settled, width, step = [], FIRST_BYTES, 0
    while True:
        digit = rows.select("*", F.substring("rest", 1, width).alias("digit"))
        groups = digit.groupBy("grp", "digit").agg(F.max("id").alias("keep"), F.count("*").alias("size"))
        groups = groups.where("size > 1").withColumn("next_grp", F.monotonically_increasing_id())
        groups = tables.store(groups, f"groups-{step}")
        ended = F.octet_length("rest") <= width
        # a merge join at every size: a broadcast that fits small inputs only would hide what large ones cost
        split = digit.join(groups.hint("merge"), ["grp", "digit"], "left").select(
            "id",
            "sha",
            F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("keep")).alias("keep"),
            F.coalesce("size", F.lit(1)).alias("size"),
            F.when(F.col("size").isNotNull() & ~ended, F.col("next_grp")).alias("grp"),
            F.when(F.col("size").isNotNull() & ~ended, F.expr(f"substring(rest, {width + 1})")).alias("rest"),
        )
        split = tables.store(split, f"split-{step}")
        settled.append(split.where("grp IS NULL").select("id", "sha", "keep", "size"))
        rows = split.where("grp IS NOT NULL").select("id", "sha", "grp", "rest")
        width, step = width * WIDEN, step + 1
        if rows.isEmpty():
            break
    result = settled[0]
    for part in settled[1:]:
        result = result.union(part)
    return result.select(
        F.col("id").alias(id_col),
        F.col("keep").alias("keep_id"),
        F.col("size").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep")).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )
