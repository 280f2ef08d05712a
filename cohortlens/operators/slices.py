"""Retention matrices sliced by a ticket or caller attribute, and approximate variants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.vocab import FIRST_AGE, LAST_AGE
from cohortlens.operators.directory import user_directory_current
from cohortlens.operators.retention import retention_cells

# Distinct users are estimated with DataSketches HLL sketches (log2 of the
# register count).  Small groups are counted exactly (the sketch keeps a list
# of hashed values until it grows), and at 2^14 registers the relative standard
# error of large counts is about 0.8 %, so a 5 % bound sits six deviations out.
# Sketches merge, so per-partition sketches combine on the map side.
SKETCH_LG_K = 14


def approx_distinct(c: str, lg_k: int = SKETCH_LG_K):
    """Approximate distinct count of the non-NULL values of ``c``, as a double.

    The sketch skips empty strings, but empty text is a real value here, so
    every value gets the same one-character prefix before it is hashed.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("#"), F.col(c)), lg_k)).cast("double")


def _sliced(cells: DataFrame, key: str) -> DataFrame:
    return cells.select(
        key,
        "cohort_month",
        F.col("months_since_onboard").alias("month_number"),
        "cohort_size",
        "active_users",
        "retention_pct",
    )


def retention_by_category(clean: DataFrame) -> DataFrame:
    """Retention cells computed separately within each cleaned ticket category."""
    return _sliced(retention_cells(clean, keys=["category"]), "category")


def retention_by_caller_attribute(clean: DataFrame, directory: DataFrame, attribute: str, name: str) -> DataFrame:
    """Retention cells per value of a caller attribute from the current directory version.

    The attribute belongs to the caller, so tickets are reduced to distinct
    (cohort, age, caller) rows before the directory lookup: the join carries
    one row per caller and cell, not one per ticket.  Callers without a
    directory row, and tickets without a caller, fall in the NULL value.
    """
    triples = (
        clean.where(F.col("cohort_month").isNotNull())
        .select("cohort_month", "months_since_onboard", "user_id")
        .distinct()
    )
    lookup = user_directory_current(directory).select("user_id", F.col(attribute).alias(name))
    with_attr = triples.join(lookup, on="user_id", how="left")
    return _sliced(retention_cells(with_attr, keys=[name]), name)


def retention_by_department(clean: DataFrame, directory: DataFrame) -> DataFrame:
    """Retention cells per department of each caller's current directory version."""
    return retention_by_caller_attribute(clean, directory, "department", "department")


def retention_by_location(clean: DataFrame, directory: DataFrame) -> DataFrame:
    """Retention cells per home site of each caller's current directory version."""
    return retention_by_caller_attribute(clean, directory, "location", "home_location")


def approx_cohort_sizes(clean: DataFrame) -> DataFrame:
    """Approximate distinct users per cohort."""
    return clean.groupBy("cohort_month").agg(approx_distinct("user_id").alias("approx_cohort_size"))


def approx_retention_long(clean: DataFrame) -> DataFrame:
    """Retention cells from approximate distinct counts; the set of cells is exact.

    Tickets are read once, into one sketch per cohort and age.  A cohort's size
    comes from its sketches merged, tickets outside the tracked ages included.
    """
    age = F.when(F.col("months_since_onboard").between(FIRST_AGE, LAST_AGE), F.col("months_since_onboard"))
    sketch = F.hll_sketch_agg(F.concat(F.lit("#"), F.col("user_id")), SKETCH_LG_K)
    cells = clean.where(F.col("cohort_month").isNotNull()).groupBy("cohort_month", age.alias("month_number")).agg(sketch.alias("_users"))
    active = F.struct("month_number", F.hll_sketch_estimate("_users").cast("double").alias("approx_active_users"))
    cohorts = cells.groupBy("cohort_month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("_users")).cast("double").alias("approx_cohort_size"), F.collect_list(active).alias("_cells")
    )
    size, users = F.col("approx_cohort_size"), F.col("approx_active_users")
    return (
        cohorts.select("cohort_month", "approx_cohort_size", F.inline("_cells"))
        .where(F.col("month_number").isNotNull())
        .select(
            "cohort_month",
            "month_number",
            "approx_active_users",
            "approx_cohort_size",
            F.when(size > 0, F.lit(100.0) * users / size).alias("approx_retention_pct"),
        )
    )


def approx_monthly_active_users(clean: DataFrame) -> DataFrame:
    """Exact monthly ticket counts with approximate distinct active users."""
    return (
        clean.where(F.col("incident_month").isNotNull())
        .groupBy("incident_month")
        .agg(
            F.count(F.lit(1)).alias("total_incidents"),
            approx_distinct("user_id").alias("approx_active_users"),
        )
    )
