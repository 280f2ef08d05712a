"""Cohort retention: sizes, the long and wide matrices, age comparisons, top users.

A cohort is the set of users sharing an onboarding month; a ticket's age is
its ``months_since_onboard`` value, trusted as given.  Retention at an age is
the share of the cohort's users with a ticket at that age, so it can rise with
age and the first month can be below 100 %.

All distinct counts are computed from distinct (keys, age, user) rows first.
That collapses a hot caller (an integration account raising a tenth of all
tickets) to one row per cell on the map side, and both the cohort-size and
the activity branch reuse the same shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.numbers import round_ratio, tenths
from cohortlens.functions.vocab import FIRST_AGE, LAST_AGE


def cohort_sizes(tickets: DataFrame, cohort: str = "cohort_month", user: str = "user_id") -> DataFrame:
    """Distinct non-NULL users per cohort over all ages; a NULL cohort is one group."""
    return tickets.groupBy(cohort).agg(F.count_distinct(user).alias("cohort_size"))


def retention_cells(
    tickets: DataFrame,
    keys: Sequence[str] = (),
    cohort: str = "cohort_month",
    age: str = "months_since_onboard",
    user: str = "user_id",
    mode: str = "half_up",
    first_age: int = FIRST_AGE,
    last_age: int = LAST_AGE,
) -> DataFrame:
    """Retention cells per (keys, cohort, age) for ages in [first_age, last_age].

    Only non-NULL cohorts are kept.  ``cohort_size`` counts the distinct users of
    (keys, cohort) over all ages; ``active_users`` those at the cell's age.  A
    cell exists when some ticket of the cohort has that age (its count may be 0
    when all such tickets lack a user).  ``retention_pct`` is rounded to one
    decimal with ``mode`` on the exact ratio, NULL when the cohort has no user.

    Plan: one aggregate per (keys, cohort, user) keeps a bitmask of the ages the
    user was active at (combined on the map side, so a caller with a huge
    number of tickets is one row per cohort), then one aggregate per (keys,
    cohort) counts users and tests each age's bit.  No join, and the tickets
    are shuffled once.
    """
    group = [*keys, cohort]
    ages = list(range(first_age, last_age + 1))
    a = F.col(age)
    bit = F.when(a.between(first_age, last_age), F.call_function("shiftleft", F.lit(1), a - first_age)).otherwise(F.lit(0))
    per_user = tickets.where(F.col(cohort).isNotNull()).groupBy(*group, user).agg(F.bit_or(bit).alias("_ages"))
    has_user = F.col(user).isNotNull()

    def active_at(i: int):
        return F.count_if(has_user & ((F.col("_ages").bitwiseAND(F.lit(1 << (i - first_age)))) != 0))

    per_cohort = per_user.groupBy(*group).agg(
        F.count(user).alias("cohort_size"),
        F.bit_or("_ages").alias("_present"),
        *(active_at(i).alias(f"_a{i}") for i in ages),
    )
    cells = F.array(
        *(
            F.when(
                (F.col("_present").bitwiseAND(F.lit(1 << (i - first_age)))) != 0,
                F.struct(F.lit(i).alias(age), F.col(f"_a{i}").alias("active_users")),
            )
            for i in ages
        )
    )
    long = per_cohort.select(*group, "cohort_size", F.inline(F.array_compact(cells)))
    return long.select(
        *group,
        age,
        "active_users",
        "cohort_size",
        round_ratio("active_users", "cohort_size", digits=1, factor=100, mode=mode).alias("retention_pct"),
    )


def retention_long(clean: DataFrame) -> DataFrame:
    """Long retention matrix of the SQL preset (ties away from zero)."""
    cells = retention_cells(clean, mode="half_up")
    return cells.select(
        "cohort_month",
        "cohort_size",
        F.col("months_since_onboard").alias("month_number"),
        "active_users",
        "retention_pct",
    )


def retention_long_export(clean: DataFrame) -> DataFrame:
    """Long retention matrix of the export preset (ties to even)."""
    cells = retention_cells(clean, mode="half_even")
    return cells.select("cohort_month", "months_since_onboard", "active_users", "cohort_size", "retention_pct")


def age_columns(first_age: int = FIRST_AGE, last_age: int = LAST_AGE) -> list[str]:
    return [f"M{a}" for a in range(first_age, last_age + 1)]


def retention_wide(long: DataFrame, age: str = "months_since_onboard") -> DataFrame:
    """One row per cohort with a column per age and the cohort size.

    Built as one aggregate with a conditional maximum per age, so all twelve
    columns always exist and no pivot-value discovery job runs.  Cohorts whose
    cells are all NULL are left out.
    """
    cells = [F.max(F.when(F.col(age) == a, F.col("retention_pct"))).alias(f"M{a}") for a in range(FIRST_AGE, LAST_AGE + 1)]
    wide = long.groupBy("cohort_month").agg(
        *cells, F.max("cohort_size").alias("cohort_size"), F.count("retention_pct").alias("_filled")
    )
    return wide.where(F.col("_filled") > 0).select("cohort_month", *age_columns(), "cohort_size")


def retention_drop_points(wide: DataFrame, first: str = "M0", later: str = "M6") -> DataFrame:
    """Drop in percentage points between two ages, for cohorts that have both cells."""
    both = wide.where(F.col(first).isNotNull() & F.col(later).isNotNull())
    drop = (tenths(first) - tenths(later)).cast("double") / 10.0
    return both.select("cohort_month", first, later, drop.alias("drop_pp"))


def retention_m0_vs_m6(clean: DataFrame, first_age: int = 0, later_age: int = 6) -> DataFrame:
    """Users active at a later age against the first age, per cohort (SQL preset).

    Cohorts with nobody at the first age are dropped; the share can exceed 100
    and the loss can be negative.  Worst retention first.
    """
    age, user = F.col("months_since_onboard"), F.col("user_id")
    pairs = clean.where(age.isin(first_age, later_age)).select("cohort_month", "months_since_onboard", "user_id").distinct()
    counts = pairs.groupBy("cohort_month").agg(
        F.count_if((age == first_age) & user.isNotNull()).alias("m0_users"),
        F.count_if((age == later_age) & user.isNotNull()).alias("m6_users"),
    )
    return (
        counts.where(F.col("m0_users") > 0)
        .select(
            "cohort_month",
            "m0_users",
            "m6_users",
            round_ratio("m6_users", "m0_users", digits=1, factor=100).alias("retention_at_m6_pct"),
            (F.col("m0_users") - F.col("m6_users")).alias("users_lost_by_m6"),
        )
        .orderBy("retention_at_m6_pct")
    )


def top_users_per_cohort(clean: DataFrame, top: int = 3) -> DataFrame:
    """Users ranked ``top`` or better by ticket count within their cohort; ties kept.

    The rank filter becomes a per-partition group limit before the shuffle, so
    a large cohort sends at most its local top users across the network.
    """
    counts = clean.groupBy("cohort_month", "user_id").agg(F.count(F.lit(1)).alias("incident_count"))
    w = Window.partitionBy("cohort_month").orderBy(F.col("incident_count").desc())
    ranked = counts.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") <= top)
    return ranked.select(
        "cohort_month", "user_id", "incident_count", F.col("_rank").cast("long").alias("rank_in_cohort")
    ).orderBy("cohort_month", "rank_in_cohort")


def mean_retention_curve(wide: DataFrame) -> DataFrame:
    """Unweighted mean retention across cohorts at each age that has a filled cell."""
    cells = F.inline(
        F.array(*(F.struct(F.lit(a).alias("month_number"), F.col(f"M{a}").alias("pct")) for a in range(FIRST_AGE, LAST_AGE + 1)))
    )
    long = wide.select(cells).where(F.col("pct").isNotNull())
    return long.groupBy("month_number").agg(
        F.count("pct").alias("cohorts"),
        F.try_divide(F.sum(tenths("pct")).cast("double"), F.count("pct") * 10.0).alias("mean_retention_pct"),
    )
