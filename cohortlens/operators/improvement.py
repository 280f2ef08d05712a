"""Whether service improves: the change per month of breaches and hours, at an equal mix of tickets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.vocab import DONE_STATES

AXES = {"incident": "incident_month", "cohort": "cohort_month"}
OUTCOMES = ("breach", "hours")
MIX = ("priority", "category", "assignment_group")
_MONTH = r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"


def _month_number(month: Column) -> Column:
    """Calendar months since year 0, NULL unless the text is exactly yyyy-MM."""
    return F.when(month.rlike(_MONTH), F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int"))


def improvement_trend(clean: DataFrame) -> DataFrame:
    """Slopes of breaches (0 or 100) and hours of finished tickets over months, for both axes; always four rows.

    ``adjusted_change`` compares tickets only with others of the same priority,
    category and group, so a change in what is reported does not pass for a change
    in how it is handled.  One pass over the tickets gives the sums of squares of
    every combination; the slopes follow from these.
    """
    done = clean.where(F.col("state").isin(list(DONE_STATES)) & F.col("calc_resolution_hrs").isNotNull())
    places = F.array(*(F.struct(F.lit(axis).alias("axis"), _month_number(F.col(c)).alias("month")) for axis, c in AXES.items()))
    tickets = done.select(
        *MIX,
        F.when(F.col("sla_breached") == "Yes", 100.0).otherwise(0.0).alias("breach"),
        F.col("calc_resolution_hrs").cast("double").alias("hours"),
        F.inline(places),
    ).where(F.col("month").isNotNull())

    n, spread = F.count(F.lit(1)), F.min("month") < F.max("month")
    sums = tickets.groupingSets([["axis"], ["axis", *MIX]], "axis", *MIX).agg(
        (F.grouping("priority") == 1).alias("whole"),
        n.alias("n"),
        F.when(spread, F.var_pop("month") * n).otherwise(0.0).alias("months"),
        *(F.when(spread, F.covar_pop("month", y) * n).otherwise(0.0).alias(f"{y}_by_month") for y in OUTCOMES),
        *((F.var_pop(y) * n).alias(f"{y}_squares") for y in OUTCOMES),
    )

    def over(axis: str, whole: bool, value: str) -> Column:
        return F.sum(F.when((F.col("axis") == axis) & (F.col("whole") == whole), F.col(value)))

    rows = []
    for axis in AXES:
        months, count = over(axis, False, "months"), F.coalesce(over(axis, True, "n"), F.lit(0))
        combinations = F.count_if((F.col("axis") == axis) & ~F.col("whole"))
        freedom = count - combinations - 1
        for y in OUTCOMES:
            slope = F.try_divide(over(axis, False, f"{y}_by_month"), months)
            left = F.greatest(over(axis, False, f"{y}_squares") - slope * over(axis, False, f"{y}_by_month"), F.lit(0.0))
            rows.append(
                F.struct(
                    F.lit(y).alias("outcome"),
                    F.lit(axis).alias("axis"),
                    count.alias("tickets"),
                    F.try_divide(over(axis, True, f"{y}_by_month"), over(axis, True, "months")).alias("change_per_month"),
                    slope.alias("adjusted_change"),
                    F.when((freedom > 0) & slope.isNotNull(), F.sqrt(F.try_divide(F.try_divide(left, freedom), months))).alias("std_error"),
                )
            )
    return sums.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
