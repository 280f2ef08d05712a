"""Lenient number reading and exact rounding.

Rates, means and durations are rounded on their exact value.  Ratios are
computed from integer numerators and denominators with integer division, so a
tie such as 1 of 16 users (6.25 %) rounds the same way on every engine and
partitioning, and sums do not depend on the order rows are added in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions.text import col

# Leading integer, after optional white space: '6m' -> 6, ' 4 ' -> 4, '3.7' -> 3.
INT_PREFIX = r"^\s*([+-]?[0-9]+)"
# Leading decimal number with optional exponent: '12.5h' -> 12.5, '1e2' -> 100.
REAL_PREFIX = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
# A whole text that is a decimal number: '3.7', '-1', '1e1'.
REAL_WHOLE = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

WIDE = "decimal(38,0)"
# Hours are summed as whole micro-hours so that means are exact.
HOUR_UNITS = 1_000_000
# Values from here on are too large to be summed exactly; groups that hold one
# are averaged in double precision, where tenths no longer matter.
EXACT_BELOW = 1e15


def leading_int(c: str | Column, default: int | None = 0) -> Column:
    """Integer prefix of the text (white space skipped), ``default`` when there is none.

    NULL input stays NULL.  A prefix too large for an int also gives ``default``.
    """
    c = col(c)
    parsed = F.regexp_extract(c, INT_PREFIX, 1).try_cast("int")
    return F.when(c.isNotNull(), F.coalesce(parsed, F.lit(default)))


def leading_real(c: str | Column, default: float | None = 0.0) -> Column:
    """Decimal prefix of the text, exponent allowed; ``default`` when there is none."""
    c = col(c)
    parsed = F.regexp_extract(c, REAL_PREFIX, 1).try_cast("double")
    return F.when(c.isNotNull(), F.coalesce(parsed, F.lit(default)))


def whole_number_truncated(c: str | Column) -> Column:
    """The whole text read as a decimal number and truncated toward zero; 0 otherwise."""
    c = col(c)
    value = F.when(c.rlike(REAL_WHOLE), c.try_cast("double"))
    return F.coalesce(value.try_cast("int"), F.lit(0))


def _div(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero (exact on wide decimals)."""
    return F.call_function("div", a, b)


def round_ratio(
    num: str | Column,
    den: str | Column,
    digits: int = 1,
    factor: int = 1,
    mode: str = "half_up",
) -> Column:
    """``factor * num / den`` rounded to ``digits`` decimals on the exact value.

    ``num`` and ``den`` must be integer-valued.  ``mode`` is ``half_up`` (ties away
    from zero) or ``half_even`` (ties to the even neighbour).  NULL when ``den`` is
    0 or NULL, or ``num`` is NULL.  Returns a double.
    """
    scale = 10**digits
    n = col(num).cast(WIDE) * F.lit(factor * scale).cast(WIDE)
    d = col(den).cast(WIDE)
    sign = F.when(n < 0, F.lit(-1)).otherwise(F.lit(1))
    m = F.abs(n)
    if mode == "half_up":
        q = _div(m * 2 + d, d * 2)
    elif mode == "half_even":
        q0 = _div(m, d)
        twice_rest = (m - q0 * d) * 2
        bump = (twice_rest > d) | ((twice_rest == d) & (F.pmod(q0, F.lit(2)) == 1))
        q = q0 + F.when(bump, F.lit(1)).otherwise(F.lit(0))
    else:
        raise ValueError(f"unknown rounding mode {mode!r}")
    out = (q * sign).cast("double") / F.lit(float(scale))
    return F.when(d != 0, out)


def round_value(c: str | Column, digits: int = 1, mode: str = "half_up", units: int = HOUR_UNITS) -> Column:
    """Round a double on its decimal value (read at ``units`` resolution).

    Values of ``EXACT_BELOW`` or more, infinite ones included, stay as they are.
    """
    exact = round_ratio(to_units(c, units), F.lit(units), digits=digits, mode=mode)
    return F.coalesce(exact, col(c))


def to_units(c: str | Column, units: int = HOUR_UNITS) -> Column:
    """Exact integer count of ``1/units`` steps in a double's decimal value; NULL from ``EXACT_BELOW`` on."""
    places = len(str(units)) - 1
    value = F.when(F.abs(col(c)) < EXACT_BELOW, col(c))
    return (value.cast(f"decimal(38,{places})") * F.lit(units)).cast(WIDE)


def mean_rounded(sum_units: Column, count: Column, digits: int = 1, mode: str = "half_up", units: int = HOUR_UNITS) -> Column:
    """Exact mean from a sum of units and a count, rounded; NULL when the count is 0."""
    return round_ratio(sum_units, count.cast(WIDE) * F.lit(units), digits=digits, mode=mode)


def mean_of(values: str, digits: int = 1, mode: str = "half_up") -> Column:
    """Aggregate: the mean of the non-NULL values, rounded on its exact value.

    A group with a value of ``EXACT_BELOW`` or more has its mean in double
    precision, so one junk value neither stops a query nor goes unnoticed.
    """
    units = to_units(values)
    exact = mean_rounded(F.sum(units), F.count(units), digits=digits, mode=mode)
    return F.when(F.count(units) == F.count(values), exact).otherwise(F.round(F.avg(values), digits))


def tenths(c: str | Column) -> Column:
    """A one-decimal double as an exact integer number of tenths."""
    return to_units(c, 10)
