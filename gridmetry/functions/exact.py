"""Exact sums and means of the 4-decimal measures, with half-up rounding.

Every measure in a reading has at most four decimal places.  Summing doubles
and then rounding makes the last digit depend on summation order, which Spark
does not fix.  Instead each value is turned into an integer count of 1e-4
units, the counts are summed as ``bigint`` (exact, cheap, and combinable in
partial aggregation), and rounding to ``k`` places is done in integer
arithmetic at the very end.  The final ``bigint -> double`` division is a
single correctly rounded IEEE operation, so the result is the double closest
to the exact decimal answer.

Usage is two-phase: aggregate ``sum_units(...)`` and ``F.count(...)`` in a
``groupBy``, then turn the named results into doubles with ``rounded_sum``,
``rounded_mean``, ``units_to_double`` or ``exact_mean``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Measures carry four decimal places; one unit is 1e-4 of the measure.
UNIT_DIGITS = 4
UNITS_PER_ONE = 10**UNIT_DIGITS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def units(c: str | Column) -> Column:
    """Exact 1e-4 units of a 4-decimal value as bigint (null stays null; a
    NaN or infinite value, which no meter can report, counts as missing).  A
    finite value too large for exact sums is an error."""
    finite = F.abs(_col(c)) < F.lit(float("inf"))
    return F.when(finite, F.round(_col(c) * F.lit(float(UNITS_PER_ONE))).cast("long"))


def sum_units(c: str | Column) -> Column:
    """Aggregate: exact sum of a 4-decimal measure, in 1e-4 units."""
    return F.sum(units(c))


def _half_up_div(num: str, den: str) -> str:
    """SQL text of num / den rounded half away from zero, for den > 0."""
    return (
        f"CASE WHEN ({num}) >= 0 THEN (2 * ({num}) + ({den})) div (2 * ({den})) "
        f"ELSE -((2 * -({num}) + ({den})) div (2 * ({den}))) END"
    )


def rounded_sum(units_sum: str, k: int) -> Column:
    """A sum in 1e-4 units, rounded half-up to ``k`` (0-4) places, as double."""
    if not 0 <= k <= UNIT_DIGITS:
        raise ValueError("k must lie in 0..4")
    step = 10 ** (UNIT_DIGITS - k)
    q = _half_up_div(_q(units_sum), f"CAST({step} AS BIGINT)")
    return F.expr(f"CAST(({q}) AS DOUBLE) / {float(10**k)}")


def rounded_mean(units_sum: str, count: str, k: int) -> Column:
    """Mean = sum / count, rounded half-up to ``k`` places; null when count is 0."""
    if not 0 <= k <= UNIT_DIGITS:
        raise ValueError("k must lie in 0..4")
    step = 10 ** (UNIT_DIGITS - k)
    den = f"(CAST({_q(count)} AS BIGINT) * {step})"
    q = _half_up_div(_q(units_sum), den)
    return F.expr(
        f"CASE WHEN {_q(count)} > 0 THEN CAST(({q}) AS DOUBLE) / {float(10**k)} END"
    )


def units_to_double(units_sum: str | Column) -> Column:
    """An exact unit sum as the nearest double, unrounded."""
    return _col(units_sum).cast("double") / F.lit(float(UNITS_PER_ONE))


def exact_mean(units_sum: str, count: str) -> Column:
    """Unrounded mean: the double nearest to sum / count; null when count is 0."""
    return F.when(
        F.col(count) > 0,
        F.col(units_sum).cast("double")
        / (F.col(count).cast("double") * F.lit(float(UNITS_PER_ONE))),
    )


def cents_to_double(cents: str | Column) -> Column:
    """A 2-decimal value held as integer hundredths, as the nearest double."""
    return _col(cents).cast("double") / F.lit(100.0)


def rounded_units(units_sum: str, k: int) -> Column:
    """A unit sum rounded half-up to ``k`` places, kept as integer 10^-k steps."""
    step = 10 ** (UNIT_DIGITS - k)
    return F.expr(_half_up_div(_q(units_sum), f"CAST({step} AS BIGINT)"))
