"""Exact arithmetic on money and percentages, always rounding half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

Operand = Column | str

# Relative tolerance, well above the floating-point error accumulated when computing a quotient.
_MARGIN = 1e-14


def _column(operand: Operand) -> Column:
    return F.col(operand) if isinstance(operand, str) else operand


def round_decimal(value: Operand, places: int) -> Column:
    """Round ``value`` by casting it to ``decimal(18, places)``."""
    return _column(value).cast(f"decimal(18,{places})")


def safe_divide(
    numerator: Operand, denominator: Operand, places: int, times: int = 1
) -> Column:
    """Divide integers or decimals, multiply by ``times`` and round once to ``decimal(18, places)``.

    Returns null if the denominator is zero or the result overflows.

    Spark's decimal ``/`` is slow and rounds to as few as six places, which can cause double
    rounding errors. A floating-point fast path handles nearly every row. Values too close to a
    rounding tie fall back to exact integer division, in units of half the last decimal place.
    """
    dividend = _column(numerator)
    divisor = _column(denominator)
    scale_factor = times * 10**places
    estimate = F.try_divide(dividend.cast("double"), divisor)
    lower, upper = (
        F.rint(estimate * (scale_factor * (1 + error))) for error in (-_MARGIN, _MARGIN)
    )
    half_units = F.when(lower == upper, lower.cast("long") * 2).when(
        F.abs(estimate) < 2.0**61 / scale_factor,
        F.call_function("div", dividend * Decimal(2 * scale_factor), divisor),
    )
    return (half_units * Decimal(5).scaleb(-places - 1)).try_cast(
        f"decimal(18,{places})"
    )


def mean(value: Operand, places: int) -> Column:
    """Return an aggregate expression for the mean of the non-null values, rounded once."""
    return safe_divide(F.sum(value), F.count(value), places)


def pct_change(new: Operand, old: Operand) -> Column:
    """Return the percent change from ``old`` to ``new`` to two places; null if ``old`` is zero."""
    return safe_divide(_column(new) - _column(old), old, 2, times=100)


def pct_change_of_ratios(
    new: tuple[Operand, Operand], old: tuple[Operand, Operand]
) -> Column:
    """Return the :func:`pct_change` between two unrounded (numerator, denominator) ratios."""
    return pct_change(
        _column(new[0]) * _column(old[1]), _column(old[0]) * _column(new[1])
    )


def growth_gap(pct: Operand, other_pct: Operand) -> Column:
    """Return the difference between two rounded growth rates, in percentage points."""
    return round_decimal(_column(pct) - _column(other_pct), 2)


def trend_label(pct: Operand) -> Column:
    """Label a growth rate ``Increase``, ``No change`` or ``Decrease`` by sign, preserving nulls."""
    growth = _column(pct)
    return (
        F.when(growth > 0, "Increase")
        .when(growth == 0, "No change")
        .when(growth < 0, "Decrease")
    )
