"""DuckDB SQL equivalents of :mod:`wagebasket.functions.decimals`.

DuckDB divides decimals in floating point, so operands are scaled to integer hundredths.
"""


def safe_divide(numerator: str, denominator: str, places: int) -> str:
    """Build SQL that truncates the exact quotient to ``places + 1`` decimals, then rounds it."""
    dividend = f"(({numerator})::DECIMAL(38, 2) * {10 ** (places + 3)})::HUGEINT"
    divisor = f"nullif((({denominator})::DECIMAL(38, 2) * 100)::HUGEINT, 0)"
    scale_factor = "0." + "0" * places + "1"
    truncated = f"({dividend} // {divisor})::DECIMAL(30, 0) * {scale_factor}"
    return f"round({truncated}, {places})::DECIMAL(18, {places})"


def mean(value: str, places: int) -> str:
    """Build SQL for the rounded mean of the non-null values."""
    return safe_divide(f"sum({value})", f"count({value})", places)


def pct_change(new: str, old: str) -> str:
    """Build SQL for the percent change from ``old`` to ``new``, rounded to two places."""
    return safe_divide(f"(({new})::DECIMAL(38, 2) - ({old})) * 100", old, 2)
