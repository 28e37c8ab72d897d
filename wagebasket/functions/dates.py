"""Sequential indexes for calendar periods, so period offsets reduce to integer arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECONDS_PER_DAY = 86_400 * 10**6

# Far beyond any realistic date, but well within Spark's supported date range.
MAX_YEAR = 99_999


def month_number(date_col: str) -> Column:
    """Return the number of months from January of year 0 to the month of ``date_col``."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def quarter_number(year_col: str, quarter_col: str) -> Column:
    """Return the number of quarters from the start of year 0 to a year and quarter (1 to 4)."""
    return F.col(year_col).cast("long") * 4 + F.col(quarter_col) - 1


def quarter_start(year_col: str, quarter_col: str) -> Column:
    """Return the first day of the quarter, or null if the year or quarter is invalid."""
    is_valid = F.col(year_col).between(1, MAX_YEAR) & F.col(quarter_col).between(1, 4)
    return F.when(is_valid, F.make_date(year_col, F.col(quarter_col) * 3 - 2, F.lit(1)))


def microseconds(moment: str) -> Column:
    """Convert a timestamp without time zone to epoch microseconds, assuming 24-hour days."""
    elapsed = F.col(moment) - F.lit("1970-01-01").cast("timestamp_ntz")
    return F.call_function("div", elapsed, F.expr("INTERVAL '0.000001' SECOND"))


def micros_to_days(micros: Column) -> Column:
    """Convert a duration in microseconds to 24-hour days, rounding down."""
    floored_micros = micros - F.pmod(micros, F.lit(MICROSECONDS_PER_DAY))
    return F.call_function("div", floored_micros, F.lit(MICROSECONDS_PER_DAY)).cast(
        "int"
    )
