"""Name matching helpers. Case-insensitive where noted; always accent- and whitespace-sensitive."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def isin_ignore_case(column: str, *names: str) -> Column:
    """Return whether the column equals one of ``names``, ignoring case."""
    return F.lower(column).isin([F.lower(F.lit(name)) for name in names])


def contains_none(column: str, terms: Iterable[str]) -> Column:
    """Return whether the column is non-null and contains none of ``terms``, ignoring case."""
    conditions = [F.lower(column).contains(F.lower(F.lit(term))) for term in terms]
    return F.col(column).isNotNull() & ~reduce(or_, conditions, F.lit(False))


def enforce_max_length(column: str, max_length: int) -> Column:
    """Return the column unchanged, failing the job if a value exceeds ``max_length`` characters."""
    message = F.concat(
        F.lit(f"{column} is longer than {max_length} characters: "), F.col(column)
    )
    return F.when(F.length(column) > max_length, F.raise_error(message)).otherwise(
        F.col(column)
    )
