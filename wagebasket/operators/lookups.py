"""Code-to-name lookups and aggregation by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def names_by_code(lookup_df: DataFrame, code_col: str, name_col: str) -> DataFrame:
    """Alias the columns of a (code, name) lookup table to ``code_col`` and ``name_col`` for a join."""
    return lookup_df.select(
        F.col("code").alias(code_col), F.col("name").alias(name_col)
    )


def with_name(
    df: DataFrame, code_col: str, lookup_df: DataFrame, name_col: str
) -> DataFrame:
    """Look up ``code_col`` and add its name as ``name_col``, which is null for unmatched codes."""
    return df.join(names_by_code(lookup_df, code_col, name_col), code_col, "left")


def sum_by_key(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum partial totals per key, preserving the measure column names."""
    return df.groupBy(*keys).agg(
        *[F.sum(measure).alias(measure) for measure in measures]
    )
