"""Skew-tolerant joins against materialized tables of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagebasket.operators.broadcasts import is_small
from wagebasket.storage.scratch import stage

ROWS_PER_SALT = 50_000
SAMPLED_ROWS_PER_SALT = 50
MAX_HOT_KEYS = 100_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if its files are small."""
    return F.broadcast(df) if is_small(df) else df


def lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, salt_by: Column, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to the materialized ``lookup_df`` on a ``key`` that may be heavily skewed.

    A small lookup table is broadcast. Otherwise hot keys are detected by sampling and salted by a
    hash of ``salt_by``, with one salt per :data:`ROWS_PER_SALT` rows, and their lookup rows are
    replicated for each salt. Null keys never match, so they are spread across all partitions.
    Sampling affects only partition balance, never the result.
    """
    if is_small(lookup_df):
        return rows.join(F.broadcast(lookup_df), key, how)
    n_salts_col = make_unique_column_name("salts", rows, lookup_df)
    salt_col = make_unique_column_name("salt", rows, lookup_df)
    hot_keys_df = find_hot_keys(rows, key, n_salts_col)
    n_salts = F.coalesce(n_salts_col, F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys_df, key, "left")
            .withColumn(salt_col, salt)
            .drop(n_salts_col)
        )

    salt_hash = F.xxhash64(salt_by)
    salted_df = add_salt(
        rows,
        F.when(F.col(key).isNull(), salt_hash).otherwise(F.pmod(salt_hash, n_salts)),
    )
    replicated_df = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0).cast("long"), n_salts - 1))
    )
    return salted_df.join(replicated_df, [key, salt_col], how).drop(salt_col)


def find_hot_keys(rows: DataFrame, key: str, n_salts_col: str) -> DataFrame:
    """Return the keys that need more than one task, with their salt counts in ``n_salts_col``.

    The result has a broadcast hint and is capped at the :data:`MAX_HOT_KEYS` most frequent keys.
    Any other key has too small a share of the rows to cause a straggler task.
    """
    hot_keys_df = stage(
        rows.select(key)
        .sample(min(1.0, SAMPLED_ROWS_PER_SALT / ROWS_PER_SALT), seed=0)
        .groupBy(key)
        .agg(
            F.ceil(F.count("*") / min(SAMPLED_ROWS_PER_SALT, ROWS_PER_SALT)).alias(
                n_salts_col
            )
        )
        .filter(F.col(n_salts_col) > 1)
        .orderBy(F.desc(n_salts_col))
        .limit(MAX_HOT_KEYS)
    )
    return F.broadcast(hot_keys_df)


def make_unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that doesn't collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
