"""Standardize spelling variants that split one food into several price series."""

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wagebasket.operators.skew import skewed_lookup
from wagebasket.storage.scratch import stage


def harmonise_food_names(categories: DataFrame, price_obs: DataFrame) -> DataFrame:
    """Map each category code to its food's most observed spelling and count the ``spellings``.

    Names match if they differ only in surrounding spaces, case and Unicode composition. Ties go to
    the first spelling in code point order, and a null name matches nothing.
    """
    observation_counts = (
        price_obs.select("obs_id", F.col("category_code").alias("code"))
        .distinct()
        .groupBy("code")
        .agg(F.count("*").alias("observations"))
    )
    category_counts = stage(
        categories.join(observation_counts, "code", "left").fillna({"observations": 0})
    )
    spellings = stage(
        category_counts.filter(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.sum("observations").alias("use"))
        .withColumn("food", F.arrow_udf(_normalize_spelling, StringType())("name"))
    )
    canonical_names = spellings.groupBy("food").agg(
        F.min(F.struct(-F.col("use"), "name"))["name"].alias("harmonised_name"),
        F.count("*").alias("spellings"),
    )
    harmonised = skewed_lookup(
        category_counts, spellings.join(canonical_names, "food"), ["name"]
    ).fillna({"spellings": 0})
    return harmonised.select(
        "code", "name", "harmonised_name", "spellings", "observations"
    )


def _normalize_spelling(names: pa.Array) -> pa.Array:
    """Trim, lowercase and NFC-normalize names in Python, as Spark has no Unicode normalization."""
    normalized = (
        unicodedata.normalize("NFC", name.strip(" ").lower())
        for name in names.to_pylist()
    )
    return pa.array(normalized, pa.string())
