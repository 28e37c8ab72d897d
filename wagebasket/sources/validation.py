"""Data quality checks that count the source rows failing each rule before a refresh."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagebasket.defaults import MAX_BRANCH_LENGTH

CHECKED_SOURCES = (
    "payroll",
    "industries",
    "price_obs",
    "categories",
    "regions",
    "economies",
    "countries",
)


def validate(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per source and rule, with ``checked_rows`` and ``failed_rows``.

    Each table is pre-aggregated to a ``rows`` count per code or key before rules are evaluated.
    """
    payroll_rules = {"unknown_industry": ("industry_branch_code", tables["industries"])}
    price_rules = {
        "unknown_category": ("category_code", tables["categories"]),
        "unknown_region": ("region_code", tables["regions"]),
    }
    long_name_count = _row_count_if(F.length("name") > MAX_BRANCH_LENGTH)
    checks = [
        ("payroll", _check_facts(tables["payroll"], "payroll_year", payroll_rules)),
        ("payroll", _check_duplicate_ids(tables["payroll"], "payroll_id")),
        ("price_obs", _check_facts(tables["price_obs"], "date_from", price_rules)),
        ("price_obs", _check_duplicate_ids(tables["price_obs"], "obs_id")),
        ("industries", _check_names(tables["industries"], long_name=long_name_count)),
        ("categories", _check_names(tables["categories"])),
        ("regions", _check_names(tables["regions"])),
        ("economies", _check_economies(tables["economies"], tables["countries"])),
        ("countries", _check_countries(tables["countries"])),
    ]
    result_dfs = [
        df.select(F.lit(source).alias("source"), "*") for source, df in checks
    ]
    return reduce(DataFrame.union, result_dfs)


def _row_count_if(condition: Column) -> Column:
    return F.when(condition, F.col("rows"))


def _aggregate_failures(counts_df: DataFrame, **failures: Column) -> DataFrame:
    """Sum failed rows across groups, returning one row per rule even for empty input."""
    results = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.coalesce(F.sum("rows"), F.lit(0)).alias("checked_rows"),
            F.coalesce(F.sum(failed_count), F.lit(0)).alias("failed_rows"),
        )
        for rule, failed_count in failures.items()
    ]
    return counts_df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def _check_facts(
    facts_df: DataFrame,
    period_col: str,
    foreign_key_rules: Mapping[str, tuple[str, DataFrame]],
) -> DataFrame:
    counts_df = facts_df.groupBy(*[key for key, _ in foreign_key_rules.values()]).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("value") > 0).alias("positive"),
        F.count(period_col).alias("dated"),
    )
    unmatched_counts = {}
    for rule, (key, lookup_df) in foreign_key_rules.items():
        codes_df = lookup_df.select(F.col("code").alias(f"listed_{key}"))
        counts_df = counts_df.join(
            codes_df, F.col(key) == F.col(f"listed_{key}"), "left"
        )
        unmatched_counts[rule] = _row_count_if(F.col(f"listed_{key}").isNull())
    return _aggregate_failures(
        counts_df,
        bad_value=F.col("rows") - F.col("positive"),
        no_period=F.col("rows") - F.col("dated"),
        **unmatched_counts,
    )


def _check_duplicate_ids(facts_df: DataFrame, id_col: str) -> DataFrame:
    """Count duplicate IDs using bitmaps, so that 64 consecutive IDs are shuffled as one row."""
    bitmask = F.expr(f"shiftleft(1L, int({id_col} & 63))")
    counts_df = facts_df.groupBy(F.shiftright(id_col, 6)).agg(
        F.count("*").alias("rows"), F.bit_count(F.bit_or(bitmask)).alias("ids")
    )
    return _aggregate_failures(counts_df, repeated=F.col("rows") - F.col("ids"))


def _check_countries(countries_df: DataFrame) -> DataFrame:
    counts_df = countries_df.groupBy(F.lower("country").alias("name")).agg(
        F.count("*").alias("rows")
    )
    return _aggregate_failures(
        counts_df, repeated=_row_count_if(F.col("name").isNotNull()) - 1
    )


def _check_names(lookup_df: DataFrame, **extra_rules: Column) -> DataFrame:
    return _aggregate_failures(
        lookup_df.groupBy("name").agg(F.count("*").alias("rows")),
        no_name=_row_count_if(F.col("name").isNull()),
        shared_name=_row_count_if(F.col("name").isNotNull() & (F.col("rows") > 1)),
        **extra_rules,
    )


def _check_economies(economies_df: DataFrame, countries_df: DataFrame) -> DataFrame:
    country_names_df = countries_df.select(
        F.lower("country").alias("listed")
    ).distinct()
    counts_df = (
        economies_df.groupBy(F.lower("country").alias("name"), "year")
        .agg(F.count("*").alias("rows"), F.count("gdp").alias("with_gdp"))
        .join(country_names_df, F.col("name") == F.col("listed"), "left")
    )
    return _aggregate_failures(
        counts_df,
        no_gdp=F.col("rows") - F.col("with_gdp"),
        unknown_country=_row_count_if(F.col("listed").isNull()),
        repeated=_row_count_if(F.col("name").isNotNull() & F.col("year").isNotNull())
        - 1,
    )
