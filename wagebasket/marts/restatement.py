"""Original and restated editions of the wage and price mart, and the change log between them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.concurrency import run_concurrently
from wagebasket.marts import wage_price
from wagebasket.operators.broadcasts import broadcast_if_small
from wagebasket.storage.scratch import create_scratch_folder
from wagebasket.storage.tables import read_table, replace_table

CHANGES_SCHEMA = (
    "branch string, payroll_year int, foodstuff string, change string, "
    "wage_before decimal(18,0), wage_after decimal(18,0), "
    "price_before decimal(18,2), price_after decimal(18,2)"
)

# A (wage panel, price panel) pair.
Panels = tuple[DataFrame, DataFrame]


def corrected_observations(price_obs: DataFrame, exported: DataFrame) -> DataFrame:
    """Deduplicate the observations and append all exported prices."""
    columns = ["value", "category_code", "region_code", "date_from"]
    deduplicated = price_obs.select("obs_id", *columns).distinct()
    return deduplicated.select(columns).union(exported.select(columns))


def write_editions(first: Panels, restated: Panels, folder: str) -> None:
    """Overwrite the marts in ``folder/first`` and ``folder/restated``, and the change log.

    All four panels are materialized and validated before any existing output is modified.
    """
    spark = first[0].sparkSession
    with create_scratch_folder(spark, "editions") as staging_dir:
        before, after = run_concurrently(
            spark,
            lambda: wage_price.stage_panels(*first, f"{staging_dir}/first"),
            lambda: wage_price.stage_panels(*restated, f"{staging_dir}/restated"),
        )
        run_concurrently(
            spark,
            lambda: wage_price.store_staged(*before, f"{folder}/first"),
            lambda: wage_price.store_staged(*after, f"{folder}/restated"),
            lambda: replace_table(changes(before, after), f"{folder}/changes"),
        )


def read_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored change log."""
    return read_table(spark, f"{folder}/changes", CHANGES_SCHEMA)


def changes(before: Panels, after: Panels) -> DataFrame:
    """Return the ``inserted``, ``deleted`` and ``updated`` mart rows, with old and new values.

    The panels are compared before the join fans them out, which avoids shuffling either mart.
    """
    wage_diff = _compare_panels(before[0], after[0], "avg_wage_per_branch", "wage")
    old_prices, new_prices = (
        wage_price.pad_price_years(*panels) for panels in (before, after)
    )
    price_diff = _compare_panels(old_prices, new_prices, "avg_price_year", "price")

    def exists_in(side: str) -> Column:
        return F.col(f"wage_{side}").isNotNull() & F.col(f"price_{side}").isNotNull()

    is_unchanged = F.expr("wage_before <=> wage_after AND price_before <=> price_after")
    change_type = (
        F.when(
            exists_in("before") & exists_in("after"), F.when(~is_unchanged, "updated")
        )
        .when(exists_in("before"), "deleted")
        .when(exists_in("after"), "inserted")
    )
    value_cols = [
        F.when(exists_in(side), F.col(f"{prefix}_{side}.figure")).alias(
            f"{prefix}_{side}"
        )
        for prefix in ("wage", "price")
        for side in ("before", "after")
    ]
    return (
        price_diff.join(
            broadcast_if_small(wage_diff),
            F.col("year").eqNullSafe(F.col("payroll_year")),
        )
        .select(
            "branch",
            "payroll_year",
            "foodstuff",
            change_type.alias("change"),
            *value_cols,
        )
        .filter(F.col("change").isNotNull())
    )


def _compare_panels(
    before: DataFrame, after: DataFrame, measure_col: str, name: str
) -> DataFrame:
    """Return each key's before and after values as structs. A null struct means a missing row."""
    before_col = f"{name}_before"
    after_col = f"{name}_after"
    value_struct = F.struct(F.col(measure_col).alias("figure"))
    return (
        before.withColumn(before_col, value_struct)
        .unionByName(
            after.withColumn(after_col, value_struct), allowMissingColumns=True
        )
        .groupBy(before.drop(measure_col).columns)
        .agg(F.max(before_col).alias(before_col), F.max(after_col).alias(after_col))
    )
