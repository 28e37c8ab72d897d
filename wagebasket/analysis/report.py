"""Answer the five research questions from the two stored marts, together or individually."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wagebasket.analysis import (
    gdp_effects,
    price_trends,
    price_wage_gaps,
    purchasing,
    wage_trends,
)
from wagebasket.concurrency import shared_property, run_concurrently
from wagebasket.marts import gdp, wage_price
from wagebasket.storage.scratch import create_scratch_folder, stage
from wagebasket.storage.tables import replace_table, replace_view

VIEWS = ("wage_declines", "yearly_wage_price")

# Maps each label column to its data type, followed by its possible names in the result tables.
LABELS = {
    "branch": ("string", "branch"),
    "foodstuff": ("string", "foodstuff", "item"),
    "year": (
        "int",
        "year",
        "payroll_year",
        "cur_year",
        "current_year",
        "end_year",
        "price_year",
    ),
}


class StoredMarts:
    """Lazily loaded analysis inputs from the marts in ``marts_dir``.

    The wage and price mart is reduced to two panels, staged in the new directory ``staging_dir``.
    """

    def __init__(self, spark: SparkSession, marts_dir: str, staging_dir: str):
        self._spark = spark
        self._marts_dir = marts_dir
        self._staging = staging_dir

    @shared_property
    def wages(self) -> DataFrame:
        """The wage panel."""
        return stage(
            wage_price.read_wages(self._spark, self._marts_dir),
            f"{self._staging}/wages",
        )

    @shared_property
    def prices(self) -> DataFrame:
        """The price panel, limited to years with wage data."""
        prices = wage_price.read_prices(self._spark, self._marts_dir, self.wages)
        return stage(prices, f"{self._staging}/prices")

    @shared_property
    def price_pairs(self) -> DataFrame:
        """Prices paired with the previous year's prices, reused by four results."""
        return stage(
            price_trends.price_pairs(self.prices), f"{self._staging}/price_pairs"
        )

    @shared_property
    def booms(self) -> DataFrame:
        """The home country's years of strong GDP growth."""
        return gdp_effects.booms(gdp.read(self._spark, self._marts_dir))


def _analyze_wage_growth(marts: StoredMarts) -> dict[str, DataFrame]:
    declines = wage_trends.wage_declines(marts.wages)
    return {
        "overall_wage_growth": wage_trends.overall_wage_growth(marts.wages),
        "matched_wage_growth": wage_trends.matched_wage_growth(marts.wages),
        "total_wage_growth": wage_trends.total_wage_growth(marts.wages),
        "industry_wage_trend": wage_trends.industry_wage_trend(marts.wages),
        "wage_declines": declines,
        "ranked_wage_declines": wage_trends.ranked_wage_declines(declines),
        "declines_per_year": wage_trends.declines_per_year(declines),
        "declines_per_industry": wage_trends.declines_per_industry(declines),
    }


def _analyze_purchasing_power(marts: StoredMarts) -> dict[str, DataFrame]:
    return {"purchasing_power": purchasing.purchasing_power(marts.wages, marts.prices)}


def _analyze_price_growth(marts: StoredMarts) -> dict[str, DataFrame]:
    return {
        "lowest_price_growth": price_trends.lowest_price_growth(marts.price_pairs),
        "total_price_growth": price_trends.total_price_growth(marts.prices),
    }


def _analyze_price_wage_gaps(marts: StoredMarts) -> dict[str, DataFrame]:
    wages = marts.wages
    price_pairs = marts.price_pairs
    yearly_summary = price_wage_gaps.yearly_wage_price(wages, marts.prices)
    return {
        "yearly_wage_price": yearly_summary,
        "price_wage_gap": price_wage_gaps.price_wage_gap(yearly_summary),
        "industry_price_wage_gap": price_wage_gaps.industry_price_wage_gap(
            wages, price_pairs
        ),
    }


def _analyze_gdp_effects(marts: StoredMarts) -> dict[str, DataFrame]:
    booms = marts.booms
    wages = marts.wages
    price_pairs = marts.price_pairs
    return {
        "gdp_wage_same_year": gdp_effects.gdp_wage_same_year(wages, booms),
        "gdp_wage_next_year": gdp_effects.gdp_wage_next_year(wages, booms),
        "gdp_price_same_year": gdp_effects.gdp_price_same_year(price_pairs, booms),
        "gdp_price_next_year": gdp_effects.gdp_price_next_year(price_pairs, booms),
    }


# Maps each question number to the function that returns its results, keyed by name.
QUESTIONS = {
    1: _analyze_wage_growth,
    2: _analyze_purchasing_power,
    3: _analyze_price_growth,
    4: _analyze_price_wage_gaps,
    5: _analyze_gdp_effects,
}


def register_views(spark: SparkSession, marts_dir: str) -> None:
    """Register ``wage_price_mart``, ``gdp_mart`` and the 18 results as session SQL views."""
    replace_view(wage_price.read(spark, marts_dir), "wage_price_mart")
    replace_view(gdp.read(spark, marts_dir), "gdp_mart")
    marts = StoredMarts(spark, marts_dir, create_scratch_folder(spark, "panels").path)
    for analyze in QUESTIONS.values():
        for name, df in analyze(marts).items():
            replace_view(df, name)


def deliver_answer(
    spark: SparkSession, marts_dir: str, output_dir: str, question: int
) -> DataFrame:
    """Write each result of one question to ``output_dir/<name>``, reading only the required inputs.

    Returns one row per written row, with its industry, food, latest year and last numeric column.
    """
    if question not in QUESTIONS:
        raise ValueError(f"there is no question {question}; they are {list(QUESTIONS)}")

    def normalize_schema(name: str, df: DataFrame) -> DataFrame:
        label_cols = [
            F.coalesce(*set(aliases) & set(df.columns), F.lit(None).cast(dtype)).alias(
                label
            )
            for label, (dtype, *aliases) in LABELS.items()
        ]
        measure_col = F.col(_measure(df)).cast("decimal(38,2)").alias("measure")
        id_cols = F.lit(question).alias("question"), F.lit(name).alias("analysis")
        return df.select(*id_cols, *label_cols, measure_col)

    results = _write_results(spark, marts_dir, output_dir, [question])
    return reduce(
        DataFrame.union, (normalize_schema(name, df) for _, name, df in results)
    )


def write_answers(spark: SparkSession, marts_dir: str, output_dir: str) -> DataFrame:
    """Write all 18 results to ``output_dir/<name>`` and return their control totals.

    Also registers the two :data:`VIEWS` in the session.
    """

    def select_control_rows(name: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(name), F.lit(None), F.lit(1), _measure(df))

    def build_placeholder(question: int, name: str) -> Column:
        """Build a zero-count row so that an empty result still appears in the totals."""
        return F.struct(F.lit(name), F.lit(question), F.lit(0), F.lit(None))

    results = _write_results(spark, marts_dir, output_dir, list(QUESTIONS))
    for _, name, df in results:
        if name in VIEWS:
            replace_view(df, name)
    placeholders = F.array(
        *(build_placeholder(question, name) for question, name, _ in results)
    )
    control_dfs = (select_control_rows(name, df) for _, name, df in results)
    return (
        reduce(
            DataFrame.union,
            control_dfs,
            spark.range(1, numPartitions=1).select(F.inline(placeholders)),
        )
        .toDF("analysis", "question", "rows", "measure")
        .groupBy("analysis")
        .agg(
            F.max("question").alias("question"),
            F.sum("rows").alias("row_count"),
            F.sum("measure").cast("decimal(38,2)").alias("measure_total"),
        )
        .orderBy("question", "analysis")
    )


def _write_results(
    spark: SparkSession, marts_dir: str, output_dir: str, questions: list[int]
) -> list[tuple[int, str, DataFrame]]:
    """Write each result and return its question, its name and a DataFrame of the written table.

    Sort order is preserved within each file and across files in filename order. Each question
    starts as soon as its input panels are staged.
    """

    def write_result(
        question: int, name: str, df: DataFrame
    ) -> tuple[int, str, DataFrame]:
        replace_table(df, f"{output_dir}/{name}")
        return (
            question,
            name,
            spark.read.schema(df.schema).parquet(f"{output_dir}/{name}"),
        )

    def run_question(
        marts: StoredMarts, question: int
    ) -> list[tuple[int, str, DataFrame]]:
        results = QUESTIONS[question](marts).items()
        return run_concurrently(
            spark, *(partial(write_result, question, *result) for result in results)
        )

    with create_scratch_folder(spark, "panels") as staging_dir:
        marts = StoredMarts(spark, marts_dir, staging_dir)
        question_results = run_concurrently(
            spark, *(partial(run_question, marts, question) for question in questions)
        )
    return [result for results in question_results for result in results]


def _measure(df: DataFrame) -> str:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ][-1]
