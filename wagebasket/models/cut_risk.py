"""Logistic regression model for the probability that an employer cuts its wage next year.

All features are available by the end of the year before the target year. They cover the
employer's wage growth, its fourth-quarter wage level, the influence of the bonus quarter or a
single outlier report on the yearly mean, and trends in the employer's industry.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagebasket.analysis.employers import EMPLOYER_KEYS
from wagebasket.functions.decimals import mean, pct_change
from wagebasket.operators.broadcasts import broadcast_if_small
from wagebasket.operators.periods import with_lag
from wagebasket.operators.skew import transform_per_key
from wagebasket.sources.cleaning import filter_valid_wages
from wagebasket.storage.scratch import stage

TARGET_YEARS = (2019, 2021)
FEATURES = (
    "growth",
    "earlier_growth",
    "is_new",
    "closing_level",
    "ends_early",
    "bonus_share",
    "peak",
    "pay_premium",
    "industry_growth",
    "industry_cut_rate",
)

# Log ratios are clipped to this magnitude so that data entry errors don't distort the fit.
MAX_LOG_RATIO = 0.25

# Pseudocounts of cuts and year-on-year pairs, used to smooth each industry's cut rate.
PRIOR_CUTS, PRIOR_PAIRS = 10, 30

# Round for reproducibility: task completion order affects the last digits of floating-point sums.
STABLE_PLACES = 6


def wage_cut_risk(
    payroll: DataFrame, target_years: tuple[int, int] = TARGET_YEARS
) -> DataFrame:
    """Predict ``cut_probability`` for each employer and target year with a prior-year wage.

    The model is trained on the years before the first target year. ``was_cut`` is the actual
    outcome, where known.
    """
    first_year, last_year = target_years
    reports = filter_valid_wages(payroll, *EMPLOYER_KEYS).filter(
        F.col("payroll_year") <= last_year
    )
    columns = ["payroll_id", *EMPLOYER_KEYS, "payroll_year", "payroll_quarter", "value"]
    features = _with_industry_features(
        stage(
            transform_per_key(reports.select(*columns), EMPLOYER_KEYS, _build_features)
        )
    )
    log_odds = _fit_log_odds(
        features.filter(
            (F.col("target_year") < first_year) & F.col("was_cut").isNotNull()
        )
    )
    return features.filter(F.col("target_year").between(first_year, last_year)).select(
        *EMPLOYER_KEYS,
        "target_year",
        "was_cut",
        (1 / (1 + F.exp(-log_odds))).alias("cut_probability"),
    )


def _log_ratio(numerator_col: str, denominator_col: str) -> Column:
    log_ratio = F.coalesce(F.log(numerator_col) - F.log(denominator_col), F.lit(0.0))
    return F.greatest(F.least(log_ratio, F.lit(MAX_LOG_RATIO)), F.lit(-MAX_LOG_RATIO))


def _build_features(reports: DataFrame) -> DataFrame:
    """Build one row per employer and year, with that year's features and the next year's label."""
    quarter = F.coalesce("payroll_quarter", F.lit(0))
    yearly_stats = (
        reports.distinct()
        .groupBy(*EMPLOYER_KEYS, "payroll_year")
        .agg(
            mean("value", 0).alias("wage"),
            F.max("value").alias("highest"),
            F.max(F.when(quarter == 4, F.col("value"))).alias("closing"),
            F.avg((quarter == 4).cast("int")).alias("bonus_share"),
        )
    )
    employer_window = Window.partitionBy(*EMPLOYER_KEYS).orderBy("payroll_year")
    has_cut = pct_change("wage", "prev_wage") < 0
    growth = _log_ratio("wage", "prev_wage")
    return with_lag(yearly_stats, EMPLOYER_KEYS, "payroll_year", ["wage"]).select(
        *EMPLOYER_KEYS,
        (F.col("payroll_year") + 1).alias("target_year"),
        F.lead(has_cut).over(employer_window).alias("was_cut"),
        has_cut.alias("has_cut"),
        F.log1p("wage").alias("log_wage"),
        growth.alias("growth"),
        F.lag(growth, default=0.0).over(employer_window).alias("earlier_growth"),
        F.col("prev_wage").isNull().cast("double").alias("is_new"),
        _log_ratio("closing", "wage").alias("closing_level"),
        F.col("closing").isNull().cast("double").alias("ends_early"),
        "bonus_share",
        _log_ratio("highest", "wage").alias("peak"),
    )


def _with_industry_features(features: DataFrame) -> DataFrame:
    """Add the industry's wage growth and cumulative cut rate, and the employer's pay premium."""
    keys = ["industry_branch_code", "target_year"]
    cumulative_window = Window.partitionBy("industry_branch_code").orderBy(
        "target_year"
    )
    cut_count, pair_count = (
        F.sum(count_fn("has_cut")).over(cumulative_window)
        for count_fn in (F.count_if, F.count)
    )
    industry_stats = features.groupBy(*keys).agg(
        F.round(F.avg("growth"), STABLE_PLACES).alias("industry_growth"),
        F.round(F.avg("log_wage"), STABLE_PLACES).alias("industry_log_wage"),
        ((cut_count + PRIOR_CUTS) / (pair_count + PRIOR_PAIRS)).alias(
            "industry_cut_rate"
        ),
    )
    premium = F.tanh(F.col("log_wage") - F.col("industry_log_wage"))
    with_industry = features.join(broadcast_if_small(stage(industry_stats)), keys)
    return with_industry.withColumn("pay_premium", premium)


def _fit_log_odds(training: DataFrame) -> Column:
    """Fit the log odds of a cut, falling back to the smoothed base rate if a class is missing."""
    positive_count, negative_count = training.agg(
        F.count_if("was_cut"), F.count_if(~F.col("was_cut"))
    ).first()
    if not positive_count or not negative_count:
        return F.log(F.lit((positive_count + 1) / (negative_count + 1)))
    examples = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(training.withColumn("label", F.col("was_cut").cast("double")))
    model = LogisticRegression(regParam=0.001, maxIter=20, tol=1e-4).fit(examples)
    coefficients = (model.intercept, *model.coefficients)
    intercept, *weights = (round(float(coef), STABLE_PLACES) for coef in coefficients)
    return intercept + sum(
        weight * F.col(feature) for weight, feature in zip(weights, FEATURES)
    )
