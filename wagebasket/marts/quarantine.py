"""Split the fact tables into clean and quarantined rows, and reconcile the row counts.

A validated table has the source columns plus ``source``, ``reason`` and ``copies``. Clean rows are
deduplicated and have a null ``reason``. Each quarantined row represents ``copies`` identical
source rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagebasket.analysis.shelf_prices import price_outliers
from wagebasket.operators.skew import repartition_by_row_count
from wagebasket.storage.tables import read_table, replace_table


class ReconciliationError(RuntimeError):
    """Raised when the clean and quarantined row counts don't add up to the source row count."""


def judged_payroll(payroll: DataFrame) -> DataFrame:
    """Validate payroll reports. Clean rows have a positive value and a year."""
    reports = _count_duplicates(payroll, "payroll_id")
    return _quarantine_duplicates(
        reports.withColumn("reason", _rejection_reason("payroll_year"))
    )


def judged_prices(price_obs: DataFrame) -> DataFrame:
    """Validate observations. Clean rows have a positive value and a date, and are not outliers."""
    outliers = price_outliers(price_obs).select("obs_id", "direction")
    reason = F.coalesce(
        _rejection_reason("date_from"), F.concat(F.col("direction"), F.lit("_outlier"))
    )
    flagged = _count_duplicates(price_obs, "obs_id").join(outliers, "obs_id", "left")
    return _quarantine_duplicates(
        flagged.withColumn("reason", reason).drop("direction")
    )


def write_by_outcome(
    source: DataFrame, validated: DataFrame, name: str, output_dir: str
) -> DataFrame:
    """Replace ``outcome=clean`` and ``outcome=quarantined`` in ``folder/name``; return the former.

    One pass writes both. What was stored is then counted against ``source``.
    """
    outcome = F.when(F.col("reason").isNull(), "clean").otherwise("quarantined")
    labelled = validated.withColumns({"source": F.lit(name), "outcome": outcome})
    replace_table(labelled, f"{output_dir}/{name}", "outcome")
    stored = read_table(source.sparkSession, f"{output_dir}/{name}", labelled.schema)
    stored_count = stored.agg(F.sum("copies")).first()[0] or 0
    source_count = source.count()
    if stored_count != source_count:
        raise ReconciliationError(
            f"{name} has {source_count} rows, but {stored_count} were stored"
        )
    return stored.filter(F.col("outcome") == "clean").select(source.columns)


def _count_duplicates(df: DataFrame, id_col: str) -> DataFrame:
    return (
        repartition_by_row_count(df, [id_col])
        .groupBy(df.columns)
        .agg(F.count("*").alias("copies"))
    )


def _rejection_reason(period_col: str) -> Column:
    return (
        F.when(F.col("value").isNull(), "no_value")
        .when(F.col("value") <= 0, "value_not_positive")
        .when(F.col(period_col).isNull(), "no_period")
    )


def _quarantine_duplicates(validated: DataFrame) -> DataFrame:
    """Keep one copy of each valid row as clean and quarantine its duplicates as ``repeated``."""
    clean_count = F.col("reason").isNull().cast("long")
    quarantine_cols = (
        F.coalesce("reason", F.lit("repeated")),
        F.col("copies") - clean_count,
    )
    stacked = F.stack(F.lit(2), F.lit(None), clean_count, *quarantine_cols).alias(
        "reason", "copies"
    )
    return validated.select(
        *validated.drop("reason", "copies").columns, stacked
    ).filter("copies > 0")
