"""Jobs that load, validate and correct the data, and audit what the marts exclude."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.analysis import audits, findings, food_names
from wagebasket.concurrency import run_concurrently
from wagebasket.marts import observations, panels, quarantine, restatement, wage_price
from wagebasket.marts.revisions import ReportTable, current_reports
from wagebasket.plans.study import Study, resolve_target_folder
from wagebasket.sources import price_export, price_files, validation
from wagebasket.storage.scratch import create_scratch_folder, stage
from wagebasket.storage.tables import read_table, replace_table


def validate_sources(spark: SparkSession, source: str) -> DataFrame:
    """Validate the schemas of the seven sources and count the rows that violate each rule."""
    names = validation.CHECKED_SOURCES
    return validation.validate(dict(zip(names, Study(spark, source).tables(*names))))


def load_price_export(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load new export lines, quarantining malformed ones, and return the status of every line."""
    path = f"{resolve_target_folder(spark, target)}/price_export"
    price_export.load(Study(spark, source)["price_export"], path)
    return price_export.read_line_statuses(spark, path)


def export_price_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export observations to files, quarantine invalid rows, and read both outputs back."""
    folder = f"{resolve_target_folder(spark, target)}/price_files"
    price_files.export(Study(spark, source)["price_obs"], folder)
    dfs_by_status = {
        "exported": price_files.read_export(spark, folder),
        "rejected": price_files.read_rejected(spark, folder).withColumn(
            "raw_line", F.lit(None)
        ),
    }
    exported, rejected = (
        df.select(F.lit(status).alias("status"), "raw_line", *price_export.FIELDS)
        for status, df in dfs_by_status.items()
    )
    return exported.union(rejected)


def tidy_price_export(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    delivery: str = "tidied",
) -> DataFrame:
    """Re-export the valid raw export lines in canonical format, partitioned by year."""
    folder = f"{resolve_target_folder(spark, target)}/deliveries"
    lines = price_export.parse_lines(Study(spark, source)["price_export"])
    valid_lines = lines.filter(
        (F.col("status") == "loaded") & ~F.col("raw_line").rlike("[\r\n]")
    )
    price_files.deliver(valid_lines, folder, delivery)
    exported_lines = price_files.read_lines(
        spark, f"{folder}/{delivery}", scanned_once=True
    )
    return stage(
        exported_lines.filter(F.col("status") == "loaded")
        .groupBy("year")
        .agg(
            F.count("*").alias("lines"),
            F.sum("value").cast("decimal(38,2)").alias("value_total"),
        )
    )


def labelled_price_observations(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write deduplicated price observations with food and region names, and read them back."""
    study = Study(spark, source)
    path = f"{resolve_target_folder(spark, target)}/price_observations"
    tables = study.tables("price_obs", "categories", "regions")
    observations.write_observations(observations.enrich_observations(*tables), path)
    return observations.read(spark, path)


def merge_payroll_revisions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the payroll reports, merge in their revisions, and return the current reports."""
    study = Study(spark, source)
    table = ReportTable(
        spark, f"{resolve_target_folder(spark, target)}/payroll_reports"
    )
    table.add_reports(study["payroll"])
    table.apply_revisions(study["payroll_revisions"])
    return table.read()


def restate_mart(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the mart before and after revisions and price exports, and return the change log."""
    study = Study(spark, source)
    target = resolve_target_folder(spark, target)
    industries, categories, regions = study.code_lists
    price_export.load(study["price_export"], f"{target}/price_export")
    exported_prices = price_export.read_loaded_prices(spark, f"{target}/price_export")
    corrected_obs = restatement.corrected_observations(
        study["price_obs"], exported_prices
    )
    reports = current_reports(*study.tables("payroll", "payroll_revisions"))
    wages = panels.industry_wages(reports, industries)
    prices = panels.national_prices(
        panels.regional_prices(corrected_obs, categories, regions)
    )
    restatement.write_editions((study.wages, study.prices), (wages, prices), target)
    return restatement.read_changes(spark, target)


def clean_and_recheck_findings(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Quarantine invalid rows, build a clean mart, and compare its findings with the raw ones.

    All output goes under ``cleaned`` in the target, so an existing raw mart is not overwritten.
    """
    study = Study(spark, source)
    folder = f"{resolve_target_folder(spark, target)}/cleaned"
    industries, categories, regions = study.code_lists

    def clean_source(
        name: str, validate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        return quarantine.write_by_outcome(
            study[name], validate(study[name]), name, folder
        )

    with create_scratch_folder(spark, "cleaning") as staging:
        payroll, price_obs, raw = run_concurrently(
            spark,
            lambda: clean_source("payroll", quarantine.judged_payroll),
            lambda: clean_source("price_obs", quarantine.judged_prices),
            lambda: wage_price.stage_panels(
                study.wages, study.prices, f"{staging}/raw"
            ),
        )
        wages = panels.industry_wages(payroll, industries)
        prices = panels.national_prices(
            panels.regional_prices(price_obs, categories, regions)
        )
        clean = wage_price.stage_panels(wages, prices, f"{staging}/clean")
        comparison = findings.compare_findings(
            findings.findings(*raw), findings.findings(*clean)
        )
        run_concurrently(
            spark,
            lambda: wage_price.store_staged(*clean, folder),
            lambda: replace_table(comparison, f"{folder}/findings"),
        )
    return read_table(spark, f"{folder}/findings", comparison.schema)


def wage_revision_impact(spark: SparkSession, source: str) -> DataFrame:
    """Measure the impact of revisions on each industry's wage and trend direction."""
    study = Study(spark, source)
    return audits.wage_revision_impact(
        *study.tables("payroll", "payroll_revisions", "industries")
    )


def wage_vintages(spark: SparkSession, source: str) -> DataFrame:
    """Return each industry's wage as of the end of each year in which reports were loaded."""
    study = Study(spark, source)
    return audits.wage_vintages(*study.tables("payroll", "industries"))


def reporting_delays(spark: SparkSession, source: str) -> DataFrame:
    """Measure the ingestion delay in days for payroll reports and price observations, per year."""
    return audits.reporting_delays(*Study(spark, source).tables("payroll", "price_obs"))


def economy_exclusions(spark: SparkSession, source: str) -> DataFrame:
    """Report why each country's data is included in or excluded from the GDP mart."""
    study = Study(spark, source)
    return audits.economy_exclusions(*study.tables("economies", "countries"))


def panel_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find the ranges of missing years in each wage or price series."""
    study = Study(spark, source)
    return audits.panel_gaps(study.wages, study.prices)


def price_mean_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report the sample size of each national price and the bias caused by dirty rows."""
    study = Study(spark, source)
    return audits.price_mean_audit(*study.tables("price_obs", "categories", "regions"))


def harmonise_food_names(spark: SparkSession, source: str) -> DataFrame:
    """Map spelling variants that split a food into several price series to one canonical name."""
    return food_names.harmonise_food_names(
        *Study(spark, source).tables("categories", "price_obs")
    )
