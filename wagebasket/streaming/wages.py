"""Streaming jobs over payroll reports and their revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.marts import panels, revisions
from wagebasket.marts.incremental import IncrementalMart
from wagebasket.operators.lookups import sum_by_key
from wagebasket.storage.batch_table import BatchTable
from wagebasket.storage.scratch import cached
from wagebasket.streaming.job import StreamJob

WAGES_SCHEMA = (
    "branch string, payroll_year int, reports bigint, avg_wage_per_branch decimal(18,0)"
)
REVISED_WAGES_SCHEMA = (
    "branch string, payroll_year int, row_count bigint, avg_wage_per_branch decimal(18,0), "
    "total decimal(38,2), value_count bigint"
)


class IndustryWages(StreamJob):
    """Build the wage panel from a stream of payroll reports.

    Reports are accepted however late they arrive, so there is no watermark. State remains small:
    one sum and one count per industry code and year.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str, industries: DataFrame):
        super().__init__(spark, folder)
        self._industries = industries
        self._wages = BatchTable(spark, f"{folder}/wages", WAGES_SCHEMA, F.lit(0))

    def prepare(self, payroll: DataFrame) -> DataFrame:
        return panels.wage_totals(payroll)

    def take_in(self, batch: DataFrame, batch_id: int) -> None:
        self._wages.replace(panels.wages_from_totals(batch, self._industries))

    def result(self) -> DataFrame:
        return self._wages.read()


class RevisedWages(StreamJob):
    """Initialize the wage panel from ``payroll`` on the first run, then apply incoming revisions.

    Each batch looks up the stored versions of its reports, retracts them from the totals and adds
    the current versions. Revisions are stored separately, so originals are never rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        industries: DataFrame,
        payroll: DataFrame,
    ):
        super().__init__(spark, folder)
        self._industries = industries
        self._originals = revisions.version_table(spark, f"{folder}/originals")
        self._revisions = revisions.version_table(spark, f"{folder}/revisions")
        self._wages = BatchTable(
            spark, f"{folder}/wages", REVISED_WAGES_SCHEMA, F.lit(0)
        )

        originals = revisions.original_versions(panels.industry_reports(payroll))
        self._originals.merge(originals, revisions.merge_versions, "start")
        self._count(self._originals.read().withColumn("sign", F.lit(1)), "start")

    def take_in(self, batch: DataFrame, batch_id: int) -> None:
        with cached(revisions.revised_versions(batch)) as new_versions:
            partitions = self._revisions.parts_of(new_versions)
            existing_versions = self._originals.read(partitions).union(
                self._revisions.read(partitions)
            )
            # Update the totals first: merging the revisions overwrites the versions to retract.
            self._count(
                revisions.version_changes(existing_versions, new_versions),
                str(batch_id),
            )
            self._revisions.merge(new_versions, revisions.merge_versions)

    def result(self) -> DataFrame:
        wages = self._wages.read().withColumnRenamed("row_count", "reports")
        return wages.drop("total", "value_count")

    def _count(self, versions: DataFrame, batch: str) -> None:
        """Add versions with ``sign`` 1 to the totals and subtract those with ``sign`` -1."""
        sign, value = F.col("sign"), F.col("value")
        industry_deltas = (
            panels.industry_reports(versions.filter(~F.col("deleted")))
            .groupBy(*panels.WAGE_KEYS)
            .agg(
                F.sum(sign * value).alias("total"),
                F.sum(sign).alias("row_count"),
                F.sum(F.when(value.isNotNull(), sign)).alias("value_count"),
            )
        )
        self._wages.merge(
            _aggregate_by_branch(panels.with_branch(industry_deltas, self._industries)),
            lambda existing, updates: _aggregate_by_branch(
                existing.unionByName(updates)
            ).filter(F.col("row_count") > 0),
            batch,
        )


def _aggregate_by_branch(totals: DataFrame) -> DataFrame:
    """Sum the totals by branch and year and compute the average wage.

    ``value_count`` distinguishes a true zero total from one whose values were all retracted.
    """
    branch_totals = sum_by_key(
        totals, ["branch", "payroll_year"], [*panels.MEASURES, "value_count"]
    )
    avg_wage = F.when(F.col("value_count") > 0, panels.row_mean("payroll_year", 0))
    return branch_totals.withColumn("avg_wage_per_branch", avg_wage)


class WagePriceMart(StreamJob):
    """Build the wage and price mart from streams of payroll reports and price observations.

    The streams are not joined. Each batch adds to the totals of an :class:`IncrementalMart`, so
    either stream can lag the other by any amount.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        industries: DataFrame,
        categories: DataFrame,
        regions: DataFrame,
    ):
        super().__init__(spark, folder)
        self._mart = IncrementalMart(spark, folder, industries, categories, regions)

    def prepare(self, payroll: DataFrame, price_obs: DataFrame) -> DataFrame:
        return payroll.unionByName(price_obs, allowMissingColumns=True)

    def take_in(self, batch: DataFrame, batch_id: int) -> None:
        is_price = F.col("obs_id").isNotNull()
        self._mart.take_in(
            f"stream {batch_id}", batch.filter(~is_price), batch.filter(is_price)
        )

    def result(self) -> DataFrame:
        return self._mart.read()
