"""Incremental updates of the wage and price mart, without rescanning the sources."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.concurrency import run_concurrently
from wagebasket.marts import panels, wage_price
from wagebasket.operators.lookups import sum_by_key
from wagebasket.sources.ledger import FileLedger
from wagebasket.storage.batch_table import BatchTable
from wagebasket.storage.tables import write_if_absent

# The industry code is set for wage totals and null for price totals.
TOTALS_KEYS = ("year", "industry_branch_code", "category_code", "region_code")
TOTALS_SCHEMA = (
    "year int, industry_branch_code string, category_code bigint, region_code string, "
    "total decimal(38,2), row_count bigint"
)


class IncrementalMart:
    """A wage and price mart in ``marts_dir`` that ingests new source rows in batches.

    Means are not additive, so the underlying sums and counts are also stored, partitioned by year.
    Each batch is merged into the totals of the years it affects, however old, and only those years
    of the mart are rebuilt. Code-to-name mappings are assumed not to change between batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        marts_dir: str,
        industries: DataFrame,
        categories: DataFrame,
        regions: DataFrame,
    ):
        if wage_price.is_full_build(spark, marts_dir):
            raise ValueError(
                f"{marts_dir} holds a fully rebuilt mart, which can't take in batches"
            )
        self._spark, self._marts_dir = spark, marts_dir
        self._industries = industries
        self._categories = categories
        self._regions = regions
        year_partition = F.coalesce("year", F.lit(0))
        self._totals = BatchTable(
            spark, f"{marts_dir}/wage_price_totals", TOTALS_SCHEMA, year_partition
        )
        self._ledger = FileLedger(spark, f"{marts_dir}/wage_price_ledger")

    def take_in(
        self, batch: str, payroll: DataFrame, price_obs: DataFrame, mark: str = ""
    ) -> None:
        """Ingest a batch of new rows. Idempotent for a given batch name."""
        wage_totals = panels.wage_totals(payroll).withColumnRenamed(
            "payroll_year", "year"
        )
        self._totals.merge(
            wage_totals.unionByName(
                panels.price_totals(price_obs), allowMissingColumns=True
            ),
            lambda stored, new: sum_by_key(
                stored.unionByName(new), TOTALS_KEYS, panels.MEASURES
            ),
            batch,
            mark,
        )
        self._totals.follow("mart", self._rebuild)

    def advance(
        self, payroll: DataFrame, price_obs: DataFrame, until: datetime = datetime.max
    ) -> None:
        """Ingest the unprocessed rows of the two full source tables.

        Rows loaded at or after ``until`` are deferred to a later call. Progress is tracked per
        source file, so late-arriving files are ingested however old their ``loaded_at``, and fully
        processed files are not read again. If a file was rewritten or removed, its contribution to
        the totals can't be identified, so the mart is rebuilt from scratch.
        """
        tables = {"payroll": payroll, "price_obs": price_obs}
        plan = self._ledger.plan(self._totals.mark(), tables, until)
        if plan.starts_over and self._totals.parts():
            self._totals.clear()
        if plan.starts_over or plan.mark != self._totals.mark():
            self.take_in("", **plan.rows, mark=plan.mark)
        self._totals.follow("mart", self._rebuild)

    def snapshot(self, name: str) -> list[DataFrame]:
        """Return the named snapshot of the wage and price panels, creating it if absent."""
        snapshot_dir = f"{self._marts_dir}/wage_price_snapshots/{name}"
        wages, prices = self._panels()
        return run_concurrently(
            self._spark,
            lambda: write_if_absent(wages, f"{snapshot_dir}/wages"),
            lambda: write_if_absent(prices, f"{snapshot_dir}/prices"),
        )

    def read(self) -> DataFrame:
        """Read the stored mart."""
        return wage_price.read(self._spark, self._marts_dir)

    def _rebuild(self, years: list[int]) -> None:
        overwrite_all = set(years) >= set(self._totals.parts())
        wage_price.store_years(*self._panels(years), self._marts_dir, overwrite_all)

    def _panels(self, years: list[int] | None = None) -> tuple[DataFrame, DataFrame]:
        """Build the current wage and price panels, optionally limited to ``years``."""
        totals = self._totals.read(years)
        is_wage = F.col("industry_branch_code").isNotNull()
        wage_totals = totals.filter(is_wage).withColumnRenamed("year", "payroll_year")
        wages = panels.wages_from_totals(wage_totals, self._industries).drop("reports")
        regional_prices = panels.regional_from_totals(
            totals.filter(~is_wage), self._categories, self._regions
        )
        return wages, panels.national_prices(regional_prices)
