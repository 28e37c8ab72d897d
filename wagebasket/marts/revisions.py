"""Current state of payroll reports after applying updates, inserts and deletes.

An original report and each of its revisions are *versions* of one ``payroll_id``. The current
version is the latest by ``revised_at``, then ``revision_id``. Originals sort before all revisions.
"""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from wagebasket.sources.schemas import REPORT_FIELDS
from wagebasket.storage.batch_table import BatchTable, bucket_by_id_range

VERSION_SCHEMA = (
    "payroll_id bigint, value decimal(18,2), value_type_code int, industry_branch_code string, "
    "payroll_year int, payroll_quarter int, employer_id bigint, "
    "revised_at timestamp_ntz, revision_id bigint, deleted boolean, has_original boolean"
)

# The fields of a version. Order matters: versions are compared field by field.
VERSION_FIELDS = ("revised_at", "revision_id", "deleted", *REPORT_FIELDS)

REPORTS_PER_RUN = 10_000_000


def version_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the table at ``path`` that stores one version per ``payroll_id``."""
    return BatchTable(
        spark, path, VERSION_SCHEMA, bucket_by_id_range("payroll_id", REPORTS_PER_RUN)
    )


def original_versions(payroll: DataFrame) -> DataFrame:
    """Deduplicate the reports and mark each as the initial version of its id."""
    return (
        payroll.select("payroll_id", *REPORT_FIELDS)
        .distinct()
        .withColumns(
            {
                "revised_at": F.lit(None).cast("timestamp_ntz"),
                "revision_id": F.lit(None).cast("bigint"),
                "deleted": F.lit(False),
                "has_original": F.lit(True),
            }
        )
    )


def revised_versions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each id, including deletes."""
    flags = {"deleted": F.col("change_type") == "delete", "has_original": F.lit(False)}
    return latest_versions(revisions.withColumns(flags))


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each id. Aggregating avoids skew from heavily revised ids."""
    return _aggregate_latest(versions.groupBy("payroll_id"))


def _aggregate_latest(by_id: GroupedData) -> DataFrame:
    latest = F.max(F.struct(*VERSION_FIELDS)).alias("latest")
    aggregated = by_id.agg(latest, F.bool_or("has_original").alias("has_original"))
    return aggregated.select("payroll_id", "latest.*", "has_original")


def version_changes(stored: DataFrame, new: DataFrame) -> DataFrame:
    """For each id in ``new``, emit any stored version with ``sign`` -1 and the latest with +1."""
    version = F.struct(*VERSION_FIELDS)
    matched = stored.join(new, "payroll_id", "left_semi").withColumn("before", version)
    version_pairs = (
        matched.unionByName(new, allowMissingColumns=True)
        .groupBy("payroll_id")
        .agg(F.max("before").alias("before"), F.max(version).alias("after"))
    )
    signed = F.stack(F.lit(2), F.lit(-1), "before", F.lit(1), "after").alias(
        "sign", "version"
    )
    return (
        version_pairs.select(signed)
        .filter(F.col("version").isNotNull())
        .select("sign", "version.*")
    )


def merge_versions(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge two tables that each have one version per id, keeping the latest."""
    return latest_versions(stored.unionByName(new))


def current_reports(payroll: DataFrame, revisions: DataFrame) -> DataFrame:
    """Apply the revisions and return the non-deleted reports, one row per id."""
    versions = merge_versions(original_versions(payroll), revised_versions(revisions))
    return versions.filter(~F.col("deleted")).select("payroll_id", *REPORT_FIELDS)


class ReportTable:
    """The stored payroll reports, one row per ``payroll_id``.

    A deleted report is kept as a tombstone so that a late-arriving older revision can't restore
    it. Upserts of reports and revisions are therefore idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._versions = version_table(spark, path)

    def add_reports(self, payroll: DataFrame) -> None:
        """Upsert original reports."""
        self._versions.upsert(
            original_versions(payroll), "payroll_id", _aggregate_latest
        )

    def apply_revisions(self, revisions: DataFrame) -> None:
        """Apply updates, inserts and deletes."""
        self._versions.upsert(
            revised_versions(revisions), "payroll_id", _aggregate_latest
        )

    def read(self) -> DataFrame:
        """Read the non-deleted reports with their ``origin``: original, updated or inserted."""
        origin = (
            F.when(F.col("revision_id").isNull(), "original")
            .when(F.col("has_original"), "updated")
            .otherwise("inserted")
        )
        active_reports = self._versions.read().filter(~F.col("deleted"))
        return active_reports.select(
            "payroll_id", *REPORT_FIELDS, origin.alias("origin")
        )
