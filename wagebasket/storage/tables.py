"""Helpers for plain Parquet tables and temporary views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wagebasket.storage.files import Folder


def replace_table(
    rows: DataFrame,
    path: str,
    *partition_by: str,
    format: str = "parquet",
    **options: object,
) -> None:
    """Overwrite the entire table at ``path``, ignoring the session's partition overwrite mode."""
    (
        rows.write.options(**options)
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .partitionBy(*partition_by)
        .save(path, format, mode="overwrite")
    )


def replace_partitions(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    writer = rows.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    if not is_table_committed(rows.sparkSession, path):
        Folder(rows.sparkSession, path).add_text("_SUCCESS", "")


def is_table_committed(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has a ``_SUCCESS`` marker, indicating a completed write."""
    return Folder(spark, path).has("_SUCCESS")


def read_table(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a table, raising on an incomplete write rather than returning an empty result."""
    if not is_table_committed(spark, path):
        raise FileNotFoundError(f"there is no completely written table at {path}")
    return spark.read.schema(schema).parquet(path)


def write_if_absent(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to ``path`` unless a committed table exists there, then read the table."""
    if not is_table_committed(rows.sparkSession, path):
        replace_table(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_view(rows: DataFrame, view_name: str) -> DataFrame:
    """Create or replace a temporary view over ``rows`` and return it as a DataFrame."""
    rows.createOrReplaceTempView(view_name)
    return rows.sparkSession.table(view_name)
