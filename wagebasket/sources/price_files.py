"""Write and read price observations as survey text files, partitioned by year."""

import json
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.concurrency import run_concurrently
from wagebasket.sources import export_connector
from wagebasket.sources.price_export import FIELDS, parse_lines
from wagebasket.storage.arrow_files import can_open
from wagebasket.storage.files import Folder, TemporaryFolder
from wagebasket.storage.scratch import create_scratch_folder, stage
from wagebasket.storage.tables import is_table_committed, read_table, replace_table

REJECTED_SCHEMA = (
    "obs_id bigint, value decimal(18,2), category_code bigint, region_code string, "
    "date_from date, outlet_id bigint, reason string"
)

# Write fields verbatim. No exported field contains a carriage return, so none gets quoted.
_PLAIN_FIELDS = {
    "sep": ";",
    "lineSep": "\n",
    "header": "true",
    "quote": "\r",
    "escape": "\r",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "compression": "none",
}

MIN_SPLIT_BYTES = 2**20

# The years to read, or None for all. A None element selects the rows with a null date.
Years = Collection[int | None] | None


def validate_observations(price_obs: DataFrame) -> DataFrame:
    """Deduplicate observations and add a rejection ``reason``, which is null for exportable rows.

    Every row is round-tripped through the loader's parser, so export and load agree on the format.
    """
    return _judged(price_obs.select("obs_id", *FIELDS).distinct(), "obs_id")


def export(price_obs: DataFrame, folder: str) -> None:
    """Overwrite the export in ``folder/files`` and the quarantine table in ``folder/rejected``.

    All rows are validated before either is modified. Neither is readable after an interrupted run.
    """
    with create_scratch_folder(price_obs.sparkSession, "export") as staging:
        checked_df = stage(validate_observations(price_obs), f"{staging}/judged")
        valid_df = checked_df.filter("reason IS NULL").select(
            *FIELDS, F.year("date_from").alias("year")
        )
        run_concurrently(
            price_obs.sparkSession,
            lambda: replace_table(
                valid_df, f"{folder}/files", "year", format="csv", **_PLAIN_FIELDS
            ),
            lambda: replace_table(
                checked_df.filter("reason IS NOT NULL"), f"{folder}/rejected"
            ),
        )


def read_export(spark: SparkSession, folder: str, years: Years = None) -> DataFrame:
    """Read a committed :func:`export` with :func:`read_lines`, excluding headers and blanks."""
    if not is_table_committed(spark, f"{folder}/files"):
        raise FileNotFoundError(f"there is no finished export in {folder}")
    return read_lines(spark, f"{folder}/files", years).filter(
        F.col("status") != "skipped"
    )


def read_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Read the observations quarantined by :func:`export`, with their ids and ``reason``."""
    return read_table(spark, f"{folder}/rejected", REJECTED_SCHEMA)


def read_lines(
    spark: SparkSession, path: str, years: Years = None, scanned_once: bool = False
) -> DataFrame:
    """Read every line of the export files at ``path``, optionally only for the given ``years``.

    ``scanned_once`` enables filter pushdown, which is safe only if the result is scanned once.
    Falls back to Spark's text source on file systems that Arrow can't open.
    """
    folder = Folder(spark, path)
    if not can_open(folder.uri):
        return _read_as_text(spark, path, years)
    export_connector.register(spark)
    bytes_per_core = folder.size() // spark.sparkContext.defaultParallelism + 1
    split_bytes = min(
        max(bytes_per_core, MIN_SPLIT_BYTES), export_connector.SPLIT_BYTES
    )
    options = {"split_bytes": split_bytes, "push_filters": scanned_once}
    if years is not None:
        options["years"] = ",".join(map(json.dumps, years))
    return spark.read.load(folder.uri, export_connector.FORMAT, **options)


def deliver(prices: DataFrame, path: str, delivery: str) -> None:
    """Write the five export fields of ``prices`` to ``path/delivery``, unless it already exists.

    The write is atomic and fails on any row that the format can't represent. Falls back to Spark's
    CSV sink on file systems that Arrow can't open.
    """
    export_connector.validate_delivery_name(delivery)
    spark = prices.sparkSession
    export_df = prices.select(*FIELDS)
    folder = Folder(spark, path)
    if folder.has(delivery):
        return
    if can_open(folder.uri):
        export_connector.register(spark)
        export_df.write.save(
            folder.uri, export_connector.FORMAT, "append", delivery=delivery
        )
        return
    with TemporaryFolder(spark, path, "_draft") as staging:
        replace_table(
            _assert_exportable(export_df),
            f"{staging}/files",
            "year",
            format="csv",
            **_PLAIN_FIELDS,
        )
        folder.add_folder(delivery, f"{staging}/files")


def _judged(rows: DataFrame, *kept: str) -> DataFrame:
    line = F.concat_ws(
        ";", *(F.coalesce(F.col(name).cast("string"), F.lit("")) for name in FIELDS)
    )
    original_fields = F.struct(*FIELDS).alias("own")
    reparsed_df = parse_lines(
        rows.select(*kept, original_fields, line.alias("raw_line"))
    )
    reason = (
        F.when(F.col("own.region_code").rlike("[\r\n]"), "line_break")
        .when(F.col("status") != "loaded", F.col("status"))
        .when(F.struct(*FIELDS) != F.col("own"), "altered")
    )
    return reparsed_df.select(*kept, "own.*", reason.alias("reason"))


def _assert_exportable(df: DataFrame) -> DataFrame:
    """Add a ``year`` column whose evaluation fails on any row that the format can't represent."""
    error_msg = F.concat(
        F.lit("the export format can't carry "), F.to_json(F.struct(*FIELDS))
    )
    year = F.when(F.col("reason").isNull(), F.year("date_from")).otherwise(
        F.raise_error(error_msg)
    )
    return _judged(df).select(*FIELDS, year.alias("year"))


def _read_as_text(spark: SparkSession, path: str, years: Years) -> DataFrame:
    """Read export files with Spark's text source, extracting the year from each file path.

    The path is used because year partitions may be nested under several deliveries. Spark applies
    path filters before it opens a file.
    """
    file_path = F.col("_metadata.file_path")
    year = F.regexp_extract(file_path, r".*/year=([0-9]{1,9})/", 1).try_cast("int")
    text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    if years is not None:
        text_df = text_df.filter(
            year.isin(list(years)) | (year.isNull() & F.lit(None in years))
        )
    line = F.regexp_replace("value", r"\r\z", "").alias("raw_line")
    return parse_lines(
        text_df.select(file_path.alias("file_name"), year.alias("year"), line)
    )
