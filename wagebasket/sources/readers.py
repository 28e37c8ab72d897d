"""Batch and streaming readers for source tables.

A *location* is either a folder that holds ``<table>.parquet``, ``<table>.orc`` or ``<table>.csv``
(each a file or a folder of files), or ``catalog:<database>`` for tables in a Spark catalog.
"""

from pyspark.sql import DataFrame, SparkSession

from wagebasket.sources.schemas import conform_to_schema
from wagebasket.storage.files import Folder

CATALOG_PREFIX = "catalog:"

# Supported file formats, in detection order, with their reader options.
FORMATS = {
    "parquet": {},
    "orc": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "enforceSchema": "false",
        "mode": "FAILFAST",
    },
}

# With the default maxFileAge, a stream skips files over a week older than the newest file.
ANY_FILE_AGE = "36500d"


def detect_source_format(spark: SparkSession, location: str, name: str) -> str:
    """Return the table's storage format at ``location``: one of :data:`FORMATS`, or ``catalog``."""
    if location.startswith(CATALOG_PREFIX):
        return "catalog"
    folder = Folder(spark, location)
    for extension in FORMATS:
        if folder.has(f"{name}.{extension}"):
            return extension
    raise FileNotFoundError(f"source {name} is not in {location}")


def read_source(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a source table with its declared schema. A missing or mistyped column is an error."""
    fmt = detect_source_format(spark, location, name)
    return conform_to_schema(
        _read_raw(spark, location, name, fmt), name, untyped=fmt == "csv"
    )


def stream_source(
    spark: SparkSession, location: str, name: str, **options: int
) -> DataFrame:
    """Stream the same rows as :func:`read_source`, including files that are added later."""
    fmt = detect_source_format(spark, location, name)
    reader = spark.readStream.options(maxFileAge=ANY_FILE_AGE, **options)
    if fmt == "catalog":
        return conform_to_schema(
            reader.table(_qualified_table_name(location, name)), name
        )
    entry = f"{name}.{fmt}"
    # A file stream rejects a single-file path, but accepts a glob that matches only that file.
    pattern = (
        entry
        if Folder(spark, location).has_folder(entry)
        else f"{entry[:-1]}[{entry[-1]}]"
    )
    schema = _read_raw(spark, location, name, fmt).schema
    stream = reader.load(f"{location}/{pattern}", fmt, schema, **FORMATS[fmt])
    return conform_to_schema(stream, name, untyped=fmt == "csv")


def _qualified_table_name(location: str, name: str) -> str:
    return f"{location.removeprefix(CATALOG_PREFIX)}.{name}"


def _read_raw(spark: SparkSession, location: str, name: str, fmt: str) -> DataFrame:
    if fmt == "catalog":
        return spark.table(_qualified_table_name(location, name))
    return spark.read.load(f"{location}/{name}.{fmt}", fmt, **FORMATS[fmt])
