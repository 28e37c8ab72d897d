"""Loading raw price export lines: ``value;category_code;region_code;date_from;outlet_id``.

Every line is stored once, in the folder of its outcome: ``loaded`` is the typed table,
``quarantined`` keeps the text of unreadable lines, and ``skipped`` notes headers and blanks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagebasket.storage.files import Folder
from wagebasket.storage.tables import read_table

FIELDS = ("value", "category_code", "region_code", "date_from", "outlet_id")
OUTCOMES = ("loaded", "quarantined", "skipped")
STORED_SCHEMA = (
    "line_id bigint, file_name string, status string, value decimal(18,2), category_code bigint, "
    "region_code string, date_from date, outlet_id bigint, raw_line string, outcome string"
)

# Full-match patterns for field validation. Spark's casts alone are too permissive.
PRICE_PATTERN = r"\A-?[0-9]{1,16}([.,][0-9]{1,2})?\z"
ID_PATTERN = r"\A[0-9]{1,18}\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_lines(raw_df: DataFrame) -> DataFrame:
    """Parse each line into a ``status`` and five typed fields (null unless ``loaded``).

    Fields are trimmed, and an empty field is a valid null. Malformed lines never fail the job.
    All input columns are preserved.
    """
    parts = F.col("parts")
    split_df = raw_df.withColumn("parts", F.split("raw_line", ";")).withColumns(
        {
            name: F.nullif(F.trim(F.get(parts, i)), F.lit(""))
            for i, name in enumerate(FIELDS)
        }
    )
    value, category, region, date, outlet = (F.col(name) for name in FIELDS)
    is_blank = F.col("raw_line").isNull() | (F.trim("raw_line") == "")
    is_valid_date = date.rlike(DATE_PATTERN) & date.try_cast("date").isNotNull()
    status = (
        F.when(is_blank | (value == FIELDS[0]), "skipped")
        .when(F.size(parts) != len(FIELDS), "bad_shape")
        .when(~value.rlike(PRICE_PATTERN), "bad_value")
        .when(~category.rlike(ID_PATTERN) | ~outlet.rlike(ID_PATTERN), "bad_id")
        .when(date.isNotNull() & ~is_valid_date, "bad_date")
        .otherwise("loaded")
    )
    typed_fields = (
        F.replace(value, F.lit(","), F.lit(".")).try_cast("decimal(18,2)"),
        category.try_cast("bigint"),
        region,
        date.try_cast("date"),
        outlet.try_cast("bigint"),
    )
    is_loaded = F.col("status") == "loaded"
    return split_df.withColumn("status", status).select(
        *raw_df.drop("raw_line").columns,
        "status",
        *[
            F.when(is_loaded, field).alias(name)
            for name, field in zip(FIELDS, typed_fields)
        ],
        "raw_line",
    )


def load(raw_df: DataFrame, path: str) -> None:
    """Add the lines whose ``line_id`` is not stored yet, so that a repeated load adds nothing."""
    spark = raw_df.sparkSession
    folder = Folder(spark, path)
    if any(folder.has(f"outcome={outcome}") for outcome in OUTCOMES):
        raw_df = raw_df.join(
            spark.read.schema(STORED_SCHEMA).parquet(path), "line_id", "left_anti"
        )
    is_malformed = F.col("status").startswith("bad_")
    parsed_df = parse_lines(raw_df).withColumns(
        {
            "raw_line": F.when(is_malformed, F.col("raw_line")),
            "outcome": F.when(is_malformed, "quarantined").otherwise(F.col("status")),
        }
    )
    parsed_df.write.parquet(path, mode="append", partitionBy="outcome")


def read_line_statuses(spark: SparkSession, path: str) -> DataFrame:
    """Read every stored line with its status and typed fields."""
    return read_table(spark, path, STORED_SCHEMA).select("line_id", "status", *FIELDS)


def read_loaded_prices(spark: SparkSession, path: str) -> DataFrame:
    """Read the successfully parsed price rows."""
    return _read_by_outcome(spark, path, "loaded").select("line_id", *FIELDS)


def read_quarantined_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the malformed lines with their file name, raw text and error status."""
    quarantined_df = _read_by_outcome(spark, path, "quarantined")
    return quarantined_df.select("line_id", "file_name", "raw_line", "status")


def _read_by_outcome(spark: SparkSession, path: str, outcome: str) -> DataFrame:
    return read_table(spark, path, STORED_SCHEMA).filter(F.col("outcome") == outcome)
