"""Tests for reading sources from files and catalogs, and for loading the raw price export."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    to_money,
    observation,
    collect_rows,
    format_rows,
    make_source_df,
)
from wagebasket.sources import price_export
from wagebasket.sources.readers import read_source
from wagebasket.sources.schemas import SCHEMAS, SchemaError, conform_to_schema


@pytest.fixture
def observations(spark):
    rows = [
        observation(1, 9.95, region='"N", S'),
        observation(2, None, None, None, None, None),
    ]
    return make_source_df(spark, "price_obs", rows)


@pytest.mark.parametrize("stored_as", ["parquet", "orc", "csv"])
def test_read_source_conforms_each_file_format_to_schema(
    spark, tmp_path, observations, stored_as
):
    reordered_df = observations.select(
        F.lit(1).alias("extra"), *reversed(observations.columns)
    )
    reordered_df.write.save(
        f"{tmp_path}/price_obs.{stored_as}", stored_as, header=True, escape='"'
    )
    result_df = read_source(spark, str(tmp_path), "price_obs")
    assert result_df.schema == SCHEMAS["price_obs"]
    assert_same_rows(result_df, collect_rows(observations))


def test_read_source_supports_catalog_tables(spark, observations):
    spark.sql("CREATE DATABASE open_data")
    observations.write.saveAsTable("open_data.price_obs")
    assert_same_rows(
        read_source(spark, "catalog:open_data", "price_obs"), collect_rows(observations)
    )


def test_conform_to_schema_casts_compatible_types_and_ignores_column_case(observations):
    raw_df = observations.withColumns(
        {
            "VALUE": F.col("value").cast("double"),
            "outlet_id": F.col("outlet_id").cast("int"),
            "date_from": F.col("date_from").cast("timestamp_ntz"),
        }
    )
    assert conform_to_schema(raw_df, "price_obs").schema == SCHEMAS["price_obs"]
    assert_same_rows(conform_to_schema(raw_df, "price_obs"), collect_rows(observations))


def test_all_schema_errors_are_reported_together(spark, tmp_path, observations):
    invalid_df = observations.drop("outlet_id").withColumn("value", F.lit("cheap"))
    invalid_df.write.parquet(f"{tmp_path}/price_obs.parquet")
    with pytest.raises(
        SchemaError, match="value is string, not decimal.*outlet_id is missing"
    ):
        read_source(spark, str(tmp_path), "price_obs")


def test_missing_source_error_includes_source_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="source payroll"):
        read_source(spark, str(tmp_path), "payroll")


def test_export_load_is_idempotent_and_quarantines_invalid_lines(spark, tmp_path):
    # Synthetic lines, two of them deliberately malformed.
    lines = [
        "value;category_code",
        " 12,5 ;7;n;2012-02-29;",
        "1;7;N;2011-02-29;1",
        "oops",
    ]
    rows = [(line_id, "a.csv", line) for line_id, line in enumerate(lines)]
    export_df = make_source_df(spark, "price_export", rows)
    path = str(tmp_path / "export")
    for batch_df in (export_df.filter("line_id < 2"), export_df, export_df):
        price_export.load(batch_df, path)

    assert price_export.read_line_statuses(spark, path).count() == 4
    parsed_rows = collect_rows(price_export.read_loaded_prices(spark, path))
    assert parsed_rows == [(1, to_money(12.5), 7, "n", date(2012, 2, 29), None)]
    assert sorted(format_rows(price_export.read_quarantined_lines(spark, path))) == [
        "2 a.csv 1;7;N;2011-02-29;1 bad_date",
        "3 a.csv oops bad_shape",
    ]
