"""Helpers for building small source tables and comparing Spark results with expected rows."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wagebasket.defaults import WAGE_TYPE
from wagebasket.operators.skew import MIN_HOT_ROWS_SETTING
from wagebasket.sources.schemas import SCHEMAS

# Spark config that treats all but the rarest keys of a small table as hot keys.
ALL_KEYS_HOT_CONF = {MIN_HOT_ROWS_SETTING: 1, "spark.sql.shuffle.partitions": 40}


def to_money(value) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


def round_half_up(number: Fraction, places: int) -> Decimal:
    """Round to ``places`` decimal places, with ties rounded away from zero."""
    unscaled = math.floor(abs(number) * 10**places + Fraction(1, 2))
    return Decimal(f"{unscaled if number >= 0 else -unscaled}e-{places}")


def reference_sigma_clip(values: list, sigmas: int) -> tuple[list, int]:
    """Return the values left by exact sigma clipping and how many iterations removed outliers."""
    for iterations in range(len(values)):
        mean = sum(map(Fraction, values)) / len(values)
        squared_devs = [(Fraction(value) - mean) ** 2 for value in values]
        threshold = sigmas**2 * sum(squared_devs) / len(values)
        if max(squared_devs) <= threshold:
            break
        values = [
            value
            for value, squared_dev in zip(values, squared_devs)
            if squared_dev <= threshold
        ]
    return values, iterations


def report(
    payroll_id, value, code="A", year=2010, quarter=1, employer=1, **other
) -> dict:
    """Build a payroll row."""
    return {
        "payroll_id": payroll_id,
        "value": to_money(value),
        "value_type_code": WAGE_TYPE,
        "industry_branch_code": code,
        "payroll_year": year,
        "payroll_quarter": quarter,
        "employer_id": employer,
        "loaded_at": datetime(2015, 1, 1),
    } | other


def make_revision(
    revision_id, payroll_id, day, value=None, change="upsert", **fields
) -> dict:
    """Build a payroll revision dated ``day`` of January 2020."""
    payroll_row = {} if change == "delete" else report(payroll_id, value, **fields)
    return payroll_row | {
        "revision_id": revision_id,
        "payroll_id": payroll_id,
        "change_type": change,
        "revised_at": datetime(2020, 1, day),
    }


def observation(
    obs_id, value, day="2010-01-04", category=1, region="N", outlet=1, **other
) -> dict:
    """Build a price observation. ``loaded_at`` defaults to the observation date."""
    return {
        "obs_id": obs_id,
        "value": to_money(value),
        "category_code": category,
        "region_code": region,
        "date_from": day and date.fromisoformat(day),
        "outlet_id": outlet,
        "loaded_at": datetime.fromisoformat(day or "2010-01-04"),
    } | other


def make_arrow_table(name: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table for a source from mappings, or from sequences in schema order."""
    columns = SCHEMAS[name].names
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[name]))


def make_source_df(spark: SparkSession, name: str, rows: Iterable) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_sources(source_dir: Path, **tables: Iterable) -> str:
    """Write every source table to ``source_dir``. Omitted tables are written empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), source_dir / f"{name}.parquet"
        )
    return str(source_dir)


def run_sql(sql: str, source_dir: str, **named_dfs: DataFrame) -> pa.Table:
    """Run DuckDB SQL over the tables in ``source_dir`` and any named Spark DataFrames."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'")
        for name, df in named_dfs.items():
            conn.register(name, df.toArrow())
        return pa.table(conn.sql(sql))


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    return list(zip(*map(_values, _as_arrow(table).columns)))


def _values(column: pa.ChunkedArray) -> list:
    """Convert a column to a list, casting it to string if a date is out of Python's range."""
    try:
        return column.to_pylist()
    except OverflowError:
        return column.cast(pa.string()).to_pylist()


def format_rows(df: DataFrame, *columns: str) -> list[str]:
    """Format rows as space-separated strings for compact assertions, preserving row order."""
    selected_df = df.select(*columns) if columns else df
    return [" ".join(map(str, row)) for row in collect_rows(selected_df)]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets. Only floats are compared with a tolerance."""

    def sort_key(row: Sequence) -> list:
        return [(value is not None, value) for value in row]

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        return a == b

    actual_rows = sorted(collect_rows(actual), key=sort_key)
    expected_rows = sorted(map(tuple, expected), key=sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), (row, expected_row)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, source_dir: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the SQL query."""
    actual = _as_arrow(result)
    expected = run_sql(sql, source_dir)
    actual_schema, expected_schema = (
        [(f.name, str(f.type)) for f in table.schema] for table in (actual, expected)
    )
    assert actual_schema == expected_schema, (actual_schema, expected_schema)
    assert_same_rows(actual, collect_rows(expected))


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, object]):
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stopped(Exception):
    """Raised to simulate a crash."""


@contextmanager
def stopping_at(owner: object, step: str, surfaces_as: type[Exception] = Stopped):
    """Patch the function ``step`` of ``owner`` to simulate a crash, and expect the block to fail."""
    with patch.object(owner, step, side_effect=Stopped("Stopped")):
        with pytest.raises(surfaces_as, match="Stopped"):
            yield


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def get_executed_operators(df: DataFrame) -> list:
    """Execute ``df`` and list its physical operators, without descending into reused exchanges."""

    def walk(node) -> Iterator:
        class_name = node.getClass().getSimpleName()
        if class_name == "AdaptiveSparkPlanExec":
            yield from walk(node.executedPlan())
        elif class_name.endswith("QueryStageExec"):
            yield from walk(node.plan())
        else:
            yield node
            for index in range(node.children().size()):
                yield from walk(node.children().apply(index))

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan()))


def get_file_scans(df: DataFrame) -> list:
    return [
        node for node in get_executed_operators(df) if "Scan parquet" in node.nodeName()
    ]


def count_files_read(df: DataFrame) -> int:
    return sum(scan.metrics().apply("numFiles").value() for scan in get_file_scans(df))
