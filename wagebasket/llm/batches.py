"""Apply Python functions to a column in size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2**20


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches until each is at most ``max_bytes`` or contains a single row."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > max_bytes:
            midpoint = batch.num_rows // 2
            yield from slice_batches(
                [batch.slice(0, midpoint), batch.slice(midpoint)], max_bytes
            )
        elif batch.num_rows:
            yield batch


def map_arrays(
    df: DataFrame,
    keep: Sequence[str | Column],
    input_col: Column,
    func: Callable[[pa.Array], Iterable[pa.Array]],
    result_ddl: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to ``input_col`` and return the ``keep`` columns plus the result columns.

    ``func`` takes an Arrow array and returns one array per field in ``result_ddl``. A result column
    replaces any ``keep`` column with the same name.
    """
    result_schema = StructType.fromDDL(result_ddl)
    input_df = df.select(*keep, input_col.alias("_value")).drop(*result_schema.names)
    schema = StructType(input_df.schema.fields[:-1] + result_schema.fields)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, max_bytes):
            *passthrough, values = batch.columns
            yield pa.RecordBatch.from_arrays(
                [*passthrough, *func(values)], schema.names
            )

    return input_df.mapInArrow(process_batches, schema)


def map_column(
    df: DataFrame,
    keep: Sequence[str | Column],
    input_col: Column,
    func: Callable[[list], Iterable[tuple]],
    result_ddl: str,
) -> DataFrame:
    """Like :func:`map_arrays`, but ``func`` takes a Python list and returns one tuple per value."""
    arrow_types = to_arrow_schema(StructType.fromDDL(result_ddl)).types

    def apply_to_array(values: pa.Array) -> Iterator[pa.Array]:
        return map(pa.array, zip(*func(values.to_pylist())), arrow_types)

    return map_arrays(df, keep, input_col, apply_to_array, result_ddl)
