"""Size-checked broadcast hints."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

MAX_BROADCAST_BYTES = 8 * 2**20
MAX_BROADCAST_ROWS = 100_000

# For wider rows only the size is collected. Together with the row limit, this bounds driver memory.
MAX_FETCHED_ROW_BYTES = 256


def is_small(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate, reliable for stored tables, fits a broadcast."""
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= MAX_BROADCAST_BYTES
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if it is small. Intended for low-cardinality join keys.

    Shuffling by industry, region or year would concentrate the other side in a few tasks. The
    optimizer overestimates aggregates, so a DataFrame that looks too large is measured, up to the
    broadcast row limit. Narrow rows are collected with their sizes; if that covers every row, they
    are reused to avoid recomputation. A DataFrame that is too large is returned unchanged and falls
    back to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    if is_small(df):
        return F.broadcast(df)
    probe = probe_row_sizes(df)
    total_bytes = pc.sum(probe["bytes"], min_count=0).as_py()
    if probe.num_rows > MAX_BROADCAST_ROWS or total_bytes > MAX_BROADCAST_BYTES:
        return df
    if probe["row"].null_count:
        return F.broadcast(df)
    collected = pa.table(probe["row"].flatten(), df.columns)
    return F.broadcast(df.sparkSession.createDataFrame(collected, df.schema))


def probe_row_sizes(df: DataFrame) -> pa.Table:
    """Collect ``bytes`` for up to ``MAX_BROADCAST_ROWS + 1`` rows, plus each ``row`` that is narrow."""
    narrow_row = F.when(F.col("bytes") <= MAX_FETCHED_ROW_BYTES, F.col("row"))
    return (
        df.select(F.struct("*").cast(df.schema.toNullable()).alias("row"))
        .withColumn("bytes", _estimate_bytes(F.col("row"), df.schema))
        .withColumn("row", narrow_row)
        .limit(MAX_BROADCAST_ROWS + 1)
        .toArrow()
    )


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the in-row size of ``value``: a fixed-width slot plus any variable-length data."""
    slot = F.lit(8).cast("long")
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind), slot
        )
    if isinstance(kind, MapType):
        key_bytes = _estimate_bytes(F.map_keys(value), ArrayType(kind.keyType))
        return key_bytes + _estimate_bytes(
            F.map_values(value), ArrayType(kind.valueType)
        )
    if isinstance(kind, ArrayType):
        array_bytes = F.aggregate(
            value, slot, lambda acc, x: acc + _estimate_bytes(x, kind.elementType)
        )
        return F.coalesce(array_bytes, slot)
    if isinstance(kind, (StringType, BinaryType, VariantType)):
        return slot + F.zeroifnull(F.octet_length(value.cast("string")))
    return slot
