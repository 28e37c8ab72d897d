"""Synthetic documents and assertion helpers for the text operator tests."""

from collections.abc import Iterable
from contextlib import contextmanager
from random import Random
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_rows

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names the operators use for their output and intermediate columns.
CLASHING_NAMES = (
    """_value salt salts owner digest removed remaining nth words hash size tokens
    cohort document kept distance vector n_words n_tokens token_ids score findings payload content
    text_hash component_id set_id key start count""".split()
)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("theirs").alias(name) for name in [*CLASHING_NAMES, "a.b"])
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang, source])`` rows and add clashing columns."""
    full_rows = [
        (*row, "en", "web")[:4] + (row[1] and len(row[1]) or None,) for row in rows
    ]
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in full_rows]
    table = pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    return with_clashing_columns(spark.createDataFrame(table).repartition(2))


def generate_words(rng: Random, n_words: int) -> list[str]:
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_prose(rng: Random, n_words: int, words_per_line: int = 12) -> str:
    """Generate random text with one sentence per line."""
    words = generate_words(rng, n_words)
    lines = (
        " ".join(words[i : i + words_per_line])
        for i in range(0, n_words, words_per_line)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def assert_agrees_with_sql(result: DataFrame, sql: str, **tables: DataFrame) -> None:
    with duckdb.connect() as conn:
        for name, df in tables.items():
            conn.register(name, df.toArrow())
        expected = pa.table(conn.sql(sql))
    assert result.columns == expected.column_names
    assert_same_rows(result, collect_rows(expected))


def assert_no_python_operators(result: DataFrame) -> None:
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "MapInArrow"))


@contextmanager
def staging_no_python():
    """Fail if any Parquet write inside the block has Python operators in its query plan."""
    original_write = DataFrameWriter.parquet

    def checked_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        assert_no_python_operators(writer._df)
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", checked_write):
        yield
