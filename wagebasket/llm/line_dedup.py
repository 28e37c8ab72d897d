"""Corpus-level deduplication of repeated line sequences.

Each sliding window of three consecutive lines is hashed. Every occurrence after the first is
flagged as a duplicate, each document's flagged windows are merged into spans, and the lines in
those spans are removed. Duplicate detection shuffles only 128-bit hashes and positions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagebasket.llm.expressions import (
    covered_length,
    let,
    merge_spans,
    prevent_inlining,
    map_sliding_windows,
    span,
    text_hash,
    text_or_empty,
)
from wagebasket.llm.joins import broadcast_if_small, make_unique_column_name
from wagebasket.storage.scratch import stage

WINDOW_LINES = 3
WHITE_SPACE = " \t\n\x0b\x0c\r"


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_lines``, ``n_removed`` and ``removed`` per row.

    ``removed`` lists zero-based, end-exclusive line spans. Lines are trimmed before comparison.
    Windows skip blank lines, which are removed only when they fall inside a removed window. The
    first occurrence is the one with the lowest ``doc_id``, then the lowest line number, so
    duplicates within a document are also removed.

    Null texts and texts shorter than one window are unchanged. Long texts are hashed in full. Null
    ids sort last. Rows with the same id and text count as one occurrence and get the same result;
    other ties on id are broken by text hash. Other columns are ignored, and empty input produces
    empty output.
    """
    spans_df = _with_removed_spans(
        docs.select("doc_id", "text"), window_lines, "removed"
    )
    return spans_df.select(
        "doc_id",
        _drop_lines(F.col("removed")).alias("text"),
        F.when(text_or_empty() == "", 0)
        .otherwise(F.size(_split_lines()))
        .cast("long")
        .alias("n_lines"),
        covered_length(F.col("removed")).alias("n_removed"),
        "removed",
    )


def deduplicate_lines(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """Deduplicate lines as in :func:`remove_repeated_lines` and drop rows that become blank.

    ``n_chars``, if present, is recomputed for modified texts. Other columns are unchanged.
    """
    spans_col = make_unique_column_name("removed", docs)
    deduped_col = make_unique_column_name("remaining", docs)
    is_unchanged = F.size(spans_col) == 0
    updates = {"text": F.col(deduped_col)}
    if "n_chars" in docs.columns:
        length = F.length(deduped_col).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(is_unchanged, F.col("n_chars")).otherwise(length)
    return (
        _with_removed_spans(docs, window_lines, spans_col)
        .withColumn(deduped_col, prevent_inlining(_drop_lines(F.col(spans_col))))
        .filter(is_unchanged | (F.btrim(deduped_col, F.lit(WHITE_SPACE)) != ""))
        .withColumns(updates)
        .drop(spans_col, deduped_col)
    )


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _windows(docs: DataFrame, window_lines: int) -> DataFrame:
    def trim_and_index(line: Column, index: Column) -> Column:
        return F.struct(
            F.btrim(line, F.lit(WHITE_SPACE)).alias("content"), index.alias("at")
        )

    def hash_window(window: list[Column], _: Column) -> Column:
        contents = [line["content"] for line in window]
        return F.struct(
            F.xxhash64(*contents).alias("high"),
            F.xxhash64(F.lit(1), *contents).alias("low"),
            window[0]["at"].alias("start"),
            (window[-1]["at"] + 1).alias("end"),
        )

    non_blank_lines = F.filter(
        F.transform(_split_lines(), trim_and_index), lambda line: line["content"] != ""
    )
    windows = let(
        non_blank_lines,
        lambda lines: map_sliding_windows(lines, window_lines, hash_window),
    )
    return docs.select("doc_id", text_hash().alias("text_hash"), F.inline(windows))


def _find_duplicate_occurrences(windows_df: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each window.

    Ranking runs in two passes to avoid skew from very common windows. The first pass salts the
    key, using as many salt values as there are shuffle partitions. The second ranks the first
    occurrence from each salt bucket against the others, while known duplicates keep their salt.
    """

    def is_duplicate(bucket: Column) -> Column:
        sort_keys = F.asc_nulls_last("doc_id"), "text_hash", "start"
        return (
            F.rank().over(Window.partitionBy("high", "low", bucket).orderBy(*sort_keys))
            > 1
        )

    num_salts = int(windows_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = F.pmod(F.xxhash64("doc_id", "text_hash", "start"), F.lit(num_salts))
    return (
        windows_df.withColumn("later", is_duplicate(salt))
        .withColumn(
            "later", F.col("later") | is_duplicate(F.when(F.col("later"), salt))
        )
        .filter("later")
    )


def _with_removed_spans(
    docs: DataFrame, window_lines: int, output_col: str
) -> DataFrame:
    spans = F.collect_set(span(F.col("start"), F.col("end")))
    id_col = make_unique_column_name("owner", docs)
    hash_col = make_unique_column_name("digest", docs)
    removals_df = stage(
        _find_duplicate_occurrences(_windows(docs, window_lines))
        .groupBy(F.col("doc_id").alias(id_col), F.col("text_hash").alias(hash_col))
        .agg(spans.alias(output_col))
        .withColumn(output_col, merge_spans(F.col(output_col)))
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col(id_col)) & (
        text_hash() == F.col(hash_col)
    )
    return (
        docs.join(broadcast_if_small(removals_df), join_condition, "left")
        .withColumn(output_col, F.coalesce(output_col, F.array()))
        .drop(id_col, hash_col)
    )


def _drop_lines(removed_spans: Column) -> Column:
    def exclude_spans(lines: Column) -> Column:
        starts = F.array_prepend(removed_spans["end"], 0)
        ends = F.array_append(removed_spans["start"], F.size(lines))
        return F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )

    remaining_text = F.array_join(let(_split_lines(), exclude_spans), "\n")
    return F.when(F.size(removed_spans) == 0, F.col("text")).otherwise(remaining_text)
