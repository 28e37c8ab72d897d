"""Detect benchmark contamination in documents by winnowing, using only DataFrame operations.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every ``k``-gram of words and keeps the
minimum of every ``w`` consecutive hashes. Two texts that share ``w + k - 1`` words therefore select
the same fingerprint at the same offset in that passage. Each shared fingerprint is expanded to its
surrounding windows, which are compared word for word with those of the benchmark items. The result
is exact regardless of hash collisions, and occurrences are never joined pairwise, so repetitive
text adds no extra cost.

The corpus is scanned once and is not shuffled: a fixed-size bitmap filters out nearly all
fingerprints map-side, and only the rest are shuffled, each with a few words of context.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagebasket.llm.expressions import (
    ascii_lower,
    covered_length,
    let,
    matches,
    merge_spans,
    prevent_inlining,
    map_sliding_windows,
    span,
    text_hash,
    text_or_empty,
)
from wagebasket.llm.joins import lookup, broadcast_if_small, make_unique_column_name
from wagebasket.storage.scratch import create_scratch_folder, stage

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
NGRAM_WORDS = 5

# Maximum number of 64-bit rows in the bitmap, regardless of benchmark size.
BITMAP_ROWS = 2**20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    ngram_words: int = NGRAM_WORDS,
) -> DataFrame:
    """Find the benchmark passages that occur in each document.

    Returns one row per document with ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``spans``
    and ``text_hash``.

    A word is a hit if it lies in ``window_words`` consecutive words shared with a benchmark item,
    or in a full match of a shorter item. Words are runs of ASCII letters, digits and non-ASCII
    characters, and only A to Z are case-insensitive. ``spans`` are the merged ranges of hit words,
    zero-based and end-exclusive; ``item_ids`` are sorted.

    Null texts have no words, long texts are not truncated, and items without words match nothing.
    An item with a null id produces hits but is not listed; duplicate item ids are listed once.
    Documents are deduplicated on ``doc_id`` and text, and a null id is treated like any other.
    Other columns are ignored. An empty benchmark produces no hits.
    """
    items = _with_words(benchmark, "item_id").filter(F.size("words") > 0)
    items = items.withColumn("needed", F.least(F.size("words"), F.lit(window_words)))
    items = items.withColumn(
        "guarantee", _guarantee_threshold(F.col("needed"), window_words)
    )
    thresholds = items.agg(F.collect_set("guarantee")).first()[0] or [window_words]
    with create_scratch_folder(docs.sparkSession, "winnowing") as folder:
        item_fingerprints = stage(
            _fingerprint_items(items, thresholds, ngram_words), f"{folder}/marks"
        )
        item_hashes = stage(
            item_fingerprints.select("hash", "needed", "gram").distinct(),
            f"{folder}/known",
        )
        item_windows = (
            _expand_to_windows(item_fingerprints)
            .filter(F.col("window").isNotNull())
            .groupBy("window")
        )
        item_windows = stage(
            item_windows.agg(F.collect_set("item_id").alias("item_ids")),
            f"{folder}/wanted",
        )
        seeds = stage(
            _find_candidate_seeds(
                docs, item_hashes, thresholds, ngram_words, window_words
            ),
            f"{folder}/seeds",
        )
        hits = lookup(seeds, item_hashes, "hash", F.struct("doc_id", "at"), "left")
        return stage(_verify_matches(_expand_to_windows(hits), item_windows))


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows for which :func:`find_contamination` finds no hits, keeping all columns."""
    id_col = make_unique_column_name("owner", docs)
    hash_col = make_unique_column_name("digest", docs)
    contaminated = find_contamination(docs, benchmark, window_words).filter(
        F.col("n_hit") > 0
    )
    contaminated_keys = stage(
        contaminated.select(
            F.col("doc_id").alias(id_col), F.col("text_hash").alias(hash_col)
        )
    )
    same_document = F.col("doc_id").eqNullSafe(F.col(id_col)) & (
        text_hash() == F.col(hash_col)
    )
    return docs.join(broadcast_if_small(contaminated_keys), same_document, "left_anti")


def winnow(words: Column, threshold: int, ngram_words: int) -> Column:
    """Select fingerprints so that any ``threshold`` consecutive ``words`` contain at least one.

    Each is a long with the hash in the upper 32 bits and the position in the lower 32, so taking
    the minimum of a window selects its smallest hash and breaks ties by leftmost position.
    """
    k = min(ngram_words, threshold)
    ngram_hashes = map_sliding_windows(
        words, k, lambda ngram, pos: F.shiftleft(F.xxhash64(*ngram), 32) + pos
    )
    if threshold == k:
        return ngram_hashes
    minima = let(
        ngram_hashes,
        lambda hashes: map_sliding_windows(
            hashes, threshold - k + 1, lambda w, _: F.least(*w)
        ),
    )
    return F.array_distinct(minima)


def _guarantee_threshold(match_length: Column, window_words: int) -> Column:
    """Round short item lengths down to a power of two to limit the number of winnowing passes."""
    power_of_two = F.pow(F.lit(2), F.length(F.bin(match_length)) - 1).cast("int")
    return F.when(match_length == window_words, match_length).otherwise(power_of_two)


def _with_words(texts: DataFrame, *keep_cols: str | Column) -> DataFrame:
    return texts.select(
        *keep_cols,
        prevent_inlining(matches(ascii_lower(text_or_empty()), WORD_PATTERN)).alias(
            "words"
        ),
    )


def _unpack_fingerprints(fingerprints: DataFrame) -> DataFrame:
    packed = F.col("fingerprint")
    return fingerprints.withColumns(
        {
            "hash": F.shiftrightunsigned(packed, 32),
            "at": packed.bitwiseAND(2**31 - 1).cast("int"),
        }
    )


def _context_columns(radius: Column) -> list[Column]:
    """Return the words within ``radius`` of ``at`` as ``near``, and their offset as ``first``."""
    context_start = F.greatest(F.col("at") - radius + 1, F.lit(0))
    context = F.slice("words", context_start + 1, F.col("at") + radius - context_start)
    return [context_start.alias("first"), context.alias("near")]


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into every ``window`` of ``needed`` words containing its n-gram.

    ``window`` is the hash followed by the words, and ``start`` is its position. Rows with no window
    are kept, with nulls in both columns.
    """
    pos = F.col("at")
    match_length = F.col("needed")
    context_start = F.col("first")
    min_start = F.greatest(pos + F.col("gram") - match_length, context_start)
    max_start = F.least(pos, context_start + F.size("near") - match_length)
    starts = F.when(
        match_length.isNotNull() & (min_start <= max_start),
        F.sequence(min_start, max_start),
    )
    words = F.array_join(
        F.slice("near", F.col("start") - context_start + 1, match_length), " "
    )
    window = F.concat(F.col("hash").cast("string"), F.lit(" "), words)
    return fingerprints.withColumn("start", F.explode_outer(starts)).withColumn(
        "window", window
    )


def _verify_matches(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Look up each distinct window of a document once, and map matches back to their spans."""
    doc_keys = ("doc_id", "text_hash", "n_words")
    is_match = F.col("item_ids").isNotNull()
    spans = F.collect_set(span(F.col("start"), F.col("start") + F.col("needed"))).alias(
        "spans"
    )
    distinct_windows = doc_windows.groupBy(*doc_keys, "window").agg(spans)
    return (
        lookup(distinct_windows, item_windows, "window", F.struct(*doc_keys), "left")
        .groupBy(*doc_keys)
        .agg(
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
            F.flatten(F.collect_list(F.when(is_match, F.col("spans")))).alias("spans"),
        )
        .withColumn("spans", merge_spans(F.col("spans")))
        .withColumn("n_hit", covered_length(F.col("spans")))
        .select("doc_id", "n_words", "n_hit", "item_ids", "spans", "text_hash")
    )


def _fingerprint_items(
    items: DataFrame, thresholds: Collection[int], ngram_words: int
) -> DataFrame:
    threshold_cases = (
        F.when(
            F.col("guarantee") == threshold,
            winnow(F.col("words"), threshold, ngram_words),
        )
        for threshold in thresholds
    )
    winnowed = items.withColumn("fingerprints", F.coalesce(*threshold_cases))
    ngram_length = F.least("guarantee", F.lit(ngram_words)).alias("gram")
    return _unpack_fingerprints(
        winnowed.withColumn("fingerprint", F.explode_outer("fingerprints"))
    ).select(
        "hash",
        "item_id",
        "needed",
        ngram_length,
        "at",
        *_context_columns(F.col("needed")),
    )


def _find_candidate_seeds(
    docs: DataFrame,
    item_hashes: DataFrame,
    thresholds: Collection[int],
    ngram_words: int,
    radius: int,
) -> DataFrame:
    """Return the document fingerprints that may also occur in the benchmark.

    Each document's first fingerprint is always kept, so that every document appears in the output.
    """
    bitmap_row = F.shiftright("hash", 6) % BITMAP_ROWS
    bit_mask = F.expr("shiftleft(1L, int(hash % 64))")
    bitmap = item_hashes.groupBy(bitmap_row.alias("row")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    fingerprints = F.concat(
        *(winnow(F.col("words"), threshold, ngram_words) for threshold in thresholds)
    )
    exploded = (
        _with_words(docs.withColumn("text_hash", text_hash()), "doc_id", "text_hash")
        .withColumn("fingerprints", fingerprints)
        .select("*", F.posexplode_outer("fingerprints").alias("nth", "fingerprint"))
    )
    return (
        _unpack_fingerprints(exploded)
        .withColumn("row", bitmap_row)
        .join(F.broadcast(bitmap), "row", "left")
        .filter(
            (F.col("bits").bitwiseAND(bit_mask) != 0)
            | (F.coalesce("nth", F.lit(0)) == 0)
        )
        .withColumn("n_words", F.size("words").cast("long"))
        .select(
            "doc_id",
            "text_hash",
            "n_words",
            "hash",
            "at",
            *_context_columns(F.lit(radius)),
        )
    )
