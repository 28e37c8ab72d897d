"""Filter out documents whose statistics are outliers for their language and source.

Two global base rules reject documents that are too short or too repetitive. The rest are compared
with a robust estimate for their cohort, so sources of tables or code get their own baseline. All
variances and correlations are estimated from the data, using only DataFrame operations.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagebasket.llm.expressions import (
    NON_SPACE_PATTERN,
    let,
    matches,
    prevent_inlining,
    map_sliding_windows,
    text_or_empty,
    total,
)
from wagebasket.llm.joins import lookup, broadcast_if_small, make_unique_column_name
from wagebasket.llm.robust_covariance import fit_mcd, squared_distance, student_quantile
from wagebasket.storage.scratch import create_scratch_folder, stage

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

# Number of bits needed to hold any array index.
POSITION_BITS = 31

# Expected false positive rate on clean documents, assuming a Student's t-distribution. Heavy tails
# are needed because a single phone number or quotation can greatly shift a short text's statistics.
FALSE_ALARM_RATE = 1e-4
TAIL_DEGREES = 8

# Shrinkage strength: the document count at which a cohort's own covariance and the pooled
# covariance have equal weight.
BORROWED_DOCUMENTS = 20

# Transformed statistics. Each varies across ordinary texts and is independent of text length. A
# mostly zero count would have no variance in the clean half used by MCD, so symbols are counted as
# non-letters and repetition is left to the base rule. Subtracting 0.5 corrects for the last
# sentence, which has all its capitals and punctuation but on average half its words. Adding 0.01
# keeps the logarithms finite.
FEATURES = (
    "ln(word_chars / n_words)",
    "ln(greatest(n_capitals - 0.5D, 0) / word_chars + 0.01)",
    "ln(greatest(n_non_letters - 0.5D, 0) / word_chars + 0.01)",
    "asin(sqrt(n_short_words / n_words))",
)

# Words of up to three letters, used as a proxy for stop words.
SHORT_WORD = rf"(?<!{NON_SPACE_PATTERN})\p{{L}}{{1,3}}(?!{NON_SPACE_PATTERN})"


def evaluate_quality_rules(
    docs: DataFrame, false_alarm_rate: float = FALSE_ALARM_RATE
) -> DataFrame:
    """Return ``doc_id``, text statistics, ``base_failed``, ``distance`` and ``kept`` for each row.

    ``distance`` is the squared Mahalanobis distance from the minimum covariance determinant (MCD)
    estimate over documents with the same ``lang`` and ``source`` that pass the base rules. It is
    scaled down to allow for noise in short texts, and is null if a base rule fails.

    Null or empty texts have no words and fail. Long texts are evaluated in full. A null language or
    source is treated as a regular grouping value. Every row is evaluated regardless of its id, but
    duplicates count only once in the estimate. A cohort's only document is never an outlier. Other
    columns are ignored, and empty input produces empty output.
    """
    return _judged(stage(_measured(docs)), false_alarm_rate).drop("digest")


def keep_good_documents(
    docs: DataFrame, false_alarm_rate: float = FALSE_ALARM_RATE
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality_rules`, preserving all columns.

    Statistics are computed once per text. Texts are shuffled only if the rejected keys are too
    large to broadcast.
    """
    id_col = make_unique_column_name("owner", docs)
    hash_col = make_unique_column_name("digest", docs)
    with create_scratch_folder(docs.sparkSession, "quality") as scratch_dir:
        evaluated_df = _judged(
            stage(_measured(docs), f"{scratch_dir}/measured"), false_alarm_rate
        )
        rejected_df = stage(
            evaluated_df.filter("NOT kept")
            .select("doc_id", "digest")
            .toDF(id_col, hash_col)
        )
    join_condition = F.col("doc_id").eqNullSafe(F.col(id_col)) & (
        _row_digest() == F.col(hash_col)
    )
    return docs.join(broadcast_if_small(rejected_df), join_condition, "left_anti")


def text_statistics(text: Column) -> Column:
    """Return a struct of word, line and character counts over the full, non-null ``text``."""

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_short_words": count_matches(SHORT_WORD),
            "n_non_letters": count_matches(r"[^\p{L}\x20\x09-\x0D\p{M}]"),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(NON_SPACE_PATTERN)
    )
    return let(
        matches(text, f"{NON_SPACE_PATTERN}+"),
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Only n-grams with duplicate hashes are built and compared as strings. To find them, each hash is
    packed with its position into one long, since longs sort much faster than structs or strings.
    """

    def find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
        def keep_adjacent_duplicates(sorted_items: Column) -> Column:
            def has_adjacent_duplicate(item: Column, index: Column) -> Column:
                return key(item).isin(
                    *(key(F.get(sorted_items, index + offset)) for offset in (-1, 1))
                )

            return F.filter(sorted_items, has_adjacent_duplicate)

        return let(F.sort_array(items), keep_adjacent_duplicates)

    def build_ngram(start: Column) -> Column:
        ngram = F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return F.struct(ngram.alias("words"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        width = F.lit(REPEAT_WINDOW)
        return total(
            F.transform(
                starts, lambda start, i: F.least(F.get(starts, i + 1) - start, width)
            )
        )

    def count_from_hashes(hashes: Column) -> Column:
        packed = F.transform(hashes, lambda x, i: F.shiftleft(x, POSITION_BITS) + i)
        candidates = find_duplicates(packed, lambda x: F.shiftright(x, POSITION_BITS))
        starts = F.transform(
            candidates, lambda x: F.pmod(x, 2**POSITION_BITS).cast("int")
        )
        duplicates = find_duplicates(
            F.transform(starts, build_ngram), lambda ngram: ngram["words"]
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            let(F.sort_array(duplicates["start"]), count_covered_words)
        )

    return let(
        map_sliding_windows(
            words, REPEAT_WINDOW, lambda window, _: F.xxhash64(*window)
        ),
        count_from_hashes,
    )


def _cohort_key() -> Column:
    return F.to_json(
        F.array(F.col("lang").cast("string"), F.col("source").cast("string"))
    )


def _row_digest() -> Column:
    """Hash a row's quality rule inputs to distinguish rows with duplicate or null ids."""
    return F.xxhash64(_cohort_key(), text_or_empty())


def _measured(docs: DataFrame) -> DataFrame:
    stats_df = docs.select(
        "doc_id",
        _row_digest().alias("digest"),
        _cohort_key().alias("cohort"),
        prevent_inlining(text_statistics(text_or_empty())).alias("counts"),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return (
        stats_df.select("*", "counts.*")
        .drop("counts")
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive)
        .withColumn(
            "vector", F.when(~F.col("base_failed"), F.array(*map(F.expr, FEATURES)))
        )
    )


def _judged(stats_df: DataFrame, false_alarm_rate: float) -> DataFrame:
    """Flag outliers per cohort, scaling distances down for short texts, whose rates are noisier."""
    valid_df = stats_df.filter(~F.col("base_failed")).select(
        "cohort", "vector", "n_words"
    )
    lengths_df = (
        valid_df.distinct()
        .groupBy("cohort")
        .agg(F.exp(F.avg(F.ln("n_words"))).alias("usual"))
    )
    model_df = stage(
        fit_mcd(valid_df, len(FEATURES), BORROWED_DOCUMENTS).join(lengths_df, "cohort")
    )
    cutoff = student_quantile(1 - false_alarm_rate, len(FEATURES), TAIL_DEGREES)
    reliability = F.col("n_words") / (F.col("n_words") + F.col("usual"))
    distance = (
        squared_distance("vector", "centre", "precision", len(FEATURES)) * reliability
    )
    return (
        lookup(stats_df, model_df, "cohort", F.struct("doc_id", "digest"), "left")
        .withColumn("distance", distance)
        .withColumn(
            "kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0)) <= cutoff)
        )
        .drop("vector", *model_df.columns)
    )
