"""Detect near-duplicate documents by the exact Jaccard similarity of their word shingles.

Two lossless pruning steps run before the join in :mod:`wagebasket.llm.set_join`. First, identical
shingle sets are deduplicated. Second, a set cannot match any other if more than ``100 - percent``
percent of its shingles are unique to it; for most sets, counting over part of the hash range is
enough to prove this. Only the remaining sets are fully materialized. Shingles are compared by
64-bit hashes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagebasket.llm.components import connected_components
from wagebasket.llm.joins import lookup, broadcast_if_small, make_unique_column_name
from wagebasket.llm.set_join import SetSimilarityJoin
from wagebasket.llm.shingles import count_unique_shingles, shingle_sets
from wagebasket.operators.skew import row_hash
from wagebasket.storage.scratch import create_scratch_folder, stage

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80

# Screening covers a fraction of the hash range: the allowed mismatch fraction times this margin.
# The value shifts work between screening and the join, and has no effect on the result.
SCREENING_MARGIN = 1.3


def find_similarity_components(
    docs_df: DataFrame,
    percent: int = MIN_SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Group documents into connected components of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``set_id`` and ``n_rows`` per document.
    Two documents match if ``100 * intersection >= percent * union``. ``component_id`` is the
    smallest id in the component, and ``set_id`` is the smallest id with an identical shingle set.

    Text shorter than a shingle counts as one shingle. Null or wordless text has no shingles and
    matches nothing, and long text is never truncated. The ``n_rows`` rows that share an id count as
    one document, represented by their largest set. Rows with a null id can't be matched and are
    dropped. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    with create_scratch_folder(docs_df.sparkSession, "jaccard") as scratch_dir:
        doc_sets_df, set_join = _prepare_set_join(
            docs_df, percent, shingle_words, scratch_dir
        )
        components_df = connected_components(
            set_join.spanning_pairs(), f"{scratch_dir}/components"
        )
        components_df = components_df.withColumnRenamed("node", "set_id")
        return stage(
            lookup(
                doc_sets_df, components_df, "set_id", F.col("doc_id"), "left"
            ).select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                F.coalesce("component", "set_id").alias("component_id"),
                "set_id",
                "n_rows",
            )
        )


def find_similar_pairs(
    docs_df: DataFrame,
    percent: int = MIN_SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return matching document pairs as ``left``, ``right``, ``overlap`` and ``union``.

    Matching follows :func:`find_similarity_components`. Every match between distinct sets is
    reported by ``set_id``. A document with a duplicate set is paired only with the first document
    that has that set. A large cluster of distinct near-duplicates produces very many pairs; finding
    the components doesn't require all of them.
    """
    with create_scratch_folder(docs_df.sparkSession, "jaccard") as scratch_dir:
        doc_sets_df, set_join = _prepare_set_join(
            docs_df, percent, shingle_words, scratch_dir
        )
        duplicates_df = doc_sets_df.filter(F.col("doc_id") != F.col("set_id"))
        return stage(
            set_join.pairs().union(
                duplicates_df.select("set_id", "doc_id", "size", "size")
            )
        )


def remove_near_duplicates(
    docs_df: DataFrame,
    percent: int = MIN_SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the row with the smallest id in each component from :func:`find_similarity_components`.

    If several rows share that id, keep the one with the longest text, breaking ties by text and
    then by row hash. All columns are preserved, and rows with a null id are always kept.
    """
    components_df = find_similarity_components(docs_df, percent, shingle_words)
    is_canonical = F.col("doc_id") == F.col("component_id")
    has_duplicate_id = F.col("n_rows") > 1
    excluded_ids_df = broadcast_if_small(
        components_df.filter(~is_canonical | has_duplicate_id).select("doc_id")
    )
    duplicate_ids_df = broadcast_if_small(
        components_df.filter(is_canonical & has_duplicate_id).select("doc_id")
    )
    row_number_col = make_unique_column_name("nth", docs_df)
    sort_keys = F.length("text").desc(), "text", row_hash(docs_df)
    window = Window.partitionBy("doc_id").orderBy(*sort_keys)
    deduplicated_df = (
        docs_df.join(
            duplicate_ids_df,
            docs_df["doc_id"] == duplicate_ids_df["doc_id"],
            "left_semi",
        )
        .withColumn(row_number_col, F.row_number().over(window))
        .filter(F.col(row_number_col) == 1)
        .drop(row_number_col)
    )
    return docs_df.join(
        excluded_ids_df, docs_df["doc_id"] == excluded_ids_df["doc_id"], "left_anti"
    ).union(deduplicated_df)


def _prepare_set_join(
    docs_df: DataFrame, percent: int, shingle_words: int, scratch_dir: str
) -> tuple[DataFrame, SetSimilarityJoin]:
    """Return the documents with their ``set_id``, and a similarity join over the candidate sets."""
    if not 0 < percent <= 100 or shingle_words < 1:
        raise ValueError(
            "percent must be from 1 to 100, and a shingle needs at least one word"
        )
    docs_df = docs_df.select(F.col("doc_id").cast("long"), "text").filter(
        F.col("doc_id").isNotNull()
    )
    hash_fraction = SCREENING_MARGIN * (100 - percent) / 100
    with create_scratch_folder(docs_df.sparkSession, "screening") as screening_dir:
        partial_sets_df = stage(
            shingle_sets(docs_df, shingle_words, hash_fraction),
            f"{screening_dir}/partial",
        )
        doc_sets_df = stage(
            _with_set_ids(partial_sets_df, screening_dir), f"{scratch_dir}/documents"
        )
        duplicates_df = doc_sets_df.filter(F.col("doc_id") != F.col("set_id")).select(
            "doc_id"
        )
        unique_counts_df = count_unique_shingles(
            partial_sets_df.join(
                broadcast_if_small(duplicates_df), "doc_id", "left_anti"
            )
        )
        is_prunable = 100 * F.coalesce("n_private", F.lit(0)) > (100 - percent) * F.col(
            "size"
        )
        candidates_df = stage(
            doc_sets_df.filter(
                (F.col("doc_id") == F.col("set_id")) & (F.col("size") > 0)
            )
            .join(unique_counts_df, "doc_id", "left")
            .filter(~is_prunable | (F.col("n_rows") > 1))
            .select("doc_id", "digest", "n_rows"),
            f"{scratch_dir}/open",
        )
    texts_df = docs_df.join(
        broadcast_if_small(candidates_df.select("doc_id")), "doc_id", "left_semi"
    )
    full_sets_df = shingle_sets(texts_df, shingle_words).join(
        broadcast_if_small(candidates_df), ["doc_id", "digest"]
    )
    full_sets_df = stage(
        full_sets_df.selectExpr("doc_id AS id", "tokens", "n_rows"),
        f"{scratch_dir}/sets",
    )
    sets_df = full_sets_df.filter("n_rows = 1").union(
        full_sets_df.filter("n_rows > 1").dropDuplicates(["id"])
    )
    return doc_sets_df, SetSimilarityJoin(
        sets_df.drop("n_rows"), percent, f"{scratch_dir}/join"
    )


def _with_set_ids(sets_df: DataFrame, scratch_dir: str) -> DataFrame:
    doc_sets_df = (
        sets_df.groupBy("doc_id")
        .agg(
            F.max(F.struct("size", "digest")).alias("largest"),
            F.count("*").alias("n_rows"),
        )
        .select("doc_id", "largest.*", "n_rows")
    )
    duplicate_sets_df = (
        doc_sets_df.filter(F.col("size") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("set_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    duplicate_sets_df = stage(duplicate_sets_df.drop("copies"), f"{scratch_dir}/copied")
    joined_df = lookup(
        doc_sets_df, duplicate_sets_df, "digest", F.col("doc_id"), "left"
    )
    return joined_df.withColumn("set_id", F.coalesce("set_id", "doc_id"))
