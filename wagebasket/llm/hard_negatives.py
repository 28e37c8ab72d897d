"""Mine hard negatives: rows of another label that score nearly as high as an anchor's positives.

Rows and anchors are hash-partitioned into blocks by id, so blocks are balanced regardless of label
or vector skew. Each row block is indexed by :mod:`wagebasket.llm.length_buckets`, is searched by
each anchor block, and emits only its top-k results. The search is exact.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagebasket.llm.joins import lookup
from wagebasket.llm.length_buckets import (
    FOCUS_COORDINATES,
    NO_SCORE,
    find_top_k_in_bands,
)
from wagebasket.operators.skew import cluster_parallelism
from wagebasket.storage.scratch import create_scratch_folder, stage

SCALE = 256

# Approximate maximum components per block, and minimum rows when splitting to use idle cores.
BLOCK_COMPONENTS = 2**23
MIN_BLOCK_ROWS = 2048

# The inner product of two vectors below this squared norm fits in a long.
MAX_SQUARED_LENGTH = 2**62

_TASK = ("scope", "row_block", "anchor_block")
_HITS = "anchor_id long, band long, vec_id long, score long"


def quantise(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """Return ``vec_id``, ``label`` and ``vector``: the ``embedding`` times ``scale``, rounded down.

    Rows are dropped if the id, label or embedding is null, a component is null or not finite, or
    the vector's squared norm is close to overflowing a long. Rows are deduplicated by id, keeping
    the minimum by label and vector.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    vector = F.transform(scaled, lambda x: F.floor(x).cast("int")).alias("vector")
    return (
        embeddings.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull())
        .filter(squared_norm < float(MAX_SQUARED_LENGTH))
        .select(F.col("vec_id").cast("long"), F.struct("label", vector).alias("row"))
        .groupBy("vec_id")
        .agg(F.min("row").alias("row"))
        .select("vec_id", "row.*")
    )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 3,
    band_pct: tuple[int, int] = (50, 95),
    scale: int = SCALE,
    n_focus: int = FOCUS_COORDINATES,
) -> DataFrame:
    """Return ``anchor_id``, ``positive_id``, ``negative_id`` triplets with ``rank`` and scores.

    A score is the inner product of two vectors from :func:`quantise`, which also defines how
    invalid rows, nulls and duplicates are handled. Rows are ranked by descending score, with ties
    broken by the smaller id. ``is_anchor`` is a predicate on ``vec_id`` and ``label``. An anchor's
    positives are the top ``n_positives`` other rows with the same label. Each positive gets the top
    ``n_negatives`` rows of other labels that score within ``band_pct`` percent of it, inclusive:
    higher-scoring rows are likely mislabelled, and lower-scoring ones add little training signal.
    A positive that scores below zero therefore gets no negatives.

    Vectors may have any dimension; shorter ones, including empty vectors, are zero-padded.
    Other columns are ignored. The result is empty if there are no rows or no anchors.
    """
    if min(n_positives, n_negatives, n_focus) < 1:
        raise ValueError(
            "positives, negatives and focus coordinates must each be at least 1"
        )
    with create_scratch_folder(embeddings.sparkSession, "negatives") as folder:
        rows = stage(quantise(embeddings, scale), f"{folder}/rows")
        anchors = rows.filter(is_anchor)
        unbounded_anchors = anchors.withColumns(
            {"lows": F.lit([1 - 2**63]), "highs": F.lit([2**63 - 1])}
        )
        label_blocks = _blocks(
            rows, unbounded_anchors, F.col("label"), f"{folder}/labels"
        )
        positives = stage(
            _search_top_k(*label_blocks, "vec_id", n_positives, n_focus).selectExpr(
                "anchor_id",
                "rank - 1 AS band",
                "vec_id AS positive_id",
                "score AS positive_score",
            ),
            f"{folder}/positives",
        )
        banded_anchors = anchors.join(
            _compute_score_bands(positives, band_pct), "vec_id"
        )
        global_blocks = _blocks(rows, banded_anchors, F.lit(0), f"{folder}/whole")
        negatives = _search_top_k(*global_blocks, "label", n_negatives, n_focus)
        triplets = negatives.join(positives, ["anchor_id", "band"]).selectExpr(
            *("anchor_id", "positive_id", "rank", "vec_id AS negative_id"),
            *("positive_score", "score AS negative_score"),
        )
        return stage(triplets)


def _compute_score_bands(positives: DataFrame, band_pct: tuple[int, int]) -> DataFrame:
    """Compute each anchor's lower and upper integer score bounds, one pair per positive."""
    scores = F.sort_array(F.collect_list(F.struct("band", "positive_score")))[
        "positive_score"
    ]

    def compute_bounds(percent: int, round_fn: Callable[[Column], Column]) -> Column:
        bounds = F.transform(
            scores, lambda s: round_fn(s.cast("decimal(19)") * percent / 100)
        )
        return bounds.cast("array<long>")

    return positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        compute_bounds(band_pct[0], F.ceil).alias("lows"),
        compute_bounds(band_pct[1], F.floor).alias("highs"),
    )


def _blocks(
    rows: DataFrame, anchors: DataFrame, scope: Column, path: str
) -> tuple[DataFrame, DataFrame]:
    """Partition and replicate both sides so each row-anchor pair in a ``scope`` shares one task."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    # Derive the scope from a column, so that a constant scope is still planned as an equi-join.
    scope = F.when(F.col("vec_id").isNotNull(), scope)
    rows, anchors = rows.withColumn("scope", scope), anchors.withColumn("scope", scope)
    blocks_for_size = (
        F.floor(F.count("*") * F.max(F.size("vector")) / BLOCK_COMPONENTS) + 1
    )
    blocks_for_cores = F.least(F.ceil(F.count("*") / MIN_BLOCK_ROWS), F.lit(cores))
    row_blocks = rows.groupBy("scope").agg(
        F.greatest(blocks_for_size, blocks_for_cores).alias("row_block")
    )
    anchor_blocks = anchors.groupBy("scope").agg(blocks_for_size.alias("anchor_block"))
    block_counts = stage(row_blocks.join(anchor_blocks, "scope"), path)

    def assign_blocks(df: DataFrame, block_col: str, other_block_col: str) -> DataFrame:
        return (
            lookup(df, block_counts, "scope", F.col("vec_id"))
            .withColumn(block_col, F.pmod(F.xxhash64("vec_id"), F.col(block_col)))
            .withColumn(
                other_block_col,
                F.explode(
                    F.sequence(F.lit(0).cast("long"), F.col(other_block_col) - 1)
                ),
            )
            .repartition(cluster_parallelism(rows.sparkSession), *_TASK)
        )

    return assign_blocks(rows, "row_block", "anchor_block"), assign_blocks(
        anchors, "anchor_block", "row_block"
    )


def _search_top_k(
    rows: DataFrame, anchors: DataFrame, exclusion_col: str, k: int, n_focus: int
) -> DataFrame:
    """Find the top ``k`` rows per anchor and band whose ``exclusion_col`` is not the anchor's."""

    def search_block(row_block: pa.Table, anchor_block: pa.Table) -> pa.Table:
        row_block = row_block.sort_by("vec_id")
        combined = pa.concat_tables(
            block.select([exclusion_col, "vector"])
            for block in (row_block, anchor_block)
        )
        codes = (
            combined[exclusion_col]
            .combine_chunks()
            .dictionary_encode()
            .indices.to_numpy()
        )
        row_codes, anchor_codes = np.split(codes, [len(row_block)])
        scores, row_idx = find_top_k_in_bands(
            *np.split(_to_padded_matrix(combined["vector"], 0), [len(row_block)]),
            (
                _to_padded_matrix(anchor_block["lows"], 1),
                _to_padded_matrix(anchor_block["highs"], 0),
            ),
            k,
            lambda anchor, row: anchor_codes[anchor] != row_codes[row],
            n_focus,
        )
        hit_idx = np.nonzero(scores != NO_SCORE)
        ids = anchor_block["vec_id"].take(hit_idx[0]), row_block["vec_id"].take(
            row_idx[hit_idx]
        )
        return pa.table(
            {
                "anchor_id": ids[0],
                "band": hit_idx[1],
                "vec_id": ids[1],
                "score": scores[hit_idx],
            }
        )

    rank_window = Window.partitionBy("anchor_id", "band").orderBy(
        F.desc("score"), "vec_id"
    )
    # Anchors share lineage with rows, so re-alias both sides to avoid ambiguous column references.
    grouped_anchors = anchors.toDF(*anchors.columns).groupBy(*_TASK)
    hits = (
        rows.toDF(*rows.columns)
        .groupBy(*_TASK)
        .cogroup(grouped_anchors)
        .applyInArrow(search_block, _HITS)
    )
    return hits.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _to_padded_matrix(lists: pa.ChunkedArray, padding: int) -> np.ndarray:
    """Convert integer lists to matrix rows, right-padding shorter lists with ``padding``."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.full((len(lengths), lengths.max(initial=1)), padding, values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
