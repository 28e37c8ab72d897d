import math
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from tests.llm.support import with_clashing_columns
from tests.support import assert_same_rows
from wagebasket.llm import hard_negatives, length_buckets
from wagebasket.llm.hard_negatives import mine_hard_negatives
from wagebasket.llm.length_buckets import NO_SCORE, Bucket, find_top_k_in_bands

SMALL_VECTORS = arrays(
    np.int32, (24, 3), elements=st.integers(-6, 6), fill=st.nothing()
)


def reference_hard_negatives(rows: list[tuple], anchor_stride: int) -> list[tuple]:
    items = {
        i: (label, [math.floor(256 * x) for x in vector]) for i, vector, label in rows
    }
    triplets = []
    for anchor in (i for i in items if i % anchor_stride == 0):
        label, vector = items[anchor]
        scores = {
            i: sum(a * b for a, b in zip(vector, other))
            for i, (_, other) in items.items()
        }
        ranked = sorted(items.keys() - {anchor}, key=lambda i: (-scores[i], i))
        for pos_id in [i for i in ranked if items[i][0] == label][:5]:
            neg_ids = (i for i in ranked if items[i][0] != label)
            hard_neg_ids = [
                i
                for i in neg_ids
                if 50 * scores[pos_id] <= 100 * scores[i] <= 95 * scores[pos_id]
            ]
            for rank, neg_id in enumerate(hard_neg_ids[:3], 1):
                triplets.append(
                    (anchor, pos_id, rank, neg_id, scores[pos_id], scores[neg_id])
                )
    return triplets


def run_mining(spark, rows: list[tuple], anchor_stride: int):
    df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label string"
    )
    return mine_hard_negatives(
        with_clashing_columns(df), F.col("vec_id") % anchor_stride == 0
    )


@given(SMALL_VECTORS, st.integers(-60, 60), st.integers(1, 3))
def test_pruning_has_no_false_negatives(vectors, min_score, n_focus):
    bucket = Bucket(np.arange(4, 24), vectors)
    candidate_mask = bucket.candidates(vectors, np.full(24, float(min_score)), n_focus)
    assert candidate_mask[vectors @ vectors[4:].T >= min_score].all()


@given(SMALL_VECTORS, arrays(np.int64, (2, 24, 2), elements=st.integers(-60, 60)))
def test_single_block_top_k_matches_full_sort(vectors, bands):
    with patch.multiple(
        length_buckets, MIN_BUCKET_ROWS=2, MAX_BUCKET_ROWS=5, ANCHORS_PER_STEP=9
    ):
        scores, rows = find_top_k_in_bands(
            vectors, vectors, tuple(bands), 3, np.not_equal, 2
        )
    for anchor, band in np.ndindex(24, 2):
        (low, high), exact_scores = bands[:, anchor, band], vectors @ vectors[anchor]
        in_band = [
            row
            for row in range(24)
            if row != anchor and low <= exact_scores[row] <= high
        ]
        actual = rows[anchor, band][scores[anchor, band] != NO_SCORE]
        assert (
            actual.tolist() == sorted(in_band, key=lambda row: -exact_scores[row])[:3]
        )


def test_coordinate_ranges_prune_most_candidates_for_clustered_unit_vectors():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(200, 16)).repeat(200, 0) + rng.normal(
        0, 0.05, (40_000, 16)
    )
    vectors = (256 * points / np.linalg.norm(points, axis=1, keepdims=True)).astype(
        np.int32
    )
    anchors = vectors[::400]
    min_scores = np.full(100, 0.98 * 256**2)
    candidate_masks = [
        bucket.candidates(anchors, min_scores, 5)
        for bucket in length_buckets.bucket_by_length(vectors)
    ]
    assert 0 < np.hstack(candidate_masks).mean() < 0.02


@pytest.mark.parametrize("block_components", [2**23, 200])
def test_triplets_match_brute_force_for_any_block_size(
    spark, monkeypatch, block_components
):
    monkeypatch.setattr(hard_negatives, "BLOCK_COMPONENTS", block_components)
    rng = np.random.default_rng(1)
    vectors = rng.integers(-4, 5, (400, 4)) / 256 * rng.choice([0.5, 1, 1, 3], (400, 1))
    vectors[::3] = vectors[1]
    labels = rng.choice([*"aaaabbc", ""], 400).tolist()
    rows = [*zip(range(-200, 200), vectors.tolist(), labels), (500, [1.0] * 4, "alone")]
    expected = reference_hard_negatives(rows, 5)
    assert len(expected) > 500
    assert_same_rows(run_mining(spark, rows, 5), expected)


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1.0, 0.0], "a"),
        (1, [1.0, 5.0, 7.0], "a"),
        (2, [], "a"),
        (3, [-1.0], "a"),
        (4, [0.5] * 5000, "b"),
        (5, [0.0, 0.0], "b"),
        (6, [-0.7], "b"),
        (10, [8e6 + 1 / 256, 1.0], "c"),
        (11, [8e6 + 3 / 256], "c"),
        (12, [6e6 + 5 / 256], "d"),
    ]
    invalid_rows = [
        (None, [0.9], "b"),
        (20, None, "b"),
        (30, [0.9], None),
        (4, [0.9], "z"),
    ]
    for i, x in enumerate([None, math.nan, math.inf, -math.inf, 1e300]):
        invalid_rows.append((40 + i, [0.9, x], "b"))
    expected = reference_hard_negatives(valid_rows, 10)
    assert {(0, 1, 1, 4), (0, 2, 1, 5), (10, 11, 1, 12)} == {
        row[:4] for row in expected
    }
    assert_same_rows(run_mining(spark, valid_rows * 2 + invalid_rows, 10), expected)


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], "a"), (3, [1.0], "a")], [(0, [], "a")]]
)
def test_returns_no_rows_without_input_anchors_or_positives(spark, rows):
    assert run_mining(spark, rows, 2).collect() == []
