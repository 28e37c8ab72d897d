"""Exact maximum inner product search within one block of integer vectors.

Based on LEMP (Teflioudi, Gemulla and Mykytiuk, 2015). Vectors are bucketed by length, so within a
bucket a score threshold implies a cosine threshold. This bounds each coordinate of a vector's
direction to a range around the anchor's. Each bucket indexes its directions in one sorted list per
coordinate, so the ranges for the anchor's largest coordinates are slices, and only candidates in
their intersection are verified.
"""

from collections.abc import Callable, Iterator

import numpy as np

FOCUS_COORDINATES = 5

# A bucket ends when lengths drop below this fraction of its longest, subject to the row limits.
LENGTH_RATIO = 0.9
MIN_BUCKET_ROWS, MAX_BUCKET_ROWS = 32, 2048

# Number of anchors whose candidates are verified in one matrix multiplication.
ANCHORS_PER_STEP = 64

NO_SCORE = np.iinfo(np.int64).min

# Tolerance used to widen the ranges, well above any floating-point rounding error.
_SLACK = 1e-6

# Direction coordinates are in [-1, 1], so lists offset by this much form a single sorted array.
_LIST_SPACING = 4


class Bucket:
    """An index over the ascending ``rows`` of a vector block, with one sorted list per coordinate."""

    def __init__(self, rows: np.ndarray, vectors: np.ndarray):
        self.rows = rows
        self._vectors = vectors[rows].astype(float)
        lengths, directions = _to_polar(self._vectors)
        self._shortest = lengths.min()
        self._longest = lengths.max()
        self._lists = np.argsort(directions.T, axis=1)
        self._places = np.argsort(self._lists, axis=1)
        values = np.take_along_axis(directions.T, self._lists, axis=1)
        self._values = (
            values + _LIST_SPACING * np.arange(len(values))[:, None]
        ).ravel()

    def candidates(
        self, anchors: np.ndarray, min_scores: np.ndarray, n_focus: int
    ) -> np.ndarray:
        """Return a mask of the (anchor, vector) pairs that may reach the anchor's minimum score."""
        lengths, directions = _to_polar(anchors.astype(float))
        scale = lengths * np.where(min_scores > 0, self._longest, self._shortest)
        min_cosine = np.divide(
            min_scores, scale, out=np.where(min_scores > 0, 2.0, -1.0), where=scale > 0
        )
        focus_coords = np.argsort(-np.abs(directions), axis=1)[:, :n_focus]
        starts, stops = self._feasible(
            focus_coords, np.take_along_axis(directions, focus_coords, 1), min_cosine
        )

        is_feasible = min_cosine <= 1 + _SLACK
        is_full_scan = (stops - starts == len(self.rows)).all(axis=1)
        candidate_mask = np.zeros((len(anchors), len(self.rows)), bool)
        candidate_mask[is_feasible & is_full_scan] = True
        for i in np.flatnonzero(is_feasible & ~is_full_scan):
            candidate_mask[
                i, self._intersection(focus_coords[i], starts[i], stops[i])
            ] = True
        return candidate_mask

    def scores(self, anchors: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Compute exact inner products. Floats are faster, and exact if no sum exceeds 2**53."""
        vectors = self._vectors[indices]
        float_anchors = anchors.astype(float)
        if np.linalg.norm(float_anchors, axis=1).max() * self._longest < 2**52:
            return (float_anchors @ vectors.T).astype(np.int64)
        return anchors.astype(np.int64) @ vectors.T.astype(np.int64)

    def _feasible(
        self, focus_coords: np.ndarray, values: np.ndarray, min_cosine: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bounds of the feasible slice in each focus coordinate's sorted list.

        A vector's angle to an axis differs from the anchor's by at most the angle between them.
        """
        axis_angles = np.arccos(values.clip(-1, 1))
        max_angle = np.arccos(min_cosine.clip(-1, 1))[:, None]
        low = np.cos(np.minimum(axis_angles + max_angle, np.pi)) - _SLACK
        high = np.cos(np.maximum(axis_angles - max_angle, 0)) + _SLACK
        starts, stops = self._values.searchsorted(
            np.stack([low, high]) + _LIST_SPACING * focus_coords
        )
        return starts - focus_coords * len(self.rows), stops - focus_coords * len(
            self.rows
        )

    def _intersection(
        self, focus_coords: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        narrowest, *remaining = np.argsort(stops - starts)
        indices = self._lists[
            focus_coords[narrowest], starts[narrowest] : stops[narrowest]
        ]
        for i in remaining:
            positions = self._places[focus_coords[i], indices]
            indices = indices[(positions >= starts[i]) & (positions < stops[i])]
        return indices


def find_top_k_in_bands(
    vectors: np.ndarray,
    anchors: np.ndarray,
    bands: tuple[np.ndarray, np.ndarray],
    k: int,
    is_eligible: Callable[[np.ndarray, np.ndarray], np.ndarray],
    n_focus: int = FOCUS_COORDINATES,
) -> tuple[np.ndarray, np.ndarray]:
    """Return scores and rows of the top ``k`` vectors per anchor and band, breaking ties by row.

    ``bands`` holds the inclusive lower and upper score bounds, with one row per anchor.
    ``is_eligible`` takes a column of anchor indices and a row of vector indices. Unfilled slots
    hold :data:`NO_SCORE`. Buckets are scanned in descending length order, and each bucket's results
    raise the score threshold for the next.
    """
    lower_bounds, upper_bounds = bands
    scores = np.full((*lower_bounds.shape, k), NO_SCORE)
    rows = np.zeros_like(scores)
    for bucket in bucket_by_length(vectors):
        for start in range(0, len(anchors), ANCHORS_PER_STEP):
            batch = np.arange(start, min(start + ANCHORS_PER_STEP, len(anchors)))
            thresholds = np.maximum(lower_bounds[batch], scores[batch, :, -1])
            min_scores = np.where(
                thresholds <= upper_bounds[batch], thresholds, np.inf
            ).min(axis=1)
            candidate_mask = bucket.candidates(anchors[batch], min_scores, n_focus)
            indices = np.flatnonzero(candidate_mask.any(axis=0))
            if not len(indices):
                continue
            new_rows = bucket.rows[indices]
            exact_scores = bucket.scores(anchors[batch], indices)
            exact_scores[
                ~(candidate_mask[:, indices] & is_eligible(batch[:, None], new_rows))
            ] = NO_SCORE
            for band in range(lower_bounds.shape[1]):
                in_band = (exact_scores >= thresholds[:, [band]]) & (
                    exact_scores <= upper_bounds[batch][:, [band]]
                )
                slots = (batch, band)
                new_scores = np.where(in_band, exact_scores, NO_SCORE)
                scores[slots], rows[slots] = _merged(
                    scores[slots], rows[slots], new_scores, new_rows
                )
    return scores, rows


def bucket_by_length(vectors: np.ndarray) -> Iterator[Bucket]:
    """Yield buckets of vectors in descending length order."""
    lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=float))
    order = np.argsort(-lengths, kind="stable")
    neg_lengths, start = -lengths[order], 0
    while start < len(order):
        n_similar = (
            neg_lengths.searchsorted(neg_lengths[start] * LENGTH_RATIO, "right") - start
        )
        stop = start + min(max(n_similar, MIN_BUCKET_ROWS), MAX_BUCKET_ROWS)
        yield Bucket(np.sort(order[start:stop]), vectors)
        start = stop


def _to_polar(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return lengths and unit directions. Nonzero integer vectors have a length of at least 1."""
    lengths = np.linalg.norm(vectors, axis=1)
    return lengths, vectors / np.maximum(lengths, 1)[:, None]


def _merged(
    scores: np.ndarray, rows: np.ndarray, new_scores: np.ndarray, new_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top k of the k current results and the new candidates. Mutates ``new_scores``."""
    k = scores.shape[1]
    anchor_indices = np.arange(len(scores))
    for _ in range(k):
        best_indices = new_scores.argmax(axis=1)
        scores = np.column_stack([scores, new_scores[anchor_indices, best_indices]])
        rows = np.column_stack([rows, new_rows[best_indices]])
        new_scores[anchor_indices, best_indices] = NO_SCORE
    order = np.lexsort((rows, ~scores))[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(rows, order, 1)
