"""Compute overlaps between two blocks of sets from their pivots' overlap and per-member deltas."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def find_similar_members(
    block_pairs: DataFrame, threshold_pct: int, spanning: bool
) -> DataFrame:
    """Find similar sets ``left`` < ``right`` in block pairs, with their ``overlap`` and ``union``.

    Sets are similar if their Jaccard similarity is at least ``threshold_pct`` percent. Each side of
    a block pair has its pivot's ``tokens`` and its ``members``, and the pivots have an ``overlap``.
    A pair within one part (``is_within``) appears in both orders. If ``spanning``, only a spanning
    forest of each block pair's matches is returned.
    """

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pivot_overlap, is_within, *block_fields in zip(*batch.columns):
                left = _Block.of(*block_fields[:2])
                right = _Block.of(*block_fields[2:])
                overlap = _compute_member_overlaps(pivot_overlap.as_py(), left, right)
                union = left.sizes[:, None] + right.sizes - overlap
                is_similar = 100 * overlap >= threshold_pct * union
                if is_within.as_py():
                    is_similar &= left.ids[:, None] < right.ids
                if is_similar.any():
                    i, j = (
                        _find_spanning_forest(is_similar)
                        if spanning
                        else is_similar.nonzero()
                    )
                    pair_ids = np.sort([left.ids[i], right.ids[j]], axis=0)
                    columns = [*pair_ids, overlap[i, j], union[i, j]]
                    yield pa.record_batch(
                        columns, ["left", "right", "overlap", "union"]
                    )

    block_cols = ("left_tokens", "left_members", "right_tokens", "right_members")
    schema = "left long, right long, overlap long, union long"
    return block_pairs.select("overlap", "is_within", *block_cols).mapInArrow(
        compare_blocks, schema
    )


def _find_spanning_forest(biadjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of a spanning forest, found by breadth-first search."""
    n_rows = len(biadjacency)
    adjacency = np.zeros((sum(biadjacency.shape),) * 2, bool)
    adjacency[:n_rows, n_rows:], adjacency[n_rows:, :n_rows] = (
        biadjacency,
        biadjacency.T,
    )
    unvisited, edges = adjacency.any(axis=1), []
    while unvisited.any():
        frontier = unvisited.argmax(keepdims=True)
        while len(frontier):
            unvisited[frontier] = False
            reachable = adjacency[frontier] & unvisited
            next_frontier = np.flatnonzero(reachable.any(axis=0))
            edges.append(
                [frontier[reachable[:, next_frontier].argmax(axis=0)], next_frontier]
            )
            frontier = next_frontier
    row_nodes, col_nodes = np.sort(np.concatenate(edges, axis=1), axis=0)
    return row_nodes, col_nodes - n_rows


@dataclass
class _Block:
    """Members of one family, delta-encoded against its pivot.

    Delta ``k`` adds ``tokens[k]`` to member ``owners[k]`` or removes it, depending on ``signs[k]``.
    """

    pivot: np.ndarray
    ids: np.ndarray
    sizes: np.ndarray
    owners: np.ndarray
    tokens: np.ndarray
    signs: np.ndarray

    @classmethod
    def of(cls, pivot: pa.ListScalar, members: pa.ListScalar) -> "_Block":
        ids, sizes, *deltas = members.values.flatten()
        delta_lengths = [delta.value_lengths().to_numpy() for delta in deltas]
        return cls(
            pivot=pivot.values.to_numpy(),
            ids=ids.to_numpy(),
            sizes=sizes.to_numpy(),
            owners=np.concatenate(
                [np.repeat(np.arange(len(ids)), lengths) for lengths in delta_lengths]
            ),
            tokens=np.concatenate([delta.flatten().to_numpy() for delta in deltas]),
            signs=np.repeat([1, -1], [lengths.sum() for lengths in delta_lengths]),
        )

    def gains(self, other: np.ndarray) -> np.ndarray:
        """Return each member's overlap with the set ``other``, minus the pivot's overlap."""
        return np.bincount(
            self.owners, self.signs * np.isin(self.tokens, other), len(self.ids)
        )

    def changes_of(self, tokens: np.ndarray) -> np.ndarray:
        """Return the delta signs as a member-by-token matrix. ``tokens`` must be sorted."""
        mask = np.isin(self.tokens, tokens)
        matrix = np.zeros((len(self.ids), len(tokens)), np.float32)
        matrix[self.owners[mask], tokens.searchsorted(self.tokens[mask])] = self.signs[
            mask
        ]
        return matrix


def _compute_member_overlaps(
    pivot_overlap: int, left: _Block, right: _Block
) -> np.ndarray:
    """Compute the overlap of every member of ``left`` with every member of ``right``.

    As indicator vectors, (P + a)(Q + b) = PQ + aQ + Pb + ab for pivots P, Q and deltas a, b.
    """
    overlap = (
        float(pivot_overlap)
        + left.gains(right.pivot)[:, None]
        + right.gains(left.pivot)
    )
    changed_in_both = np.intersect1d(left.tokens, right.tokens)
    chunk_size = 4096
    for start in range(0, len(changed_in_both), chunk_size):
        tokens = changed_in_both[start : start + chunk_size]
        overlap += left.changes_of(tokens) @ right.changes_of(tokens).T
    return overlap.astype(np.int64)
