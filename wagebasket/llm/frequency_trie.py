"""A trie over letter-group counts, searched within one task for words at edit distance one.

Letters are bucketed into groups, and a word's *frequency vector* counts its letters per group. An
edit decrements at most one count and increments at most one other. A search for similar words may
therefore deviate from a word's own path through the trie twice: where the word has one letter more
than the branch (its *surplus*), and where it has one fewer (its *deficit*).
"""

from collections.abc import Iterator, Sequence
from os.path import commonprefix

import numpy as np

# Maximum number of paths that a search advances by one level at once, which bounds its memory use.
PATHS_PER_STEP = 2**16

# Approximate limit on a word's comparisons within a leaf. Larger candidate sets are split first.
MAX_COMPARED = 8

_UNSPENT, _SURPLUS_SPENT, _BOTH_SPENT = range(3)
_HEAD_BASE = np.uint64(0x9E3779B97F4A7C15)
_TAIL_BASE = np.uint64(0xC2B2AE3D27D4EB4F)

Matches = Iterator[tuple[np.ndarray, np.ndarray]]


class PackedWords:
    """Non-empty words packed into a single array of code points."""

    def __init__(self, words: Sequence[str]):
        self.words = words
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self._starts = np.cumsum(self.lengths) - self.lengths
        self._letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self._owners, positions = _expand_ranges(
            np.zeros_like(self.lengths), self.lengths
        )
        self._heads = self._running_hash(_HEAD_BASE, positions)
        self._tails = self._running_hash(
            _TAIL_BASE, self.lengths[self._owners] - 1 - positions
        )

    def vectors(self, n_groups: int) -> np.ndarray:
        """Return each word's frequency vector, grouping code points modulo ``n_groups``."""
        flat_idx = self._owners * n_groups + self._letters % n_groups
        return np.bincount(flat_idx, minlength=len(self.words) * n_groups).reshape(
            -1, n_groups
        )

    def ends_hash(
        self, word_ids: np.ndarray, prefix_len: np.ndarray, suffix_len: np.ndarray
    ) -> np.ndarray:
        """Hash the first ``prefix_len`` and last ``suffix_len`` letters of each given word."""
        start = self._starts[word_ids]
        end = self._starts[word_ids] + self.lengths[word_ids]
        prefix_hash = self._heads[start + prefix_len] - self._heads[start]
        return prefix_hash + self._tails[end] - self._tails[end - suffix_len]

    def _running_hash(self, base: np.uint64, places: np.ndarray) -> np.ndarray:
        powers = np.cumprod(np.full(self.lengths.max(initial=0), base))
        return np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(powers[places] * self._letters)]
        )


class FrequencyTrie:
    """A trie of distinct ``paths``, each truncated to its depth. The paths must be prefix-free."""

    def __init__(self, paths: np.ndarray, depths: np.ndarray | None = None):
        depths = np.full(len(paths), paths.shape[1]) if depths is None else depths
        self._levels = []
        rows = np.arange(len(paths))
        nodes = np.zeros(len(paths), np.int64)
        for level in range(depths.max(initial=0)):
            edges, nodes = np.unique(
                _pack_edge_keys(nodes, paths[rows, level]), return_inverse=True
            )
            is_leaf = depths[rows] == level + 1
            leaves = np.full(len(edges), -1)
            leaves[nodes[is_leaf]] = rows[is_leaf]
            self._levels.append((edges, leaves))
            rows, nodes = rows[~is_leaf], nodes[~is_leaf]

    def search(self, vectors: np.ndarray, exact: bool = False) -> Matches:
        """Search depth first, yielding batches of indices of ``vectors`` and their matching paths.

        The deficit is allowed only after the surplus. Two words that differ in the opposite order
        are found from the second word, so each pair of vectors matches once, and never at the
        longer word's leaf.
        """
        query_ids = np.arange(len(vectors))
        states = np.full(len(vectors), _BOTH_SPENT if exact else _UNSPENT)
        stack = (
            [(0, np.stack([query_ids, np.zeros_like(query_ids), states]))]
            if self._levels
            else []
        )
        while stack:
            level, paths = stack.pop()
            if paths.shape[1] > PATHS_PER_STEP:
                stack.append((level, paths[:, PATHS_PER_STEP:]))
            paths = self._descend(level, vectors, *paths[:, :PATHS_PER_STEP])
            leaves = self._levels[level][1][paths[1]]
            if (leaves >= 0).any():
                yield paths[0, leaves >= 0], leaves[leaves >= 0]
            if (leaves < 0).any():
                stack.append((level + 1, paths[:, leaves < 0]))

    def _descend(
        self,
        level: int,
        vectors: np.ndarray,
        query_ids: np.ndarray,
        nodes: np.ndarray,
        states: np.ndarray,
    ) -> np.ndarray:
        edges = self._levels[level][0]
        keys = _pack_edge_keys(nodes, vectors[query_ids, level])
        next_paths = []
        for delta, allowed in (
            (0, states >= 0),
            (-1, states == _UNSPENT),
            (1, states == _SURPLUS_SPENT),
        ):
            children = edges.searchsorted(keys[allowed] + delta).clip(
                max=len(edges) - 1
            )
            candidates = np.stack(
                [query_ids[allowed], children, states[allowed] + abs(delta)]
            )
            next_paths.append(candidates[:, edges[children] == keys[allowed] + delta])
        return np.concatenate(next_paths, axis=1)


def find_one_edit_pairs(
    words: Sequence[str], is_indexed: np.ndarray, n_groups: int
) -> set[tuple[int, int]]:
    """Return index pairs of distinct ``words`` one edit apart, where the second ``is_indexed``.

    A pair is found if the search from the first word reaches the second; see
    :meth:`FrequencyTrie.search`.
    """
    packed_words = PackedWords(words)
    indexed_ids = np.flatnonzero(is_indexed)
    vectors, vector_ids = np.unique(
        packed_words.vectors(n_groups), axis=0, return_inverse=True
    )
    words_by_vector = np.argsort(vector_ids)
    sizes = np.bincount(vector_ids)
    starts = np.cumsum(sizes) - sizes
    leaves = np.unique(vector_ids[indexed_ids])
    lengths, pairs = vectors.sum(axis=1), set()
    for query_ids, leaf_idx in FrequencyTrie(vectors[leaves]).search(vectors):
        match_idx, positions = _expand_ranges(starts[query_ids], sizes[query_ids])
        queries = np.stack([words_by_vector[positions], leaves[leaf_idx][match_idx]])
        targets = np.stack([indexed_ids, vector_ids[indexed_ids]])
        for left, right in _find_leaf_candidates(
            packed_words, lengths, queries, targets
        ):
            candidates = zip(
                left[left != right].tolist(), right[left != right].tolist()
            )
            pairs.update(
                (a, b) for a, b in candidates if is_one_edit(words[a], words[b])
            )
    return pairs


def is_one_edit(word: str, other: str) -> bool:
    """Return whether ``other`` is ``word`` with exactly one code point deleted or replaced."""
    pos = len(commonprefix([word, other]))
    return (
        pos < len(word) and word[pos + 1 :] == other[pos + (len(word) == len(other)) :]
    )


def _find_leaf_candidates(
    spellings: PackedWords,
    lengths: np.ndarray,
    queries: np.ndarray,
    targets: np.ndarray,
) -> Matches:
    """Yield candidate word pairs per leaf. ``queries`` and ``targets`` have (word, leaf) rows.

    A single edit falls in one half of a word, so the other half must match. If many words in the
    leaf share that half, the edit is narrowed down to quarters, and so on, which avoids pairwise
    comparison of large groups of anagrams.
    """

    def hash_excluding_segment(
        entries: np.ndarray, segment: int, n_segments: int
    ) -> np.ndarray:
        word_ids, leaves = entries
        length = lengths[leaves]
        prefix_len = length * segment // n_segments
        suffix_len = length - length * (segment + 1) // n_segments
        return spellings.ends_hash(word_ids, prefix_len, suffix_len) + leaves.astype(
            np.uint64
        )

    stack = [(segment, 2, queries, targets) for segment in range(2)]
    while stack:
        segment, n_segments, queries, targets = stack.pop()
        query_keys = hash_excluding_segment(queries, segment, n_segments)
        target_keys = hash_excluding_segment(targets, segment, n_segments)
        order = np.argsort(target_keys)
        target_keys, targets = target_keys[order], targets[:, order]
        starts = target_keys.searchsorted(query_keys)
        counts = target_keys.searchsorted(query_keys, "right") - starts
        needs_split = (counts > MAX_COMPARED) & (lengths[queries[1]] > n_segments)
        query_idx, target_idx = _expand_ranges(starts, np.where(needs_split, 0, counts))
        yield queries[0, query_idx], targets[0, target_idx]
        if needs_split.any():
            remaining = (
                queries[:, needs_split],
                targets[:, np.isin(target_keys, query_keys[needs_split])],
            )
            stack += [
                (2 * segment + half, 2 * n_segments, *remaining) for half in range(2)
            ]


def _pack_edge_keys(nodes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return (nodes << 32) + counts


def _expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges, returning the range index and the value of every element."""
    range_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - np.cumsum(counts) + counts)[range_idx],
    )
