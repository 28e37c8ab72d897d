"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization
DFA" (2024). It starts from a single state with a self-loop for every base symbol, then processes
each merge ``u v`` in order:

1. Add a transition labelled ``uv`` for every path ``u``, ``v``.
2. Redirect transitions labelled ``u`` to a new copy of their target with no ``v`` transition.

Transitions with the same label share a target, so the table stores only that target and each
state's forbidden labels. A state that forbids ``v`` also forbids every later merge starting with
``v``. Labels are numbered to make these contiguous, so each row is a short list of range bounds.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np

START_STATE = 0
NO_TOKEN = -1

# Maximum word length for vectorized encoding. A longer word would stall the rest of the batch.
MAX_BATCHED_SYMBOLS = 256


class TokenizationAutomaton:
    """Tokenization DFA built from token ``labels`` and ``merges`` (id pairs in priority order).

    A label has one character per base symbol. Every multi-symbol token must come from exactly one
    merge of earlier tokens, as it does in a trained vocabulary.
    """

    def __init__(self, labels: Mapping[int, str], merges: Sequence[tuple[int, int]]):
        label_to_id = {label: token for token, label in labels.items()}
        symbols = [token for token, label in labels.items() if len(label) == 1]
        rules = [(u, v, label_to_id.get(labels[u] + labels[v])) for u, v in merges]
        _validate_merge_order(symbols, rules)
        self._column, range_ends = _assign_label_columns(
            symbols, rules, max(labels, default=0) + 1
        )
        self._target = dict.fromkeys(symbols, START_STATE)
        self._lacking = {START_STATE: array("H" if len(labels) < 2**16 else "I")}

        for new_state, (u, v, uv) in enumerate(rules, START_STATE + 1):
            if u in self._target and self.step(self._target[u], v) is not None:
                self._target[uv] = self._target[v]
                forbidden = self._lacking[self._target[u]]
                self._lacking[new_state] = _add_range(
                    forbidden, self._column[v], range_ends[v]
                )
                self._target[u] = new_state
            range_ends[u] = self._column[uv]
        self._lacking = {
            state: self._lacking[state]
            for state in {START_STATE, *self._target.values()}
        }

        self._tokens = {labels[token]: token for token in self._target}
        self._longest = max(map(len, self._tokens), default=0)

    def step(self, state: int, token: int) -> int | None:
        """Return the next state, or ``None`` if ``state`` has no transition for ``token``."""
        is_forbidden = bisect_right(self._lacking[state], self._column[token]) & 1
        return None if is_forbidden else self._target.get(token)

    def encode(self, word: str) -> list[int]:
        """Return the token ids along the unique path that matches ``word``.

        Tries the longest match first and backtracks on failure. Each prefix of the word matches
        only one path, so no position is reached twice and the running time is linear.
        """
        get_token = self._tokens.get
        step = self.step
        max_token_length = self._longest
        path: list[tuple[int, int, int]] = []
        state = START_STATE
        pos = 0
        word_length = len(word)
        end = min(max_token_length, word_length)
        while pos < word_length:
            for end in range(end, pos, -1):
                token = get_token(word[pos:end])
                if token is not None and (target := step(state, token)) is not None:
                    path.append((token, state, pos))
                    state = target
                    pos = end
                    end = min(end + max_token_length, word_length)
                    break
            else:
                if not path:
                    raise ValueError(f"the vocabulary can't spell {word[:40]!r}")
                end = pos - 1
                _, state, pos = path.pop()
        return [transition[0] for transition in path]

    def encode_all(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Vectorized :meth:`encode` for words delimited by ``offsets`` in an array of code points.

        Returns a flat array of token ids and the per-word offsets into it.
        """
        table, lengths = self._table, np.diff(offsets)
        token_by_end = np.full(len(symbols), NO_TOKEN, np.int32)
        for i in np.flatnonzero(lengths > MAX_BATCHED_SYMBOLS):
            tokens = self.encode(
                "".join(map(chr, symbols[offsets[i] : offsets[i + 1]]))
            )
            token_by_end[offsets[i] + table.length[tokens].cumsum() - 1] = tokens

        batch_indices = np.flatnonzero((lengths > 0) & (lengths <= MAX_BATCHED_SYMBOLS))
        pos, start, end = (
            offsets[batch_indices],
            offsets[batch_indices],
            offsets[batch_indices + 1],
        )
        token = table.longest_match(symbols, pos, end)
        while len(pos):
            prev_token = np.where(pos > start, token_by_end[pos - 1], NO_TOKEN)
            must_backtrack = token == NO_TOKEN
            if (must_backtrack & (pos == start)).any():
                raise ValueError("the vocabulary can't spell a word")
            accepted = ~must_backtrack & table.has_arc(prev_token, token)
            token_by_end[pos[must_backtrack] - 1] = NO_TOKEN
            pos = (
                pos
                + accepted * table.length[token]
                - must_backtrack * table.length[prev_token]
            )
            token_by_end[pos[accepted] - 1] = token[accepted]
            token = table.shorter[np.where(must_backtrack, prev_token, token)]
            active = np.flatnonzero(pos < end)
            pos, start, end, token, accepted = (
                a[active] for a in (pos, start, end, token, accepted)
            )
            token[accepted] = table.longest_match(symbols, pos[accepted], end[accepted])
        token_ends = np.flatnonzero(token_by_end != NO_TOKEN)
        return token_by_end[token_ends], token_ends.searchsorted(offsets)

    @cached_property
    def _table(self) -> "_Table":
        return _Table(self._tokens, self._column, self._target, self._lacking)


class _Table:
    """Array-backed transition table and label trie. Per-token arrays end in a ``NO_TOKEN`` slot."""

    def __init__(
        self,
        tokens: dict[str, int],
        columns: array,
        target: dict[int, int],
        forbidden: dict,
    ):
        size = len(columns) + 1
        self._column = np.array([*columns, 0])
        self._row = np.zeros(size, np.int64)
        self._row[list(target)] = size * np.array(list(target.values()))
        rows = (
            size * state + np.array(forbidden[state], np.int64)
            for state in sorted(forbidden)
        )
        self._bounds = np.concatenate(list(rows))

        self.length = np.zeros(size, np.int64)
        self.shorter = np.full(size, NO_TOKEN)
        nodes = {"": 0}
        edges = [(-1, 0)]
        matches = [NO_TOKEN]
        for prefix in sorted(
            {label[: i + 1] for label in tokens for i in range(len(label))}
        ):
            parent, nodes[prefix] = nodes[prefix[:-1]], len(nodes)
            edges.append((parent << 32 | ord(prefix[-1]), nodes[prefix]))
            matches.append(tokens.get(prefix, matches[parent]))
            if prefix in tokens:
                self.length[matches[-1]], self.shorter[matches[-1]] = (
                    len(prefix),
                    matches[parent],
                )
        self._edges, self._children = np.array(sorted(edges)).T.copy()
        self._best = np.array(matches)

    def has_arc(self, prev_token: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Return whether the state after ``prev_token`` has a transition for ``token``."""
        return (
            self._bounds.searchsorted(
                self._row[prev_token] + self._column[token], "right"
            )
            % 2
            == 0
        )

    def longest_match(
        self, symbols: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        """Return the longest token matching a prefix of each ``start`` to ``end`` range."""
        node = np.zeros(len(start), np.int64)
        active = np.arange(len(start))
        depth = 0
        while len(active):
            edge_key = node[active] << 32 | symbols[start[active] + depth]
            edge_idx = self._edges.searchsorted(edge_key, "right") - 1
            is_found = self._edges[edge_idx] == edge_key
            depth = depth + 1
            active = active[is_found]
            node[active] = self._children[edge_idx[is_found]]
            active = active[start[active] + depth < end[active]]
        return self._best[node]


def _validate_merge_order(
    symbols: Sequence[int], rules: Sequence[tuple[int, int, int | None]]
) -> None:
    known_tokens = set(symbols)
    for u, v, uv in rules:
        if uv is None or uv in known_tokens or not {u, v} <= known_tokens:
            raise ValueError(
                f"the merge of tokens {u} and {v} must make a new token of older ones"
            )
        known_tokens.add(uv)


def _assign_label_columns(
    symbols: Sequence[int], rules: Sequence[tuple[int, int, int]], vocab_size: int
) -> tuple[array, array]:
    """Return each token's column index and the exclusive end of its extensions' column range.

    Columns are assigned in preorder: a token precedes its right extensions, latest merge first.
    """
    extensions = defaultdict(list)
    subtree_sizes = [1] * vocab_size
    for u, _, uv in reversed(rules):
        extensions[u].append(uv)
        subtree_sizes[u] += subtree_sizes[uv]
    columns = array("i", [0]) * vocab_size
    stack = list(symbols)
    position = 0
    while stack:
        token = stack.pop()
        columns[token], position = position, position + 1
        stack.extend(reversed(extensions[token]))
    return columns, array("i", map(sum, zip(columns, subtree_sizes)))


def _add_range(bounds: array, start: int, end: int) -> array:
    """Return a copy of the sorted range ``bounds`` with ``[start, end)`` merged in."""
    low = bisect_left(bounds, start)
    high = bisect_right(bounds, end)
    new_bounds = [
        bound for bound, index in ((start, low), (end, high)) if index % 2 == 0
    ]
    return bounds[:low] + array(bounds.typecode, new_bounds) + bounds[high:]
