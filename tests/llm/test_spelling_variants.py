from collections import Counter
from itertools import permutations
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import documents, with_clashing_columns
from tests.support import assert_same_rows, format_rows
from wagebasket.llm import frequency_trie, spelling_variants
from wagebasket.llm.frequency_trie import FrequencyTrie, find_one_edit_pairs
from wagebasket.llm.spelling_variants import group_variants, word_occurrences


def is_one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted([a, b], key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def reference_variant_groups(counts: dict[str, int]) -> list[tuple]:
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    parents = {}
    for word, candidates in neighbours.items():
        best = min(candidates, key=lambda other: (-counts[other], other), default=None)
        parents[word] = best if best and counts[best] >= 2 * counts[word] else None

    def find_root(word: str) -> str:
        return find_root(parents[word]) if parents[word] else word

    return [
        (
            w,
            parents[w],
            find_root(w),
            counts[w],
            len(neighbours[w]),
            counts.get(parents[w]),
        )
        for w in counts
    ]


def make_occurrences(spark, counts: dict):
    rows = [(word,) for word in Counter(counts).elements()]
    return with_clashing_columns(spark.createDataFrame(rows, "word string"))


@given(
    st.sets(st.text("abnß😀", min_size=1, max_size=6), max_size=60), st.integers(1, 13)
)
def test_one_edit_pairs_match_brute_force(words, groups):
    words = sorted(words)
    with patch.multiple(frequency_trie, PATHS_PER_STEP=7, MAX_COMPARED=1):
        pairs = find_one_edit_pairs(words, np.ones(len(words), bool), groups)
    expected = {
        frozenset(pair) for pair in permutations(words, 2) if is_one_edit_apart(*pair)
    }
    assert {frozenset((words[a], words[b])) for a, b in pairs} == expected


def test_trie_search_allows_one_surplus_followed_by_one_deficit():
    paths = [
        (2, 2, 2),
        (1, 2, 2),
        (1, 2, 3),
        (1, 1, 2),
        (0, 2, 2),
        (1, 3, 3),
        (3, 1, 2),
        (2, 2, 3),
    ]
    matches = FrequencyTrie(np.array(paths)).search(np.array([(2, 2, 2)]))
    assert sorted(np.concatenate([leaves for _, leaves in matches])) == [0, 1, 2]


def test_large_anagram_group_avoids_all_pairs_comparison():
    words = ["commonstem" + "".join(letters) for letters in permutations("abcdefg")]
    words.append(words[0][:-1])
    with patch.object(
        frequency_trie, "is_one_edit", wraps=frequency_trie.is_one_edit
    ) as spy:
        assert len(find_one_edit_pairs(words, np.ones(len(words), bool), 13)) == 7
    assert spy.call_count < 20 * len(words)


@pytest.mark.parametrize("subtrie_words, groups", [(5000, 13), (20, 13), (6, 2)])
def test_groups_match_brute_force_regardless_of_trie_partitioning(
    spark, subtrie_words, groups
):
    rng = Random(groups)
    words = ("".join(rng.choices("abné", k=rng.randint(4, 7))) for _ in range(700))
    counts = {word: rng.choice([1, 2, 3, 3, 5, 6, 12, 24]) for word in words}
    size_limits = {
        "MIN_SUBTRIE_WORDS": subtrie_words,
        "MAX_SUBTRIE_WORDS": subtrie_words,
    }
    with patch.multiple(spelling_variants, **size_limits):
        result = group_variants(make_occurrences(spark, counts), letter_groups=groups)
    eligible_counts = {
        word: n for word, n in counts.items() if len(word) >= 5 and n >= 3
    }
    assert_same_rows(result, reference_variant_groups(eligible_counts))


def test_long_variant_chain_resolves_to_root(spark):
    counts = {"a" * (5 + i): 3 * 2**i for i in range(10)}
    assert set(
        format_rows(group_variants(make_occurrences(spark, counts)), "root")
    ) == {"a" * 14}


def test_handles_edge_case_documents_ties_and_very_long_words(spark):
    long_word = "x" * 200_000
    rows = [
        *[(1, "House, mouse; LOUSE1louse-mouse Éclat éclat")] * 3,
        (None, f"{long_word} {long_word}y " * 3),
        (2, None),
        (3, ""),
    ]
    expected = [
        ("house", "louse", "louse", 3, 2, 6),
        ("louse", None, "louse", 6, 2, None),
        ("mouse", None, "mouse", 6, 2, None),
        *(
            (word, None, word, 3, 1, None)
            for word in ("Éclat", "éclat", long_word, f"{long_word}y")
        ),
    ]
    assert_same_rows(group_variants(word_occurrences(documents(spark, rows))), expected)


def test_input_without_valid_words_returns_no_rows(spark):
    assert group_variants(word_occurrences(documents(spark, []))).collect() == []
    assert (
        group_variants(
            make_occurrences(spark, {None: 5, "": 5}), min_length=0
        ).collect()
        == []
    )


def test_rejects_dominance_ratio_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="circle"):
        group_variants(make_occurrences(spark, {}), dominance=1)
