"""Tests for the Jaccard similarity join and connected components against brute-force results."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import assert_agrees_with_sql, documents, generate_words
from tests.support import assert_same_rows, collect_rows
from wagebasket.llm import joins, queries, queries_sql, set_join
from wagebasket.llm.components import connected_components
from wagebasket.llm.jaccard_join import remove_near_duplicates, find_similar_pairs
from wagebasket.llm.set_join import SetSimilarityJoin
from wagebasket.llm.shingles import shingle_set
from wagebasket.operators import broadcasts
from wagebasket.storage.scratch import stage


def _reference_components(edges) -> dict:
    groups = {}
    for edge in edges:
        if edge[0] in groups.get(edge[1], ()):
            continue
        merged = set().union(*(groups.get(node, {node}) for node in edge[:2]))
        groups |= dict.fromkeys(merged, merged)
    return {node: min(group) for node, group in groups.items() if node != min(group)}


def _make_set_join(
    spark, sets: list[set], percent: int, scratch_dir
) -> SetSimilarityJoin:
    sets_df = spark.createDataFrame(
        enumerate(map(list, sets)), "id long, tokens array<long>"
    )
    return SetSimilarityJoin(stage(sets_df.coalesce(2)), percent, str(scratch_dir))


@given(*[st.text("aAäÄ \n\x0b\xa0", max_size=30)] * 2)
def test_shingle_hashing_preserves_set_size_and_overlap(text_a, text_b):
    def raw_shingles(text: str) -> set:
        words = text.replace("A", "a").replace("\xa0", "_").split()
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}

    hashes_a, hashes_b = (shingle_set(text.encode(), 5) for text in (text_a, text_b))
    assert len(hashes_a) == len(raw_shingles(text_a))
    assert len(set(hashes_a) & set(hashes_b)) == len(
        raw_shingles(text_a) & raw_shingles(text_b)
    )


@pytest.mark.parametrize(
    "percent, max_bytes, rows_per_salt", [(80, 2**23, 4), (55, 0, 40)]
)
def test_similarity_join_matches_brute_force(
    spark, tmp_path, monkeypatch, percent, max_bytes, rows_per_salt
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", rows_per_salt)
    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_BYTES", max_bytes)
    monkeypatch.setattr(set_join, "FAMILY_BLOCK_MEMBERS", 3)
    monkeypatch.setattr(set_join, "INDEX_BLOCK_ENTRIES", 3)
    rng = Random(percent)
    sets = [
        set(rng.sample(range(-60, 60), size)) for size in (1, 2, 4, 5, 9, 20, 30, 45)
    ]
    while len(sets) < 300:
        parent = sorted(rng.choice(sets))
        shared_tokens = rng.sample(parent, max(1, len(parent) - rng.randint(0, 3)))
        max_token = rng.choice([60, 400, 10**9])
        sets.append(
            {
                *shared_tokens,
                *(rng.randint(0, max_token) for _ in range(rng.randint(0, 3))),
            }
        )
    sizes = [
        (i, j, len(a & b), len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
    ]
    expected = [pair for pair in sizes if 100 * pair[2] >= percent * pair[3]]

    join = _make_set_join(spark, sets, percent, tmp_path)
    assert_same_rows(join.pairs(), expected)
    spanning = {tuple(sorted(pair)) for pair in collect_rows(join.spanning_pairs())}
    assert spanning < {pair[:2] for pair in expected}
    assert _reference_components(spanning) == _reference_components(expected)


def test_large_near_duplicate_cluster_needs_few_spanning_pairs(spark, tmp_path):
    sets = [set(range(100)) - {i % 100} | {1000 + i} for i in range(3000)]
    pairs = collect_rows(_make_set_join(spark, sets, 80, tmp_path).spanning_pairs())
    assert len({node for pair in pairs for node in pair}) == 3000 and len(pairs) < 3010


def test_templated_pages_are_derived_and_match_brute_force(spark, tmp_path):
    """Each page has 200 shingles, including ten five-shingle slots with four possible values."""
    slot_values = np.unique(
        np.random.default_rng(0).integers(4, size=(1500, 10)), axis=0
    )
    slot_values[-40:] = 4 + np.random.default_rng(1).integers(2, size=(40, 10))
    slot_values = np.unique(slot_values, axis=0)
    slot_shingles = [
        1000 * (1 + page.repeat(5)) + np.arange(50) for page in slot_values
    ]
    join = _make_set_join(
        spark, [{*range(150), *page.tolist()} for page in slot_shingles], 80, tmp_path
    )
    slot_diffs = (slot_values[:, None] != slot_values).sum(axis=2)
    expected = np.argwhere(
        np.triu(100 * (200 - 5 * slot_diffs) >= 80 * (200 + 5 * slot_diffs), 1)
    )

    stats = join.work()
    spanning = collect_rows(join.spanning_pairs())
    assert stats["derived"] > 0.99 * len(slot_values) and stats[
        "intersections"
    ] < 1.1 * len(slot_values)
    assert len(spanning) < 4 * len(slot_values) < len(expected)
    assert _reference_components(spanning) == _reference_components(expected.tolist())


def test_stored_document_groups_match_brute_force(spark, medium):
    sets = {}
    for row in queries.read_table(spark, medium, "documents").collect():
        words = row.text.encode().lower().split()
        sets[row.doc_id] = {
            b" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        }
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(sets.items(), 2)
        if 4 * max(len(a), len(b)) <= 5 * min(len(a), len(b))
        and 5 * len(a & b) >= 4 * len(a | b)
    ]
    group_ids = _reference_components(edges)
    assert group_ids
    expected = [
        (doc_id, len(shingles), group_ids.get(doc_id, doc_id))
        for doc_id, shingles in sets.items()
    ]
    assert_same_rows(
        queries.near_duplicate_groups(spark, medium).drop("set_id"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_similar_pairs(documents(spark, [])).collect() == []


def test_connected_components_on_chain_star_and_random_graphs(spark, tmp_path):
    rng = Random(0)
    chain = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 900)),
        (950, 950),
    ]
    edges += [
        (rng.randint(2000, 2300), rng.randint(2000, 2300)) for _ in range(170)
    ] * 2
    edges_df = spark.createDataFrame(edges, "a long, b long")
    assert dict(
        collect_rows(connected_components(edges_df, str(tmp_path)))
    ) == _reference_components(edges)


def test_injected_near_duplicates_match_sql(spark, small, tmp_path):
    words = generate_words(Random(0), 400)
    # Jaccard similarity of exactly 0.8, just below 0.8, and a chain whose ends share no shingles.
    texts = [words[:54], words[:44], words[100:155], words[100:144]]
    texts += [words[start : start + 50] for start in range(200, 300, 5)]
    texts = [*map(" ".join, texts), "Two  Words", "two\nwords ", "two", "É", "é"]
    texts += ["", " ", None, None]
    stored_docs = queries.read_table(spark, small, "documents")
    docs = (
        documents(spark, enumerate(texts, -50))
        .select(stored_docs.columns)
        .union(stored_docs)
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    result = queries.near_duplicate_groups(spark, str(tmp_path))
    assert_agrees_with_sql(result, queries_sql.NEAR_DUPLICATE_GROUPS, documents=docs)


def test_exact_duplicates_pair_only_with_first_occurrence(spark):
    docs = documents(
        spark, enumerate(["a b c d e f g h i"] * 3 + ["a b c d e f g h", ""])
    )
    assert_same_rows(
        find_similar_pairs(docs), [(0, 1, 5, 5), (0, 2, 5, 5), (0, 3, 4, 5)]
    )


def test_keeps_one_row_per_group_with_nulls_and_duplicate_ids(spark):
    long_text = " ".join(generate_words(Random(0), 50_000))
    retained = [
        (1, long_text),
        (3, "x y z"),
        (5, None),
        (6, None),
        (None, "x y z"),
        (7, "longer"),
    ]
    dropped = [(2, f"{long_text} and more"), (3, "x y z"), (4, "X Y Z"), (7, "less")]
    docs = documents(spark, retained + dropped)
    result = remove_near_duplicates(docs)
    assert result.dtypes == docs.dtypes
    assert_same_rows(result.select("doc_id", "text"), retained)
