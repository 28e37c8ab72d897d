from collections import Counter, defaultdict
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import assert_no_python_operators, documents, staging_no_python
from tests.support import assert_same_rows, collect_rows, format_rows
from wagebasket.llm import joins, queries
from wagebasket.llm.source_mixing import SourceMix, cyclic_weights
from wagebasket.operators import broadcasts


def reference_allocation(sizes: dict, weights: dict, budget: int, max_epochs=3) -> dict:
    targets, uncapped = dict.fromkeys(sizes, 0), {
        s for s in sizes if weights.get(s, 0) > 0
    }
    while uncapped:
        scale = Fraction(budget - sum(targets.values())) / sum(
            weights[s] for s in uncapped
        )
        capped = {s for s in uncapped if scale * weights[s] > max_epochs * sizes[s]}
        if not capped:
            return targets | {s: scale * weights[s] for s in uncapped}
        targets |= {s: max_epochs * sizes[s] for s in capped}
        uncapped -= capped
    return targets


def make_corpus(spark, doc_sizes: dict[str | None, list[int]]):
    rows = [
        ("word " * size, "en", source)
        for source, sizes in doc_sizes.items()
        for size in sizes
    ]
    return documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])


def make_weights(spark, weights: dict):
    return spark.createDataFrame(list(weights.items()), "source string, weight long")


def group_by_source(df) -> dict[str | None, list]:
    groups = defaultdict(list)
    for row in df.collect():
        groups[row.source].append(row)
    return groups


@pytest.fixture(scope="module")
def uneven(spark):
    rng = Random(0)
    counts = {
        "web": 900,
        "code": 300,
        "books": 90,
        "law": 20,
        None: 150,
        "": 60,
        "junk": 50,
    }
    doc_sizes = {
        source: [rng.randint(0, 40) for _ in range(n)] for source, n in counts.items()
    }
    doc_sizes |= {"blank": [0, 0], "code": [*doc_sizes["code"], 4000]}
    weights = {
        "web": 1,
        "code": 2,
        "books": 2,
        "law": 3,
        None: 1,
        "": 1,
        "blank": 5,
        "absent": 9,
    }
    return (
        make_corpus(spark, doc_sizes),
        {source: sum(sizes) for source, sizes in doc_sizes.items()},
        weights,
    )


@pytest.mark.parametrize(
    "budget, max_epochs", [(None, 3), (60_000, 2.5), (10**9, 3), (0, 3)]
)
def test_targets_and_sample_sizes_match_reference_allocation(
    spark, uneven, budget, max_epochs
):
    docs, sizes, weights = uneven
    mix = SourceMix(docs)
    actual = group_by_source(
        mix.repetitions(mix.recipe(make_weights(spark, weights), budget, max_epochs))
    )
    budget = sum(sizes.values()) if budget is None else budget
    expected = reference_allocation(sizes, weights, budget, max_epochs)
    assert actual.keys() == expected.keys()
    for source, rows in actual.items():
        target = float(expected[source])
        assert [rows[0].source_size, rows[0].target] == [
            sizes[source],
            pytest.approx(target),
        ]
        assert sum(row.taken for row in rows) == pytest.approx(target, rel=0.001, abs=5)
        full_epochs = int(target // max(sizes[source], 1))
        assert {row.repetitions for row in rows} <= {
            full_epochs,
            min(full_epochs + 1, 3),
        }


def test_mix_depends_on_seed_but_not_partitioning_or_join_strategy(
    spark, uneven, monkeypatch
):
    docs, _, weights = uneven

    def get_repetitions(df, seed: int) -> dict:
        mix = SourceMix(df, seed=seed)
        recipe = mix.recipe(make_weights(spark, weights))
        repetitions = dict(
            collect_rows(mix.repetitions(recipe).select("doc_id", "repetitions"))
        )
        epochs = [
            (doc_id, epoch) for doc_id, n in repetitions.items() for epoch in range(n)
        ]
        mixed_docs = mix.documents(recipe)
        assert mixed_docs.columns == [*docs.columns, "epoch", "shuffle_key"]
        assert_same_rows(mixed_docs.select("doc_id", "epoch"), epochs)
        return repetitions

    baseline = get_repetitions(docs, 0)
    assert get_repetitions(docs, 1) != baseline
    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    assert get_repetitions(docs.repartition(5, "text"), 0) == baseline


def test_sampling_is_not_biased_by_document_length(spark):
    mix = SourceMix(make_corpus(spark, {"web": [1, 30] * 1500}))
    rows = mix.repetitions(
        mix.recipe(make_weights(spark, {"web": 1}), 0.3 * 31 * 1500)
    ).collect()
    sampled = Counter(row.size for row in rows if row.repetitions)
    assert [sampled[1], sampled[30]] == pytest.approx([450, 450], rel=0.15)


def test_repetitions_include_all_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "a\tb c"),
        *[(3, "a b")] * 2,
        (4, "x " * 300_000),
    ]
    mix = SourceMix(documents(spark, rows))
    result = mix.repetitions(mix.recipe(cyclic_weights(mix.sources, (1, 2, 3))))
    expected = [(1, 0), (2, 0), (None, 2), (3, 2), (3, 2), (4, 300_000)]
    assert_same_rows(result.select("doc_id", "taken"), expected)


def test_handles_custom_size_column_and_duplicate_or_invalid_weights(spark):
    mix = SourceMix(
        make_corpus(spark, {"a": [2, 0], "b": [2], "c": [2], "d": [2]}),
        F.col("n_chars"),
    )
    weights = [("a", 1.0), ("a", 1.0), ("b", -1.0), ("c", float("nan")), ("d", None)]
    recipe = mix.recipe(spark.createDataFrame(weights, "source string, weight double"))
    expected = ["a 2.0 30.0", "b 0.0 0.0", "c 0.0 0.0", "d 0.0 0.0"]
    assert sorted(format_rows(recipe, "source", "weight", "target")) == expected


def test_empty_input_returns_no_rows(spark):
    mix = SourceMix(documents(spark, []))
    recipe = mix.recipe(cyclic_weights(mix.sources, (1, 2, 3)))
    assert mix.repetitions(recipe).collect() == mix.documents(recipe).collect() == []


def test_weights_cycle_in_code_point_order(spark):
    names = ["", "B", "a", "a10", "a2", "é", "￿", "😀", None]
    sources = spark.createDataFrame(
        [(name,) for name in reversed(names)], "source string"
    )
    assert_same_rows(cyclic_weights(sources, (1, 2, 3)), zip(names, [1, 2, 3] * 3))


def test_mixes_stored_documents_without_python_operators(spark, medium):
    with staging_no_python():
        result = queries.mixed_sources(spark, medium)
    assert_no_python_operators(result)
    sizes = Counter()
    for row in queries.read_table(spark, medium, "documents").collect():
        sizes[row.source] += len((row.text or "").encode().split())
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted(sizes))}
    expected = reference_allocation(sizes, weights, sizes.total())
    actual = {
        source: sum(row.taken for row in rows)
        for source, rows in group_by_source(result).items()
    }
    assert actual == pytest.approx(
        {s: float(target) for s, target in expected.items()}, rel=0.02
    )
