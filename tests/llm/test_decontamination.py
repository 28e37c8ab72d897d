"""Tests for detecting benchmark contamination with winnowing."""

import time
from random import Random

from pyspark.sql import functions as F

from tests.llm.support import (
    assert_agrees_with_sql,
    assert_no_python_operators,
    documents,
    generate_words,
    staging_no_python,
)
from tests.support import assert_same_rows
from wagebasket.llm import queries, queries_sql
from wagebasket.llm.decontamination import (
    find_contamination,
    remove_contaminated,
    winnow,
)

BENCHMARK_SCHEMA = "item_id long, text string"
TWELVE_WORDS = "one two three four five six seven eight nine ten eleven twelve"


def test_winnow_fingerprints_every_window_and_drops_most_ngrams(spark):
    words = generate_words(Random(0), 2000) + ["same"] * 30
    df = spark.createDataFrame([(words,)], "words array<string>")
    positions = {
        packed % 2**32 for packed in df.select(winnow(F.col("words"), 10, 5)).first()[0]
    }
    assert all(
        positions & set(range(start, start + 6)) for start in range(len(words) - 9)
    )
    assert len(positions) < len(words) / 3


def test_matches_require_full_window_or_entire_short_item(spark):
    items = [
        (1, TWELVE_WORDS),
        (1, TWELVE_WORDS),
        (2, "Äb cd!"),
        (3, None),
        (4, "?"),
        (None, "nameless"),
    ]
    filler = " ".join(generate_words(Random(0), 100_000))
    cases = [
        (1, "x ONE, two-three four five\nsix seven eight nine ten", 11, [1], [(1, 11)]),
        (2, "one two three four five six seven eight nine x eleven twelve", 12, [], []),
        (3, "Äb CD äb cd Äb", 5, [2], [(0, 2)]),
        (4, f"{filler} {TWELVE_WORDS} Äb cd", 100_014, [1, 2], [(100_000, 100_014)]),
        (5, None, 0, [], []),
        (6, "", 0, [], []),
        (6, "a nameless one", 3, [], [(1, 2)]),
        (None, "Äb cd", 2, [2], [(0, 2)]),
    ]
    docs = documents(spark, [case[:2] for case in cases + cases[:2]])
    benchmark = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    with staging_no_python():
        result = find_contamination(docs, benchmark)
    assert_no_python_operators(result)
    actual = [
        (r.doc_id, r.n_words, r.item_ids, list(map(tuple, r.spans)))
        for r in result.collect()
    ]
    assert sorted(actual, key=str) == sorted(
        [(case[0], *case[2:]) for case in cases], key=str
    )

    clean_docs = remove_contaminated(docs, benchmark)
    assert clean_docs.dtypes == docs.dtypes
    assert_same_rows(clean_docs.select("doc_id"), [(2,), (2,), (5,), (6,)])


def test_random_small_vocabulary_texts_match_sql(spark, small, tmp_path):
    rng = Random(1)

    def generate_text(length: int, vocab: str = "abA") -> str:
        return " ".join(rng.choices(vocab, k=length))

    texts = [
        generate_text(rng.randint(0, 50), rng.choice(["ab", "abc"])) for _ in range(150)
    ]
    items = [generate_text(length) for length in (3, 5, 7, 8, 9, 10, 11, 20, 30)] + [
        "c c",
        "d",
    ]
    extra_rows = {"documents": [*texts, "d"], "benchmark": items}
    tables = {}
    for name, rows in extra_rows.items():
        sample_df = queries.read_table(spark, small, name)
        synthetic_df = spark.createDataFrame(enumerate(rows, 995), BENCHMARK_SCHEMA)
        tables[name] = sample_df.select(sample_df.columns[:2]).union(synthetic_df)
        tables[name].write.parquet(f"{tmp_path}/{name}.parquet")
    result = queries.benchmark_contamination(spark, str(tmp_path))
    assert_agrees_with_sql(result, queries_sql.BENCHMARK_CONTAMINATION, **tables)


def test_repetitive_texts_match_brute_force_within_time_limit(spark):
    rng = Random(2)
    docs = [
        ["0"] * 200_000,
        rng.choices("01", k=100_000),
        rng.choices("0123", k=50_000),
    ]
    items = [
        ["0"] * 500,
        rng.choices("01", k=500),
        rng.choices("012", k=5000),
        [*"3210321"],
    ]
    windows = [
        {tuple(item[i : i + 10]) for i in range(max(len(item) - 9, 1))}
        for item in items
    ]
    expected = []
    for doc_id, words in enumerate(docs):
        ngrams = [
            (i, tuple(words[i : i + size]))
            for i in range(len(words))
            for size in (7, 10)
        ]
        hits = [
            (n, i, len(ngram))
            for i, ngram in ngrams
            for n in range(4)
            if ngram in windows[n]
        ]
        hit_positions = {i + offset for _, i, size in hits for offset in range(size)}
        expected.append(
            (doc_id, len(hit_positions), sorted({item_id for item_id, *_ in hits}))
        )

    benchmark = spark.createDataFrame(enumerate(map(" ".join, items)), BENCHMARK_SCHEMA)
    start = time.monotonic()
    result = find_contamination(
        documents(spark, enumerate(map(" ".join, docs))), benchmark
    )
    assert_same_rows(result.select("doc_id", "n_hit", "item_ids"), expected)
    assert time.monotonic() - start < 90


def test_handles_empty_tables(spark):
    empty_benchmark, benchmark = (
        spark.createDataFrame(rows, BENCHMARK_SCHEMA)
        for rows in ([], [(1, TWELVE_WORDS)])
    )
    result = find_contamination(documents(spark, [(1, TWELVE_WORDS)]), empty_benchmark)
    assert_same_rows(result.select("doc_id", "n_words", "n_hit"), [(1, 12, 0)])
    assert find_contamination(documents(spark, []), benchmark).isEmpty()
