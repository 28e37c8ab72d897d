"""Tests for document statistics, robust covariance estimation and quality filtering."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_no_python_operators,
    documents,
    generate_prose,
    staging_no_python,
)
from tests.support import assert_same_rows
from wagebasket.llm import quality_rules, queries
from wagebasket.llm.quality_rules import (
    keep_good_documents,
    evaluate_quality_rules,
    text_statistics,
)
from wagebasket.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    student_quantile,
)


def _reference_counts(text: str) -> tuple:
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    repeated = {
        i + k
        for i, window in enumerate(windows)
        if counts[window] > 1
        for k in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@pytest.mark.parametrize(
    "bits", [quality_rules.POSITION_BITS, 62], ids=["usual", "colliding"]
)
def test_text_statistics_match_reference_counts(spark, monkeypatch, bits):
    monkeypatch.setattr(quality_rules, "POSITION_BITS", bits)
    rng, fragments = Random(0), [
        "a ",
        "a ",
        "a\n",
        "b ",
        "b\n",
        "😀#",
        "\xa0",
        "\x0b",
        "\r\n",
        "<|",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(400)]
    texts.append(generate_prose(rng, 40_000) * 2)
    df = spark.createDataFrame(zip(texts), "text string")
    for text, counts in df.select("text", text_statistics(F.col("text"))).collect():
        assert counts[:5] == _reference_counts(text)


def test_chi_square_quantiles():
    assert chi_square_quantile(0.975, 2) == pytest.approx(7.3778, abs=1e-4)
    assert chi_square_quantile(0.5, 7) == pytest.approx(6.3458, abs=1e-4)


def test_student_quantiles_match_scaled_f_distribution():
    assert student_quantile(0.99, 4, 20) == pytest.approx(4 * 4.4307, abs=1e-3)
    assert student_quantile(0.999, 3, 10) == pytest.approx(3 * 12.553, abs=1e-2)


def test_mcd_is_robust_to_outliers_and_duplicates(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.8, 0], [0.8, 1, -0.3], [0, -0.3, 2]])
    inliers = rng.multivariate_normal([1, 2, 3], covariance, 3000)
    cohorts = {
        "with outliers": [*inliers, *rng.normal([9, -7, 3], 1, (1500, 3))],
        "with copies": [*inliers, *[inliers[0] + 1] * 4000],
        "alone": [inliers[0]],
    }
    rows = [
        (name, point.tolist()) for name, points in cohorts.items() for point in points
    ]
    points = spark.createDataFrame(rows, "cohort string, vector array<double>")
    models = {row.cohort: row for row in fit_mcd(points, 3).collect()}
    assert models.pop("alone").centre == pytest.approx(inliers[0])
    for model in models.values():
        estimate = np.linalg.inv(np.reshape(model.precision, (3, 3)))
        assert model.centre == pytest.approx([1, 2, 3], abs=0.1)
        assert estimate == pytest.approx(covariance, abs=0.15)
        assert model.log_det == pytest.approx(np.log(np.linalg.det(estimate)))


def test_mcd_c_steps_approximate_exhaustive_search(spark):
    rng = np.random.default_rng(0)
    cohorts = {}
    for i in range(20):
        inliers = rng.multivariate_normal([0, 0], [[1, 0.9], [0.9, 1]], 8)
        cohorts[str(i)] = np.vstack([inliers, rng.normal(0, 9, (5, 2))])
    rows = [
        (name, point.tolist()) for name, points in cohorts.items() for point in points
    ]
    points = spark.createDataFrame(rows, "cohort string, vector array<double>")
    ranks = []
    for model in fit_mcd(points, 2, tolerance=0, reweightings=0).collect():
        subsets = map(np.array, combinations(cohorts[model.cohort], 7))
        ranked_subsets = sorted(
            subsets, key=lambda subset: np.linalg.det(np.cov(subset.T))
        )
        errors = [
            np.abs(subset.mean(axis=0) - model.centre).max()
            for subset in ranked_subsets
        ]
        ranks.append(np.argmin(errors))
    # The C-steps run from a single starting point, so they may converge to a local optimum that
    # ranks just behind the best of the 1,716 subsets.
    assert ranks.count(0) >= 10 and max(ranks) < 17, ranks


def test_rejects_multivariate_outlier_with_typical_individual_features(spark):
    rng = Random(0)
    texts = [
        generate_prose(rng, 1500, round(4 * 10 ** rng.random())) for _ in range(150)
    ]
    # Combine long-sentence punctuation with short-sentence casing. Neither alone is an outlier.
    words = generate_prose(rng, 1500, 25).split()
    texts.append(
        " ".join(word.title() if i % 8 == 0 else word for i, word in enumerate(words))
    )
    result = (
        evaluate_quality_rules(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .toPandas()
    )
    for column in ("n_capitals", "n_non_letters"):
        assert 0.1 < (result[column] / result.word_chars).rank(pct=True)[150] < 0.9
    assert result.kept.tolist() == [True] * 150 + [False]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality_rules(documents(spark, [])).collect() == []


def test_outliers_are_detected_per_language_and_source(spark):
    rng = Random(0)

    def make_text(n_words: int = 200) -> str:
        return generate_prose(rng, n_words)

    # The junk is synthetic. Tabular pages are not junk when their source contains only tables.
    good = [(make_text(rng.randint(10, 600)), "en", "web") for _ in range(40)]
    good += [(make_text().replace(" ", " | "), "en", "tables") for _ in range(10)]
    good += [
        (make_text(20_000), "en", "web"),
        (make_text(), None, None),
        good[0],
        good[0],
    ]
    junk = [
        make_text().replace(" ", " | "),
        make_text().upper(),
        make_text().replace(" ", "### "),
        make_text(9),
    ]
    junk += [make_text(40) * 2, "", None]
    ids = [None, 1, 1, *range(2, len(good) - 1)]
    docs = documents(
        spark, [*((n, *row) for n, row in zip(ids, good)), *enumerate(junk, 100)]
    )
    with staging_no_python():
        result = keep_good_documents(docs)
    assert_no_python_operators(result)
    assert result.dtypes == docs.dtypes
    assert_same_rows(
        result.select("doc_id", "kept"), [(doc_id, "theirs") for doc_id in ids]
    )


def test_quality_filter_agrees_with_labels(spark, medium):
    result = queries.document_quality(spark, medium).toPandas()
    assert len(result) == queries.read_table(spark, medium, "documents").count()
    assert not result.kept[result.base_failed].any()
    labelled = result.merge(queries.read_table(spark, medium, "labels").toPandas())
    retention_rates = labelled[~labelled.base_failed].groupby("quality").kept.mean()
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.15
