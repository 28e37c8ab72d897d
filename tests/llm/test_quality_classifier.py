"""Tests for the byte-level network and the quality classifier built on it."""

import math
from unittest.mock import patch

import numpy as np
import pytest

from tests.llm.support import documents
from tests.support import assert_same_rows
from wagebasket.llm import quality_classifier, queries
from wagebasket.llm.byte_network import FILTER_BYTES, ByteNetwork, split_into_chunks
from wagebasket.llm.quality_classifier import score_documents, train_classifier


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    return ByteNetwork(
        *(rng.normal(0, 0.2, w.shape) for w in ByteNetwork.untrained(rng))
    )


@pytest.mark.parametrize("length", [4, 127, 128, 129, 248, 249, 1000])
def test_chunks_cover_every_byte_ngram_without_mixing_texts(length):
    text = np.random.default_rng(length).bytes(length)
    chunks, text_indices = split_into_chunks([b"before", text, b""])
    text_chunks = [chunk.tobytes() for chunk in chunks[text_indices == 1]]
    ngrams = (text[i : i + FILTER_BYTES] for i in range(length))
    assert all(any(ngram in chunk for chunk in text_chunks) for ngram in ngrams)
    assert all(chunk[:length] in text for chunk in text_chunks)


@pytest.mark.parametrize("length, starts", [(0, [0]), (128, [0]), (300, [0, 120, 172])])
def test_probability_matches_reference_forward_pass(network, length, starts):
    text = np.random.default_rng(length).bytes(length)
    logits = []
    for start in starts:
        chunk = text[start : start + 128].ljust(128, b"\xff")
        ngrams = [chunk[i : i + FILTER_BYTES] for i in range(128 - FILTER_BYTES + 1)]
        pooled = [
            max(
                sum(weights[byte, offset] for offset, byte in enumerate(ngram))
                for ngram in ngrams
            )
            for weights in network.filters.T
        ]
        units = zip(network.hidden.T, network.hidden_bias, network.output)
        logits.append(
            sum(
                w_out * math.tanh(sum(w_in * pooled) + bias)
                for w_in, bias, w_out in units
            )
        )
    logit = sum(logits) / len(logits) + network.output_bias[0]
    assert network.probabilities([b"other", text])[1] == pytest.approx(
        1 / (1 + math.exp(-logit))
    )


def test_gradients_match_finite_differences(network):
    texts = [b"plain words " * 30, b"", bytes(range(200))]
    labels = np.array([1, 0, 0])

    def loss() -> float:
        return -np.log(np.abs(1 - labels - network.probabilities(texts))).mean()

    for weights, gradient in zip(network, network.gradients(texts, labels)):
        perturbation = np.random.default_rng(1).normal(0, 1e-7, weights.shape)
        base_loss = loss()
        weights += perturbation
        assert loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_held_out_accuracy(spark, medium):
    scores = queries.quality_scores(spark, medium).toPandas()
    labelled = scores[scores.held_out].merge(
        queries.read_table(spark, medium, "labels").toPandas()
    )
    recalls = (labelled.predicted == labelled.quality).groupby(labelled.quality).mean()
    assert 0.2 < scores.held_out.mean() < 0.3 and recalls[0] > 0.8 and recalls[1] > 0.97


def test_training_uses_only_unambiguous_labels_and_respects_sample_limits(spark):
    docs = documents(
        spark, [*((n, f"text {n}") for n in range(6)), (6, None), (7, "x" * 99)]
    )
    rows = [
        (0, 1),
        (0, 1),
        (1, 0),
        (2, 0),
        (2, 1),
        (3, None),
        (6, 0),
        (7, 1),
        (8, 1),
        (None, 1),
    ]
    labels = spark.createDataFrame(rows, "doc_id long, quality int")
    with patch.object(
        quality_classifier, "fit_network", lambda *sample: sorted(zip(*sample))
    ):
        training_examples = train_classifier(docs, labels, max_bytes=1000)
        assert training_examples == [(b"", 0), (b"text 0", 1), (b"text 1", 0)]
        assert len(train_classifier(docs, labels, max_rows=2)) == 2
    assert train_classifier(docs, labels.limit(0)).probabilities([b"any"]) == [0.5]


def test_training_sample_deduplicates_ids_and_fills_byte_budget(spark):
    rows = [(n, f"text {n:05}") for n in range(150)] + [(0, "rival")] * 300
    labels = spark.createDataFrame(
        [(n, n % 2) for n in range(150)], "doc_id long, quality int"
    )
    with patch.object(quality_classifier, "fit_network", lambda texts, _: texts):
        full_sample = train_classifier(documents(spark, rows), labels)
        capped_sample = train_classifier(
            documents(spark, rows[::-1]), labels, max_bytes=1000
        )
    assert sorted(full_sample) == [text.encode() for _, text in rows[:150]]
    assert capped_sample == full_sample[:100]


def test_score_uses_full_text_and_is_independent_of_other_rows(spark, network):
    texts = [None, "", "né", "né", "a" * 2 * 10**6, "a" * 2 * 10**6 + "!"]
    unbatched_scores = [
        network.probabilities([(text or "").encode()])[0] for text in texts
    ]
    assert unbatched_scores[-1] != unbatched_scores[-2]
    docs = documents(spark, [(None, text) for text in texts])
    assert_same_rows(
        score_documents(docs, network), [(None, score) for score in unbatched_scores]
    )
    assert score_documents(documents(spark, []), network).isEmpty()
