"""Tests comparing the tokenization automaton with reference BPE and the tokenizers library."""

import hashlib
import json
import os
from itertools import product
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import documents
from tests.support import assert_same_rows, collect_rows
from wagebasket.llm import queries
from wagebasket.llm.bpe import DEFAULT_TOKENIZER_FILE, BpeCodec, decode, encode
from wagebasket.llm.bpe_automaton import START_STATE, TokenizationAutomaton

LOSSLESS_TOKENIZER_FILE = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0'sİΣe\N{COMBINING ACUTE ACCENT}7!",
    "<|endoftext|>",
    "</w>",
    "'re",
]
TEXT_FRAGMENTS += [".", ",", "\N{EM SPACE}", "\N{IDEOGRAPHIC SPACE}"]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4), max_size=12
).map("".join)


def _path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _reference_bpe_merge(word: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = list(word)
    for pair in merges:
        for i in range(len(tokens)):
            if tuple(tokens[i : i + 2]) == pair:
                tokens[i : i + 2] = ["".join(pair)]
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_reference_bpe(seed):
    rng, vocab, merges = Random(seed), ["a", "b"], []
    while len(merges) < 12:
        pair = rng.choice(vocab[: rng.randint(2, 14)]), rng.choice(vocab[:6])
        if "".join(pair) not in vocab:
            merges.append(pair)
            vocab.append("".join(pair))
    merge_ids = [tuple(map(vocab.index, pair)) for pair in merges]
    automaton = TokenizationAutomaton(dict(enumerate(vocab)), merge_ids)
    for tokens in product(vocab, repeat=3):
        word, state = "".join(tokens), START_STATE
        for token in tokens:
            state = (
                state if state is None else automaton.step(state, vocab.index(token))
            )
        expected = _reference_bpe_merge(word, merges)
        assert (state is not None) == (list(tokens) == expected)
        assert [vocab[token] for token in automaton.encode(word)] == expected

    words = [
        "".join(rng.choices("ab", k=length)) for length in [*range(40)] * 5 + [300]
    ]
    symbols = np.array([ord(symbol) for symbol in "".join(words)])
    tokens, offsets = automaton.encode_all(symbols, np.cumsum([0, *map(len, words)]))
    batch_tokens = [
        [vocab[token] for token in word] for word in np.split(tokens, offsets[1:-1])
    ]
    assert batch_tokens == [_reference_bpe_merge(word, merges) for word in words]


def test_rejects_unsupported_vocabularies():
    with pytest.raises(ValueError, match="older ones"):
        TokenizationAutomaton({0: "a", 1: "aa", 2: "aaa"}, [(1, 0), (0, 0)])
    with pytest.raises(ValueError, match="can't spell"):
        TokenizationAutomaton({0: "a"}, []).encode("ab")
    with pytest.raises(ValueError, match="byte-level"):
        BpeCodec({"model": {"type": "WordPiece"}, "pre_tokenizer": None})


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER_FILE, LOSSLESS_TOKENIZER_FILE])
def test_codec_matches_tokenizers_library(name):
    definition = Path(_path(name)).read_text(encoding="utf-8")
    codec = BpeCodec(json.loads(definition))
    reference = Tokenizer.from_str(definition)

    @settings(max_examples=600, deadline=None)
    @given(st.lists(TEXTS, min_size=1, max_size=3))
    def assert_matches_reference(texts):
        ids = codec.encode(pa.array(["cut off", *texts])[1:])
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert ids.to_pylist() == expected
        decoded = [
            reference.decode(token_ids, skip_special_tokens=False)
            for token_ids in expected
        ]
        assert codec.decode(ids).to_pylist() == decoded
        assert codec.decode(ids[-1:]).to_pylist() == decoded[-1:]

    assert_matches_reference()


def test_token_digests_for_sample_and_edge_case_rows(spark, small, tmp_path):
    rows = collect_rows(
        queries.read_table(spark, small, "documents").select("doc_id", "text")
    )
    rows += [
        rows[0],
        (None, None),
        (-1, ""),
        (-2, "ab" * 20_000),
        (-3, "Many words. " * 20_000),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    reference = Tokenizer.from_file(_path(DEFAULT_TOKENIZER_FILE))
    expected = []
    for doc_id, text in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs)
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.token_digests(spark, str(tmp_path)), expected)


def test_lossless_tokenizer_round_trips_text(spark):
    rows = [(1, " Žluť  😀\n\n<|endoftext|>x "), (2, "")]
    path = _path(LOSSLESS_TOKENIZER_FILE)
    invalid = spark.createDataFrame(
        [(3, None), (4, [-1, None, 10**6])], "n long, ids array<int>"
    )
    encoded = encode(documents(spark, rows), path).union(invalid)
    assert_same_rows(decode(encoded, path), [*rows, (3, ""), (4, "")])


def test_empty_input_returns_no_rows(spark):
    assert encode(documents(spark, [])).collect() == []
