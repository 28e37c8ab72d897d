"""BPE encoding and decoding using a compiled tokenization automaton.

The vocabulary comes from a byte-level BPE file in the ``tokenizers`` format. That library only runs
the configured normalization and pre-tokenization; :mod:`wagebasket.llm.bpe_automaton` produces the
token ids. The automaton is compiled once and broadcast. Its size depends only on the vocabulary,
and no shuffle is required.
"""

import json
import os
import re
from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wagebasket.llm.batches import map_arrays
from wagebasket.llm.bpe_automaton import TokenizationAutomaton
from wagebasket.llm.expressions import text_or_empty

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"

# Maximum batch size. Words are deduplicated within a batch, so each is encoded only once.
BATCH_BYTES = 8 * 2**20

# All code points in the byte-level alphabet are below WORD_END, which is added to a symbol to mark
# the end of a word. Special tokens are single-symbol words numbered from FIRST_SPECIAL_ID.
WORD_END = 0x200
FIRST_SPECIAL_ID = 0x10000


def encode(
    docs_df: DataFrame,
    tokenizer_file: str | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each row's full ``text`` and return the ``keep`` columns plus ``token_ids``.

    No special tokens are added, but any that appear in the text are mapped to their ids.
    ``tokenizer_file`` defaults to :data:`DEFAULT_TOKENIZER_FILE` under ``TOKENIZER_DIR``.

    Null or empty text produces no tokens. Rows are encoded independently, so duplicates and null
    ids pass through. Other columns are ignored, and empty input produces empty output.
    """

    def encode_batch(codec: BpeCodec, texts: pa.Array) -> list[pa.Array]:
        return [codec.encode(texts)]

    return _apply_codec(
        docs_df,
        tokenizer_file,
        keep,
        text_or_empty(),
        encode_batch,
        "token_ids array<int>",
    )


def decode(
    encoded_df: DataFrame,
    tokenizer_file: str | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode ``token_ids``, including special tokens, and return the ``keep`` columns and ``text``.

    A null array decodes to an empty string. Null and unknown ids are skipped.
    """

    def decode_batch(codec: BpeCodec, ids: pa.Array) -> list[pa.Array]:
        return [codec.decode(ids)]

    ids = F.coalesce(F.array_compact("token_ids"), F.array())
    return _apply_codec(
        encoded_df, tokenizer_file, keep, ids, decode_batch, "text string"
    )


def encode_and_decode(
    docs_df: DataFrame,
    tokenizer_file: str | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Like :func:`encode`, but also decode the ids into a ``decoded`` column in the same pass."""

    def round_trip_batch(codec: BpeCodec, texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    result_ddl = "token_ids array<int>, decoded string"
    return _apply_codec(
        docs_df, tokenizer_file, keep, text_or_empty(), round_trip_batch, result_ddl
    )


class BpeCodec:
    """BPE encoder and decoder that compiles the merges of a parsed tokenizer file."""

    def __init__(self, config: dict):
        _check_supported(config)
        model = config["model"]
        self._suffix = model.get("end_of_word_suffix")
        self._steps_only = json.dumps(
            config | {"model": model | {"vocab": {}, "merges": []}}
        )
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._special_words = {
            text: chr(FIRST_SPECIAL_ID + i) for i, text in enumerate(special_ids)
        }
        alternation = "|".join(
            map(re.escape, sorted(special_ids, key=len, reverse=True))
        )
        self._special_pattern = re.compile(f"({alternation or '(?!)'})")

        vocabulary = model["vocab"] | special_ids
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._automaton = TokenizationAutomaton(
            {token: self._label(text) for text, token in vocabulary.items()},
            [(vocabulary[u], vocabulary[v]) for u, v in pairs],
        )
        id_to_text = {token: text for text, token in vocabulary.items()}
        self._texts = pa.array(
            [id_to_text.get(token, "") for token in range(max(id_to_text) + 1)]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text. ``texts`` must not contain nulls."""
        pieces, piece_offsets = _split_into_pieces(texts)
        words, word_offsets = self._pre_split(pieces.dictionary)
        unique_words = words.dictionary.to_numpy(zero_copy_only=False)
        symbols = np.frombuffer(
            "".join(unique_words).encode("utf-32-le"), np.int32
        ).copy()
        offsets = np.cumsum([0, *map(len, unique_words)])
        if self._suffix:
            last_indices = offsets[1:] - 1
            symbols[last_indices[symbols[last_indices] < WORD_END]] += WORD_END
        tokens, offsets = self._automaton.encode_all(symbols, offsets)
        ids_by_piece = _joined(
            pa.ListArray.from_arrays(offsets, tokens), words, word_offsets
        )
        return _joined(ids_by_piece, pieces, piece_offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list with the configured decoder, or join tokens with spaces if unset."""
        flat_ids = ids.flatten().to_numpy()
        offsets = ids.offsets.to_numpy()
        valid_idx = np.flatnonzero((flat_ids >= 0) & (flat_ids < len(self._texts)))
        tokens = self._texts.take(flat_ids[valid_idx])
        token_lists = pa.ListArray.from_arrays(
            valid_idx.searchsorted(offsets - offsets[0]), tokens
        )
        if decoder := self._steps.decoder:
            return pa.array(map(decoder.decode, token_lists.to_pylist()), pa.string())
        return pc.binary_join(token_lists, " ")

    @cached_property
    def _steps(self) -> Tokenizer:
        return Tokenizer.from_str(self._steps_only)

    def _pre_split(self, pieces: pa.Array) -> tuple[pa.DictionaryArray, list[int]]:
        """Pre-tokenize ``pieces`` and return the byte-level words with per-piece offsets."""
        normalizer = self._steps.normalizer
        pre_tokenize = self._steps.pre_tokenizer.pre_tokenize_str
        normalize = str if normalizer is None else normalizer.normalize_str
        special_words = self._special_words
        split_on_special = self._special_pattern.split
        words, offsets = [], [0]
        for piece in pieces.to_numpy(zero_copy_only=False):
            for part in split_on_special(piece):
                if part in special_words:
                    words.append(special_words[part])
                else:
                    words += [word for word, _ in pre_tokenize(normalize(part))]
            offsets.append(len(words))
        return pa.array(words, pa.string()).dictionary_encode(), offsets

    def _label(self, token: str) -> str:
        if token in self._special_words:
            return self._special_words[token]
        stem = token.removesuffix(self._suffix or "")
        return (
            stem[:-1] + chr(ord(stem[-1]) + WORD_END)
            if stem and stem != token
            else token
        )


def _split_into_pieces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split ``texts`` at guaranteed word boundaries and return the pieces with per-text offsets.

    Splits before ASCII whitespace unless the preceding character could also be whitespace.
    Non-ASCII whitespace has the UTF-8 lead byte C2 or E1 to E3. Also splits between a lowercase
    letter and a period or comma, which greatly reduces the number of distinct pieces.
    """
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    _, offsets_buffer, data_buffer = texts.buffers()
    starts = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1)
    data = np.frombuffer(data_buffer, np.uint8, starts[-1])
    is_space = np.append((data == 0x20) | ((data >= 0x09) & (data <= 0x0D)), False)
    is_boundary = is_space.copy()
    is_boundary[1:] &= ~is_space[:-1]
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_punctuation = (data[1:] == ord(".")) | (data[1:] == ord(","))
    is_boundary[1:-1] |= (
        is_punctuation & (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    )
    is_boundary[starts] = True
    splits = np.flatnonzero(is_boundary)
    pieces = pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), data_buffer
    )
    return pieces.dictionary_encode(), splits.searchsorted(starts)


def _joined(
    ids: pa.ListArray, parts: pa.DictionaryArray, offsets: Sequence[int]
) -> pa.ListArray:
    """Look up the ids of each dictionary-encoded part and concatenate them between ``offsets``."""
    ids_by_part = ids.take(parts.indices)
    return pa.ListArray.from_arrays(
        ids_by_part.offsets.take(offsets), ids_by_part.values
    )


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if model["type"] != "BPE" or last_step.get("type") != "ByteLevel":
        raise ValueError("only byte-level BPE tokenizers can be compiled")
    unsupported_options = [
        *(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ),
        last_step.get("add_prefix_space"),
        *(
            re.search(r"\s|[a-z][.,]", token["content"])
            for token in config["added_tokens"]
        ),
        *(
            token[name] or (token["normalized"] and config["normalizer"])
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported_options):
        raise ValueError(
            "dropout, prefixes and added tokens with breaks or rules aren't supported"
        )


def _apply_codec(
    df: DataFrame,
    tokenizer_file: str | None,
    keep: Sequence[str],
    input_col: Column,
    func: Callable[[BpeCodec, pa.Array], list[pa.Array]],
    result_ddl: str,
) -> DataFrame:
    path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE
    )
    with open(path, encoding="utf-8") as file:
        serialized_codec = cloudpickle.dumps(BpeCodec(json.load(file)))
    codec_broadcast = df.sparkSession.sparkContext.broadcast(
        {"compiled": serialized_codec}
    )

    def process_batch(values: pa.Array) -> list[pa.Array]:
        # Workers cache broadcast values across tasks, so each deserializes the codec only once.
        if "codec" not in codec_broadcast.value:
            codec_broadcast.value["codec"] = cloudpickle.loads(
                codec_broadcast.value["compiled"]
            )
        pa.default_memory_pool().release_unused()
        return func(codec_broadcast.value["codec"], values)

    return map_arrays(df, keep, input_col, process_batch, result_ddl, BATCH_BYTES)
