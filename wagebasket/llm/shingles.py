"""Word shingle sets, and exact prefiltering to discard sets that cannot have a match."""

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagebasket.llm.batches import map_column
from wagebasket.llm.expressions import text_or_empty

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of the distinct ``width``-word shingles in UTF-8 ``text``.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Text with fewer than
    ``width`` words produces one shingle, and text with no words produces none.
    """
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64)
    count = max(len(words) - width + 1, 1)
    hashes = words[:count]
    for offset in range(1, min(width, len(words))):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * _MULTIPLIER + words[
            offset : offset + count
        ]
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def shingle_sets(
    docs: DataFrame, width: int, sample_fraction: float = 1.0
) -> DataFrame:
    """Return each ``doc_id`` with its shingle set's ``size``, 128-bit ``digest`` and ``tokens``.

    ``tokens`` contains only the hashes in the lowest ``sample_fraction`` of the hash range.
    """
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def shingle_batch(texts: list[bytes]) -> Iterator[tuple]:
        for text in texts:
            hashes = shingle_set(text, width)
            tokens = hashes[: hashes.searchsorted(max_hash, "right")].view(np.int64)
            yield len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), tokens

    schema = "size long, digest binary, tokens array<long>"
    return map_column(
        docs, ["doc_id"], text_or_empty().cast("binary"), shingle_batch, schema
    )


def count_unique_shingles(sets: DataFrame) -> DataFrame:
    """Count the ``tokens`` unique to each ``doc_id``, as ``n_private``.

    Both aggregations combine map-side, so common shingles are the cheapest to process.
    """
    return (
        sets.select("doc_id", F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"))
        .filter(F.col("doc_id") == F.col("last"))
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_private"))
    )
