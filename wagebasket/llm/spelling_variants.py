"""Group spelling variants under their most frequent form using a frequency-vector trie.

The corpus is reduced to word counts with map-side aggregation. The vocabulary trie is partitioned
into subtries, and adjacent subtries are packed into evenly sized shards, one per task. Only the
routing trie, which holds the paths to the subtries, is sent to every task. Each word is looked up in
the routing trie to find its candidate shards, and the search continues within those shards. See
:mod:`wagebasket.llm.frequency_trie` for the search algorithm.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagebasket.llm.batches import map_arrays, slice_batches
from wagebasket.llm.expressions import ascii_lower, matches, text_or_empty
from wagebasket.llm.frequency_trie import (
    FrequencyTrie,
    PackedWords,
    find_one_edit_pairs,
)
from wagebasket.llm.joins import lookup
from wagebasket.operators.skew import cluster_parallelism
from wagebasket.storage.scratch import create_scratch_folder, stage

LETTERS = r"[A-Za-zÀ-ÿ]+"
LETTER_GROUPS = 13

# Bounds on the target subtrie size, which is roughly one task's share of the vocabulary.
MIN_SUBTRIE_WORDS = 5_000
MAX_SUBTRIE_WORDS = 100_000

# Maximum nodes to split per level of the routing trie. Takes precedence over MAX_SUBTRIE_WORDS.
MAX_SPLIT_NODES = 50_000


class _Subtrie(NamedTuple):
    """A subtrie's shard assignment. ``salts`` exceeds 1 only for a leaf too large for one task."""

    path: list[int]
    shard: int
    salts: int


def word_occurrences(docs: DataFrame, pattern: str = LETTERS) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each match of ``pattern`` in the ASCII-lowercased text.

    Null and empty texts produce no rows. Texts are not truncated and rows are not deduplicated.
    """
    words = matches(ascii_lower(text_or_empty()), pattern)
    return docs.select("doc_id", F.explode(words).alias("word"))


def group_variants(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
    letter_groups: int = LETTER_GROUPS,
) -> DataFrame:
    """Return each ``word`` with its ``form``, ``root``, count ``n``, ``n_near`` and ``form_n``.

    ``occurrences`` has one ``word`` per row; other columns are ignored. Words need at least
    ``min_length`` code points and ``min_count`` occurrences. There is no maximum length, and null
    and empty words are always excluded. Two words are neighbours if they differ by one code point
    insertion, deletion or substitution. A word's ``form`` is its most frequent neighbour, with ties
    broken by code point order, provided it is at least ``dominance`` times as frequent. Otherwise
    ``form`` and its count ``form_n`` are null. ``root`` is the last word in the chain of forms.
    Empty input produces empty output.
    """
    if dominance <= 1:
        raise ValueError("dominance must be above 1, or forms could lead in a circle")
    with create_scratch_folder(occurrences.sparkSession, "spelling") as folder:
        vocabulary = stage(
            occurrences.filter(F.length("word") >= max(min_length, 1))
            .groupBy("word")
            .agg(F.count("*").alias("n"))
            .filter(F.col("n") >= min_count),
            f"{folder}/vocabulary",
        )
        pairs = find_near_word_pairs(vocabulary, f"{folder}/trie", letter_groups)
        words = stage(_with_forms(vocabulary, pairs, dominance), f"{folder}/forms")
        roots = _resolve_form_roots(words, f"{folder}/roots")
        root = F.coalesce("root", "form", "word").alias("root")
        words_with_roots = lookup(words, roots, "form", F.col("word"), "left")
        return stage(
            words_with_roots.select("word", "form", root, "n", "n_near", "form_n")
        )


def find_near_word_pairs(
    vocabulary: DataFrame, folder: str, letter_groups: int = LETTER_GROUPS
) -> DataFrame:
    """Return ``word``, ``n``, ``other`` and ``other_n`` for each unordered pair at edit distance 1.

    ``vocabulary`` must be a materialized table of distinct, non-empty words and their counts ``n``.
    Its frequency vectors are staged in ``folder``, which must not already exist.
    """

    def search_shard(shard_words: pa.Table) -> pa.Table:
        pairs = find_one_edit_pairs(
            shard_words["word"].to_pylist(),
            shard_words["home"].to_numpy(),
            letter_groups,
        )
        pair_indices = np.array(list(pairs), np.int64).reshape(-1, 2).T
        columns = [
            shard_words[name].take(indices)
            for indices in pair_indices
            for name in ("word", "n")
        ]
        return pa.table(columns, ["word", "n", "other", "other_n"])

    words = vocabulary.select("word", "n").repartition(
        cluster_parallelism(vocabulary.sparkSession), "word"
    )
    pair_structs = F.struct("word", "n"), F.expr("struct(other AS word, other_n AS n)")
    return (
        _route_to_shards(
            words, _partition_trie(words, folder, letter_groups), letter_groups
        )
        .groupBy("shard", "salt")
        .applyInArrow(search_shard, "word string, n long, other string, other_n long")
        .select(
            F.least(*pair_structs).alias("one"), F.greatest(*pair_structs).alias("two")
        )
        .selectExpr("one.*", "two.word AS other", "two.n AS other_n")
        .distinct()
    )


def _partition_trie(
    words: DataFrame, folder: str, letter_groups: int
) -> list[_Subtrie]:
    """Split nodes level by level until each fits in one task. Only per-node counts are collected."""

    def compute_vectors(batch: pa.Array) -> list[pa.Array]:
        counts = PackedWords(batch.to_pylist()).vectors(letter_groups).astype(np.int32)
        return [
            pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * letter_groups, counts.ravel()
            )
        ]

    spark = words.sparkSession
    vectors = stage(
        map_arrays(words, [], F.col("word"), compute_vectors, "vector array<int>"),
        folder,
    )
    vocabulary_size = vectors.count()
    words_per_task = min(
        max(vocabulary_size // cluster_parallelism(spark), MIN_SUBTRIE_WORDS),
        MAX_SUBTRIE_WORDS,
    )
    capacity = max(words_per_task, vocabulary_size // MAX_SPLIT_NODES)
    nodes, remaining = [], vectors
    for depth in range(1, letter_groups + 1):
        path = F.slice("vector", 1, depth)
        oversized_nodes = []
        for node, n_words in remaining.groupBy(path).count().collect():
            if n_words <= capacity or depth == letter_groups:
                nodes.append((node, n_words))
            else:
                oversized_nodes.append(node)
        if not oversized_nodes:
            break
        nodes_to_split = F.broadcast(
            spark.createDataFrame(pa.table({"node": oversized_nodes}))
        )
        remaining = vectors.join(nodes_to_split, path == F.col("node"), "left_semi")
    return list(_pack_subtries(nodes, capacity))


def _pack_subtries(
    nodes: list[tuple[list[int], int]], capacity: int
) -> Iterator[_Subtrie]:
    """Pack adjacent subtries into shards. The same words search them, so this reduces replication."""
    shard = shard_size = 0
    for path, n_words in sorted(nodes):
        if shard_size + n_words > capacity:
            shard, shard_size = shard + 1, 0
        shard_size += n_words
        yield _Subtrie(
            path,
            shard,
            n_words * (sum(path) + 1) // capacity if n_words > capacity else 1,
        )


def _route_to_shards(
    words: DataFrame, subtries: list[_Subtrie], letter_groups: int
) -> DataFrame:
    """Replicate each word to every shard it must search. ``home`` marks the shard that owns it."""
    paths = np.array(
        [(subtrie.path + [0] * letter_groups)[:letter_groups] for subtrie in subtries],
        np.int64,
    )
    routing_trie = FrequencyTrie(
        paths, np.array([len(subtrie.path) for subtrie in subtries], np.int64)
    )
    shards = np.array([subtrie.shard for subtrie in subtries], np.int64)
    salt_counts = np.ones(shards.max(initial=0) + 1, np.int64)
    salt_counts[shards] = [subtrie.salts for subtrie in subtries]

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            batch_words = batch["word"].to_pylist()
            vectors, home_shards = PackedWords(batch_words).vectors(
                letter_groups
            ), np.empty(len(batch_words), np.int64)
            for word_ids, subtrie_ids in routing_trie.search(vectors, exact=True):
                home_shards[word_ids] = shards[subtrie_ids]
            routes = [
                word_ids * len(salt_counts) + shards[subtrie_ids]
                for word_ids, subtrie_ids in routing_trie.search(vectors)
            ]
            distinct_routes = np.divmod(
                np.unique(np.concatenate(routes)), len(salt_counts)
            )
            word_ids, shard_ids, salt = _assign_salts(
                batch_words, *distinct_routes, salt_counts
            )
            columns = {
                "shard": shard_ids,
                "salt": salt,
                "home": home_shards[word_ids] == shard_ids,
            }
            yield pa.record_batch(
                dict(zip(("word", "n"), batch.take(word_ids).columns)) | columns
            )

    routed_words = words.mapInArrow(
        route_batches, "word string, n long, shard long, salt long, home boolean"
    )
    return routed_words.repartition(
        cluster_parallelism(words.sparkSession), "shard", "salt"
    )


def _assign_salts(
    words: list[str], word_ids: np.ndarray, where: np.ndarray, salt_counts: np.ndarray
) -> np.ndarray:
    """Salt the words routed to an oversized leaf by hashing their deletion variants.

    ``where`` holds the destination shard for each of ``word_ids``. Words at edit distance 1 share a
    deletion variant, so they have at least one salt in common.
    """
    is_unsalted = salt_counts[where] == 1
    salted = [
        (word_id, shard, salt)
        for word_id, shard in zip(
            word_ids[~is_unsalted].tolist(), where[~is_unsalted].tolist()
        )
        for salt in {
            crc32(variant.encode()) % salt_counts[shard]
            for variant in _deletion_variants(words[word_id])
        }
    ]
    unsalted = np.stack([word_ids, where, np.zeros_like(word_ids)])[:, is_unsalted]
    return np.concatenate(
        [unsalted, np.array(salted, np.int64).reshape(-1, 3).T], axis=1
    )


def _deletion_variants(word: str) -> Iterator[str]:
    return (word[:i] + word[i + 1 :] for i in range(len(word) + 1))


def _with_forms(vocabulary: DataFrame, pairs: DataFrame, dominance: float) -> DataFrame:
    """Find each word's dominant form in one aggregation over its own row and its neighbours."""
    symmetric_pairs = F.stack(
        F.lit(2), "word", "other", "other_n", "other", "word", "n"
    )
    neighbours = pairs.select(symmetric_pairs.alias("word", "other", "other_n"))
    sort_key = F.when(
        F.col("other").isNotNull(), F.struct(-F.col("other_n"), "other", "other_n")
    )
    dominant = F.when(F.col("best.other_n") >= F.col("n") * dominance, F.col("best"))
    return (
        neighbours.unionByName(vocabulary, allowMissingColumns=True)
        .groupBy("word")
        .agg(
            F.max("n").alias("n"),
            F.count("other").alias("n_near"),
            F.min(sort_key).alias("best"),
        )
        .withColumns({"form": dominant["other"], "form_n": dominant["other_n"]})
        .drop("best")
    )


def _resolve_form_roots(words: DataFrame, folder: str) -> DataFrame:
    """Resolve the ``root`` of each ``form`` that itself has a form, a small subset of the words.

    Uses pointer jumping, which doubles the distance covered per iteration until no root changes.
    """
    stack_expr = (
        "stack(2, word, form, false, form, string(null), true) AS (form, root, is_form)"
    )
    links = (
        words.filter("form IS NOT NULL")
        .selectExpr(stack_expr)
        .groupBy("form")
        .agg(F.max("root").alias("root"), F.bool_or("is_form").alias("is_form"))
        .filter("is_form AND root IS NOT NULL")
    )
    for iteration in count():
        links = stage(links.select("form", "root"), f"{folder}/{iteration}")
        hops = lookup(
            links, links.toDF("root", "further"), "root", F.col("form"), "left"
        )
        if hops.filter(F.col("further").isNotNull()).isEmpty():
            return links
        links = hops.withColumn("root", F.coalesce("further", "root"))
