"""An exact Jaccard self-join that uses relations between sets to avoid redundant work.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join"
(2017), with each step run as a Spark job:

* Index level. With tokens in a global order, rarest first, similar sets share a prefix token. Each
  inverted list is split into blocks by set size and sorted by token position. A probe skips a block
  whose first entry fails the position filter, and otherwise stops at the first entry that fails.
* Answer level. Sets close to a common pivot form a family and are stored as deltas (tokens added
  and removed) from that pivot. The index generates candidate family pairs, only pivots are
  intersected, and member overlaps are derived from the pivot overlaps and the deltas.

A group of near duplicates, or of pages from one template, is therefore represented by a few
families instead of all its pairs.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagebasket.llm.components import connected_components
from wagebasket.llm.expressions import let, prevent_inlining
from wagebasket.llm.family_blocks import find_similar_members
from wagebasket.llm.joins import find_hot_keys, lookup, broadcast_if_small
from wagebasket.storage.scratch import stage

# Tokens in fewer sets than this already have short inverted lists, so they are ordered by value.
FREQUENT_FROM = 16
INDEX_BLOCK_ENTRIES = 256

# A set that isn't similar to its pivot still joins the family as a *loose* member if it reaches
# LOOSE_PERCENT similarity and the index would pair it with many sets. One full intersection costs
# about as much as deriving DERIVATIONS_PER_INTERSECTION overlaps.
LOOSE_PERCENT = 50
DERIVATIONS_PER_INTERSECTION = 256

# Families are compared in blocks of about this many members, or fewer if their deltas are large.
FAMILY_BLOCK_MEMBERS = 256
FAMILY_BLOCK_TOKENS = 2**16


class SetSimilarityJoin:
    """Find the pairs of ``sets`` with ``100 * intersection >= threshold_percent * union``.

    ``sets`` is a materialized table with a unique long ``id`` and non-empty, distinct long
    ``tokens``. Intermediate tables are staged in the new directory ``scratch_dir``, which must
    exist for as long as the results are in use.
    """

    def __init__(self, sets: DataFrame, threshold_percent: int, scratch_dir: str):
        self._percent = threshold_percent
        self._paths = (f"{scratch_dir}/{i}" for i in count())
        self._members = self._stored(
            self._families(self._stored(self._in_global_order(sets)))
        )
        self._pivots = self._members.filter(F.col("id") == F.col("family"))
        self._answers = self._stored(
            self._pivot_overlaps(self._stored(self._candidate_families()))
        )

    def pairs(self) -> DataFrame:
        """Return each similar pair once, as ``left`` < ``right`` with ``overlap`` and ``union``."""
        unlabelled = self._members.withColumn("label", F.lit(None).cast("long"))
        return self._derived(
            self._answers.drop("similar").union(self._within()), unlabelled, False
        )

    def spanning_pairs(self) -> DataFrame:
        """Return similar ``left``, ``right`` pairs that form the same components as :meth:`pairs`.

        Sets known to be connected share a *label* and aren't compared. A member that is similar to
        its pivot uses the pivot as its label. Families with loose members are first linked by
        comparing members within each block, which is usually enough to connect them fully.
        """
        members, family = self._members, F.col("family")
        edges = (
            members.filter((F.col("id") != family) & ~F.col("is_loose"))
            .selectExpr("family AS left", "id AS right")
            .union(self._answers.filter("similar").select("left", "right"))
        )
        loose_families = self._stored(
            members.filter("is_loose").select("family").distinct()
        )
        if loose_families.isEmpty():
            labelled = members.withColumn("label", family)
            pending_pairs = self._answers.filter(~F.col("similar")).drop("similar")
        else:
            edges = self._stored(edges.union(self._links_within_blocks(loose_families)))
            labelled = self._labelled(connected_components(edges, next(self._paths)))
            self_pairs = self._within().join(
                loose_families.toDF("left"), "left", "left_semi"
            )
            pending_pairs = self._answers.drop("similar").union(self_pairs)
        return edges.union(
            self._derived(pending_pairs, labelled, True).select("left", "right")
        )

    def work(self) -> dict[str, int]:
        """Return the counts of ``sets``, ``derived`` sets and full ``intersections``."""
        n_sets = self._members.count()
        n_pivots = self._pivots.count()
        n_intersections = n_sets + self._answers.count()
        return {
            "sets": n_sets,
            "derived": n_sets - n_pivots,
            "intersections": n_intersections,
        }

    def _within(self) -> DataFrame:
        return self._pivots.selectExpr(
            "id AS left", "id AS right", "size(tokens) AS overlap"
        )

    def _stored(self, rows: DataFrame) -> DataFrame:
        return stage(rows, next(self._paths))

    def _needed(self, size: Column, other_size: Column) -> Column:
        """Return the minimum overlap required for sets of these sizes to be similar."""
        return _ceil_div(self._percent * (size + other_size), 100 + self._percent)

    def _in_global_order(self, sets: DataFrame) -> DataFrame:
        """Sort each set's ``tokens`` by frequency band and then value, and add a family ``key``.

        Tokens unique to one set sort first. They can never match, so they are removed but still
        count towards ``size``. A set whose ``prefix`` contains only such tokens is dropped.

        The key is the first token in the median token's band. It acts as a min-hash that ignores
        both a near duplicate's own edits and any boilerplate. ``oddity`` counts the rarer tokens
        before it. ``longest_list`` estimates the length of the longest inverted list the set would
        be indexed in, and is null if all of those lists are short.
        """
        postings = sets.select("id", F.explode("tokens").alias("token"))
        band = F.floor(F.log(4.0, "sets")).cast("int").alias("band")
        token_bands = self._stored(
            postings.groupBy("token")
            .agg(F.count("*").alias("sets"), F.min("id").alias("id"))
            .filter(~F.col("sets").between(2, FREQUENT_FROM - 1))
            .select("token", "id", band)
        )
        is_frequent = F.col("band") > 0
        frequent_tokens = self._stored(token_bands.filter(is_frequent).drop("id"))
        banded_sets = (
            lookup(postings, frequent_tokens, "token", F.col("id"))
            .unionByName(token_bands.filter(~is_frequent))
            .groupBy("id")
            .agg(
                F.collect_list(F.when(~is_frequent, F.col("token"))).alias("private"),
                F.collect_list(F.when(is_frequent, F.struct("band", "token"))).alias(
                    "frequent"
                ),
            )
            .withColumn("frequent", F.sort_array("frequent"))
        )
        unique, common = (
            F.coalesce(name, F.array()) for name in ("private", "frequent.token")
        )
        size, n_rare = F.col("size"), F.size("rare")
        median_band = F.get(
            "frequent.band", (F.size("tokens") / 2).cast("int") - n_rare
        )
        key_pos = F.coalesce(
            n_rare + F.array_position("frequent.band", median_band) - 1, F.lit(0)
        )
        prefix_length = F.size("tokens") - _ceil_div(self._percent * size, 100) + 1
        last_indexed_pos = (F.size("tokens") - self._needed(size, size) - n_rare).cast(
            "int"
        )
        return (
            sets.join(banded_sets, "id", "left")
            .withColumn("size", F.size("tokens").cast("long"))
            .withColumn(
                "rare",
                prevent_inlining(F.array_except("tokens", F.concat(unique, common))),
            )
            .withColumn(
                "tokens", prevent_inlining(F.concat(F.sort_array("rare"), common))
            )
            .filter(prefix_length > 0)
            .select(
                *("id", "size", "tokens"),
                prefix_length.cast("int").alias("prefix_length"),
                F.get("tokens", key_pos.cast("int")).alias("key"),
                (F.size(unique) + key_pos).alias("oddity"),
                F.pow(4, F.get("frequent.band", last_indexed_pos)).alias(
                    "longest_list"
                ),
            )
        )

    def _families(self, ordered_sets: DataFrame) -> DataFrame:
        """Assign each set to a ``family`` and compute its ``prefix`` and delta from the pivot.

        The pivot for a key is the set with the lowest ``oddity``. A set that doesn't join that
        pivot's family becomes its own pivot.
        """
        pivot_ids = (
            ordered_sets.groupBy("key")
            .agg(
                F.min(F.struct("oddity", "id"))["id"].alias("id"),
                F.count("*").alias("sets"),
            )
            .filter(F.col("sets") > 1)
        )
        pivots = ordered_sets.join(pivot_ids.drop("key"), "id").selectExpr(
            "key", "id AS pivot", "size AS base_size", "tokens AS base", "sets"
        )
        overlap = F.size("tokens") - F.size("added")
        sizes = (F.col("size"), F.col("base_size"))
        is_similar = overlap >= self._needed(*sizes)
        has_many_candidates = F.col(
            "longest_list"
        ) * DERIVATIONS_PER_INTERSECTION >= F.col("sets")
        is_loose_match = overlap >= _ceil_div(
            LOOSE_PERCENT * sum(sizes), 100 + LOOSE_PERCENT
        )
        is_eligible = is_similar | (is_loose_match & has_many_candidates)
        is_derived = F.coalesce(
            (F.col("id") != F.col("pivot")) & is_eligible, F.lit(False)
        )
        deltas = {"added": F.col("added"), "removed": F.array_except("base", "tokens")}
        return (
            lookup(ordered_sets, self._stored(pivots), "key", F.col("id"), "left")
            .withColumn("added", F.array_except("tokens", "base"))
            .select(
                *("id", "size", (F.col("size") - F.size("tokens")).alias("n_private")),
                F.when(is_derived, F.col("pivot"))
                .otherwise(F.col("id"))
                .alias("family"),
                (is_derived & ~is_similar).alias("is_loose"),
                F.slice("tokens", 1, "prefix_length").alias("prefix"),
                F.when(~is_derived, F.col("tokens")).alias("tokens"),
                *(
                    F.when(is_derived, c).otherwise(F.array()).alias(n)
                    for n, c in deltas.items()
                ),
            )
        )

    def _candidate_families(self) -> DataFrame:
        """Find family pairs with members that pass the prefix, length and position filters.

        A hot token's inverted list is salted, and each salt bucket is sorted and split into blocks
        independently. Its probes are salted likewise, and each block is replicated to every salt.
        """
        prefixes = self._members.select(
            "*", F.posexplode("prefix").alias("nth", "token")
        )
        max_salt = F.coalesce(F.col("salts") - 1, F.lit(0))
        entries = (
            prefixes.groupBy("token", "size", "family")
            .agg(F.min(F.col("n_private") + F.col("nth")).alias("at"))
            .join(find_hot_keys(prefixes, "token", "salts"), "token", "left")
            .withColumn("salt", F.pmod(F.xxhash64("family"), max_salt + 1))
        )
        size = F.col("size")
        pos = F.col("at")
        indexed_size = F.col("indexed_size")
        window = Window.partitionBy("token", "size", "salt").orderBy("at", "family")
        blocks = (
            entries.filter(size - pos >= self._needed(size, size))
            .withColumn(
                "block",
                F.floor((F.row_number().over(window) - 1) / INDEX_BLOCK_ENTRIES),
            )
            .groupBy("token", size.alias("indexed_size"), "salts", "salt", "block")
            .agg(
                F.sort_array(F.collect_list(F.struct("at", "family"))).alias("entries")
            )
            .withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), max_salt)))
        )
        min_overlap = self._needed(size, indexed_size)
        max_pos = indexed_size - min_overlap
        first = F.col("entries")[0]
        has_other_families = (F.size("entries") > 1) | (
            first["family"] != F.col("family")
        )
        can_match = (
            (indexed_size <= size)
            & (size - pos >= min_overlap)
            & (first["at"] <= max_pos)
        )
        candidates = F.slice(
            "entries.family", 1, _count_up_to(F.col("entries"), max_pos)
        )
        return (
            entries.join(blocks, ["token", "salt"])
            .filter(can_match & has_other_families)
            .select("family", F.explode(candidates).alias("other"))
            .filter(F.col("family") != F.col("other"))
            .selectExpr(
                "least(family, other) AS left", "greatest(family, other) AS right"
            )
            .distinct()
        )

    def _pivot_overlaps(self, candidates: DataFrame) -> DataFrame:
        pivots = _filter_paired_families(
            self._pivots.select("family", "size", "tokens"), candidates
        )
        left = F.col("left_tokens")
        right = F.col("right_tokens")
        min_overlap = self._needed(F.col("left_size"), F.col("right_size"))
        return (
            _join_pair_families(candidates, self._stored(pivots))
            .withColumn(
                "overlap",
                prevent_inlining(F.size(F.array_intersect(left, right)).cast("long")),
            )
            .select(
                "left",
                "right",
                "overlap",
                (F.col("overlap") >= min_overlap).alias("similar"),
            )
        )

    def _links_within_blocks(self, families: DataFrame) -> DataFrame:
        """Find edges between members of the same block, using two different block assignments."""
        members = self._members.join(
            broadcast_if_small(families), "family", "left_semi"
        )
        replicas = members.withColumn("label", F.explode(F.lit([0, 1])))
        sides = (
            f"{x} AS {side}_{x}"
            for side in ("left", "right")
            for x in ("tokens", "members")
        )
        pairs = self._blocks(replicas).selectExpr(
            "size(tokens) overlap", "true is_within", *sides
        )
        return find_similar_members(pairs, self._percent, spanning=True).select(
            "left", "right"
        )

    def _labelled(self, components: DataFrame) -> DataFrame:
        """Set each member's ``label`` to its component if that is the largest in its family."""
        members = self._members.join(components.toDF("id", "component"), "id", "left")
        members = self._stored(
            members.withColumn("component", F.coalesce("component", "id"))
        )
        component_sizes = members.groupBy("family", "component").count()
        largest = F.max(F.struct("count", "component")).alias("largest")
        largest_components = self._stored(
            component_sizes.groupBy("family").agg(largest)
        )
        label = F.when(
            F.col("component") == F.col("largest.component"), F.col("component")
        )
        return lookup(members, largest_components, "family", F.col("id")).withColumn(
            "label", label
        )

    def _derived(
        self, answers: DataFrame, members: DataFrame, spanning: bool
    ) -> DataFrame:
        """Find similar members of the paired families, skipping pairs with the same ``label``.

        Families are divided into *parts*, one per label, which are paired and then split into
        blocks.
        """
        parts = self._stored(
            _filter_paired_families(
                members.select("family", "label").distinct(), answers
            )
        )
        left, right = (
            _part(side, f"{side}_label").alias(side) for side in ("left", "right")
        )
        part_pairs = self._stored(
            _join_pair_families(answers, parts)
            .filter(
                F.coalesce(F.col("left_label") != F.col("right_label"), F.lit(True))
            )
            .select(left, right, "overlap")
            .filter(F.col("left") <= F.col("right"))
        )
        families = part_pairs.select(
            F.explode(F.array("left.family", "right.family")).alias("family")
        )
        blocks = self._blocks(members, families.distinct()).withColumnRenamed(
            "part", "family"
        )
        block_pairs = _join_pair_families(part_pairs, blocks).withColumn(
            "is_within", F.expr("left = right")
        )
        return find_similar_members(block_pairs, self._percent, spanning)

    def _blocks(
        self, members: DataFrame, families: DataFrame | None = None
    ) -> DataFrame:
        """Stage one row per block, with its ``part``, ``members`` and the pivot's ``tokens``."""
        members = members.withColumn("part", _part("family", "label"))
        delta_size = F.sum(F.size("added") + F.size("removed"))
        n_blocks = F.greatest(
            F.count("*") / FAMILY_BLOCK_MEMBERS, delta_size / FAMILY_BLOCK_TOKENS
        )
        sizes = members.groupBy("family", "part").agg(F.ceil(n_blocks).alias("blocks"))
        sizes = (
            sizes if families is None else sizes.join(families, "family", "left_semi")
        )
        return self._stored(
            lookup(members, self._stored(sizes.drop("family")), "part", F.col("id"))
            .groupBy("family", "part", F.pmod(F.xxhash64("id", "label"), "blocks"))
            .agg(
                F.collect_list(F.struct("id", "size", "added", "removed")).alias(
                    "members"
                )
            )
            .join(self._pivots.select("family", "tokens"), "family")
            .select("part", "tokens", "members")
        )


def _part(family_col: str, label_col: str) -> Column:
    return F.struct(F.col(family_col).alias("family"), F.col(label_col).alias("label"))


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend + (divisor - 1), F.lit(divisor))


def _count_up_to(entries: Column, max_pos: Column) -> Column:
    """Count a block's sorted entries at or before position ``max_pos``, using binary search."""
    strides = [2**power for power in reversed(range(INDEX_BLOCK_ENTRIES.bit_length()))]

    def binary_search(bound: Column) -> Column:
        def advance(acc: Column, stride: Column) -> Column:
            is_within_bound = F.get(entries, acc + stride - 1)["at"] <= bound
            return F.when(is_within_bound, acc + stride).otherwise(acc)

        return F.aggregate(F.lit(strides), F.lit(0), advance)

    return let(max_pos, binary_search)


def _filter_paired_families(families: DataFrame, pairs: DataFrame) -> DataFrame:
    paired_ids = pairs.select(
        F.explode(F.array("left", "right")).alias("family")
    ).distinct()
    return families.join(paired_ids, "family", "left_semi")


def _join_pair_families(pairs: DataFrame, families: DataFrame) -> DataFrame:
    """Join the staged ``families`` table to both sides of ``pairs``, as left_* and right_*."""
    for side, other_side in (("left", "right"), ("right", "left")):
        columns = (
            side if name == "family" else f"{side}_{name}" for name in families.columns
        )
        pairs = lookup(pairs, families.toDF(*columns), side, F.col(other_side))
    return pairs
