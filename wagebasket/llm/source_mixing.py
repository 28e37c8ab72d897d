"""Mix sources to target weights with capped water-filling, using only DataFrame operations.

A source's target is its weighted share of the budget, capped at ``max_epochs`` times its size. Any
excess is redistributed to the other sources by weight. Each document is repeated once per full
epoch of its source, and a seeded sample covers the remaining fractional epoch.

The plan is stored as one *recipe* row per source. A document's repeat count depends only on that
row and its own size and hash, which avoids shuffling text or gathering a whole source in one place.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagebasket.llm.expressions import NON_SPACE_PATTERN, text_or_empty
from wagebasket.llm.joins import lookup, make_unique_column_name
from wagebasket.operators.skew import cluster_parallelism
from wagebasket.storage.scratch import create_scratch_folder, stage

MAX_EPOCHS = 3

# Allowed relative error from a target, and the maximum number of correction passes to reach it.
TOLERANCE = 0.001
CORRECTIONS = 2


class SourceMix:
    """Mix ``docs`` (``doc_id``, ``text``, ``source``), computing sizes once for all recipes.

    ``size`` is the row size expression and defaults to the word count. Null and negative sizes
    count as 0. Null and empty texts have no words, and long texts are never truncated. Null sources
    and ids are treated as ordinary values. Rows with the same id and text are all counted and are
    sampled together. The mix is deterministic for a given ``seed``, regardless of partitioning or
    row order. Other columns may have any names. Empty input produces empty output.
    """

    def __init__(self, docs: DataFrame, size: Column | None = None, seed: int = 0):
        size = (
            F.regexp_count(text_or_empty(), F.lit(f"{NON_SPACE_PATTERN}+"))
            if size is None
            else size
        )
        self._docs = docs
        self._size = F.greatest(size.cast("long"), F.lit(0))
        self._draw = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "doc_id", text_or_empty()), 1
        )
        metric_cols = (
            _key().alias("key"),
            self._size.alias("size"),
            self._draw.alias("draw"),
        )
        self._measured = stage(docs.select("doc_id", "source", *metric_cols))
        totals = F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
        self.sources = stage(self._measured.groupBy("source").agg(*totals))

    def recipe(
        self,
        weights: DataFrame,
        budget: float | None = None,
        max_epochs: float = MAX_EPOCHS,
    ) -> DataFrame:
        """Compute each source's ``weight``, ``target``, ``epochs`` and residual sampling ``gap``.

        ``weights`` has ``source`` and ``weight`` columns. Weights are summed per source, and sources
        without a positive weight are excluded from the mix. ``budget`` is the total size of the mix
        and defaults to the corpus size. If it exceeds the sum of the caps, every source is capped.
        """
        source_weights = weights.groupBy(_key().alias("key")).agg(
            F.sum("weight").alias("weight")
        )
        weight = F.greatest(
            F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0)
        )
        sources = self.sources.withColumn("key", _key()).join(
            source_weights, "key", "left"
        )
        with create_scratch_folder(sources.sparkSession, "mix") as folder:
            sources = stage(sources.withColumn("weight", weight), f"{folder}/sources")
            epochs = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
            recipe = (
                sources.withColumn("target", water_fill(sources, budget, max_epochs))
                .withColumn("epochs", epochs)
                .withColumn(
                    "gap", F.col("target") - F.floor("epochs") * F.col("source_size")
                )
                .withColumn(
                    "cuts", F.array().cast("array<struct<gap: double, cut: long>>")
                )
            )
            for iteration in range(1 + CORRECTIONS):
                recipe = stage(recipe, f"{folder}/{iteration}/recipe")
                off_target = recipe.filter(F.abs("gap") > F.col("target") * TOLERANCE)
                if off_target.isEmpty():
                    break
                recipe = _with_cuts(
                    recipe, self._cuts(off_target, f"{folder}/{iteration}/bands")
                )
            return stage(recipe)

    def repetitions(self, recipe: DataFrame) -> DataFrame:
        """Return each row's ``size``, ``repetitions``, their product ``taken`` and source target."""
        joined = lookup(self._measured, recipe.drop("source"), "key", F.col("draw"))
        repetitions = _repeat_count(
            F.struct("epochs", "cuts"), F.col("size"), F.col("draw")
        )
        return joined.select(
            *("doc_id", "size", "source_size", "target"),
            (repetitions * F.col("size")).alias("taken"),
            "source",
            repetitions.alias("repetitions"),
        )

    def documents(self, recipe: DataFrame) -> DataFrame:
        """Return the mixed corpus, with one row per repetition and a zero-based ``epoch``.

        Sort by ``shuffle_key`` for a seeded training order. Both columns overwrite existing columns
        of the same name. Text is shuffled only if the recipe is too large to broadcast.
        """
        key_col, rule_col, metrics_col = (
            make_unique_column_name(name, self._docs) for name in ("key", "rule", "own")
        )
        rules = recipe.select(
            F.col("key").alias(key_col), F.struct("epochs", "cuts").alias(rule_col)
        )
        metrics = F.struct(self._size.alias("size"), self._draw.alias("draw"))
        size = F.col(metrics_col)["size"]
        sample_hash = F.col(metrics_col)["draw"]
        repetitions = _repeat_count(F.col(rule_col), size, sample_hash).cast("int")
        epochs = F.when(repetitions > 0, F.sequence(F.lit(0), repetitions - 1))
        return (
            lookup(
                self._docs.withColumns({key_col: _key(), metrics_col: metrics}),
                rules,
                key_col,
                sample_hash,
            )
            .withColumn("epoch", F.explode(epochs))
            .withColumn("shuffle_key", F.xxhash64(sample_hash, "epoch"))
            .drop(key_col, rule_col, metrics_col)
        )

    def _cuts(self, off_target: DataFrame, folder: str) -> DataFrame:
        """Find the hash threshold for adding or removing documents that minimizes each source's gap.

        Sizes are first summed over sqrt(n_docs) hash buckets, then per hash only within the bucket
        where the gap closes. This limits both cumulative sums to about sqrt(n_docs) rows per source.
        """
        size = F.col("size")
        sample_hash = F.col("draw")
        abs_gap = F.abs("gap")
        rules = off_target.select("key", "n_docs", "gap", "cuts")
        is_candidate = (
            _sampling_condition(F.col("cuts"), size, sample_hash) == (F.col("gap") < 0)
        ) & (size > 0)
        candidates = (
            lookup(self._measured, rules, "key", sample_hash)
            .filter(is_candidate & (size < 2 * abs_gap))
            .withColumn(
                "band", F.floor(sample_hash / 2.0**63 * F.ceil(F.sqrt("n_docs")))
            )
        )

        def sum_preceding_sizes(order_col: str) -> Column:
            return (
                F.sum("size").over(Window.partitionBy("key").orderBy(order_col)) - size
            )

        boundary_buckets = stage(
            candidates.groupBy("key", "gap", "band")
            .agg(F.sum("size").alias("size"))
            .withColumn("earlier", sum_preceding_sizes("band"))
            .filter(F.col("earlier") < abs_gap)
            .groupBy("key")
            .agg(F.max("band").alias("last_band"), F.max("earlier").alias("earlier")),
            folder,
        )
        within_threshold = F.col("moves")
        return (
            lookup(candidates, boundary_buckets, "key", sample_hash)
            .filter(F.col("band") == F.col("last_band"))
            .groupBy("key", "gap", "earlier", "draw")
            .agg(F.sum("size").alias("size"))
            .withColumn(
                "moves",
                F.col("earlier") + sum_preceding_sizes("draw") + size / 2 < abs_gap,
            )
            .groupBy("key")
            .agg(
                F.coalesce(
                    F.max(F.when(within_threshold, sample_hash)), F.min(sample_hash) - 1
                ).alias("cut"),
                (
                    F.max("earlier")
                    + F.sum(F.when(within_threshold, size).otherwise(0))
                ).alias("moved"),
            )
        )


def water_fill(sources: DataFrame, budget: float | None, max_epochs: float) -> Column:
    """Return the target size expression for ``sources``, which has ``weight`` and ``source_size``.

    The water level is the target per unit of weight. Each iteration raises it to redistribute the
    excess from capped sources, until no more sources reach their cap. Only aggregates are collected.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    if budget < 0 or max_epochs < 0:
        raise ValueError("neither the budget nor the number of epochs may be negative")
    level, prev_n_uncapped = 0.0, None
    while True:
        is_uncapped = (weight > 0) & (weight * level <= cap)
        n_uncapped, uncapped_weight, capped_size = sources.agg(
            F.count_if(is_uncapped),
            F.sum(F.when(is_uncapped, weight)),
            F.sum(F.when((weight > 0) & ~is_uncapped, cap).otherwise(0)),
        ).first()
        if n_uncapped in (0, prev_n_uncapped):
            return F.least(weight * level, cap)
        level = max(level, (budget - capped_size) / uncapped_weight)
        prev_n_uncapped = n_uncapped


def cyclic_weights(sources: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Assign ``cycle`` weights round-robin to distinct sources in code point order, nulls last."""
    order = F.asc_nulls_last("source")
    partitioned = sources.select("source").repartitionByRange(
        cluster_parallelism(sources.sparkSession), order
    )
    staged = stage(partitioned.withColumn("part", F.spark_partition_id()))
    partition_offset = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    offsets = (
        staged.groupBy("part").count().select("part", partition_offset.alias("earlier"))
    )
    row_index = (
        F.col("earlier")
        + F.row_number().over(Window.partitionBy("part").orderBy(order))
        - 1
    )
    weight = F.lit(list(cycle))[(row_index % len(cycle)).cast("int")]
    # Safe to broadcast: there is only one offset per shuffle partition.
    return staged.join(F.broadcast(offsets), "part").select(
        "source", weight.alias("weight")
    )


def _key() -> Column:
    """Build a non-null string join key from ``source`` so that null sources also match."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _with_cuts(recipe: DataFrame, cuts: DataFrame) -> DataFrame:
    updated_cuts = F.when(
        F.col("cut").isNotNull(), F.array_append("cuts", F.struct("gap", "cut"))
    )
    size_delta = F.signum("gap") * F.coalesce("moved", F.lit(0))
    updates = {
        "cuts": F.coalesce(updated_cuts, "cuts"),
        "gap": F.col("gap") - size_delta,
    }
    return recipe.join(cuts, "key", "left").withColumns(updates).drop("cut", "moved")


def _sampling_condition(cuts: Column, size: Column, sample_hash: Column) -> Column:
    """Return whether a document is sampled after applying the hash thresholds in ``cuts`` in order.

    Documents at or below a threshold are added to the sample, or removed if its gap is negative.
    Documents too large to reduce the gap are skipped.
    """

    def apply_threshold(is_sampled: Column, threshold: Column) -> Column:
        is_affected = (sample_hash <= threshold["cut"]) & (
            size < 2 * F.abs(threshold["gap"])
        )
        return F.when(is_affected, threshold["gap"] > 0).otherwise(is_sampled)

    return F.aggregate(cuts, F.lit(False), apply_threshold)


def _repeat_count(rule: Column, size: Column, sample_hash: Column) -> Column:
    return F.floor(rule["epochs"]) + _sampling_condition(
        rule["cuts"], size, sample_hash
    ).cast("long")
