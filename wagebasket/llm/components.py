"""Distributed connected components for graphs too large for a single machine."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagebasket.llm.joins import lookup
from wagebasket.storage.scratch import stage


def connected_components(edges_df: DataFrame, staging_dir: str) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest reachable node, omitting the roots.

    ``edges_df`` must have two non-null columns. Direction, self-loops and duplicates are ignored.
    Large-star and small-star steps (Kiveris et al., 2014) alternate until the graph is a forest of
    stars. No step increases the edge count, even long chains converge in roughly logarithmically
    many steps, and a node's neighbours are never collected. Intermediate and final results are
    materialized under ``staging_dir``, which must be a new directory.
    """
    paths = (f"{staging_dir}/{index}" for index in count())

    def materialize(df: DataFrame) -> DataFrame:
        return stage(df, next(paths))

    def normalize_edges(df: DataFrame) -> DataFrame:
        endpoints = F.greatest(*df.columns).alias("node"), F.least(*df.columns).alias(
            "lower"
        )
        return df.select(*endpoints).filter(F.col("node") != F.col("lower")).distinct()

    def find_min_neighbours(graph_df: DataFrame) -> DataFrame:
        min_neighbour = F.min("lower").alias("least")
        degree = F.count("*").alias("degree")
        return materialize(graph_df.groupBy("node").agg(min_neighbour, degree))

    graph_df = materialize(normalize_edges(edges_df))
    while True:
        min_neighbours_df = find_min_neighbours(graph_df)
        next_hop_df = min_neighbours_df.select(F.col("node").alias("lower"), "least")
        two_hop_df = lookup(graph_df, next_hop_df, "lower", F.col("node"), "left")
        multi_parent_df = min_neighbours_df.filter(F.col("degree") > 1).select("node")
        if multi_parent_df.union(
            two_hop_df.filter(F.col("least").isNotNull()).select("node")
        ).isEmpty():
            return graph_df.withColumnRenamed("lower", "component")
        graph_df = two_hop_df.select(
            "node", F.coalesce("least", "lower").alias("lower")
        )
        neighbours_df = lookup(
            graph_df, find_min_neighbours(graph_df), "node", F.col("lower")
        )
        source = F.when(F.col("lower") == F.col("least"), F.col("node")).otherwise(
            F.col("lower")
        )
        graph_df = materialize(
            normalize_edges(neighbours_df.select(source.alias("moved"), "least"))
        )
