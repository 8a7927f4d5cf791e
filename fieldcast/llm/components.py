"""Connected components of a graph stored as an edge list DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from fieldcast.llm.tasks import store


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given edges as long columns ``a`` and ``b``.

    Uses randomized graph contraction. Each iteration ranks the nodes in a new random order, labels
    every node with the lowest-ranked of itself and its neighbours, and merges nodes with the same
    label. The graph shrinks by a constant factor even if it is one long chain, and a component
    drops out once it is a single node. Iterations use only aggregations and joins, so no task
    collects a node's adjacency list. The label is one of the component's node ids. Nodes with only
    self-loops are omitted.
    """
    edges = _materialize_edges(input_edges)
    mappings = []
    while not edges.isEmpty():
        mapping = store(_label_by_min_neighbour(edges, seed=len(mappings)), "renaming")
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            joined = edges.join(mapping.withColumnRenamed("node", endpoint), endpoint)
            edges = joined.drop(endpoint).withColumnRenamed("component", endpoint)
        edges = _materialize_edges(edges)

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        composed = mapping.join(labels.toDF("component", "later"), "component", "left")
        labels = composed.select(
            "node", coalesce("later", "component").alias("component")
        )
    return labels


def _materialize_edges(edges: DataFrame) -> DataFrame:
    canonical = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return store(canonical.filter(col("a") != col("b")).distinct(), "edges")


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    rank_a, rank_b = (xxhash64(lit(seed), endpoint) for endpoint in ("a", "b"))
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        when(rank_a < rank_b, col("a")).otherwise(col("b")).alias("first"),
        least(rank_a, rank_b).alias("rank"),
    )
    return endpoints.groupBy("node").agg(min_by("first", "rank").alias("component"))
