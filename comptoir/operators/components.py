"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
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

from comptoir.operators.lookup import lookup
from comptoir.storage.scratch import materialize_counted

_ORDERED_PASSES = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node in the edges ``(a, b)``, using a member node as the label.

    In each pass, every node picks as its leader the lowest-hashed of itself and its neighbours, using a new
    seed, and edges are contracted onto those leaders. The graph shrinks by a constant factor regardless of
    topology, so even a long chain takes a logarithmic number of passes, each cheaper than the last. No step
    collects a node's neighbours or a component's members. The first passes compare node values instead of
    hashes, which immediately resolves the common case: star graphs centred on their smallest node.
    """
    remaining, edge_count = materialize_counted(edges.select("a", "b"), "edges")
    leaders_by_pass: list[DataFrame] = []
    while not leaders_by_pass or edge_count:
        leaders_by_pass.append(_choose_leaders(remaining, seed=len(leaders_by_pass)))
        remaining, edge_count = materialize_counted(
            _contract_edges(remaining, leaders_by_pass[-1]), "edges"
        )

    labels = leaders_by_pass.pop().withColumnRenamed("leader", "component")
    for leaders in reversed(leaders_by_pass):
        joined = lookup(leaders, labels.withColumnRenamed("node", "leader"), ["leader"])
        labels = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def get_priority(node_col: str) -> Column:
        return (
            col(node_col) if seed < _ORDERED_PASSES else xxhash64(lit(seed), node_col)
        )

    min_endpoint = when(get_priority("a") < get_priority("b"), col("a")).otherwise(
        col("b")
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("leader")
    )
    return candidates.groupBy("node").agg(
        min_by("leader", get_priority("leader")).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        joined = lookup(edges.withColumnRenamed(endpoint, "node"), leaders, ["node"])
        edges = joined.drop("node").withColumnRenamed("leader", endpoint)
    return (
        edges.where("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )
