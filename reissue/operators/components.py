"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reissue.session import checkpoint_frame


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` of an undirected graph with a representative node of its ``component``.

    Each iteration merges every node into its minimum neighbour, until no edges remain. The node order is randomised
    every second iteration. This shrinks any graph by a constant factor, so even a long chain converges in O(log n)
    iterations, and a star graph in two.
    """
    edges = checkpoint_frame(_normalize_edges(edges.toDF("node", "other")))
    mappings = []
    while not edges.isEmpty():
        mapping = checkpoint_frame(_find_min_neighbours(edges, draw=len(mappings) // 2))
        edges = checkpoint_frame(
            _normalize_edges(
                _relabel_edges(_relabel_edges(edges, "node", mapping), "other", mapping)
            )
        )
        mappings.append(mapping)

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        relabelled = mapping.join(
            labels.toDF("component", "later"), "component", "left"
        )
        labels = checkpoint_frame(
            relabelled.select(
                "node", F.coalesce("later", "component").alias("component")
            )
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    return edges.filter("node <> other").select(*endpoints).distinct()


def _find_min_neighbours(edges: DataFrame, draw: int) -> DataFrame:
    def sort_key(name: str) -> Column:
        return F.xxhash64(F.lit(draw), name) if draw else F.col(name)

    min_endpoint = F.when(
        sort_key("node") <= sort_key("other"), F.col("node")
    ).otherwise(F.col("other"))
    endpoints = edges.select(
        min_endpoint.alias("lower_end"),
        F.explode(F.array("node", "other")).alias("member"),
    )
    return (
        endpoints.groupBy("member")
        .agg(F.min_by("lower_end", sort_key("lower_end")))
        .toDF("node", "component")
    )


def _relabel_edges(edges: DataFrame, endpoint: str, mapping: DataFrame) -> DataFrame:
    return (
        edges.join(mapping.toDF(endpoint, "component"), endpoint)
        .drop(endpoint)
        .withColumnRenamed("component", endpoint)
    )
