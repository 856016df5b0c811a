"""Connected components of the duplicate graph, both within a task and across tasks."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64

from filmkin.operators.graph import connected_components
from filmkin.sources.scratch import materialize

EDGE_SCHEMA = "source long, target long"
EDGES_PER_TASK = 250_000


def merge(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union edges in place into `roots`, which maps each node to its component's smallest node."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def components(links: DataFrame, edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Return (node, component) for every linked node except the smallest in each component.

    Edges are hash-partitioned into bounded buckets, and each is reduced to star graphs. Stars from
    the same bucket are disjoint, so joins are needed only to merge stars across buckets.
    """
    edges = materialize(links.select("source", "target"))
    n_buckets = max(1, ceil(edges.count() / edges_per_task))
    bucket = pmod(xxhash64("source", "target"), lit(n_buckets))
    stars = (
        edges.groupBy(bucket)
        .applyInArrow(_reduce_to_stars, EDGE_SCHEMA)
        .where("source != target")
    )
    merged = connected_components(stars) if n_buckets > 1 else materialize(stars)
    return merged.toDF("node", "component")


def with_component(
    df: DataFrame, node_col: str, components_df: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col` with the component of `node_col`, given the output of `components`."""
    joined = df.join(components_df.toDF(node_col, output_col), node_col, "left")
    return joined.withColumn(output_col, coalesce(output_col, node_col))


def _reduce_to_stars(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate([links["source"].to_numpy(), links["target"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    merge(roots, *np.split(node_indices, 2))
    return pa.table({"source": nodes, "target": nodes[roots]})
