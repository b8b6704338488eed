"""Distributed connected components, computed without collecting the graph to one machine."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from gangway.operators.lookup import Lookup
from gangway.runtime import materialize_with_metrics


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find within a task; ``labels`` maps each node to its component's smallest node."""
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := labels[labels]) != labels).any():
            labels = grandparents
    return labels


def _materialize_edges(edges_df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize deduplicated edges, directed high to low, and report whether any changed."""
    high = greatest("left", "right").alias("high")
    low = least("left", "right").alias("low")
    deduplicated_df = (
        edges_df.where(col("left") != col("right"))
        .groupBy(high, low)
        .agg(bool_or("moved").alias("moved"))
    )
    materialized_df, metrics = materialize_with_metrics(
        deduplicated_df, moved=count_if("moved")
    )
    return materialized_df, metrics["moved"] > 0


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of the (``left``, ``right``) edges to its component's minimum, ``root``.

    Root nodes are omitted from the output. In each iteration a node takes its smallest neighbour as
    its parent; the parent edge is shortcut to the grandparent, and every other edge is rewired to
    the parents of its endpoints (Liu and Tarjan, "Simple Concurrent Labeling Algorithms", 2019).
    Path lengths halve with each iteration, and no step groups by root, so a giant component does
    not cause skew.
    """
    edges_df, changed = _materialize_edges(
        input_edges_df.withColumn("moved", lit(True))
    )
    while changed:
        parents_df = edges_df.groupBy(col("high").alias("node")).agg(
            F.min("low").alias("parent")
        )
        parent_lookup = Lookup(parents_df, ["node"])
        for endpoint in ("high", "low"):
            edges_df = (
                parent_lookup.join(
                    edges_df.withColumn("node", col(endpoint)), ["high", "low"]
                )
                .withColumn(f"{endpoint}_parent", coalesce("parent", endpoint))
                .drop("node", "parent")
            )
        is_parent_edge = col("low") == col("high_parent")
        edges_df, changed = _materialize_edges(
            edges_df.select(
                when(is_parent_edge, col("high"))
                .otherwise(col("high_parent"))
                .alias("left"),
                col("low_parent").alias("right"),
                (~is_parent_edge | (col("low_parent") != col("low"))).alias("moved"),
            )
        )
    return edges_df.select(col("high").alias("node"), col("low").alias("root"))
