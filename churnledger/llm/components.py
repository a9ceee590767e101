"""Connected components of a graph that is too large for one machine."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnledger.llm.tasks import Batches, map_batches, salt, settle

EDGE_SCHEMA = "node long, parent long"

_EDGE_BATCH_SIZE = 1 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its component's root (the smallest node). Roots have no output row.

    Each row of `edges` connects a `node` to a smaller `parent`. Each iteration repoints every edge
    to its parent's smallest parent, then contracts each partition's edges into stars, as in the
    large-star and small-star steps of Kiveris et al. (2014). The join key is salted to spread a
    parent's children across tasks, and each iteration is materialized, so losing an executor
    recomputes only part of one iteration.
    """
    edges = settle(edges)
    while not _is_star_forest(edges):
        salted = edges.withColumn("salt", salt("node"))
        min_parents = edges.groupBy(F.col("node").alias("child")).agg(
            F.min("parent").alias("above")
        )
        grandparents = salted.select("parent", "salt").distinct()
        grandparents = grandparents.join(
            min_parents.withColumnRenamed("child", "parent"), "parent"
        )
        reparented = salted.join(grandparents, ["parent", "salt"], "left").select(
            "node", F.coalesce("above", "parent").alias("parent")
        )
        by_node = reparented.repartition("node").sortWithinPartitions("node", "parent")
        edges = settle(map_batches(by_node, _contract_edges, EDGE_SCHEMA))
    return edges


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return one edge from each non-root node to the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = node_indices[: len(src)]
    right = node_indices[len(src) :]
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    is_child = nodes != nodes[roots]
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[roots[is_child]]})


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and children."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (end, is_child)")
    role_count = F.sum("is_child") + F.max(1 - F.col("is_child"))
    return (
        not endpoints.groupBy("end")
        .agg(role_count.alias("roles"))
        .where("roles > 1")
        .count()
    )


def _contract_edges(batches: Batches) -> Batches:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (num_rows := num_rows + len(batch)) >= _EDGE_BATCH_SIZE:
            yield build_star_edges(
                *(column.to_numpy() for column in pa.concat_batches(buffer).columns)
            )
            buffer, num_rows = [], 0
    if buffer:
        yield build_star_edges(
            *(column.to_numpy() for column in pa.concat_batches(buffer).columns)
        )
