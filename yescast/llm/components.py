"""Join-based connected components. No component has to fit in a single task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yescast.operators.lookup import skew_safe_join
from yescast.runtime import reliable_checkpoint

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Reduce edges (a, b) to star edges (a, b) mapping each node to its component's minimum, without self-loops.

    Each task first contracts bounded chunks of edges into stars, which greatly reduces the join workload. A node's
    parent is then its minimum neighbour with a lower id. Each iteration redirects parent edges to the grandparent
    and all other edges to the parents of their endpoints. The edge count never grows, and chain lengths halve.
    """
    edges = _normalize_edges(
        _contract_partitions(reliable_checkpoint(edges), edges_per_task)
    )
    while not _is_star_forest(edges):
        parents = edges.groupBy("a").agg(F.min("b").alias("parent"))
        joined = skew_safe_join(
            skew_safe_join(edges, parents.toDF("a", "above_a"), "a"),
            parents.toDF("b", "above_b"),
            "b",
        )
        edges = _normalize_edges(
            joined.selectExpr(
                "if(b = above_a, a, above_a) AS a", "coalesce(above_b, b) AS b"
            )
        )
    return edges


def _contract_partitions(edges: DataFrame, edges_per_task: int) -> DataFrame:
    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield _compute_star_edges(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield _compute_star_edges(pa.concat_batches(buffer))

    return edges.coalesce(1 + edges.count() // edges_per_task).mapInArrow(
        contract, edges.schema.toNullable()
    )


def _compute_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoints = np.unique(pa.concat_arrays(edges.columns), return_inverse=True)
    roots, endpoints = np.arange(len(nodes)), endpoints.reshape(2, -1)
    while (
        endpoints := roots[endpoints[:, roots[endpoints[0]] != roots[endpoints[1]]]]
    ).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return pa.record_batch(
        [pa.array(node_ids, edges["a"].type) for node_ids in (nodes, nodes[roots])],
        ["a", "b"],
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return reliable_checkpoint(
        edges.filter("a <> b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower-id neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, a, true, b, false) AS (node, is_greater)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("any(is_greater) AND count(*) > 1").alias("unsettled")
    )
    return not nodes.filter("unsettled").count()
