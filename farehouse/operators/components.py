"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows
logarithmically with component size, the edge count never increases, and no adjacency list is collected in
one place. Before each iteration, every task contracts bounded chunks of edges locally.
"""

import itertools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.joins import lookup_join
from farehouse.sources.scratch import materialize

LINKS_PER_TASK = 1_000_000
BATCHES_PER_CHUNK = 100


def _contract_within_tasks(edges_df: DataFrame) -> DataFrame:
    """Contract each bounded chunk of edges so its nodes point directly to the smallest node reachable within it."""

    def contract(batches):
        for chunk in itertools.batched(batches, BATCHES_PER_CHUNK):
            table = pa.Table.from_batches(chunk)
            nodes = (
                pa.chunked_array(table["node"].chunks + table["parent"].chunks)
                .unique()
                .sort()
            )
            src, dst = (
                pc.index_in(table[col], nodes).to_numpy() for col in ("node", "parent")
            )
            roots = np.arange(len(nodes))
            while (roots[src] != roots[dst]).any():
                np.minimum.at(
                    roots,
                    np.maximum(roots[src], roots[dst]),
                    np.minimum(roots[src], roots[dst]),
                )
                while (roots[roots] != roots).any():
                    roots = roots[roots]
            non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
            yield pa.record_batch(
                [nodes.take(non_roots), nodes.take(roots[non_roots])],
                schema=table.schema,
            )

    return edges_df.mapInArrow(contract, edges_df.schema)


def _with_smallest_parent(edges_df: DataFrame) -> DataFrame:
    min_parent_df = edges_df.groupBy("node").agg(F.min("parent").alias("smallest"))
    return lookup_join(edges_df, min_parent_df, ["node"], "inner")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    bidirectional_df = edges_df.unionByName(
        edges_df.selectExpr("parent AS node", "node AS parent")
    )
    larger_neighbours_df = _with_smallest_parent(bidirectional_df).filter(
        "parent > node"
    )
    return larger_neighbours_df.selectExpr(
        "parent AS node", "least(node, smallest) AS parent"
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = _with_smallest_parent(edges_df)
    return joined_df.selectExpr(
        "IF(parent = smallest, node, parent) AS node", "smallest AS parent"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return True if every node has at most one parent and every parent is a root."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, parents, children)"
    )
    node_stats_df = endpoints_df.groupBy("node").agg(
        F.sum("parents").alias("parents"), F.max("children").alias("children")
    )
    return node_stats_df.filter("parents + children > 1").isEmpty()


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return each connected ``node`` with its ``component``, identified by the smallest reachable node.

    ``pairs_df`` is an edge list with two columns of the same type. Self-loops and edges with a null are ignored.
    """
    valid_df = pairs_df.toDF("one", "other").filter("one <> other")
    edges_df = valid_df.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS parent"
    )
    num_partitions = max(1, math.ceil(edges_df.count() / LINKS_PER_TASK))
    while not _is_star_forest(
        edges_df := materialize(
            _contract_within_tasks(edges_df.repartition(num_partitions))
        )
    ):
        edges_df = _small_star(materialize(_large_star(edges_df)))
    roots_df = edges_df.selectExpr("parent AS node", "parent").distinct()
    return edges_df.unionByName(roots_df).withColumnRenamed("parent", "component")
