"""Approximate nearest-neighbour search by cosine similarity with a hierarchical k-means tree (Muja and Lowe, 2009).

The tree is fitted on a bounded sample, and every row is then assigned to a leaf. Queries use best-bin-first search:
descend to the nearest leaf, push the skipped branches onto a priority queue by distance, and resume from the closest
one. The number of leaves to probe is increased until a sample of the queries reaches the target recall. Spark routes
each query only to the blocks that contain its probed leaves.
"""

import heapq
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from farehouse.llm.frames import require_positive, materialize_and_free_shuffle
from farehouse.llm.vectors import (
    Hits,
    as_matrix,
    top_k_indices,
    assign_block,
    explode_block_ids,
    select_finite_vectors,
    search_blocks,
    max_dimension,
)
from farehouse.sources.scratch import create_local_df

log = logging.getLogger(__name__)

LLOYD_ITERATIONS = 12
WIDENING_FACTOR = 1.15
# Well above the rounding error of a matrix product. Rows this close to the kth score are rescored individually.
ROUNDING_TOLERANCE = 1e-9


def _select_nonzero_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    return select_finite_vectors(df, id_col, vector_col).filter(
        "exists(vector, x -> x <> 0)"
    )


def _rescale_vectors(
    vectors: pa.Array | pa.ChunkedArray, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors and their norms, scaled exactly by powers of two to avoid overflow and underflow."""
    matrix = as_matrix(vectors, dim)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.sqrt((matrix * matrix).sum(axis=1))


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """L2-normalize the vectors and return their first ``dim`` components."""
    matrix, norms = _rescale_vectors(vectors, max(dim, max_dimension(vectors)))
    return matrix[:, :dim] / norms[:, None]


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute squared Euclidean distances to the centroids, assuming unit-length points."""
    return 1 - 2 * points @ centroids.T + (centroids * centroids).sum(axis=1)


def _fit_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[
        rng.choice(len(points), min(num_clusters, len(points)), replace=False)
    ]
    for _ in range(LLOYD_ITERATIONS):
        assignments = _squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return centroids


@dataclass
class Node:
    """A tree node: either a leaf with an id, or an internal node with children and their centroids."""

    leaf: int | None = None
    centres: np.ndarray | None = None
    children: list["Node"] = field(default_factory=list)


class KMeansTree:
    """Recursively partitions points with k-means until each leaf has at most ``leaf_size`` distinct points."""

    def __init__(self, points: np.ndarray, branching: int, leaf_size: int) -> None:
        self.width, self.leaves = points.shape[1], 0
        self._root = self._grow(
            np.unique(points, axis=0), branching, leaf_size, np.random.default_rng(0)
        )

    def _grow(
        self,
        points: np.ndarray,
        branching: int,
        leaf_size: int,
        rng: np.random.Generator,
    ) -> Node:
        if len(points) > leaf_size:
            centroids = _fit_kmeans(
                points, min(branching, math.ceil(len(points) / leaf_size)), rng
            )
            assignments = _squared_distances(points, centroids).argmin(axis=1)
            if len(nonempty := np.unique(assignments)) > 1:
                children = [
                    self._grow(
                        points[assignments == cluster], branching, leaf_size, rng
                    )
                    for cluster in nonempty
                ]
                return Node(centres=centroids[nonempty], children=children)
        self.leaves += 1
        return Node(leaf=self.leaves - 1)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leaf id, found by greedily descending to the nearest child."""
        leaf_ids = np.zeros(len(points), np.int64)
        stack = [(self._root, np.arange(len(points)))]
        while stack:
            node, members = stack.pop()
            if node.leaf is not None:
                leaf_ids[members] = node.leaf
            elif len(members):
                assignments = _squared_distances(points[members], node.centres).argmin(
                    axis=1
                )
                stack += [
                    (child, members[assignments == index])
                    for index, child in enumerate(node.children)
                ]
        return leaf_ids

    def best_bins_first(self, point: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-bin-first order for the point."""
        heap, tiebreaker = [(0.0, 0, self._root)], 0
        while heap:
            node = heapq.heappop(heap)[2]
            while node.leaf is None:
                distances = _squared_distances(point, node.centres).tolist()
                nearest = node.children[distances.index(min(distances))]
                for distance, child in zip(distances, node.children, strict=True):
                    if child is not nearest:
                        heapq.heappush(
                            heap, (distance, tiebreaker := tiebreaker + 1, child)
                        )
                node = nearest
            yield node.leaf


def _search_block(
    asked: pa.Table, held: pa.Table, k: int, exclude_own: bool
) -> list[Hits]:
    """Return the top k rows of ``held`` for each query in ``asked``, searching only that query's ``leaves``."""
    dim = max_dimension(asked["vector"], held["vector"])
    sort_indices = np.argsort(held["leaf"].to_numpy(), kind="stable")
    leaf_ids = held["leaf"].to_numpy()[sort_indices]
    ids = held["id"].to_numpy()[sort_indices]
    matrix, norms = _rescale_vectors(held["vector"].take(sort_indices), dim)
    hits = []
    for query_id, probed_leaves, query, query_norm in zip(
        asked["id"].to_pylist(),
        asked["leaves"],
        *_rescale_vectors(asked["vector"], dim),
        strict=True,
    ):
        starts, ends = (
            np.searchsorted(leaf_ids, probed_leaves.values.to_numpy(), side)
            for side in ("left", "right")
        )
        candidates = concat_ranges(starts, ends - starts)
        if exclude_own:
            candidates = candidates[ids[candidates] != query_id]
        if len(candidates) > k:
            approx_scores = (
                matrix.take(candidates, axis=0)
                @ query
                / (norms[candidates] * query_norm)
            )
            candidates = candidates[
                approx_scores
                >= np.partition(approx_scores, -k)[-k] - ROUNDING_TOLERANCE
            ]
        # Unlike a matrix product, cumsum gives identical vectors identical scores regardless of row position.
        scores = (matrix[candidates] * query).cumsum(axis=1)[:, -1] / (
            norms[candidates] * query_norm
        )
        top_k = top_k_indices(scores, ids[candidates], k)
        hits.append((sort_indices[candidates[top_k]], scores[top_k]))
    return hits


class CosineIndex:
    """Index that assigns each valid row to a leaf and partitions rows into blocks of up to about ``rows_per_block``.

    The tree is fitted on a hash-based sample of at most ``sample_size`` rows. Rows with a null id, or a vector that is
    null, zero, or has a null or non-finite component, are dropped from both the index and the queries. Shorter vectors
    are zero-padded, duplicate rows are separate candidates, and other columns are ignored.
    """

    def __init__(
        self,
        df: DataFrame,
        *,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        branching: int = 32,
        leaf_size: int = 32,
        sample_size: int = 20_000,
        rows_per_block: int = 8192,
    ) -> None:
        require_positive(
            branching=branching,
            leaf_size=leaf_size,
            sample_size=sample_size,
            rows_per_block=rows_per_block,
        )
        self._columns = id_col, vector_col
        vectors_df = _select_nonzero_vectors(df, id_col, vector_col)
        sample_key = F.pmod(
            F.xxhash64("id", "vector"), F.lit(max(1, vectors_df.count()))
        )
        sample = (
            vectors_df.filter(sample_key < sample_size)
            .orderBy(sample_key, "id")
            .limit(sample_size)
            .toArrow()["vector"]
        )
        self.tree = tree = KMeansTree(
            _normalize_vectors(sample, max_dimension(sample)), branching, leaf_size
        )

        @F.arrow_udf("long")
        def assign_leaf(batch: pa.Array) -> pa.Array:
            return pa.array(tree.leaf_of(_normalize_vectors(batch, tree.width)))

        assigned_df = materialize_and_free_shuffle(
            vectors_df.withColumn("leaf", assign_leaf("vector"))
        )
        self._sizes = np.zeros(tree.leaves, np.int64)
        for leaf_id, size in assigned_df.groupBy("leaf").count().collect():
            self._sizes[leaf_id] = size
        # Leaves are laid out contiguously and split into fixed-size blocks, so a skewed leaf spans several blocks.
        self._starts = lengths_to_offsets(self._sizes)[:-1]
        self._rows_per_block = rows_per_block
        leaf_ranges = zip(
            range(tree.leaves), self._starts.tolist(), self._sizes.tolist(), strict=True
        )
        leaf_ranges = create_local_df(
            df.sparkSession,
            leaf_ranges,
            {"leaf": "long", "start": "long", "size": "long"},
        )
        positioned_df = assigned_df.join(F.broadcast(leaf_ranges), "leaf").withColumn(
            "place", F.col("start") + assign_block(F.col("size"))
        )
        self.rows = positioned_df.selectExpr(
            "id", "vector", "leaf", f"place DIV {rows_per_block} AS row_block"
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        recall: float = 0.96,
        calibration_queries: int = 256,
        exclude_own: bool = True,
        queries_per_block: int = 8192,
    ) -> DataFrame:
        """Return each query's approximate top k: ``query_id``, ``rank``, ``id`` and the exact cosine as ``score``.

        The number of probed leaves is calibrated to reach ``recall`` on a hash-based sample of at most
        ``calibration_queries`` queries. A query probes further leaves if needed to find k candidates. Ties are broken
        by the smaller id. With ``exclude_own``, rows that have the query's id are skipped. Queries are deduplicated by
        id, keeping the smallest vector. The result is empty if the index is empty or there are no queries.
        """
        require_positive(k=k, recall=recall, calibration_queries=calibration_queries)
        deduped_df = materialize_and_free_shuffle(
            _select_nonzero_vectors(queries, *self._columns)
            .groupBy("id")
            .agg(F.min("vector").alias("vector"))
        )
        sample_df = deduped_df.orderBy(F.xxhash64("id")).limit(calibration_queries)
        num_probes = self._calibrate(sample_df, k, recall, exclude_own)
        return self._visit(
            deduped_df,
            max(1, math.ceil(deduped_df.count() / queries_per_block)),
            num_probes,
            k,
            exclude_own,
        )

    def _calibrate(
        self, sample_df: DataFrame, k: int, recall: float, exclude_own: bool
    ) -> int:
        """Return how many leaves to probe to reach ``recall``, using an exhaustive search as ground truth."""
        ground_truth_df = self._visit(sample_df, 1, self.tree.leaves, k, exclude_own)
        neighbour_leaves: dict[int, list[int]] = {}
        for query_id, _, leaf_id in (
            self.rows.join(F.broadcast(ground_truth_df), "id")
            .select("query_id", "id", "leaf")
            .distinct()
            .collect()
        ):
            neighbour_leaves.setdefault(query_id, []).append(leaf_id)
        queries, required_probes = sample_df.toArrow(), []
        for query_id, point in zip(
            queries["id"].to_pylist(),
            _normalize_vectors(queries["vector"], self.tree.width),
            strict=True,
        ):
            leaf_ranks = np.argsort(list(self.tree.best_bins_first(point))) + 1
            required_probes.extend(leaf_ranks[neighbour_leaves.get(query_id, [])])
        num_probes = 1
        required_probes = np.array(required_probes or [1])
        while (
            sample_recall := np.mean(required_probes <= num_probes)
        ) < recall and num_probes < self.tree.leaves:
            num_probes = min(math.ceil(num_probes * WIDENING_FACTOR), self.tree.leaves)
        log.info(
            "visiting %d of %d leaves gives the sample a recall of %.3f",
            num_probes,
            self.tree.leaves,
            sample_recall,
        )
        return num_probes

    def _visit(
        self,
        asked: DataFrame,
        num_query_blocks: int,
        num_probes: int,
        k: int,
        exclude_own: bool,
    ) -> DataFrame:
        tree = self.tree
        starts = self._starts
        sizes = self._sizes
        rows_per_block = self._rows_per_block

        def route_query(point: np.ndarray) -> pa.Array:
            leaf_ids, num_candidates = [], 0
            for rank, leaf_id in enumerate(tree.best_bins_first(point)):
                if rank >= num_probes and num_candidates > k:
                    break
                if sizes[leaf_id]:
                    leaf_ids.append(leaf_id)
                    num_candidates += sizes[leaf_id]
            leaf_ids = np.sort(np.array(leaf_ids, np.int64))
            first_blocks = starts[leaf_ids] // rows_per_block
            blocks_per_leaf = (
                (starts[leaf_ids] + sizes[leaf_ids] - 1) // rows_per_block
                - first_blocks
                + 1
            )
            block_ids = concat_ranges(first_blocks, blocks_per_leaf)
            offsets = run_offsets(block_ids)
            fields = [
                block_ids[offsets[:-1]],
                to_list_array(np.repeat(leaf_ids, blocks_per_leaf), offsets),
            ]
            return pa.StructArray.from_arrays(fields, ["row_block", "leaves"])

        @F.arrow_udf("array<struct<row_block: long, leaves: array<long>>>")
        def route_queries(batch: pa.Array) -> pa.Array:
            routes = [
                route_query(point) for point in _normalize_vectors(batch, tree.width)
            ]
            return to_list_array(
                pa.concat_arrays(routes),
                lengths_to_offsets(np.array([len(route) for route in routes])),
            )

        bucketed_df = asked.withColumn(
            "query_block", F.pmod(F.xxhash64("id"), F.lit(num_query_blocks))
        )
        return search_blocks(
            bucketed_df.select("*", F.inline(route_queries("vector"))),
            self.rows.withColumn("query_block", explode_block_ids(num_query_blocks)),
            partial(_search_block, k=k, exclude_own=exclude_own),
            "double",
            k,
        )
