"""Exact top-k inner product search using the threshold algorithm (Fagin, Lotem and Naor, 2001).

Rows and queries are partitioned into blocks, and each task sorts its rows once per dimension. For each query, it
scans the sorted lists in lockstep, descending for positive query components and ascending for negative ones, and
computes the full score of every row it visits. The entries at the current depth give an upper bound on the scores
of unvisited rows, so the scan stops once that bound falls below the kth best score.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.frames import require_positive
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

LONG = np.iinfo(np.int64)
INITIAL_DEPTH = 16


class SortedLists:
    """Index over a block of integer vectors, with one sorted list of row indices per dimension."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray) -> None:
        self._ids, self._matrix = ids, matrix
        ascending = np.argsort(np.ascontiguousarray(matrix.T), axis=1)
        # With n dimensions, row d holds the descending order of dimension d and row n + d its ascending order.
        self._lists = np.concatenate([ascending[:, ::-1], ascending])
        self._largest = np.abs(matrix.astype(float)).max(axis=0)
        self.rows_scored = 0

    def top(self, query: np.ndarray, k: int, excluded_id: int | None = None) -> Hits:
        """Return the indices and scores of the k rows with the highest inner product with ``query``."""
        dimensions = np.flatnonzero(query) if query.any() else np.arange(1)
        list_indices = dimensions + len(query) * (query[dimensions] < 0)
        if self._largest @ np.abs(query.astype(float)) >= LONG.max / 2:
            query = query.astype(object)
        unvisited = self._ids != excluded_id
        rows = np.zeros(0, np.int64)
        scores = np.zeros(0, np.int64)
        depth = 0
        while unvisited.any():
            entries = self._lists[list_indices, depth : max(INITIAL_DEPTH, 2 * depth)]
            depth += entries.shape[1]
            visited = np.zeros(len(unvisited), bool)
            visited[entries.ravel()] = True
            new_rows = np.flatnonzero(visited & unvisited)
            unvisited[new_rows] = False
            self.rows_scored += len(new_rows)
            rows = np.append(rows, new_rows)
            scores = np.append(
                scores, _inner_products(self._matrix.take(new_rows, axis=0), query)
            )
            top_indices = top_k_indices(scores, self._ids[rows], k)
            rows = rows[top_indices]
            scores = scores[top_indices]
            upper_bound = _inner_products(
                self._matrix[entries[:, -1], dimensions][None], query[dimensions]
            )[0]
            # Use a strict comparison: a row that ties the kth score could still win the tie-break on id.
            if len(rows) == k and scores[-1] > upper_bound:
                break
        return rows, scores


def _inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    if query.dtype == object:
        return np.clip(vectors @ query, LONG.min, LONG.max).astype(np.int64)
    return np.einsum("ij,j->i", vectors, query)


def _search_block(
    asked: pa.Table, held: pa.Table, k: int, exclude_own: bool
) -> list[Hits]:
    num_dimensions = max_dimension(asked["vector"], held["vector"])
    index = SortedLists(
        held["id"].to_numpy(), as_matrix(held["vector"], num_dimensions)
    )
    queries = zip(
        asked["id"].to_pylist(), as_matrix(asked["vector"], num_dimensions), strict=True
    )
    return [
        index.top(query, k, query_id if exclude_own else None)
        for query_id, query in queries
    ]


def top_inner_products(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    scale: float = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exclude_own: bool = True,
    rows_per_block: int = 8192,
    queries_per_block: int = 8192,
) -> DataFrame:
    """Return the top k rows by inner product for each query, as ``query_id``, ``rank``, ``id`` and ``score``.

    Each component x is quantised to floor(``scale`` * x), so scores are exact integers. Components and scores are
    clamped to the range of a long. Ties go to the smaller id. With ``exclude_own``, rows that have the query's id
    are skipped. Shorter vectors are zero-padded. Rows with a null id, a null vector, or a null or non-finite
    component are dropped. Duplicate rows are separate candidates, while queries are deduplicated by id, keeping
    the smallest vector. Other columns are ignored, and the result is empty if either input is empty.
    """
    require_positive(
        k=k,
        scale=scale,
        rows_per_block=rows_per_block,
        queries_per_block=queries_per_block,
    )
    quantised = F.transform(
        "vector", lambda component: F.floor(component * float(scale))
    )
    corpus_vectors = select_finite_vectors(corpus, id_col, vector_col).withColumn(
        "vector", quantised
    )
    query_vectors = (
        select_finite_vectors(queries, id_col, vector_col)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    num_row_blocks = max(1, math.ceil(corpus.count() / rows_per_block))
    num_query_blocks = max(1, math.ceil(queries.count() / queries_per_block))
    query_vectors = query_vectors.withColumn("vector", quantised).withColumn(
        "query_block", F.pmod(F.xxhash64("id"), F.lit(num_query_blocks))
    )
    return search_blocks(
        query_vectors.withColumn("row_block", explode_block_ids(num_row_blocks)),
        corpus_vectors.withColumn("row_block", assign_block(num_row_blocks)).withColumn(
            "query_block", explode_block_ids(num_query_blocks)
        ),
        partial(_search_block, k=k, exclude_own=exclude_own),
        "long",
        k,
    )
