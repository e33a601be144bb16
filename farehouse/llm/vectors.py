"""Shared vector search helpers: vector validation, blockwise search and top-k ranking."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.llm.frames import column

# The matching row indices and their scores for a single query.
Hits = tuple[np.ndarray, np.ndarray]


def select_finite_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select ``id`` and ``vector`` (as doubles) where both are non-null and every element is non-null and finite."""
    vector = column(vector_col).cast("array<double>").alias("vector")
    vectors_df = df.select(column(id_col).cast("long").alias("id"), vector)
    return vectors_df.filter(
        "id IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )


def max_dimension(*vector_arrays: pa.ChunkedArray) -> int:
    """Return the largest vector dimension across the arrays, with a minimum of 1."""
    return max(
        pc.max(pc.list_value_length(vectors)).as_py() or 1 for vectors in vector_arrays
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to ``width``."""
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        values
    )
    return matrix


def top_k_indices(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top k scores, highest first, breaking ties by ascending id."""
    candidates = (
        np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        if len(scores) > k
        else np.arange(len(scores))
    )
    return candidates[np.lexsort((~ids[candidates], scores[candidates]))[::-1][:k]]


def assign_block(num_blocks: Column | int) -> Column:
    """Hash each row to a block id in ``[0, num_blocks)``.

    The hash includes the row id and partition id to distribute duplicate vectors and duplicate rows.
    """
    return F.pmod(F.xxhash64("id", "vector", F.spark_partition_id()), F.lit(num_blocks))


def explode_block_ids(num_blocks: int) -> Column:
    """Generate one row per block id in ``[0, num_blocks)``."""
    return F.explode(
        F.sequence(F.lit(0).cast("long"), F.lit(num_blocks - 1).cast("long"))
    )


def search_blocks(
    queries_df: DataFrame,
    corpus_df: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], list[Hits]],
    score_type: str,
    k: int,
) -> DataFrame:
    """Apply ``search_fn`` to each (``query_block``, ``row_block``) cogroup and return the top k hits per query."""

    def search_block_pair(queries: pa.Table, corpus: pa.Table) -> pa.Table:
        hits = search_fn(queries, corpus) if len(queries) and len(corpus) else []
        if not hits:
            return pa.table({})
        return pa.table(
            {
                "query_id": np.repeat(
                    queries["id"].to_numpy(), [len(indices) for indices, _ in hits]
                ),
                "id": corpus["id"].take(
                    np.concatenate([indices for indices, _ in hits])
                ),
                "score": np.concatenate([scores for _, scores in hits]),
            }
        )

    block_cols = ["query_block", "row_block"]
    cogrouped = queries_df.groupBy(*block_cols).cogroup(corpus_df.groupBy(*block_cols))
    hits_df = cogrouped.applyInArrow(
        search_block_pair, f"query_id long, id long, score {score_type}"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )
