"""Prediction by partial matching (Cleary and Witten, 1984) with escape method D and symbol exclusion.

A symbol is encoded in the longest context seen in training. If it never followed that context, the model encodes an
escape and backs off to the next shorter context, excluding the symbols seen in the longer one. Below the empty
context, it falls back to a uniform distribution over unseen symbols.

The trie is stored as two DataFrames, so it can scale to any size. A string of up to seven bytes is packed into an
integer after a leading 1 bit. A node is a context; an edge is a context followed by a symbol.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.llm.arrays import lengths_to_offsets
from farehouse.llm.frames import materialize_and_free_shuffle
from farehouse.operators.joins import lookup_join
from farehouse.sources.scratch import release

MAX_ORDER = 6
# These bytes never occur in UTF-8, so they can mark the end of a text and pad the context before its start.
END, BEFORE_START = 0xFE, 0xFF
NUM_SYMBOLS = END + 1


def extract_ngrams(
    data: np.ndarray, offsets: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return an n-gram with ``order`` bytes of context for each byte and end marker, plus per-text n-gram offsets."""
    symbol_counts = np.diff(offsets) + 1
    markers = np.tile(
        np.array([BEFORE_START] * order + [END], np.uint8), len(symbol_counts)
    )
    marker_positions = np.column_stack([*[offsets[:-1]] * order, offsets[1:]])
    padded = np.insert(data, marker_positions.ravel(), markers)
    ngrams = np.ones(len(padded) - order, np.int64)
    for shift in range(order + 1):
        ngrams <<= 8
        ngrams |= padded[shift : shift + len(ngrams)]
    return ngrams[padded[order:] != BEFORE_START], lengths_to_offsets(symbol_counts)


def _suffix(ngram_expr: str, length: str) -> str:
    return f"(({ngram_expr} & (shiftleft(1L, 8 * ({length})) - 1)) | shiftleft(1L, 8 * ({length})))"


def _build_trie(ngrams: DataFrame, order: int) -> tuple[DataFrame, DataFrame]:
    """Return the trie's edges with their ``count``, and its nodes with their ``total``, number of distinct symbols
    (``kinds``) and those symbols' count in the next shorter context, which is excluded after an escape (``rules_out``).
    """
    suffixes = ngrams.filter("count > 0").selectExpr(
        "*", f"explode(sequence(0, {order})) AS depth"
    )
    edges = suffixes.groupBy(
        F.expr(_suffix("gram", "depth + 1")).alias("edge"), "depth"
    )
    edges = materialize_and_free_shuffle(edges.agg(F.sum("count").alias("count")))
    with_backoff = edges.withColumn("shorter", F.expr(_suffix("edge", "depth")))
    with_backoff = with_backoff.join(
        edges.selectExpr("edge AS shorter", "count AS shorter_count"), "shorter", "left"
    )
    nodes = with_backoff.groupBy(F.shiftright("edge", 8).alias("node")).agg(
        F.sum("count").alias("total"),
        F.count("*").alias("kinds"),
        F.sum("shorter_count").alias("rules_out"),
    )
    return edges, materialize_and_free_shuffle(nodes)


def compute_log_probabilities(ngrams: DataFrame, order: int) -> DataFrame:
    """Compute the ``log10`` probability of the last symbol of each distinct ``gram`` from the training ``count``."""
    edges, nodes = _build_trie(ngrams, order)
    # N-grams seen in training need no backoff. The rest back off as far as depth -1, which covers unseen symbols.
    backoffs = ngrams.selectExpr(
        "gram", f"explode(sequence({order}, IF(count > 0, {order}, -1), -1)) AS depth"
    )
    backoffs = backoffs.withColumn(
        "edge", F.expr(_suffix("gram", "depth + 1"))
    ).withColumn("node", F.shiftright("edge", 8))
    steps = lookup_join(
        lookup_join(backoffs, edges.drop("depth"), ["edge"]),
        nodes,
        ["node"],
        keys_from=backoffs,
    ).fillna(0)
    backoff_window = Window.partitionBy("gram").orderBy(F.desc("depth"))
    higher_order = {
        name: F.lag(name, 1, 0).over(backoff_window)
        for name in ("count", "kinds", "rules_out")
    }
    total = F.col("total") - higher_order["rules_out"]
    num_distinct = F.col("kinds") - higher_order["kinds"]
    probability = (
        F.when(higher_order["count"] > 0, 1.0)
        .when(F.col("depth") < 0, 1 / (NUM_SYMBOLS - higher_order["kinds"]))
        .when(F.col("count") > 0, (F.col("count") - 0.5) / total)
        .when(num_distinct > 0, num_distinct * 0.5 / total)
        .otherwise(1.0)
    )
    log_probs = materialize_and_free_shuffle(
        steps.withColumn("chance", probability)
        .groupBy("gram")
        .agg(F.sum(F.log10("chance")).alias("log10"))
    )
    release(edges, nodes)
    return log_probs
