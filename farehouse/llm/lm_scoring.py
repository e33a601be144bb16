"""Score texts with a byte-level PPM model and a word unigram baseline, both trained on the corpus.

Both models grow with the corpus, so neither is collected or broadcast. Texts are partitioned into blocks of bounded
size. Each block emits its distinct events (byte n-grams and words) with their training counts. Spark sums the counts,
computes log probabilities, and joins back only those that each block needs. Even the most frequent event takes just
one row per block. To avoid skew, duplicate texts are distributed by id and identical rows are deduplicated first.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from farehouse.functions.sql import to_ddl
from farehouse.llm.arrays import (
    block_slices,
    flat_bytes,
    is_ascii_space,
    run_offsets,
    find_true_runs,
)
from farehouse.llm.frames import (
    ROW_KEY,
    column,
    require_positive,
    row_key_columns,
    materialize_and_free_shuffle,
    sanitize_text,
)
from farehouse.llm.hashing import SubstringHasher
from farehouse.llm.ppm import MAX_ORDER, extract_ngrams, compute_log_probabilities
from farehouse.operators.joins import lookup_join
from farehouse.sources.scratch import release

STEP_BYTES = 1024**2
# N-gram events are positive. Word events are negative: a 63-bit hash with the sign bit set.
WORD_BIT = np.iinfo(np.int64).min
DEDUP_KEY = [*ROW_KEY, "is_training"]
PASSTHROUGH_COLUMNS = {
    "doc_id": "long",
    "is_training": "boolean",
    "key": "long",
    "version": "long",
    "copies": "long",
}
METRIC_COLUMNS = {
    "n_bytes": "long",
    "score": "double",
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
}

# A flat array of events and the per-text offsets into it.
Events = tuple[np.ndarray, np.ndarray]


def _events(texts: pa.ChunkedArray, order: int) -> Iterator[tuple[Events, Events]]:
    """Yield n-gram and word events for small batches of texts. The empty word is the end-of-text token."""
    hasher = SubstringHasher()
    for batch in (
        chunk[block]
        for chunk in texts.chunks
        for block in block_slices(chunk, STEP_BYTES)
    ):
        data, offsets = flat_bytes(pc.ascii_lower(batch))
        hasher.load(data)
        starts, ends = find_true_runs(~is_ascii_space(data), offsets)
        word_offsets = np.searchsorted(starts, offsets)
        words = (
            np.insert(hasher.between(starts, ends).view(np.int64), word_offsets[1:], 0)
            | WORD_BIT
        )
        yield extract_ngrams(data, offsets, order), (
            words,
            word_offsets + np.arange(len(word_offsets)),
        )


def _count_block(texts: pa.Table, order: int) -> pa.Table:
    events, counts = [], []
    for weight in pc.unique(texts["weight"]).to_pylist():
        for events_by_type in _events(
            texts["text"].filter(pc.equal(texts["weight"], weight)), order
        ):
            for event_ids, _ in events_by_type:
                event_ids.sort()
                runs = run_offsets(event_ids)
                events.append(event_ids[runs[:-1]])
                counts.append(np.diff(runs) * weight)
            if sum(map(len, events[1:])) > len(events[0]):
                events, counts = ([merged] for merged in _merged(events, counts))
    events, counts = _merged(events, counts)
    return pa.table(
        {
            "block": pa.repeat(texts["block"][0], len(events)),
            "event": events,
            "count": counts,
        }
    )


def _merged(
    events: list[np.ndarray], counts: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    sort_indices = np.argsort(all_events := np.concatenate(events), kind="stable")
    starts = run_offsets(all_events := all_events[sort_indices])[:-1]
    return all_events[starts], np.add.reduceat(
        np.concatenate(counts)[sort_indices], starts
    )


def _score_block(texts: pa.Table, log_probs: pa.Table, order: int) -> pa.Table:
    event_index = pd.Index(log_probs["event"].to_numpy())
    log10 = log_probs["log10"].to_numpy()
    is_known = log_probs["is_known"].to_numpy().astype(np.int64)
    batch_scores = []
    for (ngrams, ngram_offsets), (words, word_offsets) in _events(texts["text"], order):
        words = event_index.get_indexer(words)
        metrics = {
            "n_bytes": np.diff(ngram_offsets) - 1,
            "score": np.add.reduceat(
                log10[event_index.get_indexer(ngrams)], ngram_offsets[:-1]
            ),
            "n_tokens": np.diff(word_offsets),
            "n_known": np.add.reduceat(is_known[words], word_offsets[:-1]),
            "base_score": np.add.reduceat(log10[words], word_offsets[:-1]),
        }
        batch_scores.append(pa.table(metrics))
    scores = pa.concat_tables(batch_scores)
    return pa.table(
        {name: texts[name] for name in PASSTHROUGH_COLUMNS}
        | {name: scores[name] for name in METRIC_COLUMNS}
    )


def _deduplicate_with_counts(df: DataFrame) -> tuple[DataFrame, int]:
    """Return distinct rows with a ``copies`` count, and their estimated bytes. Only duplicate texts are shuffled."""
    counts_df = df.groupBy(*DEDUP_KEY).agg(
        F.expr("count(*) AS copies"), F.expr("max(octet_length(text)) + 64L AS size")
    )
    counts_df = materialize_and_free_shuffle(counts_df)
    total_bytes = counts_df.agg(F.sum("size")).first()[0] or 0
    joined_df = lookup_join(
        df,
        materialize_and_free_shuffle(counts_df.where("copies > 1").drop("size")),
        DEDUP_KEY,
    )
    release(counts_df)
    unique_df = joined_df.where("copies IS NULL").withColumn("copies", F.lit(1))
    return (
        unique_df.unionByName(
            joined_df.where("copies IS NOT NULL").dropDuplicates(DEDUP_KEY)
        ),
        total_bytes,
    )


def _group_by_block(df: DataFrame, num_blocks: int) -> GroupedData:
    """Group by block, assigning blocks to partitions round-robin to avoid the skew of hash partitioning."""
    num_partitions = min(
        num_blocks, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartitionById(num_partitions, "block").groupBy("block")


def _expand_duplicate_scores(df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Expand the scores of deduplicated rows back to one row per input row."""
    duplicates_df = lookup_join(
        df.select(*DEDUP_KEY),
        materialize_and_free_shuffle(scores_df.where("copies > 1")),
        DEDUP_KEY,
        "inner",
    )
    return (
        scores_df.where("copies = 1")
        .unionByName(duplicates_df)
        .select("doc_id", "is_training", *METRIC_COLUMNS)
    )


def score_texts(
    docs: DataFrame,
    is_training: Column,
    *,
    order: int = 4,
    block_bytes: int = 16 * 1024**2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Train on all rows where ``is_training`` is true and score every text in full, after ASCII lowercasing.

    Returns ``doc_id``, ``is_training``, ``n_bytes``, ``score`` (the log10 probability under PPM with contexts of up to
    ``order`` bytes) and the corresponding code length as ``bits_per_byte``. The last two include the end-of-text token.
    The baseline splits on ASCII whitespace and appends an end-of-text token, giving ``n_tokens``, of which ``n_known``
    occur among the N ``train_tokens``. ``base_score`` sums log10((count + 0.5) / (N + 0.5 (vocabulary size + 1))).

    Null text is treated as empty and still has an end-of-text token. Null ids are preserved, duplicate rows are each
    counted and scored, and other columns are ignored. Without training rows all bytes are equally likely. Empty input
    produces an empty result.
    """
    require_positive(block_bytes=block_bytes)
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}, not {order}")
    training_flag = F.coalesce(is_training, F.lit(False)).alias("is_training")
    doc_id = column(id_col).cast("long").alias("doc_id")
    input_df = docs.select(
        doc_id,
        *row_key_columns(id_col, text_col),
        training_flag,
        sanitize_text(text_col).alias("text"),
    )
    texts_df, total_bytes = _deduplicate_with_counts(input_df)
    num_blocks = max(
        math.ceil(total_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    texts_df = texts_df.withColumn(
        "block", F.pmod(F.xxhash64(*ROW_KEY), F.lit(num_blocks)).cast("int")
    )

    block_counts = _group_by_block(
        texts_df.selectExpr("block", "IF(is_training, copies, 0) AS weight", "text"),
        num_blocks,
    )
    block_counts = materialize_and_free_shuffle(
        block_counts.applyInArrow(
            lambda texts: _count_block(texts, order),
            "block int, event long, count long",
        )
    )
    event_counts_df = materialize_and_free_shuffle(
        block_counts.groupBy("event").agg(F.sum("count").alias("count"))
    )
    word_counts_df = event_counts_df.where("event < 0")
    num_tokens, vocab_size = word_counts_df.selectExpr(
        "coalesce(sum(count), 0)", "count_if(count > 0)"
    ).first()
    word_log_prob = F.log10(
        (F.col("count") + 0.5) / (num_tokens + 0.5 * (vocab_size + 1))
    )
    ngram_log_probs_df = compute_log_probabilities(
        event_counts_df.where("event > 0").withColumnRenamed("event", "gram"), order
    )
    log_probs_df = word_counts_df.select(
        "event", word_log_prob.alias("log10"), F.expr("count > 0 AS is_known")
    ).unionByName(
        ngram_log_probs_df.selectExpr("gram AS event", "log10", "false AS is_known")
    )
    block_log_probs_df = materialize_and_free_shuffle(
        block_counts.drop("count").join(log_probs_df, "event")
    )
    release(block_counts, event_counts_df, ngram_log_probs_df)
    cogrouped = _group_by_block(texts_df, num_blocks).cogroup(
        _group_by_block(block_log_probs_df, num_blocks)
    )
    deduped_scores_df = cogrouped.applyInArrow(
        lambda texts, log_probs: _score_block(texts, log_probs, order),
        to_ddl(PASSTHROUGH_COLUMNS | METRIC_COLUMNS),
    )
    deduped_scores_df = materialize_and_free_shuffle(deduped_scores_df)
    scores_df = materialize_and_free_shuffle(
        _expand_duplicate_scores(input_df, deduped_scores_df)
    )
    release(block_log_probs_df, deduped_scores_df)
    bits_per_byte = -F.col("score") / math.log10(2) / (F.col("n_bytes") + 1)
    return scores_df.withColumns(
        {"bits_per_byte": bits_per_byte, "train_tokens": F.lit(num_tokens).cast("long")}
    )
