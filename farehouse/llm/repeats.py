"""Exact substring deduplication of a corpus using suffix sorting (Lee et al., 2022).

A window is the ``min_bytes``-byte substring at a given position. Its anchor (minimizer) is the half-length substring
with the smallest hash, so equal windows have equal anchors. Consecutive windows that share an anchor form a run.
A single shuffle excludes two kinds of run from the sort without missing any duplicates: runs whose anchor occurs
once, which are unique, and runs identical to all others with the same anchor, which would tie in every round. The
rest are ranked by prefix doubling. Identical runs are detected by their anchor and a second 64-bit hash.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.sql import literal
from farehouse.llm.arrays import block_slices, flat_bytes
from farehouse.llm.frames import (
    ROW_KEY,
    column,
    require_positive,
    row_key_columns,
    materialize_and_free_shuffle,
    row_struct,
)
from farehouse.llm.hashing import SubstringHasher
from farehouse.llm.prefix_doubling import find_repeated_ranges
from farehouse.operators.joins import lookup_join
from farehouse.sources.scratch import release

# Split long texts into passages of about this size for sorting, so no task has to hold an entire text.
PASSAGE_BYTES = 2**16
POSITION_MASK = np.uint64(0xFFFFFFFF)

# Extracts the bytes between spans. ISO-8859-1 maps each byte to one character, so string functions can be used.
GAPS_EXPR = (
    "zip_with(array_prepend(spans.end, 0L), array_append(spans.start, bigint(length(data))),"
    " (first, last) -> decode(substring(data, first + 1, last - first), 'ISO-8859-1'))"
)
# Matches a truncated UTF-8 character: continuation bytes at the start, or an incomplete sequence at the end.
PARTIAL_UTF8_PATTERN = (
    r"^[\x80-\xBF]+|([\xC0-\xFF]|[\xE0-\xFF][\x80-\xBF]|[\xF0-\xFF][\x80-\xBF]{2})\z"
)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _emit_anchor_runs(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    hasher = SubstringHasher()
    anchor_length = (length + 1) // 2
    for rows in (
        batch[block] for batch in batches for block in block_slices(batch["data"])
    ):
        data, offsets = flat_bytes(rows["data"])
        hasher.load(data)
        hashes = hasher.sliding(anchor_length)
        hashes_with_position = (hashes & ~POSITION_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        anchors = _sliding_minimum(hashes_with_position, length - anchor_length + 1)
        is_boundary = np.ones(len(anchors) + 1, bool)
        is_boundary[1:-1] = anchors[1:] != anchors[:-1]
        is_boundary[offsets[:-1]] = is_boundary[offsets[1:] - length + 1] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        ends = boundaries[1:] + length - 1
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = ends <= offsets[row_indices + 1]
        starts, ends, row_indices = (
            starts[in_bounds],
            ends[in_bounds],
            row_indices[in_bounds],
        )
        runs = {
            "start": (starts - offsets[row_indices]).astype(np.int32),
            "size": (ends - starts).astype(np.int32),
            "anchor": hashes[anchors[starts] & POSITION_MASK].view(np.int64),
            "digest": hasher.between(starts, ends).view(np.int64),
        }
        yield pa.record_batch(
            {name: rows[name].take(row_indices) for name in ROW_KEY} | runs
        )


def _find_shared_runs(texts: DataFrame, length: int) -> DataFrame:
    """Return runs whose anchor occurs more than once. ``differ`` flags anchors whose runs are not all identical."""
    schema = "key long, version long, start int, size int, anchor long, digest long"
    runs = materialize_and_free_shuffle(
        texts.mapInArrow(partial(_emit_anchor_runs, length=length), schema)
    )
    anchors = runs.groupBy("anchor").agg(
        F.expr("count(*) AS runs"), F.expr("min(digest) <> max(digest) AS differ")
    )
    anchors = materialize_and_free_shuffle(anchors.filter("runs > 1").drop("runs"))
    shared_runs = lookup_join(runs, anchors, ["anchor"], "inner")
    shared_runs = materialize_and_free_shuffle(
        shared_runs.selectExpr(
            *ROW_KEY, "bigint(start)", "bigint(start) + size AS end", "anchor", "differ"
        )
    )
    release(runs, anchors)
    return shared_runs


def _with_islands(spans: DataFrame) -> DataFrame:
    """Add an ``island`` id that groups overlapping or adjacent ranges within each text (gaps and islands)."""
    window = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    island_id = F.count_if("opens").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return spans.withColumn("opens", F.col("start") > prev_max_end).withColumn(
        "island", island_id
    )


def _extract_passages(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """Extract the passages covered by the runs. Similar passages tend to share the same minimum ``anchor``."""
    ranges = _with_islands(runs).groupBy(
        *ROW_KEY, "island", F.expr(f"start DIV {PASSAGE_BYTES}")
    )
    ranges = ranges.agg(
        F.expr(
            "struct(min(start) AS start, max(end) AS end, min(anchor) AS anchor) AS part"
        )
    )
    joined = texts.join(
        ranges.groupBy(*ROW_KEY).agg(F.collect_list("part").alias("parts")), ROW_KEY
    )
    slice_expr = "p -> struct(p.start AS start, p.anchor AS anchor, substring(data, p.start + 1, p.end - p.start) AS data)"
    return materialize_and_free_shuffle(
        joined.selectExpr(*ROW_KEY, f"inline(transform(parts, {slice_expr}))")
    )


def _find_repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Return the sorted repeated ``spans`` of each text, omitting texts that have none."""
    runs = _find_shared_runs(texts, length)
    passages = _extract_passages(texts, runs.filter("differ"))
    sort_keys = ["anchor", *ROW_KEY, "start"]
    repeated_ranges = find_repeated_ranges(
        passages.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys), length
    )
    islands = _with_islands(
        repeated_ranges.unionByName(
            runs.filter("NOT differ").select(*repeated_ranges.columns)
        )
    )
    merged = islands.groupBy(*ROW_KEY, "island").agg(
        F.expr("struct(min(start) AS start, max(end) AS end) AS span")
    )
    spans = materialize_and_free_shuffle(
        merged.groupBy(*ROW_KEY).agg(
            F.sort_array(F.collect_list("span")).alias("spans")
        )
    )
    release(runs, passages, repeated_ranges)
    return spans


def _with_spans(
    docs: DataFrame, min_bytes: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each input ``row`` as a struct, with its text as binary ``data`` and its repeated ``spans``."""
    require_positive(min_bytes=min_bytes)
    rows = docs.select(*row_key_columns(id_col, text_col), row_struct(docs))
    data = F.coalesce(F.col("row")[text_col], F.lit("")).cast("binary").alias("data")
    spans = _find_repeated_spans(
        rows.select(*ROW_KEY, data).filter(F.length("data") >= min_bytes), min_bytes
    )
    return rows.join(spans, ROW_KEY, "left").select(
        "row", data, F.coalesce("spans", F.array()).alias("spans")
    )


def _concat_gaps(gaps_expr: str) -> Column:
    return F.expr(f"encode(array_join({gaps_expr}, ''), 'ISO-8859-1')")


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find the byte ranges of each text covered by substrings of at least ``min_bytes`` that repeat in the corpus.

    Returns ``doc_id``, ``n_bytes``, the sorted maximal ``spans`` (``start`` and ``end`` as UTF-8 byte offsets), and
    the remaining bytes as ``kept``. Every occurrence counts, including overlaps and repeats within one text, but
    matches never cross text boundaries. Null text is treated as empty, and null ids are preserved. Duplicate rows
    are separate texts, so they match each other. Other columns are ignored, and empty input returns no rows.
    """
    rows = _with_spans(
        docs.select(column(id_col), column(text_col)), min_bytes, id_col, text_col
    )
    remaining_bytes = (
        F.when(F.size("spans") > 0, _concat_gaps(GAPS_EXPR))
        .otherwise(F.col("data"))
        .alias("kept")
    )
    n_bytes = F.length("data").cast("long").alias("n_bytes")
    return rows.select(
        F.col("row")[id_col].alias("doc_id"), n_bytes, "spans", remaining_bytes
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from each text, keeping all rows and columns.

    Null texts stay null. If a span starts or ends inside a multi-byte character, the whole character is removed.
    """
    rows = _with_spans(docs, min_bytes, id_col, text_col)
    remaining_text = _concat_gaps(
        f"transform({GAPS_EXPR}, gap -> regexp_replace(gap, {literal(PARTIAL_UTF8_PATTERN)}, ''))"
    ).cast("string")
    text = F.when(F.size("spans") > 0, remaining_text).otherwise(F.col("row")[text_col])
    return rows.select(
        *(
            (text if name == text_col else F.col("row")[name]).alias(name)
            for name in docs.columns
        )
    )
