"""Sequence packing: large chunks are paired greedily, and small chunks are placed by best-fit decreasing.

At most two chunks longer than a third of the capacity fit in a sequence, so the longest remaining one is paired with
the longest that fits alongside it. The other chunks are then placed, longest first, in the smallest gap that fits.

Chunks of equal length are interchangeable, so the plan for the whole corpus is built from a length histogram and its
size depends only on the capacity. Spark then numbers the chunks within each length to look up their placement.
"""

import bisect
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.llm.arrays import (
    to_binary_array,
    flat_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from farehouse.llm.frames import (
    column,
    require_positive,
    materialize_and_free_shuffle,
    sanitize_text,
    row_struct,
)
from farehouse.llm.token_ids import ID_TYPE, TextEncoder


def _chunk_block(
    doc_ids: pa.Array, token_ids: pa.Array, capacity: int, end_id: int
) -> pa.RecordBatch:
    data, offsets = flat_bytes(token_ids)
    offsets //= ID_TYPE.itemsize
    full_chunks, remainder = np.divmod(np.diff(offsets), capacity)
    doc_idx = offsets_to_row_indices(lengths_to_offsets(full_chunks + 1))
    chunk_idx = concat_ranges(0, full_chunks + 1)
    length = np.where(chunk_idx == 0, remainder[doc_idx] + 1, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": remainder[doc_idx] + 1 + chunk_idx * capacity - length,
            "length": length,
            "ids": to_binary_array(
                np.insert(data.view(ID_TYPE), offsets[1:], end_id),
                lengths_to_offsets(length),
            ),
        }
    )


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    *,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into chunks of ``capacity``; only the first may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start``, ``length`` and the packed ``ids``. A null or empty
    text yields only the end id. Null ids are preserved, duplicate rows are each chunked, and other columns are ignored.
    """
    require_positive(capacity=capacity)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or TextEncoder(tokenizer_json)
            doc_ids = batch["doc_id"]
            for token_ids in encoder(batch["text"]):
                yield _chunk_block(doc_ids, token_ids, capacity, end_id)
                doc_ids = doc_ids[len(token_ids) :]

    texts = docs.select(
        column(id_col).cast("long").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
    )
    return texts.mapInArrow(
        tokenize_and_chunk,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class Placement(NamedTuple):
    """Assigns chunks of one ``length``, starting at index ``first``, to consecutive sequences, ``each`` per sequence."""

    length: int
    first: int
    sequence: int
    each: int
    offset: int


class PackingPlan:
    """Bin-packing plan built from chunk counts by length. Sequences with the same layout are handled as one range."""

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.placements: list[Placement] = []
        self.sequences = 0
        self._capacity = capacity
        self._counts = counts
        self._left = dict(counts)
        # Sequence ranges with free space, as (free space, first sequence id, sequence count), least free space first.
        self._open: list[tuple[int, int, int]] = []
        self._match_large(sorted(length for length in counts if 3 * length > capacity))
        for length in sorted(
            (length for length in counts if 3 * length <= capacity), reverse=True
        ):
            self._fit_best(length)

    def _start_sequences(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def _place(
        self,
        length: int,
        free_space: int,
        start_id: int,
        num_sequences: int,
        per_sequence: int = 1,
    ) -> int:
        first_chunk = self._counts[length] - self._left[length]
        self.placements.append(
            Placement(
                length, first_chunk, start_id, per_sequence, self._capacity - free_space
            )
        )
        self._left[length] -= num_sequences * per_sequence
        return free_space - length * per_sequence

    def _keep_open(self, free_space: int, start_id: int, num_sequences: int) -> None:
        if free_space and num_sequences:
            bisect.insort(self._open, (free_space, start_id, num_sequences))

    def _match_large(self, lengths: list[int]) -> None:
        while lengths:
            longest = lengths[-1]
            num_candidates = len(lengths) - (self._left[longest] == 1)
            num_fitting = bisect.bisect_right(
                lengths, self._capacity - longest, hi=num_candidates
            )
            pair = [longest, lengths[num_fitting - 1]] if num_fitting else [longest]
            num_sequences = min(
                self._left[length] // pair.count(length) for length in pair
            )
            free_space = self._capacity
            start_id = self._start_sequences(num_sequences)
            for length in pair:
                free_space = self._place(length, free_space, start_id, num_sequences)
                if not self._left[length]:
                    del lengths[bisect.bisect_left(lengths, length)]
            self._keep_open(free_space, start_id, num_sequences)

    def _fit_best(self, length: int) -> None:
        while remaining := self._left[length]:
            best_fit_idx = bisect.bisect_left(self._open, (length,))
            if best_fit_idx < len(self._open):
                free_space, start_id, num_available = self._open.pop(best_fit_idx)
            else:
                free_space = self._capacity
                num_available = max(1, remaining // (self._capacity // length))
                start_id = self._start_sequences(num_available)
            # Adding a chunk makes a sequence an even better fit, so fill it with as many as possible.
            per_sequence = min(free_space // length, remaining)
            num_used = min(num_available, remaining // per_sequence)
            self._keep_open(
                self._place(length, free_space, start_id, num_used, per_sequence),
                start_id,
                num_used,
            )
            self._keep_open(free_space, start_id + num_used, num_available - num_used)


def _number_within_lengths(pieces: DataFrame) -> DataFrame:
    """Add a consecutive, zero-based ``number`` per length. The window is salted because lengths may be skewed."""
    num_salts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    salted = pieces.withColumn("lot", F.pmod(F.xxhash64("serial"), F.lit(num_salts)))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lot")
    ) - F.col("count")
    salt_offsets = (
        salted.groupBy("length", "lot")
        .count()
        .select("length", "lot", preceding_count.alias("before"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "lot").orderBy("serial")
    )
    return salted.join(salt_offsets, ["length", "lot"]).withColumn(
        "number", F.col("before") + row_number - 1
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, length_col: str = "length"
) -> DataFrame:
    """Assign each chunk a consecutive, zero-based ``sequence_id`` and an ``offset``, leaving no gaps between chunks.

    Placement among chunks of equal length is determined by their input order. Duplicate rows are separate chunks.
    Existing ``sequence_id`` and ``offset`` columns are replaced, and empty input produces empty output. Raises
    ``ValueError`` if a length is null or outside the range 1 to ``capacity``.
    """
    length = column(length_col).cast("long").alias("length")
    indexed = materialize_and_free_shuffle(
        pieces.select(
            row_struct(pieces), length, F.monotonically_increasing_id().alias("serial")
        )
    )
    counts = dict(
        indexed.groupBy(F.when(F.col("length").between(1, capacity), F.col("length")))
        .count()
        .collect()
    )
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    plan = np.array(sorted(PackingPlan(counts, capacity).placements), np.int64).reshape(
        -1, len(Placement._fields)
    )
    num_shorter = lengths_to_offsets(
        np.array([counts.get(length, 0) for length in range(capacity)])
    )

    @F.arrow_udf("sequence_id long, offset long")
    def lookup_placement(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        lengths = lengths.to_numpy()
        numbers = numbers.to_numpy()
        plan_cols = Placement(*plan.T)
        plan_idx = (
            np.searchsorted(
                num_shorter[plan_cols.length] + plan_cols.first,
                num_shorter[lengths] + numbers,
                "right",
            )
            - 1
        )
        placement = Placement(*plan[plan_idx].T)
        sequence_delta, slot = np.divmod(numbers - placement.first, placement.each)
        fields = [
            placement.sequence + sequence_delta,
            placement.offset + slot * lengths,
        ]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    assigned = _number_within_lengths(indexed).select(
        "row", lookup_placement("length", "number").alias("place")
    )
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in pieces.columns
        if name.lower() not in ("sequence_id", "offset")
    ]
    return assigned.select(*passthrough_cols, "place.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate chunks into one row per sequence, with concatenated ``ids``, total ``length`` and ordered ``pieces``."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_chunks.alias("parts")
    )
    token_ids = F.aggregate(
        "parts", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk["ids"])
    )
    chunk_metadata = F.transform("parts", lambda chunk: chunk.dropFields("ids"))
    return sequences.select(
        "sequence_id", "length", token_ids.alias("ids"), chunk_metadata.alias("pieces")
    )
