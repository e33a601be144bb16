"""Distributed suffix ranking by prefix doubling (Manber and Myers, 1993), up to a given prefix length.

The rank of a position identifies the h bytes that start there. Each pass sorts the pairs (rank at i, rank at i + h)
across the cluster and reranks them to get ranks for 2h bytes. Positions with a unique rank are discarded (Dementiev
et al., 2008). The final pass uses a shorter offset, so the remaining positions match on exactly the given length.
Initial ranks are the raw bytes and ranks are never hashes, so equal ranks guarantee equal strings.

Positions are grouped into blocks. Each block deduplicates its pairs before the shuffle, so frequent strings do not
cause skew. Spark shuffles the pairs, packed into rows, to evenly sized buckets; a task sorts each bucket, and a second
shuffle returns the new ranks to their blocks. Ranks are therefore ordered by bucket and then by pair rather than
lexicographically, which does not affect ties.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from farehouse.llm.arrays import (
    to_binary_array,
    block_slices,
    flat_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    find_true_runs,
)
from farehouse.llm.frames import ROW_KEY, materialize_and_free_shuffle
from farehouse.llm.hashing import mix64
from farehouse.sources.scratch import release

BLOCK_POSITIONS = 2**19
BUCKET_POSITIONS = 2**21
INITIAL_RANK_BYTES = 8
DISCARDED = -1

BLOCK_SCHEMA = "block long, positions long, passages binary, slots binary, ranks binary"
RANGE_SCHEMA = "key long, version long, start long, end long"


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


class DoublingPass(NamedTuple):
    """Parameters of one pass: the prefix length already ``ranked``, the target ``length`` and the number of ``buckets``."""

    ranked: int
    length: int
    buckets: int

    @property
    def offset(self) -> int:
        """Distance in bytes between the two positions of a rank pair."""
        return min(self.ranked, self.length - self.ranked)

    @property
    def is_last(self) -> bool:
        """True if this pass reaches the target length."""
        return self.ranked + self.offset == self.length


class RankPairs(NamedTuple):
    """A block's ``distinct`` rank pairs and their ``buckets``; ``which`` maps ``positions`` to pair indices."""

    distinct: np.ndarray
    buckets: np.ndarray
    positions: np.ndarray
    which: np.ndarray


@dataclass
class Block:
    """Concatenated passages, as rows of (key, version, start, length). Position i has rank ``ranks[slots[i]]``."""

    number: int
    passages: np.ndarray
    slots: np.ndarray
    ranks: np.ndarray

    @classmethod
    def from_text(cls, number: int, batch: pa.RecordBatch, ranked: int) -> "Block":
        """Build a block, using the first ``ranked`` bytes at each position as its initial rank."""
        data, offsets = flat_bytes(batch["data"])
        positions = concat_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - ranked + 1, 0)
        )
        prefixes = np.zeros(len(positions), np.int64)
        for offset in range(ranked):
            prefixes = (prefixes << 8) | data[positions + offset]
        slots = np.full(len(data), DISCARDED, np.int32)
        ranks, slots[positions] = _dictionary_encode(prefixes)
        passage_cols = [batch[name].to_numpy() for name in (*ROW_KEY, "start")]
        return cls(
            number, np.stack([*passage_cols, np.diff(offsets)], axis=1), slots, ranks
        )

    @classmethod
    def from_row(cls, row: pa.Table | pa.RecordBatch) -> "Block":
        """Deserialize a block written by ``as_row``."""
        block_id, _, passages, slot_deltas, ranks = (
            values[0].as_py() for values in row.columns
        )
        slots = np.frombuffer(zstandard.decompress(slot_deltas), np.int32).cumsum(
            dtype=np.int32
        )
        ranks = np.frombuffer(zstandard.decompress(ranks), np.int64)
        return cls(
            block_id, np.frombuffer(passages, np.int64).reshape(-1, 4), slots, ranks
        )

    def as_row(self) -> pa.Table:
        """Serialize the block to one row. Slots are mostly sequential, so they compress well when delta-encoded."""
        return pa.table(
            {
                "block": [self.number],
                "positions": [np.count_nonzero(self.slots != DISCARDED)],
                "passages": [self.passages.tobytes()],
                "slots": [
                    zstandard.compress(
                        np.diff(self.slots, prepend=np.int32(0)).tobytes(), 1
                    )
                ],
                "ranks": [zstandard.compress(self.ranks.tobytes(), 1)],
            }
        )

    def _stretches(self, positions: int) -> tuple[np.ndarray, np.ndarray]:
        """Find runs of at least ``positions`` non-unique positions. A repeat cannot contain a unique substring."""
        starts, ends = find_true_runs(
            self.slots != DISCARDED, lengths_to_offsets(self.passages[:, -1])
        )
        is_long_enough = ends - starts >= positions
        return starts[is_long_enough], ends[is_long_enough]

    def pairs(self, sort: DoublingPass) -> RankPairs:
        """Build the block's distinct rank pairs for a pass and hash-partition them into buckets."""
        starts, ends = self._stretches(sort.length - sort.ranked + 1)
        positions = concat_ranges(starts, ends - starts - sort.offset)
        slot_pairs = (
            self.slots[positions].astype(np.int64) << 32
            | self.slots[positions + sort.offset]
        )
        distinct_pairs, pair_indices = _dictionary_encode(slot_pairs)
        first = self.ranks[distinct_pairs >> 32]
        second = self.ranks[distinct_pairs & 0xFFFFFFFF]
        buckets = mix64(
            mix64(first.view(np.uint64)) + second.view(np.uint64)
        ) % np.uint64(sort.buckets)
        buckets = buckets.astype(np.min_scalar_type(sort.buckets))
        return RankPairs(
            np.column_stack([first, second]), buckets, positions, pair_indices
        )

    def reranked(self, sort: DoublingPass, bucket_ranks: pa.Table) -> "Block":
        """Return the block with updated ranks. Each bucket must list its ranks in the order the pairs were emitted."""
        pairs = self.pairs(sort)
        bucket_ranks = bucket_ranks.sort_by("bucket")
        encoded_ranks = np.zeros(len(pairs.buckets), np.int64)
        rank_bytes, _ = flat_bytes(bucket_ranks["places"].combine_chunks())
        encoded_ranks[np.argsort(pairs.buckets, kind="stable")] = rank_bytes.view(
            np.int32
        )
        is_tied = (encoded_ranks % 2 == 1) | (np.bincount(pairs.which) > 1)
        slots = np.full(len(self.slots), DISCARDED, np.int32)
        slots[pairs.positions] = np.where(is_tied, np.cumsum(is_tied) - 1, DISCARDED)[
            pairs.which
        ]
        return Block(
            self.number,
            self.passages,
            slots,
            (pairs.buckets.astype(np.int64) << 32 | encoded_ranks // 2)[is_tied],
        )

    def repeats(self, length: int) -> pa.Table:
        """Return the byte ranges covered by the remaining positions. Ranks must already represent ``length`` bytes."""
        offsets = lengths_to_offsets(self.passages[:, -1])
        starts, ends = self._stretches(1)
        passage_idx = np.searchsorted(offsets, starts, "right") - 1
        key, version, start, _ = self.passages[passage_idx].T
        shift = start - offsets[passage_idx]
        return pa.table(
            {
                "key": key,
                "version": version,
                "start": starts + shift,
                "end": ends + shift + length - 1,
            }
        )


def _build_initial_blocks(
    batches: Iterator[pa.RecordBatch], ranked: int
) -> Iterator[pa.RecordBatch]:
    blocks = (
        batch[row_slice]
        for batch in batches
        for row_slice in block_slices(batch["data"], BLOCK_POSITIONS)
    )
    for block_id, rows in enumerate(blocks, TaskContext.get().partitionId() << 32):
        yield from Block.from_text(block_id, rows, ranked).as_row().to_batches()


def _emit_rank_pairs(
    batches: Iterator[pa.RecordBatch], sort: DoublingPass
) -> Iterator[pa.RecordBatch]:
    for block in (
        Block.from_row(batch[row_idx:])
        for batch in batches
        for row_idx in range(len(batch))
    ):
        pairs = block.pairs(sort)
        order = np.argsort(pairs.buckets, kind="stable")
        offsets = run_offsets(buckets := pairs.buckets[order])
        yield pa.record_batch(
            {
                "block": np.full(len(offsets) - 1, block.number),
                "bucket": buckets[offsets[:-1]].astype(np.int32),
                "pairs": to_binary_array(
                    pairs.distinct.take(order, axis=0).ravel(), 2 * offsets
                ),
            }
        )


def sort_bucket(sent: pa.Table) -> pa.Table:
    """Sort a bucket's pairs and encode each as twice its dense rank, plus one if it also occurs in another block."""
    data, offsets = flat_bytes(sent["pairs"].combine_chunks())
    first, second = (
        np.unique(ranks, return_inverse=True)[1]
        for ranks in data.view(np.int64).reshape(-1, 2).T
    )
    _, ranks, block_counts = np.unique(
        first << 32 | second, return_inverse=True, return_counts=True
    )
    encoded_ranks = (2 * ranks + (block_counts[ranks] > 1)).astype(np.int32)
    return sent.select(["block", "bucket"]).append_column(
        "places", to_binary_array(encoded_ranks, offsets // 16)
    )


def _run_doubling_pass(blocks: DataFrame, sort: DoublingPass) -> DataFrame:
    """Run one doubling pass and return the reranked blocks, or the repeated ranges on the final pass."""

    def rerank(row: pa.Table, bucket_ranks: pa.Table) -> pa.Table:
        block = Block.from_row(row).reranked(sort, bucket_ranks)
        return block.repeats(sort.length) if sort.is_last else block.as_row()

    rank_pairs = blocks.mapInArrow(
        partial(_emit_rank_pairs, sort=sort), "block long, bucket int, pairs binary"
    )
    bucket_ranks = rank_pairs.groupBy("bucket").applyInArrow(
        sort_bucket, "block long, bucket int, places binary"
    )
    cogrouped = blocks.groupBy("block").cogroup(bucket_ranks.groupBy("block"))
    return materialize_and_free_shuffle(
        cogrouped.applyInArrow(rerank, RANGE_SCHEMA if sort.is_last else BLOCK_SCHEMA)
    )


def find_repeated_ranges(passages: DataFrame, length: int) -> DataFrame:
    """Find the byte ranges covered by substrings of ``length`` bytes that occur at least twice in the passages.

    Each passage holds the bytes ``data`` at offset ``start`` of the text (``key``, ``version``). Returns ``start`` and
    ``end`` offsets into those texts. Co-locating similar passages improves performance but does not affect the result.
    """
    ranked = min(INITIAL_RANK_BYTES, length)
    parallelism = passages.sparkSession.sparkContext.defaultParallelism
    blocks = materialize_and_free_shuffle(
        passages.mapInArrow(partial(_build_initial_blocks, ranked=ranked), BLOCK_SCHEMA)
    )
    while num_positions := blocks.selectExpr("sum(positions)").first()[0]:
        doubling_pass = DoublingPass(
            ranked,
            length,
            max(parallelism, math.ceil(num_positions / BUCKET_POSITIONS)),
        )
        result = _run_doubling_pass(blocks.filter("positions > 0"), doubling_pass)
        release(blocks)
        if doubling_pass.is_last:
            return result
        blocks = result
        ranked = ranked + doubling_pass.offset
    release(blocks)
    return materialize_and_free_shuffle(
        passages.sparkSession.createDataFrame([], RANGE_SCHEMA).limit(0)
    )
