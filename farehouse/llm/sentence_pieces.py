"""SentencePiece encoding and decoding for BPE vocabularies with byte fallback.

Each word is first split into characters. A priority queue holds every pair of adjacent symbols that forms a piece.
The highest-scoring pair (leftmost on ties) is merged, and the two new adjacent pairs are added to the queue. The
sentencepiece library provides the vocabulary and normalisation, and each Arrow batch is spot-checked against it.
Ids are packed as little-endian unsigned 32-bit integers.
"""

import heapq
import re
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from farehouse.llm.arrays import (
    to_binary_array,
    block_slices,
    flat_bytes,
    flatten_code_points,
    lengths_to_offsets,
    concat_ranges,
)
from farehouse.llm.frames import column, map_blocks, require_positive, sanitize_text
from farehouse.llm.token_ids import ID_TYPE, encode_by_word

SPACE = "▁"
NO_MERGE = np.iinfo(np.int32).max
REMOVED = -1
# Each distinct word is encoded once per block of text.
TEXT_BLOCK_BYTES = 10 * 1024**2
ID_BLOCK_BYTES = 2 * 1024**2
# Word length buckets for vectorised merging. Longer words are merged individually using a heap.
AGENDA_WIDTHS = (8, 16, 32, 64)


class MergeTable:
    """Maps pairs of pieces to their merged piece and merge rank. Higher-scoring pieces are merged first."""

    def __init__(self, ids: dict[str, int], scores: np.ndarray) -> None:
        self._size = len(scores)
        merges = {
            ids[piece[:split]] * self._size + ids[piece[split:]]: merged_id
            for piece, merged_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        pair_keys = sorted(merges)
        self._pairs = np.array([*pair_keys, self._size**2], np.int64)
        self._merged = np.array([*map(merges.get, pair_keys), 0], np.int64)
        self._turns = np.unique(-scores, return_inverse=True)[1].astype(np.int32)[
            self._merged
        ]

    def _look_up(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pair_keys = left * self._size + right
        indices = np.searchsorted(self._pairs, pair_keys)
        return (
            np.where(self._pairs[indices] == pair_keys, self._turns[indices], NO_MERGE),
            self._merged[indices],
        )

    def merge_many(self, symbols: np.ndarray) -> None:
        """Apply BPE merges in place, vectorised across rows. Each row must start and end with an unmergeable id."""
        width = symbols.shape[1]
        symbols = symbols.reshape(-1)
        ranks, merged_ids = self._look_up(symbols, np.roll(symbols, -1))
        prev_pos = np.arange(len(symbols)) - 1
        next_pos = np.arange(len(symbols)) + 1
        active_rows = np.arange(len(symbols) // width)
        while len(active_rows):
            left = active_rows * width + ranks.reshape(-1, width).take(
                active_rows, axis=0
            ).argmin(axis=1)
            has_merge = ranks[left] != NO_MERGE
            active_rows = active_rows[has_merge]
            left = left[has_merge]
            right, previous = next_pos[left], prev_pos[left]
            following = next_pos[right]
            symbols[left], symbols[right], ranks[right] = (
                merged_ids[left],
                REMOVED,
                NO_MERGE,
            )
            next_pos[left], prev_pos[following] = following, left
            ranks[previous], merged_ids[previous] = self._look_up(
                symbols[previous], symbols[left]
            )
            ranks[left], merged_ids[left] = self._look_up(
                symbols[left], symbols[following]
            )

    def merger(self) -> Callable[[list[int]], list[int]]:
        """Return a function that applies BPE merges to a single word of any length using a heap."""
        vocab_size = self._size
        merges = dict(
            zip(self._pairs.tolist(), zip(self._turns.tolist(), self._merged.tolist()))
        )

        def merge(symbols: list[int]) -> list[int]:
            end, heap = len(symbols), []
            prev_pos = list(range(-1, end))
            next_pos = list(range(1, end + 1))

            def push_candidate(left: int, right: int) -> None:
                if (
                    left >= 0
                    and right < end
                    and (
                        rule := merges.get(symbols[left] * vocab_size + symbols[right])
                    )
                ):
                    heapq.heappush(
                        heap,
                        (rule[0], left, right, symbols[left], symbols[right], rule[1]),
                    )

            for left in range(end - 1):
                push_candidate(left, left + 1)
            while heap:
                _, left, right, left_symbol, right_symbol, merged_id = heapq.heappop(
                    heap
                )
                if symbols[left] == left_symbol and symbols[right] == right_symbol:
                    symbols[left], symbols[right] = merged_id, REMOVED
                    next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                    push_candidate(prev_pos[left], left)
                    push_candidate(left, next_pos[left])
            return symbols

        return merge


class PieceCodec:
    """SentencePiece encoder and decoder for Arrow arrays without nulls.

    Every ``check_every``-th row of a batch, starting with the first, is validated against the sentencepiece
    library, and a mismatch raises ``ValueError``. Set it to 1 to validate every row.
    """

    def __init__(self, model_path: str, check_every: int = 64) -> None:
        require_positive(check_every=check_every)
        self._check_every = check_every
        self._library = processor = SentencePieceProcessor(
            model_proto=Path(model_path).read_bytes()
        )
        all_ids = list(range(processor.get_piece_size()))
        pieces = processor.id_to_piece(all_ids)
        self._unknown = processor.unk_id()
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if (
            self._unknown in self._byte_ids
            or min(processor.bos_id(), processor.eos_id()) < 0
        ):
            raise ValueError(
                f"{model_path} lacks byte fallback, a begin id or an end id"
            )
        special_token_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
        )
        ids = {
            pieces[index]: index
            for index in all_ids
            if not any(check(index) for check in special_token_checks)
        }
        self._merges = MergeTable(ids, np.array(processor.get_score(all_ids)))
        characters = sorted(piece for piece in ids if len(piece) == 1)
        self._characters = np.array([*map(ord, characters), 0x110000], np.uint32)
        self._character_ids = np.array(
            [*map(ids.get, characters), self._unknown], np.int64
        )
        self._splits_at_spaces = not any(SPACE in piece.lstrip(SPACE) for piece in ids)
        # Decode table: the first half holds each id's surface form, the second half its form at the start of a text.
        piece_surfaces = {
            index: piece.replace(SPACE, " ").encode() for piece, index in ids.items()
        }
        special_surfaces = {
            index: bytes([byte]) for byte, index in enumerate(self._byte_ids.tolist())
        }
        special_surfaces[self._unknown] = processor.decode([self._unknown]).encode()
        prefix = b" " if processor.normalize("a") != "a" else b""
        leading_surfaces = {
            index: text.removeprefix(prefix) for index, text in piece_surfaces.items()
        }
        surface_maps = (
            piece_surfaces | special_surfaces,
            leading_surfaces | special_surfaces,
        )
        self._surfaces = pa.array(
            [surfaces.get(index, b"") for surfaces in surface_maps for index in all_ids]
        )
        self._is_control = np.array(processor.is_control(all_ids))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids, including BOS and EOS."""
        blocks = (
            pa.array(map(self._library.normalize, texts[rows].to_pylist()))
            for rows in block_slices(texts)
        )
        encoded = encode_by_word(
            blocks,
            self._word_starts,
            partial(self._encode_words, self._merges.merger()),
        )
        data, offsets = flat_bytes(pa.concat_arrays(list(encoded)))
        offsets //= ID_TYPE.itemsize
        bos_eos_ids = np.tile(
            [self._library.bos_id(), self._library.eos_id()], len(texts)
        )
        ids = np.insert(data.view(ID_TYPE), np.repeat(offsets, 2)[1:-1], bos_eos_ids)
        encoded = to_binary_array(ids, offsets + 2 * np.arange(len(offsets)))
        for row in range(0, len(texts), self._check_every):
            expected = self._library.encode(
                text := texts[row].as_py(), add_bos=True, add_eos=True
            )
            if encoded[row].as_py() != np.array(expected, ID_TYPE).tobytes():
                raise ValueError(
                    f"the sentencepiece library gives other ids for the text that starts {text[:80]!r}"
                )
        return encoded

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return the start offset of each run of space markers, or no offsets if any piece spans such a boundary."""
        marker = SPACE.encode()
        positions = np.flatnonzero((data == marker[0]) & self._splits_at_spaces)
        positions = positions[
            (data[positions + 1] == marker[1]) & (data[positions + 2] == marker[2])
        ]
        return positions[np.diff(positions, prepend=-1 - len(marker)) != len(marker)]

    def _encode_words(
        self, merge_word: Callable[[list[int]], list[int]], words: pa.Array
    ) -> pa.Array:
        code_points, offsets = flatten_code_points(words)
        char_indices = np.searchsorted(self._characters, code_points)
        symbols = np.where(
            self._characters[char_indices] == code_points,
            self._character_ids[char_indices],
            self._unknown,
        )
        lengths = np.diff(offsets)
        length_buckets = np.searchsorted(AGENDA_WIDTHS, lengths)
        for bucket, width in enumerate(AGENDA_WIDTHS):
            word_indices = np.flatnonzero(length_buckets == bucket)
            padded = np.full((len(word_indices), width + 2), self._unknown)
            source = concat_ranges(offsets[word_indices], lengths[word_indices])
            target = concat_ranges(
                np.arange(1, padded.size, width + 2), lengths[word_indices]
            )
            padded.reshape(-1)[target] = symbols[source]
            self._merges.merge_many(padded)
            symbols[source] = padded.reshape(-1)[target]
        for word_index in np.flatnonzero(length_buckets == len(AGENDA_WIDTHS)):
            span = slice(offsets[word_index], offsets[word_index + 1])
            symbols[span] = merge_word(symbols[span].tolist())
        # Byte fallback: encode out-of-vocabulary characters as one piece per UTF-8 byte.
        unknown_code_points = code_points[symbols == self._unknown]
        token_counts = (symbols != REMOVED).astype(np.int64)
        token_counts[symbols == self._unknown] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_code_points, "right"
        )
        ids = np.repeat(symbols, token_counts).astype(ID_TYPE)
        fallback_bytes = unknown_code_points.tobytes().decode("utf-32-le").encode()
        ids[ids == self._unknown] = self._byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return to_binary_array(ids, lengths_to_offsets(token_counts)[offsets])

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode packed token ids to text. Control ids are skipped, and each invalid UTF-8 byte becomes U+FFFD."""
        data, offsets = flat_bytes(packed_ids)
        ids = data.view(ID_TYPE).astype(np.int64)
        offsets = offsets // ID_TYPE.itemsize
        non_control_positions = np.append(
            np.flatnonzero(~self._is_control[ids]), len(ids)
        )
        first_positions = non_control_positions[
            np.searchsorted(non_control_positions, offsets[:-1])
        ]
        ids[first_positions[first_positions < offsets[1:]]] += len(self._is_control)
        data, byte_offsets = flat_bytes(self._surfaces.take(ids))
        decoded = to_binary_array(data, byte_offsets[offsets])
        try:
            decoded = decoded.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                row.decode(errors="surrogateescape") for row in decoded.to_pylist()
            )
            decoded = pa.array(
                [re.sub("[\udc80-\udcff]", "\ufffd", text) for text in escaped],
                pa.string(),
            )
        for row in range(0, len(packed_ids), self._check_every):
            expected = self._library.decode(
                np.frombuffer(packed_ids[row].as_py(), ID_TYPE).tolist()
            )
            if decoded[row].as_py() != expected:
                raise ValueError(
                    f"the sentencepiece library decodes another text, which starts {expected[:80]!r}"
                )
        return decoded


def encode(codec: PieceCodec, text: Column | str) -> Column:
    """Encode text as packed token ids without truncation. Null is treated as empty and yields only BOS and EOS."""
    return map_blocks(
        sanitize_text(text), lambda: codec.encode, "binary", TEXT_BLOCK_BYTES
    )


def decode(codec: PieceCodec, ids: Column | str) -> Column:
    """Decode packed token ids to text. Null decodes to an empty string."""
    return map_blocks(
        F.coalesce(column(ids), F.lit(b"")),
        lambda: codec.decode,
        "string",
        ID_BLOCK_BYTES,
    )


def round_trip(codec: PieceCodec, text: Column | str) -> Column:
    """Encode and decode in one pass, returning a struct of the ``ids`` from ``encode`` and the ``decoded`` text."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        decoded = pa.concat_arrays(
            [codec.decode(ids[block]) for block in block_slices(ids, ID_BLOCK_BYTES)]
        )
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    return map_blocks(
        sanitize_text(text),
        lambda: encode_and_decode,
        "ids binary, decoded string",
        TEXT_BLOCK_BYTES,
    )
