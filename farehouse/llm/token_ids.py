"""Encode text with a ``tokenizers`` vocabulary, packing token ids as little-endian unsigned 32-bit integers."""

import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from farehouse.llm.arrays import (
    to_binary_array,
    block_slices,
    flat_bytes,
    is_ascii_space,
    lengths_to_offsets,
)

ID_TYPE = np.dtype("<u4")
# Each distinct word is encoded once per batch of this size.
WORD_BATCH_BYTES = 32 * 1024**2
WORDS_PER_CALL = 32
# Possible second-to-last UTF-8 bytes of non-ASCII whitespace characters.
WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path to a vocabulary file. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def encode_by_word(
    blocks: Iterable[pa.Array],
    find_word_starts: Callable[[np.ndarray], np.ndarray],
    encode: Callable[[pa.Array], pa.Array],
) -> Iterator[pa.Array]:
    """Yield packed ids for each block of texts, encoding each distinct word once. Tokens must not span words."""
    words, word_offsets_by_block = [], []
    for data, offsets in map(flat_bytes, blocks):
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[find_word_starts(data)] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words.append(to_binary_array(data, boundaries))
        word_offsets_by_block.append(np.searchsorted(boundaries, offsets))
    words = pa.chunked_array(words, pa.binary()).dictionary_encode().combine_chunks()
    distinct_words = words.dictionary.cast(pa.string())
    encoded = [encode(distinct_words[block]) for block in block_slices(distinct_words)]
    encoded = pa.chunked_array(encoded, pa.binary()).combine_chunks()
    block_start = 0
    for word_offsets in word_offsets_by_block:
        ids, byte_offsets = flat_bytes(
            encoded.take(words.indices[block_start : block_start + word_offsets[-1]])
        )
        block_start += word_offsets[-1]
        yield to_binary_array(ids, byte_offsets[word_offsets])


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return offsets where ASCII whitespace follows non-whitespace. The byte-level regex always splits there."""
    is_space = is_ascii_space(data)
    boundaries = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    may_follow_space = (data[boundaries - 1] >= 0x80) & np.isin(
        data[boundaries - 2], WIDE_SPACE_BYTES, kind="table"
    )
    return boundaries[~may_follow_space]


def _token_sizes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, or None if the tokenizer is not plain byte-level BPE."""
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    vocabulary = tokenizer.get_vocab()
    added_tokens = tokenizer.get_added_tokens_decoder()
    if not (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and vocabulary.keys() >= set(pre_tokenizer.alphabet())
        and isinstance(model, models.BPE)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and not any(
            token.lstrip or token.rstrip or re.search(r"\s", token.content)
            for token in added_tokens.values()
        )
    ):
        return None
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    sizes[list(added_tokens)] = [
        len(token.content.encode()) for token in added_tokens.values()
    ]
    return sizes


class TextEncoder:
    """Batch encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, tokenizer_json: str) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_sizes = _token_sizes(self._tokenizer)

    def __call__(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield the packed token ids of the texts in small blocks, preserving input order."""
        for batch in (texts[rows] for rows in block_slices(texts, WORD_BATCH_BYTES)):
            blocks = (batch[rows] for rows in block_slices(batch))
            if self._token_sizes is None:
                yield from map(self._encode, blocks)
            else:
                yield from encode_by_word(blocks, _word_starts, self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode concatenated words to reduce per-call overhead, then split the ids by word using token sizes."""
        data, offsets = flat_bytes(words)
        is_boundary = ~np.isin(offsets, _word_starts(data), kind="table")
        is_boundary[::WORDS_PER_CALL] = True
        ids = flat_bytes(
            self._encode(to_binary_array(data, offsets[is_boundary]).cast(pa.string()))
        )[0].view(ID_TYPE)
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_sizes[ids]), offsets)
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        token_ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
        ]
        lengths = np.fromiter(map(len, token_ids), np.int64)
        return to_binary_array(
            np.fromiter(chain.from_iterable(token_ids), ID_TYPE),
            lengths_to_offsets(lengths),
        )
