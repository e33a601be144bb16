"""Test document chunks against the tokenizers library, and packing plans against sequential bin packing."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farehouse.llm import queries
from farehouse.llm.packing import (
    PackingPlan,
    assemble_sequences,
    chunk_documents,
    pack_pieces,
)
from farehouse.llm.token_ids import TextEncoder, vocabulary_path
from tests.compare import to_multiset
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000a1.é’ß'",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path():
    return vocabulary_path(queries.BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def reference_padding(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    padding = []
    while large_lengths:
        free_space = capacity - large_lengths.pop()
        if paired_length := max(
            (length for length in large_lengths if length <= free_space), default=0
        ):
            large_lengths.remove(paired_length)
        padding.append(free_space - paired_length)
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if best_fit := min(
            (free_space for free_space in padding if free_space >= length), default=0
        ):
            padding.remove(best_fit)
        padding.append((best_fit or capacity) - length)
    return sorted(padding)


def compute_padding(rows, capacity):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for chunks in map(sorted, sequences.values()):
        assert [offset for offset, _ in chunks] == [
            0,
            *accumulate(length for _, length in chunks),
        ][:-1]
    return sorted(
        capacity - sum(length for _, length in chunks) for chunks in sequences.values()
    )


@pytest.mark.parametrize("name", [queries.BYTE_VOCABULARY, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer_json = Path(vocabulary_path(name)).read_text()
    encode = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), min_size=1
        )
    )
    def check(texts):
        expected = [
            pack_token_ids(tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts
        ]
        assert [
            ids for block in encode(pa.array(texts)) for ids in block.to_pylist()
        ] == expected

    check()


@pytest.mark.parametrize("seed", range(40))
def test_plan_sequence_count_matches_reference(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 2, 9, 30, 100])
    lengths = rng.choices(range(1, rng.randint(1, capacity) + 1), k=rng.randint(0, 300))
    padding = reference_padding(lengths, capacity)
    assert PackingPlan(Counter(lengths), capacity).sequences == len(padding)


def test_plan_size_is_bounded_for_large_corpus():
    plan = PackingPlan({length: 10**9 // length for length in range(1, 2049)}, 2048)
    assert len(plan.placements) < 50_000


def test_chunks_are_packed_according_to_plan(spread_spark):
    lengths = [*random.Random(0).choices(range(1, 61), k=400), *[7] * 300]
    chunks_df = spread_spark.createDataFrame(zip(lengths), "length int")
    chunks_df = with_conflicting_columns(chunks_df).withColumn("offset", F.lit("old"))
    rows = pack_pieces(chunks_df, 60).collect()
    assert compute_padding(rows, 60) == reference_padding(lengths, 60)
    assert {row["a.b"] for row in rows} == {"a.b"}


def test_edge_case_documents_round_trip_through_packing(spark, path, ids_of):
    texts = [*EDGE_CASE_TEXTS, generate_text(3000, 1), " a" * 15, " a" * 16, " a" * 31]
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [*texts, "twice", "twice"], [*range(len(texts)), None, None]
        )
    )
    chunks_by_doc = defaultdict(list)
    for sequence in assemble_sequences(
        pack_pieces(chunk_documents(docs_df, path, 16), 16)
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sequence.length <= 16
        for chunk in sequence.pieces:
            chunks_by_doc[chunk.doc_id].append(
                (chunk.piece, ids[chunk.offset : chunk.offset + chunk.length])
            )
    assert chunks_by_doc.pop(None) == [(0, ids_of("twice"))] * 2
    assert {
        doc_id: sum((ids for _, ids in sorted(chunks)), [])
        for doc_id, chunks in chunks_by_doc.items()
    } == dict(enumerate(map(ids_of, texts)))
    assert {
        len(ids)
        for chunks in chunks_by_doc.values()
        for chunk_index, ids in chunks
        if chunk_index
    } == {16}


def test_sample_corpus_is_packed_with_low_padding(spark, data_dir, ids_of):
    rows = queries.packed_sequences(spark, str(data_dir / "sf0.01")).collect()
    expected = []
    for doc in pq.read_table(data_dir / "sf0.01/documents.parquet").to_pylist():
        ids = ids_of(doc["text"])
        for chunk_index, end in enumerate(
            range((len(ids) - 1) % 2048 + 1, len(ids) + 1, 2048)
        ):
            start = max(end - 2048, 0)
            expected.append(
                (
                    doc["doc_id"],
                    chunk_index,
                    start,
                    end - start,
                    zlib.crc32(pack_token_ids(ids[start:end])),
                )
            )
    assert to_multiset(row[:5] for row in rows) == to_multiset(expected)
    padding = compute_padding(rows, 2048)
    assert padding[0] >= 0 and sum(padding) < 0.01 * 2048 * len(padding)


def test_handles_empty_input_and_rejects_invalid_lengths(spark, path):
    assert (
        pack_pieces(
            chunk_documents(make_documents_df(spark, []), path, 16), 16
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(spark.createDataFrame(zip([None, 0, 5, 17]), "length int"), 16)
