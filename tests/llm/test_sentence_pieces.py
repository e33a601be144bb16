"""Test the BPE merge implementation against the sentencepiece library."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from farehouse.llm import queries
from farehouse.llm.sentence_pieces import MergeTable, PieceCodec, decode, encode
from farehouse.llm.token_ids import vocabulary_path
from tests.compare import to_multiset
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
    words,
)


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(vocabulary_path(queries.PIECE_VOCABULARY))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=vocabulary_path(queries.PIECE_VOCABULARY), add_bos=True, add_eos=True
    )


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def assert_matches_library(codec, library, texts):
    encoded = codec.encode(pa.array(texts))
    assert encoded.to_pylist() == [packed(library.encode(text)) for text in texts]
    assert codec.decode(encoded).to_pylist() == [
        library.decode(library.encode(text)) for text in texts
    ]


@settings(max_examples=40)
@given(
    texts=st.lists(
        st.text() | st.text(" ▁aeinst=-\n", max_size=200), min_size=1, max_size=30
    )
)
def test_codec_matches_library_on_arbitrary_text(codec, library, texts):
    assert_matches_library(codec, library, texts)


def test_codec_matches_library_on_single_and_concatenated_pieces(codec, library):
    rng = random.Random(0)
    pieces = library.id_to_piece(list(range(259, 32000)))
    concatenated = [
        "".join(rng.choices(pieces, k=count)).replace("▁", "")
        for count in range(1, 60)
        for _ in range(20)
    ]
    assert_matches_library(codec, library, [*pieces, *concatenated])


def test_decode_matches_library_on_non_canonical_id_sequences(codec, library):
    sequences = [
        [],
        [2, 1],
        [0, 264],
        [1, 35, 264, 2, 1, 264],
        [200, 200, 231, 133],
        [28705, 28705, 264],
        [198],
        [172],
    ]
    assert codec.decode(pa.array(map(packed, sequences))).to_pylist() == [
        library.decode(ids) for ids in sequences
    ]


def test_encode_raises_on_library_mismatch(codec, monkeypatch):
    monkeypatch.setattr(MergeTable, "merge_many", lambda table, symbols: None)
    with pytest.raises(ValueError, match="other ids"):
        codec.encode(pa.array(["unmerged words"]))


def test_round_trip_handles_edge_cases(spark, codec, library):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "".join(words(20_000, 0))]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts)).withColumn(
        "ids", encode(codec, "text")
    )
    expected = [
        (text, packed(ids := library.encode(text or "")), library.decode(ids))
        for text in texts
    ]
    assert to_multiset(
        docs_df.select("text", "ids", decode(codec, "ids"))
    ) == to_multiset(expected)
    assert make_documents_df(spark, []).select(encode(codec, "text")).collect() == []
    # The input is deliberately invalid UTF-8.
    invalid_df = spark.range(1).select(
        encode(codec, F.lit(b"a\xff").cast("string")),
        decode(codec, F.lit(None).cast("binary")),
    )
    assert to_multiset(invalid_df) == to_multiset(
        [(packed(library.encode("a\ufffd")), "")]
    )


def test_sample_corpus_digests_match_library(spark, data_dir, library):
    expected = []
    for doc in pq.read_table(data_dir / "sf0.01/documents.parquet").to_pylist():
        ids = library.encode(doc["text"] or "")
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (packed(ids), library.decode(ids).encode())
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    assert to_multiset(
        queries.piece_round_trips(spark, str(data_dir / "sf0.01"))
    ) == to_multiset(expected)
