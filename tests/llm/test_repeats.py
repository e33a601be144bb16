"""Test suffix-sort repeat detection against a brute-force sliding-window count."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farehouse.llm import prefix_doubling, queries, repeats
from farehouse.llm.arrays import to_binary_array
from farehouse.llm.prefix_doubling import sort_bucket
from farehouse.llm.repeats import find_repeats, remove_repeats
from tests.compare import to_multiset
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def reference_repeated_spans(texts, length):
    """Yield the byte length, repeated spans and remaining bytes of each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + length]
        for data in encoded
        for start in range(len(data) - length + 1)
    )
    for data in encoded:
        span_bounds = []
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                if span_bounds and start <= span_bounds[-1]:
                    span_bounds[-1] = start + length
                else:
                    span_bounds += [start, start + length]
        gap_bounds = [0, *span_bounds, len(data)]
        remaining = b"".join(
            data[start:end] for start, end in zip(gap_bounds[::2], gap_bounds[1::2])
        )
        yield len(data), tuple(zip(span_bounds[::2], span_bounds[1::2])), remaining


def assert_matches_reference(spark, texts, length, ids=None):
    actual = find_repeats(
        with_conflicting_columns(make_documents_df(spark, texts, ids)), length
    ).collect()
    expected = zip(ids or range(len(texts)), reference_repeated_spans(texts, length))
    assert to_multiset(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), row.kept)
        for row in actual
    ) == to_multiset((doc_id, *result) for doc_id, result in expected)


def test_sort_bucket_ranks_pairs_and_flags_ties():
    pairs = to_binary_array(np.array([5, 1, -3, 9, 5, 0, -3, 9]), np.array([0, 4, 8]))
    result = sort_bucket(pa.table({"block": [0, 1], "bucket": [0, 0], "pairs": pairs}))
    ranks = [
        divmod(value, 2)
        for buffer in result["places"].to_pylist()
        for value in np.frombuffer(buffer, np.int32)
    ]
    assert ranks == [(2, False), (0, True), (1, False), (0, True)]


@pytest.mark.parametrize(
    ("length", "alphabet"), [(1, "ab"), (7, "abcd"), (13, "ab"), (37, "aaaaaaab")]
)
def test_find_repeats_with_small_alphabets(spread_spark, monkeypatch, length, alphabet):
    monkeypatch.setattr(prefix_doubling, "BLOCK_POSITIONS", 500)
    monkeypatch.setattr(repeats, "PASSAGE_BYTES", 64)
    rng = random.Random(length)
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 300))) for _ in range(40)]
    assert_matches_reference(spread_spark, [*texts, "aza"], length)


def test_find_repeats_near_length_threshold_and_on_edge_cases(spark):
    passage = generate_text(400, 0).encode("ascii", "ignore").decode()
    unit = generate_text(12, 1)
    spans = [
        (0, 199),
        (0, 199),
        (300, 500),
        (300, 500),
        (600, 900),
        (750, 1100),
        (700, 1000),
    ]
    texts = [
        f"{generate_text(40, n)}{n}{passage[slice(*span)]}{n}{generate_text(40, n + 50)}"
        for n, span in enumerate(spans, 2)
    ]
    texts += [passage[1200:1350], passage[1350:1500], passage[1200:1500]]
    texts += [
        f"{passage[1600:1850]} and again {passage[1600:1850]}",
        unit * 3,
        unit * 9,
        "b" * 200,
        "c" * 201,
    ]
    texts += [
        generate_text(30_000, 20),
        generate_text(30_000, 20).replace("bade", "edit"),
        *EDGE_CASE_TEXTS,
    ]
    duplicate = generate_text(60, 30)
    ids = [*range(len(texts)), 0, 0, None, None]
    assert_matches_reference(
        spark,
        [*texts, duplicate, duplicate, generate_text(60, 31), generate_text(90, 31)],
        200,
        ids,
    )


def test_remove_repeats_preserves_columns_and_utf8_boundaries(spark):
    shared = "0123456789"
    texts = [f"aé{shared}€b", f"cũ{shared}₭d", f"é{shared}ü", "€ stays", None]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts))
    expected = ["ab", "cd", "ü", "€ stays", None]
    assert to_multiset(remove_repeats(docs_df, 8)) == to_multiset(
        (doc_id, text, *CONFLICTING_COLUMNS) for doc_id, text in enumerate(expected)
    )


@pytest.mark.parametrize(
    "texts",
    [[], [generate_text(100, 0), generate_text(100, 1)]],
    ids=["no rows", "no repeats"],
)
def test_find_repeats_with_no_rows_or_no_repeats(spark, texts):
    assert_matches_reference(spark, texts, 200)


def test_sample_corpus_digests_match_reference(spark, data_dir):
    docs = pq.read_table(data_dir / "sf0.001/documents.parquet").to_pydict()
    expected = (
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, (size, spans, remaining) in zip(
            docs["doc_id"], reference_repeated_spans(docs["text"], 200)
        )
    )
    assert to_multiset(
        queries.repeated_passages(spark, str(data_dir / "sf0.001"))
    ) == to_multiset(expected)
