"""Test BagMinHash against exact weighted Jaccard similarity, and duplicate classes against a brute-force reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farehouse.llm import queries
from farehouse.llm.bag_minhash import Bags, build_shingle_bags, compute_signatures
from farehouse.llm.hashing import SubstringHasher
from farehouse.llm.near_duplicates import NearDuplicates
from tests.compare import to_multiset
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)


def reference_duplicate_classes(texts, size=5):
    tokenized_texts = [(text or "").lower().encode().split() for text in texts]
    bags = [
        Counter(
            tuple(tokens[i : i + size])
            for i in range(max(len(tokens) - size + 1, bool(tokens)))
        )
        for tokens in tokenized_texts
    ]
    class_ids = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        intersection_size = sum(
            min(bags[left][shingle], bags[right][shingle])
            for shingle in bags[left].keys() & bags[right].keys()
        )
        if intersection_size and 5 * intersection_size >= 4 * (
            bags[left].total() + bags[right].total() - intersection_size
        ):
            min_id, max_id = sorted((class_ids[left], class_ids[right]))
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return class_ids


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1], [2]),
        ([5], [7]),
        ([1000, 1], [700, 300]),
        ([1] * 90 + [0] * 10, [0] * 10 + [1] * 90),
        ([3, 0], [0, 3]),
    ],
)
def test_signatures_estimate_weighted_jaccard_without_bias(one, other):
    weights = np.array([one, other])
    signature_size = 8192
    elements = np.nonzero(weights)[1].astype(np.uint64)
    offsets = np.array([0, np.count_nonzero(one), len(elements)])
    signatures = compute_signatures(
        Bags(elements, weights[weights > 0], offsets), signature_size
    )
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    standard_error = (similarity * (1 - similarity) / signature_size) ** 0.5
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
        similarity, abs=4 * standard_error
    )


def test_signatures_are_independent_of_batching():
    texts = [generate_text(count, count) for count in (1, 7, 300, 30_000)] + [
        "la " * 500
    ]

    def compute_batch_signatures(batch):
        return compute_signatures(
            build_shingle_bags(pa.array(batch), 5, SubstringHasher()), 64
        )

    assert (
        compute_batch_signatures(texts)
        == np.concatenate([compute_batch_signatures([text]) for text in texts])
    ).all()


def test_classes_match_brute_force_reference(spread_spark):
    rng = random.Random(0)
    original = words(200, 1)
    boilerplate = generate_text(80, 2)

    def apply_random_edits(tokens, num_edits):
        positions = rng.sample(range(len(tokens)), num_edits)
        return [
            f"edit{rng.random()}" if position in positions else word
            for position, word in enumerate(tokens)
        ]

    edit_chain = [words(200, 3)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], 3))
    texts = [
        *(" ".join(apply_random_edits(original, rng.randint(1, 6))) for _ in range(60)),
        *map(" ".join, edit_chain),
        *(
            f"{boilerplate} {generate_text(rng.randint(5, 60), seed)}"
            for seed in range(100, 160)
        ),
        *(generate_text(count, 4) for count in (104, 84)),
        *(generate_text(count, 5) for count in (104, 83)),
        *(f"{generate_text(20, 6)} " * copies for copies in (2, 9, 10)),
        generate_text(30_000, 7),
        generate_text(15_000, 7) + generate_text(15_000, 8),
        generate_text(29_000, 7).upper().replace("SS", "ß"),
    ]
    rng.shuffle(texts)
    classes_df = NearDuplicates().classes(make_documents_df(spread_spark, texts))
    assert to_multiset(classes_df, "doc_id", "class_id") == to_multiset(
        enumerate(reference_duplicate_classes(texts))
    )


def test_finds_pairs_missed_by_pivots_in_large_buckets(spark):
    common_words = words(150, 0)
    texts = [
        " ".join(
            [
                *common_words,
                *(f"pair{pair}-{n}" for n in range(20)),
                f"own{pair}-{side}",
            ]
        )
        for pair in range(40)
        for side in "ab"
    ]
    deduplicator = NearDuplicates(shingle_words=1, bands=2, band_size=1)
    expected = reference_duplicate_classes(texts, size=1)
    assert len(set(expected)) == 40
    assert to_multiset(
        deduplicator.classes(make_documents_df(spark, texts)), "doc_id", "class_id"
    ) == to_multiset(enumerate(expected))


def test_handles_nulls_duplicate_ids_and_short_texts(spark):
    first, second, third = (generate_text(50, seed) for seed in range(3))
    rows = [(None, first), (9, first), (9, first), (9, second), (None, third)]
    rows += [(1, None), (2, ""), (3, " \n"), (5, "Hi you"), (4, "hi  YOU")]
    ids, texts = zip(*rows)
    docs_df = with_conflicting_columns(make_documents_df(spark, texts, ids))
    assert to_multiset(
        NearDuplicates().classes(docs_df), "doc_id", "class_id"
    ) == to_multiset(zip(ids, [9, 9, 9, 9, None, 1, 2, 3, 4, 4]))
    assert to_multiset(NearDuplicates().drop(docs_df)) == to_multiset(
        (*rows[index], *CONFLICTING_COLUMNS) for index in (1, 3, 4, 5, 6, 7, 9)
    )


def test_empty_input_returns_no_classes(spark):
    assert NearDuplicates().classes(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_classes_match_reference(spark, data_dir):
    texts = (
        pq.read_table(data_dir / "sf0.001/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    classes_df = queries.near_duplicate_classes(spark, str(data_dir / "sf0.001"))
    assert to_multiset(classes_df, "doc_id", "class_id") == to_multiset(
        enumerate(reference_duplicate_classes(texts))
    )
