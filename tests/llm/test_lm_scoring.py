"""Test distributed trie scoring against a sequential PPM reference implementation."""

import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from farehouse.llm import lm_scoring, queries, queries_sql
from farehouse.llm.lm_scoring import score_texts
from farehouse.llm.ppm import compute_log_probabilities
from tests.compare import assert_tables_equal, run_sql
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def get_context_symbol_pairs(text, order):
    symbols = ["start"] * order + [*(text or "").encode().lower(), "end"]
    return [
        (tuple(symbols[index - order : index]), symbols[index])
        for index in range(order, len(symbols))
    ]


def reference_ppm_scorer(training_texts, order):
    counts_by_context = defaultdict(Counter)
    for context, symbol in (
        pair
        for text in training_texts
        for pair in get_context_symbol_pairs(text, order)
    ):
        for backoff in range(order + 1):
            counts_by_context[context[backoff:]][symbol] += 1

    def compute_probability(context, symbol):
        escape_probability, excluded = 1.0, set()
        for backoff in range(order + 1):
            counts = {
                candidate: count
                for candidate, count in counts_by_context[context[backoff:]].items()
                if candidate not in excluded
            }
            if symbol in counts:
                return (
                    escape_probability * (counts[symbol] - 0.5) / sum(counts.values())
                )
            if counts:
                escape_probability *= len(counts) / 2 / sum(counts.values())
                excluded |= counts.keys()
        return escape_probability / (255 - len(excluded))

    return lambda text: sum(
        math.log10(compute_probability(*pair))
        for pair in get_context_symbol_pairs(text, order)
    )


@pytest.mark.parametrize("order", [0, 3, 6])
def test_scores_match_reference_ppm(spread_spark, order):
    training_texts = [
        *(generate_text(80, seed) for seed in range(20)),
        generate_text(80, 0),
        None,
        "A b",
    ]
    held_out_texts = [generate_text(5000, 99), *EDGE_CASE_TEXTS]
    ids = [*[0] * len(training_texts), *range(1, len(held_out_texts)), None]
    docs_df = with_conflicting_columns(
        make_documents_df(spread_spark, training_texts + held_out_texts, ids)
    )
    scored_rows = score_texts(
        docs_df, F.col("doc_id") == 0, order=order, block_bytes=3000
    ).collect()
    reference_scorer = reference_ppm_scorer(training_texts, order)
    assert sorted(row.score for row in scored_rows if row.is_training) == pytest.approx(
        sorted(map(reference_scorer, training_texts))
    )
    expected = dict(
        zip(ids[len(training_texts) :], map(reference_scorer, held_out_texts))
    )
    assert {
        row.doc_id: row.score for row in scored_rows if not row.is_training
    } == pytest.approx(expected)


def test_duplicate_rows_are_counted_without_increasing_block_size(
    spread_spark, monkeypatch
):
    original_events = lm_scoring._events

    def events_with_size_check(texts, order):
        if len(texts) > 30:
            raise ValueError(f"a block holds {len(texts)} rows")
        return original_events(texts, order)

    monkeypatch.setattr(lm_scoring, "_events", events_with_size_check)
    rows = [
        *((n, generate_text(20, n)) for n in range(20)),
        *[(2, generate_text(20, 2)), (3, generate_text(20, 3)), (None, None)] * 300,
    ]
    ids, texts = zip(*rows)
    scored_rows = score_texts(
        make_documents_df(spread_spark, texts, ids), F.col("doc_id") % 2 == 0, order=2
    ).collect()
    training_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id % 2 == 0
    ]
    reference_scorer = reference_ppm_scorer(training_texts, 2)
    expected = {doc_id: reference_scorer(text) for doc_id, text in set(rows)}
    assert Counter(row.doc_id for row in scored_rows) == Counter(ids)
    assert [row.score for row in scored_rows] == pytest.approx(
        [expected[row.doc_id] for row in scored_rows]
    )
    assert {row.train_tokens for row in scored_rows} == {21 * len(training_texts)}


def test_symbol_probabilities_sum_to_one_per_context(spark):
    text = b"abracadabra cadabra"
    contexts = [b"ab", b"ra", b"xa", b"xy"]
    counts = Counter(
        {context + bytes([symbol]): 0 for context in contexts for symbol in range(255)}
    )
    counts.update(text[start : start + 3] for start in range(len(text) - 2))
    ngrams_df = spark.createDataFrame(
        [(int.from_bytes(b"\x01" + ngram), count) for ngram, count in counts.items()],
        "gram long, count long",
    )
    totals = Counter()
    for ngram, log_probability in compute_log_probabilities(ngrams_df, 2).collect():
        totals[ngram.to_bytes(4)[1:3]] += 10**log_probability
    assert [totals[context] for context in contexts] == pytest.approx(
        [1] * len(contexts)
    )


def test_handles_empty_training_set_and_empty_input(spark):
    [row] = score_texts(make_documents_df(spark, ["two words"]), F.lit(False)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert row.bits_per_byte == pytest.approx(math.log2(255))
    assert score_texts(make_documents_df(spark, []), F.lit(True)).collect() == []


def test_sample_corpus_matches_unigram_baseline_and_compresses(spark, data_dir):
    scored_df = queries.language_model_scores(spark, str(data_dir / "sf0.01"))
    folds = ", ".join(
        f"({row.doc_id}, {zlib.crc32(b'%d' % row.doc_id) % 5 == 1})"
        for row in scored_df.collect()
    )
    statement = f"WITH folds(doc_id, held_out) AS (VALUES {folds}) FROM ({queries_sql.UNIGRAM_SCORES})"
    assert_tables_equal(
        scored_df.drop("score", "bits_per_byte"),
        run_sql(data_dir / "sf0.01", statement),
    )
    assert scored_df.filter("held_out").agg(F.median("bits_per_byte")).first()[0] < 2.6
