"""Test extendible hashing against a recursive bucket-splitting reference implementation."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from farehouse.llm.sharding import ShardDirectory, shard_rows, write_shards
from tests.compare import to_multiset
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    with_conflicting_columns,
)

LIMIT = 1000


def size():
    return F.octet_length("text")


def reference_split(entries, prefix=1, depth=0):
    if sum(length for *_, length in entries) <= LIMIT or len(entries) == 1:
        return {doc_id: (prefix, depth) for doc_id, *_ in entries}
    assignments = {}
    for bit in (0, 1):
        child_entries = [
            entry for entry in entries if entry[1] >> (63 - depth) & 1 == bit
        ]
        assignments |= reference_split(child_entries, 2 * prefix + bit, depth + 1)
    return assignments


def test_only_oversized_buckets_are_split(spread_spark):
    rng = random.Random(0)
    docs_df = make_documents_df(
        spread_spark, ["x" * rng.choice([0, 5, 20, 40, 90, 700]) for _ in range(600)]
    )
    directory = ShardDirectory.build(docs_df, "doc_id", size(), LIMIT)
    assert len(directory.levels) > 1
    expected = reference_split(
        docs_df.select("doc_id", F.xxhash64("doc_id"), size()).collect()
    )
    actual = to_multiset(
        directory.assign(docs_df, "doc_id"),
        "doc_id",
        "shard",
        "shard_depth",
        "shard_page",
    )
    assert actual == to_multiset(
        (doc_id, *bucket, 0) for doc_id, bucket in expected.items()
    )


def test_skewed_key_overflows_into_pages_and_oversized_row_gets_own_page(
    spark, tmp_path
):
    ids = [7] * 40 + [None] * 30 + [1, 2, 3]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, ["é" * 50] * 70 + ["x" * 5000, None, ""], ids)
    )
    sharded_df = shard_rows(
        docs_df.withColumn("SHARD", F.lit("old")), "doc_id", size(), LIMIT
    )
    assert sharded_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "shard",
        "shard_depth",
        "shard_page",
    ]
    sizes_by_page = defaultdict(list)
    for row in (rows := sharded_df.collect()):
        sizes_by_page[row.shard, row.shard_page].append(len((row.text or "").encode()))
    assert Counter(row.doc_id for row in rows) == Counter(ids)
    assert [sizes for sizes in sizes_by_page.values() if sum(sizes) > LIMIT] == [[5000]]
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert len(list(tmp_path.glob("shards/shard=*/shard_page=*/*.parquet"))) == len(
        sizes_by_page
    )


def test_shard_rows_handles_empty_input_and_rejects_zero_max_bytes(spark):
    assert (
        shard_rows(make_documents_df(spark, []), "doc_id", size(), LIMIT).collect()
        == []
    )
    with pytest.raises(ValueError, match="max_bytes"):
        shard_rows(make_documents_df(spark, []), "doc_id", size(), 0)
