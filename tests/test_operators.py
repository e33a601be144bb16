"""Tests for deduplication, upserts, skewed joins and distributed ordering."""

import math
import random
from fractions import Fraction
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farehouse.operators.dedupe import latest_per_key
from farehouse.operators.joins import (
    find_hot_keys,
    lookup_join,
    rows_missing_from,
    salted_join,
)
from farehouse.operators.ordering import (
    with_row_number,
    with_running_total,
    with_quantiles,
)
from farehouse.operators.upsert import stored_is_greater, upsert
from farehouse.sources.scratch import create_local_df
from tests.compare import to_multiset

nullable_small_ints = st.none() | st.integers(0, 3)
versions = st.lists(
    st.tuples(nullable_small_ints, nullable_small_ints, nullable_small_ints),
    min_size=6,
    max_size=20,
)


def table(spark, rows):
    return create_local_df(spark, rows, {"key": "int", "day": "int", "amount": "int"})


def reference_latest_per_key(rows):
    sorted_rows = sorted(
        rows,
        key=lambda row: [math.inf if value is None else value for value in row[1:]],
    )
    return {row[0]: row for row in sorted_rows}


@given(versions)
def test_latest_per_key_keeps_max_row_with_nulls_ranked_highest(spark, rows):
    assert to_multiset(
        latest_per_key(table(spark, rows), ["key"], ["day", "amount"])
    ) == to_multiset(reference_latest_per_key(rows).values())


@given(versions, versions)
def test_upsert_is_idempotent_for_non_null_keys(spark, old_rows, new_rows):
    stored = reference_latest_per_key(old_rows)
    incoming = reference_latest_per_key(new_rows)
    first_run_df = upsert(
        table(spark, stored.values()), table(spark, incoming.values()), ["key"]
    ).drop("outcome")
    second_run_df = upsert(first_run_df, table(spark, incoming.values()), ["key"]).drop(
        "outcome"
    )
    expected = to_multiset(
        row for key, row in (stored | incoming).items() if key is not None
    )
    assert (
        to_multiset(first_run_df.dropna(subset="key"))
        == to_multiset(second_run_df.dropna(subset="key"))
        == expected
    )


def test_upsert_replaces_whole_rows_and_never_matches_null_keys(spark):
    stored_df = table(spark, [(1, 5, 5), (2, 5, 5), (None, 5, 5), (None, 5, 5)])
    incoming_df = table(spark, [(1, 4, None), (3, 4, 4), (None, 4, 4)]).select(
        "amount", "key", "day"
    )
    assert to_multiset(upsert(stored_df, incoming_df, ["key"])) == {
        (1, 4, None, "replaced"): 1,
        (2, 5, 5, "untouched"): 1,
        (3, 4, 4, "inserted"): 1,
        (None, 4, 4, "inserted"): 1,
        (None, 5, 5, "untouched"): 2,
    }


def test_conditional_upsert_rejects_only_stale_rows(spark):
    stored_df = table(
        spark, [(1, 5, 0), (2, 5, 0), (3, None, 0), (4, 5, 0), (5, None, 0)]
    )
    incoming_df = table(
        spark, [(1, 4, 1), (2, 5, 1), (3, 9, 1), (4, None, 1), (5, None, 1)]
    )
    assert to_multiset(
        upsert(stored_df, incoming_df, ["key"], stored_is_greater(["day"])),
        "key",
        "amount",
        "outcome",
    ) == to_multiset(
        [
            (1, 0, "refused"),
            (2, 1, "replaced"),
            (3, 0, "refused"),
            (4, 1, "replaced"),
            (5, 1, "replaced"),
        ]
    )


@pytest.fixture
def skewed(spread_spark):
    """Return a skewed DataFrame (1/3 exact duplicates with key 0, 1/3 null keys) and a lookup with duplicate keys."""
    df = spread_spark.range(0, 90_000, 1, 24).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    return df, spread_spark.range(2000).selectExpr("id div 2 AS key", "id AS label")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    df, lookup_df = skewed
    assert len(find_hot_keys(df, ["key"])) == 2
    salted_df = lookup_join(df, lookup_df, ["key"], how)
    unsalted_df = df.join(lookup_df, "key", how)
    assert (
        salted_df.exceptAll(unsalted_df).isEmpty()
        and salted_df.count() == unsalted_df.count()
    )


def test_salting_distributes_hot_and_null_keys_across_partitions(skewed):
    joined_df = lookup_join(*skewed, ["key"]).withColumn("task", F.spark_partition_id())
    distributed_keys_df = (
        joined_df.groupBy("key")
        .agg(F.count_distinct("task").alias("tasks"))
        .filter("tasks > 2")
    )
    assert to_multiset(distributed_keys_df, "key") == to_multiset([(0,), (None,)])


def test_salted_join_rejects_full_join_and_mismatched_key_types(skewed):
    df, lookup_df = skewed
    with pytest.raises(ValueError, match="unmatched lookup rows"):
        salted_join(df, lookup_df, ["key"], "full", {})
    with pytest.raises(ValueError, match="same type"):
        salted_join(
            df,
            lookup_df.selectExpr("int(key) AS key"),
            ["key"],
            "left",
            find_hot_keys(df, ["key"]),
        )


def test_rows_missing_from_deduplicates_and_uses_null_safe_equality(spark):
    df = table(spark, [(1, None, 0), (2, None, 0), (2, None, 0)]).drop("amount")
    assert to_multiset(
        rows_missing_from(df, table(spark, [(1, None, 7), (3, 3, 7)]))
    ) == to_multiset([(2, None)])


def test_row_numbers_are_consecutive_across_partitions(spread_spark):
    names = [None, "", "～", "\U0001f695", *(f"n{n}" for n in range(500))]
    df = create_local_df(spread_spark, zip(names), {"name": "string"})
    expected = [None, *sorted(names[1:], reverse=True)]
    assert to_multiset(
        with_row_number(df, [F.desc_nulls_first("name")], "id", after=10)
    ) == to_multiset(enumerate(expected, 11))


def test_running_totals_accumulate_across_partitions(spread_spark):
    totals_df = with_running_total(
        spread_spark.range(300).selectExpr("id", "id % 7 AS weight"),
        ["id"],
        "weight",
        "total",
    )
    assert to_multiset(totals_df, "id", "total") == to_multiset(
        enumerate(accumulate(n % 7 for n in range(300)))
    )


def test_quantiles_are_exact_for_groups_of_any_size(spread_spark):
    randrange = random.Random(0).randrange
    groups = {
        key: [randrange(-50, 50) for _ in range(size)]
        for key, size in {None: 400, 1: 1, 2: 2, 3: 4, 4: 37}.items()
    }
    df = table(
        spread_spark,
        [
            (key, 0, amount)
            for key, amounts in groups.items()
            for amount in [*amounts, None]
        ],
    )
    quantiles = {"low": Fraction(1, 4), "high": Fraction(9, 10)}
    assert to_multiset(
        with_quantiles(df, ["key"], "amount", quantiles), "key", *quantiles
    ) == {
        (
            key,
            *(
                sorted(amounts)[math.ceil(q * len(amounts)) - 1]
                for q in quantiles.values()
            ),
        ): len(amounts)
        for key, amounts in groups.items()
    }
