"""Skew-resistant joins between a large table and a lookup table, using broadcasting or key salting."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.sql import quote_identifiers
from farehouse.operators.sizes import (
    fits_broadcast,
    is_small_batch,
    is_estimated_broadcastable,
)

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 100

# The hot key threshold and the salt bucket size, both as fractions of an average shuffle partition.
# Buckets are small because several may hash to one task, and hot keys also tend to have the most lookup rows.
HOT_KEY_SHARE = 1 / 4
SALT_BUCKET_SHARE = 1 / 16

HotKeys = Mapping[int, int]


def _validate_join_type(how: str) -> None:
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat unmatched lookup rows")


def _key_hash(on: Sequence[str]) -> str:
    return f"xxhash64({quote_identifiers(on)})"


def find_hot_keys(rows: DataFrame, on: Sequence[str]) -> HotKeys:
    """Map the hash of each key that would overload a shuffle partition to its number of salt buckets.

    Null counts as a key. Sampling affects only how the work is distributed, never the join result.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_df = rows.selectExpr(f"{_key_hash(on)} AS key").sample(
        SAMPLE_FRACTION, seed=0
    )
    # The maximum possible number of hot keys, plus one row for the rollup's grand total.
    max_rows = int(num_partitions / HOT_KEY_SHARE) + 1
    top_key_counts = dict(
        sample_df.rollup("key")
        .count()
        .orderBy(F.desc("count"))
        .limit(max_rows)
        .collect()
    )
    partition_size = top_key_counts.pop(None, 0) / num_partitions
    threshold = max(partition_size * HOT_KEY_SHARE, MIN_SAMPLED_ROWS)
    bucket_size = partition_size * SALT_BUCKET_SHARE
    return {
        key: math.ceil(count / bucket_size)
        for key, count in top_key_counts.items()
        if count > threshold
    }


def salted_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, hot_keys: HotKeys
) -> DataFrame:
    """Perform an equi-join that splits each hot key into salt buckets and replicates its lookup rows to each.

    The salt is derived from the input partition id, so exact duplicates are distributed too, and a
    retried task assigns the same salts as the failed attempt.
    """
    _validate_join_type(how)
    if not hot_keys:
        return rows.join(lookup, list(on), how)
    key_types = dict(rows.dtypes)
    if mismatched_keys := [
        name for name, dtype in lookup.dtypes if name in on and key_types[name] != dtype
    ]:
        raise ValueError(
            f"join keys must have the same type on both sides: {', '.join(mismatched_keys)}"
        )
    hot_hashes = ", ".join(f"{key}L" for key in hot_keys)
    map_entries = ", ".join(f"{key}L, {count}" for key, count in hot_keys.items())
    num_buckets_expr = (
        f"IF({_key_hash(on)} IN ({hot_hashes}), map({map_entries})[{_key_hash(on)}], 1)"
    )
    salted_df = rows.selectExpr(
        "*", f"pmod(spark_partition_id(), {num_buckets_expr}) AS key_piece"
    )
    replicated_df = lookup.selectExpr(
        "*", f"explode(sequence(0, {num_buckets_expr} - 1)) AS key_piece"
    )
    return salted_df.join(replicated_df, [*on, "key_piece"], how).drop("key_piece")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Perform ``rows.join(lookup, on, how)``, handling skewed join keys (including null) in ``rows``.

    A lookup within the session's broadcast threshold is broadcast to avoid shuffling ``rows``. Otherwise,
    hot keys are detected by sampling and salted. Pass ``keys_from`` to sample a cheaper DataFrame with roughly
    the same key distribution as ``rows``.
    """
    _validate_join_type(how)
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(on), how)
    if is_estimated_broadcastable(lookup):
        # Force a sort-merge join, or Spark would still broadcast the lookup based on its size estimate.
        lookup = lookup.hint("merge")
    return salted_join(
        rows,
        lookup,
        on,
        how,
        find_hot_keys(rows if keys_from is None else keys_from, on),
    )


def prefilter_by_batch_keys(
    batch_df: DataFrame, existing_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Semi-join ``existing_df`` to the batch's keys if the batch is small; otherwise return it unfiltered."""
    keys_df = batch_df.select(*on).distinct()
    return (
        lookup_join(existing_df, keys_df, on, "left_semi")
        if is_small_batch(keys_df, existing_df)
        else existing_df
    )


def rows_missing_from(rows: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows absent from ``existing_df``, using null-safe equality on the columns of ``rows``."""
    tagged_df = rows.selectExpr("*", "false AS is_stored").unionByName(
        existing_df.select(*rows.columns).selectExpr("*", "true AS is_stored")
    )
    deduplicated_df = tagged_df.groupBy(*rows.columns).agg(
        F.max("is_stored").alias("is_stored")
    )
    return deduplicated_df.filter("NOT is_stored").drop("is_stored")
