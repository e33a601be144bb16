"""Size-bounded sharding using extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

A bucket holds the keys whose hash starts with its prefix. A bucket is split on the next bit only if it exceeds the
byte limit, so shards within the limit stay stable as the corpus grows. A prefix is encoded as an integer with a
leading 1 bit: 1 is the root bucket, and the children of bucket b are 2b and 2b + 1.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.llm.frames import (
    column,
    require_positive,
    materialize_and_free_shuffle,
    row_struct,
)
from farehouse.operators.joins import lookup_join
from farehouse.sources.scratch import release

HASH_BITS = 62
# The first directory level uses SPARE_BITS more bits than an even split needs. Each later level adds LEVEL_BITS.
SPARE_BITS = 3
LEVEL_BITS = 8


def _hash_key(key: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(column(key)), 64 - HASH_BITS).bitwiseOR(
        1 << HASH_BITS
    )


def _hash_prefix(depth: int) -> Column:
    return F.shiftright("hash", HASH_BITS - depth)


def _non_negative_size(size: Column | str) -> Column:
    return F.greatest(column(size).cast("long"), F.lit(0))


def _split_buckets(
    entries: DataFrame, min_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Map each non-empty ``depth``-bit slot to its shortest prefix that needs no split, or null if there is none."""
    slots = entries.groupBy(_hash_prefix(depth).alias("slot")).agg(
        F.expr("sum(size) AS size"),
        F.expr("max(size) AS largest"),
        F.expr("min(hash) AS low"),
        F.expr("max(hash) AS high"),
    )
    slot_depths = materialize_and_free_shuffle(
        slots.selectExpr("*", f"explode(sequence({min_depth}, {depth})) AS depth")
    )
    slot_prefixes = slot_depths.withColumn(
        "prefix", F.expr(f"shiftright(slot, {depth} - depth)")
    )
    buckets = slot_prefixes.groupBy("depth", "prefix").agg(
        F.expr("sum(size) AS size"),
        F.expr("max(largest) AS largest"),
        F.expr("min(low) = max(high) AS has_one_key"),
    )
    eligible_buckets = buckets.filter(f"size <= {max_bytes} OR has_one_key")
    eligible_buckets = eligible_buckets.selectExpr(
        "prefix", "struct(depth, prefix, size, largest) AS bucket"
    )
    candidates = lookup_join(
        slot_prefixes.select("slot", "prefix"), eligible_buckets, ["prefix"]
    )
    level = materialize_and_free_shuffle(
        candidates.groupBy("slot").agg(F.min("bucket").alias("bucket"))
    )
    release(slot_depths)
    return level


@dataclass(frozen=True)
class ShardDirectory:
    """Multi-level hash directory with one slot-to-bucket lookup table per depth (number of hash bits).

    Slots without a bucket are resolved at the next level, so one deep bucket does not double the whole directory.
    """

    levels: dict[int, DataFrame]
    max_bytes: int

    @classmethod
    def build(
        cls, df: DataFrame, key: str, size: Column | str, max_bytes: int
    ) -> "ShardDirectory":
        """Split buckets until each fits in ``max_bytes`` or holds one key. Only per-slot aggregates are shuffled."""
        require_positive(max_bytes=max_bytes)
        entries = materialize_and_free_shuffle(
            df.select(
                _hash_key(key).alias("hash"), _non_negative_size(size).alias("size")
            )
        )
        total_bytes = entries.agg(F.sum("size")).first()[0] or 0
        levels, pending = {}, entries
        min_depth = 0
        depth = min((total_bytes // max_bytes).bit_length() + SPARE_BITS, HASH_BITS)
        while True:
            levels[depth] = _split_buckets(pending, min_depth, depth, max_bytes)
            oversized = levels[depth].filter("bucket IS NULL").select("slot")
            if oversized.isEmpty():
                release(entries)
                return cls(levels, max_bytes)
            pending = lookup_join(
                entries.withColumn("slot", _hash_prefix(depth)),
                oversized,
                ["slot"],
                "left_semi",
            )
            min_depth = depth + 1
            depth = min(depth + LEVEL_BITS, HASH_BITS)

    def buckets(self) -> DataFrame:
        """Return the ``depth``, ``prefix``, total ``size`` and ``largest`` row size of each non-empty bucket."""
        slots = reduce(lambda acc, level: acc.unionByName(level), self.levels.values())
        return slots.filter("bucket IS NOT NULL").select("bucket.*").distinct()

    def assign(self, df: DataFrame, key: str) -> DataFrame:
        """Add the shard columns described in ``shard_rows``. Keys whose slot is not in the directory get nulls."""
        assigned = df.select(
            row_struct(df), _hash_key(key).alias("hash"), F.lit(None).alias("home")
        )
        for depth, slots in self.levels.items():
            assigned = lookup_join(
                assigned.withColumn("slot", _hash_prefix(depth)), slots, ["slot"]
            )
            assigned = assigned.selectExpr(
                "row", "hash", "coalesce(home, bucket) AS home"
            )
        paged = assigned.withColumn("page", F.lit(0).cast("long"))
        if not self.buckets().filter(f"size > {self.max_bytes}").isEmpty():
            is_oversized = F.coalesce(F.col("home.size") > self.max_bytes, F.lit(False))
            paged = paged.filter(~is_oversized).unionByName(
                self._overflow_pages(assigned.filter(is_oversized))
            )
        shard_cols = {
            "shard": "home.prefix",
            "shard_depth": "home.depth",
            "shard_page": "page",
        }
        passthrough_cols = [
            F.col("row")[name].alias(name)
            for name in df.columns
            if name.lower() not in shard_cols
        ]
        return paged.select(
            *passthrough_cols,
            *(F.col(source).alias(name) for name, source in shard_cols.items()),
        )

    def _overflow_pages(self, df: DataFrame) -> DataFrame:
        """Split the rows of each oversized key into overflow pages. Each input partition gets its own pages."""
        indexed = df.selectExpr(
            "*",
            "bigint(spark_partition_id()) AS part",
            "monotonically_increasing_id() AS arrival",
        )
        row_index = (
            F.row_number().over(Window.partitionBy("hash", "part").orderBy("arrival"))
            - 1
        )
        page = F.expr(
            f"shiftleft(part, 32) + place DIV greatest(1, {self.max_bytes} DIV home.largest)"
        )
        return indexed.withColumn("place", row_index).select(
            *df.columns, page.alias("page")
        )


def shard_rows(
    df: DataFrame, key: str, size: Column | str, max_bytes: int
) -> DataFrame:
    """Add the columns ``shard`` (the row's bucket), ``shard_depth`` (its prefix length) and ``shard_page``.

    Each (``shard``, ``shard_page``) totals at most ``max_bytes``, except that a single row over the limit gets its
    own page. The page is 0 unless the rows of one key, which cannot be split by hash, exceed the limit.
    Null is a valid key, null or negative sizes count as 0, and duplicate rows are all counted. Existing columns
    with these three names are replaced. Empty input returns no rows.
    """
    return ShardDirectory.build(df, key, size, max_bytes).assign(df, key)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``shard_rows`` to a new directory, with one Parquet file per shard and page."""
    sharded.repartition("shard", "shard_page").write.partitionBy(
        "shard", "shard_page"
    ).parquet(path)
