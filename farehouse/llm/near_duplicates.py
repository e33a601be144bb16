"""Near-duplicate clustering: BagMinHash LSH generates candidate pairs, and weighted Jaccard similarity verifies them.

Identical shingle bags are first deduplicated into one node. Each member of an LSH bucket is then compared with a
single pivot, the most central member, instead of with every other member. A bucket is resolved if all its members end
up in one connected component. Members of unresolved buckets go through an exact prefix filter (Xiao et al., 2008),
which generates only pairs that are not yet connected and could still reach the threshold. Bucket sizes are therefore
not capped, and no match within a bucket is lost.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from farehouse.llm.arrays import (
    to_binary_array,
    flat_bytes,
    to_list_array,
    lengths_to_offsets,
)
from farehouse.llm.bag_minhash import (
    compute_band_keys,
    build_shingle_bags,
    compute_signatures,
)
from farehouse.llm.frames import (
    ROW_KEY,
    column,
    map_blocks,
    require_positive,
    row_key_columns,
    materialize_and_free_shuffle,
    sanitize_text,
    row_struct,
)
from farehouse.llm.hashing import SubstringHasher
from farehouse.operators.components import connected_components
from farehouse.operators.joins import lookup_join
from farehouse.sources.scratch import release

# Prevents floating-point rounding from dropping a pair that is exactly at the threshold.
SIMILARITY_TOLERANCE = 1e-12


def _make_minhasher(
    words: int, bands: int, band_size: int
) -> Callable[[pa.Array], pa.Array]:
    hasher = SubstringHasher()

    def compute_sketches(texts: pa.Array) -> pa.Array:
        bags = build_shingle_bags(texts, words, hasher)
        has_words = np.diff(bags.offsets) > 0
        band_keys = compute_band_keys(
            compute_signatures(bags, bands * band_size)[has_words], bands
        )
        digests = [
            xxhash.xxh3_128_digest(bag) if bag else None
            for bag in to_binary_array(*bags.as_sets()).to_pylist()
        ]
        fields = [
            pa.array(digests, pa.binary()),
            to_list_array(band_keys.ravel(), lengths_to_offsets(has_words * bands)),
        ]
        return pa.StructArray.from_arrays(fields, ["digest", "bands"])

    return compute_sketches


def _make_shingler(words: int) -> Callable[[pa.Array], pa.Array]:
    hasher = SubstringHasher()
    return lambda texts: to_binary_array(
        *build_shingle_bags(texts, words, hasher).as_sets()
    )


@F.arrow_udf(DoubleType())
def _jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
    def compute_similarity(left_bag: bytes, right_bag: bytes) -> float:
        hashes = np.sort(np.frombuffer(left_bag + right_bag, np.int64))
        intersection_size = np.count_nonzero(hashes[1:] == hashes[:-1])
        return intersection_size / (len(hashes) - intersection_size)

    return pa.array(
        [compute_similarity(a.as_py(), b.as_py()) for a, b in zip(left, right)],
        pa.float64(),
    )


def _unpack_members(bag_col: Column) -> Column:
    def unpack(packed: pa.Array) -> pa.Array:
        data, offsets = flat_bytes(packed)
        return to_list_array(data.view(np.int64), offsets // 8)

    return map_blocks(bag_col, lambda: unpack, "array<long>")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return lookup_join(df, components, ["node"]).withColumn(
        "component", F.coalesce("component", "node")
    )


@dataclass(frozen=True)
class NearDuplicates:
    """Clusters texts whose word shingle bags have a weighted Jaccard similarity of at least ``threshold``.

    A cluster (class) is a connected component of matching pairs. Words are split on ASCII whitespace and lowercased.
    A pair with similarity s is missed with probability (1 - s ** ``band_size``) ** ``bands``: 3 in a million at the
    defaults. Texts are never truncated. Null texts and texts without words match nothing. Rows with the same id and
    text are copies of one document, while rows that share only the id are separate documents. Other columns are
    ignored, and empty input produces empty output.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5
    id_col: str = "doc_id"
    text_col: str = "text"

    def __post_init__(self) -> None:
        require_positive(
            threshold=self.threshold,
            shingle_words=self.shingle_words,
            bands=self.bands,
            band_size=self.band_size,
        )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``class_id`` (its cluster's smallest id, or null if none) and ``class_size``."""
        members, clusters = self._classify(docs)
        clustered = lookup_join(members, clusters, ["component"])
        return clustered.selectExpr("doc_id", "first.doc_id AS class_id", "class_size")

    def drop(self, docs: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping the full row with the smallest id (nulls last) in each cluster."""
        _, clusters = self._classify(docs)
        unique_docs = docs.select(
            *row_key_columns(self.id_col, self.text_col), row_struct(docs)
        ).dropDuplicates(ROW_KEY)
        return unique_docs.join(
            clusters.select("first.*"), ROW_KEY, "left_semi"
        ).select("row.*")

    def _classify(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows with their ``component``, and each component's ``first`` row and ``class_size``."""
        doc_id = column(self.id_col).alias("doc_id")
        texts = docs.select(
            doc_id,
            *row_key_columns(self.id_col, self.text_col),
            sanitize_text(self.text_col).alias("text"),
        )
        minhasher_factory = partial(
            _make_minhasher, self.shingle_words, self.bands, self.band_size
        )
        sketch = map_blocks(
            F.col("text"), minhasher_factory, "digest binary, bands array<long>"
        )
        sketches = texts.select("doc_id", *ROW_KEY, sketch.alias("sketch")).select(
            "doc_id", *ROW_KEY, "sketch.*"
        )
        fallback_digest = F.concat_ws(" ", *ROW_KEY).cast("binary")
        sketches = materialize_and_free_shuffle(
            sketches.withColumn("digest", F.coalesce("digest", fallback_digest))
        )
        nodes = materialize_and_free_shuffle(
            sketches.dropDuplicates(["digest"]).withColumn(
                "node", F.monotonically_increasing_id()
            )
        )
        component_lookup = nodes.join(self._components(texts, nodes), "node", "left")
        component_lookup = materialize_and_free_shuffle(
            component_lookup.select(
                "digest", F.coalesce("component", "node").alias("component")
            )
        )
        members = materialize_and_free_shuffle(
            lookup_join(sketches, component_lookup, ["digest"]).select(
                "doc_id", *ROW_KEY, "component"
            )
        )
        release(sketches, nodes, component_lookup)
        representative = F.min(F.struct(F.isnull("doc_id"), "doc_id", *ROW_KEY)).alias(
            "first"
        )
        return members, materialize_and_free_shuffle(
            members.groupBy("component").agg(
                representative, F.count("*").alias("class_size")
            )
        )

    def _components(self, texts: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return the connected ``component`` of each ``node`` that has at least one match."""
        node_bands = nodes.select("node", F.explode("bands").alias("band"))
        buckets = materialize_and_free_shuffle(
            node_bands.groupBy("band")
            .agg(F.count("*").alias("crowd"))
            .filter("crowd > 1")
        )
        centrality = F.sum("crowd").over(Window.partitionBy("node"))
        members = materialize_and_free_shuffle(
            lookup_join(node_bands, buckets, ["band"], "inner").withColumn(
                "centrality", centrality
            )
        )
        candidate_nodes = nodes.select("node", *ROW_KEY).join(
            members, "node", "left_semi"
        )
        bag = map_blocks(
            F.col("text"), partial(_make_shingler, self.shingle_words), "binary"
        )
        bags = materialize_and_free_shuffle(
            texts.dropDuplicates(ROW_KEY)
            .join(candidate_nodes, ROW_KEY)
            .select("node", bag.alias("bag"))
        )
        pivots = materialize_and_free_shuffle(
            members.groupBy("band").agg(
                F.max(F.struct("centrality", "node"))["node"].alias("other")
            )
        )
        pivot_pairs = (
            lookup_join(members, pivots, ["band"], "inner")
            .filter("node <> other")
            .select("node", "other")
        )
        components = materialize_and_free_shuffle(
            connected_components(edges := self._verified(pivot_pairs, bags))
        )

        large_bucket_members = materialize_and_free_shuffle(
            _with_component(members.filter("crowd > 2"), components)
        )
        unresolved = large_bucket_members.groupBy("band").agg(
            F.expr("min(component) <> max(component) AS is_split")
        )
        unresolved = lookup_join(
            large_bucket_members, unresolved.filter("is_split"), ["band"], "left_semi"
        )
        unresolved = materialize_and_free_shuffle(
            bags.join(unresolved.select("node", "component").distinct(), "node")
        )
        if (
            not unresolved.isEmpty()
            and not (extra_edges := self._remaining_links(unresolved)).isEmpty()
        ):
            components = materialize_and_free_shuffle(
                connected_components(edges.unionByName(extra_edges))
            )
        release(buckets, members, bags, pivots, large_bucket_members, unresolved)
        return components

    def _verified(self, candidates: DataFrame, bags: DataFrame) -> DataFrame:
        """Return the (``node``, ``other``) pairs that meet the threshold. The ``other`` key may be heavily skewed."""
        pairs = materialize_and_free_shuffle(candidates.distinct())
        bag_pairs = lookup_join(
            pairs,
            bags.selectExpr("node AS other", "bag AS other_bag"),
            ["other"],
            "inner",
        )
        bag_pairs = lookup_join(
            bag_pairs, bags.select("node", "bag"), ["node"], "inner", keys_from=pairs
        )
        edges = materialize_and_free_shuffle(
            bag_pairs.filter(
                _jaccard("bag", "other_bag") >= self.threshold - SIMILARITY_TOLERANCE
            ).select("node", "other")
        )
        release(pairs)
        return edges

    def _remaining_links(self, bags: DataFrame) -> DataFrame:
        """Find all matching pairs across different components using prefix filtering.

        With shingles ordered by ascending document frequency, the overlap of two bags is bounded by each bag's suffix
        length (``rest``), counted from their first common shingle. That shingle must therefore fall within a short
        prefix of the bag, and a bag with too many shingles unique to it has no candidates.
        """
        threshold = self.threshold - SIMILARITY_TOLERANCE
        shingles = bags.select(
            "node",
            "component",
            F.expr("length(bag) DIV 8 AS size"),
            F.explode(_unpack_members(F.col("bag"))).alias("member"),
        )
        shared_shingles = materialize_and_free_shuffle(
            shingles.groupBy("member")
            .agg(F.count("*").alias("holders"))
            .filter("holders > 1")
        )
        suffix_length = F.row_number().over(
            Window.partitionBy("node").orderBy(F.desc("holders"), "member")
        )
        prefixes = lookup_join(
            shingles, shared_shingles, ["member"], "inner"
        ).withColumn("rest", suffix_length)
        # Size of the largest bag that could still meet the threshold if the entire suffix overlapped.
        max_match_size = F.expr(f"rest * {(1 + threshold) / threshold}D - size")
        prefixes = materialize_and_free_shuffle(
            prefixes.filter(F.col("rest") >= F.col("size") * threshold).withColumn(
                "room", max_match_size
            )
        )
        component_stats = prefixes.groupBy("member", "component").agg(
            F.expr("count(*) AS bags"),
            F.expr("min(size) AS smallest"),
            F.expr("max(room) AS roomiest"),
        )
        shingle_stats = component_stats.groupBy("member").agg(
            F.expr("max(struct(bags, component)).component AS main"),
            F.expr("min(smallest) AS smallest"),
            F.expr("max(roomiest) AS roomiest"),
            F.expr("count(*) AS sides"),
        )
        shingle_stats = materialize_and_free_shuffle(shingle_stats.filter("sides > 1"))
        candidates = lookup_join(prefixes, shingle_stats, ["member"], "inner")
        candidates = materialize_and_free_shuffle(
            candidates.filter("room >= smallest AND size <= roomiest")
        )
        non_main_candidates = candidates.filter("component <> main").selectExpr(
            "member", "struct(node, component, size, room) AS o"
        )
        pairs = lookup_join(
            candidates, non_main_candidates, ["member"], "inner"
        ).filter(
            "(component = main OR component < o.component) AND size <= o.room AND o.size <= room"
        )
        edges = self._verified(pairs.selectExpr("node", "o.node AS other"), bags)
        release(shared_shingles, prefixes, shingle_stats, candidates)
        return edges
