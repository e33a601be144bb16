"""Queries that run each corpus operator on a snapshot's full ``documents`` or ``embeddings`` table and summarize the output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm.kmeans_tree import CosineIndex
from farehouse.llm.language_id import LanguageIdentifier
from farehouse.llm.lm_scoring import score_texts
from farehouse.llm.near_duplicates import NearDuplicates
from farehouse.llm.packing import chunk_documents, pack_pieces
from farehouse.llm.repeats import find_repeats
from farehouse.llm.sentence_pieces import PieceCodec, round_trip
from farehouse.llm.sharding import shard_rows
from farehouse.llm.threshold_search import top_inner_products
from farehouse.llm.token_ids import ID_TYPE, vocabulary_path
from farehouse.llm.toxicity import ToxicityClassifier
from farehouse.queries.snapshot import read_table

SHARD_BYTES = 16 * 1024**2
SEQUENCE_TOKENS = 2048
MIN_REPEAT_BYTES = 200
TOXICITY_THRESHOLD = 0.3
NUM_NEIGHBOURS = 5
IS_QUERY = "vec_id % 50 = 0"
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for documents in ``fold``, assigned by the CRC-32 of the id string modulo ``num_folds``."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a shard that holds at most 16 MiB of text."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return shard_rows(
        read_table(spark, data_dir, "documents").select("doc_id", n_bytes),
        "doc_id",
        "n_bytes",
        SHARD_BYTES,
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by inner product, with vectors quantized to 1/256."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_inner_products(
        vectors, vectors.filter(IS_QUERY), NUM_NEIGHBOURS
    ).withColumnRenamed("id", "vec_id")


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours of every 50th embedding by cosine similarity, using a k-means tree."""
    vectors = read_table(spark, data_dir, "embeddings")
    return (
        CosineIndex(vectors)
        .search(vectors.filter(IS_QUERY), NUM_NEIGHBOURS)
        .withColumnRenamed("id", "vec_id")
    )


def sequence_layout(docs: DataFrame) -> DataFrame:
    """Chunk documents and pack them into 2048-token sequences, replacing each chunk's token ids with a checksum."""
    chunks = chunk_documents(docs, vocabulary_path(BYTE_VOCABULARY), SEQUENCE_TOKENS)
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``sequence_layout`` of all documents."""
    return sequence_layout(read_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a similarity threshold of 0.8."""
    return NearDuplicates().classes(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained on the labels of 75% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = ToxicityClassifier.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by repeated 200-byte substrings, and hash the remaining content."""
    return find_repeats(
        read_table(spark, data_dir, "documents"), MIN_REPEAT_BYTES
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under PPM and unigram models trained on 80% of the documents."""
    scored = score_texts(read_table(spark, data_dir, "documents"), ~in_fold(1, 5))
    metric_cols = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )
    return scored.selectExpr("doc_id", "NOT is_training AS held_out", *metric_cols)


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with SentencePiece, returning digests of the token ids and decoded text."""
    round_trip_col = round_trip(PieceCodec(vocabulary_path(PIECE_VOCABULARY)), "text")
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", round_trip_col.alias("trip"))
        .selectExpr(
            "doc_id",
            f"length(trip.ids) DIV {ID_TYPE.itemsize} AS n_tokens",
            "sha2(trip.ids, 256) AS ids_sha256",
            "sha2(trip.decoded, 256) AS decoded_sha256",
        )
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    prediction_col = LanguageIdentifier.fit(docs.filter(~held_out)).predict("text")
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), prediction_col.alias("guess")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )
