"""Turn raw documents into training sequences: toxicity and language filtering, deduplication, and packing.

Each stage takes the session, the previous stage's output and the snapshot directory. All stages except the last
preserve the input columns. The language stage drops null and empty texts, and near-deduplication drops duplicate
rows. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm.frames import materialize_and_free_shuffle
from farehouse.llm.language_id import UNDETERMINED, LanguageIdentifier
from farehouse.llm.near_duplicates import NearDuplicates
from farehouse.llm.queries import MIN_REPEAT_BYTES, TOXICITY_THRESHOLD, sequence_layout
from farehouse.llm.repeats import remove_repeats
from farehouse.llm.toxicity import ToxicityClassifier
from farehouse.queries.snapshot import read_table
from farehouse.sources.scratch import release

MIN_LANGUAGE_CONFIDENCE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the snapshot's ``labels``. Without labels, keep them all."""
    model = ToxicityClassifier.fit(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.score("text") < TOXICITY_THRESHOLD)


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that match one of the corpus's labelled languages with at least 50% confidence.

    If the corpus has no language labels, drop only the texts that contain no letters.
    """
    model = LanguageIdentifier.fit(docs)
    if model.languages == [UNDETERMINED]:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(model.predict("text")["score"] >= MIN_LANGUAGE_CONFIDENCE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return NearDuplicates().drop(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes, and drop any documents left empty."""
    deduplicated_df = remove_repeats(docs, MIN_REPEAT_BYTES).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    return deduplicated_df.filter("n_chars > 0")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning one row per document segment."""
    return sequence_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the snapshot's ``documents``, materializing each result as Parquet in the shared directory."""
    source_df = docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_df = docs
        docs = materialize_and_free_shuffle(stage(spark, docs, sf_dir))
        if previous_df is not source_df:
            release(previous_df)
    return docs
