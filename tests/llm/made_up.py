"""Small test corpora. All texts and vectors are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu ré ßa ño".split()

# Synthetic edge cases for tokenization and byte offset handling.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "   ",
    "\n",
    "a",
    " a  b   c ",
    "tab\tand\r\nline \n\n end ",
    "it's  they'll 's",
    "x\u00a0 \u2003 y\u0085 \n z",
    "▁mark ▁▁ inside▁",
    "nul\x00byte",
    "\U0001f695\U0001fae0 \U0010ffff",
    "日本語の文には空白がない" * 9,
    "İSTANBUL ẞ",
    "\ufffd",
    "a  <|endoftext|> b<|endoftext|>",
    "<s> </s> <0x41>",
    "12345 6.789",
    " " * 90 + "far",
    "a" * 700,
    "é è ß ñ, é",
]

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "version",
    "hash",
    "data",
    "size",
    "score",
    "block",
    "id",
    "vector",
    "node",
    "spans",
    "a.b",
)


def words(num_words: int, seed: int) -> list[str]:
    """Generate random words with few duplicates."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int) -> str:
    """Generate a text of ``num_words`` random words."""
    return " ".join(words(num_words, seed))


def make_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
    **extra_columns
) -> DataFrame:
    """Create a multi-partition DataFrame with ``doc_id`` (from 0 by default), ``text`` and extra string columns."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    }
    columns |= {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **extra_columns}.items()
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def make_embeddings_df(
    spark: SparkSession, vectors: Sequence, ids: Iterable[int | None] | None = None
) -> DataFrame:
    """Create a multi-partition DataFrame with ``vec_id`` (from 0 by default) and ``embedding``."""
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    vectors = pa.array(vectors, pa.list_(pa.float64()))
    return spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": vectors})
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS``, using the column name as its literal value."""
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))
