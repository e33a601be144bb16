"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.sql import quote
from farehouse.llm.arrays import BLOCK_BYTES, block_slices
from farehouse.sources.scratch import materialize

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ROW_KEY = ["key", "version"]


def column(name: Column | str) -> Column:
    """Resolve a column by its literal name, quoting any special characters. A ``Column`` is returned as is."""
    return F.col(quote(name)) if isinstance(name, str) else name


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(text)), F.lit(""))


def row_key_columns(id_col: str, text_col: str) -> list[Column]:
    """Build a non-null, two-column key for joining results back to their rows, even with null or duplicate ids."""
    text_bytes = F.coalesce(column(text_col), F.lit("")).cast("binary")
    return [
        F.coalesce(column(id_col).cast("long"), F.xxhash64(text_bytes)).alias("key"),
        F.crc32(text_bytes).alias("version"),
    ]


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct named ``row`` to avoid name collisions with intermediate columns."""
    return F.struct(*map(column, df.columns)).alias("row")


def map_blocks(
    values: Column,
    init_task: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    max_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply a function to a non-null string or binary column in blocks of bounded size.

    Each task calls ``init_task`` once to create the function that it applies to its blocks.
    """

    @F.arrow_udf(return_type)
    def process_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        block_fn = None
        for batch in batches:
            block_fn = block_fn or init_task()
            for block in block_slices(batch, max_bytes):
                yield block_fn(batch[block])

    return process_blocks(values)


def materialize_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a shared scratch table and have Spark delete its shuffle files right after the write."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def require_positive(**parameters: float) -> None:
    """Raise ``ValueError`` for the first parameter that is not positive."""
    for name, value in parameters.items():
        if not value > 0:
            raise ValueError(f"{name} must be positive, not {value}")
