"""Staging compaction, which deduplicates raw rows, and helpers for jobs that read the compacted table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.errors import RejectedInput
from farehouse.rides import RIDE_COLUMNS
from farehouse.sources.namespace import Namespace
from farehouse.tables import COMPACTED_RIDES

COPIES_PER_CHUNK = 100_000


def compact_staging(staging: Namespace) -> DataFrame:
    """Deduplicate the staging table and return each raw row with its first load, last load and occurrence count.

    The table keeps each row's last load in ``load_id``, so it can still be loaded from, appended to and
    compacted again. Intermediate load ids are lost, so jobs that need per-load history reject it afterwards.
    """
    with staging.change() as change:
        compacted_df = (
            change.read(COMPACTED_RIDES)
            .groupBy(*RIDE_COLUMNS)
            .agg(
                F.expr("min(coalesce(first_load_id, load_id)) AS first_load_id"),
                F.expr("max(load_id) AS load_id"),
                F.expr("sum(coalesce(copies, 1)) AS copies"),
            )
        )
        written_df = change.replace(COMPACTED_RIDES, compacted_df)
    return written_df.selectExpr(
        *RIDE_COLUMNS, "first_load_id", "load_id AS last_load_id", "copies"
    )


def require_uncompacted(staged_df: DataFrame) -> DataFrame:
    """Return the staged rows, or raise ``RejectedInput`` if compaction has merged any of them."""
    if "copies" in staged_df.columns and not staged_df.filter("copies > 1").isEmpty():
        raise RejectedInput(
            "staging has been compacted, and no longer tells which loads brought each row"
        )
    return staged_df


def expand_duplicates(staged_df: DataFrame) -> DataFrame:
    """Restore the duplicate rows removed by compaction. Uncompacted input is returned unchanged."""
    if "copies" not in staged_df.columns:
        return staged_df
    chunks_df = staged_df.selectExpr(
        "*",
        f"explode(sequence(coalesce(copies, 1L), 1L, -{COPIES_PER_CHUNK}L)) AS copies_left",
    )
    expanded_df = chunks_df.selectExpr(
        "*", f"explode(sequence(1L, least(copies_left, {COPIES_PER_CHUNK}))) AS copy_no"
    )
    return expanded_df.drop("copies", "copies_left", "copy_no")
