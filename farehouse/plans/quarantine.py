"""Invalid input handling: quarantine it with its rejection reasons, or fail the job in strict mode."""

import textwrap

from pyspark.sql import DataFrame

from farehouse.errors import RejectedInput
from farehouse.functions.file_labels import extract_file_metadata
from farehouse.operators.casting import (
    accepted_rows,
    is_bad,
    is_readable,
    rejected_rows,
)
from farehouse.operators.joins import rows_missing_from
from farehouse.parallel import run_concurrently
from farehouse.quality.deliveries import malformed_records
from farehouse.rides import RIDE_TYPES
from farehouse.sources.namespace import Namespace
from farehouse.tables import ACCEPTED_ROWS, BAD_ROWS, MALFORMED_RECORDS


def require_empty(df: DataFrame, description: str) -> DataFrame:
    """Raise ``RejectedInput`` with a sample row if ``df`` has any. Otherwise return an empty DataFrame."""
    if sample := df.head(1):
        raise RejectedInput(
            f"found {description}, such as {textwrap.shorten(str(sample[0].asDict()), 2000)}"
        )
    return df.limit(0)


def bad_rows(staged_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the staged rows that the typed table would reject, with their raw values and all rejection reasons."""
    rejected_df = rejected_rows(staged_df, RIDE_TYPES, is_bad(RIDE_TYPES))
    return require_empty(rejected_df, "bad rows") if strict else rejected_df


def unreadable_rows(staged_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the staged rows that fail casting and are excluded from the star schema, which has no length limits."""
    rejected_df = rejected_rows(staged_df, RIDE_TYPES, f"NOT {is_readable(RIDE_TYPES)}")
    return require_empty(rejected_df, "unreadable rows") if strict else rejected_df


def bad_or_keyless_rows(staged_df: DataFrame) -> DataFrame:
    """Return invalid rows and rows with a null booking id, which an idempotent job cannot match by key."""
    return rejected_rows(
        staged_df, RIDE_TYPES, f"booking_id IS NULL OR {is_bad(RIDE_TYPES)}"
    )


def separate_bad_rows(staged_df: DataFrame, target: Namespace) -> None:
    """Write each staged row to exactly one of two tables: ``accepted_rows`` (typed) or ``bad_rows`` (raw)."""
    with target.change() as change:
        run_concurrently(
            target.spark,
            lambda: change.replace(ACCEPTED_ROWS, accepted_rows(staged_df, RIDE_TYPES)),
            lambda: change.replace(BAD_ROWS, bad_rows(staged_df)),
        )


def quarantine_malformed_records(records_df: DataFrame, staging: Namespace) -> None:
    """Append the malformed records in ``records_df`` to ``malformed_records``, skipping any already quarantined."""
    malformed_df = malformed_records(records_df)
    if "path" in malformed_df.columns:
        malformed_df = malformed_df.selectExpr(
            "*", *extract_file_metadata("path")
        ).drop("path")
    with staging.change() as change:
        change.create(MALFORMED_RECORDS)
        change.append(
            MALFORMED_RECORDS,
            rows_missing_from(malformed_df, change.read(MALFORMED_RECORDS)),
        )
