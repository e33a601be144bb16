"""The landing zone: a cleaned copy of the latest source files, used as a fallback when the source is unavailable."""

import logging

from pyspark.sql import DataFrame

from farehouse.errors import SourceUnavailable
from farehouse.functions.sql import quote
from farehouse.operators.casting import nullify_missing
from farehouse.plans.quarantine import require_empty
from farehouse.rides import CSV_HEADERS, MISSING_TOKENS, RIDE_COLUMNS
from farehouse.sources.csv_files import IS_REJECTED, CsvSource
from farehouse.sources.namespace import Namespace
from farehouse.tables import LANDED_RIDES, REFUSED_RECORDS, UNLANDED_RECORDS

log = logging.getLogger(__name__)

# Rejected records share the CSV schema so one write can split them from valid ones. These columns hold their details.
REJECTED_COLUMN_MAP = dict(zip(UNLANDED_RECORDS.columns, REFUSED_RECORDS.columns))


def land_source(source_path: str, landing: Namespace, strict: bool = False) -> bool:
    """Overwrite the landed files with the source records, normalizing missing-value tokens to empty fields.

    Malformed records are kept for ``read_rejected``; ``strict`` fails on them instead. If the source is
    unavailable or has no files, keeps the previously landed files and returns False. If there are none to
    fall back on, an unavailable source raises ``SourceUnavailable``.
    """
    can_fall_back = landing.has(LANDED_RIDES)
    try:
        source = CsvSource(landing.spark, source_path)
        if can_fall_back and not source.summary.files:
            raise SourceUnavailable(f"{source_path} holds no files")
    except SourceUnavailable as exc:
        if not can_fall_back:
            raise
        log.warning("%s; using the files that were landed last", exc)
        return False

    records_df = nullify_missing(
        source.by_position(RIDE_COLUMNS), RIDE_COLUMNS, MISSING_TOKENS
    )
    field_exprs = (
        f"IF({IS_REJECTED}, string({REJECTED_COLUMN_MAP.get(header, 'NULL')}), {name}) AS {quote(header)}"
        for name, header in CSV_HEADERS.items()
    )
    output_df = records_df.selectExpr(*field_exprs, "record_text")
    with landing.change() as change:
        change.truncate(LANDED_RIDES)
        change.truncate(UNLANDED_RECORDS)
        rejected_df, _ = change.append_split(
            output_df, IS_REJECTED, UNLANDED_RECORDS, LANDED_RIDES
        )
        if strict:
            require_empty(_to_rejected_records(rejected_df), "malformed records")
    return True


def _to_rejected_records(df: DataFrame) -> DataFrame:
    types = REFUSED_RECORDS.columns
    return df.selectExpr(
        *(
            f"{types[name]}({quote(header)}) AS {name}"
            for header, name in REJECTED_COLUMN_MAP.items()
        )
    )


def read_rejected(landing: Namespace) -> DataFrame:
    """Return the ``load_id``, ``file_name`` and ``record_text`` of records rejected by the last landing run."""
    return _to_rejected_records(landing.read(UNLANDED_RECORDS))


def validate_landed(landing: Namespace) -> int:
    """Parse every header and record in the landed files, failing if any is corrupt, and return the column count."""
    landed_df = read_landed(landing)
    landed_df.write.format("noop").mode("append").save()
    return len(landed_df.columns)


def read_landed(landing: Namespace) -> DataFrame:
    """Return the landed rows as strings with the ride column names. A corrupt file fails the action that reads it."""
    return landing.read(LANDED_RIDES).toDF(*RIDE_COLUMNS)
