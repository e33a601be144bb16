"""Staging by header name instead of position, to tolerate schema drift (reordered, added or dropped columns).

Each row stores its ``fields`` as pairs of header name and value, so the table schema stays fixed regardless of the
source headers. Ride column positions are resolved once per file, on the executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.csv_fields import parse_field, is_well_quoted
from farehouse.functions.file_labels import extract_file_metadata
from farehouse.functions.sql import literal
from farehouse.plans.staging import with_load_id
from farehouse.rides import CSV_HEADERS, RIDE_COLUMNS
from farehouse.sources.csv_files import IS_REJECTED, CsvSource
from farehouse.sources.namespace import Namespace
from farehouse.sources.records import parse_data_records, file_headers
from farehouse.tables import FILE_KEY_SCHEMA, REFUSED_RECORDS, STAGED_BY_HEADER


def _first_position(*names: str) -> str:
    return (
        "least("
        + ", ".join(
            f"nullif(array_position(header, {literal(name)}), 0)" for name in names
        )
        + ") - 1"
    )


def stage_by_header(source: CsvSource, staging: Namespace) -> None:
    """Append the source records to ``staged_by_header``, keeping each column's original header name.

    Records with invalid quoting or a field count that differs from the header's go to ``refused_records``.
    """
    header_records_df, records_df = source.headers_and_data()
    positions = ", ".join(
        _first_position(header, name) for name, header in CSV_HEADERS.items()
    )
    headers_df = file_headers(header_records_df).selectExpr(
        "*", f"array({positions}) AS ride_positions"
    )
    parsed_df = parse_data_records(records_df, headers_df).selectExpr(
        *extract_file_metadata("path"),
        "ride_positions",
        f"IF(size(fields) = size(header) AND {is_well_quoted('record_text')}, NULL, record_text) AS record_text",
        f"zip_with(header, fields, (name, field) -> struct(name AS name, {parse_field('field')} AS value)) AS fields",
    )
    with staging.change() as change:
        change.create(STAGED_BY_HEADER)
        parsed_df = with_load_id(parsed_df, source, change.read(STAGED_BY_HEADER))
        change.append_split(parsed_df, IS_REJECTED, REFUSED_RECORDS, STAGED_BY_HEADER)


def column_by_header(name: str) -> Column:
    """Return the first ``staged_by_header`` value whose header matches ``name`` exactly, or null if none does."""
    return F.expr(
        f"get(filter(fields, field -> field.name = {literal(name)}), 0).value"
    ).alias(name)


def align_to_ride_schema(staged_df: DataFrame) -> DataFrame:
    """Select the ride columns from ``staged_by_header`` by standard header or column name, or null if missing."""
    exprs = (
        f"get(fields, ride_positions[{index}]).value AS {name}"
        for index, name in enumerate(RIDE_COLUMNS)
    )
    return staged_df.selectExpr(*FILE_KEY_SCHEMA, *exprs)
