"""Pre-load validation of delivered files. Each check takes a record table (see ``sources.records``)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.csv_fields import is_well_quoted, split_raw_fields, unquote
from farehouse.functions.sql import is_in, literal
from farehouse.functions.text_types import Number
from farehouse.operators.casting import nullify_missing
from farehouse.operators.dedupe import first_per_key
from farehouse.rides import CSV_HEADERS, MISSING_TOKENS, RIDE_COLUMNS
from farehouse.sources.records import (
    parse_data_records,
    file_headers,
    get_file_key_columns,
)

RIDE_COLUMN_COUNT = len(RIDE_COLUMNS)
IS_WELL_QUOTED = is_well_quoted("record_text")
IS_VALID_RECORD = f"(size(fields) = {RIDE_COLUMN_COUNT} AND {IS_WELL_QUOTED})"
VALUE_TYPES = ("missing", "integer", "fraction", "text")


def validate_files(records: DataFrame) -> DataFrame:
    """Return one row per file with its drift from the expected header and counts of records a load would reject."""
    file_key = get_file_key_columns(records)
    headers = file_headers(records)
    expected_header = f"array({', '.join(map(literal, CSV_HEADERS.values()))})"
    is_reordered = "(name, place) -> array_contains(header, name) AND NOT (get(header, place) <=> name)"
    header_drift = headers.selectExpr(
        *file_key,
        "size(header) AS column_count",
        f"size(array_except({expected_header}, header)) AS missing_headers",
        f"size(filter({expected_header}, {is_reordered})) AS moved_headers",
        f"size(filter(header, name -> NOT array_contains({expected_header}, name))) AS unknown_headers",
    )
    field_counts = parse_data_records(records, headers).selectExpr(
        *file_key, "size(fields) AS width", "record_text"
    )
    record_counts = field_counts.groupBy(*file_key).agg(
        F.expr("count(*) AS data_records"),
        F.expr(f"count_if(width < {RIDE_COLUMN_COUNT}) AS short_records"),
        F.expr(f"count_if(width > {RIDE_COLUMN_COUNT}) AS long_records"),
        F.expr(r"count_if(contains(record_text, '\n')) AS multiline_records"),
        F.expr(f"count_if(NOT {IS_WELL_QUOTED}) AS misquoted"),
    )
    report = header_drift.join(record_counts, file_key, "left").fillna(0)
    failure_count = "missing_headers + moved_headers + unknown_headers + short_records + long_records + misquoted"
    return report.selectExpr("*", f"{failure_count} = 0 AS passed").drop("misquoted")


def malformed_records(records: DataFrame) -> DataFrame:
    """Return the data records with invalid quoting or a field count other than 21, with their record numbers."""
    malformed = parse_data_records(records, file_headers(records)).filter(
        f"NOT {IS_VALID_RECORD}"
    )
    field_count_error = (
        f"IF(size(fields) < {RIDE_COLUMN_COUNT}, 'too_few_fields', 'too_many_fields')"
    )
    return malformed.selectExpr(
        *get_file_key_columns(records),
        "record_no",
        "size(fields) AS field_count",
        f"IF({IS_WELL_QUOTED}, {field_count_error}, 'broken_quoting') AS problem",
        "record_text",
    )


def preview_files(records: DataFrame, count: int = 5) -> DataFrame:
    """Return the first ``count`` valid records of each file, as they would be ingested."""
    file_key = get_file_key_columns(records)
    valid_records = (
        parse_data_records(records, file_headers(records))
        .filter(IS_VALID_RECORD)
        .select(*records.columns)
    )
    head = first_per_key(valid_records, file_key, "record_no", count, "place")
    exprs = (
        f"{unquote(f'fields[{index}]')} AS {name}"
        for index, name in enumerate(RIDE_COLUMNS)
    )
    rides = head.selectExpr(
        "*", f"{split_raw_fields('record_text')} AS fields"
    ).selectExpr(*file_key, "record_no", *exprs)
    return nullify_missing(rides, RIDE_COLUMNS, MISSING_TOKENS)


def infer_column_types(records: DataFrame) -> DataFrame:
    """Return value counts by type for each file and column, with the type a DataFrame reader would infer.

    A single text value makes a column ``text``, and a single missing value promotes an integer column to ``float``.
    """
    file_key = get_file_key_columns(records)
    headers = file_headers(records)
    aligned_records = parse_data_records(records, headers).filter(
        "size(fields) = size(header)"
    )
    fields = aligned_records.selectExpr(
        *file_key, "posexplode(fields) AS (place, field)"
    )
    value_type = f"""
        CASE WHEN {is_in("value", ("", *MISSING_TOKENS))} THEN 'missing'
             WHEN NOT {Number().readable("value")} THEN 'text'
             WHEN contains(value, '.') OR contains(value, 'e') OR contains(value, 'E') THEN 'fraction'
             ELSE 'integer' END"""
    classified = fields.selectExpr("*", f"{unquote('field')} AS value").selectExpr(
        *file_key, "place", f"{value_type} AS kind"
    )
    count_exprs = (
        F.expr(f"count_if(kind = '{name}') AS {name}_values") for name in VALUE_TYPES
    )
    type_counts = classified.groupBy(*file_key, "place").agg(*count_exprs)
    columns = headers.selectExpr(
        *file_key, "posexplode(header) AS (place, header_name)"
    )
    inferred_type = """
        CASE WHEN text_values > 0 OR missing_values + integer_values + fraction_values = 0 THEN 'text'
             WHEN missing_values + fraction_values = 0 THEN 'integer'
             ELSE 'float' END"""
    return (
        columns.join(type_counts, [*file_key, "place"], "left")
        .fillna(0)
        .selectExpr(
            *file_key,
            "place + 1 AS column_no",
            "header_name",
            *(f"{name}_values" for name in VALUE_TYPES),
            f"{inferred_type} AS inferred_type",
        )
    )
