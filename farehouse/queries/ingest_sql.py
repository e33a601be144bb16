"""DuckDB SQL equivalents of the queries in ``queries.ingest``."""

from farehouse.queries.shared_sql import (
    COLUMN_LIST,
    LOADED_CTES,
    RECORDS_CTES,
    STAR_CTES,
    MISSING_TOKEN_LITERALS,
    TYPED_CTES,
    UPSERT_SELECT,
    LATEST_VERSIONS_CTE,
    parse_decimal_sql,
    to_sql_literals,
    build_typed_ctes,
)
from farehouse.rides import CSV_HEADERS

_TYPED_AFTER_INGEST = f"""{LOADED_CTES},
    staging AS (SELECT load_id, {COLUMN_LIST} FROM ride_staging UNION ALL SELECT load_id, {COLUMN_LIST} FROM cleaned),
    {build_typed_ctes("staging")}"""

_FIELDS_BY_NAME = ", ".join(
    f"fields[least(list_position(names, '{header}'), list_position(names, '{column}'))] AS {column}"
    for column, header in CSV_HEADERS.items()
)

TYPED_TABLE_FROM_FILES = (
    f"WITH {_TYPED_AFTER_INGEST}, {LATEST_VERSIONS_CTE} {UPSERT_SELECT}"
)

FACTS_FROM_FILES = f"WITH {_TYPED_AFTER_INGEST}, {STAR_CTES} SELECT * FROM facts"

LANDED_ROWS = f"WITH {LOADED_CTES} SELECT {COLUMN_LIST} FROM cleaned"

REFRESHED_STAGING = f"""
    WITH {LOADED_CTES} SELECT load_id, {COLUMN_LIST} FROM loaded
    UNION ALL SELECT load_id, {COLUMN_LIST} FROM ride_staging WHERE NOT EXISTS (FROM source_records)"""

APPENDED_STAGING = (
    f"{REFRESHED_STAGING} UNION ALL SELECT load_id, {COLUMN_LIST} FROM ride_staging"
)

ROWS_BY_HEADER_NAME = f"""
    WITH {RECORDS_CTES}
    SELECT load_id, file_name, {_FIELDS_BY_NAME}
    FROM records JOIN headers USING (load_id, file_name) WHERE len(fields) = len(names)"""

PENDING_RUN_LOG = f"""
    WITH {LOADED_CTES},
    runs AS (
        SELECT load_id, (SELECT max(load_id) FROM headers WHERE headers.load_id <= run.load_id) AS used_load_id
        FROM load_runs run WHERE NOT is_staged),
    counted AS (
        SELECT load_id,
               CASE WHEN used_load_id = load_id THEN 'fetched'
                    WHEN used_load_id IS NULL THEN 'no_input' ELSE 'fallback' END AS outcome,
               used_load_id,
               (SELECT count(*) FROM headers WHERE headers.load_id = used_load_id) AS file_count,
               (SELECT count(*) FROM loaded WHERE loaded.load_id = used_load_id) AS rows_appended
        FROM runs)
    SELECT *, (sum(rows_appended) OVER (ORDER BY load_id))::BIGINT AS staging_rows FROM counted"""

COMPACTED_STAGING = f"""
    SELECT {COLUMN_LIST}, min(load_id) AS first_load_id, max(load_id) AS last_load_id, count(*) AS copies
    FROM ride_staging GROUP BY ALL"""

LENIENTLY_TYPED_STAGING = f"WITH {TYPED_CTES} SELECT * EXCLUDE (is_too_long) FROM typed"

FILE_CHECKS = f"""
    WITH {RECORDS_CTES},
    files AS (SELECT *, [{to_sql_literals(CSV_HEADERS.values())}] AS standard FROM headers),
    checked AS (
        SELECT load_id, file_name, len(names)::INTEGER AS column_count,
               len([name FOR name IN standard IF NOT list_contains(names, name)])::INTEGER AS missing_headers,
               len([place FOR place IN range(1, 22) IF list_contains(names, standard[place])
                    AND names[place] IS DISTINCT FROM standard[place]])::INTEGER AS moved_headers,
               len([name FOR name IN names IF NOT list_contains(standard, name)])::INTEGER AS unknown_headers,
               count(record_no) AS data_records,
               count(*) FILTER (len(fields) < 21) AS short_records,
               count(*) FILTER (len(fields) > 21) AS long_records,
               count(*) FILTER (contains(record_text, chr(10))) AS multiline_records
        FROM files LEFT JOIN records USING (load_id, file_name) GROUP BY load_id, file_name, names, standard)
    SELECT *, greatest(missing_headers, moved_headers, unknown_headers, short_records, long_records) = 0 AS passed
    FROM checked"""

FILE_PREVIEWS = f"""
    WITH {LOADED_CTES}
    SELECT * FROM cleaned QUALIFY row_number() OVER (PARTITION BY load_id, file_name ORDER BY record_no) <= 5"""

INFERRED_TYPES = f"""
    WITH {RECORDS_CTES},
    named AS (
        SELECT load_id, file_name, len(names) AS width,
               generate_subscripts(names, 1)::INTEGER AS column_no, unnest(names) AS header_name
        FROM headers),
    cells AS (
        SELECT named.*, record_no, coalesce(fields[column_no], '') AS cell
        FROM named LEFT JOIN (SELECT *, len(fields) AS width FROM records) USING (load_id, file_name, width)),
    kinds AS (
        SELECT *, CASE WHEN record_no IS NULL THEN NULL
                       WHEN cell IN ('', {MISSING_TOKEN_LITERALS}) THEN 'missing'
                       WHEN ({parse_decimal_sql("cell")}) IS NULL THEN 'text'
                       WHEN regexp_matches(cell, '[.eE]') THEN 'fraction' ELSE 'integer' END AS kind
        FROM cells)
    SELECT load_id, file_name, column_no, header_name,
           count(*) FILTER (kind = 'missing') AS missing_values, count(*) FILTER (kind = 'integer') AS integer_values,
           count(*) FILTER (kind = 'fraction') AS fraction_values, count(*) FILTER (kind = 'text') AS text_values,
           CASE WHEN text_values > 0 OR count(kind) = 0 THEN 'text'
                WHEN integer_values = count(kind) THEN 'integer' ELSE 'float' END AS inferred_type
    FROM kinds GROUP BY load_id, file_name, column_no, header_name"""

MALFORMED_RECORDS = f"""
    WITH {RECORDS_CTES}
    SELECT load_id, file_name, record_no, len(fields)::INTEGER AS field_count,
           CASE WHEN len(fields) > 21 THEN 'too_many_fields' ELSE 'too_few_fields' END AS problem, record_text
    FROM records WHERE len(fields) <> 21"""
