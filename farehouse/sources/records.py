"""Parse record tables that represent CSV files, and write them back out as files.

A record table has ``record_no``, the position within a file, and ``record_text``, one CSV record without its
line terminator. The remaining columns form the file key and are never null. A file's first record is its header.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.csv_fields import parse_header, split_raw_fields
from farehouse.functions.sql import quote_identifiers
from farehouse.operators.dedupe import first_per_key
from farehouse.operators.joins import lookup_join
from farehouse.sources.scratch import materialize

RECORDS_PER_PART = 1_000_000


def get_file_key_columns(records_df: DataFrame) -> list[str]:
    """Return the columns that identify a file."""
    return [
        name for name in records_df.columns if name not in ("record_no", "record_text")
    ]


def file_headers(records_df: DataFrame) -> DataFrame:
    """Return one row per file with its header's record number (``header_no``) and column name array (``header``)."""
    key_columns = get_file_key_columns(records_df)
    headers_df = first_per_key(records_df, key_columns, "record_no", 1, "place")
    return materialize(
        headers_df.selectExpr(
            *key_columns,
            "record_no AS header_no",
            f"{parse_header('record_text')} AS header",
        )
    )


def parse_data_records(records_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Join the non-header records to their file's row in ``headers_df`` and split them into raw ``fields``."""
    data_df = lookup_join(
        records_df, headers_df, get_file_key_columns(records_df), "inner"
    ).filter("record_no > header_no")
    return data_df.selectExpr("*", f"{split_raw_fields('record_text')} AS fields")


def write_files(
    records_df: DataFrame, folder: str, records_per_part: int | None = RECORDS_PER_PART
) -> None:
    """Write a record table as CSV files in a new delivery folder, partitioned by the file key columns.

    Each file is split into parts that repeat its header, so that no single task writes an entire large file. If
    ``records_per_part`` is None, files are not split.
    """
    key_columns = get_file_key_columns(records_df)
    partition_columns = [*key_columns, "part"]
    output_df = records_df.selectExpr(
        "*",
        (
            f"record_no div {records_per_part} AS part"
            if records_per_part
            else "0 AS part"
        ),
    )
    if records_per_part:
        parts_df = output_df.groupBy(*partition_columns).agg(
            F.expr("min(struct(record_no, record_text)) AS first")
        )
        part_headers_df = parts_df.selectExpr(
            "*",
            f"min(first) OVER (PARTITION BY {quote_identifiers(key_columns)}) AS header",
        )
        output_df = output_df.unionByName(
            part_headers_df.filter("first <> header").select(
                *partition_columns, "header.*"
            )
        )
    sorted_df = output_df.repartition(*partition_columns).sortWithinPartitions(
        *partition_columns, "record_no"
    )
    sorted_df.select(*partition_columns, "record_text").write.partitionBy(
        *partition_columns
    ).text(folder)
