"""Read source CSV files as strings, mapping columns by position.

Parsing follows database bulk load rules. The header is skipped regardless of its content. An unquoted empty field
is null, while ``""`` is the empty string. Quotes inside a field are escaped by doubling, backslashes are literal,
and quoted fields may contain line breaks. Lines end in LF or CRLF. A record with the wrong number of fields or
with malformed quoting is never padded, truncated or repaired: its raw text is returned in ``record_text``, which
is null for valid records.
"""

import re
from collections.abc import Sequence
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, Row, SparkSession

from farehouse.errors import RejectedInput, SourceUnavailable
from farehouse.functions.csv_fields import parse_field, is_well_quoted, split_raw_fields
from farehouse.functions.file_labels import extract_file_metadata
from farehouse.functions.sql import quote
from farehouse.sources import files
from farehouse.sources.csv_lines import read_records

IS_REJECTED = "record_text IS NOT NULL"

# Hidden entries that are safe to ignore: Spark job markers and non-CSV dotfiles, such as in-progress uploads.
NON_DATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_(started|committed)_\d+|\.(?!.*\.csv(\.gz|\.bz2)?$).*"
)

# Options for files written by this library: cap the file size, and validate every header and record on read.
CLEAN_CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    # With auto-detection, Spark would also normalize line endings inside quoted fields.
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": 1_000_000,
    "enforceSchema": False,
    "mode": "FAILFAST",
}


class CsvSource:
    """A CSV file or folder (see ``farehouse.functions.file_labels`` for the layout), optionally limited to ``only``.

    Raises ``ValueError`` if the path is blank, ``SourceUnavailable`` if it is missing or unreachable, and
    ``RejectedInput`` if it contains data under a hidden name that Spark would silently skip.
    """

    def __init__(
        self, spark: SparkSession, path: str, only: Sequence[str] | None = None
    ):
        self.spark = spark
        self.path = files.require_path(path, "source")
        self._patterns = [
            files.escape_glob(input_path) for input_path in only or [self.path]
        ]
        try:
            path_exists = files.exists(spark, self.path)
        except (Py4JJavaError, IllegalArgumentException) as error:
            raise SourceUnavailable(f"{self.path} cannot be reached") from error
        if not path_exists:
            raise SourceUnavailable(f"{self.path} does not exist")
        for entry in (
            [self.path]
            if files.is_file(spark, self.path)
            else files.list_hidden_entries(spark, self.path)
        ):
            if (name := entry.rpartition("/")[2]).startswith(
                ("_", ".")
            ) and not NON_DATA_FILE_PATTERN.fullmatch(name):
                raise RejectedInput(
                    f"Spark cannot read {entry}, as its name starts with {name[0]!r}; rename it"
                )

    def listing(self) -> DataFrame:
        """Return the ``load_id`` and ``file_name`` of each file or part file without reading its content."""
        source_files = self.spark.read.load(
            self._patterns, "binaryFile", recursiveFileLookup=True
        )
        return source_files.selectExpr(*extract_file_metadata("_metadata.file_path"))

    @cached_property
    def summary(self) -> Row:
        """The file count (``files``), count with no load ID (``without_load``) and highest load ID (``last_load``)."""
        count_exprs = "count(*) AS files", "count_if(load_id IS NULL) AS without_load"
        return (
            self.listing()
            .selectExpr(*count_exprs, "coalesce(max(load_id), 0) AS last_load")
            .first()
        )

    def records(self) -> DataFrame:
        """Read the files as a record table (see ``sources.records``) keyed by ``path``."""
        return read_records(self.spark, self._patterns).drop("is_header")

    def headers_and_data(self) -> tuple[DataFrame, DataFrame]:
        """Split ``records`` into two DataFrames: headers (the first record of each file) and data records."""
        records = read_records(self.spark, self._patterns)
        return records.filter("is_header").drop("is_header"), records.filter(
            "NOT is_header"
        ).drop("is_header")

    def by_position(self, columns: Sequence[str]) -> DataFrame:
        """Parse data records by position into string ``columns``, with ``load_id``, ``file_name`` and ``record_text``."""
        records = read_records(self.spark, self._patterns).filter("NOT is_header")
        is_valid = f"size(fields) = {len(columns)} AND {is_well_quoted('record_text')}"
        # Unquoting each column separately would generate a Java method too large for the JVM to compile.
        fields = f"transform({split_raw_fields('record_text')}, field -> {parse_field('field')})"
        return records.selectExpr(
            *extract_file_metadata("path"), "record_text", f"{fields} AS fields"
        ).selectExpr(
            "load_id",
            "file_name",
            *(
                f"get(fields, {index}) AS {quote(name)}"
                for index, name in enumerate(columns)
            ),
            f"IF({is_valid}, NULL, record_text) AS record_text",
        )
