"""Read records from CSV files of any size using Spark's splittable text reader.

Spark's built-in CSV reader processes a multiline file in a single task. Here each input split assembles its own
lines into records, which requires knowing whether it starts inside a quoted field. A first pass tracks each split's
quote state under both assumptions and emits a small summary, from which the driver resolves the actual state split
by split. Only fragments of the rare records that cross a split boundary are shuffled, and no data is copied.

Lines are merged only when a quoted field is correctly opened and closed. A line with a stray or unterminated quote
remains a separate record, so the result is independent of split boundaries.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import attrgetter, itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

# Serialize this module's code with the tasks, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

QUOTED_CONTENT_PATTERN = r'(?:[^"]|"")*'
FIELD_PATTERN = rf'(?:"{QUOTED_CONTENT_PATTERN}"|[^",]*)'
MULTILINE_START_PATTERN = rf'^(?:{FIELD_PATTERN},)*"{QUOTED_CONTENT_PATTERN}$'
MULTILINE_CONTINUATION_PATTERN = (
    rf'^{QUOTED_CONTENT_PATTERN}(?:",(?:{FIELD_PATTERN},)*"{QUOTED_CONTENT_PATTERN})?$'
)
MULTILINE_END_PATTERN = rf'^{QUOTED_CONTENT_PATTERN}"(?:,{FIELD_PATTERN})*\r?$'
BLANK_LINES = [b"", b"\r"]
OPENED_IN_EARLIER_SPLIT = -1

# A split's file path, byte offset and length. The length is 0 if the split covers the whole file.
SplitKey = tuple[str, int, int]


@dataclass
class SplitContext:
    """File-level state needed to parse a split independently."""

    lines_before: int = 0
    follows_header: bool = False
    continued_record: int | None = None
    is_continued: bool = False


class QuoteBoundaries:
    """Indices of the lines in a batch that could start or end a multiline record, and whether each ending is valid."""

    def __init__(self, lines: pa.Array):
        self.lines = len(lines)
        quoted_indices = np.flatnonzero(pc.match_substring(lines, '"'))
        opens, stays_open, closes = (
            np.asarray(pc.match_substring_regex(lines.take(quoted_indices), pattern))
            for pattern in (
                MULTILINE_START_PATTERN,
                MULTILINE_CONTINUATION_PATTERN,
                MULTILINE_END_PATTERN,
            )
        )
        self.opening = quoted_indices[opens]
        self.ending = quoted_indices[~stays_open]
        self.ends_properly = closes[~stays_open]


class QuoteTracker:
    """Track quote state across a split's lines. ``opened`` is the first line of the currently open record, if any."""

    def __init__(self, starts_in_quotes: bool):
        self.lines = 0
        self.opened = OPENED_IN_EARLIER_SPLIT if starts_in_quotes else None

    def feed(self, boundaries: QuoteBoundaries) -> list[tuple[int, int]]:
        """Consume the next batch and return the first and last line index of each multiline record ending in it."""
        spans, line_index = [], 0
        while True:
            candidates = (
                boundaries.opening if self.opened is None else boundaries.ending
            )
            if (position := candidates.searchsorted(line_index)) == len(candidates):
                self.lines += boundaries.lines
                return spans
            line_index = int(candidates[position])
            if self.opened is None:
                self.opened, line_index = self.lines + line_index, line_index + 1
            elif boundaries.ends_properly[position]:
                spans.append((self.opened, self.lines + line_index))
                self.opened, line_index = None, line_index + 1
            else:
                self.opened = None


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[SplitKey, Iterator[pa.Array]]]:
    def iter_chunks() -> Iterator[tuple[SplitKey, pa.Array]]:
        for path, start, length, line in (batch.columns for batch in batches):
            is_new_split = pc.or_(
                pc.not_equal(path[1:], path[:-1]), pc.not_equal(start[1:], start[:-1])
            )
            for first, end in pairwise(
                [0, *(np.flatnonzero(is_new_split) + 1), len(line)]
            ):
                yield (
                    path[first].as_py(),
                    start[first].as_py(),
                    length[first].as_py(),
                ), line[first:end]

    return (
        (key, map(itemgetter(1), group))
        for key, group in groupby(iter_chunks(), itemgetter(0))
    )


def _summarise_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (path, start, length), chunks in _group_by_split(batches):
        outside_tracker, inside_tracker, closes_record, has_text = (
            QuoteTracker(False),
            QuoteTracker(True),
            False,
            False,
        )
        for lines in chunks:
            outside_tracker.feed(boundaries := QuoteBoundaries(lines))
            closes_record |= any(
                span_start == OPENED_IN_EARLIER_SPLIT
                for span_start, _ in inside_tracker.feed(boundaries)
            )
            has_text = (
                has_text or pc.is_in(lines, pa.array(BLANK_LINES)).false_count > 0
            )
        yield pa.record_batch(
            {
                "path": [path],
                "start": [start],
                "length": [length],
                "lines": [outside_tracker.lines],
                "has_text": [has_text],
                "closes": [closes_record],
                "open_from_outside": pa.array([outside_tracker.opened], pa.int64()),
                "open_from_inside": pa.array([inside_tracker.opened], pa.int64()),
            }
        )


def _resolve_split_contexts(
    summaries: Iterable[Row],
) -> Iterator[tuple[SplitKey, SplitContext]]:
    """Resolve a file's split contexts from ordered summaries. A record spans splits only if a later split closes it."""
    line_count = 0
    has_header = False
    open_record_no = None
    pending_splits = []
    for summary in summaries:
        yield tuple(summary[:3]), (split := SplitContext(line_count, has_header))
        if pending_splits and summary.closes:
            for previous_split, next_split in pairwise([*pending_splits, split]):
                previous_split.is_continued, next_split.continued_record = (
                    True,
                    open_record_no,
                )
        open_line = (
            summary.open_from_inside if pending_splits else summary.open_from_outside
        )
        if open_line is None:
            pending_splits = []
        elif open_line == OPENED_IN_EARLIER_SPLIT:
            pending_splits.append(split)
        else:
            pending_splits = [split]
            open_record_no = line_count + open_line + 1
        line_count = line_count + summary.lines
        has_header = has_header or summary.has_text


def _iter_resolved_lines(
    chunks: Iterator[pa.Array], split: SplitContext
) -> Iterator[tuple[int, pa.Array, list[tuple[int, int]]]]:
    """Buffer a split's lines until their record boundaries are known, then yield (offset, lines, spans to merge)."""
    tracker = QuoteTracker(split.continued_record is not None)
    buffer = []
    offset = 0
    for lines in chunks:
        spans = tracker.feed(QuoteBoundaries(lines))
        buffer.append(lines)
        if (
            resolved_count := (
                tracker.lines if tracker.opened is None else tracker.opened
            )
            - offset
        ) > 0:
            lines = pa.concat_arrays(buffer)
            yield offset, lines[:resolved_count], spans
            buffer = [lines[resolved_count:]]
            offset = offset + resolved_count
    if offset < tracker.lines:
        yield offset, pa.concat_arrays(buffer), (
            [(tracker.opened, tracker.lines)] if split.is_continued else []
        )


def _assemble_records(
    batches: Iterator[pa.RecordBatch],
    splits: Mapping[SplitKey, SplitContext],
    pieces: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield each split's complete records or, if ``pieces`` is true, its fragments of records that span splits."""
    for key, chunks in _group_by_split(batches):
        path, _, length = key
        if length and key not in splits:
            raise RuntimeError(
                f"{path} or the split size changed while it was read; run the job again"
            )
        split = splits[key] if length else SplitContext()
        has_header = split.follows_header
        for offset, lines, spans in _iter_resolved_lines(chunks, split):
            is_start = np.ones(len(lines) + 1, bool)
            is_fragment = np.zeros(len(lines), bool)
            for span_start, span_end in spans:
                start = max(span_start, 0) - offset
                is_start[start + 1 : min(span_end + 1 - offset, len(lines))] = False
                is_fragment[start] = (
                    span_start == OPENED_IN_EARLIER_SPLIT
                    or span_end - offset == len(lines)
                )
            starts = np.flatnonzero(is_start)
            texts = pc.binary_join(
                pa.ListArray.from_arrays(starts, lines.cast(pa.binary())), b"\n"
            )
            line_no = split.lines_before + offset + starts[:-1] + 1
            record_no = line_no.copy()
            is_header = np.zeros(len(texts), bool)
            if offset == 0 and split.continued_record is not None:
                record_no[0] = split.continued_record
            if (
                not has_header
                and (
                    header_index := pc.index(
                        pc.is_in(texts, pa.array(BLANK_LINES)), False
                    ).as_py()
                )
                >= 0
            ):
                has_header = is_header[header_index] = True
            records = {
                "record_no": record_no,
                "is_header": is_header,
                "text": texts,
                "line_no": line_no,
            }
            output_mask = is_fragment[starts[:-1]] == pieces
            yield pa.record_batch(
                {"path": pa.repeat(path, len(texts)), **records}
            ).filter(output_mask)


def read_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each CSV record as ``path``, ``record_no`` (its first line number), ``is_header`` and ``record_text``.

    LF and CRLF line endings may be mixed. Blank lines are skipped, and a file's first record is its header.
    """
    lines = spark.read.text(
        list(paths), lineSep="\n", recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS start",
        "IF(_metadata.file_block_length < _metadata.file_size, _metadata.file_block_length, 0) AS length",
        "binary(value) AS line",
    )
    summaries = lines.filter("length > 0").mapInArrow(
        _summarise_splits,
        "path string, start long, length long, lines long, has_text boolean, closes boolean,"
        " open_from_outside long, open_from_inside long",
    )
    summaries_by_file = groupby(sorted(summaries.collect()), attrgetter("path"))
    splits = {
        key: split
        for _, file_summaries in summaries_by_file
        for key, split in _resolve_split_contexts(file_summaries)
    }

    def assemble(pieces: bool) -> DataFrame:
        schema = (
            "path string, record_no long, is_header boolean, text binary, line_no long"
        )
        assembled = lines.mapInArrow(
            partial(_assemble_records, splits=splits, pieces=pieces), schema
        )
        return assembled.withColumn("text", F.col("text").cast("string"))

    records = assemble(pieces=False).drop("line_no")
    if fragment_splits := [
        key
        for key, split in splits.items()
        if split.is_continued or split.continued_record
    ]:
        lines = lines.filter(
            F.concat_ws(" ", "path", "start").isin(
                [f"{path} {start}" for path, start, _ in fragment_splits]
            )
        )
        merged_text = F.expr(
            r"array_join(sort_array(collect_list(struct(line_no, text))).text, '\n')"
        )
        records = records.union(
            assemble(pieces=True)
            .groupBy("path", "record_no")
            .agg(F.max("is_header"), merged_text)
        )
    strip_cr_expr = r"IF(endswith(text, '\r'), string(substr(binary(text), 1, octet_length(text) - 1)), text)"
    records = records.filter(r"text NOT IN ('', '\r')")
    return records.selectExpr(
        "path", "record_no", "is_header", f"{strip_cr_expr} AS record_text"
    )
