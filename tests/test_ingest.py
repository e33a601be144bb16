"""Tests for landing and staging, using synthetic files and malformed records."""

import csv
from pathlib import Path

import pytest

from farehouse.errors import RejectedInput, SourceUnavailable
from farehouse.plans.compaction import compact_staging
from farehouse.plans.header_staging import (
    column_by_header,
    align_to_ride_schema,
    stage_by_header,
)
from farehouse.plans.landing import (
    validate_landed,
    land_source,
    read_landed,
    read_rejected,
)
from farehouse.plans.quarantine import quarantine_malformed_records, separate_bad_rows
from farehouse.plans.routes import Warehouse, ingest
from farehouse.plans.staging import (
    register_typed_view,
    stage_files,
    stage_pending_runs,
    stage_rows,
)
from farehouse.plans.star import build_star
from farehouse.quality.repeats import audit_loads
from farehouse.rides import MISSING_TOKENS
from farehouse.sources.csv_files import CsvSource
from farehouse.sources.namespace import Namespace
from farehouse.sources.records import file_headers
from farehouse.sources.scratch import create_local_df
from farehouse.tables import (
    ACCEPTED_ROWS,
    BAD_ROWS,
    FACT_BOOKING,
    LANDED_RIDES,
    LOAD_RUNS,
    MALFORMED_RECORDS,
    REFUSED_RECORDS,
    RIDE_HISTORY,
    RUN_LOG,
    STAGED_BY_HEADER,
    STAGED_RIDES,
)
from tests.compare import to_multiset, values
from tests.made_up import EDGE_CASE_TEXTS, HEADER, make_ride_record, staged, write_csv


@pytest.fixture
def source(tmp_path):
    write_csv(
        tmp_path / "source/rides.csv",
        make_ride_record(booking_id="B1", avg_vtat="NaN"),
        "too,short",
    )
    return tmp_path / "source"


def list_landed_files(landing):
    [folder] = landing.folders(LANDED_RIDES)
    return list(Path(folder.removeprefix("file:")).glob("*.csv"))


def test_landed_files_are_plain_csv_with_standard_header(namespace, tmp_path):
    write_csv(
        tmp_path / "in.csv",
        *(make_ride_record(booking_date=text) for text in EDGE_CASE_TEXTS),
        header="other",
    )
    assert land_source(str(tmp_path / "in.csv"), namespace)
    [landed_file] = list_landed_files(namespace)
    with landed_file.open(newline="", encoding="utf-8") as csv_file:
        header, *records = csv.reader(csv_file)
    assert ",".join(header) == HEADER
    assert validate_landed(namespace) == 21
    expected = [
        "" if text in (None, *MISSING_TOKENS) else text for text in EDGE_CASE_TEXTS
    ]
    assert [record[0] for record in records] == expected


def test_landing_is_idempotent_for_valid_and_rejected_records(namespace, source):
    for _ in range(2):
        land_source(str(source), namespace)
    assert to_multiset(read_landed(namespace), "booking_id", "avg_vtat") == to_multiset(
        [("B1", None)]
    )
    assert to_multiset(
        read_rejected(namespace), "file_name", "record_text"
    ) == to_multiset([("rides.csv", "too,short")])


def test_landing_preserves_rejected_records_verbatim(namespace, tmp_path):
    malformed_records = ["," * 21_000, ' 5" gap\\', '"two\r\nlines","\r"', "NA", "#"]
    write_csv(tmp_path / "load_id=3/in.csv", make_ride_record(), *malformed_records)
    land_source(str(tmp_path / "load_id=3"), namespace)
    assert to_multiset(read_rejected(namespace)) == to_multiset(
        (3, "in.csv", text) for text in malformed_records
    )
    assert read_landed(namespace).count() == 1


def test_missing_or_empty_source_falls_back_to_last_landing(
    namespace, source, tmp_path
):
    (tmp_path / "empty").mkdir()
    with pytest.raises(SourceUnavailable):
        land_source(str(tmp_path / "missing"), namespace)
    land_source(str(source), namespace)
    assert not land_source(str(tmp_path / "missing"), namespace)
    assert not land_source(str(tmp_path / "empty"), namespace)
    assert values(read_landed(namespace), "booking_id") == ["B1"]
    with pytest.raises(ValueError, match="blank"):
        land_source(" ", namespace)


def test_unexpected_file_in_landing_folder_fails_load(namespace, source):
    land_source(str(source), namespace)
    write_csv(list_landed_files(namespace)[0].with_name("foreign.csv"), "too,short")
    with pytest.raises(Exception, match="foreign.csv"):
        stage_rows(read_landed(namespace), namespace)
    assert not namespace.has(STAGED_RIDES)
    with pytest.raises(Exception, match="foreign.csv"):
        validate_landed(namespace)


def test_strict_loads_fail_on_malformed_record_without_committing(
    spark, namespace, source
):
    with pytest.raises(RejectedInput, match="too,short"):
        land_source(str(source), namespace, strict=True)
    with pytest.raises(RejectedInput, match="too,short"):
        stage_files(CsvSource(spark, str(source)), namespace, strict=True)
    assert not any(map(namespace.has, (LANDED_RIDES, STAGED_RIDES, REFUSED_RECORDS)))


def test_staging_appends_or_refreshes_with_next_load_id(spark, namespace, source):
    for _ in range(2):
        stage_files(CsvSource(spark, str(source)), namespace)
    assert to_multiset(
        namespace.read(STAGED_RIDES), "load_id", "avg_vtat"
    ) == to_multiset([(1, "NaN"), (2, "NaN")])
    assert values(namespace.read(REFUSED_RECORDS), "load_id") == [1, 2]
    stage_files(CsvSource(spark, str(source)), namespace, refresh=True)
    assert values(namespace.read(STAGED_RIDES), "load_id") == [3]
    assert values(namespace.read(REFUSED_RECORDS), "load_id") == [3]


def test_refresh_from_empty_folder_leaves_staging_unchanged(spark, namespace, tmp_path):
    stage_rows(staged(spark, {}), namespace)
    (tmp_path / "empty").mkdir()
    with pytest.raises(SourceUnavailable, match="no files"):
        stage_files(CsvSource(spark, str(tmp_path / "empty")), namespace, refresh=True)
    assert namespace.read(STAGED_RIDES).count() == 1


def test_staging_with_explicit_load_id_is_idempotent(spark, namespace):
    assert [
        stage_rows(staged(spark, {}), namespace, load_id) for load_id in (7, 7, None)
    ] == [7, 7, 8]
    assert values(namespace.read(STAGED_RIDES), "load_id") == [7, 8]


def test_rejected_records_persist_across_landings_and_are_not_duplicated_on_retry(
    spark, tmp_path
):
    warehouse = Warehouse.under(spark, str(tmp_path / "warehouse"))
    write_csv(tmp_path / "broken.csv", "too,short")
    write_csv(tmp_path / "good.csv", make_ride_record())
    for file_name, load_id in (
        ("broken.csv", 4),
        ("broken.csv", 4),
        ("good.csv", None),
    ):
        ingest(str(tmp_path / file_name), warehouse, load_id)
    assert to_multiset(warehouse.staging.read(REFUSED_RECORDS)) == to_multiset(
        [(4, "broken.csv", "too,short")]
    )
    assert values(warehouse.staging.read(STAGED_RIDES), "load_id") == [5]


def test_pending_runs_fall_back_to_previous_load_and_are_not_reprocessed(
    spark, namespace, tmp_path
):
    write_csv(
        tmp_path / "source/load_id=2/a.csv",
        make_ride_record(),
        make_ride_record(),
        "too,short",
    )
    write_csv(tmp_path / "source/load_id=2/header only.csv")
    for last_run in (2, 3, 3):
        runs_df = create_local_df(
            spark, [(n, None, n == 0) for n in range(last_run + 1)], LOAD_RUNS.columns
        )
        stage_pending_runs(
            runs_df, CsvSource(spark, str(tmp_path / "source")), namespace
        )
    assert to_multiset(namespace.read(RUN_LOG)) == to_multiset(
        [
            (1, "no_input", None, 0, 0, 0),
            (2, "fetched", 2, 2, 2, 2),
            (3, "fallback", 2, 2, 2, 4),
        ]
    )
    assert values(namespace.read(STAGED_RIDES), "load_id") == [2, 2, 3, 3]


def test_header_staging_preserves_all_source_columns(spark, namespace, tmp_path):
    write_csv(
        tmp_path / "first/a.csv",
        "1.5,B1",
        "too,many,fields",
        header="Surge (x1.0),Booking ID",
    )
    write_csv(
        tmp_path / "second/b.csv",
        ",B3,2.5,9",
        header="booking_id,Booking ID,SURGE (X1.0),load_id",
    )
    for folder in ("first", "second"):
        stage_by_header(CsvSource(spark, str(tmp_path / folder)), namespace)
    staged_df = namespace.read(STAGED_BY_HEADER)
    assert {
        (row.load_id, row.file_name): row.fields for row in staged_df.collect()
    } == {
        (1, "a.csv"): [("Surge (x1.0)", "1.5"), ("Booking ID", "B1")],
        (2, "b.csv"): [
            ("booking_id", None),
            ("Booking ID", "B3"),
            ("SURGE (X1.0)", "2.5"),
            ("load_id", "9"),
        ],
    }
    aligned_rows = to_multiset(
        align_to_ride_schema(staged_df), "file_name", "booking_id", "avg_vtat"
    )
    assert aligned_rows == to_multiset([("a.csv", "B1", None), ("b.csv", None, None)])
    assert values(namespace.read(REFUSED_RECORDS), "record_text") == ["too,many,fields"]


def test_many_distinct_headers_do_not_widen_schema(spark, namespace, tmp_path):
    for i in range(1000):
        write_csv(
            tmp_path / f"source/{i}.csv", f"{i},B{i}", header=f"extra's {i},Booking ID"
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionNum", "8")
    stage_by_header(CsvSource(session, str(tmp_path / "source")), namespace)
    staged_df = namespace.read(STAGED_BY_HEADER)
    assert staged_df.columns == list(STAGED_BY_HEADER.columns)
    assert to_multiset(staged_df.select(column_by_header("extra's 999"))) == {
        ("999",): 1,
        (None,): 999,
    }
    assert values(align_to_ride_schema(staged_df), "booking_id") == sorted(
        f"B{i}" for i in range(1000)
    )


def test_malformed_records_are_quarantined_once_per_file_and_record_number(
    spark, namespace, source
):
    quarantine_malformed_records(CsvSource(spark, str(source)).records(), namespace)
    write_csv(source / "later.csv", "too,short", "too,short")
    quarantine_malformed_records(CsvSource(spark, str(source)).records(), namespace)
    assert to_multiset(
        namespace.read(MALFORMED_RECORDS), "file_name", "record_no"
    ) == to_multiset([("rides.csv", 3), ("later.csv", 2), ("later.csv", 3)])


def test_compacted_staging_supports_append_and_recompaction(spark, namespace):
    stage_rows(staged(spark, {}, {}, {"avg_vtat": "4"}), namespace)
    compact_staging(namespace)
    stage_rows(staged(spark, {}, {"avg_vtat": "4.0"}), namespace)
    assert to_multiset(
        compact_staging(namespace),
        "avg_vtat",
        "first_load_id",
        "last_load_id",
        "copies",
    ) == to_multiset([(None, 1, 2, 3), ("4", 1, 1, 1), ("4.0", 2, 2, 1)])
    assert namespace.read(STAGED_RIDES).count() == 3


def test_registered_typed_view_reflects_later_loads(spark, tmp_path):
    staging = Namespace(spark, str(tmp_path), schema="viewed")
    staging.create(STAGED_RIDES)
    register_typed_view(staging)
    stage_rows(staged(spark, {"booking_time": "9:5:0", "avg_vtat": "soon"}), staging)
    view_df = spark.table("viewed.staged_rides_typed")
    assert to_multiset(
        view_df, "booking_time", "avg_vtat", "unreadable_values"
    ) == to_multiset([("09:05:00", None, 1)])


def test_staged_rows_are_split_into_accepted_and_bad_rows(spark, namespace):
    separate_bad_rows(
        staged(spark, {}, {}, {"avg_vtat": "soon"}, {"customer_id": "x" * 51}),
        namespace,
    )
    assert (
        namespace.read(ACCEPTED_ROWS).count(),
        namespace.read(BAD_ROWS).count(),
    ) == (2, 2)


def test_header_detection_does_not_rank_data_records(
    spark, namespace, tmp_path, monkeypatch
):
    write_csv(tmp_path / "source/a.csv", "B1,x", "B2,y", header="Booking ID,note")
    write_csv(tmp_path / "source/b.csv", "z,B3", header="note,booking_id")
    input_counts = []

    def spy_file_headers(records_df):
        input_counts.append(records_df.count())
        return file_headers(records_df)

    monkeypatch.setattr("farehouse.plans.header_staging.file_headers", spy_file_headers)
    stage_by_header(CsvSource(spark, str(tmp_path / "source")), namespace)
    assert input_counts == [2]
    assert values(
        align_to_ride_schema(namespace.read(STAGED_BY_HEADER)), "booking_id"
    ) == ["B1", "B2", "B3"]
