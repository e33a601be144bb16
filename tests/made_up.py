"""Builders for small test datasets. All bookings, IDs and malformed values are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from farehouse.functions.text_types import Number
from farehouse.queries.snapshot import DECLARED
from farehouse.rides import CSV_HEADERS, RIDE_COLUMNS, RIDE_TYPES
from farehouse.sources.scratch import create_local_df
from farehouse.tables import STAGED_RIDES, TYPED_RIDES

HEADER = ",".join(CSV_HEADERS.values())
NUMBER_COLUMNS = [
    name for name, column_type in RIDE_TYPES.items() if isinstance(column_type, Number)
]
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,4)": pa.decimal128(18, 4),
}
SNAPSHOT_COLUMNS = {
    **{name: table.columns for name, table in DECLARED.items()},
    "customer": {"c_custkey": "bigint", "c_name": "string"},
    "orders": {"o_orderkey": "bigint", "o_custkey": "bigint"},
    "lineitem": {
        "l_orderkey": "bigint",
        "l_partkey": "bigint",
        "l_suppkey": "bigint",
        "l_linenumber": "int",
        "l_quantity": "double",
        "l_extendedprice": "double",
        "l_shipdate": "timestamp_ntz",
    },
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    " NA",
    "none",
    "#N/A",
    "#hash",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash",
    "\\",
    "\\N",
    '\\"',
    "two\nlines",
    "\n",
    "\n\nthree\n",
    "dos\r\nline",
    "lone\rreturn",
    "tab\t",
    " padded ",
    "Café",
    "Café",
    "CAFÉ",
    "\U0001f695",
    "～",
    "\U0001f695" * 50,
    "x" * 50,
    "x" * 50 + " ",
    "y" * 300,
]
PARSEABLE_VALUES = {
    "booking_date": [
        None,
        "",
        "2024-10-1",
        " 2024-12-31 ",
        "2024-02-29",
        "2025-01-01",
        "0001-01-01",
        "9999-12-31",
        "1582-10-10",
    ],
    "booking_time": [None, "", "9:5:0", " 23:59:59 ", "0:00:00", "09:05:00", "10:1:10"],
    "number": [
        None,
        "",
        "4",
        "4.0",
        "4.",
        ".5",
        "+1",
        "-0",
        "1e0",
        "5E1",
        "1.25e+02",
        " 4.5 ",
        "1.23456",
        "1.50000",
        "-2.00005",
        "12345e-5",
        "000000000000000004",
    ],
}
UNPARSEABLE_VALUES = {
    "booking_date": [
        " ",
        "2023-02-29",
        "0000-01-01",
        "2024",
        "24-01-01",
        "2024-01-01\n",
        "2024-01-01T00",
        "null",
    ],
    "booking_time": [
        " ",
        "24:00:00",
        "12:60:00",
        "12:00:60",
        "12:00",
        "1:2:3.4",
        "\t1:2:3",
        "noon",
    ],
    "number": [
        " ",
        "NaN",
        "inf",
        "1,5",
        "1e100",
        "1e20",
        ".",
        "-",
        "4\n",
        "٤",
        "1d",
        "99999999999999.99995",
    ],
}


def make_staged_row(**overrides) -> dict:
    """Build a staged row from valid defaults and the given column overrides."""
    defaults = {
        "load_id": 1,
        "booking_date": "2024-05-01",
        "booking_time": "12:00:00",
        "booking_id": "B1",
        "booking_status": "Completed",
        "customer_id": "C1",
        "vehicle_type": "Sedan",
    }
    return {**dict.fromkeys(STAGED_RIDES.columns), **defaults, **overrides}


def make_typed_row(**overrides) -> dict:
    """Build a typed row from valid defaults and the given column overrides."""
    row = {**make_staged_row(booking_date=date(2024, 5, 1)), **overrides}
    return {
        name: as_decimal(row[name]) if name in NUMBER_COLUMNS else row[name]
        for name in RIDE_COLUMNS
    }


def as_decimal(number) -> Decimal | None:
    """Convert a number or numeric string to a Decimal, preserving None."""
    return None if number is None else Decimal(str(number))


def make_df(spark: SparkSession, rows: list[dict], columns) -> DataFrame:
    """Create a DataFrame with the given columns from row dictionaries."""
    return create_local_df(
        spark, ([row.get(name) for name in columns] for row in rows), columns
    )


def staged(spark: SparkSession, *row_overrides: dict) -> DataFrame:
    """Create a staging DataFrame with one row per dictionary of column overrides."""
    return make_df(
        spark,
        [make_staged_row(**overrides) for overrides in row_overrides],
        STAGED_RIDES.columns,
    )


def make_rides_df(spark: SparkSession, *row_overrides: dict) -> DataFrame:
    """Create a typed rides DataFrame with one row per dictionary of column overrides."""
    return make_df(
        spark,
        [make_typed_row(**overrides) for overrides in row_overrides],
        TYPED_RIDES.columns,
    )


def format_csv_record(values, quote_all: bool = False) -> str:
    """Format a CSV record, writing null as an empty field and an empty string as a pair of quotes."""

    def format_field(value: str | None) -> str:
        needs_quotes = value is not None and (
            quote_all or value == "" or any(char in value for char in ',"\r\n')
        )
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value or ""

    return ",".join(map(format_field, values))


def make_ride_record(**overrides) -> str:
    """Build a ride CSV record from valid defaults and the given column overrides."""
    row = make_staged_row(**overrides)
    return format_csv_record(row[name] for name in RIDE_COLUMNS)


def write_csv(
    path: Path, *records: str, header: str = HEADER, line_end: str = "\n"
) -> None:
    """Write a source CSV file with the given header and records."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(record + line_end for record in (header, *records)).encode()
    )


def write_parquet(path: Path, rows: list[dict], columns) -> None:
    """Write row dictionaries to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        (name, ARROW_TYPES[column_type]) for name, column_type in columns.items()
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_snapshot(snapshot_dir: Path, **tables: list[dict]) -> str:
    """Write a Parquet snapshot and return its path. Omitted tables are written with no rows."""
    for name, columns in SNAPSHOT_COLUMNS.items():
        write_parquet(snapshot_dir / f"{name}.parquet", tables.get(name, []), columns)
    return str(snapshot_dir)


class EdgeCaseTables:
    """Seeded generator of tables with frequent key collisions and mostly edge-case values."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def _texts(self) -> dict:
        choices_by_column = {
            "booking_id": [
                None,
                "",
                "b1",
                "B1 ",
                '"B1"',
                *(f"B{n}" for n in range(60)),
            ],
            "booking_status": ["Completed", "Completed", "Cancelled", "completed"],
            "customer_id": [
                None,
                "",
                "～",
                "\U0001f695",
                *["BIG"] * 20,
                *(f"C{n}" for n in range(40)),
            ],
            "vehicle_type": [
                None,
                "",
                "Sedan",
                "Sedan",
                "sedan",
                "Van",
                "～",
                "\U0001f695",
            ],
        }
        locations = [
            "Old Hall",
            "old  hall ",
            "OLD HALL",
            "Café",
            "Café",
            "Cafe",
            "Quay",
            None,
        ]
        return {
            name: self.pick(
                EDGE_CASE_TEXTS
                if self.random.random() < 0.12
                else choices_by_column.get(name, locations)
            )
            for name in RIDE_COLUMNS
        }

    def _raw(self) -> dict:
        row = self._texts()
        for name in ("booking_date", "booking_time", *NUMBER_COLUMNS):
            choices = (
                UNPARSEABLE_VALUES if self.random.random() < 0.02 else PARSEABLE_VALUES
            )
            row[name] = self.pick(choices.get(name, choices["number"]))
        return row

    def _typed(self) -> dict:
        numbers = [
            None,
            None,
            1,
            1,
            1,
            0,
            2,
            4,
            "4.5",
            "7.5",
            -3,
            125,
            "99999999999999.9999",
        ]
        dates = [
            None,
            date(2024, 9, 30),
            date(2024, 10, 1),
            date(2024, 10, 7),
            date(2024, 12, 31),
            date(1969, 12, 31),
        ]
        times = [
            None,
            "",
            "noon",
            "23:45:00",
            "23:59:59",
            "00:00:00",
            "0:15:0",
            "00:15:01",
            "00:29:59",
            "00:30:00",
        ]
        return {
            **self._texts(),
            **{name: as_decimal(self.pick(numbers)) for name in NUMBER_COLUMNS},
            "booking_date": self.pick(dates),
            "booking_time": self.pick(times),
            "driver_id": self.pick([None, 1, 2, 3, 4, 99]),
        }

    def _staging(self) -> list[dict]:
        loads = {load_id: [self._raw() for _ in range(60)] for load_id in (1, 2, 7)}
        loads[2] += (
            loads[1][:10]
            + [{**row, "avg_vtat": "77"} for row in loads[1][10:20]]
            + loads[2][:3]
        )
        loads[4] = loads[2][::-1]
        loads[5] = loads[4][1:] + loads[4][5:6]
        loads[9] = loads[1]
        return [
            {**row, "load_id": load_id}
            for load_id, rows in loads.items()
            for row in rows
        ]

    def _records(self) -> list[dict]:
        standard_header = list(CSV_HEADERS.values())
        edge_case_header = [
            "booking_id",
            "Booking ID",
            "DATE",
            "",
            "load_id",
            "a\nb",
            "x.y `z`",
            "Time",
            "Time",
            "time",
        ]
        files = {
            (11, "plain.csv"): (standard_header, 40),
            (11, "_with space+100%.csv"): (list(RIDE_COLUMNS), 15),
            (13, "sub/dir=1.csv"): (
                [standard_header[1], standard_header[0], *standard_header[2:]],
                15,
            ),
            (13, "007"): ([*standard_header, 'Surge, "x"'], 15),
            (13, ""): (standard_header[:-1], 15),
            (15, "plain.csv"): (edge_case_header, 15),
            (16, "only header.csv"): (standard_header, 0),
        }
        records = []
        for (load_id, file_name), (header, row_count) in files.items():
            texts = [format_csv_record(header, quote_all=load_id == 13)]
            for _ in range(row_count):
                field_count = self.pick([len(header)] * 5 + [21, 21, 2, 20, 22])
                values = [*self._raw().values(), self.pick(EDGE_CASE_TEXTS)][
                    :field_count
                ]
                texts.append(
                    format_csv_record(values, quote_all=self.random.random() < 0.2)
                )
            texts += [texts[0], texts[-1], '""', " "] if row_count else []
            records += [
                {
                    "load_id": load_id,
                    "file_name": file_name,
                    "record_no": 17_000 * index - 5,
                    "record_text": text,
                }
                for index, text in enumerate(texts)
            ]
        return self.random.sample(records, len(records))

    def _line(self) -> dict:
        numbers = [None, 1.0, 2.5, float("nan"), float("inf")]
        cutoff = datetime(1998, 1, 1)
        return {
            "l_orderkey": self.pick(range(12)),
            "l_linenumber": self.pick([None, 1, 2]),
            "l_partkey": self.pick([None, 1]),
            "l_suppkey": self.pick([None, 1]),
            "l_quantity": self.pick(numbers),
            "l_extendedprice": self.pick(numbers),
            "l_shipdate": self.pick(
                [None, cutoff, cutoff - timedelta(microseconds=1), datetime(1995, 1, 1)]
            ),
        }

    def all(self) -> dict[str, list[dict]]:
        """Generate rows for every snapshot table, keyed by table name."""
        ids = [None] * 8 + ["", "b1", *(f"B{n}" for n in range(20, 300))]
        stored_rides = [
            {**self._typed(), "booking_id": booking_id} for booking_id in ids
        ]
        dimension_rows = [self._typed() for _ in range(30)]
        return {
            "ride_staging": self._staging(),
            "source_records": self._records(),
            "load_runs": [
                {
                    "load_id": load_id,
                    "started_at": datetime(2025, 2, 13) + timedelta(load_id, 3600),
                    "is_staged": load_id < 9,
                }
                for load_id in (1, 2, 4, 5, 10, 11, 12, 14, 16, 17)
            ],
            "stored_rides": stored_rides,
            "stored_customers": dimension_rows + dimension_rows[:5],
            "stored_drivers": [
                row
                for row in dimension_rows + dimension_rows[:5]
                if row["driver_id"] != 99
            ],
            "stored_facts": stored_rides[:40]
            + stored_rides[20:60]
            + [self._typed() for _ in range(40)],
            "customer": [
                {"c_custkey": key, "c_name": self.pick(EDGE_CASE_TEXTS)}
                for key in range(60)
            ],
            "orders": [
                {"o_orderkey": key, "o_custkey": self.pick([None, 1, 2, 100])}
                for key in range(9)
            ],
            "lineitem": [self._line() for _ in range(120)],
            "stored_quarantine": [
                {**row, "quarantine_id": 3 * index}
                for index, row in enumerate(self._staging())
            ],
        }
