"""Test the error bounds of sketch-based queries against exact counts computed in plain Python."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from farehouse.quality.sketches import KEY_COLUMNS
from farehouse.queries import checks
from farehouse.rides import RIDE_COLUMNS
from tests.made_up import EdgeCaseTables, write_snapshot


@pytest.fixture(scope="module", params=["large", "awkward", "empty"])
def snapshot(request, data_dir, tmp_path_factory):
    if request.param == "large":
        return str(data_dir / "sf0.1")
    tables = EdgeCaseTables(3).all() if request.param == "awkward" else {}
    return write_snapshot(tmp_path_factory.mktemp(request.param), **tables)


def read_columns(snapshot, table, *columns):
    return pq.read_table(
        f"{snapshot}/{table}.parquet", columns=list(columns)
    ).to_pydict()


def group_by_key(keys, values):
    groups = defaultdict(list)
    for key, value in zip(keys, values):
        groups[key] += [] if value is None else [value]
    return groups


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (estimate == 0) == (
        exact == 0
    )


def test_approx_cardinality_is_within_tolerance(spark, snapshot):
    staged = read_columns(snapshot, "ride_staging", "load_id", *RIDE_COLUMNS)
    non_null_values = {
        (load_id, column): values
        for column in RIDE_COLUMNS
        for load_id, values in group_by_key(staged["load_id"], staged[column]).items()
    }
    actual = checks.approx_column_cardinality(spark, snapshot).collect()
    assert len(actual) == len(non_null_values)
    for load_id, column, non_null_count, approx_distinct in actual:
        assert non_null_count == len(non_null_values[load_id, column])
        assert is_close(approx_distinct, len(set(non_null_values[load_id, column])))


def test_hot_keys_match_exact_counts(spark, snapshot):
    expected = [
        (column, value, count)
        for column, values in read_columns(
            snapshot, "ride_staging", *KEY_COLUMNS
        ).items()
        for value, count in Counter(values).items()
        if 100 * count >= len(values)
    ]
    assert Counter(
        map(tuple, checks.approx_hot_keys(spark, snapshot).collect())
    ) == Counter(expected)
