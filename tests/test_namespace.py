"""Tests for atomic table changes in a namespace."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from farehouse.errors import ConcurrentModification, MissingTable
from farehouse.parallel import run_concurrently
from farehouse.sources.namespace import Namespace
from farehouse.sources.scratch import create_local_df, materialize, scratch_scope
from farehouse.sources.table import Table
from tests.compare import to_multiset, values
from tests.made_up import write_parquet

ITEMS = Table("items", {"id": "bigint", "shelf": "string"})
OTHER_ITEMS = replace(ITEMS, name="others")
CLUSTERED_ITEMS = replace(ITEMS, cluster_by="shelf")


def items(spark, *rows):
    return create_local_df(spark, rows, ITEMS.columns)


@pytest.fixture
def stocked(spark, namespace):
    with namespace.change() as change:
        change.replace(
            CLUSTERED_ITEMS, items(spark, (1, "a"), (2, "b: 100%"), (3, None))
        )
    return namespace


def test_table_must_be_created_before_read(namespace):
    with pytest.raises(MissingTable):
        namespace.read(ITEMS)
    namespace.create(ITEMS)
    assert namespace.read(ITEMS).dtypes == list(ITEMS.columns.items())
    assert namespace.read(ITEMS).isEmpty()


def test_creating_existing_table_preserves_rows(spark, stocked):
    stocked.create(ITEMS)
    assert values(Namespace(spark, stocked.location).read(ITEMS), "id") == [1, 2, 3]


def test_columns_are_matched_by_name(spark, stocked):
    with stocked.change() as change:
        change.append(
            ITEMS, spark.sql("SELECT 'z' AS shelf, 'ignored' AS other, 4 AS id")
        )
    assert (4, "z") in to_multiset(stocked.read(ITEMS))


def test_added_columns_are_null_in_existing_rows_and_preserved_on_rewrite(
    spark, stocked
):
    with stocked.change() as change:
        change.append(
            ITEMS.with_columns(note="string"),
            spark.sql("SELECT 4 AS id, 'a' AS shelf, 'new' AS note"),
        )
        change.rewrite(ITEMS, lambda df: df, lambda df: df)
        with pytest.raises(ValueError, match="another type"):
            change.read(ITEMS.with_columns(id="string"))
    assert values(stocked.read(ITEMS), "note") == [None, None, None, "new"]


def test_failed_write_leaves_all_tables_unchanged(spark, stocked):
    failing_df = spark.range(100).selectExpr(
        "IF(id = 99, raise_error('stop'), id) AS id", "'a' AS shelf"
    )
    with pytest.raises(PySparkException), stocked.change() as change:
        change.replace(OTHER_ITEMS, items(spark, (9, "z")))
        change.replace(ITEMS, failing_df)
    assert not stocked.has(OTHER_ITEMS)
    assert values(stocked.read(ITEMS), "id") == [1, 2, 3]


def test_writes_are_isolated_until_commit(spark, stocked):
    snapshot_df = stocked.read(ITEMS)
    change = stocked.draft()
    change.replace(ITEMS, change.read(ITEMS).filter("id > 1"))
    assert (change.read(ITEMS).count(), stocked.read(ITEMS).count()) == (2, 3)
    change.commit()
    assert (stocked.read(ITEMS).count(), snapshot_df.count()) == (2, 3)


def test_concurrent_changes_conflict_only_on_same_table(spark, stocked):
    first, unrelated, second = (
        Namespace(spark, stocked.location).draft() for _ in range(3)
    )
    first.append(ITEMS, items(spark, (4, "a")))
    unrelated.append(OTHER_ITEMS, items(spark, (5, "a")))
    second.append(ITEMS, items(spark, (6, "a")))
    first.commit()
    unrelated.commit()
    with pytest.raises(ConcurrentModification):
        second.commit()
    assert values(stocked.read(ITEMS), "id") + values(
        stocked.read(OTHER_ITEMS), "id"
    ) == [1, 2, 3, 4, 5]


@pytest.mark.parametrize("changed_id", [1, 2, 3])
def test_rewrite_replaces_only_affected_folders(stocked, changed_id):
    original_folders = set(stocked.folders(CLUSTERED_ITEMS))
    with stocked.change() as change:
        result_df = change.rewrite(
            CLUSTERED_ITEMS,
            lambda df: df.filter(f"id = {changed_id}"),
            lambda df: df.selectExpr("-id AS id", "shelf", "true AS was_rewritten"),
        )
    assert to_multiset(result_df, "id", "was_rewritten") == to_multiset(
        (-n, True) if n == changed_id else (n, None) for n in (1, 2, 3)
    )
    assert stocked.read(CLUSTERED_ITEMS).columns == ["id", "shelf"]
    assert stocked.unused_folders() == list(
        original_folders - set(stocked.folders(CLUSTERED_ITEMS))
    )
    assert len(stocked.unused_folders()) == 1


def test_attached_files_are_read_in_place_and_never_modified(
    spark, namespace, tmp_path
):
    external_file = tmp_path / "outside.parquet"
    write_parquet(external_file, [{"id": 1, "shelf": "a"}], ITEMS.columns)
    original_bytes = external_file.read_bytes()
    with namespace.change() as change:
        change.attach(ITEMS, str(external_file))
        assert values(change.read(ITEMS), "id") == [1]
        change.rewrite(
            ITEMS, lambda df: df, lambda df: df.selectExpr("id + 1 AS id", "shelf")
        )
    assert values(namespace.read(ITEMS), "id") == [2]
    assert external_file.read_bytes() == original_bytes
    assert namespace.unused_folders() == []


def test_moved_namespace_preserves_tables_and_reports_no_unused_folders(
    spark, stocked, tmp_path
):
    moved_namespace = Namespace(
        spark,
        str(Path(stocked.location.removeprefix("file:")).rename(tmp_path / "moved")),
    )
    assert values(moved_namespace.read(ITEMS), "id") == [1, 2, 3]
    assert moved_namespace.unused_folders() == []


def test_append_split_routes_each_row_to_one_table(spark, namespace):
    with namespace.change() as change:
        change.append_split(
            items(spark, (1, "a"), (2, "b"), (3, None)),
            "shelf = 'a'",
            OTHER_ITEMS,
            ITEMS,
        )
    assert (
        values(namespace.read(OTHER_ITEMS), "id"),
        values(namespace.read(ITEMS), "id"),
    ) == ([1], [2, 3])


def test_catalog_is_updated_on_each_commit(spark, tmp_path):
    namespace = Namespace(spark, str(tmp_path / "the shop"), schema="shop")
    namespace.create(ITEMS)
    assert spark.table("shop.items").isEmpty()
    for row in ((1, "a"), (2, "b")):
        with namespace.change() as change:
            change.append(CLUSTERED_ITEMS, items(spark, row))
    assert to_multiset(spark.table("shop.items")) == to_multiset([(1, "a"), (2, "b")])
    with namespace.change() as change:
        change.replace(
            ITEMS.with_columns(note="string"),
            spark.sql("SELECT 3 AS id, 'c' AS shelf, 'n' AS note"),
        )
    assert to_multiset(spark.table("shop.items")) == to_multiset([(3, "c", "n")])


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_cleanup_deletes_only_replaced_folders_written_by_current_run(
    spark, namespace, tmp_path
):
    previous_run_folder = Path(
        namespace.data_folder.removeprefix("file:"), "items-of-an-earlier-run"
    )
    for folder in (tmp_path / "input", previous_run_folder):
        write_parquet(folder / "rows.parquet", [{"id": 1}], ITEMS.columns)
        with namespace.change() as change:
            change.attach(ITEMS, str(folder))
    with namespace.freeing_replaced() as deleted_folders:
        for item_id in (2, 3):
            with namespace.change() as change:
                change.replace(ITEMS, items(spark, (item_id, "a")))
        namespace.draft().truncate(ITEMS)
    assert len(deleted_folders) == 1 and change.free_replaced() == []
    assert (
        values(namespace.stored_rows(ITEMS), "id") == [1, 3]
        and (tmp_path / "input/rows.parquet").exists()
    )


def test_scratch_tables_are_deleted_on_scope_exit(spark):
    outer_df = materialize(items(spark, (1, "a")))
    with scratch_scope(spark):
        [[scratch_file]] = run_concurrently(
            spark, lambda: materialize(outer_df).inputFiles()
        )
    assert (
        not Path(scratch_file.removeprefix("file://")).exists()
        and outer_df.count() == 1
    )
