"""Tests that tasks write to staging folders without buffering all of their rows. All rows are synthetic."""

import time

import pyarrow as pa

from farehouse.sources.table import MAX_WRITERS_CONF, Table

EVEN = Table("even", {"id": "bigint"})
ODD = Table("odd", {"id": "bigint"})


def test_task_writes_to_both_tables_before_input_is_exhausted(
    spark, namespace, tmp_path
):
    def yield_batches_and_wait_for_files(batches):
        for start in range(0, 200_000, 20_000):
            yield pa.record_batch({"id": range(start, start + 20_000)})
        deadline = time.monotonic() + 30
        while len(list(tmp_path.rglob("part-*.parquet"))) < 2:
            if time.monotonic() > deadline:
                raise TimeoutError("the task holds its rows back")
            time.sleep(0.05)

    df = spark.range(0, 1, 1, 1).mapInArrow(
        yield_batches_and_wait_for_files, "id bigint"
    )
    with namespace.change() as change:
        even_df, odd_df = change.append_split(df, "id % 2 = 0", EVEN, ODD)
    assert [
        tuple(split_df.selectExpr("count(*)", "sum(id % 2)").first())
        for split_df in (even_df, odd_df)
    ] == [
        (100_000, 0),
        (100_000, 100_000),
    ]


def test_write_preserves_session_config(spark, tmp_path):
    session = spark.newSession()
    table = Table("numbers", EVEN.columns, cluster_by="id % 40")
    folders = table.write(session.range(0, 400, 1, 1), str(tmp_path / "default"))
    assert (len(folders), table.scan(session, folders).distinct().count()) == (40, 400)
    assert session.conf.get(MAX_WRITERS_CONF, None) is None
    session.conf.set(MAX_WRITERS_CONF, 3)
    table.write(session.range(0, 5, 1, 1), str(tmp_path / "own"))
    assert session.conf.get(MAX_WRITERS_CONF) == "3"
