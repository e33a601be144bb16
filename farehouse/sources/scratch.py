"""Intermediate results stored in the cluster's shared checkpoint folder, so they survive executor loss."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farehouse.functions.sql import to_ddl
from farehouse.sources import files

_scratch_folder_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_folders_in_scope: ContextVar[list[str]] = ContextVar("scratch folders")


def create_scratch_folder(spark: SparkSession) -> str:
    """A new, empty folder under ``spark.checkpoint.dir``, or else under Spark's warehouse folder.

    It lasts as long as the application, or as the innermost ``scratch_scope``.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    folder = files.make_temporary_folder(
        spark, checkpoint_dir or spark.conf.get("spark.sql.warehouse.dir")
    )
    _folders_in_scope.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch folders on exit. DataFrames that read them must not be used afterwards."""
    folders: list[str] = []
    token = _folders_in_scope.set(folders)
    try:
        yield
    finally:
        _folders_in_scope.reset(token)
        for folder in folders:
            files.remove_own_folder(spark, folder)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to a scratch Parquet table.

    Unlike a cached or checkpointed DataFrame, the result supports column pruning and has a known size.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark)
    df.write.parquet(f"{folder}/rows")
    materialized_df = spark.read.schema(df.schema).parquet(f"{folder}/rows")
    _scratch_folder_by_df[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the scratch folders of ``materialize`` results that are no longer needed."""
    for df in dfs:
        files.remove_own_folder(df.sparkSession, _scratch_folder_by_df.pop(df))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame of job metadata via Arrow, so it has a known size and needs no Python worker."""
    schema = StructType.fromDDL(to_ddl(columns))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
