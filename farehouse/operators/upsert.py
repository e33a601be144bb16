"""Key-based upserts of incoming rows into stored rows."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.sql import all_of, quote
from farehouse.operators.joins import lookup_join
from farehouse.operators.sizes import is_small_batch
from farehouse.sources.namespace import Change, Transform
from farehouse.sources.table import Table


def _sort_key(alias: str, columns: Sequence[str]) -> str:
    values = (f"{alias}.{quote(name)}" for name in columns)
    fields = (
        f"'null{index}', {value} IS NULL, 'value{index}', {value}"
        for index, value in enumerate(values)
    )
    return f"named_struct({', '.join(fields)})"


def stored_is_greater(columns: Sequence[str]) -> str:
    """Build a ``refuse_if`` predicate: the stored row sorts after the incoming row by ``columns``, nulls last."""
    return f"{_sort_key('stored', columns)} > {_sort_key('incoming', columns)}"


def upsert(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    refuse_if: str = "false",
) -> DataFrame:
    """Upsert the incoming rows into the stored rows and return the result with an ``outcome`` column.

    An incoming row overwrites every column of the matching stored row, even with nulls (``replaced``), or is added
    if there is no match (``inserted``). If the SQL predicate ``refuse_if``, which can use the aliases ``stored`` and
    ``incoming``, is true, the stored row is kept (``refused``). All other stored rows are ``untouched``.

    Columns are matched by name, and missing incoming columns are treated as null. Keys must be unique on each
    side and remain unique in the result, except that a key containing a null never matches. Stored rows with null
    keys bypass the join to avoid skewing a single task.
    """
    key_not_null = all_of(f"{quote(key)} IS NOT NULL" for key in keys)
    join_condition = all_of(
        f"stored.{quote(key)} = incoming.{quote(key)}" for key in keys
    )
    target_df = (
        stored_df.filter(key_not_null)
        .selectExpr("*", "true AS is_stored")
        .alias("stored")
    )
    source_df = incoming_df.selectExpr("*", "true AS is_incoming").alias("incoming")
    outcome_expr = f"""
        CASE WHEN is_incoming IS NULL THEN 'untouched'
             WHEN is_stored IS NULL THEN 'inserted'
             WHEN {refuse_if} THEN 'refused'
             ELSE 'replaced' END"""
    new_values = {name: f"incoming.{quote(name)}" for name in incoming_df.columns}
    merge_exprs = [
        f"IF(outcome IN ('inserted', 'replaced'), {new_values.get(name, 'NULL')}, stored.{quote(name)}) {quote(name)}"
        for name in stored_df.columns
    ]
    merged_df = target_df.join(source_df, F.expr(join_condition), "full").withColumn(
        "outcome", F.expr(outcome_expr)
    )
    null_key_df = stored_df.filter(f"NOT {key_not_null}").selectExpr(
        "*", "'untouched' AS outcome"
    )
    return merged_df.selectExpr(*merge_exprs, "outcome").unionByName(null_key_df)


def rewrite_keys(
    change: Change, table: Table, keys_df: DataFrame, transform: Transform
) -> DataFrame:
    """Apply ``transform`` to the stored rows matching the distinct keys in ``keys_df`` and return the updated table.

    Only directories with a matching row are rewritten. A small batch of keys is broadcast, so unmatched rows in those
    directories are not shuffled. For a large batch, ``transform`` also receives them and must return them unchanged.
    """
    change.create(table)
    get_matched = partial(
        lookup_join, lookup=keys_df, on=keys_df.columns, how="left_semi"
    )
    get_unmatched = (
        partial(get_matched, how="left_anti")
        if is_small_batch(keys_df, change.read(table))
        else None
    )
    return change.rewrite(table, get_matched, transform, get_unmatched, keys_df)


def upsert_table(
    change: Change,
    table: Table,
    incoming_df: DataFrame,
    keys: Sequence[str],
    refuse_if: str = "false",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Upsert into a stored table, creating it if needed, and return the table with each row's ``outcome``.

    To find the affected rows without computing ``incoming_df`` twice, set ``keys_from`` to a cheaper DataFrame
    containing a superset of its keys.
    """
    keys_df = (incoming_df if keys_from is None else keys_from).select(*keys).distinct()
    merged_df = rewrite_keys(
        change,
        table,
        keys_df,
        lambda stored_df: upsert(stored_df, incoming_df, keys, refuse_if),
    )
    return merged_df.fillna({"outcome": "untouched"})
