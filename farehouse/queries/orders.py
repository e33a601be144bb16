"""Queries that apply the shared operators to an orders schema, where line items have a two-column composite key."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.operators.dedupe import latest_per_key
from farehouse.operators.rules import (
    MaxLength,
    NotNull,
    Relationship,
    Unique,
    run_rules,
)
from farehouse.operators.upsert import upsert
from farehouse.queries.snapshot import read_table, workspace
from farehouse.sources.table import Table

LINE_KEY = ("l_orderkey", "l_linenumber")
LINE_ORDER_COLUMNS = (
    "l_shipdate",
    "l_partkey",
    "l_suppkey",
    "l_quantity",
    "l_extendedprice",
)
MERGED_LINES = Table(
    "merged_lines",
    {
        "l_orderkey": "bigint",
        "l_linenumber": "int",
        "l_partkey": "bigint",
        "l_suppkey": "bigint",
        "l_quantity": "double",
        "l_extendedprice": "double",
        "l_shipdate": "timestamp_ntz",
        "outcome": "string",
    },
)

ORDER_RULES = (
    Unique("customer", "c_name"),
    MaxLength("customer", "c_name", 50),
    Unique("orders", "o_orderkey"),
    NotNull("orders", "o_custkey"),
    Relationship("orders", "o_custkey", "customer", "c_custkey"),
    Unique("lineitem", ",".join(LINE_KEY)),
    NotNull("lineitem", "l_shipdate"),
    Relationship("lineitem", "l_orderkey", "orders", "o_orderkey"),
)


def composite_key_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all other line items into those shipped before 1998 and return each row with its merge outcome."""
    line_items_df = read_table(spark, data_dir, "lineitem").select(
        *LINE_KEY, *LINE_ORDER_COLUMNS
    )
    is_before_cutoff = "(l_shipdate < TIMESTAMP_NTZ '1998-01-01') IS TRUE"
    existing_df = latest_per_key(
        line_items_df.filter(is_before_cutoff), LINE_KEY, LINE_ORDER_COLUMNS
    )
    incoming_df = latest_per_key(
        line_items_df.filter(f"NOT ({is_before_cutoff})"), LINE_KEY, LINE_ORDER_COLUMNS
    )
    with workspace(spark, data_dir).change() as transaction:
        return transaction.replace(
            MERGED_LINES, upsert(existing_df, incoming_df, LINE_KEY)
        )


def order_table_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality tests in ``ORDER_RULES`` on customers, orders and line items."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("customer", "orders", "lineitem")
    }
    return run_rules(tables, ORDER_RULES)
