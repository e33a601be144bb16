"""DuckDB SQL equivalents of the queries in ``queries.orders``."""

from farehouse.queries.checks_sql import (
    max_length,
    not_null,
    relationship,
    union_test_results,
    unique,
)

MERGED_LINES = """
    WITH sides AS (
        SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey, l_quantity, l_extendedprice, l_shipdate,
               coalesce(l_shipdate >= '1998-01-01', true) AS is_incoming
        FROM lineitem
        QUALIFY row_number() OVER (
            PARTITION BY is_incoming, l_orderkey, l_linenumber
            ORDER BY l_shipdate DESC NULLS FIRST, l_partkey DESC NULLS FIRST, l_suppkey DESC NULLS FIRST,
                     l_quantity DESC NULLS FIRST, l_extendedprice DESC NULLS FIRST) = 1),
    paired AS (SELECT *, count(l_linenumber) OVER (PARTITION BY l_orderkey, l_linenumber) = 2 AS is_paired FROM sides)
    SELECT * EXCLUDE (is_incoming, is_paired),
           CASE WHEN is_paired THEN 'replaced' WHEN is_incoming THEN 'inserted' ELSE 'untouched' END AS outcome
    FROM paired WHERE is_incoming OR NOT is_paired"""

ORDER_TESTS = union_test_results(
    not_null("orders", "o_custkey"),
    not_null("lineitem", "l_shipdate"),
    unique("orders", "o_orderkey"),
    unique("customer", "c_name"),
    unique("lineitem", "l_orderkey,l_linenumber"),
    relationship("orders", "o_custkey", "customer", "c_custkey"),
    relationship("lineitem", "l_orderkey", "orders", "o_orderkey"),
    max_length("customer", "c_name", 50),
)
