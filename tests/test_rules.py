"""Tests for declarative data quality rules."""

import pytest

from farehouse.errors import RulesFailed
from farehouse.operators.rules import (
    MaxLength,
    NotNull,
    Relationship,
    Unique,
    failing_rows,
    require_passed,
    run_rules,
)
from farehouse.sources.scratch import create_local_df
from tests.compare import to_multiset

RULES = (
    NotNull("children", "parent"),
    MaxLength("children", "name", 2),
    Unique("children", "parent"),
    Unique("children", "parent,name"),
    Relationship("children", "parent", "parents", "id"),
    NotNull("children", "name"),
)


@pytest.fixture
def tables(spark):
    children = [
        (1, "\U0001f695\U0001f695"),
        (1, ""),
        (9, "b"),
        (9, "b"),
        (None, "abc"),
        (None, "abc"),
        (2, "c"),
    ]
    return {
        "children": create_local_df(
            spark, children, {"parent": "int", "name": "string"}
        ),
        "parents": create_local_df(
            spark, [(1,), (1,), (2,), (None,)], {"id": "bigint"}
        ),
    }


def test_run_rules_counts_failures_per_rule(tables):
    assert to_multiset(
        run_rules(tables, RULES), "rule_name", "column_name", "failures", "passed"
    ) == to_multiset(
        [
            ("not_null", "parent", 2, False),
            ("max_length", "name", 2, False),
            ("unique", "parent", 2, False),
            ("unique", "parent,name", 1, False),
            ("relationships", "parent", 2, False),
            ("not_null", "name", 0, True),
        ]
    )


def test_failing_rows_are_listed_once_per_failed_rule(tables):
    assert to_multiset(
        failing_rows(tables, RULES, "children"), "rule_name", "column_name", "parent"
    ) == {
        ("not_null", "parent", None): 2,
        ("max_length", "name", None): 2,
        ("unique", "parent", 1): 2,
        ("unique", "parent", 9): 2,
        ("unique", "parent,name", 9): 2,
        ("relationships", "parent", 9): 2,
    }


def test_require_passed_reports_all_failed_rules(tables):
    require_passed(run_rules(tables, RULES[-1:]).collect())
    with pytest.raises(
        RulesFailed, match="5 of 6 .* relationships on children.parent: 2"
    ):
        require_passed(run_rules(tables, RULES).collect())
