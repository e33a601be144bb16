"""Declarative data quality rules: not null, maximum length, unique and relationships."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from farehouse.errors import RulesFailed
from farehouse.functions.sql import all_of, any_of, explode_rows, literal, quote
from farehouse.functions.text_types import Text
from farehouse.operators.joins import lookup_join
from farehouse.sources.scratch import materialize

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Rule(ABC):
    """A data quality rule on a table column. Key rules accept a composite key as a comma-separated string."""

    table: str
    column: str

    @property
    @abstractmethod
    def name(self) -> str:
        """The rule type shown in results."""

    def labels(self) -> dict[str, str]:
        """Return the SQL literals that identify the rule in a result row."""
        values = {
            "table_name": self.table,
            "column_name": self.column,
            "rule_name": self.name,
        }
        return {label: literal(value) for label, value in values.items()}


class RowRule(Rule):
    """A rule evaluated independently for each row."""

    @abstractmethod
    def violation(self) -> str:
        """Return the SQL predicate that matches failing rows."""


class KeyRule(Rule):
    """A rule evaluated per key. Keys containing a null are exempt.

    Rows are pre-aggregated by key, so a skewed key is reduced to one row before it is compared.
    """

    # SQL expression for a key's failure count, in terms of ``key_rows`` and ``has_parent``.
    failures_of_key: ClassVar[str]

    @property
    def key(self) -> list[str]:
        """The key column names."""
        return self.column.split(",")

    def key_counts(self, tables: Tables) -> DataFrame:
        """Return each fully non-null key with its row count in ``key_rows``."""
        non_null_df = tables[self.table].filter(
            all_of(f"{quote(name)} IS NOT NULL" for name in self.key)
        )
        return non_null_df.groupBy(*self.key).agg(F.count("*").alias("key_rows"))

    @abstractmethod
    def failing_keys(self, tables: Tables) -> DataFrame:
        """Return each failing key with its failure count in ``failures``."""


class NotNull(RowRule):
    """Fails once per row in which the column is null. The empty string is not null."""

    name = "not_null"

    def violation(self) -> str:
        return f"{quote(self.column)} IS NULL"


@dataclass(frozen=True)
class MaxLength(RowRule):
    """Fails once per row whose value is longer than ``limit`` code points."""

    limit: int
    name = "max_length"

    def violation(self) -> str:
        return Text(self.limit).too_long(quote(self.column))


class Unique(KeyRule):
    """Fails once per duplicated key."""

    name = "unique"
    failures_of_key = "IF(key_rows > 1, 1, 0)"

    def failing_keys(self, tables: Tables) -> DataFrame:
        return (
            self.key_counts(tables)
            .filter("key_rows > 1")
            .select(*self.key, F.lit(1).alias("failures"))
        )


@dataclass(frozen=True)
class Relationship(KeyRule):
    """Fails once per row whose foreign key is missing from the parent table."""

    parent_table: str
    parent_column: str
    name = "relationships"
    failures_of_key = "IF(has_parent, 0, key_rows)"

    def failing_keys(self, tables: Tables) -> DataFrame:
        parent_keys_df = (
            tables[self.parent_table]
            .select(*self.parent_column.split(","))
            .toDF(*self.key)
            .distinct()
        )
        orphans_df = self.key_counts(tables).join(parent_keys_df, self.key, "left_anti")
        return orphans_df.withColumnRenamed("key_rows", "failures")


def _explode_rule_keys(tables: Tables, rules: Sequence[Rule], table: str) -> DataFrame:
    """Explode each row into one copy per child or parent key that the rules read from it, with at least one copy.

    Each rule gets its own key columns. The first copy of a row also carries the row rule violation flags.
    """
    key_specs, violations = [], {}
    for index, rule in enumerate(rules):
        if rule.table == table and isinstance(rule, RowRule):
            violations[f"fails_{index}"] = rule.violation()
        elif rule.table == table:
            key_specs.append((index, False, rule.key))
        if isinstance(rule, Relationship) and rule.parent_table == table:
            key_specs.append((index, True, rule.parent_column.split(",")))
    projections = [
        {"rule_no": str(index), "is_parent": str(is_parent)}
        | {
            f"key_{index}_{position}": quote(name)
            for position, name in enumerate(key_columns)
        }
        for index, is_parent, key_columns in key_specs or [(-1, False, [])]
    ]
    projections[0] |= violations
    null_defaults = {name: "NULL" for projection in projections for name in projection}
    return tables[table].selectExpr(
        explode_rows(null_defaults | projection for projection in projections)
    )


def run_rules(tables: Tables, rules: Sequence[Rule]) -> DataFrame:
    """Return one result per rule: ``table_name``, ``column_name``, ``rule_name``, ``failures`` and ``passed``.

    Each table is scanned once, and a single shuffle counts the child and parent keys of all rules.
    """
    names = {rule.table for rule in rules} | {
        rule.parent_table for rule in rules if isinstance(rule, Relationship)
    }
    exploded = [_explode_rule_keys(tables, rules, name) for name in sorted(names)]
    exploded = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), exploded
    )
    key_stats_df = exploded.groupBy(
        "rule_no", *(name for name in exploded.columns if name.startswith("key_"))
    ).agg(
        F.expr("count_if(NOT is_parent) AS key_rows"),
        F.expr("max(is_parent) AS has_parent"),
        *(
            F.count_if(name).alias(name)
            for name in exploded.columns
            if name.startswith("fails_")
        ),
    )

    def count_failures(index: int, rule: Rule) -> str:
        if isinstance(rule, RowRule):
            return f"coalesce(sum(fails_{index}), 0)"
        key_not_null = all_of(
            f"key_{index}_{position} IS NOT NULL" for position in range(len(rule.key))
        )
        return f"coalesce(sum(IF({key_not_null}, {rule.failures_of_key}, 0L)), 0)"

    results_expr = explode_rows(
        {**rule.labels(), "failures": count_failures(i, rule)}
        for i, rule in enumerate(rules)
    )
    return key_stats_df.agg(F.expr(results_expr)).selectExpr(
        "*", "failures = 0 AS passed"
    )


def failing_rows(tables: Tables, rules: Sequence[Rule], table: str) -> DataFrame:
    """Return a table's failing rows, once per violated rule, with ``rule_name`` and ``column_name``."""
    df = tables[table]
    table_rules = [rule for rule in rules if rule.table == table]
    failures = []
    if row_rules := [rule for rule in table_rules if isinstance(rule, RowRule)]:
        checks_expr = explode_rows(
            {**rule.labels(), "has_failed": rule.violation()} for rule in row_rules
        )
        invalid_df = df.filter(any_of(rule.violation() for rule in row_rules))
        failures.append(
            invalid_df.selectExpr("*", checks_expr)
            .filter("has_failed")
            .drop("has_failed")
        )
    for rule in (rule for rule in table_rules if isinstance(rule, KeyRule)):
        keys_df = materialize(rule.failing_keys(tables).select(*rule.key))
        failures.append(
            lookup_join(df, keys_df, rule.key, "left_semi").selectExpr(
                "*", explode_rows([rule.labels()])
            )
        )
    return reduce(DataFrame.unionByName, failures).select(
        "rule_name", "column_name", *df.columns
    )


def require_passed(results: Sequence[Row]) -> None:
    """Raise ``RulesFailed``, listing every failed rule, if any collected ``run_rules`` result failed."""
    messages = [
        f"{result.rule_name} on {result.table_name}.{result.column_name}: {result.failures}"
        for result in results
        if not result.passed
    ]
    if messages:
        raise RulesFailed(
            f"{len(messages)} of {len(results)} data tests failed ({'; '.join(sorted(messages))})"
        )
