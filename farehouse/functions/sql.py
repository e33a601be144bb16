"""Small helpers for composing SQL expressions over many columns."""

from collections.abc import Iterable, Mapping


def quote(name: str) -> str:
    """Quote a column or table name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_identifiers(names: Iterable[str]) -> str:
    """Format names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quote, names))


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to SQL types into a DDL schema string."""
    return ", ".join(f"{quote(name)} {sql_type}" for name, sql_type in columns.items())


def is_in(value: str, candidates: Iterable[str]) -> str:
    """True if the value exactly matches one of the candidate strings."""
    return f"{value} IN ({', '.join(map(literal, candidates))})"


def all_of(conditions: Iterable[str]) -> str:
    """True if every condition holds."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def any_of(conditions: Iterable[str]) -> str:
    """True if any condition holds."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def count_true(conditions: Iterable[str]) -> str:
    """Count the conditions that are true for a row, treating null as false."""
    return (
        "("
        + (" + ".join(f"IF({condition}, 1, 0)" for condition in conditions) or "0")
        + ")"
    )


def concat_matching_names(conditions: Mapping[str, str]) -> str:
    """Join the names of all true conditions with commas. The result is empty if none is true."""
    names = ", ".join(
        f"IF({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"concat_ws(',', {names})"


def explode_rows(rows: Iterable[Mapping[str, str]]) -> str:
    """Explode one input row into the given rows, each a mapping of column names to expressions."""
    structs = (
        ", ".join(f"{literal(name)}, {value}" for name, value in row.items())
        for row in rows
    )
    return (
        "inline(array("
        + ", ".join(f"named_struct({fields})" for fields in structs)
        + "))"
    )


def fingerprint(columns: Iterable[str]) -> str:
    """Compute a 32-byte SHA-256 digest of the columns cast to strings, to shuffle in place of a wide row.

    Length prefixes distinguish null from the empty string and keep column boundaries unambiguous.
    """
    values = [f"string({quote(name)})" for name in columns]
    lengths = [f"string(coalesce(octet_length({value}), -1))" for value in values]
    return f"unhex(sha2(concat_ws(',', {', '.join(lengths + values)}), 256))"
