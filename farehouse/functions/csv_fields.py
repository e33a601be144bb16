"""Parse CSV records with an unknown number of fields, which ``from_csv`` cannot do as it needs a fixed schema.

Fields are comma-separated and may be enclosed in double quotes. Embedded quotes are escaped by doubling them.
"""

FIELD_PATTERN = r',((?:"[^"]*+")++|[^,]*+)'
WELL_QUOTED_FIELD = r'(?:(?:"[^"]*+")++|[^",]*+)'


def is_well_quoted(record: str) -> str:
    """False if the record has a quote in an unquoted field, text after a closing quote, or no closing quote."""
    return rf"""(NOT contains({record}, '"') OR {record} RLIKE r'^{WELL_QUOTED_FIELD}(?:,{WELL_QUOTED_FIELD})*+\z')"""


def split_raw_fields(record: str) -> str:
    """Split a record into an array of fields, preserving quotes. Records without quotes use a plain split."""
    regex_fields = f"regexp_extract_all(concat(',', {record}), r'{FIELD_PATTERN}', 1)"
    return f"""IF(contains({record}, '"'), {regex_fields}, split({record}, ','))"""


def unquote(field: str) -> str:
    """Remove CSV quoting from a raw field."""
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""IF(startswith({field}, '"'), {unquoted}, {field})"""


def parse_field(field: str) -> str:
    """Parse a raw field for staging. An empty field becomes null if unquoted, or the empty string if quoted."""
    return f"IF({field} = '', NULL, {unquote(field)})"


def parse_header(record: str) -> str:
    """Parse a header record into an array of column names."""
    return f"transform({split_raw_fields(record)}, field -> {unquote('field')})"
