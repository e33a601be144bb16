"""Validate staged strings against the accepted date, time and number formats, and convert them to typed values.

Spark's built-in casts are too permissive (they accept ``2024`` as a date, non-ASCII digits, and tabs around a
number), so each type first validates its input with a regex. Validation and conversion are separate expressions:
a filter evaluates only the validation, and column pruning removes unused conversions.
Null and the empty string are valid and convert to null, except in ``Text`` columns, which are left unchanged.

The expressions are deliberately short. Spark compiles all conversions for a row into one Java method. Longer
methods take longer to be JIT-compiled, and the JVM never JIT-compiles one larger than 8000 bytes.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from farehouse.functions.sql import all_of

# Accepted formats. Leading and trailing spaces are ignored.
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
TIME_PATTERN = r"(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]"
NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]{1,2})?"

# Spark's cast treats a zero with a large exponent, such as 0e99, as an overflow.
ZERO_WITH_EXPONENT = rf"(?=[+\-0.]++[eE]){NUMBER_PATTERN}"
NONZERO_MAGNITUDE = "[ +-]*+([0.]*+[1-9][^,]*+)"


def _matches_pattern(text: str, pattern: str) -> str:
    return rf"(({text} RLIKE r'\A *+(?:{pattern}) *+\z') IS TRUE)"


def _is_missing_or_matches(text: str, pattern: str) -> str:
    return rf"(({text} RLIKE r'\A(?: *+(?:{pattern}) *+)?\z') IS NOT FALSE)"


class TextType(ABC):
    """Target type of a staged string column. Methods take and return SQL expressions."""

    sql_type: str

    @abstractmethod
    def readable(self, text: str) -> str:
        """True if the string can be converted; never null."""

    @abstractmethod
    def convert(self, text: str) -> str:
        """Convert a string that is known to be valid."""

    def all_readable(self, texts: Sequence[str]) -> str:
        """True if all the strings can be converted; never null."""
        return all_of(map(self.readable, texts))

    def convert_or_null(self, text: str) -> str:
        """Convert a string, or return null if it is invalid."""
        return f"IF({self.readable(text)}, {self.convert(text)}, NULL)"

    def too_long(self, text: str) -> str:
        """True if the string exceeds the typed table's length limit; never null."""
        return "false"

    def loses_digits(self, text: str) -> str:
        """True if converting a valid string loses precision."""
        return "false"


@dataclass(frozen=True)
class Text(TextType):
    """A string of at most ``limit`` code points, stored unchanged."""

    limit: int
    sql_type = "string"

    def readable(self, text: str) -> str:
        return "true"

    def convert(self, text: str) -> str:
        return text

    def too_long(self, text: str) -> str:
        return f"((length({text}) > {self.limit}) IS TRUE)"


@dataclass(frozen=True)
class Date(TextType):
    """A valid Gregorian date in ``year-month-day`` format, from year 0001 onwards."""

    sql_type = "date"

    def readable(self, text: str) -> str:
        is_valid_date = f"{_matches_pattern(text, DATE_PATTERN)} AND try_cast({text} AS date) IS NOT NULL"
        return f"({text} IS NULL OR {text} = '' OR ({is_valid_date}))"

    def convert(self, text: str) -> str:
        return f"IF({text} <> '', try_cast({text} AS date), NULL)"


@dataclass(frozen=True)
class Time(TextType):
    """An ``hour:minute:second`` time with no time zone, stored as an ``HH:mm:ss`` string that sorts chronologically."""

    sql_type = "string"

    def readable(self, text: str) -> str:
        return _is_missing_or_matches(text, TIME_PATTERN)

    def convert(self, text: str) -> str:
        padded = rf"regexp_replace(trim({text}), r'\b([0-9])\b', '0$1')"
        return f"CASE WHEN octet_length(trim({text})) = 8 THEN trim({text}) WHEN {text} <> '' THEN {padded} END"


@dataclass(frozen=True)
class Number(TextType):
    """A decimal number with an optional exponent, rounded half away from zero to ``scale`` places."""

    precision: int = 18
    scale: int = 4

    @property
    def sql_type(self) -> str:
        return f"decimal({self.precision},{self.scale})"

    @property
    def _short_pattern(self) -> str:
        """Fast-path regex for plain numbers that fit even after rounding up. Most values match and skip the cast."""
        safe_digits = self.precision - self.scale - 1
        return rf"[0-9]{{1,{safe_digits}}}+(?:\.[0-9]*+)?+" if safe_digits > 0 else "0"

    def readable(self, text: str) -> str:
        fast_path_check = _is_missing_or_matches(
            text, f"{self._short_pattern}|{ZERO_WITH_EXPONENT}"
        )
        cast_check = f"{_matches_pattern(text, NUMBER_PATTERN)} AND try_cast({text} AS {self.sql_type}) IS NOT NULL"
        return f"({fast_path_check} OR ({cast_check}))"

    def all_readable(self, texts: Sequence[str]) -> str:
        # One regex match over the joined values costs half as much as one match per value.
        # An embedded comma adds an extra field, so the match fails.
        fields = (f"coalesce({text}, '')" for text in texts)
        joined = f"concat_ws(',', '', {', '.join(fields)})"

        def all_missing_or_match(pattern: str) -> str:
            row_pattern = f",(?:{pattern})?+" * len(texts)
            return rf"{joined} RLIKE r'\A{row_pattern}\z'"

        magnitudes = f"try_cast(regexp_extract_all({joined}, ',{NONZERO_MAGNITUDE}') AS array<{self.sql_type}>)"
        # For an absent value, array_contains returns null if and only if the array has a null (here, a failed cast).
        all_fit = f"array_contains({magnitudes}, -1) IS NOT NULL"
        all_well_formed = all_missing_or_match(f" *+{NUMBER_PATTERN} *+")
        return f"({all_missing_or_match(self._short_pattern)} OR ({all_well_formed} AND {all_fit}))"

    def convert(self, text: str) -> str:
        # A zero with an exponent is the only valid number that can fail the cast.
        return f"IF({text} <> '', coalesce(try_cast({text} AS {self.sql_type}), CAST(0 AS {self.sql_type})), NULL)"

    def loses_digits(self, text: str) -> str:
        # Count digits in the string, because the exact value may exceed the precision of any decimal type.
        digits = f"replace(regexp_extract({text}, '[0-9.]+', 0), '.', '')"
        significant_length = f"length(trim(TRAILING '0' FROM {digits}))"
        fraction_length = rf"length(regexp_extract({text}, r'\.([0-9]*)', 1))"
        exponent = f"coalesce(int(nullif(regexp_extract({text}, '[eE]([+-]?[0-9]{{1,2}})', 1), '')), 0)"
        required_scale = f"{fraction_length} - (length({digits}) - {significant_length}) - {exponent}"
        return f"({significant_length} > 0 AND {required_scale} > {self.scale})"


def second_of_day(time: str) -> str:
    """Convert an ``HH:mm:ss`` value to seconds since midnight."""
    return f"(int(substr({time}, 1, 2)) * 3600 + int(substr({time}, 4, 2)) * 60 + int(substr({time}, 7, 2)))"
