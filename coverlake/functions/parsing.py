"""Parse strings into typed values. Invalid input returns null instead of raising an error.

Spark's casts accept values that are invalid in source data ("2025" as a date, "12.5f" as a number),
so each value is validated against a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverlake.functions.text import matches, upper_code

NUMBER_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
TIMEZONE_PATTERN = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"


def cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    """Cast ``text`` to ``data_type``; null unless it fully matches ``pattern`` and is castable."""
    return F.when(matches(text, pattern), text.try_cast(data_type))


def strict_date(text: Column) -> Column:
    """Parse a valid ``YYYY-MM-DD`` date, ignoring surrounding spaces."""
    return cast_if_matches(F.trim(text), DATE_PATTERN, "date")


def lenient_date(text: Column) -> Column:
    """Parse a valid ``YYYY-MM-DD`` date, also accepting slashes as separators."""
    return strict_date(F.replace(text, F.lit("/"), F.lit("-")))


def wall_clock(text: Column) -> Column:
    """Parse ``YYYY-MM-DD[ T]HH:MM:SS`` as ``timestamp_ntz``, ignoring any time zone suffix."""
    local_time = F.regexp_extract(
        F.trim(text), rf"^({DATE_PATTERN}[ T]{TIME_PATTERN}){TIMEZONE_PATTERN}?\z", 1
    )
    return local_time.try_cast("timestamp_ntz")


def strict_amount(text: Column, data_type: str) -> Column:
    """Parse ``[sign]digits[.digits]``. Decimals round half away from zero; overflow gives null."""
    return cast_if_matches(F.trim(text), NUMBER_PATTERN, data_type)


def lenient_amount(text: Column, data_type: str = "double") -> Column:
    """Parse an amount, allowing commas as digit group separators."""
    return cast_if_matches(
        F.replace(F.trim(text), F.lit(",")), NUMBER_PATTERN, data_type
    )


def yes_or_no(text: Column) -> Column:
    """Parse Y/YES as true and N/NO as false, case-insensitively."""
    normalized = upper_code(text)
    return F.when(normalized.isin("Y", "YES", "N", "NO"), normalized.startswith("Y"))
