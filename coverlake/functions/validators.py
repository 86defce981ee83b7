"""Format validators for contact data. Each returns false, not null, for a missing value."""

from pyspark.sql import Column

from coverlake.functions.repairs import POSTCODE_LENGTH
from coverlake.functions.text import WHITESPACE_PATTERN, matches

# Accepted formats for a social security number, a US ZIP code and an email address.
SSN_PATTERN = r"[0-9]{3}-[0-9]{2}-[0-9]{4}"
US_ZIP_PATTERN = r"[0-9]{5}(?:-[0-9]{4})?"
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"


def is_ssn(text: Column) -> Column:
    """Check for the exact format ``ddd-dd-dddd``."""
    return matches(text, SSN_PATTERN)


def is_postcode(text: Column) -> Column:
    """Check for exactly six digits."""
    return matches(text, f"[0-9]{{{POSTCODE_LENGTH}}}")


def resembles_email(text: Column) -> Column:
    """Check for an @ with a dot somewhere after it."""
    return matches(text, r"(?s)[^@]*+@[^.]*+\..*")


def is_valid_email(text: Column) -> Column:
    """Check for a well-formed email address with no surrounding text or whitespace."""
    return matches(text, EMAIL_PATTERN)


def is_valid_phone(text: Column) -> Column:
    """Check for ten digits with an optional leading country code 1, ignoring non-digits."""
    return matches(text, r"(?:[^0-9]*+1)?(?:[^0-9]*+[0-9]){10}[^0-9]*+")


def is_valid_zip(text: Column) -> Column:
    """Check for a US ZIP or ZIP+4 code, ignoring surrounding whitespace."""
    return _matches_trimmed(text, US_ZIP_PATTERN)


def is_valid_ssn(text: Column) -> Column:
    """Check for the format ``ddd-dd-dddd``, ignoring surrounding whitespace."""
    return _matches_trimmed(text, SSN_PATTERN)


def _matches_trimmed(text: Column, pattern: str) -> Column:
    return matches(text, f"{WHITESPACE_PATTERN}*{pattern}{WHITESPACE_PATTERN}*")
