"""Fix common data entry errors in source data. Nulls are preserved."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverlake.functions.text import blank_to_null

# Email domain that is known to appear without its @ in source data.
DEFAULT_EMAIL_DOMAIN = "example.com"

# Maps state abbreviations to full names.
STATE_NAMES = {"UP": "Uttar Pradesh"}

POSTCODE_LENGTH = 6


def hyphenate_ssn(ssn: Column) -> Column:
    """Format a nine-digit SSN as ``ddd-dd-dddd``. Other values are only trimmed."""
    return F.regexp_replace(
        F.trim(ssn), r"^([0-9]{3})([0-9]{2})([0-9]{4})\z", "$1-$2-$3"
    )


def repair_email(email: Column) -> Column:
    """Lowercase an email and insert the @ if it is missing before a trailing default domain."""
    normalized = F.lower(blank_to_null(email))
    is_missing_at_sign = normalized.endswith(
        DEFAULT_EMAIL_DOMAIN
    ) & ~normalized.endswith(f"@{DEFAULT_EMAIL_DOMAIN}")
    repaired = F.replace(
        normalized, F.lit(DEFAULT_EMAIL_DOMAIN), F.lit(f"@{DEFAULT_EMAIL_DOMAIN}")
    )
    return F.when(is_missing_at_sign, repaired).otherwise(normalized)


def expand_state(state: Column) -> Column:
    """Expand known state abbreviations, case-insensitively. Other values are only trimmed."""
    trimmed = F.trim(state)
    expansions = (
        F.when(F.upper(trimmed) == abbreviation, name)
        for abbreviation, name in STATE_NAMES.items()
    )
    return F.coalesce(*expansions, trimmed)


def repair_postcode(postcode: Column) -> Column:
    """Remove hyphens, replace the letter O with 0, and zero-pad or truncate to six characters."""
    return F.lpad(F.translate(blank_to_null(postcode), "O-", "0"), POSTCODE_LENGTH, "0")
