"""PII masking functions. Nulls are preserved so missing values remain detectable."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverlake.functions.text import strip_whitespace

# Placeholders for masked characters.
HIDDEN = "****"
PHONE_MASK = "**********"
SSN_MASK = "***-**-****"
SSN_ASTERISK_PREFIX = "***-**-"
SSN_X_PREFIX = "XXX-XX-"


def hide(value: Column, placeholder: str = HIDDEN) -> Column:
    """Replace each non-null value with ``placeholder``."""
    return F.when(value.isNotNull(), placeholder)


def hide_ssn(ssn: Column) -> Column:
    """Fully mask an SSN as ``***-**-****``."""
    return hide(ssn, SSN_MASK)


def hide_phone(phone: Column) -> Column:
    """Fully mask a phone number with ten asterisks."""
    return hide(phone, PHONE_MASK)


def starred_ssn(ssn: Column) -> Column:
    """Mask an SSN as ``***-**-`` plus its last four characters."""
    return F.concat(F.lit(SSN_ASTERISK_PREFIX), F.right(ssn, F.lit(4)))


def crossed_ssn(ssn: Column) -> Column:
    """Mask an SSN as ``XXX-XX-`` plus its last four non-whitespace characters; null if empty."""
    last_four = F.right(strip_whitespace(F.nullif(ssn, F.lit(""))), F.lit(4))
    return F.concat(F.lit(SSN_X_PREFIX), last_four)


def partial_email(email: Column) -> Column:
    """Mask an email with ``****``, keeping the first character and everything from the last @."""
    domain = F.regexp_extract(email, r"@[^@]*+\z", 0)
    return F.concat(F.left(email, F.lit(1)), F.lit(HIDDEN), domain)


def partial_phone(phone: Column) -> Column:
    """Mask all but the first and last space-separated groups; fully mask if fewer than three."""
    groups = F.split(F.trim(phone), " +")
    masked_phone = F.concat_ws(
        " ", F.get(groups, 0), F.lit(HIDDEN), F.try_element_at(groups, F.lit(-1))
    )
    return F.when(F.size(groups) >= 3, masked_phone).otherwise(hide_phone(phone))
