"""Strict JSON parsing with Spark's built-in parser.

Spark ignores anything after the first value, so two concatenated records would load as one. To
detect this, the input is parsed as ``[<text>,<sentinel>]``, where the sentinel is a hash of the
text. The sentinel is the second element only if the text holds exactly one value. Using a hash
prevents the input from spoofing the sentinel by including it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A variant stores a number as a double, not a decimal, if it has an exponent or over 38 digits.
_INEXACT_NUMBER_PATTERN = r"[:,\[]\s*+-?+(?:[0-9.]{39}|[0-9.]++[eE])"


def parse_with_sentinel(text: Column) -> Column:
    """Parse ``[<text>,<sentinel>]`` as a variant; null for invalid JSON or duplicate keys."""
    return F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text), F.lit("]"))
    )


def unwrap_object(parsed: Column, text: Column) -> Column:
    """Unwrap ``parse_with_sentinel(text)``; return null unless ``text`` is exactly one object."""
    is_single_value = F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(text)
    starts_with_brace = F.ltrim(text, F.lit(" \t\r\n")).startswith("{")
    return F.when(
        is_single_value & starts_with_brace,
        F.try_variant_get(parsed, "$[0]", "variant"),
    )


def may_lose_precision(text: Column) -> Column:
    """Check whether parsing the JSON ``text`` as a variant may lose numeric precision."""
    return text.rlike(_INEXACT_NUMBER_PATTERN)


def is_object(document: Column | str) -> Column:
    """Check whether the variant ``document`` is a JSON object."""
    return F.try_variant_get(document, "$", "struct<>").isNotNull()
