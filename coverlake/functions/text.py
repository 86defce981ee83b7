"""Basic string predicates and normalisation. "Blank" means null, empty or only spaces (U+0020)."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = Callable[[Column], Column]

BYTE_ORDER_MARK = r"\x{FEFF}"

# Any whitespace, including tabs, newlines, Unicode separators (e.g. no-break space) and the BOM.
WHITESPACE_PATTERN = rf"[\s\p{{Z}}{BYTE_ORDER_MARK}]"


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, even if it contains dots or backticks."""
    return f"`{name.replace('`', '``')}`"


def column_named(name: str) -> Column:
    """Reference a column by its literal name."""
    return F.col(quote_identifier(name))


def apply_rules(
    fields: Iterable[str], rules: Mapping[str, Rule], default: Rule
) -> list[Column]:
    """Apply each field's rule, falling back to ``default``, and preserve the column names."""
    return [rules.get(name, default)(F.col(name)).alias(name) for name in fields]


def unchanged(text: Column) -> Column:
    """Return ``text`` unchanged (the identity rule)."""
    return text


def is_true(condition: Column) -> Column:
    """Evaluate ``condition``, treating null as false."""
    return condition.eqNullSafe(True)


def is_present(text: Column) -> Column:
    """Check whether ``text`` is non-blank. Never returns null."""
    return text.isNotNull() & (F.trim(text) != "")


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is blank. Never returns null."""
    return ~is_present(text)


def is_padded(text: Column) -> Column:
    """Check whether ``text`` has leading or trailing spaces."""
    return text != F.trim(text)


def matches(text: Column, pattern: str) -> Column:
    """Check whether ``text`` fully matches ``pattern``. Null and a trailing newline don't match."""
    return is_true(text.rlike(rf"^(?:{pattern})\z"))


def blank_to_null(text: Column) -> Column:
    """Trim ``text`` and convert empty strings to null."""
    return F.nullif(F.trim(text), F.lit(""))


def upper_code(text: Column) -> Column:
    """Trim ``text`` and convert it to upper case."""
    return F.upper(F.trim(text))


def lower_code(text: Column) -> Column:
    """Trim ``text`` and convert it to lower case."""
    return F.lower(F.trim(text))


def proper_case(text: Column) -> Column:
    """Trim ``text`` and convert each space-separated word to title case."""
    return F.initcap(F.trim(text))


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing whitespace of any kind."""
    return F.regexp_replace(
        text,
        rf"^{WHITESPACE_PATTERN}+|(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++\z",
        "",
    )


def concat_matching_labels(conditions: Mapping[str, Column], separator: str) -> Column:
    """Concatenate, in order, the labels whose condition is true. Empty if none match."""
    return F.concat_ws(
        separator,
        *(F.when(condition, label) for label, condition in conditions.items()),
    )


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the first label whose condition is true, or null if none match."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items())
    )
