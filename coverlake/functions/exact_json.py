"""Python JSON parsing on executors, for input that Spark's parser would reject or round.

Spark rejects strings over 20 million characters and nesting deeper than 1,000 levels, and converts
numbers with an exponent or many digits to doubles. Python's parser has no such limits, apart from
a recursion limit of several thousand levels.
"""

import json
import re
from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Error codes: the input is malformed or has the wrong structure, or is too deeply nested to parse.
BAD_JSON = "BAD_JSON"
JSON_TOO_DEEP = "JSON_TOO_DEEP"

# Numbers with longer exponents would expand to millions of digits, so they are left unchanged.
_MAX_EXPONENT_DIGITS = 6
_DELIMITER_PATTERN = re.compile(r"[ \t\r\n]*([,\]]?)[ \t\r\n]*")


class RawJson(str):
    """JSON text serialized without quotes. In parsed values, holds a number in decimal notation."""


def make_text_udf(
    parse_fn: Callable[[str], Any], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``parse_fn`` to each non-null string in a batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def parse_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
        results = [
            None if raw is None else parse_fn(raw.decode(errors="replace"))
            for raw in encoded
        ]
        return pa.array(results, arrow_type)

    return F.arrow_udf(parse_batch, result_type)


def parse_json_object(text: str) -> tuple[dict | None, str | None]:
    """Parse one JSON object with unique keys; return ``(object, None)`` or ``(None, error)``."""
    try:
        value = _build_decoder().decode(text)
    except ValueError:
        return None, BAD_JSON
    except RecursionError:
        return None, JSON_TOO_DEEP
    return (value, None) if isinstance(value, dict) else (None, BAD_JSON)


def array_objects(text: str) -> Iterator[tuple[int, str]]:
    """Return the 1-based position and source text of each object in a single JSON array.

    Elements are parsed one at a time. Invalid input raises ``ValueError`` before any are returned.
    """
    decoder, object_spans, position = _build_decoder(), [], 0
    if not (opening_match := re.match(r"[ \t\r\n]*\[[ \t\r\n]*(\]?)[ \t\r\n]*", text)):
        raise ValueError("The text is no array.")
    delimiter, start = opening_match[1] or ",", opening_match.end()
    while delimiter == ",":
        element, end = decoder.raw_decode(text, start)
        position += 1
        if isinstance(element, dict):
            object_spans.append((position, start, end))
        delimiter_match = _DELIMITER_PATTERN.match(text, end)
        delimiter, start = delimiter_match[1], delimiter_match.end()
    if delimiter != "]" or start < len(text):
        raise ValueError("The array doesn't end where the text does.")
    return ((position, text[start:end]) for position, start, end in object_spans)


def as_text(value: Any) -> str | None:
    """Return strings and numbers as unquoted text, null as ``None``, and others as compact JSON."""
    if value is None:
        return None
    return replace_lone_surrogates(
        value if isinstance(value, str) else "".join(iter_json_tokens(value))
    )


def replace_lone_surrogates(text: str) -> str:
    """Replace each unpaired surrogate in ``text`` with a question mark."""
    return text.encode(errors="replace").decode()


def iter_json_tokens(value: Any) -> Iterator[str]:
    """Yield compact JSON tokens for ``value`` with sorted keys. Strings are re-escaped."""
    comma = RawJson(",")
    colon = RawJson(":")
    stack = [value]
    while stack:
        item = stack.pop()
        if isinstance(item, dict):
            parts = [
                part for key in sorted(item) for part in (comma, key, colon, item[key])
            ]
            stack += reversed([RawJson("{"), *parts[1:], RawJson("}")])
        elif isinstance(item, list):
            parts = [part for element in item for part in (comma, element)]
            stack += reversed([RawJson("["), *parts[1:], RawJson("]")])
        else:
            yield (
                item
                if isinstance(item, RawJson)
                else json.dumps(item, ensure_ascii=False)
            )


def _build_decoder() -> json.JSONDecoder:
    return json.JSONDecoder(
        object_pairs_hook=_reject_duplicate_keys,
        parse_int=_normalize_number,
        parse_float=_normalize_number,
        parse_constant=_reject_constant,
    )


def _reject_duplicate_keys(pairs: list[tuple[str, Any]]) -> dict:
    members = dict(pairs)
    if len(members) < len(pairs):
        raise ValueError("A member name is repeated.")
    return members


def _normalize_number(number: str) -> RawJson:
    if len(number.lower().partition("e")[2].lstrip("+-0")) > _MAX_EXPONENT_DIGITS:
        return RawJson(number)
    digits = format(Decimal(number) or Decimal(0), "f")
    return RawJson(digits.rstrip("0").rstrip(".") if "." in digits else digits)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} isn't JSON.")
