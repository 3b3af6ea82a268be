"""Strict JSON decoding with ``from_json``."""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_STRING_MARKER = " "

# Randomized to prevent accidental or deliberate collisions with the input.
_NUMBER_MARKER = f"m{uuid4().hex}"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NON_INTEGER = r"-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++)"
# Numeric literals that would not round-trip through the parser.
_LOSSY_NUMBER = rf"{_NON_INTEGER}|-?[1-9]\d{{19,}}+|-0"
_INTEGER_LIKE = r"(?:[-\d]|\\u00[23]\p{XDigit}){1,32}+"
_VALUE_END_LOOKAHEAD = r"(?=\s*+[,\]}])"


def parse_object(text: Column, fields: str) -> Column:
    """Parse exactly one JSON object matching the ``fields`` schema; return null for anything else.

    ``from_json`` ignores content after the first value, so two concatenated records would be
    accepted as one. To detect this, the text is wrapped in an array between two sentinels derived
    from its hash. Both land at their expected indexes only if exactly one value separates them.
    """
    checksum = F.xxhash64(text).cast("string")
    sentinel = F.concat(F.lit('{"seal":"'), checksum, F.lit('"}'))
    wrapped = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    schema = f"items array<struct<{fields}, seal: string>>, corrupt string"

    def unwrap(parsed: Column) -> Column:
        items = parsed["items"]
        leading, trailing = (F.get(items, index)["seal"] for index in (0, 2))
        is_valid = (
            parsed["corrupt"].isNull() & (leading == trailing) & (trailing == checksum)
        )
        return F.when(is_valid, F.get(items, 1))

    # Bind the parsed value to a lambda variable so that the JSON is parsed only once.
    return F.get(
        F.transform(F.array(F.from_json(wrapped, schema, _STRICT_OPTIONS)), unwrap), 0
    )


def mark_numbers(text: Column) -> Column:
    """Preprocess JSON text so that numbers decode losslessly into string fields.

    Numbers with a fraction or exponent become marked strings to avoid rounding to a double, as do
    negative zero and integers beyond 64 bits. Digit strings are also marked to distinguish them
    from integers. This applies to values at any depth and under any key, and does not change
    whether the text is valid JSON.
    """
    value_pattern = f'(?:{_LOSSY_NUMBER}|"{_INTEGER_LIKE}"){_VALUE_END_LOOKAHEAD}'
    capture_pattern = f'(?:({_LOSSY_NUMBER})|"({_INTEGER_LIKE})"){_VALUE_END_LOOKAHEAD}'
    # Scanning from the start is the only way to distinguish values from string contents.
    skip_pattern = rf'(?:[^"\d-]++|(?!{value_pattern})(?:{_STRING}|[-\d]++))*+'
    replacement = f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}$3"'
    marked = F.regexp_replace(
        text, rf"\G({skip_pattern}){capture_pattern}", replacement
    )
    # Most lines have nothing to mark, and checking for a match is cheaper than rewriting them.
    return F.when(text.rlike(rf"[:,\[]\s*+{value_pattern}"), marked).otherwise(text)


def text_value(value: Column) -> Column:
    """Return the text of a field decoded after ``mark_numbers``.

    Strings are returned as is, and other values as JSON without whitespace. Strings nested in
    that JSON are re-escaped, so emoji become escaped surrogate pairs.
    """
    marker_pattern = rf'"{_NUMBER_MARKER}(-?\d[^"]*?){_NUMBER_MARKER}"|{_NUMBER_MARKER}'
    unmarked = F.regexp_replace(value, marker_pattern, "$1")
    return F.when(value.contains(_NUMBER_MARKER), unmarked).otherwise(value)


def integer_value(value: Column) -> Column:
    """Cast a field decoded after ``mark_numbers`` to bigint; null if not a 64-bit JSON integer."""
    parsed = F.when(value.rlike(r"\A-?\d{1,19}\z"), value.try_cast("bigint"))
    return parsed.when(value == f"{_NUMBER_MARKER}-0{_NUMBER_MARKER}", 0)


def mark_strings(text: Column) -> Column:
    """Prefix every string value in a JSON object with a space.

    Decoding into a string field turns both ``7`` and ``"7"`` into the text 7; the marker
    distinguishes them. If the pattern matches a closing quote, the space is harmless whitespace.
    """
    return F.regexp_replace(text, r':\s*"', f"$0{_STRING_MARKER}")


def unmark_string(value: Column) -> Column:
    """Strip the ``mark_strings`` prefix from a decoded value; return null for non-strings."""
    return F.when(value.startswith(_STRING_MARKER), F.substr(value, F.lit(2)))


def marked_json_type(value: Column) -> Column:
    """Return the JSON type of a value decoded as text after ``mark_strings``."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
