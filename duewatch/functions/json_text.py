"""Strict parsing of JSON text with an unknown schema.

``from_json`` accepts single quotes, ignores trailing content and parses 7 and "7" identically
into a string field. Request and log parsing must distinguish these cases, and one malformed value
must not prevent the other fields from being read.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    map_keys,
    md5,
    regexp_replace,
    size,
    substr,
    transform,
    when,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

STRING_PREFIX = "s"
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'


def object_keys(text: Column) -> Column:
    """Return the top-level keys if the text is exactly one JSON object, otherwise null.

    The text is parsed as the first element of a two-element array. The second is a sentinel keyed by the text's
    own digest, which the text cannot contain, so finding it at index 1 proves there is no trailing content.
    """
    digest = md5(text)
    wrapped_json = concat(lit("["), text, lit(',{"'), digest, lit('":0}]'))
    parsed = array(
        from_json(wrapped_json, "array<map<string,string>>", STRICT_JSON_OPTIONS)
    )

    def extract_keys(items: Column) -> Column:
        is_single_object = (size(items) == 2) & map_contains_key(get(items, 1), digest)
        return when(is_single_object, map_keys(get(items, 0)))

    return transform(parsed, extract_keys)[0]


def prefix_strings(text: Column) -> Column:
    """Prefix every key and string value in JSON text with ``STRING_PREFIX``.

    Fields of prefixed JSON can be parsed as plain strings, which never fails, while :func:`as_number`
    and :func:`as_text` can still detect their original JSON type.
    """
    return regexp_replace(text, _STRING_TOKEN, f'"{STRING_PREFIX}$1"')


def extract_fields(prefixed_json: Column, *keys: str) -> Column:
    """Extract the named fields of a prefixed JSON object as a struct. Duplicate keys resolve to the last value."""
    prefixed_schema = ", ".join(f"`{STRING_PREFIX}{key}` string" for key in keys)
    output_schema = ", ".join(f"`{key}`: string" for key in keys)
    return from_json(prefixed_json, prefixed_schema, STRICT_JSON_OPTIONS).cast(
        f"struct<{output_schema}>"
    )


def as_array(field: Column) -> Column:
    """Parse a field of prefixed JSON as an array, or return null if it is not a JSON array."""
    return when(
        field.startswith("["), from_json(field, "array<string>", STRICT_JSON_OPTIONS)
    )


def as_number(field: Column) -> Column:
    """Cast a field of prefixed JSON to double, or return null if it is not a JSON number."""
    return field.try_cast("double")


def as_text(field: Column) -> Column:
    """Strip the prefixes from a field and return its string value, or its JSON text for other types."""
    unprefixed = regexp_replace(
        field, _STRING_TOKEN.replace('"', f'"{STRING_PREFIX}', 1), '"$1"'
    )
    return when(field.startswith(STRING_PREFIX), substr(field, lit(2))).otherwise(
        unprefixed
    )
