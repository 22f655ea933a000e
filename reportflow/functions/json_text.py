"""JSON serialization and strict parsing of records.

Spark's parser is lenient in two ways that matter here: it ignores content after the first value,
and it coerces any value to a string if the schema asks for one. Both are handled by prefixing every
string in the input with a marker. Unprefixed values were not strings, and an unprefixed sentinel
key appended after the input cannot have come from the input itself.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from reportflow.functions.numbers import parse_number

_READER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": "damage",
}
_MARK = "_"
_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
# Spark's parser also accepts these unquoted tokens as numbers; no JSON writer produces them.
_NONSTANDARD_INFINITY = r"INF|\+Infinity"


def to_json_object(columns: Sequence[str]) -> Column:
    """Serialize the named columns as one JSON object, with explicit nulls."""
    return to_json(
        struct(*(f"`{name}`" for name in columns)), {"ignoreNullFields": "false"}
    )


def from_json_object(text: Column, keys: Sequence[str]) -> Column:
    """Parse ``keys`` into a struct to be read with ``json_string`` and ``json_number``.

    Return null unless ``text`` is one complete object. ``NaN`` and infinities are valid values.
    """
    prefixed = regexp_replace(text, _STRING, f'"{_MARK}$1')
    wrapped = concat(lit('{"items":['), prefixed, lit(',{"seal":true}]}'))
    fields = ", ".join(f"`{_MARK}{key}`: string" for key in keys)
    schema = f"items array<struct<{fields}, seal: boolean>>, damage string"
    has_inf = text.contains("INF") | text.contains("+Inf")
    has_bad_inf = when(
        has_inf, regexp_replace(text, _STRING, "").rlike(_NONSTANDARD_INFINITY)
    )

    def unwrap(parsed: Column) -> Column:
        is_complete = parsed["damage"].isNull() & get(parsed["items"], 1)["seal"]
        return when(
            is_complete & ~has_bad_inf.otherwise(False), get(parsed["items"], 0)
        )

    # Transform a one-element array so the JSON is parsed once, however often it is referenced.
    return transform(array(from_json(wrapped, schema, _READER_OPTIONS)), unwrap)[0]


def json_string(parsed: Column, key: str) -> Column:
    """Return the value of ``key`` if it is a JSON string, otherwise null."""
    value = parsed[_MARK + key]
    return when(value.startswith(_MARK), substr(value, lit(2)))


def json_number(parsed: Column, key: str) -> Column:
    """Return the value of ``key`` as a double, or null unless it is a number or numeric string."""
    # The parser may add quotes around an unquoted infinity.
    unquoted = btrim(parsed[_MARK + key], lit('"'))
    return parse_number(coalesce(json_string(parsed, key), unquoted))
