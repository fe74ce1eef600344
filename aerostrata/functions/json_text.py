"""Strict parsing of JSON string columns.

Spark's JSON functions stop after the first value and ignore trailing content. To detect it, the
text is parsed as the first element of an array whose second element is an end marker: the text
is exactly one value if the marker is parsed as the second element.

A row normally needs only one parse, with `json_members`; store the result in its own column and
pass it to the other functions. They reparse the text only when a value's type is ambiguous.
If a producer nearly always writes the same flat object, `has_plain_layout` detects those rows
and `plain_value` extracts their values as substrings, which is much cheaper than parsing them.
"""

import re
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerostrata.functions.numbers import decimal_number

# Randomly generated per process so that producers cannot forge it.
_END_MARKER = uuid4().hex
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# A JSON string without spaces, separators or escapes, or a JSON number without an exponent.
_PLAIN_VALUE = r'(?:"[\w.-]*+"|-?(?:0|[1-9]\d*+)(?:\.\d++)?)'
_TYPE_BY_FIRST_CHAR = (
    "map('s', 'string', '{', 'object', '[', 'array', 't', 'boolean', 'f', 'boolean')"
)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` references it."""
    return F.transform(F.array(value), func)[0]


def _parse_with_end_marker(text: Column, marker: str, element_type: str) -> Column:
    array_json = F.concat(F.lit("["), text, F.lit(f",{marker}]"))
    return F.from_json(array_json, f"array<{element_type}>", _STRICT_JSON_OPTIONS)


def is_json(text: Column) -> Column:
    """Return true if the text is exactly one well-formed JSON value of any type, else false."""
    return F.get(
        _parse_with_end_marker(text, f'"{_END_MARKER}"', "string"), 1
    ).eqNullSafe(_END_MARKER)


def json_members(text: Column) -> Column:
    """Parse top-level fields into a string map; null unless the text is exactly one object."""

    def extract_valid_object(objects: Column) -> Column:
        is_valid = (F.size(objects) == 2) & F.get(objects, 1)[_END_MARKER].isNotNull()
        return F.when(is_valid, F.get(objects, 0))

    parsed = _parse_with_end_marker(
        text, f'{{"{_END_MARKER}":""}}', "map<string, string>"
    )
    return _evaluate_once(parsed, extract_valid_object)


def has_plain_layout(text: Column, field_names: Sequence[str]) -> Column:
    """Check for a JSON object with exactly these fields, in order, and only plain values."""
    fields_pattern = ", ?".join(
        f'"{re.escape(name)}": ?{_PLAIN_VALUE}' for name in field_names
    )
    return text.rlike(rf"^\{{{fields_pattern}\}}\z")


def plain_value(text: Column, position: int) -> Column:
    """Extract the value at a zero-based position from text that passes `has_plain_layout`."""
    prefix = F.substring_index(text, ",", position + 1)
    return F.btrim(F.substring_index(prefix, ":", -1), F.lit(' "}'))


def get_member_ignore_case(members: Column, name: str) -> Column:
    """Look up a field in a `json_members` map, ignoring ASCII case."""
    matches = F.filter(
        F.map_entries(members), lambda entry: entry.key.rlike(rf"(?i)^\Q{name}\E\z")
    )
    return F.coalesce(members[name], F.get(matches, 0).value)


def _parse_variant_field(text: Column, name: str) -> Column:
    return F.from_json(text, f"`{name}` variant", _STRICT_JSON_OPTIONS)[name]


def json_scalar(text: Column, members: Column, name: str) -> Column:
    """Return a string, number or boolean field as a string; null if it is missing or nested.

    The parser reformats numbers, so numeric-looking values are reparsed with all numbers quoted.
    """
    value = members[name]
    looks_nested = value.startswith("{") | value.startswith("[")
    next_number_pattern = rf'\G((?:[^"\d-]++|{_STRING})*+)([-+.\deE]++)'
    raw_members = F.from_json(
        F.regexp_replace(text, next_number_pattern, '$1"$2"'), "map<string, string>"
    )
    return (
        F.when(value.rlike(r'^"?-?(\d|Infinity)'), raw_members[name])
        .when(~looks_nested | value.isNull(), value)
        .when(F.schema_of_variant(_parse_variant_field(text, name)) == "STRING", value)
    )


def json_number(text: Column, name: str) -> Column:
    """Return a field as a full-precision string if it is a JSON number, else null."""
    value = _parse_variant_field(text, name)
    is_numeric = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_numeric, value.try_cast("string"))


def json_amount(text: Column, scalar: Column, name: str) -> Column:
    """Parse the `json_scalar` of a JSON number or a plain decimal string as decimal(10,2)."""
    has_cent_precision = scalar.rlike(r"^-?\d+(\.\d\d?)?\z")
    numeric_amount = json_number(text, name).try_cast("decimal(10,2)")
    rounded = F.coalesce(numeric_amount, decimal_number(scalar, 2))
    return F.when(has_cent_precision, scalar.try_cast("decimal(10,2)")).when(
        scalar.isNotNull(), rounded
    )


def json_member_types(text: Column) -> Column:
    """Return an array of (field_name, json_type) for a well-formed object's top-level fields.

    Every string is first prefixed with 's', so a value's first character identifies its type
    even when a string looks like a number or an array. Field names are deduplicated.
    """

    def describe_field(members: Column, name: Column) -> Column:
        first_char = members[name].substr(1, 1)
        json_type = F.when(first_char.isNull(), "null").otherwise(
            F.coalesce(
                F.try_element_at(F.expr(_TYPE_BY_FIRST_CHAR), first_char),
                F.lit("number"),
            )
        )
        return F.struct(
            F.substr(name, F.lit(2)).alias("field_name"), json_type.alias("json_type")
        )

    def describe_fields(members: Column) -> Column:
        field_names = F.array_distinct(F.map_keys(members))
        return F.transform(field_names, lambda name: describe_field(members, name))

    tagged_json = F.regexp_replace(text, r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"', '"s$1"')
    return _evaluate_once(
        F.from_json(tagged_json, "map<string, string>"), describe_fields
    )
