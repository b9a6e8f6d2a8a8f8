"""Strict JSON parsing using the variant type, which preserves each value's original JSON type."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    lit,
    map_from_arrays,
    schema_of_variant,
    substring_index,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from formcast.functions.numbers import finite_or_null
from formcast.functions.text import parse_decimal, parse_timestamp


def parse_json_strict(text: Column) -> Column:
    """Parse a string containing exactly one JSON value; return null for anything else.

    ``try_parse_json`` stops after the first value and ignores trailing content. To detect that, the string is
    wrapped in an array with its own hash as a sentinel, and is accepted only if the second element is that hash.
    """
    sentinel = xxhash64(text)
    parsed = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )

    def unwrap_value(items: Column) -> Column:
        sentinel_matches = try_variant_get(items, "$[1]", "bigint") == sentinel
        return when(sentinel_matches, try_variant_get(items, "$[0]", "variant"))

    return transform(array(parsed), unwrap_value)[0]


def json_read_type(data_type: str) -> str:
    """Return the type ``from_json`` should use to read a field whose target type is ``data_type``.

    ``from_json`` is strict about integers and booleans, so ``"3"`` and ``3.0`` are not integers. However, it accepts
    any value as a string, so strings and doubles are read as variants and validated by ``cast_json_field``.
    """
    return {"string": "variant", "double": "variant", "timestamp": "string"}.get(
        data_type, data_type
    )


def cast_json_field(value: Column, data_type: str) -> Column:
    """Cast a field read as ``json_read_type(data_type)`` to its target type; incompatible JSON types become null.

    Decimals may be quoted or unquoted, and timestamps are ISO-8601 strings.
    """
    if data_type == "timestamp":
        return parse_timestamp(value)
    if json_read_type(data_type) != "variant":
        return value
    variant_type = schema_of_variant(value)
    text = value.try_cast("string")
    if data_type == "string":
        return when(variant_type == "STRING", text)
    numeric_value = finite_or_null(value.try_cast("double"))
    return when(variant_type == "STRING", parse_decimal(text)).when(
        variant_type != "BOOLEAN", numeric_value
    )


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: ``null``, ``boolean``, ``number``, ``string``, ``array`` or ``object``."""
    type_names = {
        "VOID": "null",
        "BOOLEAN": "boolean",
        "STRING": "string",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    type_lookup = map_from_arrays(lit(list(type_names)), lit(list(type_names.values())))
    variant_type = substring_index(schema_of_variant(value), "<", 1)
    return coalesce(try_element_at(type_lookup, variant_type), lit("number"))
