"""Strict JSON parsing and lossless serialization.

Spark's typed JSON reader coerces numbers to strings, and rejects an entire array if one element does not
match the schema. Documents are therefore parsed as variants first, and a field is extracted only if it has
its declared type. Arrays are parsed element by element, so a document can exceed Spark's size limit for a
single variant.

Spark also ignores trailing content after the first JSON value. To detect it, each document is wrapped in an
array with a sentinel appended, and is valid only if the sentinel is parsed as the next element.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    from_json,
    get,
    lit,
    map_from_arrays,
    regexp_count,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    try_element_at,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

KEEP_NULLS = {"ignoreNullFields": "false"}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_VARIANT_ARRAY_TYPE = ArrayType(VariantType())
_END_SENTINEL = "end-5f0c1d7e9b2a4c68"

# Maps Spark variant type names to JSON type names.
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(content.cast("string"))


def parse_json_document(text: Column) -> Column:
    """Parse a JSON document into a variant, returning null if it is malformed."""
    parsed = try_parse_json(_wrap_with_sentinel(text, f'"{_END_SENTINEL}"')).try_cast(
        _VARIANT_ARRAY_TYPE
    )
    return _unwrap_sentinel(parsed, lambda last: last)


def parse_json_array(text: Column) -> Column:
    """Parse a JSON array into an array of variants, returning null for any other input."""
    parsed = from_json(
        _wrap_with_sentinel(text, f'["{_END_SENTINEL}"]'),
        ArrayType(_VARIANT_ARRAY_TYPE),
        _STRICT_JSON_OPTIONS,
    )
    return _unwrap_sentinel(parsed, lambda last: get(last, 0))


def parse_json_array_field(text: Column, key: str) -> Column:
    """Parse the array stored under an ASCII `key` of a JSON object, returning null for any other input.

    With an array schema, Spark keeps the last array value of a duplicate key even if a non-array value follows.
    So if the key may be duplicated, literally or through Unicode escapes, its last value is parsed as a variant
    and then cast to an array.
    """

    def parse_field(data_type: DataType) -> Column:
        schema = StructType(
            [StructField(key, data_type), StructField(_END_SENTINEL, StringType())]
        )
        parsed = from_json(
            _wrap_with_sentinel(text, f'{{"{_END_SENTINEL}":"{_END_SENTINEL}"}}'),
            ArrayType(schema),
            _STRICT_JSON_OPTIONS,
        )
        return _unwrap_sentinel(parsed, lambda last: last[_END_SENTINEL])[key]

    may_have_duplicate_key = text.rlike(r"\\u00[2-7]") | (
        regexp_count(text, lit(rf'\Q"{key}"\E')) > 1
    )
    return when(
        may_have_duplicate_key, parse_field(VariantType()).try_cast(_VARIANT_ARRAY_TYPE)
    ).otherwise(parse_field(_VARIANT_ARRAY_TYPE))


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or contains only JSON whitespace."""
    return ~text.rlike(r"[^ \t\r\n]")


def _wrap_with_sentinel(text: Column, sentinel: str) -> Column:
    return concat(lit("["), text, lit(f",{sentinel}]"))


def _unwrap_sentinel(
    parsed: Column, extract_sentinel: Callable[[Column], Column]
) -> Column:
    """Return the first element of a two-element array if the second is the sentinel, otherwise null.

    The filter binds `parsed` to a lambda variable so the JSON is parsed only once.
    """

    def is_valid_pair(pair: Column) -> Column:
        return (array_size(pair) == 2) & (
            extract_sentinel(get(pair, 1)).try_cast("string") == _END_SENTINEL
        )

    return get(get(F.filter(array(parsed), is_valid_pair), 0), 0)


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant."""
    type_map = map_from_arrays(lit(list(_JSON_TYPES)), lit(list(_JSON_TYPES.values())))
    top_level_type = substring_index(
        substring_index(schema_of_variant(value), "<", 1), "(", 1
    )
    return try_element_at(type_map, top_level_type)


def has_key(value: Column, key: str) -> Column:
    """Check whether a variant is an object containing `key`, even if its value is null."""
    return try_variant_get(value, f"$['{key}']", "variant").isNotNull()


def to_variant_schema(schema: StructType) -> StructType:
    """Return the schema with every field typed as a variant. Only JSON objects can be cast to it."""
    return StructType([StructField(field.name, VariantType()) for field in schema])


def extract_typed_fields(record: Column, schema: StructType) -> dict[str, Column]:
    """Extract typed columns by name from a `to_variant_schema` struct. Type mismatches become null."""
    return {
        field.name: when(
            schema_of_variant(record[field.name])
            == field.dataType.simpleString().upper(),
            record[field.name].try_cast(field.dataType),
        )
        for field in schema
    }


def to_json_record(*columns: Column | str) -> Column:
    """Serialize columns to a compact JSON object, keeping nulls and leaving non-ASCII characters unescaped."""
    return to_json(struct(*columns), KEEP_NULLS)
