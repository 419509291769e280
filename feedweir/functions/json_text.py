"""Schemaless parsing and inspection of JSON strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    from_json,
    lit,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from feedweir.functions.values import let

_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_MAYBE_HUGE_INTEGER = r"DOUBLE|DECIMAL\(\d\d,0\)"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NAME_OR_STRING = rf'("{_STRING_BODY}"\s*+:)|("){_STRING_BODY}(")'
_NEXT_DIGITS = rf'\G(?<before>(?:"{_STRING_BODY}"|[^"\d-]++)*+)-?\d++'
_NEXT_NUMBER = rf'\G(?<before>(?:"{_STRING_BODY}"|[^"\d-]++)*+)(?<number>[\d.eE+-]++)'
# Two Unicode noncharacters, which are reserved for internal use by applications.
_NUMBER_MARKER = "\ufdd0\ufdd1"


def parse_json_variant(text: Column) -> Column:
    """Parse any JSON value as a variant, returning null if it is malformed.

    Spark stops after the first top-level value and would parse ``404 Not Found`` as a number. To
    detect trailing content, the text is wrapped in an array whose second element must be a sentinel.
    """
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{_NUMBER_MARKER}"]')))

    def unwrap(array: Column) -> Column:
        is_single_value = try_variant_get(array, "$[1]", "string") == _NUMBER_MARKER
        return when(is_single_value, try_variant_get(array, "$[0]", "variant"))

    return let(wrapped, unwrap)


def quote_numbers(text: Column) -> Column:
    """Convert JSON numbers to marker-prefixed strings so parsing preserves their formatting."""
    return regexp_replace(
        text, _NEXT_NUMBER, f'${{before}}"{_NUMBER_MARKER}${{number}}"'
    )


def unmark_numbers(text: Column) -> Column:
    """Remove the :func:`quote_numbers` markers from JSON whose values were all parsed as strings.

    Scalar numbers remain strings. Numbers inside a stringified object or array are unquoted again.
    """
    return regexp_replace(
        text, rf'\\"{_NUMBER_MARKER}([^\\]*+)\\"|{_NUMBER_MARKER}', "$1"
    )


def parse_with_corrupt_record(text: Column, schema: StructType) -> Column:
    """Apply ``from_json`` with an extra ``_corrupt`` field that is non-null on any parse error."""
    extended_schema = StructType(
        [*schema.fields, StructField("_corrupt", StringType())]
    )
    return from_json(text, extended_schema, _STRICT_JSON_OPTIONS)


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is a well-formed JSON object without deserializing its values."""
    return parse_with_corrupt_record(text, StructType()).eqNullSafe(
        expr("struct(string(NULL) _corrupt)")
    )


def json_schema_signature(text: Column) -> Column:
    """Return a signature of a JSON object's field names and types, or null for other input.

    Equal signatures imply equal names and types. The variant schema is cheaper to compute than
    :func:`json_skeleton` but cannot distinguish a huge integer from a fractional number, so only
    objects that may contain one fall back to the skeleton.
    """

    def build_signature(schema: Column) -> Column:
        signature = when(
            schema.rlike(_MAYBE_HUGE_INTEGER), json_skeleton(text)
        ).otherwise(schema)
        return when(schema.startswith("OBJECT"), signature)

    return let(schema_of_variant(try_parse_json(text)), build_signature)


def json_skeleton(text: Column) -> Column:
    """Replace string values with ``""`` and digit sequences with ``0`` in well-formed JSON.

    This preserves field names, nesting and types, and ensures every integer fits in a variant.
    """
    without_strings = regexp_replace(text, _NAME_OR_STRING, "$1$2$3")
    return regexp_replace(without_strings, _NEXT_DIGITS, "${before}0")


def json_kind(variant: Column) -> Column:
    """Return a variant's JSON type: string, integer, fraction, boolean, null, array or object.

    Integers wider than 64 bits are reported as fractions. Parsing the JSON skeleton avoids this.
    """
    json_types = expr(
        "map('STRING', 'string', 'BIGINT', 'integer', 'DECIMAL', 'fraction', 'DOUBLE', 'fraction',"
        " 'BOOLEAN', 'boolean', 'VOID', 'null', 'ARRAY', 'array', 'OBJECT', 'object')"
    )
    return json_types[regexp_extract(schema_of_variant(variant), "^[A-Z]+", 0)]
