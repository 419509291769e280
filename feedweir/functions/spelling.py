"""Restore the number formatting and precision lost by Spark's JSON parser.

A fractional number in a string field is round-tripped through a double, so ``1.50`` becomes
``1.5``, and a high-precision amount can shift onto a half-cent rounding boundary. The few payloads
that may be affected are reparsed with their numbers quoted.
"""

from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, from_json, lit, to_json, when
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from feedweir.functions.json_text import quote_numbers, unmark_numbers

# Field metadata for doubles that will be rounded to cents, and for strings that will be converted
# to another type, so their formatting does not matter.
CENTS_METADATA = {"reading": "cents"}
ANY_FORMAT_METADATA = {"reading": "value"}


def reparse_raw_fields(schema: StructType) -> Column:
    """Reparse the format-sensitive fields of ``msg_value``, preserving their original text.

    Returns null, at negligible cost, when the initial parse in ``payload`` is known to be accurate.
    """
    if not (
        predicates := [
            _needs_reparse_sql(path, field)
            for path, field in _format_sensitive_leaves(schema, "")
        ]
    ):
        return lit(None)
    string_schema = _to_string_schema(schema)
    marked_json = to_json(from_json(quote_numbers(col("msg_value")), string_schema))
    return when(
        expr(" OR ".join(predicates)),
        from_json(unmark_numbers(marked_json), string_schema),
    )


def merge_reparsed_fields(schema: StructType, reparsed_col: str) -> Column:
    """Merge the :func:`reparse_raw_fields` result in ``reparsed_col`` into ``payload``."""

    def build_field_sql(field: StructField, path: str) -> str:
        if isinstance(field.dataType, StructType):
            return build_struct_sql(field.dataType, f"{path}.")
        reparsed = f"{reparsed_col}.{path}"
        if field.metadata == CENTS_METADATA:
            reparsed = f"IF({_needs_reparse_sql(path, field)}, double(try_cast({reparsed} AS dec(38, 2))), NULL)"
        return (
            f"coalesce({reparsed}, payload.{path})"
            if _is_format_sensitive(field)
            else f"payload.{path}"
        )

    def build_struct_sql(struct: StructType, prefix: str) -> str:
        field_exprs = (
            f"{build_field_sql(f, f'{prefix}`{f.name}`')} AS `{f.name}`" for f in struct
        )
        return f"struct({', '.join(field_exprs)})"

    return expr(build_struct_sql(schema, ""))


def _is_format_sensitive(field: StructField) -> bool:
    is_text = field.dataType in (StringType(), ArrayType(StringType()))
    return field.metadata == CENTS_METADATA or (
        is_text and field.metadata != ANY_FORMAT_METADATA
    )


def _format_sensitive_leaves(
    schema: StructType, prefix: str
) -> Iterator[tuple[str, StructField]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _format_sensitive_leaves(
                field.dataType, f"{prefix}`{field.name}`."
            )
        elif _is_format_sensitive(field):
            yield f"{prefix}`{field.name}`", field


def _to_string_schema(schema: StructType) -> StructType:
    string_schema = StructType()
    for field in schema:
        if isinstance(field.dataType, StructType):
            string_schema.add(field.name, _to_string_schema(field.dataType))
        elif _is_format_sensitive(field):
            string_schema.add(
                field.name,
                StringType() if field.metadata == CENTS_METADATA else field.dataType,
            )
    return string_schema


def _needs_reparse_sql(path: str, field: StructField) -> str:
    """Build a cheap SQL predicate that checks whether a field needs reparsing.

    It matches doubles near a half cent, and possibly numeric strings that do not appear quoted in
    the raw message.
    """
    value = f"payload.{path}"
    if isinstance(field.dataType, DoubleType):
        return f"abs(abs({value}) * 100 % 1 - 0.5) < 1e-5"
    opening, closing, is_word = (
        '"',
        '"',
        f"ascii({value}) BETWEEN {ord('a')} AND {ord('z')}",
    )
    if isinstance(field.dataType, ArrayType):
        value, opening, closing, is_word = (
            f"""array_join({value}, '", "')""",
            '["',
            '"]',
            "false",
        )
    is_quoted = " OR ".join(
        f"""contains(msg_value, concat('"{field.name}":{space}{opening}', {value}, '{closing}'))"""
        for space in (" ", "")
    )
    maybe_reformatted = (
        f"contains({value}, '.') OR contains({value}, 'Infinity') OR {value} = '0'"
    )
    return f"({maybe_reformatted}) AND NOT ({is_word} OR {is_quoted})"
