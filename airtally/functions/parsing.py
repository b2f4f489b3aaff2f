"""Strict text parsers. Spark's casts and parsers accept input that must be rejected here."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    schema_of_variant,
    size,
    split,
    substring,
    transform,
    when,
)

_SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"
_OFFSET_TIMESTAMP = (
    r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?[+-]\d\d(:\d\d)?\z"
)
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_SENTINEL = f"seal_{uuid4().hex}"


def eval_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive ``expr``, evaluating it once however often it is used."""
    return transform(array(expr), lambda x: func(x))[0]


def decimal_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint; null on invalid input or overflow."""
    return when(text.rlike(_SIGNED_DIGITS), text.try_cast("bigint"))


def offset_timestamp(text: Column) -> Column:
    """A real time written like ``2025-03-13 18:04:05.25-05`` or ``...+05:30``; otherwise null."""
    return when(text.rlike(_OFFSET_TIMESTAMP), text.try_cast("timestamp"))


def parse_csv_fields(line: Column, num_fields: int) -> Column:
    """Split a CSV record into untrimmed fields; null on a wrong field count or invalid quoting."""
    record_pattern = rf"\A{','.join([_CSV_FIELD] * num_fields)}\z"
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_CSV_FIELD}),"))
    parsed_fields = when(line.rlike(record_pattern), transform(raw_fields, _unquote))
    split_fields = split(line, ",")
    return when(line.contains('"'), parsed_fields).when(
        size(split_fields) == num_fields, split_fields
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_json_object(text: Column, fields_ddl: str) -> Column:
    """Parse ``text`` as a struct of ``fields_ddl``; null unless it is exactly one JSON object.

    A type mismatch in a declared field nulls the whole result, so it cannot be mistaken for a
    missing field. For duplicate keys, the last value is used. ``from_json`` ignores trailing
    content, so the text is wrapped in an array and followed by a random sentinel it cannot forge.
    """
    wrapper = from_json(
        concat(lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}')),
        f"{_SENTINEL} ARRAY<STRUCT<{fields_ddl}, {_SENTINEL}: BOOLEAN>>, {_SENTINEL}_fault STRING",
        {
            "allowSingleQuotes": "false",
            "columnNameOfCorruptRecord": f"{_SENTINEL}_fault",
        },
    )

    def unwrap(parsed: Column) -> Column:
        is_valid = (
            get(parsed[_SENTINEL], 1)[_SENTINEL] & parsed[f"{_SENTINEL}_fault"].isNull()
        )
        return when(is_valid, parsed[_SENTINEL][0].dropFields(_SENTINEL))

    return eval_once(wrapper, unwrap)


def json_string(variant: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(variant) == "STRING", variant.try_cast("string"))


def json_integer(variant: Column) -> Column:
    """Return the variant's value if it is an unquoted 64-bit integer, otherwise null."""
    return when(schema_of_variant(variant) == "BIGINT", variant.try_cast("bigint"))
