"""Strict parsing of JSON documents and CSV lines stored in a string column."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from flowgravity.functions.names import to_struct_ddl
from flowgravity.runtime import with_pushdown_barrier

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
# The field name is random so that a response body cannot forge the sentinel.
_SENTINEL = f"seal_{secrets.token_hex(16)}"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
# A CSV field is quoted (inner quotes doubled, trailing text allowed), unquoted, or empty.
_CSV_QUOTED_PATTERN = r'(?:"[^"]*+")++'
_CSV_FIELD_PATTERN = rf'{_CSV_QUOTED_PATTERN}[^,]*+|[^,"][^,]*+|'


def _item_before_sentinel(items: Column) -> Column:
    """Return the first item if the array is exactly one item followed by the sentinel, otherwise null."""
    return when((size(items) == 2) & get(items, 1)[_SENTINEL], get(items, 0))


def _parse_prefixed_json(text: Column, data_type: DataType) -> Column:
    """Recursively parse JSON as ``data_type``. A mismatched field becomes null without affecting other fields.

    Every JSON string must be prefixed with an underscore to distinguish it from a serialized object or array.
    """
    if isinstance(data_type, ArrayType):
        items = transform(
            from_json(text, "array<string>"),
            lambda item: _parse_prefixed_json(item, data_type.elementType),
        )
        return when(text.startswith("["), items)
    if isinstance(data_type, StructType):

        def parse_fields(raw_struct: Column) -> Column:
            return struct(
                *(
                    _parse_prefixed_json(
                        raw_struct[f"_{field.name}"], field.dataType
                    ).alias(field.name)
                    for field in data_type
                )
            )

        parsed = array(
            from_json(
                text, to_struct_ddl({f"_{name}": "string" for name in data_type.names})
            )
        )
        return when(text.startswith("{"), get(transform(parsed, parse_fields), 0))
    return when(text.startswith("_"), substr(text, lit(2))).otherwise(text)


def with_json_document(df: DataFrame, body: Column, schema: str) -> DataFrame:
    """Parse ``body`` into a ``document`` column, which is null unless the body is exactly one JSON object.

    ``schema`` must be a struct whose leaf fields are strings.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the body is wrapped in an
    array followed by a sentinel, which is the second and last element only if the body is exactly one value. The rare
    body that does not match the schema is revalidated without it and then parsed field by field.
    """
    struct_type = StructType.fromDDL(schema)
    wrapped_body = concat(lit("["), body, lit(f',{{"{_SENTINEL}":true}}]'))
    array_type = ArrayType(StructType([*struct_type.fields]).add(_SENTINEL, "boolean"))
    envelope = concat(lit(f'{{"{_SENTINEL}":'), wrapped_body, lit("}"))
    typed_envelope = from_json(
        envelope,
        StructType().add(_SENTINEL, array_type).add("misfit", "string"),
        _STRICT_JSON_OPTIONS,
    )

    parsed = col("document")
    is_single_object = _item_before_sentinel(
        from_json(
            wrapped_body, f"array<struct<{_SENTINEL}: boolean>>", _STRICT_JSON_OPTIONS
        )
    ).isNotNull()
    prefixed_body = regexp_replace(
        regexp_replace(body, r"^\s+", ""), _JSON_STRING_PATTERN, '"_$1"'
    )
    strict_result = when(
        parsed["misfit"].isNull(), _item_before_sentinel(parsed[_SENTINEL])
    )
    fallback_result = _parse_prefixed_json(prefixed_body, array_type.elementType)
    return with_pushdown_barrier(
        with_pushdown_barrier(df, "document", typed_envelope),
        "document",
        strict_result.when(is_single_object, fallback_result),
    )


def split_lines(body: Column) -> Column:
    """Split text into lines at every LF or CRLF."""
    return split(replace(body, lit("\r\n"), lit("\n")), "\n")


def is_valid_csv_line(line: Column, width: int) -> Column:
    """Return whether a line has exactly ``width`` fields and no unclosed quotes."""
    return line.rlike(
        rf"^(?:(?:{_CSV_FIELD_PATTERN}),){{{width - 1}}}(?:{_CSV_FIELD_PATTERN})\z"
    )


def split_csv_fields(line: Column) -> Column:
    """Split a well-formed CSV line into fields, preserving their quotes."""
    return regexp_extract_all(
        concat(line, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )


def unquote_csv_field(field: Column) -> Column:
    """Unquote a CSV field, returning null if it is empty. Text after the closing quote is preserved."""
    inner = replace(
        regexp_extract(field, r'^"((?:[^"]++|"")*+)"', 1), lit('""'), lit('"')
    )
    unquoted = concat(inner, regexp_replace(field, f"^{_CSV_QUOTED_PATTERN}", ""))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
