"""Validate variant values against a JSON Schema using a single column expression."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    forall,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    parse_json,
    schema_of_variant,
    size,
    to_json,
    try_variant_get,
)

# Maps each JSON Schema type to a regex for the prefix of the corresponding Spark variant type name.
_NUMERIC_TYPES = "BIGINT|DECIMAL|DOUBLE|FLOAT"
_VARIANT_TYPES = {
    "object": "OBJECT",
    "array": "ARRAY",
    "string": "STRING",
    "boolean": "BOOLEAN",
    "null": "VOID",
    "number": _NUMERIC_TYPES,
    "integer": _NUMERIC_TYPES,
}
# Lower and upper bound keywords for numeric values, string lengths and array sizes.
_BOUND_KEYWORDS = {
    "number": ("minimum", "maximum"),
    "string": ("minLength", "maxLength"),
    "array": ("minItems", "maxItems"),
}
_ANNOTATION_KEYWORDS = (
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
)


def _cast_variant(value: Column, kind: str) -> Column:
    return try_variant_get(value, "$", kind)


def has_type(value: Column, type_name: str) -> Column:
    """Check whether a variant has the given JSON Schema type. Any whole number counts as an integer."""
    matches = schema_of_variant(value).rlike(f"^(?:{_VARIANT_TYPES[type_name]})")
    return (
        matches & (_cast_variant(value, "double") % 1 == 0)
        if type_name == "integer"
        else matches
    )


def _all(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def _bound_conditions(
    measure: Column, schema: Mapping, kind: str = "number"
) -> Iterator[Column]:
    for keyword, compare in zip(_BOUND_KEYWORDS[kind], (operator.ge, operator.le)):
        if keyword in schema:
            yield compare(measure, schema[keyword])


def _string_conditions(text: Column, schema: Mapping) -> Iterator[Column]:
    yield from _bound_conditions(length(text), schema, "string")
    if "pattern" in schema:
        yield text.rlike(schema["pattern"])


def _array_conditions(items: Column, schema: Mapping) -> Iterator[Column]:
    yield from _bound_conditions(size(items), schema, "array")
    if "items" in schema:
        yield forall(items, lambda item: matches_schema(item, schema["items"]))


def _object_conditions(fields: Column, schema: Mapping) -> Iterator[Column]:
    properties = schema.get("properties", {})
    for name in schema.get("required", ()):
        yield map_contains_key(fields, name)
    for name, subschema in properties.items():
        yield ~map_contains_key(fields, name) | matches_schema(fields[name], subschema)
    if "additionalProperties" in schema:
        additional_values = map_values(
            map_filter(fields, lambda name, _: ~name.isin(*properties))
        )
        yield forall(
            additional_values,
            lambda value: matches_schema(value, schema["additionalProperties"]),
        )


# Maps each type to its type-specific keywords, the Spark type to cast to, and the function that builds its conditions.
_TYPE_RULES = {
    "number": (_BOUND_KEYWORDS["number"], "double", _bound_conditions),
    "string": ((*_BOUND_KEYWORDS["string"], "pattern"), "string", _string_conditions),
    "array": (
        (*_BOUND_KEYWORDS["array"], "items"),
        "array<variant>",
        _array_conditions,
    ),
    "object": (
        ("properties", "required", "additionalProperties"),
        "map<string, variant>",
        _object_conditions,
    ),
}


def _all_conditions_hold(
    decoded: Column, build_conditions: Callable, schema: Mapping
) -> Column:
    """Check that all conditions hold. The value is bound to a lambda variable so that it is decoded only once."""
    return forall(array(decoded), lambda value: _all(build_conditions(value, schema)))


def matches_schema(value: Column, schema: Mapping | bool) -> Column:
    """Return a non-null boolean column for whether a variant matches the schema. Unsupported keywords raise ``ValueError``."""
    if isinstance(schema, bool):
        return lit(schema)
    if unsupported := set(schema).difference(
        ("type", "enum"),
        _ANNOTATION_KEYWORDS,
        *(rule[0] for rule in _TYPE_RULES.values()),
    ):
        raise ValueError(
            f"unsupported JSON Schema keywords: {', '.join(sorted(unsupported))}"
        )
    checks = [value.isNotNull()]
    allowed_types = (
        [schema["type"]] if isinstance(schema.get("type"), str) else schema.get("type")
    )
    if allowed_types:
        checks.append(
            reduce(
                operator.or_,
                (has_type(value, type_name) for type_name in allowed_types),
            )
        )
    if "enum" in schema:
        checks.append(
            to_json(value).isin(
                *(to_json(parse_json(lit(json.dumps(x)))) for x in schema["enum"])
            )
        )
    for kind, (keywords, spark_type, build_conditions) in _TYPE_RULES.items():
        if not schema.keys().isdisjoint(keywords):
            is_valid = _all_conditions_hold(
                _cast_variant(value, spark_type), build_conditions, schema
            )
            checks.append(
                is_valid
                if allowed_types == [kind]
                else ~has_type(value, kind) | is_valid
            )
    return coalesce(_all(checks), lit(False))
