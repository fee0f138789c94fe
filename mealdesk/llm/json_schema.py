"""Validate VARIANT values against a JSON Schema using only built-in expressions."""

import json
from collections.abc import Mapping
from functools import reduce
from operator import and_, or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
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
)

from mealdesk.llm.columns import bind

JsonSchema = Mapping[str, Any]

_ANNOTATIONS = {"title", "description", "default", "examples"}
_ASSERTIONS = {
    "type",
    "enum",
    "minimum",
    "maximum",
    "minLength",
    "maxLength",
    "pattern",
    "items",
    "minItems",
    "maxItems",
    "properties",
    "required",
    "additionalProperties",
}

# Maps each JSON type to a prefix pattern for Spark's variant type name.
_VARIANT_TYPES = {
    "null": "VOID",
    "boolean": "BOOLEAN",
    "string": "STRING",
    "number": "BIGINT|DECIMAL|DOUBLE",
    "array": "ARRAY",
    "object": "OBJECT",
}


def has_type(value: Column, json_type: str) -> Column:
    """Check whether a variant has the given JSON type. Any whole number is an ``integer``."""
    if json_type == "integer":
        return has_type(value, "number") & (value.try_cast("double") % 1 == 0)
    return schema_of_variant(value).rlike(f"^(?:{_VARIANT_TYPES[json_type]})")


def conforms_to_schema(value: Column, schema: JsonSchema) -> Column:
    """Check whether a variant satisfies ``schema``. A missing value (SQL NULL) is invalid.

    Raises ValueError for unsupported keywords, so that no constraint is silently skipped.
    """
    if unsupported := schema.keys() - _ASSERTIONS - _ANNOTATIONS:
        raise ValueError(f"Unsupported JSON Schema keywords: {sorted(unsupported)}")
    checks = [value.isNotNull()]
    if "type" in schema:
        type_names = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        checks.append(reduce(or_, (has_type(value, name) for name in type_names)))
    if "enum" in schema:
        choices = [to_json(parse_json(lit(json.dumps(c)))) for c in schema["enum"]]
        checks.append(to_json(value).isin(choices))
    by_type = {
        "number": _range_checks(value.try_cast("double"), schema, "minimum", "maximum"),
        "string": _string_checks(value.try_cast("string"), schema),
        "array": _array_checks(value.try_cast("array<variant>"), schema),
        "object": _object_checks(value.try_cast("map<string, variant>"), schema),
    }
    checks += [
        ~has_type(value, name) | reduce(and_, rules)
        for name, rules in by_type.items()
        if rules
    ]
    return coalesce(reduce(and_, checks), lit(False))


def _range_checks(
    number: Column, schema: JsonSchema, min_key: str, max_key: str
) -> list[Column]:
    checks = [number >= schema[min_key]] if min_key in schema else []
    return checks + ([number <= schema[max_key]] if max_key in schema else [])


def _string_checks(text: Column, schema: JsonSchema) -> list[Column]:
    checks = _range_checks(length(text), schema, "minLength", "maxLength")
    return checks + ([text.rlike(schema["pattern"])] if "pattern" in schema else [])


def _array_checks(items: Column, schema: JsonSchema) -> list[Column]:
    checks = _range_checks(size(items), schema, "minItems", "maxItems")
    if "items" in schema:
        checks.append(
            forall(items, lambda item: conforms_to_schema(item, schema["items"]))
        )
    return checks


def _object_checks(members: Column, schema: JsonSchema) -> list[Column]:
    properties = schema.get("properties", {})
    additional_schema = schema.get("additionalProperties", True)

    def is_valid(value: Column, subschema: JsonSchema | bool) -> Column:
        return (
            lit(subschema)
            if isinstance(subschema, bool)
            else conforms_to_schema(value, subschema)
        )

    def check_properties(obj: Column) -> Column:
        checks = [map_contains_key(obj, name) for name in schema.get("required", ())]
        for name, subschema in properties.items():
            checks.append(obj[name].isNull() | is_valid(obj[name], subschema))
        extras = map_filter(obj, lambda name, _: ~name.isin(list(properties)))
        checks.append(
            forall(map_values(extras), lambda value: is_valid(value, additional_schema))
        )
        return reduce(and_, checks)

    has_rules = schema.keys() & {"properties", "required", "additionalProperties"}
    return [bind(members, check_properties)] if has_rules else []
