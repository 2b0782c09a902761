"""Strict parsing, canonical serialization and schema validation of individual JSON values."""

import json
import operator
import re
from collections.abc import Iterator, Mapping

# JSON Schema range and length keywords, mapped to the type they apply to and their comparison.
_BOUNDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
_VALIDATED_KEYWORDS = {"type", "enum", "const", "pattern", "anyOf", "items", *_BOUNDS}
_VALIDATED_KEYWORDS |= {"properties", "required", "additionalProperties"}
_ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}

_TYPE_NAMES = {
    type(None): {"null"},
    bool: {"boolean"},
    int: {"integer", "number"},
    float: {"number"},
    str: {"string"},
    list: {"array"},
    dict: {"object"},
}

MAX_DEPTH = 100

Schema = Mapping | bool


class Reference(dict):
    """A ``{"$ref": id}`` placeholder for another call's result, which matches any schema."""


def parse(text: str) -> object:
    """Parse JSON, converting whole numbers to integers.

    Also raises ``ValueError`` for input with no canonical form: duplicate keys, non-finite numbers,
    unpaired surrogates, or nesting deeper than ``MAX_DEPTH``.
    """
    try:
        value = json.loads(
            text, object_pairs_hook=_parse_object, parse_float=_parse_number
        )
        if _nesting_depth(value) > MAX_DEPTH:
            raise ValueError("nested too deeply")
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    canonical(value).encode()
    return value


def canonical(value: object) -> str:
    """Serialize to JSON with sorted keys, no extra whitespace and minimal escaping."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def iter_references(value: object) -> Iterator[str]:
    """Yield the IDs of the calls whose results a value references."""
    if isinstance(value, Reference):
        yield value["$ref"]
    for child in _child_values(value):
        yield from iter_references(child)


def check_schema(schema: Schema) -> None:
    """Reject a schema with unsupported keywords that ``iter_violations`` would silently ignore."""
    if isinstance(schema, bool):
        return
    if unsupported := schema.keys() - _VALIDATED_KEYWORDS - _ANNOTATIONS:
        raise ValueError(
            f"unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    re.compile(schema.get("pattern", ""))
    subschemas = [schema.get("items", True), schema.get("additionalProperties", True)]
    for subschema in (
        *subschemas,
        *schema.get("properties", {}).values(),
        *schema.get("anyOf", []),
    ):
        check_schema(subschema)


def iter_violations(value: object, schema: Schema, path: str = "$") -> Iterator[str]:
    """Yield ``path: keyword`` for each JSON Schema constraint that a parsed value violates."""
    if schema is False:
        yield f"{path}: not allowed"
    if isinstance(schema, bool) or isinstance(value, Reference):
        return
    yield from (
        f"{path}: {keyword}"
        for keyword, constraint in schema.items()
        if not _satisfies_keyword(value, keyword, constraint)
    )
    if isinstance(value, dict):
        missing = (name for name in schema.get("required", []) if name not in value)
        yield from (f"{path}.{name}: required" for name in missing)
        properties = schema.get("properties", {})
        additional_schema = schema.get("additionalProperties", True)
        for name, child in sorted(value.items()):
            yield from iter_violations(
                child, properties.get(name, additional_schema), f"{path}.{name}"
            )
    elif isinstance(value, list):
        for index, child in enumerate(value):
            yield from iter_violations(
                child, schema.get("items", True), f"{path}[{index}]"
            )


def _satisfies_keyword(value: object, keyword: str, constraint: object) -> bool:
    types = _TYPE_NAMES[type(value)]
    if keyword in _BOUNDS:
        target_type, compare = _BOUNDS[keyword]
        return target_type not in types or compare(
            value if target_type == "number" else len(value), constraint
        )
    match keyword:
        case "type":
            return not types.isdisjoint(
                [constraint] if isinstance(constraint, str) else constraint
            )
        case "enum" | "const":
            allowed = parse(
                canonical(constraint if keyword == "enum" else [constraint])
            )
            return canonical(value) in map(canonical, allowed)
        case "pattern":
            return "string" not in types or bool(re.search(constraint, value))
        case "anyOf":
            return any(
                not any(iter_violations(value, subschema)) for subschema in constraint
            )
    return True


def _parse_object(pairs: list[tuple[str, object]]) -> dict:
    value = dict(pairs)
    if len(value) < len(pairs):
        raise ValueError("a key is repeated")
    return (
        Reference(value)
        if len(value) == 1 and isinstance(value.get("$ref"), str)
        else value
    )


def _parse_number(text: str) -> int | float:
    number = float(text)
    return int(number) if number.is_integer() and abs(number) < 2**53 else number


def _child_values(value: object) -> list:
    if isinstance(value, dict):
        return list(value.values())
    return value if isinstance(value, list) else []


def _nesting_depth(value: object) -> int:
    return 1 + max(map(_nesting_depth, _child_values(value)), default=0)
