"""Parse tool calls and results from a turn, validate arguments, and serialize canonical JSON.

Calls and results are tagged as ``<tool_call>{"id": ..., "name": ..., "arguments": {...}}</tool_call>`` and
``<tool_result>{"id": ..., "content": ...}</tool_result>``. An argument ``{"$result": id}`` references the
result of another call and creates a dependency on that call.
"""

import json
import math
import re
from collections.abc import Iterator, Mapping
from graphlib import CycleError, TopologicalSorter
from typing import Any, NamedTuple

TOOL_TAG_PREFIX = "<tool_"
MAX_NESTING = 64

_OPENING_TAG_PATTERN = re.compile("<tool_(call|result)>")
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    int: "integer",
    float: "number",
}


class Turn(NamedTuple):
    """A parsed turn: its text, ordered calls and results, and whether a malformed block remains in the text."""

    content: str
    calls: list[dict]
    results: list[dict]
    malformed: bool


def canonical(value: Any) -> str:
    """Serialize to compact JSON with sorted keys, escaping only what UTF-8 cannot encode or JSON forbids."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return text.encode("utf-8", "backslashreplace").decode()


def _normalize_number(text: str) -> int | float:
    """Parse a number into its canonical form, so that 2.0 and 2e0 both serialize as 2."""
    value = float(text)
    if not math.isfinite(value):
        raise ValueError(f"JSON has no number {text}")
    return int(value) if value.is_integer() and abs(value) < 2**53 else value


def _child_values(value: Any) -> list:
    return (
        list(value.values())
        if isinstance(value, dict)
        else value if isinstance(value, list) else []
    )


def _parse_json_object(text: str) -> dict | None:
    try:
        value = json.loads(
            text, parse_float=_normalize_number, parse_constant=_normalize_number
        )
    except (ValueError, RecursionError):
        return None
    level = [value]
    for _ in range(MAX_NESTING):
        if not (
            level := [child for parent in level for child in _child_values(parent)]
        ):
            return value if isinstance(value, dict) else None
    return None


def _parse_block(kind: str, body: str) -> dict | None:
    block = _parse_json_object(body) or {}
    if not isinstance(block.get("id"), str) or not block["id"].isprintable():
        return None
    if kind == "result":
        return {"id": block["id"], "content": block.get("content")}
    arguments = block.get("arguments", {})
    if (
        isinstance(arguments, str)
        and (decoded := _parse_json_object(arguments)) is not None
    ):
        arguments = decoded
    has_name = isinstance(block.get("name"), str)
    return (
        {"id": block["id"], "name": block["name"], "arguments": arguments}
        if has_name
        else None
    )


def parse_turn(role: str | None, text: str) -> Turn:
    """Extract calls from an assistant turn or results from a tool turn. Other blocks are treated as quoted text."""
    expected_kind = {"assistant": "call", "tool": "result"}.get(role)
    first, *rest = _OPENING_TAG_PATTERN.split(text)
    content_parts = [first]
    blocks = {"call": [], "result": []}
    malformed = False
    for kind, chunk in zip(rest[::2], rest[1::2]):
        body, closing_tag, trailing_text = chunk.partition(f"</tool_{kind}>")
        if (
            kind == expected_kind
            and closing_tag
            and (block := _parse_block(kind, body))
        ):
            blocks[kind].append(block)
            content_parts.append(trailing_text)
        else:
            content_parts.append(f"<tool_{kind}>{chunk}")
            malformed |= kind == expected_kind
    content = "".join(content_parts)
    return Turn(
        content.strip() if any(blocks.values()) else content,
        blocks["call"],
        blocks["result"],
        malformed,
    )


def _is_reference(value: Any) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get("$result"), str)
    )


def dependencies(arguments: Any) -> set[str]:
    """Return the IDs of the calls whose results are referenced in ``arguments``."""
    if _is_reference(arguments):
        return {arguments["$result"]}
    return set().union(*map(dependencies, _child_values(arguments)))


def sort_calls_topologically(calls: list[dict]) -> tuple[list[int], list[int]]:
    """Return call indices in topological order (ties keep input order), and the indices blocked by a cycle."""
    index_by_id = {
        call["id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    dependency_ids = [
        dependencies(call["arguments"]) & index_by_id.keys() for call in calls
    ]
    sorter = TopologicalSorter(
        {index: map(index_by_id.get, ids) for index, ids in enumerate(dependency_ids)}
    )
    order = []
    try:
        sorter.prepare()
    except CycleError:
        pass  # The sorter still returns every call that is not blocked by a cycle.
    while ready := sorted(sorter.get_ready()):
        order += ready
        sorter.done(*ready)
    return order, sorted(set(range(len(calls))) - set(order))


def find_schema_violations(
    value: Any, schema: Mapping | bool, path: str = "$"
) -> Iterator[str]:
    """Yield JSON Schema violations in ``value`` as ``path:keyword``. Result references match any schema but ``False``.

    Supported keywords are type, enum, const, required, properties, additionalProperties, items, anyOf, pattern,
    minimum, maximum, minLength, maxLength, minItems and maxItems. Other keywords are ignored.
    """
    if schema is False:
        yield f"{path}:unexpected"
    if isinstance(schema, bool) or _is_reference(value):
        return
    json_type = _JSON_TYPES.get(type(value), "null")
    allowed_types = schema.get("type", json_type)
    allowed_types = (
        {allowed_types} if isinstance(allowed_types, str) else set(allowed_types)
    )
    if json_type not in allowed_types and not (
        json_type == "integer" and "number" in allowed_types
    ):
        yield f"{path}:type"
        return
    violations = {
        "enum": "enum" in schema
        and canonical(value) not in map(canonical, schema["enum"]),
        "const": "const" in schema and canonical(value) != canonical(schema["const"]),
        "anyOf": all(
            any(find_schema_violations(value, subschema))
            for subschema in schema.get("anyOf", [True])
        ),
        "pattern": json_type == "string"
        and not re.search(schema.get("pattern", ""), value),
    }
    is_numeric = json_type in ("integer", "number")
    if suffix := (
        "imum" if is_numeric else {"string": "Length", "array": "Items"}.get(json_type)
    ):
        size = value if is_numeric else len(value)
        violations[f"min{suffix}"] = size < schema.get(f"min{suffix}", size)
        violations[f"max{suffix}"] = size > schema.get(f"max{suffix}", size)
    yield from (
        f"{path}:{keyword}"
        for keyword, is_violated in violations.items()
        if is_violated
    )
    if json_type == "array":
        for index, item in enumerate(value):
            yield from find_schema_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    elif json_type == "object":
        yield from (
            f"{path}.{name}:required"
            for name in schema.get("required", [])
            if name not in value
        )
        for name, member in sorted(value.items()):
            member_schema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from find_schema_violations(member, member_schema, f"{path}.{name}")
