"""Strict JSON parsing that preserves number literals. The code is iterative, so nesting depth is unlimited."""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator
from typing import NamedTuple

from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum string length supported by Spark and Arrow.
_MAX_STRING_LENGTH = 2**31 - 1

_TOKEN_PATTERN = re.compile(
    r"""[ \t\r\n]*+(?:
        (?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
      | (?P<number>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)
      | (?P<constant>true|false|null)
      | (?P<mark>[][{}:,]|\Z)
    )""",
    re.VERBOSE,
)
_CLOSING_BRACKETS = {"{": "}", "[": "]", "": ""}


class JsonValue(NamedTuple):
    """A JSON value spanning ``start:end`` of the source text. An object's ``children`` alternate keys and values."""

    kind: str
    start: int
    end: int
    children: list[JsonValue] | None = None


def parse(text: str) -> JsonValue:
    """Parse a document and return its root value. Raises ``ValueError`` unless it is strict, UTF-8-encodable JSON."""
    stack = []
    open_bracket = ""
    container_start = 0
    children = []
    position, after_value = 0, False
    while token := _TOKEN_PATTERN.match(text, position):
        kind, delimiter, (start, position) = (
            token.lastgroup,
            token["mark"],
            token.span(token.lastgroup),
        )
        between_members = open_bracket == "{" and len(children) % 2 == 0
        separator = ":" if open_bracket == "{" and not between_members else ","
        if (
            delimiter == _CLOSING_BRACKETS[open_bracket]
            and separator == ","
            and (after_value or (open_bracket and not children))
        ):
            if not open_bracket:
                return children[0]
            container = JsonValue(open_bracket, container_start, position, children)
            open_bracket, container_start, children = stack.pop()
            children.append(container)
            after_value = True
        elif after_value:
            if delimiter != separator or not open_bracket:
                break
            after_value = False
        elif (between_members and kind != "string") or delimiter not in (
            None,
            "{",
            "[",
        ):
            break
        elif delimiter:
            stack.append((open_bracket, container_start, children))
            open_bracket = delimiter
            container_start = start
            children = []
        else:
            if kind == "string" and "\\u" in token[kind]:
                json.loads(token[kind]).encode()
            children.append(JsonValue(kind, start, position))
            after_value = True
    raise ValueError(f"not JSON at character {position}")


def content(text: str, string_value: JsonValue) -> str:
    """Decode a JSON string value, removing its quotes and resolving escape sequences."""
    return json.decoder.scanstring(text, string_value.start + 1)[0]


def get_object_members(text: str, value: JsonValue) -> dict[str, JsonValue]:
    """Return an object's members by key, keeping the last value for duplicate keys."""
    return {
        content(text, key): member
        for key, member in zip(value.children[::2], value.children[1::2])
    }


def normalise(text: str) -> str:
    """Return a document's canonical form. Raises ``OverflowError`` if that exceeds the maximum string length."""
    parts, stack = [], [parse(text)]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            parts.append(item)
        elif item.children is not None:
            stack.extend(reversed(list(_iter_container_parts(text, item))))
        elif item.kind == "string":
            parts.append(json.encoder.encode_basestring(content(text, item)))
        elif item.kind == "number":
            parts.extend(_expand_exponent(text[item.start : item.end]))
        else:
            parts.append(text[item.start : item.end])
    if (
        sum(part if isinstance(part, int) else len(part) for part in parts)
        > _MAX_STRING_LENGTH
    ):
        raise OverflowError("the normal form is longer than a string can be")
    return "".join("0" * part if isinstance(part, int) else part for part in parts)


def _iter_container_parts(text: str, container: JsonValue) -> Iterator[str | JsonValue]:
    entries = [("", element) for element in container.children]
    if container.kind == "{":
        members = sorted(
            get_object_members(text, container).items(),
            key=lambda member: (len(member[0].encode()), member[0]),
        )
        entries = [
            (f"{json.encoder.encode_basestring(key)}: ", value)
            for key, value in members
        ]
    yield container.kind
    for index, (prefix, value) in enumerate(entries):
        yield f", {prefix}" if index else prefix
        yield value
    yield _CLOSING_BRACKETS[container.kind]


def _expand_exponent(number: str) -> list[str | int]:
    """Expand a number into plain decimal parts. An int part is a count of zeros, which may be too many to allocate."""
    mantissa, _, exponent = number.lower().partition("e")
    integer_part, _, fraction = mantissa.lstrip("-").partition(".")
    # Truncating is safe: a 20-digit exponent already exceeds the maximum string length.
    power = int(exponent.lstrip("+-0")[:20] or 0) * (
        -1 if exponent.startswith("-") else 1
    )
    digits = (integer_part + fraction).lstrip("0")
    scale = len(fraction) - power
    sign = "-" if digits and number.startswith("-") else ""
    if scale <= 0:
        return [sign, digits, -scale] if digits else ["0"]
    return [
        sign,
        digits[:-scale] or "0",
        ".",
        max(scale - len(digits), 0),
        digits[-scale:],
    ]
