"""Strict JSON parsing and serialization, with no limit on value length or nesting depth."""

from __future__ import annotations

import json
import re
from typing import Any

_WHITESPACE = re.compile(r"[ \t\r\n]*")
_CLOSING_BRACKETS = {dict: "}", list: "]"}


class Integer(str):
    """A JSON number with no fraction or exponent, kept as its source text."""

    __slots__ = ()


class Number(str):
    """A JSON number with a fraction or exponent, kept as its source text."""

    __slots__ = ()


class _RawToken(str):
    """JSON syntax that the serializer emits verbatim."""


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def parse(body: str) -> Any:
    """Parse a JSON string. Raises `ValueError` only for syntax errors."""
    decoder = json.JSONDecoder(
        parse_int=Integer, parse_float=Number, parse_constant=_reject_constant
    )
    try:
        return decoder.decode(body)
    except RecursionError:
        return _parse_deep(body, decoder)


def _parse_deep(body: str, decoder: json.JSONDecoder) -> Any:
    """Parse iteratively with an explicit stack, using the decoder only for keys and scalars."""

    def skip_whitespace(pos: int) -> int:
        return _WHITESPACE.match(body, pos).end()

    def expect(token: str, pos: int) -> int:
        if not body.startswith(token, pos):
            raise json.JSONDecodeError(f"Expecting {token}", body, pos)
        return skip_whitespace(pos + 1)

    root: list = []
    stack, pos = [root], skip_whitespace(0)
    while True:
        parent = stack[-1]
        if isinstance(parent, dict):
            expect('"', pos)
            key, pos = decoder.raw_decode(body, pos)
            pos = expect(":", skip_whitespace(pos))
        container_type = {"{": dict, "[": list}.get(body[pos : pos + 1])
        value, pos = (
            (container_type(), pos + 1)
            if container_type
            else decoder.raw_decode(body, pos)
        )
        if isinstance(parent, dict):
            parent[key] = value
        else:
            parent.append(value)
        pos = skip_whitespace(pos)
        if container_type:
            stack.append(value)
            if not body.startswith(_CLOSING_BRACKETS[container_type], pos):
                continue
        while len(stack) > 1 and body.startswith(
            _CLOSING_BRACKETS[type(stack[-1])], pos
        ):
            stack.pop()
            pos = skip_whitespace(pos + 1)
        if len(stack) == 1:
            if pos < len(body):
                raise json.JSONDecodeError("Extra data", body, pos)
            return root[0]
        pos = expect(",", pos)


def serialize(value: Any) -> str:
    """Serialize a value returned by `parse` to compact JSON."""
    chunks, stack = [], [value]
    while stack:
        item = stack.pop()
        if isinstance(item, (dict, list)):
            is_object = isinstance(item, dict)
            chunks.append("{" if is_object else "[")
            stack.append(_RawToken(_CLOSING_BRACKETS[type(item)]))
            for index, member in reversed(list(enumerate(item))):
                key_prefix = (
                    json.dumps(member, ensure_ascii=False) + ":" if is_object else ""
                )
                stack.append(item[member] if is_object else member)
                stack.append(_RawToken("," * bool(index) + key_prefix))
        elif isinstance(item, (Integer, Number, _RawToken)):
            chunks.append(item)
        else:
            chunks.append(json.dumps(item, ensure_ascii=False))
    return "".join(chunks)


def describe(value: Any) -> tuple[str, str] | None:
    """Return a value's ``(kind, text)`` using Spark's type names, or ``None`` for null."""
    if value is None:
        return None
    if type(value) is str:
        return "STRING", replace_lone_surrogates(value)
    if isinstance(value, (Integer, Number)):
        is_long = (
            type(value) is Integer
            and len(value) <= 20
            and -(2**63) <= int(value) < 2**63
        )
        return "BIGINT" if is_long else "DOUBLE", value
    return {bool: "BOOLEAN", dict: "OBJECT", list: "ARRAY"}[
        type(value)
    ], replace_lone_surrogates(serialize(value))


def replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates with ``?``, as Spark does. JSON allows them but UTF-8 does not."""
    return text if text.isascii() else text.encode(errors="replace").decode()
