"""File contents from outside: strict reading, so that one damaged file costs only itself.

Every value is checked against the type of its column, and put into it, while the
file at fault is still known.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import pyarrow as pa


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is not a JSON number")


def strict_json(data: bytes):
    """The only JSON value of a file in UTF-8."""
    return json.loads(data.decode("utf-8"), parse_constant=_no_number)


def fitted(value, kind: pa.DataType):
    """``value`` of JSON as a value of ``kind``: whole numbers may become doubles, but texts never numbers.

    Missing keys become null, and unknown ones are ignored.
    """
    if value is None:
        return None
    if pa.types.is_struct(kind) and isinstance(value, dict):
        return {field.name: fitted(value.get(field.name), field.type) for field in kind}
    if pa.types.is_list(kind) and isinstance(value, list):
        return [fitted(item, kind.value_type) for item in value]
    if pa.types.is_floating(kind) and type(value) in (int, float):
        return float(value)
    if pa.types.is_integer(kind) and type(value) is int or pa.types.is_string(kind) and isinstance(value, str):
        return value
    raise ValueError(f"not a value of type {kind}: {str(value)[:80]!a}")


def converted(content: bytes | None, read: Callable[[bytes], object], kind: pa.DataType) -> tuple[pa.Array, str | None]:
    """What ``read`` makes of a file, as an array of one value of ``kind``; or null, and what is wrong with the file."""
    try:
        if not content:
            raise ValueError("empty file")
        return pa.array([read(content)], kind), None
    except Exception as problem:  # whatever a file holds, the others go on
        return pa.nulls(1, kind), ascii(f"{type(problem).__name__}: {problem}")[1:-1]
