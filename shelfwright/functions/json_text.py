"""Strict JSON parsing expressions for externally produced data.

Plain ``from_json`` would lose data here: it ignores trailing content after the first value, and it
reformats numbers, so the price ``12345678.5`` becomes ``1.23456785E7``.
"""

import json
import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfwright.functions.arrow import map_texts
from shelfwright.schemas import build_schema

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_MEMBER = rf" *+{_STRING} *+: *+(?:{_STRING}|null|true|false|0|-?[1-9][0-9]{{0,17}}) *+"
_FLAT_OBJECT = rf"^\{{{_MEMBER}(?:,{_MEMBER})*+\}}\z"
_SEPARATORS = re.compile(r"[\s,:]*")
_LONE_SURROGATE = re.compile(r"[\ud800-\udfff]")

Record = tuple[str | None, ...]


def is_json(text: Column) -> Column:
    """Check whether a string is exactly one valid JSON value.

    The string is wrapped in an array with its own digest appended as a sentinel. The digest is the
    second of two parsed elements only if exactly one complete value precedes it.
    """
    digest = F.md5(text)
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]'))
    tail = F.slice(F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 2, 2)
    return tail.eqNullSafe(F.array(digest))


def parse_array_records(text: Column, fields: Sequence[str]) -> Column:
    """Parse exactly one JSON array of objects into records; return null for any other input.

    Each record holds ``fields`` as strings: JSON strings are decoded, other values kept verbatim.
    """

    def read_array(document: str | None) -> list[Record] | None:
        return _parse_array_records(document, fields)

    return map_texts(text, read_array, ArrayType(build_schema(*fields)))


def split_array_objects(text: Column) -> Column:
    """Like ``parse_array_records``, but return each object as a single line of raw JSON."""

    def split_array(document: str | None) -> list[str] | None:
        if _parse_array_records(document, ()) is None:
            return None
        return [
            re.sub(r"[\r\n][\r\n\t ]*", "", part)
            for part in _iter_raw_elements(document)
        ]

    return map_texts(text, split_array, "array<string>")


def is_object(line: Column) -> Column:
    """Check whether a stripped line is exactly one JSON object."""
    return F.when(is_flat_object(line), True).otherwise(
        line.startswith("{") & is_json(line)
    )


def get_member_value(record: Column, name: str) -> Column:
    """Return a member's value: strings decoded, other values verbatim, null if missing or null."""
    return F.get(parse_line_records(record, is_flat_object(record), [name]), 0)[name]


def is_flat_object(line: Column) -> Column:
    """Check for the common case: one valid object of strings, booleans, nulls and integers."""
    return line.rlike(_FLAT_OBJECT)


def parse_line_records(line: Column, is_flat: Column, fields: Sequence[str]) -> Column:
    """Like ``parse_array_records``, but also accept a single object.

    ``is_flat`` is the result of ``is_flat_object(line)``. Flat objects are parsed natively, which
    preserves their values; only the remaining lines are parsed in the Python UDF.
    """

    def read_line(text: str | None) -> list[Record] | None:
        if text is None:
            return None
        return _parse_array_records(
            f"[{text}]" if isinstance(_parse(text), dict) else text, fields
        )

    schema = build_schema(*fields)
    fallback = map_texts(F.when(~is_flat, line), read_line, ArrayType(schema))
    return F.when(is_flat, F.array(F.from_json(line, schema))).otherwise(fallback)


def parse_member_records(text: Column, member: str, fields: Sequence[str]) -> Column:
    """Parse the objects in a JSON object's ``member`` array into records."""

    def read_member(document: str | None) -> list[Record]:
        root = _parse(document)
        if not isinstance(root, dict) or not isinstance(root.get(member), list):
            return []
        parts = _iter_raw_elements(document)
        raw_members = {json.loads(key): value for key, value in zip(parts, parts)}
        return _build_records(root[member], raw_members[member], fields)

    return map_texts(text, read_member, ArrayType(build_schema(*fields)))


def _parse_array_records(
    document: str | None, fields: Sequence[str]
) -> list[Record] | None:
    items = _parse(document)
    if isinstance(items, list) and all(isinstance(item, dict) for item in items):
        return _build_records(items, document, fields)
    return None


def _parse(document: str | None) -> object:
    """Parse JSON strictly, keeping numbers as strings; return ``None`` for invalid input."""
    try:
        return json.loads(
            document or "",
            parse_int=str,
            parse_float=str,
            parse_constant=_reject_constant,
        )
    except (ValueError, RecursionError):
        return None


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _build_records(items: list, raw_json: str, fields: Sequence[str]) -> list[Record]:
    """Build records from a parsed array, taking booleans and nested values from ``raw_json``."""
    records, raw_items = [], None
    for position, item in enumerate(items):
        if not isinstance(item, dict):
            continue
        if any(isinstance(item.get(name), (bool, dict, list)) for name in fields):
            raw_items = raw_items or list(_iter_raw_elements(raw_json))
            parts = _iter_raw_elements(raw_items[position])
            item = {
                json.loads(key): json.loads(value) if value[0] in '"n' else value
                for key, value in zip(parts, parts)
            }
        values = (item.get(name) for name in fields)
        records.append(
            tuple(value and _LONE_SURROGATE.sub("?", value) for value in values)
        )
    return records


def _iter_raw_elements(container: str) -> Iterator[str]:
    """Yield the raw JSON of a valid array's elements, or of a valid object's keys and values."""
    decoder = json.JSONDecoder(parse_int=str)
    container = container.strip()
    start = _SEPARATORS.match(container, 1).end()
    while start < len(container) - 1:
        end = decoder.raw_decode(container, start)[1]
        yield container[start:end]
        start = _SEPARATORS.match(container, end).end()
