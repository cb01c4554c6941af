"""Recovery of records from malformed JSON lines that can be repaired unambiguously."""

import json
import re
import sys

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LENIENT_TOKEN = re.compile(
    r"""(?s)"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'|None|True|False|["']"""
)
_CONSTANTS = {"None": "null", "True": "true", "False": "false"}
_SINGLE_QUOTED_ESCAPE = re.compile(r'\\x([0-9a-fA-F]{2})|\\U00([0-9a-fA-F]{6})|\\.|"')
_SPACE = re.compile(r"[ \t\r\n]*")


class _RawNumber(str):
    """A JSON number stored as its original text."""


def recover_records(line: str) -> list[str]:
    """Return the line's objects as valid JSON, or an empty list if it contains anything else.

    Objects may be concatenated or wrapped in one array, and may use single quotes, `None`, `True`
    and `False`. An unquoted all-digit `postal_code` is coerced to a string, and a `cool` of up to
    nine quoted digits to a number. All other values are preserved.
    """
    try:
        values = _parse_values(_LENIENT_TOKEN.sub(_normalize_token, line))
        if len(values) == 1 and isinstance(values[0], list):
            values = values[0]
        if all(isinstance(value, dict) for value in values):
            return [_serialize(_coerce_types(value)) for value in values]
    except (ValueError, RecursionError):
        pass
    return []


def _reject_non_json(text: str):
    raise ValueError(f"{text} is not JSON")


def _normalize_token(match: re.Match) -> str:
    token = match[0]
    if len(token) == 1:
        _reject_non_json("an unclosed string")
    if token[0] != "'":
        return _CONSTANTS.get(token, token)
    return '"' + _SINGLE_QUOTED_ESCAPE.sub(_convert_escape, token[1:-1]) + '"'


def _convert_escape(match: re.Match) -> str:
    if hex_code := match[1] or match[2]:
        return json.dumps(chr(int(hex_code, 16)))[1:-1]
    return {"\\'": "'", '"': '\\"'}.get(match[0], match[0])


def _parse_values(text: str) -> list:
    decoder = json.JSONDecoder(
        parse_int=_RawNumber, parse_float=_RawNumber, parse_constant=_reject_non_json
    )
    values, position = [], 0
    while (position := _SPACE.match(text, position).end()) < len(text):
        value, position = decoder.raw_decode(text, position)
        values.append(value)
    return values


def _coerce_types(record: dict) -> dict:
    postal_code = record.get("postal_code")
    cool = record.get("cool")
    if isinstance(postal_code, _RawNumber) and postal_code.isdigit():
        record["postal_code"] = str(postal_code)
    if isinstance(cool, str) and re.fullmatch("[0-9]{1,9}", cool):
        record["cool"] = int(cool)
    return record


def _serialize(value) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{json.dumps(k)}:{_serialize(v)}" for k, v in value.items())
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_serialize, value)) + "]"
    return value if isinstance(value, _RawNumber) else json.dumps(value)
