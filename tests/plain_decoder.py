"""A small, independent, row-at-a-time decoder used only to check the
Spark decoder. It follows the decoding rules literally with Python's json
module and favours clarity over speed."""

from __future__ import annotations

import json
import math
import re
from decimal import Decimal, InvalidOperation

TEXT = "text"
FIELDS = [
    ("session_id", TEXT), ("event", TEXT), ("partner_id", TEXT), ("partner_name", TEXT),
    ("cart_amount", "double"), ("country", TEXT), ("user_agent", TEXT), ("user_id", TEXT),
    ("version", TEXT), ("language", TEXT), ("date", "long"), ("search_query", TEXT),
    ("current_url", TEXT), ("category", "array"), ("referrer", TEXT), ("init_session", "bool"),
    ("page_type", TEXT),
]
NAMES = [n for n, _ in FIELDS]
NUMERIC = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\Z")
MIN_DATE, MAX_DATE = -62135596800000, 253402300799999


class Rejected(Exception):
    pass


def _no_constant(name):
    raise ValueError(name)


_decoder = json.JSONDecoder(parse_constant=_no_constant, parse_float=Decimal)


def first_object(text: str):
    """The first JSON value of ``text`` after white space, if it is an object."""
    stripped = text.lstrip(" \t\n\r")
    try:
        value, _ = _decoder.raw_decode(stripped)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _compact(value) -> str:
    return json.dumps(_plain(value), separators=(",", ":"), ensure_ascii=False)


def _plain(value):
    # Numbers with a fraction or exponent render as Python floats do.
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, list):
        return [_plain(v) for v in value]
    if isinstance(value, dict):
        return {k: _plain(v) for k, v in value.items()}
    return value


def _is_number(v):
    return isinstance(v, (int, Decimal)) and not isinstance(v, bool)


def _field(kind, v):
    if v is None:
        return {"double": 0.0, "long": 0, "bool": False}.get(kind)
    if kind == TEXT:
        return v if isinstance(v, str) else _compact(v)
    if kind == "double":
        if _is_number(v):
            return float(v)
        if isinstance(v, str) and NUMERIC.match(v):
            return float(v)
        raise Rejected
    if kind == "long":
        if _is_number(v):
            d = Decimal(v)
        elif isinstance(v, str) and NUMERIC.match(v):
            try:
                d = Decimal(v)
            except InvalidOperation:
                raise Rejected
        else:
            raise Rejected
        if not d.is_finite():
            raise Rejected
        n = int(d)  # truncates toward zero
        if not MIN_DATE <= n <= MAX_DATE:
            raise Rejected
        return n
    if kind == "bool":
        if isinstance(v, bool):
            return v
        if _is_number(v):
            return float(v) != 0
        if v in ("true", "false"):
            return v == "true"
        raise Rejected
    if kind == "array":
        if isinstance(v, list) and all(isinstance(x, str) for x in v):
            return list(v)
        raise Rejected
    raise AssertionError(kind)


def decode(value: bytes | None):
    """Return the 17 decoded fields as a tuple, or None when rejected."""
    if value is None:
        return None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None
    obj = first_object(text)
    if obj is None:
        return None
    try:
        out = tuple(_field(kind, obj.get(name)) for name, kind in FIELDS)
    except Rejected:
        return None
    if isinstance(out[4], float) and math.isnan(out[4]):
        return None
    return out
