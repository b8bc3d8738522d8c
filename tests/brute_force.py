"""A slow, pure-Python statement of the record rules, for the tests.

It reads one line at a time with Python's ``json`` module and applies the
checks in order, independently of the Spark expressions. Inputs whose exact
rendering it does not model (single-quoted JSON, numbers written with an
exponent inside a text field) raise :class:`Unsupported`; tests leave those
lines to the hand-written cases.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
_INT_TEXT = re.compile(r"[+-]?[0-9]+")
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")

ABSENT = object()


class Unsupported(Exception):
    pass


class _Obj(dict):
    duplicate = False


class _Num:
    """A JSON number with a fraction or exponent, kept as written."""

    def __init__(self, text: str):
        self.text = text


class _Const:
    """NaN, Infinity or -Infinity."""

    def __init__(self, text: str):
        self.text = text


def _pairs(pairs):
    obj = _Obj()
    for k, v in pairs:
        if k in obj:
            obj.duplicate = True
        obj[k] = v
    return obj


_DECODER = json.JSONDecoder(object_pairs_hook=_pairs, parse_float=_Num, parse_constant=_Const, strict=True)


def _has_duplicate(v) -> bool:
    if isinstance(v, _Obj):
        return v.duplicate or any(_has_duplicate(x) for x in v.values())
    if isinstance(v, list):
        return any(_has_duplicate(x) for x in v)
    return False


def _member(obj: dict, key: str):
    if key not in obj:
        return ABSENT
    v = obj[key]
    # A member whose value repeats a key somewhere inside cannot be held.
    return ABSENT if _has_duplicate(v) else v


def _in_range(n: int):
    return n if LONG_MIN <= n <= LONG_MAX else None


def to_long(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return _in_range(v)
    if isinstance(v, _Num):
        d = Decimal(v.text)
        if d.adjusted() > 19:
            return None
        return _in_range(int(d))
    if isinstance(v, str):
        return _in_range(int(v)) if _INT_TEXT.fullmatch(v) else None
    return None


def to_text(v):
    if isinstance(v, str):
        return _LONE_SURROGATE.sub("?", v)
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, _Num):
        if "e" in v.text.lower() or len(v.text) > 38:
            raise Unsupported("number with exponent in a text field")
        d = Decimal(v.text).normalize()
        out = format(d, "f")
        return "0" if out in ("-0", "0") else out
    if isinstance(v, _Const):
        return v.text
    return None


def key_flags(value: str) -> dict | None:
    """For a line that is exactly one JSON object: whether each required
    top-level key is present, whatever it holds; None for any other line."""
    if value.startswith("\ufeff"):
        value = value[1:]
    if value.lstrip().startswith("{'"):
        raise Unsupported("single-quoted JSON")
    try:
        arr, _ = _DECODER.raw_decode("[" + value + "]")
    except (ValueError, RecursionError):
        return None
    if not isinstance(arr, list) or len(arr) != 1 or not isinstance(arr[0], dict):
        return None
    return {f"has_{k}": k in arr[0] for k in ("id", "text", "user", "lang", "timestamp_ms")}


def classify_line(value: str) -> tuple[str | None, dict | None]:
    """(reason, fields): reason None and the six fields for a valid tweet."""
    if value.startswith("\ufeff"):
        value = value[1:]
    if value.lstrip().startswith("{'"):
        raise Unsupported("single-quoted JSON")
    try:
        arr, _ = _DECODER.raw_decode("[" + value + "]")
    except (ValueError, RecursionError):
        return "malformed", None
    if not isinstance(arr, list) or len(arr) != 1 or not isinstance(arr[0], dict):
        return "malformed", None
    rec = arr[0]

    raw = _member(rec, "id")
    if raw is ABSENT:
        return "missing_id", None
    tweet_id = to_long(raw)
    if tweet_id is None:
        return "invalid_id", None

    raw = _member(rec, "text")
    if raw is ABSENT:
        return "missing_text", None
    text = to_text(raw)
    if text is None:
        return "invalid_text", None

    user = _member(rec, "user")
    if user is ABSENT:
        return "missing_user", None
    if not isinstance(user, dict):
        return "invalid_user", None
    user_id = user_name = None
    if "id" in user:
        user_id = to_long(user["id"])
        if user_id is None:
            return "invalid_user_id", None
    if "name" in user:
        user_name = to_text(user["name"])
        if user_name is None:
            return "invalid_user_name", None

    raw = _member(rec, "lang")
    if raw is ABSENT:
        return "missing_lang", None
    language = to_text(raw)
    if language is None:
        return "invalid_lang", None

    raw = _member(rec, "timestamp_ms")
    if raw is ABSENT:
        return "missing_timestamp_ms", None
    timestamp_ms = to_long(raw)
    if timestamp_ms is None:
        return "invalid_timestamp_ms", None

    return None, {
        "tweetId": tweet_id,
        "text": text,
        "userId": user_id,
        "userName": user_name,
        "language": language,
        "timestampMs": timestamp_ms,
    }


def classify_table(rows) -> tuple[list[dict], int]:
    """Classify (file_id, line_no, value) rows. Returns one dict per row
    (file_id, line_no, value, reason and the six fields, NULL when dropped)
    and the number of rows left out as unsupported."""
    out, skipped = [], 0
    empty = dict.fromkeys(["tweetId", "text", "userId", "userName", "language", "timestampMs"])
    for file_id, line_no, value in rows:
        try:
            reason, fields = classify_line(value)
        except Unsupported:
            skipped += 1
            continue
        out.append({"file_id": file_id, "line_no": line_no, "value": value, "reason": reason, **(fields or empty)})
    return out, skipped
