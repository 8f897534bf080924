"""Plain-Python versions of the event rules, used to check the Spark jobs."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timezone

from txnlake.schemas import DOUBLE_FIELDS, INTEGER_FIELDS, TRANSACTION_FIELDS

_LIMITS = {"bigint": 2 ** 63, "int": 2 ** 31}


def load_body(raw: bytes):
    try:
        obj = json.loads(raw.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return None
    return obj if isinstance(obj, dict) else None


def parse_fields(raw: bytes) -> dict:
    obj = load_body(raw) or {}
    out = {}
    for name, dtype in TRANSACTION_FIELDS:
        v = obj.get(name)
        t = dtype.simpleString()
        if v is None:
            out[name] = None
        elif t in _LIMITS:
            ok = isinstance(v, int) and not isinstance(v, bool) and -_LIMITS[t] <= v < _LIMITS[t]
            out[name] = v if ok else None
        elif t == "double":
            if isinstance(v, bool):
                out[name] = None
            elif isinstance(v, (int, float)):
                out[name] = float(v)
            elif isinstance(v, str) and v in ("NaN", "Infinity", "-Infinity"):
                out[name] = float(v)
            else:
                out[name] = None
        else:
            if isinstance(v, str):
                out[name] = v
            elif isinstance(v, float) and math.isnan(v):
                out[name] = None
            else:
                out[name] = "skip"
    return out


def quarantine_reason(raw: bytes):
    obj = load_body(raw)
    if obj is None:
        return "not_json"
    if not isinstance(obj.get("trans_num"), str):
        return "no_id"
    for n in INTEGER_FIELDS:
        v = obj.get(n)
        if v is not None and (isinstance(v, bool) or not isinstance(v, int)):
            return "bad_type"
    for n in DOUBLE_FIELDS:
        if isinstance(obj.get(n), str):
            return "bad_type"
    return None


_TIME = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")


def parse_time(text):
    if text is None or not _TIME.match(text):
        return None
    try:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
    except ValueError:
        return None
