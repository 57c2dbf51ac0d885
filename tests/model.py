"""A plain-Python model of the delivery job, record by record.

It is written independently of the Spark code, straight from the rules in the
library's documentation, and serves as the brute-force answer the Spark
queries are compared with.
"""

from __future__ import annotations

import json
import re

WS = " \t\n\r"
STRING_FIELDS = ("deliveryId", "truckId", "destination")
FIELDS = ("deliveryId", "truckId", "numberOfTires", "destination")


class Whole(int):
    """A whole number that remembers its characters."""


class Fraction(float):
    """Any other number that remembers its characters."""


def _with_text(kind):
    def parse(text):
        number = kind(text)
        number.text = text
        return number

    return parse


def _pairs_last(pairs):
    out = {}
    for k, v in pairs:
        out[k] = v
    return out


def parse_object(text: str):
    """(ok, obj): obj is the parsed root object with last-wins duplicates."""
    body = text.lstrip(WS)
    dec = json.JSONDecoder(object_pairs_hook=_pairs_last, parse_constant=_reject, parse_int=_with_text(Whole), parse_float=_with_text(Fraction))
    try:
        obj, _end = dec.raw_decode(body)
    except (ValueError, RecursionError):
        return False, None
    return True, obj


def _reject(name):
    raise ValueError(name)


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31


def field_kind(obj: dict, name: str) -> str:
    if name not in obj:
        return "missing"
    v = obj[name]
    if v is None:
        return "null_value"
    if name == "numberOfTires":
        return "valid" if _is_int(v) else "wrong_type"
    return "wrong_type" if isinstance(v, (dict, list)) else "valid"


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return v.text


def decode(value: bytes | None):
    """(status, reason, payload dict or None)."""
    if value is None:
        return "tombstone", None, None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "failed", "invalid_utf8", None
    if text.strip(WS) == "null":
        return "tombstone", None, None
    if text.strip(WS) == "":
        return "failed", "blank", None
    ok, obj = parse_object(text)
    if not ok:
        return "failed", "not_json", None
    if not isinstance(obj, dict):
        return "failed", "not_object", None
    for name in FIELDS:
        if field_kind(obj, name) == "wrong_type":
            return "failed", "wrong_type", None
    payload = {n: (_as_text(obj.get(n)) if n in STRING_FIELDS else obj.get(n)) for n in FIELDS}
    return "decoded", None, payload


def encode(payload: dict) -> bytes:
    def s(v):
        if v is None:
            return "null"
        out = ['"']
        for ch in v:
            o = ord(ch)
            if ch == '"':
                out.append('\\"')
            elif ch == "\\":
                out.append("\\\\")
            elif ch == "\b":
                out.append("\\b")
            elif ch == "\f":
                out.append("\\f")
            elif ch == "\n":
                out.append("\\n")
            elif ch == "\r":
                out.append("\\r")
            elif ch == "\t":
                out.append("\\t")
            elif o < 0x20:
                out.append("\\u%04X" % o)
            else:
                out.append(ch)
        out.append('"')
        return "".join(out)

    n = payload["numberOfTires"]
    text = (
        '{"deliveryId":' + s(payload["deliveryId"]) + ',"truckId":' + s(payload["truckId"])
        + ',"numberOfTires":' + ("null" if n is None else str(n)) + ',"destination":' + s(payload["destination"]) + "}"
    )
    return text.encode("utf-8")


def classify(value: bytes | None, max_bytes: int | None):
    """dict(outcome, out_key, phase, stage, cls, payload, status)."""
    status, reason, payload = decode(value)
    res = {"status": status, "reason": reason, "payload": payload, "out_key": None, "phase": None, "stage": None, "cls": None}
    if status == "failed":
        res.update(outcome="failed", phase="deserialization", cls="DECODE_ERROR")
        return res
    if payload is None or payload["deliveryId"] is None or payload["truckId"] is None:
        res.update(outcome="failed", phase="processing", stage="select-key-processor", cls="NULL_FIELD")
        return res
    res["out_key"] = payload["deliveryId"] + payload["truckId"]
    n = payload["numberOfTires"]
    if n is None:
        res.update(outcome="failed", phase="processing", stage="filter-tires-processor", cls="NULL_FIELD")
        return res
    if n < 0:
        res.update(outcome="failed", phase="processing", stage="filter-tires-processor", cls="INVALID_DELIVERY")
        return res
    if n < 10:
        res["outcome"] = "dropped"
        return res
    if max_bytes is not None and len(res["out_key"].encode("utf-8")) + len(encode(payload)) > max_bytes:
        res.update(outcome="failed", phase="production", cls="RECORD_TOO_LARGE")
        return res
    res["outcome"] = "kept"
    return res


def route_rules(res) -> tuple:
    if res["outcome"] != "failed":
        return None, None
    if res["payload"] is not None and res["payload"]["numberOfTires"] is None:
        return "null-number-of-tires-dlq-topic", None
    if res["cls"] == "INVALID_DELIVERY":
        return "invalid-delivery-dlq-topic", None
    if res["stage"] == "select-key-processor":
        return "select-key-processor-dlq-topic", None
    return "default-dlq-topic", 0


def distinct_rows(rows, key=("topic", "partition", "offset")):
    seen = {}
    for r in rows:
        seen.setdefault(tuple(r[k] for k in key), r)
    return list(seen.values())


def routed_job(rows, max_bytes):
    """Model rows of the routed delivery job, keyed by position."""
    out = {}
    for r in distinct_rows(rows):
        res = classify(r["value"], max_bytes)
        topic, part = route_rules(res)
        out[(r["topic"], r["partition"], r["offset"])] = (
            res["outcome"], res["out_key"], res["phase"], res["stage"], res["cls"], topic, part,
        )
    return out


_TOMB = re.compile(r"^[ \t\n\r]*null[ \t\n\r]*$")
