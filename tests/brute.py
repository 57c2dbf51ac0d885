"""Brute-force answers for the queries, in plain Python over pyarrow rows.

Each function mirrors one query's definition directly, record by record,
using :mod:`model` for the delivery job itself.
"""

from __future__ import annotations

import collections
import json
import os
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

import model

UTC = timezone.utc
H = {
    "topic": "dlq.source.topic",
    "partition": "dlq.source.partition",
    "offset": "dlq.source.offset",
    "phase": "dlq.error.phase",
    "stage": "dlq.error.stage",
    "class": "dlq.error.class",
    "message": "dlq.error.message",
}


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def output_limit(folder: str) -> int:
    return [r for r in load(folder, "topic_configs") if r["topic"] == "filtered-delivery-booked-topic"][0]["max_message_bytes"]


def pos(r) -> tuple:
    return (r["topic"], r["partition"], r["offset"])


def distinct(rows):
    return model.distinct_rows(rows)


def header(headers, name):
    if not headers:
        return None
    found = None
    hit = False
    for h in headers:
        if h["key"] == name:
            found = h["value"]
            hit = True
    if not hit or found is None:
        return None
    return found.decode("utf-8", errors="replace")


def header_int(headers, name):
    text = header(headers, name)
    if text is None:
        return None
    t = text
    if t[:1] in "+-":
        t = t[1:]
    if not t or not all(c in "0123456789" for c in t):
        return None
    return int(text)


def job_rows(folder: str, max_bytes=None):
    """Distinct records with their model classification and routed destination."""
    limit = output_limit(folder) if max_bytes is None else max_bytes
    out = []
    for r in distinct(load(folder, "booking_records")):
        res = model.classify(r["value"], limit)
        t, p = model.route_rules(res)
        out.append({**r, **res, "dlq_topic": t, "dlq_partition": p})
    return out


def as_utc(ts):
    return ts if ts.tzinfo else ts.replace(tzinfo=UTC)


def hour(ts):
    ts = as_utc(ts)
    return ts.replace(minute=0, second=0, microsecond=0)


def parse_time(text):
    return datetime.fromisoformat(text.replace("Z", "+00:00"))


def latest_commits(rows):
    best = {}
    for r in rows:
        k = (r["group_id"], r["topic"], r["partition"])
        cand = (as_utc(r["commit_ts"]), r["committed_offset"])
        if k not in best or cand > best[k]:
            best[k] = cand
    return best


def json_keys(value: bytes):
    ok, obj = model.parse_object(value.decode("utf-8"))
    if not ok or not isinstance(obj, dict):
        return None
    dec = json.JSONDecoder(object_pairs_hook=lambda p: [k for k, _ in p])
    keys, _ = dec.raw_decode(value.decode("utf-8").lstrip(" \t\n\r"))
    return keys


def counter(items):
    return collections.Counter(items)


def minus_hours(ts, h):
    return ts - timedelta(hours=h)
