"""Brute-force versions of the topic jobs, in plain Python over pyarrow rows."""

from __future__ import annotations

import hashlib
import json

import pyarrow.parquet as pq

from plain_json import FIELDS, decode_payload, scan_feed

ID_FIELDS = ("company_name", "post_link", "job", "location")


def load(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def distinct_messages(rows: list[dict]) -> list[dict]:
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def compact(d: dict, names) -> str:
    return json.dumps({n: d[n] for n in names}, ensure_ascii=False, separators=(",", ":"))


def doc_id(d: dict) -> str:
    return hashlib.sha256(compact(d, ID_FIELDS).encode("utf-8")).hexdigest()


def decoded(rows: list[dict]) -> list[dict]:
    out = []
    for r in distinct_messages(rows):
        reason, fields = decode_payload(r["value"])
        out.append({**r, "reason": reason, **(fields or dict.fromkeys(FIELDS))})
    return out


def latest_per_doc(rows: list[dict]) -> dict[str, dict]:
    best = {}
    for r in decoded(rows):
        if r["reason"]:
            continue
        k = doc_id(r)
        order = (r["timestamp"], r["partition"], r["offset"])
        if k not in best or order > best[k][0]:
            best[k] = (order, {f: r[f] for f in FIELDS})
    return {k: v for k, (_, v) in best.items()}


def feed_postings(path: str) -> list[tuple[dict, int, dict]]:
    """Postings of every stored feed file: its row, the position and the fields."""
    return [(f, pos, fields) for f in load(f"{path}/feed_files.parquet") for pos, reason, fields in scan_feed(f["content"])[1] if not reason]
