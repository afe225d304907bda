"""A brute-force, single-process model of the bike load, for checking the Spark jobs.

It follows the documented rules one line, one record and one batch at a time,
with Python's own JSON parser, and shares no code with the library.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import re

import pyarrow.parquet as pq

ORIGIN = dt.datetime(2026, 9, 1)
OPEN_END = dt.datetime(9999, 2, 20)
TRACKED = ("description", "frame_model", "manufacturer_name", "serial")
BLANK = re.compile(r"[ \t\n\x0b\f\r]*")


class RepeatedKey(ValueError):
    pass


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise RepeatedKey()
    return dict(pairs)


def classify(line: str):
    """(kind, value): kind in blank, object, array, unparsable, repeated_key, not_object."""
    if BLANK.fullmatch(line):
        return "blank", None
    try:
        value = json.loads(line, object_pairs_hook=_no_repeats, parse_constant=_reject)
    except RepeatedKey:
        return "repeated_key", None
    except ValueError:
        return "unparsable", None
    if isinstance(value, dict):
        return "object", value
    if isinstance(value, list) and all(isinstance(e, dict) for e in value):
        return "array", value
    return "not_object", None


def _reject(name):
    raise ValueError(name)


def read_lines(folder: str, table: str = "landed_lines") -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def distinct_lines(rows: list[dict]) -> list[dict]:
    seen = {}
    for r in rows:
        seen.setdefault((r["filename"], r["line_no"]), r)
    return list(seen.values())


def quarantine(rows: list[dict]) -> list[tuple]:
    out = []
    for r in distinct_lines(rows):
        kind, _ = classify(r["line"])
        if kind in ("unparsable", "repeated_key", "not_object"):
            out.append((r["filename"], r["line_no"], r["batch_id"], kind, r["line"]))
    return out


def records(rows: list[dict]) -> list[dict]:
    """Records of accepted files: line lineage plus element and the parsed object."""
    by_file: dict[str, list] = {}
    for r in distinct_lines(rows):
        by_file.setdefault(r["filename"], []).append((r, *classify(r["line"])))
    out = []
    for items in by_file.values():
        if any(kind in ("unparsable", "repeated_key", "not_object") for _, kind, _ in items):
            continue
        for r, kind, value in items:
            elements = [value] if kind == "object" else value if kind == "array" else []
            for i, e in enumerate(elements, start=1):
                out.append({**r, "element": i, "raw": e})
    return out


def key_text(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, int):
        return str(value)
    if isinstance(value, str) and re.fullmatch(r"[0-9]+", value):
        return str(int(value))
    return None


def text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def flag(value):
    if isinstance(value, bool):
        return value
    if value == "true":
        return True
    if value == "false":
        return False
    return None


def epoch(value):
    if isinstance(value, bool) or not isinstance(value, (int, float)):
        return None
    if isinstance(value, float) and not math.isfinite(value):
        return None
    n = math.trunc(value)
    return n if -(2**63) <= n < 2**63 else None


def typed(rec: dict) -> dict:
    raw = rec["raw"]
    out = {
        "id": key_text(raw.get("id")),
        "stolen": flag(raw.get("stolen")),
        "date_stolen": epoch(raw.get("date_stolen")),
    }
    for f in (*TRACKED, "stolen_location", "location_found"):
        out[f] = text(raw.get(f))
    return out


def fingerprint(values) -> str:
    doc = json.dumps(list(values), separators=(",", ":"), ensure_ascii=False)
    return hashlib.md5(doc.encode("utf-8")).hexdigest()


def batch_ts(batch_id: int) -> dt.datetime:
    return ORIGIN + dt.timedelta(days=batch_id)


def theft_date(seconds):
    if seconds is None:
        return None
    try:
        day = dt.date(1970, 1, 1) + dt.timedelta(days=seconds // 86400)
    except OverflowError:
        return None
    return day


def record_order(r):
    return (r["batch_id"], r["landed_at"], r["filename"], r["line_no"], r["element"])


def load(rows: list[dict], batch_ts=batch_ts):
    """(dimension rows, fact rows) from applying every batch in order; ``batch_ts`` dates a batch."""
    recs = sorted(records(rows), key=record_order)
    for r in recs:
        r.update(typed(r))
        r["hash"] = fingerprint([r["id"], *[r[f] for f in TRACKED]])
    dim: list[dict] = []
    active: dict[str, dict] = {}
    facts = []
    next_sk = 1
    for b in sorted({r["batch_id"] for r in recs}):
        ts = batch_ts(b)
        batch = [r for r in recs if r["batch_id"] == b]
        last = {}
        for r in batch:
            if r["id"] is not None:
                last[r["id"]] = r
        for key in sorted(last):
            r = last[key]
            cur = active.get(key)
            if cur is not None and cur["entryHash"] == r["hash"]:
                continue
            if cur is not None:
                cur["valid_to"] = ts
                cur["isActive"] = False
            version = {
                "surrogateId": next_sk, "id": key, **{f: r[f] for f in TRACKED},
                "valid_from": ts, "valid_to": OPEN_END, "isActive": True, "entryHash": r["hash"],
            }
            next_sk += 1
            dim.append(version)
            active[key] = version
        for r in batch:
            stolen = r["stolen"] is True
            facts.append({
                "bikeid": int(r["id"]) if r["id"] is not None else None,
                "date": theft_date(r["date_stolen"]),
                "fact": "stolen" if stolen else "found",
                "location": r["stolen_location"] if stolen else r["location_found"],
                "batch_id": b,
                "bike_sk": active[r["id"]]["surrogateId"] if r["id"] is not None else None,
            })
    for i, f in enumerate(facts, start=1):
        f["surrogateId"] = i
    return dim, facts
