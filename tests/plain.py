"""Plain-Python statements of what the jobs compute, for tests over whole small tables."""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq

WHITE_SPACE = re.compile("^[\u0009-\u000d\u0020\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+$")


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def distinct_messages(folder: str) -> list[dict]:
    seen = {}
    for r in rows(folder, "claim_messages"):
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def text(b: bytes | None) -> str | None:
    return None if b is None else b.decode("utf-8", errors="replace")


def java_hash(s: str) -> int:
    h = 0
    units = s.encode("utf-16-be")
    for i in range(0, len(units), 2):
        h = (31 * h + int.from_bytes(units[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


def _no_constants(name):
    raise ValueError(name)


def strict_object(value: bytes | None):
    """(problem, parsed object) of a message value."""
    if value is None:
        return "null_value", None
    try:
        s = value.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8", None
    try:
        doc = json.loads(s, parse_constant=_no_constants)
    except ValueError:
        return "not_json", None
    if not isinstance(doc, dict):
        return "not_object", None
    return None, doc


def current_cells(folder: str, table: str | None = None) -> dict:
    """(table, row_key, family, qualifier) -> (ts, seq, value) of the current version."""
    cur = {}
    for r in rows(folder, "claim_cells"):
        if table is not None and r["table_name"] != table:
            continue
        k = (r["table_name"], r["row_key"], r["family"], r["qualifier"])
        if k not in cur or (r["ts"], r["seq"]) > cur[k][:2]:
            cur[k] = (r["ts"], r["seq"], r["value"])
    return cur


def strict_json(s: str):
    """(ok, value) for text that holds exactly one JSON value."""
    import decimal

    try:
        return True, json.loads(s, parse_constant=_no_constants,
                                parse_float=decimal.Decimal)
    except ValueError:
        return False, None


def body_records(body: str) -> list[tuple[int, dict]]:
    ok, doc = strict_json(body)
    if ok:
        if isinstance(doc, list):
            items = doc
        elif isinstance(doc, dict) and isinstance(doc.get("data"), list):
            items = doc["data"]
        elif isinstance(doc, dict):
            items = [doc]
        else:
            items = []
    else:
        items = []
        for line in re.split(r"\r?\n", body):
            ok_line, v = strict_json(line)
            items.append(v if ok_line else None)
    return [(i, r) for i, r in enumerate(items) if isinstance(r, dict)]


def claim_fields(r: dict) -> tuple:
    import datetime as dt
    import decimal

    def s(k):
        v = r.get(k)
        return v if isinstance(v, str) else None

    pid = r.get("people_id")
    pid = pid if isinstance(pid, int) and not isinstance(pid, bool) and -2**63 <= pid < 2**63 else None
    d = s("claim_date")
    try:
        day = dt.date.fromisoformat(d) if d and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", d) else None
    except ValueError:
        day = None
    rep = s("reported_at")
    try:
        at = dt.datetime.fromisoformat(rep).astimezone(dt.timezone.utc).replace(tzinfo=None) if rep else None
    except ValueError:
        at = None
    a = r.get("amount")
    amount = None
    if isinstance(a, (int, decimal.Decimal)) and not isinstance(a, bool):
        amount = decimal.Decimal(a).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    elif isinstance(a, str) and re.fullmatch(r"\s*[-+]?[0-9][0-9,]*(\.[0-9]+)?\s*", a):
        amount = decimal.Decimal(a.replace(",", "").strip()).quantize(
            decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return (s("claim_id"), s("policy_no"), pid, day, at, s("incident_type"), amount,
            s("currency"), s("status"), s("adjuster"), s("notes"))
