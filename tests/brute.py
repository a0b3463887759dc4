"""Plain-Python versions of the jobs, row by row, used as test oracles."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pandas as pd

TIME_RE = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,6}))?")
_WS = " \t\r\n"


def parse_time(text):
    if not isinstance(text, str):
        return None
    m = TIME_RE.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None


def load_object(value):
    """The payload's JSON object, or None when it is not one."""
    if value is None:
        return None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None
    text = text.lstrip(_WS)
    try:
        obj, _ = json.JSONDecoder().raw_decode(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def measure(obj, name):
    """(ok, value) for a measure field."""
    if name not in obj or obj[name] is None:
        return True, None
    v = obj[name]
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return False, None
    try:
        f = float(v)
    except OverflowError:
        return True, None
    return True, (None if math.isnan(f) or math.isinf(f) else f)


def decode(value, measures):
    """A dict of decoded fields, or None when the record is invalid."""
    obj = load_object(value)
    if obj is None:
        return None
    sym = obj.get("symbol")
    if not isinstance(sym, str) or len(sym) > 6:
        return None
    ts = parse_time(obj.get("timestamp"))
    if ts is None:
        return None
    out = {"symbol": sym, "timestamp": ts}
    for m in measures:
        ok, v = measure(obj, m)
        if not ok:
            return None
        out[m] = v
    return out


def distinct_records(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.drop_duplicates(["topic", "partition", "offset"]).reset_index(drop=True)


def decode_table(pdf: pd.DataFrame, measures) -> pd.DataFrame:
    rows = []
    for r in distinct_records(pdf).itertuples(index=False):
        d = decode(r.value, measures)
        if d is not None:
            rows.append({"topic": r.topic, "partition": r.partition, "offset": r.offset, "broker_ts": r.broker_ts, **d})
    cols = ["topic", "partition", "offset", "broker_ts", "symbol", *measures, "timestamp"]
    return pd.DataFrame(rows, columns=cols)


def rolling_mean(pdf: pd.DataFrame, keys, value, order=("timestamp", "partition", "offset"), rows=5):
    """Mean of non-null values among a row and up to rows-1 before it per key."""
    pdf = pdf.sort_values(list(keys) + list(order)).copy()
    out = {}
    for _, g in pdf.groupby(list(keys), dropna=False, sort=False):
        vals = g[value].tolist()
        for i, idx in enumerate(g.index):
            frame = [v for v in vals[max(0, i - rows + 1) : i + 1] if v is not None and not (isinstance(v, float) and math.isnan(v))]
            out[idx] = sum(frame) / len(frame) if frame else None
    pdf["avg"] = pd.Series(out)
    return pdf
