"""Plain-Python computations, row by row, that the tests compare Spark results with."""

from __future__ import annotations

import datetime as dt
import re

_DAY_FIRST = re.compile(r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):([0-5]\d)$")


def parse_ts(v):
    if v is None:
        return None
    m = _DAY_FIRST.match(v)
    if not m:
        return None
    d, mo, y, h, mi, s = (int(x) for x in m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def imo_valid(v) -> bool:
    if v is None or not re.fullmatch(r"[1-9][0-9]{6}", v):
        return False
    digits = [int(c) for c in v]
    return sum(d * w for d, w in zip(digits, (7, 6, 5, 4, 3, 2))) % 10 == digits[6]


def berth_intervals(rows):
    spans = {}
    for r in rows:
        s, e = parse_ts(r["data_atracacao"]), parse_ts(r["data_desatracacao"])
        if r["id_berco"] is None or s is None or e is None or not e > s:
            continue
        k = (r["id_berco"], r["id_atracacao"])
        if k in spans:
            spans[k] = (min(spans[k][0], s), max(spans[k][1], e))
        else:
            spans[k] = (s, e)
    return spans


def union_length(pieces):
    total = dt.timedelta(0)
    end = None
    for s, e in sorted(pieces):
        if end is None or s >= end:
            total += e - s
            end = e
        elif e > end:
            total += e - end
            end = e
    return total
