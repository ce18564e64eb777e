"""Overtaking, idle berths, curated tables and fetch plans against plain Python, row by row."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest

from quayside.operators import graph
from quayside.plans import  landing
from quayside.schemas import table_columns
from quayside.sources.links import extract_links
from tests import brute


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def rows_of(root, table):
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def overtaking_by_hand(rows):
    spans = {}
    for r in rows:
        a, b = brute.parse_ts(r["data_chegada"]), brute.parse_ts(r["data_atracacao"])
        if r["cdtup"] is not None and a and b:
            key = r["cdtup"], r["id_atracacao"]
            old = spans.get(key, (a, b))
            spans[key] = min(a, old[0]), max(b, old[1])
    ports = defaultdict(list)
    for (port, ident), (a, b) in spans.items():
        if b >= a:
            ports[port].append((ident, a, b))
    return {
        (port, i, a, b, sum(x < a < y for _, x, y in ships), sum(x > a and y < b for _, x, y in ships),
         sum(x < a and y > b for _, x, y in ships))
        for port, ships in ports.items() for i, a, b in ships
    }


def shared_seconds(pieces, others):
    return sum(max(0.0, (min(e, y) - max(s, x)).total_seconds()) for s, e in pieces for x, y in others)


def joined(spans):
    out = []
    for s, e in sorted(spans):
        if out and s <= out[-1][1]:
            out[-1] = out[-1][0], max(e, out[-1][1])
        else:
            out.append((s, e))
    return out


def repaired(v):
    m = re.fullmatch(r"(\d\d?)/(\d\d?)/(\d{4}) (\d\d:\d\d:\d\d)", (v or "").strip(" "))
    if m:
        return brute.parse_ts(f"{int(m[1]):02}/{int(m[2]):02}/{m[3]} {m[4]}")
    m = re.fullmatch(r"(\d{4})-(\d\d)-(\d\d) (\d\d:\d\d:\d\d)", (v or "").strip(" "))
    return brute.parse_ts(f"{m[3]}/{m[2]}/{m[1]} {m[4]}") if m else None


def number(v):
    if v is None or not re.fullmatch(r"[+-]?(\d+|\d{1,3}(\.\d{3})+)(,\d+)?", v):
        return None
    return Decimal(v.replace(".", "").replace(",", "."))


def low_null(v):
    return (v is not None, v.encode() if isinstance(v, str) else v if v is not None else 0)


def calls_by_hand(rows):
    columns = table_columns("port_calls")
    distinct = {tuple(r[c] for c in columns) for r in rows}
    named = [dict(zip(columns, r)) for r in distinct]

    def state(r):
        return (r["sguf"] or "").strip(" ").upper() or None

    def region(r):
        return (r["regiao_geografica"] or "").strip(" ").lower() or None

    usual = defaultdict(Counter)
    for r in named:
        for kind, value in (("state", state(r)), ("region", region(r))):
            if r["cdtup"] is not None and value is not None:
                usual[kind, r["cdtup"]][value] += 1

    def common(kind, port):
        found = usual.get((kind, port))
        return min(found, key=lambda v: (-found[v], v.encode())) if found else None

    groups = defaultdict(list)
    for r in named:
        groups[r["id_atracacao"]].append(r)
    out = {}
    for ident, versions in groups.items():
        r = max(
            versions,
            key=lambda r: (r["source_year"], low_null(repaired(r["data_desatracacao"]) or None)[0],
                           repaired(r["data_desatracacao"]) or dt.datetime.min, [low_null(r[c]) for c in columns]),
        )
        times = [repaired(r[c]) for c in ("data_chegada", "data_atracacao", "data_inicio_operacao", "data_termino_operacao", "data_desatracacao")]
        out[ident] = (
            ident, r["source_year"], r["cdtup"], r["id_berco"], r["porto_atracacao"], r["terminal"], r["numero_imo"], *times,
            state(r) or common("state", r["cdtup"]), region(r) or common("region", r["cdtup"]), len(versions),
        )
    return out


def test_fetch_plan(spark, root):
    pages = {r["page_id"]: r["fetched_at"] for r in rows_of(root, "download_pages")}
    links = extract_links(spark.read.parquet(f"{root}/download_pages.parquet")).collect()
    landed = rows_of(root, "landed_archives")
    years = (2021, 2022, 2023, 1999)
    got = {r.year: tuple(r)[1:] for r in landing.archive_fetch_plan(spark, root, years).collect()}
    for year in years:
        offers = [(pages[r.page_id], r.page_id, r.position, r.url) for r in links if r.year == year]
        times = [r["modified_at"] for r in landed if r["source_year"] == year]
        last, url = (max(offers)[0], max(offers)[3]) if offers else (None, None)
        status = "not offered" if not offers else "missing" if not times else "current"
        if offers and times and (last.year, last.month) > (max(times).year, max(times).month):
            status = "due"
        want = (len({o[1] for o in offers}), last, url, len(times), max(times, default=None), status)
        assert got[year] == want


def test_components_of_chains_and_stars(spark, monkeypatch):
    rounds = []
    contract = graph._with_least
    monkeypatch.setattr(graph, "_with_least", lambda edges: rounds.append(1) or contract(edges))
    order = list(range(1, 3001))
    random.Random(2).shuffle(order)
    links = list(zip(order, order[1:])) + [(5000, k) for k in range(4001, 4100)] + [(7000, 7000)]
    found = graph.connected_components(spark.createDataFrame(links, "src long, dst long")).collect()
    want = {n: 1 for n in order} | {n: 4001 for n in (*range(4001, 4100), 5000)} | {7000: 7000}
    assert {r.node: r.component for r in found} == want and len(found) == len(want)
    assert len(rounds) / 2 < 20


def replayed_by_hand(ships, berths):
    """Mean wait in hours; every minute-exact event is looked up, no heap."""
    leaving, waits, earliest = [], [], None
    for a, b, left in ships:
        start = max(a, earliest) if earliest else a
        busy = sorted(x for x in leaving if x > start)
        if len(busy) >= berths:
            start = busy[len(busy) - berths]
        leaving.append(start + (left - b))
        waits.append((start - a).total_seconds() / 3600)
        earliest = start
    return sum(waits) / len(waits)
