"""Sources, sketches, sampling and data-quality laws."""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quayside.plans import calls, cargo, facts, landing, quality
from quayside.schemas import FILE_TYPES, table_columns
from quayside.sources.links import extract_links
from quayside.sources.tables import read_table
from tests import brute


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def test_links_from_made_up_page(spark):
    # A made-up download page: relative, root-relative and absolute links,
    # upper-case extension with a query string, and decoys in a comment and
    # a script.
    html = (
        "<html><script>var x='https://h.example/arquivos/2019.zip';</script>"
        "<!-- <a href=\"/old/2009.zip\">old</a> -->"
        "<a class='b' href=\"arquivos/2021.zip\">a</a>"
        "<a href='/ea/arquivos/2022.ZIP?v=1&amp;o=p'>b</a>"
        "<a href=\"https://h.example/dic/2021.pdf\">c</a>"
        "<a href=\"https://h.example/ea/arquivos/2023.zip\">d</a>"
        "<a href=\"arquivos/2021.zip\">again</a></html>"
    )
    pages = spark.createDataFrame([(1, "https://h.example/ea/download.html#pt", html)], "page_id bigint, url string, html string")
    got = [tuple(r) for r in extract_links(pages).orderBy("position").collect()]
    assert got == [
        (1, 1, "arquivos/2021.zip", "https://h.example/ea/arquivos/2021.zip", 2021),
        (1, 2, "/ea/arquivos/2022.ZIP?v=1&o=p", "https://h.example/ea/arquivos/2022.ZIP?v=1&o=p", 2022),
        (1, 3, "https://h.example/ea/arquivos/2023.zip", "https://h.example/ea/arquivos/2023.zip", 2023),
        (1, 4, "arquivos/2021.zip", "https://h.example/ea/arquivos/2021.zip", 2021),
    ]


def test_discovered_links_have_years(spark, root):
    links = landing.discover_archive_links(spark, root).collect()
    assert links and all(r["year"] is not None and r["url"].startswith("http") for r in links)


def test_archive_lines_equal_tables(spark, root):
    lines = landing.scan_archives(spark, root)
    inventory = landing.archive_inventory(spark, root).collect()
    for table, (file_type, headers) in FILE_TYPES.items():
        want = Counter(
            tuple(None if v is None else str(v) for v in (r[c] for c in table_columns(table) if c != "source_year"))
            for r in pq.read_table(f"{root}/{table}.parquet").to_pylist()
        )
        rows = lines.where(F.col("member").rlike(rf"^\d{{4}}{file_type}\.txt$")).collect()
        got = Counter(
            tuple(r["fields"].get(headers[c]) for c in table_columns(table) if c != "source_year") for r in rows
        )
        assert got == want, table
        members = [i for i in inventory if re.fullmatch(rf"\d{{4}}{file_type}\.txt", i["member"])]
        assert sum(i["data_lines"] for i in members) == sum(want.values())


def test_schema_drift_finds_only_the_extra_year_column(spark, root):
    for r in landing.schema_drift(spark, root).collect():
        assert r["missing"] == []
        assert r["extra"] in ([], ["Ano"])


def test_stratified_sample_bounds_and_repeatability(spark, data_dir):
    r = f"{data_dir}/sf0.01"
    a = calls.sample_calls_by_state(spark, r, fraction=0.1, seed=3)
    b = calls.sample_calls_by_state(spark, r, fraction=0.1, seed=3)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    sizes = Counter(x["state"] for x in a.collect())
    strata = Counter(
        (s.strip().upper() if s and s.strip() else "NONE") for s in (x["sguf"] for x in pq.read_table(f"{r}/port_calls.parquet").to_pylist())
    )
    for state, n in strata.items():
        fn = 0.1 * n
        assert fn - 3 * math.sqrt(fn) - 1 <= sizes.get(state, 0) <= fn + 3 * math.sqrt(fn) + 1


def test_approx_distinct_and_quantiles_within_bounds(spark, data_dir):
    r = f"{data_dir}/sf0.01"
    exact = {(x[0], x[1], x[2]): x[3] for x in calls.distinct_vessels(spark, r).collect()}
    approx = {(x[0], x[1], x[2]): x[3] for x in calls.approx_distinct_vessels(spark, r).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= (1 if v <= 100 else 0.1 * v)
    fact = facts.port_call_fact_from(spark, r).where("cdtup is not null and tempo_espera_atracacao is not null and ano_inicio_operacao is not null")
    groups = {}
    for x in fact.select("cdtup", "ano_inicio_operacao", "mes_inicio_operacao", "tempo_espera_atracacao").collect():
        groups.setdefault((x[0], x[1], x[2]), []).append(x[3])
    for x in calls.approx_wait_quantiles(spark, r).collect():
        vals = sorted(groups[(x[0], x[1], x[2])])
        n = len(vals)
        assert x["n"] == n
        for q, got in ((0.5, x["p50_wait"]), (0.9, x["p90_wait"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(rk - target) for rk in ranks) <= math.ceil(0.01 * n)


def test_heavy_commodities(spark, root):
    codes = [x["cd_mercadoria"] for x in pq.read_table(f"{root}/cargo.parquet").to_pylist() if x["cd_mercadoria"] is not None]
    counts = Counter(codes)
    got = {x["cd_mercadoria"]: x["rows_approx"] for x in cargo.approx_heavy_commodities(spark, root).collect()}
    total = len(codes)
    assert {c for c, n in counts.items() if n >= 0.01 * total} <= set(got)
    assert all(counts[c] >= 0.005 * total for c in got)


def test_quarantine_splits_every_row_once(spark, data_dir):
    r = f"{data_dir}/odd"
    clean, bad = quality.split_bad_calls(read_table(spark, r, "port_calls"))
    total = read_table(spark, r, "port_calls").count()
    assert clean.count() + bad.count() == total
    for x in quality.quarantine_bad_calls(spark, r).collect():
        assert x["reasons"] == sorted(set(x["reasons"])) and x["reasons"]


def test_geography_variants_share_canonical_forms(spark, data_dir):
    rows = quality.geography_variants(spark, f"{data_dir}/odd").collect()
    assert rows
    by = Counter((x["column_name"], x["canonical"]) for x in rows)
    for x in rows:
        assert x["spellings"] == by[(x["column_name"], x["canonical"])]
        assert x["canonical"] == x["canonical"].strip().lower()


def test_input_checks_count_rows(spark, root):
    got = {(x[0], x[1]): x[4] for x in quality.input_checks(spark, root).where("check = 'rows'").collect()}
    for table in FILE_TYPES:
        years = Counter(x["source_year"] for x in pq.read_table(f"{root}/{table}.parquet").to_pylist())
        for y in (2021, 2022, 2023):
            assert got[(table, y)] == years.get(y, 0)


def test_input_checks_equal_plain_counts(spark, root):
    """Every null, unparseable, repeated and orphan count, cell by cell."""
    got = {tuple(x)[:4]: x[4] for x in quality.input_checks(spark, root).collect()}
    tables = {t: pq.read_table(f"{root}/{t}.parquet").to_pylist() for t in FILE_TYPES}
    times = {"data_atracacao", "data_chegada", "data_desatracacao", "data_inicio_operacao", "data_termino_operacao"}
    codes = {"nacionalidade_do_armador", "flag_mc_operacao_atracacao"}

    def readable(column, value):
        if column in times:
            return brute.parse_ts(value) is not None
        if column in codes:
            return re.fullmatch(r"[+-]?[0-9]+", value) is not None
        if column.startswith("t_") and value in ("Zero", "Valor Discrepante"):
            return True
        return re.fullmatch(r"[+-]?[0-9]+([.][0-9]+)?", value.replace(",", ".")) is not None

    keys = {"port_calls": "id_atracacao", "call_times": "id_atracacao", "cargo": "id_carga"}
    parents = {"call_times": ("id_atracacao", "port_calls"), "cargo": ("id_atracacao", "port_calls"), "container_items": ("id_carga", "cargo")}
    assert {k[0] for k in got} == set(tables)
    for (table, year, check, column), n in got.items():
        rows = [r for r in tables[table] if r["source_year"] == year]
        if check == "rows":
            want = len(rows)
        elif check == "null":
            want = sum(r[column] is None for r in rows)
        elif check == "unparseable":
            want = sum(r[column] is not None and not readable(column, r[column]) for r in rows)
        elif check == "repeated_key":
            want = sum(k > 1 for v, k in Counter(r[keys[table]] for r in rows).items() if v is not None)
        else:
            key, parent = parents[table]
            held = {r[key] for r in tables[parent] if r["source_year"] == year}
            want = sum(r[key] is not None and r[key] not in held for r in rows)
        assert n == want, (table, year, check, column)
