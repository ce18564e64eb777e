"""Streams across restarts, database jobs and predictive queries, against plain Python."""

from __future__ import annotations

import os
from collections import defaultdict
from decimal import Decimal

import pytest

from quayside.operators.facts import port_call_fact
from quayside.plans import cargo, facts, models
from quayside.sources.tables import read_table
from quayside.streaming import jobs as streams


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def port_rows(spark, root):
    return facts.port_call_fact_from(spark, root).collect()


def land(df, folder, files=2):
    df.repartition(files).write.mode("append").parquet(folder)


def test_rows_repeated_over_batches_and_restarts_are_stored_once(spark, root, tmp_path):
    rows = read_table(spark, root, "cargo")
    places = str(tmp_path / "in"), "cargo", str(tmp_path / "out"), str(tmp_path / "progress")
    land(rows.where("id_carga % 3 > 0"), places[0])
    streams.dedupe_stream(spark, *places, files_per_batch=1)
    land(rows, places[0])
    got, want = streams.dedupe_stream(spark, *places, files_per_batch=1), rows.distinct()
    assert got.schema.names == rows.schema.names and got.count() == want.count()
    assert got.exceptAll(want).isEmpty()


def test_only_changed_years_are_rebuilt(spark, root, tmp_path):
    calls, times = (read_table(spark, root, t) for t in ("port_calls", "call_times"))
    places = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "progress")

    def files():
        return {p.name for p in (tmp_path / "out/atracacao_fato/source_year=2021").glob("*.parquet")}

    land(calls.where("source_year = 2021"), places[0])
    streams.ingest_calls_stream(spark, places[0], times, *places[1:])
    before = files()
    land(calls.where("source_year = 2022"), places[0])
    streams.ingest_calls_stream(spark, places[0], times, *places[1:])
    assert files() == before
    news = times.where("source_year = 2021 OR id_atracacao % 2 = 0")
    fact = streams.ingest_calls_stream(spark, places[0], news, *places[1:])
    want = port_call_fact(calls.where("source_year < 2023").distinct(), news.distinct())
    assert files() == before
    assert fact.exceptAll(want).isEmpty() and want.exceptAll(fact).isEmpty()


def test_each_long_wait_alerts_once(spark, root, port_rows, tmp_path):
    calls, times = (read_table(spark, root, t) for t in ("port_calls", "call_times"))
    places = str(tmp_path / "in"), times, str(tmp_path / "out"), str(tmp_path / "progress")
    for _ in range(2):
        land(calls, places[0])
        got = streams.wait_alerts_stream(spark, *places, threshold_hours=48.0).collect()
    waits = ((r.source_year, r.id_atracacao, r.cdtup, r.tempo_espera_atracacao) for r in port_rows)
    assert sorted(map(tuple, got), key=str) == sorted({w for w in waits if w[3] is not None and w[3] > 48}, key=str)


def test_tonnes_per_hour(spark, root, port_rows):
    tonnes, hours = defaultdict(Decimal), {}
    for r in port_rows:
        key = r.porto_atracacao, r.ano_inicio_operacao, r.mes_inicio_operacao
        hours.setdefault(key, None)
        if r.tempo_operacao is not None:
            hours[key] = (hours[key] or 0) + r.tempo_operacao
    for r in facts.cargo_fact_from(spark, root).collect():
        tonnes[r.porto_atracacao, r.ano_inicio_operacao, r.mes_inicio_operacao] += r.peso_liquido or 0
    got = {tuple(r[:3]): tuple(r[3:]) for r in cargo.productivity_per_hour(spark, root).collect()}
    assert set(got) == {k for k in {*tonnes, *hours} if k[0] is not None}
    for key, (net, worked, rate) in got.items():
        assert (net, worked) == (tonnes[key], hours.get(key))
        assert rate == (pytest.approx(float(net) / float(worked)) if worked else None)


def ranked_above(scores, labels) -> float:
    """Chance that a positive scores above a negative, ties counted half."""
    good, bad = ([s for s, y in zip(scores, labels) if y is k] for k in (True, False))
    return sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))


def test_wait_models_are_no_worse_than_port_averages(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = [
        (r.ano_inicio_operacao, r.cdtup, float(r.tempo_espera_atracacao), r.id_atracacao)
        for r in facts.port_call_fact_from(spark, root).collect()
        if r.tempo_espera_atracacao is not None and r.ano_inicio_operacao in (2021, 2022, 2023)
    ]
    by_port = defaultdict(list)
    for year, port, wait, _ in rows:
        if year < 2023:
            by_port[port].append(wait)
            by_port[None, "all"].append(wait)
    later = [(by_port.get(port) or by_port[None, "all"], wait) for year, port, wait, _ in rows if year == 2023]
    predicted = models.wait_time_model(spark, root).collect()
    assert len(predicted) == len(later)
    error = sum(abs(float(r.actual) - r.predicted) for r in predicted) / len(predicted)
    assert error <= sum(abs(sum(known) / len(known) - wait) for known, wait in later) / len(later)
    scored = models.long_wait_classifier(spark, root).collect()
    assert len(scored) == len(later) and all(0 <= r.probability <= 1 for r in scored)
    shares = [sum(w > 48 for w in known) / len(known) for known, _ in later]
    least = ranked_above(shares, [wait > 48 for _, wait in later]) - 0.01
    assert ranked_above([r.probability for r in scored], [r.long_wait for r in scored]) >= least


def test_forecast_is_no_worse_than_last_year(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    last = defaultdict(int)
    for r in facts.port_call_fact_from(spark, root).where("ano_inicio_operacao = 2022").collect():
        last[(r.sguf or "").strip().upper(), r.mes_inicio_operacao] += 1
    rows = models.monthly_calls_forecast(spark, root).collect()
    assert {r.month for r in rows} == set(range(1, 13)) and len(rows) % 12 == 0
    assert sum(abs(r.actual - r.forecast) for r in rows) <= sum(abs(r.actual - last[r.state, r.month]) for r in rows)


def test_every_port_with_cargo_gets_a_cluster(spark, root):
    got = models.port_commodity_clusters(spark, root).collect()
    named = facts.cargo_fact_from(spark, root).where(
        "porto_atracacao IS NOT NULL AND stsh2 IS NOT NULL AND peso_liquido IS NOT NULL"
    )
    assert sorted(r.porto_atracacao for r in got) == sorted(r[0] for r in named.select("porto_atracacao").distinct().collect())
    assert {r.cluster for r in got} <= set(range(models.PROFILE_CLUSTERS))
