"""The hand-written case: fact, report and cargo values known by hand."""

from __future__ import annotations

import pytest

from quayside.plans import facts as fact_plans
from quayside.plans import reports
from tests import golden
from tests.conftest import write_tables


@pytest.fixture(scope="module")
def golden_root(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")), golden.TABLES)


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_port_call_fact_keeps_every_call(spark, golden_root):
    fact = fact_plans.port_call_fact_from(spark, golden_root)
    assert fact.count() == 11
    by_id = {r["id_atracacao"]: r for r in fact.collect()}
    assert by_id[10]["data_inicio_operacao"] is None
    assert by_id[11]["data_inicio_operacao"] is None
    assert by_id[4]["ano_inicio_operacao"] == 2022 and by_id[4]["source_year"] == 2021
    assert by_id[3]["mes_inicio_operacao"] == 2
    assert by_id[3]["tempo_espera_atracacao"] is None
    assert float(by_id[2]["tempo_espera_atracacao"]) == 0.0
    assert by_id[7]["tempo_espera_atracacao"] is None


def test_monthly_report_matches_hand_values(spark, golden_root):
    assert _rows(reports.monthly_report(spark, golden_root)) == golden.EXPECTED_REPORT


def test_report_in_sql_matches(spark, golden_root):
    assert _rows(reports.sql_over_facts(spark, golden_root)) == golden.EXPECTED_REPORT


def test_custom_scopes_default_equals_report(spark, golden_root):
    got = _rows(reports.monthly_report_custom_scopes(spark, golden_root))
    assert got == golden.EXPECTED_REPORT


def test_custom_scope_column_is_checked(spark, golden_root):
    with pytest.raises(ValueError):
        reports.monthly_report_custom_scopes(spark, golden_root, [("x", "terminal", "T")])


def test_cargo_fact_corrected_key(spark, golden_root):
    fact = fact_plans.cargo_fact_from(spark, golden_root)
    got = sorted(
        (
            (
                r["id_carga"],
                r["id_atracacao"],
                r["cd_mercadoria"],
                r["vl_peso_carga_bruta"],
                r["peso_liquido"],
                r["porto_atracacao"],
            )
            for r in fact.collect()
        ),
        key=repr,
    )
    assert [g[:5] for g in got] == [e[:5] for e in golden.EXPECTED_CARGO]
    assert [g[5] for g in got] == [e[5] for e in golden.EXPECTED_CARGO]


def test_cargo_fact_legacy_key(spark, golden_root):
    fact = fact_plans.cargo_fact_legacy_key(spark, golden_root)
    ports = {(r["id_carga"], r["porto_atracacao"]) for r in fact.collect()}
    assert ports == {(3, "Porto C"), (100, None), (101, None), (102, None), (103, None)}


def test_containerised_cargo(spark, golden_root):
    rows = fact_plans.containerised_cargo(spark, golden_root).collect()
    assert sorted((r["id_carga"], r["cd_mercadoria"]) for r in rows if r["cd_mercadoria"]) == [
        (101, "0801"),
        (101, "0901"),
    ]
    assert len(rows) == 3
