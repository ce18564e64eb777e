"""Each query against its SQL statement, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from quayside.plans import calls, fact_sql, facts, reports
from tests.compare import assert_same_rows

CASES = {
    "port_call_fact": (facts.port_call_fact_from, fact_sql.PORT_CALL_FACT_CHECK_SQL),
    "cargo_fact": (facts.cargo_fact_from, fact_sql.CARGO_FACT_CHECK_SQL),
    "cargo_fact_legacy_key": (facts.cargo_fact_legacy_key, fact_sql.CARGO_FACT_LEGACY_KEY_CHECK_SQL),
    "containerised_cargo": (facts.containerised_cargo, fact_sql.CONTAINERISED_CARGO_CHECK_SQL),
    "monthly_report": (reports.monthly_report, reports.MONTHLY_REPORT_CHECK_SQL),
    "sql_over_facts": (reports.sql_over_facts, reports.MONTHLY_REPORT_CHECK_SQL),
    "report_all_scopes": (reports.report_all_scopes, reports.REPORT_ALL_SCOPES_CHECK_SQL),
}


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_dir, sample, name):
    build, sql = CASES[name]
    root = f"{data_dir}/{sample}"
    assert_same_rows(build(spark, root), root, sql)


def test_wait_change_effects_sum_to_the_change_of_the_mean(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = calls.wait_change_drivers(spark, root).collect()
    mean = [
        sum(r[f"wait_{k}"] * r[f"calls_{k}"] for r in rows if r[f"calls_{k}"]) / sum(r[f"calls_{k}"] for r in rows)
        for k in ("before", "after")
    ]
    assert sum(r.within + r.shift for r in rows) == pytest.approx(mean[1] - mean[0], abs=1e-9)
