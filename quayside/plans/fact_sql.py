"""The two facts stated in portable SQL (DuckDB dialect), as checks.

These common-table expressions define ``atracacao_fato`` and ``carga_fato``
over the input tables registered as views under their table names.  The
query modules append their own final SELECT to them; tests run the result in
DuckDB and compare it with the Spark plans.
"""

from __future__ import annotations

from quayside.schemas import (
    CARGO_HEADERS,
    CARGO_MEASURES,
    CODE_COLUMNS,
    DURATION_COLUMNS,
    PORT_CALL_FACT_COLUMNS,
    TIMESTAMP_COLUMNS,
)


def ts_sql(c: str) -> str:
    """Day-first timestamp text to TIMESTAMP; any other shape is NULL."""
    return (
        f"CASE WHEN regexp_full_match({c}, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}:[0-5]\\d') "
        f"THEN try_strptime({c}, '%d/%m/%Y %H:%M:%S') END"
    )


def dec_sql(c: str) -> str:
    """Decimal-comma text to DECIMAL(24,8); only plain decimal numbers parse."""
    t = f"replace({c}, ',', '.')"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?\\d+(\\.\\d+)?') THEN TRY_CAST({t} AS DECIMAL(24,8)) END"


def dur_sql(c: str) -> str:
    """Duration text: the outlier marker is NULL, the zero word 0, else a decimal."""
    return (
        f"CASE WHEN {c} = 'Valor Discrepante' THEN NULL "
        f"WHEN {c} = 'Zero' THEN CAST(0 AS DECIMAL(24,8)) ELSE {dec_sql(c)} END"
    )


def code_sql(c: str) -> str:
    """Optional-sign digits to INTEGER, else NULL."""
    return f"CASE WHEN regexp_full_match({c}, '[+-]?\\d+') THEN TRY_CAST({c} AS INTEGER) END"


def _port_call_column(c: str) -> str:
    if c in TIMESTAMP_COLUMNS:
        return f"{ts_sql('c.' + c)} AS {c}"
    if c in CODE_COLUMNS:
        return f"{code_sql('c.' + c)} AS {c}"
    if c in DURATION_COLUMNS:
        return f"{dur_sql('t.' + DURATION_COLUMNS[c])} AS {c}"
    if c == "ano_inicio_operacao":
        return f"CAST(year({ts_sql('c.data_inicio_operacao')}) AS INTEGER) AS {c}"
    if c == "mes_inicio_operacao":
        return f"CAST(month({ts_sql('c.data_inicio_operacao')}) AS INTEGER) AS {c}"
    return f"c.{c} AS {c}"


# atracacao_fato: every berthing row left-joined to its duration rows of the
# same file year.
PORT_CALL_FACT_CTE = (
    "atracacao_fato AS (SELECT "
    + ", ".join(_port_call_column(c) for c in PORT_CALL_FACT_COLUMNS)
    + " FROM port_calls c LEFT JOIN call_times t"
    " ON c.source_year = t.source_year AND c.id_atracacao = t.id_atracacao)"
)


def _cargo_columns() -> str:
    cols = []
    for c in CARGO_HEADERS:
        if c == "cd_mercadoria":
            cols.append("CASE WHEN i.id_carga IS NOT NULL THEN i.cd_mercadoria_conteinerizada ELSE g.cd_mercadoria END AS cd_mercadoria")
        elif c in CARGO_MEASURES:
            cols.append(f"{dec_sql('g.' + c)} AS {c}")
        else:
            cols.append(f"g.{c} AS {c}")
    cols += [
        f"CAST(year({ts_sql('p.data_inicio_operacao')}) AS INTEGER) AS ano_inicio_operacao",
        f"CAST(month({ts_sql('p.data_inicio_operacao')}) AS INTEGER) AS mes_inicio_operacao",
        "p.porto_atracacao AS porto_atracacao",
        "p.sguf AS sguf",
        "CASE WHEN i.id_carga IS NOT NULL THEN "
        + dec_sql("i.vl_peso_carga_conteinerizada")
        + " ELSE "
        + dec_sql("g.vl_peso_carga_bruta")
        + " END AS peso_liquido",
        "g.source_year AS source_year",
        "i.id_carga IS NOT NULL AS item_matched",
        "p.regiao_geografica AS call_region",
    ]
    return ", ".join(cols)


def cargo_fact_cte(key: str = "id_atracacao") -> str:
    """carga_fato: cargo left-joined to its items, then to berthings by ``key``."""
    return (
        "carga_fato AS (SELECT "
        + _cargo_columns()
        + " FROM cargo g LEFT JOIN container_items i"
        " ON g.source_year = i.source_year AND g.id_carga = i.id_carga"
        " LEFT JOIN port_calls p"
        f" ON g.source_year = p.source_year AND g.{key} = p.id_atracacao)"
    )


CARGO_FACT_CTE = cargo_fact_cte()

CARGO_FACT_SELECT = ", ".join(
    [*CARGO_HEADERS, "ano_inicio_operacao", "mes_inicio_operacao", "porto_atracacao", "sguf", "peso_liquido", "source_year"]
)

# The port-call fact itself.
PORT_CALL_FACT_CHECK_SQL = f"WITH {PORT_CALL_FACT_CTE} SELECT * FROM atracacao_fato"

# The cargo fact, berthings matched by the cargo's own berthing id.
CARGO_FACT_CHECK_SQL = f"WITH {CARGO_FACT_CTE} SELECT {CARGO_FACT_SELECT} FROM carga_fato"

# The cargo fact with the legacy pairing (movement id against berthing id).
CARGO_FACT_LEGACY_KEY_CHECK_SQL = (
    f"WITH {cargo_fact_cte('id_carga')} SELECT {CARGO_FACT_SELECT} FROM carga_fato"
)

# Cargo-fact rows of movements that matched a container item.
CONTAINERISED_CARGO_CHECK_SQL = (
    f"WITH {CARGO_FACT_CTE} SELECT {CARGO_FACT_SELECT} FROM carga_fato WHERE item_matched"
)
