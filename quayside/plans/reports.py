"""Monthly berthing reports over the port-call fact.

The headline report counts berthings per month for overlapping geographic
scopes (by default Ceará, the Nordeste region and the whole country), with
the change on the same month of the previous available year and the mean
wait to berth and mean time at berth.
"""

from __future__ import annotations

from collections.abc import Sequence
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.geography import region_key, state_key
from quayside.operators import scopes as sc
from quayside.operators.scopes import DEFAULT_SCOPES, DEFAULT_YEARS, MONTH, YEAR, Scope
from quayside.plans.fact_sql import PORT_CALL_FACT_CTE
from quayside.plans.facts import cargo_fact_from, port_call_fact_from
from quayside.schemas import CARGO_FACT, PORT_CALL_FACT

# Columns a custom scope may compare.
SCOPE_COLUMNS = ("sguf", "regiao_geografica", "municipio", "cdtup")


def monthly_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly report for Ceará, Nordeste and Brasil in 2021 and 2023."""
    return sc.monthly_report(port_call_fact_from(spark, root))


def monthly_report_custom_scopes(
    spark: SparkSession,
    root: str,
    scopes: Sequence[tuple[str, str | None, str | None]] | None = None,
    years: Sequence[int] | None = DEFAULT_YEARS,
) -> DataFrame:
    """Monthly report for any list of ``(label, column, value)`` scopes.

    ``column`` is one of ``sguf``, ``regiao_geografica``, ``municipio`` or
    ``cdtup`` (``None`` for every row); values compare exactly.  Scopes may
    overlap and each keeps its own rows.  ``years`` filters after the change
    on the previous year is computed; ``None`` keeps every year.
    """
    chosen = DEFAULT_SCOPES if scopes is None else tuple(Scope(*s) for s in scopes)
    for s in chosen:
        if s.column is not None and s.column not in SCOPE_COLUMNS:
            raise ValueError(f"scope column must be one of {SCOPE_COLUMNS}, not {s.column!r}")
    return sc.monthly_report(port_call_fact_from(spark, root), chosen, years)


def report_all_scopes(spark: SparkSession, root: str) -> DataFrame:
    """Monthly report for every state, every region and the country, all years.

    States and regions are normalised (trimmed; upper-case states, lower-case
    regions) so spellings of one place fall together.  The fact is first
    reduced to one row per state, region and month; only those rows are
    expanded into the three scope levels.
    """
    fact = port_call_fact_from(spark, root).where(F.col(YEAR).isNotNull())
    partial = fact.groupBy(
        state_key("sguf").alias("state"), region_key("regiao_geografica").alias("region"), YEAR, MONTH
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("tempo_espera_atracacao").alias("sum_wait"),
        F.count("tempo_espera_atracacao").alias("n_wait"),
        F.sum("tempo_atracado").alias("sum_berthed"),
        F.count("tempo_atracado").alias("n_berthed"),
    )
    levels = F.array(
        F.struct(F.lit("state").alias("scope_type"), F.col("state").alias("scope")),
        F.struct(F.lit("region").alias("scope_type"), F.col("region").alias("scope")),
        F.struct(F.lit("country").alias("scope_type"), F.lit("Brasil").alias("scope")),
    )
    exploded = partial.select(
        F.inline(F.filter(levels, lambda s: s["scope"].isNotNull())),
        YEAR,
        MONTH,
        "rows",
        "sum_wait",
        "n_wait",
        "sum_berthed",
        "n_berthed",
    )
    totals = exploded.groupBy("scope_type", "scope", YEAR, MONTH).agg(
        *[F.sum(c).alias(c) for c in ("rows", "sum_wait", "n_wait", "sum_berthed", "n_berthed")]
    )
    return totals.select(
        "scope_type",
        "scope",
        F.col(YEAR).cast("int").alias(YEAR),
        F.col(MONTH).cast("int").alias(MONTH),
        F.col("rows").cast("bigint").alias("calls"),
        (F.col("rows") - sc.previous_available("rows", ["scope_type", "scope", MONTH]))
        .cast("bigint")
        .alias("change"),
        sc.mean_of("sum_wait", "n_wait").alias("mean_wait"),
        sc.mean_of("sum_berthed", "n_berthed").alias("mean_berthed"),
    )


def monthly_report_sql() -> str:
    """The monthly report as one SQL statement over the view ``atracacao_fato``."""
    return resources.files("quayside.plans").joinpath("monthly_report_views.sql").read_text("utf-8")


def register_fact_views(spark: SparkSession, root: str) -> None:
    """Register both facts as temporary views ``atracacao_fato`` and ``carga_fato``."""
    port_call_fact_from(spark, root).createOrReplaceTempView(PORT_CALL_FACT)
    cargo_fact_from(spark, root).createOrReplaceTempView(CARGO_FACT)


def sql_over_facts(spark: SparkSession, root: str) -> DataFrame:
    """Register both facts as SQL views and answer the monthly report in SQL."""
    register_fact_views(spark, root)
    return spark.sql(monthly_report_sql())


# --- Checks in portable SQL (DuckDB dialect) over the input tables ---------


# The monthly report for Ceará, Nordeste and Brasil in 2021 and 2023.
MONTHLY_REPORT_CHECK_SQL = f"""
WITH {PORT_CALL_FACT_CTE},
scoped AS (
    SELECT 'Ceará' AS localidade, * FROM atracacao_fato WHERE sguf = 'CE'
    UNION ALL SELECT 'Nordeste' AS localidade, * FROM atracacao_fato WHERE regiao_geografica = 'Nordeste'
    UNION ALL SELECT 'Brasil' AS localidade, * FROM atracacao_fato
),
grouped AS (
    SELECT localidade, ano_inicio_operacao, mes_inicio_operacao, count(*) AS n,
           CAST(sum(tempo_espera_atracacao) AS DOUBLE) / count(tempo_espera_atracacao) AS mean_wait,
           CAST(sum(tempo_atracado) AS DOUBLE) / count(tempo_atracado) AS mean_berthed
    FROM scoped WHERE ano_inicio_operacao IS NOT NULL
    GROUP BY localidade, ano_inicio_operacao, mes_inicio_operacao
),
changed AS (
    SELECT *, n - lag(n) OVER (PARTITION BY localidade, mes_inicio_operacao ORDER BY ano_inicio_operacao) AS change
    FROM grouped
)
SELECT localidade, CAST(n AS BIGINT) AS numero_de_atracacoes,
       CAST(change AS BIGINT) AS variacao_num_atracacao_ano_anterior,
       mean_wait AS tempo_medio_de_espera, mean_berthed AS tempo_medio_atracado,
       CAST(ano_inicio_operacao AS INTEGER) AS ano_inicio_operacao,
       CAST(mes_inicio_operacao AS INTEGER) AS mes_inicio_operacao
FROM changed WHERE ano_inicio_operacao IN (2021, 2023)
"""

# Every state, region and the country, all years.
REPORT_ALL_SCOPES_CHECK_SQL = f"""
WITH {PORT_CALL_FACT_CTE},
keyed AS (
    SELECT NULLIF(upper(trim(sguf)), '') AS state, NULLIF(lower(trim(regiao_geografica)), '') AS region, *
    FROM atracacao_fato WHERE ano_inicio_operacao IS NOT NULL
),
scoped AS (
    SELECT 'state' AS scope_type, state AS scope, * FROM keyed WHERE state IS NOT NULL
    UNION ALL SELECT 'region' AS scope_type, region AS scope, * FROM keyed WHERE region IS NOT NULL
    UNION ALL SELECT 'country' AS scope_type, 'Brasil' AS scope, * FROM keyed
),
grouped AS (
    SELECT scope_type, scope, ano_inicio_operacao, mes_inicio_operacao, count(*) AS calls,
           CAST(sum(tempo_espera_atracacao) AS DOUBLE) / count(tempo_espera_atracacao) AS mean_wait,
           CAST(sum(tempo_atracado) AS DOUBLE) / count(tempo_atracado) AS mean_berthed
    FROM scoped GROUP BY scope_type, scope, ano_inicio_operacao, mes_inicio_operacao
)
SELECT scope_type, scope, CAST(ano_inicio_operacao AS INTEGER) AS ano_inicio_operacao,
       CAST(mes_inicio_operacao AS INTEGER) AS mes_inicio_operacao, CAST(calls AS BIGINT) AS calls,
       CAST(calls - lag(calls) OVER (PARTITION BY scope_type, scope, mes_inicio_operacao
                                     ORDER BY ano_inicio_operacao) AS BIGINT) AS change,
       mean_wait, mean_berthed
FROM grouped
"""
