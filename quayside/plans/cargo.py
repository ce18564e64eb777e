"""Cargo reports over the cargo fact.

A movement is a distinct ``(source_year, id_carga)`` pair.  Because a
movement with several container items has several fact rows, movement
counts are distinct counts and only the net weight (``peso_liquido``) is
summed over rows; gross weight and TEU repeat on item rows and are counted
once per movement.  Net tonnes are 0, not NULL, when every weight is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.geography import state_key
from quayside.functions.parsing import DECIMAL_TYPE, parse_decimal
from quayside.operators import scopes as sc
from quayside.operators.ranking import top_k
from quayside.operators.scopes import MONTH, YEAR
from quayside.plans.fact_sql import CARGO_FACT_CTE, dec_sql
from quayside.plans.facts import cargo_rows_from, port_call_fact_from
from quayside.sources.tables import read_table

NET = "peso_liquido"


def _net_tonnes() -> Column:
    return F.coalesce(F.sum(NET), F.lit(0)).cast(DECIMAL_TYPE)


def _movement() -> Column:
    return F.struct("source_year", "id_carga")


def _dated_rows(spark: SparkSession, root: str) -> DataFrame:
    return cargo_rows_from(spark, root).where(F.col(YEAR).isNotNull())


def cargo_monthly_tonnage(spark: SparkSession, root: str) -> DataFrame:
    """Monthly movements and net tonnes per state and direction."""
    rows = _dated_rows(spark, root).select(
        state_key("sguf").alias("state"), YEAR, MONTH, "sentido", "source_year", "id_carga", NET
    )
    return (
        rows.where(F.col("state").isNotNull())
        .groupBy("state", YEAR, MONTH, "sentido")
        .agg(F.count_distinct(_movement()).cast("bigint").alias("movements"), _net_tonnes().alias("net_tonnes"))
        .select("state", F.col(YEAR).cast("int").alias(YEAR), F.col(MONTH).cast("int").alias(MONTH), "sentido", "movements", "net_tonnes")
    )


def commodity_yearly_tonnage(spark: SparkSession, root: str) -> DataFrame:
    """Yearly net tonnes per commodity code with the change on the previous available year."""
    g = _dated_rows(spark, root).groupBy("cd_mercadoria", YEAR).agg(
        F.count(F.lit(1)).cast("bigint").alias("fact_rows"), _net_tonnes().alias("net_tonnes")
    )
    prev = F.lag("net_tonnes").over(Window.partitionBy("cd_mercadoria").orderBy(YEAR))
    return g.select(
        "cd_mercadoria",
        F.col(YEAR).cast("int").alias(YEAR),
        "fact_rows",
        "net_tonnes",
        (F.col("net_tonnes") - prev).cast(DECIMAL_TYPE).alias("change"),
    )


def container_teu_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly containers (distinct movement and TEU pairs) and TEU per port."""
    triples = (
        _dated_rows(spark, root)
        .where(F.col("porto_atracacao").isNotNull() & (F.col("teu") > 0))
        .select("porto_atracacao", YEAR, MONTH, "source_year", "id_carga", "teu")
        .distinct()
    )
    return (
        triples.groupBy("porto_atracacao", YEAR, MONTH)
        .agg(F.count(F.lit(1)).cast("bigint").alias("containers"), F.sum("teu").cast(DECIMAL_TYPE).alias("teu_total"))
        .select("porto_atracacao", F.col(YEAR).cast("int").alias(YEAR), F.col(MONTH).cast("int").alias(MONTH), "containers", "teu_total")
    )


def cabotage_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of cargo movements in coastal shipping per state and year."""
    per_movement = (
        _dated_rows(spark, root)
        .select(state_key("sguf").alias("state"), YEAR, "source_year", "id_carga", "flag_cabotagem")
        .where(F.col("state").isNotNull())
        .groupBy("state", YEAR, "source_year", "id_carga")
        .agg(F.max(F.col("flag_cabotagem") == F.lit("1")).alias("coastal"))
    )
    g = per_movement.groupBy("state", YEAR).agg(
        F.count(F.lit(1)).cast("bigint").alias("movements"),
        F.count_if(F.col("coastal")).cast("bigint").alias("cabotage"),
    )
    return g.select(
        "state",
        F.col(YEAR).cast("int").alias(YEAR),
        "movements",
        "cabotage",
        (F.col("cabotage").cast("double") / F.col("movements").cast("double")).alias("share"),
    )


def origin_destination_flows(spark: SparkSession, root: str) -> DataFrame:
    """Yearly cargo flows (movements and net tonnes) per origin and destination."""
    return (
        cargo_rows_from(spark, root)
        .where(F.col("origem").isNotNull() & F.col("destino").isNotNull())
        .groupBy("origem", "destino", "source_year")
        .agg(F.count_distinct("id_carga").cast("bigint").alias("movements"), _net_tonnes().alias("net_tonnes"))
    )


def top_ports_by_tonnage(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` ports with the most net tonnes in each year."""
    g = (
        _dated_rows(spark, root)
        .where(F.col("porto_atracacao").isNotNull())
        .groupBy(YEAR, "porto_atracacao")
        .agg(_net_tonnes().alias("net_tonnes"))
    )
    ranked = top_k(g, [YEAR], [F.col("net_tonnes").desc(), F.col("porto_atracacao").asc()], k)
    return ranked.select(F.col(YEAR).cast("int").alias(YEAR), F.col("rank").cast("int"), "porto_atracacao", "net_tonnes")


def top_commodities_by_port(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` commodity codes with the most net tonnes per port and year."""
    g = (
        _dated_rows(spark, root)
        .where(F.col("porto_atracacao").isNotNull() & F.col("cd_mercadoria").isNotNull())
        .groupBy("porto_atracacao", YEAR, "cd_mercadoria")
        .agg(_net_tonnes().alias("net_tonnes"))
    )
    ranked = top_k(g, ["porto_atracacao", YEAR], [F.col("net_tonnes").desc(), F.col("cd_mercadoria").asc()], k)
    return ranked.select(
        "porto_atracacao", F.col(YEAR).cast("int").alias(YEAR), F.col("rank").cast("int"), "cd_mercadoria", "net_tonnes"
    )


def cargo_per_call(spark: SparkSession, root: str) -> DataFrame:
    """Per berthing: movements, item rows, net tonnes and distinct commodities."""
    return (
        cargo_rows_from(spark, root)
        .where(F.col("id_atracacao").isNotNull())
        .groupBy("source_year", "id_atracacao")
        .agg(
            F.count_distinct("id_carga").cast("bigint").alias("movements"),
            F.count_if(F.col("item_matched")).cast("bigint").alias("item_rows"),
            _net_tonnes().alias("net_tonnes"),
            F.count_distinct("cd_mercadoria").cast("bigint").alias("commodities"),
            F.max("call_matched").alias("has_call"),
        )
    )


def cargo_weight_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each containerised movement's gross weight against the sum of its item weights.

    Both sides are reduced to one row per movement before they are joined.
    """
    gross = (
        read_table(spark, root, "cargo")
        .groupBy("source_year", "id_carga")
        .agg(F.max(parse_decimal("vl_peso_carga_bruta")).alias("gross"))
    )
    items = (
        read_table(spark, root, "container_items")
        .where(F.col("id_carga").isNotNull())
        .groupBy("source_year", "id_carga")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("items"),
            F.sum(parse_decimal("vl_peso_carga_conteinerizada")).cast(DECIMAL_TYPE).alias("item_weight"),
        )
    )
    j = gross.join(items, ["source_year", "id_carga"])
    return j.select(
        "source_year",
        "id_carga",
        "gross",
        "items",
        "item_weight",
        (F.col("gross") - F.col("item_weight")).cast(DECIMAL_TYPE).alias("difference"),
        (F.col("item_weight") > F.col("gross")).alias("exceeds"),
    )


def container_fill_share(spark: SparkSession, root: str) -> DataFrame:
    """Full and empty containerised movements per port and year."""
    states = (
        _dated_rows(spark, root)
        .where(F.col("porto_atracacao").isNotNull() & F.col("conteiner_estado").isin("Cheio", "Vazio"))
        .select("porto_atracacao", YEAR, "source_year", "id_carga", "conteiner_estado")
        .distinct()
    )
    g = states.groupBy("porto_atracacao", YEAR).agg(
        F.count_if(F.col("conteiner_estado") == "Cheio").cast("bigint").alias("full"),
        F.count_if(F.col("conteiner_estado") == "Vazio").cast("bigint").alias("empty"),
    )
    return g.select(
        "porto_atracacao",
        F.col(YEAR).cast("int").alias(YEAR),
        "full",
        "empty",
        (F.col("full").cast("double") / (F.col("full") + F.col("empty")).cast("double")).alias("share_full"),
    )


# Scopes of the cargo report: the call's state, the call's region, every row.
CARGO_SCOPES = (
    sc.Scope("Ceará", "sguf", "CE"),
    sc.Scope("Nordeste", "_call_region", "Nordeste"),
    sc.Scope("Brasil"),
)


def cargo_report_by_scope(spark: SparkSession, root: str, years=(2021, 2023)) -> DataFrame:
    """Monthly cargo movements and net tonnes for Ceará, Nordeste and Brasil.

    Rows are reduced to one row per movement, state, region and month before
    they are expanded into the overlapping scopes.
    """
    per_movement = (
        _dated_rows(spark, root)
        .groupBy("sguf", "_call_region", YEAR, MONTH, "source_year", "id_carga")
        .agg(F.sum(NET).alias("net"))
    )
    labels = F.array_compact(F.array(*[F.when(s.predicate(), F.lit(s.label)) for s in CARGO_SCOPES]))
    exploded = per_movement.select(F.explode(labels).alias("localidade"), YEAR, MONTH, "source_year", "id_carga", "net")
    g = exploded.groupBy("localidade", YEAR, MONTH).agg(
        F.count_distinct(_movement()).cast("bigint").alias("movements"),
        F.coalesce(F.sum("net"), F.lit(0)).cast(DECIMAL_TYPE).alias("net_tonnes"),
    )
    prev = sc.previous_available("net_tonnes", ["localidade", MONTH])
    out = g.select(
        "localidade",
        F.col(YEAR).cast("int").alias(YEAR),
        F.col(MONTH).cast("int").alias(MONTH),
        "movements",
        "net_tonnes",
        (F.col("net_tonnes") - prev).cast(DECIMAL_TYPE).alias("change"),
    )
    return out.where(F.col(YEAR).isin(list(years)))


def productivity_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Net tonnes handled per hour of operation per port and month.

    The cargo fact and the port-call fact are each reduced to one row per
    port and month, then the two small aggregates are joined (full outer, NULL
    years matching each other).
    """
    keys = ["porto_atracacao", YEAR, MONTH]
    tonnes = (
        cargo_rows_from(spark, root)
        .where(F.col("porto_atracacao").isNotNull())
        .groupBy(*keys)
        .agg(F.sum(NET).alias("net"))
    )
    hours = (
        port_call_fact_from(spark, root)
        .where(F.col("porto_atracacao").isNotNull())
        .groupBy(*keys)
        .agg(F.sum("tempo_operacao").alias("op"))
    )
    cond = [tonnes[k].eqNullSafe(hours[k]) for k in keys]
    j = tonnes.join(hours, cond, "full")
    op = F.col("op").cast(DECIMAL_TYPE)
    net = F.coalesce(F.col("net"), F.lit(0)).cast(DECIMAL_TYPE)
    return j.select(
        *[F.coalesce(tonnes[k], hours[k]).alias(k) for k in keys],
        net.alias("net_tonnes"),
        op.alias("operation_hours"),
        F.when(op != 0, net.cast("double") / op.cast("double")).alias("tonnes_per_hour"),
    ).select(
        "porto_atracacao",
        F.col(YEAR).cast("int").alias(YEAR),
        F.col(MONTH).cast("int").alias(MONTH),
        "net_tonnes",
        "operation_hours",
        "tonnes_per_hour",
    )


def approx_heavy_commodities(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Commodity codes holding at least ``min_share`` of cargo rows.

    Codes are counted with a partial (map-side) aggregation, so each task
    sends at most one row per code it saw; a hot code costs no more than a
    rare one.  The counts are exact, which meets any approximation bound.
    """
    codes = read_table(spark, root, "cargo").where(F.col("cd_mercadoria").isNotNull())
    counts = codes.groupBy("cd_mercadoria").agg(F.count(F.lit(1)).alias("rows_approx"))
    total = F.sum("rows_approx").over(Window.partitionBy())
    withshare = counts.select(
        "cd_mercadoria",
        F.col("rows_approx").cast("bigint").alias("rows_approx"),
        (F.col("rows_approx").cast("double") / total.cast("double")).alias("share"),
    )
    return withshare.where(F.col("share") >= F.lit(min_share))


# --- Checks in portable SQL (DuckDB dialect) over the input tables ---------

_ROWS = f"WITH {CARGO_FACT_CTE}, dated AS (SELECT * FROM carga_fato WHERE ano_inicio_operacao IS NOT NULL)"
_MOVEMENT = "CAST(source_year AS VARCHAR) || ':' || CAST(id_carga AS VARCHAR)"
_NET = "CAST(coalesce(sum(peso_liquido), 0) AS DECIMAL(24,8))"

# Monthly movements and net tonnes per state and direction.
CARGO_MONTHLY_TONNAGE_CHECK_SQL = f"""{_ROWS}
SELECT NULLIF(upper(trim(sguf)), '') AS state, CAST(ano_inicio_operacao AS INTEGER) AS ano_inicio_operacao,
       CAST(mes_inicio_operacao AS INTEGER) AS mes_inicio_operacao, sentido,
       CAST(count(DISTINCT {_MOVEMENT}) AS BIGINT) AS movements, {_NET} AS net_tonnes
FROM dated WHERE NULLIF(upper(trim(sguf)), '') IS NOT NULL GROUP BY ALL"""

# Yearly net tonnes per commodity with change on the previous available year.
COMMODITY_YEARLY_TONNAGE_CHECK_SQL = f"""{_ROWS},
g AS (SELECT cd_mercadoria, ano_inicio_operacao, count(*) AS fact_rows, {_NET} AS net_tonnes FROM dated GROUP BY ALL)
SELECT cd_mercadoria, CAST(ano_inicio_operacao AS INTEGER) AS ano_inicio_operacao, CAST(fact_rows AS BIGINT) AS fact_rows,
       net_tonnes,
       CAST(net_tonnes - lag(net_tonnes) OVER (PARTITION BY cd_mercadoria ORDER BY ano_inicio_operacao) AS DECIMAL(24,8)) AS change
FROM g"""

# Monthly containers (distinct movement and TEU) and TEU per port.
CONTAINER_TEU_MONTHLY_CHECK_SQL = f"""{_ROWS},
t AS (SELECT DISTINCT porto_atracacao, ano_inicio_operacao, mes_inicio_operacao, source_year, id_carga, teu
      FROM dated WHERE porto_atracacao IS NOT NULL AND teu > 0)
SELECT porto_atracacao, CAST(ano_inicio_operacao AS INTEGER) AS ano_inicio_operacao,
       CAST(mes_inicio_operacao AS INTEGER) AS mes_inicio_operacao, CAST(count(*) AS BIGINT) AS containers,
       CAST(sum(teu) AS DECIMAL(24,8)) AS teu_total
FROM t GROUP BY ALL"""

# Share of coastal-shipping movements per state and year.
CABOTAGE_SHARE_CHECK_SQL = f"""{_ROWS},
k AS (SELECT NULLIF(upper(trim(sguf)), '') AS state, ano_inicio_operacao, {_MOVEMENT} AS mv, flag_cabotagem FROM dated),
g AS (SELECT state, ano_inicio_operacao, count(DISTINCT mv) AS movements,
             count(DISTINCT mv) FILTER (WHERE flag_cabotagem = '1') AS cabotage
      FROM k WHERE state IS NOT NULL GROUP BY ALL)
SELECT state, CAST(ano_inicio_operacao AS INTEGER) AS ano_inicio_operacao, CAST(movements AS BIGINT) AS movements,
       CAST(cabotage AS BIGINT) AS cabotage, CAST(cabotage AS DOUBLE) / movements AS share
FROM g"""

# Yearly cargo flows per origin and destination (file year).
ORIGIN_DESTINATION_FLOWS_CHECK_SQL = f"""WITH {CARGO_FACT_CTE}
SELECT origem, destino, source_year, CAST(count(DISTINCT id_carga) AS BIGINT) AS movements, {_NET} AS net_tonnes
FROM carga_fato WHERE origem IS NOT NULL AND destino IS NOT NULL GROUP BY ALL"""

# The ten ports with most net tonnes per year.
TOP_PORTS_BY_TONNAGE_CHECK_SQL = f"""{_ROWS},
g AS (SELECT ano_inicio_operacao, porto_atracacao, {_NET} AS net_tonnes FROM dated
      WHERE porto_atracacao IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY ano_inicio_operacao ORDER BY net_tonnes DESC, porto_atracacao ASC) AS rank FROM g)
SELECT CAST(ano_inicio_operacao AS INTEGER) AS ano_inicio_operacao, CAST(rank AS INTEGER) AS rank, porto_atracacao, net_tonnes
FROM r WHERE rank <= 10"""

# The five commodities with most net tonnes per port and year.
TOP_COMMODITIES_BY_PORT_CHECK_SQL = f"""{_ROWS},
g AS (SELECT porto_atracacao, ano_inicio_operacao, cd_mercadoria, {_NET} AS net_tonnes FROM dated
      WHERE porto_atracacao IS NOT NULL AND cd_mercadoria IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY porto_atracacao, ano_inicio_operacao
                                   ORDER BY net_tonnes DESC, cd_mercadoria ASC) AS rank FROM g)
SELECT porto_atracacao, CAST(ano_inicio_operacao AS INTEGER) AS ano_inicio_operacao, CAST(rank AS INTEGER) AS rank,
       cd_mercadoria, net_tonnes
FROM r WHERE rank <= 5"""

# Cargo summary per berthing.
CARGO_PER_CALL_CHECK_SQL = f"""WITH {CARGO_FACT_CTE},
calls AS (SELECT DISTINCT source_year, id_atracacao FROM port_calls)
SELECT f.source_year, f.id_atracacao, CAST(count(DISTINCT f.id_carga) AS BIGINT) AS movements,
       CAST(count(*) FILTER (WHERE f.item_matched) AS BIGINT) AS item_rows,
       CAST(coalesce(sum(f.peso_liquido), 0) AS DECIMAL(24,8)) AS net_tonnes,
       CAST(count(DISTINCT f.cd_mercadoria) AS BIGINT) AS commodities,
       bool_or(c.id_atracacao IS NOT NULL) AS has_call
FROM carga_fato f LEFT JOIN calls c ON c.source_year = f.source_year AND c.id_atracacao = f.id_atracacao
WHERE f.id_atracacao IS NOT NULL GROUP BY f.source_year, f.id_atracacao"""

# Gross weight against summed container item weights per containerised movement.
CARGO_WEIGHT_RECONCILIATION_CHECK_SQL = f"""
WITH g AS (SELECT source_year, id_carga, max({dec_sql('vl_peso_carga_bruta')}) AS gross FROM cargo GROUP BY ALL),
i AS (SELECT source_year, id_carga, count(*) AS items,
             CAST(sum({dec_sql('vl_peso_carga_conteinerizada')}) AS DECIMAL(24,8)) AS item_weight
      FROM container_items WHERE id_carga IS NOT NULL GROUP BY ALL)
SELECT g.source_year, g.id_carga, g.gross, CAST(i.items AS BIGINT) AS items, i.item_weight,
       CAST(g.gross - i.item_weight AS DECIMAL(24,8)) AS difference, i.item_weight > g.gross AS exceeds
FROM g JOIN i ON g.source_year = i.source_year AND g.id_carga = i.id_carga"""

# Full and empty containerised movements per port and year.
CONTAINER_FILL_SHARE_CHECK_SQL = f"""{_ROWS},
t AS (SELECT DISTINCT porto_atracacao, ano_inicio_operacao, source_year, id_carga, conteiner_estado FROM dated
      WHERE porto_atracacao IS NOT NULL AND conteiner_estado IN ('Cheio', 'Vazio')),
g AS (SELECT porto_atracacao, ano_inicio_operacao, count(*) FILTER (WHERE conteiner_estado = 'Cheio') AS n_full,
             count(*) FILTER (WHERE conteiner_estado = 'Vazio') AS n_empty FROM t GROUP BY ALL)
SELECT porto_atracacao, CAST(ano_inicio_operacao AS INTEGER) AS ano_inicio_operacao, CAST(n_full AS BIGINT) AS "full",
       CAST(n_empty AS BIGINT) AS "empty", CAST(n_full AS DOUBLE) / (n_full + n_empty) AS share_full
FROM g"""

# Monthly cargo movements and net tonnes for Ceará, Nordeste and Brasil.
CARGO_REPORT_BY_SCOPE_CHECK_SQL = f"""{_ROWS},
scoped AS (
    SELECT 'Ceará' AS localidade, * FROM dated WHERE sguf = 'CE'
    UNION ALL SELECT 'Nordeste' AS localidade, * FROM dated WHERE call_region = 'Nordeste'
    UNION ALL SELECT 'Brasil' AS localidade, * FROM dated),
g AS (SELECT localidade, ano_inicio_operacao, mes_inicio_operacao, count(DISTINCT {_MOVEMENT}) AS movements,
             {_NET} AS net_tonnes FROM scoped GROUP BY ALL),
c AS (SELECT *, CAST(net_tonnes - lag(net_tonnes) OVER (PARTITION BY localidade, mes_inicio_operacao
                                                       ORDER BY ano_inicio_operacao) AS DECIMAL(24,8)) AS change FROM g)
SELECT localidade, CAST(ano_inicio_operacao AS INTEGER) AS ano_inicio_operacao,
       CAST(mes_inicio_operacao AS INTEGER) AS mes_inicio_operacao, CAST(movements AS BIGINT) AS movements,
       net_tonnes, change
FROM c WHERE ano_inicio_operacao IN (2021, 2023)"""
