"""Berthing reports over the port-call fact.

Every report here reads the fact as built by
:func:`quayside.operators.facts.port_call_fact` and aggregates it with
built-in Spark functions.  Aggregations are partial (map-side) first, so a
hot port or state is reduced inside each task before any shuffle; windows run
only over the small aggregated tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.geography import region_key, state_key
from quayside.functions.imo import VALID, imo_status
from quayside.functions.parsing import hours_between, parse_timestamp
from quayside.operators import scopes as sc
from quayside.operators.ranking import nearest_rank_quantiles
from quayside.operators.scopes import DEFAULT_SCOPES, MONTH, YEAR
from quayside.plans.fact_sql import PORT_CALL_FACT_CTE, ts_sql
from quayside.plans.facts import port_call_fact_from
from quayside.sources.tables import read_table

WAIT = "tempo_espera_atracacao"
BERTHED = "tempo_atracado"


def _dated_fact(spark: SparkSession, root: str) -> DataFrame:
    return port_call_fact_from(spark, root).where(F.col(YEAR).isNotNull())


def _share(part: str, whole: Column) -> Column:
    return F.col(part).cast("double") / whole.cast("double")


def nationality_share(spark: SparkSession, root: str) -> DataFrame:
    """Yearly berthings per ship-owner nationality code and their share of the year."""
    counts = _dated_fact(spark, root).groupBy(YEAR, "nacionalidade_do_armador").agg(
        F.count(F.lit(1)).alias("calls")
    )
    year_total = F.sum("calls").over(Window.partitionBy(YEAR))
    return counts.select(
        F.col(YEAR).cast("int").alias(YEAR),
        "nacionalidade_do_armador",
        F.col("calls").cast("bigint").alias("calls"),
        _share("calls", year_total).alias("share"),
    )


def navigation_mix(spark: SparkSession, root: str) -> DataFrame:
    """Yearly berthings per region by navigation type, with each type's share."""
    counts = (
        _dated_fact(spark, root)
        .select(region_key("regiao_geografica").alias("region"), YEAR, "tipo_de_navegacao_da_atracacao")
        .where(F.col("region").isNotNull())
        .groupBy("region", YEAR, "tipo_de_navegacao_da_atracacao")
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    total = F.sum("calls").over(Window.partitionBy("region", YEAR))
    return counts.select(
        "region",
        F.col(YEAR).cast("int").alias(YEAR),
        "tipo_de_navegacao_da_atracacao",
        F.col("calls").cast("bigint").alias("calls"),
        _share("calls", total).alias("share"),
    )


def _valid_vessel_rows(spark: SparkSession, root: str) -> DataFrame:
    return _dated_fact(spark, root).where(
        F.col("cdtup").isNotNull() & (imo_status("numero_imo") == F.lit(VALID))
    )


def distinct_vessels(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct vessels (valid IMO numbers) per port and month."""
    return (
        _valid_vessel_rows(spark, root)
        .groupBy("cdtup", YEAR, MONTH)
        .agg(
            F.count_distinct("numero_imo").cast("bigint").alias("vessels"),
            F.count(F.lit(1)).cast("bigint").alias("calls"),
        )
        .select("cdtup", F.col(YEAR).cast("int").alias(YEAR), F.col(MONTH).cast("int").alias(MONTH), "vessels", "calls")
    )


# Size of the distinct-count sketch: 2 to this power registers, and exact for small groups.
APPROX_DISTINCT_BITS = 14


def approx_distinct_vessels(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct vessels per port and month (HyperLogLog sketch).

    The sketch keeps a fixed-size state per group, so the cost does not grow
    with the number of distinct vessels; ``calls`` stays exact.
    """
    return (
        _valid_vessel_rows(spark, root)
        .groupBy("cdtup", YEAR, MONTH)
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("numero_imo", APPROX_DISTINCT_BITS)).cast("bigint").alias("vessels_approx"),
            F.count(F.lit(1)).cast("bigint").alias("calls"),
        )
        .select("cdtup", F.col(YEAR).cast("int").alias(YEAR), F.col(MONTH).cast("int").alias(MONTH), "vessels_approx", "calls")
    )


def wait_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of the wait per port and year."""
    values = _dated_fact(spark, root).where(F.col("cdtup").isNotNull() & F.col(WAIT).isNotNull())
    q = nearest_rank_quantiles(values, ["cdtup", YEAR], WAIT, {"p50_wait": (1, 2), "p90_wait": (9, 10)})
    return q.select("cdtup", F.col(YEAR).cast("int").alias(YEAR), "n", "p50_wait", "p90_wait")


# Accuracy of the approximate percentile sketch: the rank error is at most
# n / APPROX_PERCENTILE_ACCURACY.
APPROX_PERCENTILE_ACCURACY = 1000


def approx_wait_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of the wait per port and month."""
    values = _dated_fact(spark, root).where(F.col("cdtup").isNotNull() & F.col(WAIT).isNotNull())
    q = values.groupBy("cdtup", YEAR, MONTH).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx(WAIT, [0.5, 0.9], APPROX_PERCENTILE_ACCURACY).alias("q"),
    )
    return q.select(
        "cdtup",
        F.col(YEAR).cast("int").alias(YEAR),
        F.col(MONTH).cast("int").alias(MONTH),
        "n",
        F.col("q")[0].cast("decimal(24,8)").alias("p50_wait"),
        F.col("q")[1].cast("decimal(24,8)").alias("p90_wait"),
    )


def _mean(c: str) -> Column:
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def berth_wait_stats(spark: SparkSession, root: str) -> DataFrame:
    """Yearly berthings, mean and longest wait and mean time at berth per berth."""
    return (
        _dated_fact(spark, root)
        .where(F.col("id_berco").isNotNull())
        .groupBy("id_berco", YEAR)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("calls"),
            _mean(WAIT).alias("mean_wait"),
            F.max(WAIT).alias("max_wait"),
            _mean(BERTHED).alias("mean_berthed"),
            F.count_if(F.col(WAIT).isNull()).cast("bigint").alias("outliers"),
        )
        .select("id_berco", F.col(YEAR).cast("int").alias(YEAR), "calls", "mean_wait", "max_wait", "mean_berthed", "outliers")
    )


def wait_change_drivers(spark: SparkSession, root: str, before: int = 2021, after: int = 2023) -> DataFrame:
    """The change in the country's mean wait between two years, by port and cause.

    ``within`` is what a port's own wait added, ``shift`` what its gain or loss
    of traffic added.  Over all ports both sum to the change of the country's
    mean.  A port seen in one year only counts with that year's mean in both;
    the effects are NULL if a year has no rows.
    """
    rows = _dated_fact(spark, root).where(
        F.col("cdtup").isNotNull() & F.col(WAIT).isNotNull() & F.col(YEAR).isin(before, after)
    )
    ends = {"before": before, "after": after}
    ports = rows.groupBy("cdtup").agg(
        *[F.count_if(F.col(YEAR) == y).alias(f"calls_{k}") for k, y in ends.items()],
        *[F.sum(F.when(F.col(YEAR) == y, F.col(WAIT))).cast("double").alias(f"hours_{k}") for k, y in ends.items()],
    )
    totals = ports.agg(
        *[F.nullif(F.sum(f"calls_{k}"), F.lit(0)).alias(f"all_calls_{k}") for k in ends],
        *[F.sum(f"hours_{k}").alias(f"all_hours_{k}") for k in ends],
    )
    waits = {f"wait_{k}": F.col(f"hours_{k}") / F.nullif(F.col(f"calls_{k}"), F.lit(0)) for k in ends}
    shares = {f"share_{k}": F.col(f"calls_{k}") / F.col(f"all_calls_{k}") for k in ends}
    known = (
        ports.withColumn("_one", F.lit(1))
        .join(F.broadcast(totals.withColumn("_one", F.lit(1))), "_one")
        .withColumns({**waits, **shares})
        .withColumns({
            "mean_before": F.coalesce("wait_before", "wait_after"),
            "mean_after": F.coalesce("wait_after", "wait_before"),
            "country": sum(F.col(f"all_hours_{k}") / F.col(f"all_calls_{k}") for k in ends) / 2,
        })
    )
    within = (F.col("share_before") + F.col("share_after")) / 2 * (F.col("mean_after") - F.col("mean_before"))
    shift = (F.col("share_after") - F.col("share_before")) * (
        (F.col("mean_before") + F.col("mean_after")) / 2 - F.col("country")
    )
    return known.select(
        "cdtup", "calls_before", "calls_after", "wait_before", "wait_after",
        F.when(F.col("country").isNotNull(), within).alias("within"), shift.alias("shift"),
    )


def port_monthly_calls(spark: SparkSession, root: str) -> DataFrame:
    """Monthly berthings per port with change on the previous available year and times."""
    g = (
        _dated_fact(spark, root)
        .where(F.col("cdtup").isNotNull())
        .groupBy("cdtup", YEAR, MONTH)
        .agg(
            F.count(F.lit(1)).alias("calls"),
            _mean(WAIT).alias("mean_wait"),
            _mean(BERTHED).alias("mean_berthed"),
            F.max(WAIT).alias("max_wait"),
        )
    )
    return g.select(
        "cdtup",
        F.col(YEAR).cast("int").alias(YEAR),
        F.col(MONTH).cast("int").alias(MONTH),
        F.col("calls").cast("bigint").alias("calls"),
        (F.col("calls") - sc.previous_available("calls", ["cdtup", MONTH])).cast("bigint").alias("change"),
        "mean_wait",
        "mean_berthed",
        "max_wait",
    )


def _state_month_counts(spark: SparkSession, root: str) -> DataFrame:
    return (
        _dated_fact(spark, root)
        .groupBy(state_key("sguf").alias("state"), YEAR, MONTH)
        .agg(F.count(F.lit(1)).alias("calls"))
    )


def state_share_of_country(spark: SparkSession, root: str) -> DataFrame:
    """Each state's share of the country's monthly berthings."""
    counts = _state_month_counts(spark, root)
    country = F.sum("calls").over(Window.partitionBy(YEAR, MONTH))
    withc = counts.select("*", country.alias("country_calls"))
    return withc.where(F.col("state").isNotNull()).select(
        "state",
        F.col(YEAR).cast("int").alias(YEAR),
        F.col(MONTH).cast("int").alias(MONTH),
        F.col("calls").cast("bigint").alias("calls"),
        F.col("country_calls").cast("bigint").alias("country_calls"),
        _share("calls", F.col("country_calls")).alias("share"),
    )


def _month_index(year: Column, month: Column) -> Column:
    return year * 12 + (month - 1)


# The calendar span reported by the trailing-window and calendar reports.
REPORT_FIRST_YEAR = 2021
REPORT_LAST_YEAR = 2023


def rolling_12m_calls(spark: SparkSession, root: str) -> DataFrame:
    """Berthings per state in every month of 2021-2023 and over the trailing twelve months.

    Each monthly count is spread to the twelve months whose trailing window
    contains it and summed there, so earlier years (2020 included) feed the
    first windows and no per-state sort of all rows is needed.
    """
    counts = _state_month_counts(spark, root).where(F.col("state").isNotNull())
    idx = _month_index(F.col(YEAR), F.col(MONTH))
    monthly = counts.select("state", idx.alias("idx"), "calls")
    trailing = (
        monthly.select("state", F.explode(F.sequence(F.col("idx"), F.col("idx") + 11)).alias("idx"), "calls")
        .groupBy("state", "idx")
        .agg(F.sum("calls").alias("calls_12m"))
    )
    first = REPORT_FIRST_YEAR * 12
    last = REPORT_LAST_YEAR * 12 + 11
    grid = (
        monthly.select("state")
        .distinct()
        .select("state", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("idx"))
    )
    joined = grid.join(monthly, ["state", "idx"], "left").join(trailing, ["state", "idx"], "left")
    return joined.select(
        "state",
        F.floor(F.col("idx") / 12).cast("int").alias(YEAR),
        (F.pmod(F.col("idx"), F.lit(12)) + 1).cast("int").alias(MONTH),
        F.coalesce(F.col("calls"), F.lit(0)).cast("bigint").alias("calls"),
        F.coalesce(F.col("calls_12m"), F.lit(0)).cast("bigint").alias("calls_12m"),
    )


def ytd_calls(spark: SparkSession, root: str) -> DataFrame:
    """Year-to-date berthings per month of 2021-2023 for Ceará, Nordeste and Brasil."""
    totals = sc.scoped_totals(_dated_fact(spark, root), DEFAULT_SCOPES)
    labels = spark.createDataFrame([(s.label,) for s in DEFAULT_SCOPES], "localidade string")
    grid = labels.select(
        "localidade",
        F.explode(F.sequence(F.lit(REPORT_FIRST_YEAR), F.lit(REPORT_LAST_YEAR))).alias(YEAR),
    ).select("localidade", YEAR, F.explode(F.sequence(F.lit(1), F.lit(12))).alias(MONTH))
    joined = grid.join(totals, ["localidade", YEAR, MONTH], "left").select(
        "localidade", YEAR, MONTH, F.coalesce(F.col("rows"), F.lit(0)).alias("calls")
    )
    w = Window.partitionBy("localidade", YEAR).orderBy(MONTH).rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        "localidade",
        F.col(YEAR).cast("int").alias(YEAR),
        F.col(MONTH).cast("int").alias(MONTH),
        F.col("calls").cast("bigint").alias("calls"),
        F.sum("calls").over(w).cast("bigint").alias("calls_ytd"),
    )


def calls_pivot_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Berthings per state and year, one column per calendar month (m01..m12)."""
    counts = _state_month_counts(spark, root).where(F.col("state").isNotNull())
    years = list(range(REPORT_FIRST_YEAR, REPORT_LAST_YEAR + 1))
    wide = (
        counts.where(F.col(YEAR).isin(years))
        .groupBy("state", YEAR)
        .agg(*[F.sum(F.when(F.col(MONTH) == m, F.col("calls"))).alias(f"m{m:02d}") for m in range(1, 13)])
    )
    grid = counts.select("state").distinct().select(
        "state", F.explode(F.array(*[F.lit(y) for y in years])).alias(YEAR)
    )
    months = [F.coalesce(F.col(f"m{m:02d}"), F.lit(0)).cast("bigint").alias(f"m{m:02d}") for m in range(1, 13)]
    out = grid.join(wide, ["state", YEAR], "left").select("state", F.col(YEAR).cast("int").alias(YEAR), *months)
    return out.select("*", sum(F.col(f"m{m:02d}") for m in range(1, 13)).cast("bigint").alias("total"))


def seasonal_index(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal index of berthings per state and calendar month over 2021-2023."""
    years = list(range(REPORT_FIRST_YEAR, REPORT_LAST_YEAR + 1))
    counts = (
        _state_month_counts(spark, root)
        .where(F.col("state").isNotNull() & F.col(YEAR).isin(years))
        .groupBy("state", MONTH)
        .agg(F.sum("calls").alias("calls"))
    )
    grid = counts.select("state").distinct().select("state", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    joined = grid.join(counts.withColumnRenamed(MONTH, "month"), ["state", "month"], "left").select(
        "state", "month", F.coalesce(F.col("calls"), F.lit(0)).alias("calls")
    )
    state_total = F.sum("calls").over(Window.partitionBy("state"))
    n_years = float(len(years))
    return joined.select(
        "state",
        F.col("month").cast("int").alias("month"),
        F.col("calls").cast("bigint").alias("calls"),
        ((F.col("calls").cast("double") / n_years) / (state_total.cast("double") / (n_years * 12))).alias("index"),
    )


def wait_outliers(spark: SparkSession, root: str, k: float = 3.0) -> DataFrame:
    """Berthings whose wait exceeds their port-year mean by more than ``k`` deviations.

    The per-port-year statistics are a small aggregate joined back to the
    rows; no window sorts a hot port's rows in one task.
    """
    rows = _dated_fact(spark, root).where(F.col("cdtup").isNotNull() & F.col(WAIT).isNotNull())
    stats = rows.groupBy("cdtup", YEAR).agg(
        F.avg(F.col(WAIT).cast("double")).alias("port_mean"),
        F.stddev_pop(F.col(WAIT).cast("double")).alias("port_sd"),
    )
    joined = rows.select("id_atracacao", "source_year", "cdtup", YEAR, WAIT).join(stats, ["cdtup", YEAR])
    w = F.col(WAIT).cast("double")
    flagged = joined.where((F.col("port_sd") > 0) & (w > F.col("port_mean") + F.lit(k) * F.col("port_sd")))
    return flagged.select(
        "id_atracacao",
        "source_year",
        "cdtup",
        F.col(YEAR).cast("int").alias(YEAR),
        F.col(WAIT).alias("wait"),
        "port_mean",
        "port_sd",
        ((w - F.col("port_mean")) / F.col("port_sd")).alias("z"),
    )


def weekday_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals per port by weekday (1 Monday .. 7 Sunday) and hour of day."""
    arrival = parse_timestamp("data_chegada")
    calls = read_table(spark, root, "port_calls").select("cdtup", arrival.alias("arrival"))
    return (
        calls.where(F.col("cdtup").isNotNull() & F.col("arrival").isNotNull())
        .groupBy(
            "cdtup",
            (F.weekday("arrival") + 1).alias("weekday"),
            F.hour("arrival").alias("hour"),
        )
        .agg(F.count(F.lit(1)).cast("bigint").alias("arrivals"))
        .select("cdtup", F.col("weekday").cast("int"), F.col("hour").cast("int"), "arrivals")
    )


def derived_durations(spark: SparkSession, root: str) -> DataFrame:
    """All six durations of every fact row recomputed from its timestamps, in hours."""
    f = port_call_fact_from(spark, root)
    wait = hours_between("data_chegada", "data_atracacao")
    return f.select(
        "id_atracacao",
        "source_year",
        wait.alias("wait"),
        hours_between("data_atracacao", "data_inicio_operacao").alias("wait_start"),
        hours_between("data_inicio_operacao", "data_termino_operacao").alias("operation"),
        hours_between("data_termino_operacao", "data_desatracacao").alias("wait_unberth"),
        hours_between("data_atracacao", "data_desatracacao").alias("berthed"),
        hours_between("data_chegada", "data_desatracacao").alias("stay"),
        F.coalesce(F.col(WAIT).cast("double"), wait).alias("wait_filled"),
    )


# Measures checked by duration_consistency: stated column and the two
# timestamps whose difference it should equal.
CONSISTENCY_MEASURES = (
    ("wait", WAIT, "data_chegada", "data_atracacao"),
    ("operation", "tempo_operacao", "data_inicio_operacao", "data_termino_operacao"),
    ("berthed", BERTHED, "data_atracacao", "data_desatracacao"),
)


def duration_consistency(spark: SparkSession, root: str, tolerance_hours: float = 0.1) -> DataFrame:
    """Stated durations against the hours between the row's own timestamps."""
    f = port_call_fact_from(spark, root)
    checks = F.array(
        *[
            F.struct(
                F.lit(name).alias("measure"),
                F.col(stated).alias("stated"),
                hours_between(a, b).alias("from_times"),
            )
            for name, stated, a, b in CONSISTENCY_MEASURES
        ]
    )
    long = f.select("id_atracacao", "source_year", F.inline(checks)).where(
        F.col("stated").isNotNull() & F.col("from_times").isNotNull()
    )
    gap = F.abs(F.col("stated").cast("double") - F.col("from_times"))
    return long.select(
        "id_atracacao",
        "source_year",
        "measure",
        "stated",
        "from_times",
        gap.alias("gap"),
        (gap <= F.lit(tolerance_hours)).alias("consistent"),
    )


# Number of hash bins used to pick an exact sample size per stratum.
SAMPLE_BINS = 1 << 16


def sample_calls_by_state(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible stratified sample: ``round(fraction * n)`` rows of each state.

    Each row gets a uniform hash of its content and the seed.  Per state,
    counts per hash bin locate the bin where the target size is reached; all
    rows of lower bins are taken and only that one bin is ranked to pick the
    remainder, so no task sorts a whole state.
    """
    calls = read_table(spark, root, "port_calls")
    state = F.coalesce(state_key("sguf"), F.lit("NONE"))
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in calls.columns])
    keyed = calls.select(
        state.alias("state"),
        "id_atracacao",
        "source_year",
        "cdtup",
        "data_chegada",
        F.pmod(h, F.lit(SAMPLE_BINS)).alias("bin"),
        h.alias("h"),
    )
    bins = keyed.groupBy("state", "bin").agg(F.count(F.lit(1)).alias("n_bin"))
    w = Window.partitionBy("state").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    cum = bins.select(
        "state",
        "bin",
        "n_bin",
        F.sum("n_bin").over(w).alias("cum"),
        F.sum("n_bin").over(Window.partitionBy("state")).alias("n_state"),
    ).select("*", F.round(F.col("n_state") * F.lit(fraction)).cast("bigint").alias("target"))
    # The bin where the running count first reaches the target, and how many
    # of its rows are still needed.
    edge = cum.where((F.col("cum") >= F.col("target")) & (F.col("cum") - F.col("n_bin") < F.col("target"))).select(
        "state", F.col("bin").alias("edge_bin"), (F.col("target") - (F.col("cum") - F.col("n_bin"))).alias("need")
    )
    tagged = keyed.join(edge, "state")
    below = tagged.where(F.col("bin") < F.col("edge_bin"))
    at_edge = tagged.where(F.col("bin") == F.col("edge_bin"))
    rank = F.row_number().over(
        Window.partitionBy("state").orderBy("h", "id_atracacao", "source_year", "cdtup", "data_chegada")
    )
    picked = at_edge.select("*", rank.alias("r")).where(F.col("r") <= F.col("need"))
    cols = ["state", "id_atracacao", "source_year", "cdtup", "data_chegada"]
    return below.select(*cols).unionByName(picked.select(*cols))


# --- Checks in portable SQL (DuckDB dialect) over the input tables ---------

_DATED = f"WITH {PORT_CALL_FACT_CTE}, dated AS (SELECT * FROM atracacao_fato WHERE ano_inicio_operacao IS NOT NULL)"

_IMO_VALID = (
    "(regexp_full_match(numero_imo, '[1-9][0-9]{6}') AND "
    "(7 * CAST(substr(numero_imo, 1, 1) AS INTEGER) + 6 * CAST(substr(numero_imo, 2, 1) AS INTEGER)"
    " + 5 * CAST(substr(numero_imo, 3, 1) AS INTEGER) + 4 * CAST(substr(numero_imo, 4, 1) AS INTEGER)"
    " + 3 * CAST(substr(numero_imo, 5, 1) AS INTEGER) + 2 * CAST(substr(numero_imo, 6, 1) AS INTEGER)) % 10"
    " = CAST(substr(numero_imo, 7, 1) AS INTEGER))"
)

# Yearly berthings per nationality code and share of the year.
NATIONALITY_SHARE_CHECK_SQL = f"""{_DATED},
g AS (SELECT ano_inicio_operacao, nacionalidade_do_armador, count(*) AS calls FROM dated GROUP BY ALL)
SELECT CAST(ano_inicio_operacao AS INTEGER) AS ano_inicio_operacao, nacionalidade_do_armador,
       CAST(calls AS BIGINT) AS calls,
       CAST(calls AS DOUBLE) / sum(calls) OVER (PARTITION BY ano_inicio_operacao) AS share
FROM g"""

# Yearly berthings per region and navigation type with shares.
NAVIGATION_MIX_CHECK_SQL = f"""{_DATED},
g AS (SELECT NULLIF(lower(trim(regiao_geografica)), '') AS region, ano_inicio_operacao,
             tipo_de_navegacao_da_atracacao, count(*) AS calls
      FROM dated GROUP BY ALL)
SELECT region, CAST(ano_inicio_operacao AS INTEGER) AS ano_inicio_operacao, tipo_de_navegacao_da_atracacao,
       CAST(calls AS BIGINT) AS calls,
       CAST(calls AS DOUBLE) / sum(calls) OVER (PARTITION BY region, ano_inicio_operacao) AS share
FROM g WHERE region IS NOT NULL"""

# Exact distinct valid vessels per port and month.
DISTINCT_VESSELS_CHECK_SQL = f"""{_DATED}
SELECT cdtup, CAST(ano_inicio_operacao AS INTEGER) AS ano_inicio_operacao,
       CAST(mes_inicio_operacao AS INTEGER) AS mes_inicio_operacao,
       CAST(count(DISTINCT numero_imo) AS BIGINT) AS vessels, CAST(count(*) AS BIGINT) AS calls
FROM dated WHERE cdtup IS NOT NULL AND {_IMO_VALID}
GROUP BY cdtup, ano_inicio_operacao, mes_inicio_operacao"""

# Nearest-rank median and 90th percentile of the wait per port and year.
WAIT_QUANTILES_CHECK_SQL = f"""{_DATED},
v AS (SELECT cdtup, ano_inicio_operacao, tempo_espera_atracacao AS w FROM dated
      WHERE cdtup IS NOT NULL AND tempo_espera_atracacao IS NOT NULL),
r AS (SELECT *, count(*) OVER (PARTITION BY cdtup, ano_inicio_operacao ORDER BY w
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             count(*) OVER (PARTITION BY cdtup, ano_inicio_operacao) AS n FROM v)
SELECT cdtup, CAST(ano_inicio_operacao AS INTEGER) AS ano_inicio_operacao, CAST(max(n) AS BIGINT) AS n,
       min(w) FILTER (WHERE cum * 2 >= n) AS p50_wait, min(w) FILTER (WHERE cum * 10 >= n * 9) AS p90_wait
FROM r GROUP BY cdtup, ano_inicio_operacao"""

# Yearly calls, waits and time at berth per berth.
BERTH_WAIT_STATS_CHECK_SQL = f"""{_DATED}
SELECT id_berco, CAST(ano_inicio_operacao AS INTEGER) AS ano_inicio_operacao, CAST(count(*) AS BIGINT) AS calls,
       CAST(sum(tempo_espera_atracacao) AS DOUBLE) / count(tempo_espera_atracacao) AS mean_wait,
       max(tempo_espera_atracacao) AS max_wait,
       CAST(sum(tempo_atracado) AS DOUBLE) / count(tempo_atracado) AS mean_berthed,
       CAST(count(*) FILTER (WHERE tempo_espera_atracacao IS NULL) AS BIGINT) AS outliers
FROM dated WHERE id_berco IS NOT NULL GROUP BY id_berco, ano_inicio_operacao"""

# Change of the mean wait from 2021 to 2023 by port: own waits, and traffic moving between ports.
WAIT_CHANGE_DRIVERS_CHECK_SQL = f"""{_DATED},
w AS (SELECT cdtup, ano_inicio_operacao AS y, CAST(tempo_espera_atracacao AS DOUBLE) AS wait FROM dated
      WHERE cdtup IS NOT NULL AND tempo_espera_atracacao IS NOT NULL AND ano_inicio_operacao IN (2021, 2023)),
y AS (SELECT y, count(*) AS n, avg(wait) AS m FROM w GROUP BY y),
p AS (SELECT cdtup, y, count(*) AS n, avg(wait) AS m FROM w GROUP BY cdtup, y),
j AS (SELECT coalesce(a.cdtup, b.cdtup) AS cdtup, coalesce(a.n, 0) AS na, coalesce(b.n, 0) AS nb, a.m AS ma, b.m AS mb,
             coalesce(a.m, b.m) AS fa, coalesce(b.m, a.m) AS fb
      FROM (FROM p WHERE y = 2021) a FULL JOIN (FROM p WHERE y = 2023) b ON a.cdtup = b.cdtup)
SELECT cdtup, CAST(na AS BIGINT) AS calls_before, CAST(nb AS BIGINT) AS calls_after, ma AS wait_before, mb AS wait_after,
       (na / ya.n + nb / yb.n) / 2 * (fb - fa) AS within,
       (nb / yb.n - na / ya.n) * ((fa + fb) / 2 - (ya.m + yb.m) / 2) AS shift
FROM j LEFT JOIN y ya ON ya.y = 2021 LEFT JOIN y yb ON yb.y = 2023"""

# Monthly calls per port with change on the previous available year.
PORT_MONTHLY_CALLS_CHECK_SQL = f"""{_DATED},
g AS (SELECT cdtup, ano_inicio_operacao, mes_inicio_operacao, count(*) AS calls,
             CAST(sum(tempo_espera_atracacao) AS DOUBLE) / count(tempo_espera_atracacao) AS mean_wait,
             CAST(sum(tempo_atracado) AS DOUBLE) / count(tempo_atracado) AS mean_berthed,
             max(tempo_espera_atracacao) AS max_wait
      FROM dated WHERE cdtup IS NOT NULL GROUP BY ALL)
SELECT cdtup, CAST(ano_inicio_operacao AS INTEGER) AS ano_inicio_operacao,
       CAST(mes_inicio_operacao AS INTEGER) AS mes_inicio_operacao, CAST(calls AS BIGINT) AS calls,
       CAST(calls - lag(calls) OVER (PARTITION BY cdtup, mes_inicio_operacao ORDER BY ano_inicio_operacao) AS BIGINT) AS change,
       mean_wait, mean_berthed, max_wait
FROM g"""

# Each state's share of the country's monthly berthings.
STATE_SHARE_OF_COUNTRY_CHECK_SQL = f"""{_DATED},
g AS (SELECT NULLIF(upper(trim(sguf)), '') AS state, ano_inicio_operacao, mes_inicio_operacao, count(*) AS calls
      FROM dated GROUP BY ALL),
c AS (SELECT *, sum(calls) OVER (PARTITION BY ano_inicio_operacao, mes_inicio_operacao) AS country_calls FROM g)
SELECT state, CAST(ano_inicio_operacao AS INTEGER) AS ano_inicio_operacao,
       CAST(mes_inicio_operacao AS INTEGER) AS mes_inicio_operacao, CAST(calls AS BIGINT) AS calls,
       CAST(country_calls AS BIGINT) AS country_calls, CAST(calls AS DOUBLE) / country_calls AS share
FROM c WHERE state IS NOT NULL"""

# Arrivals per port by ISO weekday and hour.
WEEKDAY_HOUR_PROFILE_CHECK_SQL = f"""
WITH a AS (SELECT cdtup, {ts_sql('data_chegada')} AS arrival FROM port_calls)
SELECT cdtup, CAST(isodow(arrival) AS INTEGER) AS weekday, CAST(hour(arrival) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS arrivals
FROM a WHERE cdtup IS NOT NULL AND arrival IS NOT NULL GROUP BY ALL"""

# Year-to-date berthings for the three report scopes, every month of 2021-2023.
YTD_CALLS_CHECK_SQL = f"""{_DATED},
scoped AS (
    SELECT 'Ceará' AS localidade, ano_inicio_operacao, mes_inicio_operacao FROM dated WHERE sguf = 'CE'
    UNION ALL SELECT 'Nordeste', ano_inicio_operacao, mes_inicio_operacao FROM dated WHERE regiao_geografica = 'Nordeste'
    UNION ALL SELECT 'Brasil', ano_inicio_operacao, mes_inicio_operacao FROM dated),
g AS (SELECT localidade, ano_inicio_operacao AS y, mes_inicio_operacao AS m, count(*) AS n FROM scoped GROUP BY ALL),
grid AS (SELECT l.localidade, y.y, m.m FROM (VALUES ('Ceará'), ('Nordeste'), ('Brasil')) l(localidade),
         range(2021, 2024) y(y), range(1, 13) m(m)),
j AS (SELECT grid.localidade, grid.y, grid.m, coalesce(g.n, 0) AS calls FROM grid
      LEFT JOIN g ON g.localidade = grid.localidade AND g.y = grid.y AND g.m = grid.m)
SELECT localidade, CAST(y AS INTEGER) AS ano_inicio_operacao, CAST(m AS INTEGER) AS mes_inicio_operacao,
       CAST(calls AS BIGINT) AS calls,
       CAST(sum(calls) OVER (PARTITION BY localidade, y ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS calls_ytd
FROM j"""

# Berthings per state in each month of 2021-2023 and over the trailing twelve months.
ROLLING_12M_CALLS_CHECK_SQL = f"""{_DATED},
g AS (SELECT NULLIF(upper(trim(sguf)), '') AS state, ano_inicio_operacao * 12 + mes_inicio_operacao - 1 AS idx,
             count(*) AS n FROM dated GROUP BY ALL),
s AS (SELECT DISTINCT state FROM g WHERE state IS NOT NULL),
grid AS (SELECT s.state, i.idx FROM s, range(2021 * 12, 2023 * 12 + 12) i(idx))
SELECT grid.state, CAST(grid.idx // 12 AS INTEGER) AS ano_inicio_operacao, CAST(grid.idx % 12 + 1 AS INTEGER) AS mes_inicio_operacao,
       CAST(coalesce(sum(g.n) FILTER (WHERE g.idx = grid.idx), 0) AS BIGINT) AS calls,
       CAST(coalesce(sum(g.n), 0) AS BIGINT) AS calls_12m
FROM grid LEFT JOIN g ON g.state = grid.state AND g.idx BETWEEN grid.idx - 11 AND grid.idx
GROUP BY grid.state, grid.idx"""

# Berthings per state and year with one column per month.
CALLS_PIVOT_BY_MONTH_CHECK_SQL = f"""{_DATED},
k AS (SELECT NULLIF(upper(trim(sguf)), '') AS state, ano_inicio_operacao AS y, mes_inicio_operacao AS m FROM dated),
s AS (SELECT DISTINCT state FROM k WHERE state IS NOT NULL),
grid AS (SELECT s.state, y.y FROM s, range(2021, 2024) y(y))
SELECT grid.state, CAST(grid.y AS INTEGER) AS ano_inicio_operacao,
       {", ".join(f"CAST(count(k.m) FILTER (WHERE k.m = {m}) AS BIGINT) AS m{m:02d}" for m in range(1, 13))},
       CAST(count(k.m) AS BIGINT) AS total
FROM grid LEFT JOIN k ON k.state = grid.state AND k.y = grid.y
GROUP BY grid.state, grid.y"""

# Seasonal index of berthings per state and calendar month over 2021-2023.
SEASONAL_INDEX_CHECK_SQL = f"""{_DATED},
k AS (SELECT NULLIF(upper(trim(sguf)), '') AS state, mes_inicio_operacao AS m FROM dated
      WHERE ano_inicio_operacao BETWEEN 2021 AND 2023),
s AS (SELECT DISTINCT state FROM k WHERE state IS NOT NULL),
grid AS (SELECT s.state, m.m FROM s, range(1, 13) m(m)),
c AS (SELECT grid.state, grid.m, count(k.m) AS calls FROM grid LEFT JOIN k ON k.state = grid.state AND k.m = grid.m
      GROUP BY grid.state, grid.m)
SELECT state, CAST(m AS INTEGER) AS month, CAST(calls AS BIGINT) AS calls,
       (CAST(calls AS DOUBLE) / 3) / (CAST(sum(calls) OVER (PARTITION BY state) AS DOUBLE) / 36) AS "index"
FROM c"""

# Berthings whose wait exceeds their port-year mean by more than three deviations.
WAIT_OUTLIERS_CHECK_SQL = f"""{_DATED},
v AS (SELECT id_atracacao, source_year, cdtup, ano_inicio_operacao, tempo_espera_atracacao AS wait FROM dated
      WHERE cdtup IS NOT NULL AND tempo_espera_atracacao IS NOT NULL),
s AS (SELECT *, avg(CAST(wait AS DOUBLE)) OVER (PARTITION BY cdtup, ano_inicio_operacao) AS port_mean,
             stddev_pop(CAST(wait AS DOUBLE)) OVER (PARTITION BY cdtup, ano_inicio_operacao) AS port_sd FROM v)
SELECT id_atracacao, source_year, cdtup, CAST(ano_inicio_operacao AS INTEGER) AS ano_inicio_operacao, wait,
       port_mean, port_sd, (CAST(wait AS DOUBLE) - port_mean) / port_sd AS z
FROM s WHERE port_sd > 0 AND CAST(wait AS DOUBLE) > port_mean + 3 * port_sd"""


def _hours_sql(a: str, b: str) -> str:
    return f"date_diff('microsecond', {a}, {b}) / 3600000000.0"


# The six durations recomputed from the timestamps of every fact row.
DERIVED_DURATIONS_CHECK_SQL = f"""WITH {PORT_CALL_FACT_CTE}
SELECT id_atracacao, source_year,
       {_hours_sql('data_chegada', 'data_atracacao')} AS wait,
       {_hours_sql('data_atracacao', 'data_inicio_operacao')} AS wait_start,
       {_hours_sql('data_inicio_operacao', 'data_termino_operacao')} AS operation,
       {_hours_sql('data_termino_operacao', 'data_desatracacao')} AS wait_unberth,
       {_hours_sql('data_atracacao', 'data_desatracacao')} AS berthed,
       {_hours_sql('data_chegada', 'data_desatracacao')} AS stay,
       coalesce(CAST(tempo_espera_atracacao AS DOUBLE), {_hours_sql('data_chegada', 'data_atracacao')}) AS wait_filled
FROM atracacao_fato"""

# Stated durations against timestamp differences, tolerance 0.1 hours.
DURATION_CONSISTENCY_CHECK_SQL = f"""WITH {PORT_CALL_FACT_CTE},
m AS (
    SELECT id_atracacao, source_year, 'wait' AS measure, tempo_espera_atracacao AS stated,
           {_hours_sql('data_chegada', 'data_atracacao')} AS from_times FROM atracacao_fato
    UNION ALL
    SELECT id_atracacao, source_year, 'operation', tempo_operacao,
           {_hours_sql('data_inicio_operacao', 'data_termino_operacao')} FROM atracacao_fato
    UNION ALL
    SELECT id_atracacao, source_year, 'berthed', tempo_atracado,
           {_hours_sql('data_atracacao', 'data_desatracacao')} FROM atracacao_fato)
SELECT id_atracacao, source_year, measure, stated, from_times,
       abs(CAST(stated AS DOUBLE) - from_times) AS gap,
       abs(CAST(stated AS DOUBLE) - from_times) <= 0.1 AS consistent
FROM m WHERE stated IS NOT NULL AND from_times IS NOT NULL"""
