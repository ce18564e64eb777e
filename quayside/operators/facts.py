"""Builders of the two fact tables.

``port_call_fact`` types every berthing row and adds its six durations;
``cargo_fact`` expands cargo movements by their container items and tags each
row with its berthing's port, state and operation month.  All joins are left
outer equi-joins inside one file year (``source_year``): a berthing and its
cargo are matched only within the file that holds them, and repeated keys on
either side multiply rows, exactly as the source files state them.

Both inputs of every join grow with the data, so no side is broadcast by
hand; Spark picks a shuffle join and adaptive execution may still switch to
a broadcast after measuring a side at run time.  Keys that may be NULL are
spread over many shuffle partitions (they can never match) so that a large
share of NULL keys does not land in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.parsing import (
    DECIMAL_TYPE,
    parse_code,
    parse_decimal,
    parse_duration,
    parse_timestamp,
)
from quayside.schemas import (
    CARGO_FACT_COLUMNS,
    CARGO_HEADERS,
    CARGO_MEASURES,
    CODE_COLUMNS,
    DURATION_COLUMNS,
    PORT_CALL_FACT_COLUMNS,
    PORT_CALL_HEADERS,
    TIMESTAMP_COLUMNS,
)

# Number of shuffle buckets over which rows with a NULL join key are spread.
NULL_KEY_SPREAD = 256

_TEXT_CALL_COLUMNS = [
    c
    for c in PORT_CALL_HEADERS
    if c not in ("id_atracacao", *TIMESTAMP_COLUMNS, *CODE_COLUMNS)
]


def typed_port_calls(calls: DataFrame) -> DataFrame:
    """Berthing rows with parsed timestamps, codes and operation year and month."""
    start = parse_timestamp("data_inicio_operacao")
    cols: list[Column] = [F.col("id_atracacao").cast("bigint").alias("id_atracacao")]
    cols += [F.col(c) for c in _TEXT_CALL_COLUMNS]
    cols += [parse_timestamp(c).alias(c) for c in TIMESTAMP_COLUMNS]
    cols += [F.year(start).alias("ano_inicio_operacao"), F.month(start).alias("mes_inicio_operacao")]
    cols += [parse_code(c).alias(c) for c in CODE_COLUMNS]
    cols += [F.col("source_year").cast("int").alias("source_year")]
    return calls.select(*cols)


def typed_call_times(times: DataFrame) -> DataFrame:
    """Duration rows keyed by ``(source_year, id_atracacao)`` with parsed hours."""
    return times.select(
        F.col("source_year").cast("int").alias("source_year"),
        F.col("id_atracacao").cast("bigint").alias("id_atracacao"),
        *[parse_duration(src).alias(dst) for dst, src in DURATION_COLUMNS.items()],
    )


def port_call_fact(calls: DataFrame, times: DataFrame) -> DataFrame:
    """One typed row per berthing row and matching duration row.

    A berthing without a duration row keeps NULL durations; repeats on either
    side multiply.  Text columns are copied unchanged.
    """
    fact = typed_port_calls(calls).join(
        typed_call_times(times), ["source_year", "id_atracacao"], "left"
    )
    return fact.select(*PORT_CALL_FACT_COLUMNS)


def _spread_key(key: Column, tiebreak: Column) -> Column:
    """A join-side salt: 0 for non-NULL keys, a stable bucket for NULL keys."""
    return F.when(key.isNull(), F.pmod(F.xxhash64(tiebreak), F.lit(NULL_KEY_SPREAD))).otherwise(
        F.lit(0)
    )


def typed_cargo(cargo: DataFrame) -> DataFrame:
    """Cargo rows with bigint ids and parsed measures; other text unchanged."""
    cols: list[Column] = []
    for c in CARGO_HEADERS:
        if c in ("id_carga", "id_atracacao"):
            cols.append(F.col(c).cast("bigint").alias(c))
        elif c in CARGO_MEASURES:
            cols.append(parse_decimal(c).alias(c))
        else:
            cols.append(F.col(c))
    cols.append(F.col("source_year").cast("int").alias("source_year"))
    return cargo.select(*cols)


def with_container_items(cargo: DataFrame, items: DataFrame) -> DataFrame:
    """Expand typed cargo rows by their container items (left join).

    A movement with items gives one row per item: its commodity code becomes
    the item's code, even a NULL one, and its net weight the item's weight.
    A movement without items stays one row whose net weight is the gross
    weight.  Gross weight, TEU and quantity repeat on every item row.
    """
    matched = items.select(
        F.col("source_year").cast("int").alias("source_year"),
        F.col("id_carga").cast("bigint").alias("id_carga"),
        F.lit(True).alias("_item_matched"),
        F.col("cd_mercadoria_conteinerizada").alias("_item_code"),
        parse_decimal("vl_peso_carga_conteinerizada").alias("_item_weight"),
    ).where(F.col("id_carga").isNotNull())
    joined = cargo.join(matched, ["source_year", "id_carga"], "left")
    hit = F.coalesce(F.col("_item_matched"), F.lit(False))
    return joined.select(
        *[c for c in cargo.columns if c != "cd_mercadoria"],
        F.when(hit, F.col("_item_code")).otherwise(F.col("cd_mercadoria")).alias("cd_mercadoria"),
        F.when(hit, F.col("_item_weight"))
        .otherwise(F.col("vl_peso_carga_bruta"))
        .cast(DECIMAL_TYPE)
        .alias("peso_liquido"),
        hit.alias("item_matched"),
    )


def call_tags(calls: DataFrame) -> DataFrame:
    """The berthing columns carried onto cargo rows, keyed by year and call id."""
    start = parse_timestamp("data_inicio_operacao")
    return calls.select(
        F.col("source_year").cast("int").alias("_call_year"),
        F.col("id_atracacao").cast("bigint").alias("_call_id"),
        F.year(start).alias("ano_inicio_operacao"),
        F.month(start).alias("mes_inicio_operacao"),
        F.col("porto_atracacao"),
        F.col("sguf"),
        F.col("regiao_geografica").alias("_call_region"),
        F.lit(0).alias("_call_spread"),
        F.lit(True).alias("_call_matched"),
    )


def with_call_tags(cargo: DataFrame, calls: DataFrame, key: str = "id_atracacao") -> DataFrame:
    """Left-join cargo rows to berthing rows of the same file year.

    ``key`` is the cargo column compared with the berthing id: the cargo's own
    ``id_atracacao`` (the correct pairing) or ``id_carga`` (the legacy
    pairing, kept for comparison).  Rows whose key is NULL never match and are
    spread across shuffle partitions.
    """
    left = cargo.withColumn("_spread", _spread_key(F.col(key), F.col("id_carga")))
    right = call_tags(calls)
    cond = (
        (left["source_year"] == right["_call_year"])
        & (left[key] == right["_call_id"])
        & (left["_spread"] == right["_call_spread"])
    )
    joined = left.join(right, cond, "left").drop("_call_year", "_call_id", "_call_spread", "_spread")
    return joined.withColumn("call_matched", F.coalesce(F.col("_call_matched"), F.lit(False))).drop(
        "_call_matched"
    )


def cargo_fact_rows(
    cargo: DataFrame, items: DataFrame, calls: DataFrame, key: str = "id_atracacao"
) -> DataFrame:
    """Cargo fact with helper columns ``item_matched``, ``call_matched`` and ``_call_region``."""
    expanded = with_container_items(typed_cargo(cargo), items)
    return with_call_tags(expanded, calls, key)


def cargo_fact(
    cargo: DataFrame, items: DataFrame, calls: DataFrame, key: str = "id_atracacao"
) -> DataFrame:
    """The cargo fact: movements expanded by items and tagged with their berthing."""
    return cargo_fact_rows(cargo, items, calls, key).select(*CARGO_FACT_COLUMNS)


def containerised(cargo_rows: DataFrame) -> DataFrame:
    """Rows of movements that matched at least one container item."""
    return cargo_rows.where(F.col("item_matched"))
