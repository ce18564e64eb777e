"""Fact-building queries: the port-call fact and the cargo fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import facts
from quayside.schemas import CARGO_FACT, CARGO_FACT_COLUMNS, PORT_CALL_FACT, PORT_CALL_FACT_COLUMNS
from quayside.sources.lake import read_lake, write_lake
from quayside.sources.tables import read_table
from quayside.sources.workspace import run_folder


def port_call_fact_from(spark: SparkSession, root: str) -> DataFrame:
    """The port-call fact over every file year under ``root`` (lazy, not stored)."""
    return facts.port_call_fact(read_table(spark, root, "port_calls"), read_table(spark, root, "call_times"))


def cargo_fact_from(spark: SparkSession, root: str, key: str = "id_atracacao") -> DataFrame:
    """The cargo fact over every file year under ``root`` (lazy, not stored)."""
    return facts.cargo_fact(
        read_table(spark, root, "cargo"),
        read_table(spark, root, "container_items"),
        read_table(spark, root, "port_calls"),
        key,
    )


def cargo_rows_from(spark: SparkSession, root: str) -> DataFrame:
    """Cargo fact rows with the helper columns ``item_matched`` and ``_call_region``."""
    return facts.cargo_fact_rows(
        read_table(spark, root, "cargo"),
        read_table(spark, root, "container_items"),
        read_table(spark, root, "port_calls"),
    )


def build_port_call_fact(spark: SparkSession, root: str) -> DataFrame:
    """Build the port-call fact for every file year and store it in the lake.

    The fact is written as Parquet partitioned by ``source_year`` under a
    fresh run folder and returned as read back from there.
    """
    path = f"{run_folder(spark, 'port-call-fact')}/{PORT_CALL_FACT}"
    write_lake(port_call_fact_from(spark, root), path)
    return read_lake(spark, path, PORT_CALL_FACT_COLUMNS)


def build_cargo_fact(spark: SparkSession, root: str) -> DataFrame:
    """Build the cargo fact (berthing matched by the cargo's berthing id) and store it."""
    path = f"{run_folder(spark, 'cargo-fact')}/{CARGO_FACT}"
    write_lake(cargo_fact_from(spark, root), path)
    return read_lake(spark, path, CARGO_FACT_COLUMNS)


def cargo_fact_legacy_key(spark: SparkSession, root: str) -> DataFrame:
    """The cargo fact with the original pairing: movement id against berthing id.

    Kept to compare with the corrected fact; only the four berthing columns
    differ.
    """
    return cargo_fact_from(spark, root, key="id_carga")


def containerised_cargo(spark: SparkSession, root: str) -> DataFrame:
    """Cargo-fact rows of movements that matched at least one container item."""
    return facts.containerised(cargo_rows_from(spark, root)).select(*CARGO_FACT_COLUMNS)
