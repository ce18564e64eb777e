"""Shared fixtures: a local Spark session and small input tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from quayside.schemas import ID_COLUMNS, table_columns


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="quayside-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("quayside-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", checkpoints)
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


def make_table(spark, table: str, rows: list[dict]):
    """An input table in its table form; unlisted columns are NULL."""
    cols = table_columns(table)
    ids = set(ID_COLUMNS[table])
    schema = ", ".join(
        f"`{c}` {'bigint' if c in ids else 'int' if c == 'source_year' else 'string'}" for c in cols
    )
    data = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(data, schema)


def write_tables(spark, folder: str, tables: dict[str, list[dict]]) -> str:
    """Write small input tables as Parquet under ``folder`` and return it."""
    for name, rows in tables.items():
        make_table(spark, name, rows).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
