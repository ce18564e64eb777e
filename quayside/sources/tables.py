"""Reading the input tables from a folder of Parquet tables.

``root`` is a folder holding one Parquet table (a file or a folder of files)
per input, named ``<table>.parquet``.  Reads are lazy: Spark prunes columns
and pushes filters into the Parquet scan when the plan is executed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))
