"""Compacted lakes keep every row, and stopped runs are finished."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F
from quayside.sources.lake import replace_years, write_lake

TARGET = 40_000


@pytest.fixture
def table(spark, tmp_path):
    """2021 is large, 2022 small, 2023 one small file; rows repeat and cells are missing."""
    path = str(tmp_path / "fact")
    for load in range(12):
        rows = spark.range(0, 3000, 1, 1).select(
            F.when(F.col("id") % 7 > 0, F.col("id") % 500).alias("key"),
            F.sha2((F.col("id") % 2900 + load).cast("string"), 256).alias("text"),
            F.when(F.col("id") % 100 == 0, 2022).otherwise(2021).alias("source_year"),
        )
        write_lake(rows, path, "append")
    write_lake(spark.createDataFrame([(1, "a", 2023)] * 2, "key long, text string, source_year int").coalesce(1), path, "append")
    return path


def stored_rows(spark, path):
    return spark.read.parquet(path).groupBy("key", "text", "source_year").count().toPandas().sort_values(
        ["source_year", "text", "key"], ignore_index=True
    )


def data_files(path):
    return {f: os.path.getmtime(f) for f in glob.glob(f"{path}/source_year=*/*.parquet")}


def check_tidy(path):
    for year in (2021, 2022, 2023):
        sizes = [os.path.getsize(f) for f in data_files(path) if f"={year}/" in f]
        assert sum(s < TARGET / 2 for s in sizes) <= 1 and max(sizes) <= 2 * TARGET


def test_rows_are_not_sorted_to_be_stored_by_year(spark, tmp_path):
    rows = spark.range(100).selectExpr("id", "CAST(2021 + id % 3 AS int) AS source_year").coalesce(1)
    plans = spark._jsparkSession.sharedState().statusStore()
    for store in (write_lake, lambda df, path: replace_years(df, path, [2021, 2022, 2023])):
        before = plans.executionsCount()
        store(rows, str(tmp_path / "fact"))
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        written = [plans.executionsList().apply(n).physicalPlanDescription() for n in range(before, plans.executionsCount())]
        assert written and not any("Sort" in plan for plan in written)
        assert spark.read.parquet(str(tmp_path / "fact")).count() == 100
