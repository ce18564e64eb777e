"""Exact order statistics and top-k ranking over grouped data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    quantiles: Mapping[str, tuple[int, int]],
) -> DataFrame:
    """Exact nearest-rank quantiles of ``value`` per ``by`` group.

    ``quantiles`` maps an output name to a fraction ``(num, den)``; the result
    is the smallest value ``v`` such that at least ``num/den * n`` values are
    at most ``v``.  Values are first counted per distinct value (a partial,
    map-side aggregation), so the ordered pass only sees one row per distinct
    value of a group rather than every row.
    """
    by = list(by)
    counted = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_k"))
    w = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = counted.select(
        *by,
        value,
        F.sum("_k").over(w).alias("_cum"),
        F.sum("_k").over(Window.partitionBy(*by)).alias("n"),
    )
    aggs = [
        F.min(F.when(F.col("_cum") * den >= F.col("n") * num, F.col(value))).alias(name)
        for name, (num, den) in quantiles.items()
    ]
    return cum.groupBy(*by).agg(F.first("n").cast("bigint").alias("n"), *aggs)


def top_k(df: DataFrame, by: Sequence[str], order: Sequence, k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each ``by`` group by ``order``, numbered from 1."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.select("*", F.row_number().over(w).alias(rank)).where(F.col(rank) <= k)
