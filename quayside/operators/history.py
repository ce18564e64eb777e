"""Versions of a fact as one delivery after another revises it.

The history is a log that only grows.  Each delivery adds the rows of keys that are
new or changed, and notes keys whose earlier rows ended with it.  Unchanged keys
cost nothing.  A delivery's part is replaced as a whole, so loading the latest one
again, or after a stop, leaves the same history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.changes import changed_keys
from quayside.sources.lake import read_if_stored
from quayside.sources.workspace import checkpoint_root


class FactHistory:
    """The versions of one fact under ``path``; ``keys`` name what is versioned.

    Deliveries are numbered 1, 2, 3 and so on and are recorded in that order.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark, self.path, self.keys = spark, path, list(keys)

    def _log(self, part: str) -> DataFrame | None:
        return read_if_stored(self.spark, f"{self.path}/{part}")

    def record(self, fact: DataFrame, delivery: int) -> None:
        """Add the differences between the delivery before and ``fact``."""
        checkpoint_root(self.spark)
        before = fact.limit(0) if delivery == 1 else self.as_of(delivery - 1).select(*fact.columns)
        changes = changed_keys(before, fact, self.keys).select(*self.keys, "change").checkpoint()
        same_key = [fact[k].eqNullSafe(changes[k]) for k in self.keys]
        added = fact.join(changes.where("change <> 'deleted'"), same_key, "left_semi")
        # Ends go first: without its added rows a delivery isn't there yet.
        changes.where("change <> 'inserted'").drop("change").write.mode("overwrite").parquet(f"{self.path}/ended/delivery={delivery}")
        added.write.mode("overwrite").parquet(f"{self.path}/added/delivery={delivery}")

    def _ends(self) -> DataFrame:
        return self._log("ended").select(*[F.col(k).alias(f"_{k}") for k in self.keys], F.col("delivery").alias("_ended"))

    def _ended_later(self, added: DataFrame, ends: DataFrame):
        same = F.col("_ended") > F.col("delivery")
        for k in self.keys:
            same = same & added[k].eqNullSafe(ends[f"_{k}"])
        return same

    def as_of(self, delivery: int) -> DataFrame:
        """The fact exactly as ``delivery`` brought it."""
        added, ends = self._log("added").where(F.col("delivery") <= delivery), self._ends().where(F.col("_ended") <= delivery)
        return added.join(ends, self._ended_later(added, ends), "left_anti").drop("delivery")

    def versions(self) -> DataFrame:
        """Each key's versions: ``first_delivery``, ``last_delivery`` (NULL while valid) and ``fact_rows``."""
        added = self._log("added").groupBy(*self.keys, "delivery").agg(F.count(F.lit(1)).alias("fact_rows"))
        ends = self._ends()
        closed = added.join(ends, self._ended_later(added, ends), "left")
        return closed.groupBy(*self.keys, F.col("delivery").cast("int").alias("first_delivery")).agg(
            (F.min("_ended") - 1).cast("int").alias("last_delivery"), F.max("fact_rows").alias("fact_rows")
        )
