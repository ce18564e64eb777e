"""The data lake: facts stored as Parquet partitioned by file year.

Partitioning by ``source_year`` lets a refresh replace exactly the years it
rebuilt (dynamic partition overwrite) and lets readers prune whole years.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

PARTITION_COLUMN = "source_year"
# A task that writes up to this many file years keeps a file open for each, instead of
# sorting all its rows by year, which takes memory in proportion to them.
_OPEN_FILES = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """The session with other settings for a while."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def write_lake(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet partitioned by ``source_year``.

    Rows are not reshuffled by year: with only a few years, a shuffle on the
    partition column would send a whole year to one task.  Each write task
    instead writes one file per year it holds.
    """
    with settings(df.sparkSession, _OPEN_FILES):
        df.write.mode(mode).partitionBy(PARTITION_COLUMN).parquet(path)


def replace_years(df: DataFrame, path: str, years: Sequence[int]) -> None:
    """Replace the partitions of ``years`` with the rows of ``df``; other years stay.

    A year without new rows is overwritten with an empty partition, so that no
    old row of it survives.
    """
    seen = Observation()
    with settings(df.sparkSession, _OPEN_FILES):
        (
            df.observe(seen, F.collect_set(PARTITION_COLUMN).alias("years"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PARTITION_COLUMN)
            .parquet(path)
        )
    nothing = df.drop(PARTITION_COLUMN).limit(0)
    for year in set(years) - set(seen.get["years"] or ()):
        nothing.write.mode("overwrite").parquet(f"{path}/{PARTITION_COLUMN}={year}")


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None where nothing has been stored yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_lake(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a stored fact; ``columns`` restores the fact's column order."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df
