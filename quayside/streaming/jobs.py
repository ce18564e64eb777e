"""Streaming ingestion of berthing and cargo rows.

Sources are folders of Parquet files into which new files land.  Each job
keeps its progress in a checkpoint folder, so a stopped job resumes where it
left off.  Rows seen before are recognised by a content key held in streaming
state on the executors' disks, so a batch costs the same however much history
there is, and the file sink's log keeps a replayed batch from adding rows twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.geography import state_key
from quayside.functions.parsing import parse_duration, parse_timestamp
from quayside.operators import facts
from quayside.schemas import ID_COLUMNS, PORT_CALL_FACT, PORT_CALL_FACT_COLUMNS, table_columns
from quayside.sources.lake import read_if_stored, replace_years

#: Most files that one micro-batch takes.
FILES_PER_BATCH = 1000
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB and store only its changes."""
    before = {k: spark.conf.get(k, None) for k in STATE_ON_DISK}
    for k, v in STATE_ON_DISK.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def input_schema(table: str) -> T.StructType:
    """The table form of an input table: ids bigint, file year int, text."""
    ids = set(ID_COLUMNS[table])
    return T.StructType(
        [
            T.StructField(c, T.LongType() if c in ids else T.IntegerType() if c == "source_year" else T.StringType())
            for c in table_columns(table)
        ]
    )


def row_key(columns: list[str]) -> Column:
    """A content key of a row: equal rows (NULLs equal) give equal keys."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)


def _stream(spark: SparkSession, source: str, table: str, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.schema(input_schema(table))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )


def dedupe_stream(
    spark: SparkSession, source: str, table: str, out: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream ``table`` rows from ``source`` into ``out``, each distinct row once.

    Runs until the files present now are processed, then returns the stored
    rows with the table's columns.
    """
    cols = table_columns(table)
    rows = _stream(spark, source, table, files_per_batch).withColumn("_key", F.unhex(row_key(cols)))
    with _state_on_disk(spark):
        q = (
            rows.dropDuplicates(["_key"])
            .drop("_key")
            .writeStream.format("parquet")
            .partitionBy("source_year")
            .option("path", out)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
    return spark.read.schema(input_schema(table)).parquet(out).select(*cols)


def _content_by_year(*tables: DataFrame) -> dict[int, tuple[int, str]]:
    """Row count and an order-free digest of all rows of each file year."""
    hashes = [t.select("source_year", F.xxhash64(row_key(t.columns)).cast("decimal(38,0)").alias("h")) for t in tables]
    rows = reduce(DataFrame.unionByName, hashes).groupBy("source_year").agg(F.count("h"), F.sum("h").cast("string"))
    return {year: (n, digest) for year, n, digest in rows.collect()}


def ingest_calls_stream(
    spark: SparkSession,
    source: str,
    times: DataFrame,
    out: str,
    checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream berthing rows into the port-call fact, dropping exact repeats.

    Micro-batches only store their new distinct berthing rows.  When the
    waiting files are used up, the fact is rebuilt for the file years whose
    berthings or durations have changed since the last run, so durations may
    arrive before or after their calls.  Returns the stored fact.
    """
    fact_path, built_path = f"{out}/{PORT_CALL_FACT}", f"{out}/_built_years"
    calls = dedupe_stream(spark, source, "port_calls", f"{out}/_raw_calls", checkpoint, files_per_batch)
    durations = times.select(*table_columns("call_times")).distinct()
    built = read_if_stored(spark, built_path)
    built = {r["source_year"]: (r["n"], r["digest"]) for r in built.collect()} if built else {}
    now = _content_by_year(calls, durations)
    changed = [year for year, content in now.items() if built.get(year) != content]
    if changed:
        inputs = (t.where(F.col("source_year").isin(changed)) for t in (calls, durations))
        replace_years(facts.port_call_fact(*inputs), fact_path, changed)
        # Logged last: a run stopped before this rebuilds the same years again.
        rows = [(year, *content) for year, content in now.items()]
        spark.createDataFrame(rows, "source_year int, n long, digest string").write.mode("overwrite").parquet(built_path)
    return spark.read.parquet(fact_path).select(*PORT_CALL_FACT_COLUMNS)


def monthly_calls_stream(
    spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Running berthings per state and operation month, late rows included.

    A stateful streaming aggregation without a watermark: its state holds one
    count per state and month (small and bounded), so no row is ever dropped
    for lateness.  Each batch rewrites the full, small result table.
    """
    calls = _stream(spark, source, "port_calls", files_per_batch)
    start = parse_timestamp("data_inicio_operacao")
    counts = (
        calls.select(state_key("sguf").alias("state"), start.alias("start"))
        .where(F.col("state").isNotNull() & F.col("start").isNotNull())
        .groupBy("state", F.year("start").alias("year"), F.month("start").alias("month"))
        .agg(F.count(F.lit(1)).alias("calls"))
    )

    def write(batch: DataFrame, _: int) -> None:
        batch.select(
            "state", F.col("year").cast("int"), F.col("month").cast("int"), F.col("calls").cast("bigint")
        ).write.mode("overwrite").parquet(out)

    q = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(out)


def wait_alerts_stream(
    spark: SparkSession,
    source: str,
    times: DataFrame,
    out: str,
    checkpoint: str,
    threshold_hours: float = 72.0,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Alerts for berthings whose wait to berth exceeds ``threshold_hours``.

    The berthing stream is joined to the duration table; alerts are
    de-duplicated in streaming state (alerts are few) and written by the file
    sink, whose commit log makes each batch's output exactly-once.
    """
    calls = _stream(spark, source, "port_calls", files_per_batch).select("source_year", "id_atracacao", "cdtup")
    waits = times.select(
        "source_year", "id_atracacao", parse_duration("t_espera_atracacao").alias("wait")
    ).where(F.col("wait") > F.lit(threshold_hours))
    alerts = calls.join(waits, ["source_year", "id_atracacao"]).select(
        "source_year", "id_atracacao", "cdtup", "wait"
    ).dropDuplicates(["source_year", "id_atracacao", "cdtup", "wait"])
    q = (
        alerts.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(out).select("source_year", "id_atracacao", "cdtup", "wait")
