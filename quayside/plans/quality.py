"""Data-quality reports over the raw input tables.

They count what the fact builders silently turn into NULL or multiply:
missing and unparseable cells, repeated keys, orphan rows, rows filed in
another year's file, spelling variants and invalid vessel numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.geography import canonical_spelling
from quayside.functions.imo import imo_status
from quayside.functions.parsing import (
    OUTLIER_TOKEN,
    ZERO_TOKEN,
    parse_code,
    parse_decimal,
    parse_duration,
    parse_timestamp,
)
from quayside.plans.fact_sql import ts_sql
from quayside.schemas import CODE_COLUMNS, INPUT_TABLES, TIMESTAMP_COLUMNS, table_columns
from quayside.sources.lake import write_lake
from quayside.sources.tables import read_table
from quayside.sources.workspace import run_folder

# Parsed columns of each input table and the parser that reads them.
PARSED_COLUMNS = {
    "port_calls": {
        **{c: parse_timestamp for c in TIMESTAMP_COLUMNS},
        **{c: parse_code for c in CODE_COLUMNS},
    },
    "call_times": {
        c: parse_duration
        for c in (
            "t_espera_atracacao",
            "t_espera_inicio_op",
            "t_operacao",
            "t_espera_desatracacao",
            "t_atracado",
            "t_estadia",
        )
    },
    "cargo": {c: parse_decimal for c in ("teu", "qt_carga", "vl_peso_carga_bruta")},
    "container_items": {"vl_peso_carga_conteinerizada": parse_decimal},
}

# Key column checked for repeats in each table.
REPEAT_KEYS = {"port_calls": "id_atracacao", "call_times": "id_atracacao", "cargo": "id_carga"}

# Child table, its key, and the parent table holding that key.
PARENTS = {
    "call_times": ("id_atracacao", "port_calls"),
    "cargo": ("id_atracacao", "port_calls"),
    "container_items": ("id_carga", "cargo"),
}

CHECK_YEARS = (2021, 2022, 2023)


def _unparseable(c: str, parser) -> Column:
    failed = F.col(c).isNotNull() & parser(c).isNull()
    if parser is parse_duration:
        failed = failed & ~F.col(c).isin(OUTLIER_TOKEN, ZERO_TOKEN)
    return F.count_if(failed)


def _table_checks(df: DataFrame, table: str) -> DataFrame:
    """One pass over a table: row, NULL and unparseable counts per file year."""
    cols = table_columns(table)
    specs: list[tuple[str, str | None, Column]] = [("rows", None, F.count(F.lit(1)))]
    specs += [("null", c, F.count_if(F.col(c).isNull())) for c in cols]
    specs += [("unparseable", c, _unparseable(c, p)) for c, p in PARSED_COLUMNS[table].items()]
    agg = df.groupBy("source_year").agg(*[e.alias(f"_m{i}") for i, (_, _, e) in enumerate(specs)])
    long = F.array(
        *[
            F.struct(F.lit(chk).alias("check"), F.lit(col).cast("string").alias("column_name"), F.col(f"_m{i}").cast("bigint").alias("n"))
            for i, (chk, col, _) in enumerate(specs)
        ]
    )
    return agg.select(F.lit(table).alias("table_name"), "source_year", F.inline(long))


def _repeated_keys(df: DataFrame, table: str) -> DataFrame:
    key = REPEAT_KEYS[table]
    return (
        df.where(F.col(key).isNotNull())
        .groupBy("source_year", key)
        .agg(F.count(F.lit(1)).alias("k"))
        .where(F.col("k") > 1)
        .groupBy("source_year")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
        .select(F.lit(table).alias("table_name"), "source_year", F.lit("repeated_key").alias("check"), F.lit(None).cast("string").alias("column_name"), "n")
    )


def _orphan_counts(spark: SparkSession, root: str, table: str) -> DataFrame:
    key, parent = PARENTS[table]
    child = read_table(spark, root, table).where(F.col(key).isNotNull()).select("source_year", key)
    parents = read_table(spark, root, parent).select("source_year", key).distinct()
    orphans = child.join(parents, ["source_year", key], "left_anti")
    return orphans.groupBy("source_year").agg(F.count(F.lit(1)).cast("bigint").alias("n")).select(
        F.lit(table).alias("table_name"), "source_year", F.lit("orphan").alias("check"), F.lit(None).cast("string").alias("column_name"), "n"
    )


def _expected_checks(spark: SparkSession) -> DataFrame:
    """Every (table, year, check, column) the report must contain."""
    keys = []
    for t in INPUT_TABLES:
        pairs = [("rows", None)] + [("null", c) for c in table_columns(t)]
        pairs += [("unparseable", c) for c in PARSED_COLUMNS[t]]
        if t in REPEAT_KEYS:
            pairs.append(("repeated_key", None))
        if t in PARENTS:
            pairs.append(("orphan", None))
        keys += [(t, y, chk, col) for y in CHECK_YEARS for chk, col in pairs]
    return spark.createDataFrame(keys, "table_name string, source_year int, check string, column_name string")


def input_checks(spark: SparkSession, root: str) -> DataFrame:
    """Missing, unparseable, repeated and orphan counts per input table and file year.

    Each table is scanned once for all of its column counts; repeats and
    orphans are aggregates and anti joins.  Table-years without rows report 0.
    """
    parts = []
    for t in INPUT_TABLES:
        df = read_table(spark, root, t)
        parts.append(_table_checks(df, t))
        if t in REPEAT_KEYS:
            parts.append(_repeated_keys(df, t))
        if t in PARENTS:
            parts.append(_orphan_counts(spark, root, t))
    measured = parts[0]
    for p in parts[1:]:
        measured = measured.unionByName(p)
    keys = ["table_name", "source_year", "check", "column_name"]
    expected = _expected_checks(spark)
    cond = [expected[k].eqNullSafe(measured[k]) for k in keys]
    return expected.join(measured, cond, "left").select(
        *[expected[k] for k in keys], F.coalesce(measured["n"], F.lit(0)).cast("bigint").alias("n")
    )


def duplicate_calls(spark: SparkSession, root: str) -> DataFrame:
    """Berthing ids filed more than once in a year: exact copies or conflicting versions.

    Ids are counted first; only rows of repeated ones are compared in full.
    """
    calls = read_table(spark, root, "port_calls")
    keys = ["source_year", "id_atracacao"]
    filed = calls.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    repeated = filed.where("copies > 1")
    versions = calls.join(repeated.select(*keys), keys, "left_semi").distinct().groupBy(*keys)
    years = filed.groupBy("id_atracacao").agg((F.count(F.lit(1)) - 1).alias("other_years"))
    return repeated.join(versions.agg(F.count(F.lit(1)).alias("versions")), keys).join(years, "id_atracacao").select(
        *keys,
        "copies",
        "versions",
        F.when(F.col("versions") == 1, "exact").otherwise("conflicting").alias("kind"),
        "other_years",
    )


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    """Keys of child rows without a parent row in the same file year."""
    parts = []
    for table, (key, parent) in PARENTS.items():
        child = (
            read_table(spark, root, table)
            .where(F.col(key).isNotNull())
            .groupBy("source_year", F.col(key).alias("key_value"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        )
        parent_key = "id_carga" if parent == "cargo" else "id_atracacao"
        pk = read_table(spark, root, parent).select("source_year", F.col(parent_key).alias("key_value"))
        orphans = child.join(pk.distinct(), ["source_year", "key_value"], "left_anti")
        anywhere = pk.select("key_value").distinct().select("key_value", F.lit(True).alias("present_elsewhere"))
        flagged = orphans.join(anywhere, "key_value", "left")
        parts.append(
            flagged.select(
                F.lit(table).alias("table_name"),
                "source_year",
                "key_value",
                "rows",
                F.coalesce(F.col("present_elsewhere"), F.lit(False)).alias("present_elsewhere"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _failures(calls: DataFrame) -> Column:
    checked = {c: parse_timestamp for c in TIMESTAMP_COLUMNS} | {c: parse_code for c in CODE_COLUMNS}
    names = [F.when(F.col(c).isNotNull() & p(c).isNull(), F.lit(c)) for c, p in sorted(checked.items())]
    return F.array_compact(F.array(*names))


def split_bad_calls(calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantined)`` berthing rows; quarantined rows carry ``reasons``."""
    tagged = calls.select("*", _failures(calls).alias("reasons"))
    bad = F.size("reasons") > 0
    clean = tagged.where(~bad).drop("reasons")
    quarantined = tagged.where(bad)
    return clean, quarantined


def quarantine_bad_calls(spark: SparkSession, root: str) -> DataFrame:
    """Split berthing rows into clean and quarantined tables; return the quarantined.

    A row is quarantined when a timestamp or code cell is present but does not
    parse; ``reasons`` lists the failing columns, sorted.  Both tables are
    written, partitioned by file year, under a fresh run folder.
    """
    folder = run_folder(spark, "quarantine")
    clean, quarantined = split_bad_calls(read_table(spark, root, "port_calls"))
    write_lake(clean, f"{folder}/clean_calls")
    write_lake(quarantined, f"{folder}/quarantined_calls")
    stored = spark.read.schema(quarantined.schema).parquet(f"{folder}/quarantined_calls")
    return stored.select("id_atracacao", "source_year", "reasons")


def file_year_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose berthing or operation date lies in another year than their file."""
    calls = read_table(spark, root, "port_calls")
    dates = F.array(
        *[
            F.struct(F.lit(c).alias("date_column"), F.year(parse_timestamp(c)).alias("date_year"))
            for c in ("data_atracacao", "data_inicio_operacao")
        ]
    )
    long = calls.select("source_year", F.inline(dates))
    return (
        long.where(F.col("date_year").isNotNull() & (F.col("date_year") != F.col("source_year")))
        .groupBy("source_year", "date_column", "date_year")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .select("source_year", "date_column", F.col("date_year").cast("int"), "rows")
    )


def geography_variants(spark: SparkSession, root: str) -> DataFrame:
    """Raw spellings of state codes, state names and regions with a canonical form.

    Values are counted first; the Unicode normalisation runs only on the
    distinct spellings.
    """
    calls = read_table(spark, root, "port_calls")
    cols = ("sguf", "uf", "regiao_geografica")
    long = calls.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in cols]))
    )
    counts = long.where(F.col("raw_value").isNotNull()).groupBy("column_name", "raw_value").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )
    canon = counts.select("*", canonical_spelling("raw_value").alias("canonical"))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("column_name", "canonical"))
    return canon.select("column_name", "raw_value", "canonical", "rows", spellings.cast("bigint").alias("spellings"))


def imo_validation(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct IMO text with its check-digit status and number of berthings."""
    calls = read_table(spark, root, "port_calls").where(F.col("numero_imo").isNotNull())
    g = calls.groupBy("numero_imo").agg(F.count(F.lit(1)).cast("bigint").alias("calls"))
    return g.select("numero_imo", imo_status("numero_imo").alias("status"), "calls")


# --- Checks in portable SQL (DuckDB dialect) over the input tables ---------

# IMO check-digit status and berthings per number.
IMO_VALIDATION_CHECK_SQL = """
SELECT numero_imo,
       CASE WHEN NOT regexp_full_match(numero_imo, '[1-9][0-9]{6}') THEN 'malformed'
            WHEN (7 * CAST(substr(numero_imo, 1, 1) AS INTEGER) + 6 * CAST(substr(numero_imo, 2, 1) AS INTEGER)
                  + 5 * CAST(substr(numero_imo, 3, 1) AS INTEGER) + 4 * CAST(substr(numero_imo, 4, 1) AS INTEGER)
                  + 3 * CAST(substr(numero_imo, 5, 1) AS INTEGER) + 2 * CAST(substr(numero_imo, 6, 1) AS INTEGER)) % 10
                 = CAST(substr(numero_imo, 7, 1) AS INTEGER) THEN 'valid'
            ELSE 'bad_check_digit' END AS status,
       CAST(count(*) AS BIGINT) AS calls
FROM port_calls WHERE numero_imo IS NOT NULL GROUP BY numero_imo"""

# Berthings dated in another year than their file.
FILE_YEAR_MISMATCH_CHECK_SQL = f"""
WITH d AS (
    SELECT source_year, 'data_atracacao' AS date_column, year({ts_sql('data_atracacao')}) AS date_year FROM port_calls
    UNION ALL
    SELECT source_year, 'data_inicio_operacao', year({ts_sql('data_inicio_operacao')}) FROM port_calls)
SELECT source_year, date_column, CAST(date_year AS INTEGER) AS date_year, CAST(count(*) AS BIGINT) AS rows
FROM d WHERE date_year IS NOT NULL AND date_year <> source_year GROUP BY ALL"""

# Berthing ids filed more than once in a year.
DUPLICATE_CALLS_CHECK_SQL = """
WITH g AS (SELECT source_year, id_atracacao, count(*) AS copies, count(DISTINCT c) AS versions
           FROM port_calls c GROUP BY source_year, id_atracacao HAVING count(*) > 1),
y AS (SELECT id_atracacao, count(DISTINCT source_year) AS years FROM port_calls GROUP BY id_atracacao)
SELECT g.source_year, g.id_atracacao, CAST(copies AS BIGINT) AS copies, CAST(versions AS BIGINT) AS versions,
       CASE WHEN versions = 1 THEN 'exact' ELSE 'conflicting' END AS kind, CAST(years - 1 AS BIGINT) AS other_years
FROM g JOIN y ON g.id_atracacao = y.id_atracacao"""

# Child keys without a parent in the same file year.
ORPHAN_ROWS_CHECK_SQL = """
WITH child AS (
    SELECT 'call_times' AS table_name, source_year, id_atracacao AS key_value FROM call_times
    UNION ALL SELECT 'cargo', source_year, id_atracacao FROM cargo
    UNION ALL SELECT 'container_items', source_year, id_carga FROM container_items),
parent AS (
    SELECT 'call_times' AS table_name, source_year, id_atracacao AS key_value FROM port_calls
    UNION ALL SELECT 'cargo', source_year, id_atracacao FROM port_calls
    UNION ALL SELECT 'container_items', source_year, id_carga FROM cargo),
g AS (SELECT table_name, source_year, key_value, count(*) AS rows FROM child WHERE key_value IS NOT NULL GROUP BY ALL)
SELECT g.table_name, g.source_year, g.key_value, CAST(g.rows AS BIGINT) AS rows,
       EXISTS (SELECT 1 FROM parent p WHERE p.table_name = g.table_name AND p.key_value = g.key_value) AS present_elsewhere
FROM g
WHERE NOT EXISTS (SELECT 1 FROM parent p WHERE p.table_name = g.table_name AND p.source_year = g.source_year
                  AND p.key_value = g.key_value)"""
