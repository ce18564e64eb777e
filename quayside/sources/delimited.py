"""Unpacked ``;``-separated yearly files as input tables.

Files of one type may order their columns differently and hold extra ones, so
every file is read by its own header, all of them in one scan.  Only headers have
quotes; data cells are taken exactly as they stand, quotes and spaces included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.schemas import FILE_TYPES
from quayside.sources.archives import tables_from_lines
from quayside.sources.workspace import checkpoint_root


def read_delimited(spark: SparkSession, path: str | list[str], table: str, source_year: int | None = None) -> DataFrame:
    """The files at ``path`` (globs allowed) as the input table ``table``.

    Columns are bound by header name in any order and letter case; a missing one
    is an error.  Cells stay text (empty: NULL), except for the ids.  The file
    year is ``source_year`` or the first four digits of each file's name.
    """
    file_type, headers = FILE_TYPES[table]
    # Lines end with a line feed only; a cell may hold any other character.
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.regexp_replace("value", "\r$", "").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        (F.col("_metadata.file_block_start") == 0).alias("begins"),
    )
    # The first line of the part that begins a file; one row per file.
    numbered = lines.select("*", F.monotonically_increasing_id().alias("place")).where("begins")
    checkpoint_root(spark)
    first = numbered.groupBy("file").agg(F.min_by("line", "place").alias("header")).checkpoint()
    for layout in first.select(F.regexp_replace("header", "^\ufeff", "").alias("header")).distinct().collect():
        names = {name.strip('"').strip().lower() for name in layout.header.split(";")}
        missing = [h for h in headers.values() if h.lower() not in names]
        if missing:
            raise ValueError(f"{file_type} file lacks {', '.join(missing)}")
    year = F.lit(source_year) if source_year else F.regexp_extract("file", r"(\d{4})[^/]*$", 1).try_cast("int")
    rows = lines.join(first, "file").where("line <> '' AND NOT (begins AND line = header)")
    typed = rows.select(
        year.alias("source_year"),
        F.lit(file_type).alias("file_type"),
        F.regexp_replace("header", "^\ufeff", "").alias("header"),
        "line",
    )
    return tables_from_lines(typed, [table])[table]


def read_year_files(spark: SparkSession, folder: str, file_type: str = "Atracacao") -> DataFrame:
    """Every ``<year><file type>.txt`` in the subfolders of ``folder`` as one input table."""
    table = next(t for t, (kind, _) in FILE_TYPES.items() if kind == file_type)
    return read_delimited(spark, f"{folder}/*/[0-9][0-9][0-9][0-9]{file_type}.txt", table)
