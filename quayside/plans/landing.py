"""Queries over the landing area: archives and saved download pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.schemas import FILE_TYPES
from quayside.sources import archives as arc
from quayside.sources.links import ZIP_LINK_PATTERN, extract_links
from quayside.sources.tables import read_table


def scan_archives(spark: SparkSession, root: str) -> DataFrame:
    """Every data line of every landed archive member, cells bound to header names."""
    return arc.scan_archive_rows(read_table(spark, root, "landed_archives"))


def archive_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Each archive member with its uncompressed size and number of data lines."""
    members = arc.archive_members(read_table(spark, root, "landed_archives"))
    return members.select("archive_id", "path", "source_year", "member", "bytes", "data_lines")


# Original header names each file type requires.
REQUIRED_HEADERS = {file_type: list(headers.values()) for file_type, headers in FILE_TYPES.values()}


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Each member's header against the columns its file type requires."""
    members = arc.archive_members(read_table(spark, root, "landed_archives"), count_lines=False)
    required = F.create_map(
        *[x for ft, names in REQUIRED_HEADERS.items() for x in (F.lit(ft), F.array(*[F.lit(n) for n in names]))]
    )
    file_type = F.regexp_extract("member", r"^(?:.*/)?\d{4}(.*)\.txt$", 1)
    typed = members.select(
        "archive_id",
        "member",
        file_type.alias("file_type"),
        F.coalesce(arc.header_names(F.col("header")), F.array().cast("array<string>")).alias("header"),
    ).select("*", F.coalesce(required[F.col("file_type")], F.array().cast("array<string>")).alias("_req"))
    return typed.select(
        "archive_id",
        "member",
        "file_type",
        "header",
        F.array_sort(F.array_except("_req", "header")).alias("missing"),
        F.array_sort(F.array_except("header", "_req")).alias("extra"),
    )


def discover_archive_links(spark: SparkSession, root: str, pattern: str = ZIP_LINK_PATTERN) -> DataFrame:
    """Every yearly archive link in the saved download pages, resolved to an absolute URL."""
    return extract_links(read_table(spark, root, "download_pages"), pattern)


def plan_fetches(links: DataFrame, pages: DataFrame, archives: DataFrame, years: Sequence[int]) -> DataFrame:
    """For each wanted year, its newest offered archive and what is to be done.

    ``links`` come from :func:`extract_links`.  ``status`` is ``not offered``,
    ``missing`` (nothing landed), ``due`` (offered in a later month than the last
    landing, as the files are revised monthly) or ``current``.
    """
    spark = links.sparkSession
    seen = links.where(F.col("year").isin(list(years))).join(pages.select("page_id", "fetched_at"), "page_id")
    newest = F.max(F.struct("fetched_at", "page_id", "position", "url"))
    offers = seen.groupBy("year").agg(F.count_distinct("page_id").alias("pages"), newest.alias("offer"))
    landed = archives.groupBy(F.col("source_year").alias("year")).agg(
        F.count(F.lit(1)).alias("archives"), F.max("modified_at").alias("last_landed")
    )
    wanted = spark.createDataFrame([(y,) for y in sorted(set(years))], "year int")
    none = F.lit(0).cast("long")

    def month(c: str):
        return F.year(c) * 12 + F.month(c)

    return wanted.join(offers, "year", "left").join(landed, "year", "left").select(
        "year",
        F.coalesce("pages", none).alias("pages"),
        F.col("offer.fetched_at").cast("timestamp_ntz").alias("last_offered"),
        F.col("offer.url").alias("url"),
        F.coalesce("archives", none).alias("archives"),
        F.col("last_landed").cast("timestamp_ntz").alias("last_landed"),
    ).withColumn(
        "status",
        F.when(F.col("pages") == 0, "not offered")
        .when(F.col("archives") == 0, "missing")
        .when(month("last_offered") > month("last_landed"), "due")
        .otherwise("current"),
    )


def archive_fetch_plan(spark: SparkSession, root: str, years: Sequence[int] = (2021, 2022, 2023)) -> DataFrame:
    """Which yearly archives to fetch: newest offered address, and whether it is missing or due."""
    pages = read_table(spark, root, "download_pages")
    return plan_fetches(extract_links(pages), pages, read_table(spark, root, "landed_archives"), years)
