"""From raw documents to token ids: filter, remove copies, mix and encode.

Each stage takes ``(spark, docs, root)`` and returns the documents that the
next one works on; ``root`` is the folder of input tables.  The result of
every stage is written as Parquet and read again, so a lost executor costs
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.llm import content_sort, mixing, near_dedup, tokenizer, toxicity
from quayside.sources.workspace import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents not predicted toxic."""
    return toxicity.keep_civil(docs, spark.read.parquet(f"{root}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return content_sort.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated until the sources are evenly enough mixed."""
    return mixing.mix_sources(docs).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with their byte-pair token ids."""
    return tokenizer.tokenize(docs, tokenizer.default_rank_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        folder = run_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
