"""Mixing sources to target weights.

Source shares of the corpus are raised to a common exponent (a temperature):
1 keeps the natural mix, 0 gives every source the same weight.  The exponent
is lowered from 1 until the mix is even enough, or until a source would be
repeated too often.  The weights then become documents.  Every source is read
in a fixed hash order of its documents; full passes repeat all of them, and
the token budget of the last, partial pass is spent block by block of that
order.  Only the block where the budget ends is looked at document by
document.  The least repeated source is used exactly once, so no document is
lost.

Everything is DataFrame expressions.  A source may hold any share of the
rows: its tokens are summed per block before they meet, and no step gathers
a source.  NULL sources form a source of their own.  A document without words
counts one token.  An empty table gives an empty mix.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.sources.workspace import run_folder

#: Share of the highest possible entropy (all sources equal) that a mix should reach.
TARGET_EVENNESS = 0.9
#: Most passes over a source for one pass over the least repeated.
REPETITION_LIMIT = 4.0
#: Documents of a block, on average over the whole table.
BLOCK_ROWS = 4096
_SECTIONS = 16


def count_words(text: Column) -> Column:
    """Words parted by white space, at least one."""
    gaps = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\x20\x09-\x0D]+", "w")
    return F.greatest(F.lit(1), F.length(gaps) - F.length(F.replace(gaps, F.lit("w"), F.lit("")))).cast("long")


def _stored(df: DataFrame, name: str) -> DataFrame:
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _exponent(sources: DataFrame, evenness: float, limit: float) -> float:
    """Where lowering the exponent from 1 first meets the evenness or the repetition limit.

    Each round tries equally spaced exponents in one aggregation over the
    sources and narrows the search to one section, as bisection does.
    """
    low, high = 0.0, 1.0
    for _ in range(5):
        tried = [low + (high - low) * k / _SECTIONS for k in range(1, _SECTIONS + 1)]
        weight, passes = F.pow("share", F.col("exponent")), F.pow("share", F.col("exponent") - 1)
        reached = (
            sources.select("share", F.explode(F.array(*map(F.lit, tried))).alias("exponent"))
            .groupBy("exponent")
            .agg(
                F.log(F.sum(weight)).alias("log_total"),
                (F.sum(weight * F.log(weight)) / F.sum(weight)).alias("spread"),
                F.log(F.count(F.lit(1))).alias("most"),
                (F.max(passes) / F.min(passes)).alias("repeats"),
            )
            .where((F.col("log_total") - F.col("spread") >= evenness * F.col("most")) | (F.col("repeats") >= limit))
            .agg(F.max("exponent"))
            .first()[0]
        )
        if reached is None:
            high = tried[0]
        elif reached >= tried[-1]:
            return high
        else:
            low, high = reached, tried[tried.index(reached) + 1]
    return high


def mix_weights(
    counted: DataFrame, evenness: float = TARGET_EVENNESS, limit: float = REPETITION_LIMIT
) -> DataFrame:
    """Per source of ``counted(source, tokens)``: tokens, share, weight and passes over its documents."""
    sources = _stored(counted.groupBy("source").agg(F.sum("tokens").alias("tokens")), "source-tokens")
    total = sources.agg(F.sum("tokens")).first()[0] or 1
    sources = sources.withColumn("share", F.col("tokens") / F.lit(total))
    exponent = _exponent(sources, evenness, limit)
    raised = F.pow("share", F.lit(exponent))
    norm, once = sources.agg(F.sum(raised), F.min(raised / F.col("share"))).first()
    return sources.select(
        "source", "tokens", "share",
        (raised / F.lit(norm or 1.0)).alias("weight"),
        (raised / F.col("share") / F.lit(once or 1.0)).alias("passes"),
    )


def _partial_passes(counted: DataFrame, weights: DataFrame) -> DataFrame:
    """Per source: full passes, and the last place in hash order that the partial pass reaches."""
    bits = min(40, max(0, math.ceil(math.log2(max(1, counted.count() / BLOCK_ROWS)))))
    block = F.shiftright("place", 63 - bits) if bits else F.lit(0).cast("long")
    budget = (F.col("passes") - F.floor("passes")) * F.col("tokens")
    order = Window.partitionBy("source").orderBy("block")
    blocks = counted.groupBy("source", block.alias("block")).agg(F.sum("tokens").alias("held"))
    named = weights.select(F.col("source").alias("_source"), "passes", "tokens", budget.alias("budget"))
    ends = (
        blocks.withColumn("before", F.sum("held").over(order) - F.col("held"))
        .join(named, F.col("source").eqNullSafe(F.col("_source")))
        .where((F.col("before") <= F.col("budget")) & (F.col("before") + F.col("held") > F.col("budget")))
        .select("_source", F.col("block").alias("_block"), (F.col("budget") - F.col("before")).alias("left"))
    )
    inside = Window.partitionBy("source", "block").orderBy("place")
    reached = (
        counted.withColumn("block", block)
        .join(ends, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")))
        .withColumn("spent", F.sum("tokens").over(inside))
        .groupBy("_source", "_block")
        .agg(F.max(F.when(F.col("spent") <= F.col("left"), F.col("place"))).alias("last"))
        .select(F.col("_source").alias("_reached"), "_block", "last")
    )
    # Without a document that still fits, the pass ends with the block before.
    start = F.shiftleft("_block", 63 - bits) if bits else F.lit(0).cast("long")
    return named.join(reached, F.col("_source").eqNullSafe(F.col("_reached")), "left").select(
        "_source",
        F.floor("passes").cast("int").alias("_full"),
        F.coalesce("last", start - 1).alias("_last"),
    )


def mix_sources(
    docs: DataFrame,
    evenness: float = TARGET_EVENNESS,
    limit: float = REPETITION_LIMIT,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """``docs`` with every row repeated as its source's weight asks.

    ``mix_pass`` numbers the repetitions from 1; ``mix_order`` is the row's
    place in that pass.  Columns so named are replaced.
    """
    place = F.shiftrightunsigned(F.xxhash64(docs[doc_id]), 1)
    counted = _stored(
        docs.select(docs[source].alias("source"), place.alias("place"), count_words(docs[text]).alias("tokens")),
        "document-tokens",
    )
    plan = _stored(_partial_passes(counted, mix_weights(counted, evenness, limit)), "mix-plan")
    # The plan travels as one column under a name that ``docs`` doesn't have.
    free = next(name for k in count() if (name := f"mix_plan_{k}") not in docs.columns)
    plan = plan.select(F.struct(*plan.columns).alias(free))
    copies = F.col(f"{free}._full") + (place <= F.col(f"{free}._last")).cast("int")
    return (
        docs.join(plan, docs[source].eqNullSafe(F.col(f"{free}._source")))
        .withColumn("mix_pass", F.explode(F.sequence(F.lit(1), copies)))
        .withColumn("mix_order", F.xxhash64(F.col("mix_pass"), docs[doc_id]))
        .drop(free)
    )


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document as often as the evened mix of sources takes it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return mix_sources(docs).select("doc_id", "source", "mix_pass", "mix_order")
