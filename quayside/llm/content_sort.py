"""Exact duplicates found by sorting documents by content.

Sampled splitters range-partition the normalised texts, each partition is
sorted externally, and a streaming pass compares every text with its
neighbour in full.  The order inside a group of equal texts is by document
id, so the first row of a run is the one that stays.  Because splitters may
fall inside a group, a group of any size spreads over several partitions;
the runs at partition edges are joined afterwards from a table of a few rows
per partition.

Texts are equal when identical after turning each run of white space
(``[\\x20\\x09-\\x0D]+``) into one space.  NULL counts as the empty text.  A
row without an id sorts last; of rows that tie on text and id one stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.arrays import tidy
from quayside.sources.workspace import run_folder

_SORT_PREFIX = 48
_NO_ID = np.iinfo(np.int64).max


def normalised(text: Column) -> Column:
    """White space runs as one space; NULL as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _content_order(docs: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """Rows range-partitioned and sorted by content, then id.

    Splitters are sampled from a prefix, a hash and the id, so the sample
    that reaches the driver stays small whatever the texts' lengths.
    """
    keyed = docs.select(*keys.values()).withColumns(
        {"_prefix": F.substring("_content", 1, _SORT_PREFIX), "_hash": F.xxhash64("_content")}
    )
    last = F.col("_id").asc_nulls_last()
    return keyed.repartitionByRange("_prefix", "_hash", last).sortWithinPartitions(
        "_prefix", "_hash", "_content", last
    )


def _run_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Per batch: where a new text begins, and which rows share the first row's sort key."""
    previous = first_hash = None
    for batch in batches:
        if not batch.num_rows:
            continue
        content = batch.column("_content")
        starts = np.ones(batch.num_rows, bool)
        starts[1:] = pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        starts[0] = previous is None or content[0] != previous
        previous = pa.scalar(content[-1].as_py(), content.type)
        hashes = batch.column("_hash").to_numpy()
        first_hash = hashes[0] if first_hash is None else first_hash
        yield batch, starts, hashes == first_hash


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document: the smallest id and the length of its run in this partition."""
    part = TaskContext.get().partitionId()
    ids, digests, starts, edges = [], [], [], []

    def closed(upto_end: bool) -> Iterator[pa.RecordBatch]:
        if not ids:
            return
        i, s, e = map(np.concatenate, (ids, starts, edges))
        d = pa.concat_arrays(digests)
        begins = np.flatnonzero(s)
        end = len(i) if upto_end else int(begins[-1])
        if end:
            begins = begins[begins < end]
            sizes = np.diff(np.append(begins, end))
            last_run = np.zeros(end, bool)
            if upto_end:
                last_run[begins[-1] :] = True
            keep = np.repeat(i[begins], sizes)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(i[:end], mask=i[:end] == _NO_ID), d[:end], pa.array(keep, mask=keep == _NO_ID),
                    pa.array(np.repeat(sizes, sizes)), pa.array(s[:end]), pa.array(e[:end] | last_run),
                    pa.array(np.full(end, part, np.int32)),
                ],
                ["doc_id", "text_sha256", "keep_id", "group_size", "kept", "_edge", "_part"],
            )
        ids[:], digests[:], starts[:], edges[:] = [i[end:]], [d[end:]], [s[end:]], [e[end:]]

    for batch, begin, edge in _run_starts(batches):
        ids.append(pc.fill_null(batch.column("_id"), _NO_ID).to_numpy())
        digests.append(batch.column("_digest"))
        starts.append(begin)
        edges.append(edge)
        if begin[1:].any() or begin[0]:
            yield from closed(False)
    yield from closed(True)


def copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's group of equal texts.

    ``doc_id, keep_id`` (the id that stays), ``group_size, kept, text_sha256``
    (of the normalised text).  An empty table gives no rows.
    """
    ordered = _content_order(
        docs, {"id": docs[doc_id].cast("long").alias("_id"), "text": normalised(docs[text]).alias("_content")}
    ).select("_id", "_hash", "_content", F.sha2("_content", 256).alias("_digest"))
    folder = run_folder(docs.sparkSession, "copy-groups")
    ordered.mapInArrow(
        tidy(_groups),
        "doc_id long, text_sha256 string, keep_id long, group_size long, kept boolean, _edge boolean, _part int",
    ).write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)
    # At most a few runs of each partition touch its edges.
    joined = F.broadcast(
        rows.where("_edge and kept")
        .groupBy("text_sha256")
        .agg(F.min("keep_id").alias("_keep"), F.sum("group_size").alias("_size"), F.min("_part").alias("_first"))
    )
    spread = F.col("_first").isNotNull()
    return rows.join(joined, "text_sha256", "left").select(
        "doc_id",
        F.when(spread, F.col("_keep")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.when(spread, F.col("_size")).otherwise(F.col("group_size")).alias("group_size"),
        (F.col("kept") & (~spread | (F.col("_part") == F.col("_first")))).alias("kept"),
        "text_sha256",
    )


def _leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part = TaskContext.get().partitionId()
    for batch, starts, edges in _run_starts(batches):
        n = batch.num_rows
        marks = pa.StructArray.from_arrays(
            [pa.array(edges), pa.array(np.full(n, part, np.int32)), batch.column("_hash")], ["edge", "part", "hash"]
        )
        kept = pa.RecordBatch.from_arrays([batch.column("_row"), marks], ["_row", "_mark"])
        yield kept.filter(pa.array(starts))


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of equal texts, the one with the smallest id, with all its columns."""
    ordered = _content_order(
        docs,
        {
            "row": F.struct(*[docs[c] for c in docs.columns]).alias("_row"),
            "id": docs[doc_id].cast("long").alias("_id"),
            "text": normalised(docs[text]).alias("_content"),
        },
    ).select("_row", "_hash", "_content")
    row_type = ordered.schema["_row"].dataType.simpleString()
    folder = run_folder(docs.sparkSession, "without-copies")
    ordered.mapInArrow(
        tidy(_leaders), f"_row {row_type}, _mark struct<edge: boolean, part: int, hash: bigint>"
    ).withColumn("_digest", F.when(F.col("_mark.edge"), F.sha2(normalised(F.col(f"_row.{text}")), 256))).write.parquet(
        folder
    )
    rows = docs.sparkSession.read.parquet(folder)
    # A group cut by a splitter has its later parts at the start of the next partitions.
    cut = F.broadcast(rows.where("_mark.edge").select(F.col("_mark.hash").alias("_cut")).distinct())
    repeated = F.broadcast(
        rows.select("_mark", F.col(f"_row.{text}").alias("_text"))
        .join(cut, F.col("_mark.hash") == F.col("_cut"))
        .groupBy(F.sha2(normalised(F.col("_text")), 256).alias("_digest"))
        .agg(F.min("_mark.part").alias("_first"))
    )
    return (
        rows.join(repeated, "_digest", "left")
        .where(F.col("_first").isNull() | (F.col("_mark.part") == F.col("_first")))
        .select("_row.*")
    )


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts of every document."""
    return copy_groups(spark.read.parquet(f"{root}/documents.parquet"))
