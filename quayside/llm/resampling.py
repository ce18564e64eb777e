"""Drawing the documents that look most like a target corpus.

Texts are bags of runs of one to three words, hashed into buckets.  A bucket's
gain is the logarithm of how much more common it is in the target than in the
documents; a document's weight is the sum over its runs.  Adding a Gumbel-
distributed number to every weight and keeping the highest sums draws
documents without replacement in proportion to their weights.

The highest are found by sorting in parallel with regular samples: every task
sorts its rows into a run, rows at regular places of all runs give splitters of
even segments, each segment is merged by one task, and counts of the segments
before it turn places into ranks.  Segments past the last drawn row never move.

A NULL text has no words; documents with fewer than ``min_words`` words are
never drawn.  Rows of equal score rank by ``doc_id``, those without one last.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.arrays import lower_ascii, text_slices, words
from quayside.sources.workspace import run_folder

BUCKETS = 10_000
#: Words are runs of letters, digits and bytes beyond ASCII.
_SEPARATOR = np.ones(256, bool)
_SEPARATOR[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
#: Regular samples taken over all runs; bounds what the driver receives.
SAMPLES = 20_000
_SEGMENT_ROWS = 500_000

_SCORED = "doc_id long, n_features long, weight long, score long, short boolean"


def _crc_table() -> np.ndarray:
    """CRC-32 of every single byte, without the inversions at start and end."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


def _zero_tables(table: np.ndarray, size: int) -> np.ndarray:
    """``[n, k, byte]``: what a byte at place ``k`` of a checksum becomes after ``n`` zero bytes."""
    tables = np.zeros((size, 4, 256), np.uint32)
    for k in range(4):
        tables[0, k] = np.arange(256, dtype=np.uint32) << np.uint32(8 * k)
    for n in range(1, size):
        tables[n] = table[tables[n - 1] & 255] ^ (tables[n - 1] >> np.uint32(8))
    return tables


class FeatureBuckets:
    """Buckets of all word runs of many texts by array arithmetic.

    The checksum of a joined text follows from those of its parts, so each word
    is read once although it occurs in up to six runs.
    """

    longest = 48

    def __init__(self):
        self.table = _crc_table()
        self.zeros = _zero_tables(self.table, self.longest + 2)

    def _words(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        sums = np.full(len(starts), 0xFFFFFFFF, np.uint32)
        order = np.argsort(-sizes, kind="stable")
        long = int(np.searchsorted(-sizes[order], -self.longest, "left"))
        for k in order[:long]:
            sums[k] = zlib.crc32(data[starts[k] : starts[k] + sizes[k]]) ^ 0xFFFFFFFF
        at, left, part = starts[order[long:]], sizes[order[long:]], sums[order[long:]]
        for k in range(int(left[0]) if len(left) else 0):
            active = int(np.searchsorted(-left, -k, "left"))
            head = part[:active]
            part[:active] = self.table[(head ^ data[at[:active] + k]) & 255] ^ (head >> np.uint32(8))
        sums[order[long:]] = part
        return sums ^ np.uint32(0xFFFFFFFF)

    def _shift(self, sums: np.ndarray, by: np.ndarray) -> np.ndarray:
        """Checksums as they contribute to a text with ``by`` more bytes."""
        sums, by = sums.copy(), by.copy()
        while (far := np.flatnonzero(by > self.longest)).size:
            sums[far] = self._step(sums[far], np.full(far.size, self.longest))
            by[far] -= self.longest
        return self._step(sums, by)

    def _step(self, sums: np.ndarray, by: np.ndarray) -> np.ndarray:
        z = self.zeros
        return (
            z[by, 0, sums & 255] ^ z[by, 1, (sums >> np.uint32(8)) & 255]
            ^ z[by, 2, (sums >> np.uint32(16)) & 255] ^ z[by, 3, sums >> np.uint32(24)]
        )

    def of(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For runs of one, two and three words: ``(bucket, first run of each row)``."""
        starts, ends, first = words(lower_ascii(data), offsets, _SEPARATOR)
        sizes = ends - starts
        word = self._words(lower_ascii(data), starts, sizes)
        # A word after a space, as it continues an earlier word.
        space = np.uint32(zlib.crc32(b" "))
        spaced, rows = self._shift(np.full(len(word), space), sizes) ^ word, np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        run, row = word, rows
        yield run % BUCKETS, first
        for more in (1, 2):
            if len(run) < 2:
                yield np.zeros(0, np.uint32), np.zeros_like(first)
                run = run[:0]
                continue
            run = self._shift(run[:-1], sizes[more:] + 1) ^ spaced[more:]
            whole = row[: len(run)] == rows[more:]
            yield (run % BUCKETS)[whole], np.concatenate([[0], np.cumsum(whole)])[np.minimum(first, len(run))]


def _histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buckets, total = FeatureBuckets(), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, _, data, offsets in text_slices(batch.column(0), 1 << 20):
            for found, _ in buckets.of(data, offsets):
                total += np.bincount(found, minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])


def feature_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """Runs of one to three words in each bucket, over all texts."""
    parts = texts.select(texts[text].alias("text")).mapInArrow(_histogram, "bucket long, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier each bucket is in ``target``, rounded down."""
    s_all, t_all = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array(
        [math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all))) for s, t in zip(source, target)], np.int64
    )


def _noise(doc_id: int | None, seed: int) -> int:
    """A Gumbel-distributed number, in thousandths, that depends only on seed and id."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def _scores(batches: Iterator[pa.RecordBatch], gains: np.ndarray, seed: int, min_words: int) -> Iterator[pa.RecordBatch]:
    buckets = FeatureBuckets()
    for batch in batches:
        ids = batch.column(0).to_pylist()
        for at, to, data, offsets in text_slices(batch.column(1), 1 << 20):
            weight, features, n_words = np.zeros((3, to - at), np.int64)
            for k, (found, first) in enumerate(buckets.of(data, offsets)):
                sums = np.concatenate([[0], np.cumsum(gains[found])])
                weight += sums[first[1:]] - sums[first[:-1]]
                features += np.diff(first)
                n_words += np.diff(first) if k == 0 else 0
            noise = np.fromiter((_noise(i, seed) for i in ids[at:to]), np.int64, to - at)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[at:to], pa.int64()), *map(pa.array, (features, weight, weight + noise, n_words < min_words))],
                ["doc_id", "n_features", "weight", "score", "short"],
            )


def _ranked(runs: DataFrame, draw: int, eligible: int) -> DataFrame:
    """``runs`` with ``rank`` 1 to ``draw`` for the highest scores among the first ``eligible`` rows of all runs.

    Every file of ``runs`` is one sorted run.
    """
    stride = max(1, eligible // SAMPLES)
    samples = (
        runs.where(~F.col("short") & (F.col("_metadata.row_index") % stride == stride // 2)).select("score", "doc_id").collect()
    )
    keys = sorted((-r.score, r.doc_id is None, r.doc_id or 0) for r in samples)
    wanted = min(len(keys), -(-eligible // _SEGMENT_ROWS) * 4, 2_000)
    splitters = [keys[len(keys) * k // wanted] for k in range(1, wanted)] if wanted else []

    @F.arrow_udf("int")
    def segment_of(score: pa.Array, doc_id: pa.Array) -> pa.Array:
        rows = zip(score.to_pylist(), doc_id.to_pylist())
        return pa.array([bisect_right(splitters, (-s, i is None, i or 0)) for s, i in rows], pa.int32())

    placed = runs.withColumn("_segment", F.when(~F.col("short"), segment_of("score", "doc_id")))
    sizes = {r[0]: r[1] for r in placed.where("_segment IS NOT NULL").groupBy("_segment").count().collect()}
    before, start = {}, 0
    for segment in sorted(sizes):
        if start < draw:
            before[segment] = start
        start += sizes[segment]
    last = max(before, default=-1)
    moved = F.coalesce(F.col("_segment") <= last, F.lit(False))
    columns = ["doc_id", "n_features", "weight", "score"]
    rest = placed.where(~moved).select(*columns, F.lit(None).cast("long").alias("rank"))
    if last < 0:
        return rest
    offset = F.element_at(F.array(*[F.lit(before.get(k, 0)).cast("long") for k in range(last + 1)]), F.col("_segment") + 1)
    order = Window.partitionBy("_segment").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    merged = placed.where(moved).withColumn("_rank", offset + F.row_number().over(order))
    return merged.select(*columns, F.when(F.col("_rank") <= draw, F.col("_rank")).alias("rank")).unionByName(rest)


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42, text: str = "text"
) -> DataFrame:
    """Every document's ``doc_id, n_features, weight, score`` and its ``rank`` if it is drawn.

    ``percent`` of the documents with at least ``min_words`` words are drawn
    towards the texts of ``target``.
    """
    gains = bucket_gains(feature_counts(docs, text), feature_counts(target, text))
    folder = run_folder(docs.sparkSession, "scored-documents")
    (
        docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs[text].alias("text"))
        .mapInArrow(partial(_scores, gains=gains, seed=seed, min_words=min_words), _SCORED)
        .sortWithinPartitions("short", F.desc("score"), F.asc_nulls_last("doc_id"))
        .write.parquet(folder)
    )
    runs = docs.sparkSession.read.schema(_SCORED).parquet(folder)
    eligible = runs.where("NOT short").count()
    return _ranked(runs, percent * eligible // 100, eligible)


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents drawn towards the benchmark texts, and the scores of all."""
    return resample(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
