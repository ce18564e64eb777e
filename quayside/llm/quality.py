"""Quality of documents: fixed rules, then boosted trees over text statistics.

One pass over the texts takes the statistics.  Gradient-boosted trees, fitted
on labelled documents, turn them into the probability that a document is
good.  More symbols, repeated lines or repeated passages can only lower it.
The trees are kept as flat numpy node arrays and score whole batches at once.

A NULL or empty text has no words and fails the fixed rules.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.arrays import SEPARATOR, Fingerprints, mix, text_slices, words
from quayside.sources.workspace import run_folder

#: Most labelled documents that the trees are fitted on (statistics only, not texts).
TRAINING_DOCUMENTS = 30_000
#: Documents less probably good than this are dropped.
THRESHOLD = 0.4
WINDOW = 8
MIN_WORDS = 20
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words",
          "n_upper", "n_digits", "n_stops", "n_bytes")
#: Features of the trees and the direction in which each may move the score.
FEATURES = {
    "log_words": 0, "word_length": 0, "symbol_share": -1, "dup_line_share": -1, "repeat_share": -1,
    "words_per_line": 0, "distinct_share": 0, "upper_share": 0, "digit_share": 0, "stop_share": 0,
}
_SYMBOL, _UPPER, _DIGIT, _STOP = (np.isin(np.arange(256), np.frombuffer(c, np.uint8)) for c in (
    b"#*$%&|<>", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".!?"))


def _distinct(keys: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """How many different keys each row has."""
    _, first = np.unique(mix(keys + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    return np.bincount(row[first], minlength=rows)


def count_text(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of each row of a byte array."""
    rows = len(offsets) - 1

    def per_row(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[offsets[1:]] - sums[offsets[:-1]]

    starts, ends, first = words(data, offsets)
    n_words = np.diff(first)
    word_row = np.repeat(np.arange(rows), n_words)
    prints = Fingerprints(data)
    hashed = prints.of(starts, ends)

    breaks = np.flatnonzero(data == 10)
    line_start = np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], breaks + 1]))
    line_start = line_start[line_start < len(data)]
    line_end = np.append(line_start[1:], len(data))
    line_end -= (data[line_end - 1] == 10) & (line_end > line_start)
    full = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    line_start, line_end = line_start[full], line_end[full]
    line_row = np.searchsorted(offsets, line_start, "right") - 1
    n_lines = np.bincount(line_row, minlength=rows)

    n = max(0, len(hashed) - WINDOW + 1)
    windows = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        windows = mix(windows + hashed[k : k + n])
    inside = np.flatnonzero(word_row[:n] == word_row[len(hashed) - n :]) if n else np.zeros(0, np.int64)
    keys = mix(windows[inside] + word_row[inside].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    repeated = np.zeros(len(keys), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    cover = np.zeros(len(hashed) + WINDOW + 1, np.int64)
    cover[inside[repeated]] += 1
    cover[inside[repeated] + WINDOW] -= 1
    covered = np.cumsum(cover)[: len(hashed)] > 0

    return {
        "n_words": n_words,
        "word_chars": per_row(~SEPARATOR[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": per_row(_SYMBOL[data]),
        "n_dup_lines": n_lines - _distinct(prints.of(line_start, line_end), line_row, rows),
        "n_repeat_words": np.bincount(word_row[covered], minlength=rows),
        "n_lines": n_lines,
        "n_distinct_words": _distinct(hashed, word_row, rows),
        "n_upper": per_row(_UPPER[data]),
        "n_digits": per_row(_DIGIT[data]),
        "n_stops": per_row(_STOP[data]),
        "n_bytes": np.diff(offsets),
    }


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, to, data, offsets in text_slices(batch.column("text")):
            counts = count_text(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[at:to], *(pa.array(counts[c].astype(np.int64)) for c in COUNTS)],
                ["doc_id", *COUNTS],
            )


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``COUNTS`` of every row of ``docs(doc_id, text)``."""
    schema = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"]).mapInArrow(_count_batches, schema)


def features(counts: pd.DataFrame) -> np.ndarray:
    """One row of ``FEATURES`` for each row of counts."""
    c = {k: counts[k].to_numpy(float) for k in COUNTS}
    n, lines, size = (np.maximum(c[k], 1) for k in ("n_words", "n_lines", "n_bytes"))
    return np.column_stack([
        np.log1p(c["n_words"]), c["word_chars"] / n, c["n_symbols"] / size, c["n_dup_lines"] / lines,
        c["n_repeat_words"] / n, n / lines, c["n_distinct_words"] / n, c["n_upper"] / size, c["n_digits"] / size,
        c["n_stops"] / n,
    ])


class BoostedTrees:
    """Logistic gradient boosting over binned features with monotonic constraints."""

    def __init__(
        self, x: np.ndarray, y: np.ndarray, directions: list[int],
        trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 48, penalty: float = 5.0,
    ):
        self.depth = depth
        self.start = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        self.nodes: list[tuple[int, float, int, int, float]] = []
        self.roots: list[int] = []
        #: Whether there were rows of both classes to learn from; if not, every row scores alike.
        self.informed = 0 < y.sum() < len(y)
        if not self.informed:
            return
        edges = [np.unique(np.quantile(v, np.linspace(0, 1, bins + 1)[1:-1])) for v in x.T]
        binned = np.column_stack([np.searchsorted(e, v, "left") for e, v in zip(edges, x.T, strict=True)])
        raw = np.full(len(y), self.start)

        def value(g: float, h: float, low: float, high: float) -> float:
            return min(max(g / (h + penalty), low), high)

        def grow(rows: np.ndarray, level: int, low: float, high: float) -> int:
            g, h = gradient[rows], hessian[rows]
            own, best = value(g.sum(), h.sum(), low, high), (1e-3, None)
            if level < depth and len(rows) >= 20:
                for f, way in enumerate(directions):
                    n = len(edges[f]) + 1
                    gl = np.cumsum(np.bincount(binned[rows, f], g, n))[:-1]
                    hl = np.cumsum(np.bincount(binned[rows, f], h, n))[:-1]
                    gr, hr = g.sum() - gl, h.sum() - hl
                    left, right = (np.clip(a / (b + penalty), low, high) for a, b in ((gl, hl), (gr, hr)))
                    gain = gl * left - (hl + penalty) * left**2 / 2 + gr * right - (hr + penalty) * right**2 / 2
                    gain[(hl < 0.5) | (hr < 0.5) | (way * (right - left) < 0)] = -np.inf
                    if len(gain) and gain.max() - (g.sum() * own - (h.sum() + penalty) * own**2 / 2) > best[0]:
                        k = int(gain.argmax())
                        best = (gain[k] - (g.sum() * own - (h.sum() + penalty) * own**2 / 2), (f, k, left[k], right[k]))
            at = len(self.nodes)
            self.nodes.append((0, np.inf, at, at, own * rate))
            if best[1]:
                f, k, left, right = best[1]
                goes = binned[rows, f] <= k
                middle, way = (left + right) / 2, directions[f]
                bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)),
                          -1: ((middle, high), (low, middle))}[way]
                a = grow(rows[goes], level + 1, *bounds[0])
                b = grow(rows[~goes], level + 1, *bounds[1])
                self.nodes[at] = (f, edges[f][k], a, b, 0.0)
            return at

        for _ in range(trees):
            p = 1 / (1 + np.exp(-raw))
            gradient, hessian = y - p, p * (1 - p)
            self.roots.append(grow(np.arange(len(y)), 0, -np.inf, np.inf))
            self._flatten()
            raw += self._tree(x, self.roots[-1])

    def _flatten(self) -> None:
        self.feature, self.threshold, self.left, self.right, self.leaf = map(np.array, zip(*self.nodes, strict=True))

    def _tree(self, x: np.ndarray, root: int) -> np.ndarray:
        at, every = np.full(len(x), root), np.arange(len(x))
        for _ in range(self.depth):
            at = np.where(x[every, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
        return self.leaf[at]

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row."""
        raw = np.full(len(x), self.start)
        for root in self.roots:
            raw += self._tree(x, root)
        return 1 / (1 + np.exp(-raw))


def fit(counts: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> BoostedTrees:
    """Trees fitted on at most ``most`` labelled documents, picked by a hash of their id."""
    known = labels.where(labels["quality"].isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = counts.join(chosen, "doc_id").toPandas().drop_duplicates("doc_id").sort_values("doc_id")
    return BoostedTrees(features(rows), rows["quality"].to_numpy(float), list(FEATURES.values()))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts, rule outcome, probability of being good and verdict for every row of ``docs``.

    Without labels of both classes the rules alone decide.
    """
    folder = run_folder(docs.sparkSession, "text-counts")
    text_counts(docs).write.parquet(folder)
    counts = docs.sparkSession.read.parquet(folder)
    trees = fit(counts, labels)

    @F.pandas_udf("double")
    def probability(*columns: pd.Series) -> pd.Series:
        return pd.Series(trees.score(features(dict(zip(COUNTS, columns, strict=True)))))

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        counts.withColumn("good_probability", probability(*COUNTS))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & ((F.col("good_probability") >= THRESHOLD) | F.lit(not trees.informed)))
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for every document, with trees fitted on the labels."""
    judged = judge(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept", "good_probability")
