"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary
text.  Every distinct word of a text is a window: framed by a fixed string
that both dictionaries know, it is compressed with each, and the two lengths
tell whether the window reads like toxic text.  How strongly each pair of
lengths speaks for a toxic document, and how the strongest windows of a
document turn into a probability, is calibrated on labelled documents.

Only the text is ever scored.  NULL and empty texts have no window and get
the calibrated probability of a text without evidence.
"""

from __future__ import annotations

import math
import re
import warnings
from collections import Counter

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Most labelled documents of each class that a model is fitted on.
TRAINING_DOCUMENTS = 2000
#: Documents scoring at least this are predicted toxic.
THRESHOLD = 0.3
_WORD = re.compile(rb"[a-z\x80-\xff]{2,40}")
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_HEAD, _TAIL = b"<the window follows here>", b"=~=~=~=~"
_GRAM = 5
_STRONGEST = 4
#: Windows remembered by a worker before it starts afresh (memory only).
MEMO_ENTRIES = 300_000


def _windows(text: str | None) -> set[bytes]:
    return set(_WORD.findall((text or "").encode("utf-8", "replace").translate(_LOWER)))


def _grams(word: bytes) -> set[bytes]:
    framed = b" " + word + b" "
    return {framed[k : k + _GRAM] for k in range(max(1, len(framed) - _GRAM + 1))}


def _train(samples: list[bytes], size: int) -> bytes:
    """The content that zstandard's trainer picks from repeated ``samples``."""
    framed = [b" " + w + b" " for w in samples]
    if not framed:
        return b" " * size
    while len(framed) < 4000:
        framed = framed + framed
    joined = [b"".join(framed[i : i + 12]) for i in range(0, len(framed), 12)]
    return zstandard.train_dictionary(size, joined, k=32, d=6, level=19).as_bytes()[-size:]


class ToxicityModel:
    """Two dictionaries and the calibration of their compression lengths.

    ``weights`` says how many documents each ordinary and each toxic text
    stands for, so that a sample with other class shares than its table gives
    the probabilities of the table.
    """

    def __init__(self, texts: list[str | None], toxic: list[int], weights: tuple[float, float] = (1.0, 1.0)):
        windows = [_windows(t) for t in texts]
        classes = [[w for w, y in zip(windows, toxic, strict=True) if y == k] for k in (0, 1)]
        ordinary, harmful = (len(c) * w for c, w in zip(classes, weights, strict=True))
        self.prior = (harmful + 1) / (ordinary + harmful + 2)
        #: Whether there were texts of both classes to learn from.
        self.informed = all(classes)
        self.dictionaries = self._dictionaries(*classes)
        self._ready()
        self._calibrate(windows, np.array(toxic, float), np.array(weights, float) / min(weights))

    @staticmethod
    def _dictionaries(ordinary: list[set], toxic: list[set]) -> tuple[bytes, bytes]:
        """Both share a stretch of ordinary text, so only what differs changes the lengths."""
        counts = []
        for documents in (ordinary, toxic):
            n = Counter()
            for words in documents:
                n.update(set().union(*map(_grams, words)) if words else ())
            counts.append(n)
        a, b = max(1, len(toxic)), max(1, len(ordinary))
        telling = {
            g for g, n in counts[1].items() if n >= max(4, 0.01 * a) and n / a > 10 * (counts[0][g] + 1) / b
        }
        marked = Counter(w for words in toxic for w in words if not telling.isdisjoint(_grams(w)))
        least = max(marked.values(), default=0) / 50
        ours = [w for w, n in sorted(marked.items()) for _ in range(min(n, 60)) if n > least]
        usual = Counter(w for words in ordinary for w in words)
        usual = [w for w, _ in sorted(usual.items(), key=lambda x: (-x[1], x[0]))[:6000]]
        shared = _train(usual[::2], 4096) + _HEAD
        order = np.random.default_rng(0).permutation(len(ours))
        return _train(usual[1::2], 6144) + shared, _train([ours[i] for i in order], 6144) + shared

    def _ready(self) -> None:
        self.memo: dict[bytes, int] = {}
        self.compress = []
        for content in self.dictionaries:
            parameters = zstandard.ZstdCompressionParameters.from_level(
                6, source_size=80, dict_size=len(content), write_content_size=False,
                write_checksum=False, write_dict_id=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS, min_match=3,
            )
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            self.compress.append(
                zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters).compress
            )
        self.base = len(self.compress[0](_HEAD + b"  " + _TAIL))

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("memo", "compress")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._ready()

    def _cell(self, word: bytes) -> int:
        """Both compression lengths of a window as one table index."""
        cell = self.memo.get(word)
        if cell is None:
            if len(self.memo) >= MEMO_ENTRIES:
                self.memo.clear()
            framed = _HEAD + b" " + word + b" " + _TAIL
            usual, toxic = (len(f(framed)) - self.base for f in self.compress)
            cell = min(max(toxic, 0), 15) * 16 + min(max(usual - toxic, 0), 15)
            self.memo[word] = cell
        return cell

    def _evidence(self, words: set[bytes]) -> float:
        strengths = sorted((self.strength[self._cell(w)] for w in words), reverse=True)
        return sum(strengths[:_STRONGEST])

    def _calibrate(self, windows: list[set], toxic: np.ndarray, weights: np.ndarray) -> None:
        """Log odds of each pair of lengths, then a weighted logistic curve over their sum."""
        seen = np.zeros((2, 256))
        for words, y in zip(windows, toxic, strict=True):
            seen[int(y), list({self._cell(w) for w in words})] += 1
        a, b = max(1, toxic.sum()), max(1, (1 - toxic).sum())
        odds = np.log((seen[1] + 0.5) / (a + 1)) - np.log((seen[0] + 0.5) / (b + 1))
        self.strength = np.where(seen.sum(0) >= 5, np.maximum(odds - 0.3, 0), 0).tolist()
        x = np.array([self._evidence(w) for w in windows])
        weight = weights[toxic.astype(int)]
        slope, shift = 1.0, math.log(self.prior / (1 - self.prior))
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(slope * x + shift, -30, 30)))
            v, rest = weight * np.maximum(p * (1 - p), 1e-6), weight * (toxic - p)
            hessian = np.array([[(v * x * x).sum() + 1, (v * x).sum()], [(v * x).sum(), v.sum() + 1e-3]])
            step = np.linalg.solve(hessian, [(rest * x).sum() - (slope - 1), rest.sum()])
            step = step / max(1.0, abs(step).max())
            slope, shift = slope + step[0], shift + step[1]
            if abs(step).max() < 1e-9:
                break
        self.slope, self.shift = max(float(slope), 0.0), float(shift)

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic."""
        logit = self.slope * self._evidence(_windows(text)) + self.shift
        return 1 / (1 + math.exp(-min(max(logit, -30.0), 30.0)))

    def column(self, text: Column) -> Column:
        """The score of a text column."""
        model = self

        @F.pandas_udf("double")
        def toxicity(texts: pd.Series) -> pd.Series:
            return pd.Series([model.score(t) for t in texts], dtype="float64")

        return toxicity(text)


def held_out(doc_id: Column) -> Column:
    """Documents whose labels no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, per_class: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """A model of ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``.

    At most ``per_class`` documents of each class, picked by a hash of their
    id, come to the driver; they are weighted by the size of their class.  A
    document labelled twice counts as toxic if any label says so; NULL labels
    are left out.
    """
    known = (
        labels.where(~held_out(labels["doc_id"]) & labels["toxic"].isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    chosen = [
        known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)
    ]
    sizes = dict(known.groupBy("toxic").count().collect())
    weights = tuple(max(1.0, sizes.get(k, 0) / per_class) for k in (0, 1))
    picked = F.broadcast(chosen[0].unionByName(chosen[1]))
    rows = docs.select("doc_id", "text").join(picked, "doc_id").select("doc_id", "toxic", "text").toPandas()
    rows = rows.drop_duplicates("doc_id").sort_values("doc_id")
    return ToxicityModel(rows["text"].tolist(), rows["toxic"].tolist(), weights)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, with a model of the labels that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), model.column(F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_civil(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not predicted toxic, with their own columns.

    Labels that don't show both classes tell nothing; then all rows stay, with a warning.
    """
    model = fit(docs, labels)
    if not model.informed:
        warnings.warn("no labelled texts of both classes: toxic documents can't be told and all stay", stacklevel=2)
        return docs
    return docs.where(model.column(docs["text"]) < THRESHOLD)
