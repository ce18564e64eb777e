"""Scoring texts by the probability that a word n-gram model gives them.

The model is a log-frequency Bloom filter.  A run of words is stored as often as
its count has levels on a logarithmic scale, each time hashed with the level, and
read back by probing level after level until one is missing.  So counts of many
runs take a few bits each, and can be overstated but never understated.

Kept are the runs that make up at least one in ``capacity`` of all tokens.  There
are at most ``capacity`` of them for each length, and their levels add up to less
than ``1.7 * capacity``, so the filter that every worker receives has the same
bound for a corpus of any size.  A run can only be frequent if its beginning and
its end are, so longer runs are counted only where both are in the filter.

All other runs are counted exactly.  Texts are dealt into slices of about 4 MB; each
slice lists its distinct runs that the filter does not answer for, the lists meet by
parts of the runs' hash values, and the counts over all training texts go back to the slices.

Beside the model stands a plain score from exact single-word counts.

Texts are lower-cased (A-Z); a token is a word or the end of a text.  A NULL or
empty text is one end.  Rows without ``doc_id`` count as training text.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import partial, wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.arrays import Fingerprints, lower_ascii, mix, return_memory, text_slices, tidy, words
from quayside.sources.lake import settings
from quayside.sources.workspace import run_folder

_LEVELS_PER_DOUBLING = 2
_PROBES = 4
_BITS_PER_LEVEL = 10
#: Shares of the three-, two- and one-word estimates in a token's probability.
MIXTURE = (0.2, 0.3, 0.5)
_WORD_BYTES = 32
_SLICE_BYTES = 4 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
#: What a count has shuffled is deleted when the count is there, not some time later.
_DELETE_SHUFFLED = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


class Tokens:
    """The tokens of a slice of texts: a code per token and its distinct words.

    Words beyond 32 bytes are stood for by a space (which no word holds) and
    their SHA-256 digest; the end of a text is the empty word.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        data = lower_ascii(data)
        starts, ends, first = words(data, offsets)
        inside = np.zeros(len(data) + 1, np.int8)
        inside[starts] += 1
        inside[ends] -= 1
        kept = data[np.cumsum(inside[:-1], dtype=np.int8).view(bool)]
        self.row_first = first + np.arange(len(first))
        sizes = np.zeros(len(starts) + len(offsets) - 1, np.int64)
        at = np.arange(len(starts)) + np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        sizes[at] = ends - starts
        ends_of_words = np.concatenate([[0], np.cumsum(sizes)])
        column = pa.Array.from_buffers(
            pa.large_binary(), len(sizes), [None, pa.py_buffer(ends_of_words), pa.py_buffer(np.ascontiguousarray(kept))]
        )
        coded = column.dictionary_encode()
        self.codes = coded.indices.to_numpy()
        self.words = self._short(coded.dictionary)

    @staticmethod
    def _short(distinct: pa.Array) -> pa.Array:
        long = pc.greater(pc.binary_length(distinct), _WORD_BYTES)
        if not pc.any(long).as_py():
            return distinct.cast(pa.binary())
        digests = [b" " + hashlib.sha256(w).digest() for w in distinct.filter(long).to_pylist()]
        return pc.replace_with_mask(distinct.cast(pa.binary()), long, pa.array(digests, pa.binary()))

    def keys(self) -> np.ndarray:
        """A 64-bit key of every distinct word."""
        offsets = np.frombuffer(self.words.buffers()[1], np.int32)[: len(self.words) + 1]
        data = np.frombuffer(self.words.buffers()[2] or b"", np.uint8)[: offsets[-1]]
        return mix(Fingerprints(data, 7).of(offsets[:-1].astype(np.int64), offsets[1:].astype(np.int64)) + _ODD)

    def runs(self, keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """``(key of the run ending at each token, whether it lies within one text)``."""
        token = keys[self.codes]
        place = np.arange(len(token)) - np.repeat(self.row_first[:-1], np.diff(self.row_first))
        run = token.copy()
        for back in range(1, size):
            run[size - 1 :] = mix(run[size - 1 :] * _ODD + token[size - 1 - back : len(token) - back])
        return run, place >= size - 1


class FrequencyFilter:
    """Counts on a logarithmic scale, kept as bits."""

    def __init__(self, tokens: int, capacity: int):
        self.least = max(1.0, tokens / capacity)
        self.tokens = tokens
        self.parts: list[np.ndarray] = []

    def levels(self, counts: np.ndarray) -> np.ndarray:
        return 1 + np.floor(_LEVELS_PER_DOUBLING * np.log2(np.maximum(counts / self.least, 1.0)) + 1e-9).astype(np.int64)

    @staticmethod
    def _places(keys: np.ndarray, level: int, probe: int, bits: int) -> np.ndarray:
        step = (level * _PROBES + probe + 1) * int(_ODD) % (1 << 64)
        return (mix(keys + np.uint64(step)) % np.uint64(bits)).astype(np.int64)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Store the runs of the next length."""
        levels = self.levels(counts)
        part = np.zeros(int(levels.sum()) * _BITS_PER_LEVEL // 8 + 8, np.uint8)
        for level in range(1, int(levels.max(initial=0)) + 1):
            held = keys[levels >= level]
            for probe in range(_PROBES):
                place = self._places(held, level, probe, 8 * len(part))
                np.bitwise_or.at(part, place >> 3, np.uint8(1) << (place & 7).astype(np.uint8))
        self.parts.append(part)

    def count(self, keys: np.ndarray, size: int) -> np.ndarray:
        """Estimated counts of runs of ``size`` words; 0 where a run isn't stored."""
        part = self.parts[size - 1]
        level = np.zeros(len(keys), np.int64)
        left = np.arange(len(keys))
        while left.size:
            n = int(level[left[0]]) + 1
            for probe in range(_PROBES):
                place = self._places(keys[left], n, probe, 8 * len(part))
                left = left[(part[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1]
            level[left] = n
        middle = self.least * 2.0 ** ((level - 0.5) / _LEVELS_PER_DOUBLING)
        return np.where(level > 0, middle, 0.0)


@tidy
def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, offsets in text_slices(batch.column(0), 8 << 20):
            tokens = Tokens(data, offsets)
            n = np.bincount(tokens.codes, minlength=len(tokens.words))
            yield pa.RecordBatch.from_arrays([tokens.words, pa.array(n)], ["word", "n"])


def _run_counts(batches: Iterator[pa.RecordBatch], shared: Broadcast, size: int) -> Iterator[pa.RecordBatch]:
    """Counts of the runs of ``size`` words whose first and last ``size - 1`` words are stored."""
    model = shared.value
    for batch in batches:
        for _, _, data, offsets in text_slices(batch.column(0), 8 << 20):
            tokens = Tokens(data, offsets)
            keys = tokens.keys()
            if size == 2:
                stored = (model.count(keys, 1) > 0)[tokens.codes]
            else:
                shorter, inside = tokens.runs(keys, size - 1)
                stored = np.zeros(len(shorter), bool)
                stored[inside] = model.count(shorter[inside], size - 1) > 0
            run, inside = tokens.runs(keys, size)
            inside &= stored
            inside[1:] &= stored[:-1]
            found, n = np.unique(run[inside], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["run", "n"])


class LanguageModel:
    """Word counts of a corpus: exact ones in a table, and the filter of frequent runs."""

    def __init__(self, training: DataFrame, capacity: int = 1_000_000, text: str = "text"):
        spark = training.sparkSession
        folder = run_folder(spark, "word-counts")
        texts = training.select(training[text].alias("text"))
        texts.mapInArrow(_word_counts, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(folder)
        self.counts = spark.read.schema("word binary, n long").parquet(folder)
        total = self.counts.agg(F.sum("n"), F.count("n")).first()
        self.tokens, self.distinct = total[0] or 0, total[1]
        model = FrequencyFilter(self.tokens, capacity)
        frequent = self.counts.where(F.col("n") >= model.least).toArrow()
        self.frequent = frequent["word"].combine_chunks(), frequent["n"].to_numpy()
        n = self.frequent[1]
        keys = np.zeros(0, np.uint64)
        if len(n):
            known = object.__new__(Tokens)
            known.words = pa.array(self.frequent[0].to_pylist(), pa.binary())
            keys = known.keys()
        model.add(keys, n)
        for size in range(2, len(MIXTURE) + 1):
            shared = spark.sparkContext.broadcast(model)
            runs = texts.mapInArrow(tidy(partial(_run_counts, shared=shared, size=size)), "run long, n long")
            kept = runs.groupBy("run").agg(F.sum("n").alias("n")).where(F.col("n") >= model.least).toArrow()
            shared.unpersist()
            model.add(kept["run"].to_numpy().view(np.uint64), kept["n"].to_numpy())
        self.filter = model


class SliceRuns:
    """The distinct runs of a slice of texts, with the counts that every worker holds.

    The order of runs depends on the texts alone, not on the order of rows.
    """

    def __init__(self, texts: pa.Table, shared: Broadcast, parts: int):
        model, (frequent, counts) = shared.value
        _, _, data, offsets = next(text_slices(texts["text"], 1 << 62))
        self.tokens = tokens = Tokens(data, offsets)
        keys = tokens.keys()
        word, first, place = np.unique(keys, return_index=True, return_inverse=True)
        exact = pc.fill_null(pc.index_in(tokens.words, frequent), len(counts)).to_numpy()
        self.inside, self.places = [np.ones(len(tokens.codes), bool)], [place.astype(np.int32)[tokens.codes]]
        runs, held = [word], [np.append(counts, 0)[exact][first].astype(float)]
        for size in range(2, len(MIXTURE) + 1):
            run, inside = tokens.runs(keys, size)
            distinct, place = np.unique(run[inside], return_inverse=True)
            count = model.count(distinct, size)
            # The lowest levels also hold runs that were never stored.
            held.append(np.where(count >= 2 * model.least, count, 0.0))
            runs.append(distinct)
            self.inside.append(inside)
            self.places.append(place.astype(np.int32))
        self.sizes = [len(r) for r in runs]
        # Runs are in order, so each part of the hash range is one stretch of each length.
        bounds = np.arange(parts, dtype=np.uint64) * np.uint64((1 << 64) // parts if parts > 1 else 0)
        asked = [run[count == 0] for run, count in zip(runs, held, strict=True)]
        before = np.cumsum([0, *(len(a) for a in asked)])
        edges = [start + np.searchsorted(a, bounds) for start, a in zip(before[:-1], asked, strict=True)]
        self.edges = np.concatenate([*edges, before[-1:]])
        self.held, self.runs = np.concatenate(held), np.concatenate(asked)
        self.asked = np.flatnonzero(self.held == 0)

    def times(self, weight: np.ndarray) -> np.ndarray:
        """How often each asked run ends at a token, weighted."""
        times = [
            np.bincount(place, weight[inside], size)
            for inside, place, size in zip(self.inside, self.places, self.sizes, strict=True)
        ]
        return np.concatenate(times)[self.asked].astype(np.int64)

    def counts(self, answers: np.ndarray) -> list[np.ndarray]:
        """For each length, the count of the run that ends at every token."""
        known = self.held.copy()
        known[self.asked] = answers
        found = []
        for count, inside, place in zip(np.split(known, np.cumsum(self.sizes)[:-1]), self.inside, self.places, strict=True):
            found.append(np.zeros(len(inside)))
            found[-1][inside] = count[place]
        return found


def _tidy_group(of_group: Callable[..., pa.Table]) -> Callable[..., pa.Table]:
    """A function of one group that returns its memory before the next group comes."""

    @wraps(of_group)
    def tidied(group: pa.Table, *others) -> pa.Table:
        try:
            return of_group(group, *others)
        finally:
            return_memory()

    return tidied


_ASKED_SCHEMA = "slice long, part long, n long, runs binary, times binary"
_ANSWER_SCHEMA = "slice long, part long, n long, counts binary"


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers of 0 to 2^63 - 1, compressed with equal bytes of all of them side by side."""
    planes = np.zeros((8, len(numbers)), np.uint8)
    for k in range((int(numbers.max(initial=0)).bit_length() + 7) // 8):
        planes[k] = numbers >> (8 * k)
    return pa.compress(planes, "zstd", asbytes=True)


def _unpacked(column: pa.ChunkedArray, sizes: list[int]) -> list[np.ndarray]:
    found = []
    for data, n in zip(column.to_pylist(), sizes, strict=True):
        numbers = np.zeros(n, np.int64)
        for k, plane in enumerate(np.frombuffer(pa.decompress(data, 8 * n, "zstd"), np.uint8).reshape(8, n)):
            if plane.any():
                numbers |= plane.astype(np.int64) << (8 * k)
        found.append(numbers)
    return found


@_tidy_group
def _ask(texts: pa.Table, shared: Broadcast, parts: int) -> pa.Table:
    """The runs of a slice whose counts no worker holds, by part, and how often training texts have them."""
    runs = SliceRuns(texts, shared, parts)
    training = ~texts["held_out"].to_numpy()
    times = runs.times(np.repeat(training, np.diff(runs.tokens.row_first)).astype(float))
    # 56 bits tell runs apart; in order, their differences are short.
    short = (runs.runs >> np.uint64(8)).view(np.int64)
    used = np.flatnonzero(np.diff(runs.edges))
    cuts = [slice(runs.edges[k], runs.edges[k + 1]) for k in used]
    return pa.table({
        "slice": pa.array([texts["slice"][0].as_py()] * len(used), pa.int64()),
        "part": pa.array(used, pa.int64()),
        "n": pa.array(np.diff(runs.edges)[used], pa.int64()),
        "runs": pa.array([_packed(np.diff(short[cut], prepend=0)) for cut in cuts], pa.binary()),
        "times": pa.array([_packed(times[cut]) for cut in cuts], pa.binary()),
    })


@_tidy_group
def _answer(asked: pa.Table) -> pa.Table:
    """The count of every run of a part over all training texts, in the order in which each slice asked."""
    sizes = asked["n"].to_pylist()
    runs = np.concatenate([np.cumsum(r) for r in _unpacked(asked["runs"], sizes)])
    _, place = np.unique(runs, return_inverse=True)
    counts = np.bincount(place, np.concatenate(_unpacked(asked["times"], sizes)))[place].astype(np.int64)
    answers = [_packed(a) for a in np.split(counts, np.cumsum(sizes)[:-1])]
    return asked.select(["slice", "part", "n"]).append_column("counts", pa.array(answers, pa.binary()))


def _log_probabilities(counts: list[np.ndarray], inside: list[np.ndarray], tokens: int) -> np.ndarray:
    """The log10 probability of every token after the two before it, from the counts of the runs it ends."""
    share = np.maximum(counts[0], 1.0) / (tokens + 1.0)
    # Weight that longer runs can't use falls to the next shorter one.
    chance, spare = np.zeros(len(share)), np.zeros(len(share))
    for size in range(len(MIXTURE), 1, -1):
        context = np.concatenate([[0.0], counts[size - 2][:-1]])
        known = inside[size - 1] & (context > 0)
        spare += MIXTURE[len(MIXTURE) - size]
        chance += np.where(known, spare * np.minimum(counts[size - 1] / np.maximum(context, 1.0), 1.0), 0.0)
        spare = np.where(known, 0.0, spare)
    return np.log10(chance + (spare + MIXTURE[-1]) * share)


_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double"


@_tidy_group
def _score(texts: pa.Table, answers: pa.Table, shared: Broadcast, parts: int) -> pa.Table:
    runs = SliceRuns(texts, shared, parts)
    answers = answers.sort_by("part")
    found = _unpacked(answers["counts"], answers["n"].to_pylist())
    counts = runs.counts(np.concatenate([np.zeros(0, np.int64), *found]))
    first = runs.tokens.row_first

    def per_row(values: np.ndarray) -> pa.Array:
        return pa.array(np.add.reduceat(values, first[:-1]))

    logs = _log_probabilities(counts, runs.inside, shared.value[0].tokens)
    return pa.table({
        "doc_id": texts["doc_id"], "held_out": texts["held_out"], "n_tokens": pa.array(np.diff(first)),
        "n_known": per_row((counts[0] > 0).astype(np.int64)), "base": per_row(np.log10(counts[0] + 1.0)), "score": per_row(logs),
    })


def score_texts(docs: DataFrame, held_out: Column, capacity: int = 1_000_000, text: str = "text") -> DataFrame:
    """Every document scored by a model of those not ``held_out``.

    ``doc_id, held_out, n_tokens, n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability with one added to every
    single-word count) and ``score`` (log10 probability by the n-gram model).
    """
    spark = docs.sparkSession
    held = F.coalesce(held_out, F.lit(False))
    with settings(spark, _DELETE_SHUFFLED):
        model = LanguageModel(docs.where(~held), capacity, text)
    shared = spark.sparkContext.broadcast((model.filter, model.frequent))
    slices = 1 + (docs.agg(F.sum(F.octet_length(docs[text]))).first()[0] or 0) // _SLICE_BYTES
    parts = 1 + slices // 8
    texts = docs.select(
        F.pmod(F.xxhash64(docs["doc_id"], docs[text]), F.lit(slices)).alias("slice"),
        docs["doc_id"].cast("long").alias("doc_id"), held.alias("held_out"), docs[text].alias("text"),
    )
    asked = texts.groupBy("slice").applyInArrow(lambda group: _ask(group, shared, parts), _ASKED_SCHEMA)
    answers = asked.groupBy("part").applyInArrow(_answer, _ANSWER_SCHEMA)
    folder = run_folder(spark, "scored-texts")
    (
        texts.groupBy("slice").cogroup(answers.groupBy("slice"))
        .applyInArrow(lambda group, counts: _score(group, counts, shared, parts), _SCORE_SCHEMA)
        .write.parquet(folder)
    )
    shared.unpersist()
    nothing = math.log10(model.tokens + model.distinct + 1)
    return spark.read.schema(_SCORE_SCHEMA).parquet(folder).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * F.lit(nothing)).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """All documents scored; one in seven, by a checksum of its id, is held out of the model."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(spark.read.parquet(f"{root}/documents.parquet"), held_out)
