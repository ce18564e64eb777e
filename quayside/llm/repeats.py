"""Removal of long passages that occur more than once.

Every byte covered by a string of ``length`` bytes that also starts somewhere
else, in the same document or another, is removed.  Matches never cross
documents and are judged on the input.

This is the first level of a blockwise suffix array, cut off at ``length``
bytes.  A difference cover picks 12 of every 133 positions such that any two
equal strings of ``length`` bytes hold a picked position at the same place.
Ranking the short strings at the picked positions settles most suffixes at
once: one without a repeated picked string in reach has no equal.  The
suffixes left are sorted one bucket at a time, where equals become
neighbours.  Ranks are fingerprints instead of lexicographic numbers, which
leaves equality, the only thing asked for, unchanged.

Different strings may have one fingerprint, so the strings found are compared
byte by byte at the end.  Each belongs to the smallest short gram inside it;
neighbours with the same one travel as a single piece of text, and equal
strings meet under their gram.  A start without an equal there is taken back.

Texts are packed into slices of about a megabyte.  A slice sends each distinct
fingerprint once and gets one bit back for it, so a passage that many
documents share costs one entry per slice, and no task holds more than a
bucket.  A NULL text is empty.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.arrays import Fingerprints, text_slices
from quayside.sources.workspace import run_folder

#: A perfect difference cover: every difference modulo 133 occurs between two members.
COVER = (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109)
PERIOD = 133
LENGTH = 200
SLICE_BYTES = 1 << 20
#: Fingerprints that a task sorts at a time, on average.
BUCKET_KEYS = 1 << 21
#: Leading bits of a fingerprint that are compared, for short and for full strings.
PRINT_BITS = (56, 64)
GRAM = 16
#: Bytes of pieces that a task remembers having sent.
SENT_BYTES = 16 << 20
_PICKED = np.zeros(PERIOD, bool)
_PICKED[list(COVER)] = True


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring documents as slices of bytes with offsets."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for at, to, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
            number += 1
            ids = pa.ListArray.from_arrays(pa.array([0, to - at], pa.int32()), batch.column("doc_id")[at:to])
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), ids, pa.array([data.tobytes()], pa.binary()), pa.array([offsets.tobytes()], pa.binary())],
                ["slice", "ids", "data", "offsets"],
            )


class _Slice:
    """Fingerprints asked for by one slice; built the same way each time it is read."""

    def __init__(self, data: bytes, offsets: bytes, length: int, print_bits: tuple[int, int]):
        self.data = np.frombuffer(data, np.uint8)
        self.offsets = np.frombuffer(offsets, np.int64)
        self.length = length
        self.masks = {size: np.uint64((1 << 64) - (1 << (64 - b))) for size, b in zip((length - PERIOD + 1, length), print_bits)}
        self.prints = Fingerprints(self.data, seed=1)
        self.end = np.repeat(self.offsets[1:], np.diff(self.offsets))  # of each byte's document

    def picked(self) -> np.ndarray:
        """Positions of the cover whose short string ends inside the document."""
        at = np.arange(len(self.data))
        return at[_PICKED[at % PERIOD] & (at + self.length - PERIOD + 1 <= self.end)]

    def open_starts(self, picked: np.ndarray, repeated: np.ndarray) -> np.ndarray:
        """Starts of full-length strings with a repeated picked string in reach."""
        reach = np.zeros(len(self.data) + 1, np.int64)
        np.add.at(reach, np.maximum(picked[repeated] - PERIOD + 1, 0), 1)
        np.add.at(reach, picked[repeated] + 1, -1)
        inside = np.cumsum(reach[:-1]) > 0
        return np.flatnonzero(inside & (np.arange(len(self.data)) + self.length <= self.end))

    def keys(self, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted distinct fingerprints, which of them each start has, and how many starts each has."""
        prints = self.prints.of(starts, starts + size) & self.masks[size]
        return np.unique(prints, return_inverse=True, return_counts=True)

    def pieces(self, starts: np.ndarray) -> Iterator[tuple[int, int, int, bytes]]:
        """``gram, place of the gram, first start, bytes`` of neighbouring starts with the same smallest gram.

        The gram depends on a string's bytes alone, and so does its distance from the string's start.
        """
        if not len(starts):
            return
        at = np.arange(len(self.data) - GRAM + 1)
        grams = self.prints.of(at, at + GRAM)
        # The first of the smallest grams, by half of the fingerprint, with its place in the other half.
        least = (grams >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
        window, span = self.length - GRAM + 1, 1
        while 2 * span <= window:
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        least = np.minimum(least[: len(least) - window + span], least[window - span :])
        place = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.flatnonzero((np.diff(place) != 0) | (np.diff(starts) != 1)) + 1
        first, last = np.append(0, new), np.append(new - 1, len(starts) - 1)
        keys, text = grams[place[first]].view(np.int64), self.data.tobytes()
        for key, middle, a, b in zip(*(v.tolist() for v in (keys, place[first], starts[first], starts[last])), strict=True):
            yield key, middle, a, text[a : b + self.length]


def _parts(keys: np.ndarray, bits: int) -> np.ndarray:
    """Where each bucket (by leading bits) begins in sorted keys."""
    firsts = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.zeros(1, np.uint64)
    return np.append(np.searchsorted(keys, firsts), len(keys))


def _answered(answers: list | None, keys: np.ndarray, counts: np.ndarray, bits: int) -> np.ndarray:
    """Which distinct keys occur more than once anywhere."""
    repeated, begins = counts > 1, _parts(keys, bits)
    for answer in answers or ():
        a, b = begins[answer["bucket"]], begins[answer["bucket"] + 1]
        repeated[a:b] |= np.unpackbits(np.frombuffer(answer["bits"], np.uint8), count=b - a).astype(bool)
    return repeated


def _stages(
    row: dict, length: int, print_bits: tuple[int, int], bits: int, upto: int
) -> tuple[_Slice, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A slice's questions at stage ``upto``, with the earlier answers applied."""
    piece = _Slice(row["data"], row["offsets"], length, print_bits)
    starts, size = piece.picked(), length - PERIOD + 1
    keys, which, counts = piece.keys(starts, size)
    if upto:
        repeated = _answered(row["first"], keys, counts, bits)
        starts = piece.open_starts(starts, repeated[which])
        keys, which, counts = piece.keys(starts, length)
    return piece, starts, keys, which, counts


def _ask(length: int, print_bits: tuple[int, int], bits: int, stage: int) -> Callable:
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                _, _, keys, _, _ = _stages(row, length, print_bits, bits, stage)
                begins = _parts(keys, bits)
                full = np.flatnonzero(np.diff(begins))
                # Differences of sorted keys, byte by byte, compress well on their way.
                sent = [
                    np.diff(keys[begins[b] : begins[b + 1]], prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()
                    for b in full
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["slice"]] * len(full), pa.int64()), pa.array(full.astype(np.int32)), pa.array(sent, pa.binary())],
                    ["slice", "bucket", "keys"],
                )

    return ask


def _sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorts one bucket at a time and tells each slice which of its keys have an equal neighbour."""
    bucket, slices, held = None, [], []

    def sort() -> Iterator[pa.RecordBatch]:
        if len(held) > 1:
            keys = np.concatenate(held)
            order = np.argsort(keys, kind="stable")
            same = keys[order][1:] == keys[order][:-1]
            repeated = np.zeros(len(keys), bool)
            repeated[order[1:][same]] = repeated[order[:-1][same]] = True
            parts = np.split(repeated, np.cumsum([len(h) for h in held])[:-1])
            found = [(s, np.packbits(p).tobytes()) for s, p in zip(slices, parts, strict=True) if p.any()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([s for s, _ in found], pa.int64()), pa.array([bucket] * len(found), pa.int32()),
                 pa.array([b for _, b in found], pa.binary())],
                ["slice", "bucket", "bits"],
            )

    for batch in batches:
        for k in range(batch.num_rows):
            b = batch.column("bucket")[k].as_py()
            if b != bucket:
                yield from sort()
                bucket, slices, held = b, [], []
            slices.append(batch.column("slice")[k].as_py())
            steps = np.frombuffer(batch.column("keys")[k].as_py(), np.uint8).reshape(8, -1).T
            held.append(np.cumsum(np.ascontiguousarray(steps).view(np.uint64).ravel(), dtype=np.uint64))
    yield from sort()


def _unsent(piece: _Slice, starts: np.ndarray, sent: dict[bytes, int]) -> list[dict]:
    """Pieces of a slice; one that this task has already sent twice is known to have an equal."""
    new: dict[bytes, dict] = {}
    for gram, place, first, text in piece.pieces(starts):
        if text in new:
            new[text]["times"] += 1
        elif sent.get(text, 0) < 2:
            new[text] = {"gram": gram, "lead": place - first, "first": first, "times": 1, "bytes": text}
    if sum(map(len, sent)) > SENT_BYTES:
        sent.clear()
    for text, found in new.items():
        sent[text] = sent.get(text, 0) + found["times"]
    return list(new.values())


def _remove(length: int, print_bits: tuple[int, int], bits: int) -> Callable:
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: dict[bytes, int] = {}
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                piece, starts, keys, which, counts = _stages(row, length, print_bits, bits, 1)
                starts = starts[_answered(row["second"], keys, counts, bits)[which]]
                if row["alone"]:
                    starts = np.setdiff1d(starts, row["alone"], assume_unique=True)
                cover = np.zeros(len(piece.data) + 1, np.int64)
                cover[starts] += 1
                cover[starts + length] -= 1  # starts are distinct, and so are their ends
                gone = np.cumsum(cover)[:-1] > 0
                # The first document of a slice carries the pieces of all.
                rows, pieces = [], None if row["alone"] else _unsent(piece, starts, sent)
                for doc, a, b in zip(row["ids"], piece.offsets[:-1], piece.offsets[1:], strict=True):
                    lost = gone[a:b]
                    spans = int(lost[:1].sum() + (lost[1:] & ~lost[:-1]).sum())
                    rows.append((row["slice"], doc, int(b - a), int(lost.sum()), spans, piece.data[a:b][~lost].tobytes(), pieces))
                    pieces = None
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _REMOVED.types, strict=True)], schema=_REMOVED
                )

    return remove


_PIECE = pa.struct({"gram": pa.int64(), "lead": pa.int32(), "first": pa.int32(), "times": pa.int32(), "bytes": pa.binary()})
_REMOVED = pa.schema({
    "slice": pa.int64(), "doc_id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(),
    "kept": pa.binary(), "pieces": pa.list_(_PIECE),
})


def _without_equal(length: int) -> Callable:
    """Starts whose string occurs nowhere else, from pieces sorted by their gram."""

    def lonely(group: dict[bytes, list[int]]) -> list[tuple[int, int]]:
        found = []
        single = [(text, lead, of, first) for text, (times, lead, of, first) in group.items() if times == 1]
        # Equal strings lie at the same distance from their gram, so one distance is compared at a time.
        for back in {lead - k for text, lead, _, _ in single for k in range(len(text) - length + 1)}:
            strings = Counter(
                text[lead - back : lead - back + length]
                for text, (_, lead, _, _) in group.items()
                if 0 <= lead - back <= len(text) - length
            )
            found += [
                (of, first + lead - back)
                for text, lead, of, first in single
                if 0 <= lead - back <= len(text) - length and strings[text[lead - back : lead - back + length]] == 1
            ]
        return found

    def without_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram, group = None, {}

        def compared() -> Iterator[pa.RecordBatch]:
            found = lonely(group)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], ["slice", "start"])

        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("gram", "bytes", "times", "lead", "slice", "first"))
            for key, text, times, *place in zip(*columns, strict=True):
                if key != gram:
                    yield from compared()
                    gram, group = key, {}
                if text in group:
                    group[text][0] += times
                else:
                    group[text] = [times, *place]
        yield from compared()

    return without_equal


def remove_repeats(docs: DataFrame, length: int = LENGTH, print_bits: tuple[int, int] = PRINT_BITS) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans`` and the bytes ``kept`` of every row of ``docs(doc_id, text)``.

    The result is exact whatever ``print_bits`` says; fewer bits leave more to the comparison of bytes.
    """
    if length < PERIOD + 16:
        raise ValueError(f"length must be at least {PERIOD + 16}")
    spark = docs.sparkSession
    packed = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"]).mapInArrow(
        _pack, "slice long, ids array<long>, data binary, offsets binary"
    )
    # Bucketing keeps the texts where they are while the answers come to them.
    name = f"repeat_slices_{uuid.uuid4().hex}"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed.write.format("parquet").option("compression", "zstd").bucketBy(parts, "slice").saveAsTable(name)
    slices = spark.table(name)
    keys = slices.count() * SLICE_BYTES * len(COVER) // PERIOD
    bits = max(0, (keys // BUCKET_KEYS).bit_length())

    def answers(asked: DataFrame, stage: str) -> DataFrame:
        folder = run_folder(spark, f"repeats-{stage}")
        (
            asked.repartition("bucket")
            .sortWithinPartitions("bucket", "slice")
            .mapInArrow(_sort_buckets, "slice long, bucket int, bits binary")
            .groupBy("slice")
            .agg(F.collect_list(F.struct("bucket", "bits")).alias(stage))
            .write.parquet(folder)
        )
        return spark.read.schema(f"slice long, {stage} array<struct<bucket: int, bits: binary>>").parquet(folder)

    question = "slice long, bucket int, keys binary"
    first = answers(slices.mapInArrow(_ask(length, print_bits, bits, 0), question), "first")
    met = slices.join(first, "slice", "left")
    second = answers(met.mapInArrow(_ask(length, print_bits, bits, 1), question), "second")
    met = met.join(second, "slice", "left")

    def stored(df: DataFrame, name: str) -> DataFrame:
        folder = run_folder(spark, f"repeats-{name}")
        df.write.option("compression", "zstd").parquet(folder)
        return spark.read.schema(df.schema).parquet(folder)

    schema = (
        "slice long, doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, "
        "pieces array<struct<gram: long, lead: int, first: int, times: int, bytes: binary>>"
    )
    remove = _remove(length, print_bits, bits)
    left = stored(met.withColumn("alone", F.lit(None).cast("array<long>")).mapInArrow(remove, schema), "removed")
    alone = stored(
        left.select("slice", F.explode("pieces").alias("piece"))
        .select("slice", "piece.*")
        .repartition("gram")
        .sortWithinPartitions("gram")
        .mapInArrow(_without_equal(length), "slice long, start long")
        .groupBy("slice")
        .agg(F.collect_list("start").alias("alone")),
        "alone",
    )
    if not alone.isEmpty():
        mended = stored(met.join(alone, "slice").mapInArrow(remove, schema), "mended")
        left = left.join(alone, "slice", "left_anti").unionByName(mended)
    spark.sql(f"DROP TABLE {name}")
    return left.drop("slice", "pieces")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is removed from every document, with a digest of what is left."""
    left = remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
