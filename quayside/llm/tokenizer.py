"""Byte-level BPE encoding and decoding of text columns.

A text is split into pre-tokens.  The distinct pre-tokens of a batch are first
looked up together in a minimal perfect hash over the vocabulary; those that
are no vocabulary entry are merged pair by pair, lowest rank first, with a
heap over a linked list of byte positions.  Ids equal those of ``tiktoken``'s
``encode_ordinary`` for the same rank file and pattern.

Texts of any length are encoded whole; a NULL or empty text has no tokens.
"""

from __future__ import annotations

import base64
import os
import re
import struct
import sys
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.llm.arrays import Fingerprints, mix, return_memory, text_slices, tidy

#: How the byte-level vocabularies split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The same split in the faster standard engine, for texts without the rare
#: characters that the two engines class differently.
_PLAIN_PATTERN = re.compile(
    r""" ?[^\W\d_]+|'s|'t|'re|'ve|'m|'ll|'d| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"""
)
_split_any = regex.compile(SPLIT_PATTERN)
#: Pre-tokens remembered by a worker before it starts afresh (memory only).
MEMO_ENTRIES = 500_000


def _rare_characters() -> np.ndarray:
    """A flag per code point: True where the two engines class a character differently."""
    every = "".join(chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000)
    rare = np.zeros(sys.maxunicode + 1, bool)
    for ours, plain in ((r"\s", r"\s"), (r"\p{L}", r"[^\W\d_]"), (r"\p{N}", r"\d")):
        rare[[ord(c) for c in set(regex.findall(ours, every)) ^ set(re.findall(plain, every))]] = True
    return rare


class PerfectHash:
    """Minimal perfect hash of byte strings: every key has its own slot of ``len(keys)``.

    Keys fall into small buckets; each bucket, largest first, gets the first
    displacement that sends all its keys to free slots.
    """

    def __init__(self, keys: list[bytes]):
        self.n = len(keys)
        hashed = self._hash(keys)
        assert len(np.unique(hashed)) == self.n
        n_buckets = self.n // 4 + 1
        bucket = (hashed % np.uint64(n_buckets)).astype(np.int64)
        self.shift = np.zeros(n_buckets, np.uint64)
        self.key_at = np.zeros(self.n, np.int64)
        free = np.ones(self.n, bool)
        order = np.argsort(bucket, kind="stable")
        sizes = np.bincount(bucket, minlength=n_buckets)
        begins = np.concatenate([[0], np.cumsum(sizes)])
        for b in np.argsort(-sizes, kind="stable"):
            members = order[begins[b] : begins[b + 1]]
            if not len(members):
                break
            tried, step = 0, 64
            while True:
                shifts = np.arange(tried, tried + step, dtype=np.uint64)
                slots = self._slot(hashed[members][None, :], shifts[:, None])
                good = free[slots].all(1)
                if len(members) > 1:
                    ordered = np.sort(slots, 1)
                    good &= (ordered[:, 1:] != ordered[:, :-1]).all(1)
                if good.any():
                    k = int(good.argmax())
                    break
                tried += step
                step = min(step * 4, 1 << 16)
            self.shift[b] = shifts[k]
            free[slots[k]] = False
            self.key_at[slots[k]] = members

    @staticmethod
    def _hash(keys: list[bytes]) -> np.ndarray:
        ends = np.cumsum([len(k) for k in keys])
        starts = np.concatenate([[0], ends[:-1]])
        return Fingerprints(np.frombuffer(b"".join(keys), np.uint8)).of(starts, ends)

    def _slot(self, hashed: np.ndarray, shift: np.ndarray) -> np.ndarray:
        return (mix(hashed + shift * np.uint64(0xA0761D6478BD642F)) % np.uint64(self.n)).astype(np.int64)

    def lookup(self, keys: list[bytes]) -> np.ndarray:
        """The only key number that each string can have; the caller compares the strings."""
        hashed = self._hash(keys)
        return self.key_at[self._slot(hashed, self.shift[(hashed % np.uint64(len(self.shift))).astype(np.int64)])]


class BytePairEncoder:
    """A vocabulary of byte strings; a token's id is its merge rank."""

    def __init__(self, vocabulary: dict[bytes, int]):
        self.vocabulary = vocabulary
        self.tokens = list(vocabulary)
        self.hash = PerfectHash(self.tokens)
        self._ready()

    def _ready(self) -> None:
        self.memo: dict[str, bytes] = {}
        self.packed_of = {t: struct.pack("<I", i) for t, i in self.vocabulary.items()}
        self.pair_ranks = np.full((256, 256), -1, np.int64)
        for token, rank in self.vocabulary.items():
            if len(token) == 2:
                self.pair_ranks[token[0], token[1]] = rank
        self.bytes_of = {i: t for t, i in self.vocabulary.items()}
        self.rare = _rare_characters()

    def __getstate__(self):
        return {k: self.__dict__[k] for k in ("vocabulary", "tokens", "hash")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._ready()
        return_memory()

    def merge(self, piece: bytes, waiting: list[int]) -> bytes:
        """Packed ids of one pre-token that is not in the vocabulary.

        ``waiting`` holds the rank of each pair of neighbouring bytes, or -1.
        """
        rank_of, n = self.vocabulary.get, len(piece)
        after, before = list(range(1, n + 2)), list(range(-1, n))
        heap = [(r << 32) | i for i, r in enumerate(waiting) if r >= 0]
        heapify(heap)
        while heap:
            top = heappop(heap)
            i = top & 0xFFFFFFFF
            if waiting[i] != top >> 32:
                continue
            gone = after[i]
            right = after[i] = after[gone]
            waiting[gone] = waiting[i] = -1
            if right < n:
                before[right] = i
                r = rank_of(piece[i : after[right]])
                if r is not None:
                    waiting[i] = r
                    heappush(heap, (r << 32) | i)
            if i:
                left = before[i]
                r = rank_of(piece[left:right])
                if r is None:
                    waiting[left] = -1
                else:
                    waiting[left] = r
                    heappush(heap, (r << 32) | left)
        ids, i = [], 0
        while i < n:
            ids.append(self.packed_of[piece[i : after[i]]])
            i = after[i]
        return b"".join(ids)

    def _has_rare(self, text: str) -> bool:
        return bool(self.rare[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")].any())

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        result, at = [], 0
        while at < len(texts):
            group, held = [], 0
            while at < len(texts) and held < 2_000_000:
                group.append(texts[at] or "")
                held += len(group[-1])
                at += 1
            if self._has_rare("".join(group)):
                split = [(_split_any if self._has_rare(t) else _PLAIN_PATTERN).findall(t) for t in group]
            else:
                split = list(map(_PLAIN_PATTERN.findall, group))
            self._learn(split)
            result += [b"".join(map(self.memo.__getitem__, pieces)) for pieces in split]
        return result

    def _learn(self, split: list[list[str]]) -> None:
        memo, new = self.memo, set().union(*split)
        if len(memo) + len(new) > MEMO_ENTRIES:
            memo.clear()
        new = [p for p in new if p not in memo]
        if not new:
            return
        raw = [p.encode("utf-8", "surrogatepass") for p in new]
        joined = np.frombuffer(b"".join(raw) + b"\0", np.uint8)
        pairs = self.pair_ranks[joined[:-1], joined[1:]].tolist()
        at = 0
        for piece, b, k in zip(new, raw, self.hash.lookup(raw).tolist(), strict=True):
            to = at + len(b)
            if self.tokens[k] == b:
                memo[piece] = self.packed_of[b]
            else:
                memo[piece] = self.merge(b, [*pairs[at : to - 1], -1])
            at = to

    def decode(self, packed: bytes | None) -> bytes:
        """The bytes that the packed ids stand for."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(packed or b"", "<u4").tolist()))


def load_ranks(path: str) -> BytePairEncoder:
    """The encoder of a rank file: lines of a base64 token and its id."""
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return BytePairEncoder({base64.b64decode(token): int(rank) for token, rank in pairs})


def _in_slices(texts: pa.Array, encoder: BytePairEncoder) -> pa.Array:
    """Packed ids of a whole batch; about a megabyte of text at a time becomes Python strings."""
    slices = (texts[at:to].to_pylist() for at, to, _, _ in text_slices(texts, 1 << 20))
    return pa.concat_arrays([pa.array([], pa.binary()), *(pa.array(encoder.encode_batch(t), pa.binary()) for t in slices)])


class TokenColumns:
    """Column functions of one vocabulary, sent once to every executor."""

    def __init__(self, spark: SparkSession, encoder: BytePairEncoder):
        self.shared = spark.sparkContext.broadcast(encoder)

    def encode(self, text: Column) -> Column:
        """Token ids as binary, four little-endian bytes each (NULL text: empty)."""
        shared = self.shared

        @F.arrow_udf("binary")
        def encode(texts: pa.Array) -> pa.Array:
            return _in_slices(texts, shared.value)

        return encode(text)

    def decode(self, ids: Column) -> Column:
        """The encoded bytes of a column made by :meth:`encode`."""
        shared = self.shared

        @F.arrow_udf("binary")
        def decode(packed: pa.Array) -> pa.Array:
            return pa.array((shared.value.decode(p.as_py()) for p in packed), pa.binary())

        return decode(ids)

    def round_trip(self, text: Column) -> Column:
        """A struct of the ``ids`` of a text and the bytes ``decoded`` from them, in one pass."""
        shared = self.shared

        @F.arrow_udf("ids binary, decoded binary")
        def round_trip(texts: pa.Array) -> pa.Array:
            ids = _in_slices(texts, shared.value)
            decoded = pa.array((shared.value.decode(p.as_py()) for p in ids), pa.binary())
            return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        return round_trip(text)


def tokenize(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (packed binary) and ``n_tokens`` in place of any columns so named.

    Rows leave a worker about a megabyte of text at a time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_ranks(rank_file))
    kept = [field for field in docs.schema.fields if field.name not in ("token_ids", "n_tokens")]
    names = [field.name for field in kept]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, _, _ in text_slices(batch.column(text), 1 << 20):
                rows = batch.slice(at, to - at)
                ids = pa.array(shared.value.encode_batch(rows.column(text).to_pylist()), pa.binary())
                counts = pc.divide(pc.binary_length(ids), 4).cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [*rows.select(names).columns, ids, counts], [*names, "token_ids", "n_tokens"]
                )

    return docs.mapInArrow(tidy(encode), StructType(kept).add("token_ids", "binary").add("n_tokens", "long"))


def default_rank_file() -> str:
    """The 50k byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of ids and bytes."""
    columns = TokenColumns(spark, load_ranks(default_rank_file()))
    docs = spark.read.parquet(f"{root}/documents.parquet")
    coded = docs.select("doc_id", columns.round_trip(F.col("text")).alias("coded"))
    return coded.select(
        "doc_id",
        (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )
