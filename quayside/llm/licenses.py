"""Licence notices in texts, retrieved by MinHash bands and verified exactly.

Texts and notices are compared as five-word shingles, with letter case and
everything but letters and digits left out.  Overlapping windows as long as a
notice slide over the text; a window whose minimum under any of eight random
orders equals a notice's is a candidate.  A window of similarity 0.8 is
missed with a chance below one in 300,000.  A candidate counts when at least
0.8 of the notice's shingles lie in the text around it.  A notice of fewer
than five words is one shingle and found wherever all its words stand.

Whole texts are scanned; a notice never spans two texts.  A NULL or empty
text has no licence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quayside.llm.arrays import Fingerprints, lower_ascii, mix, text_slices, words
from quayside.llm.license_texts import LICENSE_NOTICES

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
_BANDS = 8
_random = np.random.default_rng(8)
_ORDER = _random.integers(0, 1 << 63, (_BANDS, 2), np.uint64) * np.uint64(2) + np.uint64(1)
_FACTOR = _random.integers(0, 1 << 63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
#: Words are runs of ASCII letters, digits and bytes of other letters.
_BETWEEN = ~np.array([chr(c).isalnum() and c < 128 or c >= 128 for c in range(256)])
_MATCH_FIELDS = ("license", "first_word", "containment")
_MATCH = pa.struct([("license", pa.string()), ("first_word", pa.int64()), ("containment", pa.float64())])


def _hashed(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and each row's first word."""
    starts, ends, first = words(data, offsets, _BETWEEN)
    return Fingerprints(lower_ascii(data)).of(starts, ends), first


def _shingled(hashed: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash of the ``size`` words from every word on."""
    n = max(0, len(hashed) - size + 1)
    joined = np.zeros(n, np.uint64)
    for k in range(size):
        joined = mix(joined + hashed[k : k + n] * _FACTOR[k])
    return joined


def _fullest(places: list[int], shingles: list[int], length: int) -> tuple[int, int, int]:
    """Most different shingles within ``length`` words, and the first and last index of that stretch."""
    held: Counter = Counter()
    best, first = (0, 0, 0), 0
    for last, shingle in enumerate(shingles):
        held[shingle] += 1
        while places[last] - places[first] >= length:
            held[shingles[first]] -= 1
            if not held[shingles[first]]:
                del held[shingles[first]]
            first += 1
        if len(held) > best[0]:
            best = len(held), first, last
    return best


class LicenseScanner:
    """Notices indexed by the minima of their shingles."""

    def __init__(self, notices: Sequence[tuple[str, str]] = LICENSE_NOTICES):
        self.names, self.sets, self.lengths, self.short = [], [], [], []
        for name, notice in notices:
            data = np.frombuffer(notice.encode(), np.uint8)
            hashed, _ = _hashed(data, np.array([0, len(data)]))
            if not len(hashed):
                raise ValueError(f"a notice needs words: {notice!r}")
            if len(hashed) < SHINGLE_WORDS:
                self.short.append((name, len(hashed), _shingled(hashed, len(hashed))[0]))
                continue
            self.names.append(name)
            self.sets.append(np.unique(_shingled(hashed)))
            self.lengths.append(len(hashed) - SHINGLE_WORDS + 1)
        self.sizes = sorted({len(s) for s in self.sets})

    def scan(self, data: np.ndarray, offsets: np.ndarray) -> list[list[dict]]:
        """Matches of every row, by place."""
        hashed, first = _hashed(data, offsets)
        joined = _shingled(hashed)
        found: list[list[dict]] = [[] for _ in range(len(offsets) - 1)]
        runs = {size: _shingled(hashed, size) for size in {size for _, size, _ in self.short}}
        for name, size, notice in self.short:
            for start in np.flatnonzero(runs[size] == notice).tolist():
                row = int(np.searchsorted(first, start, "right")) - 1
                if start + size <= first[row + 1]:
                    found[row].append(self._match(name, start - int(first[row]), 1.0, size))
        if not len(joined):
            return [self._best(f) for f in found]
        near = set()
        for a, b in _ORDER:
            ordered = (joined ^ a) * b
            for size in self.sizes:
                step = max(1, size // 8)
                minima = ordered
                if step > 1:
                    minima = np.minimum.reduceat(ordered, np.arange(0, len(ordered), step))
                width, blocks = 1, -(-size // step)
                while width < blocks:  # the minimum of neighbouring windows covers both
                    shift = min(width, blocks - width)
                    minima = np.minimum(minima, np.append(minima[shift:], np.full(min(shift, len(minima)), minima[-1])))
                    width += shift
                for t, members in enumerate(self.sets):
                    if len(members) == size:
                        hits = np.flatnonzero(minima == ((members ^ a) * b).min()) * step
                        near.update((t, int(p) // size) for p in hits)
        seen: set[tuple[int, int, int, int]] = set()
        for t, place in sorted(near):
            members, size = self.sets[t], len(self.sets[t])
            at = place * size
            lowest, highest = np.searchsorted(first, [max(0, at - size), min(at + 2 * size, len(joined) - 1)], "right") - 1
            for row in range(int(lowest), min(int(highest), len(found) - 1) + 1):
                begin = max(at - size, int(first[row]))
                end = min(at + 3 * size, int(first[row + 1]) - SHINGLE_WORDS + 1)
                if end <= begin:
                    continue
                places = np.flatnonzero(np.isin(joined[begin:end], members)) + begin
                for start, last, share in self._copies(t, places.tolist(), joined[places].tolist()):
                    if (t, row, start, last) not in seen:
                        seen.add((t, row, start, last))
                        span = last - start + SHINGLE_WORDS
                        found[row].append(self._match(self.names[t], start - int(first[row]), share, span))
        return [self._best(f) for f in found]

    def _copies(self, t: int, places: list[int], shingles: list[int]) -> Iterator[tuple[int, int, float]]:
        """First and last shingle and containment of every copy of a notice, the fullest first."""
        size, open_ = len(self.sets[t]), [(places, shingles)]
        while open_:
            places, shingles = open_.pop()
            share = len(set(shingles)) / size
            if share < CONTAINMENT:
                continue
            most, first, last = _fullest(places, shingles, self.lengths[t])
            if most / size < CONTAINMENT:  # words were put in between
                yield places[0], min(places[-1], places[0] + size - 1), share
                continue
            yield places[first], places[last], most / size
            open_ += [(places[:first], shingles[:first]), (places[last + 1 :], shingles[last + 1 :])]

    @staticmethod
    def _match(name: str, first_word: int, containment: float, n_words: int) -> dict:
        return {"license": name, "first_word": first_word, "containment": containment, "n_words": n_words}

    @staticmethod
    def _best(matches: list[dict]) -> list[dict]:
        """Of matches that share words, such as two versions of a licence, the fullest, then the longest."""
        kept: list[dict] = []
        for match in sorted(matches, key=lambda m: (-m["containment"], -m["n_words"], m["first_word"], m["license"])):
            start, end = match["first_word"], match["first_word"] + match["n_words"]
            if all(end <= k["first_word"] or k["first_word"] + k["n_words"] <= start for k in kept):
                kept.append(match)
        return [{k: m[k] for k in _MATCH_FIELDS} for m in sorted(kept, key=lambda m: m["first_word"])]


def scan_licenses(docs: DataFrame, scanner: LicenseScanner | None = None) -> DataFrame:
    """``doc_id`` and the ``matches`` (licence, first word, containment) of every row of ``docs(doc_id, text)``."""
    scanner = scanner or LicenseScanner()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, data, offsets in text_slices(batch.column("text")):
                matches = pa.array(scanner.scan(data, offsets), pa.list_(_MATCH))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[at:to], matches], ["doc_id", "matches"])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"]).mapInArrow(
        scan, "doc_id long, matches array<struct<license: string, first_word: bigint, containment: double>>"
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices in every document."""
    found = scan_licenses(spark.read.parquet(f"{root}/documents.parquet"))
    return found.selectExpr("doc_id", "size(matches) AS n_matches", "matches")
