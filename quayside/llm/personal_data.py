"""Personal data in texts: exact patterns, then a semi-Markov random field.

Emails, IP addresses, card and phone numbers with a plain form are found by
patterns.  A semi-Markov conditional random field looks at the words around
digits and ``@``: every stretch of up to five words is a candidate segment
with features of the whole span, and dynamic programming picks boundaries and
types jointly.  Its segments add spans, such as phone numbers without a
country code and secret keys; spans of the patterns always stay.

Positions count code points, end exclusive.  A NULL or empty text has no
spans.  Texts are searched whole, in time linear in their length.
"""

from __future__ import annotations

import hashlib
import random
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
TYPES = ("none", *KINDS, "secret")
LONGEST_SEGMENT = 5
#: Words of a run whose candidates are held at a time; results don't depend on it.
REGION_WORDS = 500
#: How much more likely a segment must be than no entity to be added, as log odds.
MARGIN = 2.0

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")
_WORD = re.compile(r"\S+")
_OUTER = " \t\r\n\"'`.,;:!?<>[]{}*#$%&|=/\\"


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    odd, even = map(int, digits[-1::-2]), (2 * int(d) for d in digits[-2::-2])
    return (sum(odd) + sum(d - 9 * (d > 9) for d in even)) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            found.append((start, domain.end()))
        # Characters before this sign cannot belong to a later address.
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return found


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every plain form, in order; kinds index ``KINDS``."""
    spans = [(a, 0, b) for a, b in _emails(text)]
    if _MARK.search(text):
        spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
                  if all(len(p) <= 3 and int(p or 0) <= 255 for p in (q.lstrip("0") for q in m[0].split(".")))]
        for m in _CARD.finditer(text):
            digits = _digits(m[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((m.start(), 2, m.end()))
        spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(spans)


_SECRET_WORDS = {"token", "key", "secret", "password", "passwd", "apikey", "api_key"}
_PHONE_WORDS = {"phone", "tel", "call", "mobile", "fax", "telefon", "telefono", "appelez"}


def _span_features(span: str, before: list[str], words: int) -> list[float]:
    """Features of a whole candidate span and the two words before it."""
    digits = _digits(span)
    n, bare = len(digits), re.sub(r"[ ().+-]", "", span)
    context = {w.strip(_OUTER).lower() for w in before}
    dialled = bare.isdigit() and bare.isascii()
    hexlike = re.fullmatch(r"[0-9a-fA-F]{20,}|[A-Za-z0-9_]{24,}", span) is not None and n < len(span)
    address = re.fullmatch(r"[0-9]{1,3}(\.[0-9]{1,3}){3}", span) is not None
    return [
        1.0, words > 1, words > 2,
        re.fullmatch(r"[\w.%+-]+@[\w-]+(\.[\w-]+)+", span) is not None,
        address and all(int(p) <= 255 for p in span.split(".")), address,
        dialled and 14 <= n <= 19, dialled and 14 <= n <= 19 and passes_luhn(digits),
        dialled and 10 <= n <= 13, dialled and 7 <= n <= 9, dialled and n < 7,
        dialled and 10 <= n <= 13 and bool(re.search(r"[ ()-]", span)), span.startswith("+") and dialled,
        hexlike, hexlike and not context.isdisjoint(_SECRET_WORDS),
        dialled and 7 <= n <= 13 and not context.isdisjoint(_PHONE_WORDS),
        n == 0, not dialled and n > 0 and not hexlike,
    ]


def _segments(
    text: str, region: np.ndarray, before: list[str], first: int = 0, last: int | None = None
) -> list[tuple[int, int, int, int, list]]:
    """``(first word, word past the last, start, end, features)`` of the candidates that begin at words ``first`` to ``last``."""
    made = []
    last = len(region) if last is None else min(last, len(region))
    bounds = region[max(0, first - 2) : last + LONGEST_SEGMENT].tolist()
    lead = before if first < 2 else []
    words = lead + [text[a:b] for a, b in bounds[: last - max(0, first - 2)]]
    for i in range(first, last):
        here = i - max(0, first - 2)
        context = words[max(0, here + len(lead) - 2) : here + len(lead)]
        for j in range(i + 1, min(i + LONGEST_SEGMENT, len(region)) + 1):
            start, end = bounds[here][0], bounds[here + j - i - 1][1]
            while start < end and text[start] in _OUTER:
                start += 1
            while end > start and text[end - 1] in _OUTER:
                end -= 1
            made.append((i, j, start, end, _span_features(text[start:end], context, j - i)))
    return made


def _words_before(text: str, start: int) -> list[str]:
    """The last two whole words before a position, however long they are."""
    reach = 64
    while len(found := text[max(0, start - reach) : start].split()) < 3 and reach < start:
        reach *= 4
    return found[-2:]


def _regions(text: str) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Runs of neighbouring words that hold digits or ``@`` (start and end of each), and the two words before."""
    at = 0
    while mark := _MARK.search(text, at):
        start = mark.start()
        while start > at and not text[start - 1].isspace():
            start -= 1
        lead, region = _words_before(text, start), array("q")
        while word := _WORD.match(text, start):
            if not _MARK.search(word[0]):
                break
            region.extend(word.span())
            start = word.end()
            while start < len(text) and text[start].isspace():
                start += 1
        at = max(region[-1], mark.end())
        yield np.frombuffer(region, np.int64).reshape(-1, 2), lead


class SegmentModel:
    """Weights of span features for each type, with exact inference over segmentations."""

    def __init__(self, examples: list[tuple[str, list[tuple[int, int, int]]]], rounds: int = 120):
        """``examples``: texts and their ``(start, type, end)`` entities."""
        regions = []
        for text, entities in examples:
            known = {(a, b): t for a, t, b in entities}
            for region, before in _regions(text):
                segments = _segments(text, region, before)
                inside = np.zeros(len(region), bool)
                gold = np.zeros((len(segments), len(TYPES)))
                for k, (i, j, a, b, _) in enumerate(segments):
                    if (a, b) in known and not inside[i:j].any():
                        gold[k, known[a, b]] = 1
                        inside[i:j] = True
                for k, (i, j, *_) in enumerate(segments):
                    gold[k, 0] = j == i + 1 and not inside[i]
                regions.append((segments, np.array([s[4] for s in segments], float), gold, len(region)))
        self.weights = np.zeros((len(TYPES), regions[0][1].shape[1]))
        speed = np.zeros_like(self.weights)
        for _ in range(rounds):
            gradient = -0.0005 * self.weights
            for segments, x, gold, n in regions:
                gradient += (gold - self._posterior(segments, self._scores(segments, x), n)).T @ x / len(regions)
            speed = 0.9 * speed + gradient
            self.weights += speed

    def _scores(self, segments: list, x: np.ndarray) -> np.ndarray:
        scores = x @ self.weights.T
        scores[[s[1] > s[0] + 1 for s in segments], 0] = -np.inf  # words outside entities stand alone
        return scores

    @staticmethod
    def _posterior(segments: list, scores: np.ndarray, n: int) -> np.ndarray:
        """Probability of every typed segment over all segmentations of ``n`` words."""
        total = np.logaddexp.reduce(scores, 1)
        forward, backward = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
        forward[0] = backward[n] = 0
        for (i, j, *_), s in zip(segments, total, strict=True):  # by first word
            forward[j] = np.logaddexp(forward[j], forward[i] + s)
        for (i, j, *_), s in zip(reversed(segments), total[::-1], strict=True):
            backward[i] = np.logaddexp(backward[i], backward[j] + s)
        outside = np.array([forward[s[0]] + backward[s[1]] for s in segments]) - forward[n]
        return np.exp(scores + outside[:, None])

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """``(start, type, end)`` of the entities in the best segmentation.

        Candidates are made and scored some hundred words at a time; of the words
        passed, only the best way to reach them is kept.
        """
        found = []
        for region, before in _regions(text):
            n = len(region)
            best = np.full(n + 1, -np.inf)
            best[0] = 0.0
            back = np.zeros((n + 1, 4), np.int64)  # first word, type, start, end
            for first in range(0, n, REGION_WORDS):
                segments = _segments(text, region, before, first, first + REGION_WORDS)
                scores = self._scores(segments, np.array([s[4] for s in segments], float))
                scores[:, 1:] -= MARGIN
                kinds, tops = scores.argmax(1).tolist(), scores.max(1).tolist()
                for (i, j, start, end, _), t, top in zip(segments, kinds, tops, strict=True):
                    if best[i] + top > best[j]:
                        best[j], back[j] = best[i] + top, (i, t, start, end)
            at = n
            while at:
                at, t, start, end = back[at].tolist()
                if t:
                    found.append((start, t, end))
        return sorted(found)


def training_examples(count: int = 250, seed: int = 5) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """Made-up sentences with labelled entities and with numbers that are none."""
    r = random.Random(seed)
    def digits(n: int) -> str:
        return "".join(r.choices("0123456789", k=n))

    def card() -> str:
        body = digits(15)
        return next(body + d for d in "0123456789" if passes_luhn(body + d))

    def not_card() -> str:
        while passes_luhn(number := digits(16)):
            pass
        return number

    makers = [
        (1, lambda: f"name{digits(2)}@mail{digits(1)}.example.com"), (2, lambda: ".".join(str(r.randrange(256)) for _ in range(4))),
        (3, card), (3, lambda: re.sub(r"(....)(?=.)", r"\1 ", card())), (4, lambda: f"+{r.randrange(1, 99)} ({digits(3)}) 555-{digits(4)}"),
        (4, lambda: f"({digits(3)}) 555-{digits(4)}"), (4, lambda: f"{digits(3)}-555-{digits(4)}"),
        (5, lambda: "".join(r.choices("0123456789abcdef", k=40))), (0, lambda: digits(r.randrange(1, 7))), (0, not_card),
        (0, lambda: f"{digits(1)}.{digits(1)}"), (0, lambda: f"20{digits(2)}-{r.randrange(10, 13)}-{r.randrange(10, 29)}"),
        (0, lambda: f"{r.randrange(300, 999)}.{digits(3)}.{digits(2)}.{digits(3)}"), (0, lambda: f"${digits(2)},{digits(3)}"),
        (0, lambda: digits(r.randrange(20, 30))), (0, lambda: f"A{digits(2)}b"), (0, lambda: f"@name{digits(1)}"), (0, lambda: digits(9)),
    ]
    words = "the of and with seen near total order version under found".split()
    examples = []
    for _ in range(count):
        text, entities = "", []
        for _ in range(r.randrange(1, 4)):
            kind, make = r.choice(makers)
            if r.random() < 0.8:
                text += r.choice(words) + " "
            if kind == 5:
                text += r.choice(["token = ", "key: ", "secret "])
            value, quote = make(), r.choice(["", "", '"', "##"])
            text += quote
            if kind:
                entities.append((len(text), kind, len(text) + len(value)))
            text += value + quote + r.choice([" ", " ", ". "])
        examples.append((text, entities))
    return examples


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{TYPES[t]}:{a}:{b}" for a, t, b in spans)


def find_personal_data(text: Column, model: SegmentModel) -> Column:
    """A struct of counts of pattern spans by kind, their digest, and all spans joined."""

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows, nothing = [], hashlib.sha256(b"").hexdigest()
        for t in texts:
            if not t or not _MARK.search(t):
                rows.append((0, 0, 0, 0, nothing, ""))
                continue
            base = [(a, k + 1, b) for a, k, b in pattern_spans(t)]
            kinds = [k for _, k, _ in base]
            starts, ends = [a for a, _, _ in base], [0, *accumulate((b for _, _, b in base), max)]
            # Free are spans that begin after the end of every pattern span that starts before they end.
            added = [(a, k, b) for a, k, b in model.spans(t) if ends[bisect_left(starts, b)] <= a]
            rows.append((*(kinds.count(k) for k in range(1, 5)), hashlib.sha256(_joined(base).encode()).hexdigest(),
                         _joined(sorted(base + added))))
        return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    return find(text)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = find_personal_data(F.col("text"), SegmentModel(training_examples()))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")
