"""Conversation repair, target resampling and language-model scores against brute force.

All turns and texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
import tracemalloc
import zlib
from collections import Counter
from types import SimpleNamespace

import pytest

from quayside.llm import conversations, language_model, resampling
from tests.llm.test_corpus_operators import odd_texts, prose


def every_repair(turns: str, target: str):
    """All edit strings from ``turns`` to ``target`` with their costs."""
    if not turns and not target:
        yield 0, ""
        return
    if turns:
        yield from ((cost + 2, "D" + rest) for cost, rest in every_repair(turns[1:], target))
    if target and target[0] != "s":
        yield from ((cost + 5, "I" + rest) for cost, rest in every_repair(turns, target[1:]))
    if turns and target and turns[0] != "x":
        same = turns[0].lower() == target[0]
        if same or target[0] != "s":
            step = (not same) + 5 * turns[0].isupper()
            yield from ((cost + step, ("K" if same else "R") + rest) for cost, rest in every_repair(turns[1:], target[1:]))


def test_repairs_equal_all_possible_edits():
    for n in range(4):
        targets = ["", *("s" * s + "ua" * k for k in (1, 2, 3) for s in (0, 1) if 2 * k <= n + 2)]
        for turns in map("".join, itertools.product("suaoUAx", repeat=n)):
            want = min(r for t in targets for r in every_repair(turns, t))
            assert conversations._by_lengths(turns) == conversations._all_lengths(turns) == want, turns


def test_repairs_of_long_conversations_do_not_depend_on_the_way():
    r = random.Random(3)
    for n in (9, 20, 41):
        turns = "".join(r.choice("suauauaUAox") for _ in range(n))
        assert conversations._by_lengths(turns) == conversations._all_lengths(turns)
    cost, audit = conversations.cheapest_repair("ua" * 50_000 + "u")
    assert (cost, len(audit)) == (2, 100_001)


def test_conversation_reports(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 3, "assistant", "Hello!"), (1, 4, "assistant", "Hello!"),
        (2, 5, "user", " \t"), (2, None, "assistant", "And then"), (3, 0, "user", "Why?"), (3, 1, None, "Because."),
        (None, 0, None, None), (5, 0, "user", "One."), (5, 0, "assistant", "Zero."),
    ]
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, present int")
    listed = spark.createDataFrame([(4,), (1,), (1,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in conversations.repair_conversations(turns, listed).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert got == {
        1: (1, 0, 1, 0, 1, 2, "KKKD", digest("system:Be kind.\nuser:Hi.\nassistant:Hello!")),
        2: (0, 1, 0, 1, 0, 4, "DD", digest("")),
        3: (0, 0, 0, 0, 1, 1, "KR", digest("user:Why?\nassistant:Because.")),
        4: (0, 0, 0, 0, 0, 0, "", digest("")),
        5: (0, 0, 0, 0, 0, 2, "RR", digest("user:Zero.\nassistant:One.")),
        None: (0, 1, 0, 0, 0, 2, "D", digest("")),
    }
    assert conversations.repair_conversations(turns.limit(0)).count() == 0


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts with repeated rows, a row without id, one long word and a column with a clashing name."""
    rows = [(i, t, "x") for i, t in enumerate([*odd_texts(), "w" * 5000 + " Ab,c-d ab c", *(prose(30, k) for k in range(60))])]
    return spark.createDataFrame([*rows, rows[5], (None, rows[5][1], "x")], "doc_id long, text string, rank string").cache()


def runs_of_words(text: str | None) -> list[bytes]:
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return [b" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_resampling_equals_plain_python(spark, docs):
    target = spark.createDataFrame([(prose(50, 3),), (None,), ("ab c d",)], "text string")
    source, wanted = Counter(), Counter()
    for rows, counts in ((docs, source), (target, wanted)):
        for row in rows.collect():
            counts.update(zlib.crc32(f) % 10_000 for f in runs_of_words(row.text))
    s_all, t_all = source.total() + 10_000, wanted.total() + 10_000
    want, able = [], []
    for row in docs.collect():
        runs = runs_of_words(row.text)
        buckets = [zlib.crc32(f) % 10_000 for f in runs]
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in buckets)
        key = f"42:{'' if row.doc_id is None else row.doc_id}"
        h = int(hashlib.sha256(key.encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        n_words = len(runs) if len(runs) < 2 else (len(runs) + 3) // 3
        want.append((row.doc_id, len(runs), weight, score))
        if n_words >= 20:
            able.append((-score, row.doc_id is None, row.doc_id or 0))
    drawn = {key: rank for rank, key in enumerate(sorted(able)[: 30 * len(able) // 100], 1)}
    got = resampling.resample(docs, target, percent=30).collect()
    assert Counter(tuple(r)[:4] for r in got) == Counter(want)
    assert {(-r.score, r.doc_id is None, r.doc_id or 0): r["rank"] for r in got if r["rank"]} == drawn


def test_ranks_do_not_depend_on_segments(spark, monkeypatch):
    monkeypatch.setattr(resampling, "_SEGMENT_ROWS", 100)
    monkeypatch.setattr(resampling, "SAMPLES", 200)
    many = spark.range(5000).selectExpr("id AS doc_id", "repeat(if(id % 3 = 0, 'same text ', concat('w', id, ' ')), 20) AS text")
    got = resampling.resample(many, many.limit(0), percent=40).where("rank IS NOT NULL").orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 2001))
    assert [(-r.score, r.doc_id) for r in got] == sorted((-r.score, r.doc_id) for r in got)


def tokens_of(text: str | None) -> list[str]:
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), " "]


@pytest.mark.parametrize("capacity", [20, 1_000_000])
def test_single_word_scores_are_exact(docs, capacity):
    held_out = docs["doc_id"] % 7 == 2
    rows = docs.collect()
    counts = Counter(t for r in rows if r.doc_id is None or r.doc_id % 7 != 2 for t in tokens_of(r.text))
    nothing = counts.total() + len(counts) + 1
    want = sorted(
        (r.doc_id or -1, len(t), sum(counts[w] > 0 for w in t), sum(math.log10((counts[w] + 1) / nothing) for w in t))
        for r in rows for t in [tokens_of(r.text)]
    )
    got = sorted(
        (r.doc_id or -1, r.n_tokens, r.n_known, r.base_score, r.held_out, r.train_tokens, r.score)
        for r in language_model.score_texts(docs, held_out, capacity).collect()
    )
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert [g[3] for g in got] == pytest.approx([w[3] for w in want])
    assert all(g[4] == (g[0] % 7 == 2 and g[0] >= 0) and g[5] == counts.total() and g[6] < 0 for g in got)


@pytest.mark.parametrize("capacity", [20, 1_000_000])
def test_rare_runs_count_as_often_as_they_occur(docs, capacity, monkeypatch):
    """Runs too rare for the filter have exact counts, also when their texts lie in many slices."""
    monkeypatch.setattr(language_model, "_SLICE_BYTES", 4_000)
    rows = docs.collect()
    counts = Counter()
    for r in rows:
        if r.doc_id is None or r.doc_id % 7 != 2:
            t = tokens_of(r.text)
            counts.update(tuple(t[k : k + n]) for n in (1, 2, 3) for k in range(len(t) - n + 1))
    total = sum(n for run, n in counts.items() if len(run) == 1) + 1

    def chance(t: list[str], k: int) -> float:
        spare, found = 0.0, 0.0
        for n, weight in ((3, 0.2), (2, 0.3)):
            spare += weight
            before = counts[tuple(t[k - n + 1 : k])] if k >= n - 1 else 0
            if before:
                found, spare = found + spare * counts[tuple(t[k - n + 1 : k + 1])] / before, 0.0
        return found + (spare + 0.5) * max(counts[(t[k],)], 1) / total

    got = sorted((r.doc_id or -1, r.n_tokens, r.score) for r in language_model.score_texts(docs, docs["doc_id"] % 7 == 2, capacity).collect())
    want = sorted((r.doc_id or -1, len(t), sum(math.log10(chance(t, k)) for k in range(len(t)))) for r in rows for t in [tokens_of(r.text)])
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert all(abs(g[2] - w[2]) <= 0.16 * w[1] for g, w in zip(got, want, strict=True))


def test_a_slice_of_texts_takes_little_memory():
    """Two tasks of a worker each hold a slice beside the worker's own memory."""
    np, pa = language_model.np, language_model.pa
    # Made-up words of six letters.
    letters = np.random.default_rng(3).integers(97, 123, (language_model._SLICE_BYTES // 7, 7), dtype=np.uint8)
    letters[:, 6] = 32
    texts = pa.table({"slice": [0], "held_out": [False], "text": [letters.tobytes().decode()]})
    model = language_model.FrequencyFilter(len(letters), 1_000)
    for _ in language_model.MIXTURE:
        model.add(np.zeros(0, np.uint64), np.zeros(0, np.int64))
    shared = SimpleNamespace(value=(model, (pa.array([], pa.binary()), np.zeros(0, np.int64))))
    tracemalloc.start()
    try:
        asked = language_model._ask(texts, shared, 1)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(asked["n"].to_pylist()) > 2 * len(letters)
    assert peak < 150e6, peak


def test_packed_numbers_come_back():
    np, pa = language_model.np, language_model.pa
    lists = [np.array(n, np.int64) for n in ([], [0, 0], [1, 255, 256, 0], [2**56 - 1, 2**63 - 1, 7])]
    packed = pa.chunked_array([[language_model._packed(n) for n in lists]])
    back = language_model._unpacked(packed, [len(n) for n in lists])
    assert [n.tolist() for n in back] == [n.tolist() for n in lists]


def test_model_learns_word_order(spark):
    """Made-up phrases that always continue the same way, and the same words shuffled."""
    r = random.Random(8)
    phrases = [prose(6, k) for k in range(40)]
    rows = [(k, " ".join(r.choice(phrases) for _ in range(30))) for k in range(300)]
    rows += [(-1, " ".join(r.choice(phrases) for _ in range(30)))]
    rows += [(-2, " ".join(r.sample(rows[-1][1].split(), 180)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    score = {r.doc_id: r for r in language_model.score_texts(docs, docs["doc_id"] < 0).collect()}
    assert score[-1].score > 0.6 * score[-1].base_score
    assert score[-2].score < 1.3 * score[-1].score
    assert score[-1].base_score == pytest.approx(score[-2].base_score)


def test_stored_counts_are_close_and_never_lost():
    keys = language_model.mix(language_model.np.arange(1, 20_001, dtype="uint64"))
    counts = language_model.np.arange(20_000) % 5_000 + 1
    stored = language_model.FrequencyFilter(int(counts.sum()), int(counts.sum()))
    stored.add(keys, counts)
    assert (stored.count(keys, 1) >= counts * 0.7).all()
    assert (stored.count(keys, 1) <= counts * 1.5).mean() > 0.97
    unseen = language_model.mix(language_model.np.arange(10**6, 10**6 + 20_000, dtype="uint64"))
    assert (stored.count(unseen, 1) > 0).mean() < 0.05


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(empty, empty).count() == 0
    assert language_model.score_texts(empty, empty["doc_id"] % 7 == 2).count() == 0
