"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, numbers and pages here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from quayside.llm import (
    content_sort,
    licenses,
    mixing,
    near_dedup,
    pages,
    personal_data,
    quality,
    repeats,
    tokenizer,
    toxicity,
)

_rnd = random.Random(4)
WORDS = ["".join(_rnd.choices("aeiourstln", k=_rnd.randrange(2, 8))) for _ in range(400)]


def prose(n: int, seed: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(n))


def odd_texts() -> list[str | None]:
    """Nulls, empty and white texts, copies, near copies, shared passages and one long text."""
    base, shared = prose(120, 1), prose(60, 2)
    near = base.split()
    near[50] = "changed"
    return [
        None, "", " \n ", "one", "one two", base, base, base.replace(" ", " \n", 3), " ".join(near), base.upper(),
        prose(40, 3) + " " + shared, shared + " " + prose(40, 4), "é" * 300, "line\nline\nline\n" * 30, prose(4000, 5),
        "x " * 500, shared[:210], "\x1c² Ⅷ _a_ don't", "emoji 🙂🙂  end ",
    ]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with a repeated row, a row without id and columns with clashing names."""
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "x", 1) for i, t in enumerate(odd_texts())]
    rows += [rows[5], (None, rows[5][1], "s1", "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept string, node int").cache()


def test_token_ids_equal_the_reference_library(docs):
    encoder = tokenizer.load_ranks(tokenizer.default_rank_file())
    reference = tiktoken.Encoding(
        "test", pat_str=tokenizer.SPLIT_PATTERN, mergeable_ranks=encoder.vocabulary, special_tokens={}
    )
    for row in tokenizer.tokenize(docs, tokenizer.default_rank_file()).collect():
        ids = [int.from_bytes(row.token_ids[k : k + 4], "little") for k in range(0, len(row.token_ids), 4)]
        assert ids == reference.encode_ordinary(row.text or "") and row.n_tokens == len(ids)
        assert encoder.decode(bytes(row.token_ids)) == (row.text or "").encode()
    coded = tokenizer.TokenColumns(docs.sparkSession, encoder).round_trip(docs["text"])
    for row in docs.select("text", coded.alias("coded")).collect():
        assert bytes(row.coded.decoded) == (row.text or "").encode()


def test_exact_copies(docs):
    groups = defaultdict(list)
    for row in docs.collect():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", row.text or "")].append(row.doc_id)
    want = Counter()
    for text, ids in groups.items():
        keep = min(i for i in ids if i is not None)
        for i in ids:
            want[i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()] += 1
    got = content_sort.copy_groups(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)
    left = content_sort.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(min(i for i in g if i is not None) for g in groups.values())


def test_copies_cut_by_partition_edges(spark):
    many = spark.range(3000).selectExpr("id AS doc_id", "if(id % 3 = 0, concat('t', id), 'same text') AS text")
    got = content_sort.copy_groups(many).where("group_size > 1").groupBy("keep_id", "group_size", "kept").count()
    assert {tuple(r) for r in got.collect()} == {(1, 2000, True, 1), (1, 2000, False, 1999)}
    assert content_sort.drop_copies(many).count() == 1001


def shingle_set(text: str | None, size: int) -> frozenset:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
    if len(words) < size:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i : i + size]) for i in range(len(words) - size + 1))


@pytest.mark.parametrize(("size", "percent", "block"), [(3, 85, 4_000_000), (5, 80, 300)])
def test_near_copies_equal_brute_force(spark, docs, monkeypatch, size, percent, block):
    monkeypatch.setattr(near_dedup, "GROUP_SHINGLES", block)  # the small one cuts groups into blocks
    base = prose(150, 9).split()
    chain = []
    for k in range(12):  # each differs from the one before by a word
        base[10 * k] = f"new{k}"
        chain.append((100 + k, " ".join(base)))
    rows = [(r.doc_id, r.text) for r in docs.collect()] + chain
    sets = [shingle_set(t, size) for _, t in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b) and root[i] != root[j]:
                root = [root[j] if x == root[i] else x for x in root]
    least = {x: min((i for (i, _), y in zip(rows, root) if y == x and i is not None), default=None) for x in root}
    want = Counter((i, len(s), least[x]) for (i, _), s, x in zip(rows, sets, root))
    got = near_dedup.near_copies(spark.createDataFrame(rows, "doc_id long, text string"), size, percent).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want


def test_sets_that_share_a_template_stay_apart_without_being_compared(monkeypatch):
    r = np.random.default_rng(3)
    template = r.integers(0, 1 << 62, 180, np.uint64)
    sets = [np.unique(np.concatenate([template, r.integers(0, 1 << 62, 120, np.uint64)])) for _ in range(500)]
    copy = np.append(sets[7][2:], np.uint64(1 << 62))
    compared, add = [], np.concatenate
    monkeypatch.setattr(near_dedup.np, "concatenate", lambda parts, *a, **k: compared.append(len(parts)) or add(parts, *a, **k))
    root = near_dedup.linked_sets([*sets, np.sort(copy)], 80)
    assert root == [*range(500), 7]
    assert sum(compared) < 5 * len(sets)  # pairs would be a hundred times as many


def test_dropping_near_copies_keeps_unrelated_rows_without_or_with_shared_ids(spark):
    text, near = prose(150, 21), prose(150, 21) + " more"
    rows = [(1, text), (None, near), (None, prose(90, 22)), (None, None), (2, near), (2, prose(90, 23))]
    rows += [(None, prose(90, 24)), (None, prose(90, 24) + " more"), (3, prose(90, 25)), (3, prose(90, 25))]
    kept = near_dedup.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = Counter((r.doc_id, r.text and r.text.removesuffix(" more")) for r in kept)
    assert got == Counter([rows[0], rows[2], rows[3], rows[5], rows[6], rows[8]])


def test_least_of_a_common_key_is_aggregated_before_rows_move(spark):
    rows = spark.range(1000).selectExpr("id % 2 AS key", "id AS value")
    found = near_dedup._with_least(rows, "key", "value", "least")
    assert {(r.key, r.least) for r in found.collect()} == {(0, 0), (1, 1)} and found.count() == 1000
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan and "Window" not in plan


@pytest.mark.parametrize("print_bits", [repeats.PRINT_BITS, (8, 12), (0, 0)])
def test_repeated_passages_equal_brute_force(docs, print_bits):
    """Few bits make different strings look equal until their bytes are compared."""
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = Counter(t[i : i + 200] for _, t in rows for i in range(len(t) - 199))
    want = Counter()
    for doc, text in rows:
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        want[doc, len(text), sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(text, gone) if not g)] += 1
    assert Counter((*r[:4], bytes(r.kept)) for r in repeats.remove_repeats(docs, print_bits=print_bits).collect()) == want


def test_mixing_meets_budgets_and_loses_nothing(spark):
    sizes = {"large": 900, "middle": 90, None: 30}
    rows = [(i, "a b c", s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, evenness=0.9, limit=4.0).collect()
    assert {r.doc_id for r in mixed} == set(range(1020))
    used = Counter(r.source for r in mixed)
    weights = mixing.mix_weights(docs.selectExpr("source", "3L AS tokens"), 0.9, 4.0).collect()
    assert all(abs(used[w.source] - w.passes * sizes[w.source]) <= 1 for w in weights)
    assert used["large"] == 900 and max(w.passes for w in weights) == pytest.approx(4.0, rel=1e-3)


def test_quality_counts_and_monotone_trees(docs):
    counts = {r.doc_id: r for r in quality.text_counts(docs.where("doc_id is not null")).collect()}
    assert counts[13].n_dup_lines == 89 and counts[13].n_repeat_words == 90 and counts[0].n_words == 0
    assert counts[12].word_chars == 300
    r = random.Random(1)
    x = quality.np.array([[r.random(), r.random()] for _ in range(600)])
    y = (x[:, 0] + 0.3 * quality.np.sin(9 * x[:, 1]) + 0.2 * x[:, 1] < 0.6).astype(float)
    trees = quality.BoostedTrees(x, y, [-1, 0])
    steps = trees.score(quality.np.column_stack([quality.np.linspace(0, 1, 50), quality.np.full(50, 0.4)]))
    assert (quality.np.diff(steps) <= 1e-12).all() and ((trees.score(x) > 0.5) == y).mean() > 0.93


def test_personal_data_patterns_and_added_spans():
    text = 'é a.b@mail.example.com 1.2.3.4 999.1.1.1 card 4111 1111 1111 1111 +1 (555) 010-9999 key: "' + "0a" * 20 + '"'
    assert [(personal_data.KINDS[k], text[a:b]) for a, k, b in personal_data.pattern_spans(text)] == [
        ("email", "a.b@mail.example.com"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
    ]
    assert personal_data.pattern_spans("1.2.3." + "0" * 5000 + "4") == [(0, 1, 5007)]
    model = personal_data.SegmentModel(personal_data.training_examples())
    held_out = personal_data.training_examples(100, seed=77)
    assert sum(model.spans(t) == e for t, e in held_out) >= 95


def test_licences_by_containment(docs):
    scanner = licenses.LicenseScanner()
    texts = [n for _, n in licenses.LICENSE_NOTICES]
    data = licenses.np.frombuffer(("pre " + texts[2] + " x " + texts[3]).encode(), licenses.np.uint8)
    found = scanner.scan(data, licenses.np.array([0, len(data)]))
    assert [m["license"] for m in found[0]] == ["MIT", "Apache-2.0"]
    assert all(not r.matches for r in licenses.scan_licenses(docs).collect())


def test_every_licence_notice_is_found_inside_prose(spark):
    notices = licenses.LICENSE_NOTICES
    rows = [(k, f"{prose(30, k)}. {notice}. {prose(30, k + 99)}") for k, (_, notice) in enumerate(notices)]
    rows += [(-1, "All rights reserved."), (-2, "All rights"), (-3, "reserved")]
    rows += [(-4, "All rights reserved. Released under the MIT License.")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    got = {r.doc_id: [(m.license, m.first_word) for m in r.matches] for r in found}
    want = {k: [(name, 30)] for k, (name, _) in enumerate(notices)}
    reserved = ("all-rights-reserved", 0)
    assert got == want | {-1: [reserved], -2: [], -3: [], -4: [reserved, ("MIT", 3)]}


def test_licence_headers_name_their_own_version_and_family():
    scanner = licenses.LicenseScanner()
    header = (
        "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public "
        "License as published by the Free Software Foundation; either version {} of the License, or (at your option) "
        "any later version."
    )
    for work, kind, version, want in (
        ("program", "", "2", "GPL-2.0-or-later"), ("program", "", "3", "GPL-3.0-or-later"),
        ("library", "Lesser ", "2.1", "LGPL-2.1-or-later"), ("program", "Lesser ", "3", "LGPL-3.0-or-later"),
        ("program", "Affero ", "3", "AGPL-3.0-or-later"),
    ):
        data = licenses.np.frombuffer(header.format(work, kind, version).encode(), licenses.np.uint8)
        assert [m["license"] for m in scanner.scan(data, licenses.np.array([0, len(data)]))[0]] == [want]


def test_licence_notices_that_follow_each_other_are_all_found():
    scanner = licenses.LicenseScanner()
    texts = dict(licenses.LICENSE_NOTICES)
    for names in (["MIT"] * 3, ["BSD-3-Clause"] * 2, ["GPL-2.0-or-later"] * 3, ["MIT", "ISC", "MIT"], ["ISC", "MIT"]):
        data = licenses.np.frombuffer(" and ".join(texts[n] for n in names).encode(), licenses.np.uint8)
        found = scanner.scan(data, licenses.np.array([0, len(data)]))[0]
        assert [(m["license"], m["containment"]) for m in found] == [(n, 1.0) for n in names]


def test_page_text_of_unseen_layouts():
    model = pages.ContentModel(pages.labelled_pages())
    wrong = total = 0
    for tree, labels in pages.labelled_pages(60, seed=55):
        marginals, _ = model._marginals(tree.parent, tree.features())
        wrong += sum((m > 0.5) != bool(k) for m, k in zip(marginals, labels))
        total += len(labels)
    assert wrong <= 0.01 * total
    page = "<body><nav><a href=x>Home</a></nav><article><h1>T &amp; U</h1><p>One<br>two <b>three<p>Four</article><footer>c"
    assert model.extract(page) == "T & U\n\nOne two three\n\nFour"
    assert model.extract(None) == model.extract("") == ""


def test_toxicity_on_held_out_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    scored = [r for r in toxicity.toxicity_scores(spark, root).collect() if r.held_out and r.doc_id in labels]
    caught = [labels[r.doc_id] for r in scored if r.predicted]
    assert sum(caught) >= 0.8 * len(caught) and sum(caught) >= 0.4 * sum(labels[r.doc_id] for r in scored)
    assert all(0 <= r.score <= 1 for r in scored)


def test_toxicity_scores_keep_the_class_shares_of_the_table(spark):
    """Made-up texts: one in ten is labelled toxic, and a made-up word tells most of them."""
    r = random.Random(6)
    rows = []
    for i in range(4000):
        toxic = int(i % 10 == 0)
        marked = r.random() < (0.7 if toxic else 0.05)
        rows.append((i, prose(12, i) + (" zzgrumbq" if marked else ""), toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    for per_class in (100, 2000):
        model = toxicity.fit(table.select("doc_id", "text"), table.select("doc_id", "toxic"), per_class)
        assert sum(model.score(t) for _, t, _ in rows) / len(rows) == pytest.approx(0.1, abs=0.03)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    operators = (
        content_sort.copy_groups, content_sort.drop_copies, near_dedup.near_copies, near_dedup.drop_near_copies,
        repeats.remove_repeats, mixing.mix_sources, licenses.scan_licenses, quality.text_counts,
    )
    assert [f(empty).count() for f in operators] == [0] * len(operators)


LONG = "A long paragraph about harbours and ships, made up for the test, with words enough to read as prose."


@pytest.mark.parametrize(("body", "want"), [
    (f"<h1>T</h1><p>{LONG}</p>", f"T\n\n{LONG}"),
    (f"<nav><ul><li><a href=x>Home</a></ul></nav><h1>T</h1><p>{LONG}</p><footer>c</footer>", f"T\n\n{LONG}"),
    (f"<div><div><h1>T</h1><p>{LONG}</p><p>Short.</p></div></div>", f"T\n\n{LONG}\n\nShort."),
    (f"<header><svg/><h1>Site</h1></header><article><h1>T</h1><p>{LONG}</p></article>", f"T\n\n{LONG}"),
    (f"<article><h1>T</h1><button><select><p>{LONG}</p></article>", f"T\n\n{LONG}"),
    (f"<article><p id='comment-free'>{LONG}</p><p class='header-less'>{LONG}</p></article>", f"{LONG}\n\n{LONG}"),
    (f"<h1>T</h1><p>{LONG}</p><div class='comment-list'><p>{LONG}</p></div><div id=ad1>{LONG}</div>", f"T\n\n{LONG}"),
    (f"<article><p>{LONG}</p></article><script>if (a < b) {{ '<p>{LONG}</p>'", LONG),
    (LONG, LONG),
])
def test_page_text_without_and_with_telling_markup(body, want):
    assert pages.ContentModel(pages.labelled_pages()).extract(f"<html><body>{body}</body></html>") == want


def test_deeply_nested_and_unclosed_tags_take_linear_time():
    model = pages.ContentModel(pages.labelled_pages())
    start = time.perf_counter()
    assert LONG in model.extract("<div>" * 20_000 + f"<p>{LONG}</p>" + "</section></p>" * 20_000)
    model.extract("<button>x<select>y" * 20_000)
    assert time.perf_counter() - start < 4


def test_null_and_empty_pages(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, f"<p>{LONG}</p>")], "page_id long, html string")
    text = pages.main_text(rows["html"], pages.ContentModel(pages.labelled_pages()))
    assert [r.t for r in rows.select(text.alias("t")).collect()] == ["", "", LONG]
    assert rows.limit(0).select(text.alias("t")).count() == 0


@pytest.mark.parametrize("quality_label", [None, 1])
def test_quality_without_labels_of_both_classes(docs, quality_label):
    labels = docs.sparkSession.createDataFrame([(9, quality_label), (10, quality_label)], "doc_id long, quality int")
    judged = quality.judge(docs, labels).collect()
    assert len(judged) == docs.count() and all(r.kept != r.base_failed for r in judged)


def test_runs_of_numbers_need_little_memory_and_whole_words_before_them(monkeypatch):
    model = personal_data.SegmentModel(personal_data.training_examples())
    r = random.Random(12)
    text = " ".join(r.choice(["555-0100", "(212) 555-0147", "17", "a1b", "4111 1111", "x"]) for _ in range(900))
    whole = model.spans(text)
    for size in (1, 7, 5000):
        monkeypatch.setattr(personal_data, "REGION_WORDS", size)
        assert model.spans(text) == whole
    monkeypatch.undo()
    numbers = " ".join(str(r.randrange(10**6)) for _ in range(60_000))
    tracemalloc.start()
    model.spans(numbers)
    assert tracemalloc.get_traced_memory()[1] < 200 * len(numbers) // 6
    tracemalloc.stop()
    assert personal_data._words_before("key " + "x" * 5000 + "  ", 5006) == ["key", "x" * 5000]


def test_personal_data_of_null_and_empty_texts(spark):
    rows = spark.createDataFrame([(None,), ("",), ("a@b.example 10.0.0.1",)], "text string")
    found = personal_data.find_personal_data(rows["text"], personal_data.SegmentModel(personal_data.training_examples()))
    got = [r.f for r in rows.select(found.alias("f")).collect()]
    assert [(f.n_email, f.n_ip, f.spans) for f in got] == [(0, 0, "")] * 2 + [(1, 1, "email:0:11,ip:12:20")]
    assert rows.limit(0).select(found.alias("f")).count() == 0


def test_mixing_keeps_columns_of_any_name(spark):
    rows = [(k, "a b c", "large" if k % 3 else None, k, "f", 1.5) for k in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _source long, _full string, _last double")
    docs = docs.withColumn("mix_plan_0", F.lit("p"))
    mixed = mixing.mix_sources(docs).select(docs.columns).distinct().collect()
    assert {(r.doc_id, r._source, r._full, r._last, r.mix_plan_0) for r in mixed} == {(k, k, "f", 1.5, "p") for k in range(90)}
