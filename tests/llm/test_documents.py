"""Corpus operators against brute force, on small made-up texts with odd rows."""

import collections
import itertools
import math
import random
import re
import time

import numpy as np
import pytest

from fleetpulse.llm import jaccard_join, language_id, mixing, substring_dedup, toxicity
from fleetpulse.llm.decontamination import find_leaks, without_leaks
from fleetpulse.llm.license_scan import notices, scan
from fleetpulse.llm.lm_scores import language_model_scores
from fleetpulse.llm.substring_dedup import remove_repeats
from fleetpulse.llm.tables import stored

# Columns that clash with names the operators add or use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, start int, toxicity string, anchor int"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def corpus():
    """Made-up texts: copies, edited copies, shared passages, ties, nulls, blanks and one long text."""
    rng = random.Random(7)
    fresh = lambda n: [rng.choice("abcdefgh") + str(rng.randrange(400)) for _ in range(n)]
    base, passage = fresh(150), fresh(60)
    texts = [" ".join(base)] * 3
    for edits in (1, 2, 4, 6, 9) * 4:
        copy = list(base)
        for i in rng.sample(range(150), edits):
            copy[i] = "edit" + str(rng.randrange(99))
        texts.append(" ".join(copy))
    texts += ["\t".join(fresh(30) + passage + fresh(rng.randrange(40))) for _ in range(6)]
    texts += [None, "", " \n\t", "one", "one", "One two", "a b c", "x " * 130, "x " * 130, " ".join(fresh(9000)), "é ü ß"]
    rows = [(i, t, None if i % 5 == 0 else "en", None, len(t or ""), i, "t", None) for i, t in enumerate(texts)]
    rows += [rows[1], (None, texts[0], None, None, None, None, None, None)]
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).cache()


@pytest.mark.parametrize("tree_slices", [200, 1])
def test_repeated_runs_are_cut_like_brute_force(docs, tree_slices):
    rows = {r[0]: words(r[1]) for r in corpus() if r[0] is not None}
    first = {}
    for i in sorted(rows):
        for j in range(len(rows[i]) - 49):
            first.setdefault(tuple(rows[i][j:j + 50]), i)
    want = {}
    for i, w in rows.items():
        gone = {j + k for j in range(len(w) - 49) if first[tuple(w[j:j + 50])] < i for k in range(50)}
        want[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    got = remove_repeats(docs, 50, tree_slices=tree_slices).collect()
    assert len(got) == docs.count()
    assert all((r.n_words, r.n_removed, r.kept_text) == want[r.doc_id] for r in got if r.doc_id is not None)
    assert all(r.n_removed == 0 for r in got if r.doc_id is None)


def test_text_around_a_frequent_phrase_is_not_compared_run_by_run(spark, monkeypatch):
    """Made-up documents share one phrase that is too short to be cut."""
    sizes = []

    def counted(df, purpose):
        table = stored(df, purpose)
        sizes.append(table.count())
        return table

    monkeypatch.setattr(substring_dedup, "stored", counted)
    phrase = " ".join(f"same{i}" for i in range(14))
    texts = [" ".join(f"a{d}x{i}" for i in range(45)) + f" {phrase} " + " ".join(f"b{d}x{i}" for i in range(45)) for d in range(40)]
    got = remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 50, tree_slices=5)
    assert [r.n_removed for r in got.collect()] == [0] * 40
    assert max(sizes) == sizes[0]  # no step has more rows than the texts have slices


@pytest.mark.parametrize("k,percent,paired", [(4, 85, 32), (5, 80, 2), (3, 50, 32)])
def test_similar_documents_match_all_pairs(docs, monkeypatch, k, percent, paired):
    monkeypatch.setattr(jaccard_join, "PAIRED_SETS", paired)
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 10)
    rows = [(r[0], words((r[1] or "").lower())) for r in corpus() if r[0] is not None]
    sets = [(i, frozenset(tuple(w[j:j + k]) for j in range(max(1, len(w) - k + 1))) if w else frozenset()) for i, w in rows]
    link = lambda a, b: bool(a and b) and 100 * len(a & b) >= percent * len(a | b)
    near = {i: {j for j, b in sets if link(a, b)} | {i} for i, a in sets}
    reach = {i: min(s) for i, s in near.items()}
    for _ in sets:
        reach = {i: min(reach[j] for j in near[i]) for i in near}
    want = {i: (len(a), sum(link(a, b) for _, b in sets) - bool(a), reach[i]) for i, a in sets}
    got = jaccard_join.similar_documents(docs, k, percent).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.n_links, r.component_id) for r in got} == want


def test_many_near_copies_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 5)
    whole = jaccard_join._alike

    def bounded(percent):
        compare = whole(percent)

        def alike(table):
            assert table.num_rows <= 30, "more sets than two blocks hold"
            return compare(table)
        return alike

    monkeypatch.setattr(jaccard_join, "_alike", bounded)
    base = " ".join(f"w{i}" for i in range(100))
    copies = spark.createDataFrame([(i, f"{base} end{i}") for i in range(80)], "doc_id long, text string")
    got = jaccard_join.similar_documents(copies, 4, 85).collect()
    assert [(r.n_links, r.component_id) for r in got] == [(79, 0)] * 80


@pytest.mark.parametrize("frequent_words", [100_000, 300, 0])
def test_language_model_scores_match_counts(docs, frequent_words):
    rows = [(r[0], words((r[1] or "").lower())) for r in corpus() if r[0] is not None]
    pairs = [(i, list(zip(["<start>"] + w, w))) for i, w in rows]
    one = collections.Counter(x for _, w in rows for x in w)
    total = sum(one.values())
    one["<start>"] = len(rows)
    two = collections.Counter(p for _, ps in pairs for p in ps)
    held = collections.Counter(p for _, ps in pairs for p in set(ps))
    score = lambda p: math.log(two[p] / one[p[0]] if held[p] > 1 else 0.4 * one[p[1]] / total)
    want = {i: (len(ps), sum(map(score, ps))) for i, ps in pairs}
    for r in language_model_scores(docs, frequent_words).collect():
        assert r.n_words == want[r.doc_id][0]
        assert r.log_score == pytest.approx(want[r.doc_id][1], abs=1e-9)
        assert (r.perplexity is None) == (r.n_words == 0)


def test_leaks_are_found_with_replaced_words(spark, docs):
    rng = random.Random(3)
    items = [[f"q{rng.randrange(10**6)}" for _ in range(20)] for _ in range(5)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(8, None), (None, "x"), (9, "")],
                                      "item_id long, text string")
    changed = lambda w, n: [("new" if i in rng.sample(range(20), n) else x) for i, x in enumerate(w)]
    made = [(100, "Some text. " + " ".join(items[0]) + ", more"), (101, " ".join(items[1][:3] + ["z"] + items[1][4:9] + ["z"] + items[1][10:])),
            (102, " ".join(items[2][:8]) + " other words"), (103, None)]
    found = find_leaks(docs.select("doc_id", "text").union(spark.createDataFrame(made, "doc_id long, text string")), benchmark)
    assert {(r.doc_id, r.item_id, r.start, r.n_equal) for r in found.collect()} == {(100, 0, 2, 20), (101, 1, 0, 18)}
    assert without_leaks(docs, benchmark).count() == docs.count()


def test_partly_quoted_items_are_leaks(spark):
    item = [f"q{i}" for i in range(59)]
    other = [f"w{i}" for i in range(30)]
    made = [(1, other + item[10:50] + other), (2, other + item[:30] + ["new"] + item[30:]), (3, item[40:] + other),
            (4, other + item[:11] + other), (5, other + item[:8] + ["a", "b", "c", "d"] + item[12:19] + other),
            (6, other + item[:9] + ["a", "b", "c", "d"] + item[13:20] + other),
            (7, other + item[:8] + ["a", "b", "c", "d"] + item[12:20] + other)]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in made], "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    assert {(r.doc_id, r.start, r.n_equal) for r in find_leaks(docs, benchmark).collect()} == {
        (1, 20, 40), (2, 30, 30), (2, 31, 29), (3, -40, 19), (6, 30, 16), (7, 30, 16)}


def test_short_items_are_leaks(spark):
    """Items of 3 to 11 words; from 9 words on with every way to replace up to a fifth of them."""
    items = {n: [f"q{n}x{i}" for i in range(n)] for n in (2, 3, 5, 8, 9, 10, 11)}
    made, want = [], set()
    for n, item in items.items():
        for changed in range(n // 5 + 1 if n >= 9 else 1):
            for places in itertools.combinations(range(n), changed):
                text = [f"new{i}" if i in places else w for i, w in enumerate(item)]
                made.append((len(made), " ".join(["some", "words", *text, "and", "more"])))
                if n > 2:
                    want.add((len(made) - 1, n, 2, n - changed))
        if 2 < n < 9:
            made.append((len(made), " ".join([*item[:-1], "other", "words"])))
    benchmark = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string")
    got = find_leaks(spark.createDataFrame(made, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.start, r.n_equal) for r in got} == want


def held_notices(text, known):
    """The notices of which a text holds 0.8 of the word triples, by comparing it with every one."""
    triples = lambda t: list(zip(*(re.findall(r"[^\W_]+", (t or "").lower())[i:] for i in range(3))))
    own, found = triples(text), set()
    for r in known:
        name, whole = triples(r.name), set(triples(r.text))
        unbroken = not name or any(own[i:i + len(name)] == name for i in range(len(own)))
        if unbroken and len(whole & set(own)) >= 0.8 * len(whole):
            found.add(r.text)
    return found


def test_licenses_are_found_in_long_texts(spark, docs):
    known = notices(spark).collect()
    filler = " ".join(f"w{i}" for i in range(300))
    made = [(1, f"{filler} Released under the MIT License. {filler}"), (2, "ALL RIGHTS RESERVED"), (3, "all rights"), (4, None), (5, "")]
    made += [(10 + i, f"{filler[:i * 7]} {r.text} {filler}") for i, r in enumerate(known)]
    got = {(r.doc_id, r.notice) for r in scan(spark.createDataFrame(made, "doc_id long, text string"), notices(spark)).collect()}
    want = {(i, notice) for i, text in made for notice in held_notices(text, known)}
    assert {(1, "Released under the MIT License"), (2, "All rights reserved")} | {(10 + i, r.text) for i, r in enumerate(known)} <= want
    assert got == want
    assert scan(docs, notices(spark)).count() == 0


@pytest.mark.parametrize("made", [[
    ("This project is licensed under the MIT License", {"MIT"}), ("Distributed under the MIT license.", {"MIT"}),
    ("Licensed under the Apache License 2.0", {"Apache-2.0"}), ("// SPDX-License-Identifier: MIT", {"MIT"}),
    ("# SPDX-License-Identifier: LGPL-2.1-or-later", {"LGPL-2.1"}), ("Published under the ISC license", {"ISC"}),
    ("you can redistribute it under the terms of the GNU General Public License as published by the Free Software Foundation; either "
     "version 2 of the License, or (at your option) any later version", {"GPL", "GPL-2.0"}),
    ("under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the "
     "License", {"LGPL", "LGPL-2.1"}),
    ("it is covered by the GNU Affero General Public License v3.0", {"AGPL-3.0"}), ("available under GNU General Public License v3", {"GPL-3.0"}),
    ("This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License", {"CC-BY-ND-4.0"}),
    ("made available under the terms of the Eclipse Public License v2.0", {"EPL-2.0"}), ("dedicated under CC0 1.0 Universal", {"CC0-1.0"}),
    ("he had a license to drive, issued under the law", set()), ("a graduate of MIT, license in hand", set())]])
def test_common_wordings_are_found(spark, made):
    """Wordings made up after common ones."""
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(made)], "doc_id long, text string")
    got = {(r.doc_id, r.license) for r in scan(docs, notices(spark)).collect()}
    assert got == {(i, name) for i, (_, names) in enumerate(made) for name in names}


def test_related_licenses_are_told_apart(spark):
    header = "under the terms of the GNU {} as published by the Free Software Foundation"
    made = [(1, header.format("General Public License"), {"GPL"}), (2, header.format("Lesser General Public License"), {"LGPL"}),
            (3, header.format("Affero General Public License"), {"AGPL"}),
            (4, "This work is licensed under the GNU General Public License, version 2", {"GPL-2.0"}),
            (5, "This work is licensed under the GNU General Public License, version 3", {"GPL-3.0"}),
            (6, header.format("Lesser General Public License") + ". See the GNU General Public License too.", {"LGPL"})]
    docs = spark.createDataFrame([r[:2] for r in made], "doc_id long, text string")
    got = {(r.doc_id, r.license) for r in scan(docs, notices(spark)).collect()}
    assert got == {(i, name) for i, _, names in made for name in names}


def test_segments_are_the_maximal_ones():
    assert toxicity.segments(np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5.0])) == [
        (0, 1, 4.0), (2, 3, 3.0), (4, 11, 7.0)]


def best_first(score, start=0):
    """The maximal segments by their definition: the best one, then those on either side of it."""
    sums = [(sum(score[a:b]), a - b, -a) for a in range(len(score)) for b in range(a + 1, len(score) + 1)]
    best, length, first = max(sums, default=(0, 0, 0))
    if best <= 0:
        return []
    a, b = -first, -first - length
    return best_first(score[:a], start) + [(start + a, start + b, best)] + best_first(score[b:], start + b)


def test_segments_match_their_definition():
    rng = random.Random(4)
    for _ in range(300):
        score = [rng.randrange(-2**20, 2**20) / 2**16 for _ in range(rng.randrange(14))]
        assert toxicity.segments(np.array(score)) == best_first(score)


def test_segments_of_long_texts_take_linear_time():
    began = time.process_time()
    for hints in (np.tile([1.0, -2.0], 200_000), np.tile([1.0, -0.9], 200_000), -np.arange(400_000) % 7 - 2.5):
        toxicity.segments(hints)
    assert time.process_time() - began < 20


def test_toxicity_and_language_on_odd_rows(spark, docs):
    rng = random.Random(5)
    text = lambda lang, bad: " ".join(rng.choice(lang) + rng.choice(lang) + (" vile" if bad and i % 9 == 0 else "") for i in range(60))
    langs = {"xx": ["ka", "lo", "mi"], "yy": ["ster", "ung", "bach"]}
    rows = [(text(langs[lang], bad), lang, bad) for lang in langs for bad in (0, 1) for _ in range(60)] + [(None, None, None)]
    known = spark.createDataFrame(rows, "text string, lang string, toxic int")
    model = toxicity.fit(known)
    new = spark.createDataFrame([(text(langs["xx"], i % 2), i % 2) for i in range(40)], "text string, toxic int")
    assert all((r.toxicity >= 0.7) == bool(r.toxic) for r in toxicity.score(new, model).collect())
    empty = toxicity.score(docs.where("trim(text) = '' or text is null"), model).collect()
    assert empty and all(r.toxicity == 0 and r.toxic_passages == [] for r in empty)
    languages = language_id.fit(known)
    assert {r.language for r in language_id.identify(new, languages).collect()} == {"xx"}
    odd = language_id.identify(docs.where("text is null or not text rlike '\\\\p{L}'"), languages).collect()
    assert odd and all((r.language, r.language_score) == ("und", 0) for r in odd)


def test_many_languages_are_told_apart(spark):
    rng = random.Random(11)
    stems = {f"l{i:02}": ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(5)) for _ in range(6)] for i in range(70)}
    text = lambda lang: " ".join(rng.choice(stems[lang]) for _ in range(40))
    model = language_id.fit(spark.createDataFrame([(text(lang), lang) for lang in stems for _ in range(5)], "text string, lang string"))
    new = spark.createDataFrame([(text(lang), lang) for lang in stems], "text string, lang string")
    assert all(r.language == r.lang for r in language_id.identify(new, model).collect())


def test_mix_reaches_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice(["aba", "bab"] if i % 4 else ["xyx", "yxy"]) for _ in range(50)), "ab" if i % 4 else "xy")
            for i in range(200)] + [(500, None, None), (501, "", "ab")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    model = mixing.fit(docs)
    got = mixing.mix_to_targets(docs, model, {"ab": 1, "xy": 3}).collect()
    total = [sum(r.rate * r.n_tokens * r.domain_probability[i] for r in got) for i in range(2)]
    assert total[1] / sum(total) == pytest.approx(0.75, abs=0.01) and min(r.rate for r in got) >= 0
    assert all(r.rate == 0 for r in got if r.n_tokens == 0)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert remove_repeats(none).count() == jaccard_join.similar_documents(none).count() == 0
    assert language_model_scores(none).count() == 0
    assert toxicity.score(none, toxicity.fit(none.selectExpr("text", "1 AS toxic"))).count() == 0
    assert language_id.identify(none, language_id.fit(none)).count() == 0
    assert find_leaks(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
