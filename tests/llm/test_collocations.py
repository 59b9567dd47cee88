"""Collocations against counts of every phrase in plain Python."""

import collections
import random
import re

import pytest

from fleetpulse.llm import collocations


def every_phrase(rows, min_count, max_words, percent, top):
    """The expected rows, by counting all phrases of all lengths."""
    count = collections.defaultdict(collections.Counter)
    total = collections.Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, max_words + 1):
                for i in range(len(words) - size + 1):
                    count[lang or "und"][tuple(words[i:i + size])] += 1
    out = []
    for lang, f in count.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        gone = set()
        for p, a in found.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    if 100 * a >= percent * found[p[i:i + size]]:
                        gone.add(p[i:i + size])
        scored = []
        for p in found.keys() - gone:
            score, _, l, r = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


def made_up_rows():
    """Random texts of few words with set phrases, in three languages, and odd rows."""
    rng = random.Random(6)
    vocabulary = ["New", "york", "the", "of", "état", "é", "Über", "uber", "x-y", "a"] + [f"w{i}" for i in range(40)]
    rows = [(None, "en"), ("", None), (" ,. ", "xx"), ("of the new york " * 9, "en")]
    for i in range(300):
        words = [rng.choice(vocabulary) for _ in range(rng.randrange(50))]
        words[3:3] = rng.choice([["new", "york", "city", "hall"], ["in", "spite", "of"], []])
        rows.append(("".join(w + rng.choice([" "] * 12 + ["\t ", ", ", ".\n", " ! ", "\r"]) for w in words), rng.choice(["en", "fr", None])))
    return rows + rows[-2:]


@pytest.mark.parametrize("min_count,max_words,percent,top,bits", [(5, 4, 80, 2000, 16), (5, 4, 80, 7, 16), (2, 3, 50, 2000, 1), (1, 4, 100, 2000, 1)])
def test_phrases_match_plain_counts(spark, monkeypatch, min_count, max_words, percent, top, bits):
    monkeypatch.setattr(collocations, "BITS_PER_KEY", bits)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, n int").repartition(3)
    got = collocations.collocations(docs, top, min_count, max_words, percent).collect()
    assert sorted(map(tuple, got)) == every_phrase(rows, min_count, max_words, percent, top)


def test_a_full_filter_changes_no_count(spark, monkeypatch):
    monkeypatch.setattr(collocations, "_filter", lambda texts, filters, min_count: collocations.np.full(4096, 255, collocations.np.uint8))
    docs = spark.createDataFrame(made_up_rows(), "text string, lang string")
    got = collocations.collocations(docs, 2000, 5).collect()
    assert sorted(map(tuple, got)) == every_phrase(made_up_rows(), 5, 4, 80, 2000)


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
