"""Repeated runs of words against a search of every period."""

import hashlib
import random

import pytest

from fleetpulse.llm.repeated_runs import collapse_runs, summarise_runs


def every_run(words, min_length, min_periods):
    """(start, length, smallest period) of all runs, by trying each period at each place."""
    found = {}
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(min_length, min_periods * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((*place, period) for place, period in found.items()), key=lambda r: (r[0], r[2]))


def made_up_texts():
    """Texts of few distinct words, most with repeats from some word on, and odd ones."""
    rng = random.Random(2)
    texts = [None, "", " \n", "one", "x " * 500, "a b " * 300, "a\tb\na  b a\fb a b", "A a A a a a a a a a"]
    for _ in range(400):
        words = [rng.choice("abcdefgh"[:rng.choice([1, 2, 3, 8])]) for _ in range(rng.choice([1, 8, 30, 90]))]
        at = rng.randrange(len(words))
        period = 1 + (len(words) - at) // rng.randrange(3, 11)
        words = words[:at] + [words[at + (i - at) % period] for i in range(at, len(words))]
        texts.append(" ".join(words + words[:rng.randrange(4)]))
    return texts + texts[-3:]


@pytest.mark.parametrize("min_length,min_periods", [(6, 4), (2, 2), (9, 3)])
def test_runs_match_every_period(spark, min_length, min_periods):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = collapse_runs(docs.repartition(2), min_length, min_periods).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = (texts[r.doc_id] or "").split()
        want = every_run(words, min_length, min_periods)
        assert [tuple(run) for run in r.runs] == want, texts[r.doc_id]
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert r.collapsed_text == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_summary_names_the_strongest_run(spark):
    made = [(0, "a b a b a b a b a c c c c c c"), (1, "x x x x x x y z z z z z z"), (2, None), (3, "a b a b a b a b c a b a b a b a b")]
    rows = {r.doc_id: r for r in summarise_runs(collapse_runs(spark.createDataFrame(made, "doc_id long, text string"))).collect()}
    strongest = {i: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for i, r in rows.items()}
    assert strongest == {0: (2, 9, 6, 1, 6000), 1: (2, 0, 6, 1, 6000), 2: (0, None, None, None, None), 3: (2, 0, 8, 2, 4000)}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert (rows[0].runs_sha256, rows[0].collapsed_sha256) == (digest("0,9,2\n9,6,1\n"), digest("a b c"))
    assert (rows[2].runs_sha256, rows[2].collapsed_sha256) == (digest(""), digest(""))


def test_long_texts_and_empty_tables(spark):
    docs = spark.createDataFrame([(0, "x " * 300_000), (1, " ".join(f"w{i % 9000}" for i in range(90_000)))], "doc_id long, text string")
    assert {r.doc_id: [tuple(run) for run in r.runs] for r in collapse_runs(docs).collect()} == {
        0: [(0, 300_000, 1)], 1: [(0, 90_000, 9000)]}
    assert summarise_runs(collapse_runs(docs.limit(0))).count() == 0
