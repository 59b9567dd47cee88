"""Find stretches of text that repeat one short piece over and over, and cut them to one copy.

A run is a stretch of words with a period: words that many places apart are identical. Runs
are found through squares, a piece followed by itself. The words of each text are put into an
enhanced suffix array (suffix order, its inverse, and the prefix that neighbours share). All
suffixes that share ``depth`` words form an interval of it. Where an interval branches, only
the suffixes on the smaller side are looked at: suffix i starts or ends a square of period
``depth`` if suffix i + depth or i - depth lies on the other side, which the inverse order
tells at once (Stoye and Gusfield, 2002). Every run ends with such a square, so the run is
found by rotating the square to the left for as long as the words match. Multiples of a
run's period give the same stretch and are dropped.

The array of intervals is worked through with whole columns of numbers. No tree is built, and
the work for n words is O(n log n), whatever they repeat.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.substring_dedup import joined_words
from fleetpulse.llm.words import Words, slices, split_words

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
SIDE_SUFFIXES = 1 << 20  # suffixes looked at in one go
FIRST_WORDS = 8          # rotated for all squares at once; what is left is few and long


def suffix_order(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All suffixes in order, text by text; the place of each; and the words shared with the one before.

    Prefix doubling: suffixes are ranked by their first word, then by 2, 4, 8 ... words, and only
    those that still share a rank are sorted again.
    """
    n, text = len(words.hash), words.text_of_word()
    left = words.first[1:][text] - np.arange(n)
    order = np.lexsort((words.hash, text)).astype(np.int32)
    new = np.ones(n + 1, dtype=bool)  # where a rank begins
    new[1:-1] = (words.hash[order][1:] != words.hash[order][:-1]) | (text[order][1:] != text[order][:-1])
    rank = np.full(n + 1, -1, dtype=np.int32)  # with a place after the last word
    rank[order] = np.maximum.accumulate(np.where(new[:-1], np.arange(n), 0))
    ranks, size = [rank.copy()], 1
    while True:
        tied = np.flatnonzero(~(new[:-1] & new[1:]))
        if not len(tied):
            break
        suffix = order[tied]
        after = np.where(size < left[suffix], rank[np.minimum(suffix + size, n)], -1)
        again = np.lexsort((after, rank[suffix]))
        suffix, after = suffix[again], after[again]
        order[tied] = suffix
        new[tied[1:]] |= (after[1:] != after[:-1])
        rank[suffix] = np.maximum.accumulate(np.where(new[tied], tied, 0))
        ranks.append(rank.copy())
        size *= 2
    a, b = order[:-1].astype(np.int64), order[1:].astype(np.int64)
    shared = np.zeros(n, dtype=np.int32)
    for level in range(len(ranks) - 1, -1, -1):
        same = (ranks[level][a] == ranks[level][b]).astype(np.int64) << level
        a, b = a + same, b + same
        shared[1:] += same.astype(np.int32)
    return order, rank[:n], shared


def _branches(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place where neighbours share words, where the interval that it branches begins and ends.

    All places look for the nearest one that shares less, and skip what those on the way have passed.
    """
    depth = np.concatenate([shared, [-1]])
    depth[0] = -1
    before, after = np.arange(-1, len(shared)), np.arange(1, len(shared) + 2)
    before[0], after[-1] = 0, len(shared)
    for reach, passes in ((before, np.greater), (after, np.greater_equal)):
        at = np.flatnonzero(shared)
        while len(at := at[passes(depth[reach[at]], depth[at])]):
            reach[at] = reach[reach[at]]
    return before[:-1], after[:-1]


def _squares(words: Words, min_periods: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square that differs from the word after it, so that its run ends there."""
    order, place, shared = suffix_order(words)
    begin, end = _branches(shared)
    node = np.flatnonzero((shared > 0) & (shared * min_periods <= words.counts[words.text_of_word()[order]]))
    lower = node - begin[node] <= end[node] - node  # whether the smaller side is the one before the branch
    low, high = np.where(lower, begin[node], node), np.where(lower, node, end[node])
    other_low, other_high = np.where(lower, node, begin[node]), np.where(lower, end[node], node)
    total = np.cumsum(high - low)
    starts, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    cuts = np.searchsorted(total, np.arange(0, total[-1] if len(total) else 0, SIDE_SUFFIXES), side="right")
    for a, b in zip(cuts, [*cuts[1:], len(node)]):
        size = high[a:b] - low[a:b]
        of = np.repeat(np.arange(a, b), size)
        suffix = order[low[of] + np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size)].astype(np.int64)
        period = shared[node[of]].astype(np.int64)
        for step in (period, -period):
            twin = suffix + step
            inside = np.flatnonzero((twin >= 0) & (twin < len(order)))
            at = place[twin[inside]]
            inside = inside[(at >= other_low[of[inside]]) & (at < other_high[of[inside]])]
            starts.append(np.minimum(suffix, twin)[inside])
            periods.append(period[inside])
    return np.concatenate(starts), np.concatenate(periods)


def _run_start(words: np.ndarray, start: int, period: int, first: int) -> int:
    """Where the run begins that the square at start belongs to; first is its text's first word."""
    block = 64
    while start > first:
        low = max(first, start - block)
        differs = np.flatnonzero(words[low:start] != words[low + period:start + period])
        if len(differs):
            return low + int(differs[-1]) + 1
        start, block = low, 2 * block
    return start


def runs(words: Words, min_length: int, min_periods: int) -> np.ndarray:
    """Rows (start, end, period) of all runs, in the order of start and period."""
    if not len(words.hash):
        return np.zeros((0, 3), np.int64)
    start, period = _squares(words, min_periods)
    first = words.first[words.text_of_word()[start]]
    missing = np.maximum(min_length, min_periods * period) - 2 * period
    for k in range(1, FIRST_WORDS + 1):
        at = np.maximum(start - k, 0)
        good = (k > missing) | (start - k >= first) & (words.hash[at] == words.hash[at + period])
        start, period, first, missing = start[good], period[good], first[good], missing[good]
    found, known, last = [], [], -1
    for i in np.lexsort((period, start + 2 * period)).tolist():
        at, p = int(start[i]), int(period[i])
        end = at + 2 * p
        if end != last:
            known, last = [], end
        if not any(p % q == 0 and begin <= at for begin, q in known):
            begin = _run_start(words.hash, at, p, int(first[i]))
            known.append((begin, p))
            if end - begin >= max(min_length, min_periods * p):
                found.append((begin, end, p))
    return np.array(sorted(found, key=lambda r: (r[0], r[2])), dtype=np.int64).reshape(-1, 3)


def _collapse(min_length: int, min_periods: int):
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"))
                start, end, period = runs(words, min_length, min_periods).T
                edges = np.zeros(len(words.hash) + 1, dtype=np.int64)
                np.add.at(edges, start + period, 1)
                np.add.at(edges, end, -1)
                text, _ = joined_words(words, np.cumsum(edges[:-1]) == 0)
                row = words.text_of_word()[start]
                found = pa.StructArray.from_arrays(
                    [pa.array(start - words.first[row]), pa.array(end - start), pa.array(period)], ["start", "length", "period"])
                offsets = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_pydict({c: part.column(c) for c in part.schema.names} | {
                    "runs": pa.ListArray.from_arrays(pa.array(offsets), found), "collapsed_text": text})
    return collapse


def collapse_runs(docs: DataFrame, min_length: int = 6, min_periods: int = 4) -> DataFrame:
    """The documents with ``runs`` and ``collapsed_text`` added.

    ``runs`` lists each stretch of at least ``min_length`` words and ``min_periods`` periods
    that can't be made longer, with its smallest period, ordered by start and period. Words
    are numbered from 0. Of each run only the first period is kept: ``collapsed_text`` joins
    the words left in the text by one space. A text that is null or has no words has no runs
    and an empty ``collapsed_text``. Every row is judged by itself. Columns of the input named
    like an added one are replaced.
    """
    if min_periods < 2:
        raise ValueError("a run has at least 2 periods")
    kept = docs.drop("runs", "collapsed_text")
    schema = kept.withColumns({"runs": F.array().cast(RUNS), "collapsed_text": F.lit("")}).schema
    return kept.mapInArrow(_collapse(min_length, min_periods), schema)


def summarise_runs(collapsed: DataFrame) -> DataFrame:
    """(doc_id, n_runs, the strongest run, digests): one row for each row of collapse_runs.

    The strongest run has the most periods for its length. Of equally strong ones the first
    counts, and then the one with the smaller period. Its columns ``start``, ``length``,
    ``period`` and ``exponent_milli`` (thousandths of periods, rounded down) are null without runs.
    """
    found = F.col("runs")
    best = F.reduce(found, F.get(found, F.lit(0)), lambda a, b: F.when(
        b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a))
    lines = F.transform(found, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (collapsed.select("doc_id", "collapsed_text", found, best.alias("best"))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*",
                    F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed_text", 256).alias("collapsed_sha256")))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
