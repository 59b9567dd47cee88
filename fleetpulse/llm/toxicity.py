"""Find toxic passages by maximum-scoring segments of token log-odds.

Each word gets the log-odds of toxic against other labelled texts, with a Dirichlet prior
that follows the pooled counts (Monroe et al., 2008). Words are looked up by their longest
known beginning, so unseen forms of a known word are recognised. One linear pass over a
text finds every maximal segment whose scores sum higher than any extension (Ruzzo and
Tompa, 1999). How surprising a segment is follows from the extreme-value law of such sums
(Karlin and Altschul, 1990): among n words of ordinary text, K * n * exp(-S) segments
reach a sum of S. A document's score is the chance that ordinary text of its length holds
no evidence as strong.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.tables import stored
from fleetpulse.llm.words import NOT_LETTER, Words, mix, signed, slices, spans_hash, split_words

BEGINNINGS = (3, 4, 5, 6, 8, 10)  # bytes of a word that serve as features, longest last
PRIOR_SHARE = 0.002               # weight of the prior, as a share of a feature's pooled count
PRIOR_COUNT = 0.5                 # smallest weight of the prior
LEAST_Z = 3.0                     # standard errors by which a kept feature differs from 0
WORD_COST = 1.0                   # taken from every word, so that segments end and faint hints don't add up
ORDINARY_ABOVE_HALF = 0.005       # share of ordinary texts that may score above 1/2
SKETCH_WORDS = 5                  # copies share their smallest hash of so many words
PASSAGES = "array<struct<start:int,words:int,score:double>>"


def features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(index of the word, hash of its beginning) for each length of BEGINNINGS.

    A word no longer than the length is used whole, once, and marked as complete.
    """
    size, shorter = words.end - words.start, 0
    for length in BEGINNINGS:
        at = np.flatnonzero(size > shorter)
        end = np.minimum(words.end[at], words.start[at] + length)
        whole = (size[at] <= length).astype(np.uint64)
        yield at, spans_hash(words.codes, words.start[at], end) + whole
        shorter = length


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash that near copies of a text are likely to share."""
    for batch in batches:
        for part in slices(batch):
            words = split_words(part.column("text"), lower=True, separator=NOT_LETTER)
            start = words.windows(SKETCH_WORDS)
            row = words.text_of_word()[start]
            least = np.bincount(words.text_of_word(), minlength=part.num_rows).astype(np.uint64)
            some, first = np.unique(row, return_index=True)
            if len(some):
                least[some] = np.minimum.reduceat(words.window_hash(start, SKETCH_WORDS), first)
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("text", "toxic")), pa.array(signed(least))],
                                             names=["text", "toxic", "sketch"])


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            words = split_words(part.column("text"), lower=True, separator=NOT_LETTER)
            toxic = part.column("toxic").to_numpy(zero_copy_only=False)[words.text_of_word()] > 0
            found = list(features(words))
            feature = np.concatenate([h for _, h in found])
            at = np.concatenate([at for at, _ in found])
            # Each feature counts once a text.
            once = np.unique(mix(feature) + words.text_of_word()[at].astype(np.uint64), return_index=True)[1]
            feature, label = feature[once], toxic[at[once]]
            distinct, index = np.unique(feature, return_inverse=True)
            bad = np.bincount(index[label], minlength=len(distinct))
            yield pa.RecordBatch.from_arrays([
                pa.array(signed(distinct)), pa.array(bad),
                pa.array(np.bincount(index, minlength=len(distinct)) - bad),
            ], names=["feature", "toxic", "other"])


@dataclass
class Model:
    """Sorted features with their log-odds, and K of the extreme-value law."""

    feature: np.ndarray
    weight: np.ndarray
    k: float = 1.0

    def scores(self, words: Words) -> np.ndarray:
        """Score of each word: that of its longest known beginning, or 0, less WORD_COST."""
        score = np.zeros(len(words.hash))
        if len(self.feature):
            for at, feature in features(words):
                place = np.minimum(np.searchsorted(self.feature, signed(feature)), len(self.feature) - 1)
                known = self.feature[place] == signed(feature)
                score[at[known]] = self.weight[place[known]]
        return score - WORD_COST


def segments(score: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, end, sum) in order, in time linear in the length.

    Only positive scores start or end a segment, so the pass visits those alone.
    """
    total = np.concatenate([[0.0], np.cumsum(score)])
    found: list[tuple[int, int, float, float]] = []  # first, end, sum before, sum after
    lower: list[int] = []  # for each of them, the nearest earlier one with a smaller sum before
    for i in np.flatnonzero(score > 0).tolist():
        first, before, after = i, total[i], total[i + 1]
        at = len(found) - 1
        while at >= 0:
            if found[at][2] >= before:
                at = lower[at]
            elif found[at][3] >= after:
                break
            else:
                first, before, earlier = found[at][0], found[at][2], lower[at]
                del found[at:], lower[at:]
                at = earlier
        found.append((first, i + 1, before, after))
        lower.append(at)
    return [(a, b, float(y - x)) for a, b, x, y in found]


def evidence(sums: list[float], n_words: int, k: float) -> float:
    """Chance that n_words of ordinary text hold no segments as strong as these together."""
    if not sums:
        return 0.0
    noise = np.log(k * n_words)
    strength = sum(s - noise for s in sums if s > noise) or max(sums) - noise
    return float(np.exp(-np.exp(-strength)))


def _score(model: Model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"), lower=True, separator=NOT_LETTER)
                value = model.scores(words)
                total, passages = np.zeros(part.num_rows), [[]] * part.num_rows
                for i in np.unique(words.text_of_word()[value > 0]).tolist():
                    a, b = words.first[i], words.first[i + 1]
                    found = segments(value[a:b])
                    total[i] = evidence([s for _, _, s in found], int(b - a), model.k)
                    passages[i] = [{"start": x, "words": y - x, "score": s} for x, y, s in found
                                   if s > np.log(model.k * (b - a))]
                columns = {c: part.column(c) for c in part.schema.names}
                columns["toxicity"] = pa.array(total)
                columns["toxic_passages"] = pa.array(passages, pa.list_(pa.struct(
                    [("start", pa.int32()), ("words", pa.int32()), ("score", pa.float64())])))
                yield pa.RecordBatch.from_pydict(columns)
    return score


def fit(labelled: DataFrame, sample_documents: int = 40_000, features_kept: int = 50_000) -> Model:
    """Learn from the columns text and toxic (0 or 1) of labelled documents.

    At most about ``sample_documents`` rows are read, chosen by a hash of the text, and the
    ``features_kept`` features that differ most are kept. Rows with a null are left out.
    """
    labelled = labelled.select("text", F.col("toxic").cast("int")).dropna()
    rows = max(labelled.count(), 1)
    share = F.lit(min(1.0, sample_documents / rows))
    sample = labelled.where((F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * share))
    # Many copies of one text would make each of its words look telling.
    sample = stored(sample.mapInArrow(_sketches, "text string, toxic int, sketch long")
                    .groupBy("toxic", "sketch").agg(F.min("text").alias("text")), "labelled-texts")
    held_back = F.pmod(F.col("sketch"), F.lit(5)) == 0
    counts = sample.where(~held_back).mapInArrow(_counts, "feature long, toxic long, other long").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    size = {bool(r.toxic): float(r["count"]) for r in sample.where(~held_back).groupBy("toxic").count().collect()}
    if len(size) < 2:
        return Model(np.zeros(0, np.int64), np.zeros(0))
    prior = PRIOR_COUNT + PRIOR_SHARE * (F.col("toxic") + F.col("other"))
    weight = (F.log((F.col("toxic") + prior) / (size[True] + prior))
              - F.log((F.col("other") + prior) / (size[False] + prior)))
    kept = (counts.select("feature", weight.alias("weight"), F.abs(
        weight / F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("other") + prior))).alias("z"))
        .where(F.col("z") >= LEAST_Z).orderBy(F.desc("z"), "feature").limit(features_kept).toPandas()
        .sort_values("feature"))
    model = Model(kept["feature"].to_numpy(np.int64), kept["weight"].to_numpy(float))
    # K makes a score of 1/2 as rare among ordinary texts held back as ORDINARY_ABOVE_HALF says.
    ordinary = score(sample.where(held_back & (F.col("toxic") == 0)), model)
    high = ordinary.agg(F.percentile_approx("toxicity", 1 - ORDINARY_ABOVE_HALF, 10_000)).first()[0]
    model.k = float(np.log(2) / -np.log(np.clip(high or 0.0, 1e-300, 1 - 1e-9)))
    return model


def score(docs: DataFrame, model: Model) -> DataFrame:
    """The documents with ``toxicity`` (0 to 1) and ``toxic_passages`` added.

    A passage is (first word, number of words, sum of scores), words being runs of letters.
    Null and empty texts score 0 and have no passages. Only ``text`` is an input of the
    score. Columns of the input named like an added one are replaced.
    """
    docs = docs.drop("toxicity", "toxic_passages")
    schema = docs.withColumns({"toxicity": F.lit(0.0), "toxic_passages": F.lit(None).cast(PASSAGES)}).schema
    return docs.mapInArrow(_score(model), schema)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
