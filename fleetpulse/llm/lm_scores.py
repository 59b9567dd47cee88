"""Score documents with a stupid-backoff bigram model counted over all of them.

A word pair seen in at least two documents scores count(pair) / count(first word). Any
other pair backs off to 0.4 * count(second word) / count(words) (Brants et al., 2007).
Every word has its own counts, however rare it is.

Pairs are exploded and partitioned. Each partition holds its part of the pair counts, joins
its documents' pairs to them and returns one partial sum a document. The counts of the most
frequent words are known to all tasks:

- A pair of two such words is added up within its document and partitioned by its hash. It
  travels packed in eight bytes.
- A pair with a rarer word goes to that word's partition, where the word's own count is the
  number of pairs it ends. With two rarer words it goes to both partitions. The first word's
  scores it if it is seen in enough documents, and the second word's if it backs off.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.tables import stored
from fleetpulse.llm.words import mix, signed, slices, split_words

BACKOFF = 0.4
LEAST_DOCUMENTS = 2
BUCKET_WORDS = 6_000_000
BUCKET_RARE = 2_000_000  # pairs with a rarer word in one partition
LEAST_BUCKETS = 40
PENDING = 1 << 21
ID_BITS = 20  # a pair takes 40 bits, its document in the packed row 16, and its count 8
U = np.uint64
RARE = U(1 << 63)  # set in the hashes that stand for rarer words


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sums of their counts."""
    keys, index = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(index, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(parts):
        keys, n = _merged(parts)
        return pa.RecordBatch.from_arrays([pa.array(signed(keys)), pa.array(n)], names=["word", "n"])

    parts, held = [], 0
    for batch in batches:
        for part in slices(batch):
            parts.append(np.unique(split_words(part.column("text"), lower=True).hash, return_counts=True))
            held += len(parts[-1][0])
            if held > PENDING:
                parts = [_merged(parts)]
                held = len(parts[0][0])
                if held > PENDING // 2:
                    yield rows(parts)
                    parts, held = [], 0
    if parts:
        yield rows(parts)


class Frequent:
    """Ids and counts of the most frequent words, then of the start of a text."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, total: int, texts: int):
        order = np.argsort(words)
        self.words, self.start = words[order], len(words)
        self.counts = np.concatenate([counts[order], [max(texts, 1)]]).astype(float)
        self.total = max(total, 1)

    def ids(self, words: np.ndarray) -> np.ndarray:
        """The id of each frequent word, and the marked hash of any other."""
        if not len(self.words):
            return words | RARE
        at = np.minimum(np.searchsorted(self.words, signed(words)), len(self.words) - 1)
        return np.where(self.words[at] == signed(words), at.astype(U), words | RARE)


def _rows(bucket: np.ndarray, codes: np.ndarray, text: np.ndarray, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A row for each bucket, whose codes are ordered by it; `text` counts only the texts it holds."""
    cuts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]])) if len(bucket) else []
    for a, b in zip(cuts, cuts[1:]):
        used, index = np.unique(text[a:b], return_inverse=True)
        yield pa.RecordBatch.from_pydict({
            "bucket": pa.array([bucket[a]], pa.int32()), "codes": pa.array([codes[..., a:b].tobytes()], pa.binary()),
            "texts": pa.array([index.astype(np.uint16).tobytes()], pa.binary()),
            "keys": pa.array([keys[used].tobytes()], pa.binary())})


def _pairs(frequent: Frequent, buckets: int, rare_buckets: int):
    """Each document's word pairs by bucket; those with rarer words have the buckets from `buckets` on."""
    def packed(pending: list[np.ndarray], rare: list[np.ndarray], keys: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if not keys:
            return
        codes, keys = np.concatenate(pending), np.concatenate(keys)
        bucket = (mix(codes >> U(24)) % U(buckets)).astype(np.int64)
        order = np.lexsort((codes, bucket))
        codes = codes[order]
        yield from _rows(bucket[order], codes & ~U(0xFFFF00), (codes >> U(8) & U(0xFFFF)).astype(np.int64), keys)
        first, second, by_second, text = np.concatenate(rare, axis=1)
        bucket = buckets + (mix(np.where(by_second > 0, second, first)) % U(rare_buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        yield from _rows(bucket[order], np.stack([first, second, by_second])[:, order], text[order].astype(np.int64), keys)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, rare, keys, held, texts = [], [], [], 0, 0
        for batch in batches:
            for part in slices(batch):
                if texts + part.num_rows > 1 << 16 or held > PENDING:
                    yield from packed(pending, rare, keys)
                    pending, rare, keys, held, texts = [], [], [], 0, 0
                words = split_words(part.column("text"), lower=True)
                word = frequent.ids(words.hash)
                before = np.concatenate([[U(frequent.start)], word[:-1]]).astype(U)[:len(word)]
                before[words.first[:-1][words.counts > 0]] = frequent.start
                row = (words.text_of_word() + texts).astype(U)
                for by_second, own in enumerate((before >= RARE, word >= RARE)):
                    rare.append(np.stack([before[own], word[own], np.full(own.sum(), by_second, U), row[own]]))
                    held += 3 * rare[-1].shape[1]
                both = (before < RARE) & (word < RARE)
                code, n = np.unique((before[both] << U(ID_BITS) | word[both]) << U(16) | row[both], return_counts=True)
                times = -(-n // 255)  # a count above 255 is given in several entries
                code, n = np.repeat(code, times), np.repeat(n, times)
                turn = np.arange(len(n)) - np.repeat(np.cumsum(times) - times, times)
                pending.append(code << U(8) | np.minimum(n - 255 * turn, 255).astype(U))
                keys.append(part.column("key").to_numpy())
                held, texts = held + len(code), texts + part.num_rows
        yield from packed(pending, rare, keys)
    return pairs


def _shared(pair: np.ndarray, text: np.ndarray, pairs: int) -> np.ndarray:
    """Whether each of the pairs 0..pairs-1 is seen in enough texts."""
    order = np.lexsort((text, pair))
    pair, text = pair[order], text[order]
    new = np.ones(len(pair), dtype=bool)
    new[1:] = (pair[1:] != pair[:-1]) | (text[1:] != text[:-1])
    return np.bincount(pair[new], minlength=pairs) >= LEAST_DOCUMENTS


def _frequent_scores(frequent: Frequent, code: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count and log score of each entry for a pair of frequent words."""
    n = (code & U(0xFF)).astype(float)
    known, index = np.unique(code >> U(24), return_inverse=True)
    count = np.bincount(index, n)
    first, second = (known >> U(ID_BITS)).astype(np.int64), (known & U((1 << ID_BITS) - 1)).astype(np.int64)
    score = np.log(np.where(_shared(index, text, len(known)), count / frequent.counts[first],
                            BACKOFF * frequent.counts[second] / frequent.total))
    return n, n * score[index]


def _rare_scores(frequent: Frequent, codes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count and log score of each pair with a rarer word; both are 0 if its other partition scores it."""
    first, second, by_second = codes
    words, times = np.unique(second[by_second > 0], return_counts=True)

    def counts(word: np.ndarray) -> np.ndarray:
        out = np.ones(len(word))  # stays where another partition has the count
        often = word < RARE
        out[often] = frequent.counts[word[often].astype(np.int64)]
        if len(words):
            at = np.minimum(np.searchsorted(words, word), len(words) - 1)
            own = ~often & (words[at] == word)
            out[own] = times[at[own]]
        return out

    _, at, index, count = np.unique(mix(mix(first) + second) ^ by_second, return_index=True, return_inverse=True, return_counts=True)
    first, second, by_second = first[at], second[at], by_second[at] > 0
    shared = _shared(index, text, len(at))
    scored = (first < RARE) | (second < RARE) | (shared != by_second)
    score = np.log(np.where(shared, count / counts(first), BACKOFF * counts(second) / frequent.total))
    return scored[index].astype(float), np.where(scored, score, 0)[index]


def _sums(frequent: Frequent, buckets: int):
    """Join each document's pairs to the bucket's counts and add up their log scores."""
    def sums(table: pa.Table) -> pa.Table:
        read = lambda column, kind: [np.frombuffer(x.as_buffer(), dtype=kind) for x in table.column(column)]
        keys = read("keys", np.int64)
        begin = np.cumsum([0, *map(len, keys)])
        text = np.concatenate([t.astype(np.int64) + b for t, b in zip(read("texts", np.uint16), begin)])
        if table.column("bucket")[0].as_py() < buckets:
            n, score = _frequent_scores(frequent, np.concatenate(read("codes", U)), text)
        else:
            n, score = _rare_scores(frequent, np.concatenate([c.reshape(3, -1) for c in read("codes", U)], axis=1), text)
        size = int(begin[-1])
        return pa.table({"key": np.concatenate(keys), "n": np.bincount(text, n, size).astype(np.int64),
                         "score": np.bincount(text, score, size)})
    return sums


def language_model_scores(docs: DataFrame, frequent_words: int = 100_000) -> DataFrame:
    """(doc_id, text_key, n_words, log_score, perplexity) for every row with a doc_id.

    ``log_score`` is the sum of the words' log scores, and ``perplexity`` is
    exp(-log_score / n_words). The lower it is, the more the text reads like the others. A
    text that is null or has no words has 0 words, a log score of 0 and no perplexity.
    Repeated rows are counted as documents of their own and returned as one row.
    ``text_key`` is ``xxhash64(text)``. Other columns are not read.

    ``frequent_words`` is the number of words whose counts are sent to all tasks. It
    changes the memory and time needed, not the scores.
    """
    if frequent_words >= 1 << ID_BITS:
        raise ValueError(f"frequent_words must be below {1 << ID_BITS}")
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    texts = rows.select(F.xxhash64("doc_id", "text_key").alias("key"), "text")
    counts = stored(texts.select("text").mapInArrow(_word_counts, "word long, n long").groupBy("word")
                    .agg(F.sum("n").alias("n")), "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    top = counts.orderBy(F.desc("n"), "word").limit(frequent_words).toPandas()
    frequent = Frequent(top["word"].to_numpy(np.int64), top["n"].to_numpy(np.int64), total, texts.count())
    buckets = max(LEAST_BUCKETS, math.ceil(total / BUCKET_WORDS))
    rare_buckets = max(LEAST_BUCKETS, math.ceil(2 * (total - int(top["n"].sum())) / BUCKET_RARE))
    scores = (texts.mapInArrow(_pairs(frequent, buckets, rare_buckets), "bucket int, codes binary, texts binary, keys binary")
              .groupBy("bucket").applyInArrow(_sums(frequent, buckets), "key long, n long, score double")
              .groupBy("key").agg(F.sum("n").alias("n"), F.sum("score").alias("score")))
    same = rows.groupBy("doc_id", "text_key").agg(F.count("*").alias("rows"))
    per_row = lambda c: F.coalesce(F.col(c) / F.col("rows"), F.lit(0))
    return (same.withColumn("key", F.xxhash64("doc_id", "text_key")).join(scores, "key", "left")
            .select("doc_id", "text_key", per_row("n").cast("long").alias("n_words"), per_row("score").alias("log_score"),
                    F.exp(-F.col("score") / F.col("n")).alias("perplexity")))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
