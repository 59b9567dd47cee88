"""Find the phrases of each language whose words occur together more than by chance.

Phrases of one to ``max_words`` words are all counted from the longest ones. Each word opens
one window: the word and those that lead it, padded where its piece of text ends. Only whole
windows are counted. ROLLUP adds up windows that begin alike, which gives the count of every
shorter phrase as well, so no phrase length needs a pass of its own.

Most windows are unlike any other, and would make the table of counts larger than the texts.
So windows are padded early, before the first two or three words that are too rare for a
phrase. Those are told by filters of hashes, first for words and pairs, then for threes made of
frequent pairs. A filter lets some rare ones through, which costs time and never changes a
count. It holds at most ``FILTER_BITS``, whatever the size of the corpus.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetpulse.llm.tables import stored
from fleetpulse.llm.words import Words, mix, signed, slices, spans_hash, split_words

FILTER_BITS = 1 << 29
BITS_PER_KEY = 16
FILTER_OF_SIZE = (0, 0, 1)  # which filter tells frequent phrases of 1, 2 and 3 words
CHUNK_BITS = 1 << 15  # bits in one value of bitmap_construct_agg
TOP_PARTS = 64        # the best phrases are first found in this many parts of a language
PIECE_END = np.zeros(256, dtype=bool)
PIECE_END[[*b".,;:!?\n\v\f\r"]] = True
BETWEEN_WORDS = PIECE_END.copy()
BETWEEN_WORDS[[*b" \t"]] = True


def _known(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the filter lets each key through."""
    at = keys & np.uint64(8 * len(bits) - 1)
    return bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 > 0


def _following(values: np.ndarray) -> np.ndarray:
    """What the next word has."""
    return np.concatenate([values[1:], np.zeros(min(len(values), 1), values.dtype)])


def _phrases(part: pa.RecordBatch, filters: list[np.ndarray], max_words: int) -> tuple[Words, np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Words in lower case; each one's language; the keys of the 1, 2 and 3 words from it; and
    for each size up to max_words, whether the filters let the phrase of so many words through.
    """
    words = split_words(part.column("text"), lower=True, separator=BETWEEN_WORDS)
    text = words.text_of_word()
    language = part.column("lang_key").to_numpy().view(np.uint64)[text]
    keys, ahead = [mix(words.hash + language)], words.hash
    for _ in FILTER_OF_SIZE[1:]:
        ahead = _following(ahead)
        keys.append(mix(keys[-1] + ahead))
    piece = np.cumsum(PIECE_END[words.data])[words.start] + text if len(text) else text
    frequent = [np.ones(len(text), dtype=bool)]
    for size in range(1, max_words + 1):
        if size > 1:  # a phrase can only be frequent if the two that it extends are
            frequent.append(frequent[-1] & _following(frequent[-1]))
        if size == 2:
            frequent[-1] &= piece == _following(piece)
        if size <= len(FILTER_OF_SIZE) and FILTER_OF_SIZE[size - 1] < len(filters):
            frequent[-1] &= _known(filters[FILTER_OF_SIZE[size - 1]], keys[size - 1])
    return words, language, keys, frequent


def _keys(filters: list[np.ndarray]):
    """How often phrases of the sizes that the next filter is for occur in a slice, by their keys."""
    sizes = [i for i, made in enumerate(FILTER_OF_SIZE) if made == len(filters)]

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                _, _, keys, frequent = _phrases(part, filters, sizes[-1] + 1)
                found, n = np.unique(np.concatenate([keys[i][frequent[i]] for i in sizes]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(signed(found)), pa.array(n)], names=["key", "n"])
    return keys


def _filter(texts: DataFrame, filters: list[np.ndarray], min_count: int) -> np.ndarray:
    """Bits that are set for all keys that occur min_count times."""
    frequent = stored(texts.mapInArrow(_keys(filters), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
                      .where(F.col("n") >= min_count).select("key"), "frequent-keys")
    size = min(FILTER_BITS, max(CHUNK_BITS, 1 << (BITS_PER_KEY * frequent.count()).bit_length()))
    bit = F.col("key").bitwiseAND(F.lit(size - 1))
    chunks = frequent.groupBy(F.floor(bit / CHUNK_BITS).alias("chunk")).agg(
        F.bitmap_construct_agg(bit % CHUNK_BITS).alias("bits")).collect()
    bits = np.zeros((size // CHUNK_BITS, CHUNK_BITS // 8), dtype=np.uint8)
    for row in chunks:
        bits[row.chunk] = np.frombuffer(row.bits, dtype=np.uint8)
    return bits.ravel()


def _windows(filters: list[np.ndarray], max_words: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, language, _, frequent = _phrases(part, filters, max_words)
                at, length = np.arange(len(words.hash)), np.sum(frequent, axis=0, dtype=np.int64)
                _, first, count = np.unique(mix(spans_hash(words.hash, at, at + length) + language),
                                            return_index=True, return_counts=True)
                sizes = np.concatenate([words.end - words.start, [0]])  # the last word is the padding
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                letters = pa.py_buffer(words.data[~BETWEEN_WORDS[words.data]])
                texts = pa.Array.from_buffers(pa.string(), len(sizes), [None, pa.py_buffer(offsets), letters])
                columns = {"lang": part.column("lang").take(pa.array(words.text_of_word()[first]))}
                for k in range(max_words):
                    columns[f"w{k + 1}"] = texts.take(pa.array(np.where(k < length[first], first + k, len(sizes) - 1)))
                yield pa.RecordBatch.from_pydict(columns | {"n": pa.array(count)})
    return windows


def phrase_counts(docs: DataFrame, min_count: int = 30, max_words: int = 4) -> DataFrame:
    """(lang, size, phrase, f): every phrase of up to max_words words that occurs min_count times.

    ``f`` counts all its occurrences inside pieces of text. A row of size 0 and with an empty
    phrase holds the number of all words of a language.
    """
    texts = docs.where("text is not null").select("text", F.coalesce("lang", F.lit("und")).alias("lang")).withColumn(
        "lang_key", F.xxhash64("lang"))
    names = [f"w{k + 1}" for k in range(max_words)]
    filters: list[np.ndarray] = []
    while len(filters) <= FILTER_OF_SIZE[min(max_words, len(FILTER_OF_SIZE)) - 1]:
        filters.append(_filter(texts, filters, min_count))
    windows = texts.mapInArrow(_windows(filters, max_words),
                               ", ".join(f"{name} string" for name in ["lang", *names]) + ", n long")
    longest = windows.groupBy("lang", *names).agg(F.sum("n").alias("n"))  # far fewer rows to roll up
    rolled = longest.rollup("lang", *names).agg(F.sum("n").alias("f"), F.grouping_id().alias("summed"))
    size = max_words - F.bit_count("summed")
    phrase = F.concat_ws(" ", *names)
    return (rolled.where("lang is not null").select("lang", size.alias("size"), phrase.alias("phrase"), "f")
            .where((F.col("size") == 0) | (F.col("f") >= min_count) & (F.col("phrase") != "") & ~F.col("phrase").endswith(" ")))


def collocations(docs: DataFrame, top: int = 2000, min_count: int = 30, max_words: int = 4,
                 covered_percent: int = 80) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language.

    Texts end a piece at ``.,;:!?`` and at line breaks. Candidates are phrases of 2 to
    ``max_words`` words that occur a >= ``min_count`` times. Cut in two, the parts occur l and
    r times. The score is 2,000,000 a / (l + r), rounded down, for the cut where it is lowest,
    and the first of those. So 1,000,000 means that the parts never occur without each other. A candidate
    goes if a longer one holds it and occurs ``covered_percent`` % as often. ``n`` is the
    number of the language's words. Ranks go by score, then a, then the phrase's bytes.

    A null ``lang`` counts as ``und``, and texts that are null or have no words add nothing.
    Repeated rows all count.
    """
    counts = stored(phrase_counts(docs, min_count, max_words), "phrase-counts")
    phrases = counts.where("size > 0").select("lang", "phrase", "f")
    candidates = counts.where("size > 1").select("lang", "phrase", "size", F.col("f").alias("a"), F.split("phrase", " ").alias("words"))
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    cuts = candidates.select("lang", "phrase", "a", F.explode(F.transform(
        F.sequence(F.lit(1), F.col("size") - 1), lambda k: F.struct(
            k.alias("k"), part(F.lit(1), k).alias("left"), part(k + 1, F.col("size") - k).alias("right")))).alias("cut"))
    side = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    exact = F.expr("cast(cast(2000000 AS decimal(7, 0)) * cast(a AS decimal(19, 0)) div (cast(l AS decimal(19, 0)) + r) AS long)")
    scored = (cuts.select("lang", "phrase", "a", "cut.*").join(side("left", "l"), ["lang", "left"])
              .join(side("right", "r"), ["lang", "right"]).withColumn("score", exact)
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("best")))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("size") - size + 1), lambda start: part(start, size))))
    covered = (candidates.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a")
               .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (scored.join(covered, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))
            .select("lang", "phrase", "a", "best.l", "best.r", "best.score"))

    ranking = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = lambda df, *keys: df.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*ranking))).where(F.col("rank") <= top)
    best = ranked(kept.withColumn("part", F.pmod(F.hash("phrase"), F.lit(TOP_PARTS))), "lang", "part").drop("part", "rank")
    totals = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    return ranked(best, "lang").join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
