"""Identify languages with bit-sliced Bloom filters of byte 4-grams.

One table of slots serves all languages: each slot is a mask with one bit for each language,
and takes another 64 bits for every 64 languages. Reading the slots of an n-gram and combining them with AND gives, in one step,
every language whose filter holds it. A text's hits are counted for each language,
corrected for the hits that a filter this full gives by chance, and the largest share wins.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.words import LOWER, NOT_LETTER, mix, slices, text_bytes

UNKNOWN = "und"
SLOT_BITS = 20         # a filter has 2**SLOT_BITS slots, which takes 8 MB for every 64 languages
HASHES = 2
LEAST_COUNT = 3        # n-grams seen less often in a language are left out
LEAST_SHARE = 0.2      # and those this much rarer there than in the language that has most
CLEAN = np.where(NOT_LETTER, np.uint8(0x20), LOWER)


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's byte 4-grams, letters lower-cased and all else a space, and its number of them."""
    data, offsets = text_bytes(texts)
    data = CLEAN[data].astype(np.uint32)
    if len(data) < 4:
        return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
    gram = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
    size = np.diff(offsets)
    used = np.repeat(offsets[1:], size)[:len(gram)] - np.arange(len(gram)) >= 4
    used &= (gram & 0xFFFF0000 != 0x20200000) & (gram & 0xFFFF != 0x2020)
    return gram[used], np.diff(np.concatenate([[0], np.cumsum(used)])[np.minimum(offsets, len(gram))])


def slots(gram: np.ndarray) -> list[np.ndarray]:
    """The slots of each n-gram, one array for each hash function."""
    code = mix(gram.astype(np.uint64))
    return [(code >> np.uint64(i * SLOT_BITS) & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)
            for i in range(HASHES)]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            gram, size = grams(part.column("text"))
            language = np.repeat(part.column("language").to_numpy(), size)
            key, n = np.unique(language.astype(np.int64) << 32 | gram, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(key & 0xFFFFFFFF), pa.array((key >> 32).astype(np.int32)),
                                              pa.array(n)], names=["gram", "language", "n"])


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        plane, bit = np.divmod(batch.column("language").to_numpy().astype(np.int64), 64)
        for slot in slots(batch.column("gram").to_numpy()):
            yield pa.RecordBatch.from_arrays([pa.array(plane), pa.array(slot), pa.array(np.int64(1) << bit)],
                                             names=["plane", "slot", "mask"])


@dataclass
class Model:
    """Languages, most frequent first, and the slots' masks; bit i % 64 of row i // 64 stands for languages[i]."""

    languages: list[str]
    masks: np.ndarray

    def shares(self, gram: np.ndarray, size: np.ndarray) -> np.ndarray:
        """For each text and language, the share of n-grams in the filter beyond chance."""
        places = slots(gram)
        row = np.repeat(np.arange(len(size)), size)
        share = np.zeros((len(size), len(self.languages)))
        for i in range(len(self.languages)):
            bit, masks = np.int64(1) << np.int64(i % 64), self.masks[i // 64]
            if i % 64 == 0:
                mask = np.bitwise_and.reduce([masks[s] for s in places])
            chance = np.mean(masks & bit != 0) ** HASHES
            hits = np.bincount(row[mask & bit != 0], minlength=len(size)) / np.maximum(size, 1)
            share[:, i] = (hits - chance) / max(1 - chance, 1e-9)
        return np.clip(share, 0, 1)


def fit(labelled: DataFrame, sample_documents: int = 5_000) -> Model:
    """Learn the filters from the columns text and lang; rows with a null are left out.

    About ``sample_documents`` texts of each language are read, chosen by a hash of the
    text, so rare languages are learnt as well as common ones.
    """
    labelled = labelled.select("text", "lang").dropna()
    sizes = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    if not sizes:
        return Model([], np.zeros((0, 1 << SLOT_BITS), np.int64))
    plan = labelled.sparkSession.createDataFrame(
        [(r.lang, i, min(1.0, sample_documents / r["count"])) for i, r in enumerate(sizes)],
        "lang string, language int, share double")
    sample = labelled.join(F.broadcast(plan), "lang").where(
        F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * F.col("share"))
    counts = (sample.select("text", "language").mapInArrow(_counts, "gram long, language int, n long")
              .groupBy("gram", "language").agg(F.sum("n").alias("n")))
    sums = F.broadcast(counts.groupBy("language").agg(F.sum("n").alias("total")))
    rate = counts.join(sums, "language").withColumn("rate", F.col("n") / F.col("total"))
    top = F.max("rate").over(Window.partitionBy("gram"))
    kept = rate.withColumn("top", top).where((F.col("n") >= LEAST_COUNT) & (F.col("rate") >= LEAST_SHARE * F.col("top")))
    filled = (kept.select("gram", "language").mapInArrow(_slots, "plane long, slot long, mask long")
              .groupBy("plane", "slot").agg(F.bit_or("mask").alias("mask")).toPandas())
    masks = np.zeros((-(-len(sizes) // 64), 1 << SLOT_BITS), np.int64)
    masks[filled["plane"].to_numpy(np.int64), filled["slot"].to_numpy(np.int64)] = filled["mask"].to_numpy(np.int64)
    return Model([r.lang for r in sizes], masks)


def _identify(model: Model):
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                share = model.shares(*grams(part.column("text")))
                best = share.argmax(1)
                top = share[np.arange(len(best)), best]
                columns = {c: part.column(c) for c in part.schema.names}
                columns["language"] = pa.array([model.languages[i] for i in best], pa.string())
                columns["language_score"] = pa.array(top / np.maximum(share.sum(1), 1e-9))
                yield pa.RecordBatch.from_pydict(columns)
    return identify


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """The documents with ``language`` and ``language_score`` (0 to 1) added.

    A text that is null or has no letter is ``und`` with score 0, as are all texts if no
    language was learnt. A text without any known n-gram gets the most frequent language
    and score 0; of equal scores, the more frequent language wins. Only ``text`` is an
    input. Columns of the input named like an added one are replaced.
    """
    docs = docs.drop("language", "language_score")
    unknown = {"language": F.lit(UNKNOWN), "language_score": F.lit(0.0)}
    schema = docs.withColumns(unknown).schema
    if not model.languages:
        return docs.withColumns(unknown)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.mapInArrow(_identify(model), schema).withColumns(
        {c: F.when(lettered, F.col(c)).otherwise(x) for c, x in unknown.items()})


cloudpickle.register_pickle_by_value(sys.modules[__name__])
