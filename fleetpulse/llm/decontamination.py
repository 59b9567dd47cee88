"""Find benchmark passages in documents, even with some words changed, by spaced seeds.

A seed is a hash of five words out of nine; the mask says which four are ignored. With the
three masks below, any passage of at least 15 words of which a fifth were replaced still
shares a seed with its original (checked over all replacements of 3 words in 15 and 4 in
20). Items of 3 to 11 words are searched by any three words in a row, which one of 9 words with
one replaced, or of 10 or 11 with two, still holds. Seeds of documents and benchmark items are joined, and each hit fixes how the item
lies on the document. All words of the two are then compared in place, and a stretch of
them that agrees well enough is a leak, so partly quoted items are found too.

All work is done by column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.native_words import bound, runs, word_hashes
from fleetpulse.llm.tables import broadcast_if_small, stored, text_key

SPAN = 9
MASKS = [[0, 1, 2, 3, 8], [0, 1, 3, 5, 8], [0, 5, 6, 7, 8]]
SHORT_ITEM = 12         # items of fewer words have seeds of SHORT_SPAN words in a row as well
SHORT_SPAN = 3
WHOLE_ITEM = 9          # items of fewer words are only found unchanged
LEAST_SHARE = 0.8
LEAST_STRETCH = 15  # words that must agree; of a shorter item, all its words


def _seeds(df: DataFrame, masks: list[list[int]], span: int, *keep: str) -> DataFrame:
    """A row (seed, at) for every mask and position, with the columns to keep."""
    hashes = word_hashes(F.col("text"))
    seeds = bound(hashes, lambda h: F.concat(*(runs(h, mask, span, i) for i, mask in enumerate(masks))))
    return (df.select(*keep, seeds.alias("seeds"))
            .select(*keep, F.expr(f"size(seeds) div {len(masks)}").alias("places"), F.posexplode("seeds").alias("place", "seed"))
            .select(*keep, "seed", F.expr("int(place % places)").alias("at")))


def _hits(texts: DataFrame, items: DataFrame, masks: list[list[int]], span: int) -> DataFrame:
    """(doc_id, text_key, item_id, item_key, start) where a document and an item share a seed."""
    item_seeds = stored(_seeds(items, masks, span, "item_id", "item").withColumnRenamed("at", "item_at")
                        .select("item_id", F.xxhash64("item").alias("item_key"), "item_at", "seed"), "benchmark-seeds")
    return _seeds(texts, masks, span, "doc_id", "text_key").join(broadcast_if_small(item_seeds, 48), "seed").select(
        "doc_id", "text_key", "item_id", "item_key", (F.col("at") - F.col("item_at")).alias("start"))


def _agrees(equal: Column, least_share: Column) -> Column:
    """Whether LEAST_STRETCH or more words in a row have the share of equal ones.

    The best stretch that ends at a word either has the least length or prolongs the best
    one that ends at the word before. Stretches are rated by their surplus of equal words.
    """
    length = F.least(F.lit(LEAST_STRETCH), F.size(equal))
    surplus = lambda i: F.coalesce(F.get(equal, i).cast("double") - least_share, F.lit(0.0))
    state = lambda last, ending, best: F.struct(last.alias("last"), ending.alias("ending"), best.alias("best"))

    def step(s: Column, i: Column) -> Column:
        last = s["last"] + surplus(i) - surplus(i - length)
        ending = F.when(i >= length - 1, F.greatest(last, s["ending"] + surplus(i))).otherwise(s["ending"])
        return state(last, ending, F.greatest(s["best"], ending))

    none = F.lit(-1e9)
    return F.aggregate(F.sequence(F.lit(0), F.size(equal) - 1), state(F.lit(0.0), none, none), step,
                       lambda s: s["best"] > -1e-6)


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """(doc_id, text_key, item_id, start, n_words, n_equal) for each benchmark item in a document.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. An item is found if at
    least ``least_share`` of its words, or of any 15 or more of them in a row, stand in the
    document, in place. ``start`` is the index of its first word there, words being runs of
    letters and digits in lower case; it is negative if the document begins inside the item.
    ``n_equal`` counts all words in place. An item found at several places gives a row for
    each, and so do the parts before and after an inserted or missing word. Items of three to eight words
    are only found if all their words stand in a row. Shorter ones are ordinary text and are not searched. Null texts, and rows
    without an id, match nothing. Repeated rows of either table count once. ``text_key``
    is ``xxhash64(text)``. Other columns are not read.
    """
    texts = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long"), "text", text_key(F.col("text")).alias("text_key"))
    items = stored(benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
                   .withColumn("item", word_hashes(F.col("text"))), "benchmark")
    hits = _hits(texts, items, MASKS, SPAN)
    short = items.where(F.size("item").between(SHORT_SPAN, SHORT_ITEM - 1))
    if not short.isEmpty():
        hits = hits.union(_hits(texts, short, [list(range(SHORT_SPAN))], SHORT_SPAN))
    hits = stored(hits.distinct(), "seed-hits")
    found = stored(hits.select("doc_id", "text_key").distinct(), "documents-hit")
    words = texts.join(broadcast_if_small(found, 32), ["doc_id", "text_key"]).select(
        "doc_id", "text_key", word_hashes(F.col("text")).alias("words"))
    items = items.select("item_id", F.xxhash64("item").alias("item_key"), "item")
    equal = F.transform("item", lambda word, i: F.coalesce(F.get("words", i + F.col("start")) == word, F.lit(False)).cast("int"))
    share = F.when(F.size("item") < WHOLE_ITEM, 1.0).otherwise(least_share)
    rated = bound(equal, lambda e: F.struct(F.size(F.filter(e, lambda x: x == 1)).alias("n_equal"),
                                            _agrees(e, share).alias("agrees")))
    return (hits.join(broadcast_if_small(items, 32 + 8 * F.size("item")), ["item_id", "item_key"])
            .join(stored(words, "words-hit"), ["doc_id", "text_key"])
            .select("doc_id", "text_key", "item_id", "start", F.size("item").alias("n_words"), rated.alias("rated"))
            .where("rated.agrees").select("doc_id", "text_key", "item_id", "start", "n_words", "rated.n_equal").distinct())


def without_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """The documents that hold no benchmark item or long part of one; see find_leaks."""
    leaks = stored(find_leaks(docs, benchmark, least_share).select(
        F.col("doc_id").alias("_llm_doc"), F.col("text_key").alias("_llm_key")).distinct(), "leaks")
    return docs.join(broadcast_if_small(leaks, 32), (docs["doc_id"] == F.col("_llm_doc")) & (
        text_key(docs["text"]) == F.col("_llm_key")), "left_anti")
