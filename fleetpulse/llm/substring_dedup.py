"""Remove long passages that repeat an earlier document, by prefix-partitioned suffix trees.

A repeat is a run of ``min_words`` words that also starts in a document with a smaller
doc_id. Indexing every suffix of a corpus would multiply it, so the trees are sparse:

1. Every run of ``min_words`` words has one *anchor*, the ``prefix_words``-word prefix
   with the smallest hash among those starting in it. Equal runs have equal anchors, so
   only the slices of text around anchors are compared, about one for every 20 words.
2. Anchors found in a single document cannot lie in a repeat and are dropped. Of slices
   with the same words only the one in the smallest document is kept; all runs of the
   others repeat it.
3. The remaining slices are partitioned by anchor. Each partition builds the suffix tree
   of its slices down to depth ``min_words``; a node there that is reached from several
   documents is a repeat, and its first document keeps it.
4. A prefix shared by more than ``tree_slices`` slices would not fit one task. These slices
   go through the same steps with a prefix longer by half of what is left of a run. Most
   text around a frequent phrase occurs once and is dropped there. At the latest the prefix is
   the whole run, so a node is one group of an aggregation, which Spark combines before shuffling.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.tables import stored, text_key
from fleetpulse.llm.words import _WORD_BASE, Words, signed, slices, spans_hash, split_words

PREFIX_WORDS = 10
TREE_SLICES = 200
SLICES = "anchor long, slice long, doc_id long, text_key long, start int, runs int"


def anchored_slices(words: Words, min_words: int, prefix_words: int):
    """First run, number of runs and anchor position of each slice.

    A slice is a maximal series of neighbouring runs of min_words words with one anchor.
    """
    width = min_words - prefix_words + 1
    n = len(words.hash) - prefix_words + 1
    runs = words.windows(min_words)
    if n < width or not len(runs):
        return (np.zeros(0, np.int64),) * 3
    # The upper half is the prefix's hash, the lower its position: the first of equal ones wins.
    least = words.window_hash(np.arange(n), prefix_words) >> np.uint64(32) << np.uint64(32)
    least |= np.arange(n, dtype=np.uint64)
    reach = 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if width > reach:
        least = np.minimum(least[:len(least) - width + reach], least[width - reach:])
    anchor = (least[runs] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (runs[1:] != runs[:-1] + 1)
    at = np.flatnonzero(new)
    return runs[at], np.diff(np.append(at, len(runs))), anchor[at]


def _packed(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All words of a column of slices, and the number of words of each slice."""
    blobs = column.to_pylist()
    return (np.frombuffer(b"".join(blobs), dtype=np.uint64),
            np.array([len(b) // 8 for b in blobs], dtype=np.int64))


def _words(texts: pa.Array) -> Words:
    """The words of texts, or of slices that hold only the hashes of theirs."""
    if not pa.types.is_binary(texts.type):
        return split_words(texts)
    words, sizes = _packed(texts)
    none = np.zeros(0, dtype=np.int64)
    return Words(words, np.append(0, np.cumsum(sizes)), none, none, none, none)


def _sample(min_words: int, prefix_words: int):
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = _words(part.column("text"))
                first, runs, anchor = anchored_slices(words, min_words, prefix_words)
                row = words.text_of_word()[first] if len(first) else first
                yield pa.RecordBatch.from_arrays([
                    pa.array(signed(words.window_hash(anchor, prefix_words))),
                    pa.array(signed(spans_hash(words.hash, first, first + runs + min_words - 1, _WORD_BASE))),
                    part.column("doc_id").take(pa.array(row)), part.column("text_key").take(pa.array(row)),
                    pa.array((first - words.first[row]).astype(np.int32)),
                    pa.array(runs.astype(np.int32)),
                ], names=["anchor", "slice", "doc_id", "text_key", "start", "runs"])
    return sample


def _contents(min_words: int):
    """The word hashes of the listed slices of each document."""
    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = _words(part.column("text"))
                wanted = part.column("wanted")
                field = {f.name: wanted.flatten().field(i) for i, f in enumerate(wanted.type.value_type)}
                row = np.repeat(np.arange(len(part)), np.diff(wanted.offsets.to_numpy()))
                first = words.first[row] + field["start"].to_numpy()
                last = first + field["runs"].to_numpy() + min_words - 1
                yield pa.RecordBatch.from_arrays([
                    field["anchor"], field["slice"], part.column("doc_id").take(pa.array(row)),
                    pa.array([words.hash[a:b].tobytes() for a, b in zip(first, last)], pa.binary()),
                    field["hot"],
                ], names=["anchor", "slice", "doc_id", "words", "hot"])
    return contents


def tree_nodes(words: np.ndarray, left: np.ndarray, depth: int) -> np.ndarray:
    """The suffix-tree node at ``depth`` of each suffix, or -1 if the suffix is shorter.

    ``left`` is the length of the suffix at each position. Nodes are named by prefix
    doubling: a node at depth 2d is the pair of nodes at depth d that its path joins.
    """
    node = np.unique(words, return_inverse=True)[1].astype(np.int64)
    reach = 1
    while reach < depth:
        step = min(reach, depth - reach)
        deep = np.flatnonzero(left >= reach + step)
        names = np.unique(node[deep] * (len(words) + 1) + node[deep + step], return_inverse=True)[1]
        node = np.full(len(words), -1, dtype=np.int64)
        node[deep] = names
        reach += step
    return node


def _suffix_trees(min_words: int):
    def trees(table: pa.Table) -> pa.Table:
        words, sizes = _packed(table.column("words"))
        ends = np.cumsum(sizes)
        row = np.repeat(np.arange(len(sizes)), sizes)
        node = tree_nodes(words, ends[row] - np.arange(len(words)), min_words)
        deep = np.flatnonzero(node >= 0)
        doc = table.column("doc_id").to_numpy()[row[deep]]
        owner = np.full(len(deep), np.iinfo(np.int64).max)
        np.minimum.at(owner, node[deep], doc)
        repeat = deep[owner[node[deep]] < doc]
        mask = np.zeros(len(sizes), dtype=np.uint64)
        np.bitwise_or.at(mask, row[repeat],
                         np.uint64(1) << (repeat - (ends - sizes)[row[repeat]]).astype(np.uint64))
        return pa.table({"slice": table.column("slice"), "mask": pa.array(signed(mask))})
    return trees


def _cut(min_words: int):
    """Drop the words of the listed runs and join the others by one space."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"))
                n = len(words.hash)
                spans = part.column("_llm_spans")
                flat = spans.flatten()
                row = np.repeat(np.arange(len(part)), np.nan_to_num(
                    spans.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
                first = words.first[row] + flat.field(0).to_numpy()
                bits = flat.field(1).to_numpy().view(np.uint64)
                on = (bits[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)).astype(bool)
                span, offset = np.nonzero(on)
                change = np.zeros(n + 1, dtype=np.int64)
                np.add.at(change, first[span] + offset, 1)
                np.add.at(change, first[span] + offset + min_words, -1)
                kept = np.cumsum(change[:n]) == 0
                text, removed = joined_words(words, kept)
                columns = {c: part.column(c) for c in part.schema.names if c != "_llm_spans"}
                columns |= {"kept_text": text, "n_words": pa.array(words.counts), "n_removed": pa.array(removed)}
                yield pa.RecordBatch.from_pydict(columns)
    return cut


def joined_words(words: Words, kept: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Each text's kept words joined by one space, and the number of words left out."""
    row = words.text_of_word()
    at = np.flatnonzero(kept)
    last = np.ones(len(at), dtype=bool)
    last[:-1] = row[at][1:] != row[at][:-1]
    data = words.data.copy()
    data[words.end[at[~last]]] = 0x20  # the byte after a word that others follow is white space
    edge = np.zeros(len(data) + 2, dtype=np.int8)
    edge[words.start[at]] += 1
    edge[words.end[at] + ~last] -= 1
    inside = np.cumsum(edge[:-2], dtype=np.int8).astype(bool)
    sizes = np.bincount(row[at], words.end[at] - words.start[at] + ~last, len(words.first) - 1)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    text = pa.Array.from_buffers(pa.string(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    return text, np.bincount(row[~kept], minlength=len(sizes)).astype(np.int64)


def _repeated_runs(texts: DataFrame, min_words: int, prefix_words: int, tree_slices: int) -> DataFrame:
    """(doc_id, text_key, start, mask): bit i of mask marks a repeated run at word start + i.

    Instead of texts, ``texts`` can hold slices of them, as the hashes of their words.
    """
    found = stored(texts.mapInArrow(_sample(min_words, prefix_words), SLICES), "slices")
    shared = stored(found.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                    .where("first < last").select("anchor", "first"), "shared-anchors")
    if prefix_words == min_words:
        return (found.join(shared, "anchor").where("doc_id > first")
                .select("doc_id", "text_key", "start", F.lit(1).cast("long").alias("mask")))
    found = stored(found.join(shared.select("anchor"), "anchor"), "shared-slices")
    owners = stored(found.groupBy("anchor", "slice").agg(
        F.min(F.struct("doc_id", "text_key", "start", "runs")).alias("owner")), "slice-owners")
    forks = stored(owners.groupBy("anchor").count().where("count > 1")
                   .select("anchor", (F.col("count") > tree_slices).alias("hot")), "forks")

    wanted = stored(owners.join(forks, "anchor").groupBy("owner.doc_id", "owner.text_key").agg(
        F.collect_list(F.struct("anchor", "slice", "owner.start", "owner.runs", "hot")).alias("wanted")), "wanted")
    contents = stored(
        texts.join(wanted, ["doc_id", "text_key"])
        .select("doc_id", "text", "wanted")
        .mapInArrow(_contents(min_words), "anchor long, slice long, doc_id long, words binary, hot boolean"),
        "slice-words")
    n, hot = contents.agg(F.count("*"), F.count_if("hot")).first()
    bucket = F.pmod(F.xxhash64("anchor"), F.lit(max(64, n // 20_000)))
    masks = (contents.where("not hot").groupBy(bucket)
             .applyInArrow(_suffix_trees(min_words), "slice long, mask long"))
    if hot:
        crowded = contents.where("hot").select("doc_id", F.col("slice").alias("text_key"), F.col("words").alias("text"))
        longer = _repeated_runs(crowded, min_words, (prefix_words + min_words + 1) // 2, tree_slices)
        masks = masks.union(longer.groupBy(F.col("text_key").alias("slice"))
                            .agg(F.bit_or(F.expr("shiftleft(mask, start)")).alias("mask")))
    marked = stored(owners.select("anchor", "slice", F.col("owner.doc_id").alias("first_doc"))
                    .join(masks, "slice", "left"), "marked-slices")
    whole = F.expr("shiftrightunsigned(-1L, 64 - runs)")
    return (found.join(marked, ["anchor", "slice"])
            .withColumn("mask", F.when(F.col("doc_id") > F.col("first_doc"), whole)
                        .otherwise(F.coalesce("mask", F.lit(0))))
            .where("mask != 0").select("doc_id", "text_key", "start", "mask"))


def remove_repeats(docs: DataFrame, min_words: int = 50, prefix_words: int = PREFIX_WORDS,
                   tree_slices: int = TREE_SLICES) -> DataFrame:
    """The documents with ``kept_text``, ``n_words`` and ``n_removed`` added.

    Every word covered by a run of ``min_words`` words that also starts in a document with
    a smaller doc_id is removed; ``kept_text`` joins the others by one space. All runs are
    judged on the texts as given. A null or empty text has no words and an empty
    ``kept_text``. A row without doc_id is never compared and keeps all words. Repeated
    rows are each judged against smaller doc_ids, not against one another. Columns of the
    input named like an added one are replaced.
    """
    if not 0 < min_words - prefix_words < 63:
        raise ValueError("min_words must exceed prefix_words by 1 to 62")
    keyed = docs.drop("kept_text", "n_words", "n_removed")
    texts = (docs.where("doc_id is not null and text is not null")
             .select(F.col("doc_id").cast("long"), "text", text_key(F.col("text")).alias("text_key")))
    spans = stored(_repeated_runs(texts, min_words, prefix_words, tree_slices)
                   .groupBy(F.col("doc_id").alias("_llm_doc"), F.col("text_key").alias("_llm_key"))
                   .agg(F.collect_list(F.struct("start", "mask")).alias("_llm_spans")), "repeats")
    joined = keyed.join(spans, (keyed["doc_id"] == F.col("_llm_doc")) & (text_key(keyed["text"]) == F.col("_llm_key")),
                        "left").drop("_llm_doc", "_llm_key")
    schema = keyed.withColumns({"kept_text": F.lit(""), "n_words": F.lit(0).cast("long"),
                                "n_removed": F.lit(0).cast("long")}).schema
    return joined.mapInArrow(_cut(min_words), schema)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
