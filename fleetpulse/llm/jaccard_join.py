"""Exact join of documents by the Jaccard similarity of their word n-grams.

Documents with equal shingle sets form one class, and classes are joined in three steps:

1. *Universe partitioning.* A hash deals all shingles into segments, as many as a size
   band needs: two similar sets differ in at most D shingles, so of D + 1 segments one
   holds the same shingles in both, and of D/2 + 1 segments one differs in at most one
   shingle. A segment's subset is indexed whole in the first plan, and with all subsets
   that lack one shingle in the second. The plan of least cost is taken for each band. It
   counts signatures and the chance matches of segments that hold few shingles. Spare
   segments let a set leave out its nearly empty segments, which match by chance.
2. Sets that share a signature are paired. A pair stays if its sizes allow it and its
   parity sketches do: each shingle flips one bit, so two sets differ in at least as many
   shingles as their sketches in bits. Chance pairs would otherwise chain unrelated
   documents. Where many sets share one signature, their sketches are compared together
   and only stars of alike sets are listed. The connected components are the candidate
   clusters.
3. *Exact verification.* Inside a cluster all sets are compared by matrix products.

Many sets on one signature, and large clusters, are cut into blocks of bounded size, and
pairs of blocks are separate groups.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.components import EDGES, connected_components, local_roots
from fleetpulse.llm.tables import broadcast_if_small, stored, text_key
from fleetpulse.llm.words import _WORD_BASE, Words, mix, signed, slices, spans_hash, split_words

LEAST_SHINGLES = 2         # segments with fewer shingles are left out while spares last
CHANCE_MATCH_COST = 20     # cost of a segment with few shingles, in signatures
PAIRED_SETS = 32           # most sets on one signature that are paired with one another
MATCH_PARTS = 8            # parts in which a bucket's signatures are matched
ALIKE_ROWS = 512           # rows of a sketch comparison held at once
BLOCK_SETS = 1000          # sets and shingles in one block of a large cluster or signature
BLOCK_SHINGLES = 1_000_000
PENDING_SIGNATURES = 1 << 19
U = np.uint64


def shingle_sets(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct k-word shingle hashes of each text in order, and each text's first one.

    A text of fewer words has one shingle, its whole sequence.
    """
    counts = words.counts
    start = np.union1d(words.windows(k), words.first[:-1][(counts > 0) & (counts < k)])
    row = words.text_of_word()[start]
    end = np.minimum(start + k, words.first[1:][row])
    shingle = spans_hash(words.hash, start, end, _WORD_BASE)
    order = np.lexsort((shingle, row))
    shingle, row = shingle[order], row[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (row[1:] != row[:-1])
    return shingle[new], np.searchsorted(row[new], np.arange(len(counts) + 1))


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each run of values that begins at first[i] and ends before first[i + 1]."""
    total = np.zeros(len(values) + 1, dtype=U)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def set_keys(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each shingle set."""
    return mix(_sums(mix(shingles), first) + np.diff(first).astype(U))


class Plan:
    """Segments and signatures for each size band at one similarity threshold (in percent)."""

    def __init__(self, percent: int, largest: int):
        edges = [1]
        while edges[-1] <= 2 * largest * 100 // percent:
            edges.append(edges[-1] * 100 // percent + 1)
        self.edges = np.array(edges)  # similar sets are in the same or in neighbouring bands
        high = self.edges[1:] - 1
        differ = (100 - percent) * 2 * high // (100 + percent)
        spare = np.where(differ > 0, -(-differ // 5) + 1, 0)
        whole, lacking = differ + 1 + spare, differ // 2 + 1 + 2 * spare
        few = lambda n: np.exp(-high / n) * (1 + high / n)  # chance of a segment with 0 or 1 shingles
        self.lacking = high + lacking * (1 + CHANCE_MATCH_COST * few(lacking)) < whole * (
            1 + CHANCE_MATCH_COST * few(whole))
        self.spare, self.segments = spare, np.where(self.lacking, lacking, whole)

    def band(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.edges, sizes, side="right") - 1

    def signatures(self, shingles: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(signature, index of the set), for a set's own band and the next larger one."""
        sizes = np.diff(first)
        for larger in (0, 1):
            band = self.band(sizes) + larger
            n = np.where(sizes > 0, self.segments[band], 0)
            begin = np.concatenate([[0], np.cumsum(n)])
            row = np.repeat(np.arange(len(sizes)), sizes)
            code = mix(shingles + U(0x9E3779B97F4A7C15) * band[row].astype(U))
            cell = begin[row] + ((code >> U(32)) * n[row].astype(U) >> U(32)).astype(np.int64)
            held = np.bincount(cell, minlength=begin[-1])
            order = np.argsort(cell, kind="stable")
            total = _sums(code[order], np.concatenate([[0], np.cumsum(held)]))
            owner = np.repeat(np.arange(len(sizes)), n)
            few = held < LEAST_SHINGLES + self.lacking[band[owner]]
            rich = np.bincount(owner[few], minlength=len(sizes)) <= self.spare[band]
            used = ~(few & rich[owner])
            place = mix((np.arange(len(owner)) - begin[owner]).astype(U) + (band[owner].astype(U) << U(32)))
            yield mix(total[used] + place[used]), owner[used]
            one = self.lacking[band[row]] & used[cell]
            yield mix(total[cell[one]] - code[one] + place[cell[one]]), row[one]


def sketches(shingles: np.ndarray, first: np.ndarray) -> list[bytes]:
    """Each set's parity bits: bit i tells whether an odd number of its shingles hash to i.

    Their number is a power of two, about once or twice the number of shingles.
    """
    n = np.diff(first)
    bits = 1 << np.maximum(6, np.ceil(np.log2(np.maximum(n, 1))).astype(np.int64))
    begin = np.concatenate([[0], np.cumsum(bits)])
    place = np.repeat(begin[:-1], n) + (mix(shingles) & np.repeat(bits - 1, n).astype(U)).astype(np.int64)
    odd = np.packbits((np.bincount(place, minlength=begin[-1]) & 1).astype(bool))
    return [odd[a:b].tobytes() for a, b in zip(begin // 8, begin[1:] // 8)]


def _sets(k: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                shingles, first = shingle_sets(split_words(part.column("text"), lower=True), k)
                n = np.diff(first)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), part.column("text_key"), pa.array(n),
                    pa.array(signed(set_keys(shingles, first)), mask=n == 0),
                    pa.array(sketches(shingles, first), pa.binary()),
                ], names=["doc_id", "text_key", "n_shingles", "set_key", "sketch"])
    return sets


def _signatures(k: int, plan: Plan, buckets: int):
    """Signatures packed by bucket: 48 bits of each and the index of its set in `keys`."""
    def packed(pending: list, keys: list) -> Iterator[pa.RecordBatch]:
        codes = np.concatenate([x for x, _ in pending] or [np.zeros(0, U)])
        index = np.concatenate([x for _, x in pending] or [np.zeros(0, np.int64)]).astype(U)
        bucket = ((codes >> U(32)) * U(buckets) >> U(32)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        codes = ((codes << U(16)) | index)[order]
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        full = np.flatnonzero(np.diff(cuts))
        key = np.array(keys, dtype=U)
        lists = [codes[cuts[b]:cuts[b + 1]] for b in full]
        used = [np.unique(x & U(0xFFFF), return_inverse=True) for x in lists]
        yield pa.RecordBatch.from_arrays([
            pa.array(full.astype(np.int32)),
            pa.array([(x >> U(16) << U(16) | i.astype(U)).tobytes() for x, (_, i) in zip(lists, used)], pa.binary()),
            pa.array([key[u.astype(np.int64)].tobytes() for u, _ in used], pa.binary()),
        ], names=["bucket", "codes", "keys"])

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies of a set within one task are indexed once
        pending, keys, waiting = [], [], 0
        for batch in batches:
            for part in slices(batch):
                shingles, first = shingle_sets(split_words(part.column("text"), lower=True), k)
                n = np.diff(first)
                new = np.zeros(len(n), dtype=bool)
                own = set_keys(shingles, first)
                for i, key in enumerate(own.tolist()):
                    if n[i] and key not in seen:
                        seen.add(key)
                        new[i] = True
                shingles = shingles[np.repeat(new, n)]
                first = np.concatenate([[0], np.cumsum(n[new])])
                if len(keys) + len(first) > 1 << 16:
                    yield from packed(pending, keys)
                    pending, keys, waiting = [], [], 0
                for codes, index in plan.signatures(shingles, first):
                    pending.append((codes, index + len(keys)))
                    waiting += len(codes)
                keys.extend(own[new].tolist())
                if waiting > PENDING_SIGNATURES:
                    yield from packed(pending, keys)
                    pending, keys, waiting = [], [], 0
        yield from packed(pending, keys)
    return signatures


def _pairs(code: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Rows (a, b, many) for the sets `owner` that hold the signatures `code`."""
    order = np.lexsort((owner, code))
    code, owner = code[order], owner[order]
    new = np.ones(len(code), dtype=bool)  # copies of a set from several tasks count once
    new[1:] = (code[1:] != code[:-1]) | (owner[1:] != owner[:-1])
    code, owner = code[new], owner[new]
    first = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]]))
    size = np.diff(np.append(first, len(code)))
    many = np.repeat(size > PAIRED_SETS, size)
    out = [np.stack([signed(code), owner, many], 1)[many]]
    few = np.flatnonzero(~many & np.repeat(size > 1, size))
    code, owner = code[few], owner[few]
    for apart in range(1, min(PAIRED_SETS, len(code))):
        same = code[apart:] == code[:-apart]
        out.append(np.stack([owner[:-apart][same], owner[apart:][same], np.zeros(same.sum(), np.int64)], 1))
    return np.concatenate(out)


def _matches(table: pa.Table) -> pa.Table:
    """Pairs (a, b) of sets in a bucket that share a signature.

    If many sets share it, there is a row for each, with `many` set and the signature as a.
    The bucket's signatures are taken in `MATCH_PARTS` parts, which bounds the memory for sorting.
    """
    codes = [np.frombuffer(x.as_buffer(), dtype=U) for x in table.column("codes")]
    keys = [np.frombuffer(x.as_buffer(), dtype=np.int64) for x in table.column("keys")]
    out = []
    for part in range(MATCH_PARTS):
        held = [c[(c >> U(16)) % U(MATCH_PARTS) == part] for c in codes]
        owner = np.concatenate([k[(c & U(0xFFFF)).astype(np.int64)] for c, k in zip(held, keys)])
        if len(owner):
            out.append(_pairs(np.concatenate(held) >> U(16), owner))
    pairs = np.concatenate(out)
    pairs = pairs[np.unique(mix(pairs[:, 0].astype(U)) + pairs[:, 1].astype(U) * U(2) + pairs[:, 2].astype(U), return_index=True)[1]]
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1], "many": pairs[:, 2].astype(bool)})


def differing_bits(a: bytes, b: bytes) -> int:
    """Bits in which two sketches differ, the longer one folded to the length of the other."""
    x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    return int(np.bitwise_count(x ^ np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)).sum())


def _plausible(percent: int):
    """Pairs whose sketches do not rule out the similarity."""
    def plausible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            most = (100 - percent) * (batch.column("n").to_numpy() + batch.column("m").to_numpy()) // (100 + percent)
            differ = [differing_bits(x, y) for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist())]
            kept = pa.array(np.array(differ, dtype=np.int64) <= most)
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(kept) for c in ("a", "b")], names=["a", "b"])
    return plausible


def _alike(percent: int):
    """Link the sets of two blocks on one signature whose sketches do not rule out the similarity."""
    def alike(table: pa.Table) -> pa.Table:
        found = [np.frombuffer(x, np.uint8) for x in table.column("x").to_pylist()]
        width = min(map(len, found))
        folded = np.stack([np.bitwise_xor.reduce(x.reshape(-1, width), axis=0) for x in found])
        bits = np.unpackbits(folded, axis=1).astype(np.float32) * 2 - 1
        n, key = table.column("n").to_numpy(), table.column("b").to_numpy()
        left, right = (np.flatnonzero(table.column("block").to_numpy() == table.column(c).to_numpy()) for c in "ij")
        root = np.arange(len(n))
        for at in range(0, len(left), ALIKE_ROWS):
            rows = left[at:at + ALIKE_ROWS]
            differ = (8 * width - bits[rows] @ bits[right].T) / 2
            a, b = np.nonzero((100 + percent) * differ <= (100 - percent) * (n[rows, None] + n[right]))
            a, b = root[rows[a]], root[right[b]]
            apart = a != b
            if apart.any():
                root = local_roots(len(n), a[apart], b[apart])[root]
        own = key[root] != key
        return pa.table({"a": key[own], "b": key[root][own]})
    return alike


def _wanted_sets(k: int, names: list[str]):
    def wanted_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                shingles, first = shingle_sets(split_words(part.column("text"), lower=True), k)
                blobs = [shingles[a:b].tobytes() for a, b in zip(first, first[1:])]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), pa.array(blobs, pa.binary())],
                                                 names=[*names, "shingles"])
    return wanted_sets


def shared_counts(left: list[np.ndarray], right: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Size of the intersection of each set on the left with each on the right."""
    sizes = [len(x) for x in (*left, *right)]
    row = np.repeat(np.arange(len(sizes)), sizes)
    _, column, held = np.unique(np.concatenate([*left, *right]), return_inverse=True, return_counts=True)
    common = held[column] > 1  # a shingle of one set adds nothing
    row, column = row[common], np.unique(column[common], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    counts = np.zeros((len(left), len(right)), dtype=np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, columns):
        a, b = np.searchsorted(column, [at, at + columns])
        held = np.zeros((len(sizes), min(columns, int(column[-1]) + 1 - at)), dtype=np.float32)
        held[row[a:b], column[a:b] - at] = 1
        counts += held[:len(left)] @ held[len(left):].T
    return counts.astype(np.int64)


def _verify(percent: int):
    def verify(table: pa.Table) -> pa.Table:
        names = ["cluster", "i", "j", "block", "set_key", "copies"]
        cluster, i, j, block, key, copies = (table.column(c).to_numpy() for c in names)
        sets = [np.frombuffer(x, dtype=U) for x in table.column("shingles").to_pylist()]
        sizes = np.array([len(x) for x in sets])
        order = np.argsort(cluster, kind="stable")
        out = []
        for rows in np.split(order, np.flatnonzero(np.diff(cluster[order])) + 1):
            same = i[rows[0]] == j[rows[0]]
            left = rows if same else rows[block[rows] == i[rows]]
            right = rows if same else rows[block[rows] == j[rows]]
            if not len(left) or not len(right):
                continue
            both = shared_counts([sets[r] for r in left], [sets[r] for r in right])
            linked = 100 * both >= percent * (sizes[left][:, None] + sizes[right] - both)
            if same:
                np.fill_diagonal(linked, False)
                nodes = rows
                root = local_roots(len(nodes), *np.nonzero(linked))
                links = linked @ copies[right]
            else:
                nodes = np.concatenate([left, right])
                a, b = np.nonzero(linked)
                root = local_roots(len(nodes), a, b + len(left))
                links = np.concatenate([linked @ copies[right], linked.T @ copies[left]])
            some = links > 0
            out.append(np.stack([key[nodes][some], key[nodes][root][some], links[some]], 1))
        found = np.concatenate(out) if out else np.zeros((0, 3), np.int64)
        return pa.table({"a": found[:, 0], "b": found[:, 1], "links": found[:, 2]})
    return verify


def _blocks(shingles: str) -> Column:
    """Number of blocks for a group of sets with these numbers of shingles."""
    return F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum(shingles) / BLOCK_SHINGLES)).cast("int")


def _in_block_pairs(sets: DataFrame) -> DataFrame:
    """Each set once for every pair (i, j) of its group's blocks that has its own block."""
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda x: F.struct(F.least(x, "block").alias("i"), F.greatest(x, "block").alias("j")))
    return sets.withColumn("pair", F.explode(pairs)).select("*", "pair.i", "pair.j").drop("pair")


def _links(texts: DataFrame, classes: DataFrame, shingles: int, largest: int, k: int, percent: int) -> DataFrame:
    """(a, b, links): verified edges between classes, and documents linked to a's class."""
    plan, buckets = Plan(percent, largest), max(64, math.ceil(shingles / 2_000_000))
    matches = stored(texts.mapInArrow(_signatures(k, plan, buckets), "bucket int, codes binary, keys binary")
                     .groupBy("bucket").applyInArrow(_matches, EDGES + ", many boolean").distinct(), "matches")
    one = classes.select(F.col("set_key").alias("a"), F.col("n_shingles").alias("n"), F.col("sketch").alias("x"))
    other = classes.select(F.col("set_key").alias("b"), F.col("n_shingles").alias("m"), F.col("sketch").alias("y"))
    pairs = (matches.where("not many").join(one, "a").join(other, "b")
             .where(100 * F.least("n", "m") >= percent * F.greatest("n", "m"))
             .mapInArrow(_plausible(percent), EDGES))
    many = matches.where("many").select("a", "b").join(other.select("b", F.col("m").alias("n"), F.col("y").alias("x")), "b")
    large = stored(many.groupBy("a").agg(_blocks("n").alias("blocks")).where("blocks > 1"), "large-signatures")
    together = (_in_block_pairs(many.join(broadcast_if_small(large, 12), "a", "left")
                                .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
                                .withColumn("block", F.expr("int(pmod(xxhash64(b), blocks))")))
                .groupBy("a", "i", "j").applyInArrow(_alike(percent), EDGES))
    clusters = stored(connected_components(pairs.union(together)), "clusters")
    sizes = stored(classes.join(clusters, F.col("set_key") == F.col("node")).groupBy("component").agg(
        _blocks("n_shingles").alias("blocks")), "cluster-sizes")
    wanted = stored(
        clusters.join(sizes, "component").join(classes, F.col("set_key") == F.col("node"))
        .select("doc_id", "text_key", "set_key", "copies", F.col("component").alias("cluster"), "blocks",
                F.expr("int(pmod(xxhash64(set_key), blocks))").alias("block")), "cluster-members")
    names = ["set_key", "copies", "cluster", "blocks", "block"]
    types = "set_key long, copies long, cluster long, blocks int, block int, shingles binary"
    task = F.when(F.col("blocks") > 1, F.col("cluster")).otherwise(F.pmod(F.xxhash64("cluster"), F.lit(8 * buckets)))
    return (_in_block_pairs(texts.join(broadcast_if_small(wanted, 80), ["doc_id", "text_key"])
                            .select(*names, "text").mapInArrow(_wanted_sets(k, names), types))
            .groupBy(task, "i", "j").applyInArrow(_verify(percent), "a long, b long, links long"))


def similar_documents(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, text_key, n_shingles, n_links, component_id) for every row of the documents.

    ``k``-word shingles are taken from the text with A-Z lower-cased; a text of fewer words
    is one shingle. Rows link if 100 * intersection >= percent * union. ``n_links`` counts
    the rows linked directly, and ``component_id`` is the smallest doc_id reachable by
    links. A null text, or one without words, has no shingles and links with nothing. Rows
    without doc_id are left out. Repeated rows link with one another. ``text_key`` is
    ``xxhash64(text)``, which tells rows apart that share a doc_id. Other columns are not read.
    """
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long"), "text", text_key(F.col("text")).alias("text_key"))
    rows = stored(texts.mapInArrow(_sets(k), "doc_id long, text_key long, n_shingles long, set_key long, sketch binary"), "sets")
    classes = stored(rows.where("set_key is not null").groupBy("set_key", "n_shingles").agg(
        F.min(F.struct("doc_id", "text_key")).alias("first"), F.count("*").alias("copies"), F.min("sketch").alias("sketch"))
        .select("set_key", "n_shingles", "copies", "sketch", "first.doc_id", "first.text_key"), "classes")
    shingles, largest = classes.agg(F.sum("n_shingles"), F.max("n_shingles")).first()
    links = stored(_links(texts, classes, shingles or 0, largest or 1, k, percent), "links")
    component = stored(connected_components(links.select("a", "b")), "components")
    counts = links.groupBy(F.col("a").alias("set_key")).agg(F.sum("links").alias("links"))
    least = (classes.join(component, F.col("set_key") == F.col("node"))
             .groupBy("component").agg(F.min("doc_id").alias("component_id")))
    linked = stored(classes.select("set_key", "copies", "doc_id").join(counts, "set_key", "left")
                    .join(component.join(least, "component"), F.col("set_key") == F.col("node"), "left")
                    .select("set_key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                            F.coalesce("component_id", "doc_id").alias("component_id")), "class-components")
    empty = rows.where("set_key is null").select(
        "doc_id", "text_key", "n_shingles", F.lit(0).cast("long").alias("n_links"), F.col("doc_id").alias("component_id"))
    return rows.join(linked, "set_key").select(*empty.columns).union(empty)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
