"""Exact threshold links between embeddings by dual traversal of a cover tree.

The tree's levels have halving radii. Its upper levels are nets over a bounded sample; the
finest one with at most ``TOP_NODES`` nodes deals all vectors into cells. Large cells are
split evenly into blocks, small ones share one. Each block then builds the levels below,
down to nodes much smaller than the search radius.

Two nodes are traversed together. If their centres lie further apart than both radii and
the search radius, no pair is near. If both nodes lie within the search radius, all pairs
are links and are counted without being listed. Only the rest is compared one by one, in
double precision.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.components import connected_components, local_roots
from fleetpulse.llm.tables import broadcast_if_small, stored

SAMPLE = 2_000           # vectors that shape the upper levels
TOP_NODES = 64
BLOCKS = 16              # blocks aimed at, within the block sizes below
BLOCK_VECTORS = (1_000, 20_000)
SLACK = 1e-9             # rounding error allowed to a bound before pairs are compared exactly
PLACED = "vec_id long, unit binary, cell int, far double"


def unit_rows(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in double precision, and the rows they come from.

    Rows that are null, zero or hold null or non-finite components are left out. Shorter
    vectors are filled up with zeros.
    """
    size = np.nan_to_num(vectors.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    row = np.repeat(np.arange(len(size)), size)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    dense = np.zeros((len(size), max(size.max(initial=0), 1)))
    dense[row, np.arange(len(row)) - (np.cumsum(size) - size)[row]] = values
    largest = np.abs(dense).max(1)
    good = np.flatnonzero(np.isfinite(largest) & (largest > 0))
    dense = dense[good] / largest[good, None]
    return dense / np.linalg.norm(dense, axis=1)[:, None], good


def stacked(blobs: list[bytes]) -> np.ndarray:
    """Packed vectors as rows, shorter ones filled up with zeros."""
    rows = [np.frombuffer(b) for b in blobs]
    dense = np.zeros((len(rows), max(map(len, rows), default=1)))
    for i, row in enumerate(rows):
        dense[i, :len(row)] = row
    return dense


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between unit vectors."""
    width = min(a.shape[1], b.shape[1])
    return np.sqrt(np.maximum(0, 2 - 2 * (a[:, :width] @ b[:, :width].T)))


def net(points: np.ndarray, members: np.ndarray, radius: float) -> list[np.ndarray]:
    """Split members into nodes; all lie within the radius of their node's first one."""
    nodes = []
    while len(members):
        near = distances(points[members[:1]], points[members])[0] <= radius
        near[0] = True
        nodes.append(members[near])
        members = members[~near]
    return nodes


def leaves(points: np.ndarray, finest: float) -> list[np.ndarray]:
    """Nodes of the first level whose radius is at most ``finest``, by way of those above."""
    nodes, radius = [np.arange(len(points))], 2.0
    while radius > finest:
        radius /= 2
        nodes = [part for node in nodes for part in (net(points, node, radius) if len(node) > 1 else [node])]
    return nodes


def top_level(sample: np.ndarray) -> np.ndarray:
    """Centres of the finest level with at most TOP_NODES nodes."""
    nodes, radius = [np.arange(len(sample))], 2.0
    while radius > 1e-3:
        radius /= 2
        finer = []
        for node in nodes:
            finer += net(sample, node, radius)
            if len(finer) > TOP_NODES:
                return sample[[n[0] for n in nodes]]
        nodes = finer
    return sample[[n[0] for n in nodes]]


def _place(centres: np.ndarray):
    """Give each vector its nearest cell and the distance to the cell's centre."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit, rows = unit_rows(batch.column("embedding"))
            away = distances(unit, centres)
            cell = away.argmin(1)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(rows)), pa.array([v.tobytes() for v in unit], pa.binary()),
                pa.array(cell.astype(np.int32)), pa.array(away[np.arange(len(cell)), cell]),
            ], names=["vec_id", "unit", "cell", "far"])
    return place


def _nodes(finest: float):
    """Number the leaf nodes of a block; a node's first row is its centre."""
    def nodes(table: pa.Table) -> pa.Table:
        found = leaves(stacked(table.column("unit").to_pylist()), finest)
        order = np.concatenate(found)
        return pa.table({"block": table.column("block"), "vec_id": table.column("vec_id").take(pa.array(order)),
                         "unit": table.column("unit").take(pa.array(order)),
                         "node": pa.array(np.repeat(np.arange(len(found)), [len(n) for n in found]).astype(np.int32)),
                         "place": pa.array(np.arange(len(order), dtype=np.int32))})
    return nodes


def linked_pairs(a, b, same: bool, least_cosine: float):
    """Links of each row of a and b, and edges (a, b) that connect all that are linked.

    a and b are (points, first row of each node); rows of a node stand together.
    """
    (x, x_first), (y, y_first) = a, b
    reach = float(np.sqrt(2 - 2 * least_cosine))
    width = min(x.shape[1], y.shape[1])
    radius = []
    for points, first in (a, b):
        node = np.repeat(np.arange(len(first) - 1), np.diff(first))
        away = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("ij,ij->i", points, points[first[node]])))
        radius.append(np.maximum.reduceat(away, first[:-1]))
    x_links, y_links, edges = np.zeros(len(x), np.int64), np.zeros(len(y), np.int64), []
    for at in range(0, len(x_first) - 1, 512):
        rows = np.arange(at, min(at + 512, len(x_first) - 1))
        away = distances(x[x_first[rows]], y[y_first[:-1]])
        for i, j in np.argwhere(away <= reach + SLACK + radius[0][rows, None] + radius[1]).tolist():
            apart, i = away[i, j], i + at
            if same and j < i:
                continue
            p, q = slice(x_first[i], x_first[i + 1]), slice(y_first[j], y_first[j + 1])
            n, m = p.stop - p.start, q.stop - q.start
            itself = same and i == j  # its pairs are met from both sides, and each row meets itself
            if apart + radius[0][i] + radius[1][j] <= reach - SLACK:
                x_links[p] += m - itself
                y_links[q] += 0 if itself else n
                edges += [(np.arange(p.start, p.stop), np.full(n, q.start)), (np.full(m, p.start), np.arange(q.start, q.stop))]
            else:
                near = x[p, :width] @ y[q, :width].T >= least_cosine
                if itself:
                    np.fill_diagonal(near, False)
                x_links[p] += near.sum(1)
                y_links[q] += 0 if itself else near.sum(0)
                u, v = np.nonzero(near)
                edges.append((u + p.start, v + q.start))
    u = np.concatenate([e[0] for e in edges] or [np.zeros(0, np.int64)])
    v = np.concatenate([e[1] for e in edges] or [np.zeros(0, np.int64)])
    return x_links, y_links, u, v


def _compare(least_cosine: float):
    def compare(table: pa.Table) -> pa.Table:
        i, j = table.column("i")[0].as_py(), table.column("j")[0].as_py()
        sides = []
        for block in dict.fromkeys((i, j)):
            part = table.filter(pc.equal(table.column("block"), block)).sort_by("place")
            node = part.column("node").to_numpy()
            first = np.flatnonzero(np.diff(node, prepend=-1, append=-1)) if len(node) else np.zeros(1, np.int64)
            sides.append((part.column("vec_id").to_numpy(), (stacked(part.column("unit").to_pylist()), first)))
        (ids, a), (other, b) = sides[0], sides[-1]
        if not len(ids) or not len(other):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64()), "links": pa.array([], pa.int64())})
        a_links, b_links, u, v = linked_pairs(a, b, i == j, least_cosine)
        if i == j:
            links = a_links + b_links
        else:
            ids, links, v = np.concatenate([ids, other]), np.concatenate([a_links, b_links]), v + len(a_links)
        order = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        root = ids[order][local_roots(len(ids), place[u], place[v])][place]
        some = links > 0
        return pa.table({"a": ids[some], "b": root[some], "links": links[some]})
    return compare


def _blocks(placed: DataFrame, centres: np.ndarray, reach: float) -> tuple[DataFrame, DataFrame]:
    """The first block and number of blocks of each cell, and the pairs of blocks (i <= j) to compare.

    Only cells, of which there are at most ``TOP_NODES``, are compared here. Their blocks are paired by Spark.
    """
    spark = placed.sparkSession
    cells = sorted((r.cell, r.n, r.far) for r in placed.groupBy("cell").agg(
        F.count("*").alias("n"), F.max("far").alias("far")).collect())
    size = int(np.clip(sum(n for _, n, _ in cells) / BLOCKS, *BLOCK_VECTORS))
    plan, blocks, room = [], 0, 0
    for cell, n, _ in cells:
        parts = -(-n // size)
        if parts > 1 or room < n:
            plan.append((cell, blocks, parts))
            blocks += parts
            room = size - n if parts == 1 else 0
        else:
            plan.append((cell, blocks - 1, 1))
            room -= n
    apart, far = distances(centres, centres), {cell: far for cell, _, far in cells}
    near = [(*x[1:], *y[1:]) for x, y in combinations_with_replacement(plan, 2)
            if apart[x[0], y[0]] <= reach + SLACK + far[x[0]] + far[y[0]]]
    numbers = lambda first, parts: F.explode(F.sequence(F.col(first), F.col(first) + F.col(parts) - 1))
    pairs = (spark.createDataFrame(near, "first int, parts int, other int, others int")
             .select(numbers("first", "parts").alias("i"), "other", "others").repartition("i")
             .select("i", numbers("other", "others").alias("j")).where("i <= j").distinct())
    return spark.createDataFrame(plan, "cell int, first int, parts int"), pairs


def near_embeddings(vectors: DataFrame, least_cosine: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id) for every row with a vec_id.

    Two vectors link if their cosine in double precision is at least ``least_cosine``, which
    must be above 0. ``n_links`` counts the other vectors linked directly, and
    ``component_id`` is the smallest vec_id reachable by links. Vectors that are null or
    zero, or hold null or non-finite components, link with nothing. Of vectors of different
    length the shorter is filled up with zeros. Rows that repeat a vec_id are counted as
    vectors of their own and returned as one row. Other columns are not read.
    """
    vectors = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long"), "embedding")
    reach = float(np.sqrt(2 - 2 * least_cosine))
    share = min(1.0, SAMPLE / max(vectors.count(), 1))
    sample = (vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < 1_000_000 * share)
              .where("embedding is not null").orderBy("vec_id").limit(2 * SAMPLE).toArrow())
    unit, _ = unit_rows(sample.column("embedding").combine_chunks())
    centres = top_level(unit) if len(unit) else np.eye(1)
    placed = stored(vectors.mapInArrow(_place(centres), PLACED), "placed-vectors")
    plan, pairs = _blocks(placed, centres, reach)
    block = F.expr("int(first + pmod(xxhash64(vec_id), parts))")
    nodes = stored(placed.join(F.broadcast(plan), "cell").select("vec_id", "unit", block.alias("block")).groupBy("block")
                   .applyInArrow(_nodes(reach / 8), "block int, vec_id long, unit binary, node int, place int"), "cover-tree")
    meets = stored(pairs.select(F.explode(F.array_distinct(F.array("i", "j"))).alias("block"), "i", "j"), "block-pairs")
    links = stored(nodes.join(broadcast_if_small(meets, 12), "block").groupBy("i", "j")
                   .applyInArrow(_compare(least_cosine), "a long, b long, links long"), "near-vectors")
    component = connected_components(links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("vec_id")).agg(F.sum("links").alias("n_links"))
    return (vectors.select("vec_id").distinct().join(counts, "vec_id", "left")
            .join(component.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id")))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
