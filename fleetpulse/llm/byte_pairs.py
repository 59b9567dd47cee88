"""Byte-level BPE: texts to token ids and back, by a public tokenizer's ranks.

Encodings form a monoid. A long piece of text is halved, its halves are encoded on their own
and the two encodings are joined. Joining re-encodes a window around the boundary, which grows
until the tokens beside it are stable. That is decided by neighbours alone: tokens are the
encoding of their bytes exactly when each two neighbours are the encoding of theirs, because
the first merge across any boundary would also happen between those two tokens by themselves.
Decoding is a homomorphism, so it only joins the halves' bytes.

The split pattern cuts a text into short pieces first. Merges never cross their edges, so
their encodings are strung together as they are.
"""

from __future__ import annotations

import base64
import re
import sys
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.words import slices

# Contractions, letters, digits and other signs, each with one space before it, and white space.
SPLIT = "'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{digits}]+| ?[^{spaces}{letters}{digits}]+|[{spaces}]+(?![^{spaces}])|[{spaces}]+"
ASCII_SPLIT = SPLIT.format(letters="A-Za-z", digits="0-9", spaces=r"\t-\r ")  # the same on ASCII texts, but faster
LEAF_BYTES = 32         # longer pieces are halved
KNOWN_PIECES = 1 << 18  # encodings that a task remembers at once
NO_RANK = 1 << 62
DECODED_IDS = 1 << 16   # longer lists of ids are decoded in halves


def read_ranks(path: str) -> dict[bytes, int]:
    """Each token's bytes and rank, from a file of lines "<base64> <rank>"."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def split_pattern() -> str:
    """SPLIT with the characters that the installed tiktoken counts into each class.

    Unicode versions differ in their letters. So tiktoken is asked to pick them from a
    text of all characters, which makes the pieces the same as its own.
    """
    import tiktoken

    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))

    def members(kind: str) -> str:
        pick = tiktoken.Encoding(kind, pat_str=kind, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
        codes = np.frombuffer(bytes(pick.encode_ordinary(every)).decode().encode("utf-32-le"), np.uint32)
        cuts = np.flatnonzero(np.diff(codes) > 1)
        return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(codes[[0, *(cuts + 1)]], codes[[*cuts, -1]]))

    return SPLIT.format(letters=members(r"\p{L}"), digits=members(r"\p{N}"), spaces=members(r"\s"))


class Encoder(dict):
    """Remembers the ids of each piece of text; works out those it doesn't know."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.neighbours: dict[tuple[int, int], bool] = {}

    def __missing__(self, piece: str) -> list[int]:
        data = piece.encode()
        rank = self.ranks.get(data)
        ids = [rank] if rank is not None else self.encode(data)
        if len(self) >= KNOWN_PIECES:
            self.clear()
        self[piece] = ids
        return ids

    def encode(self, data: bytes) -> list[int]:
        """Encode halves and join them. Cut at a power of two, runs of one sign stay in step."""
        if len(data) <= LEAF_BYTES:
            return self.short(data)
        middle = 1 << (len(data) - 1).bit_length() - 1
        return self.join(self.encode(data[:middle]), self.encode(data[middle:]))

    def short(self, data: bytes) -> list[int]:
        """merge(data), faster for few bytes: look through all neighbours for the next merge."""
        rank_of, cut = self.ranks.get, list(range(len(data) + 1))
        ranks = [rank_of(data[i:i + 2], NO_RANK) for i in range(len(data) - 1)]
        while ranks and (lowest := min(ranks)) != NO_RANK:
            i = ranks.index(lowest)
            del ranks[i], cut[i + 1]
            if i < len(ranks):
                ranks[i] = rank_of(data[cut[i]:cut[i + 2]], NO_RANK)
            if i:
                ranks[i - 1] = rank_of(data[cut[i - 1]:cut[i + 1]], NO_RANK)
        return [self.ranks[data[i:j]] for i, j in zip(cut, cut[1:])]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of the bytes of two encodings, one after the other."""
        before, after = len(left), 0  # the window holds left[before:] and right[:after]
        window: list[int] = []
        while True:
            edge = [*left[before - 1:before], *window, *right[after:after + 1]]
            left_open = before > 0 and not self.stable(edge[0], edge[1])
            right_open = after < len(right) and not self.stable(edge[-2], edge[-1])
            if not left_open and not right_open:
                return left[:before] + window + right[after:]
            if left_open:
                before = max(0, before - max(1, len(left) - before))
            if right_open:
                after = min(len(right), after + max(1, after))
            window = self.merge(b"".join(map(self.tokens.__getitem__, chain(left[before:], right[:after]))))

    def stable(self, first: int, second: int) -> bool:
        """Whether the two tokens are the encoding of their bytes."""
        known = self.neighbours.get((first, second))
        if known is None:
            if len(self.neighbours) >= KNOWN_PIECES:
                self.neighbours.clear()
            known = self.merge(self.tokens[first] + self.tokens[second]) == [first, second]
            self.neighbours[first, second] = known
        return known

    def merge(self, data: bytes) -> list[int]:
        """Merge neighbours, those of the lowest rank first and from left to right, until none are left."""
        if len(data) <= LEAF_BYTES:
            return self.short(data)
        ranks, n = self.ranks, len(data)
        end, start = list(range(1, n + 1)), list(range(-1, n))  # of the part at i, and of the one before it
        heap = [(ranks[data[i:i + 2]], i) for i in range(n - 1) if data[i:i + 2] in ranks]
        heapify(heap)
        while heap:
            rank, i = heappop(heap)
            middle = end[i]
            if not 0 < middle < n or ranks.get(data[i:end[middle]]) != rank:
                continue  # one of the two has been merged with another since
            stop = end[i] = end[middle]
            end[middle] = 0
            start[stop] = i
            for a, b in ((i, end[stop] if stop < n else 0), (start[i], stop)):
                rank = ranks.get(data[a:b]) if 0 <= a < b else None
                if rank is not None:
                    heappush(heap, (rank, a))
        return [ranks[data[i:stop]] for i, stop in enumerate(end) if stop]


def _encode(ranks: dict[bytes, int], pattern: str, column: str, target: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        any_text, ascii_text, encoder = re.compile(pattern).findall, re.compile(ASCII_SPLIT).findall, Encoder(ranks)

        def ids_of(text: str) -> np.ndarray:
            pieces = ascii_text(text) if text.isascii() else any_text(text)
            return np.fromiter(chain.from_iterable(map(encoder.__getitem__, pieces)), np.int32)

        for batch in batches:
            for part in slices(batch, column):
                found = [ids_of(text or "") for text in part.column(column).to_pylist()]
                offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_pydict({c: part.column(c) for c in part.schema.names} | {target: ids})
    return encode


def encode(docs: DataFrame, ranks: dict[bytes, int], column: str = "text", target: str = "ids") -> DataFrame:
    """The documents with ``target`` added: the token ids of ``column``, an array of int.

    Each match of the split pattern is encoded by itself, without special tokens. A text
    that is null or empty has no ids. A column of the input named like ``target`` is replaced.
    """
    kept = docs.drop(target)
    schema = kept.withColumn(target, F.array().cast("array<int>")).schema
    return kept.mapInArrow(_encode(ranks, split_pattern(), column, target), schema)


def _decode(ranks: dict[bytes, int], column: str, target: str):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(ranks.values(), default=-1) + 1
        tokens = np.full(size + 1, b"", dtype=object)  # the last one stands for ids that are no token's
        for token, rank in ranks.items():
            tokens[rank] = token

        def joined(ids: np.ndarray) -> bytes:
            if len(ids) <= DECODED_IDS:
                return b"".join(tokens[ids].tolist())
            return joined(ids[:len(ids) // 2]) + joined(ids[len(ids) // 2:])

        for batch in batches:
            lists = batch.column(column)
            ids = lists.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
            ids = np.where((ids >= 0) & (ids < size), ids, size)
            ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
            texts = pa.array([joined(ids[a:b]) for a, b in zip([0, *ends], ends)], pa.binary())
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in batch.schema.names} | {target: texts})
    return decode


def decode(encoded: DataFrame, ranks: dict[bytes, int], column: str = "ids", target: str = "decoded") -> DataFrame:
    """The rows with ``target`` added: the bytes that the token ids of ``column`` stand for.

    A list that is null or empty gives no bytes, and neither do ids that are null or unknown.
    Bytes need not be valid UTF-8 where the ids were cut from a longer list. A column of the
    input named like ``target`` is replaced.
    """
    kept = encoded.drop(target)
    schema = kept.withColumn(target, F.lit(b"")).schema
    return kept.mapInArrow(_decode(ranks, column, target), schema)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
