"""Byte-pair encoding against the tiktoken library, and back to the same bytes."""

import os
import random
import re

import pytest
import tiktoken

from fleetpulse.llm import byte_pairs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return byte_pairs.read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def made_up_texts():
    """Random texts, long runs of one sign, newer letters, and odd white space."""
    rng = random.Random(4)
    signs = ["ab", "a", "the in", "=-", "  \n\t\r", "éèàß", "日本語。", "it's we'll", "0123٣½", "\U0001F600a'", "\x1c\x85  a", "՘\U000323B0b"]
    texts = ["".join(rng.choice(kind) for _ in range(size)) for kind in signs for size in (1, 3, 20, 70, 900)]
    return texts + ["a" * 70_001, "xyz" * 20_000, " " * 5_000 + "end", "<|endoftext|>", "\x00"]


@pytest.mark.parametrize("leaf", [1, 5, 32])
def test_joined_halves_are_the_whole_encoding(ranks, library, monkeypatch, leaf):
    monkeypatch.setattr(byte_pairs, "LEAF_BYTES", leaf)
    encoder, pieces = byte_pairs.Encoder(ranks), re.compile(byte_pairs.split_pattern()).findall
    for text in made_up_texts():
        assert [i for piece in pieces(text) for i in encoder[piece]] == library.encode_ordinary(text)


def test_tables_encode_and_decode(spark, ranks, library):
    texts = [None, "", *made_up_texts(), "again", "again"]
    docs = spark.createDataFrame([(i, text, "old") for i, text in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = byte_pairs.encode(docs.repartition(3), ranks)
    rows = byte_pairs.decode(encoded, ranks).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.ids == library.encode_ordinary(text) and bytes(r.decoded) == text.encode()
    assert byte_pairs.decode(byte_pairs.encode(docs.limit(0), ranks), ranks).count() == 0


def test_odd_lists_of_ids(spark, ranks):
    rows = [(0, None), (1, []), (2, [None, -1, 10**9, ranks[b"a"]])]
    got = byte_pairs.decode(spark.createDataFrame(rows, "n int, ids array<int>"), ranks).collect()
    assert {r.n: bytes(r.decoded) for r in got} == {0: b"", 1: b"", 2: b"a"}
