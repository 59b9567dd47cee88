"""Embedding links against all pairs, and rendered HTML."""

import time

import numpy as np
import pytest

from fleetpulse.llm import embedding_pairs
from fleetpulse.llm.embedding_pairs import near_embeddings
from fleetpulse.llm.html_text import render, visible_text


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_pairs, "BLOCK_VECTORS", (40, 60))
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 8))
    good = [(centres[i % 12] + rng.normal(size=8) * (0.02 if i % 3 else 0.3)).tolist() for i in range(300)]
    odd = [None, [], [0.0] * 8, [1.0, None] + [0.0] * 6, [float("nan")] * 8, [float("inf")] + [0.0] * 7]
    rows = list(enumerate(good + [good[0]] + odd))
    x = np.array(good + [good[0]])
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T >= 0.9
    reach = near.copy()
    for _ in range(9):
        reach = reach @ reach
    want = {i: (near[i].sum() - 1, reach[i].argmax()) for i in range(len(x))} | {i: (0, i) for i in range(len(x), len(rows))}
    got = near_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want
    assert near_embeddings(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


@pytest.mark.parametrize("page,text", [
    (None, None), ("", ""), ("plain  text\n here", "plain text here"),
    ("<head><title>T</title><p>one<p>two<div>three<br>four</div>", "one\n\ntwo\n\nthree\nfour"),
    ("<ul><li>a<li>b<ol><li>c<li>d</ol></ul>x", "- a\n- b\n  1. c\n  2. d\n\nx"),
    ("<table><tr><th>Name<th>Qty<tr><td>apple<td>3</table>", "Name   Qty\napple  3"),
    ("<p hidden>no</p><div style='display: none'>no</div><script>no</script>a &amp; b<!-- no", "a & b"),
    ("<a title=it's>link</a> and <b>don't</b> end", "link and don't end"), ('<div class="a"">hello</div>', "hello"),
    ("<i style='color:red;display:none'>no</i><i title='hidden'>yes</i><i data-x=none hidden=''>no</i>", "yes"),
    ("<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td colspan=2>f<td>g</table>", "a  b  c\n   d  e\nf     g"),
    (f"<table><tr><td>{'w' * 90}<td>1<tr><td>x<td>2</table>", f"{'w' * 90}  1\nx{' ' * 91}2"),
    ("<table><tr><td><b>a</table></b>b</i>", "a\n\nb"), ("1 < 2 <b>so</b> <a href='x", "1 < 2 so"),
    ("<pre>a\n  b</pre>", "a\n  b"), ("<div>" * 5000 + "deep", "deep"),
])
def test_visible_text(spark, page, text):
    df = spark.createDataFrame([(page,)], "html string")
    assert df.select(visible_text(df.html)).first()[0] == text


@pytest.mark.parametrize("cell", ["w" * 90, "w" * 3000])
def test_long_tables_are_laid_out_like_short_ones(cell):
    short, long = (render(f"<table><tr><td>{cell}<td>1" + "<tr><td>x<td>2<td>y" * rows + "</table>").split("\n") for rows in (2, 4000))
    assert long == short[:1] + short[1:2] * 4000


@pytest.mark.parametrize("part", ["<a ", "<div>", "<div>x", "<ul><li>x", "<blockquote>x<br>y", "<table><tr><td>x", "<td colspan=1000 rowspan=9>x",
                                  "</b>", "<i></p>", "<i><td></b>", "<a b='", "<a b=\"'>", "<p>x<i>", "<!--", "<script>", "&amp", "<tr><td>x" + "<td>" * 9])
def test_broken_pages_take_time_in_proportion(part):
    """Made-up pages of 0.4 MB; the work for some of them once grew with the square of their length."""
    started = time.process_time()
    render("<b><table><tr><td>" + part * (400_000 // len(part)))
    assert time.process_time() - started < 10
