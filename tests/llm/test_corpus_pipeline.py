"""The stages of the corpus pipeline on small made-up tables: what each drops, cuts and keeps."""

import os
import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, toxicity string, n_words int"


@pytest.fixture(scope="module")
def made(spark, tmp_path_factory):
    """Documents with every kind of fault, their labels, and a benchmark. Columns clash with added ones."""
    rng = random.Random(9)
    fresh = lambda n, stem: [stem + "".join(rng.choice("ndrstlm") + rng.choice("aeiou") for _ in range(3)) for _ in range(n)]
    passage, item = fresh(60, "p"), [f"item{i}" for i in range(20)]
    texts = {i: fresh(80, "ab"[i % 2]) for i in range(300)}
    toxic = {i for i in texts if i % 10 == 3}
    for i in toxic:
        texts[i][5:60:6] = ["vile"] * len(texts[i][5:60:6])
    texts[301] = texts[10][:78] + ["new", "end"]                      # a near copy
    texts[302], texts[303] = fresh(40, "c") + passage, fresh(30, "d") + passage
    texts[304] = fresh(50, "e") + item + fresh(50, "e")               # a benchmark leak
    rows = [(i, " ".join(words), "en", None, None, "kept", i) for i, words in texts.items()] + [(400, None, None, None, None, "kept", 7), (401, "", "en", None, 0, "kept", 7)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, i % 2, int(i in toxic)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, toxic


def stage(spark, made, name):
    docs = spark.read.parquet(f"{made[0]}/documents.parquet")
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, made[0])
    if name != "mix":
        assert result.columns == docs.columns
    rows = {r.doc_id: r for r in result.collect()}
    assert all((r.toxicity, r.n_words) == ("kept", r.doc_id if r.doc_id < 400 else 7) for r in rows.values())
    return rows, {r.doc_id for r in docs.select("doc_id").collect()}


def test_toxic_documents_go(spark, made):
    rows, given = stage(spark, made, "toxicity")
    assert given - set(rows) == made[2]


def test_one_of_each_group_of_near_copies_stays(spark, made):
    rows, given = stage(spark, made, "near-copies")
    assert given - set(rows) == {301}


def test_repeated_passages_are_cut_from_later_documents(spark, made):
    rows, _ = stage(spark, made, "repeated-passages")
    assert rows[302].text == " ".join(made[1][302]) and rows[303].text == " ".join(made[1][303][:30])
    assert rows[303].n_chars == len(rows[303].text)


def test_documents_with_benchmark_items_go(spark, made):
    rows, given = stage(spark, made, "benchmark-leaks")
    assert given - set(rows) == {304}


def test_the_result_holds_cleaned_texts_and_rates(spark, made):
    names = ["doc_id", "text", "lang", "source", "n_chars"]
    docs = spark.read.parquet(f"{made[0]}/documents.parquet")
    folder = os.path.join(os.path.dirname(made[0]), "whole")
    docs.select(*names).write.parquet(f"{folder}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{made[0]}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert {r.doc_id for r in docs.collect()} - set(rows) == made[2] | {301, 304}
    assert rows[303].text == " ".join(made[1][303][:30]) and rows[0].text == " ".join(made[1][0])
    assert all(r.rate >= 0 for r in rows.values()) and rows[400].rate == rows[401].rate == 0
    assert sum(r.rate * r.n_tokens for r in rows.values()) == pytest.approx(sum(r.n_tokens for r in rows.values()), rel=0.01)


def test_an_empty_table_gives_an_empty_result(spark, made):
    folder = os.path.join(os.path.dirname(made[0]), "empty")
    spark.read.parquet(f"{made[0]}/documents.parquet").drop("toxicity", "n_words").limit(0).write.parquet(f"{folder}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{made[0]}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
