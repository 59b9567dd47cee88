"""The corpus operators applied to whole tables, each as a function of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import byte_pairs, language_id, mixing, toxicity
from fleetpulse.llm.collocations import collocations
from fleetpulse.llm.decontamination import find_leaks
from fleetpulse.llm.embedding_pairs import near_embeddings
from fleetpulse.llm.html_text import visible_text
from fleetpulse.llm.jaccard_join import similar_documents
from fleetpulse.llm.license_scan import notices, scan
from fleetpulse.llm.lm_scores import language_model_scores
from fleetpulse.llm.substring_dedup import remove_repeats
from fleetpulse.llm.tables import labelled_sample

TOXIC_FROM = 0.7
LABELLED_DOCUMENTS = 40_000
# Shares of the training mix: languages alike, and a tenth of each for text of low quality.
LANGUAGES = ["de", "en", "es", "fr"]
TARGETS = {f"{lang}/{quality}": share for lang in LANGUAGES for quality, share in ((0, 0.1), (1, 0.9))}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of the folds that its doc_id's checksum deals."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """Learn toxicity from at most about LABELLED_DOCUMENTS labelled documents."""
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return toxicity.fit(labelled_sample(docs.select("doc_id", "text"), known, LABELLED_DOCUMENTS))


def mixed(docs: DataFrame, labels: DataFrame, keep_text: bool = False) -> DataFrame:
    """Rates that bring the documents to TARGETS; domains are language and quality."""
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    labelled = labelled_sample(docs.select("doc_id", "text", "lang"), known, LABELLED_DOCUMENTS).select(
        "text", F.concat("lang", F.lit("/"), F.col("quality")).alias("domain"))
    return mixing.mix_to_targets(docs, mixing.fit(labelled), TARGETS, keep_text=keep_text)


def run_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that languages and qualities reach their shares."""
    return mixed(table(spark, folder, "documents"), table(spark, folder, "labels"))


def run_substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, what is left after removing runs of 50 words that an earlier one holds."""
    return remove_repeats(table(spark, folder, "documents").select("doc_id", "text"), 50).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def run_lm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well each document fits the language of all."""
    return language_model_scores(table(spark, folder, "documents"))


def run_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 85 % over four-word shingles."""
    return similar_documents(table(spark, folder, "documents"), 4, 85).select(
        "doc_id", "n_shingles", "component_id", "n_links")


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from two of three folds."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, table(spark, folder, "labels").where(~in_fold(3, 1)))
    return toxicity.score(docs, model).select(
        "doc_id", in_fold(3, 1).alias("held_out"), F.col("toxicity").alias("score"),
        F.when(F.col("toxicity") >= TOXIC_FROM, 1).otherwise(0).alias("predicted"), "toxic_passages")


def run_license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License notices found in documents."""
    return scan(table(spark, folder, "documents"), notices(spark))


def run_embedding_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9, and which one of each to keep."""
    return near_embeddings(table(spark, folder, "embeddings"), 0.9).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from three of four folds."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language_id.fit(docs.where(~in_fold(4, 2)))
    return language_id.identify(docs.drop("lang"), model).select(
        "doc_id", in_fold(4, 2).alias("held_out"), F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"))


def run_html_text(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every web page."""
    return table(spark, folder, "pages").select("page_id", "url", visible_text(F.col("html")).alias("text"))


def run_byte_pairs(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of every document's token ids, and of the bytes that they decode to.

    ``vocabulary`` is a file of token ranks, by default the one in the folder TOKENIZER_DIR.
    """
    ranks = byte_pairs.read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = byte_pairs.encode(table(spark, folder, "documents").select("doc_id", "text"), ranks).drop("text")
    return byte_pairs.decode(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def run_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep together most."""
    return collocations(table(spark, folder, "documents"))
