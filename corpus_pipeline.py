"""Turn raw documents into a training mix, in stages that each read what the last one kept.

1. Toxic documents go.
2. Of each group of near-identical documents one stays.
3. Passages that repeat an earlier document are cut.
4. Documents that hold a benchmark item go.
5. The rest get rates that bring languages and qualities to their target shares.

The result holds each document's text as the stages left it, and its rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import toxicity
from fleetpulse.llm.decontamination import without_leaks
from fleetpulse.llm.jaccard_join import similar_documents
from fleetpulse.llm.queries import TOXIC_FROM, fit_toxicity, mixed, table
from fleetpulse.llm.substring_dedup import remove_repeats
from fleetpulse.llm.tables import broadcast_if_small, stored, text_key


def set_aside(docs: DataFrame, *added: str) -> tuple[DataFrame, dict[str, str]]:
    """The documents with columns named like the ones an operator adds renamed, and their names to restore."""
    renamed = {name: f"_input_{name}" for name in docs.columns if name in added}
    return docs.withColumnsRenamed(renamed), {new: old for old, new in renamed.items()}


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that score below the toxicity threshold; null and empty texts stay."""
    given, names = set_aside(docs, "toxicity", "toxic_passages")
    scored = toxicity.score(given, fit_toxicity(docs, table(spark, sf_dir, "labels")))
    return scored.where(F.col("toxicity") < TOXIC_FROM).select(*given.columns).withColumnsRenamed(names)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group linked by similarity.

    Documents without words, and rows without a doc_id, are in no group and stay.
    """
    groups = similar_documents(docs)
    copies = stored(groups.where("doc_id != component_id").select(
        F.col("doc_id").alias("_llm_doc"), F.col("text_key").alias("_llm_key")).distinct(), "near-copies")
    return docs.join(broadcast_if_small(copies, 32), (docs["doc_id"] == F.col("_llm_doc")) & text_key(docs["text"]).eqNullSafe(
        F.col("_llm_key")), "left_anti")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of 50 words that an earlier document holds; documents left without words go.

    Texts that lose nothing are kept as they were, and ``n_chars`` follows the new text.
    """
    cut = F.col("n_removed") > 0
    given, names = set_aside(docs, "kept_text", "n_words", "n_removed")
    kept = remove_repeats(given).where("n_removed = 0 or n_removed < n_words")
    return kept.withColumns({"text": F.when(cut, F.col("kept_text")).otherwise(F.col("text")),
                             "n_chars": F.when(cut, F.length("kept_text")).otherwise(F.col("n_chars")).cast("long")}
                            ).select(*given.columns).withColumnsRenamed(names)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    return without_leaks(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that are left, each with how often to use it."""
    return mixed(docs, table(spark, sf_dir, "labels"), keep_text=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-copies", drop_near_copies),
    ("repeated-passages", cut_repeats),
    ("benchmark-leaks", drop_leaks),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, storing each one's result for the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
