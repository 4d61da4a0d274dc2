"""From raw documents to token ids: each stage takes what the one before it kept.

``STAGES`` names the stages in order; ``run`` applies them to the table ``documents`` of
a folder and writes every result below the shared folder before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.llm import bpe, decontamination, near_duplicates, quality, tables, toxicity


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the lexicon learned from ``labels`` doesn't find toxic."""
    return toxicity.drop_toxic(docs, tables.read(spark, folder, "labels"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of enough varied words of their own, without boilerplate lines."""
    return quality.clean_documents(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def reject_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    return decontamination.drop_contaminated(docs, tables.read(spark, folder, "benchmark"))


def encode_and_decode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, token ``ids`` and the ``text`` that they decode to."""
    return bpe.encode(docs, decoded=True)


STAGES = [
    ("toxicity", reject_toxic),
    ("quality rules", apply_quality_rules),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", reject_benchmark_leaks),
    ("token ids", encode_and_decode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of the documents that pass every stage."""
    docs = tables.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = tables.write_once(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
