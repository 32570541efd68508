"""From raw documents to a weighted training mix, in stages that each write their result.

Every stage is ``(spark, docs, folder) -> DataFrame`` and works on what the
stage before it kept. Stages before the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.llm.decontaminate import contaminated_documents, stored_ids
from flowcast.llm.jobs import read
from flowcast.llm.line_dedup import remove_repeated_lines
from flowcast.llm.quality_rules import apply_quality_rules, fit_ngram_model
from flowcast.llm.shingle_join import near_duplicates
from flowcast.llm.source_mix import mix_sources, piece_texts
from flowcast.session import cut_lineage


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    verdicts = apply_quality_rules(docs, fit_ngram_model(docs, read(spark, folder, "labels")))
    return docs.join(verdicts.where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes later occurrences of repeated passages, and documents of which nothing is left."""
    cleaned = remove_repeated_lines(docs).where(r"n_removed_lines = 0 OR text RLIKE '\\S'")
    length = {"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return cleaned.withColumns(length).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    groups = near_duplicates(docs)
    return docs.join(groups.where("component_id != doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold benchmark questions."""
    found = contaminated_documents(docs, read(spark, folder, "benchmark"))
    return docs.join(stored_ids(found), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The texts of all blocks of the weighted mix, by output shard, slot of the source and place in the block."""
    return piece_texts(docs, mix_sources(docs)[1])


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_items),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the table ``documents``; each result is written to the shared checkpoint folder."""
    docs = read(spark, folder, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder))
    return docs
