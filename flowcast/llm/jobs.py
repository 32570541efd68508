"""Corpus jobs ``(spark, folder) -> DataFrame`` over the tables ``documents``, ``labels`` and ``benchmark``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.llm.conversation_trie import conversation_trie, end_digests
from flowcast.llm.decontaminate import contaminated_documents
from flowcast.llm.language_model import score_texts
from flowcast.llm.line_dedup import remove_repeated_lines
from flowcast.llm.line_quality import fit_line_model, score_line_quality
from flowcast.llm.periodic_runs import find_periodic_runs
from flowcast.llm.personal_data import KINDS, find_personal_data, joined_spans
from flowcast.llm.quality_rules import apply_quality_rules, fit_ngram_model
from flowcast.llm.shingle_join import near_duplicates
from flowcast.llm.source_mix import mix_sources
from flowcast.llm.token_counts import count_tokens
from flowcast.llm.url_filter import Rule, filter_urls

URL_RULES = [
    Rule("com", "/", blocked=False),
    Rule("example.com", "/en/", blocked=True),
    Rule("www.example.com", "/en/", blocked=False),
    Rule("net", "/es/", blocked=True),
    Rule("net", "/fr/", blocked=True),
]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def fold(folds: int) -> Column:
    """A stable fold number of each document."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def contaminated_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark questions, with the questions."""
    return contaminated_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def line_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the later occurrences of repeated three-line passages."""
    return remove_repeated_lines(read(spark, folder, "documents"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicates(read(spark, folder, "documents"), width=3, percent=90)


def language_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; one fold of seven is scored without being learned."""
    scores = score_texts(read(spark, folder, "documents"), fold(7) != 2)
    return scores.withColumn("held_out", ~F.col("learned")).drop("learned")


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and keep-or-reject verdict of every document."""
    docs = read(spark, folder, "documents")
    return apply_quality_rules(docs, fit_ngram_model(docs, read(spark, folder, "labels")))


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    return mix_sources(read(spark, folder, "documents"))[0].drop("source")


def line_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; one fold of five is scored without being learned."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    scores = score_line_quality(docs, fit_line_model(docs, labels.where(fold(5) != 0)))
    return scores.withColumn("held_out", fold(5) == 0)


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, all spans, and a checksum of the four pattern kinds."""
    found = find_personal_data(read(spark, folder, "documents"))
    basic = [k.name for k in KINDS if k.name != "iban"]
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in basic]
    base = F.sha2(joined_spans(F.filter("spans", lambda s: s["kind"].isin(basic))), 256)
    scores = F.transform("spans.score", lambda x: F.round(x, 1)).alias("scores")
    return found.select("doc_id", *counts, base.alias("base_sha256"), joined_spans(F.col("spans")).alias("spans"), scores)


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document in the byte-level vocabulary of the folder ``TOKENIZER_DIR``."""
    return count_tokens(read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def run_report(docs: DataFrame) -> DataFrame:
    """For every document the number of its periodic runs, the one with most periods, and checksums of all runs and of the text without repeats."""
    found = find_periodic_runs(docs)
    more_periods = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(more_periods(r, best), r).otherwise(best))
    line = lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n"))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every shared or single opening of the conversations, with a checksum of the conversations that end there."""
    nodes, ends = conversation_trie(turns, conversations)
    nothing = F.sha2(F.lit(b""), 256)
    return nodes.join(end_digests(ends), "node", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_chars").alias("saved_tokens"), F.coalesce("ends_sha256", nothing).alias("ends_sha256"),
    )


def url_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block each page by its address."""
    return filter_urls(read(spark, folder, "pages"), URL_RULES)
