"""The stages from documents to a mix, one by one and together, on a small made-up corpus."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as P
from flowcast.llm import line_dedup
from flowcast.session import cut_lineage

DOCS = "doc_id long, text string, source string, n_chars int, score int"
NOUNS = "river bridge harbour meadow lantern orchard village mountain kettle garden window valley".split()
PASSAGE = "The boats came home late\nNobody had seen the storm\nThe lights stayed on all night\n"
QUESTION = "Anna has 3 apples and buys 5 more apples at the market, then Anna walks 2 km home with all of the apples she has."


def good(rng, n=60):
    return " ".join(f"{rng.choice(NOUNS)}{rng.choice(['', 's', 'side'])}" if rng.random() < 0.7 else f"w{rng.randrange(9999)}" for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(12)
    base = str(tmp_path_factory.mktemp("pipeline"))
    texts = [good(rng) if k % 4 else " ".join(f"${rng.randrange(99)}!!" for _ in range(60)) for k in range(200)]
    spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(200)], "doc_id long, quality int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([(1, QUESTION), (2, None)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    copy = good(rng, 200)
    texts += [copy, copy + " end", PASSAGE + good(rng), good(rng) + "\n" + PASSAGE, f"{good(rng)} {QUESTION} {good(rng)}", None, "", good(rng)]
    rows = [(k, t, f"s{k % 3}", len(t or ""), k) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{base}/documents.parquet")
    return base


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def ids(rows):
    return {r["doc_id"] for r in rows.select("doc_id").collect()}


def test_quality_stage_drops_what_the_rules_reject(spark, docs, folder):
    kept = P.keep_good(spark, docs, folder)
    assert kept.columns == docs.columns
    bad = {k for k in range(0, 200, 4)} | {205, 206}
    assert ids(docs) - ids(kept) == bad


def test_line_stage_changes_texts_and_their_length(spark, docs, folder):
    out = {r["doc_id"]: r for r in P.drop_repeated_lines(spark, docs, folder).collect()}
    assert "boats came home" in out[202]["text"] and "boats" not in out[203]["text"]
    assert out[203]["n_chars"] == len(out[203]["text"]) and out[205]["text"] is None and len(out) == docs.count()


def test_line_stage_cleans_each_text_once_and_stores_no_copy_of_the_texts(spark, docs, folder, monkeypatch):
    stored = []

    def noted(df):
        stored.append(df.columns)
        return cut_lineage(df)

    monkeypatch.setattr(P, "cut_lineage", noted)
    monkeypatch.setattr(line_dedup, "cut_lineage", noted)
    out = P.drop_repeated_lines(spark, docs, folder)
    assert stored and not [columns for columns in stored if "text" in columns]
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array_join(") == 1


def test_near_duplicate_stage_keeps_the_first_of_a_group(spark, docs, folder):
    assert ids(docs) - ids(P.drop_near_duplicates(spark, docs, folder)) == {201}


def test_decontamination_stage_drops_documents_with_questions(spark, docs, folder):
    assert ids(docs) - ids(P.drop_benchmark_items(spark, docs, folder)) == {204}


def test_stages_of_empty_tables_and_repeated_rows(spark, docs, folder):
    for _, stage in P.STAGES[:-1]:
        assert stage(spark, docs.limit(0), folder).collect() == []
    assert P.mix(spark, docs.limit(0), folder).collect() == []
    twice = docs.where("doc_id = 207")
    for _, stage in P.STAGES[1:-1]:
        assert stage(spark, twice.union(twice), folder).count() == 2


def test_the_whole_pipeline_mixes_only_what_its_stages_keep(spark, folder):
    rows = P.run(spark, folder).collect()
    kept = {r["doc_id"] for r in rows}
    assert kept and not kept & ({k for k in range(0, 200, 4)} | {201, 204, 205, 206})
    text = " ".join(r["text"] for r in rows)
    assert "Anna has 3 apples" not in text and "$" not in text
