"""Corpus jobs on small made-up tables against plain computations, with folds and odd rows."""

import collections
import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowcast.llm import chat_format, jobs, line_dedup, quality_rules, source_mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t", "one", "One two", "é ü 😀", "a\n\n\nb", "x" * 5000, "w " * 60_000]


def lines_after_removal(texts):
    """Texts by id without later three-line windows; a line ends at a line feed or after a sentence."""
    seen, out = set(), {}
    for doc_id in sorted(texts):
        lines = re.split(r"(?<=\n)|(?<=[a-z][.!?] )", texts[doc_id])
        written = [k for k, line in enumerate(lines) if line.strip()]
        covered = set()
        for k in range(len(written) - 2):
            window = tuple(lines[j].strip() for j in written[k : k + 3])
            covered |= set(written[k : k + 3]) if window in seen else set()
            seen.add(window)
        kept = "".join(line for k, line in enumerate(lines) if k not in covered)
        out[doc_id] = (kept.rstrip(" \n") if covered else texts[doc_id], len(covered))
    return out


def test_line_removal_matches_brute_force(documents):
    rng = random.Random(8)
    parts = ["a b\n", "c\n", " c \n", "d. ", "e! ", "\n", "f\n", "g? h\n"]
    texts = {k: "".join(rng.choice(parts) for _ in range(rng.randrange(14))) for k in range(120)}
    found = line_dedup.remove_repeated_lines(documents(texts)).collect()
    assert {r["doc_id"]: (r["text"], r["n_removed_lines"]) for r in found} == lines_after_removal(texts)


def test_rule_counts_match_brute_force(documents):
    rng = random.Random(3)
    texts = ODD_TEXTS + ["".join(rng.choice(["a", "b ", "é", "\n", "# ", "|", "\t", "a b a b a b a b "]) for _ in range(rng.randrange(120))) for _ in range(200)]
    model = quality_rules.NgramModel(np.zeros(2 << quality_rules.FEATURE_BITS), 0.0, 20.0)
    for r in quality_rules.apply_quality_rules(documents(texts), model).collect():
        text = texts[r["doc_id"]] or ""
        words, lines = WORD.findall(text), text.split("\n")
        places = collections.defaultdict(list)
        for k in range(len(words) - 7):
            places[tuple(words[k : k + 8])].append(k)
        repeated = {k + j for at in places.values() if len(at) > 1 for k in at for j in range(8)}
        again = sum(1 for k, line in enumerate(lines) if WORD.search(line) and line in lines[:k]) if len(lines) < 1000 else 0
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated))
        assert tuple(r)[1:6] == expected
        assert r["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words)) == (not r["kept"])


def shares(sizes, weights, total, most):
    """Targets by weight; a source at ``most`` times its size stops, and the rest share again."""
    targets, left = {}, total
    open_ = dict(zip(sizes, weights))
    while open_:
        unit = left / sum(open_.values())
        full = [s for s in open_ if open_[s] * unit > most * sizes[s]]
        if not full:
            return targets | {s: w * unit for s, w in open_.items()}
        for s in full:
            targets[s] = most * sizes[s]
            left -= targets[s]
            del open_[s]
    return targets


@pytest.mark.parametrize("sizes", [{"a": 5, "b": 4000, "c": 300, "d": 1}, {"Z": 100, "a": 100, None: 100}, {"x": 7}])
def test_mix_targets_match_brute_force(spark, sizes):
    docs = spark.createDataFrame([(k, s, "w " * n) for k, (s, n) in enumerate(sizes.items())], "doc_id long, source string, text string")
    ordered = {s: sizes[s] for s in sorted(sizes, key=lambda s: (s is None, s or ""))}
    expected = shares(ordered, [(5, 2, 1)[k % 3] for k in range(len(ordered))], 1.5 * sum(sizes.values()), 2)
    rows = source_mix.mix_sources(docs)[0].collect()
    assert {r["source"]: r["target"] for r in rows} == pytest.approx(expected)
    assert all(r["taken"] <= 2 * r["size"] for r in rows)


def test_chat_digests_match_the_turns(spark):
    # Made-up turns with the template's own marks.
    rng = random.Random(7)
    texts = ["</s>[INST] ok [/INST]", "<|end|>", "\\", None, "", "é😀\n", "x" * 100_000]
    chats = {c: [(rng.choice(["user", "assistant", None]), rng.choice(texts)) for _ in range(rng.randrange(1, 6))] for c in range(40)}
    rows = [(c, k, role, text) for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").orderBy(F.rand(1))
    found = chat_format.conversation_digests(chat_format.format_conversations(chat_format.records_from_turns(turns))).collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in found:
        said = [(role or "", text or "") for role, text in chats[r["conv_id"]]]
        loss = "".join(t for role, t in said if role == "assistant")
        assert (r["n_turns"], r["turns_sha256"]) == (len(said), sha("".join(f"{role}\n{t}\n" for role, t in said)))
        assert (r["loss_chars"], r["loss_sha256"]) == (len(loss), sha(loss))
    assert len(found) == len(chats)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with the tables of the corpus jobs: plain texts, and bad ones made of digits and symbols."""
    rng = random.Random(1)
    good = lambda: " ".join(rng.choice("river water flows under old stone bridges while quiet birds watch many boats pass slowly".split()) + rng.choice(["", "s"]) for _ in range(60))
    bad = lambda: " ".join(rng.choice(["$$$", "click", "win", "!!!", "777", "buy"]) + str(rng.randrange(99)) for _ in range(60))
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {k: bad() if k % 4 == 0 else good() for k in range(240)} | {240 + k: t for k, t in enumerate(ODD_TEXTS)}
    spark.createDataFrame([(k, t, f"s{k % 3}", len(t or ""), 1) for k, t in texts.items()], "doc_id long, text string, source string, n_chars int, score int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k % 4 != 0)) for k in range(0, 200)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_held_out_folds_go_by_the_hash_of_the_id(spark, corpus):
    fold = lambda doc_id, n: zlib.crc32(str(doc_id).encode()) % n
    scored = jobs.language_model_job(spark, corpus).collect()
    assert len(scored) == 240 + len(ODD_TEXTS) and all(r["held_out"] == (fold(r["doc_id"], 7) == 2) for r in scored)
    learned = sum(r["n_tokens"] for r in scored if not r["held_out"])
    assert {r["train_tokens"] for r in scored} == {learned}
    rows = jobs.line_quality_job(spark, corpus).collect()
    assert all(r["held_out"] == (fold(r["doc_id"], 5) == 0) and r["predicted"] == (r["score"] >= 0.3) for r in rows)
    held = [r for r in rows if r["held_out"] and r["doc_id"] < 240]
    assert sum(r["predicted"] == (r["doc_id"] % 4 != 0) for r in held) >= 0.95 * len(held)


def test_every_job_gives_one_row_for_each_document(spark, corpus):
    for job in (jobs.line_dedup_job, jobs.near_duplicates_job, jobs.quality_rules_job, jobs.source_mix_job, jobs.personal_data_job):
        assert sorted(r["doc_id"] for r in job(spark, corpus).select("doc_id").collect()) == list(range(240 + len(ODD_TEXTS)))
