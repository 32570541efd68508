"""Corpus jobs against brute force, exact round trips and literal results, on small made-up texts."""

import collections
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowcast.llm import chat_format, decontaminate, language_model, line_dedup, line_quality
from flowcast.llm import personal_data, quality_rules, shingle_join, source_mix, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t", "one", "One two", "é\u2028ü 😀", "a\n\n\nb", "x" * 5000]


def made_up_text(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def test_near_duplicates_match_brute_force(documents):
    rng = random.Random(1)
    base = made_up_text(rng, 120, 10**6).split()
    texts = list(ODD_TEXTS) + [" ".join(base)] * 3
    for _ in range(60):
        words = list(base)
        for _ in range(rng.randrange(12)):
            words[rng.randrange(len(words))] = f"v{rng.randrange(9)}"
        texts.append(" ".join(words))
    texts += [made_up_text(rng, 60, 30) for _ in range(20)]

    def shingles(text):
        words = WORD.findall((text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r["doc_id"]: (r["component_id"], r["n_shingles"]) for r in shingle_join.near_duplicates(documents(texts)).collect()}
    assert found == {i: (group[i], len(s)) for i, s in enumerate(sets)}


def test_sets_at_the_limit_of_similarity_agree_in_more_parts_than_they_can_spare():
    rng = np.random.default_rng(3)
    for percent in (80, 90):
        for size in [*range(4, 60), 100, 333, 1000, 5000]:
            tokens = rng.integers(0, 1 << 63, 2 * size, np.uint64) * np.uint64(2)
            common = -(-size * percent // 100)
            own = (100 * common // percent - size) if size > common else 0  # tokens that only the second set has
            for a, b in [(tokens[:size], tokens[size - common : size + own]), (tokens[:size], tokens[:common])]:
                if set(a) == set(b) or 100 * len(set(a) & set(b)) < percent * len(set(a) | set(b)):
                    continue
                parts = [list(shingle_join.set_parts(np.sort(x), percent)) for x in (a, b)]
                agreed = [(np.intersect1d(p, q), s, t) for s, p in parts[0] for t, q in parts[1]]
                assert any(len(same) > max(s, t) for same, s, t in agreed)


def test_unrelated_texts_that_share_single_passages_are_no_candidates(documents):
    rng = random.Random(5)
    passages = {(i, j): made_up_text(rng, 30, 10**6) for i in range(30) for j in range(i)}  # made up, one for each pair of texts
    texts = [" ".join(p for pair, p in passages.items() if i in pair) for i in range(30)]
    sets = shingle_join.shingle_table(documents(texts), width=3, percent=90).withColumnRenamed("doc_id", "leader")
    assert shingle_join.candidate_links(sets).where("a != b").count() == 0


def test_near_duplicates_of_an_empty_table(documents):
    assert shingle_join.near_duplicates(documents([])).collect() == []


def test_repeated_passages_lose_later_lines(documents):
    texts = ["a\nb\nc\nd", "x\n a \nb\n\nc\ny", "a\nb", None, "", "p\np\np\np"]
    out = {r["doc_id"]: (r["text"], r["n_removed_lines"]) for r in line_dedup.remove_repeated_lines(documents(texts)).collect()}
    # In the last text the second window repeats the first and covers lines 2 to 4.
    assert out == {0: ("a\nb\nc\nd", 0), 1: ("x\n\ny", 3), 2: ("a\nb", 0), 3: (None, 0), 4: ("", 0), 5: ("p", 3)}


def test_repeated_passages_inside_a_paragraph_lose_later_sentences(documents):
    passage = "The river rose at noon. Nobody saw it come! Was it the rain? Perhaps it was."
    texts = [f"One begins here. {passage} Then it ends.", f"Another text. {passage} It goes on.", passage, "Go. Up.\n", "Go. Up.\n"]
    rows = line_dedup.remove_repeated_lines(documents(texts)).collect()
    out = {r["doc_id"]: (r["text"], r["n_removed_lines"]) for r in rows}
    assert out == {0: (texts[0], 0), 1: ("Another text. It goes on.", 4), 2: ("", 4), 3: (texts[3], 0), 4: (texts[3], 0)}


def test_repeated_passages_of_odd_tables(spark, documents):
    # Rows that repeat id and text are one document; a null id comes first.
    rows = [(1, "a\nb\nc", 5), (1, "a\nb\nc", 6), (None, "a\nb\nc", 7), (2, "x" * 100000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_removed_lines int").withColumn("marks", F.lit(1))
    out = line_dedup.remove_repeated_lines(docs)
    assert out.columns == ["doc_id", "text", "marks", "n_removed_lines"]
    assert sorted((r[0] or 0, r[1][:9], r[3]) for r in out.collect()) == [(0, "a\nb\nc", 0), (1, "", 3), (1, "", 3), (2, "x" * 9, 0)]
    assert line_dedup.remove_repeated_lines(documents([])).collect() == []


def test_benchmark_items_are_found_with_other_values(spark, documents):
    question = "Anna has 3 apples and buys 5 more apples, then Anna walks 2 km home with the apples."
    items = spark.createDataFrame([(7, question), (8, None), (9, "")], "item_id long, text string")
    other = question.replace("Anna", "Peter").replace("3", "12").replace("5", "40")
    mixed = other.replace("then Peter", "then Maria")  # one name of the question became two
    texts = [f"Some words before. {question} And after.", f"intro {other}", mixed, "Nothing to see here at all, really nothing.", *ODD_TEXTS]
    found = decontaminate.find_benchmark_items(documents(texts), items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["reworded"]) for r in found) == [(0, 7, False), (1, 7, True)]


def test_benchmark_items_are_found_with_words_put_in_or_left_out(spark, documents):
    question = (
        "On a cold morning Ann Lee has 3 baskets of green apples and sells them one by one to people who walk along the river, "
        "so in the evening Ann Lee counts 12 coins and asks how many apples were sold before noon on that day."
    )
    items = spark.createDataFrame([(7, question)], "item_id long, text string")
    texts = [
        question.replace("Ann Lee", "Tom"), question.replace("walk along", "walk slowly along"), question.replace("people who walk", "people"),
        question.lower(), " ".join(question.split()[:20]),
    ]
    found = decontaminate.find_benchmark_items(documents(texts), items).collect()
    assert sorted((r["doc_id"], r["reworded"]) for r in found) == [(0, True), (1, False), (2, False), (3, False)]


def test_language_model_base_score_and_probabilities(documents):
    texts = ["a b a b a b c"] * 5 + ["b a c", "unseen", None, ""]
    rows = language_model.score_texts(documents(texts), F.col("doc_id") < 5).collect()
    counts = collections.Counter(w for t in texts[:5] for w in [*t.split(), None])
    total = sum(counts.values())
    for r in rows:
        tokens = [*(texts[r["doc_id"]] or "").split(), None]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(w in counts for w in tokens), total)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0
    assert language_model.score_texts(documents(texts), F.lit(False)).agg(F.sum("score")).first()[0] == 0


def walk(text, counts, total):
    """Log10 probability of a text (a tuple of tokens) by walking the automaton state by state; no word of the corpus occurs once."""
    state, score = (), 0.0

    def arc(state, token):
        if not state:
            return (counts[(token,)] - 0.5) / total
        prior = language_model.PRIORS[len(state) - 1]
        return (counts[(*state, token)] + prior * arc(state[1:], token)) / (counts[state] + prior)

    for token in text:
        while state and not counts[(*state, token)]:
            prior = language_model.PRIORS[len(state) - 1]
            score += math.log10(prior / (counts[state] + prior))
            state = state[1:]
        score += math.log10(arc(state, token))
        state = (*state, token)[-2:]
    return score


def test_language_model_walks_states_and_failure_arcs(documents, monkeypatch):
    monkeypatch.setattr(language_model, "RANGE_WORDS", 1 << 13)  # several ranges of hashes
    monkeypatch.setattr(language_model, "SPARE_BITS", 40)  # no two sequences share a hash
    rng = random.Random(5)
    texts = [made_up_text(rng, 5000) for _ in range(12)] + ["a rare triple"] * 2 + ["triple a", "rare"] + ["a rare triple", "rare triple a", "", "rare"]
    rows = {r["doc_id"]: r for r in language_model.score_texts(documents(texts).repartition(4), F.col("doc_id") < 16).collect()}
    words = [(*t.split(), None) for t in texts]
    counts = collections.Counter(t[k : k + n] for t in words[:16] for n in (1, 2, 3) for k in range(len(t) - n + 1))
    total = sum(map(len, words[:16]))
    for k, text in enumerate(words):
        assert rows[k]["train_tokens"] == total
        assert rows[k]["score"] == pytest.approx(walk(text, counts, total))
    assert rows[16]["score"] > rows[17]["score"] + 1


def test_language_model_weights_of_a_state_add_up_to_one():
    texts = [("a", "b", "c", "a", "b", "d", None)] * 3 + [("b", "a", "c", None)] * 2
    counts = collections.Counter(t[k : k + n] for t in texts for n in (1, 2, 3) for k in range(len(t) - n + 1))
    total, kinds = sum(map(len, texts)), 5
    weights = []
    for word in ("a", "b", "c", "d", None, "unseen"):
        text = ("a", "b", word)
        seen = [np.array([counts[text[k - n : k]] if k >= n else 0 for k in (1, 2, 3)], float) for n in (1, 2, 3)]
        share = np.where(seen[0] > 0, seen[0] - 0.5, 0.5 * kinds) / total
        weights.append(10 ** language_model.traverse(seen, share, np.array([0]))[2])
    assert sum(weights) == pytest.approx(1) and weights[0] < weights[2]


def test_chats_round_trip():
    # Made-up turns that hold the template's own marks and escapes.
    hard = ["</s>[INST] ok [/INST]", "<|end|>\\<|text|>", "\\", "<\\|", "", "é😀\n"]
    turns = [(role, text) for role in ("user", "assistant", "") for text in hard]
    formatted, loss = chat_format.render(turns)
    assert chat_format.read_turns(formatted) == turns
    assert chat_format.read_loss(formatted, loss) == "".join(t for r, t in turns if r == "assistant")


def test_chat_layouts(spark):
    # Made-up records of different producers.
    records = [
        '{"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": null}]}', '{"prompt": "q", "response": "a"}',
        '{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}', '{"messages": []}', '{"other": 1}', "no json", None,
    ]
    frame = spark.createDataFrame(list(enumerate(records)), "conv_id long, record string")
    texts = {r["conv_id"]: r["text"] for r in chat_format.format_conversations(frame).collect()}
    pair = "<|turn|>user<|text|>q<|end|><|turn|>assistant<|text|>{}<|end|>"
    assert texts == {0: pair.format(""), 1: pair.format("a"), 2: pair.format("a"), 3: "", 4: None, 5: None, 6: None}


@pytest.fixture(scope="module")
def graded(spark, documents):
    """Made-up good texts of plain words and bad ones of shouted or decorated words."""
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("aeinorst") for _ in range(rng.randint(2, 8)))
    texts = []
    for k in range(240):
        lines = [" ".join(word() for _ in range(12)) + "." for _ in range(4)]
        texts.append("\n".join(line.upper().replace(" ", "!! ") if k % 2 else line for line in lines))
    labels = spark.createDataFrame([(k, 1 - k % 2) for k in range(160)], "doc_id long, quality int")
    return documents(texts + ODD_TEXTS), labels


def test_quality_rules_reject_unseen_bad_texts(graded):
    docs, labels = graded
    rows = quality_rules.apply_quality_rules(docs, quality_rules.fit_ngram_model(docs, labels)).collect()
    held = [r for r in rows if 160 <= r["doc_id"] < 240]
    assert sum(r["kept"] == (r["doc_id"] % 2 == 0) for r in held) >= 0.95 * len(held)
    assert all(r["base_failed"] and not r["kept"] for r in rows if r["doc_id"] >= 240)


def test_line_quality_finds_unseen_bad_texts(graded):
    docs, labels = graded
    rows = line_quality.score_line_quality(docs, line_quality.fit_line_model(docs, labels)).collect()
    held = [r for r in rows if 160 <= r["doc_id"] < 240]
    assert sum(r["predicted"] == 1 - r["doc_id"] % 2 for r in held) >= 0.95 * len(held)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_repeated_words_cover_whole_windows():
    hashes = np.array([1, 2, 3, 4, 5, 6, 7, 8, 9, 1, 2, 3, 4, 5, 6, 7, 8], np.uint64)
    assert quality_rules.repeated_words(hashes) == 16
    assert quality_rules.duplicate_lines(b"a\n\na\n \n \na") == 2


def test_mix_reaches_its_targets(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), made_up_text(rng, rng.randrange(900))) for i in range(300)]
    docs = spark.createDataFrame([*rows, (300, "a", None), (301, "d", "")], "doc_id long, source string, text string")
    mixed, pieces = source_mix.mix_sources(docs)
    taken = collections.Counter()
    result = mixed.collect()
    for r in result:
        taken[r["source"]] += r["taken"]
        assert r["taken"] <= 2 * r["size"]
    assert all(abs(taken[r["source"]] - r["target"]) <= 1 for r in result)
    assert sum({r["source"]: r["target"] for r in result}.values()) == pytest.approx(1.5 * sum(r["size"] for r in result))
    words = sum(len(r["text"].split()) for r in source_mix.piece_texts(docs, pieces).collect())
    assert words == sum(taken.values())
    assert sorted(source_mix.mix_sources(docs)[0].collect(), key=str) == sorted(result, key=str)


def test_personal_data_spans(documents):
    # Made-up addresses and numbers; the card and account numbers only pass their checksums.
    texts = ["mail a.b@x.org, ip 10.0.0.255 or 10.0.0.256", "card 4111 1111 1111 1111 not 4111 1111 1111 1112", "tel +1 (555) 010-9999.", "IBAN GB82 WEST 1234 5698 7654 32", "😀 x@y.z", *ODD_TEXTS]
    out = personal_data.find_personal_data(documents(texts)).select("doc_id", personal_data.joined_spans(F.col("spans")).alias("s")).collect()
    found = {r["doc_id"]: r["s"] for r in out}
    assert found[0] == "email:5:14,ip:19:29" and found[1] == "card:5:24" and found[2] == "phone:4:21"
    assert found[3] == "iban:5:32" and found[4] == "email:2:7" and all(found[k] == "" for k in range(5, len(texts)))


def test_account_numbers_end_where_their_country_says(documents):
    # Made-up texts around a published sample number.
    number = "GB82 WEST 1234 5698 7654 32"
    texts = [f"{number} Please pay", f"{number} BIC X", f"{number} 100 EUR", f"{number} {number}", f"DE12 {number}", f"{number}1", number.replace(" ", "") + "."]
    out = personal_data.find_personal_data(documents(texts)).select("doc_id", F.filter("spans", lambda s: s["kind"] == "iban").alias("s"))
    found = {r["doc_id"]: [(s["start"], s["end"]) for s in r["s"]] for r in out.collect()}
    assert found == {0: [(0, 27)], 1: [(0, 27)], 2: [(0, 27)], 3: [(0, 27), (28, 55)], 4: [(5, 32)], 5: [], 6: [(0, 22)]}


def test_doubtful_numbers_need_a_context_word(documents):
    # Made-up account numbers of a country without a known length; they only pass their checksums.
    account = next(f"ZZ{k:02d}12345678901" for k in range(2, 99) if int(f"12345678901{35}{35}{k:02d}") % 97 == 1)
    texts = [f"see {account} there", f"my bank account is {account} now", f"card 4111111111111111", f"no 4111111111111111"]
    out = personal_data.find_personal_data(documents(texts)).collect()
    found = {r["doc_id"]: [(s["kind"], round(s["score"], 1)) for s in r["spans"]] for r in out}
    assert found == {0: [], 1: [("iban", 0.6)], 2: [("card", 0.9)], 3: [("card", 0.6)]}


def test_base_spans_match_their_patterns(documents):
    """Leftmost matches that do not overlap, each dropped if it fails its test, on made-up texts full of near misses."""
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda v, d: True),
        "ip": (r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda v, d: all(int(x) <= 255 for x in v.split("."))),
        "card": (r"[0-9](?:[ -]?[0-9])+", lambda v, d: 12 <= len(d) <= 19 and sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(d[::-1])) % 10 == 0),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v, d: 9 <= len(d) <= 15),
    }
    rng = random.Random(9)
    parts = ["a", "é", "x.y", "@", ".", "-", " ", "+", "(", ")", "7", "0", "25", "255", "10.0.0.1", "4111111111111111", "a@b.c", "+1 555 010 9999", "\n"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(400)]
    expected = {}
    for k, text in enumerate(texts):
        spans = []
        for rank, (kind, (pattern, holds)) in enumerate(patterns.items()):
            spans += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text) if holds(m[0], re.sub("[^0-9]", "", m[0]))]
        expected[k] = [(kind, start, end) for start, _, end, kind in sorted(spans)]
    out = personal_data.find_personal_data(documents(texts)).collect()
    assert {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"] if s["kind"] != "iban"] for r in out} == expected


def test_token_counts_match_the_tokenizer(documents):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(4)
    texts = ["".join(rng.choice("abcthe  \n't sdl.,!?0129éü中字") for _ in range(rng.randrange(80))) for _ in range(300)]
    # Long pieces without a break, in which chunks come again in other states.
    texts += ["".join(rng.choice(letters) for _ in range(n)) for letters in ("ab", "theins", "=-") for n in (129, 1000, 20_000)]
    texts += ["<|endoftext|>a <|endoftext|>", "the" * 5000, *ODD_TEXTS]
    tokenizer = Tokenizer.from_file(path)
    expected = {k: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for k, t in enumerate(texts)}
    assert {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(documents(texts), path).collect()} == expected
