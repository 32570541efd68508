"""Word language model with backoff, learned from a corpus and applied to every text.

The model is a weighted automaton. Its states are contexts: no word, one word
or two words that follow each other somewhere in the corpus. An arc reads a
word that follows the context there. A state without an arc for a word takes
its failure arc, which drops the oldest word of the context and weighs what the
arcs leave over, until an arc reads the word. The next state is the longest
context that the words just read make up. A text is scored in one pass from
left to right, in which its state and the sum of its log weights move along.

Every sequence of up to three words that was seen has its arc, so the automaton
grows with the input and is never gathered in one place: blocks of texts send
the hashes of their sequences to ranges of hashes, where the counts of all
blocks are added up, and get back the totals of just what they sent. That is
the part of the automaton which the texts of the block can reach.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcast.llm.words import STEP, find_words, mix, text_blocks
from flowcast.session import cut_lineage

BLOCK_WORDS = 1 << 19
RANGE_WORDS = 1 << 20
END = np.uint64(0x2545F4914F6CDD1D)
# The arcs of a context of one or of two words and its failure arc weigh the same when the context was seen this often.
PRIORS = (1000, 10)
GRAMS = ("words", "pairs", "triples")
# Hashes of sequences have this many bits more than it takes to number all tokens: one in 16,000 meets another.
SPARE_BITS = 14

BLOCKS = "block long, doc_id array<long>, learn array<boolean>, n_tokens array<int>, size long, tokens binary, words binary"
SENT = f"range long, block long, {', '.join(f'{g} binary, {g}_counts binary' for g in GRAMS)}"
TOTALS = f"range long, block long, {', '.join(f'{g} binary' for g in GRAMS)}, total long, kinds long, once long, twice long"


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers as one plane of low bytes, one of the next bytes and so on, which compress well; the first byte counts them."""
    width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8, offset=1).reshape(packed[0], -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, : packed[0]] = planes.T
    return out.view("<u8").reshape(-1)


def pack_sorted(hashes: np.ndarray) -> bytes:
    """Sorted hashes by their differences."""
    return pack(np.diff(hashes, prepend=np.uint64(0)))


def unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed), dtype=np.uint64)


def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs ``(doc_id, learn, text)`` rows into blocks of about ``BLOCK_WORDS`` tokens with a vocabulary each."""
    part, done = TaskContext.get().partitionId(), 0
    ids: list = []
    learn: list = []
    sizes: list[np.ndarray] = []
    hashes: list[np.ndarray] = []

    def block() -> pa.RecordBatch:
        words, tokens, often = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        order = np.argsort(-often, kind="stable")  # frequent words get small numbers
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        row = {
            "block": (part << 32) + done, "doc_id": ids, "learn": learn, "n_tokens": np.concatenate(sizes), "size": len(tokens),
            "tokens": pack(rank[tokens]), "words": words[order].tobytes(),
        }
        types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.int64(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))

    for batch in batches:
        for texts in text_blocks(batch.column(2)):
            words = find_words(texts)
            n = len(texts.offsets) - 1
            ids += batch.column(0).slice(texts.first_row, n).to_pylist()
            learn += batch.column(1).slice(texts.first_row, n).to_pylist()
            sizes.append(np.diff(words.first) + 1)
            hashes.append(np.insert(words.hashes, words.first[1:], END))
            if sum(map(len, hashes)) >= BLOCK_WORDS:
                yield block()
                done += 1
                ids, learn, sizes, hashes = [], [], [], []
    if ids:
        yield block()


class WordRuns(NamedTuple):
    """The distinct sequences of one length in a block, by sorted hash; the places of their last words, and which one ends there."""

    hashes: np.ndarray
    at: np.ndarray
    which: np.ndarray


def find_sequences(words: np.ndarray, tokens: np.ndarray, n_tokens: np.ndarray, bits: int) -> list[WordRuns]:
    """Words, pairs and triples of a block, none across two texts. Words keep all bits of their hashes, the others ``bits``."""
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(n_tokens) - n_tokens, n_tokens)
    order = np.argsort(words)
    number = np.empty_like(order)
    number[order] = np.arange(len(order))
    found = [WordRuns(words[order], np.arange(len(tokens)), number[tokens])]
    single = whole = words[tokens]
    for length in range(2, len(GRAMS) + 1):
        at = np.flatnonzero(place >= length - 1)
        longer = np.zeros_like(whole)
        longer[at] = mix(whole[at - 1] * np.uint64(STEP) + single[at])
        whole = longer
        hashes, which = np.unique(whole[at] >> np.uint64(64 - bits), return_inverse=True)
        found.append(WordRuns(hashes, at, which))
    return found


def send_counts(n_ranges: int, bits: int):
    """For blocks ``(block, learn, n_tokens, tokens, words)``: their sequences with learned counts, by range of hashes; none for empty ranges."""
    bounds = np.array([(k << 64) // n_ranges for k in range(1, n_ranges)], np.uint64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                n_tokens = np.array(row["n_tokens"])
                learn = np.repeat(np.array(row["learn"], bool), n_tokens)
                sent, filled = {}, np.zeros(n_ranges, np.int64)
                for name, found in zip(GRAMS, find_sequences(np.frombuffer(row["words"], np.uint64), unpack(row["tokens"]), n_tokens, bits)):
                    counts = np.bincount(found.which[learn[found.at]], minlength=len(found.hashes))
                    edges = bounds if name == "words" else bounds >> np.uint64(64 - bits)
                    cuts = [0, *np.searchsorted(found.hashes, edges), len(found.hashes)]
                    filled += np.diff(cuts)
                    for column, f, x in ((name, pack_sorted, found.hashes), (f"{name}_counts", pack, counts)):
                        sent[column] = pa.array([f(x[i:j]) for i, j in zip(cuts, cuts[1:])], pa.binary())
                ranges = {"range": pa.array(range(n_ranges), pa.int64()), "block": pa.array([row["block"]] * n_ranges, pa.int64())}
                yield pa.RecordBatch.from_pydict(ranges | sent).filter(pa.array(filled > 0))

    return send


def add_counts(sent: pa.Table) -> pa.Table:
    """Adds up one range of hashes over all blocks; each block gets the totals in the order of its hashes."""
    out = {c: sent[c] for c in ("range", "block")}
    for name in GRAMS:
        hashes = [unpack_sorted(x.as_py()) for x in sent[name]]
        found, which = np.unique(np.concatenate(hashes), return_inverse=True)
        n = np.bincount(which, np.concatenate([unpack(x.as_py()) for x in sent[f"{name}_counts"]]), len(found)).astype(np.int64)
        out[name] = pa.array([pack(x) for x in np.split(n[which], np.cumsum([len(h) for h in hashes])[:-1])], pa.binary())
        if name == "words":
            facts = {"total": n.sum(), "kinds": (n > 0).sum(), "once": (n == 1).sum(), "twice": (n == 2).sum()}
    return pa.table(out | {k: pa.array([int(v)] + [0] * (len(sent) - 1), pa.int64()) for k, v in facts.items()})


def traverse(seen: list[np.ndarray], share: np.ndarray, first: np.ndarray, priors: Sequence[float] = PRIORS) -> np.ndarray:
    """Log10 weight of the path that reads each token of a block from the state which the tokens before it lead to.

    ``seen[k]`` counts how often the ``k + 1`` tokens up to each place occur in
    the learned texts, ``share`` is the weight of the empty context's arcs, and
    ``first`` has the places where texts begin, in the empty context. As
    contexts are short, the state at a place follows from the last two tokens,
    and all places can be read at once: each tries the arc of its state, and
    those without one take the failure arc and try again.
    """
    arc = [share]
    context = [np.concatenate([[0], n[:-1]]) for n in seen[:-1]]
    for before in context:
        before[first] = 0
    for prior, n, before in zip(priors, seen[1:], context):
        arc.append((n + prior * arc[-1]) / (before + prior))
    weight = np.zeros(len(share))
    reading = np.arange(len(share))
    for k in range(len(priors), 0, -1):
        found = seen[k][reading] > 0
        weight[reading[found]] += np.log10(arc[k][reading[found]])
        reading = reading[~found]
        weight[reading] += np.log10(priors[k - 1] / (context[k - 1][reading] + priors[k - 1]))
    weight[reading] += np.log10(share[reading])
    return weight


def score_texts(docs: DataFrame, learn: Column, priors: Sequence[float] = PRIORS) -> DataFrame:
    """Scores all ``docs (doc_id, text, ...)`` with a model of the rows where ``learn`` is true.

    Returns per row ``doc_id``, ``learned``, ``n_tokens``, ``n_known``
    (tokens that occur in the learned texts), ``train_tokens``, ``base_score``
    (log10 with add-one word counts and no context) and ``score`` (the
    automaton's log10 probability of the text).

    Words are lower-cased; every text ends with one end token. A null or empty
    text is the end token alone. ``learn`` that is null counts as false.
    Repeated rows are learned and scored each. Without a learned text all
    scores are 0. Every learned sequence of up to three words counts, however
    rare and whatever the size of the corpus.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(learn, F.lit(False)), "text")
    blocks = cut_lineage(rows.mapInArrow(encode_blocks, BLOCKS))
    size = blocks.agg(F.sum("size")).first()[0] or 1
    bits = min(64, size.bit_length() + SPARE_BITS)
    sent = blocks.select("block", "learn", "n_tokens", "tokens", "words").mapInArrow(send_counts(math.ceil(size / RANGE_WORDS), bits), SENT)
    totals = cut_lineage(sent.groupBy("range").applyInArrow(add_counts, TOTALS))
    total, kinds, once, twice = (x or 0 for x in totals.agg(*(F.sum(c) for c in ("total", "kinds", "once", "twice"))).first())
    discount = once / (once + 2 * twice) if once and twice else 0.5

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {c: batch.column(c)[k] for c in batch.schema.names}
                n_tokens, tokens = row["n_tokens"].values.to_numpy(), unpack(row["tokens"].as_py())
                words = np.frombuffer(row["words"].as_py(), np.uint64)
                known = sorted(row["known"].as_py(), key=lambda x: x["range"])
                seen = []
                for name, found in zip(GRAMS, find_sequences(words, tokens, n_tokens, bits)):
                    seen.append(np.zeros(len(tokens)))
                    seen[-1][found.at] = np.concatenate([unpack(x[name]) for x in known])[found.which]
                n = seen[0]
                base = np.log10((n + 1) / (total + kinds + 1))
                share = np.where(n > 0, n - discount, discount * kinds) / total if total else np.ones(len(n))
                first = np.cumsum(n_tokens) - n_tokens
                yield pa.RecordBatch.from_pydict({
                    "doc_id": row["doc_id"].values, "learned": row["learn"].values,
                    "n_tokens": pa.array(n_tokens, pa.int64()),
                    "n_known": pa.array(np.add.reduceat(n > 0, first, dtype=np.int64)),
                    "train_tokens": pa.array([total] * len(first), pa.int64()),
                    "base_score": pa.array(np.add.reduceat(base, first)),
                    "score": pa.array(np.add.reduceat(traverse(seen, share, first, priors), first)),
                })

    known = totals.groupBy("block").agg(F.collect_list(F.struct("range", *GRAMS)).alias("known"))
    texts = blocks.select("block", "doc_id", "learn", "n_tokens", "tokens", "words")
    result = "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return texts.join(known, "block").mapInArrow(score, result)
