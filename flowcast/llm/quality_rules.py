"""Keep or reject documents: fixed rules on counts, then a classifier learned from quality labels.

The classifier is a logistic regression on hashed word and character n-grams.
Its score is a mean of n-gram weights over the whole text, so texts of any
length are scored in one pass, and its output is calibrated to a probability
before it meets a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcast.llm.labelled import ascend, calibrate, labelled_sample, sigmoid
from flowcast.llm.words import IS_SPACE, LOWER, Texts, Words, find_words, text_blocks, window_hashes

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
FEATURE_BITS = 17
SAMPLE_PER_CLASS = 1000
LEAST_WORDS = 20
MOST_REPEATED = 30
REPEAT_WINDOW = 8
LEAST_PROBABILITY = 0.3


class NgramModel(NamedTuple):
    """Weights of hashed word n-grams, then of character n-grams; slope and offset of the calibration."""

    weights: np.ndarray
    slope: float
    offset: float


def ngram_features(texts: Texts) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Feature number of every n-gram of a block with the range of each text, for words (1 and 2) and characters (4 bytes)."""
    words = find_words(Texts(0, LOWER[texts.data], texts.offsets), lower=False)
    shift = np.uint64(64 - FEATURE_BITS)
    singles = (words.hashes >> shift).astype(np.int64)
    pairs = (window_hashes(words.hashes, 2) >> shift).astype(np.int64)
    bytes4 = np.zeros(max(len(texts.data) - 3, 0), np.uint32)
    for k in range(4):
        bytes4 = bytes4 * np.uint32(0x01000193) + texts.data[k : k + len(bytes4)]
    chars = (bytes4 * np.uint32(0x9E3779B1) >> np.uint32(32 - FEATURE_BITS)).astype(np.int64) + (1 << FEATURE_BITS)
    first = words.first
    return [
        (singles, first[:-1], first[1:]),
        (pairs, first[:-1], np.maximum(first[1:] - 1, first[:-1])),
        (chars, texts.offsets[:-1], np.maximum(texts.offsets[1:] - 3, texts.offsets[:-1])),
    ]


def ngram_scores(texts: Texts, weights: np.ndarray) -> np.ndarray:
    """For each text the mean weight of its n-grams, added up over the kinds; a text without n-grams has 0."""
    total = np.zeros(len(texts.offsets) - 1)
    for features, lo, hi in ngram_features(texts):
        sums = np.concatenate([[0], np.cumsum(weights[features])])
        hi = np.minimum(hi, len(features))
        lo = np.minimum(lo, hi)
        total += (sums[hi] - sums[lo]) / np.maximum(hi - lo, 1)
    return total


def repeated_words(hashes: np.ndarray) -> int:
    """Words inside windows of ``REPEAT_WINDOW`` words that occur twice or more in the text, the first included."""
    if len(hashes) < REPEAT_WINDOW:
        return 0
    windows = window_hashes(hashes, REPEAT_WINDOW)
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    change = np.zeros(len(hashes) + 1, np.int64)
    at = np.flatnonzero(np.isin(windows, again))
    np.add.at(change, at, 1)
    np.add.at(change, at + REPEAT_WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(change)[:-1]))


def duplicate_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    seen: set[bytes] = set()
    n = 0
    for line in text.split(b"\n"):
        if line in seen:
            n += bool(line.strip(b" \t\v\f\r"))
        else:
            seen.add(line)
    return n


def rule_counts(texts: Texts, words: Words) -> dict[str, np.ndarray]:
    """The counts that the fixed rules look at, for each text of a block."""
    begins = ((texts.data & 0xC0) != 0x80) & ~IS_SPACE[texts.data]
    at = texts.offsets
    sums = [np.concatenate([[0], np.cumsum(x)])[at] for x in (begins, SYMBOLS[texts.data])]
    return {
        "n_words": np.diff(words.first),
        "word_chars": np.diff(sums[0]),
        "n_symbols": np.diff(sums[1]),
        "n_dup_lines": np.array([duplicate_lines(texts.data[a:b].tobytes()) for a, b in zip(at[:-1], at[1:])], np.int64),
        "n_repeat_words": np.array([repeated_words(words.hashes[a:b]) for a, b in zip(words.first[:-1], words.first[1:])], np.int64),
    }


def fit_ngram_model(docs: DataFrame, labels: DataFrame) -> NgramModel:
    """Learns from ``labels (doc_id, quality)``: up to ``SAMPLE_PER_CLASS`` documents of either quality.

    A fourth of the sample is held back for the calibration. Without labels of
    both kinds every text gets the probability 1/2 or that of the only label.
    """
    n_features = 2 << FEATURE_BITS

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch.column(1)):
                kinds = ngram_features(texts)
                for k in range(len(texts.offsets) - 1):
                    parts = [np.unique(f[lo[k] : max(lo[k], min(hi[k], len(f)))], return_counts=True) for f, lo, hi in kinds]
                    at = np.concatenate([p[0] for p in parts]).astype(np.int32)
                    value = np.concatenate([p[1] / max(p[1].sum(), 1) for p in parts]).astype(np.float32)
                    label = batch.column(0)[texts.first_row + k].as_py()
                    yield pa.RecordBatch.from_pydict({"label": pa.array([label], pa.int32()), "at": [at.tobytes()], "value": [value.tobytes()]})

    sample = labelled_sample(docs, labels, "quality", SAMPLE_PER_CLASS).select("label", "text")
    rows = sorted(sample.mapInArrow(describe, "label int, at binary, value binary").collect(), key=lambda r: bytes(r["at"]))
    share = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    y = np.array([r["label"] for r in rows])
    if len(set(y.tolist())) < 2:
        return NgramModel(np.zeros(n_features), 0.0, 20.0 * (2 * y[0] - 1) if len(y) else 0.0)
    at = np.concatenate([np.frombuffer(r["at"], np.int32) for r in rows])
    value = np.concatenate([np.frombuffer(r["value"], np.float32) for r in rows])
    row = np.repeat(np.arange(len(rows)), [len(r["at"]) // 4 for r in rows])
    fit = np.arange(len(rows)) % 4 != 0
    weight = fit * np.where(y == 1, 0.5 / max(y[fit].mean(), 1e-9), 0.5 / max(1 - y[fit].mean(), 1e-9))

    def gradient(w: np.ndarray) -> np.ndarray:
        miss = weight * (y - sigmoid(np.bincount(row, w[at] * value, len(rows))))
        return np.bincount(at, miss[row] * value, n_features) / fit.sum() - 1e-6 * w

    weights = ascend(gradient, np.zeros(n_features), 0.5, 40)
    scores = np.bincount(row, weights[at] * value, len(rows))
    return NgramModel(weights, *calibrate(scores[~fit], y[~fit], share))


def apply_quality_rules(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Counts and verdict for every row of ``docs (doc_id, text, ...)``.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (fewer than
    ``LEAST_WORDS`` words or over ``MOST_REPEATED`` percent repeated),
    ``probability`` of good quality and ``kept``: no failed rule and a
    probability of at least ``LEAST_PROBABILITY``. A null or empty text has no
    words and fails. Repeated rows are judged each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch.column(1)):
                out = rule_counts(texts, find_words(texts, lower=False))
                failed = (out["n_words"] < LEAST_WORDS) | (100 * out["n_repeat_words"] > MOST_REPEATED * out["n_words"])
                probability = sigmoid(shared.value.slope * ngram_scores(texts, shared.value.weights) + shared.value.offset)
                out |= {"base_failed": failed, "probability": probability, "kept": ~failed & (probability >= LEAST_PROBABILITY)}
                ids = batch.column(0).slice(texts.first_row, len(failed))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, out.values())], ["doc_id", *out])

    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {kind}, {counts}, base_failed boolean, probability double, kept boolean")
