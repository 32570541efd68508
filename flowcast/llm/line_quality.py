"""Document quality from a chain of line labels.

A linear-chain conditional random field labels every line good or bad from
features of the line and its neighbours. The probabilities of the lines,
weighted by their length, add up to the quality of the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcast.llm.labelled import ascend, calibrate, labelled_sample, sigmoid
from flowcast.llm.words import Texts, find_words, text_blocks

SAMPLE_PER_CLASS = 1000
THRESHOLD = 0.3
_CODES = np.arange(256)
CHARACTER_KINDS = [
    (_CODES >= 65) & (_CODES <= 90),
    np.isin(_CODES, list(b"#*$%&<>")),
    np.isin(_CODES, list(b"|")),
    np.isin(_CODES, list(b"!?")),
    (_CODES >= 48) & (_CODES <= 57),
    np.isin(_CODES, list(b".,;:")),
    (_CODES & 0xC0) != 0x80,
]


class Lines(NamedTuple):
    """Features and length of all lines with a word; the lines of text ``i`` are ``first[i]:first[i + 1]``."""

    features: np.ndarray
    length: np.ndarray
    first: np.ndarray


class LineModel(NamedTuple):
    """Feature weights, gain of two bad and of two good lines in a row, slope and offset of the calibration."""

    weights: np.ndarray
    bad_pair: float
    good_pair: float
    slope: float
    offset: float


def describe_lines(texts: Texts) -> Lines:
    """Shares of character kinds, word length and repetition of each line, with those of the lines before and after."""
    words = find_words(texts)
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.unique(np.concatenate([texts.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(texts.data)]
    line_of_word = np.searchsorted(starts, words.starts, "right") - 1
    n_words = np.bincount(line_of_word, minlength=len(starts))
    used = n_words > 0
    edges = np.append(starts, len(texts.data))
    counts = [np.diff(np.concatenate([[0], np.cumsum(kind[texts.data])])[edges])[used] for kind in CHARACTER_KINDS]
    chars, n_words = np.maximum(counts[-1], 1), n_words[used]
    same = np.zeros(len(words.hashes), bool)
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (line_of_word[1:] == line_of_word[:-1])
    again = np.bincount(line_of_word, same, len(starts))[used]
    own = np.column_stack([*(np.minimum(10 * c / chars, 3) for c in counts[:-1]), np.minimum(chars / n_words / 10, 3), 3 * again / n_words, np.log1p(n_words) / 5])
    first = np.searchsorted(starts[used], texts.offsets)
    first[-1] = len(own)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    opens = np.zeros(len(own) + 1, bool)
    opens[first] = True
    before[opens[:-1]] = 0
    after[opens[1:]] = 0
    return Lines(np.column_stack([np.ones(len(own)), opens[:-1], opens[1:], own, before, after]), chars.astype(float), first)


def pass_on(odds: np.ndarray, bad_pair: float, good_pair: float) -> np.ndarray:
    """Log odds that a line with log odds ``odds`` lends to its neighbour."""
    return np.logaddexp(odds + good_pair, 0) - np.logaddexp(odds, bad_pair)


def messages(own: np.ndarray, first: np.ndarray, bad_pair: float, good_pair: float) -> tuple[np.ndarray, np.ndarray]:
    """What each line hears from the lines before it and from those after it, all texts side by side."""
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    lo, hi, size = first[:-1][order], first[1:][order] - 1, size[order]
    forward, backward = np.zeros_like(own), np.zeros_like(own)
    active = len(size)
    for k in range(1, int(size.max(initial=0))):
        while size[active - 1] <= k:
            active -= 1
        at, back = lo[:active] + k, hi[:active] - k
        forward[at] = pass_on(forward[at - 1] + own[at - 1], bad_pair, good_pair)
        backward[back] = pass_on(backward[back + 1] + own[back + 1], bad_pair, good_pair)
    return forward, backward


def document_quality(lines: Lines, weights: np.ndarray, bad_pair: float, good_pair: float) -> np.ndarray:
    """Length-weighted mean probability of the good label; 1/2 for a text without lines."""
    own = lines.features @ weights
    forward, backward = messages(own, lines.first, bad_pair, good_pair)
    good = np.concatenate([[0], np.cumsum(sigmoid(own + forward + backward) * lines.length)])
    length = np.concatenate([[0], np.cumsum(lines.length)])
    total = length[lines.first[1:]] - length[lines.first[:-1]]
    return np.where(total > 0, (good[lines.first[1:]] - good[lines.first[:-1]]) / np.maximum(total, 1), 0.5)


def fit_chain(lines: Lines, label: np.ndarray, steps: int = 60) -> np.ndarray:
    """Maximum-likelihood weights and pair gains for lines labelled 0 or 1; both labels weigh the same."""
    inner = np.ones(len(label), bool)
    inner[lines.first[1:][lines.first[1:] > 0] - 1] = False
    left = np.flatnonzero(inner)
    y, scale = label, np.where(label == 1, 0.5 / max(label.mean(), 1e-9), 0.5 / max(1 - label.mean(), 1e-9)) / len(label)

    def gradient(w: np.ndarray) -> np.ndarray:
        own = lines.features @ w[:-2]
        forward, backward = messages(own, lines.first, w[-2], w[-1])
        miss = scale * (y - sigmoid(own + forward + backward))
        a, b = (forward + own)[left], (backward + own)[left + 1]
        whole = np.logaddexp(np.logaddexp(a + b + w[-1], w[-2]), np.logaddexp(a, b))
        both = y[left] + y[left + 1]
        pairs = [(both == 0) - np.exp(w[-2] - whole), (both == 2) - np.exp(a + b + w[-1] - whole)]
        return np.concatenate([miss @ lines.features, [(scale[left] * p).sum() for p in pairs]]) - 1e-4 * w

    return ascend(gradient, np.zeros(lines.features.shape[1] + 2), 0.1, steps)


def fit_line_model(docs: DataFrame, labels: DataFrame) -> LineModel:
    """Learns from ``labels (doc_id, quality)``: up to ``SAMPLE_PER_CLASS`` documents of either quality.

    Lines start with the label of their document. A bad document often has
    good lines too, so those that a first fit finds good are relabelled and
    the chain is fitted again. Without labels of both kinds every text gets 1/2.
    """
    rows = labelled_sample(docs, labels, "quality", SAMPLE_PER_CLASS).select("doc_id", "label", "text").toArrow().sort_by("doc_id")
    y = rows["label"].to_numpy()
    if len(set(y.tolist())) < 2:
        return LineModel(np.zeros(describe_lines(Texts(0, np.frombuffer(b"a", np.uint8), np.array([0, 1]))).features.shape[1]), 0.0, 0.0, 0.0, 0.0)
    parts = [describe_lines(texts) for texts in text_blocks(rows["text"].combine_chunks())]
    starts = np.cumsum([0, *(len(p.length) for p in parts)])
    first = np.concatenate([[0], *(p.first[1:] + s for p, s in zip(parts, starts))])
    lines = Lines(np.concatenate([p.features for p in parts]), np.concatenate([p.length for p in parts]), first)
    label = np.repeat(y, np.diff(first)).astype(float)
    fitted = fit_chain(lines, label)
    own = lines.features @ fitted[:-2]
    good = own + sum(messages(own, first, *fitted[-2:])) > 0
    fitted = fit_chain(lines, np.maximum(label, good))
    share = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    quality = document_quality(lines, fitted[:-2], *fitted[-2:])
    return LineModel(fitted[:-2], *fitted[-2:], *calibrate(quality, y, share))


def score_line_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row of ``docs (doc_id, text, ...)``.

    ``score`` runs from 0 to 1, higher for better texts; ``predicted`` is 1
    from ``THRESHOLD`` on. A null, empty or blank text has no lines to judge
    and gets the score of a quality of 1/2. Repeated rows are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch.column(1)):
                m = shared.value
                quality = document_quality(describe_lines(texts), m.weights, m.bad_pair, m.good_pair)
                out = sigmoid(m.slope * quality + m.offset)
                ids = batch.column(0).slice(texts.first_row, len(out))
                yield pa.RecordBatch.from_arrays([ids, pa.array(out), pa.array((out >= THRESHOLD).astype(np.int32))], ["doc_id", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, predicted int")
