"""Stretches of words that repeat with a fixed period, and texts without the repeats.

A run is a stretch of words that equals itself shifted by its period and that
no neighbouring word extends. Every run of ``LEAST_PERIODS`` periods or more
holds a point of a grid whose steps grow with the period, so the grids of all
periods together have about n log n points for n words. How far a point and
the one a period later agree, forwards and backwards, tells the run around it.

That length comes from sorted suffixes, but only of the positions whose
remainder lies in a difference cover: any two positions reach such positions
together within a few words, which are compared one by one; from there on the
length is the smallest value in a range of the sorted suffixes' neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowcast.llm.words import Texts, find_words, text_blocks, window_hashes

LEAST_PERIODS = 4
LEAST_WORDS = 6
GRID_POINTS = 1 << 20

# Every difference of two remainders of COVER_STEP is a difference of two members of COVER.
COVER_STEP = 13
COVER = np.array([0, 1, 3, 9])
_PLACE = np.full(COVER_STEP, -1)
_PLACE[COVER] = np.arange(len(COVER))
# For two remainders, the fewest words after which both positions are covered.
_TO_COVER = np.array([
    [next(d for d in range(COVER_STEP) if _PLACE[(a + d) % COVER_STEP] >= 0 and _PLACE[(b + d) % COVER_STEP] >= 0) for b in range(COVER_STEP)]
    for a in range(COVER_STEP)
])


class CommonLengths:
    """How many words agree from two positions on, for positions of one array of word hashes.

    ``longest`` is the greatest length that matters; longer ones may come out shorter, but not below it.
    """

    def __init__(self, words: np.ndarray, longest: int):
        self.n = len(words)
        self.words = np.concatenate([words, np.zeros(2 * COVER_STEP, np.uint64)])
        blocks = -(-self.n // COVER_STEP)
        self.samples = blocks * len(COVER)
        at = (np.arange(blocks)[:, None] * COVER_STEP + COVER).ravel()
        windows = np.concatenate([window_hashes(self.words, COVER_STEP), np.zeros(COVER_STEP, np.uint64)])
        # names[k] numbers the stretches of 2**k blocks after each sample, in order; past the end stands -1.
        names = [self._named(windows[at])]
        while (COVER_STEP << (len(names) - 1)) < longest and names[-1].max() < self.samples - 1:
            last = names[-1]
            names.append(self._named(last[:-1] * (self.samples + 1) + self._ahead(last, np.arange(self.samples), len(names) - 1) + 1))
        order = np.argsort(names[-1][:-1], kind="stable")
        self.rank = np.empty(self.samples, np.int64)
        self.rank[order] = np.arange(self.samples)
        a, b = order[:-1], order[1:]
        shared = np.zeros(len(a), np.int32)
        for k in range(len(names) - 1, -1, -1):
            same = names[k][a] == names[k][b]
            shared += same.astype(np.int32) << k
            step = same * (len(COVER) << k)
            a, b = np.minimum(a + step, self.samples), np.minimum(b + step, self.samples)
        # least[k][i] is the smallest value of shared[i : i + 2**k].
        self.least = [shared]
        while (2 << (len(self.least) - 1)) <= len(shared):
            last, half = self.least[-1], 1 << (len(self.least) - 1)
            self.least.append(np.minimum(last[:-half], last[half:]))

    @staticmethod
    def _named(values: np.ndarray) -> np.ndarray:
        return np.append(np.unique(values, return_inverse=True)[1], -1)

    def _ahead(self, names: np.ndarray, samples: np.ndarray, k: int) -> np.ndarray:
        return names[np.minimum(samples + (len(COVER) << k), self.samples)]

    def _compare(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Words that agree from ``i`` and ``j`` on, up to ``most``, one by one."""
        length = np.zeros(len(i), np.int64)
        open_ = np.flatnonzero(most > 0)
        while len(open_):
            at = length[open_]
            open_ = open_[self.words[i[open_] + at] == self.words[j[open_] + at]]
            length[open_] += 1
            open_ = open_[length[open_] < most[open_]]
        return length

    def __call__(self, i: np.ndarray, j: np.ndarray, room: np.ndarray) -> np.ndarray:
        """Common length from ``i`` and ``j != i`` on, at most ``room``, which ends both inside the array."""
        to_cover = np.minimum(_TO_COVER[i % COVER_STEP, j % COVER_STEP], room)
        length = self._compare(i, j, to_cover)
        far = np.flatnonzero((length == to_cover) & (length < room))
        a, b = i[far] + length[far], j[far] + length[far]
        sample = lambda at: self.rank[at // COVER_STEP * len(COVER) + _PLACE[at % COVER_STEP]]
        ends = np.sort([sample(a), sample(b)], axis=0)
        k = np.frexp(np.diff(ends, axis=0)[0])[1] - 1
        blocks = np.zeros(len(far), np.int64)
        for level in np.unique(k):
            at = np.flatnonzero(k == level)
            row = self.least[level]
            blocks[at] = np.minimum(row[ends[0, at]], row[ends[1, at] - (1 << level)])
        sure = np.minimum(blocks * COVER_STEP, room[far] - length[far])
        rest = np.minimum(room[far] - length[far] - sure, COVER_STEP)
        length[far] += sure + self._compare(a + sure, b + sure, rest)
        return length


def grid_points(first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, period and position of the grid points of texts with the words ``first[t] : first[t + 1]``, in parts."""
    size = np.diff(first)
    periods = size // LEAST_PERIODS
    text = np.repeat(np.arange(len(size)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    step = (LEAST_PERIODS - 1) * period
    points = -(-(size[text] - period) // step)
    total = np.cumsum(points)
    lo = 0
    while lo < len(text):
        hi = max(lo + 1, int(np.searchsorted(total, total[lo] + GRID_POINTS)))
        n = points[lo:hi]
        row = np.repeat(np.arange(lo, hi), n)
        turn = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        yield text[row], period[row], first[text[row]] + turn * step[row]
        lo = hi


def runs_of_block(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows ``text, start, period, length`` of all runs of a block, in that order; starts count from 0 in each text."""
    found = [np.zeros((0, 4), np.int64)]
    lengths: tuple[CommonLengths, CommonLengths] | None = None
    for text, period, at in grid_points(first):
        hit = np.flatnonzero(words[at] == words[at + period])
        if not len(hit):
            continue
        if lengths is None:
            longest = int(np.diff(first).max())
            lengths = CommonLengths(words, longest), CommonLengths(words[::-1], longest)
        text, period, at = text[hit], period[hit], at[hit]
        after = lengths[0](at, at + period, first[text + 1] - at - period)
        # Backwards, the word before position x is word n - x of the reversed array.
        before = lengths[1](len(words) - at, len(words) - at - period, at - first[text])
        long = after + before >= (LEAST_PERIODS - 1) * period
        run = np.stack([text, at - before - first[text], period, after + before + period], axis=1)
        found.append(run[long & (run[:, 3] >= LEAST_WORDS)])
    runs = np.unique(np.concatenate(found), axis=0)
    # A multiple of the smallest period gives the same stretch again.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 3], runs[:, 1], runs[:, 0]))]
    again = np.zeros(len(runs), bool)
    again[1:] = (runs[1:, [0, 1, 3]] == runs[:-1, [0, 1, 3]]).all(axis=1)
    runs = runs[~again]
    return runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]


def without_repeats(text: bytes, runs: np.ndarray) -> bytes:
    """The words of a text, one space apart, without those that lie in a run after its first period."""
    words = text.split()
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 1] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1] + runs[:, 3], -1)
    return b" ".join(compress(words, np.cumsum(change[:-1]) == 0))


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, runs, collapsed)`` for every row of ``docs (doc_id, text, ...)``.

    ``runs`` lists ``start``, ``length`` and smallest ``period``, in words, of
    every run of at least ``LEAST_PERIODS`` periods and ``LEAST_WORDS`` words,
    by start, then period. ``collapsed`` is the text with only the first
    period of each run, its words one space apart. Words are compared as they
    are written. A null or blank text has no runs and an empty ``collapsed``;
    repeated rows are searched each, other columns are ignored.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search_block(texts: Texts, ids: pa.Array) -> pa.RecordBatch:
        words = find_words(texts, lower=False)
        runs = runs_of_block(words.hashes, words.first)
        ends = np.searchsorted(runs[:, 0], np.arange(len(texts.offsets)))
        parts = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 3, 2)], ["start", "length", "period"])
        collapsed = [
            without_repeats(texts.data[a:b].tobytes(), runs[lo:hi])
            for a, b, lo, hi in zip(texts.offsets[:-1], texts.offsets[1:], ends[:-1], ends[1:])
        ]
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), parts).cast(kind)
        return pa.RecordBatch.from_arrays([ids, lists, pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch.column(1)):
                yield search_block(texts, batch.column(0).slice(texts.first_row, len(texts.offsets) - 1))

    id_kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {id_kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    )
