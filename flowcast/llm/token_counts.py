"""Token counts of whole texts, as a byte-level BPE vocabulary splits them.

The vocabulary is compiled to a deterministic transducer over bytes. A state
stands for everything that earlier bytes of a piece can still do to its split:
the endings that may grow into a longer token, each with the token before it.
A transition is annotated with the tokens that its byte adds (or takes back).
Transitions are compiled when a text first needs them and kept by the worker.

The pattern that cuts a text into pieces always starts a piece in the start
state, so a run of pieces maps the start state to itself and a number. Maps
of neighbouring runs compose by adding, and one running sum over all pieces
of a batch gives every text its count as a difference.

A very long piece is cut into chunks. The map of a chunk leads from the state
before it to the state after it and a number of tokens; it is filled in for the
states that occur, kept for equal chunks, and maps of neighbours compose.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
KEPT_PIECES = 1 << 20
KEPT_STATES = 1 << 18
CHUNK_BYTES = 64
KEPT_CHUNKS = 1 << 16
TEXTS_AT_ONCE = 256


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class PieceTransducer:
    """Counts the tokens of a piece (bytes) by walking compiled transitions."""

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        self.ranks = {pair: k for k, pair in enumerate(merges)}
        self.tokens = {bytes([b]) for b in range(256)} | {a + b for a, b in merges}
        self.openings = {t[:k] for t in self.tokens for k in range(1, len(t))}
        self.reset()

    def reset(self) -> None:
        """Forget all transitions. State 0 is the start: no bytes, no token."""
        self.stable: dict[tuple[bytes, bytes], bool] = {}
        self.chunks: dict[bytes, dict[int, tuple[int, int]]] = {}
        self.numbers = {((b"", None, 0),): 0}
        self.states = [((b"", None, 0),)]
        self.arcs: list[dict[int, tuple[int, int]]] = [{}]

    def split(self, piece: bytes) -> list[bytes]:
        """Tokens of a short byte string, by applying the merges in order of rank."""
        parts = [bytes([b]) for b in piece]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), k) for k, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def holds(self, left: bytes | None, token: bytes) -> bool:
        """Whether ``token`` stays whole right after the token ``left``."""
        key = (left or b"", token)
        if key not in self.stable:
            self.stable[key] = self.split(key[0] + token) == [x for x in key if x]
        return self.stable[key]

    def compile(self, state: int, byte: int) -> tuple[int, int]:
        """Adds the transition of ``state`` over ``byte``.

        A state lists ``(ending, token before it, tokens since then)``. Of the
        endings that the byte completes to a token, exactly one holds after
        the token before it; it is the last token of the longer piece.
        """
        grown = [(ending + bytes([byte]), left, since) for ending, left, since in self.states[state]]
        last, added = next((e, 1 - since) for e, left, since in grown if e in self.tokens and self.holds(left, e))
        key = tuple((e, left, since + added) for e, left, since in grown if e in self.openings) + ((b"", last, 0),)
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
            self.arcs.append({})
        self.arcs[state][byte] = arc = (self.numbers[key], added)
        return arc

    def walk(self, piece: bytes, state: int) -> tuple[int, int]:
        """The state after a piece that is entered in ``state``, and the tokens that it adds."""
        total = 0
        arcs = self.arcs
        for byte in piece:
            state, added = arcs[state].get(byte) or self.compile(state, byte)
            total += added
        return state, total

    def count(self, piece: bytes) -> int:
        if len(self.states) > KEPT_STATES or len(self.chunks) > KEPT_CHUNKS:
            self.reset()
        if len(piece) <= 2 * CHUNK_BYTES:
            return self.walk(piece, 0)[1]
        state = total = 0
        for k in range(0, len(piece), CHUNK_BYTES):
            chunk = piece[k : k + CHUNK_BYTES]
            leads = self.chunks.setdefault(chunk, {})
            if state not in leads:
                leads[state] = self.walk(chunk, state)
            state, added = leads[state]
            total += added
        return total


class PieceCounts(dict):
    """Token counts of the pieces seen so far; missing ones are walked."""

    def __init__(self, transducer: PieceTransducer):
        self.transducer = transducer

    def __missing__(self, piece: str) -> int:
        n = self.transducer.count(piece.encode())
        if len(self) < KEPT_PIECES:
            self[piece] = n
        return n


_COMPILED: dict[int, tuple[PieceCounts, regex.Pattern | None]] = {}


def compiled(vocabulary: str) -> tuple[PieceCounts, regex.Pattern | None]:
    """Piece counts and special-string pattern of a vocabulary file's content, once per worker."""
    if hash(vocabulary) not in _COMPILED:
        content = json.loads(vocabulary)
        letters = byte_letters()
        merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        pairs = [(bytes(letters[c] for c in a), bytes(letters[c] for c in b)) for a, b in merges]
        special = [regex.escape(t["content"]) for t in content["added_tokens"]]
        pattern = regex.compile("|".join(sorted(special, key=len, reverse=True))) if special else None
        _COMPILED[hash(vocabulary)] = PieceCounts(PieceTransducer(pairs)), pattern
    return _COMPILED[hash(vocabulary)]


def count_batch(texts: list[str], counts: PieceCounts, special: regex.Pattern | None) -> np.ndarray:
    """Token count of each text; a special string inside a text is one token."""
    runs: list[int] = [0]
    ends = []
    for text in texts:
        parts = special.split(text) if special and special.search(text) else [text]
        runs.append(len(parts) - 1)
        for part in parts:
            runs.append(sum(map(counts.__getitem__, PIECES.findall(part))))
        ends.append(len(runs) - 1)
    return np.diff(np.cumsum(runs)[ends], prepend=0)


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = 512) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row of ``docs (doc_id, text, ...)``.

    ``vocabulary_path`` names a byte-level BPE file in the JSON format of the
    tokenizers library, readable on the Spark driver; its content (bounded by
    the vocabulary) is sent to the workers. Counts are those of the whole
    text, without added begin or end tokens. A null or empty text has none.
    ``over_limit`` is true above ``limit`` tokens. Repeated rows are counted each.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, special = compiled(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                n = count_batch([t or "" for t in part.column(2).to_pylist()], counts, special)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(n, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
