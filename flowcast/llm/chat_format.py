"""Conversations of any known layout as training text with a loss mask.

Records arrive as JSON in the layouts of different producers. The names of all
nested fields, hashed, are the fingerprint of a record's layout and select a
declarative mapping to turns of a role and a text. A template marks the turns;
control strings inside texts are escaped, so the turns can be read back.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Layout(NamedTuple):
    """Turns in the list ``turns`` with ``role`` and ``text`` fields, or one field for each turn in ``fields``."""

    turns: str = ""
    role: str = ""
    text: str = ""
    role_names: tuple[tuple[str, str], ...] = ()
    fields: tuple[tuple[str, str], ...] = ()


LAYOUTS = [
    Layout(turns="messages", role="role", text="content"),
    Layout(turns="conversations", role="from", text="value", role_names=(("human", "user"), ("gpt", "assistant"))),
    Layout(fields=(("prompt", "user"), ("response", "assistant"))),
    Layout(fields=(("instruction", "user"), ("output", "assistant"))),
    Layout(fields=(("system", "system"), ("instruction", "user"), ("output", "assistant"))),
]

OPEN, MIDDLE, CLOSE = "<|turn|>", "<|text|>", "<|end|>"
# Strings that this template or common tokenizers treat as control marks.
CONTROL = re.compile(r"<\||<s>|</s>|\[INST\]|\[/INST\]|<<SYS>>|<</SYS>>")


def field_paths(value: object, path: str = "") -> set[str]:
    """Names of all nested fields; the items of a list share the path ``[]``."""
    if isinstance(value, dict):
        return {p for k, v in value.items() for p in {f"{path}.{k}"} | field_paths(v, f"{path}.{k}")}
    if isinstance(value, list):
        return {p for v in value for p in field_paths(v, f"{path}[]")}
    return set()


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def layout_paths(layout: Layout) -> set[str]:
    if layout.turns:
        return {f".{layout.turns}", f".{layout.turns}[].{layout.role}", f".{layout.turns}[].{layout.text}"}
    return {f".{name}" for name, _ in layout.fields}


BY_FINGERPRINT = {fingerprint(layout_paths(x)): x for x in LAYOUTS}
BY_FINGERPRINT |= {fingerprint({f".{x.turns}"}): x for x in LAYOUTS if x.turns}  # no turns


def canonical_turns(record: object) -> list[tuple[str, str]] | None:
    """``(role, text)`` of each turn, or None for an unknown layout. Null roles and texts are empty."""
    layout = BY_FINGERPRINT.get(fingerprint(field_paths(record)))
    if layout is None:
        return None
    if layout.fields:
        return [(role, str(record[name] or "")) for name, role in layout.fields]
    names = dict(layout.role_names)
    roles = [str(t[layout.role] or "") for t in record[layout.turns] or []]
    return [(names.get(r, r), str(t[layout.text] or "")) for r, t in zip(roles, record[layout.turns] or [])]


def escape(text: str) -> str:
    """Doubles backslashes and breaks every control string with one after its first character."""
    return CONTROL.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The training text, and the character ranges of the assistant's texts, on which the loss is taken."""
    parts, loss, at = [], [], 0
    for role, text in turns:
        opening, body = f"{OPEN}{escape(role)}{MIDDLE}", escape(text)
        start = at + len(opening)
        at = start + len(body) + len(CLOSE)
        parts += [opening, body, CLOSE]
        if role == "assistant":
            loss.append((start, start + len(body)))
    return "".join(parts), loss


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a rendered text."""
    turns = formatted.split(OPEN)[1:]
    return [tuple(map(unescape, turn.removesuffix(CLOSE).split(MIDDLE))) for turn in turns]


def read_loss(formatted: str, loss: list[tuple[int, int]]) -> str:
    """All text under the loss mask."""
    return "".join(unescape(formatted[a:b]) for a, b in loss)


def format_conversations(records: DataFrame) -> DataFrame:
    """``(conv_id, text, loss)`` for every row of ``records (conv_id, record, ...)`` with JSON text as ``record``.

    ``loss`` lists the ``start`` and ``end`` characters of the assistant's
    texts. A record that is null, not JSON or of an unknown layout gets a null
    text and loss; a record without turns an empty text. Repeated rows are
    formatted each, other columns are ignored.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, masks = [], []
            for record in batch.column(1).to_pylist():
                try:
                    turns = canonical_turns(json.loads(record or "null"))
                except json.JSONDecodeError:
                    turns = None
                text, loss = render(turns) if turns is not None else (None, None)
                texts.append(text)
                masks.append(loss and [{"start": a, "end": b} for a, b in loss] if loss is not None else None)
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(masks, kind)], ["conv_id", "text", "loss"])

    kind = records.schema["conv_id"].dataType.simpleString()
    return records.select("conv_id", "record").mapInArrow(convert, f"conv_id {kind}, text string, loss array<struct<start:long,end:long>>")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and checksums of the turns and of the text under the loss mask, read back from the training text."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                turns = read_turns(row["text"] or "")
                loss = read_loss(row["text"] or "", [(x["start"], x["end"]) for x in row["loss"] or []])
                rows.append({
                    "conv_id": row["conv_id"], "n_turns": len(turns),
                    "turns_sha256": hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                    "loss_chars": len(loss), "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(), "formatted_chars": len(row["text"] or ""),
                })
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("conv_id", batch.schema.field("conv_id").type), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
            ]))

    kind = formatted.schema["conv_id"].dataType.simpleString()
    columns = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.select("conv_id", "text", "loss").mapInArrow(digest, f"conv_id {kind}, {columns}")


def records_from_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, record)``: one JSON record for each conversation of a table of turns ``(conv_id, turn, role, text)``.

    Turns are in order of ``turn``, then role and text; repeated rows are turns of their own.
    """
    filled = turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content")).alias("t"))
    ordered = filled.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    messages = F.transform("t", lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content")))
    return ordered.select("conv_id", F.to_json(F.struct(messages.alias("messages"))).alias("record"))
