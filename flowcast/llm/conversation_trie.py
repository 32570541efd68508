"""The prefix tree of conversations: which openings they share, and what sharing them saves.

Depths are cut in halves again and again. Naming works from the smallest
halves up: a prefix is named by the name of its part above a cut and the name
of the part below, so all halves of one size are named at the same time. Totals
of subtrees work alike: each node below a cut first sums up the lower half and
then grafts that sum onto its ancestors in the upper half. A node stands right
below exactly one cut, the largest whose size divides its depth, so it grafts
once, and a tree of depth d takes log2(d) rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcast.session import cut_lineage

IDS_PER_PIECE = 4096


class Trie(NamedTuple):
    """``nodes``, one row for each distinct prefix, and ``ends``: the ``node`` at which each ``conv_id`` ends."""

    nodes: DataFrame
    ends: DataFrame


def name_of(*parts: Column) -> Column:
    """A 16-byte name of binary values."""
    return F.unhex(F.substring(F.sha2(F.concat(*parts), 256), 1, 32))


def root_name() -> Column:
    return name_of(F.lit(b""))


def cut_level(depth: Column) -> Column:
    """How often a depth can be halved: the size of the cut right above it, as a power of two. The root has none: -1."""
    return F.when(depth == 0, -1).otherwise(F.bit_count(depth.bitwiseAND(-depth) - 1))


def named_prefixes(turns: DataFrame, conversations: DataFrame | None) -> tuple[DataFrame, int]:
    """``(conv_id, names, chars)``: names of the prefixes of 0, 1, 2 ... turns and the length of each last text; the greatest depth."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    name = name_of(F.encode(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), "utf-8"))
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", F.struct("turn", name.alias("name"), F.length(text).alias("chars")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id IS NOT NULL").select("conv_id", F.lit(None).cast(rows.schema["t"].dataType).alias("t")))
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    paths = cut_lineage(ordered.select("conv_id", F.col("t.name").alias("names"), F.col("t.chars").alias("chars")))
    depth = paths.agg(F.max(F.size("names"))).first()[0] or 0
    for k in range((depth - 1).bit_length() if depth else 0):
        above = lambda i, k=k: F.get("names", F.shiftleft(F.shiftright(i, k), k) - 1)
        below = lambda i, k=k: i.bitwiseAND(1 << k) != 0
        paths = paths.withColumn("names", F.transform("names", lambda x, i: F.when(below(i), name_of(above(i), x)).otherwise(x)))
    return paths.withColumns({"names": F.concat(F.array(root_name()), "names"), "chars": F.concat(F.array(F.lit(0)), "chars")}), depth


def subtree_totals(nodes: DataFrame, depth: int) -> DataFrame:
    """``(node, n_leaves, saved_chars)``: sums over the subtree of each node, from ``leaf``, ``saved`` and the names ``up`` of the upper half."""
    own = nodes.select("node", F.col("leaf").alias("n_leaves"), F.col("saved").alias("saved_chars"))
    add = lambda rows, *keys: rows.groupBy("node", *keys).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_chars").alias("saved_chars"))
    received: list[DataFrame] = []
    for k in range(depth.bit_length()):
        roots = nodes.where(F.col("level") == k)
        if received:
            so_far = add(reduce(DataFrame.unionByName, received).where(F.col("level") == k)).withColumnsRenamed({"n_leaves": "l", "saved_chars": "s"})
            roots = roots.join(so_far, "node", "left").withColumns(
                {"leaf": F.col("leaf") + F.coalesce("l", F.lit(0)), "saved": F.col("saved") + F.coalesce("s", F.lit(0))}
            )
        sent = roots.select("depth", F.posexplode("up").alias("place", "node"), F.col("leaf").alias("n_leaves"), F.col("saved").alias("saved_chars"))
        received.append(cut_lineage(add(sent.withColumn("level", cut_level(F.col("depth") - (1 << k) + F.col("place"))), "level")))
    return add(reduce(DataFrame.unionByName, [r.drop("level") for r in received], own))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The prefix tree of ``turns (conv_id, turn, role, text, ...)``, one row for each turn of a conversation.

    A node is a distinct sequence of first turns; the root has none. Its
    columns: ``node`` (a name), ``conv_id`` (the smallest that starts with
    it), ``depth``, ``parent_conv_id`` (the parent's ``conv_id``),
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in its
    subtree) and ``saved_chars``: what storing the subtree's texts once saves.

    ``conversations (conv_id, ...)`` names conversations that may have no
    turns; they end at the root. Turns are in order of ``turn``, null first;
    those that share a number are in a fixed order of their content, and
    repeated rows are turns of their own. Null roles and texts are empty.
    Rows with a null ``conv_id`` are left out. Without conversations there are
    no nodes. One conversation is held in memory at a time, by names of 16
    bytes for each turn.
    """
    paths, depth = named_prefixes(turns, conversations)
    paths = cut_lineage(paths)
    prefixes = paths.select("conv_id", F.posexplode("names").alias("depth", "node"))
    nodes = prefixes.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.count("*").alias("n_convs"))
    half = F.when(F.col("depth") == 0, 0).otherwise(F.col("depth").bitwiseAND(-F.col("depth")))
    nodes = cut_lineage(nodes.join(paths, "conv_id").select(
        "node", "conv_id", "depth", "n_convs", cut_level(F.col("depth")).alias("level"),
        F.get("names", F.col("depth") - 1).alias("parent"),
        F.slice("names", F.col("depth") - half + 1, half).alias("up"),
        ((F.col("n_convs") - 1) * F.get("chars", "depth")).alias("saved"),
    ))
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumns(
        {"n_children": F.coalesce("n_children", F.lit(0).cast("long")), "leaf": F.col("n_children").isNull().cast("long")}
    )
    nodes = cut_lineage(nodes)
    # A parent may have very many children: nothing but this join needs them together, so Spark can split them.
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    kept = cut_lineage(nodes.select("node", "conv_id", "depth", "parent", "n_convs", "n_children").join(parents, "parent", "left"))
    whole = kept.drop("parent").join(subtree_totals(nodes, depth), "node")
    return Trie(whole, paths.select("conv_id", F.element_at("names", -1).alias("node")))


def end_digests(ends: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: SHA-256 of the comma-joined ids, in ascending order, of the conversations that end at each node.

    Ids are joined in pieces of at most ``IDS_PER_PIECE``, and each node's pieces pass through
    its task in order, so no list of all its conversations exists anywhere.
    """
    piece = F.floor(F.col("conv_id") / IDS_PER_PIECE)
    pieces = ends.groupBy("node", piece.alias("piece")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    pieces = pieces.select("node", "piece", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for name, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if name == node:
                    state.update(b",")
                else:
                    if state:
                        done.append((node, state.hexdigest()))
                    node, state = name, hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], t) for k, t in enumerate([pa.binary(), pa.string()])], ["node", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    ordered = pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids")
    return ordered.mapInArrow(digest, "node binary, ends_sha256 string")
