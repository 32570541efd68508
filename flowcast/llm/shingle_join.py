"""Near-duplicate documents by exact Jaccard similarity of their word shingles.

Two similar shingle sets differ in few tokens. Cut into more parts than that
by the value of their tokens, they agree in whole parts, and unrelated texts
do not, however many there are: a part holds several tokens. The join compares
only sets that agree in a part, after leaving out the most common parts of each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcast.llm.components import connected_components
from flowcast.llm.words import mix, shingle_sets, text_blocks
from flowcast.session import cut_lineage

TASK_SHINGLES = 1 << 20
TASK_MEMBERS = 1024
BROADCAST_ROWS = 1 << 20
LARGEST_SET = 1 << 40


def spare_tokens(n, percent: int):
    """Most tokens of a set of size ``n`` that a similar set can lack; works for numbers and arrays."""
    return n * (100 - percent) // 100


@lru_cache
def size_classes(percent: int) -> np.ndarray:
    """Smallest set size of each class; similar sets are in the same class or in neighbouring ones."""
    bounds = [1]
    while bounds[-1] < LARGEST_SET:
        bounds.append(max(bounds[-1] * 5 // 4, bounds[-1] * 100 // percent) + 1)
    return np.array(bounds)


@lru_cache
def part_bounds(size_class: int, percent: int) -> np.ndarray:
    """Token values between the parts of sets that are compared in a class; empty if only equal sets are similar there.

    A set of the class and a similar one that is not smaller differ in at most
    ``d`` tokens, so of ``k`` parts they agree in ``k - d`` at least. ``k`` is
    chosen to make this more than a quarter of the parts.
    """
    largest = int(size_classes(percent)[size_class + 1]) - 1
    differences = (largest + largest * 100 // percent) * (100 - percent) // (100 + percent)
    parts = 4 * -(-(differences + 1) // 3) if differences else 0
    return np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)


def set_parts(tokens: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(spare, hashes)`` of the parts of a sorted set, for its size class and, if a smaller set there can be similar, the class below.

    A similar set agrees in more than ``spare`` of these parts. Empty parts
    are the most common ones, so they are the first to be spared.
    """
    bounds = size_classes(percent)
    own = int(np.searchsorted(bounds, len(tokens), "right")) - 1
    below = own > 0 and len(tokens) * percent <= 100 * (int(bounds[own]) - 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(tokens), dtype=np.uint64)])
    for size_class in [own, own - 1] if below else [own]:
        inner = part_bounds(size_class, percent)
        if not len(inner):
            continue
        cuts = np.concatenate([[0], np.searchsorted(tokens, inner), [len(tokens)]])
        place = np.arange(len(cuts) - 1, dtype=np.uint64) + np.uint64((size_class + 1) << 40)
        hashes = mix(total[cuts[1:]] - total[cuts[:-1]] + mix(place))
        filled = cuts[1:] > cuts[:-1]
        spare = len(hashes) // 4 - np.count_nonzero(~filled)
        yield (spare, hashes[filled]) if spare >= 0 else (0, hashes)


def shingle_table(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``(doc_id, n_shingles, set_a, set_b, classes)``: size, 128-bit fingerprint and ``set_parts`` of each set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch.column(1)):
                sizes, a, b, classes, ends = [], [], [], [], [0]
                for tokens in shingle_sets(texts, width):
                    sizes.append(len(tokens))
                    a.append(int(tokens.sum(dtype=np.uint64).view(np.int64)))
                    b.append(int(np.bitwise_xor.reduce(tokens * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(7)).view(np.int64)) if len(tokens) else 0)
                    classes.extend(set_parts(tokens, percent) if len(tokens) else [])
                    ends.append(len(classes))
                hashes = np.concatenate([np.zeros(0, np.uint64), *(h for _, h in classes)]).view(np.int64)
                parts = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(len(h) for _, h in classes)]), pa.int32()), pa.array(hashes))
                spare = pa.array([s for s, _ in classes], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.first_row, len(sizes)), pa.array(sizes, pa.int64()),
                        pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([spare, parts], ["spare", "parts"])),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "classes"],
                )

    schema = "doc_id long, n_shingles long, set_a long, set_b long, classes array<struct<spare: int, parts: array<long>>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, schema)


def compare_sets(sets: list[np.ndarray], side: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Index pairs of similar sets, each pair once; sets on the same side (0 or 1) are not compared, -1 is no side.

    With ``d`` tokens that a similar set can lack, two similar sets share more
    than ``d`` of their ``2 * d + 1`` rarest tokens; only such pairs are compared in full.
    """
    sizes = np.array([len(s) for s in sets])
    need = spare_tokens(sizes, percent) + 1
    first = np.concatenate([[0], np.cumsum(sizes)])
    tokens, where, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    picked = []
    for i, d in enumerate(need - 1):
        held = where[first[i] : first[i + 1]]
        picked.append(held[np.argsort(counts[held], kind="stable")[: 2 * d + 1]])
    owners = np.repeat(np.arange(len(sets)), [len(p) for p in picked])
    held = np.concatenate(picked)
    order = np.argsort(held, kind="stable")
    owners, posted = owners[order], np.searchsorted(held[order], np.arange(len(tokens) + 1))
    marked = np.zeros(len(tokens), bool)
    for i, prefix in enumerate(picked):
        met = [owners[posted[t] : posted[t + 1]] for t in prefix]
        shared = np.bincount(np.concatenate(met), minlength=len(sets)) if met else np.zeros(len(sets), int)
        near = (shared >= np.minimum(need, need[i])) & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i]))
        near[: i + 1] = False
        near &= (side != side[i]) | (side < 0)
        candidates = np.flatnonzero(near)
        if not len(candidates):
            continue
        marked[where[first[i] : first[i + 1]]] = True
        common = np.array([np.count_nonzero(marked[where[first[j] : first[j + 1]]]) for j in candidates])
        marked[where[first[i] : first[i + 1]]] = False
        union = sizes[i] + sizes[candidates] - common
        for j in candidates[100 * common >= percent * union]:
            yield i, int(j)


def compare_groups(width: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    """Compares the documents of each cluster in a task; returns a spanning forest of their links and link counts."""

    def compare(table: pa.Table) -> pa.Table:
        sets = [s for texts in text_blocks(table["text"].combine_chunks()) for s in shingle_sets(texts, width)]
        cluster, ids, copies = (table[c].to_numpy() for c in ("cluster", "doc_id", "copies"))
        side, split = table["side"].to_numpy(), table["split"].to_numpy()
        order = np.argsort(cluster, kind="stable")
        root, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = i = root[root[i]]
            return i

        for rows in np.split(order, np.flatnonzero(np.diff(cluster[order])) + 1):
            for i, j in compare_sets([sets[r] for r in rows], side[rows], percent):
                i, j = rows[i], rows[j]
                links[i] += copies[j]
                links[j] += copies[i]
                a, b = top(i), top(j)
                low, high = (a, b) if ids[a] <= ids[b] else (b, a)
                root[high] = low
        roots = ids[[top(i) for i in range(len(ids))]]
        return pa.table({"doc_id": ids, "root": roots, "links": links, "split": split})

    return compare


def stored_side(rows: DataFrame) -> DataFrame:
    """``rows`` written once, as the side of a join that is sent to every task if it has few enough rows."""
    rows = cut_lineage(rows)
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def candidate_links(sets: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between the leaders of ``sets (leader, classes)`` that join all similar sets.

    Similar sets agree in more parts than a set can spare. Each set leaves
    that many out, those that most sets have; of the parts two similar sets
    agree in, both keep the rarest.
    """
    parts = sets.select("leader", F.posexplode("classes").alias("class", "c")).select("leader", "class", "c.spare", F.explode("c.parts").alias("part"))
    together = Window.partitionBy("part")
    shared = parts.withColumn("n", F.count("*").over(together)).where("n > 1")
    common_first = Window.partitionBy("leader", "class").orderBy(F.desc("n"), F.desc("part"))
    kept = shared.withColumn("place", F.row_number().over(common_first)).where("place > spare")
    return kept.select(F.col("leader").alias("a"), F.min("leader").over(together).alias("b"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, n_links)`` for every row of ``docs (doc_id, text, ...)``.

    Documents link when their sets of distinct ``width``-word shingles have a
    Jaccard similarity of at least ``percent``/100; ``component_id`` is the
    smallest ``doc_id`` reachable by links, ``n_links`` the number of other
    documents linked directly. Equal sets are compared once, as one set.

    A text with fewer words than ``width`` is one shingle; a null, empty or
    blank text has none and links with nothing. A null ``doc_id`` gets null
    as its component. Repeated rows give repeated results, and rows that share
    an id count as one document. Other columns of ``docs`` are ignored.
    """
    sets = cut_lineage(shingle_table(docs, width, percent))
    same = ["set_a", "set_b", "n_shingles"]
    distinct = cut_lineage(
        sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy(*same)
        .agg(F.min("doc_id").alias("leader"), F.count_distinct("doc_id").alias("copies"))
    )
    led = sets.select(F.col("doc_id").alias("leader"), "classes").join(stored_side(distinct.select("leader")), "leader")
    clusters = connected_components(candidate_links(led)).withColumnRenamed("component", "cluster")

    # Small clusters share tasks; a cluster over the task size is cut into parts, and each pair of parts is a task.
    members = cut_lineage(clusters.join(distinct.drop("set_a", "set_b"), clusters["node"] == distinct["leader"]).drop("node"))
    weight = F.greatest(F.ceil(F.sum("n_shingles") / TASK_SHINGLES), F.ceil(F.count("*") / TASK_MEMBERS))
    large = members.groupBy("cluster").agg(weight.alias("parts")).where("parts > 1")
    total = members.agg(F.sum("n_shingles")).first()[0] or 0
    tasks = total // TASK_SHINGLES * 4 + 16
    part = F.pmod(F.xxhash64("leader"), F.col("parts"))
    placed = (
        members.join(large, "cluster", "left")
        .withColumn("split", F.col("parts").isNotNull())
        .withColumn("part", F.when(F.col("split"), part).otherwise(0))
        .withColumn("other", F.explode(F.when(F.col("split"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(F.lit(0).cast("long")))))
        .select(
            F.col("leader").alias("doc_id"), "cluster", "copies", "split",
            F.when(F.col("part") < F.col("other"), 0).when(F.col("part") > F.col("other"), 1).otherwise(-1).alias("side"),
            F.when(F.col("split"), F.struct("cluster", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q")))
            .otherwise(F.struct(F.lit(-1).cast("long").alias("cluster"), F.pmod(F.xxhash64("cluster"), F.lit(tasks)).alias("p"), F.lit(0).cast("long").alias("q")))
            .alias("task"),
        )
    )
    compare = compare_groups(width, percent)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = cut_lineage(
        texts.join(stored_side(placed), "doc_id").groupBy("task").applyInArrow(compare, "doc_id long, root long, links long, split boolean")
    )
    links = found.groupBy("doc_id").agg(F.sum("links").alias("links"))
    joined = connected_components(found.where("split").select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    whole = found.where("NOT split").select(F.col("doc_id").alias("node"), F.col("root").alias("component"))
    leaders = (
        distinct.select(*same, "leader", "copies")
        .join(links, F.col("leader") == links["doc_id"], "left").drop("doc_id")
        .join(joined.unionByName(whole).distinct().groupBy("node").agg(F.min("component").alias("component")), F.col("leader") == F.col("node"), "left")
        .select(*same, F.coalesce("component", "leader").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    alone = F.col("doc_id").isNull() | (F.col("n_shingles") == 0)
    return sets.drop("classes").join(leaders, same, "left").select(
        "doc_id", "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("component")).alias("component_id"),
        F.when(alone, F.lit(0)).otherwise(F.col("n_links")).cast("long").alias("n_links"),
    )
