"""Status of scheduled tasks at any moment, rebuilt from the log of their changes, and what it lets a cycle do."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import wall_clock
from ..session import cut_lineage

# The status of a family of tasks is the first of these that one of its tasks has.
STATUSES = ("aborted", "active", "queued", "complete")
# The weather forecasts that a cycle waits for, by the part of the cycle that needs them.
UPSTREAM = {"hres": "upstream_hres", "ens": "upstream_ens"}


def task_status_at(log: DataFrame, at: dt.datetime) -> DataFrame:
    """``(cycle, task, rank, changed_at)``: the newest status of each task up to ``at``, as its place in ``STATUSES``.

    Of changes at the same time the one with the smallest place counts, so
    repeated rows and the order of rows make no difference.
    """
    rank = F.array_position(F.array(*map(F.lit, STATUSES)), F.col("status")).cast("int")
    known = log.where((F.col("changed_at") <= wall_clock(at)) & F.col("status").isin(*STATUSES))
    changes = known.groupBy("cycle", "task", "changed_at").agg(F.min(rank).alias("rank"))
    return changes.groupBy("cycle", "task").agg(F.max_by("rank", "changed_at").alias("rank"), F.max("changed_at").alias("changed_at"))


def task_tree_status(log: DataFrame, at: dt.datetime) -> DataFrame:
    """Status of every task and every family above it, for each cycle: ``cycle, node, status, n_tasks, n_complete, last_change``.

    Each task counts for all leading parts of its path. Those sums are built
    before the shuffle, so the top of the tree is no bottleneck.
    """
    parts = F.split("task", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda k: F.array_join(F.slice(parts, 1, k), "/"))
    nodes = task_status_at(log, at).select("cycle", "rank", "changed_at", F.explode(above).alias("node"))
    tree = nodes.groupBy("cycle", "node").agg(
        F.min("rank").alias("rank"),
        F.count("*").cast("int").alias("n_tasks"),
        F.count_if(F.col("rank") == len(STATUSES)).cast("int").alias("n_complete"),
        F.max("changed_at").alias("last_change"),
    )
    status = F.get(F.array(*map(F.lit, STATUSES)), F.col("rank") - 1)
    return tree.select("cycle", "node", status.alias("status"), "n_tasks", "n_complete", "last_change")


def cycle_start(log: DataFrame, at: dt.datetime) -> DataFrame:
    """What each cycle may start at the moment ``at``.

    ``may_start_hres`` and ``may_start_ens``: the weather forecast that the
    part needs is complete for this cycle, or already works on a later one.
    ``may_start_products``: our own tasks of both parts are complete.
    ``finished``: so are the products. A cycle counts from its first log row on.
    """
    tree = task_tree_status(log, at)
    complete = lambda node: F.coalesce(F.bool_or((F.col("node") == node) & (F.col("status") == "complete")), F.lit(False))
    seen = lambda node: F.coalesce(F.bool_or(F.col("node") == node), F.lit(False))
    states = {f"{part}_seen": seen(node) for part, node in UPSTREAM.items()}
    states |= {f"{part}_forecast": complete(f"{node}/fc") for part, node in UPSTREAM.items()}
    states |= {f"{part}_done": complete(f"main/{part}") for part in UPSTREAM} | {"finished": complete("main/vpu_list")}
    cycles = cut_lineage(tree.groupBy("cycle").agg(*[c.alias(name) for name, c in states.items()]))
    ready = {}
    for part in UPSTREAM:
        newest = cycles.where(f"{part}_seen").agg(F.max("cycle")).scalar()
        ready[f"may_start_{part}"] = F.col(f"{part}_forecast") | F.coalesce(newest > F.col("cycle"), F.lit(False))
    ready["may_start_products"] = F.col("hres_done") & F.col("ens_done")
    return cycles.select("cycle", *[c.alias(name) for name, c in ready.items()], "finished")
