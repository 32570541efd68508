"""A training mix in which each source has a given share of the words.

The words of each source are packed into blocks of fixed length. Every output
shard draws its number of blocks per source from a multinomial distribution;
the draws of a source run through a pseudorandom permutation of its block
numbers, and start a new permutation when all blocks were used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowcast.session import cut_lineage

BLOCK_WORDS = 1024
SHARD_BLOCKS = 1024
MOST_SHARDS = 8192
BUCKET_DOCS = 1 << 15
CELLS = 4096
ROUNDS = 12


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total_share: float, most_repeats: float) -> DataFrame:
    """``(source, source_size, n_blocks, target)`` from ``sizes (source, size)``.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``total_share`` of all words by weight. No target exceeds ``most_repeats``
    times the source; what that leaves over is shared by the others.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double"))
    sources = sources.withColumn("most", most_repeats * F.col("source_size")).withColumn("level", F.col("most") / F.col("weight"))
    below = Window.orderBy("level", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    total = total_share * F.sum("source_size").over(everywhere)
    open_weight = F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(below), F.lit(0.0))
    full = F.coalesce(F.sum("most").over(below), F.lit(0.0)) + F.col("level") * open_weight <= total
    sources = sources.withColumn("full", full)
    left = total - F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(everywhere), F.lit(0.0))
    shared = left * F.col("weight") / F.sum(F.when(~F.col("full"), F.col("weight"))).over(everywhere)
    return sources.select(
        "source", "source_size", F.ceil(F.col("source_size") / BLOCK_WORDS).alias("n_blocks"),
        F.when(F.col("full"), F.col("most")).otherwise(F.least(shared, F.col("most"))).alias("target"),
    )


def permuted(x: Column, n: Column, seed: Column, rounds: Column) -> Column:
    """A pseudorandom permutation of ``0 .. n - 1``: in each round a number may change places with its mirror image.

    Every round undoes itself, so the same rounds in reverse order give the inverse.
    """

    def swap(x: Column, k: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(seed, k), n) - x, n)
        return F.when(F.xxhash64(k, seed, F.greatest(x, mirror)).bitwiseAND(1) == 1, mirror).otherwise(x)

    return F.aggregate(rounds, x.cast("long"), swap)


def packed_pieces(sizes: DataFrame) -> DataFrame:
    """``(source, block, doc_id, from_word, to_word, start)``: the part of each document in each block of its source.

    Positions come from sums per bucket of documents and then within a bucket,
    so a source of any size is spread over many tasks.
    """
    n_buckets = sizes.count() // BUCKET_DOCS + 1
    rows = sizes.where("size > 0").withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(n_buckets)))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = rows.groupBy("source", "bucket").agg(F.sum("size").alias("n")).select(
        F.col("source").alias("s"), F.col("bucket").alias("b"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("bucket_start")
    )
    earlier = Window.partitionBy("source", "bucket").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    rows = rows.join(buckets, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
    rows = rows.withColumn("at", F.col("bucket_start") + F.col("before"))
    blocks = F.sequence(F.floor(F.col("at") / BLOCK_WORDS), F.floor((F.col("at") + F.col("size") - 1) / BLOCK_WORDS))
    rows = rows.select("source", "doc_id", "size", "at", F.explode(blocks).alias("block"))
    start = F.greatest(F.col("block") * BLOCK_WORDS, F.col("at"))
    return rows.select(
        "source", "block", "doc_id", (start - F.col("at")).alias("from_word"),
        (F.least((F.col("block") + 1) * BLOCK_WORDS, F.col("at") + F.col("size")) - F.col("at")).alias("to_word"),
        (start - F.col("block") * BLOCK_WORDS).alias("start"),
    )


def drawn_blocks(targets: DataFrame, seed: int) -> DataFrame:
    """``(source, block, shard, slot, n_taken)``: the blocks of every output shard, with the words to take from each.

    Chance leaves some sources short of their target and gives others too many
    draws. Draws beyond the target take nothing, and missing ones form a last
    shard, so the totals are exact. The last block of a target is cut to fit.
    """
    spark = targets.sparkSession
    total = targets.agg(F.sum("target")).first()[0] or 0
    n_slots = int(total // BLOCK_WORDS) + 1
    shard_size = max(SHARD_BLOCKS, -(-n_slots // MOST_SHARDS))
    upto = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    high = F.sum("target").over(upto) / F.lit(max(total, 1e-9))
    shares = targets.where("target > 0").withColumn("high", high).withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("high")), F.lit(0.0)))
    # A draw meets the sources that overlap its cell of the unit interval, and takes the one that holds it.
    last_cell = F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1))
    shares = shares.withColumn("cell", F.explode(F.sequence(F.least(F.floor(F.col("low") * CELLS), F.lit(CELLS - 1)), last_cell)))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 11) / F.lit(float(1 << 53))
    draws = spark.range(n_slots).select((F.col("id") / shard_size).cast("long").alias("shard"), "id", draw.alias("draw"))
    draws = draws.withColumn("cell", F.floor(F.col("draw") * CELLS)).join(shares.select("cell", "low", "high", "source"), "cell")
    draws = draws.where("draw >= low AND (draw < high OR (high > 0.999999999 AND draw >= high))").select("source", "shard", "id")
    counts = draws.groupBy("source", "shard").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    counts = cut_lineage(counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))))
    inside = F.row_number().over(Window.partitionBy("source", "shard").orderBy("id")) - 1
    numbered = draws.withColumn("inside", inside).join(
        counts.select(F.col("source").alias("s"), F.col("shard").alias("h"), "before"),
        F.col("source").eqNullSafe(F.col("s")) & (F.col("shard") == F.col("h")),
    ).select("source", "shard", (F.col("before") + F.col("inside")).alias("draw"))
    drawn = counts.groupBy(F.col("source").alias("s")).agg(F.sum("n").alias("drawn"))
    wanted = F.ceil(F.col("target") / BLOCK_WORDS) + 1
    missing = (
        targets.where("target > 0").join(drawn, F.col("source").eqNullSafe(F.col("s")), "left").withColumn("drawn", F.coalesce("drawn", F.lit(0)))
        .where(F.col("drawn") <= wanted)
        .select("source", F.lit(n_slots // shard_size + 1).cast("long").alias("shard"), F.explode(F.sequence("drawn", wanted)).alias("draw"))
    )
    # Words before a draw: full blocks, less what the short last block of the source lacks once it was passed.
    known = targets.select(F.col("source").alias("s"), "source_size", "n_blocks", "target")
    slots = numbered.unionByName(missing).join(known, F.col("source").eqNullSafe(F.col("s"))).drop("s")
    n, turn = F.col("n_blocks"), F.floor(F.col("draw") / F.col("n_blocks"))
    order = F.xxhash64(F.lit(seed), F.coalesce("source", F.lit("\0")), "turn")
    forth, back = F.sequence(F.lit(1), F.lit(ROUNDS)), F.sequence(F.lit(ROUNDS), F.lit(1), F.lit(-1))
    slots = slots.withColumn("turn", turn).withColumn("order", order).withColumn("step", F.pmod("draw", n))
    slots = slots.withColumn("block", permuted(F.col("step"), n, F.col("order"), forth)).withColumn("short_step", permuted(n - 1, n, F.col("order"), back))
    lack = n * BLOCK_WORDS - F.col("source_size")
    before = F.col("turn") * F.col("source_size") + F.col("step") * BLOCK_WORDS - F.when(F.col("step") > F.col("short_step"), lack).otherwise(0)
    length = F.when(F.col("block") == n - 1, BLOCK_WORDS - lack).otherwise(BLOCK_WORDS)
    slots = slots.withColumn("n_taken", F.least(length, F.round("target").cast("long") - before))
    return slots.where("n_taken > 0").select("source", "block", "shard", F.col("draw").alias("slot"), "n_taken")


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total_share: float = 1.5, most_repeats: int = 2, seed: int = 17
) -> tuple[DataFrame, DataFrame]:
    """Mixes ``docs (doc_id, source, text, ...)``; returns a table of documents and one of the pieces drawn.

    Documents: ``doc_id``, ``source``, ``size`` (words of the text),
    ``source_size``, ``target`` (words wanted of its source) and ``taken``
    (words drawn, repeats counted), one row per input row. Pieces: ``shard``,
    ``source``, ``slot``, ``start`` (first word in the block), ``doc_id``,
    ``from_word``, ``to_word``.

    Null is a source of its own. A null or empty text has no words and gives
    no pieces. Rows that share an id share their ``taken``, in proportion to
    their size. The same input and seed give the same mix.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes = cut_lineage(docs.select("doc_id", "source", size.alias("size")))
    targets = cut_lineage(source_targets(sizes, weights, total_share, most_repeats))
    slots = drawn_blocks(targets, seed).select(F.col("source").alias("s"), F.col("block").alias("b"), "shard", "slot", "n_taken")
    pieces = packed_pieces(sizes).join(slots, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
    pieces = cut_lineage(
        pieces.where("start < n_taken").select(
            "shard", "source", "slot", "start", "doc_id", "from_word",
            F.least("to_word", F.col("from_word") + F.col("n_taken") - F.col("start")).alias("to_word"),
        )
    )
    taken = pieces.groupBy(F.col("doc_id").alias("i"), F.col("source").alias("s")).agg(F.sum(F.col("to_word") - F.col("from_word")).alias("all_taken"))
    rows = sizes.join(targets.select(F.col("source").alias("t"), "source_size", "target"), F.col("source").eqNullSafe(F.col("t"))).drop("t")
    rows = rows.join(taken, F.col("doc_id").eqNullSafe(F.col("i")) & F.col("source").eqNullSafe(F.col("s")), "left")
    together = F.sum("size").over(Window.partitionBy("doc_id", "source"))
    part = F.when(F.col("size") == together, F.col("all_taken")).otherwise(F.floor(F.col("all_taken") * F.col("size") / together))
    return rows.select("doc_id", "source", "size", "source_size", "target", F.coalesce(part, F.lit(0)).cast("long").alias("taken")), pieces


def piece_texts(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """The pieces with their words, joined by single spaces, as ``text``. Ids should be unique: every row of a repeated id gives all its pieces."""
    drawn = pieces.groupBy(F.col("doc_id").alias("id")).agg(F.collect_list(F.struct("shard", "source", "slot", "start", "from_word", "to_word")).alias("drawn"))
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    cut = docs.select("doc_id", words.alias("words")).join(drawn, F.col("doc_id").eqNullSafe(F.col("id")))
    part = lambda p: F.array_join(F.slice("words", (p["from_word"] + 1).cast("int"), (p["to_word"] - p["from_word"]).cast("int")), " ")
    rows = F.transform("drawn", lambda p: F.struct(*(p[c].alias(c) for c in ("shard", "source", "slot", "start")), part(p).alias("text")))
    return cut.select("doc_id", F.inline(rows))
