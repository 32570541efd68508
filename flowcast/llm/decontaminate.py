"""Benchmark questions inside documents, also with other numbers, names and units.

Texts become templates: numbers, names and units turn into typed placeholders.
Windows of five template words are looked up by hash among those of the
benchmark. A question counts as found when enough of its windows occur in one
stretch of a document, also with words put in or left out between them, and
every value of the question is replaced by the same value wherever it occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowcast.session import cut_lineage

WINDOW_WORDS = 5
LEAST_SHARE = 0.8
BROADCAST_WINDOWS = 1 << 20
BROADCAST_IDS = 1 << 20
NUMBER, NAME, UNIT = "0", "Name", "unit"
NAME_WORD = r"\p{Lu}\p{Ll}*+(?![^ ])"
UNITS = "mm|cm|m|km|g|kg|mg|t|l|ml|s|sec|min|h|hours?|days?|weeks?|years?|miles?|feet|inches|pounds?|euros?|dollars?|cents?|percent"


def plain_text(text: Column) -> Column:
    """Words separated by single spaces, without punctuation; a number with separators stays one word."""
    joined = F.regexp_replace(text, r"(?<=[0-9])[.,](?=[0-9])", "")
    return F.trim(F.regexp_replace(joined, r"[\s\p{Punct}]+", " "))


def values(plain: Column) -> Column:
    """The words behind each word of the template: a run of capitalised words is one name, joined by ``_``."""
    return F.split(F.regexp_replace(plain, rf"(?<![^ ])({NAME_WORD}) (?={NAME_WORD})", "$1_"), " ")


def template(plain: Column) -> Column:
    """Typed placeholders for numbers, runs of capitalised words and units after a number; the rest in lower case."""
    out = F.regexp_replace(plain, rf"(?<![^ ]){NAME_WORD}(?: {NAME_WORD})*+", NAME)
    out = F.regexp_replace(out, r"(?<![^ ])[0-9]++(?![^ ])", NUMBER)
    return F.lower(F.regexp_replace(out, rf"(?<=(?:^| )0 )(?:{UNITS})(?![^ ])", UNIT))


def template_windows(texts: DataFrame, key: str) -> DataFrame:
    """``(key, at, window)`` for every ``WINDOW_WORDS`` template words; a shorter text is one window."""
    words = texts.select(key, F.split(template(plain_text(F.col("text"))), " ").alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW_WORDS + 1, F.lit(1)))
    windows = F.transform(starts, lambda k: F.xxhash64(F.slice("words", k, WINDOW_WORDS)))
    return words.select(key, F.posexplode(windows).alias("at", "window"))


def stored_ids(found: DataFrame) -> DataFrame:
    """The distinct ``doc_id`` of ``found``, sent to every task up to ``BROADCAST_IDS`` of them, so that texts joined to them stay where they are."""
    ids = cut_lineage(found.select("doc_id").distinct())
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, share, reworded)`` for each item of ``benchmark (item_id, text)`` found in ``docs (doc_id, text)``.

    ``share`` is the part of the item's windows found in its best stretch, at
    least ``LEAST_SHARE``; ``reworded`` tells that numbers, names or units
    differ. A copy in lower case is found too. Null ids, null and blank texts
    match nothing; repeated rows give one result; other columns are ignored. A
    text shorter than a window matches only a text of just these words.
    """
    filled = lambda table, key: table.select(key, "text").where(F.col(key).isNotNull() & F.col("text").rlike(r"[^\s\p{Punct}]"))
    docs, items = filled(docs, "doc_id"), filled(benchmark, "item_id")
    items = items.unionByName(items.withColumn("text", F.lower("text"))).distinct()
    items = cut_lineage(items.withColumn("version", F.monotonically_increasing_id()))
    sought = cut_lineage(template_windows(items, "version").withColumnRenamed("at", "item_at"))
    sizes = sought.groupBy("version").agg(F.count_distinct("item_at").alias("n_windows"))
    small = sought.count() <= BROADCAST_WINDOWS
    hits = template_windows(docs, "doc_id").join(F.broadcast(sought) if small else sought, "window")
    hits = hits.groupBy("doc_id", "version").agg(F.collect_set(F.struct("at", "item_at")).alias("hits")).join(sizes, "version")
    enough = lambda n: n >= LEAST_SHARE * F.col("n_windows")
    hits = cut_lineage(hits.where(enough(F.size(F.array_distinct("hits.item_at")))))
    # Offsets that differ by up to half the item's windows share a stretch; stretches overlap by half.
    hits = hits.select("doc_id", "version", "n_windows", F.inline("hits")).withColumn("shift", F.col("at") - F.col("item_at"))
    hits = hits.withColumn("support", F.count("*").over(Window.partitionBy("doc_id", "version", "shift")))
    half = F.floor(2 * F.col("shift") / F.col("n_windows"))
    hits = hits.withColumn("stretch", F.explode(F.array(half, half - 1)))
    # Each window of the item is read at the offset that most of its windows share.
    best = F.max_by("at", F.struct("support", "shift")).alias("at")
    places = hits.groupBy("doc_id", "version", "n_windows", "stretch", "item_at").agg(best).groupBy("doc_id", "version", "n_windows", "stretch")
    places = places.agg(F.count_distinct("at").alias("n_found"), F.collect_list(F.struct("at", "item_at")).alias("windows"))
    places = cut_lineage(places.where(enough(F.col("n_found"))))
    # Values in the slots of each place: the words of the item beside those of the document.
    words = lambda table, *keys: table.select(*keys, values(plain_text(F.col("text"))).alias(f"{keys[0]}_words"))
    beside = (
        words(docs.join(stored_ids(places), "doc_id", "left_semi"), "doc_id")
        .join(places, "doc_id")
        .join(words(items, "version", "item_id"), "version")
    )
    part = lambda name, at: F.slice(name, at + 1, F.lit(WINDOW_WORDS))
    zipped = lambda w: F.arrays_zip(part("version_words", w["item_at"]).alias("item"), part("doc_id_words", w["at"]).alias("doc"))
    is_slot = lambda x: x.rlike(rf"^(?:\p{{Lu}}\p{{Ll}}*(?:_\p{{Lu}}\p{{Ll}}*)*|[0-9]+|{UNITS})$")
    slots = F.array_distinct(F.filter(F.flatten(F.transform("windows", zipped)), lambda x: is_slot(x["item"]) & is_slot(x["doc"])))
    held = beside.withColumn("slots", slots).where(F.size("slots") == F.size(F.array_distinct(F.col("slots.item"))))
    changed = F.exists("slots", lambda x: x["item"] != x["doc"])
    return held.groupBy("doc_id", "item_id").agg(
        F.max(F.col("n_found") / F.col("n_windows")).alias("share"), F.min(changed).alias("reworded")
    )


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_ids, reworded)``: documents that hold benchmark items, with the sorted items."""
    found = find_benchmark_items(docs, benchmark)
    return found.groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.min("reworded").alias("reworded"))
