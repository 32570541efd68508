"""Removal of passages that repeat line by line, within a text or across documents.

A line ends at a line feed or after a sentence, so passages inside a long
paragraph count too. Every three consecutive lines form an overlapping window.
A window that occurs again anywhere after its first place marks its lines; the
marks of neighbouring windows merge, and marked lines are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcast.session import cut_lineage

WINDOW_LINES = 3
# Between two lines; each line keeps the line feed or space that ends it.
LINE_BREAK = r"(?<=\n)|(?<=\p{L}[.!?] )"


def bare(line: Column) -> Column:
    """The line without blanks at its ends."""
    return F.trim(F.translate(line, "\t\r\n", "   "))


def line_windows(docs: DataFrame) -> DataFrame:
    """``(doc_id, content, windows)``: hash of each run of ``WINDOW_LINES`` written lines, in order."""
    written = F.filter(F.transform(F.split("text", LINE_BREAK), bare), lambda x: x != "")
    lines = docs.select("doc_id", F.xxhash64("text").alias("content"), F.transform(written, lambda x: F.xxhash64(x)).alias("lines"))
    starts = F.sequence(F.lit(0), F.size("lines") - WINDOW_LINES)
    windows = F.transform(starts, lambda k: F.xxhash64(*(F.get("lines", k + j) for j in range(WINDOW_LINES))))
    return lines.where(F.size("lines") >= WINDOW_LINES).select("doc_id", "content", windows.alias("windows"))


def later_windows(docs: DataFrame) -> DataFrame:
    """``(marked_id, marked_content, marks)``: in each text, the numbers of the windows that occurred before.

    Only the hashes of all windows are counted; places are compared for the
    repeated ones alone, with the first place found before the shuffle.
    """
    stored = cut_lineage(line_windows(docs))
    repeated = cut_lineage(stored.select(F.explode("windows").alias("window")).groupBy("window").count().where("count > 1").select("window"))
    hits = cut_lineage(stored.select("doc_id", "content", F.posexplode("windows").alias("at", "window")).join(repeated, "window"))
    place = F.struct("doc_id", "content", "at")
    # Stored, so that the join below can send it to all tasks or split a very common window over several.
    first = cut_lineage(hits.groupBy("window").agg(F.min(place).alias("first")))
    return (
        hits.join(first, "window")
        .where(~place.eqNullSafe(F.col("first")))
        .groupBy(F.col("doc_id").alias("marked_id"), F.col("content").alias("marked_content"))
        .agg(F.collect_set("at").alias("marks"))
    )


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs (doc_id, text, ...)`` with later occurrences of repeated three-line passages removed.

    All columns stay; ``n_removed_lines`` is added (and replaces a column of
    that name). The first occurrence, by ``doc_id`` and then by position,
    keeps its lines; null ids come first. Lines are compared without blanks at
    their ends, and blank lines do not count. A text that loses lines also
    loses blanks at its end. A text with fewer than three written lines has no
    window and stays, as do null and empty texts. Rows that repeat both id and
    text are one document and stay alike.
    """
    marks = later_windows(docs)
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("own_content"))
    met = rows.join(marks, F.col("own_id").eqNullSafe(F.col("marked_id")) & (F.col("own_content") == F.col("marked_content")), "left")
    # Columns of their own, so that a text is split once and not again for every line.
    met = met.withColumn("lines", F.when(F.col("marks").isNotNull(), F.split("row.text", LINE_BREAK)))
    every = F.sequence(F.lit(0), F.size("lines") - 1)
    covered = F.array_distinct(F.flatten(F.transform("marks", lambda k: F.sequence(k, k + WINDOW_LINES - 1))))
    met = met.withColumns({"written": F.filter(every, lambda k: bare(F.get("lines", k)) != ""), "covered": covered})
    met = met.withColumn("kept", F.array_except(every, F.transform("covered", lambda k: F.get("written", k))))
    cleaned = F.rtrim(F.array_join(F.transform("kept", lambda k: F.get("lines", k)), ""), F.lit(" \n"))
    text = F.when(F.col("marks").isNull(), F.col("row.text")).otherwise(cleaned)
    # From a generator, so that filters and other uses of the text don't clean it again.
    text = F.explode(F.array(text))
    columns = [F.col(f"row.`{c}`") if c != "text" else text.alias("text") for c in docs.columns if c != "n_removed_lines"]
    return met.select(*columns, F.coalesce(F.size("covered"), F.lit(0)).cast("long").alias("n_removed_lines"))
