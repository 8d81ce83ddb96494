"""Removing passages that repeat across documents, line by line.

Long lines are cut at sentence ends first.  Every three consecutive lines or
sentences form a window, known by its hash, and so do one or two that are long
together.  Windows that occur more than once anywhere are found by one
sort; all but the first occurrence are then removed, and overlapping ones
merge, so a long repeated passage goes as a whole.  Only built-in column
functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 3
LONG = 200  # characters: longer lines are cut into sentences; fewer than three parts with so many form a window too
_SENTENCE_END = r"(?<=[.!?…])(?=\s)|(?<=[。！？])"


def _parts(text: str | Column) -> Column:
    """The lines of a text, long ones in sentences: each part with the number of its line and its place there."""
    return F.flatten(F.transform(F.split(text, "\n", -1), lambda line, number: F.transform(
        F.when(F.length(line) > LONG, F.split(line, _SENTENCE_END, -1)).otherwise(F.array(line)),
        lambda part, place: F.struct(part.alias("part"), number.alias("line"), place.alias("place")))))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) without later occurrences of repeated passages.

    A passage is a run of three lines or more, or of fewer that have 200
    characters together; in lines of over 200 characters, sentences count as
    lines.  A text of fewer than three lines is also a passage as a whole.
    Adds removed_lines, the number of lines that went or lost sentences (a
    column of that name is replaced).  The first occurrence is the one with the
    smallest doc_id, then text hash, then position.  Lines are compared without
    surrounding blanks; blank lines are neither compared nor removed.  A window
    that overlaps its own first occurrence loses only the lines beyond it.
    Null texts and empty ones stay as they are.  Rows with the same doc_id and
    text count as one document and are treated alike.  A document all of whose
    lines occur earlier stays, with an empty text.
    """
    docs = docs.drop("removed_lines")
    parts = F.transform(_parts("text"), lambda x, at: F.struct(F.trim(x["part"]).alias("line"), at.alias("at")))
    # The lines' hashes, lengths and numbers as arrays, side by side with themselves shifted by one and two.
    hashed = (docs.select("doc_id", F.xxhash64("text").alias("_text"), F.filter(parts, lambda x: x["line"] != "").alias("_lines"))
              .where(F.size("_lines") > 0)
              .select("doc_id", "_text", F.transform("_lines", lambda x: F.struct(
                  F.xxhash64(x["line"]).alias("h"), F.crc32(x["line"].cast("binary")).alias("c"), F.length(x["line"]).alias("n"),
                  x["at"].alias("at"))).alias("_lines"))
              .withColumn("_n", F.size("_lines")))
    shifted = F.arrays_zip(*[F.slice("_lines", k + 1, F.col("_n")).alias(str(k)) for k in range(WINDOW)])

    def of(field: str, k: int) -> Column:
        return F.col("w")[str(k)][field]

    def window(size: int) -> Column:
        """The window of so many lines from here on, or null if there is none."""
        whole = F.col("_n") == size
        fits = of("h", size - 1).isNotNull()
        if size < WINDOW:
            fits &= whole | (sum((of("n", k) for k in range(1, size)), of("n", 0)) >= LONG)
        return F.when(fits, F.struct(
            F.xxhash64(F.lit(size), *[of("h", k) for k in range(size)]).alias("_hash"),
            F.hash(F.lit(size), *[of("c", k) for k in range(size)]).alias("_check"),
            F.array(*[of("at", k) for k in range(size)]).alias("_at")))
    windows = (hashed.select("doc_id", "_text", "_n", F.posexplode(shifted).alias("nth", "w"))
               .select("doc_id", "_text", "nth", F.explode(F.array(*[window(k + 1) for k in range(WINDOW)])).alias("w"))
               .where(F.col("w").isNotNull())
               .select("doc_id", "_text", "nth", "w.*"))
    # Sorted by place, the first row of equal windows is their first occurrence, and each later one only looks back at it.
    back = Window.partitionBy("_hash", "_check").orderBy("doc_id", "_text", "nth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same_document = F.col("_first.d").eqNullSafe(F.col("doc_id")) & (F.col("_first.t") == F.col("_text"))
    beyond = F.when(same_document, F.greatest(F.lit(0), F.col("_first.n") + F.size("_at") - F.col("nth"))).otherwise(0)
    gone = (windows.withColumn("_first", F.first(F.struct(F.col("doc_id").alias("d"), F.col("_text").alias("t"), F.col("nth").alias("n"))).over(back))
            .where(~(same_document & (F.col("_first.n") == F.col("nth"))))
            .select("doc_id", "_text", F.explode(F.slice("_at", beyond + 1, WINDOW)).alias("_line"))
            .groupBy("doc_id", "_text").agg(F.collect_set("_line").alias("_gone"))
            .withColumnRenamed("doc_id", "_id").withColumnRenamed("_text", "_key"))
    # The line numbers are hashed, one short row per document, so that the whole texts pass by without being sorted.
    # The documents' own columns go into one, so that theirs may have any names.
    row = docs.select(F.struct(*[F.col(f"`{c}`").alias(f"c{n}") for n, c in enumerate(docs.columns)]).alias("_row"))
    own = {c: F.col(f"_row.c{n}") for n, c in enumerate(docs.columns)}
    joined = row.join(gone.hint("shuffle_hash"), own["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(own["text"]) == F.col("_key")), "left")
    kept = (joined.withColumn("_parts", F.when(F.col("_gone").isNotNull(), _parts(own["text"])))
            .withColumn("_stay", F.array_except(F.sequence(F.lit(0), F.size("_parts") - 1), "_gone")))

    def written(at: Column, nth: Column) -> Column:
        """A part that stays, after a line break if it is the first one left of its line."""
        part, before = F.col("_parts")[at], F.col("_parts")[F.col("_stay")[F.greatest(nth - 1, F.lit(0))]]
        begins = (nth == 0) | (part["line"] != before["line"])
        return F.concat(F.when(begins & (nth > 0), "\n").otherwise(""),
                        F.when(begins & (part["place"] > 0), F.ltrim(part["part"])).otherwise(part["part"]))
    text = F.when(F.col("_gone").isNull(), own["text"]).otherwise(F.array_join(F.transform("_stay", written), ""))
    lost = F.size(F.array_distinct(F.transform("_gone", lambda at: F.col("_parts")[at]["line"])))
    done = kept.select("_row", text.alias("_text"), F.when(F.col("_gone").isNull(), 0).otherwise(lost).alias("_lost"))
    return done.select(*[(F.col("_text") if c == "text" else column).alias(c) for c, column in own.items()],
                       F.col("_lost").alias("removed_lines"))
