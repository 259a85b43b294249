"""Pairs of texts that differ by one or two characters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import clean_string, token_to_null

#: Largest edit distance of a pair.
DISTANCE = 2


def _key(length: Column, part: Column, text: Column) -> Column:
    return F.xxhash64(length, part, text)


def _parts(length: Column) -> Column:
    """The parts that a text of this length is cut into: (part, start, size), one more than the
    edits allowed, as even as can be."""
    n = DISTANCE + 1
    cut = lambda i: F.floor(length * i / n).cast("int")
    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.struct(i.alias("part"), cut(i).alias("start"), (cut(i + 1) - cut(i)).alias("size")))


def similar_texts(texts: DataFrame) -> DataFrame:
    """(text_a, text_b, distance, lines_a, lines_b) for every pair of the distinct ``texts``
    (text, lines) within DISTANCE edits, text_a the smaller.

    An edit damages at most one part of a text, so one part of the shorter text stands in the
    longer one unchanged, moved by no more than DISTANCE characters. Texts meet on such parts
    only, and the edit distance decides. All texts are covered, whatever their length.
    """
    rows = texts.withColumn("size", F.length("text"))
    text = F.col("text")
    own = F.transform(_parts(F.col("size")), lambda p: _key(F.col("size"), p["part"], F.substring(text, p["start"] + 1, p["size"])))
    shorter = rows.select(F.explode(own).alias("key"), F.col("text").alias("short"), F.col("lines").alias("short_lines"))

    around = F.sequence(F.lit(-DISTANCE), F.lit(DISTANCE))
    lengths = F.sequence(F.greatest(F.col("size") - DISTANCE, F.lit(0)), F.col("size"))

    def probes(length: Column) -> Column:
        at = lambda p: F.transform(F.filter(around, lambda move: p["start"] + move >= 0), lambda move: _key(length, p["part"], F.substring(text, p["start"] + move + 1, p["size"])))
        return F.flatten(F.transform(_parts(length), at))

    wanted = F.array_distinct(F.flatten(F.transform(lengths, probes)))
    longer = rows.select(F.explode(wanted).alias("key"), "text", "lines")
    pairs = longer.join(shorter, "key").where(F.col("text") != F.col("short"))
    close = pairs.withColumn("distance", F.levenshtein("text", "short", DISTANCE)).where("distance > 0")
    sides = [F.struct(F.col("text").alias("text"), F.col("lines").alias("lines")), F.struct(F.col("short").alias("text"), F.col("short_lines").alias("lines"))]
    ordered = close.select(F.least(*sides).alias("a"), F.greatest(*sides).alias("b"), "distance").distinct()
    return ordered.select(
        F.col("a.text").alias("text_a"), F.col("b.text").alias("text_b"), "distance", F.col("a.lines").alias("lines_a"), F.col("b.lines").alias("lines_b")
    )


def similar_descriptions(raw: DataFrame) -> DataFrame:
    """Product texts that look like typing errors of each other. Case and padding don't count."""
    texts = raw.select(clean_string(token_to_null("Description")).alias("text")).where("text IS NOT NULL")
    return similar_texts(texts.groupBy("text").agg(F.count(F.lit(1)).alias("lines")))
