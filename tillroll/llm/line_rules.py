"""Quality rules that clean a text line by line and reject what loses too much.

Everything is one projection of built-in functions: no row leaves its task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space: what separates words.
GAPS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: A line with more than this share of characters that are neither letters, digits nor
#: ordinary punctuation is decoration, a table or shouting.
MARKS_SHARE = 0.08
PLAIN = r"""[\p{L}\p{M}\p{N}\s.,;:'"()/_-]+"""
#: Lines of nothing but menu entries.
NAVIGATION = r"(?i)^\W*((home|menu|log ?in|log ?out|sign ?(in|up)|search|next|previous|back( to top)?|share|tweet|print|contact( us)?|about( us)?|sitemap|subscribe|read more)\b\W*)+$"
#: Phrases of licence, copyright and cookie notices.
BOILERPLATE = r"(?i)\b(all rights reserved|licen[sc]ed under|released under the|terms of (use|service)|privacy policy|(uses?|accept) cookies|copyright (\(c\)|©|\d{4}))"


def without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def failed_line(line: Column) -> Column:
    """Whether a line fails the punctuation, navigation or boilerplate rule."""
    marks = F.length(F.regexp_replace(line, PLAIN, ""))
    return (marks > MARKS_SHARE * F.length(line)) | line.rlike(NAVIGATION) | line.rlike(BOILERPLATE)


def line_quality(docs: DataFrame, most_lost: float = 0.3, least_words: int = 50) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept,
    cleaned) for every row of ``docs`` (doc_id, text).

    Words are runs of anything but ASCII white space. ``n_repeat_words`` counts the words in
    three-word windows that occur twice or more in the text, ``n_dup_lines`` the lines with a
    word that equal an earlier one. A text fails at once with fewer than ``least_words`` words
    or if more than half of them are in repeated windows. Otherwise it is kept if its failed
    lines hold no more than ``most_lost`` of its characters; ``cleaned`` is the text without
    those lines. A null text has no words and fails.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    spaced = F.translate(text, GAPS, " " * len(GAPS))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text.alias("text"),
        F.filter(F.split(spaced, " "), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: without(line, GAPS) != "").alias("lines"),
    )
    rows = rows.withColumn("n", F.size("words"))
    # Sorting by hash brings equal windows together.
    hashed = lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))
    placed = F.transform(F.sequence(F.lit(0), F.col("n") - 3), lambda i: F.struct(hashed(i).alias("hash"), i.cast("long").alias("at")))
    rows = rows.withColumn("windows", F.when(F.col("n") >= 4, F.sort_array(placed)))
    near = lambda i: F.get("windows", i)["hash"]
    twice = F.filter("windows", lambda x, i: (x["hash"] == near(i + 1)) | (x["hash"] == near(i - 1)))
    at = F.sort_array(F.transform(twice, lambda x: x["at"]))
    rows = rows.withColumn("starts", F.coalesce(at, F.array().cast("array<bigint>")))
    gaps = F.transform("starts", lambda x, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get("starts", i + 1) - x, F.lit(3).cast("long"))))
    repeated = F.aggregate(gaps, F.lit(0).cast("long"), lambda a, x: a + x)
    cleaned = F.array_join(F.filter("lines", lambda line: ~failed_line(line)), "\n")
    rows = rows.select(
        "doc_id",
        F.col("n").cast("long").alias("n_words"),
        F.length(without(F.col("text"), GAPS)).cast("long").alias("word_chars"),
        (F.length("text") - F.length(without(F.col("text"), SYMBOLS))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated.alias("n_repeat_words"),
        cleaned.alias("cleaned"),
    )
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    left = F.length(without(F.col("cleaned"), GAPS))
    rows = rows.withColumn("base_failed", failed)
    return rows.withColumn("kept", ~F.col("base_failed") & (left >= (1 - most_lost) * F.col("word_chars")))
