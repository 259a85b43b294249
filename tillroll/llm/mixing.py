"""Mixes the sources of a corpus to target weights by repeating or leaving out documents.

A source's repetition rate is its target over its size in words. Each of its documents is
taken floor(rate) times, and once more with a probability of the rate's fraction, which a
seeded hash of the document decides. All is built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import run_dir

#: ASCII white space: what separates words.
GAPS = " \t\n\x0b\f\r"
#: A partition's rows are numbered in the low bits of ``monotonically_increasing_id``.
ROW_BITS = 33


def word_count(text: Column) -> Column:
    """The number of runs of anything but ASCII white space; 0 for null."""
    marks = F.translate(F.regexp_replace(text.cast("string"), r"[^\x20\x09-\x0D]+", "x"), GAPS, "")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` from files in the shared folder, whose size tells Spark whether to broadcast it."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def weighted(sources: DataFrame, weights: Sequence[int]) -> DataFrame:
    """``sources`` with ``weight``: the weights, repeated, in order of ``source`` by code point,
    null last. The rows are numbered within sorted partitions, not in one task."""
    ordered = _stored(sources.orderBy(F.col("source").asc_nulls_last()).withColumn("at", F.monotonically_increasing_id()), "sources")
    part = F.shiftright("at", ROW_BITS).alias("part")
    rows = ordered.groupBy(part).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))  # a row for each partition
    first = rows.select("part", F.coalesce(before, F.lit(0)).alias("first"))
    place = F.col("first") + F.col("at").bitwiseAND((1 << ROW_BITS) - 1)
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights))).cast("int"))
    return ordered.withColumn("part", part).join(first, "part").select(*sources.columns, weight.alias("weight"))


def targets(sources: DataFrame, most: float) -> DataFrame:
    """``sources`` (source_size, weight, ...) with ``target``: shares of the total size by
    weight. A target stops at ``most`` times its source's size, and the excess goes to the
    others by weight until none is above."""
    level, full = -1.0, F.lit(False)
    while True:
        open_weight = F.sum(F.when(~full, F.col("weight")))
        row = sources.agg(F.sum("source_size").alias("all"), F.sum(F.when(full, F.col("source_size"))).alias("full"), open_weight.alias("open")).first()
        found = ((row["all"] or 0) - most * (row["full"] or 0)) / (row["open"] or 1)
        if found <= level:
            return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), most * F.col("source_size")))
        level = found
        full = F.col("weight") * F.lit(level) > most * F.col("source_size")


def _again(draw: Column, seed: Column, rate: Column) -> Column:
    """Whether a document is taken once more, with a probability of the rate's fraction."""
    return F.pmod(F.xxhash64(draw, seed), F.lit(1 << 53)) < (rate - F.floor(rate)) * float(1 << 53)


def mixing_plan(docs: DataFrame, weights: Sequence[int], most: float, seeds: int) -> DataFrame:
    """(source, source_size, target, rate, seed) for every source of measured documents. Of
    ``seeds`` seeds, a source gets the one that brings it closest to its target."""
    docs = _stored(docs.select("source", "size", "draw"), "sizes")
    sources = weighted(docs.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = _stored(targets(sources, most).withColumn("rate", rate), "rates")
    joined = docs.join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    taken = [F.sum(F.when(_again(F.col("draw"), F.lit(i), F.col("rate")), F.col("size")).otherwise(0)) for i in range(seeds)]
    tried = joined.groupBy("source", "source_size", "target", "rate").agg(F.array(*taken).alias("taken"))
    missing = F.col("target") - F.floor("rate") * F.col("source_size")
    off = F.transform("taken", lambda x, i: F.struct(F.abs(x - missing).alias("off"), i.alias("seed")))
    return _stored(tried.withColumn("seed", F.array_min(off)["seed"]).drop("taken"), "plan")


def with_copies(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), most: float = 3.0, seeds: int = 16) -> DataFrame:
    """(row, size, source_size, target, copies) for every row of ``docs`` (doc_id, text, source,
    ...), which ``row`` holds: its words, those of its source, the words that the mix should take
    from that source, and how often it takes this row.

    The sources' shares follow ``weights``, which repeat in order of the source's name, and no
    document is taken more than ``most`` times (at least 1). Null is a source of its own, the
    last. Texts that are null or have no words have size 0. Repeated rows are taken equally
    often. The same input gives the same mix.
    """
    measured = docs.select(
        F.struct("*").alias("row"),
        F.col("source").cast("string").alias("source"),
        word_count(F.col("text")).alias("size"),
        F.xxhash64("doc_id", "text").alias("draw"),
    )
    plan = mixing_plan(measured, weights, most, seeds).withColumnRenamed("source", "of")
    joined = measured.join(plan, F.col("source").eqNullSafe(F.col("of")))
    copies = F.floor("rate") + _again(F.col("draw"), F.col("seed"), F.col("rate")).cast("long")
    return joined.select("row", "size", "source_size", "target", copies.alias("copies"))


def mixed(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), most: float = 3.0, seeds: int = 16) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as :func:`with_copies` says."""
    rows = with_copies(docs, weights, most, seeds).where("copies > 0")
    return rows.select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select("row.*")
