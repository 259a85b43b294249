"""Secrets in texts: known formats, and tokens that look random.

Known formats are regular expressions. Other long tokens are compared under two character
Markov models, one of random strings and one of ordinary identifiers: a token is a secret if
the random model explains it better by a given factor. All is built-in functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import some_documents

#: Kinds in the order in which spans with the same start are listed. Each has its pattern, the
#: group that must have a least length, and that length.
KINDS = {
    "assign": (r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
#: Tokens of 16 characters or more that aren't mere numbers.
TOKEN = r"(?<![A-Za-z0-9+/_-])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{16,}"
SPAN = "array<struct<start: int, kind: int, end: int, name: string>>"


def _spans(text: Column, order: int, name: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Where ``pattern`` matches, from left to right: each match is extracted with what lies
    before it, and the lengths add up to positions."""
    parts = lambda i: F.regexp_extract_all(text, F.lit(rf"(?s)\G(.*?)({pattern})"), F.lit(i))
    pairs = F.arrays_zip(parts(1).alias("before"), parts(2).alias("match"), parts(2 + group).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))

    def add(acc: Column, x: Column) -> Column:
        begin = acc["at"] + F.length(x["before"])
        end = begin + F.length(x["match"])
        span = F.struct(begin.alias("start"), F.lit(order).alias("kind"), end.alias("end"), F.lit(name).alias("name"))
        fits = F.when(F.length(x["value"]) >= least, F.array(span)).otherwise(F.array().cast(SPAN))
        return F.struct(end.alias("at"), F.concat(acc["found"], fits.cast(SPAN)).alias("found"))

    found = F.aggregate(pairs, start, add, lambda acc: acc["found"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPAN))


def labelled_tokens(docs: DataFrame, documents: int = 300, strings: int = 2000) -> DataFrame:
    """(token, random) to train on: ``strings`` digests in base64 and as many in hexadecimal,
    and as ordinary identifiers every three neighbouring words, joined by underscores, of
    ``documents`` documents that a hash of their id chooses. They come as written with
    a number after them, in capitals, and with capitals instead of the underscores."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    made = docs.sparkSession.range(strings).select(F.explode(F.array(digest, F.base64(F.unhex(digest)))).alias("token"), F.lit(True).alias("random"))
    found = F.regexp_extract_all(F.col("text").cast("string"), F.lit(r"[A-Za-z]+ [A-Za-z]+ [A-Za-z]+"), F.lit(0))
    names = some_documents(docs.select("doc_id", "text"), documents).select(F.explode(found).alias("words"))
    number = F.pmod(F.hash("words"), F.lit(100_000)).cast("string")
    joined = F.translate("words", " ", "_")
    written = F.array(F.concat_ws("_", joined, number), F.upper(joined), F.translate(F.initcap("words"), " ", ""))
    return made.union(names.select(F.explode(written), F.lit(False)))


def log_ratios(tokens: DataFrame) -> list[float]:
    """For each pair of characters of ALPHABET, how much likelier (as a logarithm) the second
    follows the first in a random string than in an identifier. Pairs get one count each in
    advance, so no samples at all give zeros."""
    pairs = tokens.select("random", F.explode(F.sequence(F.lit(1), F.greatest(F.length("token") - 1, F.lit(1)))).alias("i"), "token")
    counts = pairs.groupBy("random", F.expr("substring(token, i, 2)").alias("pair")).count()
    known = f"^[{ALPHABET}]{{2}}$"
    seen = {(r["random"], r["pair"]): r["count"] for r in counts.where(F.col("pair").rlike(known)).collect()}
    out = []
    for a in ALPHABET:
        total = [sum(seen.get((kind, a + b), 0) + 1 for b in ALPHABET) for kind in (True, False)]
        out += [math.log((seen.get((True, a + b), 0) + 1) / total[0] * total[1] / (seen.get((False, a + b), 0) + 1)) for b in ALPHABET]
    return out


def randomness(token: Column, ratios: list[float]) -> Column:
    """The log-likelihood ratio of a token of characters in ALPHABET."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")
    code = lambda i: F.call_function("instr", F.lit(ALPHABET), F.substring(token, i, F.lit(1))) - 1
    steps = F.sequence(F.lit(1), F.length(token) - 1)
    return F.aggregate(steps, F.lit(0.0), lambda sum, i: sum + F.get(table, code(i) * len(ALPHABET) + code(i + 1)))


def find_secrets(docs: DataFrame, ratios: list[float], odds: float = 1000.0) -> DataFrame:
    """``docs`` with ``known`` and ``secrets``: the spans of the known formats, and these with
    those of other tokens that are ``odds`` times likelier under the random model.

    A span is (start, kind, end, name) in code points, end exclusive, sorted by start and kind.
    Matches of a kind don't overlap. A null text has no spans.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    known = F.array_sort(F.concat(*[_spans(text, i, name, *rule) for i, (name, rule) in enumerate(KINDS.items())]))
    docs = docs.withColumn("known", known).withColumn("others", _spans(text, len(KINDS), "random", TOKEN))
    apart = lambda x: ~F.exists("known", lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"]))
    likely = lambda x: randomness(F.substring(text, x["start"] + 1, x["end"] - x["start"]), ratios) > math.log(odds)
    added = F.filter("others", lambda x: apart(x) & likely(x))
    return docs.withColumn("secrets", F.array_sort(F.concat("known", added))).drop("others")


def listed(spans: Column) -> Column:
    """Spans as text: name:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["name"], x["start"], x["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span, or run of spans that overlap, replaced by ``mark``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(acc: Column, x: Column) -> Column:
        piece = F.when(x["start"] >= acc["at"], F.concat(F.substring(text, acc["at"] + 1, x["start"] - acc["at"]), F.lit(mark))).otherwise("")
        return F.struct(F.greatest(acc["at"], x["end"]).alias("at"), F.concat(acc["out"], piece).alias("out"))

    whole = F.aggregate(spans, start, add, lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
