"""Quality and toxicity scores learned from overlapping heuristics instead of labels.

Each heuristic votes 1, 0 or abstains. Expectation-maximisation over the counts of vote
patterns estimates how accurate each one is, which gives every pattern a posterior label. A
linear scorer on hashed features of the words learns these labels from a bounded sample, and
then scores all documents, also where every heuristic abstains. Words too rare for the scorer
still count through the votes: a text that these mark as toxic stays marked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import owner, passed_on, pieces, rest, texts, word_hashes, words
from tillroll.session import materialize

U64 = np.uint64
BITS = 16
#: Insults in English, German, French and Spanish; a few in a text mark it as toxic.
INSULTS = (
    "idiot moron stupid loser scum trash pathetic worthless disgusting clown dumb fool imbecile garbage filth "
    "dumm dummkopf trottel versager abschaum müll erbärmlich wertlos widerlich ekelhaft depp "
    "stupide crétin abruti imbécile ordure minable déchet nul dégoûtant pathétique débile raclure "
    "idiota estúpido imbécil basura escoria patético inútil asqueroso payaso perdedor tonto"
)


def vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, 0).otherwise(-1)


def quality_votes() -> Column:
    """Votes on ``text``. Four specialists vote 0 on repeated words, symbols, capitals and
    shouting and else abstain; a fifth votes on whether all of these are ordinary."""
    size = F.greatest(F.length("text"), F.lit(1))
    listed = F.split("text", " ")
    varied = F.size(F.array_distinct(listed)) / F.size(listed)
    without = lambda characters: 1 - F.length(F.translate("text", characters, "")) / size
    symbols, capitals, shouts = without("#*$%&|<>{}[]~^"), without("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), without("!?")
    never = F.lit(False)
    ordinary = (varied > 0.3) & (symbols < 0.01) & (capitals < 0.1) & (shouts < 0.01)
    return F.array(vote(never, varied < 0.25), vote(never, symbols > 0.015), vote(never, capitals > 0.15), vote(never, shouts > 0.015), vote(ordinary, ~ordinary))


def toxic_votes() -> Column:
    """Votes on ``text``: insults from either half of the list, and insults of any kind."""
    names = INSULTS.split()
    hits = lambda some: F.size(F.regexp_extract_all("text", F.lit(rf"(?iU)\b({'|'.join(some)})\b"), F.lit(0)))
    even, odd = hits(names[::2]), hits(names[1::2])
    return F.array(vote(even > 0, even == 0), vote(odd > 0, odd == 0), vote(even + odd > 1, even + odd == 0))


def posteriors(patterns: dict[tuple[int, ...], int], prior: float, rounds: int = 100) -> dict[tuple[int, ...], float]:
    """The probability of label 1 for every vote pattern, by expectation-maximisation over
    their counts. ``prior`` is the first guess of how common label 1 is."""
    if not patterns:
        return {}
    votes, counts = np.array(list(patterns)), np.array(list(patterns.values()), float)
    right = np.full((2, votes.shape[1]), 0.8)  # how often a vote is right where the label is 0, 1
    for _ in range(rounds):
        yes = np.log(prior) + np.where(votes == 1, np.log(right[1]), np.where(votes == 0, np.log(1 - right[1]), 0)).sum(1)
        no = np.log(1 - prior) + np.where(votes == 0, np.log(right[0]), np.where(votes == 1, np.log(1 - right[0]), 0)).sum(1)
        p = 1 / (1 + np.exp(np.clip(no - yes, -50, 50)))
        prior = np.clip((p * counts).sum() / counts.sum(), 0.001, 0.999)
        for label, share in ((1, p * counts), (0, (1 - p) * counts)):
            right[label] = (share @ (votes == label) + 8) / (share @ (votes >= 0) + 10)
    return dict(zip(patterns, p.tolist()))


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct hashed words of each text without case, the n + 1 bounds between texts, and
    for each text the shares of words that repeat the one before, are in capitals, or end in a
    character other than a letter, full stop or comma."""
    data, offsets = texts(column)
    starts, ends, first = words(data, offsets)
    own = owner(first)
    lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    word = word_hashes(lower, starts, ends)
    capital = lambda at: (data[at] >= 65) & (data[at] <= 90)
    traits = [
        np.r_[False, (word[1:] == word[:-1]) & (own[1:] == own[:-1])][: len(word)],
        capital(starts) & capital(np.minimum(starts + 1, ends - 1)) & (ends - starts > 1),
        (data[ends - 1] < 65) & (data[ends - 1] != 44) & (data[ends - 1] != 46),
    ]
    shares = np.stack([np.bincount(own, x, len(column)) for x in traits], 1) / np.maximum(np.diff(first), 1)[:, None]
    # Insults in "idiot," and "idiot" are the same word.
    tail = np.isin(data[np.maximum(ends - 1, 0)], np.frombuffer(b".,;:!?", np.uint8)) & (ends - starts > 1)
    word = word_hashes(lower, starts, ends - tail)
    both = np.unique(own.astype(U64) << U64(32) | word >> U64(64 - BITS))
    own = (both >> U64(32)).astype(np.int64)
    return (both & U64((1 << BITS) - 1)).astype(np.int64), np.searchsorted(own, np.arange(len(column) + 1)), shares


def raw_scores(weights: np.ndarray, found: np.ndarray, bounds: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Log-odds of each text. ``weights``: one for each hash, three for the shares, a constant."""
    size = np.diff(bounds)
    total = np.bincount(owner(bounds), weights[found], len(size)) / np.sqrt(np.maximum(size, 1))
    return np.clip(total + shares @ weights[-4:-1] + weights[-1], -50, 50)


def fit(found: np.ndarray, bounds: np.ndarray, shares: np.ndarray, labels: np.ndarray, prior: float, steps: int = 200) -> np.ndarray:
    """Weights of a logistic model, by gradient steps that are longer for rarer features;
    what fewer than 20 texts have is left out. Both labels weigh
    the same, and then the constant is set for a share ``prior`` of label 1."""
    common = np.bincount(found, minlength=1 << BITS) >= 20
    own, each = owner(bounds), 1 / np.sqrt(np.maximum(np.diff(bounds), 1))
    weight = labels / max(labels.sum(), 1e-9) + (1 - labels) / max((1 - labels).sum(), 1e-9)
    weights, seen = np.zeros((1 << BITS) + 4), np.full((1 << BITS) + 4, 1e-10)
    for _ in range(steps):
        error = weight * (1 / (1 + np.exp(-raw_scores(weights, found, bounds, shares))) - labels)
        slope = np.r_[np.bincount(found, (error * each)[own], 1 << BITS) * common, error @ shares, error.sum()] + 1e-6 * weights
        seen += slope**2
        weights -= 0.5 * slope / np.sqrt(seen)
    share = np.clip(prior, 0.001, 0.999)
    weights[-1] += np.log(share / (1 - share))
    return weights


def chosen(voted: DataFrame, column: str, prior: float, sample: int) -> tuple[DataFrame, dict[tuple[int, ...], float], float]:
    """The keys of at most ``sample`` texts, half of each label, the label of each pattern, and
    the share of label 1."""
    patterns = {tuple(r[column]): r["count"] for r in voted.groupBy(column).count().collect()}
    label = posteriors(patterns, prior)
    good = [F.array(*map(F.lit, k)) for k, p in label.items() if p > 0.5]
    is_good = F.array_contains(F.array(*good), F.col(column)) if good else F.lit(False)
    keys = voted.select("key", is_good.alias("good")).distinct()
    half = lambda rows: rows.select("key").orderBy("key").limit(sample // 2)
    return half(keys.where("good")).union(half(keys.where("not good"))), label, sum(label[k] * n for k, n in patterns.items()) / max(sum(patterns.values()), 1)


def train(docs: DataFrame, sample: int) -> tuple[list[np.ndarray], dict[tuple[int, ...], float]]:
    """The weights for quality and for toxicity, and how likely each pattern of toxicity votes
    means a toxic text. Votes are counted over all documents."""
    key = F.xxhash64("text").alias("key")
    voted = materialize(docs.select(key, quality_votes().alias("quality"), toxic_votes().alias("toxic")))
    picks = [chosen(voted, "quality", 0.8, sample), chosen(voted, "toxic", 0.1, sample)]
    picks = [({r.key for r in keys.collect()}, label, share) for keys, label, share in picks]
    ids = docs.sparkSession.createDataFrame([(x,) for x in picks[0][0] | picks[1][0]], "key long")
    texts = docs.select(key, "text").join(F.broadcast(ids), "key").groupBy("key").agg(F.first("text").alias("text"))
    rows = texts.join(voted.dropDuplicates(["key"]), "key").orderBy("key").toArrow()
    models = []
    for (keys, label, share), column in zip(picks, ("quality", "toxic")):
        some = rows.filter(pa.array([k in keys for k in rows["key"].to_pylist()], pa.bool_()))
        found = features(some["text"].combine_chunks()) if len(some) else None
        models.append(np.zeros((1 << BITS) + 4) if found is None else fit(*found, np.array([label[tuple(x)] for x in some[column].to_pylist()]), share))
    return models, picks[1][1]


def scores(docs: DataFrame, sample: int = 3000) -> DataFrame:
    """(doc_id, quality, toxicity, kept) for every row of ``docs`` (doc_id, text).

    Both scores lie between 0 and 1; ``kept`` is true for good texts that are not toxic. A text
    whose votes alone make it toxic is at least as toxic as they say. At
    most ``sample`` documents, half of them with the rarer label, train each scorer; votes are
    counted over all. A null text counts as empty and is not kept, nor is one without words.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    full = docs.where(F.length(F.trim("text")) > 0)
    models, toxic = train(full, sample)
    flagged = {pattern: p for pattern, p in toxic.items() if p > 0.5}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = features(batch["text"])
            p = np.stack([1 / (1 + np.exp(-raw_scores(model, *found))) for model in models], 1)
            p[:, 1] = np.maximum(p[:, 1], [flagged.get(tuple(x), 0) for x in batch["votes"].to_pylist()])
            p[np.diff(found[1]) == 0] = 0
            kept = (p[:, 0] >= 0.5) & (p[:, 1] < 0.5)
            yield pa.RecordBatch.from_pydict(rest(batch, "text", "votes") | {"quality": pa.array(p[:, 0]), "toxicity": pa.array(p[:, 1]), "kept": pa.array(kept)})

    return docs.withColumn("votes", toxic_votes()).mapInArrow(run, passed_on(docs, "text", "quality double, toxicity double, kept boolean"))
