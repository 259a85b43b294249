"""Language of a text, by character language models with interpolated Kneser-Ney smoothing.

One model for each language is estimated from a bounded sample of labelled documents. All
models share one sorted array of n-gram keys with a log probability for each language beside
it, so a text needs one binary search for each letter. N-grams that no language has seen are
built up from the lower orders.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.columns import passed_on, pieces, rest, texts

ORDER = 4
DISCOUNT = 0.75
#: Letters get classes from 2 on, the most frequent first; 1 is a letter that the sample lacks,
#: 0 a gap. Four classes fit into 64 bits.
CLASSES = 1 << 16
UNKNOWN = "und"


def _found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each wanted key in the sorted ``keys``, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class KneserNey:
    """One language: for every order the n-grams with their discounted share, and the
    contexts with the weight that they leave to the next lower order."""

    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    #: Letters of all languages, which are equally likely before any is seen.
    letters: int

    @classmethod
    def of(cls, codes: np.ndarray, letters: int) -> KneserNey:
        grams, contexts = [], []
        keys, counts = np.unique(codes, return_counts=True)
        for order in range(ORDER, 0, -1):
            context = keys // np.uint64(CLASSES)
            heads = np.flatnonzero(np.r_[True, context[1:] != context[:-1]])
            total = np.add.reduceat(counts, heads)
            kinds = np.diff(np.r_[heads, len(keys)])
            share = (counts - DISCOUNT) / np.repeat(total, kinds)
            grams.insert(0, (keys, share))
            contexts.insert(0, (context[heads], DISCOUNT * kinds / total))
            # Lower orders count in how many different contexts an n-gram follows.
            keys, counts = np.unique(keys % np.uint64(CLASSES ** (order - 1)), return_counts=True)
        return cls(grams, contexts, letters)

    def probability(self, codes: np.ndarray) -> np.ndarray:
        p = np.full(len(codes), 1 / self.letters)
        for order in range(1, ORDER + 1):
            code = codes % np.uint64(CLASSES**order) if order < ORDER else codes
            at, seen = _found(self.contexts[order - 1][0], code // np.uint64(CLASSES))
            p *= np.where(seen, self.contexts[order - 1][1][at], 1)
            at, seen = _found(self.grams[order - 1][0], code)
            p += np.where(seen, self.grams[order - 1][1][at], 0)
        return p


@dataclass
class LanguageModels:
    """All languages: ``keys`` is sorted, ``logs`` has a row for each key and a column for
    each language, and ``limits`` says which cross-entropy a text of a language may have."""

    names: list[str]
    letters: np.ndarray
    models: list[KneserNey]
    keys: np.ndarray
    logs: np.ndarray
    limits: np.ndarray

    def entropies(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each text the number of letters and gaps that count, and its cross-entropy in
        each language."""
        codes, bounds = _codes(column, self.letters)
        total = np.zeros((len(column), len(self.names)))
        size = np.diff(bounds)
        if len(codes):
            at, seen = _found(self.keys, codes)
            logs = self.logs[at]
            new = np.flatnonzero(~seen)
            if len(new):
                some, back = np.unique(codes[new], return_inverse=True)
                logs[new] = np.stack([np.log(m.probability(some)) for m in self.models], 1)[back]
            some = np.flatnonzero(size)
            total[some] = np.add.reduceat(logs, bounds[some], axis=0, dtype=np.float64)
        return size, -total / np.maximum(size, 1)[:, None]


def _codes(column: pa.Array, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each letter of every text, and where each text starts. A run
    of anything but letters is one gap; texts without letters have none."""
    column = pc.utf8_lower(pc.fill_null(column.cast(pa.large_string()), ""))
    data = np.frombuffer(texts(column)[0].tobytes().decode().encode("utf-32-le"), np.uint32)
    ends = np.cumsum(pc.utf8_length(column).to_numpy())
    kinds = letters[data]
    keep = kinds > 0
    keep[1:] |= kinds[:-1] > 0
    keep[np.r_[0, ends[:-1]][ends > np.r_[0, ends[:-1]]]] = True
    bounds = np.r_[0, np.r_[0, np.cumsum(keep)][ends]]
    kinds = kinds[keep].astype(np.uint64)
    own = np.repeat(np.arange(len(ends)), np.diff(bounds))
    codes = kinds.copy()
    for back in range(1, ORDER):
        before = np.r_[np.zeros(back, np.uint64), kinds[:-back]][: len(kinds)]
        before[np.r_[np.full(back, -1), own[:-back]][: len(own)] != own] = 0
        codes += before * np.uint64(CLASSES**back)
    full = np.zeros(len(ends), bool)
    full[own[kinds > 0]] = True
    if not full.all():
        codes = codes[full[own]]
        bounds = np.r_[0, np.cumsum(np.where(full, np.diff(bounds), 0))]
    return codes, bounds


def train(rows: list[tuple[str, str]]) -> LanguageModels | None:
    """Models from labelled (text, lang) rows, None if no row has a letter. Four fifths of
    the rows make the models, the rest calibrate the rejection: a text may lie above the usual
    cross-entropy of its language by a quarter, as texts that mix languages do, and by four
    standard deviations of a text and of the mean of as many letters as it has."""
    column = pa.array([text.lower() for text, _ in rows], pa.large_string())
    points, counts = np.unique(np.frombuffer("".join(column.to_pylist()).encode("utf-32-le"), np.uint32), return_counts=True)
    letters = np.zeros(0x110000, np.uint16)
    letters[[i for i in range(0x110000) if chr(i).isalpha()]] = 1
    points = points[np.argsort(-counts, kind="stable")]
    points = points[letters[points] > 0][: CLASSES - 2]
    letters[points] = np.arange(len(points)) + 2
    codes, bounds = _codes(column, letters)
    if not len(codes):
        return None
    names = sorted({lang for _, lang in rows})
    lang = np.array([names.index(x) for _, x in rows])
    held = np.arange(len(rows)) % 5 == 4
    own = np.repeat(np.arange(len(rows)), np.diff(bounds))
    usable = [i for i in range(len(names)) if ((lang == i) & ~held)[own].any()]
    models = [KneserNey.of(codes[((lang == i) & ~held)[own]], len(points) + 2) for i in usable]
    names = [names[i] for i in usable]
    if not models:
        return None
    keys = np.unique(np.concatenate([m.grams[-1][0] for m in models]))
    logs = np.stack([np.log(m.probability(keys)) for m in models], 1).astype(np.float32)
    out = LanguageModels(names, letters, models, keys, logs, np.full((len(names), 3), np.inf))
    size, found = out.entropies(column)
    best = found.argmin(1)
    for i in range(len(names)):
        entropy = found[(best == i) & held & (size >= 200), i]
        if len(entropy) >= 5:
            out.limits[i] = 1.25 * entropy.mean(), 4 * entropy.std(), 4 * logs[:, i].std()
    return out


def labelled_sample(docs: DataFrame, allowed: Column, per_language: int) -> list[tuple[str, str]]:
    """(text, lang) of at most ``per_language`` documents of each language, whole texts,
    chosen by a hash of doc_id among those that ``allowed`` admits."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = docs.where(allowed & F.col("lang").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "lang")
    chosen = known.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language)
    ids = chosen.select("doc_id").distinct()
    rows = docs.where(allowed & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    return [(r.text, r.lang) for r in rows.join(F.broadcast(ids), "doc_id").orderBy("doc_id", "text").collect()]


def detect(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """The columns of ``docs`` but its ``text``, with lang_pred, score, entropy and accepted.

    ``lang_pred`` has the lowest cross-entropy per letter, ``score`` is its share of the
    likelihoods per letter (0 to 1), and ``accepted`` is false where the text is unlike all
    known languages. Null texts and texts without letters are ``und`` with score 0 and not
    accepted, and so is every text if there are no models.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            n = len(batch)
            if models is None:
                size, found, names = np.zeros(n, int), np.zeros((n, 1)), [UNKNOWN]
                limits = np.zeros((1, 3))
            else:
                size, found = models.entropies(batch["text"])
                names, limits = models.names, models.limits
            best = found.argmin(1)
            low = found[np.arange(n), best]
            known = size > 0
            share = 1 / np.exp(low[:, None] - found).sum(1)
            mean, wide, letter = limits[best].T
            fits = low <= mean + wide + letter / np.sqrt(np.maximum(size, 1))
            yield pa.RecordBatch.from_pydict(rest(batch, "text") | {
                "lang_pred": pa.array(np.where(known, np.array(names, object)[best], UNKNOWN), pa.string()),
                "score": pa.array(np.where(known, share, 0.0)),
                "entropy": pa.array(low, mask=~known),
                "accepted": pa.array(known & fits),
            })

    return docs.mapInArrow(run, passed_on(docs, "text", "lang_pred string, score double, entropy double, accepted boolean"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a quarter of all, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def languages(docs: DataFrame, per_language: int = 400) -> DataFrame:
    """Trains on documents that are not held out and detects the language of all; the columns
    of :func:`detect` and ``held_out``."""
    models = train(labelled_sample(docs, ~held_out(), per_language))
    return detect(docs.select("doc_id", "text"), models).withColumn("held_out", held_out())


def in_known_language(docs: DataFrame, per_language: int = 400) -> DataFrame:
    """The rows of ``docs`` whose text is like one of the languages that their labels name,
    with all their columns. Null texts and texts without letters are like none. Without any
    labelled text nothing can be told, and all stay."""
    models = train(labelled_sample(docs, F.lit(True), per_language))
    if models is None:
        return docs
    rows = docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text"))
    return detect(rows, models).where("accepted").select("row.*")
