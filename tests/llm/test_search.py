"""Ranked search against scores of every document for every item, on small made-up rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tillroll.llm import search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
DOCS = "doc_id long, text string, score string, query string"


def tokens(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in re.findall(TERM, text or "")]


def brute_force(docs, items, k=10):
    counted = [(i, Counter(tokens(x))) for i, x, *_ in docs]
    counted = [(i, c) for i, c in counted if c]
    documents, length = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in set(items):
        scored = []
        for i, c in counted:
            m = 100 - 90 + 90 * sum(c.values()) * documents // length
            w = lambda t: math.floor(1000 * math.log((2 * documents + 2) / (2 * df[t] + 1)))
            score = sum(w(t) * (1000000000 * c[t] // (1000 * c[t] + 8 * m)) for t in set(tokens(text)) if t in c)
            scored.append((-score, i is None, i or 0, i))
        out += [(item, rank + 1, x[3], -x[0]) for rank, x in enumerate(sorted(scored)[:k]) if x[0] < 0]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(5)
    words = ["".join(pick.choice("abcdeÉñ日") for _ in range(pick.randint(1, 3))) for _ in range(80)]
    text = lambda n: " ".join(pick.choice(words[: pick.randint(5, 80)]) for _ in range(n))
    docs = [(i, text(pick.randint(1, 60)), "x", None) for i in range(400)]
    docs += [(1000 + i, "Same-TEXT, same text", "x", None) for i in range(30)]
    docs += [(2000, None, "x", None), (2001, " .,\n", None, None), (2002, "", None, None), (None, "same text", None, None), docs[3], docs[3]]
    items = [(i, text(pick.randint(1, 30))) for i in range(25)]
    return docs, [*items, (50, "SAME"), (50, "SAME"), (51, None), (52, "..."), (53, "unheard"), (None, words[0])]


def found(spark, docs, items):
    result = search.best_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    return sorted(map(tuple, result.collect()), key=str)


def test_ranking_matches_brute_force(spark, rows):
    assert found(spark, *rows) == brute_force(*rows)


def test_small_shards_and_blocks_give_the_same_ranking(spark, rows, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_BYTES", 500)
    assert found(spark, *rows) == brute_force(*rows)


def test_shards_of_any_size_and_early_stops(monkeypatch):
    pick = np.random.default_rng(1)
    doc, term = np.divmod(np.flatnonzero(pick.random(3000 * 12) < 0.3), 12)
    impact = (pick.pareto(1.0, len(doc)) * 100).astype(np.int64) + 1
    shard, read = search.Shard(np.arange(3000), doc, term, impact, 12), []
    best = search.Best(1, 10)
    monkeypatch.setattr(best, "add", lambda number, ids, scores: (read.extend(ids), search.Best.add(best, number, ids, scores)))
    shard.search(np.arange(12), best, 0)
    total = np.bincount(doc, impact, 3000).astype(np.int64)
    first = np.lexsort((np.arange(3000), -total))[:10]
    assert best.found[0][0].tolist() == first.tolist() and best.found[0][1].tolist() == total[first].tolist()
    assert len(read) == len(set(read)) < 1500


def test_a_long_text_is_read_in_steps():
    text = ("Ab, É9 " * 400_000).encode()
    parts = list(search.terms(text))
    assert len(parts) > 2 and Counter(t for p in parts for t in p) == {b"ab": 400_000, "É9".encode(): 400_000}


def test_no_documents_or_items(spark):
    assert found(spark, [], [(1, "a")]) == [] == found(spark, [(1, "a", "", "")], [])
