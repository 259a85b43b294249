"""The mix of sources against a plain calculation, on small rows made up for these tests."""

import re
from collections import Counter, defaultdict

import pytest

from tillroll.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, row string"


@pytest.fixture(scope="module")
def rows():
    """A source with most of the words, small ones, one without words, one without a name."""
    out = [(i, "w w x\ty " * (i % 7 + 1), "big", "a", "b") for i in range(300)]
    out += [(1000 + i, "a b c\n" * (i % 3), name, "a", "b") for i in range(60) for name in ("\U0001f600", "￮")]
    out += [(2000 + i, " \n" if i % 2 else None, "silent", None, None) for i in range(4)]
    out += [(3000 + i, "one two", None, None, None) for i in range(50)]
    return out + [(None, "no id", "big", None, None)] + out[:2]


def expected_targets(sizes: dict) -> dict:
    names = sorted((x for x in sizes if x is not None), key=lambda x: [ord(c) for c in x]) + [x for x in sizes if x is None]
    weight = {x: (5, 2, 1)[i % 3] for i, x in enumerate(names)}
    full = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[x] for x in full)
        out = {x: 3 * sizes[x] if x in full else left * weight[x] / sum(weight[y] for y in names if y not in full) for x in names}
        above = {x for x in names if out[x] > 3 * sizes[x]}
        if not above:
            return out
        full |= above


def test_targets_and_copies(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mixing.with_copies(docs).select("row.doc_id", "row.source", "row.text", "size", "source_size", "target", "copies").collect()
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in found:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
    targets = expected_targets(sizes)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        rate = targets[r.source] / sizes[r.source] if sizes[r.source] else 0
        assert int(rate) <= r.copies <= min(3, int(rate) + 1)
    for name in sizes:
        assert abs(taken[name] - targets[name]) <= 0.02 * targets[name] + 2


def test_the_mix_repeats_whole_rows_and_reruns_agree(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    mix = mixing.mixed(docs)
    assert mix.columns == docs.columns
    counted = Counter(map(tuple, mix.collect()))
    plan = Counter()
    for r in mixing.with_copies(docs.repartition(7)).collect():
        plan[tuple(r["row"])] += r.copies
    assert counted == +plan


def test_no_rows_give_no_mix(spark):
    assert mixing.mixed(spark.createDataFrame([], SCHEMA)).count() == 0
