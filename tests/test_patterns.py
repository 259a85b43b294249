"""Similar texts, repeated lines and purchase sequences against brute force, on small made-up rows."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

from tillroll.operators import sequences, similar


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, previous[j] + 1, previous[j - 1] + (x != y)))
    return row[-1]


def test_every_close_pair_is_found_once(spark):
    pick = random.Random(1)
    texts = {"", "A", "AB", "😀É", "É"} | {"".join(pick.choice("AB É") for _ in range(pick.randint(1, 12))) for _ in range(120)}
    for base in ["RED RETROSPOT CAKE STAND", "X" * 700 + "Y" * 600]:
        texts |= {base, base[1:], base + "S", base[:5] + "?" + base[6:], base[:3] + base[4:-2] + base[-1], "AB" + base, base + "AB" + "C"}
    rows = {x: i + 1 for i, x in enumerate(sorted(texts, key=str.encode))}
    found = similar.similar_texts(spark.createDataFrame(list(rows.items()), "text string, lines long")).collect()
    near = [(a, b, edits(a, b)) for a, b in combinations(rows, 2) if abs(len(a) - len(b)) <= 2]
    assert sorted(map(tuple, found)) == sorted((a, b, d, rows[a], rows[b]) for a, b, d in near if d <= 2)


def test_case_padding_and_missing_texts(spark):
    raw = spark.createDataFrame([("Mug ",), ("MUG",), ("mugs",), ("NA",), (None,), ("N",)], "Description string")
    assert [tuple(r) for r in similar.similar_descriptions(raw).collect()] == [("MUG", "MUGS", 1, 2, 1)]


def follows(bought: list, items: tuple) -> bool:
    at = datetime.min
    for item in items:
        at = min((t for t, x in bought if x == item and t > at), default=None)
        if at is None:
            return False
    return True


def test_sequences_match_brute_force(spark):
    pick, start = random.Random(3), datetime(2023, 1, 1)
    lines = [(float(c), pick.choice("AAABBCDE"), start + timedelta(days=pick.randint(0, 6))) for c in range(20) for _ in range(pick.randint(1, 9))]
    lines += lines[:5] + [(3.0, "A", None)]
    bought = defaultdict(list)
    for c, item, t in lines:
        if t:
            bought[c].append((t, item))
    expected, level = {}, [(x,) for x in "ABCDE"]
    while level:
        counts = {items + (x,): sum(follows(b, items + (x,)) for b in bought.values()) for items in level for x in "ABCDE"}
        level = [items for items, n in counts.items() if n >= max(2, len(bought) / 5)]
        expected |= {items: counts[items] for items in level}
    found = sequences.purchase_sequences(spark.createDataFrame(lines, "CustomerID double, StockCode string, InvoiceDate timestamp_ntz")).collect()
    assert {tuple(r["items"]): r.customers for r in found} == expected and len(found) == len(expected)
    assert any(len(items) > 2 for items in expected) and ("A", "B") in expected
    assert all(r.share == r.customers / len(bought) for r in found)


def test_sequences_are_counted_without_listing_them_by_customer(spark, monkeypatch):
    """A customer follows hundreds of sequences of 30 products bought one after another."""
    pick, start, kept, keep = random.Random(5), datetime(2023, 1, 1), [], sequences.materialize
    monkeypatch.setattr(sequences, "materialize", lambda df: kept.append(keep(df)) or kept[-1])
    lines = [(float(c), f"P{x}", start + timedelta(days=day)) for c in range(200) for day, x in enumerate(pick.sample(range(30), 30))]
    found = sequences.purchase_sequences(spark.createDataFrame(lines, "CustomerID double, StockCode string, InvoiceDate timestamp_ntz"))
    assert found.where("size(items) = 2").count() == 30 * 29
    assert kept and all(df.count() < len(lines) for df in kept)
