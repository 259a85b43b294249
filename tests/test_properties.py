"""Properties: partitioning does not change results, totals reconcile, brute force agrees."""

from itertools import combinations

from pyspark.sql import functions as F

from tillroll.operators import baskets, cleaning, ranking, rfm
from tillroll.sources import tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: [(v is None, str(v)) for v in row])


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    raw = tables.retail_lines(spark, small_dir)
    lookup = ranking.customer_tier_lookup(spark)
    one = ranking.top_products(cleaning.clean_strict(raw.coalesce(1)), lookup)
    many = ranking.top_products(cleaning.clean_strict(raw.repartition(13)), lookup)
    assert _rows(one) == _rows(many)
    r1 = rfm.customer_rfm(cleaning.clean_strict(raw.coalesce(1)))
    r2 = rfm.customer_rfm(cleaning.clean_strict(raw.repartition(7, "Country")))
    assert _rows(r1) == _rows(r2)


def test_rfm_spend_reconciles_with_lines(spark, small_dir):
    strict = cleaning.clean_strict(tables.retail_lines(spark, small_dir))
    total_lines = strict.agg(F.sum(F.col("TotalPrice").cast("decimal(28,6)"))).first()[0]
    total_rfm = rfm.customer_rfm(strict).agg(F.sum(F.col("Monetary").cast("decimal(28,6)"))).first()[0]
    assert abs(float(total_lines) - float(total_rfm)) < 1e-3
    assert rfm.customer_rfm(strict).agg(F.sum("Frequency")).first()[0] == strict.count()


def test_itemsets_and_pairs_match_brute_force(spark):
    # Made-up baskets; an invoice line is repeated to check that repeats do not count twice.
    baskets_in = {"i1": "ABC", "i2": "AB", "i3": "ABD", "i4": "CD", "i5": "A", "i6": "BC", "i7": "ABC"}
    rows = [(inv, item) for inv, items in baskets_in.items() for item in items] + [("i1", "A")]
    lines = spark.createDataFrame(rows, "InvoiceNo string, StockCode string")
    n = len(baskets_in)
    sets = {tuple(r.items): r.freq for r in baskets.frequent_itemsets(lines, share_per_mille=300).collect()}
    threshold = max(2, -(-300 * n // 1000))
    expected = {}
    universe = sorted(set("ABCD"))
    for size in range(1, 5):
        for combo in combinations(universe, size):
            freq = sum(1 for items in baskets_in.values() if set(combo) <= set(items))
            if freq >= threshold:
                expected[combo] = freq
    assert sets == expected
    pairs = {(r.item_a, r.item_b): r for r in baskets.product_pairs(lines, share_per_mille=300).collect()}
    assert set(pairs) == {k for k in expected if len(k) == 2}
    ab = pairs[("A", "B")]
    assert ab.pair_invoices == 4 and abs(ab.support - 4 / n) < 1e-12
    assert abs(ab.confidence_ab - 4 / 5) < 1e-12 and abs(ab.lift - (4 / n) / ((5 / n) * (5 / n))) < 1e-12


def test_sets_are_counted_over_many_blocks_and_steps(spark, monkeypatch):
    monkeypatch.setattr(baskets, "BLOCK_BASKETS", 3)
    monkeypatch.setattr(baskets, "MOST_CANDIDATES", 2)
    # Made-up baskets: the products of basket i are the letters whose number doesn't divide i.
    held = {i: [c for k, c in enumerate("ABCDE", start=2) if i % k] for i in range(1, 41)}
    lines = spark.createDataFrame([(str(i), c) for i, items in held.items() for c in items], "InvoiceNo string, StockCode string")
    n = sum(map(bool, held.values()))
    every = [c for size in range(1, 6) for c in combinations("ABCDE", size)]
    expected = {c: f for c in every if 1000 * (f := sum(set(c) <= set(items) for items in held.values())) >= 300 * n}
    assert {tuple(r["items"]): r.freq for r in baskets.frequent_itemsets(lines, share_per_mille=300).collect()} == expected
