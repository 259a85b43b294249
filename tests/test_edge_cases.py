"""A fifteen-line CSV export with a tie, quotes, a Latin-1 letter, returns, a free
sample, a guest line and a missing description; expected values worked out by hand.
The lines are made up for the test."""

import pytest

from tillroll.operators import cleaning, marts, ranking, rfm
from tillroll.sources import files

EXPORT = """InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country,FileId
1001,A1,Blue mug,4,1/5/2011 9:00,2.50,1.0,United Kingdom,1
1001,A2,"Frame 7"" oak, £",1,1/5/2011 9:00,30.00,1.0,United Kingdom,1
1002,A1,Blue mug,6,2/1/2011 10:30,2.50,2.0,United Kingdom,1
1002,A3,Candle,5,2/1/2011 10:30,4.00,2.0,United Kingdom,1
1002,A4,Doormat,2,2/1/2011 10:30,7.50,2.0,United Kingdom,1
1002,A5,Egg cup,8,2/1/2011 10:30,1.25,2.0,United Kingdom,1
1002,A6,Fan,2,2/1/2011 10:30,5.00,2.0,United Kingdom,1
1003,B1, tea towel ,3,3/2/2011 8:15,4.00,3.0,France,1
1004,B2,Lamp,1,3/9/2011 14:00,50.00,3.0,USA,1
1005,B3,Kite,2,4/1/2011 12:00,3.25,4.0,Norway,1
1006,A1,Blue mug,9,4/2/2011 12:00,2.50,,Germany,1
C1007,A1,Blue mug,-2,4/3/2011 12:00,2.50,1.0,United Kingdom,1
1008,A1,Blue mug,0,4/4/2011 12:00,2.50,1.0,United Kingdom,1
1009,B4,,2,4/5/2011 12:00,1.00,4.0,Norway,1
1010,B5,Sample,1,4/6/2011 12:00,0.00,5.0,Germany,1
"""

SEED = [
    ("United Kingdom", "Premium", "Europe"),
    ("Germany", "High", "Europe"),
    ("France", "High", "Europe"),
    ("Australia", "High", "APAC"),
    ("Japan", "Medium", "APAC"),
    ("USA", "Premium", "Americas"),
    ("Singapore", "High", "APAC"),
]


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("export") / "lines.csv"
    path.write_bytes(EXPORT.encode("latin-1"))
    return files.read_csv(spark, str(path))


def test_csv_keeps_quotes_commas_and_latin1(raw):
    descriptions = {r.Description for r in raw.collect()}
    assert 'Frame 7" oak, £' in descriptions
    assert " tea towel " in descriptions
    assert raw.count() == 15


def test_cleaning_counts(raw):
    assert cleaning.clean_basic(raw).count() == 12
    assert cleaning.clean_strict(raw).count() == 10


def test_top_products_cloud(spark, raw):
    out = ranking.top_products(cleaning.clean_strict(raw), ranking.customer_tier_lookup(spark))
    rows = {(r.Country, r.Rank): (r.StockCode, r.TotalRevenue, r.CustomerTier) for r in out.collect()}
    assert len(rows) == 8
    uk = [rows[("United Kingdom", k)][:2] for k in range(1, 6)]
    assert uk == [("A2", 30.0), ("A1", 25.0), ("A3", 20.0), ("A4", 15.0), ("A5", 10.0)]
    assert rows[("France", 1)] == ("B1", 12.0, "Low")
    assert rows[("USA", 1)] == ("B2", 50.0, "Unknown")
    assert rows[("Norway", 1)] == ("B3", 6.5, "Unknown")


def test_top_products_local(spark, raw):
    out = ranking.top_products_local(cleaning.clean_basic(raw), ranking.customer_tier_lookup(spark))
    rows = {(r.Country, r.Rank): r for r in out.collect()}
    assert len(rows) == 10
    assert (rows[("Germany", 1)].StockCode, rows[("Germany", 1)].TotalRevenue) == ("B5", 0.0)
    assert rows[("Germany", 1)].CustomerTier == "Medium"
    assert rows[("Norway", 2)].Description is None and rows[("Norway", 2)].TotalRevenue == 2.0
    assert rows[("USA", 1)].CustomerTier is None


def test_rfm_and_staging(raw):
    table = rfm.customer_rfm(cleaning.clean_strict(raw))
    got = {(r.CustomerID, r.Country): (r.Monetary, r.Frequency) for r in table.collect()}
    assert got == {
        (2.0, "United Kingdom"): (70.0, 5),
        (3.0, "USA"): (50.0, 1),
        (1.0, "United Kingdom"): (40.0, 2),
        (3.0, "France"): (12.0, 1),
        (4.0, "Norway"): (6.5, 1),
    }
    staged = {r.CustomerId: r.Country for r in rfm.stg_customer_rfm(table).collect()}
    assert staged == {1: "United Kingdom", 2: "United Kingdom", 3: "USA", 4: "Norway"}


def _marts(spark, raw, match):
    strict = cleaning.clean_strict(raw)
    products = marts.stg_product_revenue(ranking.top_products(strict, ranking.customer_tier_lookup(spark)))
    customers = rfm.stg_customer_rfm(rfm.customer_rfm(strict))
    perf = marts.country_performance(products, customers, match)
    seed = spark.createDataFrame(SEED, "Country string, Tier string, Region string")
    return perf, marts.country_tier_analysis(perf, seed, match)


def test_marts_normalized(spark, raw):
    perf, tiers = _marts(spark, raw, marts.NORMALIZED)
    got = {r.Country: (r.TopProduct, r.TotalRevenue, r.CustomerCount, r.AvgCustomerSpend, r.AvgOrderFrequency)
           for r in perf.collect()}
    assert got == {
        "USA": ("LAMP", 50.0, 1, 50.0, 1.0),
        "UNITED KINGDOM": ('FRAME 7" OAK, £', 30.0, 2, 55.0, 3.5),
        "FRANCE": ("TEA TOWEL", 12.0, None, None, None),
        "NORWAY": ("KITE", 6.5, 1, 6.5, 1.0),
    }
    assert [r.Country for r in perf.collect()] == ["USA", "UNITED KINGDOM", "FRANCE", "NORWAY"]
    tier = {r.Country: (r.Tier, r.Region) for r in tiers.collect()}
    assert tier == {"USA": ("Premium", "Americas"), "UNITED KINGDOM": ("Premium", "Europe"),
                    "FRANCE": ("High", "Europe"), "NORWAY": (None, None)}


def test_marts_exact(spark, raw):
    perf, tiers = _marts(spark, raw, marts.EXACT)
    rows = {r.Country: r for r in perf.collect()}
    assert rows["USA"].row_id == "b30b81b2847e545bb66fa22adb0f05fa"
    assert rows["USA"].CustomerCount == 1
    assert all(rows[c].CustomerCount is None for c in ("UNITED KINGDOM", "FRANCE", "NORWAY"))
    matched = {r.Country for r in tiers.collect() if r.Tier is not None}
    assert matched == {"USA"}


def test_bad_dates_fail_only_when_kept(spark):
    # Made-up lines: one bad date on a kept line, one on a line cleaning drops.
    schema = ("InvoiceNo string, StockCode string, Description string, Quantity bigint, InvoiceDate string, "
              "UnitPrice double, CustomerID double, Country string, FileId bigint")
    dropped = spark.createDataFrame([("1", "A", "Mug", -1, "13/45/2011 9:00", 1.0, 1.0, "France", 1)], schema)
    assert cleaning.clean_strict(dropped).count() == 0
    kept = spark.createDataFrame([("2", "A", "Mug", 1, "13/45/2011 9:00", 1.0, 1.0, "France", 1),
                                  ("3", "B", "Cup", 1, "1/2/2011 9:00", 1.0, 1.0, "France", 1)], schema)
    with pytest.raises(Exception):
        cleaning.clean_strict(kept).collect()
    cleaned, rejected = cleaning.quarantine_lines(kept)
    assert [r.reason for r in rejected.collect()] == ["date_unparseable"]
    assert [r.InvoiceNo for r in cleaned.collect()] == ["3"]
