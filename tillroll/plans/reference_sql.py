"""Independent SQL statements of what the batch jobs return, for DuckDB.

Each constant is a complete query over views named after the input tables
(``retail_lines``, ``landed_files``, ``country_tiers``, ``rfm_loads``,
``legacy_cleaned``). Tests run them in DuckDB and compare with the Spark jobs, so
they are written directly from the job descriptions, not from the Spark code.
Money is summed as DECIMAL and means are rounded with integer arithmetic on cents,
so both engines round the same way.
"""

from __future__ import annotations

# White space stripped around countries and descriptions (RE2 syntax).
_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _clean(expr: str) -> str:
    return f"regexp_replace(upper({expr}), '^{_WS}+|{_WS}+$', '', 'g')"


def _exact(q: str = "Quantity", p: str = "UnitPrice") -> str:
    return f"CAST({q} AS DECIMAL(18,0)) * CAST({p} AS DECIMAL(18,6))"


def _mean_cents(expr: str, scale_to_cents: str) -> str:
    """Exact mean rounded half away from zero to 2 places, via integer cents."""
    cents = f"CAST({scale_to_cents} AS HUGEINT)"
    s = f"sum({cents})"
    n = f"count({expr})"
    return f"CASE WHEN {n} > 0 THEN sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) / 100.0 END"


NORMALIZED_LINES = """
norm AS (
  SELECT InvoiceNo, StockCode,
         CASE WHEN Description = 'NA' THEN NULL ELSE Description END AS Description,
         Quantity, InvoiceDate,
         CASE WHEN isnan(UnitPrice) THEN NULL ELSE UnitPrice END AS UnitPrice,
         CustomerID, Country, FileId
  FROM retail_lines)"""

STRICT_LINES = NORMALIZED_LINES + """,
strict AS (
  SELECT InvoiceNo, StockCode, Description, Quantity,
         CAST(strptime(InvoiceDate, '%m/%d/%Y %H:%M') AS TIMESTAMP) AS InvoiceDate,
         UnitPrice, CustomerID, Country, FileId, Quantity * UnitPrice AS TotalPrice
  FROM norm
  WHERE CustomerID IS NOT NULL AND Description IS NOT NULL AND Quantity > 0 AND UnitPrice > 0)"""

BASIC_LINES = NORMALIZED_LINES + """,
basic AS (
  SELECT InvoiceNo, StockCode, Description, Quantity,
         CAST(strptime(InvoiceDate, '%m/%d/%Y %H:%M') AS TIMESTAMP) AS InvoiceDate,
         UnitPrice, CustomerID, Country, FileId
  FROM norm
  WHERE CustomerID IS NOT NULL AND Quantity > 0)"""

TIERS = """
tiers(TierCountry, CustomerTier) AS (VALUES ('United Kingdom', 'High'), ('Germany', 'Medium'), ('France', 'Low'))"""

_RANKED = """
agg AS (
  SELECT Country, StockCode, Description, {revenue} AS rev, count(*) AS OrderCount
  FROM {source} GROUP BY Country, StockCode, Description),
ranked AS (
  SELECT a.Country, a.StockCode, a.Description, {tier} AS CustomerTier,
         CAST(a.rev AS DOUBLE) AS TotalRevenue, a.OrderCount,
         CAST(row_number() OVER (PARTITION BY a.Country ORDER BY a.rev DESC NULLS LAST,
              a.StockCode ASC NULLS LAST, a.Description ASC NULLS LAST) AS INTEGER) AS Rank
  FROM agg a LEFT JOIN tiers t ON a.Country = t.TierCountry)"""

RANKED_STRICT = STRICT_LINES + "," + TIERS + "," + _RANKED.format(
    revenue=f"round(sum({_exact()}), 2)", source="strict", tier="coalesce(t.CustomerTier, 'Unknown')"
)

RANKED_BASIC = BASIC_LINES + "," + TIERS + "," + _RANKED.format(
    revenue=f"sum({_exact()})", source="basic", tier="t.CustomerTier"
)

RFM = STRICT_LINES + f""",
rfm AS (
  SELECT CustomerID, Country, CAST(sum({_exact()}) AS DOUBLE) AS Monetary,
         count(*) AS Frequency, max(InvoiceDate) AS LastPurchaseRecency
  FROM strict GROUP BY CustomerID, Country)"""

STG_CUSTOMERS = RFM + """,
stg_c AS (
  SELECT CAST(CustomerID AS BIGINT) AS CustomerId, Country,
         CAST(round(CAST(Monetary AS DECIMAL(38,6)), 2) AS DOUBLE) AS Monetary,
         Frequency, LastPurchaseRecency
  FROM rfm
  QUALIFY row_number() OVER (PARTITION BY CAST(CustomerID AS BIGINT)
          ORDER BY round(CAST(Monetary AS DECIMAL(38,6)), 2) DESC NULLS LAST,
                   LastPurchaseRecency DESC NULLS LAST, Country ASC NULLS LAST) = 1)"""

STAGED = STG_CUSTOMERS + "," + TIERS + "," + _RANKED.format(
    revenue=f"round(sum({_exact()}), 2)", source="strict", tier="coalesce(t.CustomerTier, 'Unknown')"
) + f""",
stg_p AS (
  SELECT {_clean('Country')} AS Country, StockCode, {_clean('Description')} AS Description,
         CustomerTier, CAST(round(CAST(TotalRevenue AS DECIMAL(38,6)), 2) AS DOUBLE) AS TotalRevenue,
         OrderCount, Rank AS ProductRank
  FROM ranked WHERE Rank <= 5)"""


def _metrics(country_expr: str) -> str:
    return f""",
metrics AS (
  SELECT {country_expr} AS MCountry, count(DISTINCT CustomerId) AS CustomerCount,
         {_mean_cents('Monetary', 'CAST(Monetary AS DECIMAL(28,2)) * 100')} AS AvgCustomerSpend,
         {_mean_cents('Frequency', 'Frequency * 100')} AS AvgOrderFrequency
  FROM stg_c GROUP BY 1)"""


def _performance(country_expr: str) -> str:
    return STAGED + _metrics(country_expr) + """,
perf AS (
  SELECT md5(coalesce(p.Country, '_dbt_utils_surrogate_key_null_') || '-' ||
             coalesce(p.Description, '_dbt_utils_surrogate_key_null_')) AS row_id,
         p.Country, p.Description AS TopProduct, p.TotalRevenue,
         m.CustomerCount, CAST(m.AvgCustomerSpend AS DOUBLE) AS AvgCustomerSpend,
         CAST(m.AvgOrderFrequency AS DOUBLE) AS AvgOrderFrequency
  FROM stg_p p LEFT JOIN metrics m ON p.Country = m.MCountry
  WHERE p.ProductRank = 1)"""


def _tier_analysis(country_expr: str, seed_key: str) -> str:
    return "WITH " + _performance(country_expr) + f"""
SELECT f.Country, f.TopProduct, f.TotalRevenue, s.Tier, f.CustomerCount, s.Region, f.AvgCustomerSpend
FROM perf f LEFT JOIN country_tiers s ON f.Country = {seed_key}
ORDER BY f.TotalRevenue DESC NULLS LAST"""


CLEAN_STRICT_SQL = "WITH " + STRICT_LINES + "\nSELECT * FROM strict"

CLEAN_BASIC_SQL = "WITH " + BASIC_LINES + "\nSELECT * FROM basic"

PRODUCT_REVENUE_AGG_SQL = "WITH " + STRICT_LINES + "," + TIERS + f"""
SELECT s.Country, StockCode, Description, coalesce(t.CustomerTier, 'Unknown') AS CustomerTier,
       CAST(round(sum({_exact()}), 2) AS DOUBLE) AS TotalRevenue, count(*) AS OrderCount
FROM strict s LEFT JOIN tiers t ON s.Country = t.TierCountry
GROUP BY s.Country, StockCode, Description, t.CustomerTier"""

TOP_PRODUCTS_SQL = "WITH " + RANKED_STRICT + "\nSELECT * FROM ranked WHERE Rank <= 5"

TOP_PRODUCTS_LOCAL_SQL = "WITH " + RANKED_BASIC + "\nSELECT * FROM ranked WHERE Rank <= 5"

CUSTOMER_RFM_SQL = "WITH " + RFM + "\nSELECT * FROM rfm"

TOP_SPENDERS_SQL = "WITH " + RFM + """
SELECT CAST(row_number() OVER (ORDER BY Monetary DESC NULLS LAST, CustomerID ASC NULLS LAST,
            Country ASC NULLS LAST) AS INTEGER) AS position, *
FROM rfm
ORDER BY Monetary DESC NULLS LAST, CustomerID ASC NULLS LAST, Country ASC NULLS LAST
LIMIT 10"""

STG_PRODUCT_REVENUE_SQL = "WITH " + STAGED + "\nSELECT * FROM stg_p"

STG_CUSTOMER_RFM_SQL = "WITH " + STG_CUSTOMERS + "\nSELECT * FROM stg_c"

COUNTRY_CUSTOMER_METRICS_SQL = "WITH " + STG_CUSTOMERS + _metrics(_clean("Country")) + """
SELECT MCountry AS Country, CustomerCount, CAST(AvgCustomerSpend AS DOUBLE) AS AvgCustomerSpend,
       CAST(AvgOrderFrequency AS DOUBLE) AS AvgOrderFrequency
FROM metrics"""

COUNTRY_PERFORMANCE_SQL = "WITH " + _performance(_clean("Country")) + "\nSELECT * FROM perf ORDER BY TotalRevenue DESC NULLS LAST"

COUNTRY_PERFORMANCE_EXACT_SQL = "WITH " + _performance("Country") + "\nSELECT * FROM perf ORDER BY TotalRevenue DESC NULLS LAST"

COUNTRY_TIER_ANALYSIS_SQL = _tier_analysis(_clean("Country"), _clean("s.Country"))

COUNTRY_TIER_ANALYSIS_EXACT_SQL = _tier_analysis("Country", "s.Country")

SEED_LOAD_SQL = "SELECT CAST(Country AS VARCHAR) AS Country, CAST(Tier AS VARCHAR) AS Tier, CAST(Region AS VARCHAR) AS Region FROM country_tiers"

MULTI_COUNTRY_CUSTOMERS_SQL = "WITH " + STG_CUSTOMERS + """,
many AS (
  SELECT CAST(CustomerID AS BIGINT) AS CustomerId, count(*) AS country_count,
         round(sum(CAST(Monetary AS DECIMAL(38,6))), 2) AS total
  FROM rfm GROUP BY 1 HAVING count(*) >= 2)
SELECT m.CustomerId, m.country_count, CAST(m.total AS DOUBLE) AS total_monetary,
       c.Country AS kept_country, c.Monetary AS kept_monetary,
       CAST(round(m.total - CAST(c.Monetary AS DECIMAL(38,2)), 2) AS DOUBLE) AS discarded_monetary
FROM many m JOIN stg_c c USING (CustomerId)"""

MONTHLY_COUNTRY_REVENUE_SQL = "WITH " + STRICT_LINES + f"""
SELECT {_clean('Country')} AS Country, CAST(date_trunc('month', InvoiceDate) AS DATE) AS month,
       CAST(round(sum(CAST(TotalPrice AS DECIMAL(28,6))), 2) AS DOUBLE) AS revenue,
       count(*) AS lines, count(DISTINCT InvoiceNo) AS invoices, count(DISTINCT CustomerID) AS customers
FROM strict WHERE InvoiceDate IS NOT NULL
GROUP BY 1, 2"""

INVOICE_SUMMARY_SQL = "WITH " + STRICT_LINES + """
SELECT InvoiceNo, min(CustomerID) AS CustomerID, min(Country) AS Country, min(InvoiceDate) AS InvoiceDate,
       count(*) AS lines, CAST(sum(Quantity) AS BIGINT) AS units,
       CAST(round(sum(CAST(TotalPrice AS DECIMAL(28,6))), 2) AS DOUBLE) AS value
FROM strict GROUP BY InvoiceNo"""

RETURNS_SUMMARY_SQL = "WITH " + NORMALIZED_LINES + f""",
flagged AS (SELECT *, coalesce(starts_with(InvoiceNo, 'C'), false) AS is_return FROM norm)
SELECT StockCode, count(*) FILTER (WHERE is_return) AS return_lines,
       CAST(-sum(Quantity) FILTER (WHERE is_return) AS BIGINT) AS returned_units,
       CAST(round(-sum({_exact()}) FILTER (WHERE is_return), 2) AS DOUBLE) AS returned_value,
       CAST(coalesce(sum(Quantity) FILTER (WHERE NOT is_return AND Quantity > 0), 0) AS BIGINT) AS sold_units
FROM flagged GROUP BY StockCode
HAVING count(*) FILTER (WHERE is_return) > 0"""

DUPLICATE_LINE_REPORT_SQL = """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, FileId,
       count(*) AS copies
FROM retail_lines
GROUP BY ALL HAVING count(*) > 1"""

DESCRIPTION_VARIANTS_SQL = """
WITH d AS (SELECT StockCode, CASE WHEN Description = 'NA' THEN NULL ELSE Description END AS Description
           FROM retail_lines)
SELECT StockCode, count(DISTINCT Description) AS variants,
       list_sort(list(DISTINCT Description)) AS descriptions, count(*) AS lines
FROM d WHERE Description IS NOT NULL
GROUP BY StockCode HAVING count(DISTINCT Description) >= 2"""

LATE_LINE_REPORT_SQL = """
WITH lines AS (
  SELECT FileId, CAST(try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') AS TIMESTAMP) AS t FROM retail_lines),
newest AS (SELECT FileId, max(t) AS newest FROM lines GROUP BY FileId),
prior AS (
  SELECT f.FileId, max(n.newest) OVER (PARTITION BY f.Feed ORDER BY f.LandedAt, f.FileId
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM landed_files f LEFT JOIN newest n USING (FileId)),
counts AS (
  SELECT l.FileId, count(*) AS line_count, count(*) FILTER (WHERE l.t < p.prior_max) AS late_count
  FROM lines l JOIN prior p USING (FileId) GROUP BY l.FileId)
SELECT f.FileId, f.Feed, f.LandedAt, coalesce(c.line_count, 0) AS line_count, coalesce(c.late_count, 0) AS late_count
FROM landed_files f LEFT JOIN counts c USING (FileId)"""

NULL_PROFILE_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE InvoiceNo IS NULL) AS InvoiceNo,
         count(*) FILTER (WHERE StockCode IS NULL) AS StockCode,
         count(*) FILTER (WHERE Description IS NULL OR Description = 'NA') AS Description,
         count(*) FILTER (WHERE Quantity IS NULL) AS Quantity,
         count(*) FILTER (WHERE InvoiceDate IS NULL) AS InvoiceDate,
         count(*) FILTER (WHERE UnitPrice IS NULL OR isnan(UnitPrice)) AS UnitPrice,
         count(*) FILTER (WHERE CustomerID IS NULL OR isnan(CustomerID)) AS CustomerID,
         count(*) FILTER (WHERE Country IS NULL) AS Country,
         count(*) FILTER (WHERE FileId IS NULL) AS FileId
  FROM retail_lines)
SELECT column_name, null_count FROM (UNPIVOT c ON COLUMNS(*) INTO NAME column_name VALUE null_count)
WHERE null_count > 0"""

ANY_VIOLATION_SQL = """
WITH c AS (SELECT count(*) FILTER (WHERE Quantity <= 0) AS q,
                  count(*) FILTER (WHERE UnitPrice <= 0 AND NOT isnan(UnitPrice)) AS p FROM retail_lines)
SELECT 'Quantity' AS column_name, q AS violating_rows, q > 0 AS any_violation FROM c
UNION ALL
SELECT 'UnitPrice', p, p > 0 FROM c"""

TABLE_SHAPE_SQL = """
SELECT 'retail_lines' AS table_name, (SELECT count(*) FROM retail_lines) AS row_count, 9 AS column_count
UNION ALL SELECT 'landed_files', (SELECT count(*) FROM landed_files), 4
UNION ALL SELECT 'country_tiers', (SELECT count(*) FROM country_tiers), 3
UNION ALL SELECT 'rfm_loads', (SELECT count(*) FROM rfm_loads), 7
UNION ALL SELECT 'legacy_cleaned', (SELECT count(*) FROM legacy_cleaned), 9"""

CHECK_NOT_NULL_SQL = "WITH " + STAGED + """
SELECT 'stg_product_revenue' AS model, 'Country' AS column_name, count(*) FILTER (WHERE Country IS NULL) AS failures FROM stg_p
UNION ALL SELECT 'stg_product_revenue', 'TotalRevenue', count(*) FILTER (WHERE TotalRevenue IS NULL) FROM stg_p
UNION ALL SELECT 'stg_product_revenue', 'ProductRank', count(*) FILTER (WHERE ProductRank IS NULL) FROM stg_p
UNION ALL SELECT 'stg_customer_rfm', 'CustomerId', count(*) FILTER (WHERE CustomerId IS NULL) FROM stg_c
UNION ALL SELECT 'stg_customer_rfm', 'Country', count(*) FILTER (WHERE Country IS NULL) FROM stg_c
UNION ALL SELECT 'stg_customer_rfm', 'Monetary', count(*) FILTER (WHERE Monetary IS NULL) FROM stg_c
UNION ALL SELECT 'stg_customer_rfm', 'Frequency', count(*) FILTER (WHERE Frequency IS NULL) FROM stg_c"""

CHECK_BETWEEN_SQL = "WITH " + STAGED + """
SELECT 'stg_product_revenue' AS model, 'TotalRevenue' AS column_name, 0.0 AS min_value, 1000000.0 AS max_value,
       count(*) FILTER (WHERE TotalRevenue < 0 OR TotalRevenue > 1000000) AS failures FROM stg_p
UNION ALL SELECT 'stg_product_revenue', 'ProductRank', 1.0, 5.0,
       count(*) FILTER (WHERE ProductRank < 1 OR ProductRank > 5) FROM stg_p
UNION ALL SELECT 'stg_customer_rfm', 'Monetary', 0.0, 10000000.0,
       count(*) FILTER (WHERE Monetary < 0 OR Monetary > 10000000) FROM stg_c
UNION ALL SELECT 'stg_customer_rfm', 'Frequency', 1.0, 10000.0,
       count(*) FILTER (WHERE Frequency < 1 OR Frequency > 10000) FROM stg_c"""

CHECK_LENGTH_BETWEEN_SQL = "WITH " + STAGED + """
SELECT Country, CAST(length(Country) AS INTEGER) AS char_length, count(*) AS rows
FROM stg_p WHERE length(Country) < 2 OR length(Country) > 50 GROUP BY Country"""

CHECK_NO_NEGATIVE_REVENUE_SQL = "WITH " + STAGED + "\nSELECT * FROM stg_p WHERE TotalRevenue < 0"

CHECK_RANK_AT_MOST_5_SQL = "WITH " + STAGED + "\nSELECT * FROM stg_p WHERE ProductRank > 5"

CHECK_UNIQUE_CUSTOMER_SQL = """
SELECT CAST(CustomerID AS BIGINT) AS CustomerId, count(*) AS occurrences
FROM rfm_loads
WHERE LoadId = (SELECT max(LoadId) FROM rfm_loads) AND CustomerID IS NOT NULL
GROUP BY 1 HAVING count(*) > 1"""

QUALITY_REPORT_SQL = "WITH " + STAGED + """,
t AS (
  SELECT 'stg_product_revenue' AS model, 'not_null' AS "check", 'Country' AS column_name,
         count(*) FILTER (WHERE Country IS NULL) AS failures FROM stg_p
  UNION ALL SELECT 'stg_product_revenue', 'not_null', 'TotalRevenue', count(*) FILTER (WHERE TotalRevenue IS NULL) FROM stg_p
  UNION ALL SELECT 'stg_product_revenue', 'not_null', 'ProductRank', count(*) FILTER (WHERE ProductRank IS NULL) FROM stg_p
  UNION ALL SELECT 'stg_product_revenue', 'length_between', 'Country',
         count(*) FILTER (WHERE length(Country) < 2 OR length(Country) > 50) FROM stg_p
  UNION ALL SELECT 'stg_product_revenue', 'between', 'TotalRevenue',
         count(*) FILTER (WHERE TotalRevenue < 0 OR TotalRevenue > 1000000) FROM stg_p
  UNION ALL SELECT 'stg_product_revenue', 'between', 'ProductRank',
         count(*) FILTER (WHERE ProductRank < 1 OR ProductRank > 5) FROM stg_p
  UNION ALL SELECT 'stg_product_revenue', 'no_negative_revenue', 'TotalRevenue', count(*) FILTER (WHERE TotalRevenue < 0) FROM stg_p
  UNION ALL SELECT 'stg_product_revenue', 'rank_at_most_5', 'ProductRank', count(*) FILTER (WHERE ProductRank > 5) FROM stg_p
  UNION ALL SELECT 'stg_customer_rfm', 'not_null', 'CustomerId', count(*) FILTER (WHERE CustomerId IS NULL) FROM stg_c
  UNION ALL SELECT 'stg_customer_rfm', 'not_null', 'Country', count(*) FILTER (WHERE Country IS NULL) FROM stg_c
  UNION ALL SELECT 'stg_customer_rfm', 'not_null', 'Monetary', count(*) FILTER (WHERE Monetary IS NULL) FROM stg_c
  UNION ALL SELECT 'stg_customer_rfm', 'not_null', 'Frequency', count(*) FILTER (WHERE Frequency IS NULL) FROM stg_c
  UNION ALL SELECT 'stg_customer_rfm', 'unique', 'CustomerId',
         (SELECT count(*) FROM (SELECT CustomerId FROM stg_c WHERE CustomerId IS NOT NULL
                                GROUP BY CustomerId HAVING count(*) > 1))
  UNION ALL SELECT 'stg_customer_rfm', 'between', 'Monetary',
         count(*) FILTER (WHERE Monetary < 0 OR Monetary > 10000000) FROM stg_c
  UNION ALL SELECT 'stg_customer_rfm', 'between', 'Frequency',
         count(*) FILTER (WHERE Frequency < 1 OR Frequency > 10000) FROM stg_c)
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM t"""

ROW_COUNT_GATE_SQL = "WITH " + RANKED_STRICT + """,
c AS (SELECT 'cleaned_input' AS stage, (SELECT count(*) FROM strict) AS row_count, 100000 AS min_rows
      UNION ALL SELECT 'ranked_products', (SELECT count(*) FROM ranked WHERE Rank <= 5), 10
      UNION ALL SELECT 'customer_rfm', (SELECT count(*) FROM (SELECT DISTINCT CustomerID, Country FROM strict)), 100)
SELECT stage, row_count, CAST(min_rows AS BIGINT) AS min_rows,
       CASE WHEN row_count = 0 THEN 'error' WHEN row_count < min_rows THEN 'warning' ELSE 'pass' END AS outcome
FROM c"""

VALIDATE_TRANSACTIONS_SQL = "WITH " + STRICT_LINES + """,
a AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE CustomerID IS NULL OR isnan(CustomerID)) AS n_cust,
             count(*) FILTER (WHERE InvoiceDate IS NULL) AS n_date,
             count(*) FILTER (WHERE Quantity IS NULL) AS n_qty,
             count(*) FILTER (WHERE UnitPrice IS NULL OR isnan(UnitPrice)) AS n_price,
             count(*) FILTER (WHERE TotalPrice IS NULL OR isnan(TotalPrice)) AS n_total,
             count(*) FILTER (WHERE Quantity <= 0) AS np_qty,
             count(*) FILTER (WHERE UnitPrice <= 0) AS np_price
      FROM strict),
r AS (
  SELECT 'row_count' AS "check", NULL AS column_name, n AS value, CASE WHEN n = 0 THEN 'error' ELSE 'pass' END AS outcome FROM a
  UNION ALL SELECT 'present', c, 1, 'pass' FROM (VALUES ('CustomerID'), ('InvoiceDate'), ('Quantity'), ('UnitPrice'), ('TotalPrice')) v(c)
  UNION ALL SELECT 'null_count', 'CustomerID', n_cust, CASE WHEN n_cust > 0 THEN 'warning' ELSE 'pass' END FROM a
  UNION ALL SELECT 'null_count', 'InvoiceDate', n_date, CASE WHEN n_date > 0 THEN 'warning' ELSE 'pass' END FROM a
  UNION ALL SELECT 'null_count', 'Quantity', n_qty, CASE WHEN n_qty > 0 THEN 'warning' ELSE 'pass' END FROM a
  UNION ALL SELECT 'null_count', 'UnitPrice', n_price, CASE WHEN n_price > 0 THEN 'warning' ELSE 'pass' END FROM a
  UNION ALL SELECT 'null_count', 'TotalPrice', n_total, CASE WHEN n_total > 0 THEN 'warning' ELSE 'pass' END FROM a
  UNION ALL SELECT 'not_positive', 'Quantity', np_qty, CASE WHEN np_qty > 0 THEN 'error' ELSE 'pass' END FROM a
  UNION ALL SELECT 'not_positive', 'UnitPrice', np_price, CASE WHEN np_price > 0 THEN 'error' ELSE 'pass' END FROM a)
SELECT "check", CAST(column_name AS VARCHAR) AS column_name, CAST(value AS BIGINT) AS value, outcome FROM r"""

RFM_SCORES_SQL = "WITH " + STG_CUSTOMERS + """,
b AS (
  SELECT CustomerId, Frequency, Monetary,
         CAST(floor(date_diff('microsecond', LastPurchaseRecency,
              (SELECT max(LastPurchaseRecency) FROM stg_c) + INTERVAL 1 DAY) / 86400000000.0) AS INTEGER) AS recency_days,
         (SELECT count(*) FROM stg_c) AS n
  FROM stg_c),
s AS (
  SELECT CustomerId, recency_days,
         CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n) AS INTEGER) AS r_score,
         CAST(1 + floor(5 * (rank() OVER (ORDER BY Frequency) - 1) / n) AS INTEGER) AS f_score,
         CAST(1 + floor(5 * (rank() OVER (ORDER BY Monetary) - 1) / n) AS INTEGER) AS m_score
  FROM b)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_cell FROM s"""

BASKETS = STRICT_LINES + """,
baskets AS (SELECT DISTINCT InvoiceNo, StockCode FROM strict),
nb AS (SELECT count(DISTINCT InvoiceNo) AS n FROM baskets),
item AS (SELECT StockCode, count(*) AS c FROM baskets GROUP BY StockCode)"""

PRODUCT_PAIRS_SQL = "WITH " + BASKETS + """,
pairs AS (
  SELECT a.StockCode AS item_a, b.StockCode AS item_b, count(*) AS pair_invoices
  FROM baskets a JOIN baskets b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode < b.StockCode
  GROUP BY 1, 2)
SELECT p.item_a, p.item_b, p.pair_invoices,
       p.pair_invoices / nb.n AS support,
       p.pair_invoices / ia.c AS confidence_ab,
       p.pair_invoices / ib.c AS confidence_ba,
       (p.pair_invoices / nb.n) / ((ia.c / nb.n) * (ib.c / nb.n)) AS lift
FROM pairs p CROSS JOIN nb
JOIN item ia ON ia.StockCode = p.item_a
JOIN item ib ON ib.StockCode = p.item_b
WHERE p.pair_invoices >= greatest(2, 0.005 * nb.n)"""

APPROX_DISTINCT_CUSTOMERS_SQL = "WITH " + STRICT_LINES + f"""
SELECT {_clean('Country')} AS Country, count(DISTINCT CustomerID) AS approx_customers, count(*) AS lines
FROM strict GROUP BY 1"""

CSV_SCAN_LATIN1_SQL = """
SELECT CASE WHEN InvoiceNo IN ('NA', 'NaN', '') THEN NULL ELSE InvoiceNo END AS InvoiceNo,
       CASE WHEN StockCode IN ('NA', 'NaN', '') THEN NULL ELSE StockCode END AS StockCode,
       CASE WHEN Description IN ('NA', 'NaN', '') THEN NULL ELSE Description END AS Description,
       Quantity,
       CASE WHEN InvoiceDate IN ('NA', 'NaN', '') THEN NULL ELSE InvoiceDate END AS InvoiceDate,
       CASE WHEN isnan(UnitPrice) THEN NULL ELSE UnitPrice END AS UnitPrice,
       CASE WHEN isnan(CustomerID) THEN NULL ELSE CustomerID END AS CustomerID,
       CASE WHEN Country IN ('NA', 'NaN', '') THEN NULL ELSE Country END AS Country,
       FileId
FROM retail_lines"""

PARQUET_GLOB_SCAN_SQL = "SELECT * FROM retail_lines"

DOCUMENT_SINK_APPEND_SQL = "WITH " + RFM + "\nSELECT * FROM rfm UNION ALL SELECT * FROM rfm"

LOCAL_RFM_SQL = "WITH " + BASIC_LINES + f"""
SELECT CustomerID, Country, CAST(sum({_exact()}) AS DOUBLE) AS Monetary,
       count(*) AS Frequency, max(InvoiceDate) AS LastPurchaseRecency
FROM basic GROUP BY CustomerID, Country"""

STREAMING_DAILY_COUNTRY_REVENUE_SQL = "WITH " + STRICT_LINES + f""",
files AS (SELECT FileId, row_number() OVER (ORDER BY LandedAt, FileId) AS seq FROM landed_files),
lines AS (SELECT s.*, f.seq FROM strict s JOIN files f USING (FileId)),
file_max AS (SELECT seq, max(InvoiceDate) AS m FROM lines GROUP BY seq),
marks AS (SELECT seq, max(m) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                      - INTERVAL 2 DAY AS wm FROM file_max),
kept AS (SELECT l.* FROM lines l JOIN marks w USING (seq)
         WHERE w.wm IS NULL OR l.InvoiceDate IS NULL
            OR NOT (CAST(CAST(l.InvoiceDate AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY <= w.wm))
SELECT {_clean('Country')} AS Country, CAST(InvoiceDate AS DATE) AS day,
       CAST(round(sum(CAST(TotalPrice AS DECIMAL(28,6))), 2) AS DOUBLE) AS revenue, count(*) AS lines
FROM kept GROUP BY 1, 2"""

QUARANTINE_BAD_LINES_SQL = """
WITH r AS (
  SELECT *, CASE
      WHEN CustomerID IS NULL THEN 'customer_missing'
      WHEN Description IS NULL OR Description = 'NA' THEN 'description_missing'
      WHEN Quantity IS NULL OR Quantity <= 0 THEN 'quantity_not_positive'
      WHEN UnitPrice IS NULL OR isnan(UnitPrice) OR UnitPrice <= 0 THEN 'price_not_positive'
      WHEN InvoiceDate IS NOT NULL AND try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') IS NULL THEN 'date_unparseable'
    END AS reason
  FROM retail_lines)
SELECT * FROM r WHERE reason IS NOT NULL"""

REPAIR_NANOSECOND_TIMESTAMPS_SQL = """
SELECT InvoiceNo, StockCode, Description, Quantity,
       make_timestamp((InvoiceDate - ((InvoiceDate % 1000) + 1000) % 1000) // 1000) AS InvoiceDate,
       UnitPrice, CustomerID, Country,
       make_timestamp((ExportedAt - ((ExportedAt % 1000) + 1000) % 1000) // 1000) AS ExportedAt
FROM legacy_cleaned"""

COHORT_RETENTION_SQL = "WITH " + STRICT_LINES + """,
active AS (SELECT DISTINCT CAST(CustomerID AS BIGINT) AS CustomerId,
                  CAST(date_trunc('month', InvoiceDate) AS DATE) AS month
           FROM strict WHERE InvoiceDate IS NOT NULL),
cohorts AS (SELECT CustomerId, min(month) AS cohort_month FROM active GROUP BY CustomerId),
counts AS (SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
                  count(*) AS customers
           FROM active a JOIN cohorts c USING (CustomerId) GROUP BY 1, 2)
SELECT k.cohort_month, k.months_since, k.customers, s.customers AS cohort_size,
       k.customers / s.customers AS retention
FROM counts k JOIN counts s ON s.cohort_month = k.cohort_month AND s.months_since = 0"""


def _history(picked_source: str) -> str:
    """Versions from per-batch rows (CustomerId, values, _seq): a row is kept for a key
    when it is the key's first, or when its update time is later than every earlier
    row's (a missing time is earliest); each kept row is closed by the next kept row."""
    return f""",
picked AS (
  SELECT * FROM {picked_source}
  QUALIFY row_number() OVER (PARTITION BY CustomerId, _seq ORDER BY LastPurchaseRecency DESC NULLS LAST,
          Monetary DESC NULLS LAST, Country ASC NULLS LAST, Frequency DESC NULLS LAST) = 1),
flagged AS (
  SELECT *, row_number() OVER (PARTITION BY CustomerId ORDER BY _seq) AS rn,
         max(LastPurchaseRecency) OVER (PARTITION BY CustomerId ORDER BY _seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM picked),
versions AS (
  SELECT CustomerId, Country, Monetary, Frequency, LastPurchaseRecency,
         md5(CAST(CustomerId AS VARCHAR) || '|' ||
             coalesce(strftime(LastPurchaseRecency, '%Y-%m-%d %H:%M:%S.%f'), '')) AS dbt_scd_id,
         LastPurchaseRecency AS dbt_updated_at, LastPurchaseRecency AS dbt_valid_from,
         lead(LastPurchaseRecency) OVER (PARTITION BY CustomerId ORDER BY _seq) AS dbt_valid_to
  FROM flagged
  WHERE rn = 1 OR LastPurchaseRecency > coalesce(prev_max, TIMESTAMP '0001-01-01 00:00:00'))"""


_LOAD_ROWS = """
load_rows AS (
  SELECT CAST(CustomerID AS BIGINT) AS CustomerId, Country, Monetary, Frequency, LastPurchaseRecency,
         LoadId AS _seq
  FROM rfm_loads WHERE CustomerID IS NOT NULL)"""

CUSTOMER_RFM_SNAPSHOT_SQL = "WITH " + _LOAD_ROWS + _history("load_rows") + "\nSELECT * FROM versions"

SCD2_CURRENT_ROWS_SQL = "WITH " + _LOAD_ROWS + _history("load_rows") + "\nSELECT * FROM versions WHERE dbt_valid_to IS NULL"

SCD2_AS_OF_SQL = "WITH " + _LOAD_ROWS + _history("load_rows") + """
SELECT * FROM versions
WHERE dbt_valid_from <= TIMESTAMP '2023-01-01 00:00:00'
  AND (dbt_valid_to IS NULL OR TIMESTAMP '2023-01-01 00:00:00' < dbt_valid_to)"""

RFM_HISTORY_FROM_BATCHES_SQL = "WITH " + STRICT_LINES + f""",
cuts AS (
  SELECT 1 AS _seq, * FROM strict WHERE InvoiceDate < TIMESTAMP '2022-07-01 00:00:00'
  UNION ALL SELECT 2, * FROM strict WHERE InvoiceDate < TIMESTAMP '2023-01-01 00:00:00'
  UNION ALL SELECT 3, * FROM strict),
cut_rows AS (
  SELECT CAST(CustomerID AS BIGINT) AS CustomerId, Country, CAST(sum({_exact()}) AS DOUBLE) AS Monetary,
         count(*) AS Frequency, max(InvoiceDate) AS LastPurchaseRecency, _seq
  FROM cuts GROUP BY CustomerID, Country, _seq)""" + _history("cut_rows") + "\nSELECT * FROM versions"

WAREHOUSE_LOAD_SQL = "WITH " + RANKED_STRICT + """,
counts AS (
  SELECT 'product_revenue' AS table_name, (SELECT count(*) FROM ranked WHERE Rank <= 5) AS row_count
  UNION ALL
  SELECT 'customer_rfm', (SELECT count(*) FROM (SELECT DISTINCT CustomerID, Country FROM strict)))
SELECT table_name, row_count,
       CASE WHEN row_count = 0 THEN 'error' WHEN row_count <= 10 THEN 'warning' ELSE 'ok' END AS status
FROM counts"""

_MONTH = "CAST(date_trunc('month', {}) AS DATE)"

PRODUCT_RETURN_RATE_SQL = f"""
WITH units AS (
  SELECT StockCode, {_MONTH.format("try_strptime(InvoiceDate, '%m/%d/%Y %H:%M')")} AS month,
         starts_with(InvoiceNo, 'C') AS back, Quantity
  FROM retail_lines WHERE starts_with(InvoiceNo, 'C') OR Quantity > 0),
totals AS (
  SELECT StockCode, month, CAST(-coalesce(sum(Quantity) FILTER (back), 0) AS BIGINT) AS returned_units,
         CAST(coalesce(sum(Quantity) FILTER (NOT back), 0) AS BIGINT) AS sold_units
  FROM units GROUP BY ALL)
SELECT *, CASE WHEN sold_units <> 0 THEN returned_units / sold_units END AS return_rate FROM totals"""

BASKET_SIZE_TREND_SQL = "WITH " + STRICT_LINES + f""",
baskets AS (
  SELECT InvoiceNo, min({_clean("Country")}) AS Country, {_MONTH.format("min(InvoiceDate)")} AS month,
         count(DISTINCT StockCode) AS products, sum(TotalPrice) AS value
  FROM strict GROUP BY InvoiceNo)
SELECT Country, month, count(*) AS invoices, avg(products) AS avg_products, avg(value) AS avg_value
FROM baskets GROUP BY ALL"""

COHORT_RETENTION_BY_COUNTRY_SQL = "WITH " + STRICT_LINES + f""",
dated AS (SELECT CustomerID, InvoiceDate, {_clean("Country")} AS Country,
                 min(InvoiceDate) OVER (PARTITION BY CustomerID) AS first_time
          FROM strict WHERE InvoiceDate IS NOT NULL),
homes AS (SELECT CustomerID, {_MONTH.format("first_time")} AS cohort_month,
                 min(Country) FILTER (InvoiceDate = first_time) AS Country
          FROM dated GROUP BY CustomerID, first_time),
sizes AS (SELECT cohort_month, Country, count(*) AS cohort_size FROM homes GROUP BY ALL),
counts AS (SELECT h.cohort_month, h.Country, {_MONTH.format("d.InvoiceDate")} AS month,
                  count(DISTINCT CustomerID) AS customers
           FROM dated d JOIN homes h USING (CustomerID) GROUP BY ALL)
SELECT c.cohort_month, c.Country, c.month, c.customers, s.cohort_size, c.customers / s.cohort_size AS share
FROM counts c JOIN sizes s ON c.cohort_month = s.cohort_month AND c.Country IS NOT DISTINCT FROM s.Country"""

REVENUE_RESTATEMENTS_SQL = "WITH " + STRICT_LINES + f""",
landed AS (
  SELECT {_MONTH.format("s.InvoiceDate")} AS month, {_MONTH.format("f.LandedAt")} AS landed_month,
         count(*) AS lines, sum({_exact()}) AS part
  FROM strict s LEFT JOIN landed_files f USING (FileId) GROUP BY ALL),
grown AS (
  SELECT a.month, a.landed_month, a.lines, a.part,
         (SELECT sum(b.part) FROM landed b WHERE b.month IS NOT DISTINCT FROM a.month
            AND coalesce(b.landed_month, DATE '9999-01-01') <= coalesce(a.landed_month, DATE '9999-01-01')) AS so_far,
         (SELECT sum(b.part) FROM landed b WHERE b.month IS NOT DISTINCT FROM a.month) AS whole
  FROM landed a)
SELECT month, landed_month, lines, CAST(round(part, 2) AS DOUBLE) AS revenue,
       CAST(round(so_far, 2) AS DOUBLE) AS revenue_to_date,
       CAST(so_far AS DOUBLE) / CAST(whole AS DOUBLE) AS share_to_date
FROM grown"""

LEGACY_BACKFILL_SQL = "WITH " + STRICT_LINES + """,
old AS (
  SELECT * REPLACE (CASE WHEN isnan(UnitPrice) THEN NULL ELSE UnitPrice END AS UnitPrice)
  FROM legacy_cleaned WHERE Description <> 'NA')
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, TotalPrice,
       'current' AS source
FROM strict
UNION ALL
SELECT InvoiceNo, StockCode, Description, Quantity,
       CASE WHEN InvoiceDate <> -1 THEN make_timestamp(CAST(floor(InvoiceDate // 1000) AS BIGINT)) END,
       UnitPrice, CustomerID, Country, Quantity * UnitPrice, 'legacy'
FROM old WHERE CustomerID IS NOT NULL AND Quantity > 0 AND UnitPrice > 0"""

SALES_STAR_SCHEMA_SQL = "WITH " + STRICT_LINES + f"""
SELECT InvoiceNo, md5(StockCode) AS product_key, CAST(CustomerID AS BIGINT) AS CustomerId,
       md5(coalesce({_clean("Country")}, '_dbt_utils_surrogate_key_null_')) AS country_key,
       CAST(InvoiceDate AS DATE) AS day, count(*) AS lines, CAST(sum(Quantity) AS BIGINT) AS units,
       CAST(round(sum({_exact()}), 2) AS DOUBLE) AS revenue
FROM strict GROUP BY ALL"""

SNAPSHOT_MERGE_AUDIT_SQL = "WITH " + _LOAD_ROWS + _history("load_rows") + """,
compared AS (
  SELECT p._seq, v.Monetary AS m, v.Frequency AS f, v.Country AS c, p.*,
         coalesce(p.LastPurchaseRecency, TIMESTAMP '0001-01-01 00:00:00') AS t,
         coalesce(v.LastPurchaseRecency, TIMESTAMP '0001-01-01 00:00:00') AS open_t, v.CustomerId IS NULL AS is_new
  FROM picked p LEFT JOIN LATERAL (
    SELECT q.* FROM flagged q
    WHERE q.CustomerId = p.CustomerId AND q._seq < p._seq
      AND (q.rn = 1 OR q.LastPurchaseRecency > coalesce(q.prev_max, TIMESTAMP '0001-01-01 00:00:00'))
    ORDER BY q._seq DESC LIMIT 1) v ON true),
counts AS (
  SELECT _seq, count(*) AS customers, count(*) FILTER (is_new) AS opened,
         count(*) FILTER (NOT is_new AND t > open_t) AS replaced, count(*) FILTER (NOT is_new AND t < open_t) AS older,
         count(*) FILTER (NOT is_new AND t = open_t AND (Monetary, Frequency, Country) IS DISTINCT FROM (m, f, c))
           AS restated,
         count(*) FILTER (NOT is_new AND t = open_t AND (Monetary, Frequency, Country) IS NOT DISTINCT FROM (m, f, c))
           AS unchanged
  FROM compared GROUP BY _seq),
totals AS (
  SELECT LoadId, count(*) AS load_rows, count(*) FILTER (CustomerID IS NULL) AS no_customer
  FROM rfm_loads GROUP BY LoadId)
SELECT LoadId, load_rows, no_customer, coalesce(customers, 0) AS customers, coalesce(opened, 0) AS opened,
       coalesce(replaced, 0) AS replaced, coalesce(older, 0) AS older, coalesce(restated, 0) AS restated,
       coalesce(unchanged, 0) AS unchanged,
       (SELECT count(DISTINCT CustomerId) FROM picked b WHERE b._seq < LoadId AND b.CustomerId NOT IN
          (SELECT CustomerId FROM picked n WHERE n._seq = LoadId)) AS missing
FROM totals LEFT JOIN counts ON _seq = LoadId"""

SNAPSHOT_BY_VALUES_SQL = """
WITH times AS (
  SELECT LoadId, max(LoadedAt) AS at, row_number() OVER (ORDER BY LoadId) AS place FROM rfm_loads GROUP BY LoadId),
picked AS (
  SELECT CAST(CustomerID AS BIGINT) AS id, Country, Monetary, Frequency, LastPurchaseRecency, LoadId
  FROM rfm_loads WHERE CustomerID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CAST(CustomerID AS BIGINT), LoadId ORDER BY LastPurchaseRecency DESC NULLS LAST,
                             Monetary DESC NULLS LAST, Country ASC NULLS LAST, Frequency DESC NULLS LAST) = 1),
placed AS (SELECT * FROM picked JOIN times USING (LoadId)),
-- A version starts where the load before has no equal row of the customer.
starts AS (
  SELECT a.* FROM placed a LEFT JOIN placed b ON a.id = b.id AND b.place = a.place - 1
   AND (a.Country, a.Monetary, a.Frequency, a.LastPurchaseRecency) IS NOT DISTINCT FROM
       (b.Country, b.Monetary, b.Frequency, b.LastPurchaseRecency)
  WHERE b.id IS NULL),
-- It ends at the first later load without an equal row.
ends AS (
  SELECT s.id, s.place, min(t.place) AS stop FROM starts s JOIN times t ON t.place > s.place
  LEFT JOIN placed b ON b.id = s.id AND b.place = t.place
   AND (s.Country, s.Monetary, s.Frequency, s.LastPurchaseRecency) IS NOT DISTINCT FROM
       (b.Country, b.Monetary, b.Frequency, b.LastPurchaseRecency)
  WHERE b.id IS NULL GROUP BY s.id, s.place)
SELECT s.id AS CustomerId, Country, Monetary, Frequency, LastPurchaseRecency, s.LoadId AS opened_load, t.LoadId AS closed_load,
       md5(s.id || '|' || s.LoadId) AS dbt_scd_id, s.at AS dbt_updated_at, s.at AS dbt_valid_from, t.at AS dbt_valid_to
FROM starts s LEFT JOIN ends e ON e.id = s.id AND e.place = s.place LEFT JOIN times t ON t.place = e.stop"""

SALES_BY_MONTH_TABLE_SQL = "WITH " + STRICT_LINES + f"""
SELECT {_MONTH.format("InvoiceDate")} AS month, count(*) AS lines,
       CAST(round(sum(CAST(TotalPrice AS DECIMAL(28,6))), 2) AS DOUBLE) AS revenue, count(DISTINCT s.FileId) AS files,
       arg_max(s.FileId, (LandedAt IS NULL, coalesce(LandedAt, TIMESTAMP '2000-01-01'), s.FileId)) AS last_file
FROM strict s LEFT JOIN landed_files f ON s.FileId = f.FileId GROUP BY 1"""

LINES_AS_OF_RFM_SQL = "WITH " + STRICT_LINES + "," + _LOAD_ROWS + _history("load_rows") + """
SELECT InvoiceNo, StockCode, InvoiceDate, s.CustomerID, TotalPrice, FileId, dbt_valid_from AS valid_from,
       v.Monetary AS known_monetary, v.Frequency AS known_frequency
FROM strict s LEFT JOIN versions v ON v.CustomerId = CAST(s.CustomerID AS BIGINT) AND InvoiceDate IS NOT NULL
 AND (dbt_valid_from IS NULL OR dbt_valid_from <= InvoiceDate) AND (dbt_valid_to IS NULL OR dbt_valid_to > InvoiceDate)"""

OPEN_ORDERS_OVER_TIME_SQL = """
WITH days AS (
  SELECT CAST(unnest(generate_series((SELECT date_trunc('day', min(o_orderdate)) FROM orders),
                                     (SELECT date_trunc('day', max(l_shipdate)) FROM lineitem), INTERVAL 1 DAY)) AS DATE) AS day),
shipped AS (
  SELECT l_orderkey, max(coalesce(CAST(l_shipdate AS DATE), DATE '9999-01-01')) AS last FROM lineitem GROUP BY l_orderkey)
SELECT day, count(o_orderkey) AS open_orders,
       coalesce(CAST(round(sum(CAST(o_totalprice AS DECIMAL(28,6))), 2) AS DOUBLE), 0) AS open_value
FROM days LEFT JOIN (orders JOIN shipped ON o_orderkey = l_orderkey) ON CAST(o_orderdate AS DATE) <= day AND last > day
GROUP BY day"""

REVENUE_CUBE_SQL = "WITH " + STRICT_LINES + f""",
rows AS (SELECT {_clean("Country")} AS Country, StockCode, {_MONTH.format("InvoiceDate")} AS month,
                InvoiceNo, CustomerID, TotalPrice FROM strict)
SELECT Country, StockCode, month, grouping(Country) = 1 AS all_countries, grouping(StockCode) = 1 AS all_products,
       grouping(month) = 1 AS all_months, count(*) AS lines,
       CAST(round(sum(CAST(TotalPrice AS DECIMAL(28,6))), 2) AS DOUBLE) AS revenue,
       count(DISTINCT InvoiceNo) AS invoices, count(DISTINCT CustomerID) AS customers
FROM rows GROUP BY CUBE (Country, StockCode, month)"""

LOAD_DIFFERENCES_SQL = """
WITH counts AS (
  SELECT LoadId, CustomerID, Country, Monetary, Frequency, LastPurchaseRecency, count(*) AS n
  FROM rfm_loads GROUP BY ALL),
loads AS (SELECT LoadId, lag(LoadId) OVER (ORDER BY LoadId) AS previous FROM (SELECT DISTINCT LoadId FROM rfm_loads)),
before AS (SELECT l.LoadId, c.* EXCLUDE (LoadId) FROM counts c JOIN loads l ON c.LoadId = l.previous)
SELECT coalesce(a.LoadId, b.LoadId) AS LoadId, coalesce(a.CustomerID, b.CustomerID) AS CustomerID,
       coalesce(a.Country, b.Country) AS Country, coalesce(a.Monetary, b.Monetary) AS Monetary,
       coalesce(a.Frequency, b.Frequency) AS Frequency,
       coalesce(a.LastPurchaseRecency, b.LastPurchaseRecency) AS LastPurchaseRecency,
       coalesce(b.n, 0) AS copies_before, coalesce(a.n, 0) AS copies_after
FROM counts a FULL JOIN before b ON a.LoadId = b.LoadId
 AND (a.CustomerID, a.Country, a.Monetary, a.Frequency, a.LastPurchaseRecency) IS NOT DISTINCT FROM
     (b.CustomerID, b.Country, b.Monetary, b.Frequency, b.LastPurchaseRecency)
WHERE coalesce(a.n, 0) <> coalesce(b.n, 0)"""

#: Exact counts, which the rolling estimates approach.
ACTIVE_CUSTOMERS_EXACT_SQL = "WITH " + STRICT_LINES + """,
bought AS (SELECT CAST(InvoiceDate AS DATE) AS d, CustomerID FROM strict WHERE InvoiceDate IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series((SELECT min(d) FROM bought), (SELECT max(d) FROM bought), INTERVAL 1 DAY)) AS DATE) AS day)
SELECT day, count(*) FILTER (d = day) AS lines, count(DISTINCT CustomerID) AS active_customers
FROM days LEFT JOIN bought ON d BETWEEN day - 29 AND day GROUP BY day"""

_BY_SPEND = """
{name}_spend AS (
  SELECT CustomerId, {name}, sum(amount) AS spend FROM bought WHERE {name} IS NOT NULL GROUP BY CustomerId, {name}
  QUALIFY row_number() OVER (PARTITION BY CustomerId ORDER BY spend DESC, {name}) <= {most}),
{name}_list AS (SELECT CustomerId, list({name} ORDER BY spend DESC, {name}) AS found FROM {name}_spend GROUP BY CustomerId)"""

CUSTOMER_PROFILES_SQL = "WITH " + STRICT_LINES + f""",
bought AS (
  SELECT CAST(CustomerID AS BIGINT) AS CustomerId, InvoiceNo, InvoiceDate, StockCode, {_clean("Country")} AS Country,
         CAST(TotalPrice AS DECIMAL(28,6)) AS amount FROM strict),""" + _BY_SPEND.format(name="Country", most=1000000) + "," + _BY_SPEND.format(name="StockCode", most=5) + """,
returned AS (
  SELECT CAST(CustomerID AS BIGINT) AS CustomerId, -sum(Quantity) AS units
  FROM retail_lines WHERE InvoiceNo LIKE 'C%' GROUP BY 1)
SELECT b.CustomerId, CAST(round(sum(amount), 2) AS DOUBLE) AS spend, count(DISTINCT InvoiceNo) AS invoices,
       min(InvoiceDate) AS first_purchase, max(InvoiceDate) AS last_purchase, coalesce(any_value(c.found), []) AS countries,
       coalesce(any_value(p.found), []) AS top_products, CAST(coalesce(any_value(units), 0) AS BIGINT) AS returned_units
FROM bought b LEFT JOIN Country_list c ON b.CustomerId = c.CustomerId
LEFT JOIN StockCode_list p ON b.CustomerId = p.CustomerId LEFT JOIN returned r ON b.CustomerId = r.CustomerId
GROUP BY b.CustomerId"""

ERASE_INACTIVE_CUSTOMERS_SQL = "WITH " + STRICT_LINES + """,
old AS (
  SELECT CustomerID FROM retail_lines GROUP BY CustomerID
  HAVING max(try_strptime(InvoiceDate, '%m/%d/%Y %H:%M')) < TIMESTAMP '2023-01-01')
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
       CASE WHEN CustomerID NOT IN (SELECT CustomerID FROM old WHERE CustomerID IS NOT NULL) THEN CustomerID END AS CustomerID,
       Country, FileId, TotalPrice FROM strict"""

STREAMING_VISITS_SQL = """
WITH known AS (
  SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS gap FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
numbered AS (
  SELECT *, count(*) FILTER (gap IS NULL OR gap > INTERVAL 30 MINUTE) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit
  FROM known)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(DISTINCT event_id) AS events,
       count(DISTINCT event_id) FILTER (event_type = 'purchase') AS purchases
FROM numbered GROUP BY user_id, visit"""
