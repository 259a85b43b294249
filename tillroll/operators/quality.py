"""Data-quality checks and gates.

Every check is a lazy DataFrame: one aggregate pass over its input computes all the
counts a report needs (``count_if`` per test), and the report rows are laid out
from that single aggregate row with ``inline``. Gates that must stop a job read the
small report (a handful of rows) and raise; nothing else is brought to the driver.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = ["CustomerID", "InvoiceDate", "Quantity", "UnitPrice", "TotalPrice"]

# Row-count floors of the cloud transform stages.
STAGE_FLOORS = {"cleaned_input": 100_000, "ranked_products": 10, "customer_rfm": 100}

# Floor of the check after a warehouse load; a count at or below it warns.
POST_LOAD_FLOOR = 10

PRODUCT_MODEL = "stg_product_revenue"
CUSTOMER_MODEL = "stg_customer_rfm"

# The range tests of the staged tables: (model, column, lower bound, upper bound), inclusive.
RANGE_TESTS = [
    (PRODUCT_MODEL, "TotalRevenue", 0.0, 1_000_000.0),
    (PRODUCT_MODEL, "ProductRank", 1.0, 5.0),
    (CUSTOMER_MODEL, "Monetary", 0.0, 10_000_000.0),
    (CUSTOMER_MODEL, "Frequency", 1.0, 10_000.0),
]

# The not-null tests of the staged tables.
NOT_NULL_TESTS = [
    (PRODUCT_MODEL, "Country"),
    (PRODUCT_MODEL, "TotalRevenue"),
    (PRODUCT_MODEL, "ProductRank"),
    (CUSTOMER_MODEL, "CustomerId"),
    (CUSTOMER_MODEL, "Country"),
    (CUSTOMER_MODEL, "Monetary"),
    (CUSTOMER_MODEL, "Frequency"),
]

COUNTRY_LENGTH = (2, 50)


class QualityError(RuntimeError):
    """A check found an error; the job must stop before publishing anything downstream."""


class TestsFailed(QualityError):
    """Data tests on the staged tables failed."""


def _is_missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN for floating-point columns."""
    c = F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _inline(agg_row: DataFrame, rows: list[Column]) -> DataFrame:
    """Turns one aggregate row into several report rows (``rows`` are structs)."""
    return agg_row.select(F.inline(F.array(*rows)))


# ---------------------------------------------------------------- validation


def validate_transactions(df: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Report (check, column_name, value, outcome) on cleaned lines.

    Checks in order: row count (error on zero); presence of each required column
    (error when missing); nulls per required column (NaN counts, warning); rows with
    Quantity ≤ 0 and UnitPrice ≤ 0 (error; nulls do not count). Checks after a failed
    row count, or after a missing column, are reported as skipped.
    """
    present = {c: c in df.columns for c in required}
    all_present = all(present.values())
    aggs = [F.count(F.lit(1)).alias("rows")]
    if all_present:
        aggs += [F.count_if(_is_missing(df, c)).alias(f"null_{c}") for c in required]
        aggs += [
            F.count_if(F.col("Quantity") <= 0).alias("np_Quantity"),
            F.count_if(F.col("UnitPrice") <= 0).alias("np_UnitPrice"),
        ]
    agg = df.agg(*aggs)
    rows = F.col("rows")
    empty = rows == 0

    def row(check: str, column: str | None, value: Column, outcome: Column) -> Column:
        return F.struct(
            F.lit(check).alias("check"),
            F.lit(column).cast("string").alias("column_name"),
            value.cast("bigint").alias("value"),
            outcome.alias("outcome"),
        )

    skipped = F.lit("skipped")
    null_value = F.lit(None).cast("bigint")
    out = [row("row_count", None, rows, F.when(empty, F.lit("error")).otherwise(F.lit("pass")))]
    for c in required:
        ok = present[c]
        out.append(
            row(
                "present",
                c,
                F.when(empty, null_value).otherwise(F.lit(1 if ok else 0)),
                F.when(empty, skipped).otherwise(F.lit("pass" if ok else "error")),
            )
        )
    for c in required:
        if all_present:
            v = F.col(f"null_{c}")
            out.append(row("null_count", c, F.when(empty, null_value).otherwise(v),
                           F.when(empty, skipped).when(v > 0, F.lit("warning")).otherwise(F.lit("pass"))))
        else:
            out.append(row("null_count", c, null_value, skipped))
    for c in ["Quantity", "UnitPrice"]:
        if all_present:
            v = F.col(f"np_{c}")
            out.append(row("not_positive", c, F.when(empty, null_value).otherwise(v),
                           F.when(empty, skipped).when(v > 0, F.lit("error")).otherwise(F.lit("pass"))))
        else:
            out.append(row("not_positive", c, null_value, skipped))
    return _inline(agg, out)


def enforce(report: DataFrame, outcome_col: str = "outcome", label: str = "validation") -> list:
    """Reads a small report; logs warnings and raises ``QualityError`` on any error."""
    rows = report.collect()
    errors = [r for r in rows if r[outcome_col] == "error"]
    for r in rows:
        if r[outcome_col] == "warning":
            log.warning("%s warning: %s", label, r.asDict())
    if errors:
        raise QualityError(f"{label} failed: {[r.asDict() for r in errors]}")
    return rows


# ---------------------------------------------------------------- row gates


def row_count_report(stages: dict[str, DataFrame], floors: dict[str, int], inclusive: bool = False) -> DataFrame:
    """One row per stage: (stage, row_count, min_rows, outcome).

    Zero rows is an error. Below the floor is a warning; with ``inclusive`` a count
    equal to the floor also warns (the post-load rule).
    """
    parts = []
    for name, df in stages.items():
        floor = floors[name]
        n = F.count(F.lit(1))
        low = n <= floor if inclusive else n < floor
        parts.append(
            df.agg(
                F.lit(name).alias("stage"),
                n.alias("row_count"),
                F.lit(floor).cast("bigint").alias("min_rows"),
                F.when(n == 0, F.lit("error")).when(low, F.lit("warning")).otherwise(F.lit("pass")).alias("outcome"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gate_rows(df: DataFrame, stage: str, floor: int, inclusive: bool = False) -> int:
    """Counts ``df`` once, raises on zero rows, warns below the floor; returns the count."""
    row = row_count_report({stage: df}, {stage: floor}, inclusive).first()
    if row["outcome"] == "error":
        raise QualityError(f"{stage}: no rows")
    if row["outcome"] == "warning":
        log.warning("%s: %d rows, expected %s %d", stage, row["row_count"], "more than" if inclusive else "at least", floor)
    return row["row_count"]


# ---------------------------------------------------------------- profiles


def null_profile(raw: DataFrame, null_tokens: dict[str, str] | None = None) -> DataFrame:
    """(column_name, null_count) for every column with at least one null.

    NaN counts as null in floating-point columns; ``null_tokens`` maps a text column
    to a token that also counts as null (by default Description's ``NA``).
    """
    tokens = {"Description": "NA"} if null_tokens is None else null_tokens
    aggs = []
    for name in raw.columns:
        missing = _is_missing(raw, name)
        if name in tokens:
            missing = missing | (F.col(name) == F.lit(tokens[name]))
        aggs.append(F.count_if(missing).alias(name))
    agg = raw.agg(*aggs)
    rows = [F.struct(F.lit(n).alias("column_name"), F.col(f"`{n}`").alias("null_count")) for n in raw.columns]
    return _inline(agg, rows).where(F.col("null_count") > 0)


def any_violation(raw: DataFrame, columns: list[str] = ["Quantity", "UnitPrice"]) -> DataFrame:
    """(column_name, violating_rows, any_violation): rows with a value ≤ 0; nulls and NaN do not count."""
    agg = raw.agg(*[F.count_if(F.col(c) <= 0).alias(c) for c in columns])
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(c).alias("violating_rows"),
            (F.col(c) > 0).alias("any_violation"),
        )
        for c in columns
    ]
    return _inline(agg, rows)


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count, column_count) for each named table."""
    parts = [
        df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- data tests


def _outside(c: Column, lo: float, hi: float) -> Column:
    return (c < F.lit(lo)) | (c > F.lit(hi))


def _length_outside(c: Column) -> Column:
    lo, hi = COUNTRY_LENGTH
    n = F.char_length(c)
    return (n < lo) | (n > hi)


def check_not_null(products: DataFrame, customers: DataFrame) -> DataFrame:
    """The seven not-null tests: (model, column_name, failures)."""
    parts = []
    for model, df in ((PRODUCT_MODEL, products), (CUSTOMER_MODEL, customers)):
        cols = [c for m, c in NOT_NULL_TESTS if m == model]
        agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(
            _inline(agg, [F.struct(F.lit(model).alias("model"), F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in cols])
        )
    return parts[0].unionByName(parts[1])


def check_between(products: DataFrame, customers: DataFrame) -> DataFrame:
    """The four range tests: (model, column_name, min_value, max_value, failures); nulls pass."""
    parts = []
    for model, df in ((PRODUCT_MODEL, products), (CUSTOMER_MODEL, customers)):
        tests = [t for t in RANGE_TESTS if t[0] == model]
        agg = df.agg(*[F.count_if(_outside(F.col(c), lo, hi)).alias(c) for _, c, lo, hi in tests])
        rows = [
            F.struct(
                F.lit(model).alias("model"),
                F.lit(c).alias("column_name"),
                F.lit(lo).cast("double").alias("min_value"),
                F.lit(hi).cast("double").alias("max_value"),
                F.col(c).alias("failures"),
            )
            for _, c, lo, hi in tests
        ]
        parts.append(_inline(agg, rows))
    return parts[0].unionByName(parts[1])


def check_length_between(products: DataFrame) -> DataFrame:
    """Countries shorter than 2 or longer than 50 characters: (Country, char_length, rows)."""
    bad = products.where(_length_outside(F.col("Country")))
    return bad.groupBy("Country").agg(
        F.first(F.char_length("Country")).cast("int").alias("char_length"),
        F.count(F.lit(1)).alias("rows"),
    )


def check_no_negative_revenue(products: DataFrame) -> DataFrame:
    """Staged product rows with negative revenue; empty when the test passes."""
    return products.where(F.col("TotalRevenue") < 0)


def check_rank_at_most_5(products: DataFrame) -> DataFrame:
    """Staged product rows ranked beyond five; empty when the test passes."""
    return products.where(F.col("ProductRank") > 5)


def duplicate_keys(df: DataFrame, key: str, out: str = "occurrences") -> DataFrame:
    """Non-null key values occurring on more than one row, with their row count."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(out)).where(F.col(out) > 1)


def check_unique_customer(loads: DataFrame) -> DataFrame:
    """Customer ids repeated within the latest load: (CustomerId, occurrences).

    The latest LoadId is read first as one scalar, so the main scan gets a plain
    equality filter that Parquet can push down.
    """
    latest = loads.agg(F.max("LoadId")).first()[0]
    rows = loads.where(F.col("LoadId") == F.lit(latest)).select(F.col("CustomerID").cast("bigint").alias("CustomerId"))
    return duplicate_keys(rows, "CustomerId")


def quality_report(products: DataFrame, customers: DataFrame) -> DataFrame:
    """All fifteen tests as (model, check, column_name, failures, status).

    One aggregate over the products and one two-step aggregate over the customers
    (per key, then total), unioned: each staged table is read once.
    """

    def row(model: str, check: str, column: str, failures: Column) -> Column:
        return F.struct(
            F.lit(model).alias("model"),
            F.lit(check).alias("check"),
            F.lit(column).alias("column_name"),
            failures.cast("bigint").alias("failures"),
        )

    p = products.agg(
        F.count_if(F.col("Country").isNull()).alias("nn_country"),
        F.count_if(F.col("TotalRevenue").isNull()).alias("nn_revenue"),
        F.count_if(F.col("ProductRank").isNull()).alias("nn_rank"),
        F.count_if(_length_outside(F.col("Country"))).alias("len_country"),
        F.count_if(_outside(F.col("TotalRevenue"), *RANGE_TESTS[0][2:])).alias("rng_revenue"),
        F.count_if(_outside(F.col("ProductRank"), *RANGE_TESTS[1][2:])).alias("rng_rank"),
        F.count_if(F.col("TotalRevenue") < 0).alias("neg_revenue"),
        F.count_if(F.col("ProductRank") > 5).alias("rank_over_5"),
    )
    p_rows = _inline(
        p,
        [
            row(PRODUCT_MODEL, "not_null", "Country", F.col("nn_country")),
            row(PRODUCT_MODEL, "not_null", "TotalRevenue", F.col("nn_revenue")),
            row(PRODUCT_MODEL, "not_null", "ProductRank", F.col("nn_rank")),
            row(PRODUCT_MODEL, "length_between", "Country", F.col("len_country")),
            row(PRODUCT_MODEL, "between", "TotalRevenue", F.col("rng_revenue")),
            row(PRODUCT_MODEL, "between", "ProductRank", F.col("rng_rank")),
            row(PRODUCT_MODEL, "no_negative_revenue", "TotalRevenue", F.col("neg_revenue")),
            row(PRODUCT_MODEL, "rank_at_most_5", "ProductRank", F.col("rank_over_5")),
        ],
    )
    # Customers in one pass: per-key counts first (which also gives uniqueness),
    # then one global sum of them.
    per_key = customers.groupBy("CustomerId").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("Country").isNull()).alias("nn_country"),
        F.count_if(F.col("Monetary").isNull()).alias("nn_monetary"),
        F.count_if(F.col("Frequency").isNull()).alias("nn_frequency"),
        F.count_if(_outside(F.col("Monetary"), *RANGE_TESTS[2][2:])).alias("rng_monetary"),
        F.count_if(_outside(F.col("Frequency"), *RANGE_TESTS[3][2:])).alias("rng_frequency"),
    )
    c = per_key.agg(
        F.coalesce(F.sum(F.when(F.col("CustomerId").isNull(), F.col("n"))), F.lit(0)).alias("nn_id"),
        *[F.coalesce(F.sum(k), F.lit(0)).alias(k) for k in
          ("nn_country", "nn_monetary", "nn_frequency", "rng_monetary", "rng_frequency")],
        F.count_if(F.col("CustomerId").isNotNull() & (F.col("n") > 1)).alias("dups"),
    )
    c_rows = _inline(
        c,
        [
            row(CUSTOMER_MODEL, "not_null", "CustomerId", F.col("nn_id")),
            row(CUSTOMER_MODEL, "not_null", "Country", F.col("nn_country")),
            row(CUSTOMER_MODEL, "not_null", "Monetary", F.col("nn_monetary")),
            row(CUSTOMER_MODEL, "not_null", "Frequency", F.col("nn_frequency")),
            row(CUSTOMER_MODEL, "unique", "CustomerId", F.col("dups")),
            row(CUSTOMER_MODEL, "between", "Monetary", F.col("rng_monetary")),
            row(CUSTOMER_MODEL, "between", "Frequency", F.col("rng_frequency")),
        ],
    )
    report = p_rows.unionByName(c_rows)
    return report.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")))


def enforce_tests(report: DataFrame) -> list:
    """Raises ``TestsFailed`` when any of the report's tests failed."""
    rows = report.collect()
    failed = [r.asDict() for r in rows if r["status"] != "pass"]
    if failed:
        raise TestsFailed(f"data tests failed: {failed}")
    return rows
