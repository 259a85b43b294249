"""Column expressions shared by every job.

Each function returns a ``Column`` built only from ``pyspark.sql.functions``,
so everything stays inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layout of InvoiceDate in the exports: month, day and hour unpadded.
INVOICE_DATE_PATTERN = "M/d/yyyy H:mm"

# Token that the exports use for a missing description.
NA_TOKEN = "NA"

# Placeholder for a null part of a surrogate key, and the separator between parts.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"
SURROGATE_SEPARATOR = "-"

# Unicode white space stripped by ``clean_string``: ASCII space and controls,
# next line, no-break space, ogham space, the en/em space block, line and
# paragraph separators, narrow no-break space, medium math space, ideographic space.
WHITESPACE = (
    "\t\n\x0b\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """A double NaN becomes null; Spark would otherwise treat NaN as greater than every number."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def token_to_null(c: Column | str, token: str = NA_TOKEN) -> Column:
    """Text exactly equal to ``token`` becomes null; other text, null included, is unchanged."""
    c = _col(c)
    return F.when(c.isNull() | (c != F.lit(token)), c)


def parse_invoice_time(c: Column | str, pattern: str = INVOICE_DATE_PATTERN) -> Column:
    """Parses invoice text into ``timestamp_ntz``; non-null text that does not parse
    fails the query, with or without ANSI mode. Null stays null."""
    c = _col(c)
    parsed = F.to_timestamp_ntz(c, F.lit(pattern))
    message = F.concat(F.lit("unparseable InvoiceDate: "), c)
    # The error branch is reached only when parsing gave null, so text is parsed once.
    return F.coalesce(parsed, F.when(c.isNotNull(), F.raise_error(message).cast("timestamp_ntz")))


def invoice_time_unparseable(c: Column | str, pattern: str = INVOICE_DATE_PATTERN) -> Column:
    """True for non-null text that does not match ``pattern``; never raises."""
    c = _col(c)
    return c.isNotNull() & F.try_to_timestamp(c, F.lit(pattern)).isNull()


def ensure_timestamp_ntz(c: Column | str) -> Column:
    """Coerces an already loaded column (text or timestamp) to a zoneless timestamp."""
    return _col(c).cast("timestamp_ntz")


def clean_string(c: Column | str) -> Column:
    """Upper-cases (Unicode) and strips surrounding white space, no-break spaces included."""
    return F.btrim(F.upper(_col(c)), F.lit(WHITESPACE))


def exact_money(c: Column | str) -> Column:
    """A double amount as ``decimal(28,6)``, so sums are exact and independent of partitioning."""
    return _col(c).cast("decimal(28,6)")


def round_money(c: Column | str, places: int = 2) -> Column:
    """Rounds half away from zero. Pass an exact decimal to avoid binary-fraction surprises."""
    c = _col(c)
    return F.round(c.cast("decimal(38,6)"), places).cast("double")


def exact_sum_rounded(c: Column | str, places: int = 2) -> Column:
    """Aggregate: exact sum of double amounts to six places, rounded half away from zero."""
    return F.round(F.sum(exact_money(c)), places).cast("double")


def exact_mean_rounded(c: Column | str, places: int = 2, scale: int = 2) -> Column:
    """Aggregate: the exact mean of values with at most ``scale`` decimals, rounded half away from zero.

    The values are scaled to integers, so the mean is a ratio of two integers and the
    rounding is done with integer division: no intermediate rounding can tip a result.
    """
    c = _col(c)
    units = F.sum((c.cast(f"decimal(28,{scale})") * F.lit(10**scale)).cast("decimal(38,0)"))
    n = F.count(c).cast("decimal(38,0)")
    shift = 10 ** (places - scale) if places >= scale else None
    if shift is None:
        raise ValueError("places must be at least scale")
    num = F.abs(units) * F.lit(shift) * F.lit(2) + n
    den = n * F.lit(2)
    q = (num - F.pmod(num, den)) / den
    return F.when(n > 0, (F.signum(units) * q / F.lit(10**places)).cast("double"))


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the parts joined by '-', each null replaced by a fixed token."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(SURROGATE_NULL)) for c in cols]
    return F.md5(F.concat_ws(SURROGATE_SEPARATOR, *parts))


def nanos_to_micros_ntz(c: Column | str) -> Column:
    """Nanoseconds since the epoch (zoneless) to ``timestamp_ntz``, floored to the microsecond.

    Flooring goes toward the past also before 1970, so -1 ns becomes 23:59:59.999999.
    The value is built as microseconds from the epoch with zone-free arithmetic.
    """
    c = _col(c)
    whole = (c - F.pmod(c, F.lit(1000))).cast("decimal(20,0)")
    micros = (whole / F.lit(1000)).cast("long")
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def zoneless(t: datetime | str | None) -> Column:
    """A ``timestamp_ntz`` literal that reads the same in every session time zone. A Python
    ``datetime`` given to ``F.lit`` would be a moment in the machine's zone instead."""
    return F.lit(None if t is None else str(t)).cast("timestamp_ntz")
