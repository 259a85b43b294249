"""File readers and writers for invoice data.

* CSV exports are ISO-8859-1 with a header; fields holding a comma, quote or line
  break are quoted with inner quotes doubled. The reader takes a declared schema,
  turns the tokens ``NA``/``NaN`` and NaN numbers into null, and can decode
  backslash escapes (``\\t``, ``\\xe9``, ``\\u20ac`` ...) in text columns.
* Parquet is read from all ``*.parquet`` part files of a folder, ignoring markers
  and other files; results are written with microsecond zoneless timestamps.
* Documents are JSON Lines appended to a folder, one per row, nulls kept.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources.tables import RAW_LINE_SCHEMA

log = logging.getLogger(__name__)

LATIN1 = "ISO-8859-1"

#: Rows in one written CSV file.
CSV_FILE_ROWS = 250_000

# Text tokens that exports use for a missing value.
NULL_TOKENS = ("NA", "NaN")

# Microsecond layout for zoneless timestamps in JSON documents.
MICROS_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# A character beyond U+FFFF, written as the two halves of its UTF-16 form.
_SURROGATE_PAIR = r"\\u[Dd][89ABab][0-9A-Fa-f]{2}\\u[Dd][C-Fc-f][0-9A-Fa-f]{2}"

# One backslash escape, a lone backslash, or a run of other characters.
_ESCAPE_TOKENS = _SURROGATE_PAIR + r"|\\x[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|\\[tnr\\]|\\|[^\\]+"

# ---------------------------------------------------------------- CSV


def write_csv(df: DataFrame, path: str, encoding: str = LATIN1) -> None:
    """Writes a headed CSV: empty field for null, quotes doubled inside quoted fields,
    surrounding spaces kept, replacing earlier output. Files are kept small, as a file with
    quoted line breaks can only be read as a whole."""
    (
        df.write.mode("overwrite")
        .option("maxRecordsPerFile", CSV_FILE_ROWS)
        .option("header", True)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def _null_tokens(df: DataFrame, tokens: tuple[str, ...]) -> DataFrame:
    exprs = {}
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType) and tokens:
            exprs[field.name] = F.when(~c.isin(*tokens), c)
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            exprs[field.name] = F.when(~F.isnan(c), c)
    return df.withColumns(exprs) if exprs else df


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType = RAW_LINE_SCHEMA,
    encoding: str = LATIN1,
    null_tokens: tuple[str, ...] = NULL_TOKENS,
    multi_line: bool = True,
) -> DataFrame:
    """Reads headed CSV files with a declared schema.

    ``multi_line`` allows quoted line breaks; it reads each file as one split, so
    exports should land as many moderate files rather than one huge one.
    """
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return _null_tokens(df, null_tokens)


def _decode_token(t: Column) -> Column:
    hex_part = F.substring(t, 3, 4)
    return (
        F.when(t == F.lit("\\t"), F.lit("\t"))
        .when(t == F.lit("\\n"), F.lit("\n"))
        .when(t == F.lit("\\r"), F.lit("\r"))
        .when(t == F.lit("\\\\"), F.lit("\\"))
        .when(t.rlike(r"^\\x[0-9A-Fa-f]{2}$"), F.decode(F.unhex(F.concat(F.lit("00"), hex_part)), "UTF-16BE"))
        .when(t.rlike(f"^{_SURROGATE_PAIR}$"), F.decode(F.unhex(F.concat(hex_part, F.substring(t, 9, 4))), "UTF-16BE"))
        .when(t.rlike(r"^\\u[0-9A-Fa-f]{4}$") & ~t.rlike(r"^\\u[Dd][89A-Fa-f]"), F.decode(F.unhex(hex_part), "UTF-16BE"))
        .otherwise(t)
    )


def decode_escapes(c: Column | str) -> Column:
    """Decodes backslash escapes: ``\\t \\n \\r \\\\``, ``\\xHH`` (U+00HH) and ``\\uHHHH``.

    The text is split into escape tokens and plain runs, each token is mapped, and
    the pieces are joined again; a backslash starting no escape stays as it is,
    and so does half of a surrogate pair without its other half.
    Text without a backslash is returned untouched.
    """
    c = F.col(c) if isinstance(c, str) else c
    tokens = F.regexp_extract_all(c, F.lit(_ESCAPE_TOKENS), 0)
    decoded = F.array_join(F.transform(tokens, _decode_token), "")
    return F.when(F.instr(c, "\\") > 0, decoded).otherwise(c)


def decode_string_columns(df: DataFrame) -> DataFrame:
    """Applies ``decode_escapes`` to every string column."""
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({n: decode_escapes(n) for n in names})


def read_csv_escaped(spark: SparkSession, uri: str, schema: T.StructType = RAW_LINE_SCHEMA, **options) -> DataFrame:
    """Reads CSV from any Hadoop file-system URI, then decodes backslash escapes in text."""
    return decode_string_columns(read_csv(spark, uri, schema, **options))


# ---------------------------------------------------------------- Parquet


def read_parquet_parts(spark: SparkSession, folder: str) -> DataFrame:
    """All ``*.parquet`` part files under ``folder`` as one table; other files are ignored.

    A missing folder is an error.
    """
    return spark.read.option("pathGlobFilter", "*.parquet").parquet(folder)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replaces ``path`` with ``df`` as Parquet, schema included.

    ``timestamp_ntz`` columns are stored as microsecond INT64 timestamps that are not
    adjusted to UTC, so they read back unchanged in any time zone.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


# ---------------------------------------------------------------- catalog tables


def load_table_truncate(
    spark: SparkSession, source: str, table: str, location: str | None = None, floor: int = 10
) -> DataFrame:
    """Replaces catalog table ``table`` with the Parquet files under ``source``.

    The table takes the files' schema. Afterwards the table is counted: zero rows is
    an error, ``floor`` rows or fewer a warning. Returns the table.
    """
    from tillroll.operators.quality import gate_rows

    writer = read_parquet_parts(spark, source).write.mode("overwrite").format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(table)
    loaded = spark.table(table)
    gate_rows(loaded, table, floor, inclusive=True)
    return loaded


# ---------------------------------------------------------------- documents


def append_documents(df: DataFrame, folder: str) -> bool:
    """Appends one JSON document per row to ``folder``; every field is written, nulls
    as null, zoneless times to the microsecond. Empty input writes nothing.

    Returns whether anything was written.
    """
    if df.isEmpty():
        log.info("no documents to append to %s", folder)
        return False
    (
        df.write.mode("append")
        .option("ignoreNullFields", False)
        .option("timestampNTZFormat", MICROS_NTZ_FORMAT)
        .json(folder)
    )
    return True


def read_documents(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Reads a document folder back with a declared schema."""
    return spark.read.schema(schema).option("timestampNTZFormat", MICROS_NTZ_FORMAT).json(folder)


def count_documents(spark: SparkSession, folder: str, schema: T.StructType) -> int:
    """The folder's total document count (an aggregate, not a collect)."""
    total = read_documents(spark, folder, schema).count()
    log.info("%s holds %d documents", folder, total)
    return total
