"""Type-2 history (slowly changing dimension) of customer RFM rows.

A version is valid over [dbt_valid_from, dbt_valid_to); the open version of a key
has a null dbt_valid_to. Change is detected by the row's update time
(LastPurchaseRecency): a strictly later time closes the open version at that time
and opens a new one; an equal or earlier time changes nothing, even if other
values differ; keys absent from a batch stay open.

Storage is a versioned Parquet table under one root folder::

    root/data/v=<n>/kind=open/    every open version after commit n
    root/data/v=<n>/kind=closed/  the versions closed by commit n (never rewritten)
    root/_commits/                one JSON row per committed n

A commit reads the open rows of the latest commit only, combines them with one or
more ordered batches in a single window pass over each key (one shuffle), writes
the new open rows and the newly closed rows as commit n+1, and records it last. A run that fails before recording leaves
commit n as the readable latest; re-running overwrites the partial folder.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import zoneless
from tillroll.operators.ranking import top_n_per_group

log = logging.getLogger(__name__)

KEY = "CustomerId"
UPDATED_AT = "LastPurchaseRecency"
VALUE_COLUMNS = ["CustomerId", "Country", "Monetary", "Frequency", "LastPurchaseRecency"]

# Columns of the stored history, as DDL.
HISTORY_SCHEMA = (
    "CustomerId bigint, Country string, Monetary double, Frequency bigint, LastPurchaseRecency timestamp_ntz, "
    "dbt_scd_id string, dbt_updated_at timestamp_ntz, dbt_valid_from timestamp_ntz, dbt_valid_to timestamp_ntz"
)

# Order of the open versions among batches: before all of them, whatever their numbers.
_BEFORE_ALL = -(1 << 62)

# Text layout of valid_from inside the version id.
_SCD_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


class HistoryKeyError(ValueError):
    """A batch offered to the history had a null or repeated key."""


def scd_id(key: Column | str, valid_from: Column | str) -> Column:
    """32-hex MD5 identifying a version by (key, valid_from)."""
    key = F.col(key) if isinstance(key, str) else key
    valid_from = F.col(valid_from) if isinstance(valid_from, str) else valid_from
    return F.md5(
        F.concat_ws(
            "|",
            F.coalesce(key.cast("string"), F.lit("")),
            F.coalesce(F.date_format(valid_from, _SCD_TIME_FORMAT), F.lit("")),
        )
    )


def latest_first_order() -> list[Column]:
    """Which row represents a key in a batch: latest purchase, then highest spend
    (nulls last), then Country ascending. Frequency breaks any remaining tie so that a
    recomputed task (after a lost executor) picks the same row."""
    return [
        F.col(UPDATED_AT).desc_nulls_last(),
        F.col("Monetary").desc_nulls_last(),
        F.col("Country").asc_nulls_last(),
        F.col("Frequency").desc_nulls_last(),
    ]


def one_row_per_customer(rows: DataFrame, collapse_repeats: bool = False) -> tuple[DataFrame, DataFrame]:
    """Reduces RFM rows to one per CustomerId (CustomerID cast to bigint).

    Returns (kept, set_aside): rows with a null id are set aside. With
    ``collapse_repeats`` exact repeated rows count once before the pick.
    """
    cast = rows.withColumn(KEY, F.col("CustomerID").cast("bigint"))
    values = cast.select(*VALUE_COLUMNS)
    set_aside = cast.where(F.col(KEY).isNull())
    values = values.where(F.col(KEY).isNotNull())
    if collapse_repeats:
        values = values.dropDuplicates()
    kept = top_n_per_group(values, [KEY], latest_first_order(), 1, "_pick").drop("_pick")
    return kept, set_aside


def check_keys(batch: DataFrame) -> None:
    """Raises ``HistoryKeyError`` when the batch has a null or repeated key."""
    bad = batch.groupBy(KEY).agg(F.count(F.lit(1)).alias("n")).where(F.col(KEY).isNull() | (F.col("n") > 1))
    sample = bad.limit(5).collect()
    if sample:
        raise HistoryKeyError(f"batch keys must be unique and not null: {[r.asDict() for r in sample]}")


def merge_batches(open_rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Applies ordered batches to the open versions in one pass.

    ``batches`` holds RFM rows with ``CustomerId`` and an ordering column ``_seq``
    (1, 2, ... in application order); a key may have several rows per batch, the
    batch's representative being the latest purchase (``latest_first_order``).

    Applying batches one after another accepts a row exactly when its update time
    is strictly later than every earlier accepted one, which is the running maximum
    of all earlier rows of the key (rejected rows never exceed it). A missing update
    time counts as earlier than any time. So one window over each key's rows in batch
    order finds every accepted row; each accepted row closes the one before it. Returns history rows plus ``_closed`` (True: closed by these batches,
    False: open afterwards). Keys absent from the batches are returned unchanged.
    """
    existing = open_rows.select(
        *VALUE_COLUMNS,
        F.lit(_BEFORE_ALL).alias("_seq"),
        F.col("dbt_scd_id").alias("_old_id"),
        F.col("dbt_valid_from").alias("_old_from"),
        F.lit(True).alias("_existing"),
    )
    fresh = batches.select(
        *VALUE_COLUMNS,
        F.col("_seq").cast("long").alias("_seq"),
        F.lit(None).cast("string").alias("_old_id"),
        F.lit(None).cast("timestamp_ntz").alias("_old_from"),
        F.lit(False).alias("_existing"),
    )
    per_batch = Window.partitionBy(KEY, "_seq").orderBy(*latest_first_order())
    picked = existing.unionByName(fresh).withColumn("_pick", F.row_number().over(per_batch)).where("_pick = 1")
    by_key = Window.partitionBy(KEY).orderBy("_seq")
    earlier = by_key.rowsBetween(Window.unboundedPreceding, -1)
    is_first = F.row_number().over(by_key) == 1
    newest = F.max(UPDATED_AT).over(earlier)
    later = F.col(UPDATED_AT).isNotNull() & (newest.isNull() | (F.col(UPDATED_AT) > newest))
    versions = picked.withColumn("_accepted", is_first | F.coalesce(later, F.lit(False))).where("_accepted")
    valid_from = F.when(F.col("_existing"), F.col("_old_from")).otherwise(F.col(UPDATED_AT))
    versions = versions.withColumn("dbt_valid_from", valid_from)
    next_from = F.lead("dbt_valid_from").over(Window.partitionBy(KEY).orderBy("_seq"))
    versions = versions.withColumn("dbt_valid_to", next_from).withColumn("_has_next", F.lead("_seq").over(
        Window.partitionBy(KEY).orderBy("_seq")).isNotNull())
    return versions.select(
        *VALUE_COLUMNS,
        F.when(F.col("_existing"), F.col("_old_id")).otherwise(scd_id(KEY, "dbt_valid_from")).alias("dbt_scd_id"),
        F.col("dbt_valid_from").alias("dbt_updated_at"),
        "dbt_valid_from",
        F.when(F.col("_has_next"), F.col("dbt_valid_to")).alias("dbt_valid_to"),
        F.col("_has_next").alias("_closed"),
    )


def latest_commit(spark: SparkSession, root: str) -> Row | None:
    """The record of the latest committed version (version, committed_at, last_load), or None
    for a history that doesn't exist yet."""
    try:
        commits = spark.read.schema("version long, committed_at timestamp, last_load long").json(f"{root}/_commits")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return commits.orderBy(F.desc("version")).first()


def _read(spark: SparkSession, root: str, version: int | None, schema: str, closed: bool) -> DataFrame:
    if version is None:
        latest = latest_commit(spark, root)
        if latest is None:
            return spark.createDataFrame([], schema)
        version = latest["version"]
    keep = (F.col("kind") == "open") & (F.col("v") == version)
    if closed:
        keep = keep | ((F.col("kind") == "closed") & (F.col("v") <= version))
    data = spark.read.schema(f"{schema}, v int, kind string").parquet(f"{root}/data")
    return data.where(keep).drop("v", "kind")


def read_open(spark: SparkSession, root: str, version: int | None = None, schema: str = HISTORY_SCHEMA) -> DataFrame:
    """Open versions as of commit ``version`` (default: the latest)."""
    return _read(spark, root, version, schema, closed=False)


def read_history(spark: SparkSession, root: str, version: int | None = None, schema: str = HISTORY_SCHEMA) -> DataFrame:
    """All versions (closed and open) as of commit ``version`` (default: the latest)."""
    return _read(spark, root, version, schema, closed=True)


def commit(spark: SparkSession, merged: DataFrame, root: str, number: int, last_load: int | None = None) -> int:
    """Writes merged versions (column ``_closed``) as commit ``number``, and records it last, so
    that a failure leaves the previous commit as the latest."""
    out = merged.withColumn("kind", F.when(F.col("_closed"), F.lit("closed")).otherwise(F.lit("open"))).drop("_closed")
    out.write.mode("overwrite").partitionBy("kind").parquet(f"{root}/data/v={number}")
    record = spark.createDataFrame([(number, datetime.now(), last_load)], "version long, committed_at timestamp, last_load long")
    record.coalesce(1).write.mode("append").json(f"{root}/_commits")
    return number


def apply_batches(spark: SparkSession, batches: DataFrame, root: str) -> int:
    """Applies ordered batches (column ``_seq``) to the history at ``root`` as one commit.

    Only the open versions of the latest commit are read and rewritten; versions
    closed earlier are never touched. The commit is recorded after its data is
    written, so a failure leaves the previous commit as the latest. Returns the new
    commit number.
    """
    latest = latest_commit(spark, root)
    current = latest["version"] if latest else 0
    opened = read_open(spark, root, current) if latest else spark.createDataFrame([], HISTORY_SCHEMA)
    return commit(spark, merge_batches(opened, batches), root, current + 1)


def snapshot(spark: SparkSession, batch: DataFrame, root: str) -> int:
    """Merges one batch (one row per key) into the history at ``root``; returns the commit."""
    return apply_batches(spark, batch.withColumn("_seq", F.lit(1)), root)


def current_rows(history: DataFrame) -> DataFrame:
    """The open version of every key."""
    return history.where(F.col("dbt_valid_to").isNull())


def as_of(history: DataFrame, t: datetime | str) -> DataFrame:
    """The version of every key valid at time ``t``: valid_from ≤ t < valid_to (or open)."""
    ts = zoneless(t)
    return history.where(
        (F.col("dbt_valid_from") <= ts) & (F.col("dbt_valid_to").isNull() | (ts < F.col("dbt_valid_to")))
    )


def merge_audit(loads: DataFrame) -> DataFrame:
    """Per load: how many customers the history took over, and how many it ignored and why.

    Each customer's row in a load (``latest_first_order``) is compared with the version
    open before that load: ``opened`` had none, ``replaced`` is later, ``older`` is earlier,
    ``restated`` has the same time but other values, ``unchanged`` is equal. ``missing``
    counts customers with an open version and no row in the load. A load holding only rows
    without a customer is reported too. The final windows run over one row per load.
    """
    cast = loads.withColumn(KEY, F.col("CustomerID").cast("bigint"))
    totals = cast.groupBy("LoadId").agg(
        F.count(F.lit(1)).alias("load_rows"), F.count_if(F.col(KEY).isNull()).alias("no_customer")
    )
    best = Window.partitionBy(KEY, "LoadId").orderBy(*latest_first_order())
    rows = cast.where(F.col(KEY).isNotNull()).withColumn("_pick", F.row_number().over(best)).where("_pick = 1")

    by_key = Window.partitionBy(KEY).orderBy("LoadId")
    earlier = by_key.rowsBetween(Window.unboundedPreceding, -1)
    time = F.col(UPDATED_AT)
    compared = rows.withColumn("_first", F.row_number().over(by_key) == 1).withColumn(
        "_open_time", F.max(UPDATED_AT).over(earlier)
    )
    later = time.isNotNull() & (F.col("_open_time").isNull() | (time > F.col("_open_time")))
    compared = compared.withColumn("_later", ~F.col("_first") & F.coalesce(later, F.lit(False)))
    values = F.struct("Monetary", "Frequency", "Country")
    taken = F.when(F.col("_first") | F.col("_later"), values)
    compared = compared.withColumn("_open", F.last(taken, ignorenulls=True).over(earlier))
    same_time = time.eqNullSafe(F.col("_open_time"))
    outcome = (
        F.when(F.col("_first"), "opened")
        .when(F.col("_later"), "replaced")
        .when(~same_time, "older")
        .when(values.eqNullSafe(F.col("_open")), "unchanged")
        .otherwise("restated")
    )
    outcomes = ["opened", "replaced", "older", "restated", "unchanged"]
    counts = (
        compared.withColumn("_outcome", outcome)
        .groupBy("LoadId")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            *[F.count_if(F.col("_outcome") == o).alias(o) for o in outcomes],
        )
    )
    before = Window.orderBy("LoadId").rowsBetween(Window.unboundedPreceding, -1)
    filled = totals.join(counts, "LoadId", "left").fillna(0, ["customers", *outcomes])
    known = F.coalesce(F.sum("opened").over(before), F.lit(0))
    return filled.select(
        "LoadId",
        "load_rows",
        "no_customer",
        "customers",
        *outcomes,
        (known - (F.col("customers") - F.col("opened"))).alias("missing"),
    )
