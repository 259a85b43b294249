"""What changed between successive deliveries of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def load_differences(loads: DataFrame, columns: list[str], load: str = "LoadId") -> DataFrame:
    """(load, columns, copies_before, copies_after) for every distinct row of which a load holds
    more or fewer copies than the one before; the first load is compared with an empty one.

    Each row counts for its own load and for the next, so the two counts meet in one grouping.
    Null equals null.
    """
    order = Window.orderBy(load)  # over one row for each load
    following = loads.select(load).distinct().withColumn("_next", F.lead(load).over(order))
    both = F.inline(
        F.array(
            F.struct(F.col(load).alias("_load"), F.lit(0).alias("before"), F.lit(1).alias("after")),
            F.struct(F.col("_next").alias("_load"), F.lit(1).alias("before"), F.lit(0).alias("after")),
        )
    )
    moved = loads.join(F.broadcast(following), load).select(*columns, both).where("_load IS NOT NULL")
    found = moved.groupBy(F.col("_load").alias(load), *columns).agg(F.sum("before").alias("copies_before"), F.sum("after").alias("copies_after"))
    return found.where("copies_before <> copies_after")
