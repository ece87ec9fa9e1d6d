"""Row numbers within a key, without bringing all of a key's rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def day_number(ts: Column) -> Column:
    """Days since 1970; a null time comes before all days."""
    return F.coalesce(F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")), F.lit(-(1 << 31) + 1))


def numbered(rows: DataFrame, keys: tuple[str, ...], part: Column, order: list[Column], name: str = "position") -> DataFrame:
    """``rows`` with ``name``: 1, 2, ... within each key, in the given order.

    ``part`` splits a key's rows along that order, so it must never fall as the order
    goes on; a day number suits rows in order of time. Rows are ranked within their part,
    and the parts before it, counted in a small table, are added. A key that owns a large
    share of all rows is thus spread over as many tasks as it has parts. Keys must not be null.
    """
    rows = rows.withColumn("_part", part)
    within = Window.partitionBy(*keys, "_part").orderBy(*order)
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        rows.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    )
    return (
        rows.withColumn("_within", F.row_number().over(within)).join(parts, [*keys, "_part"])
        .withColumn(name, F.col("_before") + F.col("_within")).drop("_part", "_within", "_before")
    )
