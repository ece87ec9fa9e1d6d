"""Payments that an account makes month after month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import money
from ledgerlens.operators.risk import ACCOUNT, Keys


def standing_payments(ledger: DataFrame, keys: Keys = ACCOUNT, ts: str = "posted_at", least_months: int = 3) -> DataFrame:
    """Series of equal expenses in one category in at least ``least_months`` calendar months in a row.

    A month without the payment ends the series; a later one has its own row. Expenses without
    a category form a group of their own. ``active`` tells whether a series reaches the last
    month in which its account has any row.

    Rows are merged to one per payment and month before any series is formed, so no window
    holds more rows than the ledger has months.
    """
    amount, series = F.col("amount"), [*keys, "category", "payment"]
    month = F.trunc(F.to_date(F.col(ts)), "month").alias("month")
    seen = ledger.select(*keys, "category", F.when(amount < 0, money(-amount)).alias("payment"), month).distinct()
    latest = seen.groupBy(*keys).agg(F.max("month").alias("_latest"))
    # Months in a row keep their distance to their own number in the series.
    number = F.row_number().over(Window.partitionBy(*series).orderBy("month"))
    paid = seen.where(F.col("payment").isNotNull()).withColumn("_start", F.year("month") * 12 + F.month("month") - number)
    runs = paid.groupBy(*series, "_start").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count(F.lit(1)).cast("int").alias("months")
    )
    return (
        runs.where(F.col("months") >= least_months).join(latest, list(keys))
        .select(*series, "first_month", "last_month", "months", (F.col("last_month") == F.col("_latest")).alias("active"))
    )
