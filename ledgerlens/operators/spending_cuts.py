"""How much less discretionary spending would bring an account to a better risk level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import config
from ledgerlens.operators import risk as rk

LEVELS = (*(level for _, level, _ in config.RISK_BANDS), config.TOP_BAND[0])


def _rank(level: str) -> Column:
    """Position of a level from the best (1) to the worst; null without a level."""
    return F.array_position(F.array(*[F.lit(name) for name in LEVELS]), F.col(level))


def spending_cut_needed(months: DataFrame, profiles: DataFrame, keys: rk.Keys = rk.ACCOUNT) -> DataFrame:
    """For accounts above the best level, the smallest cut in whole percent that gives a better one.

    ``months`` are the totals of :func:`ledgerlens.operators.risk.account_months`, ``profiles``
    the scores from them. A cut scales every expense in a discretionary category, unrounded, and
    the account is scored again, its months with a negative net flow included. ``cut_percent``,
    ``new_score`` and ``new_level`` are null if no cut is enough.

    All hundred cuts are tried, because the score need not fall steadily: without income,
    spending less raises the share of loan instalments. Every cut is worked out from the
    account's totals, so the ledger is read once and nothing is shuffled again.
    """
    # The cut from which a month is no longer negative; 101 if even a full cut is too small.
    saved = F.when(F.expr("net + discretionary < 0"), 101).otherwise(
        F.expr("(-net * 10000 + discretionary * 100 - 1) div (discretionary * 100)")
    )
    healed = months.where("net < 0").groupBy(*keys).agg(F.collect_list(saved.cast("int")).alias("_healed"))
    now = profiles.where(_rank("risk_level") > 1)
    tried = now.join(healed, list(keys), "left").select(
        *keys, F.col("risk_level").alias("_level"), "total_income", "total_expense", "total_emi", "total_investment",
        "discretionary", "months", "_healed", F.explode(F.sequence(F.lit(1), F.lit(100))).alias("cut_percent"),
    )
    less = F.expr("CAST(discretionary * cut_percent * 0.01BD AS decimal(22,4))")
    tried = tried.withColumn("total_expense", F.col("total_expense") - less).withColumn("discretionary", F.col("discretionary") - less)
    tried = tried.withColumn("negative_months", F.expr("coalesce(size(filter(_healed, cut -> cut > cut_percent)), 0)")).drop("_healed")
    each = [*keys, "cut_percent"]
    scored = rk.score_ratios(rk.settle(rk.financial_ratios(tried), each), each)
    better = scored.where(_rank("risk_level") < _rank("_level"))
    best = better.groupBy(*keys).agg(F.min(F.struct("cut_percent", "risk_score", "risk_level")).alias("_best"))
    return now.join(best, list(keys), "left").select(
        *keys, "risk_score", "risk_level", "_best.cut_percent",
        F.col("_best.risk_score").alias("new_score"), F.col("_best.risk_level").alias("new_level"),
    )
