"""Spending and cash-flow reports per account: the tables behind a dashboard.

Every report starts from the priced ledger (current entries with an amount
and a matched category) and aggregates first, so windows and ranks only ever
see the small per (account, category) or per (account, month) results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import config
from ledgerlens.functions import money, month_label, ratio, round_half_even, shorten
from ledgerlens.operators.numbering import day_number, numbered
from ledgerlens.operators.risk import ACCOUNT, Keys

# English weekday names, Monday first (day_index 1 to 7).
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def statement_summary(totals: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """Headline figures per account from :func:`ledgerlens.operators.risk.account_totals`.

    savings_pct is net over income in percent (0 without income); avg_expense is
    the mean expense size (0 without expense); both rounded half to even.
    """
    income, expense = F.col("total_income"), F.col("total_expense")
    net = income - expense
    return totals.select(
        *keys,
        F.col("n_txn").cast("bigint").alias("n_txn"),
        F.col("n_income").cast("bigint").alias("n_income"),
        F.col("n_expense").cast("bigint").alias("n_expense"),
        income.alias("total_income"),
        expense.alias("total_expense"),
        money(net).alias("net"),
        F.when(income > 0, round_half_even(ratio(net, income) * F.lit(100.0), 2)).otherwise(F.lit(0.0)).alias(
            "savings_pct"
        ),
        F.to_date("first_ts").alias("first_date"),
        F.to_date("last_ts").alias("last_date"),
        F.when(F.col("n_expense") > 0, round_half_even(ratio(expense, F.col("n_expense")), 2))
        .otherwise(F.lit(0.0))
        .alias("avg_expense"),
    )


def category_totals(ledger: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """Expense count and total per key and category (null category is its own group)."""
    amount = F.col("amount")
    return (
        ledger.where(amount < 0)
        .groupBy(*keys, "category")
        .agg(F.count(F.lit(1)).alias("txn_count"), money(F.sum(-amount)).alias("total_amount"))
    )


def _category_order(keys: Keys, by: str) -> Window:
    return Window.partitionBy(*keys).orderBy(F.col(by).desc(), F.col("category").asc_nulls_last())


def category_summary(cat_totals: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """Count, total, mean and share of expense per account and category.

    The account total comes from a window over the per-category rows (at most
    one row per category per account), never over raw transactions.
    """
    account_total = F.sum("total_amount").over(Window.partitionBy(*keys))
    return cat_totals.select(
        *keys,
        "category",
        F.col("txn_count").cast("bigint").alias("txn_count"),
        "total_amount",
        round_half_even(ratio(F.col("total_amount"), F.col("txn_count")), 2).alias("avg_amount"),
        round_half_even(ratio(F.col("total_amount"), account_total) * F.lit(100.0), 2).alias("percentage"),
    )


def category_share(cat_totals: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """Each category's percent of the account's expense, with its rank (largest first)."""
    account_total = F.sum("total_amount").over(Window.partitionBy(*keys))
    return cat_totals.select(
        *keys,
        "category",
        F.col("total_amount").alias("expense"),
        round_half_even(ratio(F.col("total_amount"), account_total) * F.lit(100.0), 2).alias("share_pct"),
        F.row_number().over(_category_order(keys, "total_amount")).cast("int").alias("rank"),
    )


def top_spend_categories(summary: DataFrame, k: int = 10, keys: Keys = ACCOUNT) -> DataFrame:
    """Each account's ``k`` largest categories by amount (ties by name, null last)."""
    ranked = summary.withColumn("rank", F.row_number().over(_category_order(keys, "total_amount")).cast("int"))
    return ranked.where(F.col("rank") <= k).select(*keys, "rank", "category", "total_amount", "percentage")


def top_count_categories(summary: DataFrame, k: int = 12, keys: Keys = ACCOUNT) -> DataFrame:
    """Each account's ``k`` most frequent spending categories (ties by name, null last)."""
    ranked = summary.withColumn("rank", F.row_number().over(_category_order(keys, "txn_count")).cast("int"))
    return ranked.where(F.col("rank") <= k).select(*keys, "rank", "category", "txn_count")


def spend_distribution(summary: DataFrame, keys: Keys = ACCOUNT, share: float = config.ROLLUP_SHARE) -> DataFrame:
    """Pie-chart split: categories of at least ``share`` of expense, the rest in one Other row.

    The roll-up sums the minor categories' counts, totals and already rounded
    percentages; it is flagged ``is_rollup`` so a real Other category can sit
    beside it.
    """
    account_total = F.sum("total_amount").over(Window.partitionBy(*keys))
    marked = summary.withColumn(
        "major", F.col("total_amount") >= account_total * F.lit(str(share)).cast("decimal(4,2)")
    )
    major = marked.where("major").select(
        *keys, "category", F.lit(False).alias("is_rollup"), "txn_count", "total_amount", "percentage"
    )
    minor = (
        marked.where(~F.col("major"))
        .groupBy(*keys)
        .agg(
            F.sum("txn_count").cast("bigint").alias("txn_count"),
            money(F.sum("total_amount")).alias("total_amount"),
            round_half_even(F.sum("percentage"), 2).alias("percentage"),
        )
        .select(*keys, F.lit("Other").alias("category"), F.lit(True).alias("is_rollup"), "txn_count", "total_amount", "percentage")
    )
    return major.unionByName(minor)


def monthly_net_flow(months: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """Signed net flow per account and month with any row (zero-only months included)."""
    return months.select(*keys, "month", "net")


def negative_months(totals: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """Months with any row, those with negative net, and their share."""
    return totals.select(
        *keys,
        F.col("months").cast("bigint").alias("months"),
        F.col("negative_months").cast("bigint").alias("negative_months"),
        F.try_divide(F.col("negative_months").cast("double"), F.col("months").cast("double")).alias("negative_share"),
    )


def _flow_months(months: DataFrame) -> DataFrame:
    return months.where((F.col("n_income") > 0) | (F.col("n_expense") > 0))


def monthly_trend(months: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """Monthly income, expense and savings floored at zero (months with only zeros left out)."""
    savings = F.col("income") - F.col("expense")
    return _flow_months(months).select(
        *keys,
        "month",
        "income",
        "expense",
        money(F.when(savings < 0, F.lit(0)).otherwise(savings)).alias("savings"),
    )


def monthly_comparison(months: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """Monthly income against expense with signed net and a deficit flag."""
    net = F.col("income") - F.col("expense")
    return _flow_months(months).select(
        *keys,
        "month",
        month_label(F.col("month")).alias("month_label"),
        "income",
        "expense",
        money(net).alias("net"),
        (net < 0).alias("deficit"),
    )


def weekday_month_spend(ledger: DataFrame, keys: Keys = ACCOUNT, ts: str = "posted_at") -> DataFrame:
    """Expense per account, month and weekday, all seven weekdays present and zero-filled.

    One aggregation with seven conditional sums per (account, month), so only
    months with an expense appear, then an unpivot into seven rows.
    """
    amount = F.col("amount")
    day = (F.weekday(F.to_date(F.col(ts))) + F.lit(1)).cast("int")
    sums = [
        money(F.coalesce(F.sum(F.when(day == i, -amount)), F.lit(0))).alias(f"d{i}") for i in range(1, 8)
    ]
    per_month = (
        ledger.where(amount < 0)
        .withColumn("month", F.trunc(F.to_date(F.col(ts)), "month"))
        .groupBy(*keys, "month")
        .agg(*sums)
    )
    rows = F.array(
        *[
            F.struct(F.lit(i).alias("day_index"), F.lit(name).alias("day_of_week"), F.col(f"d{i}").alias("expense"))
            for i, name in enumerate(WEEKDAYS, start=1)
        ]
    )
    return per_month.select(*keys, "month", F.inline(rows))


def ledger_listing(ledger: DataFrame, keys: Keys = ACCOUNT, ts: str = "posted_at", order_key: str = "entry_id") -> DataFrame:
    """Every account's rows in date order, numbered from 1, descriptions shortened for display.

    Rows are numbered day by day (see :func:`ledgerlens.operators.numbering.numbered`), so
    an account with a third of the book is spread over many tasks.
    """
    rows = ledger.select(*keys, ts, order_key, "description", "amount")
    listed = numbered(rows, tuple(keys), day_number(F.col(ts)), [F.col(ts), F.col(order_key)])
    return listed.select(
        *keys, F.col("position").cast("bigint").alias("position"), order_key, ts,
        shorten(F.col("description")).alias("short_description"), "amount",
    )


def spending_anomalies(ledger: DataFrame, keys: Keys = ACCOUNT, times: int = 5) -> DataFrame:
    """Expenses of more than ``times`` the account's median expense in their category.

    Expenses without a category are compared with each other. The median is aggregated
    from counts per distinct amount, which each task merges before the shuffle, and joined
    back, so no group of rows is gathered in one task. Medians are taken in hundredths, where
    the mean of two amounts is exact, so an exact multiple stays out.
    """
    size = -F.col("amount")
    spent = ledger.where(F.col("amount") < 0).withColumn("_category", F.coalesce("category", F.lit("")))
    usual = spent.groupBy(*keys, "_category").agg(F.expr("percentile(CAST(-amount * 100 AS bigint), 0.5)").alias("_median"))
    spent = spent.join(usual, [*keys, "_category"]).withColumn("usual_amount", F.col("_median") / 100)
    return (
        spent.where(size * 200 > (F.col("_median") * 2).cast("decimal(20,0)") * times)
        .withColumn("times_usual", size.cast("double") / F.col("usual_amount")).drop("_category", "_median")
    )


def category_month_spend(ledger: DataFrame, keys: Keys = ACCOUNT, ts: str = "posted_at") -> DataFrame:
    """Expense count and total per account, month and category (null category is its own group).

    The table behind a per-category trend chart; one aggregation with map-side
    partial sums, so a hot account or category costs no extra shuffle.
    """
    amount = F.col("amount")
    return (
        ledger.where(amount < 0)
        .withColumn("month", F.trunc(F.to_date(F.col(ts)), "month"))
        .groupBy(*keys, "month", "category")
        .agg(F.count(F.lit(1)).alias("txn_count"), money(F.sum(-amount)).alias("expense"))
    )
