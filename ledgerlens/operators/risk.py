"""Rule-based financial risk scoring for every account at once.

The score blends five sub-scores (expense, savings, debt, discretionary and
month-to-month consistency) with fixed weights, subtracts an investment bonus
and clamps to 0-100. Everything is column arithmetic over two small
aggregates: one row per (account, month) and one row per account, so a hot
account costs no more than any other once the map-side partial aggregation
has run.

All functions take ``keys``: the columns that identify one analysed unit.
It is ``account_id`` for the book of accounts, ``file_id`` when each uploaded
statement is analysed on its own, and ``run_id, account_id`` when many runs
are stored at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import config
from ledgerlens.functions import interpolate, money, ratio, round_half_even

Keys = Sequence[str]
ACCOUNT = ("account_id",)


def settle(frame: DataFrame, keys: Keys) -> DataFrame:
    """Pin the derived columns of a one-row-per-key frame as computed values.

    The score is a deep formula: ratios feed piecewise scores that feed the
    blend, the level and the state. A filter or join on a derived column would
    otherwise be pushed below the projections with every formula inlined into
    it, multiplying the expression until generated code outgrows the JVM's
    method limit. Grouping again by the keys stops that, and costs no shuffle:
    the frame is already partitioned by the keys of the aggregation it came
    from.
    """
    others = [c for c in frame.columns if c not in keys]
    return frame.groupBy(*keys).agg(*[F.any_value(F.col(c)).alias(c) for c in others])


def _money_sum(condition: Column, value: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def account_months(ledger: DataFrame, keys: Keys = ACCOUNT, ts: str = "posted_at") -> DataFrame:
    """One row per key and calendar month with every monthly total the reports need.

    ``ledger`` needs ``amount``, ``category`` and the timestamp column ``ts``;
    rows with a null amount must already be gone. Months holding only zero
    amounts are kept (``n`` counts every row).
    """
    amount = F.col("amount")
    category = F.col("category")
    disc = category.isin(*config.DISCRETIONARY_CATEGORIES)
    return (
        ledger.withColumn("month", F.trunc(F.to_date(F.col(ts)), "month"))
        .groupBy(*keys, "month")
        .agg(
            money(F.sum(amount)).alias("net"),
            F.count(F.lit(1)).alias("n"),
            F.count_if(amount > 0).alias("n_income"),
            F.count_if(amount < 0).alias("n_expense"),
            _money_sum(amount > 0, amount).alias("income"),
            _money_sum(amount < 0, -amount).alias("expense"),
            _money_sum(category == config.LOAN_CATEGORY, F.abs(amount)).alias("emi"),
            _money_sum(category == config.INVESTMENT_CATEGORY, F.abs(amount)).alias("investment"),
            _money_sum((amount < 0) & disc, -amount).alias("discretionary"),
            F.min(F.col(ts)).alias("first_ts"),
            F.max(F.col(ts)).alias("last_ts"),
        )
    )


def account_totals(months: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """Per key totals from :func:`account_months`: money sums, counts and negative months."""
    return months.groupBy(*keys).agg(
        F.sum("n").alias("n_txn"),
        F.sum("n_income").alias("n_income"),
        F.sum("n_expense").alias("n_expense"),
        money(F.sum("income")).alias("total_income"),
        money(F.sum("expense")).alias("total_expense"),
        money(F.sum("emi")).alias("total_emi"),
        money(F.sum("investment")).alias("total_investment"),
        money(F.sum("discretionary")).alias("discretionary"),
        F.count(F.lit(1)).alias("months"),
        F.count_if(F.col("net") < 0).alias("negative_months"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def risk_totals(totals: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """Income, expense, net, loan, investment and discretionary totals (income never imputed)."""
    return totals.select(
        *keys,
        "total_income",
        "total_expense",
        money(F.col("total_income") - F.col("total_expense")).alias("net"),
        "total_emi",
        "total_investment",
        "discretionary",
    )


def financial_ratios(totals: DataFrame) -> DataFrame:
    """Add the five ratios and ``income_imputed`` to per key totals.

    The denominator is income, or 1.01 times expense when there is no income.
    Sums are exact decimals; only the divisions are floating point. An account
    whose amounts are all zero gets null ratios.
    """
    income, expense = F.col("total_income"), F.col("total_expense")
    scorable = (income > 0) | (expense > 0)
    denominator = F.when(income > 0, income).otherwise(expense * F.lit(config.NO_INCOME_FACTOR).cast("decimal(3,2)"))

    def gated(c: Column) -> Column:
        return F.when(scorable, c)

    return totals.select(
        "*",
        gated(ratio(expense, denominator)).alias("expense_ratio"),
        gated(ratio(income - expense, denominator)).alias("savings_rate"),
        gated(ratio(F.col("total_emi"), denominator)).alias("debt_ratio"),
        gated(ratio(F.col("total_investment"), denominator)).alias("investment_rate"),
        gated(F.when(expense > 0, ratio(F.col("discretionary"), expense)).otherwise(F.lit(0.0))).alias(
            "discretionary_ratio"
        ),
        ((income == 0) & (expense > 0)).alias("income_imputed"),
        F.try_divide(F.col("negative_months").cast("double"), F.col("months").cast("double")).alias(
            "negative_share"
        ),
    )


def expense_score(ei: Column) -> Column:
    """Piecewise-linear score of the expense ratio: 0 at 0, 20 at 0.5, 55 at 0.75, 100 from 1.2."""
    return interpolate(ei, config.EXPENSE_POINTS)


def debt_score(di: Column) -> Column:
    """Piecewise-linear score of the debt ratio: 0 at 0, 25 at 0.3, 60 at 0.4, 100 from 0.8."""
    return interpolate(di, config.DEBT_POINTS)


def savings_score(sr: Column) -> Column:
    """Five-step score of the savings rate; a bound belongs to the better step."""
    expr = None
    for bound, score in config.SAVINGS_STEPS:
        cond = sr >= F.lit(bound)
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return F.when(sr.isNotNull(), expr.otherwise(F.lit(config.SAVINGS_FLOOR_SCORE)))


def _upper_steps(x: Column, steps, ceiling: float) -> Column:
    expr = None
    for bound, score in steps:
        cond = x <= F.lit(bound)
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return F.when(x.isNotNull(), expr.otherwise(F.lit(ceiling)))


def discretionary_score(dr: Column) -> Column:
    """Three-step score of the discretionary share: 10 up to 0.20, 40 up to 0.35, else 80."""
    return _upper_steps(dr, config.DISCRETIONARY_STEPS, config.DISCRETIONARY_CEILING_SCORE)


def consistency_score(share: Column) -> Column:
    """Four-step score of the share of negative months: 5, 40, 70 or 95."""
    return _upper_steps(share, config.CONSISTENCY_STEPS, config.CONSISTENCY_CEILING_SCORE)


def risk_level(score: Column) -> tuple[Column, Column]:
    """Risk level and colour of a rounded score (30.0 is Low, 30.1 Moderate)."""
    (b1, l1, c1), (b2, l2, c2) = config.RISK_BANDS
    level = F.when(score <= b1, l1).when(score <= b2, l2).when(score.isNotNull(), config.TOP_BAND[0])
    colour = F.when(score <= b1, c1).when(score <= b2, c2).when(score.isNotNull(), config.TOP_BAND[1])
    return level, colour


def score_ratios(ratios: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """Add the five sub-scores, raw score, bonus, rounded score, level and colour."""
    w = config.WEIGHTS
    scored = ratios.select(
        "*",
        expense_score(F.col("expense_ratio")).alias("expense_score"),
        savings_score(F.col("savings_rate")).alias("savings_score"),
        debt_score(F.col("debt_ratio")).alias("debt_score"),
        discretionary_score(F.col("discretionary_ratio")).alias("discretionary_score"),
        F.when(F.col("expense_ratio").isNotNull(), consistency_score(F.col("negative_share"))).alias(
            "consistency_score"
        ),
    )
    raw = (
        F.col("expense_score") * F.lit(w[0])
        + F.col("savings_score") * F.lit(w[1])
        + F.col("debt_score") * F.lit(w[2])
        + F.col("discretionary_score") * F.lit(w[3])
        + F.col("consistency_score") * F.lit(w[4])
    )
    # least and greatest skip nulls, so an unscorable account is kept null explicitly.
    rate = F.col("investment_rate")
    bonus = F.when(rate.isNotNull(), F.least(F.lit(config.BONUS_CAP), rate * F.lit(config.BONUS_PER_RATE)))
    scored = scored.select("*", raw.alias("raw_score"), bonus.alias("bonus"))
    net = F.col("raw_score") - F.col("bonus")
    clamped = F.when(net.isNotNull(), F.least(F.lit(100.0), F.greatest(F.lit(0.0), net)))
    scored = scored.withColumn("risk_score", round_half_even(F.round(clamped, 6), 1))
    scored = settle(scored, keys)
    level, colour = risk_level(F.col("risk_score"))
    return scored.select("*", level.alias("risk_level"), colour.alias("colour"))


def risk_profiles(ledger: DataFrame, keys: Keys = ACCOUNT, ts: str = "posted_at") -> DataFrame:
    """Full risk profile per key: totals, ratios, sub-scores, score and level.

    Two shuffles of small data: partial sums per (key, month), then per key.
    """
    totals = account_totals(account_months(ledger, keys, ts), keys)
    return score_ratios(settle(financial_ratios(totals), keys), keys)


SCORE_ACCOUNTS_COLUMNS = (
    "total_income",
    "total_expense",
    "net_savings",
    "total_emi",
    "total_investment",
    "income_imputed",
    "expense_ratio",
    "savings_rate",
    "debt_ratio",
    "investment_rate",
    "discretionary_ratio",
    "expense_score",
    "savings_score",
    "debt_score",
    "discretionary_score",
    "consistency_score",
    "risk_score",
    "risk_level",
)


def score_accounts(profiles: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """The published risk profile columns, one row per key."""
    with_net = profiles.withColumn("net_savings", money(F.col("total_income") - F.col("total_expense")))
    return with_net.select(*keys, *SCORE_ACCOUNTS_COLUMNS)


def _pct(x: Column, places: int) -> Column:
    return F.format_string(f"%.{places}f%%", round_half_even(x * F.lit(100.0), places))


def insight_rules() -> list[list[tuple[Column, str, str, Column]]]:
    """The ordered rule groups: per group, (condition, code, list, message) in priority order.

    In each group the first matching rule fires; groups are reported in order.
    """
    ei, sr, di = F.col("expense_ratio"), F.col("savings_rate"), F.col("debt_ratio")
    dr, ir, neg = F.col("discretionary_ratio"), F.col("investment_rate"), F.col("negative_months")
    shortfall = F.format_number(F.abs(F.col("total_income") - F.col("total_expense")).cast("double"), 0)
    msg = F.format_string
    return [
        [
            (ei > 0.90, "expense_critical", "risk", msg("Spending is %s of income, close to or above all of it.", _pct(ei, 0))),
            (ei > 0.75, "expense_high", "risk", msg("Spending takes %s of income, above the comfortable range.", _pct(ei, 0))),
            (ei < 0.50, "expense_healthy", "positive", msg("Spending is only %s of income.", _pct(ei, 0))),
        ],
        [
            (sr < 0, "savings_negative", "risk", msg("Spending exceeds income by %s over the period.", shortfall)),
            (sr < 0.10, "savings_very_low", "risk", msg("Only %s of income is saved.", _pct(sr, 1))),
            (sr < 0.20, "savings_below_target", "neither", msg("Saving %s of income, under the 20%% target.", _pct(sr, 1))),
            (sr >= 0.30, "savings_excellent", "positive", msg("Saving %s of income, well above target.", _pct(sr, 1))),
            (F.lit(True), "savings_good", "positive", msg("Saving %s of income, on target.", _pct(sr, 1))),
        ],
        [
            (di > 0.50, "debt_very_high", "risk", msg("Loan instalments take %s of income.", _pct(di, 0))),
            (di > 0.40, "debt_high", "risk", msg("Loan instalments take %s of income, a heavy load.", _pct(di, 0))),
            (di > 0.30, "debt_moderate", "neither", msg("Loan instalments take %s of income; keep an eye on it.", _pct(di, 0))),
            (di > 0, "debt_manageable", "positive", msg("Loan instalments take a manageable %s of income.", _pct(di, 0))),
            (F.lit(True), "debt_free", "positive", F.lit("No loan instalments in the period.")),
        ],
        [
            (dr > 0.40, "discretionary_high", "risk", msg("Shopping, dining and entertainment make up %s of spending.", _pct(dr, 0))),
            (dr > 0.25, "discretionary_moderate", "neither", msg("Shopping, dining and entertainment make up %s of spending.", _pct(dr, 0))),
        ],
        [
            (ir >= 0.15, "investment_strong", "positive", msg("Investing %s of income.", _pct(ir, 1))),
            (ir >= 0.05, "investment_regular", "positive", msg("Investing %s of income regularly.", _pct(ir, 1))),
            (ir == 0, "investment_none", "risk", F.lit("No investments in the period.")),
        ],
        [
            (neg > 0, "negative_cash_flow", "risk", msg("%d month(s) ended with more going out than coming in.", neg)),
        ],
    ]


def insights_array(p: DataFrame) -> Column:
    """Array of fired insights (code, list, message) per row, in rule order."""
    fired = []
    for group in insight_rules():
        expr = None
        for cond, code, lst, message in group:
            value = F.struct(F.lit(code).alias("code"), F.lit(lst).alias("list"), message.alias("message"))
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        fired.append(expr)
    return F.array_compact(F.array(*fired))


def with_insights(profiles: DataFrame) -> DataFrame:
    """Add ``insights`` (array of code, list, message) to scored profiles (null score: empty)."""
    empty = F.array().cast("array<struct<code:string,list:string,message:string>>")
    return profiles.withColumn(
        "insights", F.when(F.col("risk_score").isNotNull(), insights_array(profiles)).otherwise(empty)
    )


def risk_insights(profiles: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """One row per fired rule, numbered per account from 1."""
    scored = profiles.where(F.col("risk_score").isNotNull())
    return scored.select(*keys, F.posexplode(insights_array(scored)).alias("pos", "i")).select(
        *keys,
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("i.code").alias("code"),
        F.col("i.list").alias("list"),
        F.col("i.message").alias("message"),
    )


def codes_of(insights: Column, lst: str | None = None) -> Column:
    """Codes of an insights array, optionally only those of one list, in rule order."""
    chosen = insights if lst is None else F.filter(insights, lambda i: i["list"] == F.lit(lst))
    return F.transform(chosen, lambda i: i["code"])


def risk_breakdown(profiles: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """The five sub-scores as (dimension, value, weight) rows, for a radar chart."""
    scored = profiles.where(F.col("risk_score").isNotNull())
    score_cols = ("expense_score", "savings_score", "debt_score", "discretionary_score", "consistency_score")
    rows = F.array(
        *[
            F.struct(F.lit(d).alias("dimension"), F.col(c).alias("value"), F.lit(w).alias("weight"))
            for d, c, w in zip(config.DIMENSIONS, score_cols, config.WEIGHTS)
        ]
    )
    return scored.select(*keys, F.inline(rows))


def worst_dimension() -> Column:
    """Dimension with the largest weighted sub-score; ties in dimension order."""
    score_cols = ("expense_score", "savings_score", "debt_score", "discretionary_score", "consistency_score")
    weighted = [F.col(c) * F.lit(w) for c, w in zip(score_cols, config.WEIGHTS)]
    top = F.greatest(*weighted)
    expr = None
    for dim, value in zip(config.DIMENSIONS, weighted):
        expr = F.when(value == top, dim) if expr is None else expr.when(value == top, dim)
    return expr


def high_risk_accounts(profiles: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """Accounts in the High Risk band with their risk factor codes and weakest dimension."""
    high = profiles.where(F.col("risk_level") == config.TOP_BAND[0])
    return high.select(
        *keys,
        "risk_score",
        codes_of(insights_array(high), "risk").alias("risk_factors"),
        worst_dimension().alias("worst_dimension"),
    )


def portfolio_risk_levels(profiles: DataFrame) -> DataFrame:
    """Accounts and mean score per risk level across the book, plus a null level for unscorable accounts.

    The three named levels are always listed (with 0 accounts when empty).
    """
    spark = profiles.sparkSession
    counts = profiles.groupBy("risk_level").agg(
        F.count(F.lit(1)).alias("accounts"), F.avg("risk_score").alias("mean_score")
    )
    names = [b[1] for b in config.RISK_BANDS] + [config.TOP_BAND[0]]
    levels = spark.createDataFrame([(n,) for n in names], "risk_level string")
    # At most one row per level (three levels and null): broadcast.
    named = levels.join(F.broadcast(counts.where(F.col("risk_level").isNotNull())), "risk_level", "left").select(
        "risk_level", F.coalesce(F.col("accounts"), F.lit(0)).cast("bigint").alias("accounts"), "mean_score"
    )
    unscored = counts.where(F.col("risk_level").isNull()).select(
        "risk_level", F.col("accounts").cast("bigint"), F.lit(None).cast("double").alias("mean_score")
    )
    return named.unionByName(unscored)


PERCENTILES = (0.10, 0.25, 0.50, 0.75, 0.90)


def risk_score_percentiles(profiles: DataFrame, probabilities=PERCENTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of the risk score over the book.

    ``percentile_approx`` keeps a bounded-size quantile summary per partition and
    merges them, so the cost does not depend on how the scores are spread; each
    value returned is one of the scores, with rank error at most n/accuracy.
    """
    probs = [float(p) for p in probabilities]
    summary = profiles.where(F.col("risk_score").isNotNull()).agg(
        F.percentile_approx("risk_score", probs, accuracy).alias("values")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("values").alias("value"))
    return summary.select(F.inline(pairs)).select(F.col("p").cast("double"), F.col("value").cast("double"))
