"""Three-state Markov forecast of each account's financial state.

States are 0 Stable, 1 Moderate Risk and 2 High Risk. Each account gets its
own transition matrix: a fixed base adjusted by rules on its savings, expense
and debt ratios, rows normalised. The forecast, equilibrium and outlook are
deterministic column expressions per account row, so the whole step is a
narrow projection of the scored accounts: no shuffle, no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import config
from ledgerlens.operators.risk import ACCOUNT, settle

Keys = Sequence[str]


def state_name(index: Column) -> Column:
    """Name of a state index (0 Stable, 1 Moderate Risk, 2 High Risk)."""
    return F.element_at(F.array(*[F.lit(s) for s in config.STATES]), index + F.lit(1))


def state_index(score: Column) -> Column:
    """State of a rounded risk score: 0 up to 30, 1 up to 60, else 2."""
    low, mid = config.STATE_UPPER_BOUNDS
    return F.when(score <= low, 0).when(score <= mid, 1).when(score.isNotNull(), 2).cast("int")


def argmax3(p0: Column, p1: Column, p2: Column) -> Column:
    """Index of the largest of three probabilities; ties within 1e-12 go to the lower index."""
    top = F.greatest(p0, p1, p2)
    tol = F.lit(config.TIE_TOLERANCE)
    return F.when(p0 >= top - tol, 0).when(p1 >= top - tol, 1).otherwise(2).cast("int")


def _adjusted_hundredths(i: int, j: int) -> Column:
    """Entry (i, j) of the adjusted matrix in whole hundredths, so sums and ties stay exact."""
    total = F.lit(int(round(config.BASE_MATRIX[i][j] * 100)))
    for column, op, bound, adds in config.MATRIX_ADJUSTMENTS:
        x = F.col(column)
        fired = x > F.lit(bound) if op == ">" else x < F.lit(bound)
        for fi, fj, add in adds:
            if (fi, fj) == (i, j):
                total = total + F.when(fired, F.lit(int(round(add * 100)))).otherwise(F.lit(0))
    return total


def with_transition_matrix(accounts: DataFrame) -> DataFrame:
    """Add p00 ... p22 from ``savings_rate``, ``expense_ratio`` and ``debt_ratio``.

    Each row is divided by its sum, clipped to 0.01-0.99 and divided by its sum again.
    """
    out = accounts
    for i in range(3):
        raw = [_adjusted_hundredths(i, j) for j in range(3)]
        row_sum = raw[0] + raw[1] + raw[2]
        clipped = [
            F.least(F.greatest(r.cast("double") / row_sum.cast("double"), F.lit(config.CLIP_LOW)), F.lit(config.CLIP_HIGH))
            for r in raw
        ]
        clipped_sum = clipped[0] + clipped[1] + clipped[2]
        out = out.select("*", *[(clipped[j] / clipped_sum).alias(f"p{i}{j}") for j in range(3)])
    return out


def matrix_column() -> Column:
    """The 3x3 matrix as an array of rows."""
    return F.array(*[F.array(*[F.col(f"p{i}{j}") for j in range(3)]) for i in range(3)])


def trajectory(current: Column, matrix: Column, steps: int = config.FORECAST_STEPS) -> Column:
    """State distributions for steps 0 to ``steps``: certainty in ``current``, then times the matrix.

    A higher-order ``aggregate`` carries the list of distributions, so the
    expression size does not grow with the number of steps.
    """
    start = F.array(F.transform(F.array(F.lit(0), F.lit(1), F.lit(2)), lambda s: F.when(s == current, 1.0).otherwise(0.0)))

    def step(acc, _k):
        last = F.element_at(acc, -1)
        nxt = F.array(
            *[
                F.element_at(last, 1) * matrix[0][j] + F.element_at(last, 2) * matrix[1][j] + F.element_at(last, 3) * matrix[2][j]
                for j in range(3)
            ]
        )
        return F.concat(acc, F.array(nxt))

    if steps == 0:
        return start
    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step)


def with_forecast(scored: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """Add current state, matrix, next state, equilibrium and outlook to scored accounts.

    Accounts without a risk score are dropped: they have no state.
    """
    acc = scored.where(F.col("risk_score").isNotNull()).withColumn("current_index", state_index(F.col("risk_score")))
    acc = settle(with_transition_matrix(acc), keys)
    p = {(i, j): F.col(f"p{i}{j}") for i in range(3) for j in range(3)}
    cur = F.col("current_index")
    next_probs = [F.when(cur == 0, p[0, j]).when(cur == 1, p[1, j]).otherwise(p[2, j]) for j in range(3)]
    w0 = p[1, 0] * p[2, 0] + p[1, 2] * p[2, 0] + p[2, 1] * p[1, 0]
    w1 = p[0, 1] * p[2, 1] + p[0, 2] * p[2, 1] + p[2, 0] * p[0, 1]
    w2 = p[0, 2] * p[1, 2] + p[0, 1] * p[1, 2] + p[1, 0] * p[0, 2]
    acc = acc.select(
        "*",
        next_probs[0].alias("p_stable"),
        next_probs[1].alias("p_moderate"),
        next_probs[2].alias("p_high"),
        (w0 / (w0 + w1 + w2)).alias("pi_stable"),
        (w1 / (w0 + w1 + w2)).alias("pi_moderate"),
        (w2 / (w0 + w1 + w2)).alias("pi_high"),
    )
    acc = settle(acc, keys).select(
        "*",
        argmax3(F.col("p_stable"), F.col("p_moderate"), F.col("p_high")).alias("next_index"),
        argmax3(F.col("pi_stable"), F.col("pi_moderate"), F.col("pi_high")).alias("most_likely"),
    )
    nxt = F.col("next_index")
    outlook = F.when(nxt < cur, "improving").when(nxt > cur, "deteriorating").otherwise("stable")
    return acc.select("*", state_name(cur).alias("state_name"), state_name(nxt).alias("next_name"), outlook.alias("outlook"))


def current_state(forecast: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """State index and name of each scored account."""
    return forecast.select(*keys, "risk_score", F.col("current_index").alias("state_index"), "state_name")


def transition_matrix(forecast: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """Nine (from_state, to_state, probability) rows per account."""
    cells = F.array(
        *[
            F.struct(F.lit(i).alias("from_state"), F.lit(j).alias("to_state"), F.col(f"p{i}{j}").alias("probability"))
            for i in range(3)
            for j in range(3)
        ]
    )
    return forecast.select(*keys, F.inline(cells))


def next_state(forecast: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """Next-month probabilities from the current state, with the most likely next state."""
    return forecast.select(*keys, "current_index", "p_stable", "p_moderate", "p_high", "next_index", "next_name")


def state_forecast(forecast: DataFrame, keys: Keys = ACCOUNT, steps: int = config.FORECAST_STEPS) -> DataFrame:
    """Distribution and most likely state per account for steps 0 (Now) to ``steps`` (M+1 ...)."""
    path = trajectory(F.col("current_index"), matrix_column(), steps)
    exploded = forecast.select(*keys, F.posexplode(path).alias("step", "d"))
    p0, p1, p2 = (F.element_at("d", k) for k in (1, 2, 3))
    return exploded.select(
        *keys,
        F.col("step").cast("int").alias("step"),
        F.when(F.col("step") == 0, F.lit("Now")).otherwise(F.concat(F.lit("M+"), F.col("step").cast("string"))).alias("label"),
        p0.alias("p_stable"),
        p1.alias("p_moderate"),
        p2.alias("p_high"),
        argmax3(p0, p1, p2).alias("state"),
    )


def long_run_distribution(forecast: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """Equilibrium shares of the three states and the most likely one."""
    return forecast.select(*keys, "pi_stable", "pi_moderate", "pi_high", "most_likely")


def _explanation() -> Column:
    cur_share = F.when(F.col("current_index") == 0, F.col("pi_stable")).when(
        F.col("current_index") == 1, F.col("pi_moderate")
    ).otherwise(F.col("pi_high"))
    next_p = F.when(F.col("next_index") == 0, F.col("p_stable")).when(
        F.col("next_index") == 1, F.col("p_moderate")
    ).otherwise(F.col("p_high"))
    return F.format_string(
        "Now %s; next month most likely %s (%.1f%%). In the long run the account spends %.1f%% of months %s.",
        F.col("state_name"),
        F.col("next_name"),
        next_p * 100,
        cur_share * 100,
        F.when(F.col("current_index") == 0, F.lit("stable")).otherwise(F.lower(F.col("state_name"))),
    )


def state_outlook(forecast: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """Improving, deteriorating or stable next month, with a sentence that quotes the numbers."""
    return forecast.select(*keys, "current_index", "next_index", "outlook", _explanation().alias("explanation"))


def transition_edges(forecast: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """Self-loops plus moves of probability >= 0.05, flagging the predicted move to another state."""
    edges = transition_matrix(forecast.select(*keys, "current_index", "next_index", *[f"p{i}{j}" for i in range(3) for j in range(3)]), [*keys, "current_index", "next_index"])
    keep = (F.col("from_state") == F.col("to_state")) | (F.col("probability") >= F.lit(config.EDGE_MIN_PROBABILITY))
    predicted = (
        (F.col("from_state") == F.col("current_index"))
        & (F.col("to_state") == F.col("next_index"))
        & (F.col("current_index") != F.col("next_index"))
    )
    return edges.where(keep).select(*keys, "from_state", "to_state", "probability", predicted.alias("predicted"))


def forecast_state_names(steps: int = config.FORECAST_STEPS) -> Column:
    """Most likely state name at steps 0 to ``steps``."""
    path = trajectory(F.col("current_index"), matrix_column(), steps)
    return F.transform(path, lambda d: state_name(argmax3(F.element_at(d, 1), F.element_at(d, 2), F.element_at(d, 3))))


def forecast_accounts(forecast: DataFrame, keys: Keys = ACCOUNT, steps: int = config.FORECAST_STEPS) -> DataFrame:
    """One row per scored account: states, next probabilities, trajectory, equilibrium, outlook."""
    states = forecast_state_names(steps)
    return forecast.select(
        *keys,
        F.col("state_name").alias("current_state"),
        F.col("next_name").alias("next_state"),
        F.array("p_stable", "p_moderate", "p_high").alias("next_probs"),
        states.alias("forecast_states"),
        F.array("pi_stable", "pi_moderate", "pi_high").alias("equilibrium"),
        "outlook",
    )


def advice_by_state(advice: DataFrame, first: int | None = 5) -> DataFrame:
    """Advice per state name, one row per (state, rank) up to rank ``first`` (all when None).

    A repeated (state, rank) keeps its lowest advice id, so the table is at
    most 3 x ``first`` rows: small enough to broadcast by construction.
    """
    a = advice.where(F.col("state_name").isin(*config.STATES))
    if first is not None:
        a = a.where(F.col("rank").between(1, first))
    pick = F.min_by(F.col("advice_text"), F.col("advice_id"))
    return a.groupBy("state_name", "rank").agg(pick.alias("advice_text"))


def recommendations(forecast: DataFrame, advice: DataFrame, keys: Keys = ACCOUNT, first: int = 5) -> DataFrame:
    """The first ``first`` advice lines for each account's current state, in rank order."""
    table = advice_by_state(advice, first)
    return forecast.select(*keys, "state_name").join(F.broadcast(table), "state_name").select(
        *keys, "state_name", F.col("rank").cast("int"), "advice_text"
    )


def advice_lists(advice: DataFrame, first: int | None = 5) -> DataFrame:
    """One row per state with its advice texts in rank order (``first`` of them, or all)."""
    table = advice_by_state(advice, first)
    ordered = F.sort_array(F.collect_list(F.struct("rank", "advice_text")))
    return table.groupBy("state_name").agg(F.transform(ordered, lambda s: s["advice_text"]).alias("advice"))


def attach_advice(forecast: DataFrame, advice: DataFrame, first: int | None = 5) -> DataFrame:
    """Add ``advice`` (array of texts for the current state) to forecast rows."""
    lists = advice_lists(advice, first)
    # At most one row per state (three rows), so broadcasting it is always safe.
    joined = forecast.join(F.broadcast(lists), "state_name", "left")
    return joined.withColumn("advice", F.coalesce(F.col("advice"), F.array().cast("array<string>")))


def kpi_scorecard(forecast: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """Eight headline figures per scored account, each with a traffic-light status.

    Income is always green and expense red; net savings green from 0; savings
    rate green from 0.20 (else yellow); debt ratio green below 0.30 (else red);
    the score green up to 30, yellow up to 60, else red; the next state green,
    yellow or red by state, given as text; the investment rate neutral.
    """

    def kpi(name, value, status, text=None):
        return F.struct(
            F.lit(name).alias("kpi"),
            value.cast("double").alias("value"),
            (text if text is not None else F.lit(None).cast("string")).alias("text"),
            status.alias("status"),
        )

    score = F.col("risk_score")
    rows = F.array(
        kpi("total_income", F.col("total_income"), F.lit("green")),
        kpi("total_expense", F.col("total_expense"), F.lit("red")),
        kpi("net_savings", F.col("total_income") - F.col("total_expense"),
            F.when(F.col("total_income") >= F.col("total_expense"), "green").otherwise("red")),
        kpi("savings_rate", F.col("savings_rate"), F.when(F.col("savings_rate") >= 0.20, "green").otherwise("yellow")),
        kpi("debt_ratio", F.col("debt_ratio"), F.when(F.col("debt_ratio") < 0.30, "green").otherwise("red")),
        kpi("risk_score", score, F.when(score <= 30, "green").when(score <= 60, "yellow").otherwise("red")),
        kpi("next_state", F.lit(None),
            F.element_at(F.array(F.lit("green"), F.lit("yellow"), F.lit("red")), F.col("next_index") + 1),
            F.col("next_name")),
        kpi("investment_rate", F.col("investment_rate"), F.lit("neutral")),
    )
    return forecast.select(*keys, F.inline(rows))


def backtest(monthly: DataFrame) -> DataFrame:
    """How often each of the nine moves between states followed, and the mean chance that forecasts gave it.

    ``monthly`` has one forecast per account and calendar month (``month``, its first day). Only
    months that follow each other count as a move. All moves are summed in one aggregation, so
    there are always nine rows; ``observed`` and ``forecast`` are null for a state that no move left.
    """
    months = Window.partitionBy("account_id").orderBy("month")
    follows = F.lead("month").over(months) == F.add_months("month", 1)
    moves = monthly.where("risk_score IS NOT NULL").select(
        F.col("current_index").alias("was"), F.when(follows, F.lead("current_index").over(months)).alias("came"), F.array("p_stable", "p_moderate", "p_high").alias("p")
    ).where("came IS NOT NULL")
    every = [(i, j) for i in range(3) for j in range(3)]
    sums = moves.agg(
        *(F.count_if((F.col("was") == i) & (F.col("came") == j)).alias(f"n{i}{j}") for i, j in every),
        *(F.avg(F.when(F.col("was") == i, F.col("p")[j])).alias(f"p{i}{j}") for i, j in every),
    )
    rows = [
        F.struct(
            F.lit(i).alias("from_state"), F.lit(j).alias("to_state"), F.col(f"n{i}{j}").alias("n_moves"),
            F.try_divide(F.col(f"n{i}{j}").cast("double"), sum(F.col(f"n{i}{k}") for k in range(3)).cast("double")).alias("observed"), F.col(f"p{i}{j}").alias("forecast"),
        )
        for i, j in every
    ]
    return sums.select(F.inline(F.array(*rows)))
