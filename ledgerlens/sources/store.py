"""The run store: five Parquet tables of versioned runs.

Every write puts its rows into new files under a version of its own and touches no others.
A run's rows count only once the ``commits`` table names their version, which happens in
one row per run and table, after all files are complete. So readers see the whole of a run's
latest version or the one before, never parts of either, and a rerun without rows leaves
none. Rows lie in ``BUCKETS`` folders by run, however many runs there are.

Files of replaced versions stay: the library deletes nothing that it did not make in the
same call.
"""

from __future__ import annotations

import os
import re
import time
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.operators.numbering import day_number, numbered
from ledgerlens.sources.versioned import read_parts

BUCKETS = 64
COMMITS = "run_id string, table_name string, version string, committed_ns bigint"

SCHEMAS = {
    "transactions": (
        "run_id string, entry_id bigint, account_id string, txn_date date, description string, "
        "amount decimal(18,2), category string, confidence double, abs_amount decimal(18,2), "
        "is_expense boolean, month_str string, day_of_week string, created_at timestamp_ntz"
    ),
    "category_summary": (
        "run_id string, account_id string, category string, txn_count bigint, total_amount decimal(18,2), "
        "avg_amount double, percentage double, created_at timestamp_ntz"
    ),
    "risk_assessments": (
        "run_id string, account_id string, filename string, total_income decimal(18,2), total_expense decimal(18,2), "
        "net_savings decimal(18,2), total_emi decimal(18,2), total_investment decimal(18,2), expense_ratio double, "
        "savings_rate double, debt_ratio double, investment_rate double, risk_score double, risk_level string, "
        "insights_json string, risk_factors_json string, positive_factors_json string, created_at timestamp_ntz"
    ),
    "markov_results": (
        "run_id string, account_id string, current_state string, predicted_next_state string, "
        "transition_probs_json string, forecast_states_json string, stationary_dist_json string, "
        "recommendations_json string, created_at timestamp_ntz"
    ),
    "analysis_runs": (
        "run_id string, account_id string, file_id bigint, filename string, row_count bigint, date_range string, "
        "status string, created_at timestamp_ntz"
    ),
}
# Write order: analysis_runs last.
TABLES = ("transactions", "category_summary", "risk_assessments", "markov_results", "analysis_runs")


def _columns(table: str) -> list[str]:
    fields = re.split(r",\s*(?![^()]*\))", SCHEMAS[table])
    return [f.strip().split(" ")[0] for f in fields]


def bucket_of(run_id: Column) -> Column:
    return F.pmod(F.xxhash64(run_id), F.lit(BUCKETS)).cast("int")


class RunStore:
    """Five run tables and their commits under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def initialize(self) -> None:
        """Create all tables as empty ones where they are absent (idempotent)."""
        for table in TABLES:
            self._append(table, self.spark.createDataFrame([], SCHEMAS[table]), "")
        self.spark.createDataFrame([], COMMITS).write.mode("append").parquet(self.path("commits"))

    def _append(self, table: str, rows: DataFrame, version: str) -> None:
        rows = rows.select(*_columns(table), F.lit(version).alias("version"), bucket_of(F.col("run_id")).alias("bucket"))
        rows.write.mode("append").partitionBy("bucket").parquet(self.path(table))

    def write(self, table: str, rows: DataFrame, runs: Iterable[str] | None = None) -> None:
        """Replace runs within ``table``: those in ``runs``, or else those present in ``rows``. Others are untouched.

        Name the runs where ``rows`` may be empty: what they held before is then gone.
        """
        self._write({table: rows}, runs)

    def write_run(self, tables: dict[str, DataFrame], runs: Iterable[str] | DataFrame | None = None) -> None:
        """Replace whole runs: those in ``runs``, or else those in ``analysis_runs``. All tables change at once.

        Tables that are not given keep no rows for these runs. Where there are many runs,
        give ``runs`` as a DataFrame with one ``run_id`` a row.
        """
        self._write({t: tables.get(t) for t in TABLES}, runs)

    def _write(self, tables: dict[str, DataFrame | None], runs: Iterable[str] | DataFrame | None) -> None:
        from concurrent.futures import ThreadPoolExecutor

        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
        given = {t: rows for t, rows in tables.items() if rows is not None}
        last = list(given)[-1]
        # The tables are independent, so they are written as concurrent Spark jobs.
        with ThreadPoolExecutor(max_workers=len(given)) as pool:
            for done in [pool.submit(self._append, t, rows, version) for t, rows in given.items() if t != last]:
                done.result()
        self._append(last, given[last], version)
        if runs is None:
            # The smallest table, read back from its files, tells which runs there are.
            replaced = self._files(last).where(F.col("version") == version).select("run_id").distinct()
        elif isinstance(runs, DataFrame):
            replaced = runs
        else:
            replaced = self.spark.createDataFrame([(r,) for r in runs], "run_id string")
        names = F.explode(F.array(*map(F.lit, tables))).alias("table_name")
        commit = replaced.select("run_id", names, F.lit(version).alias("version"), F.lit(time.time_ns()).alias("committed_ns"))
        commit.coalesce(1).write.mode("append").parquet(self.path("commits"))

    def _files(self, table: str) -> DataFrame:
        return read_parts(self.spark, self.path(table), f"{SCHEMAS[table]}, version string, bucket int")

    def last_commit(self) -> int:
        """When the store last changed, in nanoseconds; 0 if it never did. ``read`` takes it as ``as_of``."""
        return read_parts(self.spark, self.path("commits"), COMMITS).agg(F.max("committed_ns")).first()[0] or 0

    def read(self, table: str, run_id: str | None = None, as_of: int | None = None) -> DataFrame:
        """The committed rows of ``table``, of all runs or one; a single run is read from its own bucket.

        With ``as_of``, the rows as they were after the commit of that time.
        """
        rows = self._files(table)
        commits = read_parts(self.spark, self.path("commits"), COMMITS).where(F.col("table_name") == table)
        if as_of is not None:
            commits = commits.where(F.col("committed_ns") <= as_of)
        if run_id is not None:
            rows = rows.where((F.col("bucket") == bucket_of(F.lit(run_id))) & (F.col("run_id") == run_id))
            commits = commits.where(F.col("run_id") == run_id)
        valid = commits.groupBy("run_id").agg(F.max_by("version", F.struct("committed_ns", "version")).alias("version"))
        return rows.join(valid, ["run_id", "version"], "left_semi").select(*_columns(table))

    def differing_runs(self, tables: dict[str, DataFrame]) -> DataFrame:
        """The ``run_id`` of every run whose stored rows differ from those in ``tables``, in any of the five.

        Stored rows count for and given ones against: where both are the same, the counts and
        the sums of their 64-bit hashes are 0. So rows are added up where they lie, and neither
        side is sorted or joined.
        """
        sides = []
        for table in TABLES:
            fields = StructType.fromDDL(SCHEMAS[table]).fields
            # A hash skips nulls, so which columns are null is hashed too.
            row = [F.col(f.name).cast(f.dataType) for f in fields] + [F.col(f.name).isNull() for f in fields]
            for sign, rows in ((1, self.read(table)), (-1, tables[table])):
                sides.append(rows.select("run_id", F.lit(table).alias("table_name"), F.lit(sign).alias("n"), (F.xxhash64(*row).cast("decimal(20,0)") * sign).alias("h")))
        both = sides[0]
        for side in sides[1:]:
            both = both.unionByName(side)
        sums = both.groupBy("run_id", "table_name").agg(F.sum("n").alias("n"), F.sum("h").alias("h"))
        return sums.where("n <> 0 OR h <> 0").select("run_id").distinct()

    def counts(self) -> DataFrame:
        """Row count of each table over all runs."""
        parts = [self.read(t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count") for t in TABLES]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def run_transactions(store: RunStore, run_id: str) -> DataFrame:
    """One run's transactions numbered per account by date, then entry id.

    Only the run's bucket is read. Rows are
    numbered day by day, so a large account is spread over many tasks.
    """
    rows = store.read("transactions", run_id)
    rows = rows.select("entry_id", "account_id", "txn_date", "amount")
    listed = numbered(rows, ("account_id",), day_number(F.col("txn_date")), [F.col("entry_id")])
    return listed.select("entry_id", "account_id", "txn_date", "amount", F.col("position").cast("int").alias("position"))


def latest_run(store: RunStore) -> DataFrame:
    """Per account, the run with the latest created_at (ties to the larger run id)."""
    runs = store.read("analysis_runs")
    best = F.max_by(F.struct("run_id", "created_at"), F.struct("created_at", "run_id"))
    return runs.groupBy("account_id").agg(best.alias("b")).select("account_id", "b.run_id", "b.created_at")


def run_history(store: RunStore) -> DataFrame:
    """Every stored run row with its risk score and level, ranked newest first.

    Runs are ranked within their day, then the runs of later days are added, so only one
    row per day meets in one task.
    """
    runs = store.read("analysis_runs").select("run_id", "account_id", "created_at", "row_count")
    risk = store.read("risk_assessments").select("run_id", "account_id", "risk_score", "risk_level")
    joined = runs.join(risk, ["run_id", "account_id"], "left")
    distinct_runs = runs.groupBy("run_id").agg(F.max("created_at").alias("_created"))
    newest_first = [F.col("_created").desc(), F.col("run_id")]
    ranked = numbered(distinct_runs, (), -day_number(F.col("_created")), newest_first, "rank").select("run_id", F.col("rank").cast("int"))
    return joined.join(ranked, "run_id").select("run_id", "account_id", "created_at", "row_count", "risk_score", "risk_level", "rank")


def worsened_accounts(store: RunStore) -> DataFrame:
    """Accounts whose risk score is higher in their latest scored run than in the one before.

    ``new_factors`` lists the risk factors that the earlier run lacks, in their stored order.
    Only two rows per account are kept while grouping, however many runs are stored.
    """
    risk = store.read("risk_assessments").select("run_id", "account_id", "created_at", "risk_score", "risk_level", "risk_factors_json")
    newest = Window.partitionBy("account_id").orderBy(F.col("created_at").desc(), F.col("run_id").desc())
    last_two = risk.withColumn("nth", F.row_number().over(newest)).where("nth <= 2")
    row = F.struct("run_id", "risk_score", "risk_level", F.from_json("risk_factors_json", "array<string>").alias("factors"))
    pairs = last_two.groupBy("account_id").agg(F.max(F.when(F.col("nth") == 1, row)).alias("now"), F.max(F.when(F.col("nth") == 2, row)).alias("before"))
    return pairs.where("now.risk_score > before.risk_score").select(
        "account_id", F.col("before.run_id").alias("previous_run"), F.col("now.run_id").alias("latest_run"),
        F.col("before.risk_score").alias("previous_score"), F.col("now.risk_score").alias("risk_score"),
        F.round(F.col("now.risk_score") - F.col("before.risk_score"), 1).alias("change"),
        F.col("before.risk_level").alias("previous_level"), F.col("now.risk_level").alias("level"),
        F.filter("now.factors", lambda x: ~F.coalesce(F.array_contains("before.factors", x), F.lit(False))).alias("new_factors"),
    )


def restated_accounts(store: RunStore, before: int, after: int | None = None) -> DataFrame:
    """Accounts whose figures in a run changed between two states of the store (see ``RunStore.last_commit``).

    ``old_`` columns hold the earlier values, all null where the run lacked the account; the
    others are null where it has the account no longer. An account without any money moved
    has a ``net`` of 0 and no score.
    """
    keys = ["run_id", "account_id"]

    def figures(as_of: int | None, prefix: str) -> DataFrame:
        risk = store.read("risk_assessments", as_of=as_of).select(*keys, "net_savings", "risk_score")
        rows = store.read("analysis_runs", as_of=as_of).select(*keys, "row_count").join(risk, keys, "left")
        net = F.coalesce("net_savings", F.lit(0).cast("decimal(18,2)"))
        return rows.select(*keys, F.col("row_count").alias(f"{prefix}row_count"), net.alias(f"{prefix}net"), F.col("risk_score").alias(f"{prefix}risk_score"))

    values = ("row_count", "net", "risk_score")
    both = figures(before, "old_").join(figures(after, ""), keys, "full")
    same = [F.col(f"old_{v}").eqNullSafe(F.col(v)) for v in values]
    return both.where(~(same[0] & same[1] & same[2])).select(*keys, *(c for v in values for c in (f"old_{v}", v)))
