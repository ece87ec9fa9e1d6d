"""End-to-end analysis: ingest, classify, summarise, score, forecast and store one run.

The classified ledger is kept (memory, spilling to disk) while the five run
tables are written, so statements are parsed and descriptions scored once.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.ingest import IngestResult
from ledgerlens.plans import classifier as cl
from ledgerlens.plans import runs
from ledgerlens.sources.store import TABLES, RunStore

MODELS = ("logistic", "bayes")


def fit_model(phrases: DataFrame, model: str = "logistic") -> cl.TextModel:
    """The default logistic model (fitted on the training split) or naive Bayes on all phrases."""
    if model == "logistic":
        return cl.fit_default_classifier(phrases).model
    if model == "bayes":
        return cl.train_naive_bayes(phrases)
    raise ValueError(f"unknown model {model!r}; expected one of {MODELS}")


@dataclass
class Analysis:
    """The run's identity, the run tables as written, and what was left out."""

    run_id: str
    created_at: dt.datetime
    store: RunStore
    skipped: IngestResult | None = None
    """For a folder of files: its rejected files and lines, and the audit of every file."""

    def counts(self) -> DataFrame:
        """Row count of each run table for this run."""
        parts = [
            self.store.read(t, self.run_id).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(t).alias("table_name"), "row_count"
            )
            for t in TABLES
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def table(self, name: str) -> DataFrame:
        return self.store.read(name, self.run_id)


def analyze_ledger(
    ledger: DataFrame,
    phrases: DataFrame,
    advice: DataFrame,
    store: RunStore,
    run_id: str | None = None,
    created_at: dt.datetime | None = None,
    model: str = "logistic",
    filename: str = "statements",
) -> Analysis:
    """Classify a clean ledger, then build and store one run's five tables.

    ``ledger`` needs account_id, entry_id, posted_at, description and amount.
    Money in is forced to Salary & Income whatever the classifier predicts.
    """
    created = created_at or runs.now_second()
    # A default id carries a random suffix, so two runs in one second stay apart.
    run = run_id or f"analysis_{created:%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:6]}"
    fitted = fit_model(phrases, model)
    classified = cl.income_override(cl.classify_texts(ledger, "description", fitted))
    tagged = runs.with_run(classified, run, created)
    runs.store_run(store, runs.build_run_tables(tagged, advice, filename=filename), shared=tagged, run_ids=[run])
    return Analysis(run, created, store)


def analyze_folder(
    spark: SparkSession,
    path: str,
    phrases: DataFrame,
    advice: DataFrame,
    store: RunStore,
    run_id: str | None = None,
    created_at: dt.datetime | None = None,
    model: str = "logistic",
    mapping: dict[str, str] | None = None,
) -> Analysis:
    """Analyse every statement file under ``path`` (or the one file ``path``); each file is one account.

    ``skipped`` of the result tells which files and lines were left out, and why.
    """
    from ledgerlens.sources.statements import read_statements

    result = read_statements(spark, path, mapping)
    ledger = result.ledger.select(
        F.col("source_file").alias("account_id"),
        F.xxhash64("source_file", "line_no").alias("entry_id"),
        F.col("txn_ts").alias("posted_at"),
        "description",
        "amount",
    )
    done = analyze_ledger(ledger, phrases, advice, store, run_id, created_at, model, filename=path)
    return replace(done, skipped=result)
