"""Reading the input Parquet tables with column pruning."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; naming ``columns`` prunes the scan to them."""
    df = spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
    return df.select(*columns) if columns else df


LEDGER_FEED = "ledger_entries"
STATEMENT_FILES = "statement_files"
STATEMENT_ROWS = "statement_rows"
LABELLED_PHRASES = "labelled_phrases"
STATE_ADVICE = "state_advice"


def written_once(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a new shared folder and read back, so that later steps don't compute them again."""
    from ledgerlens.session import work_dir

    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
