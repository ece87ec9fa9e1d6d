"""Intermediate tables in the shared folder, and bounded filters built from unbounded key sets."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_dir


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path for one run's table below the folder in ``spark.checkpoint.dir``."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


@contextmanager
def tables_made() -> Iterator[list[str]]:
    """Lists the paths of the tables that ``stored`` writes inside the ``with`` block."""
    paths: list[str] = []
    token = _made.set(paths)
    try:
        yield paths
    finally:
        _made.reset(token)


def remove_tables(spark: SparkSession, paths: list[str]) -> None:
    """Remove intermediate tables that ``tables_made`` listed in this run, and empty the list."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    while paths:
        path = hadoop.Path(paths.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Cuts the lineage, survives lost executors, and gives later joins true sizes.
    """
    path = shared_path(df.sparkSession, name)
    if (made := _made.get()) is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mark_possible(rows: DataFrame, key: str, keys: DataFrame, name: str, words: int = 1 << 18) -> DataFrame:
    """``rows`` with a boolean column ``name``: false only if the hash in ``key`` is surely not among ``keys``.

    ``keys`` has one column of evenly spread 64-bit hashes. They become a bitmap of ``words``
    rows with 64 bits each, whatever their number, which every task may hold. Only built-in
    functions. Like ``KeyFilter`` it spares work ahead of an exact join and changes no result.
    """
    def place(hashed: Column) -> tuple[Column, Column]:
        return F.pmod(F.shiftright(hashed, 6), F.lit(words)), hashed.bitwiseAND(F.lit(63)).cast("int")

    word, bit = place(F.col(keys.columns[0]))
    bitmap = keys.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_flags"))
    word, bit = place(F.col(key))
    flag = F.coalesce(F.getbit("_flags", bit) == 1, F.lit(False))
    return rows.join(F.broadcast(bitmap), word == F.col("_word"), "left").withColumn(name, flag).drop("_word", "_flags")


class KeyFilter:
    """A bitmap of hashed keys: says "no" only for keys that are surely absent.

    It takes 2^``bits`` bits (16 MB by default) however many keys there are, so it
    may be sent to every task. It only spares work ahead of an exact join: as the
    keys approach the number of bits it lets more rows through, and results stay
    the same.
    """

    def __init__(self, hashes: DataFrame, bits: int = 27) -> None:
        """``hashes``: one column of evenly spread 64-bit hashes."""
        key = F.col(hashes.columns[0])
        slot = key.bitwiseAND(F.lit((1 << bits) - 1))
        # At most 2^(bits - 6) rows reach the driver: one per 64 bits of the map.
        rows = (
            hashes.select(F.shiftright(slot, 6).alias("word"), slot.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
            .groupBy("word")
            .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("flags"))
            .toArrow()
        )
        words = np.zeros(1 << (bits - 6), dtype=np.uint64)
        words[rows.column("word").to_numpy()] = rows.column("flags").to_numpy().view(np.uint64)
        self.mask = np.uint64((1 << bits) - 1)
        self.words = hashes.sparkSession.sparkContext.broadcast(words)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        slots = hashes.view(np.uint64) & self.mask
        return (self.words.value[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) > 0

    def column(self, hashed: Column) -> Column:
        """The same test as a boolean column over a column of hashes."""
        def test(keys: pd.Series) -> pd.Series:
            return pd.Series(self.may_hold(keys.to_numpy(dtype=np.int64)))

        return F.pandas_udf(test, "boolean")(hashed)
