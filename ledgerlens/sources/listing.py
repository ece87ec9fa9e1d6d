"""Finding files in any storage that Spark can read."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
OPEN_COST = "spark.sql.files.openCostInBytes"


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme and host, whether it came as a plain path or as a URI."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(where).toString().rstrip("/")


def folder_and_file(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """The folder to read and, if ``path`` is a single file, its name in there. Raises ``FileNotFoundError`` if it is absent."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = where.getFileSystem(spark._jsc.hadoopConfiguration())
    if not system.exists(where):
        raise FileNotFoundError(f"statement path does not exist: {path}")
    if system.getFileStatus(where).isFile():
        return qualified(spark, where.getParent().toString()), where.getName()
    return qualified(spark, path), None


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def _listing_in_few_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Spark lists up to 10,000 folders with a task for each; a few tasks per core do it many times faster."""
    return _setting(spark, LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))


def many_files_per_task(spark: SparkSession) -> AbstractContextManager[None]:
    """For jobs that read small files: a task takes up to about 2,000 of them.

    Spark counts each file as 4 MB more than it holds, so a task would take 32 at most and cost more than its files.
    """
    return _setting(spark, OPEN_COST, "64k")


def files_below(spark: SparkSession, fmt: str, root: str, pattern: str = "*", only: str | None = None) -> DataFrame:
    """All files below ``root`` whose names match ``pattern``, or the one file ``only``, through Spark's reader ``fmt``."""
    reader = spark.read.format(fmt)
    if only is not None:
        return reader.load(os.path.join(root, only))
    with _listing_in_few_tasks(spark):
        return reader.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).load(root)


def file_names(files: DataFrame, root: str) -> list[str]:
    """The files that ``files_below`` found, relative to the qualified ``root``.

    Files without content are among them, though Spark's readers give no rows for these. Names that
    begin with _ or . are hidden.
    """
    # Joined into one text, since each element of a Java array would be fetched by a call of its own.
    found = files.sparkSession._jvm.org.apache.hadoop.util.StringUtils.join("\n", files._jdf.inputFiles())
    paths = (unquote(path).replace("file:///", "file:/", 1) for path in found.split("\n") if path)
    return [path.removeprefix(root + "/") for path in paths]
