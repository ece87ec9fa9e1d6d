"""Secret scan that weighs each find by who owns its copies across the corpus.

Patterns alone cannot tell a live key from one that a manual prints and everybody
copies. Each candidate's hash is counted over the corpus by distinct documents
(repositories) and distinct owners. A value in the hands of one owner looks live; one
that several owners share looks like an example. Unlabelled high-entropy tokens are
too common to report on their pattern, so they count only when one owner has them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import stored

# re.ASCII keeps "letters in either case" to A-Z: no long s or Kelvin sign.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
# A long unbroken token; it must mix digits, capitals and small letters.
BARE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{24,}(?![A-Za-z0-9+/_=-])")
KINDS = ("assign", "access", "hex", "bare")


def secret_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind's place in ``KINDS``, end, secret value) of all candidates, in that order."""
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    taken = [(start, end) for start, _, end, _ in found]
    for m in BARE.finditer(text):
        value = m[0]
        mixed = any(c.isdigit() for c in value) and value.lower() != value and value.upper() != value
        if mixed and not any(start < m.end() and m.start() < end for start, end in taken):
            found.append((m.start(), 3, m.end(), value))
    return sorted(found)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source", example_owners: int = 2) -> DataFrame:
    """One row per row of ``docs``: its id and ``secrets``, an array of
    ``(start, kind, end, repositories, owners, live)`` ordered by start, then kind.

    ``kind`` is one of ``KINDS``; positions are code points, the end exclusive.
    ``repositories`` and ``owners`` count the distinct documents and owners that hold the
    value; ``live`` is true below ``example_owners`` owners. Spans of kind ``bare`` are
    reported only when live; the others always.

    A null or empty text has an empty array. A null owner counts as one owner. Rows that
    repeat an id keep their own finds and count as one repository.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            finds = [secret_spans(text or "") for text in batch.column("text").to_pylist()]
            flat = [x for find in finds for x in find]
            items = pa.StructArray.from_arrays(
                [pa.array([x[i] for x in flat], kind) for i, kind in enumerate((pa.int32(), pa.int32(), pa.int32(), pa.string()))],
                names=["start", "kind", "end", "value"],
            )
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in finds])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("owner"), pa.ListArray.from_arrays(pa.array(offsets), items)],
                names=["id", "owner", "finds"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(owner_col).cast("string").alias("owner"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(scan, f"id {id_type}, owner string, finds array<struct<start:int,kind:int,end:int,value:string>>")
    # Values leave this function as hashes only.
    found = found.select(
        "id", F.coalesce("owner", F.lit("")).alias("owner"),
        F.expr("transform(finds, x -> struct(x.start AS start, x.kind AS kind, x.end AS end, sha2(x.value, 256) AS hash))").alias("finds"),
    ).withColumn("row", F.expr("uuid()"))
    found = stored(found, "finds")
    each = found.where(F.size("finds") > 0).select("row", "id", "owner", F.explode("finds").alias("find"))
    # Copies within an owner or a document melt together before they travel.
    held = each.select(F.col("find.hash").alias("hash"), "id", "owner").distinct()
    owners = held.select("hash", "owner").distinct().groupBy("hash").agg(F.count("*").alias("owners"))
    repositories = held.select("hash", "id").distinct().groupBy("hash").agg(F.count("*").alias("repositories"))
    judged = (
        each.withColumn("hash", F.col("find.hash")).join(owners.join(repositories, "hash"), "hash")
        .withColumn("live", F.col("owners") < example_owners)
        .where(f"find.kind < {KINDS.index('bare')} OR live")
    )
    names = F.array(*[F.lit(k) for k in KINDS])
    spans = judged.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("find.start", "find.kind", "find.end", "repositories", "owners", "live"))).alias("spans")
    )
    return found.select("row", "id").join(spans, "row", "left").select(
        F.col("id").alias(id_col),
        F.coalesce(
            F.transform("spans", lambda x: x.withField("kind", F.get(names, x["kind"]))),
            F.expr("CAST(array() AS array<struct<start:int,kind:string,end:int,repositories:bigint,owners:bigint,live:boolean>>)"),
        ).alias("secrets"),
    )
