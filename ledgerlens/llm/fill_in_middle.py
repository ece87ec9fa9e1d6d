"""Fill-in-the-middle training texts.

A text is cut after two of its lines into prefix, middle and suffix, and written in an
order that gives a model both sides before the part to fill in. The cuts follow from a
hash of the document's id, so reruns agree. The line ends of many texts lie in one
compressed boundary set, which returns both cut offsets of every text by rank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.boundary_sets import BoundarySet
from ledgerlens.llm.words import slices, text_bytes

MARKS = ("<P>", "<S>", "<M>")


def line_ends(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ascending end offsets of all lines, and the number of lines before each text.

    A line ends after its line feed, or where its text ends.
    """
    breaks = np.flatnonzero(data == 10) + 1
    filled = bounds[1:][np.diff(bounds) > 0]
    ends = np.union1d(breaks, filled)
    return ends, np.searchsorted(ends, bounds, side="right")


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 7, percent: int = 100, suffix_first: int = 50, marks: tuple[str, str, str] = MARKS
) -> DataFrame:
    """One row per row of ``docs``: id, ``n`` lines, ``form``, ``prefix_chars``, ``middle_chars`` and the new ``text``.

    ``percent`` of the texts are cut. Of these, ``suffix_first`` percent have the form
    ``spm`` (suffix, prefix, middle), the others ``psm``. The rest, empty texts and those
    that hold one of the ``marks`` stay as they are, as ``plain``, with null lengths.
    Lengths count code points.

    A null text is taken as empty, a null id as an empty string. Rows that repeat an id draw
    the same numbers, each for its own text. An empty table gives an empty result.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    drawn = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), *drawn)
    p, s, m = (mark.encode() for mark in marks)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, bounds = text_bytes(part.column("text"))
                draws = [part.column(f"draw{i}").to_numpy() for i in range(4)]
                ends, before = line_ends(data, bounds)
                lines = np.diff(before)
                chosen = np.sort([draws[0] % (lines + 1), draws[1] % (lines + 1)], axis=0)
                cuts = np.stack([bounds[:-1], bounds[:-1]])
                inside = chosen > 0
                cuts[inside] = BoundarySet(ends).select((before[:-1] + chosen - 1)[inside])
                chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                prefix, middle = chars[cuts[0]] - chars[bounds[:-1]], chars[cuts[1]] - chars[cuts[0]]
                whole = data.tobytes()
                forms, texts = [], []
                for i in range(part.num_rows):
                    start, a, b, end = bounds[i], cuts[0, i], cuts[1, i], bounds[i + 1]
                    text = whole[start:end]
                    if not text or draws[2][i] % 100 >= percent or p in text or s in text or m in text:
                        forms.append("plain")
                    elif draws[3][i] % 100 < suffix_first:
                        forms.append("spm")
                        text = b"".join((s, whole[b:end], p, whole[start:a], m, whole[a:b]))
                    else:
                        forms.append("psm")
                        text = b"".join((p, whole[start:a], s, whole[b:end], m, whole[a:b]))
                    texts.append(text)
                plain = np.array(forms) == "plain"
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"), pa.array(lines.astype(np.int64)), pa.array(forms), pa.array(prefix.astype(np.int64), mask=plain),
                        pa.array(middle.astype(np.int64), mask=plain), pa.array(texts, pa.binary()).view(pa.string()),
                    ],
                    names=[id_col, "n", "form", "prefix_chars", "middle_chars", "text"],
                )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"`{id_col}` {kind}, n long, form string, prefix_chars long, middle_chars long, text string")


def original_text(text: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that ``fill_in_middle`` was given, from its output and form."""
    p, s, m = marks

    def between(first: str, last: str) -> Column:
        return F.substring_index(F.substring_index(text, first, -1), last, 1)

    middle = F.substring_index(text, m, -1)
    return (
        F.when(form == "psm", F.concat(between(p, s), middle, between(s, m)))
        .when(form == "spm", F.concat(between(p, m), middle, between(s, p)))
        .otherwise(text)
    )
