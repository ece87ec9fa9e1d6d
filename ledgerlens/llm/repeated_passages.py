"""Removal of long word passages that occur more than once in a corpus.

Windows of ``window`` words are compared exactly, but few are ever compared. The
texts are first *recompressed*: runs of one word get a name, then, round by round,
neighbouring symbols whose names fall on opposite sides of a hash bit are paired
under a new name. Names are hashes of the content, so every occurrence of a passage
gets the same symbols inside it, in whatever document and task it is read. Each
window is known by the longest symbol that its own words decide. Only windows whose
symbol occurs again anywhere can repeat, and only those are hashed in full, counted
and joined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import KeyFilter, mark_possible, stored
from ledgerlens.llm.words import Words, mix, ngram_starts, slices, span_hashes, words_of

ROUNDS = 4


def recompress(words: Words, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Name the words' runs and pairs for some rounds.

    Returns for every symbol its name, its length in words, and the first and past-the-last
    word that its forming depended on: any text that repeats these words forms it again.
    """
    n = len(words.hashes)
    first = np.zeros(n, dtype=bool)  # of a document
    first[words.first[:-1][words.counts() > 0]] = True
    new = first.copy()
    new[1:] |= words.hashes[1:] != words.hashes[:-1]
    begin = np.flatnonzero(new)
    length = np.diff(begin, append=n)
    name = words.hashes[begin]
    runs = np.flatnonzero(length > 1)
    name[runs] = mix(name[runs] + length[runs].astype(np.uint64))
    first = first[begin]
    # To know that a run ends, its neighbours must be seen.
    low, high = begin - 1, begin + length + 1
    for level in range(rounds):
        if len(name) < 2:
            break
        left = (name >> np.uint64(7 * level + 3)) & np.uint64(1) > 0
        joins = left[:-1] & ~left[1:] & ~first[1:]
        # A symbol of the left side is decided by its next neighbour, others by the one before.
        high[:-1] = np.where(left[:-1], high[1:], high[:-1])
        low[1:] = np.where(left[1:], low[1:], low[:-1])
        pair = np.flatnonzero(joins)
        name[pair] = mix(name[pair] * np.uint64(3) + name[pair + 1])
        keep = np.ones(len(name), dtype=bool)
        keep[pair + 1] = False
        name, begin, first, low, high = name[keep], begin[keep], first[keep], low[keep], high[keep]
    return name, np.diff(begin, append=n), low, high


def window_symbols(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first word and the symbol of every window, and all symbols of the texts.

    Equal windows get equal symbols. A window that decides no symbol of its own, such
    as one inside a long run of one word, has its full hash instead.
    """
    at = ngram_starts(words, window)
    name, length, low, high = recompress(words)
    # Longer symbols win; equal lengths are settled by name.
    symbols = (np.minimum(length, 4095).astype(np.uint64) << np.uint64(52)) | (name >> np.uint64(12))
    begin = np.searchsorted(low, at)
    end = np.searchsorted(high, at + window, side="right")
    some = end > begin
    best = np.empty(len(at), dtype=np.uint64)
    if some.any():
        edges = np.stack([begin[some], end[some]], axis=1).ravel()
        best[some] = np.maximum.reduceat(np.append(symbols, np.uint64(0)), edges)[::2]
    alone = at[~some]
    if len(alone):
        best[~some] = span_hashes(words.hashes, alone, alone + window)
        symbols = np.concatenate([symbols, best[~some]])
    return at, best, symbols


def _key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` as id, text and a key that also tells apart different texts under one id."""
    return docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    ).withColumn("key", F.xxhash64("id", "text"))


def repeated_windows(docs: DataFrame, window: int = 35) -> DataFrame:
    """``key`` and the sorted ``starts`` (word positions) of its windows that occur elsewhere too.

    ``docs`` has the columns ``key`` and ``text``. Documents without such windows are left out.
    """

    def symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                _, used, present = window_symbols(words_of(part.column("text")), window)
                # Neighbouring windows mostly share their symbol.
                used = np.unique(used[np.flatnonzero(np.diff(used, prepend=~used[:1]))])
                place = np.minimum(np.searchsorted(used, present), max(0, len(used) - 1))
                times = np.bincount(place[used[place] == present] if len(used) else [], minlength=len(used))
                yield pa.RecordBatch.from_arrays([pa.array(mix(used).view(np.int64)), pa.array(times)], names=["symbol", "times"])

    counted = docs.select("text").mapInArrow(symbols, "symbol long, times long").groupBy("symbol").agg(F.sum("times").alias("times"))
    recurring = KeyFilter(counted.where("times > 1").select("symbol"))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = words_of(part.column("text"))
                at, used, _ = window_symbols(words, window)
                at = at[recurring.may_hold(mix(used))]
                doc = words.owners()[at]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("key").take(pa.array(doc)),
                        pa.array((at - words.first[doc]).astype(np.int32)),
                        pa.array(span_hashes(words.hashes, at, at + window).view(np.int64)),
                    ],
                    names=["key", "start", "window"],
                )

    found = stored(docs.select("key", "text").mapInArrow(candidates, "key long, start int, window long"), "windows")
    repeated = found.groupBy("window").agg(F.count("*").alias("times")).where("times > 1").select("window")
    return found.join(repeated, "window", "left_semi").groupBy("key").agg(F.sort_array(F.collect_set("start")).alias("starts"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35) -> DataFrame:
    """One row per row of ``docs``: id, ``n_words``, ``n_removed`` and the ``text`` that is left.

    Every word covered by a run of ``window`` words that also starts anywhere else, in the
    same document or another, is removed; runs are judged on the input. What is left is
    joined by single spaces. Words are runs of characters other than ASCII white space,
    taken unchanged.

    A null or empty text has no words and leaves an empty text. Repeated rows are copies of
    each other, so their long passages go too. An empty table gives an empty result.
    """
    rows = _key(docs, id_col, text_col)
    cuts = stored(repeated_windows(rows, window), "cuts")
    # In the JVM, so that a task needs one Python worker only.
    rows = mark_possible(rows, "key", cuts.select("key"), "touched")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                total, removed, texts = [], [], []
                for text, starts in zip(part.column("text"), part.column("starts"), strict=True):
                    words = text.as_buffer().to_pybytes().split()  # splits at the same six characters
                    cover = np.zeros(len(words) + 1, dtype=np.int64)
                    if starts.is_valid:
                        at = starts.values.to_numpy()
                        cover[at] += 1
                        cover[at + window] -= 1
                    kept = np.cumsum(cover[:-1]) == 0
                    total.append(len(words))
                    removed.append(len(words) - int(kept.sum()))
                    texts.append(b" ".join(compress(words, kept.tolist())).decode())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                    names=[id_col, "n_words", "n_removed", "text"],
                )

    # Only documents that may lose words are shuffled to meet their cuts.
    schema = f"`{id_col}` {rows.schema['id'].dataType.simpleString()}, n_words long, n_removed long, text string"
    whole = rows.where("NOT touched").select("id", "text", F.lit(None).cast("array<int>").alias("starts"))
    met = rows.where("touched").join(cuts, "key", "left").select("id", "text", "starts")
    return whole.unionByName(met).mapInArrow(clean, schema)
