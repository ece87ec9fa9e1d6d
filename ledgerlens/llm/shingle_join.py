"""Exact similarity join of documents on the Jaccard distance of their word shingles.

A document is the set of its distinct runs of ``shingle`` words. The join works
in a metric space, region by region:

1. *Regions.* Each set is split by hash into so many parts that two sets within
   the threshold agree on at least one whole part, because fewer elements differ
   than there are parts. Documents that agree on a part form a region. Sets also
   enter the larger size classes that a near set may be in, so no pair is missed.
2. *Pivots.* Every region compares its members with its most central one, the pivot. Members within the
   threshold of the pivot are connected, however many they are. Short sketches bound the distance
   from below, and whole sets only travel for pairs that may be near.
3. *Windows.* Only members left outside their region's largest cluster meet the
   rest of the region, and the triangle inequality skips pairs whose distances to
   the pivot surely differ by more than the threshold.

All candidates are verified on the full sets, so links are exact. Identical sets
share one 64-bit digest from the start and are never compared; two different sets
share one with odds of about n^2 / 2^65 over all n documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.tables import KeyFilter, stored
from ledgerlens.llm.words import Words, mix, ngram_starts, slices, span_hashes, words_of

CLASS_RATIO = 1.5
PARITY_WORDS = 16
#: Columns of a region's members, and what they are called in a pair (a, b).
SHORT = {"node": "", "low": "l", "high": "h", "cluster": "c", "n": "n", "p": "p"}


def shingle_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(document position, hash) of every distinct shingle, ordered by document, then hash.

    A document of fewer than ``n`` words has its whole word sequence as its only
    shingle; one without words has none.
    """
    counts = words.counts()
    owners = words.owners()
    at = ngram_starts(words, n)
    short = np.flatnonzero((counts > 0) & (counts < n))
    starts = np.concatenate([at, words.first[short]])
    ends = np.concatenate([at + n, words.first[short] + counts[short]])
    owner = np.concatenate([owners[at], short])
    hashes = span_hashes(words.hashes, starts, ends)
    order = np.argsort(hashes)
    order = order[np.argsort(owner[order].astype(np.uint16 if len(counts) < 1 << 16 else np.int64), kind="stable")]
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return owner[new], hashes[new]


def size_classes(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray]:
    """First set size of each size class up to ``largest``, and the parts sets of that class are split into.

    Two sets of at most b elements within the threshold differ in at most
    (100 - percent) % of their union, whose size is at most 200 b / (100 + percent).
    """
    first = [1]
    while first[-1] <= largest:
        first.append(max(first[-1] + 1, int(first[-1] * CLASS_RATIO)))
    first.append(int(first[-1] * CLASS_RATIO) + 1)
    most = np.array(first[1:]) - 1
    differ = (100 - percent) * (200 * most // (100 + percent)) // 100
    parts = differ + 1
    while (short := parts - spare_parts(parts) <= differ).any():
        parts = parts + short
    return np.array(first[:-1]), parts


def spare_parts(parts: np.ndarray) -> np.ndarray:
    """How many of a class's parts go beyond the one more than the elements that may differ."""
    return parts // 8


def _signatures(owner: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(document position, part hash) for every part of every set, in its class and all that larger near sets may be in."""
    first, parts = size_classes(percent, int(sizes.max(initial=1)) * 100 // percent + 1)
    own = np.searchsorted(first, sizes, side="right") - 1
    reach = np.searchsorted(first, sizes * 100 // percent, side="right") - 1
    out_owner, out_hash = [], []
    salted = mix(hashes + np.uint64(0xA5A5A5A5))
    for step in range(int((reach - own).max(initial=0)) + 1):
        kind, wanted = own + step, (sizes > 0) & (reach >= own + step)
        n_parts = np.where(wanted, parts[np.minimum(kind, len(parts) - 1)], 0)
        base = np.concatenate([[0], np.cumsum(n_parts)])
        use = wanted[owner]
        part = ((hashes[use] >> np.uint64(32)) * n_parts[owner[use]].astype(np.uint64)) >> np.uint64(32)
        sums = np.zeros(base[-1], dtype=np.uint64)
        slot = base[owner[use]] + part.astype(np.int64)
        np.add.at(sums, slot, salted[use])
        who = np.repeat(np.arange(len(sizes)), n_parts)
        # Empty parts say nothing. Near sets agree on more parts than the spare ones, so a
        # set with no more empty parts than that can leave them out.
        empty = np.bincount(slot, minlength=base[-1]) == 0
        spare = spare_parts(n_parts)
        keep = ~empty | (np.bincount(who[empty], minlength=len(sizes)) > spare)[who]
        place = (np.arange(base[-1]) - base[who]).astype(np.uint64) + (kind[who].astype(np.uint64) << np.uint64(40))
        out_owner.append(who[keep])
        out_hash.append(mix(sums ^ mix(place + np.uint64(1)))[keep])
    return np.concatenate(out_owner), np.concatenate(out_hash)


def _lists(owner: np.ndarray, values: np.ndarray, n: int) -> pa.ListArray:
    """One list of ``values`` per document, from values in document order."""
    offsets = np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _digests(owner: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash for each document's whole set."""
    sums = np.zeros(n, dtype=np.uint64)
    np.add.at(sums, owner, mix(hashes ^ np.uint64(11)))
    return mix(sums)


def _parities(owner: np.ndarray, hashes: np.ndarray, n: int) -> pa.ListArray:
    """For each document, which of ``PARITY_WORDS`` * 64 hash buckets hold an odd number of its shingles.

    Every element in which two sets differ changes one bit at most, so the number of
    different bits never exceeds the number of different elements.
    """
    bits = np.zeros(n * PARITY_WORDS, dtype=np.uint64)
    bucket = (hashes >> np.uint64(20)) % np.uint64(PARITY_WORDS * 64)
    np.bitwise_xor.at(bits, owner * PARITY_WORDS + (bucket >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bucket & np.uint64(63)))
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * PARITY_WORDS), pa.array(bits.view(np.int64)))


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, percent: int = 90) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` and ``component_id``.

    Words are runs of other characters than ASCII white space, with A-Z lower-cased.
    Two documents link when 100 * intersection >= ``percent`` * union; the component
    is the smallest id reachable by links, the document itself included.

    A null or empty text has no shingles and links with nothing. Rows that repeat an
    id are judged one by one. A row with a null id takes part; its component is the
    smallest id among the others, or null. An empty table gives an empty result.
    ``percent`` is a whole number from 1 to 100.
    """
    if not 1 <= percent <= 100:
        raise ValueError(f"percent must be from 1 to 100, not {percent}")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    numbered = rows.withColumn("nth", F.monotonically_increasing_id())

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                owner, hashes = shingle_sets(words_of(part.column("text"), lower=True), shingle)
                n = part.num_rows
                sizes = np.bincount(owner, minlength=n)
                who, marks = _signatures(owner, hashes, sizes, percent)
                order = np.argsort(who, kind="stable")
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        part.column("nth"),
                        pa.array(sizes),
                        pa.array(_digests(owner, hashes, n).view(np.int64)),
                        _lists(who[order], marks[order], n),
                        _parities(owner, hashes, n),
                    ],
                    names=["id", "nth", "n_shingles", "node", "marks", "parities"],
                )

    signed = stored(numbered.mapInArrow(sign, "id long, nth long, n_shingles long, node long, marks array<long>, parities array<long>"), "signed")
    # One row speaks for all with equal sets. The filter may let a few more through.
    firsts = signed.where("n_shingles > 0").groupBy("node").agg(F.min("nth").alias("nth")).select(F.xxhash64("nth"))
    named = signed.where("n_shingles > 0").where(KeyFilter(firsts).column(F.xxhash64("nth")))
    # Counting moves little more than the marks themselves.
    regions = stored(named.select(F.explode("marks").alias("mark")).groupBy("mark").count().where("count > 1").select("mark"), "regions")
    shared = KeyFilter(regions.select("mark"))

    def in_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("marks")
            values = lists.flatten().to_numpy(zero_copy_only=False)
            lengths = np.diff(lists.offsets.to_numpy())
            keep = shared.may_hold(values) if len(values) else np.zeros(0, dtype=bool)
            nodes = np.repeat(batch.column("node").to_numpy(), lengths)[keep]
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(values[keep])], names=["node", "mark"])

    inside = stored(
        named.select("node", "marks").mapInArrow(in_regions, "node long, mark long").distinct().join(regions, "mark", "left_semi"), "members"
    )
    # The pivot is the member that shares the most parts with others: the centre of a group of edited copies.
    crowds = inside.groupBy("mark").agg(F.count("*").alias("crowd"))
    central = inside.join(crowds, "mark").groupBy("node").agg(F.sum("crowd").alias("weight"))
    pivots = inside.join(central, "node").groupBy("mark").agg(F.max_by("node", F.struct("weight", "node")).alias("pivot"))
    members = stored(inside.join(pivots, "mark"), "members")
    sketches = stored(
        named.join(inside.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.first("n_shingles").alias("n"), F.first("parities").alias("p")),
        "sketches",
    )
    of_a, of_b = (sketches.select(F.col("node").alias(x), F.col("n").alias(f"n{x}"), F.col("p").alias(f"p{x}")) for x in "ab")
    # Sets differ in at least as many elements as their parities in bits, and as their sizes.
    differ = f"greatest(abs(na - nb), {' + '.join(f'bit_count(pa[{i}] ^ pb[{i}])' for i in range(PARITY_WORDS))})"
    to_pivots = stored(
        members.where("node <> pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct()
        .join(of_a, "a").join(of_b, "b").withColumn("differ", F.expr(differ))
        .select("a", "b", F.expr("2 * differ / (na + nb + differ)").alias("least"), F.expr(f"differ * {100 + percent} <= (na + nb) * {100 - percent}").alias("alike")),
        "to_pivots",
    )
    found = _verified(rows, to_pivots.where("alike").select("a", "b"), shingle)
    near = f"100 * shared >= {percent} * (a_size + b_size - shared)"
    clusters = stored(connected_components(found.where(near), "a", "b"), "clusters")

    # Each member's least and greatest distance to its region's pivot, and the cluster it is in so far.
    distance = F.expr("1 - shared / (a_size + b_size - shared)")
    reach = to_pivots.join(found.select("a", "b", distance.alias("d")), ["a", "b"], "left").select(
        F.col("a").alias("node"), F.col("b").alias("pivot"), F.coalesce("d", "least").alias("low"), F.coalesce("d", F.lit(1.0)).alias("high")
    )
    placed = (
        members.join(reach, ["node", "pivot"], "left").join(clusters, "node", "left")
        .select("mark", "node", *(F.coalesce(d, F.lit(0.0)).alias(d) for d in ("low", "high")), F.coalesce("component", "node").alias("cluster"))
    )
    placed = stored(placed, "placed")
    largest = (
        placed.groupBy("mark", "cluster").count().groupBy("mark")
        .agg(F.max_by("cluster", F.struct("count", "cluster")).alias("main"), F.count("*").alias("clusters"))
        .where("clusters > 1").select("mark", "main")
    )
    split = placed.join(largest, "mark")
    split = stored(split.join(sketches, "node"), "split")
    outside = split.where("cluster <> main").select("mark", *(F.col(c).alias(f"{short}a") for c, short in SHORT.items()))
    others = split.select("mark", "main", *(F.col(c).alias(f"{short}b") for c, short in SHORT.items()))
    window = 1 - percent / 100 + 1e-9
    more = outside.join(
        others,
        (outside["mark"] == others["mark"])
        & F.expr(f"ca <> cb AND la - hb <= {window} AND lb - ha <= {window} AND ha > 0 AND hb > 0 AND (cb = main OR a > b)")
        & F.expr(f"{differ} * {100 + percent} <= (na + nb) * {100 - percent}"),
    ).select("a", "b")
    again = _verified(rows, more, shingle).where(near)
    links = found.where(near).select("a", "b").unionByName(again.select("a", "b"))
    components = connected_components(links, "a", "b")

    grouped = (
        signed.select("id", "n_shingles", "node").join(components, "node", "left")
        .withColumn("group", F.coalesce("component", "node"))
    )
    least = grouped.where("n_shingles > 0").groupBy("group").agg(F.min("id").alias("least"))
    return grouped.join(least, "group", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("id")).alias("component_id"),
    )


def _verified(rows: DataFrame, pairs: DataFrame, shingle: int) -> DataFrame:
    """Distinct pairs of digests ``a``, ``b`` with the sizes of both sets and of their intersection."""
    pairs = stored(pairs.distinct(), "pairs")
    wanted = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct()
    maybe = KeyFilter(wanted)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                owner, hashes = shingle_sets(words_of(part.column("text"), lower=True), shingle)
                nodes = _digests(owner, hashes, part.num_rows)
                lists = _lists(owner, hashes, part.num_rows)
                keep = np.flatnonzero(maybe.may_hold(nodes) & (np.bincount(owner, minlength=part.num_rows) > 0))
                yield pa.RecordBatch.from_arrays([pa.array(nodes[keep].view(np.int64)), lists.take(pa.array(keep))], names=["node", "items"])

    items = rows.select("text").mapInArrow(sets, "node long, items array<long>").join(wanted, "node", "left_semi")
    items = stored(items.groupBy("node").agg(F.first("items").alias("items")), "sets")
    return stored(
        pairs.join(items.select(F.col("node").alias("a"), F.col("items").alias("x")), "a")
        .join(items.select(F.col("node").alias("b"), F.col("items").alias("y")), "b")
        .select("a", "b", F.size("x").alias("a_size"), F.size("y").alias("b_size"), F.size(F.array_intersect("x", "y")).alias("shared")),
        "distances",
    )
