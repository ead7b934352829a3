"""Near-duplicate documents: a similarity join on the shingles of whole texts.

Two documents are linked when the Jaccard similarity of their sets of
five-word shingles is at least 0.8.  With each set ordered from its rarest
shingle to its most frequent, linked documents share one of their first few
shingles (the prefix), so only documents that meet there are compared.  The
sizes, the place of the shared shingle and the spread of the other shingles
rule out most pairs; the rest is verified on the whole sets, once per pair.

Groups of copies are not compared pair by pair.  Equal sets form one class.
Then every document is compared with one leader of each of its prefix
shingles, and those that find no group there with members of the largest
group at each shingle.  All pairs are compared only between documents that
are in different groups even then.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count as numbers

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventpanel.llm.shingles import mix, text_shingles
from eventpanel.operators.bounded import broadcast_if_small
from eventpanel.operators.components import connected_components
from eventpanel.sources.store import materialize, remove_own_folder
from eventpanel.sources.tables import new_run_dir

#: Documents are linked from this similarity on, in hundredths.
LEAST_SIMILARITY = 80
#: Shingles are counted in so many counters, in blocks; those that share one count as equally frequent.
COUNTERS, BLOCK = 1 << 20, 1 << 12
#: The hashes of a set are counted in so many equal ranges.
RANGES = 32
#: Ids that may be sent to every task, 8 bytes each.
MOST_SENT_IDS = 1_000_000


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - 20)).astype(np.int64)


def shingle_frequencies(texts: DataFrame, words: int) -> np.ndarray:
    """How frequent the shingles of each counter are: 8 times the binary logarithm of their number.

    ``texts`` has one column.  The result has a byte for each counter,
    whatever the size of the data.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            sets = list(text_shingles(batch.column(0), words))
            if sets:
                counts += np.bincount(_counter(np.concatenate(sets)), minlength=COUNTERS)
        yield blocks({i: part for i, part in enumerate(counts.reshape(-1, BLOCK)) if part.any()})

    def blocks(found: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.int32()), pa.array([x.tobytes() for x in found.values()], pa.binary())], ["block", "counts"]
        )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts.as_py(), np.int64)
        yield blocks(sums)

    parts = texts.mapInArrow(count, "block int, counts binary")
    totals = np.zeros((COUNTERS // BLOCK, BLOCK), np.int64)
    for block, counts in parts.repartition("block").mapInArrow(add, "block int, counts binary").collect():
        totals[block] = np.frombuffer(counts, np.int64)
    return np.round(8 * np.log2(totals.ravel() + 1)).clip(0, 255).astype(np.uint8)


def prefix_length(n: int, least: int) -> int:
    """Of ``n`` ordered shingles, so many first ones hold one that a linked document has among its own first ones."""
    return n - -(-least * n // 100) + 1


def signatures(documents: DataFrame, frequencies: np.ndarray, words: int, least: int) -> DataFrame:
    """For each ``(id, text)``: its number of shingles ``n``, a key of the whole set, its prefix and its spread."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, others, prefixes, spreads = [], [], [], [], []
            for hashes in text_shingles(batch.column(1), words):
                n = len(hashes)
                rank = frequencies[_counter(hashes)]
                first = np.argsort(rank, kind="stable")[: prefix_length(n, least) if n else 0]
                sizes.append(n)
                keys.append(int(hashes.sum().view(np.int64)) if n else 0)
                others.append(int(mix(hashes).sum().view(np.int64)) if n else 0)
                prefixes.append(hashes[first].view(np.int64))
                spreads.append(np.bincount((hashes >> np.uint64(59)).astype(np.int64), minlength=RANGES).astype(np.int32))
            lists = lambda arrays, kind: pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *map(len, arrays)]), pa.int32()), pa.array(np.concatenate(arrays) if arrays else [], kind)
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(others, pa.int64()),
                    lists(prefixes, pa.int64()), lists(spreads, pa.int32()),
                ],
                ["id", "n", "key", "key2", "prefix", "spread"],
            )

    kind = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(signed, f"id {kind}, n long, key long, key2 long, prefix array<long>, spread array<int>")


def _may_link(n: Column, m: Column, shared: Column, least: int) -> Column:
    """Whether sets of ``n`` and ``m`` shingles with at most ``shared`` in common can be similar enough."""
    return 100 * shared >= least * (n + m - shared)


def _behind(row: str) -> Column:
    """The most that a set can share from its shingle at ``pos`` on."""
    return F.col(f"{row}.n") - F.col(f"{row}.pos")


def _likely(pairs: DataFrame, least: int) -> DataFrame:
    """``(a, b)``, the lesser id first, of those pairs of ``x`` and ``y`` that their sizes and places allow.

    Linked sets are near enough to share all they must from their first
    common shingle on, so it is enough to keep a pair where that holds.
    """
    pairs = pairs.where("x.id != y.id").where(_may_link(F.col("x.n"), F.col("y.n"), F.least(_behind("x"), _behind("y")), least))
    return pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def _open_shingles(keep: Callable[[DataFrame], DataFrame], rows: DataFrame, links: DataFrame) -> DataFrame:
    """``rows`` with their ``group``, of those shingles whose documents ``links`` leave in different groups."""
    linked = links.select(F.col("a").alias("id")).unionByName(links.select(F.col("b").alias("id")))
    groups = keep(connected_components(linked, links, src="a", dst="b"))
    grouped = rows.withColumn("id", F.col("own.id")).join(groups, "id", "left")
    grouped = grouped.select("shingle", "own", F.coalesce("component", "id").alias("group"))
    several = grouped.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    return keep(grouped.join(several.select("shingle"), "shingle", "left_semi"))


def linked_pairs(
    keep: Callable[[DataFrame], DataFrame], documents: DataFrame, signed: DataFrame, met: DataFrame, words: int, least: int
) -> DataFrame:
    """Those pairs ``(a, b)`` of ``met`` whose whole sets are similar enough; ``keep`` writes a table and reads it back."""
    spread = lambda side: signed.select(F.col("id").alias(side), F.col("n").alias(f"n_{side}"), F.col("spread").alias(f"spread_{side}"))
    shared = F.aggregate(F.zip_with("spread_a", "spread_b", lambda x, y: F.least(x, y)), F.lit(0), lambda total, x: total + x)
    likely = met.join(spread("a"), "a").join(spread("b"), "b").where(_may_link(F.col("n_a"), F.col("n_b"), shared, least))
    likely = keep(likely.select("a", "b", "n_a", "n_b"))
    needed = likely.select(F.col("a").alias("id")).unionByName(likely.select(F.col("b").alias("id"))).distinct()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, hashes in enumerate(text_shingles(batch.column(1), words)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, 1), pa.ListArray.from_arrays(pa.array([0, len(hashes)], pa.int32()), pa.array(hashes.view(np.int64)))],
                    ["id", "shingles"],
                )

    kind = documents.schema["id"].dataType.simpleString()
    texts = documents.join(broadcast_if_small(needed, MOST_SENT_IDS), "id", "left_semi")
    sets = keep(texts.mapInArrow(whole, f"id {kind}, shingles array<long>"))
    one, other = (sets.select(F.col("id").alias(side), F.col("shingles").alias(f"set_{side}")) for side in "ab")
    both = likely.join(one, "a").join(other, "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(_may_link(F.col("n_a"), F.col("n_b"), common, least)).select("a", "b")


def near_duplicate_groups(
    spark: SparkSession,
    documents: DataFrame,
    words: int = 5,
    least: int = LEAST_SIMILARITY,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``(id, n_shingles, component_id)``: the least id that links lead to, for every document.

    A document of fewer than ``words`` words has its whole sequence as its
    one shingle; one without words or text has none and is linked with
    nothing.  Rows that share an id count as one document in links; a row
    without an id takes the group of an equal text, or null.
    """
    work, number = new_run_dir(spark, "near_duplicates"), numbers()
    keep = lambda table: materialize(spark, table, f"{work}/{next(number)}")
    texts = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"))
    frequencies = shingle_frequencies(texts.select("text"), words)
    signed = keep(signatures(texts, frequencies, words, least))
    classes = signed.where("n > 0").groupBy("key", "key2", "n").agg(F.min("id").alias("first"))
    classes = keep(classes)

    # The rows of a shingle; one that a single document has drops out.  The leader is the document with the fewest
    # rarer shingles: an original rather than its copies, each of which has rare ones of its own.
    rows = signed.join(classes.select(F.col("first").alias("id")), "id", "left_semi")
    rows = rows.select("id", "n", F.posexplode("prefix").alias("pos", "shingle"))
    order = Window.partitionBy("shingle").orderBy("pos", "id")
    own = F.struct("id", "n", "pos")
    met = rows.select("shingle", own.alias("own"), F.first(own).over(order).alias("leader"), F.lead("id").over(order).alias("following"))
    met = met.where("own.id != leader.id or following is not null").drop("following")
    met = keep(met)
    compare = lambda pairs: linked_pairs(keep, texts, signed, _likely(pairs, least), words, least)
    links = compare(met.select(F.col("own").alias("x"), F.col("leader").alias("y")))
    links = keep(links)

    still_open = _open_shingles(keep, met.select("shingle", "own"), links)
    member = F.min_by("own", F.xxhash64("shingle", "own.id")).alias("member")
    largest = still_open.groupBy("shingle", "group").agg(F.count(F.lit(1)).alias("size"), member).groupBy("shingle")
    largest = largest.agg(F.max_by(F.struct("group", "member"), F.struct("size", "group")).alias("largest"))
    strangers = still_open.join(largest, "shingle").where("group != largest.group")
    more = compare(strangers.select(F.col("own").alias("x"), F.col("largest.member").alias("y")))
    links = keep(links.unionByName(more))

    still_open = _open_shingles(keep, still_open.select("shingle", "own"), links)
    # The smaller set of a pair needs an even shorter prefix: what it must share with a larger one is more.
    larger = still_open.select("shingle", F.col("own").alias("x"), F.col("group").alias("group_x"))
    smaller = still_open.select("shingle", F.col("own").alias("y"), F.col("group").alias("group_y"))
    smaller = smaller.where(_may_link(F.col("y.n"), F.col("y.n"), _behind("y"), least))
    apart = larger.join(smaller, "shingle").where("x.n >= y.n and group_x != group_y")
    links = links.unionByName(compare(apart.select("x", "y")))

    firsts = classes.select(F.col("first").alias("id"))
    groups = connected_components(firsts, links, src="a", dst="b").withColumnRenamed("id", "first")
    found = classes.join(groups, "first").select("key", "key2", "n", "component")
    named = signed.select("id", "n", "key", "key2").join(found, ["key", "key2", "n"], "left")
    named = named.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
    result = materialize(spark, named, new_run_dir(spark, "near_duplicate_groups"))
    remove_own_folder(spark, work)
    return result
