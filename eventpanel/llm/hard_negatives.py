"""Hard negatives: for each anchor and positive, the closest vectors of other labels that are still clearly less alike.

Vectors are turned by one random rotation and kept as one-bit codes: the
signs of their components, then those of what the first code leaves over, and
so on.  With each code its alignment is stored, the factor by which the signs
fit the vector best.  Counting common bits estimates an inner product, and by
the Cauchy-Schwarz inequality the length of what no code covers bounds the
error, so every estimate is an interval that surely holds the true product.
Only vectors whose interval reaches the wanted range are multiplied out, in
whole numbers.

Anchors are sent to all tasks in blocks of bounded size, and every block is
compared with all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventpanel.sources.store import materialize, write_parquet
from eventpanel.sources.tables import new_run_dir

#: One-bit codes of each vector; each leaves about 0.6 of the length that it finds.
CODES = 4
#: Anchors are split into so many bit planes.
PLANES = 8
#: Anchors sent to all tasks at a time, and vectors compared with them at a time.
ANCHOR_BLOCK, ROW_BLOCK = 10_000, 4_096
#: Vectors of this length or more take no part, as their products might not fit a long.
LONGEST = float(1 << 31)
#: Relative slack for rounding in the intervals.
SLACK = 1e-9

CODED_SCHEMA = "id long, label long, vector array<long>, bits binary, alignments array<double>, rest double"


def whole_steps(vector: Column, steps: int = 256) -> Column:
    """Each component in whole steps of 1/``steps``, rounded down; null if one is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


@lru_cache(maxsize=4)
def rotation(size: int) -> np.ndarray:
    """A random rotation of vectors of ``size`` components, the same on every machine up to rounding."""
    return np.linalg.qr(np.random.default_rng(11).standard_normal((size, size)))[0]


def _packed(signs: np.ndarray) -> np.ndarray:
    """Bits along the last axis, as 64-bit numbers."""
    full = np.zeros((*signs.shape[:-1], -(-signs.shape[-1] // 64) * 64), bool)
    full[..., : signs.shape[-1]] = signs
    return np.packbits(full, axis=-1).view(np.uint64)


def one_bit_codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The codes of rotated ``vectors``, their alignments, and the length that they leave over."""
    left, bits, alignments = vectors.copy(), [], []
    for _ in range(CODES):
        signs = left >= 0
        alignments.append(np.abs(left).mean(axis=1))
        left -= alignments[-1][:, None] * np.where(signs, 1.0, -1.0)
        bits.append(_packed(signs))
    return np.stack(bits, axis=1), np.stack(alignments, axis=1), np.linalg.norm(left, axis=1)


def code_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """``(id, label, vector)`` with the vectors' codes; shorter vectors are filled up with zeros."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            whole = np.zeros((len(batch), size), np.int64)
            lengths = np.asarray(lists.value_lengths())
            whole[np.arange(size) < lengths[:, None]] = lists.flatten().to_numpy()
            bits, alignments, rest = one_bit_codes(whole @ rotation(size))
            at = lambda n, k: pa.array(np.arange(n + 1) * k, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), batch.column(1), pa.ListArray.from_arrays(at(len(batch), size), pa.array(whole.ravel())),
                    pa.array([b.tobytes() for b in bits], pa.binary()),
                    pa.ListArray.from_arrays(at(len(batch), CODES), pa.array(alignments.ravel())), pa.array(rest),
                ],
                ["id", "label", "vector", "bits", "alignments", "rest"],
            )

    return vectors.select("id", "label", "vector").mapInArrow(coded, CODED_SCHEMA)


class Block:
    """Coded vectors as arrays, by label."""

    def __init__(self, batch: pa.RecordBatch):
        n = len(batch)
        self.ids, self.labels = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        self.vectors = batch.column(2).flatten().to_numpy().reshape(n, -1)
        self.bits = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint64).reshape(n, CODES, -1)
        self.alignments = batch.column(4).flatten().to_numpy().reshape(n, CODES)
        self.rest = batch.column(5).to_numpy()
        self.lengths = np.linalg.norm(self.vectors.astype(float), axis=1)


class Anchor:
    """An anchor ready for estimates: its rotated components as bit planes."""

    def __init__(self, vector: np.ndarray):
        self.vector = vector
        turned = vector @ rotation(len(vector))
        self.least, self.size = turned.min(), len(vector)
        self.step = (turned.max() - self.least) / (2**PLANES - 1) or 1.0
        steps = np.round((turned - self.least) / self.step).astype(np.int64)
        self.planes = _packed((steps >> np.arange(PLANES)[:, None]) & 1 == 1)
        kept = self.least + self.step * steps
        self.total, self.length, self.lost = kept.sum(), np.linalg.norm(kept), np.linalg.norm(turned - kept)

    def interval(self, rows: Block, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible inner product with each chosen row."""
        bits = rows.bits[chosen]
        common = sum((1 << p) * np.bitwise_count(bits & plane).sum(axis=2, dtype=np.int64) for p, plane in enumerate(self.planes))
        positive = self.step * common + self.least * np.bitwise_count(bits).sum(axis=2, dtype=np.int64)
        middle = ((2 * positive - self.total) * rows.alignments[chosen]).sum(axis=1)
        error = self.length * rows.rest[chosen] + (self.lost + SLACK * self.length) * rows.lengths[chosen] + SLACK
        return middle - error, middle + error


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for first in range(0, len(batch), ROW_BLOCK):
            yield Block(batch.slice(first, ROW_BLOCK))


class Best:
    """The ``n`` greatest scores so far; ties go to the smaller id."""

    def __init__(self, n: int):
        self.n, self.ids, self.scores = n, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> float:
        """What a score must reach to be among them."""
        return self.scores[-1] if len(self.scores) == self.n else -np.inf

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.ids, ids), np.append(self.scores, scores)
        order = np.lexsort((ids, -scores))[: self.n]
        self.ids, self.scores = ids[order], scores[order]


FOUND_SCHEMA = "anchor long, place int, id long, score long"


def _found(best: dict[tuple[int, int], Best]) -> pa.RecordBatch:
    rows = [(anchor, place, i, score) for (anchor, place), b in best.items() for i, score in zip(b.ids.tolist(), b.scores.tolist())]
    columns = [[r[k] for r in rows] for k in range(4)]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["anchor", "place", "id", "score"])


def _ranked(found: DataFrame, n: int) -> DataFrame:
    """The first ``n`` of all tasks' finds for each anchor and place."""
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def closest_of_label(rows: DataFrame, anchors: list[tuple[int, int, list[int]]], n: int) -> DataFrame:
    """For each anchor ``(id, label, vector)`` its ``n`` closest other coded rows of the same label."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = [(i, label, Anchor(np.array(vector))) for i, label, vector in anchors]
        best = {(i, 0): Best(n) for i, _, _ in asked}
        for block in _blocks(batches):
            places = {label: np.flatnonzero(block.labels == label) for label in set(block.labels.tolist())}
            for i, label, anchor in asked:
                chosen, kept = places.get(label), best[i, 0]
                if chosen is None:
                    continue
                chosen = chosen[(anchor.interval(block, chosen)[1] >= kept.least()) & (block.ids[chosen] != i)]
                kept.add(block.ids[chosen], block.vectors[chosen] @ anchor.vector)
        yield _found(best)

    return _ranked(rows.mapInArrow(search, FOUND_SCHEMA), n)


def closest_in_range(rows: DataFrame, anchors: list[tuple[int, int, list[int], list[tuple[int, int]]]], n: int) -> DataFrame:
    """For each anchor ``(id, label, vector, ranges)`` and range, its ``n`` closest coded rows of other labels.

    A range is the least and the greatest score wanted; ``place`` is its
    number in the list.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = [(i, label, Anchor(np.array(vector)), ranges) for i, label, vector, ranges in anchors]
        best = {(i, k): Best(n) for i, _, _, ranges in asked for k in range(len(ranges))}
        for block in _blocks(batches):
            others = {label: np.flatnonzero(block.labels != label) for label in {label for _, label, _, _ in asked}}
            for i, label, anchor, ranges in asked:
                chosen = others[label]
                low, high = anchor.interval(block, chosen)
                reach = [(high >= max(least, best[i, k].least())) & (low <= most) for k, (least, most) in enumerate(ranges)]
                chosen = chosen[np.logical_or.reduce(reach)]
                scores = block.vectors[chosen] @ anchor.vector
                for k, (least, most) in enumerate(ranges):
                    fits = (scores >= least) & (scores <= most)
                    best[i, k].add(block.ids[chosen[fits]], scores[fits])
        yield _found(best)

    return _ranked(rows.mapInArrow(search, FOUND_SCHEMA), n)


def mine_hard_negatives(
    spark: SparkSession,
    vectors: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 3,
    least: int = 50,
    most: int = 95,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for all anchors.

    ``vectors`` has ``id``, ``label`` and ``vector``, an array of whole
    numbers; scores are inner products, and ties go to the smaller id.  An
    anchor's positives are its closest other rows of the same label.  For
    each one the closest rows of other labels are given whose score is
    ``least`` to ``most`` hundredths of the positive's.

    Rows without an id, label or vector, with an empty vector, or with one
    of length 2^31 or more take no part.  Of rows that repeat an id the one
    with the least label, then vector, counts.  Shorter vectors are filled up
    with zeros.  An anchor without positives or negatives has no rows.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    usable = vectors.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>"))
    usable = usable.dropna().where((F.size("vector") > 0) & (length < LONGEST))
    usable = usable.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    run_dir = new_run_dir(spark, "hard_negatives")
    size = usable.agg(F.max(F.size("vector"))).first()[0] or 1
    rows = materialize(spark, code_vectors(usable, size), f"{run_dir}/coded")
    anchors = rows.where(is_anchor).select("id", "label", "vector")
    blocks = -(-anchors.count() // ANCHOR_BLOCK)
    for block in range(max(blocks, 1)):
        asked = anchors.where(F.pmod(F.xxhash64("id"), F.lit(max(blocks, 1))) == block).collect()
        positives = materialize(spark, closest_of_label(rows, [tuple(a) for a in asked], n_positives), f"{run_dir}/positives/{block}")
        ranges: dict[int, list[tuple[int, int]]] = {}
        for anchor, score in positives.orderBy("anchor", "rank").select("anchor", "score").collect():
            ranges.setdefault(anchor, []).append((-(-least * score // 100), most * score // 100))
        found = closest_in_range(rows, [(*a, ranges[a.id]) for a in asked if a.id in ranges], n_negatives)
        named = positives.select("anchor", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        write_parquet(
            found.join(named, ["anchor", "place"]).select(
                F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
            ),
            f"{run_dir}/negatives/block={block}",
        )
    return spark.read.parquet(f"{run_dir}/negatives").drop("block")
