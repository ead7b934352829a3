"""Removing lines that many documents share.

Only hashes of lines travel.  They are range-partitioned and sorted by hash,
document and position, so that one pass over each partition meets all lines
of a hash together, first occurrence first, and can tell which to drop.  The
ranges may cut through a frequent hash; what each partition knows of its
outermost hashes is added up afterwards, so a line found everywhere does not
land in one task.  The result is a compressed bitmap of kept lines for each
document that loses any.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventpanel.sources.store import materialize
from eventpanel.sources.tables import new_run_dir

SPACES = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_hashes(documents: DataFrame, id_column: str, text_column: str, least_chars: int) -> DataFrame:
    """``(hash, doc, pos)`` of every line whose key has at least ``least_chars`` characters.

    A line's key is the line without white space at its ends, A-Z in lower case.
    ``doc`` is a hash of the document's id and text.
    """
    lines = documents.select(
        F.xxhash64(documents[id_column], documents[text_column]).alias("doc"),
        F.posexplode(F.split(documents[text_column], "\n", -1)).alias("pos", "line"),
    )
    key = F.translate(F.btrim("line", F.lit(SPACES)), UPPER, LOWER)
    return lines.withColumn("key", key).where(F.length("key") >= max(1, least_chars)).select(F.xxhash64("key").alias("hash"), "doc", "pos")


def _shared_in(run: list[np.ndarray], least: int, edge: bool, part: int) -> pa.RecordBatch | None:
    """The rows of one partition's lines of a hash that may go; ``run`` has hash, doc and pos, sorted."""
    hashes, docs, positions = run
    starts = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
    fresh = np.r_[True, (docs[1:] != docs[:-1]) | (hashes[1:] != hashes[:-1])]
    counts = np.add.reduceat(fresh, starts, dtype=np.int64)
    sizes = np.diff(np.r_[starts, len(hashes)])
    keep = np.repeat((counts >= least) | edge, sizes)
    if not keep.any():
        return None
    first = np.zeros(len(hashes), bool)
    first[starts] = True
    n = int(keep.sum())
    columns = [hashes[keep], docs[keep], positions[keep], np.repeat(counts, sizes)[keep], first[keep], np.full(n, part, np.int32), np.full(n, edge)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["hash", "doc", "pos", "n_docs", "first", "part", "edge"])


def scan_sorted(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Stream one partition, sorted by hash, document and position; give the lines that may have to go.

    Lines of the first and last hash are given with this partition's counts
    (``edge``), since other partitions may hold more of them.
    """
    held: list[list[np.ndarray]] = []
    part, leading = 0, True
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
        part = batch.column(3)[0].as_py()
        if held and held[-1][0][-1] == columns[0][0] == columns[0][-1]:
            held.append(columns)  # still the same hash
            continue
        hashes, docs, positions = (np.concatenate(c) for c in zip(*held, columns))
        last = int(np.searchsorted(hashes, hashes[-1]))
        begin = 0
        if leading and last:
            begin = int(np.searchsorted(hashes, hashes[0], "right"))
            yield _shared_in([hashes[:begin], docs[:begin], positions[:begin]], least, True, part)
            leading = False
        if last > begin:
            out = _shared_in([hashes[begin:last], docs[begin:last], positions[begin:last]], least, False, part)
            if out is not None:
                yield out
        held = [[hashes[last:], docs[last:], positions[last:]]]
    if held:
        yield _shared_in([np.concatenate(c) for c in zip(*held)], least, True, part)


def bitmap(dropped: list[int]) -> bytes:
    """A compressed bitmap, 1 for each kept line; lines behind its end are kept."""
    kept = np.ones(max(dropped) // 8 * 8 + 8, bool)
    kept[dropped] = False
    return zlib.compress(np.packbits(kept).tobytes(), 1)


def kept_lines(text: str, keep: bytes | None) -> tuple[str, int, int]:
    """``text`` without the lines that its bitmap drops, its number of lines, and of dropped ones."""
    lines = text.split("\n")
    if keep is None:
        return text, len(lines), 0
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8)).tolist()
    left = [line for line, bit in zip(lines, bits) if bit] + lines[len(bits) :]
    return "\n".join(left), len(lines), len(lines) - len(left)


def keep_bitmaps(
    spark: SparkSession,
    documents: DataFrame,
    least_documents: int = 10,
    least_chars: int = 1,
    keep_first: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``(doc, keep)``: a bitmap of kept lines for each document that loses some.

    A line goes if its key occurs in at least ``least_documents`` documents;
    with ``keep_first``, its first occurrence by document hash and position stays.  Equal rows count as one document,
    and so do all copies of a text if ``id_column`` is the text itself.
    """
    lines = line_hashes(documents, id_column, text_column, least_chars)
    if keep_first:  # else the first occurrence would go with its repeats in equal rows
        lines = lines.distinct()
    # Written first, since range partitioning reads its input twice.
    lines = materialize(spark, lines, new_run_dir(spark, "line_hashes"))
    lines = lines.repartitionByRange("hash", "doc").sortWithinPartitions("hash", "doc", "pos")
    found = lines.withColumn("part", F.spark_partition_id()).mapInArrow(
        lambda batches: scan_sorted(batches, least_documents),
        "hash long, doc long, pos int, n_docs long, first boolean, part int, edge boolean",
    )
    found = materialize(spark, found, new_run_dir(spark, "keep_bitmaps"))
    # At most two hashes of each partition are at its edge.
    edges = found.where("edge").groupBy("hash", "part").agg(F.max("n_docs").alias("n")).groupBy("hash")
    edges = edges.agg(F.sum("n").alias("total"), F.min("part").alias("first_part")).where(F.col("total") >= least_documents)
    gone = found.join(F.broadcast(edges), "hash", "left").where("not edge or total is not null")
    if keep_first:
        gone = gone.where(~(F.col("first") & F.coalesce(F.col("part") == F.col("first_part"), F.lit(True))))
    dropped = gone.groupBy("doc").agg(F.collect_set("pos").alias("dropped"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = [bitmap(positions) for positions in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(maps, pa.binary())], ["doc", "keep"])

    return dropped.mapInArrow(packed, "doc long, keep binary")


def dedup_lines(spark: SparkSession, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The documents without the lines that many of them share.

    Returns all columns of ``documents`` in the struct ``row``, its text
    without the dropped lines, with ``n_lines`` (before) and ``n_dropped``.
    Options are those of ``keep_bitmaps``.  A null or empty text is one empty
    line and stays; its text is then empty.
    """
    maps = keep_bitmaps(spark, documents, id_column=id_column, text_column=text_column, **options)
    rows = documents.select(
        F.struct(*[documents[c] for c in documents.columns]).alias("row"),
        F.xxhash64(documents[id_column], documents[text_column]).alias("doc"),
    )
    # The bitmaps grow with the documents, so they are never sent whole to every task.
    joined = rows.join(maps.hint("merge"), "doc", "left").select("row", "keep")
    at = documents.columns.index(text_column)

    def applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column(0)
            fields = row.flatten()
            results = [kept_lines(t.as_py() or "", k.as_py()) for t, k in zip(fields[at], batch.column(1))]
            texts, totals, dropped = zip(*results) if results else ((), (), ())
            fields[at] = pa.array(texts, row.type[at].type)
            row = pa.StructArray.from_arrays(fields, fields=list(row.type))
            yield pa.RecordBatch.from_arrays(
                [row, pa.array(totals, pa.int64()), pa.array(dropped, pa.int64())], ["row", "n_lines", "n_dropped"]
            )

    return joined.mapInArrow(applied, StructType().add("row", joined.schema["row"].dataType).add("n_lines", "long").add("n_dropped", "long"))
