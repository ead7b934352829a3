"""Packing tokenised documents into fixed windows, best fit decreasing.

A document longer than a window is first cut into full windows.  What is left
of each document is placed, longest first, into the open window with the
tightest room, which a segment tree over the possible rooms finds in a few
steps.  Pieces are packed in groups of some thousands, each on its own; a
group wastes about one window, so padding stays small while no task sees more
than its group.  The token ids travel with their piece, as bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpanel.llm.tokens import id_bytes, piece_lookup, plain_pieces, vocabulary_text

WINDOW = 2048
#: The id that closes each document.
END_ID = 1
#: Documents, and bytes of their texts, packed together; each group of them leaves about one window part empty.
GROUP_DOCUMENTS, GROUP_BYTES = 20_000, 32 << 20
#: Pieces given back at a time, 8 KB each at most.
BATCH_PIECES = 1000


class OpenWindows:
    """Open windows by the room they have left; a segment tree finds the tightest that fits."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]

    def _add(self, room: int, n: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += n
            node >>= 1

    def put(self, room: int, window: int) -> None:
        """Keep ``window`` open with ``room`` left."""
        self.windows[room].append(window)
        self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return ``(room, window)`` with the least room of at least ``length``."""
        node, count = length + self.leaves, self.count
        if not count[node]:
            while node > 1 and (node & 1 or not count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return room, self.windows[room].pop()


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For pieces of at most ``window``: the window each lies in, from 0, and its offset there."""
    tree, opened = OpenWindows(window), 0
    place, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = tree.take(length)
        if found is None:
            found, opened = (window, opened), opened + 1
        room, place[i] = found
        offset[i] = window - room
        if room > length:
            tree.put(room - length, found[1])
    return place, offset


def token_pieces(documents: DataFrame, vocabulary: str, window: int, id_column: str, text_column: str) -> DataFrame:
    """``(id, start, length, ids, doc_tokens)`` for each piece of each document; ``ids`` are little-endian 32-bit numbers."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = piece_lookup(vocabulary, id_bytes)
        closing = END_ID.to_bytes(4, "little")
        for batch in batches:
            rows, starts, lengths, parts, totals = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = b"".join(map(lookup.__getitem__, plain_pieces(text.as_py() or ""))) + closing
                total = len(ids) // 4
                for start in range(0, total, window):
                    length = min(window, total - start)
                    rows.append(row)
                    starts.append(start)
                    lengths.append(length)
                    parts.append(ids[4 * start : 4 * (start + length)])
                    totals.append(total)
            columns = [pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(parts, pa.binary()), pa.array(totals, pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *columns], ["id", "start", "length", "ids", "doc_tokens"]
            )

    kind = documents.schema[id_column].dataType.simpleString()
    rows = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"))
    return rows.mapInArrow(pieces, f"id {kind}, start long, length long, ids binary, doc_tokens long")


def _numbers(ids: pa.Array, lengths: pa.Array) -> pa.ListArray:
    """Lists of ``lengths`` token ids from their bytes."""
    values = np.frombuffer(b"".join(ids.to_pylist()), "<i4")
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths.to_pylist()]), pa.int32()), pa.array(values, pa.int32()))


def pack_documents(
    spark: SparkSession,
    documents: DataFrame,
    vocabulary: str,
    window: int = WINDOW,
    id_column: str = "doc_id",
    text_column: str = "text",
    as_bytes: bool = False,
) -> DataFrame:
    """Place every token of every document in a window of ``window`` tokens.

    One row per piece: the document's id, ``start`` (its tokens before the
    piece), ``length``, ``ids`` (its token ids; with ``as_bytes``, as
    little-endian 32-bit numbers in one binary), ``doc_tokens``, ``sequence_id`` and ``offset`` (the place in the window, without gaps).
    The pieces of a window follow each other, so its tokens are their ids
    in a row.  A null or empty text holds its closing id alone.  Repeated
    rows and null ids are packed as documents of their own.
    """
    size = documents.select(F.count(F.lit(1)).alias("rows"), F.sum(F.octet_length(documents[text_column])).alias("bytes")).first()
    groups = max(1, size.rows // GROUP_DOCUMENTS, (size.bytes or 0) // GROUP_BYTES)
    found = token_pieces(documents, vocabulary, window, id_column, text_column)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = [b for b in batches if b.num_rows]
        if not filled:
            return
        table = pa.Table.from_batches(filled).combine_chunks()
        filled.clear()
        part = table["part"][0].as_py() << 32
        # Rows arrive in any order; a task that runs again must pack them alike.
        lengths, turns = table["length"].to_numpy(), table["turn"].to_numpy()
        order = np.lexsort((turns, -lengths))
        place, offset = best_fit_decreasing(lengths[order], window)
        along = np.lexsort((offset, place))
        order, place, offset = order[along], place[along], offset[along]
        for i in range(0, len(order), BATCH_PIECES):
            now = slice(i, i + BATCH_PIECES)
            rows = table.take(pa.array(order[now])).combine_chunks().to_batches()[0]
            ids = rows["ids"] if as_bytes else _numbers(rows["ids"], rows["length"])
            yield pa.RecordBatch.from_arrays(
                [rows["id"], rows["start"], rows["length"], ids, rows["doc_tokens"], pa.array(place[now] + part), pa.array(offset[now])],
                ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

    kind = found.schema["id"].dataType.simpleString()
    return (
        found.withColumn("turn", F.xxhash64("id", "start", "ids"))
        .repartition(groups, "turn")
        .withColumn("part", F.spark_partition_id().cast("long"))
        .mapInArrow(
            packed,
            f"id {kind}, start long, length long, ids {'binary' if as_bytes else 'array<int>'}, doc_tokens long, sequence_id long, offset long",
        )
        .withColumnRenamed("id", id_column)
    )


def word_vocabulary(folder: str | None = None) -> str:
    """The lower-case word vocabulary of 49,408 tokens."""
    return vocabulary_text("word_bpe_49k.json", folder)
