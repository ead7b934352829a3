"""Moving documents to new shards with the fewest bytes moved.

Each old shard is cut into blocks.  From the sizes of the old shards and the
capacities of the new ones, a minimum-cost flow finds how many bytes each
pair of shards exchanges: keeping a byte costs nothing, moving it costs one.
Whole blocks are then given out to fill the flow.  Only shards that gain or
lose a block are written anew.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Blocks of an old shard: their number bounds the plan, whatever the size of the data.
BLOCKS = 1024


def cheapest_flow(supply: Sequence[int], demand: Sequence[int], cost) -> dict[tuple[int, int], int]:
    """The cheapest way to send ``supply[i]`` units from each ``i`` into ``demand[j]`` units at each ``j``.

    Successive shortest paths: each path fills a shard from one with units
    left, where a path may also send units back that an earlier one sent.
    The totals must agree and costs must not be negative.
    """
    flow: dict[tuple[int, int], int] = defaultdict(int)
    left, room = list(supply), list(demand)
    n, m = len(left), len(room)
    while any(left):
        # Bellman-Ford over the shards: 0..n-1 send, n..n+m-1 receive.
        far = [0 if left[i] else float("inf") for i in range(n)] + [float("inf")] * m
        came: list[int | None] = [None] * (n + m)
        changed = True
        while changed:
            changed = False
            for i in range(n):
                for j in range(m):
                    if far[i] + cost(i, j) < far[n + j]:
                        far[n + j], came[n + j], changed = far[i] + cost(i, j), i, True
                    if flow[i, j] and far[n + j] - cost(i, j) < far[i]:
                        far[i], came[i], changed = far[n + j] - cost(i, j), n + j, True
        node = min((n + j for j in range(m) if room[j]), key=lambda x: far[x])
        path, end = [], node
        while came[node] is not None:
            path.append((came[node], node))
            node = came[node]
        sent = min([left[node], room[end - n], *(flow[b, a - n] for a, b in path if a >= n)])
        for a, b in path:
            if a < n:
                flow[a, b - n] += sent
            else:
                flow[b, a - n] -= sent
        left[node] -= sent
        room[end - n] -= sent
    return {k: v for k, v in flow.items() if v}


def plan_blocks(sizes: dict[tuple[int, int], int], capacities: Sequence[float]) -> dict[tuple[int, int], int]:
    """The new shard of each block.

    ``sizes`` has the bytes of each ``(old shard, block)``; old shards are
    numbered as the new ones are, from 0, and may be more or fewer.
    ``capacities`` are shares: the new sizes will be near proportional.
    """
    shards = sorted({s for s, _ in sizes})
    supply = [sum(v for (s, _), v in sizes.items() if s == shard) for shard in shards]
    total, share = sum(supply), sum(capacities)
    limits = [round(total * sum(capacities[: j + 1]) / share) for j in range(len(capacities))]
    demand = [b - a for a, b in zip([0, *limits], limits)]
    flow = cheapest_flow(supply, demand, lambda i, j: int(shards[i] != j))
    room = {(shards[i], j): v for (i, j), v in flow.items()}
    slack, placed = list(demand), {}
    # Largest first; a block goes where its shard's flow has most left, or else to the emptiest shard.
    for (shard, block), size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        own = [j for (s, j), v in room.items() if s == shard and v >= size and slack[j] >= size]
        to = max(own, key=lambda j: (room[shard, j], j == shard)) if own else max(range(len(slack)), key=lambda j: slack[j])
        placed[shard, block] = to
        slack[to] -= size
        if (shard, to) in room:
            room[shard, to] -= size
    return placed


def stored_bytes(text: Column) -> Column:
    """Bytes a document takes: its text in UTF-8 and one more; 1 for null."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def reshard(
    spark: SparkSession,
    documents: DataFrame,
    old_shard: Column,
    capacities: Sequence[float],
    size: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The new shard of every document, with sizes near the ``capacities`` and few bytes moved.

    ``old_shard`` is the shard, from 0, in which a row lies now (null: 0);
    ``size`` its bytes, by default those of its text.  Returns all columns of
    ``documents`` in the struct ``row``, with ``old_shard``, ``block``,
    ``size``, ``shard`` and ``slot``, a number without gaps from 0 in its new
    shard.  Null texts take one byte; null ids and repeated rows are placed
    like any other.  The plan holds a row for each block, at most 1,024 for
    each old shard.
    """
    rows = documents.select(
        F.struct(*[documents[c] for c in documents.columns]).alias("row"),
        F.coalesce(old_shard, F.lit(0)).cast("int").alias("old_shard"),
        F.pmod(F.xxhash64(documents[id_column]), F.lit(BLOCKS)).cast("int").alias("block"),
        (stored_bytes(documents[text_column]) if size is None else size).cast("long").alias("size"),
    )
    blocks = rows.groupBy("old_shard", "block").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).collect()
    placed = plan_blocks({(b.old_shard, b.block): b.bytes for b in blocks}, capacities) if blocks else {}
    counts, plan = defaultdict(int), []
    for b in sorted(blocks, key=lambda b: (b.old_shard, b.block)):
        shard = placed[b.old_shard, b.block]
        plan.append((b.old_shard, b.block, shard, counts[shard]))
        counts[shard] += b.rows
    table = spark.createDataFrame(plan, "old_shard int, block int, shard int, first_slot long")
    order = Window.partitionBy("old_shard", "block").orderBy(F.col(f"row.`{id_column}`"), "size")
    return (
        rows.withColumn("in_block", F.row_number().over(order))
        .join(F.broadcast(table), ["old_shard", "block"])
        .withColumn("slot", F.col("first_slot") + F.col("in_block") - 1)
        .drop("in_block", "first_slot")
    )


def rewrite_affected(spark: SparkSession, resharded: DataFrame, path: str) -> list[int]:
    """Write the shards that gain or lose rows as ``shard=<n>`` folders under ``path``; return their numbers.

    The other shards keep their files.  ``path`` must be a new folder, so
    readers of the old shards are not disturbed.  If the documents have a
    column ``shard`` themselves, the folders are named ``shard_=<n>``.
    """
    own = {c.lower() for c in resharded.schema["row"].dataType.names}
    folder = "shard"
    while folder in own:
        folder += "_"
    moved = resharded.where("old_shard != shard").select("old_shard", "shard").distinct().collect()
    affected = sorted({r.old_shard for r in moved} | {r.shard for r in moved})
    changed = resharded.where(F.col("shard").isin(affected)).select("row.*", F.col("shard").alias(folder))
    changed.write.partitionBy(folder).parquet(path)
    return affected
