"""Sharding with a consistent-hash ring of virtual nodes and bounded loads.

Every shard owns many virtual nodes on a ring of `RING_POINTS` points. A
document hashes to a point and belongs to the next node clockwise. No shard
takes more than its capacity: documents that meet a full shard continue
clockwise to the next node whose shard has room. Only documents that overflow
or whose next node is new move when the number of shards changes.

The ring is walked with the number of documents at each point, never with the
documents themselves: the driver holds one count per point, whatever the size
of the corpus.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RING_POINTS = 1 << 16


def virtual_nodes(shards: int, per_shard: int) -> list[tuple[int, int]]:
    """(point, shard) of every virtual node in ring order; a taken point passes the node to the next free one."""
    taken: dict[int, int] = {}
    for shard in range(shards):
        for k in range(per_shard):
            point = int.from_bytes(hashlib.blake2b(f"{shard}/{k}".encode(), digest_size=2).digest(), "big")
            while point in taken:
                point = (point + 1) % RING_POINTS
            taken[point] = shard
    return sorted(taken.items())


def capacities(rows: int, shards: int, slack: float) -> list[int]:
    """Most rows each shard takes. Without slack the capacities add up to `rows` and differ by one at most."""
    if slack:
        return [int(rows * (1 + slack) / shards) + 1] * shards
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def fill(counts: dict[int, int], shards: int, per_shard: int, slack: float) -> list[tuple[int, int, int, int, int]]:
    """Walk the ring: (point, first rank, end rank, shard, slot of the first rank).

    In each pass all waiting points offer their documents to one node, the
    next one clockwise, so documents get their own shard before overflow of
    other points can fill it.
    """
    nodes = virtual_nodes(shards, per_shard)
    points = [point for point, _ in nodes]
    room = capacities(sum(counts.values()), shards, slack)
    used = [0] * shards
    pieces = []
    waiting = [(point, 0, bisect_left(points, point)) for point in sorted(counts)]
    while waiting:
        over = []
        for point, rank, node in waiting:
            shard = nodes[node % len(nodes)][1]
            take = min(counts[point] - rank, room[shard] - used[shard])
            if take:
                pieces.append((point, rank, rank + take, shard, used[shard]))
                used[shard] += take
            if rank + take < counts[point]:
                over.append((point, rank + take, node + 1))
        waiting = over
    return pieces


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", per_shard: int = 128,
                  slack: float = 0.0) -> DataFrame:
    """`docs` with `shard` (from 0) and `slot`, the row's gapless number from 0 within its shard.

    With `slack` 0 the shards' row counts differ by one at most; a slack of
    0.05 lets a shard hold 5 % more than the mean and moves fewer rows when
    shards are added. Rows that share a key (repeated rows, a NULL key) may
    be split over shards when one is full. An empty table stays empty. Columns
    named `shard` and `slot` are replaced; other columns pass through.
    """
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    hashed = F.xxhash64(F.col(key))
    rows = docs.select(F.struct(*columns).alias("row"), hashed.alias("hash"),
                       F.shiftrightunsigned(hashed, 48).alias("point"))
    counts = {r["point"]: r["count"] for r in rows.groupBy("point").count().collect()}
    pieces = docs.sparkSession.createDataFrame(
        fill(counts, shards, per_shard, slack), "at long, low long, high long, shard int, slot long")
    # Ties on the hash are rows of one key; their remaining columns fix the order, so reruns agree.
    order = Window.partitionBy("point").orderBy("hash", *(F.xxhash64(f"row.`{c}`") for c in columns))
    ranked = rows.withColumn("rank", F.row_number().over(order) - 1)
    here = (F.col("point") == F.col("at")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    # The pieces are bounded by the points of the ring and its nodes.
    return ranked.join(F.broadcast(pieces), here).select(
        "row.*", "shard", (F.col("slot") + F.col("rank") - F.col("low")).alias("slot"))
