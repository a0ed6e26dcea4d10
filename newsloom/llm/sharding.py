"""Deal rows out to shards on a consistent-hash ring with bounded loads.

Each shard owns many points of a ring, and each row falls on the ring by a hash of its id.
A row belongs to the next point clockwise; if that point's shard is full, it goes on
clockwise to one with room. Shards may hold equal numbers of rows, or one more, so balance
is exact, while rows whose shard has room stay there when others come and go.

The ring has a fixed number of cells. Where the rows of a cell go is worked out from the
numbers of rows per cell alone, whatever the size of the table.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsloom.sources.storage import cut_lineage

CELL_BITS = 14


def ring_points(shards: int, points: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Cell and shard of every point of the ring, clockwise. A cell can hold many points."""
    digests = (hashlib.blake2b(f"{shard}/{point}".encode(), digest_size=8).digest() for shard in range(shards) for point in range(points))
    places = np.frombuffer(b"".join(digests), ">u8").astype(np.uint64)
    order = np.argsort(places, kind="stable")
    return (places[order] >> np.uint64(64 - CELL_BITS)).astype(np.int64), order // points


def plan_ring(counts: np.ndarray, point_cells: np.ndarray, point_shards: np.ndarray, shards: int) -> list[tuple[int, int, int, int, int]]:
    """(cell, first rank, end rank, shard, first slot) for the rows of every cell.

    A cell's rows go to the first point from that cell on. What finds no room is taken along
    the ring, past every point, until a shard has room; two rounds pass all shards with all
    rows that are left over.
    """
    total = int(counts.sum())
    room = np.full(shards, total // shards)
    room[: total % shards] += 1
    filled, plan, waiting = np.zeros(shards, np.int64), [], []

    def take(cell: int, first: int, end: int, shard: int) -> int:
        n = min(end - first, int(room[shard] - filled[shard]))
        if n:
            plan.append((cell, first, first + n, shard, int(filled[shard])))
            filled[shard] += n
        return first + n

    over = {}
    for cell in np.flatnonzero(counts).tolist():
        owner = point_shards[np.searchsorted(point_cells, cell) % len(point_cells)]
        first = take(cell, 0, int(counts[cell]), int(owner))
        if first < counts[cell]:
            over[cell] = first
    starts = np.searchsorted(point_cells, np.arange(len(counts) + 1)).tolist()
    for cell in [*range(len(counts)), *range(len(counts))]:
        if cell in over:
            waiting.append((cell, over.pop(cell)))
        for shard in point_shards[starts[cell] : starts[cell + 1]].tolist() if waiting else ():
            while waiting and filled[shard] < room[shard]:
                at, first = waiting.pop()
                first = take(at, first, int(counts[at]), shard)
                if first < counts[at]:
                    waiting.append((at, first))
    return plan


def deal_to_shards(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shard and slot of every row: the id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Row counts of any two shards differ by one at most; slots of a shard run from 0 without
    gaps. ``size`` is the text's UTF-8 bytes plus 8. A null text has no bytes. Repeated rows
    are rows of their own; a row with a null id falls on the ring by its text. Other
    columns are ignored.
    """
    data = F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8")
    rows = docs.select(id_col, (F.octet_length(data).cast("long") + 8).alias("size"), F.crc32(data).alias("text_crc32"))
    key = F.when(F.col(id_col).isNull(), F.xxhash64("text_crc32", "size")).otherwise(F.xxhash64(id_col))
    rows = cut_lineage(rows.withColumn("position", key).withColumn("cell", F.shiftrightunsigned("position", 64 - CELL_BITS)))
    counts = np.zeros(1 << CELL_BITS, np.int64)
    for cell, n in rows.groupBy("cell").count().collect():
        counts[cell] = n
    plan = docs.sparkSession.createDataFrame(
        plan_ring(counts, *ring_points(shards), shards), "cell long, first long, last long, shard int, slot long"
    )
    order = Window.partitionBy("cell").orderBy("position", id_col, "text_crc32", "size")
    ranked = rows.withColumn("rank", F.row_number().over(order) - 1)
    placed = ranked.join(F.broadcast(plan), (plan["cell"] == ranked["cell"]) & F.expr("rank >= first and rank < last"))
    return placed.select(id_col, "size", "text_crc32", "shard", F.expr("slot + rank - first").alias("slot"))
