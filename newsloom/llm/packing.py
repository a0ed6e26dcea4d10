"""Pack tokenised texts into sequences of fixed length with little space left over.

Only the number of pieces of each length matters to the packing, so the plan is made from
that histogram, whose size depends on the sequence length and not on the corpus. The plan
completes one sequence at a time around the largest piece left, and repeats it while the
pieces last. The tasks then hand the pieces of each length to the planned places in order.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsloom.llm.pretokens import library_piece_ids, text_pieces, vocabulary
from newsloom.sources.storage import cut_lineage

#: Branches tried for one sequence before its best filling so far is taken.
BRANCHES = 4000


def best_filling(left: np.ndarray, room: int) -> list[int]:
    """Lengths, largest first, that fill ``room`` from the pieces ``left`` with least waste.

    Branch and bound over completions in falling order of length. Taking the largest piece
    that fits each time gives the first solution to beat. One piece dominates any set of
    smaller ones with the same sum, so an exact single fit ends its branch; a branch also
    ends if even all pieces it may still use would waste no less than the best so far.
    """
    lengths = np.flatnonzero(left[: room + 1])[::-1]
    volume = np.cumsum((lengths * left[lengths])[::-1])[::-1].tolist()
    fits_from = np.searchsorted(-lengths, -np.arange(room + 1)).tolist()
    lengths = lengths.tolist()
    place = {n: i for i, n in enumerate(lengths)}
    best, least, tried = [], room, 0

    def longer_by_one(start, rest, taken):
        for i in range(max(start, fits_from[rest]), len(lengths)):
            if rest - volume[i] >= least:
                break
            if taken.count(lengths[i]) < left[lengths[i]]:
                yield i, rest - lengths[i], [*taken, lengths[i]]

    stack = [iter([(0, room, [])])]
    while stack and least and tried < BRANCHES:
        branch = next(stack[-1], None)
        if branch is None:
            stack.pop()
            continue
        start, rest, taken = branch
        tried += 1
        if rest < least:
            best, least = taken, rest
        exact = place.get(rest, -1)
        if exact >= start and taken.count(rest) < left[rest]:
            return [*taken, rest]
        stack.append(longer_by_one(start, rest, taken))
    return best


def plan_sequences(counts: np.ndarray) -> list[tuple[int, list[int]]]:
    """(repeats, lengths) of the sequences for ``counts[n]`` pieces of each length ``n``."""
    left, plan = counts.astype(np.int64).copy(), []
    for length in range(len(left) - 1, 0, -1):
        while left[length]:
            left[length] -= 1
            lengths = [length, *best_filling(left, len(left) - 1 - length)]
            left[length] += 1
            kinds, copies = np.unique(lengths, return_counts=True)
            repeats = int((left[kinds] // copies).min())
            left[kinds] -= repeats * copies
            plan.append((repeats, lengths))
    return plan


def text_token_pieces(docs: DataFrame, vocabulary_path: str, size: int, id_col: str, text_col: str, keep_tokens: bool) -> DataFrame:
    """Token ids of every text plus a closing id 0, cut into pieces of at most ``size``."""

    def cut(batches):
        piece_ids, specials = library_piece_ids(vocabulary_path), vocabulary(vocabulary_path)[1]
        for batch in batches:
            for first, _, pieces in text_pieces(batch.column(1), specials):
                ids, offsets = piece_ids(pieces)
                rows: tuple[list, ...] = ([], [], [], [], [], [])
                for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                    data, total = ids[a:b].tobytes() + bytes(4), b - a + 1
                    edges = [0, *range((total - 1) % size + 1, total + 1, size)]
                    for k, (s, e) in enumerate(zip(edges[:-1], edges[1:])):
                        own = data[4 * s : 4 * e]
                        for column, value in zip(rows, (first + row, k, s, e - s, zlib.crc32(own), own if keep_tokens else None)):
                            column.append(value)
                columns = [batch.column(0).take(pa.array(rows[0], pa.int64())), pa.array(rows[1], pa.int32()), *(pa.array(c, pa.int64()) for c in rows[2:5])]
                names = ["id", "piece", "start", "length", "ids_crc32"]
                if keep_tokens:
                    tokens = np.frombuffer(b"".join(rows[5]), np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(rows[3])]).astype(np.int32)), pa.array(tokens)))
                    names.append("tokens")
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"{id_col} {docs.schema[id_col].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return docs.select(id_col, text_col).mapInArrow(cut, schema + (", tokens array<int>" if keep_tokens else ""))


def pack_texts(
    docs: DataFrame, vocabulary_path: str, size: int = 2048, id_col: str = "doc_id", text_col: str = "text", keep_tokens: bool = False
) -> DataFrame:
    """Give every text a place in a sequence of at most ``size`` tokens; one row per piece.

    A text is its token ids and a closing id 0. Only a longer one is cut, into full pieces
    after a first one that may be shorter. Returns the id, ``piece``, ``start`` (ids of the
    text before it), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers),
    ``sequence_id`` and ``offset``; with ``keep_tokens`` also the piece's ``tokens``. A null
    or empty text is a piece of one id. Repeated rows take places of their own; other
    columns are ignored.
    """
    pieces = cut_lineage(text_token_pieces(docs, vocabulary_path, size, id_col, text_col, keep_tokens))
    part = pieces.withColumn("part", F.spark_partition_id())
    shares = cut_lineage(part.groupBy("length", "part").agg(F.count("*").alias("n")))
    counts = np.zeros(size + 1, np.int64)
    for length, n in shares.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n

    used, sequences, places = np.zeros(size + 1, np.int64), 0, []
    for repeats, lengths in plan_sequences(counts):
        offset = 0
        for length, copies in sorted(((n, lengths.count(n)) for n in set(lengths)), reverse=True):
            places.append((length, int(used[length]), int(used[length]) + repeats * copies, copies, offset, sequences))
            used[length] += repeats * copies
            offset += length * copies
        sequences += repeats
    plan = docs.sparkSession.createDataFrame(places, "length long, first long, last long, copies long, at long, sequence long")

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = shares.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    own = Window.partitionBy("length", "part").orderBy(id_col, "piece", "ids_crc32")
    ranked = part.withColumn("own", F.row_number().over(own) - 1).join(starts, ["length", "part"])
    ranked = ranked.withColumn("rank", F.col("before") + F.col("own"))
    placed = ranked.join(F.broadcast(plan), (plan["length"] == ranked["length"]) & F.expr("rank >= first and rank < last"))
    return placed.select(
        id_col, "piece", "start", ranked["length"], "ids_crc32",
        F.expr("sequence + (rank - first) div copies").alias("sequence_id"),
        (F.col("at") + (F.col("rank") - F.col("first")) % F.col("copies") * ranked["length"]).alias("offset"),
        *(["tokens"] if keep_tokens else []),
    )
