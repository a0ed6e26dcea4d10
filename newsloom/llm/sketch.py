"""Fixed-size counters over a whole table, used as approximate lookups in later passes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_PARTS = 64


def bucket_counts(df: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int) -> np.ndarray:
    """Count 64-bit hashes of all rows in ``2**bits`` buckets (by their highest bits).

    ``hashes`` yields the hashes of a batch. Every task sums its rows first and sends one
    array of ``2**bits`` counters, in 64 slices that are added up in parallel; the driver
    receives ``2**(bits+2)`` bytes, whatever the size of the table.
    """
    shift, size = np.uint64(64 - bits), 1 << bits

    def count(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            for h in hashes(batch):
                total += np.bincount((h >> shift).astype(np.int64), minlength=size)
        slices = np.minimum(total, 2**32 - 1).astype(np.uint32).reshape(_PARTS, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(_PARTS), pa.int32()), pa.array([s.tobytes() for s in slices], pa.binary())], ["part", "counts"]
        )

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.uint32).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(list(sums), pa.int32()),
                pa.array([np.minimum(s, 2**32 - 1).astype(np.uint32).tobytes() for s in sums.values()], pa.binary()),
            ],
            ["part", "counts"],
        )

    schema = "part int, counts binary"
    rows = df.mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect()
    out = np.zeros((_PARTS, size // _PARTS), np.uint32)
    for part, counts in rows:
        out[part] = np.frombuffer(counts, np.uint32)
    return out.ravel()
