"""Group vectors whose cosine is high, and keep one of each group.

Spherical k-means, fitted on a bounded sample, gives every vector a home cell. A vector is
also shown to other cells whose centre is nearly as close, since a neighbour may live
there. Each cell compares its own vectors, in blocks, with all it is shown. A tile sends on
one link for each vector it joins to a group, never all pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.operators.components import connected_components
from newsloom.sources.storage import cut_lineage

#: Vectors that the cells are fitted on at most, and cells at most.
SAMPLE_ROWS = 20_000
MOST_CELLS = 4096
#: Home vectors in one block of a cell.
BLOCK_ROWS = 2048


@dataclass
class Cells:
    """Unit centres, one row each."""

    centres: np.ndarray


def fit_cells(sample: np.ndarray, cells: int, rounds: int = 8) -> Cells:
    """Spherical k-means: assign to the nearest centre by cosine, then average and rescale."""
    rng = np.random.default_rng(11)
    centres = sample[rng.choice(len(sample), min(cells, len(sample)), replace=False)]
    for _ in range(rounds):
        home = (sample @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return Cells(centres)


def margin_for(sample: np.ndarray, centres: np.ndarray, least_cosine: float, recall: float, pairs: int = 4000) -> float:
    """How much farther than its own centre another cell's may be, for a neighbour to be found there.

    Vectors of the sample get neighbours at just ``least_cosine``: half in any direction, half
    towards another vector of the sample. All but ``1 - recall`` of them are within the margin.
    """
    rng = np.random.default_rng(12)
    own = sample[rng.integers(len(sample), size=pairs)]
    away = np.concatenate([rng.normal(size=(pairs // 2, own.shape[1])), sample[rng.integers(len(sample), size=pairs - pairs // 2)]])
    away -= (away * own).sum(1, keepdims=True) * own
    length = np.linalg.norm(away, axis=1, keepdims=True)
    near = least_cosine * own + (1 - least_cosine**2) ** 0.5 * away / np.maximum(length, 1e-9)
    likeness, home = near @ centres.T, (own @ centres.T).argmax(1)
    return float(np.quantile(likeness.max(1) - likeness[np.arange(pairs), home], recall)) + 1e-9


def _unit_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows scaled to length one in double precision, and the mask of the usable ones."""
    lists = column.to_pylist() if not isinstance(column, pa.BinaryArray) else []
    size = max((len(v) for v in lists if v), default=0)
    out, good = np.zeros((len(lists), size)), np.zeros(len(lists), bool)
    for i, v in enumerate(lists):
        if v and len(v) == size and None not in v:
            out[i], good[i] = v, True
    with np.errstate(all="ignore"):
        top = np.abs(out).max(1, initial=0, keepdims=True)
        good &= np.isfinite(out).all(1) & (top[:, 0] > 0)
        out = out / np.where(good[:, None], top, 1)
        out = np.where(good[:, None], out, 0)
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-300), good


class _Block:
    """Home vectors of one tile; counts links and joins groups as others stream past."""

    def __init__(self, least: float):
        self.least, self.names, self.weights, self.rows = least, [], [], []

    def close(self) -> None:
        self.vectors, self.names = np.concatenate(self.rows), np.concatenate(self.names)
        self.group, self.links = np.arange(len(self.names)), np.zeros(len(self.names), np.int64)

    def show(self, names: np.ndarray, weights: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count links to these vectors; return links that join each to its group here."""
        near = vectors @ self.vectors.T >= self.least
        near &= names[:, None] != self.names
        self.links += weights @ near
        some = np.flatnonzero(near.any(1))
        near = near[some]
        low = np.where(near, self.group, len(self.group)).min(1, initial=len(self.group))
        high = np.where(near, self.group, -1).max(1, initial=-1)
        a, b = [names[some]], [self.names[near.argmax(1)] if len(some) else self.names[:0]]
        for i in np.flatnonzero(low < high).tolist():
            groups = np.unique(self.group[near[i]])
            if len(groups) > 1:
                a.append(np.full(len(groups), names[some[i]]))
                b.append(np.array([self.names[np.flatnonzero(near[i] & (self.group == g))[0]] for g in groups]))
                self.group[np.isin(self.group, groups)] = groups[0]
        return np.concatenate(a), np.concatenate(b)


def group_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least_cosine: float = 0.9, rows_per_cell: int = 1000, recall: float = 0.99
) -> DataFrame:
    """Links, group and keeper of every vector; one row per input row.

    Vectors link at a cosine of ``least_cosine`` or more. Returns the id, ``n_links`` (other
    rows linked directly), ``component_id`` (smallest id reachable by links) and ``kept``
    (whether that is the row's own). A vector that is null, empty, zero, or holds a null or
    non-finite component links with nothing; so does one of unusual length. Equal vectors
    are compared once and counted as often as they occur. ``recall`` is the share of the links
    at just ``least_cosine`` that each vector is to find; closer ones are found more surely. A
    link that only one of two vectors finds joins both but counts for that one. Other columns
    are ignored.
    """
    raw = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    length = raw.where(F.size("vector") > 0).groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").first()
    d = length[0] if length else 0
    usable = F.coalesce((F.size("vector") == d) & (F.lit(d) > 0) & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = raw.withColumn("class", F.when(usable, F.xxhash64("vector")))
    classes = rows.where("class is not null").groupBy("class").agg(F.count("*").alias("weight"), F.first("vector").alias("vector"))
    classes = cut_lineage(classes)
    total = classes.count()
    sample = classes.orderBy(F.xxhash64("class")).limit(SAMPLE_ROWS).select("vector").toArrow()["vector"].combine_chunks()
    unit_sample = _unit_vectors(sample)[0]
    cells = fit_cells(unit_sample, min(MOST_CELLS, max(1, total // rows_per_cell))) if total else Cells(np.zeros((1, 1)))
    margin = margin_for(unit_sample, cells.centres, least_cosine, recall) if total else 0.0
    shared = vectors.sparkSession.sparkContext.broadcast(cells)

    def place(batches):
        for batch in batches:
            unit = _unit_vectors(batch.column(2))[0]
            if not len(unit):
                continue
            likeness = unit @ shared.value.centres.T
            home = likeness.argmax(1)
            row, cell = np.nonzero(likeness >= likeness.max(1, keepdims=True) - margin)
            names, weights = np.asarray(batch.column(0))[row], np.asarray(batch.column(1))[row]
            data = [unit[r].tobytes() for r in row.tolist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(cell), pa.array(home[row] == cell), pa.array(names), pa.array(weights), pa.array(data, pa.binary())],
                ["cell", "home", "class", "weight", "vector"],
            )

    shown = classes.mapInArrow(place, "cell long, home boolean, class long, weight long, vector binary")
    sizes = shown.where("home").groupBy("cell").agg(F.expr(f"int(ceil(count(*) / {BLOCK_ROWS}))").alias("blocks"))
    shown = shown.join(F.broadcast(sizes), "cell").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    own = F.col("home") & (F.pmod("class", "blocks") == F.col("block"))
    tiles = shown.select((F.col("cell") * (1 << 31) + F.col("block")).alias("tile"), F.when(own, 0).otherwise(1).alias("part"), "class", "weight", "vector")

    def compare(batches):
        tile, block, closed = None, None, False

        def out(a, b, links):
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(links, pa.int64())], ["a", "b", "links"])

        def close():
            block.close()
            a, b = block.show(block.names, np.concatenate(block.weights), block.vectors)
            return out(a, b, np.zeros(len(a), np.int64))

        def done():
            return out(block.names, block.names, block.links)

        for batch in batches:
            if not batch.num_rows:
                continue
            keys, parts = np.asarray(batch.column(0)), np.asarray(batch.column(1))
            names, weights = np.asarray(batch.column(2)), np.asarray(batch.column(3))
            data = np.frombuffer(b"".join(batch.column(4).to_pylist())).reshape(len(keys), -1)
            edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]) | (parts[1:] != parts[:-1])) + 1).tolist(), len(keys)]
            for s, e in zip(edges[:-1], edges[1:]):
                if keys[s] != tile:
                    if block is not None and block.rows:
                        if not closed:
                            yield close()
                        yield done()
                    tile, block, closed = keys[s], _Block(least_cosine), False
                if parts[s] == 0:
                    block.names.append(names[s:e])
                    block.weights.append(weights[s:e])
                    block.rows.append(data[s:e])
                elif block.rows:
                    if not closed:
                        yield close()
                        closed = True
                    for i in range(s, e, BLOCK_ROWS):
                        j = min(e, i + BLOCK_ROWS)
                        a, b = block.show(names[i:j], weights[i:j], data[i:j])
                        yield out(a, b, np.zeros(len(a), np.int64))
        if block is not None and block.rows:
            if not closed:
                yield close()
            yield done()

    found = cut_lineage(tiles.repartition("tile").sortWithinPartitions("tile", "part").mapInArrow(compare, "a long, b long, links long"))
    links = found.where("a = b").groupBy(F.col("a").alias("class")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("a", "b")).withColumnRenamed("node", "class")
    named = classes.select("class", "weight").join(links, "class", "left").join(groups, "class", "left")
    joined = rows.select("id", "class").join(named, "class", "left").withColumn("component", F.coalesce("component", "class"))
    first = joined.where("component is not null").groupBy("component").agg(F.min("id").alias("least"))
    answer = joined.join(first, "component", "left").select(
        F.col("id").alias(id_col),
        F.coalesce(F.col("links") + F.col("weight") - 1, F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("least", "id").alias("component_id"),
    )
    return answer.withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
