"""Link texts whose sets of word shingles overlap, and group the linked ones.

The join is exact: it finds every pair of different sets whose Jaccard similarity reaches
the threshold. It runs in these steps.

1. Equal sets fold into one class, so copies cost nothing further.
2. Two similar sets always share one of their rarest shingles (as many as may be missing
   from the overlap, plus one). Classes meet on those shingles. Rarity comes from a
   fixed-size counter over the whole corpus; any order is right, a good one keeps
   passages that many texts share from bringing them all together.
3. Classes that met are compared by size and by a hashed bitmap that holds the parity of
   the shingles in each bucket: the number of differing bits bounds the overlap from above.
   What passes forms clusters that contain every link.
4. Each cluster is cut into size-banded tiles. A tile compares bitmaps first and intersects
   the sorted shingle arrays of the pairs that remain. A text is compared only with texts
   not yet known to be in its group, so a large group of near copies costs one pass.
   To count the links of every text, all pairs of a tile are compared, each in one tile only.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.llm.sketch import bucket_counts
from newsloom.llm.words import find_words, mixed, shingle_sets, text_chunks, window_hashes
from newsloom.operators.components import connected_components
from newsloom.sources.storage import cut_lineage, shared_folder

#: Counters for shingle rarity and for membership of a cluster: 4 MB each.
SKETCH_BITS = 20
#: Shingles whose sets one side of a tile holds in memory (8 bytes each).
TILE_SHINGLES = 2_000_000
#: Members of one shared shingle that are kept in memory together.
GROUP_ROWS = 1 << 16


def bitmap_bits(sizes: np.ndarray) -> np.ndarray:
    """Bits of a set's bitmap: a power of two that follows its size."""
    return 1 << np.maximum(6, np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))


def bitmap_of(shingles: np.ndarray, bits: int) -> np.ndarray:
    """Parity of the number of shingles in each of ``bits`` buckets, as 64-bit words."""
    odd = (np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).astype(np.uint8)
    return np.packbits(odd, bitorder="little").view(np.uint64)


def _halved(bitmaps: np.ndarray) -> np.ndarray:
    """The same sets' bitmaps with half the bits."""
    half = bitmaps.shape[1] // 2
    return bitmaps[:, :half] ^ bitmaps[:, half:]


class Tile:
    """Sets of one tile; finds groups of sets that pass a comparison."""

    def __init__(self, sizes: np.ndarray, bitmaps: list[bytes], percent: int, sets: list[np.ndarray] | None = None):
        self.sizes, self.percent, self.sets = sizes, percent, sets
        self.words = np.array([len(b) // 8 for b in bitmaps])
        self.rows, self.bits, self.place = {}, {}, np.zeros(len(sizes), np.int64)
        self.reach = 1 << math.ceil(math.log2(100 / percent))  # between the widths of bitmaps of similar sets
        for w in np.unique(self.words):
            rows = np.flatnonzero(self.words == w)
            self.rows[w] = rows
            self.place[rows] = np.arange(len(rows))
            self.bits[w, w] = np.frombuffer(b"".join(bitmaps[i] for i in rows), np.uint64).reshape(len(rows), w)

    def folded(self, w: int, to: int) -> np.ndarray:
        """The bitmaps of ``w`` words, folded to ``to`` words."""
        if (w, to) not in self.bits:
            self.bits[w, to] = _halved(self.folded(w, 2 * to))
        return self.bits[w, to]

    def near(self, i: int, open_rows: np.ndarray) -> np.ndarray:
        """Rows still open whose overlap with row ``i`` may (or, given sets, does) suffice."""
        size, w, found = int(self.sizes[i]), int(self.words[i]), []
        for other, rows in self.rows.items():
            if max(w, other) > self.reach * min(w, other):
                continue
            sizes = self.sizes[rows]
            fit = np.flatnonzero(
                open_rows[rows] & (100 * sizes >= self.percent * size) & (100 * size >= self.percent * sizes)
            )
            if not len(fit):
                continue
            width = min(w, other)
            differ = self.folded(other, width)[fit] ^ self.folded(w, width)[self.place[i]]
            total = sizes[fit] + size
            most = (total - np.bitwise_count(differ).sum(1, dtype=np.int64)) // 2
            found.append(rows[fit[(100 + self.percent) * most >= self.percent * total]])
        near = np.concatenate(found) if found else np.zeros(0, np.int64)
        if self.sets is None or not len(near):
            return near
        own = self.sets[i]
        joined = np.concatenate([self.sets[j] for j in near])
        at = np.minimum(np.searchsorted(own, joined), len(own) - 1)
        ends = np.cumsum([len(self.sets[j]) for j in near])
        common = np.diff(np.concatenate([[0], np.cumsum(own[at] == joined)])[np.concatenate([[0], ends])])
        return near[(100 + self.percent) * common >= self.percent * (self.sizes[near] + size)]

    def groups(self) -> np.ndarray:
        """For each row the first row of its group."""
        lead = np.arange(len(self.sizes))
        open_rows = np.ones(len(self.sizes), bool)
        for start in range(len(self.sizes)):
            if not open_rows[start]:
                continue
            open_rows[start] = False
            front = [start]
            while front and open_rows.any():
                for j in self.near(front.pop(), open_rows).tolist():
                    if open_rows[j]:
                        open_rows[j] = False
                        lead[j] = start
                        front.append(j)
        return lead

    def links(self, copies: np.ndarray, later: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
        """Linked texts of each row, and just enough pairs of linked rows to join each group.

        Row ``i`` stands for ``copies[i]`` equal texts. If some rows are ``later`` ones, only
        those are compared with the others; else every row is compared with all that follow.
        """
        counts, group, pairs = np.zeros(len(self.sizes), np.int64), np.arange(len(self.sizes)), []
        open_rows = later.copy() if later.any() else np.ones(len(later), bool)
        for i in np.flatnonzero(~later).tolist():
            open_rows[i] = False
            near = self.near(i, open_rows)
            counts[i] += copies[near].sum()
            counts[near] += copies[i]
            for other, place in zip(*np.unique(group[near], return_index=True)):
                if other != group[i]:
                    group[group == other] = group[i]
                    pairs.append((i, int(near[place])))
        return counts, pairs


def _links(names: np.ndarray, lead: np.ndarray) -> pa.RecordBatch:
    """One link from each grouped row to the first of its group."""
    grouped = np.flatnonzero(lead != np.arange(len(lead)))
    return pa.RecordBatch.from_arrays([pa.array(names[grouped]), pa.array(names[lead[grouped]])], ["a", "b"])


def _groups_of(batches):
    """Yield (rows, complete) for each run of rows with equal values in the first column.

    The rows come sorted by that column. A run longer than ``GROUP_ROWS`` comes in parts,
    each with ``complete`` false.
    """
    held, key, parts = [], None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        names = np.asarray(batch.column(0))
        edges = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges[:-1], edges[1:]):
            now = names[a]
            if now != key and held:
                yield pa.Table.from_batches(held), parts == 0
                held = []
            if now != key:
                parts = 0
            key = now
            held.append(batch.slice(a, b - a))
            if sum(h.num_rows for h in held) > GROUP_ROWS:
                yield pa.Table.from_batches(held), False
                held, parts = [], parts + 1
    if held:
        yield pa.Table.from_batches(held), parts == 0


def shingle_signatures(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """Per row: id, set size, class (hash of the set), its rarest shingles and its bitmap."""

    def windows(batch):
        for _, _, data, offsets in text_chunks(batch.column(0)):
            yield window_hashes(find_words(data, offsets, lower=True).hashes(), words)

    counts = docs.sparkSession.sparkContext.broadcast(bucket_counts(docs.select(text_col), windows, SKETCH_BITS))
    shift = np.uint64(64 - SKETCH_BITS)

    def sign(batches):
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(1)):
                sets, ends = shingle_sets(find_words(data, offsets, lower=True), words)
                sizes = np.diff(ends)
                rarity = counts.value[(sets >> shift).astype(np.int64)]
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(sets ^ np.uint64(words)), dtype=np.uint64)])
                classes = mixed((sums[ends[1:]] - sums[ends[:-1]]) ^ sizes.astype(np.uint64)).view(np.int64)
                picked, bitmaps = [], []
                for a, b, bits in zip(ends[:-1].tolist(), ends[1:].tolist(), bitmap_bits(sizes).tolist()):
                    own, size = sets[a:b], b - a
                    n = size + (-percent * size) // 100 + 1 if size else 0
                    picked.append(own[np.lexsort((own, rarity[a:b]))[:n]] if n < size else own)
                    bitmaps.append(bitmap_of(own, bits).tobytes())
                rare = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum([len(p) for p in picked])]).astype(np.int32)),
                    pa.array(np.concatenate(picked).view(np.int64)),
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(sizes), pa.array(classes), rare, pa.array(bitmaps, pa.binary())],
                    ["id", "size", "class", "rare", "bitmap"],
                )

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        sign, f"id {id_type}, size long, class long, rare array<long>, bitmap binary"
    )


def candidate_clusters(classes: DataFrame, percent: int) -> DataFrame:
    """Clusters ``(node, component)`` of classes that hold every pair similar enough to link."""

    def shared(batches):
        """Name each shingle's members by who they are, so that equal meetings fold into one."""
        shingles, members, cut = np.zeros(0, np.int64), np.zeros(0, np.int64), None

        def meetings(shingles, members):
            starts = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
            counts = np.diff(np.append(starts, len(shingles)))
            first = shingles[starts]
            names = mixed(np.add.reduceat(mixed(members.view(np.uint64)), starts)).view(np.int64)
            in_parts = first == cut if cut is not None else np.zeros(len(first), bool)
            names, met = np.where(in_parts, first, names), (counts > 1) | in_parts
            return pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(names, counts)[np.repeat(met, counts)]), pa.array(members[np.repeat(met, counts)])], ["meeting", "class"]
            )

        for batch in batches:
            shingles = np.concatenate([shingles, np.asarray(batch.column(0))])
            members = np.concatenate([members, np.asarray(batch.column(1))])
            if not len(shingles):
                continue
            last = np.searchsorted(shingles, shingles[-1])
            if last:
                yield meetings(shingles[:last], members[:last])
                shingles, members = shingles[last:], members[last:]
            if len(shingles) > GROUP_ROWS:
                cut = shingles[0]
                yield meetings(shingles, members)
                shingles, members = shingles[:0], members[:0]
        if len(shingles):
            yield meetings(shingles, members)

    def compared(batches):
        for rows, complete in _groups_of(batches):
            names, sizes = np.asarray(rows["class"].combine_chunks()), np.asarray(rows["size"].combine_chunks())
            if complete:
                yield _links(names, Tile(sizes, rows["bitmap"].to_pylist(), percent).groups())
            else:  # too many to hold: join them all to the meeting's own node, and leave the rest to the exact step
                yield pa.RecordBatch.from_arrays([pa.array(names), rows["meeting"].combine_chunks()], ["a", "b"])

    met = (
        classes.select(F.explode("rare").alias("shingle"), "class")
        .repartition("shingle")
        .sortWithinPartitions("shingle")
        .mapInArrow(shared, "meeting long, class long")
        .distinct()
    )
    tiles = met.join(classes.select("class", "size", "bitmap"), "class").select("meeting", "class", "size", "bitmap")
    links = tiles.repartition("meeting").sortWithinPartitions("meeting", "size").mapInArrow(compared, "a long, b long")
    return connected_components(links)


def exact_links(
    docs: DataFrame, signatures: DataFrame, clusters: DataFrame, text_col: str, words: int, percent: int, count_links: bool = False
) -> DataFrame:
    """Links ``(a, b)`` that join exactly the classes of each group of similar sets.

    With ``count_links`` there are also rows with ``a = b``, one per class and tile, whose
    ``linked`` is the number of texts of other classes that link with it there.
    """
    members = clusters.select(F.col("node").alias("class"), F.col("component").alias("cluster"))
    members = members.union(clusters.select("component", "component").distinct())
    members = cut_lineage(members.join(signatures.groupBy("class", "size").agg(F.count("*").alias("copies")), "class"))

    sizes = members.groupBy("cluster", "size").agg(F.count("*").alias("n"))
    smaller = F.expr("sum(n * size) over (partition by cluster order by size rows unbounded preceding) - n * size")
    place = F.expr(f"(smaller + pmod(class, n) * size) div {TILE_SHINGLES}")
    banded = members.join(sizes.withColumn("smaller", smaller), ["cluster", "size"]).select("class", "size", "copies", "cluster", place.alias("band"))
    bands = banded.groupBy("cluster", "band").agg(F.min("size").alias("low"), F.max("size").alias("high"))
    later = bands.select("cluster", F.col("band").alias("other"), F.col("low").alias("other_low"))
    pairs = bands.join(later, "cluster").where(f"other >= band and 100 * high >= {percent} * other_low")
    tile = F.xxhash64("cluster", "band", "other").alias("tile")
    sides = pairs.select("cluster", "band", tile, F.lit(False).alias("later")).union(
        pairs.where("other > band").select("cluster", "other", tile, F.lit(True))
    )
    placed = banded.join(sides, ["cluster", "band"]).select("class", "tile", "later", "copies")

    def names(batch):
        yield mixed(np.asarray(batch.column(0)).view(np.uint64))

    wanted = docs.sparkSession.sparkContext.broadcast(bucket_counts(members.select("class"), names, SKETCH_BITS) > 0)
    shift = np.uint64(64 - SKETCH_BITS)

    def sets_of(batches):
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(0)):
                sets, ends = shingle_sets(find_words(data, offsets, lower=True), words)
                sizes = np.diff(ends)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(sets ^ np.uint64(words)), dtype=np.uint64)])
                classes = mixed((sums[ends[1:]] - sums[ends[:-1]]) ^ sizes.astype(np.uint64))
                keep = np.flatnonzero((sizes > 0) & wanted.value[(mixed(classes) >> shift).astype(np.int64)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(classes.view(np.int64)[keep]), pa.array([sets[ends[i] : ends[i + 1]].tobytes() for i in keep], pa.binary())],
                    ["class", "shingles"],
                )

    def intersected(batches):
        held, key = [], None

        def done():
            names, later, copies = (np.array(c) for c in list(zip(*held))[:3])
            sets = [np.frombuffer(s, np.uint64) for *_, s in held]
            sizes = np.array([len(s) for s in sets])
            bitmaps = [bitmap_of(s, b).tobytes() for s, b in zip(sets, bitmap_bits(sizes).tolist())]
            tile = Tile(sizes, bitmaps, percent, sets)
            if count_links:
                counts, pairs = tile.links(copies, later)
                own = np.flatnonzero(counts)
                one, two = np.array(pairs, np.int64).reshape(-1, 2).T
                one, two, linked = np.append(own, one), np.append(own, two), np.append(counts[own], np.zeros(len(one), np.int64))
            else:
                two = tile.groups()
                one = np.flatnonzero(two != np.arange(len(two)))
                two, linked = two[one], np.zeros(len(one), np.int64)
            return pa.RecordBatch.from_arrays([pa.array(names[one]), pa.array(names[two]), pa.array(linked)], ["a", "b", "linked"])

        for batch in batches:
            for tile, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if tile != key and held:
                    yield done()
                    held = []
                key = tile
                held.append(row)
        if held:
            yield done()

    sets = docs.select(text_col).mapInArrow(sets_of, "class long, shingles binary").dropDuplicates(["class"])
    tiles = placed.join(sets, "class").select("tile", "class", "later", "copies", "shingles")
    return tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(intersected, "a long, b long, linked long")


def similar_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80, count_links: bool = False
) -> DataFrame:
    """Group the texts whose shingle sets are similar; one row per input row.

    A text's set holds its distinct runs of ``words`` words, with A-Z folded to lower case;
    a text with fewer words has all of them as one shingle. Two texts link when
    ``100 * common >= percent * all`` of their shingles. Returns the id, ``n_shingles`` and
    ``component_id``, the smallest id reachable by links. A null or empty text, or one of
    white space only, has no shingles and links with nothing. Rows are nodes of their own:
    a repeated id gives a row each, and a row with a null id counts as a link between
    others but never names a component. Other columns are ignored.

    With ``count_links`` a last column ``n_links`` gives the number of other rows that the
    row links with itself, its copies included. That compares all different texts of a
    group with each other, in tiles of bounded size; groups alone take far fewer comparisons.
    """
    spark = docs.sparkSession
    path = f"{shared_folder(spark)}/shingle-signatures-{uuid.uuid4().hex}"
    shingle_signatures(docs, id_col, text_col, words, percent).write.parquet(path)
    signatures = spark.read.parquet(path)
    classes = signatures.where("size > 0").select("class", "size", "rare", "bitmap").dropDuplicates(["class"])
    clusters = candidate_clusters(classes, percent)
    links = exact_links(docs, signatures, clusters, text_col, words, percent, count_links)
    if count_links:
        links = cut_lineage(links)
    groups = connected_components(links).withColumnRenamed("node", "class")
    if count_links:
        copies = signatures.where("size > 0").groupBy("class").agg(F.count("*").alias("copies"))
        linked = links.groupBy(F.col("a").alias("class")).agg(F.sum("linked").alias("linked"))
        links_of = (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links")
        counted = copies.join(linked, "class", "left").select("class", links_of).where("n_links > 0")
        groups = counted.join(groups, "class", "left")
    rows = signatures.select("id", "size", "class").join(groups, "class", "left")
    rows = rows.withColumn("component", F.coalesce("component", "class"))
    names = rows.where("size > 0").groupBy("component").agg(F.min("id").alias("component_id"))
    named = rows.join(names, "component", "left")
    return named.select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
        *([F.coalesce("n_links", F.lit(0)).alias("n_links")] if count_links else []),
    )
