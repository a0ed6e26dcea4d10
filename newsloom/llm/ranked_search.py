"""Ranked word search: the best documents of a table for each of a set of query texts.

A term is a run of letters, digits and non-ASCII characters, with A-Z folded. Rare terms and
short documents weigh more (see ``term_weight`` and ``impacts``); all scores are whole numbers.

The documents are read twice: once to count how many hold each query term, once to rank them.
Every task ranks the documents it reads, one block after another, and passes on the best of
each query; the best overall are among them. Within a block each term has an impact list, its
documents from the highest impact down, and the Best Position Algorithm reads these lists
side by side. A document met anywhere is looked up in all lists at once, which also marks its
place in each. Nothing unseen can score more than the sum of the first unmarked impacts, so
the search of a block ends once that sum is strictly below the score to beat.

Queries go to the tasks in groups of bounded size; each group passes over the documents once.
A null text has no terms, and a query without terms finds nothing. Rows with one query id are
one query. Documents with equal scores rank by id, null ids last; repeated rows rank each.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsloom.llm.words import find_terms, text_chunks

#: Query text that one pass over the documents handles.
QUERY_BYTES = 4 << 20
#: Documents with a query term that are ranked together.
BLOCK_ROWS = 16_384
#: Entries that the first step reads from each impact list; every step reads twice as many.
FIRST_STEP = 32


def term_weight(documents: int, holders: int) -> int:
    """Weight of a term that ``holders`` of all documents with a term hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


def impacts(weights: np.ndarray, times: np.ndarray, lengths: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What terms add to the scores of documents that hold them ``times`` among ``lengths`` terms."""
    spread = 100 - 90 + (90 * lengths * documents) // total
    return weights * ((1_000_000_000 * times) // (1000 * times + 8 * spread))


def text_terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Terms of runs of texts: (first row, terms per row, hash of every term)."""
    for first, _, data, offsets in text_chunks(texts):
        words = find_terms(data, offsets)
        yield first, words.per_row, words.hashes().view(np.int64)


def places_in(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Place of each hash in the sorted vocabulary, or -1."""
    place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[place] == hashes, place, -1)


def count_holders(docs: DataFrame, text_col: str, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and how many documents hold each vocabulary term."""

    def count(batches):
        totals, holders = np.zeros(2, np.int64), np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for _, per_row, hashes in text_terms(batch[0]):
                totals += np.count_nonzero(per_row), len(hashes)
                place, row = places_in(vocabulary, hashes), np.repeat(np.arange(len(per_row)), per_row)
                held = np.unique((row * len(vocabulary) + place)[place >= 0])
                holders += np.bincount(held % len(vocabulary), minlength=len(vocabulary))
        found = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays(
            [pa.array([-2, -1, *found.tolist()], pa.int32()), pa.array([*totals.tolist(), *holders[found].tolist()], pa.int64())], ["place", "n"]
        )

    counts = dict(docs.select(text_col).mapInArrow(count, "place int, n long").groupBy("place").agg(F.sum("n")).collect())
    return counts.get(-2, 0), counts.get(-1, 0), np.array([counts.get(i, 0) for i in range(len(vocabulary))])


class ImpactLists:
    """Impact lists of a block of documents, with direct access by term and document."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, terms: int, docs: int):
        self.docs = docs
        keys = term * docs + doc
        order = np.argsort(keys)
        self.keys, self.impact = keys[order], impact[order]
        self.start = np.searchsorted(self.keys, np.arange(terms + 1) * docs)
        ranked = np.lexsort((-self.impact, self.keys // docs))  # by term, highest impact first
        self.ranked_doc, self.ranked_impact = self.keys[ranked] % docs, self.impact[ranked]
        self.place = np.empty(len(ranked), np.int64)
        self.place[ranked] = np.arange(len(ranked))

    def best(self, terms: np.ndarray, k: int, beat: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the k best for these terms, with their scores.

        Documents that score less than ``beat`` can be missing.
        """
        terms = terms[self.start[terms + 1] > self.start[terms]]
        start, end = self.start[terms], self.start[terms + 1]
        marked = [np.zeros(b - a + 1, bool) for a, b in zip(start, end)]  # the last one is never marked
        best = np.zeros(len(terms), np.int64)
        known, score = np.zeros(self.docs, bool), np.zeros(self.docs, np.int64)
        read, step, found = 0, FIRST_STEP, []
        while len(terms):
            rows = np.unique(np.concatenate([self.ranked_doc[a + read : min(a + read + step, b)] for a, b in zip(start, end)]))
            rows = rows[~known[rows]]
            known[rows] = True
            for i, term in enumerate(terms):
                wanted = term * self.docs + rows
                at = start[i] + np.searchsorted(self.keys[start[i] : end[i]], wanted)
                held = at < end[i]
                held[held] = self.keys[at[held]] == wanted[held]
                score[rows[held]] += self.impact[at[held]]
                marked[i][self.place[at[held]] - start[i]] = True
                best[i] += np.argmin(marked[i][best[i] :])
            found.append(rows)
            read, step = read + step, 2 * step
            scores = score[known]
            if len(scores) >= k:
                beat = max(beat, int(np.partition(scores, -k)[-k]))
            open_lists = start + best < end
            bound = int(self.ranked_impact[(start + best)[open_lists]].sum())
            if bound < beat or not bound:
                break
        rows = np.concatenate(found) if found else np.zeros(0, np.int64)
        rows = rows[(score[rows] > 0) & (score[rows] >= beat)]
        return rows, score[rows]


def _rank_group(docs: DataFrame, id_col: str, text_col: str, queries: dict, k: int) -> DataFrame:
    """The k best documents of every task for each of these queries: (query, doc, score)."""
    vocabulary = np.unique(np.concatenate([np.zeros(1, np.int64), *queries.values()]))
    documents, total, holders = count_holders(docs, text_col, vocabulary)
    weights = np.array([term_weight(documents, int(n)) for n in holders])
    wanted = [np.searchsorted(vocabulary, hashes) for hashes in queries.values()]
    id_type = docs.schema[id_col].dataType.simpleString()

    def rank(batches):
        best: list[list] = [[] for _ in wanted]
        block: list[tuple] = []

        def search():
            size = sum(len(ids) for *_, ids in block)
            ids = [i for *_, own in block for i in own]
            lists = ImpactLists(*(np.concatenate([part[j] for part in block]) for j in range(3)), len(vocabulary), size)
            for own, terms in zip(best, wanted):
                rows, scores = lists.best(terms, k, own[-1][0] if len(own) == k else 0)
                more = [(s, ids[r]) for r, s in zip(rows.tolist(), scores.tolist())]
                own[:] = heapq.nsmallest(k, own + more, key=lambda x: (-x[0], x[1] is None, x[1]))
            block.clear()

        rows = 0
        for batch in batches:
            for first, per_row, hashes in text_terms(batch[1]):
                place, row = places_in(vocabulary, hashes), np.repeat(np.arange(len(per_row)), per_row)
                found, times = np.unique((row * len(vocabulary) + place)[place >= 0], return_counts=True)
                row, term = found // len(vocabulary), found % len(vocabulary)
                impact = impacts(weights[term], times, per_row[row], documents, total)
                own, row = np.unique(row, return_inverse=True)
                block.append((term, row + rows, impact, batch[0].take(pa.array(first + own)).to_pylist()))
                rows += len(own)
                if rows >= BLOCK_ROWS:
                    search()
                    rows = 0
        if rows:
            search()
        for query, own in enumerate(best):
            if own:
                scores, docs_found = zip(*own)
                columns = [pa.array([query] * len(own), pa.int32()), pa.array(docs_found, batch[0].type), pa.array(scores, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["query", "doc", "score"])

    return docs.select(id_col, text_col).mapInArrow(rank, f"query int, doc {id_type}, score long")


def search_texts(
    docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
    query_id: str = "item_id", query_text: str = "text",
) -> DataFrame:
    """The ``k`` documents that score highest for each query text.

    Returns (query id, rank from 1, document id, score), with scores above 0 only.
    """
    spark = docs.sparkSession
    size = queries.agg(F.sum(F.octet_length(query_text))).first()[0] or 0
    groups = 1 + size // QUERY_BYTES
    results = []
    for group in range(groups):
        rows = queries.where(F.pmod(F.xxhash64(query_id), F.lit(groups)) == group).select(query_id, query_text).collect()
        terms: dict = {}
        for own, text in rows:
            found = [hashes for *_, hashes in text_terms(pa.array([text], pa.large_string()))]
            terms[own] = np.unique(np.concatenate([terms.get(own, np.zeros(0, np.int64)), *found]))
        if not terms:
            continue
        names = spark.createDataFrame(list(enumerate(terms)), f"query int, `{query_id}` {queries.schema[query_id].dataType.simpleString()}")
        best = _rank_group(docs, id_col, text_col, terms, k)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        results.append(ranked.join(F.broadcast(names), "query").select(names[query_id], "rank", F.col("doc").alias(id_col), "score"))
    if not results:
        return queries.select(query_id).limit(0).selectExpr(f"`{query_id}`", "0 AS rank", f"CAST(NULL AS {docs.schema[id_col].dataType.simpleString()}) AS `{id_col}`", "0L AS score")
    return reduce(DataFrame.unionByName, results)
