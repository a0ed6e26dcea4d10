"""License notices in texts: fixed phrases, and notices that resemble known templates.

A text is cut into blocks, its sentences: a block ends after a full stop, exclamation mark or
question mark with white space behind it, and at an empty line. A block meets a template if
it holds at least ``CONTAINMENT`` of the template's different words, in any order.

Finding every such block is an exact set-similarity join. All words of the templates are put
in one order, the rarest in the corpus first. A block that holds ``need`` of a template's
words must hold one of the template's rarest ``size - need + 1`` words (prefix filter), must
have ``need`` template words in all (length filter), and after its first such word enough of
them must be left on both sides (positional filter). Few blocks pass; those are counted out.
The templates are a short list and go to every task, so no text is ever shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.llm.words import find_terms, text_chunks

CONTAINMENT = 0.95

#: Word sequences that mark a license by themselves, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Opening sentences of common license notices, with their labels.
TEMPLATES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "Released under the MIT License"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License"),
]

_STOP, _BLANK = np.zeros(256, bool), np.zeros(256, bool)
_STOP[[ord(c) for c in ".!?"]] = True
_BLANK[[9, 10, 11, 12, 13, 32]] = True


NOTICE_TYPE = "array<struct<label: string, phrase: boolean, first_word: bigint, last_word: bigint, share: double>>"


def word_hashes(text: str) -> np.ndarray:
    """Hashes of the words of a short text."""
    data = np.frombuffer(text.encode(), np.uint8)
    return find_terms(data, np.array([0, len(data)])).hashes()


def text_words(texts: pa.Array):
    """Words of runs of texts, and the number of the block that each word lies in."""
    for _, _, data, offsets in text_chunks(texts):
        words, after = find_terms(data, offsets), np.append(data[1:], 32)
        ends = (_STOP[data] & _BLANK[after]) | ((data == 10) & (after == 10))
        yield words, np.append(0, np.cumsum(ends))[words.starts] + words.row


class TemplateJoin:
    """Finds the templates that blocks meet; ``counts`` are the corpus counts of ``vocabulary``."""

    def __init__(self, templates: list[np.ndarray], vocabulary: np.ndarray, counts: np.ndarray, containment: float):
        self.vocabulary = vocabulary
        self.rank = np.empty(len(vocabulary), np.int64)
        self.rank[np.lexsort((vocabulary, counts))] = np.arange(len(vocabulary))
        self.member = np.zeros((len(templates), len(vocabulary)), bool)
        for own, hashes in zip(self.member, templates):
            own[self.rank[np.searchsorted(vocabulary, hashes)]] = True
        self.size = self.member.sum(1)
        self.need = np.ceil(self.size * containment - 1e-9).astype(np.int64)
        place = np.cumsum(self.member, 1) - 1
        prefix = self.member & (place < (self.size - self.need + 1)[:, None])
        self.prefix_rank, self.prefix_template = np.nonzero(prefix.T)
        self.prefix_place = place[self.prefix_template, self.prefix_rank]

    def find(self, hashes: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every block and template that match, with the share of the template found."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known, width = self.vocabulary[at] == hashes, len(self.vocabulary)
        pairs = np.unique(block[known] * width + self.rank[at[known]])
        block, rank = pairs // width, pairs % width
        blocks, start, held = np.unique(block, return_index=True, return_counts=True)
        group = np.repeat(np.arange(len(blocks)), held)
        # every template with a prefix word here, by its first such word
        low, high = np.searchsorted(self.prefix_rank, rank), np.searchsorted(self.prefix_rank, rank, "right")
        hits = high - low
        source = np.repeat(np.arange(len(rank)), hits)
        entry = np.arange(len(source)) - np.repeat(np.cumsum(hits) - hits, hits) + low[source]
        template, own = self.prefix_template[entry], group[source]
        _, first = np.unique(own * len(self.size) + template, return_index=True)
        template, own, entry, source = template[first], own[first], entry[first], source[first]
        left = np.minimum(self.size[template] - self.prefix_place[entry], held[own] - (source - start[own]))
        likely = (held[own] >= self.need[template]) & (left >= self.need[template])
        template, own = template[likely], own[likely]
        pair = np.repeat(np.arange(len(own)), held[own])
        word = np.arange(len(pair)) - np.repeat(np.cumsum(held[own]) - held[own], held[own]) + start[own][pair]
        shared = np.bincount(pair[self.member[template[pair], rank[word]]], minlength=len(own))
        met = shared >= self.need[template]
        return blocks[own[met]], template[met], shared[met] / self.size[template[met]]


def count_words(docs: DataFrame, text_col: str, vocabulary: np.ndarray) -> np.ndarray:
    """How often all texts together use each word of a small sorted vocabulary."""

    def count(batches):
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for words, _ in text_words(batch[0]):
                hashes = words.hashes()
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                total += np.bincount(at[vocabulary[at] == hashes], minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["word", "n"])

    counts = dict(docs.select(text_col).mapInArrow(count, "word int, n long").groupBy("word").agg(F.sum("n")).collect())
    return np.array([counts.get(i, 0) for i in range(len(vocabulary))])


def find_phrases(hashes: np.ndarray, row: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Places where the words of a phrase follow each other within one text."""
    last = len(hashes) - len(phrase) + 1
    if last <= 0:
        return np.zeros(0, np.int64)
    same = row[:last] == row[len(phrase) - 1 :]
    for i, word in enumerate(phrase):
        same &= hashes[i : i + last] == word
    return np.flatnonzero(same)


def scan_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: dict[str, str] = PHRASES,
    templates: list[tuple[str, str]] = TEMPLATES, containment: float = CONTAINMENT,
) -> DataFrame:
    """The license notices of every text: (id, n_words, notices).

    A notice is a phrase with the place of its words, or a block that meets a template with
    the share of the template's words that it holds. Words count from 0. A null or empty text
    has no words and no notices; repeated rows are scanned each.
    """
    template_words = [word_hashes(text) for _, text in templates]
    vocabulary = np.unique(np.concatenate(template_words))
    join = TemplateJoin(template_words, vocabulary, count_words(docs, text_col, vocabulary), containment)
    sought = [(label, word_hashes(text)) for text, label in phrases.items()]

    def scan(batches):
        for batch in batches:
            done = 0
            for words, block in text_words(batch[1]):
                hashes, rows = words.hashes(), len(words.per_row)
                first = np.cumsum(words.per_row) - words.per_row
                found = [(label, True, at, at + len(phrase) - 1, np.ones(len(at))) for label, phrase in sought if len(at := find_phrases(hashes, words.row, phrase))]
                blocks, template, share = join.find(hashes, block)
                begin, end = np.searchsorted(block, blocks), np.searchsorted(block, blocks, "right") - 1
                found += [(templates[t][0], False, begin[own], end[own], share[own]) for t in np.unique(template) for own in [template == t]]
                label = np.concatenate([np.zeros(0, object), *(np.full(len(a), text, object) for text, _, a, _, _ in found)])
                fixed = np.concatenate([np.zeros(0, bool), *(np.full(len(a), kind) for _, kind, a, _, _ in found)])
                begin, end, share = (np.concatenate([np.zeros(0, kind), *(f[j] for f in found)]) for j, kind in ((2, np.int64), (3, np.int64), (4, float)))
                row = words.row[begin]
                order = np.lexsort((end, begin))
                row, begin, end = row[order], begin[order] - first[row[order]], end[order] - first[row[order]]
                notices = pa.StructArray.from_arrays(
                    [pa.array(label[order], pa.string()), pa.array(fixed[order]), pa.array(begin), pa.array(end), pa.array(share[order])],
                    ["label", "phrase", "first_word", "last_word", "share"],
                )
                offsets = pa.array(np.append(0, np.cumsum(np.bincount(row, minlength=rows))), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch[0].slice(done, rows), pa.array(words.per_row.astype(np.int64)), pa.ListArray.from_arrays(offsets, notices)], ["id", "n_words", "notices"]
                )
                done += rows

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(scan, f"`{id_col}` {id_type}, n_words long, notices {NOTICE_TYPE}")


def license_labels(scanned: DataFrame) -> DataFrame:
    """Labels and figures of scanned texts; the score is the largest share of a notice found."""
    fixed = "filter(notices, n -> n.phrase)"
    joined = lambda notices: F.expr(f"array_join(array_sort(array_distinct({notices}.label)), ',')")
    own = [c for c in scanned.columns if c != "notices"]
    return scanned.select(
        *(F.col(f"`{c}`") for c in own),
        F.expr(f"CAST(size({fixed}) AS bigint)").alias("n_base"),
        F.expr(f"array_min({fixed}.first_word)").alias("first_word"),
        F.expr(f"array_max({fixed}.first_word)").alias("last_word"),
        joined(fixed).alias("base_labels"),
        joined("notices").alias("labels"),
        F.expr("coalesce(array_max(notices.share), 0D)").alias("score"),
    )
