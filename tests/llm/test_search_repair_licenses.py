"""Ranked search, conversation repair and license scans against brute-force versions."""

import collections
import hashlib
import itertools
import math
import random
import re

import pytest

from newsloom.llm import conversation_repair, license_scan, queries, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, k=10):
    counts = [(i, collections.Counter(terms(t))) for i, t in docs]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    n_docs, total = len(counts), sum(n for *_, n in counts)
    held = collections.Counter(t for _, c, _ in counts for t in c)
    want, wanted = set(), collections.defaultdict(set)
    for item, text in items:
        wanted[item] |= set(terms(text))
    for item, own in wanted.items():
        scores = []
        for doc, c, n in counts:
            m = 10 + (90 * n * n_docs) // total
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 8 * m)) for t in own if t in c)
            if s > 0:
                scores.append((-s, doc is None, doc))
        for rank, (s, _, doc) in enumerate(sorted(scores)[:k], 1):
            want.add((item, rank, doc, -s))
    return want


def test_search_equals_scoring_every_document(spark, data_dir, monkeypatch):
    rng = random.Random(5)
    say = lambda n: " ".join(rng.choice("abcdefghij") + rng.choice("xyzé") for _ in range(n))
    texts = [None, "", " \n", "Ax", "ax.AX-ax", *(say(rng.randint(1, 60)) for _ in range(300)), say(20_000), "ax bx", "ax bx", "\x7fax\x00bx_cx"]
    docs = spark.createDataFrame([(i, t, "z", 3) for i, t in enumerate(texts)], "doc_id long, text string, score string, rank int").repartition(3)
    items = spark.createDataFrame([(1, "ax bx, cx"), (2, None), (3, "none of these"), (4, say(40)), (4, "dz"), (None, "Jé")], "item_id long, text string")
    cases = [(docs, items), (docs.limit(0), items), (docs, items.limit(0))]
    cases.append(tuple(queries.read(spark, f"{data_dir}/sf0.01", t) for t in ("documents", "benchmark")))
    for rows in (64, 16_384):
        monkeypatch.setattr(ranked_search, "BLOCK_ROWS", rows)
        monkeypatch.setattr(ranked_search, "QUERY_BYTES", rows)
        for table, asked in cases[: 4 if rows > 64 else 3]:
            got = [tuple(r) for r in ranked_search.search_texts(table, asked).collect()]
            want = plain_search(table.select("doc_id", "text").collect(), asked.select("item_id", "text").collect())
            assert len(got) == len(want) and set(got) == want


def test_search_stops_before_the_end_of_its_lists():
    import numpy as np

    impact = np.arange(5000, 0, -1) ** 2
    lists = ranked_search.ImpactLists(np.zeros(5000, int), np.arange(5000), impact, 1, 5000)
    rows, scores = lists.best(np.array([0]), 10, 0)
    assert 10 <= len(rows) < 100 and scores.max() == 5000**2


ROLE = {"u": "user", "a": "assistant"}


def plain_repair(messages):
    """All repairs of a short conversation, tried one by one; (must_go, truncated) decide costs."""
    best = (3 * len(messages), "D" * len(messages), hashlib.sha256().hexdigest())
    legal = re.compile("(s?(ua)+)?")

    def go(i, cost, audit, out, inserted):
        nonlocal best
        if cost > best[0]:
            return
        if i == len(messages) and legal.fullmatch("".join(r[:1] for r, _ in out)):
            digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
            best = min(best, (cost, audit, digest))
        if inserted < 2:
            for role in ROLE.values():
                go(i, cost + 2, audit + "I", [*out, (role, "")], inserted + 1)
        if i < len(messages):
            role, text, must_go, truncated = messages[i]
            go(i + 1, cost + 3, audit + "D", out, 0)
            if not must_go:
                if role[:1] in ("s", "u", "a"):
                    go(i + 1, cost + truncated, audit + "K", [*out, (role, text)], 0)
                for name in ROLE.values():
                    go(i + 1, cost + 2 + truncated, audit + "R", [*out, (name, text)], 0)

    go(0, 0, "", [], 0)
    return best


def test_repair_equals_trying_every_edit(monkeypatch):
    rng = random.Random(8)
    for room in (256, 8):
        monkeypatch.setattr(conversation_repair, "ROOM", room)
        for _ in range(40):
            # messages made up for the test
            messages = [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), rng.choice("xyz"), rng.random() < 0.2, rng.random() < 0.3) for _ in range(rng.randint(0, 4))]
            repair = conversation_repair.Repair()
            for message in messages:
                repair.add(*message)
            assert repair.finish() == plain_repair(messages), messages


def test_short_and_long_numbers_agree(monkeypatch):
    rng = random.Random(9)
    messages = [(rng.choice(["user", "assistant", "system"]), str(i), rng.random() < 0.1, rng.random() < 0.2) for i in range(3000)]
    found = set()
    for room in (16, 10_000):
        monkeypatch.setattr(conversation_repair, "ROOM", room)
        repair = conversation_repair.Repair()
        for message in messages:
            repair.add(*message)
        found.add(repair.finish())
    assert len(found) == 1


def test_conversations_are_counted_and_repaired(spark):
    # chat turns made up for the test
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello. "), (1, 4, "user", "no end"), (1, 4, "user", "no end"), (1, 5, "assistant", " \n"), (2, None, None, None), (2, None, "user", "a?"), (None, 3, "assistant", "x!")]
    messages = spark.createDataFrame([(*r, "z") for r in rows], "conv_id long, turn long, role string, text string, cost string")
    ids = spark.createDataFrame([(1,), (2,), (3,), (3,), (None,)], "conv_id long")
    got = {r["conv_id"]: tuple(r)[1:-1] for r in conversation_repair.repair_conversations(messages, ids).collect()}
    assert got == {1: (2, 1, 1, 1, 1, 9, "KKDDD"), 2: (0, 1, 0, 0, 1, 5, "DKI"), 3: (0, 0, 0, 0, 0, 0, ""), None: (0, 0, 0, 0, 0, 2, "IK")}
    assert conversation_repair.repair_conversations(messages.limit(0)).count() == 0


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_notices(text):
    """Notices of a text: every block is compared with every template."""
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words, blocks, end = [], [], 0
    ends = [m.start() for m in re.finditer(r"[.!?](?=[ \t-\r]|\Z)|\n(?=\n)", text)]
    for m in WORD.finditer(text):
        words.append(m[0])
        blocks.append(sum(e < m.start() for e in ends))
    found = collections.Counter()
    for phrase, label in license_scan.PHRASES.items():
        own = phrase.split()
        found.update((label, True, i, i + len(own) - 1, 1.0) for i in range(len(words)) if words[i : i + len(own)] == own)
    for block in set(blocks):
        places = [i for i, b in enumerate(blocks) if b == block]
        for label, template in license_scan.TEMPLATES:
            own = set(WORD.findall(template.lower()))
            share = len(own & {words[i] for i in places}) / len(own)
            if share >= license_scan.CONTAINMENT:
                found[label, False, places[0], places[-1], share] += 1
    return len(words), found


def test_licenses_equal_comparing_every_block(spark, data_dir):
    rng = random.Random(1)
    texts = [None, "", "cc", "by", "CC-by cc BY", "All rights reserved. all\nrights-reserved", "é cc by", "a" * 3000 + " cc by"]
    for _, template in license_scan.TEMPLATES:
        words = template.split()
        for _ in range(4):
            own = [w for w in words if rng.random() < 0.95] + rng.sample(["some", "more", "the", "of", "license"], 2)
            texts.append(f"Before. {' '.join(own)}! After")
    texts += ["\n".join(texts[10:40]), "\n\n".join(["Released under the MIT", "License"])]
    odd = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)] + [(None, "cc by", "z")], "doc_id long, text string, label string")
    for docs in (odd, queries.read(spark, f"{data_dir}/sf0.01", "documents"), odd.limit(0)):
        got = {r["doc_id"]: (r["n_words"], collections.Counter(tuple(n) for n in r["notices"])) for r in license_scan.scan_licenses(docs).collect()}
        assert got == {i: plain_notices(t) for i, t in docs.select("doc_id", "text").collect()}


def test_license_labels(spark):
    docs = spark.createDataFrame([(1, "Licensed under CC BY-NC 4.0. All rights reserved."), (2, "x"), (3, None)], "doc_id long, text string")
    got = {tuple(r) for r in license_scan.license_labels(license_scan.scan_licenses(docs)).collect()}
    assert got == {(1, 10, 2, 2, 7, "cc-by,reserved", "cc-by,cc-by-nc,reserved", 1.0), (2, 1, 0, None, None, "", "", 0.0), (3, 0, 0, None, None, "", "", 0.0)}
