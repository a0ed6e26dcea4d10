"""The text operators against plain-Python versions on small, odd and real rows."""

import collections
import hashlib
import itertools
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newsloom.llm import line_labels, packing, quality_model, queries, secret_scan, sharding, similar_texts, trie_bpe

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, source string, n_words string, `class` long, size int, start string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty, short, repeated and very long texts, and columns with names in use elsewhere."""
    rng = random.Random(3)
    say = lambda n: " ".join(rng.choice(["the", "Of", "and", "éa", "x1", "zu", "it's", "on,"]) + rng.choice("abcdefgh") for _ in range(n))
    base = say(200)
    words = base.split(" ")
    texts = [None, "", "   \n\t ", "one", "One", "two words", base, base.upper(), base, say(40_000), say(9), "a b\na b\na b\n\nc d e f g h i j k\n", "\n", "é" * 50, "x" * 6000]
    texts += [" ".join([*words[:i], "new", *words[i + 1 :]]) for i in (5, 60, 120)]
    texts += [" ".join(words[k:] + words[:k]) for k in (30, 100)] + [" ".join(words[:150]), " ".join(words[:172])]
    rows = [(i, t, f"s{i % 3}", "clash", 5, 1, "z") for i, t in enumerate(texts)]
    rows += [rows[6], (None, base, None, None, None, None, None), (None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def texts_of(df):
    return [(r["doc_id"], r["text"]) for r in df.select("doc_id", "text").collect()]


def shingles(text, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def grouped(rows, linked):
    """Smallest id reachable for each row, by comparing every pair."""
    up = list(range(len(rows)))

    def top(i):
        while up[i] != i:
            i = up[i]
        return i

    for i, j in itertools.combinations(range(len(rows)), 2):
        if linked(rows[i][1], rows[j][1]):
            up[top(i)] = top(j)
    least = {}
    for i, (name, _) in enumerate(rows):
        if name is not None:
            least[top(i)] = min(name, least.get(top(i), name))
    return [least.get(top(i)) for i in range(len(rows))]


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80), (2, 30)])
@pytest.mark.parametrize("table", ["odd rows", "sf0.001"])
def test_similar_texts_equals_all_pairs(spark, data_dir, odd_docs, table, size, percent):
    docs = odd_docs if table == "odd rows" else queries.read(spark, f"{data_dir}/{table}", "documents")
    rows = [(i, shingles(t, size)) for i, t in texts_of(docs)]
    alike = lambda a, b: bool(a and b) and 100 * len(a & b) >= percent * len(a | b)
    want = [(i, len(s), c) for (i, s), c in zip(rows, grouped(rows, alike))]
    got = similar_texts.similar_texts(docs, words=size, percent=percent).collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter(want)
    links = [0] * len(rows)
    for a, b in itertools.combinations(range(len(rows)), 2):
        if alike(rows[a][1], rows[b][1]):
            links[a], links[b] = links[a] + 1, links[b] + 1
    got = similar_texts.similar_texts(docs, words=size, percent=percent, count_links=True).collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter((*row, n) for row, n in zip(want, links))


def test_similar_texts_in_small_tiles(spark, data_dir, monkeypatch):
    docs = queries.read(spark, f"{data_dir}/sf0.001", "documents")
    rows = lambda counted: collections.Counter(map(tuple, similar_texts.similar_texts(docs, count_links=counted).collect()))
    want = [rows(False), rows(True)]
    monkeypatch.setattr(similar_texts, "TILE_SHINGLES", 500)
    assert [rows(False), rows(True)] == want


def test_empty_tables(spark, odd_docs):
    none = odd_docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    path = queries.byte_vocabulary()
    for out in (
        similar_texts.similar_texts(none), line_labels.label_lines_of(none, labels), secret_scan.find_secrets(none), packing.pack_texts(none, path),
        trie_bpe.round_trip_digests(none, path), sharding.deal_to_shards(none), quality_model.score_quality(none, quality_model.fit_quality_model(none, labels)),
    ):
        assert out.count() == 0


def line_counts(text):
    text, seen, repeated = text or "", set(), 0
    words = WORD.findall(text)
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = collections.Counter(runs)
    covered = {k for i, run in enumerate(runs) if often[run] > 1 for k in range(i, i + 5)}
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered), failed


def test_line_counts(spark, data_dir, odd_docs):
    for docs in (odd_docs, queries.read(spark, f"{data_dir}/sf0.001", "documents")):
        got = line_labels.judge_lines(docs, None).collect()
        assert collections.Counter(tuple(r)[:7] for r in got) == collections.Counter((i, *line_counts(t)) for i, t in texts_of(docs))
        assert all(r["kept"] != r["base_failed"] for r in got)


def test_viterbi_finds_the_best_of_all_sequences():
    rng = np.random.default_rng(5)
    for n in range(1, 8):
        scores, pairs = rng.normal(size=(n, 2)), rng.normal(size=(2, 2))
        total = lambda s: sum(scores[i, k] for i, k in enumerate(s)) + sum(pairs[a, b] for a, b in zip(s, s[1:]))
        assert tuple(line_labels.best_states(scores, pairs)) == max(itertools.product((0, 1), repeat=n), key=total)


def test_line_model_keeps_content(spark, data_dir):
    docs, labels = (queries.read(spark, f"{data_dir}/sf0.01", t) for t in ("documents", "labels"))
    seen = labels.where(~quality_model.in_held_out_fold())
    kept = line_labels.label_lines_of(docs, seen).join(labels.where(quality_model.in_held_out_fold()), "doc_id").where("not base_failed")
    right = kept.select(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.95


def test_quality_scores_hold_on_the_unseen_fold(spark, data_dir):
    scores = queries.quality_scores(spark, f"{data_dir}/sf0.01").where("held_out").join(queries.read(spark, f"{data_dir}/sf0.01", "labels"), "doc_id").collect()
    good, bad = ([r["score"] for r in scores if r["quality"] == k] for k in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.97


def test_factor_sum_equals_all_pairs():
    rng = np.random.default_rng(1)
    n = (1 << quality_model.WORD_BITS) + quality_model.N_FORM
    model = quality_model.QualityModel(0.3, rng.normal(size=n), rng.normal(size=(n, 3)), np.zeros(quality_model.N_FORM), np.ones(quality_model.N_FORM))
    words, form = np.array([4, 9, 77]), rng.normal(size=(1, quality_model.N_FORM))
    got = quality_model.machine_scores(model, words, np.array([0, 3]), form)[0][0]
    at = [*words, *range(n - quality_model.N_FORM, n)]
    x = [*[3**-0.5] * 3, *form[0]]
    want = 0.3 + sum(model.weights[i] * v for i, v in zip(at, x))
    want += sum(model.factors[at[i]] @ model.factors[at[j]] * x[i] * x[j] for i, j in itertools.combinations(range(len(at)), 2))
    assert abs(got - want) < 1e-9


def test_encoding_equals_the_library(spark, data_dir, odd_docs):
    path = queries.byte_vocabulary()
    library = Tokenizer.from_file(path)
    more = ["<|endoftext|> a<|endoftext|>", "<|endof", "text|> it's we'll  I'd\r\n 12３ x\u00a0y", "  \n", "'s's 'tis", "😀 ok", "a\U000105c0b \ua7cb1"]
    extra = spark.createDataFrame([(100 + i, t) for i, t in enumerate(more)], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").union(extra).union(queries.read(spark, f"{data_dir}/sf0.001", "documents").select("doc_id", "text"))
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    want = collections.Counter()
    for i, text in texts_of(docs):
        ids = library.encode(text or "", add_special_tokens=False).ids
        want[i, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False))] += 1
    assert collections.Counter(map(tuple, trie_bpe.round_trip_digests(docs, path).collect())) == want
    back = trie_bpe.decode_texts(trie_bpe.encode_texts(docs, path), path)
    assert collections.Counter(map(tuple, back.collect())) == collections.Counter((i, t or "") for i, t in texts_of(docs))


def test_packing(spark, data_dir, odd_docs):
    path, size = queries.byte_vocabulary(), 2048
    library = Tokenizer.from_file(path)
    for docs in (odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"]), queries.read(spark, f"{data_dir}/sf0.001", "documents")):
        rows = packing.pack_texts(docs, path, keep_tokens=True).collect()
        pieces = collections.defaultdict(list)
        for r in rows:
            pieces[r["doc_id"]].append(r)
        texts = dict(texts_of(docs))
        assert set(pieces) == set(texts)
        for name, own in pieces.items():
            own.sort(key=lambda r: r["piece"])
            ids = [*library.encode(texts[name] or "", add_special_tokens=False).ids, 0]
            assert [i for r in own for i in r["tokens"]] == ids
            assert [r["piece"] for r in own] == list(range(-(-len(ids) // size))) and all(r["length"] == size for r in own[1:])
            for r in own:
                data = np.array(ids[r["start"] : r["start"] + r["length"]], "<u4").tobytes()
                assert len(data) == 4 * r["length"] and zlib.crc32(data) == r["ids_crc32"]
        held = collections.defaultdict(list)
        for r in rows:
            held[r["sequence_id"]].append((r["offset"], r["length"]))
        for spans in held.values():
            spans.sort()
            assert [a for a, _ in spans] == [0, *itertools.accumulate(n for _, n in spans)][:-1] and sum(n for _, n in spans) <= size
        lengths = [r["length"] for r in rows]
        assert len(held) <= 1 + max(-(-sum(lengths) // size), sum(2 * n > size for n in lengths))


def test_packing_plan_is_optimal_on_small_cases():
    def fewest(items, size):
        best = [len(items)]

        def go(left, bins):
            if len(bins) >= best[0]:
                return
            if not left:
                best[0] = len(bins)
                return
            for i in range(len(bins)):
                if bins[i] >= left[0] and bins[i] not in bins[:i]:
                    go(left[1:], [*bins[:i], bins[i] - left[0], *bins[i + 1 :]])
            go(left[1:], [*bins, size - left[0]])

        go(sorted(items, reverse=True), [])
        return best[0]

    rng, over = random.Random(9), 0
    for _ in range(60):
        items = [rng.randint(1, 12) for _ in range(rng.randint(1, 10))]
        plan = packing.plan_sequences(np.bincount(items, minlength=13))
        assert sorted(n for k, s in plan for n in s * k) == sorted(items) and all(sum(s) <= 12 for _, s in plan)
        over += sum(k for k, _ in plan) - fewest(items, 12)
    assert over <= 2


def test_filling_tries_every_length_that_fits():
    left = np.zeros(1001, int)
    left[502:562], left[500] = 1, 2
    assert packing.best_filling(left, 1000) == [500, 500]


def test_every_row_finds_a_shard_however_many_there_are():
    rng = np.random.default_rng(6)
    for rows, shards in ((2_000_000, 20_000), (50_000, 20_000), (100, 3_000), (0, 5)):
        counts = np.bincount(rng.integers(0, 1 << sharding.CELL_BITS, rows), minlength=1 << sharding.CELL_BITS)
        counts[5] += rows // 2  # one very common place
        plan = np.array(sharding.plan_ring(counts, *sharding.ring_points(shards), shards), int).reshape(-1, 5)
        placed = np.bincount(plan[:, 3], plan[:, 2] - plan[:, 1], minlength=shards)
        assert placed.sum() == counts.sum() and placed.max() - placed.min() <= 1
        assert (np.bincount(plan[:, 0], plan[:, 2] - plan[:, 1], minlength=len(counts)) == counts).all()


def test_secrets_in_a_long_text_take_one_pass():
    # keys made up for the test
    rng = random.Random(2)
    key = lambda n: "".join(rng.choice("abcdefghkmnpqrstuvwxyzABCDEFGH0123456789") for _ in range(n))
    text = "\n".join(f"token={key(12)} {key(30)} {key(40)}-x" for _ in range(60_000))
    start = time.process_time()
    spans = secret_scan.spans_in(text, True, True)
    assert time.process_time() - start < 20 and len(spans) > 150_000
    part = text[:20_000]
    taken = [s for s in secret_scan.spans_in(part, True, True) if s[0] < 3]
    want = [(3, *m.span(), m[0]) for m in re.finditer(r"[A-Za-z0-9+/_-]{20,}", part) if secret_scan.looks_random(m[0]) and all(m.end() <= a or b <= m.start() for _, a, b, _ in taken)]
    assert [s for s in secret_scan.spans_in(part, True, True) if s[0] == 3] == want and want


def test_sharding(spark, data_dir, odd_docs):
    for docs, shards in ((odd_docs, 24), (queries.read(spark, f"{data_dir}/sf0.001", "documents"), 7)):
        rows = sharding.deal_to_shards(docs, shards).collect()
        want = collections.Counter((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in texts_of(docs))
        assert collections.Counter(tuple(r)[:3] for r in rows) == want
        slots = collections.defaultdict(list)
        for r in rows:
            slots[r["shard"]].append(r["slot"])
        counts = [len(slots[s]) for s in range(shards)]
        assert max(counts) - min(counts) <= 1 and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_new_rows_move_few_others(spark, data_dir):
    docs = queries.read(spark, f"{data_dir}/sf0.01", "documents")
    place = lambda df: {r["doc_id"]: r["shard"] for r in sharding.deal_to_shards(df, 8).collect()}
    before, after = place(docs.where("doc_id % 50 <> 0")), place(docs)
    assert np.mean([after[i] != s for i, s in before.items()]) < 0.3


def plain_secrets(text):
    """Pattern-found spans, worked out one pattern at a time."""
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if m.end() - m.start() >= 24]
    return sorted(found)


@pytest.fixture(scope="session")
def secret_docs(spark):
    """All credentials here are made up for the test."""
    live, common = "Zx9Qw3Er7Ty1Ui5Op2As8Df4", "Gh6Jk0Lz2Xc4Vb8Nm1Qa5Ws9"
    texts = [
        f"é key {live} end", f"token=token: 'abcdefgh' PassWord = \"q1w2e3r4\" api_key:{'ab12' * 9}", "AKIA" + "Q2" * 8 + " AKIASHORT",
        "f" * 24 + " " + "0" * 23, None, "", f"secret: {live}", *[f"sample {i} {common}" for i in range(5)],
    ]
    return spark.createDataFrame([(i, t, f"o{i}", "x") for i, t in enumerate(texts)], "doc_id long, text string, source string, value string")


def test_secrets(spark, data_dir, secret_docs, odd_docs):
    for docs in (secret_docs, odd_docs, queries.read(spark, f"{data_dir}/sf0.01", "documents")):
        got = collections.Counter((r["doc_id"], tuple((s["start"], s["kind"], s["end"]) for s in r["secrets"] if s["kind"] < 3)) for r in secret_scan.find_secrets(docs).collect())
        assert got == collections.Counter((i, tuple(plain_secrets(t))) for i, t in texts_of(docs))


def test_widely_held_strings_are_examples(secret_docs):
    spans = {r["doc_id"]: [(s["kind"], s["live"]) for s in r["secrets"]] for r in secret_scan.find_secrets(secret_docs).collect()}
    assert spans[0] == [(3, True)] and spans[6] == [(0, True)] and all(not spans[i] for i in range(7, 12))


def test_strings_in_many_texts_of_one_source_are_examples(spark):
    # strings made up for the test
    copied, unowned, live = "Gh6Jk0Lz2Xc4Vb8Nm1Qa5Ws9", "Ty3Ui7Op1As5Df9Gh2Jk6Lz0", "Zx9Qw3Er7Ty1Ui5Op2As8Df4"
    rows = [(i, f"sample {i} {copied}", "hot") for i in range(30)] + [(30 + i, f"sample {i} {unowned}", None) for i in range(30)]
    rows += [(60 + i, f"the same text {live}", "hot") for i in range(30)]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r["doc_id"] for r in found if r["secrets"]} == set(range(60, 90))


def test_masking_removes_every_secret(secret_docs):
    masked = secret_scan.mask_secrets(secret_docs)
    assert masked.columns == secret_docs.columns
    rows = {r["doc_id"]: r["text"] for r in masked.collect()}
    assert len(rows) == 12 and rows[0] == "é key [secret] end" and rows[4] is None and rows[5] == "" and not any(map(plain_secrets, rows.values()))


def test_masking_a_text_full_of_secrets(spark):
    # keys made up for the test; the text is long enough to hang on anything but one pass
    n = 60_000
    text = "".join(f"línea {i} password={i:012d}x; fin\n" for i in range(n))
    docs = spark.createDataFrame([(1, text), (1, text), (2, None), (3, "")], "doc_id long, text string")
    rows = secret_scan.mask_secrets(docs, owner_col=None).collect()
    want = "".join(f"línea {i} [secret]; fin\n" for i in range(n))
    assert sorted(rows) == sorted([(1, want), (1, want), (2, None), (3, "")])
