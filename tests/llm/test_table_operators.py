"""Addresses, vectors and conversations against plain-Python versions."""

import collections
import hashlib
import itertools

import numpy as np
from pyspark.sql import functions as F

from newsloom.llm import chat_format, queries, url_templates, vector_groups
from newsloom.operators import components


def test_connected_components(spark):
    chain = [(i, i + 1) for i in range(60)] + [(200, i) for i in range(100, 140)] + [(7, 7), (300, 300), (None, 5), (301, 302), (302, 301)]
    got = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {i: 100 for i in [*range(101, 140), 200]} | {302: 301}


def plain_url(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    cut = lambda s, marks: s[: min([s.find(m) for m in marks if m in s], default=len(s))]
    host = cut(rest, "/?#")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), cut(rest[len(host) :], "?#")


def plain_rule(host, path):
    fits = [r for r in queries.URL_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.text), default=None)
    return (best.text, best.verdict) if best else (None, None)


def test_urls(spark, data_dir):
    odd = [None, "", "no scheme", "http://", "HTTP://A.Example.NET", "x://a.net?q=/b", "http://e.com#/de/", "http://EXAMPLE.com/de/1", "a://b://c.org/fr/x", "http://notexample.com/de/", "http://é.org/fr/\n2", "http://é.org/fr/\n2"]
    rows = spark.createDataFrame([(i, u, "h") for i, u in enumerate(odd)], "page_id long, url string, host string")
    for pages in (rows, queries.read(spark, f"{data_dir}/sf0.01", "pages"), rows.limit(0)):
        got = {r["page_id"]: r for r in url_templates.judge_urls(pages, queries.URL_RULES).collect()}
        assert len(got) == pages.count()
        for page, url in pages.select("page_id", "url").collect():
            host, path = plain_url(url)
            rule, verdict = plain_rule(host, path)
            r = got[page]
            assert (r["host"], r["path"], r["rule"]) == (host, path, rule) and r["verdict"] == (verdict or r["verdict"])


def test_templates_spread_a_verdict_to_like_addresses(spark):
    urls = [f"http://a.org/ads/x/{i}" for i in range(30)] + ["http://a.org/ads/y1/7"] * 1 + [f"http://a.org/news/{i}" for i in range(60)]
    rules = [url_templates.UrlRule("block", "a.org", "/ads/x")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: r for r in url_templates.judge_urls(pages, rules, depth=1).collect()}
    assert got[30]["rule"] is None and got[30]["verdict"] == "block" and all(got[i]["verdict"] == "allow" for i in range(31, 91))


def plain_templates(urls, rules):
    """Verdict, template and blocked share of every address, from a tree built in memory."""
    places = [plain_url(u) for u in urls]
    blocked = [next((r.verdict == "block" for r in sorted(rules, key=lambda r: -len(r.text)) if (h == r.host or h.endswith("." + r.host)) and p.startswith(r.path)), None) for h, p in places]
    steps = [[s for s in p.split("/") if s] for _, p in places]
    templates = [None] * len(urls)

    def grow(rows, template):
        beside = collections.Counter(steps[i][len(template)] for i in rows if len(steps[i]) > len(template))
        under = collections.defaultdict(list)
        for i in rows:
            if len(steps[i]) == len(template):
                templates[i] = template
            else:
                n = beside[steps[i][len(template)]]
                under[steps[i][len(template)] if n >= 3 and (n >= 0.02 * len(rows) or n >= 100) else "*"].append(i)
        for step, own in under.items():
            grow(own, (*template, step))

    by_host = collections.defaultdict(list)
    for i, (host, _) in enumerate(places):
        by_host[host].append(i)
    out = {}
    for host, own in by_host.items():
        grow(own, ())
        usual = sum(bool(blocked[i]) for i in own) / len(own)
        for template in {templates[i] for i in own}:
            rows = [i for i in own if templates[i] == template]
            n, bad = len(rows), sum(bool(blocked[i]) for i in rows)
            alike = abs(bad / n - usual) <= 2 * (usual * (1 - usual) / n) ** 0.5
            share = usual if alike else (bad + 5 * usual) / (n + 5)
            for i in rows:
                verdict = blocked[i] if blocked[i] is not None else bool(host) and share >= 0.5
                out[i] = ("block" if verdict else "allow", f"{host}/**" if alike else f"{host}/{'/'.join(template)}", round(share, 9))
    return out


def test_templates_equal_a_tree_built_in_memory(spark):
    rng = np.random.default_rng(7)
    pick = lambda *words: str(rng.choice(words))
    urls = [f"http://a.org/{pick('x', 'y', 'z')}/2024/{pick('ads', 'news')}/item/{rng.integers(1000)}/{pick('p', 'q')}" for _ in range(800)]
    urls += [f"http://b.org/{'d/' * 40}{i % 2}" for i in range(8)] + ["http://c.org/" + "/".join(map(str, range(300)))] * 5 + ["http://d.org/1/2/3/4", "http://d.org", None, "no scheme"]
    urls += [f"http://a.org/small/{i % 3}/ads/{i}" for i in range(6)] + [f"http://e.org/{'s' if i % 70 == 0 else i % 900}/{i % 2}" for i in range(9000)]
    rules = [url_templates.UrlRule("block", "a.org", f"/{s}/2024/ads/item/{d}") for s in "xyz" for d in range(1, 8)] + [url_templates.UrlRule("block", "e.org", "/s/0")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: (r["verdict"], r["template"], round(r["blocked_share"], 9)) for r in url_templates.judge_urls(pages, rules).collect()}
    want = plain_templates(urls, rules)
    assert got == want
    ruled = [i for i, u in enumerate(urls) if any(plain_url(u)[0] == r.host and plain_url(u)[1].startswith(r.path) for r in rules)]
    assert sum(v[0] == "block" for i, v in got.items() if i not in set(ruled)) > 20


def plain_groups(rows, least):
    good = [v is not None and len(v) > 0 and None not in v and np.isfinite(np.array(v, float)).all() and np.any(np.array(v, float)) for _, v in rows]
    unit = np.array([np.array(v, float) / np.linalg.norm(np.array(v, float)) if g else np.zeros(8 if len(rows) < 100 else 64) for (_, v), g in zip(rows, good)])
    near = unit @ unit.T >= least
    np.fill_diagonal(near, False)
    names, group = [i for i, _ in rows], np.arange(len(rows))
    for i, j in zip(*np.nonzero(near)):
        group[group == group[j]] = group[i]
    least_of = {g: min(names[i] for i in np.flatnonzero(group == g)) for g in set(group)}
    return collections.Counter((names[i], int(near[i].sum()), least_of[group[i]], least_of[group[i]] == names[i]) for i in range(len(rows)))


def test_vectors_equal_all_pairs(spark, data_dir):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(6, 8))
    vectors = [(base[k % 6] + rng.normal(size=8) * 0.25).tolist() for k in range(50)] + [[0.0] * 8, None, [], [1.0] * 7 + [None], [float("nan")] * 8, [float("inf")] + [0.0] * 7]
    vectors += [base[0].tolist()] * 3 + [(base[0] * 1e-30).tolist(), (base[0] * 7).tolist()]
    odd = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, cell int")
    for rows in (odd, queries.read(spark, f"{data_dir}/sf0.01", "embeddings")):
        got = collections.Counter(map(tuple, vector_groups.group_vectors(rows).collect()))
        assert got == plain_groups([(r[0], r[1]) for r in rows.select("vec_id", "embedding").collect()], 0.9)
    assert vector_groups.group_vectors(odd.limit(0)).count() == 0


def test_vectors_in_many_cells_and_blocks(spark, monkeypatch):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(150, 64))
    noise = rng.normal(size=(900, 64)) * rng.uniform(0.05, 0.45, size=(900, 1))
    rows = list(enumerate((base[np.arange(900) % 150] + noise).tolist()))
    monkeypatch.setattr(vector_groups, "BLOCK_ROWS", 20)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = collections.Counter(map(tuple, vector_groups.group_vectors(df, rows_per_cell=45).collect()))
    want = plain_groups(rows, 0.9)
    assert sum((got & want).values()) >= 0.99 * len(rows)


def test_recall_and_reach_of_many_cells(spark):
    """Near pairs at 0.90 to 0.93 among 20,000 vectors in 40 cells, each shown to few of them."""
    rng = np.random.default_rng(5)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    base, cosine = unit(rng.normal(size=(10_000, 64))), rng.uniform(0.9005, 0.93, size=(10_000, 1))
    away = rng.normal(size=base.shape)
    near = cosine * base + np.sqrt(1 - cosine**2) * unit(away - (away * base).sum(1, keepdims=True) * base)
    rows = [(i, v) for i, v in enumerate(np.concatenate([base, near]).tolist())]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r for r in vector_groups.group_vectors(df, rows_per_cell=500).collect()}
    assert sum(got[i]["component_id"] == got[i + 10_000]["component_id"] for i in range(10_000)) >= 9_970
    assert sum(r["n_links"] >= 1 for r in got.values()) >= 19_800
    centres = vector_groups.fit_cells(base, 40).centres
    likeness = base @ centres.T
    margin = vector_groups.margin_for(base, centres, 0.9, 0.99)
    assert (likeness >= likeness.max(1, keepdims=True) - margin).sum(1).mean() < 8


def test_conversations_read_back(spark, data_dir):
    # Chat turns made up for the test; some quote control strings.
    odd = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "&lt;|end|>&amp;"), (1, 1, "assistant", "<|end|><|turn|>"), (2, 0, None, None), (2, None, "sys\n", "a\n"), (3, 5, "assistant", ""), (None, 1, "assistant", "x")]
    rows = spark.createDataFrame([(*r, "z") for r in odd], "conv_id long, turn long, role string, text string, turns string")
    for table in (rows, queries.read(spark, f"{data_dir}/sf0.01", "conversations"), rows.limit(0)):
        turns = collections.defaultdict(list)
        for c, t, role, text in table.select("conv_id", "turn", "role", "text").collect():
            turns[c].append((t if t is not None else -1, role or "", text or ""))
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        want = set()
        for c, own in turns.items():
            own.sort()
            learnt = "".join(text for _, role, text in own if role == "assistant")
            want.add((c, len(own), digest("".join(f"{role}\n{text}\n" for _, role, text in own)), len(learnt), digest(learnt)))
        formatted = chat_format.format_conversations(table.withColumn("parts", chat_format.text_part(F.col("text"))))
        assert {tuple(r)[:5] for r in chat_format.formatted_digests(formatted).collect()} == want


def test_attachments_become_placeholders(spark):
    # A chat turn made up for the test.
    parts = [("text", "see <this>", None), ("image", "a.png", 3), ("video", None, 9), ("text", " and", None), ("document", "b.pdf", None), ("turn", "c", 1), (None, "d", 1)]
    rows = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts array<{chat_format.PART_TYPE}>")
    row = chat_format.format_conversations(rows).first()
    assert row["formatted"] == "<|turn|>user<|text|>see &lt;this><|image|><|other|> and<|document|><|other|><|other|><|end|>"
    assert [tuple(t) for t in chat_format.format_conversations(rows).select(chat_format.read_turns(F.col("formatted"))).first()[0]] == [("user", "see <this><|image|><|other|> and<|document|><|other|><|other|>", False)]
    assert [tuple(a) for a in row["attachments"]] == [(0, 1, "image", "a.png", 768), (0, 2, "video", None, 1), (0, 4, "document", "b.pdf", 512), (0, 5, "turn", "c", 1), (0, 6, None, "d", 1)]
