"""Reports, records and the entity network against plain Python over the same lines."""

import collections
import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from newsloom import jobs
from newsloom.operators import network, records
from plain_decoder import decode_line, to_int, to_time


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    feed = pd.read_parquet(os.path.join(folder, "feed_lines.parquet"))
    rows = [(n, v, decode_line(v)) for n, v in zip(feed["file_name"], feed["value"])]
    return folder, rows


def stream(name):
    return "translingual" if name.endswith(".translation.gkg.csv") else "eng"


def day(name):
    return dt.datetime.strptime(name[:8], "%Y%m%d").date()


def texts(items, place):
    return {i[place] for i in items or []} - {""}


def mean(values):
    known = [v for v in values if v is not None]
    return pytest.approx(sum(known) / len(known)) if known else None


def test_theme_trends(spark, case):
    folder, rows = case
    volume, carried = collections.Counter(), collections.Counter()
    for name, _, a in rows:
        if a:
            volume[stream(name), day(name)] += 1
            for theme in texts(a["V2EnhancedThemes"], 0):
                carried[theme, stream(name), day(name)] += 1
    got = {tuple(r[:3]): tuple(r[3:]) for r in jobs.theme_trends(spark, folder).collect()}
    assert set(got) == set(carried)
    for (theme, s, d), n in carried.items():
        earlier = sorted(x for t, x in volume if t == s and x < d)[-7:]
        usual = sum(carried[theme, s, x] for x in earlier) / sum(volume[s, x] for x in earlier) if earlier else None
        share = n / volume[s, d]
        assert got[theme, s, d] == pytest.approx((n, share, usual, share / usual if usual else None))


def test_country_briefing(spark, case):
    folder, rows = case
    groups = collections.defaultdict(list)
    for name, _, a in rows:
        for country in texts(a["V2Locations"], 2) if a else ():
            groups[country, day(name)].append(a)
    got = {tuple(r[:2]): tuple(r[2:]) for r in jobs.country_briefing(spark, folder).collect()}
    assert set(got) == set(groups)
    for key, found in groups.items():
        themes = collections.Counter(t for a in found for t in texts(a["V2EnhancedThemes"], 0))
        top = min(((-n, t.encode()) for t, n in themes.items()), default=(0, None))
        assert got[key] == (len(found), mean([a["V15Tone"][0] for a in found]), top[1] and top[1].decode(), -top[0])


def test_trace_quotes(spark, case):
    folder, rows = case
    groups = collections.defaultdict(list)
    for _, _, a in rows:
        for quote in texts(a["V21Quotations"], 3) if a else ():
            groups[quote].append((a["V21Date"][0], a["V2SrcCmnName"][0]))
    got = {r[0]: tuple(r[1:]) for r in jobs.trace_quotes(spark, folder).collect()}
    assert set(got) == set(groups)
    for quote, found in groups.items():
        times = [t for t, _ in found if t]
        first = min((s.encode() for t, s in found if times and t == min(times) and s), default=b"").decode() or None
        sources = {s for _, s in found} - {""}
        assert got[quote] == (len(found), len(sources), min(times, default=None), max(times, default=None), first)


def test_network_and_ranks(spark, case):
    folder, rows = case
    ties = collections.defaultdict(list)
    for name, _, a in rows:
        if a:
            who = [("person", n) for n in texts(a["V2Persons"], 0)] + [("org", n) for n in texts(a["V2Orgs"], 0)]
            who.sort(key=lambda e: (e[0], e[1].encode()))
            for i, x in enumerate(who):
                for y in who[i + 1 :]:
                    ties[x + y].append((a["V15Tone"][0], day(name)))
    got = {tuple(r[:4]): tuple(r[4:]) for r in jobs.entity_network(spark, folder).collect()}
    assert set(got) == set(ties)
    for key, found in ties.items():
        days = [d for _, d in found]
        assert got[key] == (len(found), mean([t for t, _ in found]), min(days), max(days))

    ids = {e: i for i, e in enumerate({e for k in ties for e in (k[:2], k[2:])})}
    x, y = (np.array([ids[k[i : i + 2]] for k in ties]) for i in (0, 2))
    n = np.array([len(found) for found in ties.values()], float)
    a, b, n = np.r_[x, y], np.r_[y, x], np.r_[n, n]
    weight, score = np.bincount(a, n), np.full(len(ids), 1 / len(ids))
    for _ in range(300):
        score = 0.15 / len(ids) + 0.85 * np.bincount(a, n * (score / weight)[b])
    ranked = jobs.rank_entities(spark, folder).collect()
    assert len(ranked) == len(ids) and [r["score"] for r in ranked] == sorted((r["score"] for r in ranked), reverse=True)
    degree = np.bincount(a)
    for r in ranked:
        i = ids[r["kind"], r["name"]]
        assert r["ties"] == degree[i] and r["score"] == pytest.approx(score[i], rel=1e-6)


def test_ranks_of_an_empty_network(spark):
    empty = spark.createDataFrame([], "kind_a string, name_a string, kind_b string, name_b string, articles bigint")
    assert network.rank_entities(empty).collect() == []


def test_current_records(spark, case, tmp_path):
    folder, rows = case
    groups = collections.defaultdict(list)
    for name, value, a in rows:
        if a:
            record = value.split("\t")[0]
            groups[record, value if record == "" else None].append((name.encode(), value.encode()))
    want = collections.Counter()
    for (record, _), found in groups.items():
        name, value = max(found)
        want[record, name.decode(), value.decode().split("\t")[4], len({v for _, v in found}), len(found)] += 1
    root = str(tmp_path / "lake")
    assert collections.Counter(map(tuple, jobs.current_records(spark, folder, root).collect())) == want
    written = spark.read.parquet(root).select("source_file", "V2DocId.V2DocId").collect()
    assert collections.Counter(map(tuple, written)) == collections.Counter(k[1:3] for k in want.elements())


def unreadable(value, decoded):
    """Fields of a line whose decoded value holds a NULL in place of a value."""
    holds = lambda v: v is None or isinstance(v, (tuple, list)) and any(map(holds, v))
    fields = value.split("\t")
    for i, (name, v) in enumerate(decoded.items()):
        if name == "V21Counts":
            items = [item.split("#") for item in fields[i].split(";")[:-1]]
            bad = v is not None and (any(holds(x[:-1]) for x in v) or any(len(p) > 10 and to_int(p[10]) is None for p in items))
        elif name == "V21TransInfo":
            bad = fields[i].count(";") == 1 and holds(v)
        elif name == "V2ExtrasXML":
            time = fields[i].rpartition("<PAGE_PRECISEPUBTIMESTAMP>")[2].partition("<")[0]
            bad = "<PAGE_PRECISEPUBTIMESTAMP>" in fields[i] and time != "" and to_time(time) is None
        else:
            bad = v is not None and holds(v)
        if bad:
            yield i, fields[i]


def test_validate_feed(spark, case):
    folder, rows = case
    want = collections.Counter((n, v.split("\t")[0], *f) for n, v, a in rows if a for f in unreadable(v, a))
    assert collections.Counter(map(tuple, jobs.validate_feed(spark, folder).collect())) == want


def test_strict_mode_stops_before_writing(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.1")
    with pytest.raises(ValueError, match="gkg.csv: unreadable value in field"):
        jobs.ingest_incremental(spark, folder, lake_root=str(tmp_path / "lake"), on_error="fail")
    assert not list(tmp_path.iterdir())
    good = spark.createDataFrame([("20240301000000.gkg.csv", "corrupt line made up for the test")], "file_name string, value string")
    assert records.validate_feed(good, "fail").collect() == []


def test_reload_of_all_days_starts_a_lake(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    counts = collections.Counter(pd.read_parquet(os.path.join(folder, "feed_lines.parquet"))["file_name"])
    loads = pd.read_parquet(os.path.join(folder, "load_ledger.parquet")).sort_values(["etl_timestamp", "total_rows"])
    before = dict(zip(loads["file_name"], loads["total_rows"]))
    landed = {p.rsplit("/", 1)[-1] for p in pd.read_parquet(os.path.join(folder, "landed_files.parquet"))["path"]}
    got = {r["file_name"]: (r["previous_rows"], r["lake_rows"]) for r in jobs.reload_days(spark, folder).collect()}
    assert got == {n: (before.get(n), counts[n]) for n in landed if n.endswith(".gkg.csv")}
