"""Names, places, counts, sources, day summaries and slot alarms against plain Python."""

import collections
import datetime as dt
import math
import os
import re
import unicodedata

import numpy as np
import pandas as pd
import pytest

from newsloom import jobs
from newsloom.operators import names, places
from newsloom.streaming import slots
from plain_decoder import decode_line

UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    feed = pd.read_parquet(os.path.join(folder, "feed_lines.parquet"))
    return folder, [(n, decode_line(v)) for n, v in zip(feed["file_name"], feed["value"])]


def stream(name):
    return "translingual" if name.endswith(".translation.gkg.csv") else "eng"


def test_track_counts(spark, case):
    folder, rows = case
    reports = collections.defaultdict(lambda: collections.defaultdict(list))
    for _, a in rows:
        if a and a["V21Date"][0] is not None:
            for kind, count, thing, _, place, *_ in a["V1Counts"] or []:
                if count is not None and kind != "":
                    reports[kind, thing, place][a["V21Date"][0]].append((-count, a["V2SrcCmnName"][0]))
    want = set()
    for event, times in reports.items():
        tops = [(t, -min(own)[0], min(own)[1]) for t, own in sorted(times.items())]
        want |= {(*event, *new, *old) for old, new in zip(tops, tops[1:]) if new[1] != old[1]}
    got = [tuple(r) for r in jobs.track_counts(spark, folder).collect()]
    assert set(got) == want and len(got) == len(want)


def test_counts_follow_time_not_row_order(spark):
    item = "array<struct<CountType:string,Count:bigint,ObjectType:string,FullName:string>>"
    at = lambda h: (dt.datetime(2024, 1, 1, h),)
    # reports made up for the test
    rows = [(at(3), ("b",), [("KILL", 5, "", "X")]), (at(1), ("c",), [("KILL", 2, "", "X")]), (at(3), ("a",), [("KILL", 5, "", "X"), ("KILL", 4, "", "X")]), (at(2), ("d",), [("KILL", 2, "", "X"), ("", 9, "", "X")])]
    articles = spark.createDataFrame(rows, f"V21Date struct<V21Date:timestamp>, V2SrcCmnName struct<V2SrcCmnName:string>, V1Counts {item}")
    from newsloom.operators.news import track_counts

    assert [tuple(r)[3:] for r in track_counts(articles).collect()] == [(at(3)[0], 5, "a", at(2)[0], 2, "d")]


def test_follow_sources(spark, case):
    folder, rows = case
    seen = collections.defaultdict(dict)
    for _, a in rows:
        if a and a["V21Date"][0] is not None:
            for quote in {q[3] for q in a["V21Quotations"] or []} - {"", None}:
                source, t = a["V2SrcCmnName"][0], a["V21Date"][0]
                seen[quote][source] = min(seen[quote].get(source, t), t)
    delays = collections.defaultdict(list)
    for own in seen.values():
        first = min(own.values())
        leaders = [s for s, t in own.items() if t == first and s]
        for follower, t in own.items():
            if leaders and follower and t > first:
                delays[min(leaders), follower].append((t - first).total_seconds())
    got = {(r["leader"], r["follower"]): (r["quotes"], r["mean_delay"]) for r in jobs.follow_sources(spark, folder).collect()}
    assert got == {k: (len(v), pytest.approx(sum(v) / len(v))) for k, v in delays.items()}


def plain_stories(rows):
    """The best predecessor of every article, with all pairs compared."""
    newest = {}
    for name, value in rows:
        if (a := decode_line(value)) and (record := value.split("\t")[0]):
            newest[record] = max(newest.get(record, ((b"", b""), None)), ((name.encode(), value.encode()), a), key=lambda x: x[0])
    found = []
    for record, (_, a) in newest.items():
        marks = {("n", n[0]) for n in a["V21AllNames"] or []} | {("p", l[1]) for l in a["V2Locations"] or []}
        if a["V21Date"][0] is not None:
            found.append((a["V21Date"][0], record, a["V2SrcCmnName"][0], {m for m in marks if m[1]}))
    want = {}
    for t, record, source, marks in found:
        own = []
        for before, other, its_source, its_marks in found:
            shared = len(marks & its_marks) if dt.timedelta(0) < t - before <= dt.timedelta(days=3) else 0
            if shared >= 3 and 2 * shared >= len(marks | its_marks):
                own.append((-shared / len(marks | its_marks), t - before, other.encode(), other, its_source))
        if own:
            unlike, delay, _, other, its_source = min(own)
            want[record] = (source, other, its_source, -unlike, delay // dt.timedelta(seconds=1))
    return want


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_follow_stories(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    feed = pd.read_parquet(os.path.join(folder, "feed_lines.parquet"))
    got = [tuple(r) for r in jobs.follow_stories(spark, folder).collect()]
    assert {r[0]: r[1:] for r in got} == plain_stories(list(zip(feed["file_name"], feed["value"]))) and len({r[0] for r in got}) == len(got)


def test_stories_link_to_the_nearest_likeness(spark):
    # articles made up for the test, with names only
    def line(record, stamp, source, names):
        fields = [""] * 27
        fields[0], fields[1], fields[3], fields[23] = record, stamp, source, ";".join(f"{n},1" for n in names)
        return f"{stamp}.gkg.csv", "\t".join(fields)

    rng = np.random.default_rng(4)
    rows = [line("r0", "20240301000000", "s", "ABCDEF"), line("r1", "20240304000000", "t", "ABCDEG"), line("r2", "20240304001500", "u", "ABCDEF"), line("r3", "20240304003000", "v", "AB")]
    for i in range(150):
        names = rng.choice(list("ABCDEFGHIJKLMNOP"), size=rng.integers(1, 9), replace=False)
        rows.append(line(f"x{i}", f"202403{rng.integers(1, 12):02}{rng.integers(24):02}0000", f"s{i % 5}", names))
    lines = spark.createDataFrame(rows, "file_name string, value string")
    from newsloom.operators.stories import follow_stories

    want = plain_stories(rows)
    assert {r[0]: tuple(r)[1:] for r in follow_stories(lines).collect()} == want and len(want) > 20


def plain_names(found):
    """Groups of spellings, with every pair of forms compared; ``found`` counts their articles."""
    form = lambda s: re.sub(r"\s+", " ", "".join(c for c in unicodedata.normalize("NFKD", s) if unicodedata.category(c) != "Mn").lower()).strip()

    def near(a, b):
        if a == b or min(len(a), len(b)) < 8 or abs(len(a) - len(b)) > 1:
            return a == b
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return a[k:] == b[k + 1 :]

    forms = collections.defaultdict(set)
    for kind, spelling in found:
        forms[kind].add(form(spelling))
    up = {}

    def top(x):
        while up.get(x, x) != x:
            x = up[x]
        return x

    for kind, own in forms.items():
        own = sorted(own, key=len)
        for i, a in enumerate(own):
            for b in own[i + 1 :]:
                if len(b) > len(a) + 1:
                    break
                if near(a, b):
                    up[top((kind, a))] = top((kind, b))
    groups = collections.defaultdict(list)
    for (kind, spelling), n in found.items():
        groups[top((kind, form(spelling)))].append((-n, spelling.encode(), kind, spelling))
    return {(kind, s): (-n, min(own)[3], len(own)) for own in groups.values() for n, _, kind, s in own}


def test_resolve_names(spark, case):
    folder, rows = case
    found = collections.Counter()
    for _, a in rows:
        for kind, plain, placed in (("person", "V1Persons", "V2Persons"), ("org", "V1Orgs", "V2Orgs")) if a else ():
            own = set((a[plain] or [None])[0] or []) | {i[0] for i in a[placed] or []}
            found.update((kind, n) for n in own - {"", None})
    got = {(r["kind"], r["spelling"]): tuple(r)[2:] for r in jobs.resolve_names(spark, folder).collect()}
    assert got == plain_names(found)


def test_name_variants_share_a_name(spark):
    # names made up for the test; each line is one person or a group of people linked by one letter
    people = [
        ["Mára  Quellen", "mara quellen", "Mara Quelen", "Mara Quellem"],
        ["Li Wu"], ["Li Wo"], ["Jon Hartwell", "John Hartwell"], ["Tom Hartwell"],
        ["ABCDEFGH", "ABCDEFGHI", "ABCDEFGHIJ", "XBCDEFGHIJ"], ["BACDEFGH"],
    ]
    spelled = [s for group in people for s in group]
    rows = [([s],) for s in spelled] + [(["mara quellen", "mara quellen"],)]
    empty = "cast(array() as array<struct<V1Person:string>>)"
    articles = spark.createDataFrame(rows, "n array<string>").selectExpr(
        "struct(n as V1Person) V1Persons", f"{empty} V2Persons", "struct(cast(null as array<string>) as V1Org) V1Orgs", "cast(null as array<struct<V1Org:string>>) V2Orgs"
    )
    got = {r["spelling"]: (r["name"], r["spellings"]) for r in names.resolve_names(articles).collect()}
    groups = collections.defaultdict(set)
    for spelling, (name, _) in got.items():
        groups[name].add(spelling)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, people)) and got["Mara Quelen"] == ("mara quellen", 4)


def plain_nearby(articles, radius):
    """``articles`` holds each article's set of (place, latitude, longitude)."""
    every = sorted(set().union(*articles))
    lat, lon = (np.radians([float(p[i]) for p in every]) for i in (1, 2))
    h = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    near = 2 * 6371 * np.arcsin(np.minimum(1, np.sqrt(h))) <= radius
    place = {p: i for i, p in enumerate(every)}
    own, around = np.zeros(len(every), int), np.zeros(len(every), int)
    for mentioned in articles:
        rows = [place[p] for p in mentioned]
        own[rows] += 1
        around += near[rows].any(0) if rows else 0
    return {p: (own[i], near[i].sum() - 1, around[i]) for i, p in enumerate(every)}


def test_nearby_news(spark, case):
    folder, rows = case
    ok = lambda lat, lon: lat is not None and lon is not None and (lat or lon) and abs(lat) <= 90 and abs(lon) <= 180
    articles = [{(l[1], l[5], l[6]) for l in a["V2Locations"] or [] if ok(l[5], l[6])} for _, a in rows if a]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.nearby_news(spark, folder).collect()}
    assert got == plain_nearby(articles, 500)


def test_places_near_the_date_line_and_the_poles(spark):
    rng = np.random.default_rng(3)
    spots = [(float(a), float(b)) for a, b in zip(rng.uniform(-90, 90, 150), rng.uniform(-180, 180, 150))]
    spots += [(10.0, 179.9), (10.0, -179.9), (89.9, 0.5), (89.9, -179.0), (-90.0, 12.0), (-89.5, 100.0), (0.0, 180.0), (0.0, -180.0)]
    rounded = [(f"p{i}", round(a, 5), round(b, 5)) for i, (a, b) in enumerate(spots)]
    articles = [set(rounded[i : i + 3]) for i in range(len(rounded))]
    kind = "array<struct<FullName:string,LocationLatitude:double,LocationLongitude:double>>"
    df = spark.createDataFrame([(sorted(a),) for a in articles], f"V2Locations {kind}")
    for radius in (50.0, 500.0, 9000.0, 30_000.0):
        got = {tuple(r)[:3]: tuple(r)[3:] for r in places.nearby_news(df, radius).collect()}
        assert got == plain_nearby(articles, radius)


def within(tones, value, q):
    """Whether a quartile's rank is as near as promised."""
    if not tones:
        return value is None
    low, high = np.searchsorted(tones, value) + 1, np.searchsorted(tones, value, "right")
    want, room = math.ceil(q * len(tones)), max(1, 0.02 * len(tones))
    return value in tones and low - room <= want <= high + room


@pytest.mark.parametrize("name,window", [("sf0.1", 365), ("sf0.1", 3), ("odd", 365)])
def test_rolling_reach(spark, data_dir, name, window):
    folder = os.path.join(data_dir, name)
    feed = pd.read_parquet(os.path.join(folder, "feed_lines.parquet"))
    days = collections.defaultdict(list)
    for file, value in zip(feed["file_name"], feed["value"]):
        if a := decode_line(value):
            days[stream(file), dt.datetime.strptime(file[:8], "%Y%m%d").date()].append((a["V2SrcCmnName"][0], {p[0] for p in a["V2Persons"] or []} - {""}, a["V15Tone"][0]))
    got = {(r["stream"], r["day"]): r for r in jobs.rolling_reach(spark, folder, window).collect()}
    assert set(got) == set(days)
    for (s, day), r in list(got.items())[::7]:
        own = [a for (t, d), rows in days.items() if t == s and 0 <= (day - d).days < window for a in rows]
        assert r["articles"] == len(own)
        for count, values in ((r["sources"], {a[0] for a in own} - {""}), (r["persons"], set().union(*(a[1] for a in own)))):
            assert abs(count - len(values)) <= max(1, 0.05 * len(values))
        tones = sorted(a[2] for a in own if a[2] is not None)
        assert all(within(tones, r[f"tone_p{int(q * 100)}"], q) for q in (0.25, 0.5, 0.75))


def plain_alarms(files, start, delay):
    landed, clock = {}, max((t for _, t in files), default=start)
    for name, t in files:
        key = stream(name), dt.datetime.strptime(name[:14], "%Y%m%d%H%M%S").replace(tzinfo=UTC)
        landed[key] = min(t, landed.get(key, t))
    want, slot = set(), start
    while slot + delay < clock:
        want |= {(s, slot.replace(tzinfo=None), (slot + delay).replace(tzinfo=None)) for s in ("eng", "translingual") if landed.get((s, slot), clock) > slot + delay}
        slot += dt.timedelta(minutes=15)
    return want


def test_overdue_slots(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    landed = pd.read_parquet(os.path.join(folder, "landed_files.parquet"))
    files = [(p.rsplit("/", 1)[-1], t.to_pydatetime()) for p, t in zip(landed["path"], landed["modification_time"]) if p.endswith(".gkg.csv")]
    got = [tuple(r) for r in jobs.overdue_slots(spark, folder).collect()]
    want = plain_alarms(files, dt.datetime(2024, 1, 1, tzinfo=UTC), dt.timedelta(hours=1))
    assert set(got) == want and len(got) == len(want)


def test_alarms_come_once_across_restarts(spark, tmp_path):
    start, delay = dt.datetime(2024, 5, 1, tzinfo=UTC), dt.timedelta(minutes=30)
    at = lambda m, s=0: start + dt.timedelta(minutes=m, seconds=s)
    # landings made up for the test: slots 0 and 30 in time, 15 too late, 45 exactly when due
    batches = [[("20240501000000.gkg.csv", at(20)), ("x.part", at(300))], [("20240501003000.gkg.csv", at(45, 1))], [("20240501001500.gkg.csv", at(70)), ("20240501004500.gkg.csv", at(75))], [("20240501010000.translation.gkg.csv", at(75, 1))]]
    seen, files = [], []
    schema = "path string, length long, modification_time timestamp"
    for batch in batches:
        rows = spark.createDataFrame([(f"/landing/{n}", 1, t) for n, t in batch], schema)
        rows.write.mode("append").parquet(str(tmp_path / "listing"))
        listing = spark.readStream.schema(schema).parquet(str(tmp_path / "listing"))
        slots.start_slot_watch(listing, str(tmp_path / "alarms"), str(tmp_path / "state"), start, delay).awaitTermination()
        files += [f for f in batch if f[0].endswith(".gkg.csv")]
        seen = [tuple(r) for r in spark.read.schema(slots.ALARM_DDL).parquet(str(tmp_path / "alarms")).collect()]
        assert sorted(seen) == sorted(plain_alarms(files, start, delay))
    assert len(seen) == 5
