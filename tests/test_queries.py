"""Jobs over whole tables against brute-force Python over the same rows."""

import collections
import datetime as dt
import math
import os

import pandas as pd
import pytest

from row_values import plain
from newsloom import jobs
from plain_decoder import decode_line

FOLDERS = ["sf0.01", "odd"]


def bag(rows):
    return collections.Counter(repr(r) for r in rows)


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    lines = pd.read_parquet(os.path.join(folder, "feed_lines.parquet"))
    articles = []
    for name, value in zip(lines["file_name"], lines["value"]):
        a = decode_line(value)
        articles.append((name, a))
    return folder, articles


def number(a):
    return a["GkgRecordId"][2]


def names(a, key, leaf):
    return [item[leaf] for item in a[key]] if a[key] is not None else None


def test_search_names(spark, case):
    folder, articles = case
    want = [(number(a), (a["V2DocId"][0],), a["V21AllNames"]) for _, a in articles
            if a and a["V21AllNames"] and "Mara Quell" in names(a, "V21AllNames", 0)]
    got = [plain(r) for r in jobs.search_names(spark, folder).collect()]
    assert bag(got) == bag(want)


def test_search_quotes_and_locations(spark, case):
    folder, articles = case
    quote = jobs.EXAMPLE_QUOTE
    want = [(number(a), (a["V2DocId"][0],), a["V21Quotations"]) for _, a in articles
            if a and a["V21Quotations"] and quote in names(a, "V21Quotations", 3)]
    assert bag(plain(r) for r in jobs.search_quotes(spark, folder).collect()) == bag(want)
    place = jobs.EXAMPLE_PLACE
    want = [(number(a), (a["V2DocId"][0],), a["V1Locations"], a["V2Locations"]) for _, a in articles
            if a and a["V2Locations"] and place in names(a, "V2Locations", 1)]
    assert bag(plain(r) for r in jobs.search_locations(spark, folder).collect()) == bag(want)


def test_search_co_mentions(spark, case):
    folder, articles = case
    place, name = jobs.EXAMPLE_PLACE, jobs.EXAMPLE_PERSON_V2
    want = []
    for _, a in articles:
        if a and a["V2Locations"] and a["V21AllNames"]:
            if place in names(a, "V2Locations", 1) and name in names(a, "V21AllNames", 0):
                want.append((number(a), (a["V2DocId"][0],), a["V15Tone"][0], a["V15Tone"][3], names(a, "V21AllNames", 0)))
    rows = [plain(r) for r in jobs.search_co_mentions(spark, folder).collect()]
    assert bag(rows) == bag(want)
    pols = [r[3] for r in rows]
    assert all(p1 >= p2 for p1, p2 in zip(pols, pols[1:]) if p1 is not None and p2 is not None)


@pytest.mark.parametrize("which", ["v1", "v2"])
def test_search_themes_persons_orgs(spark, case, which):
    folder, articles = case
    theme = jobs.EXAMPLE_THEME
    if which == "v1":
        hit = lambda a: a["V1Themes"] is not None and theme in a["V1Themes"][0]
    else:
        hit = lambda a: a["V2EnhancedThemes"] is not None and theme in names(a, "V2EnhancedThemes", 0)
    want = [(number(a), (a["V2DocId"][0],), a["V1Themes"], a["V2EnhancedThemes"]) for _, a in articles if a and hit(a)]
    got = jobs.search_themes(spark, folder, theme, which).collect()
    assert bag(plain(r) for r in got) == bag(want)

    person = jobs.EXAMPLE_PERSON_V1 if which == "v1" else jobs.EXAMPLE_PERSON_V2
    if which == "v1":
        hit = lambda a: a["V1Persons"] is not None and person in a["V1Persons"][0]
    else:
        hit = lambda a: a["V2Persons"] is not None and person in names(a, "V2Persons", 0)
    want = [(number(a), (a["V2DocId"][0],), a["V1Persons"], a["V2Persons"]) for _, a in articles if a and hit(a)]
    got = jobs.search_persons(spark, folder, [person], which).collect()
    assert bag(plain(r) for r in got) == bag(want)

    org = jobs.EXAMPLE_ORG_V1 if which == "v1" else jobs.EXAMPLE_ORG_V2
    if which == "v1":
        hit = lambda a: a["V1Orgs"] is not None and org in a["V1Orgs"][0]
    else:
        hit = lambda a: a["V2Orgs"] is not None and org in names(a, "V2Orgs", 0)
    want = [(number(a), (a["V2DocId"][0],), a["V1Orgs"], a["V2Orgs"]) for _, a in articles if a and hit(a)]
    got = jobs.search_orgs(spark, folder, org, which).collect()
    assert bag(plain(r) for r in got) == bag(want)


def test_search_media_amounts_author_translated(spark, case):
    folder, articles = case
    url = jobs.EXAMPLE_IMAGE
    want = [(number(a), (a["V2DocId"][0],), a["V21ShareImg"], a["V21RelImg"], a["V21SocImage"], a["V21SocVideo"])
            for _, a in articles if a and a["V21ShareImg"] is not None and a["V21ShareImg"][0] == url]
    assert bag(plain(r) for r in jobs.search_media(spark, folder).collect()) == bag(want)

    obj = jobs.EXAMPLE_OBJECT
    matching = [a for _, a in articles if a and a["V21Amounts"] and obj in names(a, "V21Amounts", 1)]
    want = [(number(a), (a["V2DocId"][0],), names(a, "V21Amounts", 1), names(a, "V21Amounts", 0)) for a in matching]
    assert bag(plain(r) for r in jobs.search_amounts(spark, folder).collect()) == bag(want)
    want = [(number(a), (a["V2DocId"][0],), o, names(a, "V21Amounts", 0)) for a in matching for o in names(a, "V21Amounts", 1)]
    assert bag(plain(r) for r in jobs.search_amount_objects(spark, folder).collect()) == bag(want)

    author = jobs.EXAMPLE_AUTHOR
    want = [(number(a), (a["V2DocId"][0],), a["V2ExtrasXML"]) for _, a in articles if a and a["V2ExtrasXML"][1] == author]
    assert bag(plain(r) for r in jobs.search_author(spark, folder).collect()) == bag(want)

    want = [(number(a), (a["V2DocId"][0],), a["V21TransInfo"], a["V21TransInfo"][0], a["V21TransInfo"][1])
            for _, a in articles if a and a["V21TransInfo"][0] is not None]
    assert bag(plain(r) for r in jobs.search_translated(spark, folder).collect()) == bag(want)


def test_search_gcam_is_distinct(spark, case):
    folder, articles = case
    dim = jobs.EXAMPLE_DIMENSION
    keys = set()
    for _, a in articles:
        if a and a["V2GCAM"] and dim in names(a, "V2GCAM", 0):
            keys.add(repr((a["GkgRecordId"], (a["V2DocId"][0],), a["V2Persons"], a["V21ShareImg"], a["V15Tone"][0])))
    rows = jobs.search_gcam(spark, folder).collect()
    assert len(rows) == len(keys)
    tones = [r["Tone"] for r in rows]
    assert tones == sorted(tones, key=lambda t: (t is not None, t))


def test_gcam_max_score(spark, case):
    folder, articles = case
    best = {}
    for _, a in articles:
        for key, score in (a["V2GCAM"] or []) if a else []:
            if key not in best:
                best[key] = None
            if score is not None and (best[key] is None or score > best[key]):
                best[key] = score
    got = {r["DictionaryDimId"]: r["highest_score"] for r in jobs.gcam_max_score(spark, folder).collect()}
    assert got == best


def test_theme_daily_counts(spark, case):
    folder, articles = case
    want = collections.Counter()
    for name, a in articles:
        if not a or a["V2EnhancedThemes"] is None:
            continue
        stream = "translingual" if name.endswith(".translation.gkg.csv") else "eng"
        day = dt.date(int(name[0:4]), int(name[4:6]), int(name[6:8]))
        for theme in {t for t, _ in a["V2EnhancedThemes"] if t != ""}:
            want[(theme, stream, day)] += 1
    got = {(r["theme"], r["stream"], r["day"]): r["articles"] for r in jobs.theme_daily_counts(spark, folder).collect()}
    assert got == dict(want)


def test_rows_per_file_and_profile(spark, case):
    folder, articles = case
    groups = collections.Counter((a["GkgRecordId"][0], a["GkgRecordId"][1]) if a else (None, None) for _, a in articles)
    got = {(r["gkg_record_id_a"], r["translingual_a"]): r["total_rows"] for r in jobs.rows_per_file(spark, folder).collect()}
    assert got == dict(groups)

    profile = {r["column"]: r for r in jobs.profile_articles(spark, folder).collect()}
    tone = [a["V15Tone"][0] for _, a in articles if a and a["V15Tone"][0] is not None]
    row = profile["V15Tone.Tone"]
    assert row["rows"] == len(articles)
    assert row["count"] == len(tone)
    assert math.isclose(row["mean"], sum(tone) / len(tone), rel_tol=1e-9)
    assert row["min"] == min(tone) and row["max"] == max(tone)
    ordered = sorted(tone)
    for q, key in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
        target = math.ceil(q * len(ordered))
        ranks = [i + 1 for i, v in enumerate(ordered) if v == row[key]]
        assert any(abs(r - target) <= max(1, 0.0001 * len(ordered)) for r in ranks)


def test_project_nested_and_filter_present(spark, case):
    folder, articles = case
    want = []
    for _, a in articles:
        if a is None:
            want.append((None, None, None, None, None))
        else:
            want.append(a["GkgRecordId"] + ((a["V2DocId"][0],), names(a, "V21AllNames", 0)))
    assert bag(plain(r) for r in jobs.project_nested(spark, folder).collect()) == bag(want)
    want = [(number(a), (a["V2DocId"][0],), names(a, "V21Quotations", 3)) for _, a in articles if a and a["V21Quotations"] is not None]
    assert bag(plain(r) for r in jobs.filter_present(spark, folder).collect()) == bag(want)


def test_search_counts(spark, case):
    folder, articles = case
    place = jobs.EXAMPLE_PLACE
    want = []
    for _, a in articles:
        if a and a["V1Counts"] and place in names(a, "V1Counts", 4):
            for field, key in [(5, "V1Counts"), (6, "V21Counts")]:
                for i, item in enumerate(a[key] or []):
                    item = item if key == "V21Counts" else item + (None,)
                    want.append((number(a), (a["V2DocId"][0],), field, i + 1) + item)
    assert bag(plain(r) for r in jobs.search_counts(spark, folder).collect()) == bag(want)


def leaves(value):
    return [x for v in value for x in leaves(v)] if isinstance(value, (list, tuple)) else [value]


@pytest.mark.parametrize("field,key", [("related", "V21RelImg"), ("social_image", "V21SocImage"), ("social_video", "V21SocVideo")])
def test_search_media_lists(spark, case, field, key):
    folder, articles = case
    urls = [u for _, a in articles if a for u in leaves(a[key]) if u]
    if urls:
        want = [number(a) for _, a in articles if a and urls[0] in leaves(a[key])]
        got = jobs.search_media(spark, folder, urls[0], field).collect()
        assert bag(plain(r)[0] for r in got) == bag(want)


def test_split_records_and_decode_counts(spark, case):
    folder, articles = case
    lines = pd.read_parquet(os.path.join(folder, "feed_lines.parquet"))
    fields = [v.split("\t") if v is not None else [] for v in lines["value"]]
    want = [(n, *(f if len(f) == 27 else [None] * 27)) for n, f in zip(lines["file_name"], fields)]
    assert bag(plain(r) for r in jobs.split_records(spark, folder).collect()) == bag(want)
    want = []
    for (name, a), f in zip(articles, fields):
        for i, key in [(5, "V1Counts"), (6, "V21Counts")] if a else []:
            want += [(name, i, f[i], k + 1, *item, *([None] if i == 5 else [])) for k, item in enumerate(a[key] or [])]
    assert bag(plain(r) for r in jobs.decode_counts(spark, folder).collect()) == bag(want)


def test_named_scores_keep_every_dimension_once(spark, case):
    folder, _ = case
    plain_scores = [(r["DictionaryDimId"], r["highest_score"]) for r in jobs.gcam_max_score(spark, folder).collect()]
    named = jobs.gcam_max_score_named(spark, folder).collect()
    assert bag((r["DictionaryDimId"], r["highest_score"]) for r in named) == bag(plain_scores)
