"""Manifests, inventory, ledger and lake jobs against brute-force Python, plus load scenarios."""

import collections
import datetime as dt
import io
import os
import time
import zipfile

import pandas as pd
import pytest

from newsloom import jobs
from newsloom.operators import ledger
from newsloom.plans import ingest
from newsloom.sources import lake as lake_source
from newsloom.sources import ledger as ledger_store
from newsloom.sources import tables
from newsloom.streaming import ingest as stream_ingest

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.1")


def master_urls(folder):
    m = pd.read_parquet(os.path.join(folder, "feed_manifests.parquet"))
    m = m[m["list_name"].isin(["masterfilelist.txt", "masterfilelist-translation.txt"])]
    urls = set()
    for value in m["value"]:
        tokens = value.split(" ")
        if len(tokens) >= 3 and tokens[2].endswith(".gkg.csv.zip"):
            urls.add(tokens[2])
    return urls


def landed_names(folder):
    landed = pd.read_parquet(os.path.join(folder, "landed_files.parquet"))
    return {p.rsplit("/", 1)[-1] for p in landed["path"]}


def test_describe_and_new_urls(spark, folder):
    urls = master_urls(folder)
    got = {r["gkg_url"]: r for r in jobs.describe_urls(spark, folder).collect()}
    assert set(got) == urls
    for url, row in got.items():
        base = url.rsplit("/", 1)[-1]
        assert row["numeric_date_time"] == int(base[:14])
        assert row["url_suffix"] == base[14:]
    landed = landed_names(folder)
    want = {u for u in urls if u.rsplit("/", 1)[-1][: -len(".zip")] not in landed}
    assert {r["gkg_url"] for r in jobs.new_urls(spark, folder).collect()} == want
    report = jobs.new_url_report(spark, folder).collect()
    assert [r["rank"] for r in report] == list(range(1, min(200, len(want)) + 1))


def test_select_date_range_bounds(spark, folder):
    urls = master_urls(folder)
    start, end = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    lo = dt.datetime(2024, 1, 2)
    hi = dt.datetime(2024, 1, 3) - dt.timedelta(minutes=15)
    want = {u for u in urls if lo <= dt.datetime.strptime(u.rsplit("/", 1)[-1][:14], "%Y%m%d%H%M%S") <= hi}
    got = {r["gkg_url"] for r in jobs.select_date_range(spark, folder, start, end).collect()}
    assert got == want


def test_filter_feed_urls_and_read_manifest(spark, folder):
    m = pd.read_parquet(os.path.join(folder, "feed_manifests.parquet"))
    want = [(n, (v.split(" ")[2] if len(v.split(" ")) >= 3 else None)) for n, v in zip(m["list_name"], m["value"]) if v.endswith(".gkg.csv.zip")]
    got = [(r["list_name"], r["gkg_url"]) for r in jobs.filter_feed_urls(spark, folder).collect()]
    assert collections.Counter(got) == collections.Counter(want)
    masters = m[m["list_name"].isin(["masterfilelist.txt", "masterfilelist-translation.txt"])]
    assert jobs.read_manifest(spark, folder).count() == sum(1 for v in masters["value"] if v.strip())


def test_inventory_and_downloads(spark, folder):
    landed = pd.read_parquet(os.path.join(folder, "landed_files.parquet"))
    feed = landed[landed["path"].str.endswith(".gkg.csv")]
    inv = {r["file_name"]: r for r in jobs.file_inventory(spark, folder).collect()}
    assert len(inv) == len(feed)
    for path, length in zip(feed["path"], feed["length"]):
        row = inv[path.rsplit("/", 1)[-1]]
        assert row["csv_size_mb"] * 1_000_000 == length
        assert row["translingual"] == path.endswith(".translation.gkg.csv")
    last = {r["stream"]: r["last_stamp"] for r in jobs.last_download(spark, folder).collect()}
    assert last["all"] == max(r["gkg_timestamp"] for r in inv.values())
    top = jobs.latest_downloads(spark, folder).collect()
    order = sorted(inv.values(), key=lambda r: (-r["gkg_timestamp"].timestamp(), r["file_name"]))[:200]
    assert [r["file_name"] for r in top] == [r["file_name"] for r in order]


def test_dedupe_ledger(spark, folder):
    led = pd.read_parquet(os.path.join(folder, "load_ledger.parquet"))
    best = {}
    for row in led.itertuples():
        key = (row.file_name, row.gkg_timestamp)
        rank = (row.etl_timestamp, row.total_rows)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, row)
    got = jobs.dedupe_ledger(spark, folder).collect()
    assert len(got) == len(best)
    for r in got:
        (etl, total), _ = best[(r["file_name"], pd.Timestamp(r["gkg_timestamp"]).tz_localize("UTC"))]
        assert r["total_rows"] == total


def test_plan_batches_periods(spark):
    # four landed files: English 00:00, 00:15 and 01:00, translated 00:00
    rows = [
        ("/landing/raw/20240101000000.gkg.csv", "20240101000000.gkg.csv"),
        ("/landing/raw/20240101001500.gkg.csv", "20240101001500.gkg.csv"),
        ("/landing/raw/20240101010000.gkg.csv", "20240101010000.gkg.csv"),
        ("/landing/raw/20240101000000.translation.gkg.csv", "20240101000000.translation.gkg.csv"),
    ]
    pending = spark.createDataFrame(rows, "path string, file_name string")
    counts = {p: ledger.plan_batches(pending, p).count() for p in ("15min", "hourly", "daily")}
    assert counts == {"15min": 4, "hourly": 3, "daily": 2}
    with pytest.raises(ValueError):
        ledger.plan_batches(pending, "weekly")


def files_in(spark, root):
    """Visible lake rows of every feed file."""
    return collections.Counter(r[0] for r in lake_source.scan_lake(spark, root).select("source_file").collect())


def ledger_in(spark, root):
    return ledger_store.read_ledger(spark, lake_source.ledger_of(root)).collect()


def fail(*_, **__):
    raise OSError("stopped")


@pytest.mark.parametrize("stop_at", [None, "write_lines", "append_rows"])
def test_ingest_loads_each_line_once(spark, data_dir, tmp_path, monkeypatch, stop_at):
    folder = os.path.join(data_dir, "sf0.1")
    run_time = dt.datetime(2025, 1, 1, 12, 0, 0, 500000, tzinfo=UTC)
    lake_root = str(tmp_path / "lake")
    load = lambda: jobs.ingest_incremental(spark, folder, run_time, lake_root=lake_root).collect()

    landed = {p.rsplit("/", 1)[-1] for p in pd.read_parquet(os.path.join(folder, "landed_files.parquet"))["path"]}
    loaded = set(pd.read_parquet(os.path.join(folder, "load_ledger.parquet"))["file_name"])
    pending = {n for n in landed if n.endswith(".gkg.csv")} - loaded
    feed = pd.read_parquet(os.path.join(folder, "feed_lines.parquet"))
    want = collections.Counter(n for n in feed["file_name"] if n in pending)

    if stop_at:  # the run dies before the load is visible
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(ingest, stop_at, fail)
            load()
        assert not files_in(spark, lake_root) and {r["file_name"] for r in ledger_in(spark, lake_root)} == loaded
    rows = load()
    assert {r["file_name"] for r in rows} == pending
    assert all(r["etl_timestamp"] == dt.datetime(2025, 1, 1, 12, 0, 0) for r in rows)
    assert load() == []
    assert files_in(spark, lake_root) == want
    current = ledger_in(spark, lake_root)
    assert len(current) == len({(r["file_name"], r["gkg_timestamp"]) for r in current}) and {r["file_name"] for r in current} == pending | loaded


def test_refresh_loads_what_it_fetched(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.01")

    def publish(url):
        name = url.rsplit("/", 1)[-1][: -len(".zip")]
        if name.startswith("20240101"):
            raise OSError("not there")
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            archive.writestr(name, "made up for the test\n" * 3)
        return io.BytesIO(buffer.getvalue())

    roots = {k: str(tmp_path / k) for k in ("landing", "lake_root")}
    wanted = {r["gkg_url"].rsplit("/", 1)[-1][:-4] for r in jobs.new_urls(spark, folder).collect()}
    fetched = {n for n in wanted if not n.startswith("20240101")}
    pending = {r["file_name"] for r in jobs.pending_files(spark, folder).collect()}
    rows = {r["file_name"]: r for r in jobs.refresh_lake(spark, folder, opener=publish, **roots).collect()}
    assert fetched and set(rows) == fetched | pending
    counts = dict(map(tuple, spark.read.parquet(roots["landing"] + "/_counts").collect()))
    assert counts["new_urls"] == len(wanted)
    assert {n for n in os.listdir(roots["landing"]) if n[0] not in "._"} == fetched
    got = files_in(spark, roots["lake_root"])
    assert all(got[n] == 3 for n in fetched)
    assert jobs.refresh_lake(spark, folder, opener=publish, **roots).collect() == []
    assert files_in(spark, roots["lake_root"]) == got


def test_stream_loads_files_with_old_times(spark, tmp_path):
    landing, names = tmp_path / "raw", ["20240301000000.gkg.csv", "20240302000000.gkg.csv", "20240303000000.gkg.csv"]
    landing.mkdir()
    for i, name in enumerate(names):
        (landing / name).write_text("made up for the test\n")
        age = time.time() - (0, 10, 1)[i] * 86400
        os.utime(landing / name, (age, age))
        rows = stream_ingest.ingest_stream(spark, f"file://{landing}", f"file://{tmp_path}/lake", f"file://{tmp_path}/checkpoint").collect()
        assert {r["source_file"] for r in rows} == set(names[: i + 1])


def test_stream_loads_many_small_files_in_one_batch(spark, tmp_path):
    landing, names = tmp_path / "raw", [f"202403{d:02d}{h:02d}0000.gkg.csv" for d in range(1, 6) for h in range(21)]
    landing.mkdir()
    for name in names:
        (landing / name).write_text("made up for the test\n")
    rows = stream_ingest.ingest_stream(spark, f"file://{landing}", f"file://{tmp_path}/lake", f"file://{tmp_path}/checkpoint").collect()
    assert {r["source_file"]: r["rows"] for r in rows} == dict.fromkeys(names, 1)
    assert [n for n in os.listdir(tmp_path / "checkpoint" / "commits") if n.isdigit()] == ["0"]


def test_stream_lake_has_one_file_for_each_small_day(spark, tmp_path):
    landing, names = tmp_path / "raw", [f"202403{d:02d}{h:02d}0000{kind}" for d in range(1, 4) for h in range(20) for kind in (".gkg.csv", ".translation.gkg.csv")]
    landing.mkdir()
    for name in names:
        (landing / name).write_text("made up for the test\n")
    usual = spark.conf.get(stream_ingest.LISTING_TASKS)
    rows = stream_ingest.ingest_stream(spark, f"file://{landing}", f"file://{tmp_path}/lake", f"file://{tmp_path}/checkpoint").collect()
    assert {r["source_file"]: r["rows"] for r in rows} == dict.fromkeys(names, 1)
    assert spark.conf.get(stream_ingest.LISTING_TASKS) == usual
    assert collections.Counter(str(p.parent) for p in (tmp_path / "lake").glob("stream=*/day=*/*.parquet")) == {
        f"{tmp_path}/lake/stream={stream}/day=2024-03-0{d}": 1 for stream in ("eng", "translingual") for d in range(1, 4)
    }


def test_ledger_report_totals_and_snapshot(spark, folder):
    loads = pd.read_parquet(os.path.join(folder, "load_ledger.parquet"))
    assert bag_of(jobs.read_ledger(spark, folder), "file_name", "total_rows") == collections.Counter(zip(loads["file_name"], loads["total_rows"]))
    oldest = sorted({(t, n) for n, t in zip(loads["file_name"], loads["gkg_timestamp"])})
    report = jobs.ledger_report(spark, folder).collect()
    assert [r["file_name"] for r in report] == [n for _, n in oldest[: len(report)]] and report
    landed = {n for n in landed_names(folder) if n.endswith(".gkg.csv")}
    snapshot = jobs.write_inventory(spark, folder)
    assert {r["file_name"] for r in snapshot.collect()} == landed and len(snapshot.inputFiles()) == 1
    totals = jobs.run_totals(spark, folder).first()
    fresh = [u for u in master_urls(folder) if u.rsplit("/", 1)[-1][:-4] not in landed_names(folder)]
    assert (totals["new_urls"], totals["landed_files"], totals["ledger_rows"]) == (len(fresh), len(landed), len(loads))


def bag_of(df, *columns):
    return collections.Counter(map(tuple, df.select(*columns).collect()))


def test_compact_append_and_merge_agree(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    merged = jobs.merge_ledgers(spark, folder)
    appended = jobs.append_ledger(spark, folder)
    compacted = jobs.compact_ledger(spark, folder)
    old = tables.load_ledger(spark, folder).count()
    assert merged.count() == appended.count() > old
    key = ["file_name", "gkg_timestamp"]
    want = sorted(tuple(r) for r in ledger.dedupe_ledger(merged).collect())
    assert sorted(tuple(r) for r in compacted.collect()) == want
    assert compacted.count() == compacted.select(*key).distinct().count()


def stream_and_day(name):
    return "translingual" if name.endswith(".translation.gkg.csv") else "eng", dt.datetime.strptime(name[:8], "%Y%m%d").date()


def test_late_files_and_coverage(spark, folder):
    landed = pd.read_parquet(os.path.join(folder, "landed_files.parquet"))
    times = {p.rsplit("/", 1)[-1]: t for p, t in zip(landed["path"], landed["modification_time"]) if p.endswith(".gkg.csv")}
    loads = pd.read_parquet(os.path.join(folder, "load_ledger.parquet"))
    first = {}
    for name, loaded in zip(loads["file_name"], loads["etl_timestamp"]):
        first[stream_and_day(name)] = min(loaded, first.get(stream_and_day(name), loaded))
    want = {}
    for name, t in times.items():
        if (loaded := first.get(stream_and_day(name))) is not None and t > loaded:
            stamp = pd.Timestamp(dt.datetime.strptime(name[:14], "%Y%m%d%H%M%S"), tz="UTC")
            want[name] = ((t - loaded) // pd.Timedelta(seconds=1), (t - stamp) // pd.Timedelta(seconds=1))
    got = {r["file_name"]: (r["seconds_after_load"], r["seconds_after_stamp"]) for r in jobs.late_files(spark, folder).collect()}
    assert got == want

    published, loaded = {u.rsplit("/", 1)[-1][: -len(".zip")] for u in master_urls(folder)}, set(loads["file_name"])
    sets = (published, set(times), loaded, published - set(times), set(times) - loaded, set(times) - published, loaded - set(times))
    want = collections.defaultdict(lambda: [0] * 7)
    for k, names in enumerate(sets):
        for name in names:
            want[stream_and_day(name)][k] += 1
    assert {(r[0], r[1]): list(r[2:]) for r in jobs.feed_coverage(spark, folder).collect()} == dict(want)
