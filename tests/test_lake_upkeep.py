"""The mention index, undone loads and merged files of the lake against plain Python."""

import collections
import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from newsloom import jobs
from newsloom.sources import lake as lake_source
from newsloom.sources import tables
from row_values import plain

UTC = dt.timezone.utc
PLACE = {"V2EnhancedThemes": 0, "V2Persons": 0, "V2Orgs": 0, "V21AllNames": 0, "V2Locations": 1, "V1Counts": 4}
counts_of = lambda df: collections.Counter(repr(plain(r)) for r in df.collect())


def feed(folder):
    lines = pd.read_parquet(os.path.join(folder, "feed_lines.parquet"))
    return list(zip(lines["file_name"], lines["value"]))


@pytest.mark.parametrize("name", ["sf0.1", "odd"])
def test_undone_loads_bring_earlier_rows_back(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    start, end = pd.Timestamp("2024-01-02 12:00", tz="UTC"), pd.Timestamp("2024-04-03 05:00", tz="UTC")
    lines, loads = collections.Counter(n for n, _ in feed(folder)), collections.defaultdict(list)
    ledger = pd.read_parquet(os.path.join(folder, "load_ledger.parquet"))
    for file, time in zip(ledger["file_name"], ledger["etl_timestamp"]):
        loads[file].append(time)
    want = {}
    for file, times in loads.items():
        left = [t for t in times if not start <= t < end]
        if len(left) < len(times):
            last = max(left).tz_localize(None).to_pydatetime() if left else None
            want[file] = (len(times) - len(left), last, lines[file] if left else 0)
    got = {r[0]: tuple(r)[1:] for r in jobs.undo_loads(spark, folder).collect()}
    assert got == want and want


def test_undo_in_a_given_lake(spark, data_dir, tmp_path):
    folder, root = os.path.join(data_dir, "sf0.01"), str(tmp_path / "lake")
    rows = tables.feed_lines(spark, folder)
    name = sorted({n for n, _ in feed(folder)})[0]
    held = lambda: collections.Counter(r[0] for r in lake_source.scan_lake(spark, root).select("source_file").collect())
    jobs.ingest_incremental(spark, folder, dt.datetime(2025, 1, 1, tzinfo=UTC), lake_root=root).collect()
    before = held()
    day = dt.datetime.strptime(name[:8], "%Y%m%d").date()
    jobs.reload_days(spark, folder, day, day, dt.datetime(2025, 1, 2, tzinfo=UTC), root).collect()
    assert held()[name] == rows.where(F.col("file_name") == name).count()
    undo = lambda start: jobs.undo_loads(spark, folder, dt.datetime(2025, 1, start, tzinfo=UTC), dt.datetime(2025, 1, 3, tzinfo=UTC), root).collect()
    assert {r["file_name"] for r in undo(2)} >= {name} and held() == before
    assert undo(2) == []
    undone = {r["file_name"]: r for r in undo(1)}
    assert not held() and set(undone) >= set(before) and all(r["current_load"] is None for r in undone.values())
    again = jobs.ingest_incremental(spark, folder, dt.datetime(2025, 1, 4, tzinfo=UTC), lake_root=root).collect()
    assert {r["file_name"] for r in again} == set(undone) - {r["file_name"] for r in undone.values() if r["current_load"]} and held() == before
