"""Choosing, fetching and unpacking feed archives.

The choice of archives is a set of joins over the published lists and the landing
inventory. Fetching and unpacking are I/O, so they run as ``mapInPandas`` tasks: each
task handles a bounded set of URLs or archives and reports one status row per item,
so one failed download never stops the others.
"""

from __future__ import annotations

import datetime as dt
import io
import uuid
import zipfile
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.stamps import utc_day, utc_time
from newsloom.functions.text import base_name
from newsloom.sources.manifest import (
    LATEST_LISTS,
    MASTER_LISTS,
    describe,
    feed_archive_urls,
    list_stream,
)

SLOT = dt.timedelta(minutes=15)


def _stamp(url: F.Column) -> F.Column:
    digits = F.substring(base_name(url), 1, 14)
    return F.try_to_timestamp(F.concat(digits, F.lit("+0000")), F.lit("yyyyMMddHHmmssZ"))


def select_date_range(
    manifests: DataFrame,
    start: dt.date,
    end: dt.date | str,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Feed archive URLs of the master lists with ``start 00:00 <= stamp <= bound``.

    The bound is 15 minutes before ``end`` 00:00, or ``now`` when ``end`` is ``'now'``.
    """
    if isinstance(end, str):
        if end != "now" or now is None:
            raise ValueError("end must be a date, or 'now' together with a clock value")
        bound = utc_time(now)
    else:
        bound = utc_time(dt.datetime(end.year, end.month, end.day) - SLOT)
    urls = feed_archive_urls(manifests).select("gkg_url").distinct()
    return (
        describe(urls)
        .where(_stamp(F.col("gkg_url")).between(utc_day(start), bound))
        .select("numeric_date_time", "url_suffix", "gkg_url")
    )


def landed_names(listing: DataFrame) -> DataFrame:
    """Base names of every landed path (of any kind)."""
    return listing.select(base_name(F.col("path")).alias("landed_name")).distinct()


def new_urls(manifests: DataFrame, listing: DataFrame) -> DataFrame:
    """Feed archive URLs of the master lists whose extracted file has not landed.

    An archive ``X.gkg.csv.zip`` has landed when some landed path has base name
    ``X.gkg.csv``; leftover archives and partial downloads do not count.
    """
    urls = feed_archive_urls(manifests).select("gkg_url").distinct()
    extracted = F.regexp_replace(base_name(F.col("gkg_url")), r"\.zip$", "")
    keyed = urls.select("gkg_url", extracted.alias("landed_name"))
    missing = keyed.join(landed_names(listing), "landed_name", "left_anti")
    return describe(missing).select("numeric_date_time", "url_suffix", "gkg_url")


def resume_from_last(
    manifests: DataFrame,
    inventory: DataFrame,
    start: dt.date,
    now: dt.datetime,
) -> DataFrame:
    """Archive URLs from each stream's newest landed stamp up to now, both inclusive.

    Each stream resumes from its own mark (its newest landed feed file, else ``start``
    00:00), so a lagging stream is never skipped. A stream whose mark is less than one
    slot old reads its latest-update list, else its master list.
    """
    spark = manifests.sparkSession
    streams = spark.createDataFrame(
        [("eng", MASTER_LISTS[0], LATEST_LISTS[0]), ("translingual", MASTER_LISTS[1], LATEST_LISTS[1])],
        "stream string, master string, latest string",
    )
    marks = inventory.groupBy(
        F.when(F.col("file_name").contains(".translation."), F.lit("translingual"))
        .otherwise(F.lit("eng"))
        .alias("stream")
    ).agg(F.max("gkg_timestamp").alias("mark"))
    clock = utc_time(now)
    plan = streams.join(marks, "stream", "left").select(
        "stream",
        F.coalesce(F.col("mark"), utc_day(start)).alias("mark"),
        "master",
        "latest",
    )
    plan = plan.select(
        "stream",
        "mark",
        F.when(
            (F.unix_micros(clock) - F.unix_micros(F.col("mark"))) < F.lit(int(SLOT.total_seconds() * 1e6)),
            F.col("latest"),
        )
        .otherwise(F.col("master"))
        .alias("list_name"),
    )
    urls = feed_archive_urls(manifests, MASTER_LISTS + LATEST_LISTS).select(
        "list_name", "gkg_url", list_stream(F.col("list_name")).alias("stream")
    )
    chosen = urls.join(F.broadcast(plan), ["stream", "list_name"]).where(
        _stamp(F.col("gkg_url")).between(F.col("mark"), clock)
    )
    return describe(chosen.select("stream", "gkg_url").distinct()).select(
        "stream", "numeric_date_time", "gkg_url"
    )


# ---- fetching and unpacking -------------------------------------------------------------

FETCH_SCHEMA = "gkg_url string, path string, status string, bytes bigint"
EXPAND_SCHEMA = "archive string, path string, status string, bytes bigint"

Opener = Callable[[str], io.BufferedIOBase]


def _storage(folder: str):
    """The file system of a folder and the folder's path on it (shared disk, HDFS, object store)."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri("file://" + folder[5:] if folder.startswith("file:/") and not folder.startswith("file://") else folder)


def _copy_whole(storage, source: io.BufferedIOBase, final: str, chunk: int = 1 << 20) -> int:
    """Copy a stream to a unique temporary name, then rename it: no reader or retry sees a part."""
    partial, size = f"{final}.{uuid.uuid4().hex}.part", 0
    try:
        with storage.open_output_stream(partial) as sink:
            while block := source.read(chunk):
                sink.write(block)
                size += len(block)
        storage.move(partial, final)
    except Exception:
        if storage.get_file_info(partial).is_file:
            storage.delete_file(partial)
        raise
    return size


def _fetch_partition(
    target: str, opener: Opener | None, chunk: int
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from urllib.request import urlopen

        fetch = opener or (lambda url: urlopen(url, timeout=60))
        storage, folder = _storage(target)
        for batch in batches:
            rows = []
            for url in batch["gkg_url"]:
                name = url.rsplit("/", 1)[-1]
                try:
                    with fetch(url) as source:
                        size = _copy_whole(storage, source, f"{folder}/{name}", chunk)
                    rows.append((url, f"{target}/{name}", "ok", size))
                except Exception as error:  # a failed URL is reported, never fatal
                    rows.append((url, None, f"failed: {type(error).__name__}", 0))
            yield pd.DataFrame(rows, columns=["gkg_url", "path", "status", "bytes"])

    return run


def fetch_archives(
    urls: DataFrame,
    target: str,
    opener: Opener | None = None,
    tasks: int | None = None,
    chunk: int = 1 << 20,
) -> DataFrame:
    """Download every ``gkg_url`` into ``target`` in 1 MiB chunks, in parallel tasks.

    ``tasks`` bounds the number of concurrent downloads. Returns one status row per URL.
    """
    n = tasks or urls.sparkSession.sparkContext.defaultParallelism
    return urls.select("gkg_url").repartition(n, "gkg_url").mapInPandas(
        _fetch_partition(target, opener, chunk), FETCH_SCHEMA
    )


def _unpack(storage, archive: str, target_storage, folder: str) -> Iterator[tuple[str, int]]:
    """Unpack every file of an archive into a folder; yields their names and sizes."""
    with storage.open_input_file(archive) as stored, zipfile.ZipFile(stored) as members:
        for member in members.infolist():
            if not member.is_dir():
                name = member.filename.rsplit("/", 1)[-1]
                with members.open(member) as content:
                    yield name, _copy_whole(target_storage, content, f"{folder}/{name}")


def _expand_partition(target: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, folder = _storage(target)
        for batch in batches:
            rows = []
            for archive in batch["path"]:
                try:
                    source, path = _storage(archive)
                    for name, size in _unpack(source, path, storage, folder):
                        rows.append((archive, f"{target}/{name}", "ok", size))
                except Exception as error:  # a broken archive is reported, never fatal
                    rows.append((archive, None, f"failed: {type(error).__name__}", 0))
            yield pd.DataFrame(rows, columns=["archive", "path", "status", "bytes"])

    return run


def expand_archives(archives: DataFrame, target: str) -> DataFrame:
    """Unpack every member of each archive (rows with ``path``) into ``target``.

    A zip cannot be split, so each archive is one unit of work; archives are spread over
    tasks by path. Returns one status row per extracted member or failed archive.
    """
    n = archives.sparkSession.sparkContext.defaultParallelism
    return archives.select("path").repartition(n, "path").mapInPandas(
        _expand_partition(target), EXPAND_SCHEMA
    )


def _land_partition(
    target: str, opener: Opener | None, chunk: int
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from urllib.request import urlopen

        fetch = opener or (lambda url: urlopen(url, timeout=60))
        storage, folder = _storage(target)
        for batch in batches:
            rows = []
            for url in batch["gkg_url"]:
                archive = f"{folder}/{uuid.uuid4().hex}.zip.part"
                try:
                    with fetch(url) as source:
                        _copy_whole(storage, source, archive, chunk)
                    for name, size in _unpack(storage, archive, storage, folder):
                        rows.append((url, f"{target}/{name}", "ok", size))
                except Exception as error:  # a failed URL is reported, never fatal
                    rows.append((url, None, f"failed: {type(error).__name__}", 0))
                finally:
                    if storage.get_file_info(archive).is_file:
                        storage.delete_file(archive)
            yield pd.DataFrame(rows, columns=["gkg_url", "path", "status", "bytes"])

    return run


def land_feed_files(
    urls: DataFrame,
    target: str,
    opener: Opener | None = None,
    tasks: int | None = None,
    chunk: int = 1 << 20,
) -> DataFrame:
    """Download the archive of every ``gkg_url`` and leave only its unpacked files in ``target``.

    The task that fetched an archive unpacks it and deletes it again, so archives never pile
    up. One that cannot be fetched or read leaves no feed file and is fetched again by the
    next plan. Returns one status row per unpacked file or failed URL.
    """
    n = tasks or urls.sparkSession.sparkContext.defaultParallelism
    return urls.select("gkg_url").repartition(n, "gkg_url").mapInPandas(
        _land_partition(target, opener, chunk), FETCH_SCHEMA
    )


# DuckDB SQL over ``feed_manifests`` and ``landed_files``: feed archives not yet landed.
NEW_URLS_SQL = """
WITH urls AS (
  SELECT DISTINCT string_split(value, ' ')[3] AS gkg_url
  FROM feed_manifests
  WHERE list_name IN ('masterfilelist.txt', 'masterfilelist-translation.txt')
    AND ends_with(string_split(value, ' ')[3], '.gkg.csv.zip'))
SELECT CAST(substr(regexp_extract(gkg_url, '[^/]*$'), 1, 14) AS BIGINT) AS numeric_date_time,
       substr(regexp_extract(gkg_url, '[^/]*$'), 15) AS url_suffix,
       gkg_url
FROM urls
WHERE regexp_replace(regexp_extract(gkg_url, '[^/]*$'), '\\.zip$', '')
      NOT IN (SELECT regexp_extract(path, '[^/]*$') FROM landed_files)
"""
