"""The per-file load ledger and the reports over it.

The ledger has one row per loaded feed file and load: its stamp, stream flag, name,
stamp time, landing time, load time, size and the rows counted for it. A file recorded
in the ledger is never loaded again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.stamps import day_of, parse_stamp, period_digits, stamp_digits, stream_of
from newsloom.functions.text import base_name
from newsloom.schemas import LEDGER_COLUMNS
from newsloom.sources.inventory import feed_files
from newsloom.sources.manifest import feed_archive_urls

LATEST_DOWNLOADS = 200
LEDGER_REPORT = 300


def top_ranked(df: DataFrame, n: int, *order: Column) -> DataFrame:
    """The first n rows in a total order, with rank 1..n.

    ``limit`` after ``orderBy`` plans as a per-task top-n followed by one merge of at most
    n rows per task, so ranking the n survivors in one window is cheap.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def build_ledger(inventory: DataFrame, groups: DataFrame, how: str = "inner") -> DataFrame:
    """Join inventory rows to row-count groups on stamp (text vs number) and stream flag.

    ``how='left'`` keeps files without a group with total_rows 0 (for example empty files),
    so that they are recorded as loaded too.
    """
    on = (inventory["gkg_record_id"].try_cast("bigint") == groups["gkg_record_id_a"]) & (
        inventory["translingual"] == groups["translingual_a"]
    )
    joined = inventory.join(groups, on, how)
    total = F.col("total_rows") if how == "inner" else F.coalesce(F.col("total_rows"), F.lit(0).cast("bigint"))
    return joined.select(
        inventory["gkg_record_id"],
        inventory["translingual"],
        "file_name",
        "gkg_timestamp",
        "local_download_time",
        "etl_timestamp",
        "csv_size_mb",
        total.alias("total_rows"),
    )


def pending_files(listing_feed_files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Feed files (rows with path and file_name) that no ledger row names."""
    done = ledger.select("file_name").distinct()
    return listing_feed_files.join(done, "file_name", "left_anti")


def dedupe_ledger(ledger: DataFrame) -> DataFrame:
    """One row per (file_name, gkg_timestamp): the latest load, then the larger count.

    ``max`` over a struct that leads with the tie-break keys is an ordinary partial
    aggregate, so repeated rows of one hot file are merged before the shuffle.
    """
    rest = [c for c in LEDGER_COLUMNS if c not in ("file_name", "gkg_timestamp", "etl_timestamp", "total_rows")]
    best = F.max(F.struct("etl_timestamp", "total_rows", *rest))
    return (
        ledger.groupBy("file_name", "gkg_timestamp")
        .agg(best.alias("b"))
        .select(
            F.col("b.gkg_record_id").alias("gkg_record_id"),
            F.col("b.translingual").alias("translingual"),
            "file_name",
            "gkg_timestamp",
            F.col("b.local_download_time").alias("local_download_time"),
            F.col("b.etl_timestamp").alias("etl_timestamp"),
            F.col("b.csv_size_mb").alias("csv_size_mb"),
            F.col("b.total_rows").alias("total_rows"),
        )
    )


def merge_ledgers(old: DataFrame, new: DataFrame) -> DataFrame:
    """Union of old and new ledger rows by column name, keeping every row."""
    return old.select(*LEDGER_COLUMNS).unionByName(new.select(*LEDGER_COLUMNS))


def ledger_report(ledger: DataFrame, n: int = LEDGER_REPORT) -> DataFrame:
    """The n oldest entries of the deduplicated ledger, ranked."""
    return top_ranked(dedupe_ledger(ledger), n, F.col("gkg_timestamp").asc(), F.col("file_name").asc())


def latest_downloads(inventory: DataFrame, n: int = LATEST_DOWNLOADS) -> DataFrame:
    """The n newest landed feed files, ranked."""
    return top_ranked(inventory, n, F.col("gkg_timestamp").desc(), F.col("file_name").asc())


def last_download(inventory: DataFrame) -> DataFrame:
    """The newest landed stamp per stream and overall (``all``); no rows when none landed."""
    stamps = inventory.select(
        stream_of(F.col("file_name")).alias("stream"), F.col("gkg_timestamp")
    ).where(F.col("gkg_timestamp").isNotNull())
    return (
        stamps.rollup("stream")
        .agg(F.max("gkg_timestamp").alias("last_stamp"), F.grouping("stream").alias("g"))
        .where(F.col("last_stamp").isNotNull())
        .select(
            F.when(F.col("g") == 1, F.lit("all")).otherwise(F.col("stream")).alias("stream"),
            "last_stamp",
        )
    )


def plan_batches(pending: DataFrame, period: str) -> DataFrame:
    """Group pending feed files by stream and 15-minute, hourly or daily period.

    A batch holds the files of one stream whose names share the first 12, 10 or 8 stamp
    digits, so its file list is bounded by the slots of one period.
    """
    digits = period_digits(period)
    name = F.col("file_name")
    return pending.groupBy(
        stream_of(name).alias("stream"), F.substring(name, 1, digits).alias("batch_key")
    ).agg(F.sort_array(F.collect_set("path")).alias("files"))


def run_totals(new_urls: DataFrame, feed_files: DataFrame, ledger: DataFrame, codebook: DataFrame) -> DataFrame:
    """One row of run counts: new URLs, landed feed files, ledger rows and codebook rows."""
    parts = [("new_urls", new_urls), ("landed_files", feed_files), ("ledger_rows", ledger), ("codebook_rows", codebook)]
    counted = None
    for key, df in parts:
        one = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(key).alias("k"), "n")
        counted = one if counted is None else counted.unionByName(one)
    return counted.agg(*[F.max(F.when(F.col("k") == key, F.col("n"))).alias(key) for key, _ in parts])


# DuckDB SQL over the ledger table ``load_ledger``: the deduplicated ledger.
DEDUPED_LEDGER_SQL = """
SELECT gkg_record_id, translingual, file_name, gkg_timestamp, local_download_time,
       etl_timestamp, csv_size_mb, total_rows
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY file_name, gkg_timestamp ORDER BY etl_timestamp DESC, total_rows DESC) AS rn
  FROM load_ledger)
WHERE rn = 1
"""

# DuckDB SQL over ``landed_files`` and ``load_ledger``: feed files the ledger lacks.
PENDING_FILES_SQL = """
SELECT path, regexp_extract(path, '[^/]*$') AS file_name,
       try_strptime(substr(regexp_extract(path, '[^/]*$'), 1, 14), '%Y%m%d%H%M%S') AS gkg_timestamp,
       ends_with(path, '.translation.gkg.csv') AS translingual
FROM landed_files
WHERE ends_with(path, '.gkg.csv')
  AND regexp_extract(path, '[^/]*$') NOT IN (SELECT file_name FROM load_ledger)
"""


def late_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Feed files that landed after a load had already covered their stream and day."""
    name = F.col("file_name")
    loaded = ledger.groupBy(stream_of(name).alias("stream"), day_of(name).alias("day")).agg(F.min("etl_timestamp").alias("first_loaded"))
    landed = feed_files(listing).select(
        "file_name", stream_of(name).alias("stream"), day_of(name).alias("day"),
        F.col("modification_time").alias("landed_at"), parse_stamp(stamp_digits(name)).alias("stamp"),
    )
    since = lambda start: F.expr(f"floor((unix_micros(landed_at) - unix_micros({start})) / 1000000)")
    late = landed.join(loaded, ["stream", "day"]).where("landed_at > first_loaded")
    return late.select(
        "file_name", "stream", "day", "first_loaded", "landed_at",
        since("first_loaded").alias("seconds_after_load"), since("stamp").alias("seconds_after_stamp"),
    )


def feed_coverage(manifests: DataFrame, listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Published, landed and loaded feed files per stream and day, and what each set lacks."""
    published = feed_archive_urls(manifests).select(F.regexp_replace(base_name(F.col("gkg_url")), r"\.zip$", "").alias("file_name"))
    sets = {"published": published, "landed": feed_files(listing).select("file_name"), "loaded": ledger.select("file_name")}
    rows = None
    for place, files in enumerate(sets.values()):
        marked = files.select("file_name", F.lit(1 << place).alias("found"))
        rows = marked if rows is None else rows.union(marked)
    files = rows.groupBy("file_name").agg(F.bit_or("found").alias("found"))
    name, has = F.col("file_name"), lambda k: f"(found & {k}) > 0"
    counts = {
        "published": has(1), "landed": has(2), "loaded": has(4), "not_landed": f"{has(1)} and not {has(2)}",
        "not_loaded": f"{has(2)} and not {has(4)}", "unlisted": f"{has(2)} and not {has(1)}", "vanished": f"{has(4)} and not {has(2)}",
    }
    return files.groupBy(stream_of(name).alias("stream"), day_of(name).alias("day")).agg(*(F.count_if(F.expr(test)).alias(k) for k, test in counts.items()))
