"""The rerunnable batch load and the scheduled pass around it.

``ingest_incremental`` loads every landed feed file that the lake's ledger does not record yet:

1. the list of pending files is fixed for the run, so files landing mid-run wait for the next;
2. their lines are decoded into a new load, which no reader sees yet;
3. one ledger row per pending file (empty files included, with 0 rows) is added to the
   ledger, all in one file. With it the load becomes visible, whole and at once.

A run that stops before step 3 leaves no trace for readers, and its files are still pending. So
every line is loaded once, and a second run on unchanged inputs finds nothing pending and
changes nothing. Nothing is moved or rewritten, so a pass costs what its new files cost.

``reload_days`` loads files again. It writes a new version of the ledger, in which their new
rows stand and their earlier ones no longer count. ``undo_loads`` brings those back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.functions.stamps import day_of, stream_of, utc_time
from newsloom.operators.aggregate import rows_per_file
from newsloom.operators.ledger import build_ledger, dedupe_ledger, pending_files
from newsloom.operators.records import validate_feed
from newsloom.plans.lake import start_ledger, write_lines
from newsloom.schemas import LEDGER_COLUMNS, LEDGER_SCHEMA
from newsloom.sources.inventory import feed_files, file_inventory
from newsloom.sources.lake import ledger_of, scan_lake, scan_loads
from newsloom.sources.ledger import append_rows, current_version, read_ledger, stored_ledger, stored_rows, write_ledger_version
from newsloom.sources.storage import cut_lineage, version_name


def new_ledger_rows(pending_inventory: DataFrame, articles: DataFrame, run_time: dt.datetime) -> DataFrame:
    """One ledger row per pending file; total_rows counts the articles of its stamp."""
    rows = build_ledger(pending_inventory, rows_per_file(articles, run_time), how="left")
    return rows.withColumn("etl_timestamp", F.date_trunc("second", utc_time(run_time))).select(
        *LEDGER_COLUMNS
    )


def lines_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The lines of these files only.

    The days of the files go into the scan as plain values, so files of other days are
    never opened; there is one value for each day with a pending file.
    """
    day = F.substring("file_name", 1, 8)
    days = [r[0] for r in files.select(day).distinct().collect()]
    return lines.where(day.isin(days)).join(files.select("file_name").distinct(), "file_name", "left_semi")


def append_ledger(spark: SparkSession, root: str, rows: DataFrame, seed: DataFrame | None = None) -> DataFrame:
    """Append ledger rows to the current ledger version without rewriting its old rows.

    On the first run the ledger starts from ``seed`` (an earlier ledger), if given.
    Returns the ledger after the append.
    """
    if current_version(spark, root) is None:
        write_ledger_version(seed if seed is not None else read_ledger(spark, root), root)
    append_rows(rows, root)
    return read_ledger(spark, root)


def compact_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the ledger as one row per (file_name, gkg_timestamp), latest load first.

    The result is written as a new version and becomes current only when its write
    commits; the version being read is left as it is.
    """
    write_ledger_version(dedupe_ledger(read_ledger(spark, root)), root)
    return read_ledger(spark, root)


FILE_COLUMNS = ["path", "file_name", "length", "modification_time"]


def load_files(lines: DataFrame, files: DataFrame, lake_root: str, run_time: dt.datetime, period: str = "daily") -> tuple[DataFrame, DataFrame]:
    """Decode the lines of these files into the lake, not yet visible.

    Returns their ledger rows, which name the load, and the lake rows of every file.
    """
    written = cut_lineage(write_lines(lines_of(lines, files), lake_root, period))
    loads = [r["load"] for r in written.select("load").distinct().collect()]
    held = written.select(F.col("source_file").alias("file_name"), "load", F.col("rows").alias("lake_rows"))
    rows = scan_loads(files.sparkSession, lake_root, loads).join(held.select("load", F.col("file_name").alias("source_file")), ["load", "source_file"], "left_semi")
    ledger = new_ledger_rows(file_inventory(files), rows, run_time)
    return cut_lineage(ledger.join(held.select("file_name", "load"), "file_name", "left")), held


def ingest_incremental(
    spark: SparkSession,
    lines: DataFrame,
    listing: DataFrame,
    lake_root: str,
    run_time: dt.datetime,
    period: str = "daily",
    seed_ledger: DataFrame | None = None,
    on_error: str = "null",
) -> DataFrame:
    """Load unseen landed feed files into the lake and its ledger; return the new ledger rows.

    ``lines`` holds ``(file_name, value)`` for landed files (for example from
    ``newsloom.sources.feed.scan_feed``), ``listing`` the landing folder listing. A new lake's
    ledger starts from ``seed_ledger``. With ``on_error='fail'`` a value that cannot be
    decoded stops the load before it writes.
    """
    known = current_version(spark, ledger_of(lake_root)) is not None or seed_ledger is None
    done = read_ledger(spark, ledger_of(lake_root)) if known else seed_ledger
    pending = cut_lineage(pending_files(feed_files(listing), done).select(*FILE_COLUMNS))
    if on_error != "null":
        validate_feed(lines_of(lines, pending), on_error)
    start_ledger(spark, lake_root, seed_ledger)
    if pending.isEmpty():
        return spark.createDataFrame([], LEDGER_SCHEMA)
    rows, _ = load_files(lines, pending, lake_root, run_time, period)
    append_rows(rows, ledger_of(lake_root))
    return rows.select(*LEDGER_COLUMNS)


def reload_days(
    spark: SparkSession,
    lines: DataFrame,
    listing: DataFrame,
    lake_root: str,
    run_time: dt.datetime,
    first: dt.date | None = None,
    last: dt.date | None = None,
    seed_ledger: DataFrame | None = None,
) -> DataFrame:
    """Load the landed files of these days again, in place of their rows in lake and ledger.

    Rows of other files stay, also of files that are no longer landed. Returns one row per
    file loaded, with its rows in the ledger before and in the lake now.
    """
    start_ledger(spark, lake_root, seed_ledger)
    day = day_of(F.col("file_name"))
    chosen = feed_files(listing)
    if first:
        chosen = chosen.where(day >= F.lit(first))
    if last:
        chosen = chosen.where(day <= F.lit(last))
    files = cut_lineage(chosen.select(*FILE_COLUMNS))
    old = stored_ledger(spark, ledger_of(lake_root))
    latest = F.max(F.struct("etl_timestamp", "total_rows"))["total_rows"].alias("previous_rows")
    before = cut_lineage(old.where("current").groupBy("file_name").agg(latest))

    rows, held = load_files(lines, files, lake_root, run_time)
    again = files.select("file_name", F.lit(True).alias("again"))
    replaced = old.join(again, "file_name", "left").withColumn("current", F.col("current") & F.col("again").isNull())
    write_ledger_version(stored_rows(replaced).unionByName(stored_rows(rows)), ledger_of(lake_root))
    report = files.join(before, "file_name", "left").join(held, "file_name", "left")
    return report.select(
        "file_name",
        stream_of(F.col("file_name")).alias("stream"),
        day.alias("day"),
        "previous_rows",
        F.coalesce("lake_rows", F.lit(0)).cast("bigint").alias("lake_rows"),
        utc_time(run_time).alias("etl_timestamp"),
    )


def undo_loads(spark: SparkSession, lake_root: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Take back all loads made from ``start`` until before ``end``.

    A file's latest remaining load counts again; a file without one is no longer loaded. All
    this is one new version of the ledger, so readers see the undo whole or not at all.
    Returns one row per file with a load taken back.
    """
    stored = cut_lineage(stored_ledger(spark, ledger_of(lake_root)))
    undone = ~F.col("undone") & F.coalesce((F.col("etl_timestamp") >= utc_time(start)) & (F.col("etl_timestamp") < utc_time(end)), F.lit(False))
    touched = cut_lineage(stored.where(undone).groupBy("file_name").agg(F.count("*").alias("loads_undone")))
    kind = "file_name string, loads_undone bigint, current_load timestamp, lake_rows bigint"
    if touched.isEmpty():
        return spark.createDataFrame([], kind)
    marked = stored.withColumn("undone", F.col("undone") | undone).join(touched, "file_name", "left")
    newest = Window.partitionBy("file_name").orderBy("undone", F.desc("etl_timestamp"), F.desc("total_rows"), F.desc("load"))
    back = F.when(F.col("loads_undone").isNull(), F.col("current")).otherwise((F.row_number().over(newest) == 1) & ~F.col("undone"))
    write_ledger_version(marked.withColumn("current", back), ledger_of(lake_root))

    now = stored_ledger(spark, ledger_of(lake_root)).where("current").groupBy("file_name").agg(F.max("etl_timestamp").alias("current_load"))
    rows = scan_lake(spark, lake_root).groupBy(F.col("source_file").alias("file_name")).agg(F.count("*").alias("lake_rows"))
    report = touched.join(now, "file_name", "left").join(rows, "file_name", "left")
    return report.select("file_name", "loads_undone", "current_load", F.coalesce("lake_rows", F.lit(0)).cast("bigint").alias("lake_rows"))


def write_inventory(spark: SparkSession, listing: DataFrame, target: str) -> DataFrame:
    """Replace the single-file snapshot of the landing inventory under ``target``.

    Each snapshot is a new version; the newest one that was written whole is current, so a
    crash leaves the old one in place. With no landed feed file nothing is written and the old
    snapshot stays. It holds one row per feed file, so one file is the natural size for it.
    """
    inventory = file_inventory(listing)
    if inventory.isEmpty():
        return inventory.limit(0)
    version = f"{target}/{version_name()}"
    inventory.coalesce(1).write.parquet(version)
    return spark.read.parquet(version)
