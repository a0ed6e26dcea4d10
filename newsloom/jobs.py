"""Runnable jobs over the loader's input tables.

Each job takes the session and the folder holding the input tables (see
``newsloom.sources.tables``) plus its own parameters, and returns a DataFrame. Jobs that
write (the lake, the ledger, snapshots) write under a fresh folder inside the cluster's
shared checkpoint folder (``spark.checkpoint.dir``) unless given explicit roots.

Searches first keep only the raw lines that contain the searched text: every matched
value is a verbatim piece of its line, so this drops most lines before any of them is
decoded, and decoding is pruned to the columns the search returns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsloom.functions.stamps import is_translated, parse_stamp, stamp_digits, utc_day, utc_time
from newsloom.operators import acquire, aggregate, decode, ledger, names, network, news, places, records, search, stories
from newsloom.plans import ingest, lake, mentions, summaries, upkeep
from newsloom.sources import codebook, inventory, manifest, tables
from newsloom.sources import lake as lake_source
from newsloom.sources import ledger as ledger_source
from newsloom.sources.feed import FEED_GLOB, scan_feed
from newsloom.sources.storage import cut_lineage, make_folder, new_run_folder
from newsloom.streaming import slots

# Clock used when a job that stamps its output is given no run time.
DEFAULT_RUN_TIME = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

# Example search values.
EXAMPLE_THEME = "GOV_POLICY_REFORM"
EXAMPLE_PERSON_V1 = "mara quell"
EXAMPLE_PERSON_V2 = "Mara Quell"
EXAMPLE_ORG_V1 = "norvale transit board"
EXAMPLE_ORG_V2 = "Norvale Transit Board"
EXAMPLE_PLACE = "Port Talven, Oster Vale, Norland"
EXAMPLE_QUOTE = "we will not leave anyone behind on this"
EXAMPLE_IMAGE = "https://img.wirecentral.example/media/lead-0001.jpg"
EXAMPLE_OBJECT = "harbour"
EXAMPLE_AUTHOR = "Staff Reporter"
EXAMPLE_DIMENSION = "c1.1"
EXAMPLE_DAY = dt.date(2024, 1, 2)


# ---- inputs -----------------------------------------------------------------------------


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.feed_lines(spark, folder)


def articles(spark: SparkSession, folder: str, *needles: str) -> DataFrame:
    """Decoded articles, optionally only from lines containing every needle."""
    raw = lines(spark, folder)
    for needle in needles:
        raw = raw.where(F.col("value").contains(needle))
    return decode.decode_feed(raw)


def _any_of(spark: SparkSession, folder: str, needles: Sequence[str]) -> DataFrame:
    raw = lines(spark, folder)
    cond = F.lit(False)
    for needle in needles:
        cond = cond | F.col("value").contains(needle)
    return decode.decode_feed(raw.where(cond))


def _inventory(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.file_inventory(tables.landed_files(spark, folder))


# ---- sources ----------------------------------------------------------------------------


def read_manifest(spark: SparkSession, folder: str, lists: Sequence[str] = manifest.MASTER_LISTS) -> DataFrame:
    return manifest.read_manifest(tables.feed_manifests(spark, folder), lists)


def describe_urls(spark: SparkSession, folder: str) -> DataFrame:
    return manifest.describe_urls(tables.feed_manifests(spark, folder))


def filter_feed_urls(spark: SparkSession, folder: str) -> DataFrame:
    return manifest.filter_feed_urls(tables.feed_manifests(spark, folder))


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return _inventory(spark, folder)


def read_codebook(spark: SparkSession, folder: str) -> DataFrame:
    return codebook.read_codebook(tables.dimension_codebook(spark, folder))


def read_ledger(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The current ledger kept under ``root``; a new root starts from the earlier ledger."""
    root = root or new_run_folder(spark, "ledger")
    if ledger_source.current_version(spark, root) is None:
        ledger_source.write_ledger_version(tables.load_ledger(spark, folder), root)
    return ledger_source.read_ledger(spark, root)


# ---- decoding ---------------------------------------------------------------------------


def split_records(spark: SparkSession, folder: str) -> DataFrame:
    return decode.split_records(lines(spark, folder))


def decode_feed(spark: SparkSession, folder: str) -> DataFrame:
    return decode.decode_feed(lines(spark, folder)).drop("V1Counts", "V21Counts")


def decode_feed_full(spark: SparkSession, folder: str) -> DataFrame:
    return decode.decode_feed(lines(spark, folder))


def quarantine_corrupt_lines(spark: SparkSession, folder: str) -> DataFrame:
    return decode.corrupt_lines(lines(spark, folder))


def validate_feed(spark: SparkSession, folder: str, on_error: str = "null") -> DataFrame:
    return records.validate_feed(lines(spark, folder), on_error)


def current_records(spark: SparkSession, folder: str, lake_root: str | None = None) -> DataFrame:
    """Each record's current version, written as decoded articles to a lake of their own.

    They take the place of what the lake held, so a second run leaves the same lake.
    """
    run = new_run_folder(spark, "current")
    records.current_versions(lines(spark, folder)).write.parquet(f"{run}/versions")
    newest = spark.read.parquet(f"{run}/versions")
    lake.write_lake(newest.select("file_name", "value"), lake_root or f"{run}/lake", replace=True)
    document = F.get(F.split("value", "\t", -1), 4).alias("document")
    return newest.select("record_id", "file_name", document, "versions", "copies")


def decode_counts(spark: SparkSession, folder: str) -> DataFrame:
    return decode.count_items(lines(spark, folder))


def _family(family: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return decode.decode_family(lines(spark, folder), family)

    job.__name__ = f"decode_{family}"
    job.__doc__ = f"Raw fields and decoded columns of the {family} family."
    return job


decode_identity = _family("identity")
decode_themes = _family("themes")
decode_locations = _family("locations")
decode_persons = _family("persons")
decode_orgs = _family("orgs")
decode_tone = _family("tone")
decode_dates = _family("dates")
decode_gcam = _family("gcam")
decode_media = _family("media")
decode_quotations = _family("quotations")
decode_names = _family("names")
decode_amounts = _family("amounts")
decode_translation = _family("translation")
decode_extras = _family("extras")


# ---- searches and summaries -------------------------------------------------------------


def project_nested(spark: SparkSession, folder: str) -> DataFrame:
    return search.project_nested(articles(spark, folder))


def filter_present(spark: SparkSession, folder: str) -> DataFrame:
    return search.filter_present(articles(spark, folder))


def sql_view(spark: SparkSession, folder: str, query: str = search.IDENTITY_SQL) -> DataFrame:
    return search.sql_view(spark, articles(spark, folder), query)


def search_gcam(spark: SparkSession, folder: str, dim: str = EXAMPLE_DIMENSION) -> DataFrame:
    return search.search_gcam(articles(spark, folder, dim), dim)


def gcam_max_score(spark: SparkSession, folder: str) -> DataFrame:
    return aggregate.gcam_max_score(articles(spark, folder))


def gcam_max_score_named(spark: SparkSession, folder: str) -> DataFrame:
    return aggregate.gcam_max_score_named(articles(spark, folder), tables.dimension_codebook(spark, folder))


def _mentioning(
    spark: SparkSession, folder: str, lake_root: str | None, column: str, values: Sequence[str]
) -> DataFrame:
    """Articles that may hold one of the values in a column, from the lake if one is given.

    There the mention index names the data files to open.
    """
    return mentions.rows_mentioning(spark, lake_root, column, values) if lake_root else _any_of(spark, folder, values)


def search_persons(
    spark: SparkSession, folder: str, names: Sequence[str] = (EXAMPLE_PERSON_V1,), which: str = "v1", lake_root: str | None = None
) -> DataFrame:
    column = "V1Persons" if which == "v1" else "V2Persons"
    return search.search_persons(_mentioning(spark, folder, lake_root, column, names), names, which)


def search_counts(spark: SparkSession, folder: str, place: str = EXAMPLE_PLACE, lake_root: str | None = None) -> DataFrame:
    return search.search_counts(_mentioning(spark, folder, lake_root, "V1Counts", [place]), place)


def search_themes(
    spark: SparkSession, folder: str, theme: str = EXAMPLE_THEME, which: str = "v1", lake_root: str | None = None
) -> DataFrame:
    column = "V1Themes" if which == "v1" else "V2EnhancedThemes"
    return search.search_themes(_mentioning(spark, folder, lake_root, column, [theme]), theme, which)


def search_orgs(
    spark: SparkSession, folder: str, org: str = EXAMPLE_ORG_V1, which: str = "v1", lake_root: str | None = None
) -> DataFrame:
    column = "V1Orgs" if which == "v1" else "V2Orgs"
    return search.search_orgs(_mentioning(spark, folder, lake_root, column, [org]), org, which)


def search_locations(spark: SparkSession, folder: str, place: str = EXAMPLE_PLACE, lake_root: str | None = None) -> DataFrame:
    return search.search_locations(_mentioning(spark, folder, lake_root, "V2Locations", [place]), place)


def search_co_mentions(
    spark: SparkSession,
    folder: str,
    places: Sequence[str] = (EXAMPLE_PLACE,),
    name: str = EXAMPLE_PERSON_V2,
    lake_root: str | None = None,
) -> DataFrame:
    if lake_root:
        rows = mentions.rows_mentioning(spark, lake_root, "V21AllNames", [name])
    else:
        rows = articles(spark, folder, name, *places)
    return search.search_co_mentions(rows, places, name)


def search_media(spark: SparkSession, folder: str, url: str = EXAMPLE_IMAGE, field: str = "share") -> DataFrame:
    return search.search_media(articles(spark, folder, url), url, field)


def search_quotes(spark: SparkSession, folder: str, quote: str = EXAMPLE_QUOTE) -> DataFrame:
    return search.search_quotes(articles(spark, folder, quote), quote)


def search_names(spark: SparkSession, folder: str, name: str = EXAMPLE_PERSON_V2, lake_root: str | None = None) -> DataFrame:
    return search.search_names(_mentioning(spark, folder, lake_root, "V21AllNames", [name]), name)


def search_amounts(spark: SparkSession, folder: str, obj: str = EXAMPLE_OBJECT) -> DataFrame:
    return search.search_amounts(articles(spark, folder, obj), obj)


def search_amount_objects(spark: SparkSession, folder: str, obj: str = EXAMPLE_OBJECT) -> DataFrame:
    return search.search_amount_objects(articles(spark, folder, obj), obj)


def search_translated(spark: SparkSession, folder: str) -> DataFrame:
    return search.search_translated(articles(spark, folder))


def search_author(spark: SparkSession, folder: str, author: str = EXAMPLE_AUTHOR) -> DataFrame:
    return search.search_author(articles(spark, folder, author), author)


def profile_articles(spark: SparkSession, folder: str) -> DataFrame:
    return aggregate.profile_articles(articles(spark, folder))


def theme_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    return aggregate.theme_daily_counts(articles(spark, folder))


def theme_trends(spark: SparkSession, folder: str) -> DataFrame:
    return news.theme_trends(lines(spark, folder), articles(spark, folder))


def country_briefing(spark: SparkSession, folder: str) -> DataFrame:
    return news.country_briefing(articles(spark, folder))


def trace_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return news.trace_quotes(articles(spark, folder))


def follow_sources(spark: SparkSession, folder: str) -> DataFrame:
    return news.follow_sources(articles(spark, folder))


def follow_stories(spark: SparkSession, folder: str) -> DataFrame:
    return stories.follow_stories(lines(spark, folder))


def track_counts(spark: SparkSession, folder: str) -> DataFrame:
    return news.track_counts(articles(spark, folder))


def resolve_names(spark: SparkSession, folder: str) -> DataFrame:
    return names.resolve_names(articles(spark, folder))


def nearby_news(spark: SparkSession, folder: str, radius_km: float = 500.0) -> DataFrame:
    return places.nearby_news(articles(spark, folder), radius_km)


def entity_network(spark: SparkSession, folder: str) -> DataFrame:
    return network.entity_network(articles(spark, folder))


def rank_entities(spark: SparkSession, folder: str) -> DataFrame:
    return network.rank_entities(entity_network(spark, folder))


def rows_per_file(spark: SparkSession, folder: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    return aggregate.rows_per_file(articles(spark, folder), run_time)


# ---- acquisition ------------------------------------------------------------------------


def select_date_range(
    spark: SparkSession,
    folder: str,
    start: dt.date = dt.date(1970, 1, 1),
    end: dt.date | str = "now",
    now: dt.datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    return acquire.select_date_range(tables.feed_manifests(spark, folder), start, end, now)


def new_urls(spark: SparkSession, folder: str) -> DataFrame:
    return acquire.new_urls(tables.feed_manifests(spark, folder), tables.landed_files(spark, folder))


def new_url_report(spark: SparkSession, folder: str, n: int = 200) -> DataFrame:
    return ledger.top_ranked(new_urls(spark, folder), n, F.col("numeric_date_time").asc(), F.col("gkg_url").asc())


def resume_from_last(
    spark: SparkSession,
    folder: str,
    start: dt.date = dt.date(2024, 1, 1),
    now: dt.datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    return acquire.resume_from_last(tables.feed_manifests(spark, folder), _inventory(spark, folder), start, now)


def last_download(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.last_download(_inventory(spark, folder))


def latest_downloads(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.latest_downloads(_inventory(spark, folder))


def fetch_archives(spark: SparkSession, folder: str, target: str | None = None, opener=None) -> DataFrame:
    """Fetch the archives of every published feed URL not yet landed; one status row each."""
    target = target or new_run_folder(spark, "archives")
    make_folder(spark, target)
    return acquire.fetch_archives(new_urls(spark, folder), target, opener)


def acquire_feed_files(
    spark: SparkSession,
    folder: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    landing: str | None = None,
    opener=None,
) -> DataFrame:
    """Plan, fetch and unpack new feed archives, then snapshot the landing inventory.

    Returns the download plan: the feed archive URLs in range that have not landed. The
    numbers of new URLs and of landed feed files are written beside the snapshot, the outcome
    of every download beside the plan.
    """
    landing = landing or new_run_folder(spark, "landing")
    make_folder(spark, landing)
    manifests = tables.feed_manifests(spark, folder)
    known = tables.landed_files(spark, folder)
    plan = acquire.new_urls(manifests, known.unionByName(inventory.list_landing(spark, landing, FEED_GLOB)))
    stamp = parse_stamp(F.col("numeric_date_time").cast("string"))
    if start is not None:
        plan = plan.where(stamp >= utc_day(start))
    if end is not None:
        plan = plan.where(stamp <= utc_time(dt.datetime(end.year, end.month, end.day) - acquire.SLOT))
    run = new_run_folder(spark, "plan")
    plan.write.parquet(f"{run}/urls")
    plan = spark.read.parquet(f"{run}/urls")
    acquire.land_feed_files(plan, landing, opener).write.parquet(f"{run}/outcomes")
    listing = known.unionByName(inventory.list_landing(spark, landing, FEED_GLOB))
    ingest.write_inventory(spark, listing, f"{landing}/_inventory")
    counts = [("new_urls", plan.count()), ("landed_files", inventory.feed_files(listing).count())]
    spark.createDataFrame(counts, "name string, files long").coalesce(1).write.mode("overwrite").parquet(f"{landing}/_counts")
    return plan


# ---- ledger -----------------------------------------------------------------------------


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    feed = inventory.feed_files(tables.landed_files(spark, folder))
    pending = ledger.pending_files(feed, tables.load_ledger(spark, folder))
    name = F.col("file_name")
    return pending.select(
        "path",
        "file_name",
        parse_stamp(stamp_digits(name)).alias("gkg_timestamp"),
        is_translated(name).alias("translingual"),
    )


def late_files(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.late_files(tables.landed_files(spark, folder), tables.load_ledger(spark, folder))


def feed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.feed_coverage(
        tables.feed_manifests(spark, folder), tables.landed_files(spark, folder), tables.load_ledger(spark, folder)
    )


def plan_batches(spark: SparkSession, folder: str, period: str = "daily") -> DataFrame:
    feed = inventory.feed_files(tables.landed_files(spark, folder))
    return ledger.plan_batches(ledger.pending_files(feed, tables.load_ledger(spark, folder)), period)


def build_ledger(spark: SparkSession, folder: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    groups = aggregate.rows_per_file(articles(spark, folder), run_time)
    return ledger.build_ledger(_inventory(spark, folder), groups)


def dedupe_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.dedupe_ledger(tables.load_ledger(spark, folder))


def ledger_report(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.ledger_report(tables.load_ledger(spark, folder))


def run_totals(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.run_totals(
        new_urls(spark, folder),
        inventory.feed_files(tables.landed_files(spark, folder)),
        tables.load_ledger(spark, folder),
        read_codebook(spark, folder),
    )


def ingest_incremental(
    spark: SparkSession,
    folder: str,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
    period: str = "daily",
    lake_root: str | None = None,
    on_error: str = "null",
) -> DataFrame:
    """Load the pending files into the lake given, or into a new one."""
    run = new_run_folder(spark, "ingest")
    return ingest.ingest_incremental(
        spark,
        lines(spark, folder),
        tables.landed_files(spark, folder),
        lake_root or f"{run}/lake",
        run_time,
        period=period,
        seed_ledger=tables.load_ledger(spark, folder),
        on_error=on_error,
    )


def reload_days(
    spark: SparkSession,
    folder: str,
    first: dt.date | None = None,
    last: dt.date | None = None,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
    lake_root: str | None = None,
) -> DataFrame:
    """Load the landed files of these days again, into the lake given or a new one."""
    run = new_run_folder(spark, "reload")
    return ingest.reload_days(
        spark,
        lines(spark, folder),
        tables.landed_files(spark, folder),
        lake_root or f"{run}/lake",
        run_time,
        first,
        last,
        seed_ledger=tables.load_ledger(spark, folder),
    )


def _run_rows(spark: SparkSession, folder: str, run_time: dt.datetime) -> DataFrame:
    """The ledger rows that a load would add, counted from the pending files' lines."""
    feed = inventory.feed_files(tables.landed_files(spark, folder))
    pending = ledger.pending_files(feed, tables.load_ledger(spark, folder))
    articles = decode.decode_feed(ingest.lines_of(lines(spark, folder), pending), keep=())
    return ingest.new_ledger_rows(inventory.file_inventory(pending), articles, run_time)


def merge_ledgers(spark: SparkSession, folder: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    return ledger.merge_ledgers(tables.load_ledger(spark, folder), _run_rows(spark, folder, run_time))


def append_ledger(
    spark: SparkSession, folder: str, run_time: dt.datetime = DEFAULT_RUN_TIME, root: str | None = None
) -> DataFrame:
    """The ledger after this run's append, before compaction."""
    root = root or f"{new_run_folder(spark, 'append')}/ledger"
    return ingest.append_ledger(spark, root, _run_rows(spark, folder, run_time), seed=tables.load_ledger(spark, folder))


def compact_ledger(spark: SparkSession, folder: str, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """The ledger after this run, one row per file and stamp, written as a new version."""
    root = f"{new_run_folder(spark, 'compact')}/ledger"
    append_ledger(spark, folder, run_time, root)
    return ingest.compact_ledger(spark, root)


def refresh_lake(
    spark: SparkSession,
    folder: str,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
    start: dt.date | None = None,
    end: dt.date | None = None,
    opener=None,
    landing: str | None = None,
    lake_root: str | None = None,
) -> DataFrame:
    """One scheduled pass: acquire new archives, then load every unloaded landed file.

    Files fetched by this pass or an earlier one into ``landing`` are loaded with those of
    the input tables. Give the same two folders to every pass.
    """
    run = new_run_folder(spark, "refresh")
    landing = landing or f"{run}/landing"
    acquire_feed_files(spark, folder, start, end, landing, opener)
    return ingest.ingest_incremental(
        spark,
        lines(spark, folder).unionByName(scan_feed(spark, landing)),
        tables.landed_files(spark, folder).unionByName(inventory.list_landing(spark, landing, FEED_GLOB)),
        lake_root or f"{run}/lake",
        run_time,
        seed_ledger=tables.load_ledger(spark, folder),
    )


def write_inventory(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    target = target or f"{new_run_folder(spark, 'inventory')}/snapshot"
    return ingest.write_inventory(spark, tables.landed_files(spark, folder), target)


# ---- lake -------------------------------------------------------------------------------


def _lake(spark: SparkSession, folder: str, period: str = "daily") -> str:
    root = f"{new_run_folder(spark, 'lake')}/lake"
    lake.write_lake(lines(spark, folder), root, period)
    return root


def write_lake(spark: SparkSession, folder: str, period: str = "daily") -> DataFrame:
    return lake.write_lake(lines(spark, folder), f"{new_run_folder(spark, 'lake')}/lake", period)


def size_output(spark: SparkSession, folder: str, period: str = "daily") -> DataFrame:
    root = f"{new_run_folder(spark, 'lake')}/lake"
    return lake.size_output(spark, lines(spark, folder), root, period)


def read_lake(
    spark: SparkSession, folder: str, stream: str = "eng", day: dt.date = EXAMPLE_DAY, lake_root: str | None = None
) -> DataFrame:
    """Articles of one stream and day of an existing lake, or of one built from the feed lines."""
    rows = lake_source.read_lake(spark, lake_root or _lake(spark, folder), stream, day)
    return rows.drop("V1Counts", "V21Counts")


def search_lake_range(
    spark: SparkSession,
    folder: str,
    stream: str = "eng",
    first: dt.date = dt.date(2024, 1, 1),
    last: dt.date = dt.date(2024, 12, 31),
    theme: str = EXAMPLE_THEME,
    lake_root: str | None = None,
) -> DataFrame:
    root = lake_root or _lake(spark, folder)
    rows = lake_source.scan_lake(spark, root).where(
        (F.col("version") == stream) & lake_source.day_range(first, last)
    )
    return rows.where(F.array_contains(F.col("V2EnhancedThemes.V2Theme"), theme)).select(
        "source_file",
        lake_source.lake_day().alias("day"),
        F.col("GkgRecordId.NumberInBatch").alias("NumberInBatch"),
        "V2DocId",
    )


def lake_theme_counts(
    spark: SparkSession,
    folder: str,
    streams: Sequence[str] = ("eng", "translingual"),
    first: dt.date | None = None,
    last: dt.date | None = None,
    lake_root: str | None = None,
) -> DataFrame:
    """Articles per theme, stream and day of an existing lake, reading only the days asked for."""
    rows = lake_source.scan_lake(spark, lake_root or _lake(spark, folder)).where(F.col("version").isin(*streams))
    if first or last:
        rows = rows.where(lake_source.day_range(first or dt.date(1, 1, 1), last or dt.date(9999, 12, 31)))
    return aggregate.theme_daily_counts(rows, "source_file")


def index_mentions(spark: SparkSession, folder: str, lake_root: str | None = None) -> DataFrame:
    """Index the new loads of an existing lake, or a lake built from the feed lines.

    Returns the articles per column, value and feed file of the whole index.
    """
    root = lake_root or _lake(spark, folder)
    mentions.update_mentions(spark, root)
    return mentions.read_mentions(spark, root)


def rolling_reach(spark: SparkSession, folder: str, window_days: int = 365, lake_root: str | None = None) -> DataFrame:
    """Sources, people and tone of the days up to each day, from the summaries stored with a lake."""
    stored = summaries.update_summaries(spark, lake_root or _lake(spark, folder))
    return summaries.rolling_reach(stored, window_days)


def overdue_slots(
    spark: SparkSession,
    folder: str,
    start: dt.datetime = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc),
    delay: dt.timedelta = dt.timedelta(minutes=60),
    target: str | None = None,
) -> DataFrame:
    """Alarms for overdue slots, from the landing listing read as a stream.

    Give the same ``target`` to later runs, which then continue where the last one stopped.
    """
    target = target or new_run_folder(spark, "alarms")
    schema, path = tables.landed_files(spark, folder).schema, tables.table_path(folder, "landed_files")
    # streams take a folder or a pattern, and the table may be a single file
    listing = spark.readStream.schema(schema).parquet(f"{path[:-1]}[{path[-1]}]")
    slots.start_slot_watch(listing, f"{target}/alarms", f"{target}/checkpoint", start, delay).awaitTermination()
    return spark.read.schema(slots.ALARM_DDL).parquet(f"{target}/alarms")


def _lake_in_loads(spark: SparkSession, folder: str, loads: DataFrame, number: Column) -> str:
    """A lake built from the feed lines, in which ``number`` says which load a ledger row is.

    Every row of ``loads`` holds all lines of its file.
    """
    root = f"{new_run_folder(spark, 'lake')}/lake"
    held = loads.join(lines(spark, folder).select("file_name").distinct().withColumn("held", F.lit(True)), "file_name", "left")
    name = F.concat(F.lit(f"{lake.new_load()}-"), number)
    rows = cut_lineage(held.withColumn("load", F.when(F.col("held"), name)).withColumn("current", number == F.max(number).over(Window.partitionBy("file_name"))))
    wanted = rows.where("load IS NOT NULL").select("file_name", "load")
    decoded = lake.lake_rows(lines(spark, folder).join(wanted, "file_name"), F.col("load"))
    lake.write_rows(decoded.repartition("source_file"), root)
    ledger_source.write_ledger_version(rows, lake_source.ledger_of(root))
    return root


def undo_loads(
    spark: SparkSession,
    folder: str,
    start: dt.datetime = dt.datetime(2024, 1, 2, 12, tzinfo=dt.timezone.utc),
    end: dt.datetime = dt.datetime(2024, 4, 3, 5, tzinfo=dt.timezone.utc),
    lake_root: str | None = None,
) -> DataFrame:
    """Take back the loads of a period in an existing lake, or in one built by the earlier ledger."""
    if not lake_root:
        order = Window.partitionBy("file_name").orderBy("etl_timestamp", "total_rows")
        loads = cut_lineage(tables.load_ledger(spark, folder).withColumn("n", F.row_number().over(order)))
        lake_root = _lake_in_loads(spark, folder, loads, F.col("n"))
    return ingest.undo_loads(spark, lake_root, start, end)


def compact_lake(spark: SparkSession, folder: str, lake_root: str | None = None) -> DataFrame:
    """Merge the small files of an existing lake, or of one built with a data file per feed file."""
    if not lake_root:
        name = F.col("file_name")
        files = lines(spark, folder).groupBy("file_name").agg(F.count("*").alias("total_rows"))
        order = Window.partitionBy(*lake.partition_columns(name)).orderBy("file_name")
        loads = cut_lineage(lake.ledger_rows(files, DEFAULT_RUN_TIME).withColumn("n", F.row_number().over(order)))
        lake_root = _lake_in_loads(spark, folder, loads, F.col("n"))
    return upkeep.compact_lake(spark, lake_root)
