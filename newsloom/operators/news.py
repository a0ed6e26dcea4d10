"""Reports on what the news covers: theme trends, countries and quotations.

Each report takes decoded articles, or feed lines where it says so. Stream and day come
from the feed file's name. All groups are counted in two steps or combined before the
shuffle, so a theme, country or quotation that most articles carry stays cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.stamps import day_of, stream_of
from newsloom.operators.aggregate import theme_daily_counts
from newsloom.schemas import FIELD_COUNT

#: Earlier days that make up a theme's usual share.
USUAL_DAYS = 7


def distinct_texts(values: Column) -> Column:
    """The different non-empty texts of an array; no array gives an empty one."""
    return F.coalesce(F.array_distinct(F.filter(values, lambda v: v != "")), F.array().cast("array<string>"))


def daily_volumes(lines: DataFrame) -> DataFrame:
    """Whole lines per stream and day, numbered by day, with the volume of the days before.

    It has one row for each stream and day, so numbering a stream in one task is cheap.
    """
    name, by_day = F.col("file_name"), Window.partitionBy("stream").orderBy("day")
    return (
        lines.where(F.size(F.split("value", "\t", -1)) == FIELD_COUNT)
        .groupBy(stream_of(name).alias("stream"), day_of(name).alias("day"))
        .agg(F.count("*").alias("volume"))
        .withColumn("place", F.row_number().over(by_day))
        .withColumn("earlier_volume", F.sum("volume").over(by_day.rowsBetween(-USUAL_DAYS, -1)))
    )


def theme_trends(lines: DataFrame, articles: DataFrame) -> DataFrame:
    """A theme's share of each day's articles against its share over the days before.

    The usual share covers the seven latest earlier days on which the stream has articles,
    whether they carry the theme or not. ``lift`` is above 1 for a theme on the rise, and
    NULL where the theme has no earlier articles.
    """
    earlier = Window.partitionBy("theme", "stream").orderBy("place").rangeBetween(-USUAL_DAYS, -1)
    before = F.coalesce(F.sum("articles").over(earlier), F.lit(0))
    return (
        theme_daily_counts(articles)
        .join(daily_volumes(lines), ["stream", "day"])
        .withColumn("share", F.col("articles") / F.col("volume"))
        .withColumn("usual_share", before / F.col("earlier_volume"))
        .select(
            "theme", "stream", "day", "articles", "share", "usual_share",
            F.when(F.col("usual_share") > 0, F.col("share") / F.col("usual_share")).alias("lift"),
        )
    )


def country_briefing(articles: DataFrame) -> DataFrame:
    """Articles, mean tone and leading theme of each country and day.

    Every article counts once for each country it mentions, and there once for each theme.
    One more row without a theme carries the article itself, so a single pass gives both.
    """
    themes = F.concat(F.array(F.lit(None).cast("string")), distinct_texts(F.col("V2EnhancedThemes.V2Theme")))
    whole, theme = F.col("theme").isNull(), F.col("theme")
    counts = (
        articles.select(
            F.explode_outer(distinct_texts(F.col("V2Locations.CountryCode"))).alias("country"),
            day_of(F.col("file_name")).alias("day"),
            F.col("V15Tone.Tone").alias("tone"),
            themes.alias("themes"),
        )
        .where("country IS NOT NULL")
        .select("country", "day", "tone", F.explode("themes").alias("theme"))
        .groupBy("country", "day", "theme")
        .agg(F.count("*").alias("n"), F.avg(F.when(whole, F.col("tone"))).alias("tone"))
    )
    leading = F.min(F.when(~whole, F.struct((-F.col("n")).alias("n"), theme.alias("theme"))))
    return (
        counts.groupBy("country", "day")
        .agg(F.max(F.when(whole, F.col("n"))).alias("articles"), F.max("tone").alias("mean_tone"), leading.alias("top"))
        .select(
            "country", "day", "articles", "mean_tone",
            F.col("top.theme").alias("top_theme"),
            F.coalesce(-F.col("top.n"), F.lit(0)).cast("bigint").alias("top_theme_articles"),
        )
    )


def trace_quotes(articles: DataFrame) -> DataFrame:
    """For each quotation: its articles and sources, its first and last time, and who had it first.

    Times are those of the records. Of several sources with the first time, the one that
    sorts first counts. Articles are merged by source before a quotation comes together.
    """
    by_source = (
        articles.select(
            F.explode_outer(distinct_texts(F.col("V21Quotations.Quote"))).alias("quote"),
            F.col("V2SrcCmnName.V2SrcCmnName").alias("source"),
            F.col("V21Date.V21Date").alias("seen"),
        )
        .where("quote IS NOT NULL")
        .groupBy("quote", F.nullif("source", F.lit("")).alias("source"))
        .agg(F.count("*").alias("articles"), F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"))
    )
    first = F.struct("first_seen", F.col("source").isNull().alias("unnamed"), "source")
    return (
        by_source.groupBy("quote")
        .agg(
            F.sum("articles").alias("articles"),
            F.count("source").alias("sources"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.min(F.when(F.col("first_seen").isNotNull(), first)).alias("first"),
        )
        .select("quote", "articles", "sources", "first_seen", "last_seen", F.col("first.source").alias("first_source"))
    )


def follow_sources(articles: DataFrame) -> DataFrame:
    """How often each source takes up quotations that another one carried first, and how much later.

    A quotation's leader is the source that ``trace_quotes`` names first. Sources that carry it
    at that same time lead as well and never follow.
    """
    carried = (
        articles.select(
            F.explode_outer(distinct_texts(F.col("V21Quotations.Quote"))).alias("quote"),
            F.nullif(F.col("V2SrcCmnName.V2SrcCmnName"), F.lit("")).alias("follower"),
            F.col("V21Date.V21Date").alias("seen"),
        )
        .where("quote IS NOT NULL AND seen IS NOT NULL AND follower IS NOT NULL")
        .groupBy("quote", "follower")
        .agg(F.min("seen").alias("seen"))
    )
    firsts = trace_quotes(articles).where("first_source IS NOT NULL").select("quote", F.col("first_source").alias("leader"), "first_seen")
    later = (F.unix_micros("seen") - F.unix_micros("first_seen")) / 1_000_000
    followed = carried.join(firsts, "quote").where("seen > first_seen")
    return followed.groupBy("leader", "follower").agg(F.count("*").alias("quotes"), F.avg(later).alias("mean_delay"))


def track_counts(articles: DataFrame) -> DataFrame:
    """Every change of a reported number, with the sources of the new and the old number.

    Reports of one kind about one object at one place belong to one event. Its number at a
    time is the greatest one reported then. Reports are merged by time before an event comes
    together, so it has at most one row for each feed slot.
    """
    event = ["count_type", "object_type", "place"]
    reports = (
        articles.select(
            F.col("V21Date.V21Date").alias("reported_at"), F.col("V2SrcCmnName.V2SrcCmnName").alias("source"), F.explode_outer("V1Counts").alias("c")
        )
        .where("c.Count IS NOT NULL AND c.CountType <> '' AND reported_at IS NOT NULL")
        .groupBy(F.col("c.CountType").alias("count_type"), F.col("c.ObjectType").alias("object_type"), F.col("c.FullName").alias("place"), "reported_at")
        .agg(F.min(F.struct((-F.col("c.Count")).alias("less"), "source")).alias("top"))
        .select(*event, "reported_at", (-F.col("top.less")).alias("count"), "top.source")
    )
    by_time = Window.partitionBy(*event).orderBy("reported_at")
    earlier = [F.lag(c).over(by_time).alias(f"previous_{c.removeprefix('reported_')}") for c in ("reported_at", "count", "source")]
    return reports.select("*", *earlier).where("count <> previous_count")
