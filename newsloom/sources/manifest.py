"""Published file lists ("manifests") and the feed archive URLs they name.

A manifest line reads ``<size> <md5> <url>``. The two master lists name every archive
published so far, one per stream; the two latest-update lists name only the newest slot.
Each slot publishes export, mentions and feed archives; only feed archives
(``.gkg.csv.zip``, translated ones included) matter here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.stamps import ARCHIVE_SUFFIX, parse_stamp
from newsloom.functions.text import base_name, token

MASTER_LISTS = ("masterfilelist.txt", "masterfilelist-translation.txt")
LATEST_LISTS = ("lastupdate.txt", "lastupdate-translation.txt")
ALL_LISTS = MASTER_LISTS + LATEST_LISTS

ENGLISH_LISTS = ("masterfilelist.txt", "lastupdate.txt")


def url_of(line: Column) -> Column:
    """The third space-separated token of a manifest line, NULL when it has fewer."""
    return token(line, " ", 3)


def list_stream(list_name: Column) -> Column:
    return F.when(list_name.contains("translation"), F.lit("translingual")).otherwise(F.lit("eng"))


def read_manifest(manifests: DataFrame, lists: Sequence[str] = MASTER_LISTS) -> DataFrame:
    """Every non-blank line of the chosen lists: list_name, gkg_url and the URL's stamp."""
    url = url_of(F.col("value"))
    stamp = parse_stamp(F.substring(base_name(url), 1, 14))
    return manifests.where(
        F.col("list_name").isin(list(lists)) & F.col("value").rlike(r"\S")
    ).select("list_name", url.alias("gkg_url"), stamp.alias("stamp"))


def filter_feed_urls(manifests: DataFrame) -> DataFrame:
    """Lines of any list that end with a feed archive name, as (list_name, gkg_url)."""
    return manifests.where(F.col("value").endswith(ARCHIVE_SUFFIX)).select(
        "list_name", url_of(F.col("value")).alias("gkg_url")
    )


def feed_archive_urls(manifests: DataFrame, lists: Sequence[str] = MASTER_LISTS) -> DataFrame:
    """Distinct feed archive URLs of the chosen lists, with the list they came from."""
    url = url_of(F.col("value"))
    return (
        manifests.where(F.col("list_name").isin(list(lists)))
        .select("list_name", url.alias("gkg_url"))
        .where(F.col("gkg_url").endswith(ARCHIVE_SUFFIX))
        .distinct()
    )


def describe(urls: DataFrame) -> DataFrame:
    """Add the URL table columns to rows carrying ``gkg_url``.

    numeric_date_time is the 14 digits that begin the base name, as a long; url_suffix is
    the rest of the base name. A base name without 14 leading digits gives a NULL stamp
    and the whole base name as suffix.
    """
    name = base_name(F.col("gkg_url"))
    stamped = name.rlike(r"^[0-9]{14}")
    return urls.select(
        "*",
        F.when(stamped, F.substring(name, 1, 14).cast("bigint")).alias("numeric_date_time"),
        F.when(stamped, F.expr("substring(regexp_extract(gkg_url, '[^/]*$', 0), 15)")).otherwise(name).alias("url_suffix"),
    )


def describe_urls(manifests: DataFrame) -> DataFrame:
    """The URL table of all feed archives of the master lists, one row per URL."""
    urls = feed_archive_urls(manifests).select("gkg_url").distinct()
    return describe(urls).select("numeric_date_time", "url_suffix", "gkg_url")


# DuckDB SQL over ``feed_manifests``: feed archive lines of every list, with their URL.
FEED_URL_LINES_SQL = """
SELECT list_name, string_split(value, ' ')[3] AS gkg_url
FROM feed_manifests
WHERE ends_with(value, '.gkg.csv.zip')
"""

# DuckDB SQL over ``feed_manifests``: the URL table of the master lists.
URL_TABLE_SQL = """
WITH urls AS (
  SELECT DISTINCT string_split(value, ' ')[3] AS gkg_url
  FROM feed_manifests
  WHERE list_name IN ('masterfilelist.txt', 'masterfilelist-translation.txt')
    AND ends_with(string_split(value, ' ')[3], '.gkg.csv.zip'))
SELECT CASE WHEN regexp_matches(regexp_extract(gkg_url, '[^/]*$'), '^[0-9]{14}')
            THEN CAST(substr(regexp_extract(gkg_url, '[^/]*$'), 1, 14) AS BIGINT) END AS numeric_date_time,
       CASE WHEN regexp_matches(regexp_extract(gkg_url, '[^/]*$'), '^[0-9]{14}')
            THEN substr(regexp_extract(gkg_url, '[^/]*$'), 15)
            ELSE regexp_extract(gkg_url, '[^/]*$') END AS url_suffix,
       gkg_url
FROM urls
"""
