"""The landing-folder inventory: one row per landed feed file.

A listing has ``(path, length, modification_time)`` per file, as Spark's ``binaryFile``
source gives without reading content. Only feed files (``*.gkg.csv``) are described;
leftover archives and partial downloads are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.stamps import is_feed_file, is_translated, parse_stamp, stamp_digits
from newsloom.functions.text import base_name


def list_landing(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """List a landing folder as (path, length, modification_time) without reading files."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(folder)
        .select("path", "length", F.col("modificationTime").alias("modification_time"))
    )


def megabytes(length: F.Column) -> F.Column:
    """Bytes / 10^6, exact, as decimal(18,6)."""
    return (length.cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")).cast(
        "decimal(18,6)"
    )


def feed_files(listing: DataFrame) -> DataFrame:
    """Listing rows of feed files, with file_name (the base name) added."""
    named = listing.withColumn("file_name", base_name(F.col("path")))
    return named.where(is_feed_file(F.col("file_name")))


def file_inventory(listing: DataFrame) -> DataFrame:
    """name, stamp, stamp time, stream flag, size in MB and landing time of each feed file."""
    name = F.col("file_name")
    return feed_files(listing).select(
        "file_name",
        stamp_digits(name).alias("gkg_record_id"),
        parse_stamp(stamp_digits(name)).alias("gkg_timestamp"),
        is_translated(name).alias("translingual"),
        megabytes(F.col("length")).alias("csv_size_mb"),
        F.date_trunc("second", F.col("modification_time")).alias("local_download_time"),
    )


# DuckDB SQL over ``landed_files``: the inventory of landed feed files.
FILE_INVENTORY_SQL = """
SELECT regexp_extract(path, '[^/]*$') AS file_name,
       substr(regexp_extract(path, '[^/]*$'), 1, 14) AS gkg_record_id,
       try_strptime(substr(regexp_extract(path, '[^/]*$'), 1, 14), '%Y%m%d%H%M%S') AS gkg_timestamp,
       ends_with(path, '.translation.gkg.csv') AS translingual,
       CAST(CAST(length AS DECIMAL(38, 6)) / 1000000 AS DECIMAL(18, 6)) AS csv_size_mb,
       date_trunc('second', timezone('UTC', modification_time)) AS local_download_time
FROM landed_files
WHERE ends_with(regexp_extract(path, '[^/]*$'), '.gkg.csv')
"""
