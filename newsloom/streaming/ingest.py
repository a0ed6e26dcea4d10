"""Structured Streaming load: keep the lake current as feed files land.

The file source lists the landing folder on every trigger and hands over only files it
has not seen, oldest modification time first; its offsets and the Parquet sink's commit
log live in the checkpoint folder. Together they make each file land in the lake exactly
once across stops, restarts and reruns, without a separate ledger. Readers of the sink
folder see only committed batches.

A batch takes up to ``BATCH_BYTES`` of landed files, however many those are. Each batch has a fixed
cost (its offsets, its commit and the start of its tasks), so a backlog of small files is
loaded in as few batches as its size needs. The lines of one stream and day go to one writer, or
to several if they are many, so the lake's files grow with its days and size and not with the
number of landed files.

The stream lake is partitioned by ``stream`` and ``day`` of the file name; rows carry
``source_file``. Use a separate folder from the batch lake: batch appends do not go
through the sink's commit log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.stamps import day_of, stream_of
from newsloom.operators.aggregate import rows_per_file
from newsloom.operators.decode import decode_feed
from newsloom.operators.ledger import build_ledger
from newsloom.schemas import FEED_COLUMNS
from newsloom.sources.feed import FEED_GLOB, feed_line_columns

STREAM_PARTITIONS = ["stream", "day"]
BATCH_BYTES = 4_000_000_000
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def stream_rows(lines: DataFrame) -> DataFrame:
    """Decoded articles with source_file, stream and day of the file name.

    Lines are brought together by stream and day before they are decoded, since they are much
    smaller than the decoded rows.
    """
    name = F.col("file_name")
    placed = lines.select("file_name", "value", stream_of(name).alias("stream"), day_of(name).alias("day"))
    together = placed.hint("rebalance", *STREAM_PARTITIONS)
    decoded = decode_feed(together, keep=("file_name", *STREAM_PARTITIONS))
    return decoded.select(*FEED_COLUMNS, name.alias("source_file"), *STREAM_PARTITIONS)


def start_ingest_stream(
    spark: SparkSession,
    landing: str,
    lake_root: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "12 minutes",
):
    """Start the stream; returns the StreamingQuery.

    ``available_now`` drains what has landed and stops (a scheduled run); otherwise the
    query polls every ``interval``. ``files_per_trigger`` limits a batch by its number of files
    instead of their size.
    """
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    source = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("pathGlobFilter", FEED_GLOB)
        .option(*limit)
        .option("maxFileAge", "36500d")
        .load(landing)
    )
    writer = (
        stream_rows(feed_line_columns(source))
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy(*STREAM_PARTITIONS)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start(lake_root)


def stream_file_rows(spark: SparkSession, lake_root: str) -> DataFrame:
    """Rows per source file in the stream lake: stream, day, source_file, rows."""
    lake = spark.read.parquet(lake_root)
    return lake.groupBy("stream", "day", "source_file").agg(F.count(F.lit(1)).alias("rows"))


def ingest_stream(
    spark: SparkSession,
    landing: str,
    lake_root: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Load every landed feed file not yet in the stream lake, then report rows per file.

    Spark looks up each file of a batch in a task of its own, which for small files takes longer
    than reading them. Until the load ends, a few tasks for each core look up many files each.
    """
    usual = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        query = start_ingest_stream(spark, landing, lake_root, checkpoint, files_per_trigger)
        query.awaitTermination()
    finally:
        spark.conf.set(LISTING_TASKS, usual)
    return stream_file_rows(spark, lake_root)


def ledger_from_lake(lake: DataFrame, inventory: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Per-file ledger rows derived from a lake, for loads that keep no ledger of their own."""
    return build_ledger(inventory, rows_per_file(lake, run_time))
