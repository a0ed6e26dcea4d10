"""Alarms for feed files that are overdue, from a stream of the files that land.

Each of the two language streams owes one file per quarter hour. The landing times of all
files, of either stream, are the clock. Once it has passed a slot's due time without the
slot's file, one alarm is raised; a file that lands later doesn't take it back. What each
stream has checked so far is kept in the checkpoint, so restarts neither lose nor repeat alarms.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.stamps import ENGLISH, TRANSLATED, parse_stamp, stamp_digits, stream_of
from newsloom.sources.inventory import feed_files

SLOT_MICROS = 15 * 60 * 1_000_000
ALARM_DDL = "stream string, slot timestamp, due_at timestamp"


def overdue_slots(listing: DataFrame, start: dt.datetime, delay: dt.timedelta) -> DataFrame:
    """Alarms for every slot from ``start`` on whose file had not landed ``delay`` after it.

    ``listing`` is a stream of (path, length, modification_time) in the order of landing.
    A stream gets at most one file per slot, so its state holds the few slots that landed
    before they were due.
    """
    begin, wait = int(start.timestamp() * 1_000_000), int(delay.total_seconds() * 1_000_000)

    def check(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        following, clock, landed = state.get if state.exists else (begin, begin, [])
        landed = set(landed)
        for batch in batches:
            clock = max(clock, int(batch["landed"].max()))
            in_time = batch[batch["slot"].notna() & (batch["landed"] <= batch["slot"] + wait)]
            landed.update(int(slot) for slot in in_time["slot"] if slot >= following)
        overdue = []
        while following + wait < clock:
            if following in landed:
                landed.remove(following)
            else:
                overdue.append(following)
            following += SLOT_MICROS
        state.update((following, clock, sorted(landed)))
        slots = pd.Series(overdue, dtype="int64")
        yield pd.DataFrame({"stream": key[0], "slot": slots, "due_at": slots + wait})

    name = F.col("file_name")
    files = feed_files(listing).select(stream_of(name).alias("own"), F.unix_micros(parse_stamp(stamp_digits(name))).alias("slot"), F.unix_micros("modification_time").alias("landed"))
    # every file moves the clock of both streams, but fills a slot of its own stream only
    both = files.select("*", F.explode(F.array(F.lit(ENGLISH), F.lit(TRANSLATED))).alias("stream"))
    ticks = both.select("stream", "landed", F.when(F.col("own") == F.col("stream"), F.col("slot")).cast("double").alias("slot"))
    alarms = ticks.groupBy("stream").applyInPandasWithState(
        check, "stream string, slot long, due_at long", "following long, clock long, landed array<long>", "append", "NoTimeout"
    )
    return alarms.select("stream", F.timestamp_micros("slot").alias("slot"), F.timestamp_micros("due_at").alias("due_at"))


def start_slot_watch(
    listing: DataFrame, target: str, checkpoint: str, start: dt.datetime, delay: dt.timedelta = dt.timedelta(minutes=60),
    available_now: bool = True, interval: str = "1 minute",
):
    """Write the alarms to ``target`` as they are raised; returns the StreamingQuery."""
    writer = overdue_slots(listing, start, delay).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start(target)
