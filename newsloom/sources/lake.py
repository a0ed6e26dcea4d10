"""Reading the article lake.

The lake is Parquet under ``<root>/load=<id>/version=<eng|translingual>/year=<y>/month=<m>/day=<d>/``.
Each load has a folder of its own. Stream and day come from the feed file's name, never from
the record, and every row keeps ``source_file``, the base name of the feed file it was decoded
from. Filters on the partition columns prune folders before any file is opened.

The ledger in ``<root>/_ledger`` says which load holds each file's rows. Readers follow it, so
a load appears at once when its ledger rows do, however many files it has, and nothing is ever
moved. Data of loads that broke off or were replaced is not read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.schemas import LAKE_DDL
from newsloom.sources.ledger import stored_ledger

PARTITION_DDL = "version string, year int, month int, day int"
STORED_DDL = f"{LAKE_DDL}, load string, {PARTITION_DDL}"


def ledger_of(root: str) -> str:
    return f"{root}/_ledger"


def lake_day(prefix: str = "") -> Column:
    return F.make_date(F.col(f"{prefix}year"), F.col(f"{prefix}month"), F.col(f"{prefix}day"))


def scan_loads(spark: SparkSession, root: str, loads: list[str], places: bool = False) -> DataFrame:
    """All rows of these loads; ``places`` adds each row's data file and its number there."""
    if not loads:
        rows = spark.createDataFrame([], f"{STORED_DDL}, file string, place long")
        return rows if places else rows.drop("file", "place")
    rows = spark.read.schema(STORED_DDL).option("basePath", root).parquet(*(f"{root}/load={load}" for load in loads))
    return rows.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")) if places else rows


def valid_loads(ledger: DataFrame) -> dict[str, bool]:
    """Loads with rows that count, and whether all of their rows do.

    There is one for each load since the lake's files were last merged
    (``newsloom.plans.upkeep``), which keeps them few.
    """
    by_load = ledger.where("load IS NOT NULL").groupBy("load").agg(F.max("current").alias("valid"), F.min("current").alias("whole"))
    return {r["load"]: r["whole"] for r in by_load.where("valid").collect()}


def only_current(rows: DataFrame, ledger: DataFrame, loads: dict[str, bool], file_column: str = "source_file") -> DataFrame:
    """Leave out rows of files that a valid load holds but that other loads replaced."""
    partly = [load for load, whole in loads.items() if not whole]
    if not partly:
        return rows
    pairs = ledger.where(F.col("load").isin(partly)).groupBy("load", F.col("file_name").alias(file_column))
    replaced = pairs.agg(F.max("current").alias("current")).where("NOT current")
    return rows.join(replaced, ["load", file_column], "left_anti").select(*rows.columns)


def valid_rows(spark: SparkSession, root: str, places: bool = False) -> DataFrame:
    """The lake's rows with the load that holds them; only folders of valid loads are listed."""
    ledger = stored_ledger(spark, ledger_of(root))
    loads = valid_loads(ledger)
    return only_current(scan_loads(spark, root, list(loads), places), ledger, loads)


def scan_lake(spark: SparkSession, root: str) -> DataFrame:
    """All lake rows with the partition columns, read with the fixed lake schema."""
    return valid_rows(spark, root).drop("load")


def _day_key(day: dt.date) -> int:
    return day.year * 10_000 + day.month * 100 + day.day


def day_range(first: dt.date, last: dt.date) -> Column:
    """A partition predicate for ``first <= day <= last`` that prunes folders."""
    key = F.col("year") * 10_000 + F.col("month") * 100 + F.col("day")
    years = F.col("year").between(first.year, last.year)
    return years & key.between(_day_key(first), _day_key(last))


def read_lake(spark: SparkSession, root: str, stream: str, day: dt.date) -> DataFrame:
    """Article rows of one stream and one day, with source_file."""
    lake = scan_lake(spark, root)
    wanted = (
        (F.col("version") == stream)
        & (F.col("year") == day.year)
        & (F.col("month") == day.month)
        & (F.col("day") == day.day)
    )
    return lake.where(wanted).drop("version", "year", "month", "day")
