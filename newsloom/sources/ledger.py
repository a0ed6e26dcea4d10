"""Ledger storage: immutable versions under one root folder.

A version ``<root>/v=<time>-<id>/`` is a Parquet folder that holds a whole ledger. It becomes
current once its write commits (it then holds ``_SUCCESS``), and the newest such version
counts. A version being read is never overwritten, so a crash leaves either the old or the
new ledger whole. New rows are appended to the current version as one file, so readers see
all of them or none.

Besides the ledger's own columns a stored row names the lake load that holds the file's rows
(``load``, null if it has none) and whether it still counts (``current``). Rows that a later
load replaced stay, so that the later load can be taken back (``undone``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.schemas import LEDGER_COLUMNS, LEDGER_SCHEMA
from newsloom.sources.storage import child_folders, exists, version_name

STORED_DDL = f"{LEDGER_SCHEMA}, load string, current boolean, undone boolean"


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest version that was written whole."""
    for name in reversed(child_folders(spark, root)):
        if name.startswith("v=") and exists(spark, f"{root}/{name}/_SUCCESS"):
            return f"{root}/{name}"
    return None


def stored_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the current version, replaced ones included."""
    version = current_version(spark, root)
    rows = spark.read.schema(STORED_DDL).parquet(version) if version else spark.createDataFrame([], STORED_DDL)
    return rows.withColumn("current", F.coalesce("current", F.lit(True))).withColumn("undone", F.coalesce("undone", F.lit(False)))


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The current ledger, or an empty typed ledger on the first run."""
    return stored_ledger(spark, root).where("current").select(*LEDGER_COLUMNS)


def stored_rows(ledger: DataFrame) -> DataFrame:
    """Ledger rows with the columns of stored ones; rows count unless they say otherwise."""
    more = {"load": F.lit(None).cast("string"), "current": F.lit(True), "undone": F.lit(False)}
    return ledger.select(*LEDGER_COLUMNS, *(c if c in ledger.columns else value.alias(c) for c, value in more.items()))


def write_ledger_version(ledger: DataFrame, root: str) -> str:
    """Write a complete new ledger version and return its path; it becomes current on commit."""
    return write_version(stored_rows(ledger), root)


def write_version(rows: DataFrame, root: str) -> str:
    """Write a whole table as a new version under ``root``; it becomes current on commit."""
    path = f"{root}/{version_name()}"
    rows.write.mode("errorifexists").parquet(path)
    return path


def append_rows(rows: DataFrame, root: str) -> None:
    """Add rows to the current version, all at once: a single file appears when it is complete."""
    version = current_version(rows.sparkSession, root)
    stored_rows(rows).coalesce(1).write.mode("append").parquet(version)
