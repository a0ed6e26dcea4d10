"""Readers for the loader's input tables when they are kept as Parquet in one folder.

A deployment that lands raw files reads them with ``newsloom.sources.feed`` and
``newsloom.sources.inventory``; these readers serve the same rows from tables:

* ``feed_lines``: ``(file_name, value)``, one row per line of a landed feed file;
* ``landed_files``: ``(path, length, modification_time)``, the landing folder listing;
* ``feed_manifests``: ``(list_name, value)``, lines of the published file lists;
* ``load_ledger``: the ledger left by an earlier load;
* ``dimension_codebook``: ``value``, raw lines of the content-dimension codebook.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("feed_lines", "landed_files", "feed_manifests", "load_ledger", "dimension_codebook")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}; expected one of {TABLES}")
    return spark.read.parquet(table_path(folder, name))


def feed_lines(spark: SparkSession, folder: str, tasks: int | None = None) -> DataFrame:
    """The feed lines; ``tasks`` deals them out anew, for a table that scans as too few tasks."""
    lines = read_table(spark, folder, "feed_lines")
    return lines.repartition(tasks) if tasks else lines


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_files")


def feed_manifests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_manifests")


def load_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "load_ledger")


def dimension_codebook(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dimension_codebook")
