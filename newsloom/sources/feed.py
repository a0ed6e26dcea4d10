"""Reading raw feed files.

Feed files are headerless text, one article per line, named ``<stamp>.gkg.csv`` or
``<stamp>.translation.gkg.csv``. The text source splits files into lines in parallel
(many small files are packed into one task, large files are split), and the file's base
name comes from the ``_metadata`` column, so no Python touches the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_GLOB = "*.gkg.csv"


def feed_line_columns(df: DataFrame) -> DataFrame:
    """(file_name, value) from a text-source frame; invalid UTF-8 becomes U+FFFD."""
    return df.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.make_valid_utf8(F.col("value")).alias("value"),
    )


def scan_feed(spark: SparkSession, paths: str | Sequence[str], prefix: str = "") -> DataFrame:
    """Lines of every feed file under the paths, tagged with the file's base name.

    ``prefix`` chooses the file system (``file://``, ``hdfs://...``, an object-store
    bucket); it is put in front of every path. Empty lines are kept; only the newline
    ends a line, so a carriage return stays part of its line.
    """
    if isinstance(paths, str):
        paths = [paths]
    reader = spark.read.format("text").option("lineSep", "\n").option("pathGlobFilter", FEED_GLOB)
    return feed_line_columns(reader.load([f"{prefix}{p}" for p in paths]))
