"""Decoding jobs: raw feed lines to the typed, nested article table.

Each job takes a DataFrame of feed lines, ``(file_name, value)``, and returns a
DataFrame. ``decode_feed`` gives the whole article record; the per-family jobs return
the raw fields next to the columns decoded from them, for inspection and checks.

A line is split on tabs once. A line without exactly 27 fields is kept as a row whose
raw fields and decoded columns are all NULL, so row counts always equal line counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.decode import decode_field
from newsloom.schemas import FEED_COLUMNS, FIELD_COUNT

_FIELDS = "_fields"

# Field numbers of each column family.
FAMILIES: dict[str, list[int]] = {
    "identity": [0, 1, 2, 3, 4],
    "counts": [5, 6],
    "themes": [7, 8],
    "locations": [9, 10],
    "persons": [11, 12],
    "orgs": [13, 14],
    "tone": [15],
    "dates": [16],
    "gcam": [17],
    "media": [18, 19, 20, 21],
    "quotations": [22],
    "names": [23],
    "amounts": [24],
    "translation": [25],
    "extras": [26],
}


def _fields(value: Column) -> Column:
    """The tab-separated fields of a line, or NULL unless there are exactly 27."""
    parts = F.split(value, "\t", -1)
    return F.when(F.size(parts) == FIELD_COUNT, parts)


def field(i: int) -> Column:
    return F.get(F.col(_FIELDS), i)


def with_fields(lines: DataFrame, keep: Sequence[str] = ("file_name",)) -> DataFrame:
    """Project the kept columns plus the bound array of raw fields."""
    return lines.select(*keep, _fields(F.col("value")).alias(_FIELDS))


def split_records(lines: DataFrame) -> DataFrame:
    """One row per line: file_name and the 27 raw fields named after the article columns."""
    return with_fields(lines).select(
        "file_name", *[field(i).alias(name) for i, name in enumerate(FEED_COLUMNS)]
    )


# Decoded column expressions, built once per process: building the nested expression trees
# costs thousands of calls into the JVM, while an unresolved Column can be reused freely.
_DECODED: dict[str, Column] = {}


def decoded(name: str) -> Column:
    """The decoded article column ``name`` over a frame prepared by ``with_fields``."""
    if name not in _DECODED:
        _DECODED[name] = decode_field(name, field(FEED_COLUMNS.index(name)))
    return _DECODED[name]


def article_columns(names: Sequence[str] = FEED_COLUMNS) -> list[Column]:
    """Decoded article columns over a frame prepared by ``with_fields``."""
    return [decoded(n) for n in names]


def decode_feed(lines: DataFrame, keep: Sequence[str] = ("file_name",)) -> DataFrame:
    """The full article record of every line, next to the kept input columns."""
    return with_fields(lines, keep).select(*keep, *article_columns())


def decode_family(lines: DataFrame, family: str) -> DataFrame:
    """file_name, the family's raw fields ``f<i>`` and its decoded columns."""
    numbers = FAMILIES[family]
    return with_fields(lines).select(
        "file_name",
        *[field(i).alias(f"f{i}") for i in numbers],
        *article_columns([FEED_COLUMNS[i] for i in numbers]),
    )


def count_items(lines: DataFrame) -> DataFrame:
    """One row per event-count item of fields 5 and 6, with its 1-based position.

    Field-5 items have no offset, so their CharOffset is NULL. Empty fields and corrupt
    lines give no rows. The outer generator followed by a filter keeps Catalyst from
    pushing an inferred ``size(items) > 0`` filter, and with it a second decode, below
    the scan.
    """
    v1 = decoded("V1Counts")
    v21 = decoded("V21Counts")
    v1_with_offset = F.transform(v1, lambda c: c.withField("CharOffset", F.lit(None).cast("int")))
    lists = F.array(
        F.struct(F.lit(5).alias("field"), field(5).alias("raw"), v1_with_offset.alias("items")),
        F.struct(F.lit(6).alias("field"), field(6).alias("raw"), v21.alias("items")),
    )
    return (
        with_fields(lines)
        .select("file_name", F.inline(lists))
        .select("file_name", "field", "raw", F.posexplode_outer("items").alias("pos", "c"))
        .where(F.col("pos").isNotNull())
        .select("file_name", "field", "raw", (F.col("pos") + 1).alias("item"), "c.*")
    )


def corrupt_lines(lines: DataFrame) -> DataFrame:
    """Lines that do not split into 27 fields, with their file and field count."""
    count = F.size(F.split(F.col("value"), "\t", -1))
    return lines.select("file_name", "value", count.alias("field_count")).where(
        F.col("field_count") != FIELD_COUNT
    )


# DuckDB SQL over ``feed_lines``: lines that do not split into the 27 feed fields.
CORRUPT_LINES_SQL = """
SELECT file_name, value, len(string_split(value, chr(9))) AS field_count
FROM feed_lines
WHERE len(string_split(value, chr(9))) <> 27
"""
