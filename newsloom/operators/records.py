"""Checks and versions of feed records: unreadable values, re-issued records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from newsloom.functions.decode import PUBTIME_TAG, extras_tag
from newsloom.functions.stamps import parse_stamp
from newsloom.functions.text import drop_last, split_on
from newsloom.operators.decode import article_columns, field, with_fields
from newsloom.schemas import FEED_COLUMNS

ON_ERROR = ("null", "fail")


def _holds_null(value: Column, kind: DataType) -> Column:
    if isinstance(kind, ArrayType):
        return F.coalesce(F.exists(value, lambda v: _holds_null(v, kind.elementType)), F.lit(False))
    if isinstance(kind, StructType):
        return reduce(Column.__or__, (_holds_null(value.getField(f.name), f.dataType) for f in kind))
    return value.isNull()


def _unreadable(name: str, raw: Column, kind: DataType) -> Column:
    """Whether a decoded column holds a NULL that stands for a missing or unreadable value."""
    value = F.col(name)
    if name == "V2ExtrasXML":  # tags may be absent; a time must be readable
        time = extras_tag(raw, PUBTIME_TAG)
        return time.isNotNull() & parse_stamp(time).isNull()
    if name == "V21Counts":  # the offset is optional, but readable if there
        parts = F.transform(drop_last(split_on(raw, ";")), lambda item: split_on(item, "#"))
        offset = F.exists(parts, lambda p: (F.size(p) > 10) & F.get(p, 10).try_cast("int").isNull())
        rest = StructType([f for f in kind.elementType if f.name != "CharOffset"])
        return value.isNotNull() & (offset | _holds_null(value, ArrayType(rest)))
    if name == "V21TransInfo":
        return (F.size(split_on(raw, ";")) == 2) & _holds_null(value, kind)
    return value.isNotNull() & _holds_null(value, kind)


def unreadable_fields(lines: DataFrame) -> DataFrame:
    """One row for each field of a whole line that holds a value which decodes to NULL."""
    decoded = with_fields(lines).where("_fields IS NOT NULL").select("file_name", "_fields", *article_columns())
    kinds = {f.name: f.dataType for f in decoded.schema}
    found = [
        F.when(_unreadable(name, field(i), kinds[name]), F.struct(F.lit(i).alias("field"), field(i).alias("raw")))
        for i, name in enumerate(FEED_COLUMNS)
    ]
    return (
        decoded.select("file_name", field(0).alias("record_id"), F.explode_outer(F.array_compact(F.array(*found))).alias("f"))
        .where("f IS NOT NULL")
        .select("file_name", "record_id", "f.field", "f.raw")
    )


def validate_feed(lines: DataFrame, on_error: str = "null") -> DataFrame:
    """The unreadable fields; with ``on_error='fail'`` the first one found raises an error."""
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, got {on_error!r}")
    found = unreadable_fields(lines)
    if on_error == "fail" and (bad := found.first()):
        raise ValueError(f"{bad['file_name']}: unreadable value in field {bad['field']} of record {bad['record_id']!r}")
    return found


def current_versions(lines: DataFrame) -> DataFrame:
    """The newest line of each record, with the numbers of its different lines and of all.

    Lines with the same record id are one record; without an id, only equal lines are. The
    newest line is in the file whose name sorts last, and there the line that sorts last.
    Equal lines are merged first, so a record issued very often does not fill one task.
    """
    record = F.get(F.col("_fields"), 0)
    return (
        with_fields(lines, ("file_name", "value"))
        .where("_fields IS NOT NULL")
        .groupBy(record.alias("record_id"), "value")
        .agg(F.max("file_name").alias("file_name"), F.count("*").alias("copies"))
        .groupBy("record_id", F.when(F.col("record_id") == "", F.col("value")).alias("unnamed"))
        .agg(
            F.max(F.struct("file_name", "value")).alias("newest"),
            F.count("*").alias("versions"),
            F.sum("copies").alias("copies"),
        )
        .select("record_id", "newest.*", "versions", "copies")
    )
