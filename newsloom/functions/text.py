"""String and array helpers shared by the decoders, all native Spark expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_on(col: Column, delimiter: str) -> Column:
    """Split on a literal delimiter and keep every item, empty ones included."""
    return F.split(col, re.escape(delimiter), -1)


def drop_last(arr: Column) -> Column:
    """Remove the final item of an array, whether it is empty or not.

    The feed ends some lists with a delimiter, so the last item is usually empty;
    a list written without the trailing delimiter loses its real last item.
    """
    return F.slice(arr, F.lit(1), F.size(arr) - 1)


def filled(col: Column) -> Column:
    """True for a present, non-empty field."""
    return col.isNotNull() & (col != F.lit(""))


def base_name(path: Column) -> Column:
    """Text after the last slash of a path or URL."""
    return F.substring_index(path, "/", -1)


def token(col: Column, delimiter: str, n: int) -> Column:
    """The n-th (1-based) token of a string, or NULL when it has fewer tokens."""
    return F.get(split_on(col, delimiter), n - 1)
