"""Plain values of Spark rows."""

from pyspark.sql import Row


def plain(value):
    """Spark rows to plain tuples and lists, for comparison with expected values."""
    if isinstance(value, Row):
        return tuple(plain(v) for v in value)
    if isinstance(value, list):
        return [plain(v) for v in value]
    return value
