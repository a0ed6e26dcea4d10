"""The Spark decoder against the plain-Python decoder, line by line, on whole tables."""

import os

import pytest

from row_values import plain
from newsloom.operators import decode
from newsloom.schemas import FEED_COLUMNS
from plain_decoder import decode_line


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_line_matches_plain_decoder(spark, data_dir, folder):
    lines = spark.read.parquet(os.path.join(data_dir, folder, "feed_lines.parquet"))
    rows = decode.decode_feed(lines, keep=("file_name", "value")).collect()
    assert len(rows) == lines.count()
    mismatches = []
    for row in rows:
        expected = decode_line(row["value"])
        for name in FEED_COLUMNS:
            got = plain(row[name])
            want = None if expected is None else expected[name]
            if got != want:
                mismatches.append((name, row["value"][:80], got, want))
    assert not mismatches, mismatches[:5]


def test_corrupt_lines_are_kept_as_null_rows(spark, data_dir):
    lines = spark.read.parquet(os.path.join(data_dir, "sf0.01", "feed_lines.parquet"))
    corrupt = decode.corrupt_lines(lines)
    decoded = decode.decode_feed(lines.join(corrupt.select("value").distinct(), "value", "left_semi"))
    for row in decoded.collect():
        assert all(row[c] is None for c in FEED_COLUMNS)
    assert corrupt.where("field_count = 27").count() == 0
