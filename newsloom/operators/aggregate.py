"""Aggregations over the article table.

All of them are algebraic (count, max, sum of moments, quantile sketches), so Spark
combines rows map-side before the shuffle: a hot key, such as one theme carried by a
third of all articles, reaches the reducer as one partial row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions.stamps import day_of, stream_of, utc_time
from newsloom.sources.codebook import read_codebook


def rows_per_file(articles: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Articles per record stamp and stream flag, stamped with the load time.

    The group follows the record id, not the file it came in: a re-issued record counts
    toward its own earlier stamp. Corrupt lines form one group with NULL keys.
    """
    return (
        articles.groupBy(
            F.col("GkgRecordId.Date").alias("gkg_record_id_a"),
            F.col("GkgRecordId.Translingual").alias("translingual_a"),
        )
        .agg(F.count(F.lit(1)).alias("total_rows"))
        .select(
            "gkg_record_id_a",
            "translingual_a",
            F.date_trunc("second", utc_time(run_time)).alias("etl_timestamp"),
            "total_rows",
        )
    )


def gcam_max_score(articles: DataFrame) -> DataFrame:
    """Highest score of each content dimension over all articles, highest first.

    The outer generator keeps Catalyst from inferring a ``size(V2GCAM) > 0`` filter and
    pushing it, with the whole dimension decoder, below the scan's exchange; the NULL rows
    it adds for articles without scores are dropped right after.
    """
    return (
        articles.select(F.inline_outer("V2GCAM"))
        .where(F.col("DictionaryDimId").isNotNull())
        .groupBy("DictionaryDimId")
        .agg(F.max("Score").alias("highest_score"))
        .orderBy(F.col("highest_score").desc_nulls_last(), "DictionaryDimId")
    )


def codebook_names(codebook_lines: DataFrame) -> DataFrame:
    """One codebook row per Variable: the one whose (ValueType, DictionaryHumanName,
    DimensionHumanName) sorts first."""
    first = F.min(F.struct("ValueType", "DictionaryHumanName", "DimensionHumanName"))
    return (
        read_codebook(codebook_lines)
        .groupBy("Variable")
        .agg(first.alias("n"))
        .select("Variable", "n.*")
    )


def gcam_max_score_named(articles: DataFrame, codebook_lines: DataFrame) -> DataFrame:
    """gcam_max_score with each dimension's value type and names from the codebook.

    The codebook is reduced to one row per variable before the join, so the join is
    many-to-one and never multiplies rows; keys missing from the codebook keep NULL names.
    """
    scores = gcam_max_score(articles)
    named = scores.join(
        codebook_names(codebook_lines),
        scores["DictionaryDimId"] == F.col("Variable"),
        "left",
    )
    return named.select(
        "DictionaryDimId",
        "highest_score",
        "ValueType",
        "DictionaryHumanName",
        "DimensionHumanName",
    ).orderBy(F.col("highest_score").desc_nulls_last(), "DictionaryDimId")


def theme_daily_counts(articles: DataFrame, file_column: str = "file_name") -> DataFrame:
    """Articles per theme, stream and file day; an article counts once per theme."""
    themes = F.array_distinct(
        F.filter(F.col("V2EnhancedThemes.V2Theme"), lambda t: t != F.lit(""))
    )
    name = F.col(file_column)
    return (
        articles.select(
            F.explode_outer(themes).alias("theme"),
            stream_of(name).alias("stream"),
            day_of(name).alias("day"),
        )
        .where(F.col("theme").isNotNull())
        .groupBy("theme", "stream", "day")
        .agg(F.count(F.lit(1)).alias("articles"))
    )


# Numeric scalar leaves summarised by profile_articles.
PROFILE_LEAVES = [
    "GkgRecordId.Date",
    "GkgRecordId.NumberInBatch",
    "V15Tone.Tone",
    "V15Tone.PositiveScore",
    "V15Tone.NegativeScore",
    "V15Tone.Polarity",
    "V15Tone.ActivityRefDensity",
    "V15Tone.SelfGroupRefDensity",
    "V15Tone.WordCount",
]

# Relative rank error of the quartile sketch (1 / accuracy).
QUARTILE_ACCURACY = 100_000


def profile_articles(articles: DataFrame) -> DataFrame:
    """Row count and, per numeric leaf, count, mean, sample stddev, min, max and quartiles.

    One aggregation computes every statistic of every leaf; quartiles come from a
    mergeable sketch, so no leaf is ever sorted or collected in one place.
    """
    stats = []
    for i, leaf in enumerate(PROFILE_LEAVES):
        x = F.col(leaf).cast("double")
        stats.append(
            F.struct(
                F.lit(leaf).alias("column"),
                F.count(x).alias("count"),
                F.avg(x).alias("mean"),
                F.stddev_samp(x).alias("stddev"),
                F.min(x).alias("min"),
                F.max(x).alias("max"),
                F.percentile_approx(x, [0.25, 0.5, 0.75], QUARTILE_ACCURACY).alias("q"),
            ).alias(f"s{i}")
        )
    summary = articles.agg(F.count(F.lit(1)).alias("rows"), *stats)
    leaves = F.array(*[F.col(f"s{i}") for i in range(len(PROFILE_LEAVES))])
    return summary.select("rows", F.explode(leaves).alias("s")).select(
        "s.column",
        "rows",
        "s.count",
        "s.mean",
        F.when(F.col("s.count") >= 2, F.col("s.stddev")).alias("stddev"),
        "s.min",
        "s.max",
        F.get("s.q", 0).alias("p25"),
        F.get("s.q", 1).alias("p50"),
        F.get("s.q", 2).alias("p75"),
    )
