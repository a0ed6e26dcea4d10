"""Searches over the article table.

Every function takes a DataFrame with the article columns (decoded lines or the lake)
and returns a DataFrame. Matching is exact and case-sensitive: V1 name lists are lower
case and V2 lists keep the article's capitalisation. Membership tests use
``array_contains`` on one projected leaf (``V21AllNames.Name``), so Parquet reads only
that leaf of the nested column.

"By polarity" results are sorted by ``V15Tone.Polarity`` descending; the sort is the
last step, so Spark plans it as a range-partitioned sort of the (small) matches only.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LISTS = ("v1", "v2")
MEDIA_FIELDS = ("share", "related", "social_image", "social_video")


def _number() -> Column:
    return F.col("GkgRecordId.NumberInBatch").alias("NumberInBatch")


def _polarity() -> Column:
    return F.col("V15Tone.Polarity")


def _check_list(which: str) -> None:
    if which not in LISTS:
        raise ValueError(f"list must be 'v1' or 'v2', got {which!r}")


def _by_polarity(df: DataFrame, matches: Column, *cols: Column | str) -> DataFrame:
    return (
        df.where(matches)
        .select(_number(), "V2DocId", *cols, _polarity().alias("_polarity"))
        .orderBy(F.col("_polarity").desc_nulls_last())
        .drop("_polarity")
    )


def project_nested(articles: DataFrame) -> DataFrame:
    """Record-id fields as flat columns, the wrapped document id, and all mentioned names."""
    return articles.select(
        "GkgRecordId.Date",
        "GkgRecordId.Translingual",
        "GkgRecordId.NumberInBatch",
        "V2DocId",
        F.col("V21AllNames.Name").alias("Name"),
    )


def filter_present(articles: DataFrame) -> DataFrame:
    """Articles with a quotation list, showing the quotation texts."""
    return articles.where(F.col("V21Quotations").isNotNull()).select(
        _number(), "V2DocId", F.col("V21Quotations.Quote").alias("Quote")
    )


ARTICLES_VIEW = "gkg_file"

IDENTITY_SQL = (
    "SELECT GkgRecordId, V21Date, V2SrcCollectionId, V2SrcCmnName, V2DocId FROM gkg_file"
)


def sql_view(spark: SparkSession, articles: DataFrame, query: str = IDENTITY_SQL) -> DataFrame:
    """Register the articles as the temporary view ``gkg_file`` and run a SQL query on it."""
    articles.createOrReplaceTempView(ARTICLES_VIEW)
    return spark.sql(query)


def search_gcam(articles: DataFrame, dim: str) -> DataFrame:
    """Articles scored on one content dimension, with persons and tone, lowest tone first.

    Distinct over (record id, document, persons, share image, tone), so repeated lines
    give one row while articles that differ only in their share image stay apart.
    """
    return (
        articles.where(F.array_contains(F.col("V2GCAM.DictionaryDimId"), dim))
        .select(
            "GkgRecordId",
            "V2DocId",
            "V2Persons",
            "V21ShareImg",
            F.col("V15Tone.Tone").alias("Tone"),
        )
        .distinct()
        .orderBy(F.col("Tone").asc_nulls_first())
        .drop("V21ShareImg")
    )


def search_persons(articles: DataFrame, names: Iterable[str], which: str = "v1") -> DataFrame:
    """Articles naming any of the persons, in the plain (v1) or the offset (v2) list."""
    _check_list(which)
    wanted = F.array(*[F.lit(n) for n in names])
    leaf = F.col("V1Persons.V1Person") if which == "v1" else F.col("V2Persons.V1Person")
    return articles.where(F.arrays_overlap(leaf, wanted)).select(
        _number(), "V2DocId", "V1Persons", "V2Persons"
    )


def count_rows(articles: DataFrame, keep: Iterable[Column | str]) -> DataFrame:
    """One row per item of V1Counts (field 5) and V21Counts (field 6), with its position."""
    v1 = F.transform(
        F.col("V1Counts"), lambda c: c.withField("CharOffset", F.lit(None).cast("int"))
    )
    lists = F.array(
        F.struct(F.lit(5).alias("field"), v1.alias("items")),
        F.struct(F.lit(6).alias("field"), F.col("V21Counts").alias("items")),
    )
    staged = articles.select(*keep, F.inline(lists))
    kept = [c for c in staged.columns if c not in ("field", "items")]
    return staged.select(*kept, "field", F.posexplode("items").alias("pos", "c")).select(
        *kept, "field", (F.col("pos") + 1).alias("item"), "c.*"
    )


def search_counts(articles: DataFrame, place: str) -> DataFrame:
    """Every count item (fields 5 and 6) of articles with a field-5 count at the place."""
    matches = articles.where(F.array_contains(F.col("V1Counts.FullName"), place))
    return count_rows(matches, [_number(), "V2DocId"])


def search_themes(articles: DataFrame, theme: str, which: str = "v1") -> DataFrame:
    """Articles carrying a theme in the plain (v1) or the offset (v2) theme list."""
    _check_list(which)
    leaf = F.col("V1Themes.V1Theme") if which == "v1" else F.col("V2EnhancedThemes.V2Theme")
    return articles.where(F.array_contains(leaf, theme)).select(
        _number(), "V2DocId", "V1Themes", "V2EnhancedThemes"
    )


def search_orgs(articles: DataFrame, org: str, which: str = "v1") -> DataFrame:
    """Articles naming an organisation in the plain (v1) or the offset (v2) list."""
    _check_list(which)
    leaf = F.col("V1Orgs.V1Org") if which == "v1" else F.col("V2Orgs.V1Org")
    return articles.where(F.array_contains(leaf, org)).select(
        _number(), "V2DocId", "V1Orgs", "V2Orgs"
    )


def search_locations(articles: DataFrame, place: str) -> DataFrame:
    """Articles mentioning a place (V2 location list)."""
    return articles.where(F.array_contains(F.col("V2Locations.FullName"), place)).select(
        _number(), "V2DocId", "V1Locations", "V2Locations"
    )


def search_co_mentions(articles: DataFrame, places: Iterable[str], name: str) -> DataFrame:
    """Articles mentioning every place and the name, most polarised first."""
    cond = F.array_contains(F.col("V21AllNames.Name"), name)
    for place in places:
        cond = cond & F.array_contains(F.col("V2Locations.FullName"), place)
    return _by_polarity(
        articles,
        cond,
        F.col("V15Tone.Tone").alias("Tone"),
        F.col("V15Tone.Polarity").alias("Polarity"),
        F.col("V21AllNames.Name").alias("Name"),
    )


def search_media(articles: DataFrame, url: str, field: str = "share") -> DataFrame:
    """Articles whose share image is the URL, or whose chosen media list contains it."""
    conditions = {
        "share": F.col("V21ShareImg.V21ShareImg") == F.lit(url),
        "related": F.array_contains(F.col("V21RelImg.V21RelImg"), url),
        "social_image": F.array_contains(F.col("V21SocImage.V21SocImage"), url),
        "social_video": F.array_contains(F.col("V21SocVideo.V21SocVideo"), url),
    }
    if field not in conditions:
        raise ValueError(f"field must be one of {MEDIA_FIELDS}, got {field!r}")
    return _by_polarity(
        articles, conditions[field], "V21ShareImg", "V21RelImg", "V21SocImage", "V21SocVideo"
    )


def search_quotes(articles: DataFrame, quote: str) -> DataFrame:
    """Articles containing the exact quotation, most polarised first."""
    return _by_polarity(
        articles, F.array_contains(F.col("V21Quotations.Quote"), quote), "V21Quotations"
    )


def search_names(articles: DataFrame, name: str) -> DataFrame:
    """Articles mentioning a proper name, most polarised first."""
    return _by_polarity(articles, F.array_contains(F.col("V21AllNames.Name"), name), "V21AllNames")


def search_amounts(articles: DataFrame, obj: str) -> DataFrame:
    """Articles with an amount of the object, showing all their objects and amounts."""
    return _by_polarity(
        articles,
        F.array_contains(F.col("V21Amounts.Object"), obj),
        F.col("V21Amounts.Object").alias("Object"),
        F.col("V21Amounts.Amount").alias("Amount"),
    )


def search_amount_objects(articles: DataFrame, obj: str) -> DataFrame:
    """For articles with an amount of the object: one row per amount item of the article,
    each carrying the article's whole amount list."""
    return (
        articles.where(F.array_contains(F.col("V21Amounts.Object"), obj))
        .select(
            _number(),
            "V2DocId",
            F.explode(F.col("V21Amounts.Object")).alias("col"),
            F.col("V21Amounts.Amount").alias("Amount"),
            _polarity().alias("_polarity"),
        )
        .orderBy(F.col("_polarity").desc_nulls_last())
        .drop("_polarity")
    )


def search_translated(articles: DataFrame) -> DataFrame:
    """Translated articles with their source language and translation engine."""
    return articles.where(F.col("V21TransInfo.Srclc").isNotNull()).select(
        _number(),
        "V2DocId",
        "V21TransInfo",
        F.col("V21TransInfo.Srclc").alias("Srclc"),
        F.col("V21TransInfo.Eng").alias("Eng"),
    )


def search_author(articles: DataFrame, author: str) -> DataFrame:
    """Articles whose whole author string equals the value."""
    return articles.where(F.col("V2ExtrasXML.Author") == F.lit(author)).select(
        _number(), "V2DocId", "V2ExtrasXML"
    )
