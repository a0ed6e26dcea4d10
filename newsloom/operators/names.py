"""Bring together the spellings of one person or organisation."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from newsloom.operators.components import connected_components

#: Shorter forms are linked only if they are equal.
LEAST_CHARACTERS = 8

KINDS = {"person": ("V1Persons.V1Person", "V2Persons.V1Person"), "org": ("V1Orgs.V1Org", "V2Orgs.V1Org")}


@F.pandas_udf(StringType())
def plain_form(names: pd.Series) -> pd.Series:
    """Names without accents, capitals and extra white space."""
    def form(name: str) -> str:
        letters = (c for c in unicodedata.normalize("NFKD", name) if unicodedata.category(c) != "Mn")
        return re.sub(r"\s+", " ", "".join(letters).lower()).strip()

    return names.map(form)


def spellings(articles: DataFrame) -> DataFrame:
    """Every name of a person or organisation with the number of articles that hold it."""
    names = lambda leaf: F.coalesce(F.col(leaf), F.array().cast("array<string>"))
    found = [
        F.struct(F.lit(kind).alias("kind"), F.array_compact(F.array_union(*map(names, leaves))).alias("names"))
        for kind, leaves in KINDS.items()
    ]
    return (
        articles.select(F.inline(F.array(*found)))
        .select("kind", F.explode("names").alias("spelling"))
        .where("spelling <> ''")
        .groupBy("kind", "spelling")
        .agg(F.count("*").alias("articles"))
    )


def _node(form: Column) -> Column:
    return F.struct("kind", form.alias("form"))


def form_links(forms: DataFrame) -> DataFrame:
    """Links that join all forms of a kind which differ by one character.

    Forms with one character replaced are equal once it is left out, at the same place; those
    are linked to the first of them. A form with one character more equals the other one
    without it. So no two forms are ever compared, however many share most of their letters.
    """
    long = forms.where(F.length("form") >= LEAST_CHARACTERS)
    place = F.explode(F.sequence(F.lit(1), F.length("form"))).alias("place")
    left_out = long.select("kind", "form", place).withColumn("rest", F.expr("concat(left(form, place - 1), substring(form, place + 1))"))
    first = left_out.groupBy("kind", "place", "rest").agg(F.min("form").alias("first"), F.max("form").alias("last")).where("first < last")
    replaced = left_out.join(first, ["kind", "place", "rest"]).where("form <> first").select(_node(F.col("form")).alias("a"), _node(F.col("first")).alias("b"))
    shorter = long.select("kind", F.col("form").alias("rest"))
    added = left_out.select("kind", "form", "rest").join(shorter, ["kind", "rest"]).select(_node(F.col("form")).alias("a"), _node(F.col("rest")).alias("b"))
    return replaced.union(added)


def resolve_names(articles: DataFrame) -> DataFrame:
    """One name for all spellings of a person or organisation: the one in most articles.

    Spellings belong together if their plain forms are equal, or differ by one character and
    have eight or more, directly or through others.
    """
    found = spellings(articles).withColumn("form", plain_form("spelling"))
    groups = connected_components(form_links(found.select("kind", "form").distinct()))
    node = _node(F.col("form"))
    named = found.join(groups, node == F.col("node"), "left").withColumn("own", F.coalesce("component", node))
    best = F.min(F.struct((-F.col("articles")).alias("n"), "spelling"))["spelling"]
    names = named.groupBy("own").agg(best.alias("name"), F.count("*").alias("spellings"))
    return named.join(names, "own").select("kind", "spelling", "articles", "name", "spellings")
