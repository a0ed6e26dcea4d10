"""The network of people and organisations that articles mention together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.stamps import day_of
from newsloom.operators.news import distinct_texts
from newsloom.sources.storage import cut_lineage

DAMPING = 0.85


def _entities(kind: str, names: Column) -> Column:
    return F.transform(distinct_texts(names), lambda n: F.struct(F.lit(kind).alias("kind"), n.alias("name")))


def entity_network(articles: DataFrame) -> DataFrame:
    """One row per pair of people or organisations that some article mentions together.

    A pair's first member sorts first by kind and name. Pairs are made within one article
    at a time and combined before the shuffle, so a tie that many articles repeat is cheap.
    """
    both = F.concat(_entities("person", F.col("V2Persons.V1Person")), _entities("org", F.col("V2Orgs.V1Org")))
    return (
        articles.select(
            F.array_sort(both).alias("entities"),
            F.col("V15Tone.Tone").alias("tone"),
            day_of(F.col("file_name")).alias("day"),
        )
        .select("*", F.posexplode_outer("entities").alias("place", "a"))
        .select("a", "tone", "day", F.explode(F.expr("slice(entities, place + 2, size(entities))")).alias("b"))
        .groupBy(
            F.col("a.kind").alias("kind_a"),
            F.col("a.name").alias("name_a"),
            F.col("b.kind").alias("kind_b"),
            F.col("b.name").alias("name_b"),
        )
        .agg(
            F.count("*").alias("articles"),
            F.avg("tone").alias("mean_tone"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )


def rank_entities(network: DataFrame, precision: float = 1e-6) -> DataFrame:
    """Weighted PageRank of a network's members, each within ``precision`` of its exact score.

    Ties run both ways, so the iteration has real eigenvalues within the damping factor.
    Chebyshev steps, which mix in the scores of the step before, then need about a quarter
    of the plain steps. Relative to a member's share of all weight, no step enlarges the
    largest error; what a step still changes therefore bounds the distance to the solution.
    Every step moves all ties, so members have numbers in them, and names only join the result.
    """
    a, b = F.struct(F.col("kind_a").alias("kind"), F.col("name_a").alias("name")), F.struct(F.col("kind_b").alias("kind"), F.col("name_b").alias("name"))
    pairs = cut_lineage(network.select(a.alias("a"), b.alias("b"), "articles"))
    ends = pairs.select(F.explode(F.array("a", "b")).alias("entity"), "articles")
    members = cut_lineage(
        ends.groupBy("entity").agg(F.count("*").alias("ties"), F.sum("articles").alias("weight")).withColumn("x", F.monotonically_increasing_id())
    )
    count, total = members.agg(F.count("*"), F.sum("weight")).first()
    if not count:
        return members.select("entity.kind", "entity.name", "ties", F.lit(0.0).alias("score"))
    number = lambda end, own: members.select(F.col("entity").alias(end), F.col("x").alias(own))
    one_way = pairs.join(number("a", "x"), "a").join(number("b", "y"), "b")
    ways = F.array(F.struct("x", "y", "articles"), F.struct(F.col("y").alias("x"), F.col("x").alias("y"), "articles"))
    ties = cut_lineage(one_way.select(F.inline(ways)))
    part = F.col("weight") / total
    scores = cut_lineage(members.select("x", "weight", part.alias("score"), part.alias("before")))
    base, mix = (1 - DAMPING) / count, 1.0
    while True:
        given = scores.select(F.col("x").alias("y"), (F.col("score") / F.col("weight")).alias("given"))
        received = ties.join(given, "y").groupBy("x").agg((base + DAMPING * F.sum(F.col("given") * F.col("articles"))).alias("next"))
        step = cut_lineage(scores.join(received, "x"))
        change, scale = step.agg(
            F.max(F.abs(F.col("next") - F.col("score")) / F.col("weight")),
            F.max(F.col("weight") / F.greatest("score", F.lit(base))),
        ).first()
        if change * scale / (1 - DAMPING) < precision / 2:
            ranked = members.join(step.select("x", F.col("next").alias("score")), "x")
            return ranked.select("entity.kind", "entity.name", "ties", "score").orderBy(F.desc("score"))
        mixed = mix * (F.col("next") - F.col("before")) + F.col("before")
        scores = step.select("x", "weight", mixed.alias("score"), F.col("score").alias("before"))
        mix = 1 / (1 - DAMPING**2 / 2) if mix == 1.0 else 1 / (1 - DAMPING**2 * mix / 4)
