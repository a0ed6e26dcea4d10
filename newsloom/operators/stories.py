"""Link articles to earlier ones on the same story, by the names and places they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.operators.decode import decode_feed
from newsloom.operators.news import distinct_texts
from newsloom.operators.records import current_versions
from newsloom.sources.storage import cut_lineage

DAYS = 3
SHARED = 3
MICROS = DAYS * 86_400 * 1_000_000


def marked_articles(lines: DataFrame) -> DataFrame:
    """Current articles with a date and their marks as numbers, the rarest first.

    Only articles with enough marks to resemble another one are kept.
    """
    numbers = lambda kind, leaf: F.transform(distinct_texts(F.col(leaf)), lambda mark: F.xxhash64(F.lit(kind), mark))
    marks = [numbers("name", "V21AllNames.Name"), numbers("place", "V2Locations.FullName")]
    newest = current_versions(lines).where("record_id <> ''").select("file_name", "value", "record_id")
    articles = cut_lineage(
        decode_feed(newest, keep=("record_id",))
        .select("record_id", F.col("V2SrcCmnName.V2SrcCmnName").alias("source"), F.unix_micros("V21Date.V21Date").alias("at"), F.concat(*marks).alias("marks"))
        .where(f"at IS NOT NULL AND size(marks) >= {SHARED}")
    )
    each = articles.select("record_id", F.explode("marks").alias("mark"))
    held = each.join(each.groupBy("mark").agg(F.count("*").alias("n")), "mark")
    ranked = held.groupBy("record_id").agg(F.array_sort(F.collect_list(F.struct("n", "mark")))["mark"].alias("marks"))
    return cut_lineage(articles.drop("marks").join(ranked, "record_id"))


def follow_stories(lines: DataFrame) -> DataFrame:
    """The earlier article that each article resembles most, from the three days before it.

    Two articles resemble each other if they share three marks or more, and half of all marks
    that either has. An article must then share one of its rarest marks with the other one: so
    many that fewer than it needs are left. Articles meet on those only, by days, and each pair
    is compared once, at the first such mark. So a name that most articles hold brings few of
    them together.
    """
    size = F.size("marks")
    need = F.greatest(F.lit(SHARED), F.ceil(size / 2))
    articles = marked_articles(lines).withColumn("rare", F.slice("marks", F.lit(1), (size - need + 1).cast("int"))).withColumn("span", F.floor(F.col("at") / MICROS))
    later = articles.select("*", F.explode("rare").alias("mark")).alias("b")
    spans = F.explode(F.array(F.col("span"), F.col("span") + 1)).alias("meets")
    earlier = articles.select("*", F.explode("rare").alias("mark")).select("*", spans).alias("a")
    met = later.join(earlier, F.expr(
        f"a.mark = b.mark AND a.meets = b.span AND a.at < b.at AND b.at - a.at <= {MICROS}"
        " AND 2 * size(a.marks) >= size(b.marks) AND 2 * size(b.marks) >= size(a.marks)"
        " AND array_intersect(b.rare, a.rare)[0] = b.mark"
    ))
    shared = F.size(F.array_intersect("a.marks", "b.marks"))
    compared = met.select(
        F.col("b.record_id"), F.col("b.source"), F.col("b.at"), F.col("a.record_id").alias("earlier"), F.col("a.source").alias("earlier_source"),
        F.col("a.at").alias("earlier_at"), shared.alias("shared"), (F.size("a.marks") + F.size("b.marks") - shared).alias("every"),
    ).where(f"shared >= {SHARED} AND 2 * shared >= every")
    best = F.min(F.struct((-F.col("shared") / F.col("every")).alias("unlike"), (-F.col("earlier_at")).alias("before"), "earlier", "earlier_source"))
    return compared.groupBy("record_id", "source", "at").agg(best.alias("best")).select(
        "record_id", "source", F.col("best.earlier").alias("earlier_record_id"), "best.earlier_source",
        (-F.col("best.unlike")).alias("likeness"), F.expr("(at + best.before) div 1000000").alias("delay"),
    )
