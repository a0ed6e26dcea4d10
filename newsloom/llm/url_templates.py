"""Judge web addresses by rules and by templates learnt from the addresses they cover.

Each host gets a tree of path templates, as deep as its paths. A segment that is rare among
its siblings is variable and becomes a wildcard. Branches whose share of blocked addresses differs from
their siblings' by no more than chance are merged with them. A template is rejected if its
smoothed share of addresses blocked by rules passes a limit, so an address that no rule
names shares the fate of those built like it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.sources.storage import cut_lineage

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``block`` or ``allow`` for a host, its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both empty without ``://``."""
    start = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def first_rule(rules: list[UrlRule], host: Column, path: Column, value) -> Column:
    """``value(rule)`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.lit(value(rule))).otherwise(found)
    return found


def path_templates(shapes: DataFrame, min_count: int, min_share: float, enough: int) -> DataFrame:
    """Give each path (``host``, ``steps``, ``n`` addresses) its ``template``, segment by segment.

    A segment stays literal if ``min_count`` addresses and ``min_share`` of those beside it have
    it, or ``enough`` addresses anyway; else it becomes ``*``. A branch is finished at once if
    it has too few addresses for any literal, or only one path left, so the number of steps
    follows where paths still branch and not how long they are.
    """
    node, done = ["host", "template"], []
    open_paths = cut_lineage(shapes.withColumn("template", F.array().cast("array<string>")))
    while not open_paths.isEmpty():
        rest = F.slice("steps", F.size("template") + 1, F.size("steps"))
        placed = open_paths.withColumn("rest", rest).withColumn("step", F.coalesce(F.get("rest", F.lit(0)), F.lit("")))
        key = F.xxhash64("rest")
        among = placed.groupBy(*node).agg(F.sum("n").alias("among"), (F.min(key) == F.max(key)).alias("single"))
        own = placed.groupBy(*node, "step").agg(F.sum("n").alias("own")).join(among, node)
        literal = (F.col("own") >= min_count) & ((F.col("own") >= min_share * F.col("among")) | (F.col("own") >= enough))
        ended = (F.col("step") == "") | F.col("single") | (F.col("among") < min_count)
        last = F.when(F.col("among") < min_count, F.transform("rest", lambda _: F.lit("*"))).otherwise(F.col("rest"))
        joined = placed.join(own.select(*node, "step", "among", "single", literal.alias("literal")), [*node, "step"])
        grown = F.concat("template", F.when(ended, last).otherwise(F.array(F.when(F.col("literal"), F.col("step")).otherwise("*"))))
        step = cut_lineage(joined.select("host", "steps", "n", "blocked", grown.alias("template"), ended.alias("ended")))
        done.append(step.where("ended").drop("ended"))
        open_paths = step.where("NOT ended").drop("ended")
    return reduce(DataFrame.union, done, open_paths)


def judge_urls(
    pages: DataFrame,
    rules: list[UrlRule],
    id_col: str = "page_id",
    url_col: str = "url",
    depth: int | None = None,
    min_share: float = 0.02,
    min_count: int = 3,
    enough: int = 100,
    chance: float = 2.0,
    weight: float = 5.0,
    limit: float = 0.5,
) -> DataFrame:
    """``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``blocked_share`` per address.

    The longest fitting rule decides; else the address's template does. All segments of a path
    count, or its first ``depth``. For ``min_share``, ``min_count`` and ``enough`` see
    ``path_templates``. ``chance`` is the number of
    standard errors within which branches merge, ``weight`` the number of addresses that
    the host's share counts for in smoothing. A null address, or one without ``://``, has an
    empty host and path and is allowed unless a rule fits. Repeated rows are judged alike;
    other columns are ignored.
    """
    url = F.col(url_col)
    host, path = host_and_path(url)
    rows = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", first_rule(rules, F.col("host"), F.col("path"), lambda r: r.text))
    rows = rows.withColumn("ruled", first_rule(rules, F.col("host"), F.col("path"), lambda r: r.verdict))
    steps = F.filter(F.split("path", "/"), lambda s: s != "")
    rows = cut_lineage(rows.withColumn("steps", steps if depth is None else F.slice(steps, 1, depth)))
    blocked = F.sum(F.when(F.col("ruled") == "block", 1).otherwise(0)).alias("blocked")
    shapes = path_templates(rows.groupBy("host", "steps").agg(F.count("*").alias("n"), blocked), min_count, min_share, enough)

    hosts = shapes.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("blocked").alias("host_blocked"))
    branches = shapes.groupBy("host", "template").agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked")).join(hosts, "host")
    usual = F.col("host_blocked") / F.col("host_n")
    error = F.sqrt(usual * (1 - usual) / F.col("n"))
    alike = F.abs(F.col("blocked") / F.col("n") - usual) <= chance * error
    own = (F.col("blocked") + weight * usual) / (F.col("n") + weight)
    named = F.concat("host", F.lit("/"), F.array_join("template", "/"))
    branches = branches.select(
        "host",
        "template",
        F.when(alike, F.concat("host", F.lit("/**"))).otherwise(named).alias("named"),
        F.when(alike, usual).otherwise(own).alias("blocked_share"),
    )
    judged = shapes.select("host", "steps", "template").join(branches, ["host", "template"]).drop("template")
    return rows.join(judged, ["host", "steps"], "left").select(
        F.col("id").alias(id_col), "host", "path", "rule",
        F.coalesce("ruled", F.when((F.col("host") != "") & (F.col("blocked_share") >= limit), "block").otherwise("allow")).alias("verdict"),
        F.col("named").alias("template"), "blocked_share",
    )
