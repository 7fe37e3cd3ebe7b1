"""URL filter: fixed rules first, then a tree of path templates per host that extends them to urls without a rule.

Urls that a rule decides are the labels. The tree follows the segments of a path. Digits, and segments with many different
values below one parent, become wildcards; sibling branches whose labels tell them apart no better than chance are merged.
A template is rejected when nearly all labelled urls below it are blocked. So `/fr` and `/fr.html` fall with a blocked `/fr/`,
while a branch without labels stays allowed.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.storage import shared_folder

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A verdict for a host, its subdomains and all paths that start like `place`, for example `example.com/en/`."""

    verdict: str
    place: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What lies between the first `://` and the query or fragment; both are empty without a `://`."""
    url = F.coalesce(url, F.lit(""))
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(F.substring_index(F.substring(url, F.instr(url, F.lit("://")) + 3, F.length(url)), "?", 1), "#", 1)).otherwise("")
    host = F.substring_index(rest, "/", 1)
    return F.translate(host, UPPER, LOWER), F.substring(rest, F.length(host) + 1, F.length(rest))


def matching_rule(host: Column, path: Column, rules: Iterable[Rule]) -> Column:
    """The longest rule that fits, as a struct of place and verdict, or null. The rules are a short list."""
    found = [F.lit(None).cast("struct<place: string, verdict: string>")]
    for rule in sorted(rules, key=lambda r: (-len(r.place), r.place)):
        name, slash, start = rule.place.partition("/")
        fits = F.endswith(F.concat(F.lit("."), host), F.lit(f".{name}")) & F.startswith(path, F.lit(slash + start))
        found.insert(-1, F.when(fits, F.struct(F.lit(rule.place).alias("place"), F.lit(rule.verdict).alias("verdict"))))
    return F.coalesce(*found)


def _next_level(tree: DataFrame, level: int, most_values: int, apart: float) -> DataFrame:
    """Appends each path's next segment to its template: as it is, merged with similar siblings, or as a wildcard."""
    node = ["host", "template"]
    here = tree.withColumn("part", F.coalesce(F.get("forms", F.lit(level)), F.lit("")))
    parts = here.groupBy(*node, "part").agg(F.sum("blocked").alias("blocked"), F.sum("labelled").alias("labelled"))
    few = parts.groupBy(*node).agg(F.count("*").alias("values")).where(F.col("values") <= most_values)
    parts = parts.join(few, node).withColumn("rate", F.expr("(blocked + 1) / (labelled + 2)")).withColumn("known", F.col("labelled") > 0)
    in_order = Window.partitionBy(*node, "known").orderBy("rate", "part")
    before, both = F.lag(F.struct("blocked", "labelled", "rate")).over(in_order), "(blocked + b.blocked + 1) / (labelled + b.labelled + 2)"
    differs = F.expr(f"abs(rate - b.rate) >= {apart} * sqrt({both} * (1 - {both}) * (1 / labelled + 1 / b.labelled))")
    parts = parts.withColumn("b", before).withColumn("first", F.when(F.col("known") & F.col("b").isNotNull(), differs.cast("int")).otherwise(1))
    parts = parts.withColumn("branch", F.sum("first").over(in_order))
    name = F.array_join(F.array_sort(F.collect_list("part").over(Window.partitionBy(*node, "known", "branch"))), "|")
    named = parts.select(*node, "part", name.alias("name"))
    template = F.concat("template", F.lit("/"), F.coalesce("name", F.lit("*")))
    return here.join(named, [*node, "part"], "left").select("host", "forms", "blocked", "labelled", template.alias("template"))


def path_templates(urls: DataFrame, depth: int = 8, most_values: int = 16, apart: float = 1.96) -> DataFrame:
    """(host, forms, template, purity) for each form of a path in `urls` (host, forms, verdict).

    Forms are path segments with digits as wildcards. The tree has at most `depth` levels; what lies deeper belongs to the
    last one. A parent with over `most_values` children has one wildcard child instead. Siblings are merged unless their
    block rates lie `apart` standard errors or more from each other. The purity is the smoothed share of blocked urls among
    those with a verdict, one half where there are none.
    """
    shared_folder(urls.sparkSession)
    is_blocked, is_known = F.count_if(F.col("verdict") == BLOCK), F.count("verdict")
    tree = urls.groupBy("host", "forms").agg(is_blocked.alias("blocked"), is_known.alias("labelled")).withColumn("template", F.lit("")).checkpoint()
    for level in range(min(depth, tree.agg(F.max(F.size("forms"))).first()[0] or 0)):
        tree = _next_level(tree, level, most_values, apart).checkpoint()
    pure = tree.groupBy("host", "template").agg(F.expr("(sum(blocked) + 1) / (sum(labelled) + 2)").alias("purity"))
    return tree.join(pure, ["host", "template"]).select("host", "forms", F.rtrim("template", F.lit("/")).alias("template"), "purity")


def judge_urls(pages: DataFrame, rules: Iterable[Rule], reject_from: float = 0.8, **tree: float) -> DataFrame:
    """The rows of `pages` (url and others) with host, path, rule, verdict, template and purity.

    The verdict is `allow` or `block`: that of the longest fitting rule, else `block` where the purity of the url's template
    is at least `reject_from`. Null urls and those without `://` have an empty host and path and are judged like others.
    Repeated rows stay; own columns of the names above are replaced.
    """
    own = [c for c in pages.columns if c not in {"host", "path", "rule", "verdict", "template", "purity"}]
    host, path = host_and_path(F.col("url"))
    rows = pages.select(F.struct(*own).alias("row"), host.alias("host"), path.alias("path"))
    forms = F.filter(F.split(F.regexp_replace("path", r"[0-9]+", "*"), "/"), lambda part: part != "")
    rows = rows.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("forms", F.slice(forms, 1, int(tree.get("depth", 8))))
    templates = path_templates(rows.select("host", "forms", "found.verdict"), **tree)
    learnt = F.when(F.col("purity") >= reject_from, BLOCK).otherwise(ALLOW)
    return rows.join(templates, ["host", "forms"]).select("row.*", "host", "path", F.col("found.place").alias("rule"), F.coalesce("found.verdict", learnt).alias("verdict"), "template", "purity")
