"""URL filter: host and path rules, and a tree of path templates for urls that no rule fits.

Urls judged by a rule are the labelled ones. In the tree of each host, path segments that
vary become wildcards, sibling branches with statistically similar labels share their
evidence, and a template is blocked where blocked urls make up most of it.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.llm.components import saved


class Rule(NamedTuple):
    """``verdict`` for urls of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


MOST_BRANCHES = 64  # a segment with more different values below one node is variable
LEAST_URLS = 20  # a node with fewer urls is judged as the nearest one above it that has them
UNLABELLED = 0.5  # allowed urls that an unlabelled one counts as
PRIOR = 1.0  # allowed urls that every node starts with
MOST_BLOCKED = 0.8  # smoothed share of blocked urls from which a template is blocked
SIMILAR = 2.0  # standard errors between the shares of branches that are merged


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty for NULL or a text without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def fitting_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct (rule, verdict), or NULL."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _segments(path: Column) -> Column:
    """Path segments, those with a digit as wildcards."""
    return F.transform(F.array_remove(F.split(path, "/"), ""), lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s))


def _templates(shapes: DataFrame) -> DataFrame:
    """Add to each shape its nodes from the host down, with segments of many values as wildcards.

    The tree goes on below a node as long as ``LEAST_URLS`` urls do, since smaller nodes are judged
    as those above them. Where all of them have one shape, the rest of it is a single wildcard.
    """
    tree, level = shapes.withColumns({"nodes": F.array(F.lit("")), "open": F.lit(True)}), 0
    while not tree.where("open").isEmpty():
        value = F.when(F.col("open"), F.get("segments", F.lit(level)))
        tree = tree.withColumns({"node": F.element_at("nodes", -1), "value": value})
        below = (tree.where(F.col("value").isNotNull()).groupBy("host", "node", "value")
                 .agg(F.sum("urls").alias("n"), F.count("*").alias("shapes")).groupBy("host", "node")
                 .agg(F.sum("n").alias("n"), F.sum("shapes").alias("shapes"), F.count("*").alias("values"))
                 .where(F.col("n") >= LEAST_URLS))
        wild = F.when((F.col("values") > MOST_BRANCHES) | (F.col("shapes") == 1), "*").alias("wild")
        tree = tree.join(below.select("host", "node", wild, (F.col("shapes") > 1).alias("further")), ["host", "node"], "left")
        deeper = F.concat("node", F.lit("/"), F.coalesce("wild", "value"))
        grows = F.col("value").isNotNull() & F.col("further").isNotNull()
        tree = saved(tree.withColumns({
            "nodes": F.when(grows, F.concat("nodes", F.array(deeper))).otherwise(F.col("nodes")),
            "open": grows & F.coalesce("further", F.lit(False))}).drop("node", "value", "wild", "further"), "url-nodes")  # keeps plans small
        level += 1
    return tree


def _blocked_share() -> Column:
    known = F.col("labelled") + UNLABELLED * (F.col("urls") - F.col("labelled"))
    return F.col("blocked") / (known + PRIOR)


def template_verdicts(shapes: DataFrame) -> DataFrame:
    """Verdict of the template tree on each shape of url (host, segments, urls, labelled, blocked)."""
    tree = _templates(shapes)
    sums = [F.sum(c).alias(c) for c in ("urls", "labelled", "blocked")]
    nodes = tree.select("host", F.posexplode("nodes").alias("level", "node"), "urls", "labelled", "blocked")
    nodes = nodes.groupBy("host", "level", "node").agg(*sums)
    nodes = nodes.withColumns({"parent": F.regexp_replace("node", "/[^/]*$", ""), "share": _blocked_share()})
    siblings = Window.partitionBy("host", "level", "parent").orderBy("share", "node")  # MOST_BRANCHES at most
    before, count = F.lag("share").over(siblings), F.lag("urls").over(siblings)
    pooled = (before * count + F.col("share") * F.col("urls")) / (count + F.col("urls"))
    error = F.sqrt(pooled * (1 - pooled) * (1 / count + 1 / F.col("urls")))
    nodes = nodes.withColumn("apart", F.coalesce((F.col("share") - before > SIMILAR * error).cast("int"), F.lit(0)))
    nodes = nodes.withColumn("branch", F.sum("apart").over(siblings))
    alike = Window.partitionBy("host", "level", "parent", "branch")
    merged = nodes.withColumns({c: F.sum(c).over(alike) for c in ("urls", "labelled", "blocked")})
    merged = merged.select("host", "node", "level", "urls", _blocked_share().alias("share"))
    enough = (F.col("urls") >= LEAST_URLS) | (F.col("level") == 0)
    return (tree.select("host", "segments", F.explode("nodes").alias("node")).join(merged, ["host", "node"])
            .groupBy("host", "segments").agg(F.max_by("share", F.when(enough, F.col("level"))).alias("share"))
            .select("host", "segments", F.when(F.col("share") >= MOST_BLOCKED, "block").otherwise("allow").alias("learnt")))


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url): page_id, host, path, rule, verdict.

    The longest fitting rule decides; ``rule`` is NULL where none fits, and the template tree
    decides. Rows without a url have an empty host and path and are allowed. The tree is
    built from counts by host and shape of path, never from single urls.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    parsed = parsed.select("*", fitting_rule(rules, F.col("host"), F.col("path")).alias("found"),
                           _segments(F.col("path")).alias("segments"))
    blocked = F.when(F.col("found.verdict") == "block", 1)
    shapes = saved(parsed.groupBy("host", "segments").agg(
        F.count("*").alias("urls"), F.count("found").alias("labelled"), F.count(blocked).alias("blocked")), "url-shapes")
    return parsed.join(template_verdicts(shapes), ["host", "segments"], "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "learnt", F.lit("allow")).alias("verdict"))
