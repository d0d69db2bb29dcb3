"""Judge web addresses: by rules where one fits, else by a tree of path templates.

Paths of a host form a tree of segments.  Numbers and codes in them are wildcards
from the start.  A branch keeps its name only while its labelled pages are better
or worse than its siblings' by more than chance; all other branches merge into a
wildcard.  Each template that results is then judged by the share of good pages
among its labelled ones, smoothed towards the share of all.

All work is Spark SQL expressions, joins and grouped sums.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmetry.llm.stored import Stored

#: Host and path of an address: after the first "://", and up to "?", "#" or the end.
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Segments that vary from page to page: numbers, dates, hexadecimal codes, and either with an extension.
VARIABLE = r"^(?:[0-9]+(?:[-_.][0-9]+)*|[0-9a-fA-F-]{16,})(?:\.[A-Za-z0-9]+)?$"
#: Levels of the tree; what lies deeper belongs to the branch above it.
DEPTH = 4
#: Labelled pages that a branch needs to be told apart, and the squared z-score beyond which it is.
LEAST, APART = 10, 6.63
#: Labelled pages that the overall share counts as in each template, and the share of good pages below which it is rejected.
SMOOTHING, PURITY = 8, 0.5


class Rule(NamedTuple):
    """A verdict, allow or block, for a host with its subdomains and a start of the path."""

    verdict: str
    host: str
    path: str = "/"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for null or text without "://"."""
    found = [F.coalesce(F.regexp_extract(url, ADDRESS, i), F.lit("")) for i in (1, 2)]
    return F.translate(found[0], ascii_uppercase, ascii_lowercase), found[1]


def _longest(rules: list[Rule], host: Column, path: Column) -> Column:
    """The fitting rule with the longest text, as a struct of rule and verdict."""

    def fits(r: Rule) -> Column:
        return ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)

    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host)))
    none = F.lit(None).cast("struct<rule:string,verdict:string>")
    found = [F.when(fits(r), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ordered]
    return F.coalesce(*found, none)


def _segments(path: Column) -> Column:
    """The first DEPTH segments of a path, with wildcards for variable ones."""
    parts = F.slice(F.filter(F.split(path, "/"), lambda s: s != ""), 1, DEPTH)
    return F.transform(parts, lambda s: F.when(s.rlike(VARIABLE), "*").otherwise(s))


def _nodes(paths: DataFrame) -> DataFrame:
    """Each path once per node on its way, with the node's own path."""
    ends = F.sequence(F.lit(0), F.size("segments"))
    return paths.withColumn("node", F.explode(F.transform(ends, lambda n: F.slice("segments", 1, n))))


def _branches_apart(paths: DataFrame) -> DataFrame:
    """Nodes (host, node) whose share of good pages differs from their siblings'."""
    nodes = _nodes(paths).groupBy("host", "node").agg(F.sum("labelled").alias("n"), F.sum("good").alias("good"))
    parents = nodes.select("host", F.col("node").alias("parent"), F.col("n").alias("all_n"), F.col("good").alias("all_good"))
    branches = nodes.where((F.size("node") > 0) & (F.col("n") >= LEAST))
    both = branches.withColumn("parent", F.slice("node", 1, F.size("node") - 1)).join(parents, ["host", "parent"])
    rest = F.col("all_n") - F.col("n")
    share = F.col("all_good") / F.col("all_n")
    difference = F.col("good") / F.col("n") - F.try_divide(F.col("all_good") - F.col("good"), rest)
    z2 = F.try_divide(difference * difference, share * (1 - share) * (1 / F.col("n") + F.try_divide(F.lit(1), rest)))
    return both.where(z2 > APART).select("host", "node")


def rejected_paths(urls: DataFrame, labelled: DataFrame) -> DataFrame:
    """Hosts and segments of ``urls`` whose template has too few good pages.

    ``urls`` has host and segments; ``labelled`` also ``good``, 1 or 0.
    """
    seen = urls.select("host", "segments", F.lit(0).alias("labelled"), F.lit(0).alias("good"))
    known = labelled.where("good is not null").select("host", "segments", F.lit(1), "good")
    paths = seen.union(known).groupBy("host", "segments").agg(F.sum("labelled").alias("labelled"), F.sum("good").alias("good"))
    stored = Stored(paths, "url-paths")
    paths = stored.frame
    overall = F.lit(paths.agg(F.try_divide(F.sum("good"), F.sum("labelled"))).first()[0] or 0.0)

    apart = _branches_apart(paths).withColumn("apart", F.lit(True))
    named = _nodes(paths).where(F.size("node") > 0).join(apart, ["host", "node"], "left")
    step = F.struct(F.size("node").alias("level"), F.when(F.col("apart"), F.element_at("node", -1)).otherwise("*").alias("name"))
    template = F.array_sort(F.collect_list(step))["name"]
    merged = named.groupBy("host", "segments").agg(template.alias("template"), F.first("labelled").alias("labelled"), F.first("good").alias("good"))
    totals = merged.groupBy("host", "template").agg(F.sum("labelled").alias("n"), F.sum("good").alias("good"))
    purity = (F.col("good") + SMOOTHING * overall) / (F.col("n") + SMOOTHING)
    bad = totals.where((F.col("n") > 0) & (purity < PURITY)).select("host", "template")
    rejected = Stored(merged.join(bad, ["host", "template"]).select("host", "segments"), "rejected-paths").frame
    stored.drop()
    return rejected


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """Add host, path, rule and verdict ("allow" or "block") to every page.

    The longest fitting rule decides.  Where none fits, rule is null and the
    page is blocked if the template of its path is rejected.  ``labelled`` holds
    addresses in column ``url`` with ``good`` 1 or 0; null labels are left out,
    and without labels nothing is rejected.  A null address, or one without
    "://", has an empty host and path.  Columns of ``pages`` with one of the
    added names are replaced; every row is kept, repeats included.

    Pages are first reduced to different paths with wildcards.  Only the
    rejected ones meet the pages again; Spark chooses the join by their size.
    """

    def parsed(frame: DataFrame, column: str) -> DataFrame:
        host, path = host_and_path(F.col(column))
        return frame.withColumns({"host": host, "path": path}).withColumn("segments", _segments(F.col("path")))

    addresses = parsed(pages.select(F.col(url).alias("url")), "url")
    rejected = rejected_paths(addresses, parsed(labelled.select("url", F.col("good").cast("int")), "url"))
    rejected = rejected.select(F.col("host").alias("_host"), F.col("segments").alias("_segments"), F.lit("block").alias("_verdict"))

    host, path = host_and_path(F.col(url))
    out = pages.withColumns({"_of": host, "_at": path})
    out = out.withColumn("_rule", _longest(rules, F.col("_of"), F.col("_at")))
    found = (F.col("_of") == F.col("_host")) & (_segments(F.col("_at")) == F.col("_segments"))
    out = out.join(rejected, found, "left")
    added = {
        "host": F.col("_of"),
        "path": F.col("_at"),
        "rule": F.col("_rule.rule"),
        "verdict": F.coalesce("_rule.verdict", "_verdict", F.lit("allow")),
    }
    return out.withColumns(added).drop("_of", "_at", "_rule", "_host", "_segments", "_verdict")
