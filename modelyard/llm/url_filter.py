"""Allow and block pages by rules on their address and by the links between hosts.

A rule decides for its host, all subdomains and all paths below its own.  Hosts
without a rule are judged by whom they link to and who links to them: trust
flows from allowed hosts along links, distrust from blocked hosts against them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.columns import computed_once
from modelyard.llm.storage import stored
from modelyard.session import cut_lineage
from modelyard.sources.tables import read_table

ADDRESS_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

LINK_HOST = r"""(?i)href\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s<>]+)"""
DAMPING = 0.85
STEPS = 10
STEPS_PER_CHECKPOINT = 5
DISTRUST_LIMIT = 0.25


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """The host in lower case; empty without ``://``."""
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: Mapping[str, str], host: Column, path: Column) -> Column:
    """The longest rule that fits the address, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, below = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + below)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def host_links(pages: DataFrame, html_col: str) -> DataFrame:
    """How many links lead from each host to each other host."""
    links = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all(html_col, F.lit(LINK_HOST), 1)).alias("to"))
    links = links.select("source", _lower(F.col("to")).alias("target")).where("source <> '' AND source <> target")
    return links.groupBy("source", "target").agg(F.count("*").alias("links"))


def spread_trust(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Trust and distrust of every host that the seeds reach.

    ``seeds`` has a host once per kind (``allow`` or ``block``).  Both kinds are
    personalised PageRanks, computed together; for distrust the links are
    turned round.  Every step gives each seed 1 again, so a host linked only by a
    seed gets ``DAMPING``.
    """
    ways = links.selectExpr("'allow' AS kind", "source", "target", "links").unionByName(
        links.selectExpr("'block' AS kind", "target AS source", "source AS target", "links"))
    sums = ways.groupBy("kind", "source").agg(F.sum("links").alias("all"))
    ways = stored(ways.join(sums, ["kind", "source"]).select("kind", "source", "target", (F.col("links") / F.col("all")).alias("share")),
                  "host-links")
    start = seeds.select("kind", "host", F.lit(1.0).alias("score"))
    scores = start
    if ways.isEmpty():
        return scores
    for step in range(1, STEPS + 1):
        passed = scores.withColumnRenamed("host", "source").join(ways, ["kind", "source"]).select(
            "kind", F.col("target").alias("host"), (DAMPING * F.col("score") * F.col("share")).alias("score"))
        scores = passed.unionByName(start).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if step % STEPS_PER_CHECKPOINT == 0:
            scores = cut_lineage(scores)
    return scores


def judge_pages(pages: DataFrame, rules: Mapping[str, str] = ADDRESS_RULES, url_col: str = "url",
                html_col: str = "html") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to every page.

    ``rules`` maps ``host/path`` to a verdict; the longest that fits wins.  They
    become one expression, so they should be some hundreds at most.  Hosts of
    which a rule allows or blocks at least half the pages are the seeds of
    trust and distrust.  Without a rule, a page is blocked if its host's
    distrust exceeds its trust and ``DISTRUST_LIMIT``, and allowed otherwise,
    also when its address is null or has no host.  All rows are kept; existing
    columns of the added names are replaced.
    """
    parts = pages.select(F.struct("*").alias("page"), F.col(html_col).alias("html"),
                         url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    ruled = computed_once(parts, rule=longest_rule(rules, F.col("host"), F.col("path")))
    decision = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        decision = F.when(F.col("rule") == rule, verdict).otherwise(decision)
    ruled = ruled.withColumn("decision", decision)

    shares = ruled.groupBy("host").agg(F.count("*").alias("pages"), F.count_if(F.col("decision") == "allow").alias("allow"),
                                       F.count_if(F.col("decision") == "block").alias("block"))
    seeds = shares.unpivot(["host", "pages"], ["allow", "block"], "kind", "ruled").where("host <> '' AND 2 * ruled >= pages")
    scores = spread_trust(host_links(parts, "html"), stored(seeds.select("kind", "host"), "host-seeds"))
    by_kind = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0))
    blocked = scores.groupBy("host").agg(by_kind("allow").alias("trust"), by_kind("block").alias("distrust")).where(
        (F.col("distrust") > F.col("trust")) & (F.col("distrust") >= DISTRUST_LIMIT)).select("host", F.lit("block").alias("by_links"))

    judged = ruled.join(stored(blocked, "blocked-hosts"), "host", "left")
    old = [F.col("page")[c].alias(c) for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    return judged.select(*old, "host", "path", "rule", F.coalesce("decision", "by_links", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    pages = read_table(spark, data_dir, "pages")
    return judge_pages(pages).select("page_id", "host", "path", "rule", "verdict")
