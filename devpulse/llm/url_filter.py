"""Admission of web pages by address rules and by the company their hosts keep.

A short list of hand-written rules decides the addresses it fits. All other pages
follow their host, which is judged in the link graph: trust flows from hosts with
admitted pages along their links (a personalised PageRank), and distrust flows
from hosts with blocked pages against the links, to those that point at them.
A host goes when its distrust exceeds its trust by a threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.llm.storage import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The host of every link to an absolute address in a page.
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""
#: Links of one host that meet in one task while masses flow; more are spread over several.
LINKS_TOGETHER = 100_000
#: Tasks that share the pages of one host when its verdict is looked up.
PAGE_PARTS = 16

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """Admits or blocks the addresses of a host and its subdomains whose path begins with ``path``."""
    verdict: str
    host: str
    path: str


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict; NULL when none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """(src, dst, links): how many pages of host ``src`` link to host ``dst``; links within a host are left out."""
    targets = F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(LINK), 1), lambda h: F.translate(h, UPPER, LOWER)))
    return pages.where(F.col("html").contains("//") & (F.col("host") != "")) \
        .select(F.col("host").alias("src"), F.explode(targets).alias("dst")).where(F.col("src") != F.col("dst")) \
        .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("links"))


def propagate(seeds: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 0.01) -> DataFrame:
    """Trust and distrust of every host that any of it reaches.

    ``seeds`` has (host, trust, distrust). Each round, a host passes the share ``damping`` of the trust it newly received to
    the hosts it links to, in proportion to its links, and takes over that share of the new distrust of those hosts: its
    distrust is the chance that a reader who follows links from it ends at a blocked page. The rounds end when no host newly
    receives more than ``tolerance``.
    """
    shares = links.join(links.groupBy("src").agg(F.sum("links").alias("all_links")), "src").withColumn("share", F.col("links") / F.col("all_links"))
    flows = shares.select(F.lit("trust").alias("kind"), F.col("src").alias("host"), F.col("dst").alias("to"), "share") \
        .unionByName(shares.select(F.lit("distrust").alias("kind"), F.col("dst").alias("host"), F.col("src").alias("to"), "share"))
    sizes = written(flows.groupBy("kind", "host").agg(F.ceil(F.count(F.lit(1)) / LINKS_TOGETHER).cast("int").alias("parts")), "host-degrees")
    flows = written(flows.join(sizes, ["kind", "host"]).withColumn("part", F.pmod(F.xxhash64("to"), F.col("parts")).cast("int")).drop("parts"), "host-flows")
    state = seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "fresh")) \
        .where(F.col("fresh") > 0).select("kind", "host", F.col("fresh").alias("mass"), "fresh")
    state = written(state, "host-trust")
    while (state.agg(F.max("fresh")).first()[0] or 0.0) > tolerance:
        sent = state.where(F.col("fresh") > 0).join(sizes, ["kind", "host"]) \
            .select("kind", "host", "fresh", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")) \
            .join(flows, ["kind", "host", "part"]).groupBy("kind", F.col("to").alias("host")).agg(F.sum(damping * F.col("fresh") * F.col("share")).alias("fresh"))
        state = written(state.select("kind", "host", "mass", F.lit(0.0).alias("fresh"))
                        .unionByName(sent.select("kind", "host", F.col("fresh").alias("mass"), "fresh"))
                        .groupBy("kind", "host").agg(F.sum("mass").alias("mass"), F.sum("fresh").alias("fresh")), "host-trust")
    return state.groupBy("host").agg(*[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("mass"))), F.lit(0.0)).alias(k) for k in ("trust", "distrust")])


def judge_pages(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                threshold: float = 0.5) -> DataFrame:
    """Host, path, fitting rule and verdict of every page.

    A host's seeds are the shares of its pages that rules admit and block. Pages without a fitting rule are blocked when
    their host's distrust exceeds its trust by more than ``threshold``, else allowed; so are hosts that nothing is known of.

    A null address, or one without ``://``, has an empty host and path and is allowed. A null page has no links. Repeated
    rows and null ids are judged each on its own, other columns are ignored, and an empty table gives no rows.
    """
    source = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"),
                          F.col(html_col).alias("html"))
    judged = source.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    seeds = judged.where(F.col("host") != "").groupBy("host").agg(
        *[(F.count_if(F.col("found.verdict") == v) / F.count(F.lit(1))).alias(name) for name, v in (("trust", ALLOW), ("distrust", BLOCK))])
    reputation = propagate(seeds, written(host_links(source), "host-links"))
    blocked = reputation.where(F.col("distrust") - F.col("trust") > threshold) \
        .select("host", F.explode(F.sequence(F.lit(0), F.lit(PAGE_PARTS - 1))).alias("part"), F.lit(BLOCK).alias("by_host"))
    rows = judged.select("id", "host", "path", "found", F.pmod(F.xxhash64("id", "path"), F.lit(PAGE_PARTS)).cast("int").alias("part"))
    return rows.join(blocked, ["host", "part"], "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "by_host", F.lit(ALLOW)).alias("verdict"))
