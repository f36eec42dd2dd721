"""URL filters: explicit rules first, then trust and distrust spread over links between hosts.

Hosts whose pages the allow rules fit are trusted, those of the block rules
distrusted, each in proportion to its pages; a host without pages here is
known by the addresses that others link to. Trust follows links as in a
personalised PageRank; distrust runs against them, to hosts that link to bad
ones, each judged by its own links however many others link there too. A page
that no rule fits is judged by the balance of its host.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.tables import stored

DAMPING = 0.85
#: Steps between two written tables, so that plans stay short.
WRITE_EVERY = 4
#: Scores are passed on until none can change by more than this any more.
SETTLED = 0.001
#: Share of the distrust that a host would have if every host were blocked.
BLOCK_FROM = 0.5

LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?([a-z][a-z0-9+.-]*://[^"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """Pages of ``host`` and all its subdomains whose path starts with ``path``."""

    host: str
    path: str
    block: bool

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


RULES = (Rule("net", "/", True), Rule("example.net", "/en/", False), Rule("example.com", "/de/", True), Rule("org", "/fr/", False))


def host_of(url: Column) -> Column:
    """What follows the first :// up to a slash, question mark or hash, with A to Z in lower case; else empty."""
    host = F.coalesce(F.regexp_extract(url, "^(?s:.*?)://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def with_rule(pages: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """``pages`` with host, path and the longest rule that fits: its name and whether it blocks, else null."""
    rows = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    ordered = sorted(rules, key=lambda r: -len(r.name))
    choose = lambda value: reduce(lambda c, r: c.when(r.fits(F.col("host"), F.col("path")), F.lit(value(r))), ordered, F.when(F.lit(False), F.lit(None)))
    return rows.withColumns({"rule": choose(lambda r: r.name).cast("string"), "blocks": choose(lambda r: r.block).cast("boolean")})


def page_links(pages: DataFrame, rules: Sequence[Rule], html: str = "html") -> DataFrame:
    """Links from the pages of host a to host b by absolute addresses: n, and how many of them rules allow and block."""
    found = pages.select(F.col("host").alias("a"), F.explode(F.regexp_extract_all(F.col(html), F.lit(LINK), 1)).alias("to"))
    number = lambda blocks: F.sum((F.col("blocks") == blocks).cast("double"))
    counts = [F.count(F.lit(1)).cast("double").alias("n"), F.coalesce(number(False), F.lit(0.0)).alias("allowed"), F.coalesce(number(True), F.lit(0.0)).alias("blocked")]
    return with_rule(found, rules, "to").filter("a != host and host != ''").groupBy("a", F.col("host").alias("b")).agg(*counts)


def known_hosts(pages: DataFrame, found: DataFrame) -> DataFrame:
    """Every host with pages or links to it, and the shares of its pages that rules allow (trusted) and block.

    Of a host without pages, the linked addresses count instead.
    """
    share = lambda blocks: F.avg(F.coalesce(F.col("blocks") == blocks, F.lit(False)).cast("double"))
    own = pages.groupBy("host").agg(share(False).alias("trusted"), share(True).alias("blocked"))
    part = lambda name: F.sum(name) / F.sum("n")
    linked = found.groupBy(F.col("b").alias("host")).agg(part("allowed").alias("trusted"), part("blocked").alias("blocked"))
    return own.unionByName(linked.join(own.select("host"), "host", "left_anti"))


def host_links(found: DataFrame, hosts: DataFrame) -> DataFrame:
    """Links between hosts: a, b and n, those of the pages and from each subdomain to its parent and back.

    Links within a host count once as a link to itself, so a host that nobody links with keeps its own standing.
    """
    known = hosts.select("host")
    parent = known.select(F.col("host").alias("a"), F.regexp_replace("host", "^[^.]*\\.", "").alias("b")).filter("a != b")
    parent = parent.join(known.withColumnRenamed("host", "b"), "b", "left_semi")
    both = parent.unionByName(parent.select(F.col("b").alias("a"), F.col("a").alias("b"))).unionByName(known.select(F.col("host").alias("a"), F.col("host").alias("b")))
    return found.select("a", "b", "n").unionByName(both.withColumn("n", F.lit(1.0))).groupBy("a", "b").agg(F.sum("n").alias("n"))


def standings(hosts: DataFrame, links: DataFrame) -> DataFrame:
    """trust and distrust of each host, from its own shares ``trusted`` and ``blocked`` and what links bring.

    Trust is dealt out among the links of a host. Distrust is the mean over the hosts it links to, for its pages
    without a rule: it would be 1 everywhere, but for damping, if all hosts were blocked.
    """
    away = F.when(F.col("a") != F.col("b"), F.col("n"))
    shares = links.join(links.groupBy("a").agg(F.sum("n").alias("all_out"), F.sum(away).alias("all_away")), "a")
    forward = shares.select(F.col("a").alias("from"), F.col("b").alias("host"), F.lit("trusted").alias("kind"), (F.col("n") / F.col("all_out")).alias("share"))
    backward = shares.filter("a != b").select(F.col("b").alias("from"), F.col("a").alias("host"), F.lit("blocked").alias("kind"), (F.col("n") / F.col("all_away")).alias("share"))
    routes = stored(forward.unionByName(backward), "host-routes")
    kinds = F.explode(F.create_map(F.lit("trusted"), "trusted", F.lit("blocked"), "blocked")).alias("kind", "score")
    own = F.when(F.col("kind") == "trusted", (1 - DAMPING) * F.col("score")).otherwise(F.col("score"))
    gain = F.when(F.col("kind") == "trusted", DAMPING).otherwise(DAMPING * F.col("unruled"))
    state = hosts.select("host", (1 - F.col("trusted") - F.col("blocked")).alias("unruled"), kinds)
    state = seeds = stored(state.select("host", "kind", "score", own.alias("own"), gain.alias("gain")), "host-seeds")
    left = DAMPING**WRITE_EVERY  # the most that remains of a change after so many steps
    moved = 1.0
    while moved * left / (1 - left) > SETTLED:
        before = state.select("host", "kind", F.col("score").alias("before"))
        for _ in range(WRITE_EVERY):
            sent = routes.join(state.select(F.col("host").alias("from"), "kind", "score"), ["from", "kind"])
            received = sent.groupBy("host", "kind").agg(F.sum(F.col("share") * F.col("score")).alias("received"))
            score = F.col("own") + F.col("gain") * F.coalesce("received", F.lit(0.0))
            state = seeds.join(received, ["host", "kind"], "left").select("host", "kind", score.alias("score"))
        state = stored(state, "host-scores")
        moved = state.join(before, ["host", "kind"]).agg(F.max(F.abs(F.col("score") - F.col("before")))).first()[0] or 0.0
    part = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0))
    return state.groupBy("host").agg(part("trusted").alias("trust"), part("blocked").alias("distrust"))


def judge(pages: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One row per page: id, host, path, rule and verdict (allow or block).

    Without a rule, a page is blocked if the distrust of its host is at least BLOCK_FROM and above its trust.
    Pages without a host (null or odd addresses) share the empty one. Null html has no links.
    """
    narrow = pages.select(F.col(id_col).alias("id"), F.col(url).alias("url"), F.col(html).alias("html"))
    rows = with_rule(narrow, rules)
    found = stored(page_links(rows, rules), "page-links")
    hosts = stored(known_hosts(rows, found), "hosts")
    bad = standings(hosts, stored(host_links(found, hosts), "host-links")).filter(f"distrust >= {BLOCK_FROM} and distrust > trust").select("host", F.lit(True).alias("bad"))
    verdict = F.when(F.coalesce("blocks", "bad", F.lit(False)), "block").otherwise("allow")
    return rows.drop("url", "html").join(bad, "host", "left").select(F.col("id").alias(id_col), "host", "path", "rule", verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return judge(spark.read.parquet(f"{data_dir}/pages.parquet"))
