"""Verdicts on urls: written rules first, then trust that spreads over the host graph.

Hosts are linked by the absolute links of their pages and by their place in the
domain tree (a subdomain and its parent vouch for each other, up to the domain of
two labels). Every host with pages that a rule decides is a seed: of trust by its
share of allowed pages, of distrust by its share of blocked ones. Personalised
PageRank carries trust along the links, and distrust against them: who links to a
blocked host is suspect. A host is blocked where distrust exceeds trust. All steps are joins and sums over one row per host or
link; a host with very many pages is summed up before anything is shuffled.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.stored import stored

# Host, path prefix and verdict; the longest rule that fits an url decides.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
DAMPING = 0.85
REST = 0.05  # share of the mass that may still be under way at the end

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"(?i)<a\s[^>]*?href\s*=\s*[\"']?[a-z][a-z0-9+.-]*://([^/?#\"'\s>]+)"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash sign; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _decide(host: Column, path: Column, rules: tuple) -> tuple[Column, Column]:
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for where, prefix, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == where) | host.endswith("." + where)) & path.startswith(prefix)
        rule = F.when(fits, F.lit(where + prefix)).otherwise(rule)
        verdict = F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def host_links(pages: DataFrame) -> DataFrame:
    """``src, dst, n``: links between different hosts, counted per pair before the shuffle.

    Takes ``host`` and ``html``. Each host is linked both ways with its parent domain, that
    one with its own parent, and so on up to two labels, whether or not these have pages.
    """
    linked = pages.select("host", F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)))).alias("dst"))
    written = linked.select(F.col("host").alias("src"), F.translate("dst", _UPPER, _LOWER).alias("dst"))
    tree = pages.select("host").distinct().withColumn("labels", F.size(F.split("host", r"\."))).where("labels > 2").select(
        F.expr(
            "inline(transform(sequence(2, labels - 1), k -> struct("
            "substring_index(host, '.', -k - 1) as host, substring_index(host, '.', -k) as parent)))"
        )
    ).distinct()
    kin = tree.select(F.col("host").alias("src"), F.col("parent").alias("dst")).union(
        tree.select(F.col("parent").alias("src"), F.col("host").alias("dst"))
    )
    return written.union(kin).where("src <> dst and src <> '' and dst <> ''").groupBy("src", "dst").agg(F.count("*").alias("n"))


def spread(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, rest: float = REST) -> DataFrame:
    """Personalised PageRank of several topics at once: ``topic, host, score`` of all hosts reached.

    ``links``: ``topic, src, dst, n``. ``seeds``: ``topic, host, weight``; all seeds share a
    mass of 1 by weight, so scores of different topics compare. Steps go on until less than ``rest`` of the mass is
    still under way, which takes as many steps at any size of the graph.
    """
    out = links.groupBy("topic", "src").agg(F.sum("n").alias("all"))
    shares = stored(
        links.join(out, ["topic", "src"]).select("topic", "src", "dst", (damping * F.col("n") / F.col("all")).alias("share")),
        "link-shares",
    )
    total = seeds.agg(F.sum("weight")).first()[0] or 1.0
    moving = stored(seeds.select("topic", "host", ((1 - damping) / total * F.col("weight")).alias("score")), "rank")
    arrived = [moving]
    for _ in range(math.ceil(math.log(rest) / math.log(damping))):
        moving = stored(
            moving.withColumnRenamed("host", "src").join(shares, ["topic", "src"])
            .groupBy("topic", F.col("dst").alias("host")).agg(F.sum(F.col("score") * F.col("share")).alias("score")),
            "rank",
        )
        arrived.append(moving)
    return reduce(DataFrame.union, arrived).groupBy("topic", "host").agg(F.sum("score").alias("score"))


def judge_urls(pages: DataFrame, rules: tuple = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` per page.

    ``rule`` is null where no rule fits; the host's scores decide there. A host
    that neither trust nor distrust reaches is allowed, and so is an url without a host.
    """
    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    rule, verdict = _decide(F.col("host"), F.col("path"), rules)
    judged = parsed.withColumns({"rule": rule, "ruled": verdict})
    hosts = stored(
        judged.groupBy("host").agg(
            F.count("*").alias("pages"), F.count_if(F.col("ruled") == "allow").alias("good"),
            F.count_if(F.col("ruled") == "block").alias("bad"),
        ),
        "hosts",
    )
    links = stored(host_links(parsed), "host-links")
    back = links.select(F.lit("distrust").alias("topic"), F.col("dst").alias("src"), F.col("src").alias("dst"), "n")
    named = hosts.where("host <> ''")
    seeds = named.where("good > 0").select(F.lit("trust").alias("topic"), "host", F.expr("good / pages").alias("weight")).union(
        named.where("bad > 0").select(F.lit("distrust").alias("topic"), "host", F.expr("bad / pages").alias("weight"))
    )
    ranks = spread(links.select(F.lit("trust").alias("topic"), "src", "dst", "n").union(back), seeds)
    ranks = ranks.groupBy("host").agg(
        *[F.sum(F.when(F.col("topic") == t, F.col("score"))).alias(t) for t in ("trust", "distrust")]
    )
    scores = stored(hosts.select("host").join(ranks, "host", "left").na.fill(0.0), "host-scores")
    return judged.drop("html").join(scores, "host").select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")).alias("verdict"),
        "trust", "distrust",
    )
