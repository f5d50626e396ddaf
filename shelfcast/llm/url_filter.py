"""Which web addresses to keep: fixed rules first, the links between hosts for all others.

Trust flows along links from the hosts of allowed pages, distrust flows back along links from
the hosts of blocked ones: whom good sites link to is likely good, who links to bad sites is
likely bad. Both are personalised PageRanks, computed together over one table of host links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.common import broadcast_if_small
from shelfcast.session import checkpointed

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The host in an absolute link; the scheme may be left out, as in ``//host/page``.
_LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The pairs of different hosts (``source``, ``target``) that a page links, each once."""
    targets = F.array_distinct(F.regexp_extract_all(F.col(html_col), F.lit(_LINK), F.lit(1)))
    found = pages.select(host_of(F.col(url_col)).alias("source"), F.explode(targets).alias("target"))
    found = found.withColumn("target", F.translate("target", _UPPER, _LOWER))
    return found.where("source != '' and source != target").distinct()


def _rules_of(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Each host with the rules for it or for a domain above it, the longest first."""
    rules = rules.select("action", F.translate("host", _UPPER, _LOWER).alias("domain"), "path").where("domain != ''")
    depth = rules.agg(F.max(F.size(F.split("domain", r"\."))).alias("n")).first().n or 1
    domains = F.array_distinct(F.array(*(F.substring_index("host", ".", -k) for k in range(1, depth + 1))))
    name = F.concat("domain", "path")
    rule = F.struct(F.length(name).alias("length"), name.alias("name"), "path", "action")
    found = hosts.select("host", F.explode(domains).alias("domain")).join(rules, "domain")
    return found.groupBy("host").agg(F.sort_array(F.collect_set(rule), asc=False).alias("rules"))


def spread(links: DataFrame, seeds: DataFrame, rounds: int = 15, damping: float = 0.85) -> DataFrame:
    """Personalised PageRank for several kinds of mass at once.

    ``links`` (``kind``, ``source``, ``target``) carry the mass of their kind, in equal shares
    over a source's links; ``seeds`` (``kind``, ``host``, ``mass``) is where it starts and where
    a part of it returns in each round. Mass of hosts without links is lost. A host that very
    many others link to gets sums made before the shuffle.
    """
    degrees = links.groupBy("kind", "source").agg((damping / F.count(F.lit(1))).alias("share"))
    links = checkpointed(links.join(degrees, ["kind", "source"]).withColumnRenamed("source", "host"))
    seeds = checkpointed(seeds.select("kind", "host", "mass"))
    restart, ranks = seeds.withColumn("mass", F.col("mass") * (1 - damping)), seeds
    for turn in range(1, rounds + 1):
        moved = ranks.join(links, ["kind", "host"]).select("kind", F.col("target").alias("host"), (F.col("mass") * F.col("share")).alias("mass"))
        ranks = moved.unionByName(restart).groupBy("kind", "host").agg(F.sum("mass").alias("mass"))
        if turn % 5 == 0:
            ranks = checkpointed(ranks)
    return ranks


def judge_urls(
    pages: DataFrame,
    links: DataFrame,
    rules: DataFrame,
    tolerance: float = 2.0,
    rounds: int = 15,
    keep: tuple[str, ...] = ("page_id",),
    url_col: str = "url",
) -> DataFrame:
    """Allow or block every page, by the longest rule that fits it, else by its host's links.

    A rule (``action`` allow or block, ``host``, ``path``) fits its host and all subdomains where
    the page's path starts with the rule's. Elsewhere a host is blocked if its distrust exceeds
    ``tolerance`` times its trust. Seeds are all hosts with pages that rules allow or block, each
    by its share of such pages. ``links`` are pairs of hosts as :func:`host_links` finds them.

    A null URL or one without ``://`` has an empty host and path and, like hosts without links
    to any seed, is allowed. Repeated pages give repeated rows. Returns the ``keep`` columns,
    ``host``, ``path``, ``rule`` (its host and path, null without one) and ``verdict``; a result
    replaces a kept column of the same name.
    """
    keep = tuple(c for c in keep if c not in ("host", "path", "rule", "verdict"))
    url = F.col(url_col)
    placed = pages.select(*keep, host_of(url).alias("host"), path_of(url).alias("path"))
    hosts = checkpointed(_rules_of(placed.select("host").distinct(), rules))
    fits = F.get(F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"])), F.lit(0))
    ruled = placed.join(broadcast_if_small(hosts), "host", "left").withColumn("_rule", fits)

    pages_by_rule = ruled.where("_rule is not null").groupBy(F.col("_rule.action").alias("kind"), "host").agg(F.count(F.lit(1)).alias("pages"))
    pages_by_rule = checkpointed(pages_by_rule)
    totals = pages_by_rule.groupBy("kind").agg(F.sum("pages").alias("all"))
    seeds = pages_by_rule.join(F.broadcast(totals), "kind").select("kind", "host", (F.col("pages") / F.col("all")).alias("mass"))
    forth = links.select(F.lit("allow").alias("kind"), "source", "target")
    back = links.select(F.lit("block").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"))
    mass = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("mass")).otherwise(0.0))
    ranks = spread(forth.union(back), seeds, rounds).groupBy("host").agg(mass("allow").alias("trust"), mass("block").alias("distrust"))
    bad = checkpointed(ranks.where(F.col("distrust") > tolerance * F.col("trust")).select("host", F.lit("block").alias("_linked")))

    verdict = F.coalesce("_rule.action", "_linked", F.lit("allow"))
    return ruled.join(broadcast_if_small(bad), "host", "left").select(*keep, "host", "path", F.col("_rule.name").alias("rule"), verdict.alias("verdict"))
