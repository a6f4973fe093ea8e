"""Judging urls by rules, and hosts without a rule by the company they keep.

Every host with pages that fall under a rule is a seed: of trust by its allowed pages, of distrust by
its blocked ones. Trust flows along links, as in personalised PageRank: whom good hosts link to is
probably good. Distrust flows against the links: who links to bad hosts is probably bad. Both are
shares of all ruled pages, so they can be compared. Where distrust makes up more than a set share of
what reaches a host, it is blocked.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.storage import checkpointed

_LINK = r"""(?i)href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """A verdict on all urls of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @classmethod
    def parse(cls, text: str) -> Rule:
        """From text like ``allow example.org/news/``."""
        verdict, place = text.split(" ", 1)
        host, slash, path = place.partition("/")
        return cls(verdict, host, slash + path)

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def _lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _first_fitting(rules: list[Rule]) -> Column:
    """Name and verdict of the longest rule that fits ``host`` and ``path``."""
    found = F.lit(None).cast("struct<name: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), len(r.host))):
        named = F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(rule.fits(F.col("host"), F.col("path")), named).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """``source``, ``target`` and ``links`` between different hosts, from ``host`` and ``html``; relative links stay on their host."""
    targets = F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1))
    found = pages.where("host <> ''").select(F.col("host").alias("source"), targets.alias("target"))
    links = found.withColumn("target", _lower(F.col("target")))
    return links.where("source <> target").groupBy("source", "target").agg(F.count(F.lit(1)).alias("links"))


def propagate(seeds: DataFrame, links: DataFrame, damping: float, rounds: int, tolerance: float) -> DataFrame:
    """Personalised PageRank: ``host`` and ``weight`` of all hosts that the seeds reach.

    ``seeds`` has host and weight. A host passes ``damping`` of its weight on,
    divided by its numbers of links. Stops after ``rounds``, or when the weights change by less
    than ``tolerance`` in all.
    """
    totals = links.groupBy("source").agg(F.sum("links").alias("all_links"))
    shares = checkpointed(links.join(totals, "source").select("source", "target", (F.col("links") / F.col("all_links")).alias("share")))
    base = seeds.select("host", (F.col("weight") * (1 - damping)).alias("weight"))
    current = checkpointed(base)
    if shares.isEmpty():
        return current
    for _ in range(rounds):
        sent = current.join(shares, F.col("host") == F.col("source")).select(
            F.col("target").alias("host"), (F.col("weight") * F.col("share") * damping).alias("weight")
        )
        following = checkpointed(base.unionByName(sent).groupBy("host").agg(F.sum("weight").alias("weight")))
        both = following.unionByName(current.select("host", (-F.col("weight")).alias("weight")))
        change = both.groupBy("host").agg(F.abs(F.sum("weight")).alias("change")).agg(F.sum("change")).first()[0]
        current = following
        if (change or 0) < tolerance:
            break
    return current


def judge_urls(
    pages: DataFrame, rules: list[Rule], max_distrust: float = 0.5, damping: float = 0.85, rounds: int = 20, tolerance: float = 1e-6
) -> DataFrame:
    """A verdict for every url: that of the longest rule that fits, or else that of its host.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. ``rules`` is a list
    of up to some hundred. Returns one row per input row: page_id, host, path, rule (null where
    none fits), verdict (allow or block), trust and distrust of the host. A url that is null or
    has no ``://`` has an empty host and path; the empty host and hosts that no seed reaches are allowed.
    """
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col("url"), F.lit(""))
    split = pages.select(
        "page_id", "html", _lower(F.regexp_extract(url, parts, 1)).alias("host"), F.regexp_extract(url, parts, 2).alias("path")
    )
    ruled = split.withColumn("rule", _first_fitting(rules))
    pages_told = [F.count_if(F.col("rule.verdict") == verdict).alias(verdict) for verdict in ("allow", "block")]
    sites = checkpointed(ruled.where("rule is not null").groupBy("host").agg(*pages_told))
    links = checkpointed(host_links(split))
    all_ruled = sites.agg(F.sum(F.col("allow") + F.col("block"))).first()[0] or 1

    def seeds(verdict: str) -> DataFrame:
        return sites.where(F.col(verdict) > 0).select("host", (F.col(verdict) / all_ruled).alias("weight"))

    backwards = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "links")
    trust = propagate(seeds("allow"), links, damping, rounds, tolerance).withColumnRenamed("weight", "trust")
    distrust = propagate(seeds("block"), backwards, damping, rounds, tolerance).withColumnRenamed("weight", "distrust")
    weights = trust.join(distrust, "host", "full_outer").fillna(0.0, ["trust", "distrust"])
    judged = ruled.drop("html").join(weights, "host", "left").fillna(0.0, ["trust", "distrust"])
    suspicious = F.col("distrust") > max_distrust * (F.col("trust") + F.col("distrust"))
    by_host = F.when(suspicious, "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", F.col("rule.name").alias("rule"), F.coalesce("rule.verdict", by_host).alias("verdict"), "trust", "distrust"
    )
