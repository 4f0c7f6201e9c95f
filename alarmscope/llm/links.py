"""Which web pages to keep, by rules on their address and by the company their host keeps.

Pages that no rule names are judged by their host.  Trust starts at hosts with
allowed pages and follows links as personalised PageRank; distrust starts at
hosts with blocked pages and runs against the links, from a bad host to those
that point at it.  Everything runs as DataFrame functions.
"""

from __future__ import annotations

import string
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alarmscope.llm.tables import read_corpus_table, saved

FOLLOWED = 0.85  # the share of trust and distrust that moves on over links
SETTLED = 0.0005  # spreading ends once no host's trust or distrust changes by more in three rounds
BLOCK_ABOVE = 0.5  # distrust less trust; a host without links has it if over half of its pages are blocked
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'>\s]+)"""


class Rule(NamedTuple):
    """Fits pages of ``host`` and its subdomains whose path begins with ``path``."""

    verdict: str
    host: str
    path: str


RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#`` (A-Z in lower case), and the path after it."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return _lower(part(1)), part(2)


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """``rule, verdict`` of the longest rule that fits, or null.  Rules are a short list, not a table."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host), r)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``source, target, n``: pages of one host that link to another; ``pages`` has the column ``host``.

    A host also counts as linked with the nearest host that its name is a subdomain of.
    """
    targets = F.array_distinct(F.transform(F.regexp_extract_all(F.col(html_col), F.lit(LINK), F.lit(1)), _lower))
    written = pages.select(F.col("host").alias("source"), F.explode_outer(targets).alias("target"))  # explode would search each page twice
    hosts = pages.select("host").where("host <> ''").distinct()
    names = F.split("host", r"\.")
    above = F.transform(names, lambda _, i: F.array_join(F.slice(names, i + 1, F.size(names)), "."))
    parents = hosts.select(F.col("host").alias("source"), F.explode(above).alias("target")).where("source <> target")
    owned = parents.join(hosts.select(F.col("host").alias("target")), "target", "left_semi") \
        .groupBy("source").agg(F.max_by("target", F.length("target")).alias("target"))
    both = owned.unionByName(owned.select(F.col("target").alias("source"), F.col("source").alias("target")))
    return written.unionByName(both).where("source <> target and source <> '' and target <> ''") \
        .groupBy("source", "target").agg(F.count(F.lit(1)).alias("n"))


def spread_trust(links: DataFrame, seeds: DataFrame, rounds: int | None = None) -> DataFrame:
    """``host, trust, distrust`` after both have spread from ``seeds`` (host, trust, distrust) over ``links``.

    A host passes on its trust in proportion to its links, and its distrust in
    proportion to the links that point at it.  That goes on until it changes
    nothing any more, or for a given number of ``rounds``.
    """
    sent = links.groupBy("source").agg(F.sum("n").alias("out"))
    received = links.groupBy("target").agg(F.sum("n").alias("in"))
    shares = links.join(sent, "source").join(received, "target")
    steps = saved(
        shares.select(F.col("source").alias("host"), F.col("target").alias("to"), (F.col("n") / F.col("out")).alias("t"), F.lit(0.0).alias("d"))
        .unionByName(shares.select(F.col("target").alias("host"), F.col("source").alias("to"), F.lit(0.0).alias("t"), (F.col("n") / F.col("in")).alias("d"))))
    now = before = seeds
    for done in count(1):
        moved = steps.join(now, "host").select(
            F.col("to").alias("host"), (FOLLOWED * F.col("t") * F.col("trust")).alias("trust"),
            (FOLLOWED * F.col("d") * F.col("distrust")).alias("distrust"))
        now = seeds.unionByName(moved).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        if done == rounds:
            return saved(now)
        if done % 3 == 0:
            now = saved(now)
            if rounds:
                continue
            change = F.greatest(*(F.abs(F.coalesce(F.col(f"n.{c}"), F.lit(0.0)) - F.coalesce(F.col(f"b.{c}"), F.lit(0.0))) for c in ("trust", "distrust")))
            if (now.alias("n").join(before.alias("b"), "host", "full_outer").agg(F.max(change)).first()[0] or 0) <= SETTLED:
                return now
            before = now


def judge_pages(pages: DataFrame, rules: list[Rule] = RULES, id_col: str = "page_id", url_col: str = "url",
                html_col: str = "html", block_above: float = BLOCK_ABOVE) -> DataFrame:
    """``id_col, host, path, rule, verdict`` of every row of ``pages``.

    The longest fitting rule decides; where none fits, the host does, and is
    blocked if its distrust exceeds its trust by more than ``block_above``.
    Null addresses and those without ``://`` have an empty host and path and
    are allowed unless a rule says otherwise.  Null pages link nowhere; repeated
    rows count each.
    """
    host, path = host_and_path(F.col(url_col))
    known = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"), F.col(html_col).alias("html")) \
        .withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    share = lambda verdict: F.avg(F.coalesce(F.col("found.verdict") == verdict, F.lit(False)).cast("double"))
    seeds = saved(known.where("host <> ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust")))
    judged = spread_trust(host_links(known), seeds).where(F.col("distrust") - F.col("trust") > block_above) \
        .select("host", F.lit("block").alias("of_host"))
    return known.drop("html").join(judged, "host", "left").select(
        F.col("id").alias(id_col), "host", "path", "found.rule",
        F.coalesce("found.verdict", "of_host", F.lit("allow")).alias("verdict"))


def page_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep each crawled page, and the rule that says so."""
    return judge_pages(read_corpus_table(spark, tables_dir, "pages"))
