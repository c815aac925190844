"""URL filtering with rules that follow redirects and canonical links.

Every URL is judged by the longest rule that fits it. URLs that lead to one
another, by a redirect or a canonical link, are aliases: connected components
over those links. If any URL of a component is blocked, its aliases without a
rule of their own are blocked too. An explicit allow always stands.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.llm.components import connected_components
from carelens.session import checkpointed


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host, its subdomains, and there the paths that start with ``path``."""

    verdict: str  # allow or block
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """The fitting rule with the longest name, as a struct of name and verdict, else NULL.

    Rules become one expression, so this suits lists of up to a few hundred.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    # Built from the shortest outwards; of equally long rules, a block is asked last and an allow first.
    for rule in sorted(rules, key=lambda r: (len(r.name), r.verdict == "allow", r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def resource(url: Column) -> Column:
    """The URL without its fragment, which names a place inside the same document; A-Z of scheme and host lower-cased."""
    whole = F.regexp_replace(url, r"(?s)#.*$", "")
    site = F.regexp_extract(whole, r"(?s)^.*?://[^/?]*", 0)
    return F.concat(ascii_lower(site), F.substring(whole, F.length(site) + 1, F.length(whole)))


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Links (source, target) that pages declare: canonical links and immediate redirects, made absolute."""
    text = F.col(html)
    tag = r"(?is)<{}\b(?=[^>]*\b{}\s*=\s*[\"']?{}\b)[^>]*>"
    canonical = F.regexp_extract(text, tag.format("link", "rel", "canonical"), 0)
    refresh = F.regexp_extract(text, tag.format("meta", "http-equiv", "refresh"), 0)
    targets = F.array(
        F.regexp_extract(canonical, r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1),
        F.regexp_extract(refresh, r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1),
    )
    found = pages.select(F.col(url).alias("source"), F.explode(targets).alias("target")).where("target != ''")
    site = F.regexp_extract("source", r"(?s)^.*?://[^/?#]*", 0)
    absolute = (
        F.when(F.col("target").contains("://"), F.col("target"))
        .when(F.col("target").startswith("//"), F.concat(F.regexp_extract("source", "^[^:]*:", 0), "target"))
        .when(F.col("target").startswith("/"), F.concat(site, "target"))
        .otherwise(F.concat(F.regexp_extract("source", r"(?s)^.*?://[^?#]*/", 0), "target"))
    )
    return found.select("source", F.replace(absolute, F.lit("&amp;"), F.lit("&")).alias("target"))


def judge_urls(
    pages: DataFrame, rules: list[Rule], redirects: DataFrame | None = None, key: str = "page_id", url: str = "url", html: str = "html"
) -> DataFrame:
    """Verdict on every page's URL, one row per input row.

    Columns: the key, host, path, rule (the longest that fits, else NULL), and
    verdict: the rule's; else block if an alias is blocked by a rule; else
    allow. ``redirects`` (source, target) adds links seen while fetching to
    those that the pages declare. URLs that are NULL or lack ``://`` have an
    empty host and path, fit no rule, and are allowed.
    """
    links = page_links(pages, url, html)
    if redirects is not None:
        links = links.unionByName(redirects.select("source", "target"))
    links = checkpointed(links.select(resource(F.col("source")).alias("a"), resource(F.col("target")).alias("b")), "links")
    fit = lambda column: longest_rule(rules, host(column), path(column))
    groups = checkpointed(connected_components(links), "aliases")
    blocked = groups.where(fit(F.col("node"))["verdict"] == "block").select("component").distinct()
    aliases = groups.join(blocked, "component", "left_semi").select(F.col("node").alias("_resource")).withColumn("_blocked", F.lit(True))
    judged = pages.select(
        F.col(key).alias("_key"), resource(F.col(url)).alias("_resource"),
        host(F.col(url)).alias("host"), path(F.col(url)).alias("path"), fit(F.col(url)).alias("_fit"),
    ).join(aliases, "_resource", "left")
    verdict = F.coalesce("_fit.verdict", F.when(F.col("_blocked"), "block"), F.lit("allow"))
    return judged.select(F.col("_key").alias(key), "host", "path", F.col("_fit.rule").alias("rule"), verdict.alias("verdict"))
