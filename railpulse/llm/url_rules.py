"""Block and allow rules for web addresses that also reach an address's aliases.

A rule names a host and the start of a path; the longest fitting rule decides.
A page that no rule fits takes the decision of its aliases: addresses that
redirect to each other or name each other as canonical are one connected
component, and a component with a blocked address is blocked as a whole, unless
an allow rule fits one of its addresses. Everything else is allowed.

Rules are a short list in the configuration and become column expressions.
Links between addresses are a table of any size; components are found by
distributed joins, and pages only shuffle their address.

Nulls and odd rows: a null address, or one without ``://``, has an empty host and
path, no rule and no aliases, and is allowed. Repeated rows get equal verdicts.
Null pages count as pages without links.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.config import prepare_session
from railpulse.llm.components import connected_components
from railpulse.llm.tables import read_table


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str = "/"


RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

CANONICAL_TAG = r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
REFRESH_TAG = r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
HREF = r"(?i)\bhref\s*=\s*[\"']?\s*([^\"'\s>]+)"
REFRESH_URL = r"(?i)\burl\s*=\s*[\"']?\s*([^\"'\s>]+)"


def host_of(url: Column) -> Column:
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        named = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, named).otherwise(found)
    return found


def address(url: Column) -> Column:
    """What a server is asked for: host, path and query; null without a host."""
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]*)", 1)
    path = F.when(path_of(url) == "", "/").otherwise(path_of(url))
    return F.when(host_of(url) != "", F.concat(host_of(url), path, query))


def resolve(link: Column, base: Column) -> Column:
    """The full address of a link found on the page ``base``; null for other schemes."""
    link = F.replace(link, F.lit("&amp;"), F.lit("&"))
    root = F.concat(F.lit("http://"), host_of(base))
    folder = F.regexp_extract(path_of(base), r"(?s)^(.*/)", 1)
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("/"), F.concat(root, link))
        .when((link == "") | link.rlike(r"^(?:[?#]|[A-Za-z][A-Za-z0-9+.-]*:)"), F.lit(None))
        .otherwise(F.concat(root, F.when(folder == "", "/").otherwise(folder), link))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """(src, dst): where the pages (url, html) redirect to and what they name as canonical."""
    html, url = F.col("html"), F.col("url")
    targets = F.array(
        F.regexp_extract(F.regexp_extract(html, CANONICAL_TAG, 0), HREF, 1),
        F.regexp_extract(F.regexp_extract(html, REFRESH_TAG, 0), REFRESH_URL, 1),
    )
    found = pages.select(url, F.explode(targets).alias("link")).where("link <> ''")
    return found.select(url.alias("src"), resolve(F.col("link"), url).alias("dst"))


def blocked_aliases(links: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Addresses (column ``alias``) that belong to a blocked component of ``links`` (src, dst: urls)."""
    edges = links.select(address(F.col("src")).alias("src"), address(F.col("dst")).alias("dst"))
    classes = connected_components(edges)
    url = F.concat(F.lit("http://"), F.col("node"))
    ruled = classes.withColumn("verdict", fitting_rule(host_of(url), path_of(url), rules)["verdict"])
    blocked = ruled.groupBy("component").agg(F.min("verdict").alias("first")).where("first = 'block'")
    return classes.join(blocked, "component").select(F.col("node").alias("alias"))


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES, redirects: DataFrame | None = None) -> DataFrame:
    """page_id, host, path, rule and verdict of every row of ``pages`` (page_id, url, html).

    ``redirects`` (src, dst) adds redirects that a crawler saw.
    """
    links = page_links(pages)
    aliases = blocked_aliases(links.unionByName(redirects.select("src", "dst")) if redirects else links, rules)
    url = F.col("url")
    judged = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), address(url).alias("address"))
    judged = judged.withColumn("own", fitting_rule(F.col("host"), F.col("path"), rules))
    # Only pages without a rule look for their aliases.
    asked = F.when(F.col("own").isNull(), F.col("address"))
    joined = judged.join(aliases, asked == F.col("alias"), "left")
    inherited = F.when(F.col("alias").isNotNull(), "block").otherwise("allow")
    return joined.select(
        "page_id", "host", "path", F.col("own.rule").alias("rule"), F.coalesce("own.verdict", inherited).alias("verdict")
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the address of every crawled page."""
    prepare_session(spark)
    return judge_pages(read_table(spark, tables_dir, "pages", "page_id", "url", "html"))
