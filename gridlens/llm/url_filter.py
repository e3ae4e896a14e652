"""URL rules whose block decisions follow redirects and canonical links, in Spark SQL.

A rule names a host and a path prefix.  It fits its host and all subdomains,
and of several that fit, the longest wins.  Pages that redirect to each other
or name each other as canonical are the same page under several addresses:
connected components over those links carry a block from one address to all
its aliases.  An address that a rule allows explicitly stays allowed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.components import connected_components

#: Links in a page's head that name another address of the same page.
ALIAS_TAGS = (
    r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""",
    r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)""",
)

#: Query parameters that say how a reader came, not what the page is.
TRACKING = r"(?<=[?&])(utm_[a-z]+|ref|gclid|fbclid)=[^&]*(&|$)"


def after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty when there is none or the url is null."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def host_of(url: Column) -> Column:
    """Host of a url with A-Z in lower case, port and user part included."""
    host = F.regexp_extract(after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """Path of a url up to its query or fragment."""
    return F.regexp_extract(after_scheme(url), r"(?s)^[^/?#]*([^?#]*)", 1)


def normal_address(url: Column) -> Column:
    """One spelling for addresses that servers answer alike.

    Scheme, fragment, tracking parameters and a closing slash are left out.
    """
    query = F.regexp_replace(F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1), TRACKING, "")
    path = F.regexp_replace(path_of(url), "/+$", "")
    return F.concat(host_of(url), path, F.regexp_replace(query, "[?&]$", ""))


def alias_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(url, target)`` for each canonical link and redirect that a page's markup names."""
    targets = reduce(F.concat, [F.regexp_extract_all(F.col(html_col), F.lit(tag), F.lit(1)) for tag in ALIAS_TAGS])
    links = pages.select(F.col(url_col).alias("url"), F.explode(targets).alias("target"))
    origin = F.regexp_extract("url", r"^[^:/?#]+://[^/?#]*", 0)
    absolute = F.when(F.col("target").contains("://"), F.col("target"))
    absolute = absolute.when(F.col("target").startswith("/"), F.concat(origin, "target"))
    return links.select("url", absolute.alias("target")).where("target is not null")


def matched_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``(url, rule, verdict)`` of the longest rule that fits each distinct url.

    ``rules`` has ``host, path, verdict``.  A url is compared only with the
    rules of its host and the domains above it.
    """
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    named = urls.select("url", path_of(F.col("url")).alias("own_path"), host_of(F.col("url")).alias("host"))
    named = named.where("host != ''").select("url", "own_path", F.explode(domains).alias("host"))
    fitting = named.join(rules, "host").where(F.startswith("own_path", "path"))
    rule = F.concat("host", "path")
    longest = F.max(F.struct(F.length(rule).alias("length"), rule.alias("rule"), "verdict")).alias("best")
    return fitting.groupBy("url").agg(longest).select("url", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame, url_col: str = "url") -> DataFrame:
    """``pages`` with the columns ``rule`` and ``verdict`` (``allow`` or ``block``) added.

    The longest fitting rule decides.  An address without a rule is blocked
    when an alias of it is blocked by a rule, and allowed otherwise.  ``links``
    holds pairs of addresses of one page (redirects, canonical links).  Null
    urls fit no rule and have no alias.  Columns of ``pages`` named ``rule`` or
    ``verdict`` are replaced.
    """
    pages = pages.select(*[F.col(f"`{name}`") for name in pages.columns if name not in ("rule", "verdict")])
    ends = [F.col(f"`{name}`") for name in links.columns[:2]]
    linked = links.select(ends[0].alias("url")).union(links.select(ends[1].alias("url")))
    urls = pages.select(F.col(f"`{url_col}`").alias("url")).union(linked).where("url is not null").distinct()
    decided = matched_rules(urls, rules)

    pairs = links.select(*map(normal_address, ends)).toDF("a", "b")
    groups = connected_components(pairs)
    blocked = decided.where("verdict = 'block'").select(normal_address(F.col("url")).alias("node")).distinct()
    blocked_groups = groups.join(blocked, "node").select("component").distinct()
    aliases = groups.join(blocked_groups, "component").select("node").union(blocked).distinct()

    decided = decided.select(F.col("url").alias("__url"), "rule", "verdict")
    aliases = aliases.select(F.col("node").alias("__alias"))
    url = F.col(f"`{url_col}`")
    judged = pages.join(decided, url == F.col("__url"), "left").join(aliases, normal_address(url) == F.col("__alias"), "left")
    verdict = F.coalesce("verdict", F.when(F.col("__alias").isNotNull(), "block"), F.lit("allow"))
    return judged.withColumn("verdict", verdict).drop("__url", "__alias")
