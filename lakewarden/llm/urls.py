"""URL filters whose block decisions follow pages to their aliases.

Rules name a host with all its subdomains and the beginning of a path. Pages
that redirect to each other or name each other as canonical are one page under
several addresses: a block on one of them holds for all, unless a rule allows
an address explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewarden.llm.components import connected_components

CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""

BASE = r"""(?is)<base\b[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """Host of a URL with A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a URL; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """What two spellings of one address share: host, path and query. NULL without a host."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.when(url_host(url) != "", F.concat(url_host(url), url_path(url), query))


def without_dots(path: Column) -> Column:
    """A path that begins with a slash, with its ``.`` and ``..`` segments carried out."""
    step = lambda done, part: (
        F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).when(part == ".", done).otherwise(F.array_append(done, part))
    )
    # A dot segment at the end stands for a folder, whose path ends with a slash.
    parts = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    return F.concat(F.lit("/"), F.array_join(F.aggregate(F.slice(parts, 2, F.size(parts)), F.array().cast("array<string>"), step), "/"))


def resolve(base: Column, target: Column) -> Column:
    """The URL that a link to ``target`` means on a page at ``base``; NULL if it has no host."""
    site = F.regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0)
    path, rest = F.regexp_extract(target, r"(?s)^[^?#]*", 0), F.regexp_extract(target, r"(?s)^[^?#]*(.*)$", 1)
    folder = F.regexp_extract(url_path(base), r"(?s)^.*/", 0)
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.lit(None))
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(site == "", F.lit(None))
        .when(target.startswith("#"), base)
        .when(path == "", F.concat(site, url_path(base), rest))
        .when(path.startswith("/"), F.concat(site, without_dots(path), rest))
        .otherwise(F.concat(site, without_dots(F.concat(F.when(folder == "", "/").otherwise(folder), path)), rest))
    )


def alias_edges(pages: DataFrame) -> DataFrame:
    """Edges a, b between addresses: canonical links and refresh redirects found in ``pages`` (url, html)."""
    targets = F.array(F.regexp_extract("html", CANONICAL, 1), F.regexp_extract("html", REFRESH, 1))
    found = pages.select("url", F.regexp_extract("html", BASE, 1).alias("base"), F.explode(targets).alias("target")).filter("target <> ''")
    # Links are relative to the page, or to the address that the page names as their base.
    base = F.when(F.col("base") == "", F.col("url")).otherwise(resolve(F.col("url"), F.col("base")))
    return found.select(address(F.col("url")).alias("a"), address(resolve(base, F.col("target"))).alias("b"))


def match_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest fitting rule for each distinct host and path: host, path, rule, verdict.

    ``rules`` has host, path and verdict (allow or block). A host is looked up
    under itself and every parent domain.
    """
    parts = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    wanted = rules.select(
        F.col("host").alias("_domain"), F.col("path").alias("_prefix"), F.col("verdict").alias("_verdict"),
        F.concat("host", "path").alias("_rule"),
    )
    found = (
        places.select("host", "path").distinct()
        .withColumn("_domain", F.explode(domains))
        .join(wanted, "_domain")
        .filter(F.col("path").startswith(F.col("_prefix")))
    )
    # Of equally long rules the one with the longer host wins, then allow.
    strength = F.struct(F.length("_rule"), F.length("_domain"), F.col("_verdict") == "allow")
    best = F.max_by(F.struct("_rule", "_verdict"), strength)
    return found.groupBy("host", "path").agg(best.alias("_best")).select(
        "host", "path", F.col("_best._rule").alias("rule"), F.col("_best._verdict").alias("verdict")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """Judge ``pages`` (page_id, url, html): page_id, host, path, rule, verdict.

    A page that a rule fits gets that rule's verdict. Any other page is blocked
    if one of its aliases is blocked by a rule, and allowed otherwise. Aliases
    are what canonical links and redirects in the pages connect, and the pairs
    in ``redirects`` (from_url, to_url) if given. A NULL url or one without
    ``://`` has an empty host and path, no aliases, and is allowed unless a
    rule for the empty host says otherwise. Repeated rows are judged alike.
    """
    url = F.col("url")
    places = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), address(url).alias("_address"))
    ruled = match_rules(places, rules)
    edges = alias_edges(pages)
    if redirects is not None:
        edges = edges.union(redirects.select(address(F.col("from_url")), address(F.col("to_url"))))
    roots = connected_components(edges)
    nodes = roots.union(roots.select("root", "root").distinct())
    # Rules are matched on every address of a component, whether or not its page was fetched.
    hosts = nodes.withColumn("_url", F.concat(F.lit("x://"), "node")).select(
        "root", url_host(F.col("_url")).alias("host"), url_path(F.col("_url")).alias("path")
    )
    blocked = hosts.join(match_rules(hosts, rules).filter("verdict = 'block'"), ["host", "path"]).select("root").distinct()
    tainted = nodes.join(blocked, "root").select(F.col("node").alias("_address"), F.lit("block").alias("_inherited"))
    judged = places.join(ruled, ["host", "path"], "left").join(tainted, "_address", "left")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", "_inherited", F.lit("allow")).alias("verdict"))
