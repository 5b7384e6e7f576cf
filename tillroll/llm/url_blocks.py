"""Judge page addresses by allow and block rules, carried over to their aliases.

A rule is a host and a path prefix; it fits the host and its subdomains, and the longest rule
that fits decides. Pages without a rule of their own follow their aliases: addresses joined by
redirects and canonical links form classes (connected components), and a class that holds a
blocked address is blocked, unless one of its addresses is allowed by a rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import saved
from tillroll.llm.components import connected_components

#: (verdict, host, path prefix)
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?\s*([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\bcontent\s*=\s*["']?[^"'>]*\burl\s*=\s*['"]?\s*([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What stands after the first '://' up to '/', '?', '#' or the end, A-Z in lower case; else ''."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to '?', '#' or the end; '' without '://'."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def ruling(host: Column, path: Column, rules: list[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule that fits, as struct(rule, verdict); null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, on, prefix in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == on) | host.endswith("." + on)) & path.startswith(prefix)
        found = F.when(fits, F.struct(F.lit(on + prefix).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def absolute(link: Column, base: Column) -> Column:
    """A link of a page as a full address: with a scheme, from the host's root, or beside the page."""
    scheme = F.regexp_extract(base, r"^([^:/?#]+):", 1)
    root = F.regexp_extract(base, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract(base, r"(?s)^(.*?://[^/?#]*(?:/[^?#]*(?=/))?)", 1)
    return (F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link).when(link.startswith("//"), F.concat(scheme, F.lit(":"), link))
            .when(link.startswith("/"), F.concat(root, link)).otherwise(F.concat(folder, F.lit("/"), link)))


def alias_links(pages: DataFrame) -> DataFrame:
    """(a, b): pairs of addresses that lead to the same page, from redirects and canonical links."""
    base = F.regexp_replace("url", r"(?s)#.*$", "")
    targets = [F.when(F.lower("html").contains(word), F.regexp_extract("html", pattern, 1))
               for word, pattern in (("canonical", _CANONICAL), ("refresh", _REFRESH))]
    links = pages.select(base.alias("a"), F.explode(F.array(*targets)).alias("link")).filter("a is not null and link <> ''")
    return links.select("a", F.regexp_replace(absolute(F.regexp_replace("link", "&amp;", "&"), F.col("a")), r"(?s)#.*$", "").alias("b")).filter("a <> b").distinct()


def page_verdicts(pages: DataFrame, links: DataFrame | None = None, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Per page: page_id, host, path, the rule that fits it (or null), and the verdict.

    ``links`` (a, b) are known redirects; those found in the pages' own HTML are added. A page
    without a rule is blocked if its aliases hold a blocked address and no allowed one, else
    allowed. Pages without an address are allowed. Repeated rows are judged alike.
    """
    found = alias_links(pages)
    edges = saved(found if links is None else found.unionByName(links.select("a", "b")).filter("a <> b").distinct(), "alias_links")
    classes = connected_components(edges.select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b")))
    named = edges.select(F.explode(F.array("a", "b")).alias("url")).distinct()
    judged = named.select(F.xxhash64("url").alias("node"), ruling(host_of(F.col("url")), path_of(F.col("url")), rules)["verdict"].alias("said"))
    blocked = (judged.join(classes, "node").groupBy("component").agg(F.bool_or(F.col("said") == "allow").alias("allowed"), F.bool_or(F.col("said") == "block").alias("blocked"))
               .filter("blocked and not coalesce(allowed, false)"))
    nodes = classes.join(blocked.select("component"), "component").select("node", F.lit("block").alias("carried"))
    own = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), F.xxhash64(F.regexp_replace("url", r"(?s)#.*$", "")).alias("node"))
    out = own.join(nodes, "node", "left").withColumn("own", ruling(F.col("host"), F.col("path"), rules))
    return out.select("page_id", "host", "path", F.col("own.rule").alias("rule"), F.coalesce("own.verdict", "carried", F.lit("allow")).alias("verdict"))
