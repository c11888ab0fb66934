"""Allow and block web pages by address rules, and carry blocks over to aliases of a page.

Only DataFrame functions are used.  Rules look at host and path, so scheme, query
and fragment never hide a page from a rule.  Redirects and canonical links join
addresses into groups of aliases (connected components); there the query counts,
because pages that differ only in it can be different pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebars.llm.components import connected_components
from minutebars.session import materialize

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?``, ``#`` or end, A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1), _UPPER, _UPPER.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def query_of(url: Column) -> Column:
    """What follows the path from ``?`` up to ``#`` or end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^?#]*(\?[^#]*)", 1)


def alias_links(pages: DataFrame) -> DataFrame:
    """Canonical links and immediate redirects that the pages declare in their HTML.

    Returns ``url`` and ``target``, relative targets resolved against the page.
    """
    tags = F.concat(F.regexp_extract_all("html", F.lit(r"(?i)(<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>)"), 1),
                    F.regexp_extract_all("html", F.lit(r"(?i)(<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>)"), 1))
    named = pages.select("url", F.explode(tags).alias("tag")).select(
        "url", F.trim(F.regexp_extract("tag", r"(?i)\b(?:href\s*=\s*[\"']?|url\s*=\s*'?)([^\"'\s>]+)", 1)).alias("to"))
    named = named.withColumn("to", F.regexp_replace("to", "(?i)&(amp|#38|#x26);", "&"))
    root = F.concat(F.lit("http://"), host_of(F.col("url")))
    folder = F.regexp_extract(path_of(F.col("url")), r"^(?s:(.*/)?)", 0)
    target = (F.when(F.col("to").contains("://"), F.col("to"))
              .when(F.col("to").startswith("//"), F.concat(F.lit("http:"), F.col("to")))
              .when(F.col("to").startswith("/"), F.concat(root, F.col("to")))
              .when(F.col("to").startswith("?"), F.concat(root, path_of(F.col("url")), F.col("to")))
              .otherwise(F.concat(root, F.when(folder == "", "/").otherwise(folder), F.col("to"))))
    return named.where("to <> ''").select("url", target.alias("target"))


def judge(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Give every page the verdict of its longest rule, else of its aliases, else ``allow``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block); a rule fits
    its host and all subdomains where the page's path starts with the rule's.
    Of fitting rules the longest counts; if two are equally long, allow wins.
    A page without a rule is blocked if an alias is blocked by a rule and no alias
    is allowed by one.  ``links`` has ``url`` and ``target``.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (host and path of the rule, or
    null) and ``verdict`` for every row of ``pages``; a null url or one without
    ``://`` has an empty host and path, which no rule or link can fit.
    """
    def parts(url: str) -> list[Column]:
        return [f(F.col(url)).alias(name) for name, f in (("host", host_of), ("path", path_of), ("query", query_of))]

    parsed = materialize(pages.select("page_id", *parts("url")), "addresses")
    ends = [F.struct(*parts(c)).alias(c) for c in ("url", "target")]
    links = materialize(links.select(*ends).where("url.host <> '' AND target.host <> ''").distinct(), "alias_links")
    addresses = parsed.select("host", "path").union(links.select("target.host", "target.path")).union(
        links.select("url.host", "url.path")).distinct()

    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rules = rules.select(F.col("host").alias("domain"), F.col("path").alias("start"), "verdict",
                         F.concat("host", "path").alias("rule"))
    ruled = materialize(
        addresses.where("host <> ''").withColumn("domain", F.explode(domains)).join(rules, "domain")
        .where(F.col("path").startswith(F.col("start"))).groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("size"), (F.col("verdict") == "allow").alias("allow"), "rule",
                            "verdict")).alias("best"))
        .select("host", "path", "best.rule", "best.verdict"), "ruled_addresses")

    groups = connected_components(links, "url", "target").select("node.*", "component")
    decided = (groups.join(ruled, ["host", "path"]).groupBy("component")
               .agg(F.bool_and(F.col("verdict") == "block").alias("blocked")).where("blocked"))
    inherited = groups.join(decided, "component", "left_semi").select("host", "path", "query", F.lit("block").alias("inherited"))
    return (parsed.join(ruled, ["host", "path"], "left").join(inherited, ["host", "path", "query"], "left")
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", "inherited", F.lit("allow")).alias("verdict")))
