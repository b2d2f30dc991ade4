"""Allow and block rules for URLs, carried to aliases over redirects and canonical links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens.llm.graph import connected_components
from draftlens.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(url: Column) -> Column:
    """Host, path and query: URLs that differ only in scheme or fragment are one address."""
    return F.concat(host_of(url), F.regexp_extract(url, "://[^/?#]*([^#]*)", 1))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null.  A rule ``example.org/shop/`` fits the host, its subdomains and all paths that start so."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _verdict(rule: Column, rules: dict[str, str]) -> Column:
    return F.coalesce(*[F.when(rule == name, F.lit(verdict)) for name, verdict in rules.items()], F.lit(None).cast("string"))


def aliases(pages: DataFrame) -> DataFrame:
    """(url, target) for each canonical link and each redirect in a page's markup, with the target made absolute."""
    attribute = "(?is)\\b{}\\s*=\\s*[\"']?\\s*([^\"'\\s>]+)"
    canonical = F.regexp_extract("html", "(?is)<link\\b[^>]*\\brel\\s*=\\s*[\"']?canonical\\b[^>]*>", 0)
    refresh = F.regexp_extract("html", "(?is)<meta\\b[^>]*\\bhttp-equiv\\s*=\\s*[\"']?refresh\\b[^>]*>", 0)
    targets = F.array(F.regexp_extract(canonical, attribute.format("href"), 1), F.regexp_extract(refresh, attribute.format("url"), 1))
    url, target = F.col("url"), F.replace("target", F.lit("&amp;"), F.lit("&"))
    folder = F.regexp_replace(path_of(url), "[^/]*$", "")
    absolute = (F.when(target.contains("://"), target).when(target.startswith("//"), F.concat(F.lit("http:"), target))
                .when(target.startswith("/"), F.concat(F.lit("http://"), host_of(url), target))
                .otherwise(F.concat(F.lit("http://"), host_of(url), F.when(folder == "", "/").otherwise(folder), target)))
    return (pages.where(F.col("url").contains("://") & (F.col("html").ilike("%canonical%") | F.col("html").ilike("%refresh%")))
            .select("url", F.explode(targets).alias("target")).where("target != ''").select("url", absolute.alias("target")))


def judge_urls(pages: DataFrame, rules: dict[str, str], redirects: DataFrame | None = None) -> DataFrame:
    """Judge each page's ``url`` by ``rules``, a short list from rule to ``allow`` or ``block``.

    Returns all columns of ``pages`` but ``html``, and ``host``, ``path``,
    ``rule`` and ``verdict``; columns with these names are replaced.  The
    longest rule that fits decides.  URLs without a rule take the decision of
    their aliases: addresses connected by canonical links and redirects,
    those in the markup and further (url, target) rows of ``redirects``.  An
    alias with a block rule blocks them unless another has an allow rule;
without either they are allowed.  A null URL, or one without ``://``, has
    an empty host and path.  An address without host is no alias of any other.
    """
    links = aliases(pages)
    links = links.union(redirects.select("url", "target")) if redirects is not None else links
    links = links.where((host_of(F.col("url")) != "") & (host_of(F.col("target")) != ""))
    links = materialize(links.select(_key(F.col("url")).alias("a"), _key(F.col("target")).alias("b"), "url", "target"), "aliases")
    found = connected_components(links)
    ruled = (links.select(F.explode(F.array("url", "target")).alias("url")).distinct()
             .select(_key(F.col("url")).alias("node"), _verdict(matching_rule(host_of(F.col("url")), path_of(F.col("url")), rules), rules).alias("own"))
             .where("own is not null"))
    groups = found.join(ruled, "node").groupBy("component").agg(F.min("own").alias("shared"))  # allow comes before block
    shared = found.join(groups, "component").select(F.col("node").alias("address"), "shared")
    page = F.struct(*[c for c in pages.columns if c not in ("html", "host", "path", "rule", "verdict")])  # its names can't clash with others
    judged = pages.select(page.alias("page"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), _key(F.col("url")).alias("address"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)).join(shared, "address", "left")
    return judged.select("page.*", "host", "path", "rule", F.coalesce(_verdict(F.col("rule"), rules), "shared", F.lit("allow")).alias("verdict"))
