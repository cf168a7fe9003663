"""URL filter with redirect equivalence.

Rules allow or block hosts and paths.  An address without a rule takes the decision of
its aliases: addresses that redirects and canonical links tie together, directly or over
others, form one component.  A component with an allow rule is allowed; otherwise one
with a block rule is blocked; all else is allowed.  A rule that fits the address itself
always comes first.

Links come from the pages' own markup (canonical links and refresh redirects), from
addresses that name the same resource (scheme, ``www.`` or ``m.`` host, fragment, tracking
parameters, ``.html`` and closing slash aside), and from a table of observed redirects, if
given.  Rules also count for link targets that are no pages themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.components import connected_components
from lotwise.llm.scratch import Scratch

#: (verdict, host, path prefix)
Rule = tuple[str, str, str]
#: Query parameters that only tell where a visitor came from.
TRACKING = (r"(?i)&(?:utm_\w+|gclid|gclsrc|dclid|gbraid|wbraid|fbclid|msclkid|yclid|twclid|ttclid|igshid|mc_cid|mc_eid"
            r"|_ga|_gl|_hsenc|_hsmi|mkt_tok)(?:=[^&]*)?(?=&|$)")


#: A host's prefix for some kind of device, where a domain follows it (so not in ``m.com`` or ``www.co.uk``).
DEVICE = r"^(www|m|amp)\.(?=[^.]+\.)(?!(?:com?|net|org|edu|gov|ac)\.[a-z]{2}(?::|$))"


def host_of(url: Column) -> Column:
    """What follows ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as (rule, verdict); null without one."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, of_host, of_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == of_host) | host.endswith("." + of_host)) & path.startswith(of_path)
        found = F.when(fits, F.struct(F.lit(of_host + of_path).alias("rule"),
                                      F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def resource(url: Column) -> Column:
    """The address without the parts that rarely change what it shows; null without a host."""
    host = F.regexp_replace(host_of(url), DEVICE, "")
    path = F.regexp_replace(path_of(url), r"(\.html?|/)+$", "")
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(F.concat(F.lit("&"), query), TRACKING, "")
    return F.when(host != "", F.concat(host, path, F.regexp_replace(F.regexp_replace(query, "&+$", ""), "^&+", "?")))


def resolve(to: Column, url: Column) -> Column:
    """The address that a link on page ``url`` leads to."""
    origin = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_replace(path_of(url), "[^/]*$", "")
    full = (F.when(to.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), to)
            .when(to.startswith("//"), F.concat(F.regexp_extract(url, r"(?s)^(.*?:)//", 1), to))
            .when(to.startswith("/"), F.concat(origin, to))
            .when(to.rlike("^(#|$)"), F.lit(None))
            .when(to.startswith("?"), F.concat(origin, path_of(url), to))
            .otherwise(F.concat(origin, F.when(folder == "", "/").otherwise(folder), to)))
    steps = F.aggregate(F.split(path_of(full), "/"), F.array().cast("array<string>"), lambda held, step: (
        F.when(step == "..", F.slice(held, 1, F.greatest(F.size(held) - 1, F.lit(1))))
        .when(step == ".", held).otherwise(F.concat(held, F.array(step)))))
    return F.when(path_of(full).rlike(r"/\.\.?(/|$)"), F.concat(
        F.regexp_extract(full, r"(?s)^(.*?://[^/?#]*)", 1), F.array_join(steps, "/"),
        F.regexp_extract(full, r"(?s)([?#].*)$", 1))).otherwise(full)


def _target(html: Column, url: Column) -> list[Column]:
    """Addresses that a page's markup names as its canonical form or its redirect target."""
    canonical = F.regexp_extract(html, r"""(?i)<link\b(?=[^>]*\brel=["']?canonical\b)[^>]*\bhref=["']?([^"'\s>]+)""", 1)
    refresh = F.regexp_extract(html, r"""(?i)<meta\b(?=[^>]*\bhttp-equiv=["']?refresh\b)[^>]*\burl=["']?([^"'\s>]+)""", 1)
    return [resolve(F.replace(to, F.lit("&amp;"), F.lit("&")), url) for to in (canonical, refresh)]


def judge(pages: DataFrame, rules: list[Rule], redirects: DataFrame | None = None,
          id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages``.

    ``redirects`` has two columns, an address and its target.  A null address, or one
    without ``://``, has an empty host and path, no aliases, and is allowed.
    """
    scratch = Scratch(pages.sparkSession, "url-filter")
    url, html = F.col("url"), F.col("html")
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    rows = scratch.write(pages.select(
        "page_id", host_of(url).alias("host"), path_of(url).alias("path"),
        F.xxhash64(resource(url)).alias("node"), resource(url).isNotNull().alias("named"),
        F.filter(F.array(*_target(html, url)), lambda to: resource(to).isNotNull()).alias("targets"))
        .withColumn("found", rule_for(F.col("host"), F.col("path"), rules)), "rows")

    def verdict(of: Column) -> Column:
        return rule_for(host_of(of), path_of(of), rules)["verdict"].alias("verdict")

    targets = rows.where("named").select("node", F.explode("targets").alias("target"))
    links = targets.select("node", F.xxhash64(resource(F.col("target"))).alias("to"))
    ruled = (rows.where("named").select("node", F.col("found.verdict").alias("verdict"))
             .union(targets.select(F.xxhash64(resource(F.col("target"))), verdict(F.col("target")))))
    if redirects is not None:
        ends = [F.col(f"`{c}`") for c in redirects.columns[:2]]
        redirects = redirects.where(resource(ends[0]).isNotNull() & resource(ends[1]).isNotNull())
        links = links.union(redirects.select(*(F.xxhash64(resource(e)) for e in ends)))
        for end in ends:
            ruled = ruled.union(redirects.select(F.xxhash64(resource(end)), verdict(end)))
    groups = connected_components(links, scratch)
    placed = scratch.write(
        ruled.groupBy("node")
        .agg(F.bool_or(F.col("verdict") == "allow").alias("allow"), F.bool_or(F.col("verdict") == "block").alias("block"))
        .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")), "nodes")
    blocked = (placed.groupBy("component").agg(F.bool_or("allow").alias("allow"), F.bool_or("block").alias("block"))
               .where("block and not coalesce(allow, false)").select("component"))
    by_node = placed.join(blocked, "component").select("node", F.lit("block").alias("alias"))
    return (rows.join(by_node.withColumn("named", F.lit(True)), ["node", "named"], "left")
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", "alias", F.lit("allow")).alias("verdict")))
