"""Judge page URLs by allow and block rules, and carry blocks over to aliases.

A rule names a host and the start of a path; the longest rule that fits a URL
decides. Pages without a rule of their own may be other addresses of a blocked
page. Addresses that differ only in spelling count as one, and redirects and
canonical links join them into groups, found as connected components. A block
anywhere in a group reaches all its addresses, unless a rule explicitly allows
one of them.

Everything is DataFrame functions. Rules meet distinct hosts, not pages, so a
host with a third of all pages is looked up once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL = r"""(?is)<link\s[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
REFRESH = r"""(?is)<meta\s[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""
HREF = r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH_URL = r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)"""


def _rest(url: Column) -> Column:
    """What follows the first ``://``; empty for null and for what has none."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """The host with A-Z lower-cased, as written otherwise."""
    return F.translate(F.regexp_extract(_rest(url), r"^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The path without query and fragment."""
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def address(url: Column) -> Column:
    """One spelling for the addresses of a page.

    Scheme, ``www.`` and ``m.``, a closing slash, ``.html``, tracking
    parameters and the fragment don't tell pages apart; other parameters do.
    Null where there is no host.
    """
    host = F.regexp_replace(url_host(url), r"^(www|m)\.", "")
    path = F.regexp_replace(url_path(url), r"(/|\.html?)$", "")
    query = F.regexp_extract(_rest(url), r"^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(r"^(utm_\w+|ref)="))), "&")
    return F.when(host != "", F.concat(host, path, F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise("")))


def page_links(pages: DataFrame) -> DataFrame:
    """Redirects and canonical links declared in the html of ``pages`` (``url, html``), as addresses ``a, b``."""
    targets = F.array(
        F.regexp_extract(F.regexp_extract("html", CANONICAL, 0), HREF, 1),
        F.regexp_extract(F.regexp_extract("html", REFRESH, 0), REFRESH_URL, 1),
    )
    found = pages.where(F.col("html").rlike(f"{CANONICAL}|{REFRESH}")).select("url", F.explode(targets).alias("to")).where("to <> ''")
    site = F.concat(F.lit("http://"), url_host(F.col("url")))
    absolute = F.when(F.col("to").startswith("//"), F.concat(F.lit("http:"), F.col("to"))).when(
        F.col("to").startswith("/"), F.concat(site, F.col("to"))
    )
    return found.select(address(F.col("url")).alias("a"), address(F.coalesce(absolute, F.col("to"))).alias("b")).where("a <> b")


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, rules``: the rules (``host, path, verdict``) of each host and the domains above it."""
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    domains = hosts.select("host", F.explode(above).alias("domain"))
    named = rules.select(F.col("host").alias("domain"), "path", "verdict", F.concat("host", "path").alias("rule"))
    rule = F.struct(F.length("rule").alias("size"), "rule", "path", "verdict")
    return domains.join(named, "domain").groupBy("host").agg(F.collect_set(rule).alias("rules"))


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """The verdict on every page of ``pages`` (``page_id, url``).

    ``rules`` holds ``host, path, verdict`` (``allow`` or ``block``), ``links``
    equivalent addresses ``a, b`` (see ``page_links``). Returns ``page_id, host,
    path, rule, verdict, address``. The longest fitting rule decides. Without
    one, an explicit allow of another address of the page comes first, then a
    block, and what is left is allowed.

    URLs that are null or have no host fit no rule and have no aliases.
    Repeated rows stay. No rules or no links are fine. Other columns are
    ignored.
    """
    url = F.col("url")
    narrow = stored(pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), address(url).alias("address")), "urls")
    by_host = host_rules(narrow.select("host").distinct(), rules).withColumnRenamed("host", "of")
    fits = F.array_max(F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"])))
    ruled = narrow.join(by_host, F.col("host") == F.col("of"), "left").withColumn("best", fits)
    ruled = stored(ruled.select("page_id", "host", "path", "address", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("own")), "ruled-urls")

    decided = ruled.where("own is not null and address is not null").groupBy("address").agg(
        F.bool_or(F.col("own") == "allow").alias("allowed"), F.bool_or(F.col("own") == "block").alias("blocked")
    )
    groups = stored(connected_components(links), "url-groups")
    grouped = decided.join(groups, F.col("address") == F.col("node"), "left").select(
        F.coalesce("component", "address").alias("group"), "allowed", "blocked"
    )
    verdicts = grouped.groupBy("group").agg(F.when(F.bool_or("allowed"), "allow").when(F.bool_or("blocked"), "block").alias("shared"))
    member = groups.select("node", "component").join(verdicts, F.col("component") == F.col("group")).select("node", "shared")
    alone = verdicts.join(groups, F.col("group") == F.col("node"), "left_anti").select(F.col("group").alias("node"), "shared")
    return ruled.join(member.unionByName(alone), F.col("address") == F.col("node"), "left").select(
        "page_id", "host", "path", "rule", F.coalesce("own", "shared", F.lit("allow")).alias("verdict"), "address"
    )
