"""Block and allow decisions for web pages, carried along redirects and canonical links.

A list of rules (host, path prefix, verdict) decides the addresses it names; the longest fitting rule
wins. Pages that no rule fits take the decision of the addresses they are equivalent to: two addresses
are equivalent if a chain of redirects and canonical links joins them. If one of those is explicitly
allowed the page is allowed, else if one is blocked it is blocked, else it is allowed.

Everything here is DataFrame functions, so it runs inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.components import connected_components
from ratinglab.operators.joins import broadcast_if_small
from ratinglab.session import shared_dir

ALLOW, BLOCK = "allow", "block"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# <link rel="canonical" href="...">, its attributes in either order, and <meta http-equiv="refresh" content="0; url=...">.
CANONICAL = (r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""")
REFRESH = (r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)""")


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")))


def path_of(url: str) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def address_of(url: str) -> Column:
    """The node a url stands for in the link graph: without scheme and fragment, host in lower case.

    Null if the url has no host.
    """
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.when(host_of(url) != "", F.concat(host_of(url), rest))


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(source, target) addresses of the canonical link and the redirect that a page's markup declares.

    A target may be absolute (``https://host/x``), without scheme (``//host/x``) or absolute on the
    page's host (``/x``); other relative targets are not followed.
    """
    targets = F.filter(F.array(F.regexp_extract(html_col, CANONICAL, 1), F.regexp_extract(html_col, REFRESH, 1)),
                       lambda t: t != "")
    found = pages.where(F.lower(html_col).rlike("canonical|refresh")).select(
        F.col(url_col).alias("url"), F.explode(targets).alias("target"))
    full = (F.when(F.col("target").startswith("//"), F.concat(F.lit("http:"), F.col("target")))
            .when(F.col("target").startswith("/"), F.concat(F.lit("http://"), host_of("url"), F.col("target")))
            .when(F.col("target").contains("://"), F.col("target")))
    return found.withColumn("full", full).select(
        address_of("url").alias("source"), address_of("full").alias("target")).dropna()


def fitting_rules(hosts: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """``hosts`` (one row a host) with ``fits``: the rules for the host or a domain above it, longest first."""
    spark = hosts.sparkSession
    listed = spark.createDataFrame([(h, p, v) for h, p, v in rules], "domain string, prefix string, verdict string")
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    return (hosts.withColumn("domain", F.explode(domains))
            .join(broadcast_if_small(listed, materialize=False), "domain")
            .groupBy("host").agg(F.sort_array(F.collect_set(F.struct(
                F.length(F.concat("domain", "prefix")).alias("length"), F.concat("domain", "prefix").alias("rule"),
                "prefix", "verdict")), asc=False).alias("fits")))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], redirects: DataFrame | None = None,
               id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, host, path, rule, verdict, decided_by) for every row of ``pages``.

    ``rules`` hold (host, path prefix, ``allow`` or ``block``). ``redirects`` may add (source, target)
    urls known from elsewhere, such as a crawl log. ``rule`` is the fitting rule's host and path, else
    null. Urls that are null or have no ``://`` have an empty host and path, fit no rule, have no
    aliases and are allowed. Repeated pages each give a row.
    """
    shared_dir(pages.sparkSession)
    judged = pages.select(F.col(id_col), address_of(url_col).alias("address"), host_of(url_col).alias("host"),
                          path_of(url_col).alias("path"))
    links = page_links(pages, url_col, html_col)
    if redirects is not None:
        links = links.unionByName(redirects.select(address_of("source").alias("source"),
                                                   address_of("target").alias("target")).dropna())
    links = links.distinct().checkpoint()
    classes = connected_components(links, "source", "target").checkpoint()

    named = classes.select(F.concat(F.lit("http://"), F.col("node")).alias("url"), "component").select(
        "component", host_of("url").alias("host"), path_of("url").alias("path"))
    hosts = judged.select("host").unionByName(named.select("host")).where("host <> ''").distinct()
    fits = broadcast_if_small(fitting_rules(hosts, rules))

    def ruled(rows: DataFrame) -> DataFrame:
        fitting = F.filter("fits", lambda rule: F.startswith(F.col("path"), rule["prefix"]))
        return rows.join(fits, "host", "left").withColumn("best", F.get(fitting, F.lit(0))).drop("fits")

    # "allow" sorts before "block": one explicitly allowed address decides for its class.
    decisions = ruled(named).groupBy("component").agg(
        F.min("best.verdict").alias("inherited")).where("inherited is not null")
    aliases = classes.join(decisions, "component").select(F.col("node").alias("address"), "inherited")
    return (ruled(judged).join(broadcast_if_small(aliases), "address", "left")
            .select(id_col, "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", "inherited", F.lit(ALLOW)).alias("verdict"),
                    F.when(F.col("best").isNotNull(), "rule").when(F.col("inherited").isNotNull(), "alias")
                    .otherwise("default").alias("decided_by")))
