"""URL filter whose decisions reach the aliases of a URL.

Rules allow or block a host with its subdomains and a path. Pages also say
which URLs are the same: by redirects, by canonical links, and by variants
that differ in a fragment, tracking parameters or a final slash only. These
links form groups, the connected components. A URL without a rule of its own
takes the decision of its group: allow if a rule allows one of its members,
else block if a rule blocks one, else allow.

Hosts, rules and links meet in joins and groupings by key. A host suffix such
as ``com`` that a large share of the URLs has may meet many rules, so rules are
grouped by suffix and each URL meets one row for each of its suffixes.
"""

from __future__ import annotations

import html
import re
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import saved
from marquee.operators.components import connected_components

TRACKING = r"(?<=[?&])(?:utm_[^=&#]*|fbclid|gclid|ref)=[^&#]*(?:&|\z)"
TAG = r"(?is)<(?:link|meta|base)\b(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """From the first ``://`` up to the next slash, question mark, hash or the
    end, A-Z lower-cased; empty for null or without ``://``."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def plain_form(url: Column) -> Column:
    """The URL without fragment, tracking parameters and final slash."""
    kept = F.regexp_replace(F.regexp_replace(url, r"(?s)#.*", ""), TRACKING, "")
    kept = F.regexp_replace(kept, r"[?&]\z", "")
    return F.regexp_replace(kept, r"(?<=[^/:])/\z", "")


def resolved(page: str, base: str, target: str) -> str | None:
    """The full URL that ``target`` means on the page, whose ``base`` element
    may name another place to start from; None for mail addresses and the like,
    malformed targets, and relative ones where the start has no host."""
    target = html.unescape(target)
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", target):
        return target if "://" in target else None
    start = (resolved(page, "", base) if base else page) or page
    scheme, _, place = start.partition("://")
    try:  # urljoin knows the common schemes only, and all follow the same rules
        return scheme + urljoin("http://" + place, target).removeprefix("http") if place else None
    except ValueError:
        return None


def declared_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(url, alias) from canonical links and redirects in the pages' markup.
    Targets may be relative to the page and have character references."""
    @F.arrow_udf("string")
    def resolve(pages: pa.Array, bases: pa.Array, targets: pa.Array) -> pa.Array:
        return pa.array([resolved(*row) for row in zip(pages.to_pylist(), bases.to_pylist(), targets.to_pylist(),
                                                       strict=True)], pa.string())

    def href(tag: Column) -> Column:
        return F.regexp_extract(tag, r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)

    found = pages.where(F.col(url).isNotNull()).select(
        F.col(url).alias("url"), F.regexp_extract_all(F.col(html), F.lit(TAG), F.lit(0)).alias("tags"))
    bases = F.filter(F.transform(F.filter("tags", lambda t: t.rlike(r"(?i)\A<base\b")), href), lambda b: b != "")
    tags = found.select("url", F.coalesce(F.get(bases, F.lit(0)), F.lit("")).alias("base"), F.explode("tags").alias("tag"))
    canonical = F.when(F.col("tag").rlike(r"(?i)\brel\s*=\s*[\"']?canonical\b"), href(F.col("tag")))
    redirect = F.when(F.col("tag").rlike(r"(?i)\bhttp-equiv\s*=\s*[\"']?refresh\b"),
                      F.regexp_extract("tag", r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1))
    targets = tags.select("url", "base", F.coalesce(canonical, redirect).alias("target")).where("target <> ''")
    links = targets.select("url", resolve("url", "base", "target").alias("alias")).where("alias IS NOT NULL")
    return saved(links, "links")  # their users read them many times, and the markup once


def ruled(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``urls`` (url, host, path) with the longest fitting rule of ``rules``
    (host, path, verdict), or nulls. A rule fits its host and all subdomains,
    if the URL's path starts with the rule's. Of equally long ones, which have
    the same host and path, block comes last and wins."""
    parts = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(parts)),
                           lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    by_host = rules.groupBy(F.col("host").alias("suffix")).agg(F.collect_set(F.struct("path", "verdict")).alias("rules"))
    fitting = F.filter("rules", lambda r: F.col("path").startswith(r["path"]))
    best = F.array_max(F.transform(fitting, lambda r: F.struct(
        (F.length("suffix") + F.length(r["path"])).alias("size"),
        F.concat(F.col("suffix"), r["path"]).alias("rule"), r["verdict"].alias("verdict"))))
    found = (urls.select("url", "path", F.explode(suffixes).alias("suffix")).join(by_host, "suffix")
             .select("url", best.alias("best")).groupBy("url").agg(F.max("best").alias("best")))
    return urls.join(found, "url", "left").select(
        "url", "host", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("ruled"))


def decided(pages: DataFrame, rules: DataFrame, links: DataFrame, id_column: str = "page_id",
            url: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict) for every row of ``pages``.

    ``rules`` (host, path, verdict: allow or block) decide the URLs that they
    fit; ``links`` (url, alias) carry their decisions to the other members of
    a group. URLs without rule or group, null and malformed ones are allowed.
    A URL that only a link names takes part with its own rule.
    """
    wanted = pages.select(F.col(id_column).alias("id"), F.col(url).alias("url"))
    linked = links.select("url", "alias").where("url <> alias")
    edges = (linked.unionByName(wanted.select("url", plain_form(F.col("url")).alias("alias")).where("url <> alias"))
             .distinct())
    members = edges.select(F.explode(F.array("url", "alias")).alias("url"))
    urls = (wanted.select("url").where("url IS NOT NULL").union(members).distinct()
            .select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")))
    known = ruled(urls, rules)

    groups = connected_components(edges.select(F.explode(F.array("url", "alias")).alias("id"),
                                               F.col("alias").alias("key")))
    grouped = known.join(groups.withColumnRenamed("id", "url"), "url", "left")
    decisions = (grouped.where("component IS NOT NULL AND ruled IS NOT NULL").groupBy("component")
                 .agg(F.min("ruled").alias("shared")))  # "allow" comes before "block"
    answers = grouped.join(decisions, "component", "left").select(
        "url", "host", "path", "rule", F.coalesce("ruled", "shared", F.lit("allow")).alias("verdict"))
    return wanted.join(answers, "url", "left").select(
        F.col("id").alias(id_column), F.coalesce("host", F.lit("")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"), "rule",
        F.coalesce("verdict", F.lit("allow")).alias("verdict"))
