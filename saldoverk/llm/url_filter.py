"""URL filtering by explicit rules, with host reputation as the fallback.

Trust is personalised PageRank seeded from trusted hosts (Gyöngyi et al., "Combating Web Spam with
TrustRank", 2004). Distrust is seeded from blocked hosts on the reversed graph, so it propagates to hosts that
link to them (Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank", 2006). Both scores are computed in
the same joins, using only built-in functions.
"""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    bool_or,
    coalesce,
    col,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    when,
)

from saldoverk.frames import union_all
from saldoverk.functions.columns import ColumnOrName, as_column
from saldoverk.llm.corpus import lower_ascii, null_to_empty
from saldoverk.scratch import materialize

_LINK_HOST_PATTERN = (
    r"""(?i)<a\s[^<>]*?\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#\s"'<>]+)"""
)


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def covers_host(self) -> Column:
        return (col("host") == self.host) | col("host").endswith(f".{self.host}")

    def fits(self) -> Column:
        return self.covers_host() & col("path").startswith(self.path)


def extract_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased text from the first `://` to `/`, `?` or `#`, or an empty string if absent."""
    return lower_ascii(regexp_extract(null_to_empty(url), "://([^/?#]*)", 1))


def extract_path(url: ColumnOrName) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(null_to_empty(url), "://[^/?#]*([^?#]*)", 1)


def host_contains_any(host: ColumnOrName, terms: Collection[str]) -> Column:
    """Check whether the hostname contains any of the terms as a whole word."""
    return as_column(host).rlike(
        f"(?<![a-z])({'|'.join(map(re.escape, sorted(terms)))})(?![a-z])"
    )


def host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct host-level (source, target) links from `pages` (url, html).

    Each host also gets a link to its immediate parent domain, unless that is a top-level domain. Distrust thus
    propagates from a blocked domain to its subdomains, but not between tenants of a shared domain.
    """
    host = col("source")
    parent_domain = regexp_extract(host, r"^[^.]*\.(.+\..+)", 1)
    targets = array_append(
        regexp_extract_all(null_to_empty("html"), lit(_LINK_HOST_PATTERN), 1),
        parent_domain,
    )
    return (
        pages.select(extract_host("url").alias("source"), "html")
        .select(host, explode(array_distinct(targets)).alias("target"))
        .select(host, lower_ascii("target").alias("target"))
        .filter("source <> '' AND target <> '' AND source <> target")
        .distinct()
    )


def _transition_weights(links: DataFrame, damping: float) -> DataFrame:
    """Compute the fraction of a host's trust or distrust propagated to each neighbour per iteration."""
    edges = materialize(
        links.filter("source <> target")
        .selectExpr(
            "stack(2, true, source, target, false, target, source) AS (is_trust, host, next)"
        )
        .distinct()
    )
    out_degrees = materialize(edges.groupBy("is_trust", "host").count())
    weights = edges.join(out_degrees, ["is_trust", "host"]).withColumn(
        "share", damping / col("count")
    )
    return materialize(weights.drop("count"))


def host_reputation(
    links: DataFrame,
    trusted_hosts: DataFrame,
    blocked_hosts: DataFrame,
    damping: float = 0.85,
    iterations: int = 20,
    threshold: float = 0.1,
) -> DataFrame:
    """Return (host, trust, distrust, is_blocked) for the seeds and every host their scores propagate to.

    `links` has (source, target), and both seed tables have `host`; nulls, duplicates and self-loops are
    ignored. Scores are the PageRank series truncated at `iterations` steps. Each seed starts with a mass of 1,
    so the threshold keeps its meaning as seed lists grow. Mass at dangling nodes is not redistributed.
    A host is blocked if it is a blocked seed, or its distrust exceeds its trust by more than `threshold`.
    """
    transitions = _transition_weights(links, damping)
    seeds = trusted_hosts.selectExpr("true AS is_trust", "host").union(
        blocked_hosts.selectExpr("false", "host")
    )
    frontier = materialize(seeds.dropna().distinct().withColumn("mass", lit(1.0)))
    contributions = [frontier.withColumn("is_banned", ~col("is_trust"))]
    for _ in range(iterations):
        by_target = transitions.join(frontier, ["is_trust", "host"]).groupBy(
            "is_trust", col("next").alias("host")
        )
        frontier = materialize(
            by_target.agg(F.sum(col("mass") * col("share")).alias("mass"))
        )
        if frontier.isEmpty():
            break
        contributions.append(frontier)

    # Round so that floating-point summation order cannot flip the result for a host at the threshold.
    trust, distrust = (
        F.round(F.sum(when(col("is_trust") == flag, col("mass")).otherwise(0.0)), 9)
        for flag in (True, False)
    )
    is_blocked = coalesce(bool_or("is_banned"), lit(False)) | (
        distrust - trust > threshold
    )
    scores = [
        trust.alias("trust"),
        distrust.alias("distrust"),
        is_blocked.alias("is_blocked"),
    ]
    return materialize(union_all(contributions).groupBy("host").agg(*scores))


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], reputation: DataFrame
) -> DataFrame:
    """Add `host`, `path`, `trust`, `distrust`, `rule` (null if none matches) and `verdict` to rows with a `url`.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, the verdict
    falls back to the output of `host_reputation`, and unknown hosts are allowed.

    A URL that is null, empty or missing `://` gets an empty host and path. Long URLs are not truncated.
    Duplicate rows get the same verdict, and empty input gives empty output. Other columns pass through,
    including nulls, unless an output column overwrites them.
    """
    # Stage the scores in the `verdict` output column to avoid name collisions with input columns.
    host_scores = reputation.select(
        "host", struct("trust", "distrust", "is_blocked").alias("verdict")
    )
    parsed_pages = pages.drop("verdict").withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    )

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
    )
    fallback_verdict = when(col("verdict.is_blocked"), "block").otherwise("allow")
    return parsed_pages.join(host_scores, "host", "left").withColumns(
        {
            "trust": coalesce("verdict.trust", lit(0.0)),
            "distrust": coalesce("verdict.distrust", lit(0.0)),
            "rule": coalesce(
                *(when(rule.fits(), rule.name) for rule in sorted_rules),
                lit(None).cast("string"),
            ),
            "verdict": coalesce(
                *(when(rule.fits(), rule.verdict) for rule in sorted_rules),
                fallback_verdict,
            ),
        }
    )
