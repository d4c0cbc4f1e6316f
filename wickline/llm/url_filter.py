"""URL filtering with explicit allow/block rules, falling back to empirical Bayes host reputation.

The model is hierarchical: a host's bad-page rate has a beta prior centred on the estimate for its registered
domain, the domain's on its public suffix, and the suffix's on the global rate. Each level's prior strength is
estimated from the variance between its members. Only built-in Spark expressions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    when,
)

from wickline import runtime
from wickline.functions.columns import extend, summarise
from wickline.llm.hot_keys import join_summary
from wickline.llm.urls import extract_host, extract_path

# Common two-label public suffixes. For all other hosts, the suffix is the last label.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "org.uk",
)

# Minimum and maximum prior strength, as an equivalent number of labelled pages.
_WEAKEST, _FIRMEST = 2.0, 1_000.0


class Rule(NamedTuple):
    """Matches URLs on `host` or its subdomains whose path starts with `path`. `verdict` is `allow` or `block`."""

    verdict: str
    host: str
    path: str = "/"


def host_reputation(
    page_labels: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Estimate the posterior bad-page rate per `host` from `page_labels` (`url`, and `bad`, null if unlabelled).

    Returns the page counts `n`, `n_judged` and `n_bad`, the posterior mean `bad_rate`, and its lower bound
    `bad_rate_low` at the given `confidence`. A host with no labelled pages keeps its prior; if there are no labels
    at all, every rate is 0.5. A host's public suffix is its longest match in `suffixes`, falling back to its last
    label.
    """
    pages = page_labels.select(
        extract_host(col("url")).alias("host"), col("bad").cast("boolean")
    )
    host_stats = summarise(
        pages, ["host"], n="count(*)", n_judged="count(bad)", n_bad="count_if(bad)"
    )
    host_stats = runtime.checkpoint(
        host_stats.withColumns(_domain_and_suffix(col("host"), suffixes))
    )
    aggregations = {"n": "count(*)", "n_judged": "sum(n_judged)", "n_bad": "sum(n_bad)"}
    domain_stats = runtime.checkpoint(
        summarise(host_stats, ["suffix", "domain"], **aggregations)
    )
    suffix_stats = summarise(domain_stats, ["suffix"], **aggregations)

    global_rate = suffix_stats.selectExpr(
        "nvl((sum(n_bad) + 0.5D) / (sum(n_judged) + 1), 0.5D)"
    ).first()[0]
    posteriors = _with_posterior(
        suffix_stats.withColumn("prior_rate", lit(global_rate))
    )
    for stats, key, parent_key in (
        (domain_stats, "domain", "suffix"),
        (host_stats, "host", "domain"),
    ):
        priors = runtime.checkpoint_with_metrics(
            posteriors.selectExpr(parent_key, "n", "bad_rate AS prior_rate")
        )
        with_priors = join_summary(
            stats.withColumnRenamed("n", "own_n"), priors, parent_key, key
        )
        posteriors = _with_posterior(extend(with_priors, n="own_n"))

    lower_bound = beta_lower_bound(col("bad_rate"), col("weight"), confidence)
    return posteriors.select(
        "host", "n", "n_judged", "n_bad", "bad_rate", lower_bound.alias("bad_rate_low")
    )


def beta_lower_bound(mean: Column, concentration: Column, confidence: float) -> Column:
    """Approximate a beta distribution's one-sided lower bound at the given `confidence`, which must exceed 0.5.

    `concentration` is alpha + beta. Uses the Cornish-Fisher expansion up to the skewness term: a posterior based on
    a few bad pages has a long lower tail, so a normal approximation would block the host too early.
    """
    z = NormalDist().inv_cdf(confidence)
    stddev = sqrt(mean * (1 - mean) / (concentration + 1))
    skew = (1 - 2 * mean) / (concentration + 2)
    return greatest(least(mean - z * stddev + (z * z - 1) / 3 * skew, mean), lit(0.0))


def classify_pages(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Return `host`, `path`, the matching `rule`, `verdict` and host rates for `pages` (`page_id`, `url`, `bad`).

    The longest matching rule applies, with ties going to `block`. If none matches, a page is blocked when its host's
    bad-page rate exceeds `max_bad_rate` at the given `confidence`. Pages with no host are grouped under the empty string.
    """
    hosts = host_reputation(pages, confidence, suffixes)
    reputation = runtime.checkpoint_with_metrics(
        hosts.select("host", "n", "bad_rate", "bad_rate_low")
    )
    host, path = col("host"), col("path")
    url_parts = pages.select(
        "page_id",
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
    )

    def make_decision(rule: Column, verdict: Column) -> Column:
        return struct(rule.cast("string").alias("rule"), verdict.alias("verdict"))

    rule_decisions = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            make_decision(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (len(rule.host + rule.path), rule.verdict),
            reverse=True,
        )
    ]
    reputation_decision = make_decision(
        lit(None), when(col("bad_rate_low") > max_bad_rate, "block").otherwise("allow")
    )
    classified = join_summary(url_parts, reputation, "host", "page_id")
    classified = classified.withColumn(
        "decision", coalesce(*rule_decisions, reputation_decision)
    )
    return classified.select(
        "page_id", "host", "path", "decision.*", "bad_rate", "bad_rate_low"
    )


def _domain_and_suffix(host: Column, suffixes: Sequence[str]) -> dict[str, Column]:
    """Extract a host's registered domain and public suffix, ignoring any user info, port or trailing dot."""
    hostname = regexp_replace(host, r"^.*@|\.?(:[0-9]*)?$", "")
    is_ip_address = hostname.rlike(r"^([0-9.]+|\[.*\])$")
    depths = sorted({suffix.count(".") + 1 for suffix in suffixes}, reverse=True)

    def get_last_labels(count: int) -> Column:
        return substring_index(hostname, ".", -count)

    def extract_suffix(extra_labels: int) -> Column:
        matches = (
            when(
                get_last_labels(depth).isin(*suffixes),
                get_last_labels(depth + extra_labels),
            )
            for depth in depths
        )
        return coalesce(*matches, get_last_labels(1 + extra_labels))

    return {
        "domain": when(is_ip_address, hostname).otherwise(extract_suffix(1)),
        "suffix": when(is_ip_address, "").otherwise(extract_suffix(0)),
    }


def _with_posterior(stats: DataFrame) -> DataFrame:
    """Add each row's posterior mean `bad_rate` and concentration `weight`, measured in pages.

    The prior strength is estimated by the method of moments from the overdispersion of the counts around
    `prior_rate`, relative to binomial variance.
    """
    dispersion_expr = "pow(n_bad - n_judged * prior_rate, 2) / (n_judged * prior_rate * (1 - prior_rate))"
    checkpointed = runtime.checkpoint_with_metrics(
        stats,
        excess=f"sum(IF(n_judged > 1, ({dispersion_expr} - 1) / n_judged, 0))",
        room="sum(IF(n_judged > 1, 1 - 1 / n_judged, 0))",
    )
    overdispersion = checkpointed.figures["excess"]
    normaliser = checkpointed.figures["room"]
    correlation = overdispersion / normaliser if normaliser else 1
    prior_strength = max(1 / max(correlation, 1 / (_FIRMEST + 1)) - 1, _WEAKEST)
    rate_expr = (
        f"(n_bad + {prior_strength!r}D * prior_rate) / (n_judged + {prior_strength!r}D)"
    )
    clamped_rate_expr = f"least(greatest({rate_expr}, 1E-9), 1 - 1E-9)"
    return extend(
        checkpointed.rows,
        bad_rate=clamped_rate_expr,
        weight=f"n_judged + {prior_strength!r}D",
    )
