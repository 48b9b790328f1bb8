"""Filter URLs by explicit rules, falling back to host reputation when no rule matches.

A host's bad-page rate is estimated by empirical Bayes. Its observed rate is shrunk toward a beta prior from its
registered domain, the domain's toward its suffix, and the suffix's toward the whole crawl. Prior strength is
estimated from the variance between siblings. A host is blocked only if the lower bound of its rate exceeds the
threshold, so one bad page is not enough, while an unlabelled host can be blocked on a bad prior alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yescast.llm.quality import assess_quality
from yescast.operators.lookup import skew_safe_join
from yescast.runtime import reliable_checkpoint

MAX_BAD_SHARE = 0.4

# The lower bound is this many standard deviations below the posterior mean: about 95%, one-sided.
BOUND_Z_SCORE = 1.645

# Common multi-label public suffixes. Pass the full public suffix list if available.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "co.uk",
    "org.uk",
    "co.jp",
    "co.in",
    "com.au",
    "com.br",
    "com.cn",
    "github.io",
)

# Prior strength as a pseudo-count of pages. The default applies when siblings provide no evidence.
_DEFAULT_STRENGTH = 10.0
_MIN_STRENGTH = 2.0
_MAX_STRENGTH = 1000.0

_LEVELS = ("site", "domain", "suffix", "crawl")
_URL_PATTERN = r"(?s)://([^/?#]*+)([^?#]*+)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlRule(NamedTuple):
    """An 'allow' or 'block' rule matching URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    *,
    max_bad_share: float = MAX_BAD_SHARE,
    compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Classify each ``url``, adding host, path, rule, verdict, and the host's bad_share and bad_share_bound.

    ``labels`` holds labelled pages (url, is_bad) from any crawl. The longest matching rule applies, with ties
    broken by rule order. If none matches, the page is blocked when the lower bound exceeds ``max_bad_share``.

    URLs that are null or lack '://' get an empty host and path and are grouped as one host. Null labels are
    ignored, and with no labels every host is allowed. Long URLs are not truncated, and duplicate rows are each
    counted and classified. Existing columns with the six output names are overwritten; all others pass through.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("A rule's verdict is 'allow' or 'block'")
    unlabelled = pages.select("url", F.lit(None).cast("boolean").alias("is_bad"))
    reputation = compute_host_reputation(
        labels.select("url", "is_bad").union(unlabelled), compound_suffixes
    )

    packed = pages.select(
        F.struct("*").alias("row"),
        _host().alias("host"),
        _extract_url_part(2).alias("path"),
        _site(),
    )
    joined = skew_safe_join(packed, reputation, "site").withColumn(
        "fit", _longest_matching_rule(rules)
    )
    reputation_verdict = F.when(
        F.col("bad_share_bound") > max_bad_share, "block"
    ).otherwise("allow")
    output_cols = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("fit")[0],
        "verdict": F.coalesce(F.col("fit")[1], reputation_verdict),
        "bad_share": F.col("bad_share"),
        "bad_share_bound": F.col("bad_share_bound"),
    }
    passthrough_cols = {
        name: F.col("row")[name]
        for name in pages.columns
        if name.lower() not in output_cols
    }
    return joined.select(
        *(
            column.alias(name)
            for name, column in (passthrough_cols | output_cols).items()
        )
    )


def compute_host_reputation(
    labels: DataFrame, compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES
) -> DataFrame:
    """Compute posterior bad_share and its lower bound per ``site`` (host without user or port) from (url, is_bad)."""
    site_counts = labels.groupBy(_site()).agg(
        F.count("is_bad").alias("n"), F.count_if("is_bad").alias("n_bad")
    )
    level_counts = [
        reliable_checkpoint(_with_domain_hierarchy(site_counts, compound_suffixes))
    ]
    strengths = []

    # Aggregate bottom-up. Prior strength caps each child's contribution, so one huge host cannot dominate a domain.
    for depth in range(1, len(_LEVELS)):
        strengths.append(estimate_prior_strength(level_counts[-1], _LEVELS[depth]))
        weight = (strengths[-1] + 1) / (strengths[-1] + F.col("n"))
        weighted_sums = (
            F.sum(weight * F.col(name)).alias(name) for name in ("n", "n_bad")
        )
        level_counts.append(
            reliable_checkpoint(
                level_counts[-1].groupBy(*_LEVELS[depth:]).agg(*weighted_sums)
            )
        )

    # Propagate posteriors top-down. A parent with an uncertain rate gives a weaker prior.
    posterior = level_counts[-1].selectExpr(
        "crawl", "(n_bad + 1) / (n + 2) AS share", "n + 2 AS certainty"
    )
    for depth, strength in reversed(list(enumerate(strengths))):
        prior = F.expr(f"{strength}D * certainty / ({strength}D + certainty + 1)")
        children = skew_safe_join(
            level_counts[depth], posterior, _LEVELS[depth + 1]
        ).withColumn("prior", prior)
        share_expr = "(n_bad + prior * share) / (n + prior) AS share"
        posterior = children.selectExpr(
            _LEVELS[depth], share_expr, "n + prior AS certainty"
        )
    lower_bound = f"greatest(0D, share - {BOUND_Z_SCORE}D * sqrt(share * (1 - share) / (certainty + 1)))"
    return posterior.selectExpr(
        "site", "share AS bad_share", f"{lower_bound} AS bad_share_bound"
    )


def estimate_prior_strength(children: DataFrame, parent_col: str) -> float:
    """Estimate the beta prior's strength in pages by the method of moments on (n, n_bad) rows grouped by parent.

    The prior variance is the variance between sibling rates in excess of sampling variance.
    """
    sum_exprs = {
        "m": "1",
        "n": "n",
        "n_bad": "n_bad",
        "n_squares": "pow(n, 2)",
        "bad_squares": "pow(n_bad, 2) / n",
    }
    parent_stats = (
        children.filter("n > 0")
        .groupBy(parent_col)
        .agg(*(F.expr(f"sum({x}) AS {name}") for name, x in sum_exprs.items()))
    )
    variance = "n_bad / n * (1 - n_bad / n)"
    excess, max_excess = (
        parent_stats.filter("m > 1")
        .selectExpr(
            f"sum(bad_squares - pow(n_bad, 2) / n - {variance} * (m - 1))",
            f"sum({variance} * (n - n_squares / n - m + 1))",
        )
        .first()
    )
    if (max_excess or 0) < 1e-9:
        return _DEFAULT_STRENGTH
    return (
        min(max(max_excess / excess - 1, _MIN_STRENGTH), _MAX_STRENGTH)
        if excess > 0
        else _MAX_STRENGTH
    )


def label_pages(pages: DataFrame) -> DataFrame:
    """Label pages (url, html) as bad when the quality score of their visible text is below 0.5.

    Pages with no words get a null label.
    """
    markup_pattern = (
        r"<(?is:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[^<>]*+>)"
    )
    text = F.regexp_replace(
        F.regexp_replace("html", markup_pattern, " "), r"&#?\w++;", " "
    )
    text_df = pages.select("url", text.alias("text"))
    return assess_quality(text_df, carry=["url"]).selectExpr(
        "url", "if(n_words > 0, quality < 0.5, NULL) AS is_bad"
    )


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PATTERN, group)


def _host() -> Column:
    return F.translate(_extract_url_part(1), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _site() -> Column:
    return F.regexp_replace(_host(), r"(?s)^.*@|\.?(:[0-9]*+)?\z", "").alias("site")


def _with_domain_hierarchy(
    sites: DataFrame, compound_suffixes: Sequence[str]
) -> DataFrame:
    """Add the registered domain, public suffix and crawl columns. An IP address is treated as its own domain."""
    n_labels = F.lit(1)
    for n in sorted({suffix.count(".") + 1 for suffix in compound_suffixes}):
        n_labels = F.when(
            F.substring_index("site", ".", -n).isin(*compound_suffixes), n
        ).otherwise(n_labels)
    is_ip_address = r"site RLIKE r'^([0-9.]++|\[.*\])$'"
    return sites.withColumn("n_labels", n_labels).selectExpr(
        *sites.columns,
        f"if({is_ip_address}, site, substring_index(site, '.', -n_labels - 1)) AS domain",
        f"if({is_ip_address}, '', substring_index(site, '.', -n_labels)) AS suffix",
        "'' AS crawl",
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return [name, verdict] for the longest matching rule, or null if none matches."""
    matched_rule = F.when(F.lit(False), F.lit(None).cast("array<string>"))
    for verdict, host, path in sorted(
        rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        host_matches = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        matched_rule = matched_rule.when(
            host_matches & F.col("path").startswith(path), F.lit([host + path, verdict])
        )
    return matched_rule
