"""Filter pages by URL using explicit rules, falling back to host reputation.

Each host's bad-page rate gets a beta prior from the other hosts in its registered domain, each
domain from the other domains under its suffix, and each suffix from all other suffixes. The
intraclass correlation is estimated from the data at every level (empirical Bayes, method of
moments). A host is blocked only if its posterior lower bound exceeds the threshold, so a few bad
pages are not enough to block it, while an unseen host in a bad domain is scored from its siblings.
No Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import column
from quayside.operators.lookup import lookup_join
from quayside.runtime import materialize, materialize_result

# Common multi-label public suffixes. Pass the full Public Suffix List if you have it.
MULTI_LABEL_SUFFIXES = frozenset(
    "ac.uk co.uk gov.uk org.uk com.au net.au org.au co.nz co.jp co.kr co.in co.za com.br com.cn"
    " com.mx com.tr blogspot.com github.io".split()
)

_LEVELS = ("host", "domain", "suffix", "web")
_URL_PATTERN = "://([^/?#]*)([^?#]*)"
# Prior and bounds for the intraclass correlation between pages of the same node. The prior is
# weighted by a pseudo-count of _PRIOR_PAGES pages.
_ASSUMED_CORRELATION = 0.1
_LEAST_CORRELATION = 0.001
_MOST_CORRELATION = 0.5
_PRIOR_PAGES = 20


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    multi_label_suffixes: Collection[str] = MULTI_LABEL_SUFFIXES,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Assign an allow or block verdict to each page.

    ``is_bad`` is an expression over ``pages`` giving each page's label; null means unlabelled.
    Returns one row per input row: id, ``host``, ``path``, ``rule``, ``verdict``, and the host's
    posterior ``bad_rate`` and ``bad_rate_bound``. The longest matching rule applies, with ties
    going to the earlier rule. If none matches, a bound above ``max_bad_rate`` blocks the page.

    The host is the ASCII-lowercased text from the first ``://`` to the next ``/``, ``?`` or ``#``.
    A URL that is null or lacks ``://`` has an empty host and path, has no reputation and is
    allowed. Null and duplicate ids are preserved, and every row counts as an observation. Empty
    input produces empty output.
    """
    url = F.coalesce(column(url_column).cast("string"), F.lit(""))
    host = F.translate(
        F.regexp_extract(url, _URL_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )
    fields = [
        column(id_column),
        host,
        F.regexp_extract(url, _URL_PATTERN, 2),
        is_bad.cast("boolean"),
    ]
    outcomes = materialize(pages.select(fields).toDF("id", "host", "path", "bad"))
    reputation = materialize_result(
        pages.sparkSession,
        lambda: compute_host_reputation(outcomes, confidence, multi_label_suffixes),
    )
    reputation_verdict = F.when(
        F.col("bad_rate_bound") > max_bad_rate, "block"
    ).otherwise("allow")
    return (
        lookup_join(
            outcomes,
            reputation.select("host", "bad_rate", "bad_rate_bound"),
            ["host"],
            "id",
        )
        .withColumn("fitting", _match_longest_rule(rules))
        .select(
            F.col("id").alias(id_column),
            *("host", "path", "fitting.rule"),
            F.coalesce("fitting.verdict", reputation_verdict).alias("verdict"),
            *("bad_rate", "bad_rate_bound"),
        )
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    rule_matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith("." + rule.host)
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def compute_host_reputation(
    outcomes: DataFrame,
    confidence: float = 0.95,
    multi_label_suffixes: Collection[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Estimate each host's bad-page rate from rows with ``host`` and ``bad`` columns.

    Returns one row per host with its labelled page count ``n``, bad page count ``k``, posterior
    mean ``bad_rate`` and posterior lower bound ``bad_rate_bound``.
    """
    host_counts = (
        outcomes.filter(F.col("host") != "")
        .groupBy("host")
        .agg(
            F.count("bad").cast("double").alias("n"),
            F.count_if("bad").cast("double").alias("k"),
        )
    )
    nodes = _with_ancestors(host_counts, multi_label_suffixes)
    levels = []
    for depth, parent_key in enumerate(_LEVELS[1:], start=1):
        nodes = materialize(nodes)
        correlation = _estimate_intraclass_correlation(nodes, parent_key)
        # Pages within a node are correlated, so roll up the effective sample size. This caps the
        # influence of a very large node on its parent.
        discount = 1 / (1 + F.greatest(F.col("n") - 1, F.lit(0)) * correlation)
        nodes = nodes.withColumns(
            {"n_up": F.col("n") * discount, "k_up": F.col("k") * discount}
        )
        levels.append((nodes, _LEVELS[depth - 1], parent_key, correlation))
        nodes = nodes.groupBy(*_LEVELS[depth:]).agg(
            F.sum("n_up").alias("n"), F.sum("k_up").alias("k")
        )

    nodes = _with_posterior(nodes, mean=F.lit(0.5), strength=F.lit(1.0))
    for children, child_key, parent_key, correlation in reversed(levels):
        # Exclude a node's own pages from its prior to avoid double counting.
        a = F.col("a") - F.col("k_up")
        b = F.col("b") - F.col("n_up") + F.col("k_up")
        dispersion = correlation + (1 - correlation) / (a + b + 1)
        nodes = _with_posterior(
            lookup_join(
                children, nodes.select(parent_key, "a", "b"), [parent_key], child_key
            ),
            mean=a / (a + b),
            strength=1 / dispersion - 1,
        )
    a, b = F.col("a"), F.col("b")
    return nodes.select(
        *("host", "domain", "suffix", "n", "k"),
        (a / (a + b)).alias("bad_rate"),
        beta_lower_bound(a, b, confidence).alias("bad_rate_bound"),
    )


def _with_posterior(nodes: DataFrame, mean: Column, strength: Column) -> DataFrame:
    n, k = F.col("n"), F.col("k")
    return nodes.withColumns(
        {"a": mean * strength + k, "b": (1 - mean) * strength + n - k}
    )


def _with_ancestors(
    hosts: DataFrame, multi_label_suffixes: Collection[str]
) -> DataFrame:
    """Add each host's registered ``domain``, public ``suffix`` and the root level ``web``.

    User info, port and a trailing dot are ignored. An IP address is its own domain.
    """
    hostname = F.col("name")
    n_suffix_labels = F.lit(1)
    for n_labels in sorted({suffix.count(".") + 1 for suffix in multi_label_suffixes}):
        is_listed = F.substring_index(hostname, ".", -n_labels).isin(
            sorted(multi_label_suffixes)
        )
        n_suffix_labels = F.when(is_listed, n_labels).otherwise(n_suffix_labels)

    def last_labels(n_labels: Column) -> Column:
        return F.call_function("substring_index", hostname, F.lit("."), -n_labels)

    is_ip = hostname.rlike(r"^([0-9.]+|\[.*\])$")
    return (
        hosts.withColumn("name", F.regexp_replace("host", r"^.*@|\.?(:[0-9]*)?$", ""))
        .withColumn(
            "domain",
            F.when(is_ip, hostname).otherwise(last_labels(n_suffix_labels + 1)),
        )
        .withColumn("suffix", F.when(is_ip, "").otherwise(last_labels(n_suffix_labels)))
        .withColumn("web", F.lit(""))
        .drop("name")
    )


def _estimate_intraclass_correlation(nodes: DataFrame, parent_key: str) -> float:
    """Estimate the correlation from the siblings' chi-squared in excess of binomial noise."""
    n = F.col("n")
    k = F.col("k")
    dof = F.col("siblings") - 1
    rate = k / n
    excess_chi2, max_excess_chi2 = (
        nodes.filter(n > 0)
        .groupBy(parent_key)
        .agg(
            F.count("*").alias("siblings"),
            F.sum(n).alias("n"),
            F.sum(k).alias("k"),
            F.sum(n * n).alias("nn"),
            F.sum(k * k / n).alias("kk"),
        )
        .filter((dof > 0) & (rate > 0) & (rate < 1))
        .agg(
            F.sum((F.col("kk") - k * rate) / (rate * (1 - rate)) - dof),
            F.sum(n - F.col("nn") / n - dof),
        )
        .first()
    )
    prior_excess = _PRIOR_PAGES * _ASSUMED_CORRELATION
    estimate = ((excess_chi2 or 0) + prior_excess) / (
        (max_excess_chi2 or 0) + _PRIOR_PAGES
    )
    return min(max(estimate, _LEAST_CORRELATION), _MOST_CORRELATION)


def beta_lower_bound(a: Column, b: Column, confidence: float) -> Column:
    """Return the one-sided lower bound of Beta(a, b) at the given confidence.

    Uses Paulson's cube-root approximation. It underestimates for small parameters, so the exact
    quantiles of Beta(1, b) and Beta(a, 1) are used as floors where they apply.
    """
    z = NormalDist().inv_cdf(confidence)
    b = F.greatest(b, F.lit(0.5))
    var_a, var_b = 1 / (9 * a), 1 / (9 * b)
    discriminant = (
        var_a * (1 - var_b) ** 2 + var_b * (1 - var_a) ** 2 - z**2 * var_a * var_b
    )
    root = ((1 - var_a) ** 2 - z**2 * var_a) / (
        (1 - var_a) * (1 - var_b) + z * F.sqrt(F.greatest(discriminant, F.lit(0.0)))
    )
    odds = a / b * F.greatest(root, F.lit(0.0)) ** 3
    return F.greatest(
        F.when(a >= 0.5, 1 - 1 / (1 + odds)).otherwise(0.0),
        F.when(a >= 1, 1 - F.pow(confidence, 1 / b)),
        F.when((b <= 1) & (a > 0), F.pow(1 - confidence, 1 / a)),
    )
