"""Tests for URL filtering and host reputation. All sites are fictional."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm.queries import URL_RULES
from quayside.llm.url_filter import (
    UrlRule,
    beta_lower_bound,
    compute_host_reputation,
    classify_urls,
)
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_rows, create_df

PAGE_SCHEMA = "page_id bigint, url string, bad boolean"


def test_longest_matching_rule_applies_and_malformed_urls_are_allowed(spark):
    expected_by_url = {
        "https://A.Example.NET/en/x?q=/": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "x://example.com/de/#a://b": (
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "://É.org/fr/\n"
        + "a" * 99_999: ("É.org", "/fr/\n" + "a" * 99_999, "org/fr/", "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_clashing_columns(
        create_df(
            spark, PAGE_SCHEMA, *[(None, url, None) for url in expected_by_url] * 2
        )
    )
    classified_df = classify_urls(pages_df, F.col("bad"), URL_RULES)
    assert_rows(
        classified_df.select("host", "path", "rule", "verdict"),
        [*expected_by_url.values()] * 2,
    )


def test_hosts_with_few_labels_shrink_toward_domain_prior(spark):
    label_counts = {f"s{i}.spam.co.uk": (19, 1) for i in range(12)}
    label_counts |= {f"h{i}.fine{i % 5}.co.uk": (i % 3, 20) for i in range(40)}
    label_counts |= {"unlucky.fine1.co.uk": (2, 0), "hacked.fine2.co.uk": (300, 20)}
    rows = [(0, "http://new.spam.co.uk/", None), (0, "http://new.fine1.co.uk/", None)]
    for host, (n_bad, n_good) in label_counts.items():
        rows += [(0, f"http://{host}/", i < n_bad) for i in range(n_bad + n_good)]
    rules = [UrlRule("allow", "s0.spam.co.uk")]
    classified_df = classify_urls(
        create_df(spark, PAGE_SCHEMA, *rows), F.col("bad"), rules
    )
    blocked_hosts = {
        row.host for row in classified_df.filter("verdict = 'block'").collect()
    }
    spam_hosts = {f"s{i}.spam.co.uk" for i in range(1, 12)}
    assert blocked_hosts - {"new.spam.co.uk"} == spam_hosts | {"hacked.fine2.co.uk"}
    bad_rates = dict(classified_df.select("host", "bad_rate").collect())
    assert bad_rates["new.spam.co.uk"] > 0.8 and bad_rates["new.fine1.co.uk"] < 0.2
    assert (
        bad_rates["new.fine1.co.uk"]
        < bad_rates["unlucky.fine1.co.uk"]
        < bad_rates["hacked.fine2.co.uk"]
    )


def test_shrinkage_reduces_mse_and_lower_bound_has_expected_coverage(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = np.random.default_rng(8)
    true_rates = {}
    rows = []
    for domain_idx, domain_mean in enumerate(rng.beta(2, 4, 60)):
        for host_idx, rate in enumerate(
            rng.beta(20 * domain_mean, 20 * (1 - domain_mean), 10)
        ):
            true_rates[host := f"user@h{host_idx}.d{domain_idx}.org.:8080"] = rate
            rows += [
                (host, bool(is_bad)) for is_bad in rng.random(1 + 2 * host_idx) < rate
            ]
    host_rows = compute_host_reputation(
        create_df(spark, "host string, bad boolean", *rows)
    ).collect()
    assert {(row.domain, row.suffix) for row in host_rows} == {
        (f"d{i}.org", "org") for i in range(60)
    }
    shrinkage_mse = np.mean(
        [(row.bad_rate - true_rates[row.host]) ** 2 for row in host_rows]
    )
    assert shrinkage_mse < 0.4 * np.mean(
        [(row.k / row.n - true_rates[row.host]) ** 2 for row in host_rows]
    )
    assert (
        0.9
        < np.mean([row.bad_rate_bound <= true_rates[row.host] for row in host_rows])
        < 0.99
    )


def test_beta_lower_bound_matches_posterior_quantile(spark):
    shape_params = [
        (1.0, 1.0),
        (0.2, 9.0),
        (3.0, 1.0),
        (2.5, 40.0),
        (300.0, 20.0),
        (1e9, 1e9),
    ]
    bounds_df = spark.range(1).select(
        [beta_lower_bound(F.lit(a), F.lit(b), 0.95) for a, b in shape_params]
    )
    sample_quantiles = [
        np.quantile(np.random.default_rng(9).beta(a, b, 200_000), 0.05)
        for a, b in shape_params
    ]
    assert list(bounds_df.first()) == pytest.approx(sample_quantiles, abs=0.01)


def test_empty_input_returns_no_rows(spark):
    assert_rows(classify_urls(create_df(spark, PAGE_SCHEMA), F.col("bad")), [])
