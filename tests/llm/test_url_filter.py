"""Tests for URL filter rules and host reputation, using synthetic URLs."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests import made_up
from tests.llm.corpus import column, read_sample_table
from tests.support import to_sorted_pandas, records, sample
from wickline.llm import queries
from wickline.llm.tables import LABELS, PAGES
from wickline.llm.url_filter import beta_lower_bound, classify_pages
from wickline.runtime import BROADCAST_BYTES


def make_pages_df(spark, rows):
    return spark.createDataFrame(
        [(page_id, *row) for page_id, row in enumerate(rows)],
        "page_id long, url string, bad boolean",
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.ORG/es/1?x=/a#b": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/19": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?to=http://a.com/de/": ("example.org", "", None, "allow"),
        "://com/de/\n": ("com", "/de/\n", "com/de/", "block"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_pages(
        make_pages_df(spark, [(url, None) for url in expected]), queries.SITE_RULES
    )
    assert [row[1:5] for row in records(classified_df, "page_id")] == list(
        expected.values()
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_sparse_host_rates_shrink_towards_registered_domain(
    spark, limit, broadcast_bytes
):
    limit(BROADCAST_BYTES, broadcast_bytes)
    labels_by_host = {
        f"h{n}.{site}.co.uk": [site == "bad"] * 19 + [site != "bad"]
        for site in ("bad", "good")
        for n in range(6)
    }
    labels_by_host |= {
        "new.bad.co.uk:8080": [None],
        "lucky.bad.co.uk": [False],
        "unlucky.good.co.uk": [True],
        "other.co.uk": [None],
    }
    labels_by_host |= {"hot.good.co.uk": [False] * 570 + [True] * 30}
    rows = [
        (f"http://{host}/", is_bad)
        for host in labels_by_host
        for is_bad in labels_by_host[host]
    ]
    result = to_sorted_pandas(classify_pages(make_pages_df(spark, rows)))
    assert sorted(result.page_id) == list(range(len(rows)))
    assert set(result.host[result.verdict == "block"]) == {
        host for host in labels_by_host if ".bad." in host
    }
    rates = result.groupby("host").bad_rate.max()
    assert (
        rates["hot.good.co.uk"] == pytest.approx(0.05, abs=0.005)
        and 0.05 < rates["unlucky.good.co.uk"] < 0.3
    )


def test_beta_lower_bound_approximates_simulated_posterior_quantile(spark):
    shapes = [
        (4.0, 1.0),
        (1.0, 4.0),
        (2.0, 2.0),
        (0.01, 3.0),
        (9.0, 0.5),
        (30.0, 10.0),
        (5000.0, 4000.0),
    ]
    posteriors_df = spark.createDataFrame(shapes, "a double, b double")
    bounds_df = posteriors_df.withColumn(
        "low", beta_lower_bound(expr("a / (a + b)"), expr("a + b"), 0.95)
    )
    for a, b, lower_bound in records(bounds_df):
        assert lower_bound == pytest.approx(
            np.quantile(np.random.default_rng(0).beta(a, b, 200_000), 0.05), abs=0.02
        )


def test_sites_under_public_suffix_do_not_share_reputation(spark):
    labels_by_site = {
        "bad.k12.ca.us": True,
        "good.k12.ca.us": False,
        "fine.k12.ca.us": False,
    }
    rows = [
        (f"http://www.{site}/", is_bad)
        for site, is_bad in labels_by_site.items()
        for _ in range(30)
    ]
    rows += [(f"http://new.{site}/", None) for site in labels_by_site]
    rates = (
        to_sorted_pandas(
            classify_pages(make_pages_df(spark, rows), suffixes=["ca.us", "k12.ca.us"])
        )
        .groupby("host")
        .bad_rate.max()
    )
    assert rates["new.good.k12.ca.us"] < 0.1 and rates["new.bad.k12.ca.us"] > 0.9


def test_document_label_joins_to_every_referencing_page(spark, tmp_path, limit):
    limit(BROADCAST_BYTES, -1)
    urls = [
        *["http://poor.example/1"] * 30,
        *["http://fine.example/1/2"] * 300,
        "http://fine.example/",
        None,
    ]
    made_up.write_source_rows(tmp_path, LABELS, [(1, 0, 0), (2, 1, 0)])
    verdicts_df = queries.url_verdicts(
        spark, made_up.write_source_rows(tmp_path, PAGES, [*enumerate(urls)])
    )
    assert column(verdicts_df, "verdict", "page_id") == ["block"] * 30 + ["allow"] * 302


def test_classifies_sample_data_without_python_udfs(spark, capsys):
    verdicts_df = queries.url_verdicts(spark, sample("sf0.1"))
    verdicts_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    result = to_sorted_pandas(verdicts_df)
    assert sorted(result.page_id) == sorted(read_sample_table(PAGES, "sf0.1").page_id)
    unmatched = result[result.rule.isna()]
    assert (unmatched.verdict == "block").equals(
        unmatched.host.str.contains("|".join(queries.SPAM_WORDS))
    )
