import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from flowlantern.llm.host_reputation import (
    _estimate_prior_strength,
    beta_lower_bound,
    compute_host_reputation,
    public_suffix,
    registered_domain,
)
from flowlantern.llm.queries import URL_RULES, url_verdicts
from flowlantern.llm.url_filter import UrlRule, label_pages_by_content, classify_urls
from flowlantern.operators.relational import create_constant_table
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    ascii_lower,
    get_executed_plan,
    read_sample_rows,
    with_extra_columns,
)


def make_pages(spark, urls):
    return create_constant_table(spark, enumerate(urls), "page_id long, url string")


def make_labelled_pages(spark, host_counts):
    """Build a DataFrame of labelled pages from (host, good count, bad count) tuples."""
    rows = [
        (f"https://{host}/", is_bad)
        for host, *counts in host_counts
        for is_bad in (False, True)
        for _ in range(counts[is_bad])
    ]
    return create_constant_table(spark, rows, "url string, bad boolean")


def reference_rule_match(url):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(parts[1]), parts[2]) if parts else ("", "")
    matching_rules = [
        (rule.host + rule.path, rule.verdict)
        for rule in URL_RULES
        if (host == rule.host or host.endswith("." + rule.host))
        and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def test_edge_case_urls_are_parsed_and_classified_without_labels(spark):
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "HTTP://WWW.Example.NET/en/a?b=/c#d",
        "http://example.net/EN/",
        "http://example.net",
        "http://net/",
        "http://internet/",
        "http://myexample.com/de/",
        "http://É.example.com/de/x\ny",
        "http://a.org?next=http://b.net/",
        "http://a.org:80/fr/",
        "http://a.org/fr/" + "x" * 100_000,
        "http://net/",
    ]
    classified_df = classify_urls(
        make_pages(spark, urls), make_labelled_pages(spark, []), URL_RULES
    )
    result = classified_df.select("page_id", "host", "path", "rule", "verdict")
    assert_rows_equal(
        result,
        [(page_id, *reference_rule_match(url)) for page_id, url in enumerate(urls)],
    )


def test_hosts_are_classified_by_own_and_related_host_reputation(spark, as_if_large):
    host_counts = [(f"h{n}.{name}.com", 18, 2) for name in "abcd" for n in range(6)]
    host_counts += [(f"h{n}.spam.com", 2, 18) for n in range(6)]
    host_counts += [
        ("rogue.a.com", 10, 190),
        ("unlucky.b.com", 0, 1),
        ("huge.c.com", 0, 3000),
    ]
    host_counts += [(f"site{n}.zip", 1, 19) for n in range(8)]
    expected = {
        "http://h0.a.com/": "allow",
        "http://rogue.a.com/": "block",
        "http://me@ROGUE.a.com.:8080/": "block",
        "http://unlucky.b.com/": "allow",
        "http://huge.c.com/": "block",
        "http://new.c.com/": "allow",
        "http://new.spam.com/": "allow",
        "http://h0.spam.com/pardoned/": "allow",
        "http://h0.a.com/tie/": "block",
        "http://new.zip/": "allow",
        "http://new.museum/": "allow",
    }
    rules = [UrlRule("allow", "spam.com", "/pardoned/")]
    rules += [UrlRule(verdict, "a.com", "/tie/") for verdict in ("allow", "block")]
    result = classify_urls(
        make_pages(spark, expected), make_labelled_pages(spark, host_counts), rules
    )
    assert dict(result.select("url", "verdict").collect()) == expected

    # Bad-page rates vary widely between sibling hosts, so an unseen host under a bad domain or
    # suffix is only blocked at a lower confidence level.
    expected |= {"http://new.spam.com/": "block", "http://new.zip/": "block"}
    result = classify_urls(
        make_pages(spark, expected),
        make_labelled_pages(spark, host_counts),
        rules,
        confidence=0.6,
    )
    assert dict(result.select("url", "verdict").collect()) == expected


def test_prior_strength_is_estimated_from_data(spark):
    rng = np.random.default_rng(0)
    page_counts = rng.integers(1, 60, 4000)
    bad_counts = rng.binomial(
        page_counts, rng.beta(0.3 * 20, 0.7 * 20, len(page_counts))
    )
    rows = [("com", float(n), float(k)) for n, k in zip(page_counts, bad_counts)]
    groups = create_constant_table(
        spark, rows, "suffix string, pages double, bad double"
    )
    assert _estimate_prior_strength(groups, "suffix") == pytest.approx(20, rel=0.15)


def test_beta_lower_bound_approximates_sampled_quantile(spark):
    shapes = [(a, b) for a in (0.5, 1.5, 7.0, 400.0) for b in (0.5, 2.0, 30.0)]
    df = create_constant_table(spark, shapes, "a double, b double")
    for a, b, bound in df.select("*", beta_lower_bound(df.a, df.b, 0.95)).collect():
        samples = np.random.default_rng(0).beta(a, b, 200_000)
        assert bound == pytest.approx(np.quantile(samples, 0.05), abs=0.015)


def test_registered_domains(spark):
    expected = {
        "a.b.example.com": "example.com",
        "shop.example.co.uk": "example.co.uk",
        "co.uk": "co.uk",
        "localhost": "localhost",
        "10.0.0.1": "10.0.0.1",
        "[::1]": "[::1]",
        "": "",
    }
    hosts = create_constant_table(spark, zip(expected), "host string")
    domain = registered_domain(hosts.host, public_suffix(hosts.host))
    assert dict(hosts.select("host", domain).collect()) == expected


def test_host_reputation_ignores_null_labels(spark):
    df = create_constant_table(
        spark, [("a.com", None), (None, None)], "host string, bad boolean"
    )
    assert_rows_equal(
        compute_host_reputation(df),
        [("a.com", 0.5, 0.0), (None, 0.5, 0.0)],
        tolerance=0.01,
    )


def test_pages_are_labelled_by_their_visible_text(spark):
    rows = [
        (
            "good",
            "<script>a='</p>';"
            + "b|" * 99
            + "</script><nav>A | B</nav><p>It is fine.</p>",
        ),
        ("junk", "<p>Fine.</p><p>home | shop | about | contact</p><!-- never closed"),
        ("empty", ""),
        ("null", None),
    ]
    labelled_df = label_pages_by_content(
        create_constant_table(spark, rows, "url string, html string")
    )
    assert dict(labelled_df.collect()) == {"good": False, "junk": True, "empty": False}


def test_handles_empty_input_and_column_name_collisions(spark):
    df = with_extra_columns(
        make_pages(spark, ["http://a.net/"]), "machine", "bad", "Verdict"
    )
    df = df.withColumn("page_id", lit(None).cast("long"))
    rows = classify_urls(df, make_labelled_pages(spark, []), URL_RULES).collect()
    assert_extra_columns_preserved(rows, "machine", "bad")
    assert rows[0].verdict == "block"
    assert (
        classify_urls(make_pages(spark, []), make_labelled_pages(spark, [])).count()
        == 0
    )


def test_url_verdicts_classifies_all_pages_and_prunes_html_column(spark, data_dir):
    result = url_verdicts(spark, data_dir).select(
        "page_id", "host", "path", "rule", "verdict"
    )
    expected = [
        (row["page_id"], *reference_rule_match(row["url"]))
        for row in read_sample_rows(data_dir, "pages")
    ]
    assert_rows_equal(result, expected)
    assert "html" not in get_executed_plan(result)
