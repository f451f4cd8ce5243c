"""Allow or block pages by URL, using explicit rules first and host reputation as a fallback."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    when,
)

from flowlantern.llm.columns import ascii_lower, packed, unpack_columns, text_or_empty
from flowlantern.llm.host_reputation import LONG_SUFFIXES, compute_host_reputation
from flowlantern.llm.quality_rules import QualityRules, clean_lines
from flowlantern.operators.relational import join_lookup_table, union_all

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_NON_CONTENT_HTML = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|title|nav|footer)\b.*?(?:</\1\s*>|\z)"
)
_BLOCK_TAG = r"(?i)</?(?:article|br|div|h[1-6]|li|p|section|tr)\b[^<>]*>"
_TAG = r"<[^<>]*>"


class UrlRule(NamedTuple):
    """An allow or block rule for a lowercase host and its subdomains, with a ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


def url_host(url: Column) -> Column:
    """Extract the lowercased text after the first ``://``, up to a ``/``, ``?`` or ``#``."""
    return ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(url, _HOST_AND_PATH, 2)


def _normalized_host(url: Column) -> Column:
    """Strip userinfo, port and trailing dot so a host cannot use them to evade its reputation."""
    return regexp_replace(
        substring_index(url_host(url), "@", -1), r"\.?(?::\d*)?\z", ""
    )


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest match, preferring block rules on ties."""
    rule_matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in sorted(
            rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
        )
    ]
    return coalesce(*rule_matches, lit(None)).cast(
        "struct<rule: string, verdict: string>"
    )


def visible_text(html: Column) -> Column:
    """Extract the body text, one line per block element, excluding navigation and footer."""
    body = regexp_replace(html, _NON_CONTENT_HTML, "")
    return regexp_replace(regexp_replace(body, _BLOCK_TAG, "\n"), _TAG, "")


def label_pages_by_content(
    pages: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Label each ``url`` as ``bad`` if line cleaning removes too much of the page's visible text.

    Use this as a fallback when no labels are available. Pages with null ``html`` are dropped.
    """
    removed_ratio = clean_lines(visible_text(col("html")), rules).lost_share
    return pages.dropna(subset="html").select(
        "url", (removed_ratio > rules.max_lost_share).alias("bad")
    )


def classify_urls(
    pages: DataFrame,
    labelled_pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    long_suffixes: Sequence[str] = LONG_SUFFIXES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and host reputation columns for each ``url``.

    ``labelled_pages`` has a ``url`` and a boolean ``bad`` for pages from this or an earlier crawl.
    The longest matching rule applies, with block rules preferred on ties. If no rule matches, a
    page is blocked when its host's bad page rate exceeds ``max_bad_rate`` at the given confidence.

    A null URL, or one without ``://``, has an empty host and path. Duplicate labels are all
    counted and null labels are ignored. With no labels, only rules block. No pages are dropped.
    """
    url = text_or_empty("url")
    observations = union_all([labelled_pages.select("url", "bad"), pages.select("url")])
    reputation = compute_host_reputation(
        observations.select(_normalized_host(url).alias("host"), "bad"),
        confidence,
        long_suffixes,
    )
    df = packed(
        pages, host=url_host(url), path=url_path(url), machine=_normalized_host(url)
    )
    df = join_lookup_table(
        df, reputation.withColumnRenamed("host", "machine"), ["machine"], "left"
    )
    rule_match = _longest_matching_rule(col("host"), col("path"), rules)
    host_verdict = when(col("bad_rate_low") > max_bad_rate, "block").otherwise("allow")
    df = df.withColumns(
        {"rule": rule_match.rule, "verdict": coalesce(rule_match.verdict, host_verdict)}
    )
    return unpack_columns(
        df, "host", "path", "rule", "verdict", "bad_rate", "bad_rate_low"
    )
