"""Estimate web host reputation with empirical Bayes, from pages labelled good or bad.

A host's bad-page rate is modelled as a draw from a beta distribution centred on the rate of its
registered domain. Domain rates are in turn centred on the public suffix rate, and suffix rates on
the global rate. The prior strength at each level is estimated from the data. Hosts with few or no
pages therefore shrink towards related hosts, while hosts with many stay near their observed rate.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    size,
    split,
    sqrt,
    substring_index,
    when,
)

from flowlantern.operators.relational import choose_join_strategy
from flowlantern.runtime import Workspace, materialize_columnar

# Common multi-label public suffixes. Pass the full Public Suffix List for production crawls.
LONG_SUFFIXES = (
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "github.io",
    "gov.uk",
    "org.uk",
)
# Maps each hierarchy level to its parent; all suffixes share the single root, ``web``.
PARENT_LEVELS = {"host": "domain", "domain": "suffix", "suffix": "web"}
# Prior strength as a page pseudo-count: minimum, maximum, and fallback for insufficient data.
WEAKEST_PRIOR = 1.0
STRONGEST_PRIOR = 1000.0
DEFAULT_PRIOR = 10.0

_IP_ADDRESS_PATTERN = r"^(?:\d+(?:\.\d+){3}|\[.*\])$"


def public_suffix(host: Column, long_suffixes: Sequence[str] = LONG_SUFFIXES) -> Column:
    """Return a host's longest listed suffix, or else its last label; empty for an IP address."""
    suffix = when(host.rlike(_IP_ADDRESS_PATTERN), "")
    for num_labels in sorted(
        {name.count(".") + 1 for name in long_suffixes}, reverse=True
    ):
        candidate = substring_index(host, ".", -num_labels)
        suffix = suffix.when(candidate.isin(*long_suffixes), candidate)
    return suffix.otherwise(substring_index(host, ".", -1))


def registered_domain(host: Column, suffix: Column) -> Column:
    """Return the public suffix plus the preceding label; IP addresses are returned unchanged."""
    labels = split(host, r"\.")
    num_labels = least(size(labels), size(split(suffix, r"\.")) + 1)
    return when(suffix == "", host).otherwise(
        array_join(F.slice(labels, -num_labels, num_labels), ".")
    )


def beta_lower_bound(a: Column, b: Column, confidence: float) -> Column:
    """Return the one-sided lower bound of Beta(a, b) at the given confidence, for a, b >= 0.5.

    Uses the cube-root approximation of Paulson, "An Approximate Normalization of the Analysis
    of Variance Distribution", 1942.
    """
    z = NormalDist().inv_cdf(confidence)
    var_a, var_b = 1 / (9 * a), 1 / (9 * b)
    mean_a, mean_b = 1 - var_a, 1 - var_b
    margin = greatest(mean_a**2 - z**2 * var_a, lit(0.0))
    root = margin / (mean_a * mean_b + z * sqrt(var_b * margin + mean_b**2 * var_a))
    return a * root**3 / (a * root**3 + b)


def _evidence_discount(pages: Column, strength: float) -> Column:
    """Return the discount for counts passed between levels, capping them at the prior strength."""
    return strength / (strength + pages)


def _estimate_prior_strength(groups: DataFrame, parent: str) -> float:
    """Estimate the parent prior's strength, in pages, by the weighted method of moments.

    Variance among siblings beyond sampling noise measures how much their true rates differ
    (Kleinman, "Proportions with Extraneous Variance", 1973). Weights are bounded so that no large
    host dominates the estimate.
    """
    pages = col("pages")
    rate = col("bad") / pages
    weight = pages * _evidence_discount(pages, DEFAULT_PRIOR)

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    parent_stats = (
        groups.filter(pages > 0)
        .groupBy(parent)
        .agg(
            weighted_mean(rate).alias("rate"),
            (
                F.sum(weight) * (weighted_mean(rate**2) - weighted_mean(rate) ** 2)
            ).alias("scatter"),
            (F.sum(weight / pages) - weighted_mean(weight / pages)).alias("freedom"),
            (F.sum(weight) - weighted_mean(weight)).alias("weight"),
        )
        .filter(col("rate").between(1e-9, 1 - 1e-9))
    )
    chi_squared = col("scatter") / (col("rate") * (1 - col("rate")))
    overdispersion, max_overdispersion = parent_stats.agg(
        F.sum(chi_squared - col("freedom")), F.sum(col("weight") - col("freedom"))
    ).first()
    if max_overdispersion is None or max_overdispersion < 1:
        return DEFAULT_PRIOR
    strength = (
        max_overdispersion / overdispersion - 1
        if overdispersion > 0
        else STRONGEST_PRIOR
    )
    return min(max(strength, WEAKEST_PRIOR), STRONGEST_PRIOR)


def compute_host_reputation(
    labelled_pages: DataFrame,
    confidence: float = 0.95,
    long_suffixes: Sequence[str] = LONG_SUFFIXES,
) -> DataFrame:
    """Return one reputation row per host, given a ``host`` and a boolean ``bad`` for each page.

    ``bad_rate`` is the posterior mean of the host's bad-page rate, and ``bad_rate_low`` is its
    lower bound at the given confidence. A null ``bad`` adds no evidence, but its host still gets
    a row. A host's prior excludes its own pages, and a large host's influence on the prior of its
    siblings is capped at the prior strength.
    """
    counts = labelled_pages.groupBy("host").agg(
        count("bad").cast("double").alias("pages"),
        count_if("bad").cast("double").alias("bad"),
    )
    hosts = counts.withColumn(
        "suffix", public_suffix(col("host"), long_suffixes)
    ).withColumns(
        {"domain": registered_domain(col("host"), col("suffix")), "web": lit("")}
    )
    with Workspace(labelled_pages.sparkSession) as workspace:
        groups, levels, hierarchy = (
            workspace.keep(hosts),
            [],
            list(PARENT_LEVELS.values()),
        )
        join = choose_join_strategy(groups)
        for level, parent in PARENT_LEVELS.items():
            strength = _estimate_prior_strength(groups, parent)
            levels.append((level, groups, strength))
            discount = _evidence_discount(col("pages"), strength)
            sums = [
                F.sum(discount * col(name)).alias(name) for name in ("pages", "bad")
            ]
            groups = workspace.keep(
                groups.groupBy(*hierarchy[hierarchy.index(parent) :]).agg(*sums)
            )

        posterior = groups.selectExpr("web", "pages AS all_pages", "bad AS all_bad")
        for level, groups, strength in reversed(levels):
            pages, bad, own_discount = (
                col("pages"),
                col("bad"),
                _evidence_discount(col("pages"), strength),
            )
            other_pages, other_bad = (
                col("all_pages") - own_discount * pages,
                col("all_bad") - own_discount * bad,
            )
            prior_discount = _evidence_discount(other_pages, strength)
            posterior = join(groups, posterior, [PARENT_LEVELS[level]]).select(
                level,
                (pages + prior_discount * other_pages).alias("all_pages"),
                (bad + prior_discount * other_bad).alias("all_bad"),
            )

        # Add 0.5 to each count (Jeffreys prior) so the posterior is proper even with no data.
        a = col("all_bad") + 0.5
        b = col("all_pages") - col("all_bad") + 0.5
        lower_bound = beta_lower_bound(a, b, confidence)
        return materialize_columnar(
            posterior.select(
                "host",
                (a / (a + b)).alias("bad_rate"),
                lower_bound.alias("bad_rate_low"),
            )
        )
