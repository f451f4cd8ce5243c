"""Mix the sources of a corpus to target weights by upsampling or downsampling their documents.

``plan_mix`` counts each source's words and derives its sampling rate. ``mix_sources`` then emits
documents at that rate. Texts are not shuffled as long as the plan is small enough to broadcast.
"""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    floor,
    least,
    lit,
    min_by,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from flowlantern.llm.columns import (
    WORD_PATTERN,
    index_range,
    packed,
    unpack_columns,
    text_or_empty,
)
from flowlantern.operators.relational import join_lookup_table
from flowlantern.operators.running import assign_range_slices, with_positions
from flowlantern.runtime import Workspace, materialize_columnar

Weights = Mapping[str | None, float] | Sequence[float]


def _size() -> Column:
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def _document_hash() -> Column:
    return xxhash64("doc_id", "text")


def _sample_copy_count(seed: Column) -> Column:
    """Round ``rate`` stochastically, using a hash of the seed and ``identity`` as the draw."""
    rate = zeroifnull("rate")
    uniform_draw = shiftrightunsigned(xxhash64(seed, "identity"), 11) / float(1 << 53)
    return floor(rate) + (uniform_draw < rate - floor(rate)).cast("long")


def _with_source_weights(
    sources: DataFrame, weights: Weights, workspace: Workspace
) -> DataFrame:
    """Add each source's ``weight``, looked up by name or by position in sorted name order."""
    if isinstance(weights, Mapping):
        named_weights = [
            (name, float(weight))
            for name, weight in weights.items()
            if name is not None
        ]
        weight_map = create_map(*map(lit, chain(*named_weights))).cast(
            "map<string, double>"
        )
        source = col("source")
        null_weight = float(weights.get(None, 0))
        weight = when(source.isNull(), null_weight).otherwise(
            weight_map[source.cast("string")]
        )
        return sources.withColumn("weight", zeroifnull(weight))
    order = [col("source").asc_nulls_last()]
    ranked = with_positions(
        workspace.keep(assign_range_slices(workspace.keep(sources), [], order)),
        [],
        order,
    )
    weight = lit([float(weight) for weight in weights])[col("position") % len(weights)]
    return ranked.select(*sources.columns, weight.alias("weight"))


def _words_per_weight(sources: DataFrame, volume: float, max_target: Column) -> float:
    """Compute the word budget per unit of weight, redistributing the excess from capped sources."""
    unit_budget = 0.0
    while True:
        is_capped = unit_budget * col("weight") >= max_target
        remaining_words = volume * F.sum("source_size") - F.sum(
            when(is_capped, max_target).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        next_unit_budget = sources.agg(
            try_divide(remaining_words, uncapped_weight)
        ).first()[0]
        if next_unit_budget is None or next_unit_budget <= unit_budget:
            return unit_budget
        unit_budget = next_unit_budget


def _with_best_seed(
    rates: DataFrame, doc_sizes: DataFrame, seeds: Sequence[int]
) -> DataFrame:
    """Add the ``seed`` that gets each source closest to its target. Ties go to the lowest seed."""
    trials = join_lookup_table(doc_sizes, rates, ["source"]).withColumn(
        "seed", explode(lit(list(seeds)))
    )
    sampled_words = F.sum(col("size") * _sample_copy_count(col("seed")))
    return (
        trials.groupBy(*rates.columns, "seed")
        .agg(F.abs(sampled_words - col("target")).alias("miss"))
        .groupBy(*rates.columns)
        .agg(min_by("seed", struct("miss", "seed")).alias("seed"))
    )


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_rate: float = 4.0,
    seeds: Sequence[int] = range(16),
) -> DataFrame:
    """Compute ``source_size``, ``weight``, ``target``, ``rate`` and ``seed`` for each ``source``.

    A budget of ``volume`` times the corpus word count is allocated by weight. Each target is capped
    at ``max_rate`` times its source's size, and the excess is redistributed to uncapped sources.
    ``weights`` is either a mapping by name, where missing sources get 0, or a sequence that is
    cycled over the sources in code point order. Null is a separate source and sorts last. A source
    with no words has a target and rate of 0.

    Independent sampling can deviate widely from a small source's target, so each source uses the
    seed in ``seeds`` with the smallest error. The texts are read once.
    """
    weight_values = weights.values() if isinstance(weights, Mapping) else weights
    if not weight_values or not seeds or min(*weight_values, volume, max_rate) < 0:
        raise ValueError(
            "a mix needs weights and seeds, and no negative weight, volume or rate"
        )
    doc_sizes = documents.select(
        "source", _size().alias("size"), _document_hash().alias("identity")
    )
    max_target = float(max_rate) * col("source_size")
    with Workspace(documents.sparkSession) as workspace:
        doc_sizes = workspace.keep(doc_sizes)
        source_sizes = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        sources = workspace.keep(_with_source_weights(source_sizes, weights, workspace))
        target = least(
            _words_per_weight(sources, volume, max_target) * col("weight"), max_target
        )
        rate = zeroifnull(try_divide(target, col("source_size")))
        rates = sources.withColumns({"target": target, "rate": rate})
        return materialize_columnar(_with_best_seed(rates, doc_sizes, seeds))


def with_copy_counts(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Add each document's word count (``size``), its source's plan values, and ``copies``.

    A document gets ``floor(rate)`` copies, plus one more with probability equal to the fractional
    part of the rate. Sampling uses a hash of the seed, ID and text, so it is deterministic across
    reruns, task retries and duplicate rows. A null text has size 0. Documents whose source is
    missing from the plan get 0 copies.
    """
    rows = packed(
        documents, source=col("source"), size=_size(), identity=_document_hash()
    )
    joined = join_lookup_table(rows, plan, ["source"], "left")
    return unpack_columns(
        joined,
        "size",
        "source_size",
        "target",
        "rate",
        copies=_sample_copy_count(col("seed")),
    )


def mix_sources(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document according to ``with_copy_counts``, with a zero-based ``copy_no``."""
    rows = packed(
        documents, **{name: col(name) for name in ("doc_id", "text", "source")}
    )
    copy_no = explode(index_range(lit(0).cast("long"), col("copies")))
    return unpack_columns(
        with_copy_counts(rows, plan).withColumn("copy_no", copy_no), "copy_no"
    )
