"""Score texts with a word-level probabilistic suffix tree.

The root is a smoothed unigram model of the training corpus. Below it, a context of one or more
tokens gets its own distribution only if that diverges from the distribution of its shorter
suffix (Ron, Singer and Tishby, "The Power of Amnesia", 1996). Each token is predicted from the
longest such context preceding it.

Training makes one Spark pass over the full corpus per level and evaluates every n-gram that
occurs at least ``MIN_COUNT`` times. The levels and vocabulary grow with the corpus, so they remain
DataFrames: scoring broadcasts their most frequent rows and joins the rest. Tokens and n-grams are
keyed by 64-bit hashes.

A retained context scales its suffix's probabilities by its backoff weight, and scales each
frequent continuation by an additional factor. A text's log probability is therefore its unigram
log probability plus a ``weight`` for each of its n-grams: the n-gram's log backoff as a context
plus its log factor as a continuation.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    explode,
    greatest,
    lit,
    log,
    log10,
    monotonically_increasing_id,
    size,
    when,
    zeroifnull,
)

from flowlantern.llm.batches import (
    configure_arrow_batch_size,
    build_list_array,
    mix,
    split_words,
    make_text_udf,
    iter_text_slices,
)
from flowlantern.llm.columns import text_or_empty
from flowlantern.llm.key_filter import build_bloom_filter, might_contain
from flowlantern.llm.parcels import (
    Batches,
    lookup_packed_keys,
    required_bucket_count,
    packed,
    packed_schema,
    sum_by_key,
    unpack_arrays,
)
from flowlantern.operators.relational import union_all
from flowlantern.runtime import Workspace, materialize_columnar
from flowlantern.sources.folders import (
    require_latest_version,
    replacement,
    read_version_metadata,
)

# End-of-text token. It also serves as the context of a text's first word.
END_TOKEN = 0
PSEUDO_COUNT = 0.1
# Minimum count for a context to store a continuation, regardless of corpus size.
MIN_COUNT = 2
# Prior strength, in tokens, for smoothing a context's distribution toward its suffix's.
SUFFIX_WEIGHT = 8.0
# Tokens and n-grams with at least this relative frequency are broadcast; rarer ones are joined.
COMMON_SHARE = 2.5e-7

# Process texts in slices small enough for their arrays to fit in the CPU cache.
_SLICE_BYTES = 1 << 18
_PARTIAL_SCORES_SCHEMA = (
    "n_tokens long, common_sum double, common_lift double, "
    "rare array<long>, rare_sequences array<long>"
)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated tokens of all texts and the token count of each text."""
    words = split_words(texts)
    return (
        np.insert(words.hashes.view(np.int64), words.bounds[1:], END_TOKEN),
        words.counts + 1,
    )


def _iter_token_slices(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    return (
        _tokenize(chunk)[0] for chunk in iter_text_slices(batch["text"], _SLICE_BYTES)
    )


def _combine_ngram_keys(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Hash an n-gram from the keys of its context (no last token) and suffix (no first token)."""
    return mix(mix(~context.view(np.uint64)) + suffix.view(np.uint64)).view(np.int64)


def _iter_ngram_keys(
    tokens: np.ndarray, max_order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the n-gram key ending at each token and a within-one-text mask."""
    keys = tokens
    within_text = np.ones(len(tokens), bool)
    for length in range(1, max_order + 1):
        if length > 1:
            keys = _combine_ngram_keys(np.roll(keys, 1), keys)
        if length > 2:
            within_text = np.roll(within_text & (tokens != END_TOKEN), 1)
        yield keys, within_text


def _build_vocabulary(texts: DataFrame) -> DataFrame:
    """Count the occurrences of each token, with map-side pre-aggregation."""

    def count_per_batch(batches: Batches) -> Batches:
        for batch in batches:
            tokens = np.concatenate([*_iter_token_slices(batch)])
            yield pa.record_batch(
                [*np.unique(tokens, return_counts=True)], ["key", "count"]
            )

    partial_counts = texts.mapInArrow(count_per_batch, "key long, count long")
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _count_next_order_ngrams(
    workspace: Workspace,
    texts: DataFrame,
    known: DataFrame,
    length: int,
    num_tokens: int,
    buckets: int,
) -> DataFrame:
    """Count the frequent n-grams one token longer than the ``known`` n-grams of this ``length``.

    Returns packed (suffix, context, count) arrays, partitioned into ``buckets`` buckets by suffix.
    """
    bloom_filter = texts.sparkSession.sparkContext.broadcast(build_bloom_filter(known))
    counting_buckets = required_bucket_count(num_tokens)

    def find_candidates(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # An n-gram can only be frequent if both its context and its suffix are.
        *_, (keys, within_text) = _iter_ngram_keys(tokens, length)
        is_suffix = within_text & might_contain(bloom_filter.value, keys)
        is_context = is_suffix & (tokens != END_TOKEN) if length > 1 else is_suffix
        ends = np.flatnonzero(np.roll(is_context, 1) & is_suffix)
        return keys.take(ends - 1), keys.take(ends)

    def count_per_batch(batches: Batches) -> Batches:
        for batch in batches:
            pairs = map(find_candidates, _iter_token_slices(batch))
            context, suffix = map(np.concatenate, zip(*pairs, strict=True))
            yield packed(
                sum_by_key(context, suffix, np.ones_like(context)),
                counting_buckets,
                keys=2,
            )

    def merge_counts(bucket: pa.Table) -> pa.Table:
        context, suffix, count = sum_by_key(*unpack_arrays(bucket))
        frequent = np.flatnonzero(count >= MIN_COUNT)
        return pa.table(
            packed([col.take(frequent) for col in (suffix, context, count)], buckets)
        )

    partial_counts = texts.mapInArrow(count_per_batch, packed_schema(3)).groupBy(
        "bucket"
    )
    counts = workspace.keep(partial_counts.applyInArrow(merge_counts, packed_schema(3)))
    bloom_filter.destroy()
    return counts


def _listings(counts: DataFrame, known: DataFrame, buckets: int) -> DataFrame:
    """Add each n-gram's context count (``seen``) and suffix probability (``inherited``)."""

    def pack_by_context(*columns: np.ndarray) -> pa.RecordBatch:
        suffix, context, count, suffix_prob = columns
        return packed(
            [context, _combine_ngram_keys(context, suffix), count, suffix_prob], buckets
        )

    def to_record_batch(*columns: np.ndarray) -> pa.RecordBatch:
        context, key, count, suffix_prob, context_count = columns
        columns = [
            key,
            context,
            count,
            context_count.astype(np.int64),
            suffix_prob.view(float),
        ]
        return pa.record_batch(
            columns, ["key", "context", "count", "seen", "inherited"]
        )

    suffix_probs = known.select("key", "probability")
    rows = lookup_packed_keys(
        counts, suffix_probs, buckets, pack_by_context, packed_schema(4)
    )
    schema = "key long, context long, count long, seen long, inherited double"
    return lookup_packed_keys(
        rows, known.selectExpr("key", "double(count)"), buckets, to_record_batch, schema
    )


def _prune_contexts(
    workspace: Workspace, continuations: DataFrame, cost: float
) -> tuple[DataFrame, ...]:
    """Return the retained contexts, and the continuations with their last token's ``probability``.

    A context stores its frequent continuations; all other tokens get its suffix's probability
    times ``backoff``. It is retained if its count times its divergence from that suffix exceeds
    ``cost`` per continuation. Otherwise it falls back to the suffix's distribution, and its
    continuations have a null ``weight``.
    """
    count, context_count, suffix_prob, backoff = map(
        F.col, ("count", "seen", "inherited", "backoff")
    )
    smoothed_prob = (count + SUFFIX_WEIGHT * suffix_prob) / (
        context_count + SUFFIX_WEIGHT
    )
    tail_count = context_count - F.sum(count)
    tail_mass = greatest(1 - F.sum(suffix_prob), lit(1e-15))
    backoff_expr = (tail_count / tail_mass + SUFFIX_WEIGHT) / (
        context_count + SUFFIX_WEIGHT
    )
    divergence = F.sum(count * log(smoothed_prob / suffix_prob)) + tail_count * log(
        backoff_expr
    )
    retained = workspace.keep(
        continuations.groupBy("context", "seen")
        .agg(
            backoff_expr.alias("backoff"),
            (divergence > cost * F.count("*")).alias("retained"),
        )
        .where("retained")
    )
    contexts = retained.select("context", "seen", "retained", log10(backoff))
    # Few contexts survive pruning, so use a shuffle hash join to avoid sorting the continuations.
    backoffs = retained.select("context", "backoff").hint("shuffle_hash")
    next_ngrams = continuations.join(backoffs, "context", "left").select(
        "key",
        "count",
        when(backoff.isNull(), suffix_prob)
        .otherwise(smoothed_prob)
        .alias("probability"),
        log10(smoothed_prob / suffix_prob / backoff).alias("weight"),
    )
    return contexts.toDF("key", "count", "retained", "weight"), next_ngrams


def _materialize_level(
    ngrams: DataFrame, contexts: DataFrame | None = None
) -> DataFrame:
    """Materialize the n-grams of one order that affect scores, as continuations or ``contexts``."""
    level = ngrams.select("key", "count", lit(False).alias("retained"), "weight")
    level = level.where(F.col("weight").isNotNull())
    if contexts is not None:
        grouped = union_all([level, contexts]).groupBy("key", "count")
        level = grouped.agg(
            F.max("retained").alias("retained"), F.sum("weight").alias("weight")
        )
    return materialize_columnar(level)


def _collect_as_series(table: DataFrame, name: str) -> pd.Series:
    return table.select("key", name).toArrow().to_pandas().set_index("key")[name]


def _compute_partial_scores(
    texts: pa.Array,
    log_counts: pd.Series,
    weights: pd.Series,
    bloom_filter: np.ndarray,
    max_order: int,
) -> pa.Array:
    """Score texts from the broadcast tables, and list the rare tokens and n-grams left to join."""

    def lookup_and_sum(
        lookup: pd.Series, keys: np.ndarray, text_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        indices = lookup.index.get_indexer(keys)
        matched = np.flatnonzero(indices >= 0)
        values = lookup.to_numpy().take(indices.take(matched))
        return np.bincount(
            text_ids.take(matched), values, len(texts)
        ) + 0.0, np.flatnonzero(indices < 0)

    tokens, counts = _tokenize(texts)
    text_ids = np.repeat(np.arange(len(texts)), counts)
    common_sum, rare_positions = lookup_and_sum(log_counts, tokens, text_ids)

    common_lift, unmatched = np.zeros(len(texts)), []
    for keys, within_text in _iter_ngram_keys(tokens, max_order):
        positions = np.flatnonzero(within_text & might_contain(bloom_filter, keys))
        lift, missing = lookup_and_sum(
            weights, keys.take(positions), text_ids.take(positions)
        )
        common_lift = common_lift + lift
        positions = positions[missing]
        unmatched.append((keys[positions], text_ids[positions]))
    rare_ngrams, rare_text_ids = map(np.concatenate, zip(*unmatched, strict=True))
    sort_order = rare_text_ids.argsort(kind="stable")
    columns = {
        "n_tokens": counts,
        "common_sum": common_sum,
        "common_lift": common_lift,
        "rare": build_list_array(
            tokens[rare_positions], text_ids[rare_positions], len(texts)
        ),
        "rare_sequences": build_list_array(
            rare_ngrams[sort_order], rare_text_ids[sort_order], len(texts)
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _sum_rare_ngram_weights(rows: DataFrame, rare_ngrams: DataFrame) -> DataFrame:
    """Sum the matching ``rare_ngrams`` weights per ``row``, omitting rows with no match."""
    buckets = required_bucket_count(rare_ngrams.count())
    row_buckets = required_bucket_count(
        rows.agg(zeroifnull(F.sum("n_rare_sequences"))).first()[0]
    )

    def pack_requests(batches: Batches) -> Batches:
        for row_ids, keys in (batch.columns for batch in batches):
            repeated_ids = row_ids.to_numpy().repeat(keys.value_lengths().to_numpy())
            yield packed([keys.flatten().to_numpy(), repeated_ids], buckets)

    def sum_by_row(
        _: np.ndarray, row_ids: np.ndarray, weights: np.ndarray
    ) -> pa.RecordBatch:
        return packed(sum_by_key(row_ids, weights), row_buckets)

    def merge_sums(bucket: pa.Table) -> pa.Table:
        row_ids, weights = unpack_arrays(bucket)
        return pa.table(sum_by_key(row_ids, weights.view(float)), ["row", "rare_lift"])

    requests = rows.select("row", "rare_sequences").mapInArrow(
        pack_requests, packed_schema(2)
    )
    partial_sums = lookup_packed_keys(
        requests,
        rare_ngrams.select("key", "weight"),
        buckets,
        sum_by_row,
        packed_schema(2),
    )
    return partial_sums.groupBy("bucket").applyInArrow(
        merge_sums, "row long, rare_lift double"
    )


@dataclass(frozen=True)
class SuffixTreeModel:
    """A language model made of a ``vocabulary``, its totals, and n-gram ``levels`` by order.

    Texts are split on ASCII whitespace, with A to Z lowercased and one ``END_TOKEN`` appended.
    """

    vocabulary: DataFrame
    train_tokens: int
    root_total: float
    levels: list[DataFrame]

    @classmethod
    def fit(cls, documents: DataFrame, max_context: int = 3) -> Self:
        """Fit contexts of up to ``max_context`` tokens on every ``text``, including duplicates."""
        texts = documents.select(text_or_empty().alias("text"))
        configure_arrow_batch_size(texts.sparkSession)
        vocabulary = materialize_columnar(_build_vocabulary(texts))
        is_frequent = F.col("count") >= MIN_COUNT
        stats = vocabulary.agg(
            zeroifnull(F.sum("count")), F.count("*"), count_if(is_frequent)
        )
        num_tokens, vocab_size, num_frequent = stats.first()
        root_total = num_tokens + PSEUDO_COUNT * (vocab_size + 1)

        unigram_prob = (F.col("count") + PSEUDO_COUNT) / root_total
        columns = {"probability": unigram_prob, "weight": lit(None).cast("double")}
        ngrams = vocabulary.where(is_frequent).withColumns(columns)
        levels = []
        to_release = []
        with Workspace(documents.sparkSession) as workspace:
            for length in range(1, max_context + 1):
                known = workspace.keep(ngrams)
                workspace.release(*to_release)
                buckets = required_bucket_count(known.count())
                counts = _count_next_order_ngrams(
                    workspace, texts, known, length, num_tokens, buckets
                )
                continuations = workspace.keep(_listings(counts, known, buckets))
                workspace.release(counts)
                # Penalize each continuation by the description length of one token.
                contexts, ngrams = _prune_contexts(
                    workspace, continuations, cost=math.log(1 + num_frequent)
                )
                levels.append(_materialize_level(known, contexts))
                to_release = [known, continuations]
            levels.append(_materialize_level(ngrams))
        return cls(vocabulary, num_tokens, root_total, levels)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Overwrite the model in ``folder``. Unsaved tables are lost when the application ends."""
        metadata = json.dumps([self.train_tokens, self.root_total, len(self.levels)])
        with replacement(spark, folder, note=metadata) as target:
            self.vocabulary.write.parquet(f"{target}/vocabulary")
            for depth, level in enumerate(self.levels):
                level.write.parquet(f"{target}/level_{depth}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the latest model saved in ``folder``.

        Its tables are read in place, so reload it after the next ``save`` to that folder.
        """
        version = require_latest_version(spark, folder)
        train_tokens, root_total, num_levels = json.loads(
            read_version_metadata(spark, version)
        )
        levels = [
            spark.read.parquet(f"{version}/level_{depth}")
            for depth in range(num_levels)
        ]
        if "weight" not in levels[0].columns:
            raise ValueError(f"the model in {folder} has an older layout; fit it again")
        return cls(
            spark.read.parquet(f"{version}/vocabulary"),
            train_tokens,
            root_total,
            levels,
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per document.

        ``score`` is the log10 probability of the whole text, and ``base_score`` is its unigram
        log10 probability. Out-of-vocabulary words share one unigram entry. A null or empty text
        consists of just the end token. Rows with null or duplicate ids are scored independently.
        A model trained on no rows scores every text as 0.
        """
        spark = documents.sparkSession
        tree = union_all(self.levels)
        is_common = F.col("count") >= COMMON_SHARE * self.train_tokens
        log_counts = np.log10(
            _collect_as_series(self.vocabulary.where(is_common), "count") + PSEUDO_COUNT
        )
        weights = _collect_as_series(tree.where(is_common), "weight")
        max_order = len(self.levels)
        model_bc = spark.sparkContext.broadcast(
            (log_counts, weights, build_bloom_filter(tree), max_order)
        )

        def score_batch(texts: pa.Array) -> pa.Array:
            slices = iter_text_slices(texts, _SLICE_BYTES)
            return pa.concat_arrays(
                [_compute_partial_scores(chunk, *model_bc.value) for chunk in slices]
            )

        score_udf = make_text_udf(score_batch, _PARTIAL_SCORES_SCHEMA)
        rows = documents.select("doc_id", score_udf(text_or_empty()).alias("partial"))
        with Workspace(spark) as workspace:
            rows = workspace.keep(
                rows.select(
                    monotonically_increasing_id().alias("row"), "doc_id", "partial.*"
                ).withColumns(
                    {f"n_{name}": size(name) for name in ("rare", "rare_sequences")}
                )
            )
            model_bc.destroy()
            return materialize_columnar(
                self._whole_scores(workspace, rows, tree.where(~is_common))
            )

    def _whole_scores(
        self, workspace: Workspace, rows: DataFrame, rare_ngrams: DataFrame
    ) -> DataFrame:
        """Complete the partial scores by joining with the vocabulary and ``rare_ngrams``."""
        rare_token_stats = workspace.keep(
            rows.select("row", explode("rare").alias("key"))
            .join(self.vocabulary, "key")
            .groupBy("row")
            .agg(
                F.count("*").alias("n_known_rare"),
                F.sum(log10(F.col("count") + PSEUDO_COUNT)).alias("rare_sum"),
            )
        )
        rare_lifts = workspace.keep(_sum_rare_ngram_weights(rows, rare_ngrams))
        num_unknown = F.col("n_rare") - zeroifnull("n_known_rare")
        base_score = (
            F.col("common_sum")
            + zeroifnull("rare_sum")
            + num_unknown * math.log10(PSEUDO_COUNT)
            - F.col("n_tokens") * math.log10(self.root_total)
        )
        rows = rows.join(rare_token_stats, "row", "left").join(
            rare_lifts, "row", "left"
        )
        return rows.select(
            "doc_id",
            "n_tokens",
            (F.col("n_tokens") - num_unknown).alias("n_known"),
            base_score.alias("base_score"),
            (base_score + F.col("common_lift") + zeroifnull("rare_lift")).alias(
                "score"
            ),
        )
