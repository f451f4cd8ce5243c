"""Detect benchmark contamination in training documents and remove the spans or documents.

The benchmark's word n-grams are hashed into a broadcast index to avoid shuffling the corpus. Every
hash match is verified word by word, so collisions cause no false positives. Words are runs of
digits, letters and non-ASCII characters, with ASCII letters lowercased.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    when,
    xxhash64,
)

from flowlantern.llm.batches import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    build_list_array,
    expand_group_indices,
    split_words,
    make_text_udf,
)
from flowlantern.llm.columns import (
    content_digest,
    packed,
    unpack_columns,
    text_or_empty,
)
from flowlantern.operators.relational import join_lookup_table, union_all
from flowlantern.runtime import Workspace, materialize_columnar

WINDOW_WORDS = 10
# Bytes of benchmark text per broadcast shard. The index is about eight times this size.
SHARD_BYTES = 16 << 20

_MATCHES_SCHEMA = (
    "struct<n_words: long, hit_words: array<long>, item_ids: array<string>>"
)
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])


class _NgramIndex(NamedTuple):
    """Index of a benchmark's distinct n-grams, sorted by hash.

    Hash ``h`` maps to the n-grams ``hash_bounds[h]`` to ``hash_bounds[h + 1]``. N-gram ``w`` is
    the ``widths[w]`` words starting at ``words[firsts[w]]``, and occurs in the items with indices
    ``items[item_bounds[w]:item_bounds[w + 1]]``.
    """

    hashes: pd.Index
    hash_bounds: np.ndarray
    words: pa.Array
    firsts: np.ndarray
    widths: np.ndarray
    distinct_widths: list[int]
    item_bounds: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def _ngrams_equal(
    left: pa.Array,
    left_starts: np.ndarray,
    right: pa.Array,
    right_starts: np.ndarray,
    widths: np.ndarray,
) -> np.ndarray:
    """Compare the n-grams at the given start positions word by word, returning an equality mask."""
    is_equal = np.ones(len(widths), bool)
    for offset in range(widths.max(initial=0)):
        clamped = np.minimum(offset, widths - 1)
        is_equal &= np.asarray(
            pc.equal(
                left.take(left_starts + clamped), right.take(right_starts + clamped)
            )
        )
    return is_equal


def _gather_group_members(
    bounds: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the member indices of ``groups`` and, for each, its group's position in ``groups``."""
    group_idx, offset = expand_group_indices(bounds[groups + 1] - bounds[groups])
    return bounds[groups][group_idx] + offset, group_idx


def _build_ngram_index(items: pa.Table, window: int) -> _NgramIndex:
    words = split_words(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
    item_idx, starts, widths = words.windows(window)
    hashes = words.window_hashes(starts, widths)
    tokens = words.spelled()
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    item_idx = item_idx[order]
    starts = starts[order]
    widths = widths[order]

    candidates = 1 + np.flatnonzero(
        (hashes[1:] == hashes[:-1]) & (widths[1:] == widths[:-1])
    )
    duplicates = candidates[
        _ngrams_equal(
            tokens,
            starts[candidates],
            tokens,
            starts[candidates - 1],
            widths[candidates],
        )
    ]
    distinct = np.delete(np.arange(len(hashes)), duplicates)
    distinct_hashes, hash_starts = np.unique(hashes[distinct], return_index=True)
    return _NgramIndex(
        hashes=pd.Index(distinct_hashes),
        hash_bounds=np.append(hash_starts, len(distinct)).astype(np.int32),
        words=tokens,
        firsts=starts[distinct].astype(np.int32),
        widths=widths[distinct].astype(np.int32),
        distinct_widths=np.unique(widths).tolist(),
        item_bounds=np.append(distinct, len(hashes)).astype(np.int32),
        items=item_idx.astype(np.int32),
        item_ids=items["item_id"].combine_chunks(),
    )


def _find_ngram_occurrences(words: TokenizedTexts, index: _NgramIndex) -> pd.DataFrame:
    """Return the ``text``, ``start`` and ``window`` of every verified match of an indexed n-gram."""
    candidates = [np.empty((3, 0), np.int64)]
    for width in index.distinct_widths:
        text_idx, starts, widths = words.windows(width)
        hash_idx = index.hashes.get_indexer(words.window_hashes(starts, widths))
        hits = np.flatnonzero((hash_idx >= 0) & (widths == width))
        ngram_idx, hit_idx = _gather_group_members(index.hash_bounds, hash_idx[hits])
        pairs = np.stack([text_idx[hits[hit_idx]], starts[hits[hit_idx]], ngram_idx])
        candidates.append(pairs[:, index.widths[ngram_idx] == width])
    text_idx, starts, ngram_idx = np.concatenate(candidates, axis=1)
    is_match = _ngrams_equal(
        words.spelled(),
        starts,
        index.words,
        index.firsts[ngram_idx],
        index.widths[ngram_idx],
    )
    return pd.DataFrame(
        {
            "text": text_idx[is_match],
            "start": starts[is_match],
            "window": ngram_idx[is_match],
        }
    )


def _match_texts(texts: pa.Array, index: _NgramIndex) -> pa.StructArray:
    words = split_words(texts, NOT_ALPHANUMERIC)
    matches = _find_ngram_occurrences(words, index)

    starts = matches["start"].to_numpy()
    num_bins = len(words.starts) + 1
    ends = starts + index.widths[matches["window"]]
    coverage = np.cumsum(
        np.bincount(starts, minlength=num_bins) - np.bincount(ends, minlength=num_bins)
    )
    hits = np.flatnonzero(coverage)
    hit_text_idx = np.searchsorted(words.bounds, hits, side="right") - 1

    text_idx, ngram_idx = matches[["text", "window"]].drop_duplicates().to_numpy().T
    postings, match_idx = _gather_group_members(index.item_bounds, ngram_idx)
    text_idx, item_idx = np.divmod(
        np.unique(text_idx[match_idx] << 32 | index.items[postings]), 1 << 32
    )
    columns = {
        "n_words": words.counts,
        "hit_words": build_list_array(
            hits - words.bounds[hit_text_idx], hit_text_idx, len(texts)
        ),
        "item_ids": build_list_array(
            index.item_ids.take(item_idx), text_idx, len(texts)
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _broadcast_ngram_index(items: DataFrame, window: int) -> Broadcast:
    return items.sparkSession.sparkContext.broadcast(
        tuple(_build_ngram_index(items.toArrow(), window))
    )


def _make_match_udf(broadcast_index: Broadcast) -> Callable[[Column], Column]:
    return make_text_udf(
        lambda texts: _match_texts(texts, _NgramIndex(*broadcast_index.value)),
        _MATCHES_SCHEMA,
    )


def _materialize_shard_matches(
    documents: DataFrame, shards: list[DataFrame], window: int
) -> DataFrame:
    """Collect matches into ``earlier`` for each matched ``digest``, scanning once per shard."""
    text, shard_matches = text_or_empty(), []
    with Workspace(documents.sparkSession) as workspace:
        for shard in shards:
            broadcast_index = _broadcast_ngram_index(shard, window)
            matches = documents.select(
                content_digest(text).alias("digest"),
                _make_match_udf(broadcast_index)(text).alias("match"),
            )
            contaminated = matches.where(size("match.hit_words") > 0)
            shard_matches.append(
                workspace.keep(contaminated.dropDuplicates(["digest"]))
            )
            broadcast_index.destroy()
        merged = (
            union_all(shard_matches)
            .groupBy("digest")
            .agg(collect_list("match").alias("earlier"))
        )
        return materialize_columnar(merged)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add ``n_words``, sorted ``hit_words`` (zero-based positions) and sorted ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text`` columns. Each item is split into n-grams of
    ``window`` words; a shorter item forms a single n-gram. A word is a hit if it lies within a
    matching n-gram. A benchmark larger than ``shard_bytes`` is broadcast in shards, which takes
    one scan per shard and gives the same results.

    Null and empty texts have no words and match nothing. Item ids are compared as strings, with
    null treated as empty, and duplicate items count once. Every input row is preserved.
    """
    item_id = coalesce(col("item_id").cast("string"), lit(""))
    items = benchmark.select(
        item_id.alias("item_id"), text_or_empty().alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", *items.columns)))).first()[0] or 1
    )
    num_shards = math.ceil(total_bytes / shard_bytes)
    shard_id = pmod(xxhash64(*items.columns), lit(num_shards))
    *earlier_shards, last_shard = (
        items.where(shard_id == i) for i in range(num_shards)
    )

    text = text_or_empty()
    match = _make_match_udf(_broadcast_ngram_index(last_shard, window))(text)
    rows, matches = packed(documents, match=match, digest=content_digest(text)), array(
        "match"
    )
    if earlier_shards:
        rows = join_lookup_table(
            rows,
            _materialize_shard_matches(documents, earlier_shards, window),
            ["digest"],
            "left",
        )
        matches = concat(matches, coalesce("earlier", array()))
    merged = {
        name: sort_array(array_distinct(flatten(matches.getField(name))))
        for name in ("hit_words", "item_ids")
    }
    return unpack_columns(rows, n_words=col("match.n_words"), **merged)


def _remove_byte_ranges(text: bytes, starts: np.ndarray, ends: np.ndarray) -> dict:
    """Remove byte ranges from a text; return the result and the removed spans in code points."""
    segments = []
    spans = []
    byte_offset = 0
    char_offset = 0
    for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
        segments.append(text[byte_offset:start].decode(errors="replace"))
        span_start = char_offset + len(segments[-1])
        byte_offset = end
        char_offset = span_start + len(text[start:end].decode(errors="replace"))
        spans.append((span_start, char_offset))
    return {
        "text": "".join(segments) + text[byte_offset:].decode(errors="replace"),
        "spans": spans,
    }


def _remove_matched_spans(texts: pa.Array, hit_words: pa.ListArray) -> pa.StructArray:
    """Remove each span of consecutive matched words, skipping null texts."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    results = [None] * len(texts)
    for row in np.flatnonzero(texts.is_valid()):
        hits = words.bounds[row] + hit_words[row].values.to_numpy()
        text_start = words.text_starts[row]
        first_words = np.setdiff1d(hits, hits + 1)
        last_words = np.setdiff1d(hits, hits - 1)
        encoded = texts[row].as_buffer().to_pybytes()
        results[row] = _remove_byte_ranges(
            encoded,
            words.starts[first_words] - text_start,
            words.ends[last_words] - text_start,
        )
    return pa.array(
        results, pa.struct([("text", pa.string()), ("spans", pa.list_(_SPAN_TYPE))])
    )


def remove_contaminated_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove the word spans matched by ``find_contamination`` from each ``text``.

    Adds ``removed_spans`` as end-exclusive code point offsets into the original text. Unmatched
    texts, including nulls, are unchanged.
    """
    rows = find_contamination(
        packed(documents, text=col("text")), benchmark, window, shard_bytes
    )
    remove_spans = make_text_udf(
        _remove_matched_spans,
        "text string, spans array<struct<start: long, end: long>>",
    )
    rows = rows.withColumn(
        "cut", remove_spans(when(size("hit_words") > 0, col("text")), "hit_words")
    )
    return unpack_columns(
        rows,
        text=coalesce("cut.text", "text"),
        removed_spans=coalesce("cut.spans", array()),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop documents matched by ``find_contamination`` and return the rest unchanged."""
    rows = find_contamination(
        packed(documents, text=col("text")), benchmark, window, shard_bytes
    )
    return unpack_columns(rows.where(size("hit_words") == 0))
