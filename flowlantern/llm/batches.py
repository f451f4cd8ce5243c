"""Executor-side tokenization of Arrow text batches into flat NumPy arrays of words and n-grams."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Bytes of text a task processes at a time. The derived arrays use about 20x as much memory.
SLICE_BYTES = 2 << 20
# Bytes per Arrow batch sent to a Python worker. The JVM and the worker each buffer this much.
BATCH_BYTES = 2 * SLICE_BYTES
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _FIRST_MIX
    values ^= values >> 27
    values *= _SECOND_MIX
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each element's group index and position within its group."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - counts_to_offsets(counts)[group_idx]


def build_list_array(
    values: np.ndarray | pa.Array, group: np.ndarray, num_groups: int
) -> pa.ListArray:
    """Build one list per group from ``values``, which must be sorted by ``group``."""
    offsets = counts_to_offsets(np.bincount(group, minlength=num_groups))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into slices weighing at most ``limit``, excluding their last element."""
    split_points = 1 + np.flatnonzero(np.diff(counts_to_offsets(weights)[:-1] // limit))
    return [
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(weights)])
    ]


def _slice_by_bytes(texts: pa.Array, limit: int) -> list[slice]:
    return slice_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Iterate over slices of about ``limit`` bytes each, without splitting any text."""
    return (texts[row_slice] for row_slice in _slice_by_bytes(texts, limit))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size for long texts, unless it is already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, BATCH_BYTES)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices of a text column and any others."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        row_slices = _slice_by_bytes(columns[0], SLICE_BYTES)
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in row_slices
            ]
        )

    configure_arrow_batch_size(SparkSession.active())
    # The UDF is deterministic, but marking it otherwise stops a later filter from re-evaluating it.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()


@dataclass
class TokenizedTexts:
    """A batch of tokenized texts. Text ``i`` spans word indices ``bounds[i]:bounds[i + 1]``.

    ``data`` holds the concatenated texts at offsets ``text_starts``, with ASCII letters lowercased
    and separators replaced by spaces. Word ``j`` is ``data[starts[j]:ends[j]]``.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def spelled(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        buffers = (
            counts_to_offsets(self.ends - self.starts),
            self.data[self.data != ord(" ")],
        )
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), [None, *map(pa.py_buffer, buffers)]
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word: the sum of the hashes of its eight-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            remaining_bytes = remaining_bytes.astype(np.uint64)
            return mix(
                (uint64_view[offsets] << 8 * (8 - np.minimum(remaining_bytes, 8)))
                + mix(remaining_bytes)
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_word_idx = np.flatnonzero(lengths > 8)
        num_extra_chunks = (lengths.take(long_word_idx) - 1) // 8
        word_idx, chunk_idx = expand_group_indices(num_extra_chunks)
        word_idx = long_word_idx.take(word_idx)
        chunk_offsets = 8 * chunk_idx + 8
        chunk_hashes = hash_chunks(
            self.starts.take(word_idx) + chunk_offsets,
            lengths.take(word_idx) - chunk_offsets,
        )
        hashes[long_word_idx] += np.diff(
            chunk_hashes.cumsum().take(num_extra_chunks.cumsum() - 1),
            prepend=np.uint64(0),
        )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and width of each sliding window.

        A text with at least one word but fewer than ``width`` produces a single window.
        """
        widths = np.minimum(self.counts, width)
        text_idx, positions = expand_group_indices(
            self.counts - np.maximum(widths, 1) + 1
        )
        return text_idx, self.bounds[text_idx] + positions, widths[text_idx]

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        """Prefix sums and modular inverse powers for the polynomial rolling hash."""
        powers, inverse_powers = (
            np.cumprod(np.full(len(self.starts), base, np.uint64))
            for base in (_GOLDEN, pow(_GOLDEN, -1, 1 << 64))
        )
        return np.append(np.uint64(0), np.cumsum(self.hashes * powers)), inverse_powers

    def window_hashes(
        self, start_idx: np.ndarray, width: np.ndarray | int
    ) -> np.ndarray:
        """Return a position-independent 64-bit hash of ``width`` words from each ``start_idx``."""
        prefix_sums, inverse_powers = self._polynomial
        return mix(
            (prefix_sums[start_idx + width] - prefix_sums[start_idx])
            * inverse_powers[start_idx]
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each window, deduplicated within each text."""
        text_idx, start_idx, widths = self.windows(width)
        hashes = self.window_hashes(start_idx, widths)
        for start, stop in pairwise(counts_to_offsets(np.bincount(text_idx)).tolist()):
            hashes[start:stop].sort()
        is_first = np.ones(len(text_idx), bool)
        is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_idx[1:] != text_idx[:-1])
        return text_idx[is_first], hashes[is_first]


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the texts concatenated as UTF-8, each followed by a space, and their byte offsets."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = counts_to_offsets(pc.binary_length(encoded).to_numpy() + 1)
    return b" ".join([*encoded.to_pylist(), b""]), offsets


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> TokenizedTexts:
    """Tokenize texts on ``separators``, which must be ASCII and include the space character."""
    translation_table = bytes.maketrans(
        string.ascii_uppercase.encode() + separators,
        string.ascii_lowercase.encode() + b" " * len(separators),
    )
    concatenated, text_starts = concat_utf8(texts)
    data = np.frombuffer(concatenated.translate(translation_table) + b" " * 8, np.uint8)
    starts, ends = (
        np.flatnonzero(np.diff(data != ord(" "), prepend=False)).reshape(-1, 2).T.copy()
    )
    return TokenizedTexts(
        data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
    )
