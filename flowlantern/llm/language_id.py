"""Identify a text's language by estimating its cross entropy against a sample of each language.

The text is greedily parsed, left to right, into the longest phrases that occur in the sample,
using a suffix automaton with one transition per byte. The phrase count times the bits needed to
encode a sample position estimates the cross entropy (Ziv and Merhav, "A Measure of Relative
Entropy between Individual Sequences", 1993). The language with the lowest estimate is predicted.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_distinct,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    substring,
    when,
    xxhash64,
)

from flowlantern.llm.batches import (
    counts_to_offsets,
    concat_utf8,
    expand_group_indices,
    make_text_udf,
)
from flowlantern.llm.columns import packed, unpack_columns, text_or_empty
from flowlantern.operators.relational import create_constant_table
from flowlantern.sources.tables import read_table, write_table

UNDETERMINED = "und"
MOST_LANGUAGES = 256
# Texts are split into lanes of this many bytes for vectorized parsing. Phrases can span lanes.
LANE_BYTES = 256
# Number of preceding bytes used to predict a lane's start state.
WARMUP_BYTES = 64
# Saving this many bits (about one phrase) doubles a language's relative likelihood.
BITS_PER_DOUBLING = 16

_LETTER = r"\p{L}"
_AUTOMATON_SCHEMA = (
    "lang string, length long, degrees binary, labels binary, targets binary"
)


def normalize_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased, space-terminated words as UTF-8, and each text's byte length."""
    words = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}\p{M} ]+", " ")
    buffer, offsets = concat_utf8(words)
    data = np.frombuffer(buffer, np.uint8)
    is_space = data == ord(" ")
    extra_spaces = np.flatnonzero(is_space & np.roll(is_space, 1))
    return np.delete(data, extra_spaces), np.diff(
        offsets - np.searchsorted(extra_spaces, offsets)
    )


def build_suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Build the sample's suffix automaton and return each state's transitions.

    The paths from state 0 are exactly the substrings of the sample.
    """
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0

    def add_state(
        state_transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        transitions.append(state_transitions)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for byte in sample:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        next_state = suffix_links[last] = transitions[state][byte]
        if lengths[next_state] > lengths[state] + 1:
            clone = add_state(
                dict(transitions[next_state]),
                suffix_links[next_state],
                lengths[state] + 1,
            )
            suffix_links[next_state] = suffix_links[last] = clone
            while state >= 0 and transitions[state][byte] == next_state:
                transitions[state][byte] = clone
                state = suffix_links[state]
    return transitions


def build_automaton(passages: pa.Table) -> pa.Table:
    """Build one language's automaton and serialize its out-degrees and transitions as one row."""
    sample = normalize_to_bytes(passages.sort_by("draw")["text"].combine_chunks())[
        0
    ].tobytes()
    transitions = build_suffix_automaton(sample)
    row = {
        "lang": passages["lang"][0].as_py(),
        "length": len(sample),
        "degrees": bytes(map(len, transitions)),
        "labels": b"".join(map(bytes, transitions)),
        "targets": np.fromiter(
            (target for edges in transitions for target in edges.values()), np.int32
        ).tobytes(),
    }
    return pa.Table.from_pylist([row])


def _build_transition_table(automaton: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return the automaton's dense transition table and its byte-to-column mapping.

    A missing transition starts a new phrase. Column 0 is for bytes absent from the sample. The
    first rows, one per column, are the states reached by starting a phrase with that byte. The
    remaining rows are the automaton's own states.
    """
    degrees, labels = (
        np.frombuffer(automaton[name], np.uint8) for name in ("degrees", "labels")
    )
    targets = np.frombuffer(automaton["targets"], np.int32)
    width = 1 + int(degrees[0])
    byte_to_column = np.zeros(256, np.uint8)
    byte_to_column[labels[: width - 1]] = np.arange(1, width)
    table = np.tile(np.arange(width, dtype=np.int32), (width + len(degrees), 1))
    table[
        width + np.repeat(np.arange(len(degrees)), degrees), byte_to_column[labels]
    ] = (width + targets)
    table[1:width] = table[table[width, 1:]]
    return table, byte_to_column


def _parse_lane(table: np.ndarray, columns: np.ndarray, state: int) -> tuple[int, int]:
    """Parse one lane's ``columns`` and return the end state and the number of phrases started."""
    transitions = memoryview(table.ravel())
    width = table.shape[1]
    phrase_count = 0
    for column in columns.tolist():
        state = transitions[state * width + column]
        phrase_count += state < width
    return state, phrase_count


def _count_lane_phrases(
    automaton: dict,
    lane_bytes: np.ndarray,
    valid_mask: np.ndarray,
    continues: np.ndarray,
) -> np.ndarray:
    """Count the phrases that start in each lane.

    Lanes flagged in ``continues`` resume from the previous lane's end state. Parses from different
    offsets converge quickly, so most predicted start states are correct. Mispredicted lanes are
    reparsed in order, so each is reparsed at most once.
    """
    table, byte_to_column = _build_transition_table(automaton)
    width, (states, phrase_counts) = table.shape[1], np.zeros(
        (2, len(continues)), np.int32
    )
    for step_bytes in lane_bytes[-WARMUP_BYTES:]:
        states = table.take(states * width + byte_to_column.take(step_bytes))
    states = start_states = np.where(continues, np.roll(states, 1), 0)
    for step_bytes, is_valid in zip(lane_bytes, valid_mask, strict=True):
        states = table.take(states * width + byte_to_column.take(step_bytes))
        phrase_counts += (states < width) & is_valid

    for mispredicted_lane in np.flatnonzero(
        continues & (start_states != np.roll(states, 1))
    ):
        for lane in range(mispredicted_lane, len(continues)):
            if not continues[lane] or start_states[lane] == states[lane - 1]:
                break
            start_states[lane], columns = (
                states[lane - 1],
                byte_to_column[lane_bytes[valid_mask[:, lane], lane]],
            )
            states[lane], phrase_counts[lane] = _parse_lane(
                table, columns, int(start_states[lane])
            )
    return phrase_counts


def count_phrases(texts: pa.Array, automata: list[dict]) -> np.ndarray:
    """Return longest-match phrase counts, with one row per automaton and one column per text."""
    data, lengths = normalize_to_bytes(texts)
    text_idx, lane_idx = expand_group_indices(-(-lengths // LANE_BYTES))
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, LANE_BYTES)), LANE_BYTES
    )
    lane_bytes = windows[
        counts_to_offsets(lengths)[text_idx] + LANE_BYTES * lane_idx
    ].T.copy()
    valid_mask = (
        np.arange(LANE_BYTES)[:, None] < lengths[text_idx] - LANE_BYTES * lane_idx
    )

    counts = np.zeros((len(automata), len(texts)))
    for row, automaton in enumerate(automata):
        phrases_per_lane = _count_lane_phrases(
            automaton, lane_bytes, valid_mask, lane_idx > 0
        )
        counts[row] = np.bincount(text_idx, phrases_per_lane, len(texts))
    return counts


def _identify_languages(texts: pa.Array, automata: list[dict]) -> pa.StructArray:
    # Each phrase is encoded as a sample position or one of the 256 literal bytes.
    phrase_bits = np.array(
        [math.log2(automaton["length"] + 256) for automaton in automata]
    )
    bits = count_phrases(texts, automata) * phrase_bits[:, None]
    odds = np.exp2((bits.min(axis=0) - bits) / BITS_PER_DOUBLING)
    languages = pa.array([automaton["lang"] for automaton in automata])
    columns = {
        "lang": languages.take(bits.argmin(axis=0)),
        "score": 1 / odds.sum(axis=0),
    }
    return pa.record_batch(columns).to_struct_array()


def _sample_passages(
    labelled: DataFrame, sample_texts: int, sample_bytes: int
) -> DataFrame:
    """Sample equal-length passages from each language's distinct texts with the lowest ``draw``."""
    text = make_valid_utf8("text")
    texts = labelled.filter(col("lang").isNotNull() & text.rlike(_LETTER)).select(
        col("lang").cast("string"),
        text.alias("text"),
        (shiftrightunsigned(xxhash64("text"), 11) / float(1 << 53)).alias("draw"),
    )
    text_counts = (
        texts.groupBy("lang").agg(count_distinct("draw")).take(MOST_LANGUAGES + 1)
    )
    if len(text_counts) > MOST_LANGUAGES:
        raise ValueError(f"the labels name more than {MOST_LANGUAGES} languages")
    text_counts = create_constant_table(
        labelled.sparkSession, text_counts, "lang string, texts long"
    )

    n_chars = F.length("text")
    fraction = sample_bytes / least("texts", lit(sample_texts)) / octet_length("text")
    length = least(n_chars, ceil(fraction * n_chars))
    start = 1 + pmod(xxhash64("draw"), n_chars - length + 1)
    # Downsample to a few times the sample size first, so window partitions stay small.
    return (
        texts.join(broadcast(text_counts), "lang")
        .filter(col("draw") * col("texts") < 2 * sample_texts + 64)
        .select("lang", "draw", substring("text", start, length).alias("text"))
        .distinct()
        .withColumn(
            "rank", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("rank") <= sample_texts)
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with one suffix automaton per language, sorted by language name."""

    automata: list[dict]

    @classmethod
    def fit(
        cls, labelled: DataFrame, sample_texts: int = 256, sample_bytes: int = 1 << 16
    ) -> Self:
        """Fit on the rows that have a non-null ``lang`` and at least one letter in ``text``.

        For each language, up to ``sample_texts`` distinct texts are sampled by hash and each
        contributes one passage, totalling about ``sample_bytes``. The automaton is about 15 times
        that size. To bound the model size, exceeding ``MOST_LANGUAGES`` raises ``ValueError``.
        """
        passages = _sample_passages(labelled, sample_texts, sample_bytes)
        return cls._of(
            passages.groupBy("lang").applyInArrow(build_automaton, _AUTOMATON_SCHEMA)
        )

    @classmethod
    def _of(cls, automata: DataFrame) -> Self:
        return cls(automata.toArrow().sort_by("lang").to_pylist())

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to ``folder`` with one row per language, replacing any existing model."""
        rows = [tuple(automaton.values()) for automaton in self.automata]
        write_table(create_constant_table(spark, rows, _AUTOMATON_SCHEMA), folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the latest model saved in ``folder``."""
        return cls._of(read_table(spark, folder))

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its normalized likelihood, ``score``, based only on ``text``.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model
        is empty. Ties go to the first language by name. No rows are dropped and no text is
        truncated.
        """
        prediction = fallback = struct(
            lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score")
        )
        if self.automata:
            automata = documents.sparkSession.sparkContext.broadcast(self.automata)
            identify_udf = make_text_udf(
                lambda texts: _identify_languages(texts, automata.value),
                "lang string, score double",
            )
            text = make_valid_utf8(text_or_empty())
            prediction = when(text.rlike(_LETTER), identify_udf(text)).otherwise(
                fallback
            )
        rows = packed(documents, found=prediction)
        return unpack_columns(
            rows, lang_pred=col("found.lang"), score=col("found.score")
        )
