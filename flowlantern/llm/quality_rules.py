"""Line-first cleaning: remove the lines that are not prose, then the documents that lose too much.

Everything is a built-in column expression over one row, so nothing is shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    exists,
    explode,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from flowlantern.llm.columns import (
    WORD_PATTERN,
    index_range,
    let,
    packed,
    unpack_columns,
    text_or_empty,
    tokenize,
)

SYMBOLS = "#*$%&|<>"
MENU_SEPARATORS = "|»›·•"
EXCLAMATIONS = "!?"
# A full stop or its like at the end of a word, in Latin, CJK, Devanagari and Arabic writing.
SENTENCE_END = r"""[.!?…]["'”’»)\]]*(?:\s|$)|[。！？।؟۔]"""
# Stock phrases of cookie banners, legal footers and site furniture.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "skip to content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)
REPEAT_WINDOW = 3
# A window is sorted as one number: its start in so many low bits, and its hash above them.
START_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """The limits for lines and for whole documents."""

    max_separators_per_word: float = 0.2
    max_symbols_per_word: float = 0.5
    max_exclamations_per_word: float = 1.0
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    # A longer line is a paragraph that happens to mention such a phrase.
    max_boilerplate_chars: int = 200
    max_lost_share: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50


def line_violation(line: Column, rules: QualityRules) -> Column:
    """The first rule that a line breaks, or null; a blank line breaks none.

    ``navigation``: a menu or a breadcrumb trail. ``boilerplate``: a short line with a stock
    phrase. ``punctuation``: too many symbols or exclamation marks, or no end of a sentence.
    """

    def fault(marks: Column) -> Column:
        def too_many(characters: str, per_word: float) -> Column:
            count = regexp_count(marks, lit(f"[{characters}]"))
            words = regexp_count(line, lit(WORD_PATTERN))
            return marks.rlike(f"[{characters}]") & (count > per_word * words)

        phrases = lit([phrase.lower() for phrase in rules.boilerplate_phrases])
        has_phrase = let(F.lower(line), lambda lower: exists(phrases, lower.contains))
        stock = (length(line) <= rules.max_boilerplate_chars) & has_phrase
        misused = (
            ~line.rlike(SENTENCE_END)
            | too_many(SYMBOLS, rules.max_symbols_per_word)
            | too_many(EXCLAMATIONS, rules.max_exclamations_per_word)
        )
        return (
            when(~line.rlike(WORD_PATTERN), None)
            .when(
                too_many(MENU_SEPARATORS, rules.max_separators_per_word), "navigation"
            )
            .when(stock, "boilerplate")
            .when(misused, "punctuation")
        )

    # One pass collects the marks that any rule counts. Most lines have none, and need no other.
    any_marks = lit(f"[{SYMBOLS}{EXCLAMATIONS}{MENU_SEPARATORS}]+")
    return let(array_join(regexp_extract_all(line, any_marks, 0), ""), fault)


def clean_lines(text: Column, rules: QualityRules = QualityRules()) -> Column:
    """The ``clean_text``, its ``removed_lines`` with their faults, and the ``lost_share``."""

    def judge(line: Column, number: Column) -> Column:
        fault = line_violation(line, rules)
        return struct(line.alias("line"), number.alias("line_no"), fault.alias("fault"))

    def summarise(lines: Column) -> Column:
        sound = F.filter(lines, lambda line: line.fault.isNull())
        removed = F.filter(lines, lambda line: line.fault.isNotNull())
        lost, total = (length(array_join(part.line, "")) for part in (removed, lines))
        return struct(
            array_join(sound.line, "\n").alias("clean_text"),
            transform(removed, lambda line: line.dropFields("line")).alias(
                "removed_lines"
            ),
            zeroifnull(try_divide(lost, total)).alias("lost_share"),
        )

    return let(transform(split(text, "\n"), judge), summarise)


def _count_repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    worded = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(worded, lambda lines: size(lines) - size(array_distinct(lines)))


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """The values that share their ``key`` with another; sorting has to put those side by side."""

    def twinned(ordered: Column) -> Column:
        def has_twin(own: Column, place: Column) -> Column:
            before = get(ordered, place - 1)
            after = get(ordered, place + 1)
            return (key(own) == key(before)) | (key(own) == key(after))

        return F.filter(ordered, has_twin)

    return let(sort_array(values), twinned)


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice.

    Only the windows whose hash occurs twice are spelled out, and their spelling decides.
    """
    offsets = range(REPEAT_WINDOW)

    def window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in offsets]

    def hashed(start: Column) -> Column:
        return shiftleft(xxhash64(*window(start)), START_BITS).bitwiseOR(start)

    def spelled(number: Column) -> Column:
        start = number.bitwiseAND((1 << START_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    numbers = transform(index_range(lit(0), size(words) - REPEAT_WINDOW + 1), hashed)
    suspects = _filter_duplicates_by_key(
        numbers, lambda number: shiftright(number, START_BITS)
    )
    starts = _filter_duplicates_by_key(
        transform(suspects, spelled), lambda suspect: suspect.words
    ).start
    covered = transform(
        starts, lambda start: array(*[start + offset for offset in offsets])
    )
    return size(array_distinct(flatten(covered)))


def text_counts(text: Column) -> Column:
    """A text's words, their characters, its symbols, and its repeated lines and words."""

    def count(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(f"[{SYMBOLS}]")),
            "n_dup_lines": _count_repeated_lines(text),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    return let(tokenize(text), count)


def apply_quality_rules(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the ``text_counts`` and the ``cleaned_lines`` of each text, and two verdicts.

    ``base_failed``: the text as given is too short or repeats itself too much. ``kept``: it is
    neither, and cleaning takes at most ``max_lost_share`` of its characters.

    A text exactly at a limit passes. A null or empty text has counts of 0 and fails for its
    length. Rows are judged alone and whole, so ids, repeats and other columns play no part.
    """
    text = text_or_empty()
    both = struct(
        text_counts(text).alias("counts"), clean_lines(text, rules).alias("cleaned")
    )
    # Behind a generator, the measures are not computed once more for each use in a later filter.
    rows = packed(documents, measures=explode(array(both)))
    rows = rows.select("input", "measures.counts.*", "measures.cleaned.*")
    repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    failed = (col("n_words") < rules.min_words) | repetitive
    kept = ~failed & (col("lost_share") <= rules.max_lost_share)
    return unpack_columns(rows, *rows.columns[1:], base_failed=failed, kept=kept)


def clean_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The documents that ``apply_quality_rules`` keeps, with their faulty lines removed."""
    judged = apply_quality_rules(packed(documents, text=col("text")), rules)
    return unpack_columns(judged.filter("kept"), text=col("clean_text"))
