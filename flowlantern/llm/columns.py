"""Column expressions and DataFrame helpers shared by the text operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    struct,
    transform,
    translate,
    unhex,
    when,
)

from flowlantern.operators.relational import fits_broadcast

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col(name), lit(""))


def tokenize(text: Column) -> Column:
    """Split text into tokens on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def content_digest(text: Column) -> Column:
    """Return the SHA-256 digest of a text, for use as a join key."""
    return unhex(sha2(text, 256))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``crc32(doc_id) % num_folds`` equals ``fold``; a null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once per row.

    Otherwise, an expression referenced inside a lambda is re-evaluated for each array element.
    """
    return transform(array(value), lambda x: body(x))[0]


def index_range(start: Column, stop: Column) -> Column:
    """Return the integers in ``[start, stop)``, or an empty array unless ``start < stop``."""
    return when(start < stop, sequence(start, stop - 1)).otherwise(array())


def packed(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest each row in an ``input`` struct and add temporary columns without name collisions."""
    aliased = [column.alias(name) for name, column in temp_columns.items()]
    return rows.select(struct("*").alias("input"), *aliased)


def unpack_columns(rows: DataFrame, *kept: str, **computed: Column) -> DataFrame:
    """Restore the columns nested by ``packed`` and add results, replacing same-named columns."""
    results = {name: col(name) for name in kept} | computed
    columns = [
        (
            results.pop(name.lower()).alias(name.lower())
            if name.lower() in results
            else col("input").getField(name).alias(name)
        )
        for name in rows.schema["input"].dataType.names
    ]
    return rows.select(
        *columns, *[column.alias(name) for name, column in results.items()]
    )


def join_texts_by_digest(digest_table: DataFrame, documents: DataFrame) -> DataFrame:
    """Join ``text`` onto a materialized table of distinct ``digest`` values.

    Texts are deduplicated before the shuffle. If the digests are small enough to broadcast,
    unmatched texts are not shuffled at all.
    """
    texts = documents.select(text_or_empty().alias("text"))
    texts = texts.withColumn("digest", content_digest(col("text")))
    if fits_broadcast(digests := digest_table.select("digest")):
        texts = texts.join(broadcast(digests), "digest", "left_semi")
    return texts.dropDuplicates(["digest"]).join(digest_table, "digest")
