"""Link near-duplicate documents by word n-gram Jaccard similarity and find connected components.

Distinct texts form the rows of a sparse matrix with one column per n-gram, so multiplying the
matrix by its transpose gives every pairwise overlap. A link requires a minimum overlap determined
by the two set sizes. Four consequences of that bound prune most pairs without losing any links:

1. A row with too many columns unique to it cannot link to any other row.
2. With columns ordered by ascending frequency, linked rows share a prefix column (prefix filter).
3. In the smaller of the two rows, that column lies in an even shorter prefix.
4. Linked rows have similar sizes, so a long text need not be compared with the short ones it
   quotes (length filter).

Rows of similar size that share a prefix column form a block, and ``block_product`` multiplies the
blocks. N-grams are identified by 64-bit hashes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    floor,
    log2,
    monotonically_increasing_id,
    row_number,
    sequence,
    struct,
    zeroifnull,
)

from flowlantern.llm.batches import build_list_array, split_words, make_text_udf
from flowlantern.llm.block_product import compute_block_links
from flowlantern.llm.columns import (
    content_digest,
    packed,
    unpack_columns,
    text_or_empty,
    join_texts_by_digest,
)
from flowlantern.operators.components import find_component_roots
from flowlantern.operators.relational import join_lookup_table
from flowlantern.runtime import Workspace, materialize_columnar

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80


def _matrix_row(text: Column, width: int, sample_percent: int = 100) -> Column:
    """Return a text's shingle count (``size``) and its hashes in the sampled range (``columns``)."""

    def compute_shingles(texts: pa.Array) -> pa.StructArray:
        row, hashes = split_words(texts).shingles(width)
        in_sample = hashes <= min(sample_percent, 100) * (2**64 - 1) // 100
        columns = build_list_array(
            hashes[in_sample].view(np.int64), row[in_sample], len(texts)
        )
        sizes = np.bincount(row, minlength=len(texts))
        return pa.record_batch({"size": sizes, "columns": columns}).to_struct_array()

    return make_text_udf(compute_shingles, "size long, columns array<long>")(text)


def _deduplicate_texts(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Return a ``row`` id per distinct text, with its ``copies``, ``first_id`` and sampled columns.

    At most ``100 - percent`` per cent of a linked row's columns can be unique to it. Sampling twice
    that fraction of the columns is enough to rule out nearly every text with no near-duplicate.
    """
    text = text_or_empty()
    sample = _matrix_row(text, width, 2 * (100 - percent))
    return (
        documents.select(
            "doc_id", content_digest(text).alias("digest"), sample.alias("part")
        )
        .groupBy("digest")
        .agg(
            count("*").alias("copies"),
            F.min("doc_id").alias("first_id"),
            first("part.size").alias("size"),
            first("part.columns").alias("columns"),
        )
        .withColumn("row", monotonically_increasing_id())
    )


def _filter_candidate_texts(texts: DataFrame, percent: int) -> DataFrame:
    """Drop texts with no shingles, or with too many unique columns to reach the threshold."""
    unique_counts = (
        texts.select("row", explode("columns").alias("column"))
        .groupBy("column")
        .agg(count("*").alias("rows"), F.min("row").alias("row"))
        .filter(col("rows") == 1)
        .groupBy("row")
        .agg(count("*").alias("private"))
    )
    size = col("size")
    can_match = 100 * (size - zeroifnull("private")) >= percent * size
    with_counts = texts.join(unique_counts, "row", "left")
    return with_counts.filter((size > 0) & can_match).select("digest", "row", "copies")


def _assign_blocks(matrix: DataFrame, percent: int, workspace: Workspace) -> DataFrame:
    """Assign rows to blocks, returning ``row``, ``size``, ``block`` and a ``leads`` flag.

    Two linked rows share a block in which at least one of them leads. A column's ``reach`` in a
    row counts the row's columns that are at least as frequent, which bounds the overlap of a pair
    whose rarest shared column it is. Each column is partitioned into power-of-two bands by row
    size. A row leads only in its own band, but also joins the bands of its smaller candidates.
    (column, band) groups with the same minimum row id are merged into one block.
    """
    entries = matrix.select("row", "size", explode("columns").alias("column"))
    shared_columns = workspace.keep(
        entries.groupBy("column").count().filter(col("count") > 1)
    )
    frequency_window = Window.partitionBy("row").orderBy(desc("count"), "column")
    size, max_overlap = col("size"), col("reach")
    own_band, lowest_band = (floor(log2(n)) for n in (size, ceil(percent * size / 100)))
    is_leading = (col("band") == own_band) & (
        (100 + percent) * max_overlap >= 2 * percent * size
    )
    prefixes = workspace.keep(
        entries.join(shared_columns, "column")
        .withColumn("reach", row_number().over(frequency_window).cast("long"))
        .filter(100 * max_overlap >= percent * size)
        .withColumn("band", explode(sequence(lowest_band, own_band)))
        .select("row", "size", "column", "band", is_leading.alias("leads"))
    )
    workspace.release(shared_columns)
    blocking_keys = ["column", "band"]
    has_candidates = (count("*") > 1) & F.max("leads")
    blocks = prefixes.groupBy(blocking_keys).agg(
        F.min("row").alias("block"), has_candidates.alias("useful")
    )
    members = prefixes.join(workspace.keep(blocks.filter("useful")), blocking_keys)
    return workspace.keep(
        members.groupBy("row", "size", "block").agg(F.max("leads").alias("leads"))
    )


def _cluster_distinct_texts(
    documents: DataFrame, width: int, percent: int, count_links: bool
) -> DataFrame:
    """Cluster the distinct texts that contain words, and materialize one row per ``digest``.

    Each row has ``n_shingles``, ``component_id``, the ``n_links`` of each document with that text,
    and ``is_first``, which is true if one of those documents ranks first in its component. Without
    ``count_links``, ``n_links`` only indicates whether any links exist.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need a word, and the similarity is from 1 to 100 per cent"
        )
    with Workspace(documents.sparkSession) as workspace:
        texts = workspace.keep(_deduplicate_texts(documents, width, percent))
        candidates = join_texts_by_digest(
            workspace.keep(_filter_candidate_texts(texts, percent)), documents
        )
        shingled = candidates.withColumn("whole", _matrix_row(col("text"), width))
        matrix = workspace.keep(shingled.select("row", "copies", "whole.*"))
        blocks = _assign_blocks(matrix, percent, workspace)
        links = workspace.keep(
            compute_block_links(matrix, blocks, percent, count_links, workspace)
        )

        roots = find_component_roots(links, "row", "peer", workspace).withColumnRenamed(
            "node", "row"
        )
        degrees = links.groupBy("row").agg(F.sum("links").alias("links"))
        members = workspace.keep(
            texts.filter(col("size") > 0)
            .drop("columns")
            .join(roots, "row", "left")
            .join(degrees, "row", "left")
            .withColumn("root", coalesce("root", "row"))
        )
        sort_key = struct(col("first_id").isNull(), "first_id", "digest")
        representatives = workspace.keep(
            members.groupBy("root").agg(F.min(sort_key).alias("first"))
        )
        return materialize_columnar(
            members.join(representatives, "root").select(
                "digest",
                col("size").alias("n_shingles"),
                col("first.first_id").alias("component_id"),
                (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
                (col("digest") == col("first.digest")).alias("is_first"),
            )
        )


def _join_text_clusters(documents: DataFrame, clusters: DataFrame) -> DataFrame:
    rows = packed(
        documents, doc_id=col("doc_id"), digest=content_digest(text_or_empty())
    )
    return join_lookup_table(rows, clusters, ["digest"], "left")


def jaccard_join(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Add each document's ``n_shingles``, ``component_id`` and ``n_links``.

    A document's shingles are its distinct n-grams of ``width`` words, with ASCII letters
    lowercased; a shorter text forms one shingle. Two documents link if their Jaccard similarity is
    at least ``percent`` per cent. ``component_id`` is the smallest ``doc_id`` in the connected
    component.

    Null texts and texts without words have no links. Duplicate rows link to each other. Rows with
    null ids link as usual, and a component containing only such rows has a null id.
    """
    return unpack_columns(
        _join_text_clusters(
            documents,
            _cluster_distinct_texts(documents, width, percent, count_links=True),
        ),
        n_shingles=zeroifnull("n_shingles"),
        component_id=coalesce("component_id", "doc_id"),
        n_links=zeroifnull("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Keep exactly one row per ``jaccard_join`` component, and all rows without links.

    The smallest ``doc_id`` is kept, with nulls last and ties broken by text digest. Documents are
    filtered against the clusters in one pass. Rows can tie on both id and text only if the
    selected id is duplicated, in which case a second pass picks one of them.
    """
    clusters = _cluster_distinct_texts(
        documents, width, percent, count_links=False
    ).filter(col("n_links") > 0)
    id_counts = documents.groupBy(col("doc_id").alias("component_id")).count()
    clusters = materialize_columnar(
        join_lookup_table(
            clusters, id_counts.filter(col("count") > 1), ["component_id"], "left"
        )
    )
    is_first = col("is_first") & col("doc_id").eqNullSafe(col("component_id"))
    has_duplicate_id = col("count").isNotNull()
    is_singleton = col("n_links").isNull()
    deduplicated = _join_text_clusters(documents, clusters).filter(
        is_singleton | (is_first & ~has_duplicate_id)
    )
    tied_clusters = clusters.filter(col("is_first") & has_duplicate_id)
    if not tied_clusters.isEmpty():
        tied_rows = _join_text_clusters(documents, tied_clusters).filter(is_first)
        deduplicated = deduplicated.unionByName(tied_rows.dropDuplicates(["digest"]))
    return unpack_columns(deduplicated)
