"""Multiply blocks of a sparse binary matrix by their transposes to find links between similar rows.

Each block is split into strips of bounded size, and each task multiplies one pair of strips (a
tile). A task emits each row's link count and one peer that preserves connectivity, never the full
pair list. Large blocks skip two kinds of tile: those between trailing rows, which cannot link in
that block, and those within a *clique*, whose rows are all close to one consensus row and so are
guaranteed to link. This keeps the cost linear for large groups of near-duplicates. If link counts
are not needed, the same holds for the wider group of all rows that link to one hub.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    mode,
    pmod,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from flowlantern.llm.batches import (
    counts_to_offsets,
    expand_group_indices,
    slice_by_weight,
)
from flowlantern.llm.columns import index_range
from flowlantern.operators.relational import join_lookup_table
from flowlantern.runtime import Workspace

STRIP_ROWS = 1024
STRIP_ENTRIES = 1 << 19
# Number of dense panel cells, or sparse products, that a task holds in memory at once.
BATCH_CELLS = 1 << 20
# Dense multiplication is cheaper for columns that affect more than this fraction of a tile's cells.
DENSITY_THRESHOLD = 1 / 256


def count_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the intersection size for every pair of left and right lists."""
    counts = np.zeros((len(left), len(right)), np.int64)
    left_row, right_row = (
        pc.list_parent_indices(side).to_numpy() for side in (left, right)
    )
    if not len(left_row) or not len(right_row):
        return counts
    columns, inverse = np.unique(
        np.append(left.flatten(), right.flatten()), return_inverse=True
    )
    left_column, right_column = np.split(inverse, [len(left_row)])
    right_counts = np.bincount(right_column, minlength=len(columns))
    is_dense = (
        np.bincount(left_column, minlength=len(columns)) * right_counts
        > DENSITY_THRESHOLD * counts.size
    )

    def build_panel(
        num_rows: int, row: np.ndarray, column: np.ndarray, chunk: slice
    ) -> np.ndarray:
        panel = np.zeros((num_rows, chunk.stop - chunk.start), np.float32)
        in_chunk = (column >= chunk.start) & (column < chunk.stop)
        panel[row[in_chunk], column[in_chunk] - chunk.start] = 1
        return panel

    dense_idx = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    sides = (len(left), left_row, dense_idx[left_column]), (
        len(right),
        right_row,
        dense_idx[right_column],
    )
    for chunk in slice_by_weight(
        np.full(is_dense.sum(), max(counts.shape)), BATCH_CELLS
    ):
        counts += (
            build_panel(*sides[0], chunk) @ build_panel(*sides[1], chunk).T
        ).astype(np.int64)

    match_counts = np.where(is_dense, 0, right_counts)[left_column]
    if match_counts.any():
        rows_by_column = right_row[np.argsort(right_column)]
        match_starts = counts_to_offsets(right_counts)[left_column]
        for chunk in slice_by_weight(match_counts, BATCH_CELLS):
            entry, offset = expand_group_indices(match_counts[chunk])
            matched_row = rows_by_column[match_starts[chunk][entry] + offset]
            flat_idx = left_row[chunk][entry] * len(right) + matched_row
            counts += np.bincount(flat_idx, minlength=counts.size).reshape(counts.shape)
    return counts


def _similar_pair_mask(
    left: pa.RecordBatch, right: pa.RecordBatch, percent: int
) -> np.ndarray:
    """Return a mask of linked row pairs not already counted in a clique or an earlier block."""

    def broadcast_pair(name: str) -> tuple[np.ndarray, np.ndarray]:
        return np.asarray(left[name])[:, None], np.asarray(right[name])

    overlaps = count_overlaps(left["columns"], right["columns"])
    return (
        ((100 + percent) * overlaps >= percent * np.add(*broadcast_pair("size")))
        & np.logical_or(*broadcast_pair("leads"))
        & np.not_equal(*broadcast_pair("clique"))
        & (count_overlaps(left["led_before"], right["met_before"]) == 0)
        & (count_overlaps(left["met_before"], right["led_before"]) == 0)
    )


def _local_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Map each node of a small graph to the smallest node in its connected component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def _multiply_tile(tile: pa.Table, percent: int) -> pa.Table:
    batch = tile.combine_chunks().to_batches()[0]
    left, right = (
        np.flatnonzero(pc.equal(batch["strip"], batch[side]))
        for side in ("low", "high")
    )
    is_linked = _similar_pair_mask(batch.take(left), batch.take(right), percent)
    left_idx, right_idx = np.nonzero(
        np.triu(is_linked) if batch["low"] == batch["high"] else is_linked
    )
    src, dst = left[left_idx], right[right_idx]

    ids = batch["row"].to_numpy()
    copies = batch["copies"].to_numpy()
    links = np.zeros(len(batch), np.int64)
    np.add.at(links, src, copies[dst])
    np.add.at(links, dst, copies[src])
    peers = ids[_local_component_roots(src, dst, len(batch))]
    return pa.table(
        {"row": ids[links > 0], "peer": peers[links > 0], "links": links[links > 0]}
    )


def _collect_strips(condition: Column | None = None) -> Column:
    """Aggregate the number of strips a block's rows need, optionally filtered by ``condition``."""
    weight = least(
        greatest("size", lit(STRIP_ENTRIES // STRIP_ROWS)), lit(STRIP_ENTRIES)
    )
    total = F.sum(weight if condition is None else when(condition, weight).otherwise(0))
    return ceil(total / STRIP_ENTRIES)


def _find_cliques(
    matrix: DataFrame,
    members: DataFrame,
    percent: int,
    count_links: bool,
    workspace: Workspace,
) -> DataFrame:
    """Find cliques in large blocks; return each member's ``clique`` (minimum row id) and link count.

    Each row is assigned to its largest block (``home``), whose consensus row holds the columns
    present in a majority of the assigned rows. Jaccard distance is a metric, so all rows within
    half the distance threshold of the consensus link to each other. Without ``count_links`` only
    connectivity matters, so every row that links to the row nearest the consensus is included.
    """
    large_blocks = (
        members.groupBy("block")
        .agg(_collect_strips().alias("strips"))
        .filter(col("strips") > 1)
    )
    assignments = (
        join_lookup_table(members, workspace.keep(large_blocks), ["block"])
        .groupBy("row")
        .agg(max_by("block", struct("strips", "block")).alias("home"))
    )
    rows = workspace.keep(matrix.join(assignments, "row"))
    consensus = workspace.keep(
        rows.select("home", explode("columns").alias("column"))
        .groupBy("home", "column")
        .agg(count("*").alias("votes"))
        .join(rows.groupBy("home").agg(count("*").alias("voters")), "home")
        .filter(2 * col("votes") > col("voters"))
        .groupBy("home")
        .agg(collect_list("column").alias("centre"))
    )
    overlap = size(array_intersect("columns", "centre")).cast("long")
    size_sum = col("size") + size("centre")
    with_centre = join_lookup_table(rows, consensus, ["home"])
    if count_links:
        clique_rows = with_centre.filter(
            (300 + percent) * overlap >= (100 + percent) * size_sum
        )
    else:
        hub = max_by("columns", struct(overlap / size_sum, "row")).alias("centre")
        with_centre = join_lookup_table(
            rows, workspace.keep(with_centre.groupBy("home").agg(hub)), ["home"]
        )
        clique_rows = with_centre.filter(
            (100 + percent) * overlap >= percent * size_sum
        )
    clique_rows = workspace.keep(clique_rows.select("row", "home", "copies"))
    totals = clique_rows.groupBy("home").agg(
        F.min("row").alias("clique"), F.sum("copies").alias("all")
    )
    links = (col("all") - col("copies")).alias("links")
    return workspace.keep(
        join_lookup_table(clique_rows, totals, ["home"]).select("row", "clique", links)
    )


def _build_tiles(
    members: DataFrame, cliques: DataFrame, workspace: Workspace
) -> DataFrame:
    """Assign rows to tiles, each keyed by a ``block`` and its ``low`` and ``high`` strips.

    ``met_before`` lists a row's earlier blocks, and ``led_before`` those in which it leads. Strips
    are numbered consecutively across three segments: leading rows, the block's main clique, and
    trailing rows.
    """
    preceding = (
        Window.partitionBy("row")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    memberships = workspace.keep(
        members.join(cliques.select("row", "clique"), "row", "left").withColumns(
            {
                "met_before": collect_list("block").over(preceding),
                "led_before": collect_list(when(col("leads"), col("block"))).over(
                    preceding
                ),
            }
        )
    )
    main_cliques = memberships.groupBy("block").agg(
        mode("clique", True).alias("main"), _collect_strips().alias("n")
    )
    main_cliques = workspace.keep(main_cliques.filter(col("n") > 1).drop("n"))
    in_main = coalesce(col("clique") == col("main"), lit(False))
    is_leading = col("leads")
    segments = {
        "leading": ~in_main & is_leading,
        "certain": in_main,
        "trailing": ~in_main & ~is_leading,
    }
    layouts = workspace.keep(
        join_lookup_table(memberships, main_cliques, ["block"])
        .groupBy("block", "main")
        .agg(
            *[
                _collect_strips(condition).alias(segment)
                for segment, condition in segments.items()
            ]
        )
    )

    zero = lit(0).cast("long")
    n_leading, n_clique, n_trailing = (col(segment) for segment in segments)
    start = (
        when(in_main, n_leading).when(is_leading, zero).otherwise(n_leading + n_clique)
    )
    n_strips = when(in_main, n_clique).when(is_leading, n_leading).otherwise(n_trailing)
    skip_end = when(segments["leading"], zero).otherwise(start + n_strips)
    partner_strips = concat(
        index_range(zero, start),
        index_range(skip_end, n_leading + n_clique + n_trailing),
    )
    is_single_tile = n_leading.isNull()
    return (
        join_lookup_table(memberships, layouts, ["block"], "left")
        .withColumn("strip", zeroifnull(start + pmod(xxhash64("row"), n_strips)))
        .withColumn(
            "partner",
            explode(when(is_single_tile, array(zero)).otherwise(partner_strips)),
        )
        .select(
            *["row", "block", "strip", "leads", "met_before", "led_before"],
            coalesce("clique", "row").alias("clique"),
            least("strip", "partner").alias("low"),
            greatest("strip", "partner").alias("high"),
        )
    )


def compute_block_links(
    matrix: DataFrame,
    members: DataFrame,
    percent: int,
    count_links: bool,
    workspace: Workspace,
) -> DataFrame:
    """Return ``row``, ``peer`` and ``links`` for a similarity threshold of ``percent`` per cent.

    ``matrix`` holds each ``row`` with its ``size``, ``columns`` and ``copies``; ``members`` maps
    rows to blocks. The row-to-peer edges have the same connected components as the full link
    graph. A row's ``links`` sum to the total copies of all rows it links to; without
    ``count_links``, the sum is an upper bound.
    """
    cliques = _find_cliques(matrix, members, percent, count_links, workspace)
    tile_links = (
        _build_tiles(members, cliques, workspace)
        .join(matrix, "row")
        .groupBy("block", "low", "high")
        .applyInArrow(
            lambda tile: _multiply_tile(tile, percent),
            "row long, peer long, links long",
        )
    )
    return tile_links.unionByName(cliques.withColumnRenamed("clique", "peer"))
