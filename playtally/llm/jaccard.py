"""An exact Jaccard self-join on word n-grams, as a blocked product of the incidence matrix with its transpose.

Matrix rows are sorted so that similar rows are adjacent, then split into blocks. A tile is the product of two
blocks: one task accumulates the overlap of every pair of their rows and emits only a summary of the links.
Three filters, derived from the set sizes alone, prune the tiles to compute at a threshold t:

* Overlap filter: a row of size n needs an overlap of t * n, so a row that shares less with the corpus is dropped.
* Prefix filter: linked rows share a column of their prefixes, the rarest columns without which an overlap of t * n
  is impossible. Boilerplate sorts last, so it generates no candidate block pairs.
* Positional filter: the overlap of two rows is at most either row's remaining weight from their first common column,
  and a link needs t / (1 + t) times the sum of their sizes. So each prefix column has a size bound (`reach`), the
  largest row it can match. This prunes pairs of pages that share a template but are less similar than t.

Shingles and columns are compared by 64-bit hashes; nothing else is approximate.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    isnull,
    least,
    lit,
    log1p,
    max_by,
    monotonically_increasing_id,
    sha2,
    spark_partition_id,
    struct,
    to_json,
    transform,
    unhex,
    when,
    zip_with,
)
from pyspark.sql.types import IntegralType

from playtally.functions.columns import record, uniform_hash
from playtally.llm.corpus import ROW_BITS, deduplicate_by_id, stored
from playtally.llm.incidence import build_incidence_rows
from playtally.operators.graph import connected_components
from playtally.operators.joins import lookup_join, sift
from playtally.session import shuffle_partitions

_BLOCK_ROWS = 128
_BLOCKS_PER_POSTING = 32
_CELLS_PER_TASK = 8
_PANEL_COLUMNS = 4096
_ROW_FIELDS = ("id", "label", "copies", "n_shingles", "columns", "weights")


@dataclass(frozen=True)
class _IncidenceMatrix:
    """The reduced incidence matrix. Documents with equal rows and sizes share one representative row."""

    sizes: DataFrame  # doc_id, n_shingles
    members: DataFrame  # doc_id and the id of its representative row
    rows: DataFrame
    percent: int


def cluster_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 75, *, count_links: bool = False
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the smallest id in its connected component) per document.

    Two documents are linked if the Jaccard similarity of their sets of `words`-word shingles is at least `percent`.
    Null and blank texts have no links, and a text with fewer words is a single shingle. Texts are never truncated.
    Non-integer ids are rejected. Rows with a null id are dropped, rows with the same id are deduplicated (keeping
    the greatest text), other columns are ignored, and an empty input returns no rows.

    Args:
        count_links: Also return `n_links`, the number of other documents each document is linked to. This requires
            the tiles within each cluster too, whose number is quadratic in the cluster's distinct rows.
    """
    matrix = _build_reduced_matrix(deduplicate_by_id(docs), words, percent)
    clusters = matrix.sizes.join(_find_components(matrix), "doc_id", "left")
    clusters = clusters.withColumn("component_id", coalesce("component_id", "doc_id"))
    return (
        clusters.join(_count_links(matrix), "doc_id", "left").fillna({"n_links": 0})
        if count_links
        else clusters
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 75
) -> DataFrame:
    """Keep only the row with the smallest id in each `cluster_near_duplicates` cluster, preserving all columns.

    Rows with a null id cannot be linked and are kept.
    """
    unique_docs = deduplicate_by_id(docs)
    components = _find_components(_build_reduced_matrix(unique_docs, words, percent))
    duplicate_ids = stored(components.filter("component_id < doc_id").select("doc_id"))
    candidates, non_candidates = sift(unique_docs, duplicate_ids, "doc_id")
    return (
        docs.filter(isnull("doc_id"))
        .union(non_candidates)
        .unionByName(candidates.join(duplicate_ids, "doc_id", "left_anti"))
    )


def _build_reduced_matrix(
    docs: DataFrame, words: int, percent: int
) -> _IncidenceMatrix:
    if words < 1 or not 0 < percent <= 100:
        raise ValueError("words must be positive and percent must lie in (0, 100]")
    if not isinstance(docs.schema["doc_id"].dataType, IntegralType):
        raise TypeError("doc_id must be an integer; xxhash64 makes one of any other id")
    sizes, rows = build_incidence_rows(docs, words)
    candidates = rows.join(sizes, "doc_id").filter(
        100 * col("shared") >= percent * col("n_shingles")
    )
    content_hash = unhex(sha2(to_json(struct("n_shingles", "columns", "weights")), 256))
    candidates = stored(
        candidates.withColumns(
            {"content": content_hash, "reaches": _prefix_size_bounds(percent)}
        ).drop("rests")
    )
    representatives = stored(
        candidates.groupBy("content").agg(
            F.min("doc_id").alias("id"), count("*").alias("copies")
        )
    )
    distinct_rows = candidates.withColumnRenamed("doc_id", "id").join(
        representatives.drop("content"), "id"
    )
    labelled_rows = distinct_rows.withColumns(
        {"label": col("id"), "anchors": _minhash_anchors()}
    )
    members = lookup_join(
        candidates.select("doc_id", "content"), representatives, "content"
    ).select("doc_id", "id")
    return _IncidenceMatrix(
        sizes, members, _assign_blocks(labelled_rows.drop("content")), percent
    )


def _prefix_size_bounds(percent: int) -> Column:
    """Return the descending size bounds of the prefix: the columns where the remaining weight still allows a link."""
    prefix = f"filter(rests, rest -> 100L * rest >= {percent} * n_shingles)"
    return expr(
        f"transform({prefix}, rest -> {100 + percent}L * rest DIV {percent} - n_shingles)"
    )


def _minhash_anchors() -> Column:
    """Return two weighted MinHash samples of the row's columns, which similar rows are likely to share."""

    def weighted_minhash(seed: int) -> Column:
        def sort_key(column: Column, weight: Column) -> Column:
            return record(
                wait=-log1p(-uniform_hash(column, lit(seed))) / weight, column=column
            )

        return array_min(zip_with("columns", "weights", sort_key))["column"]

    return array(weighted_minhash(0), weighted_minhash(1))


def _assign_blocks(rows: DataFrame) -> DataFrame:
    """Add a `block` column. Rows are numbered globally, so blocks are full regardless of the partition count."""
    sort_keys = (col("anchors")[0], "label", "id")
    sorted_rows = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    indexed = stored(
        sorted_rows.withColumns(
            {"part": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )
    counts = dict(indexed.groupBy("part").count().collect())
    offsets = accumulate(
        (counts.get(partition, 0) for partition in range(max(counts, default=0))),
        initial=0,
    )
    row_number = f"array({', '.join(f'{offset}L' for offset in offsets)})[part] + place % {2**ROW_BITS}"
    return indexed.withColumn("block", expr(f"({row_number}) DIV {_BLOCK_ROWS}")).drop(
        "part", "place"
    )


def _find_components(matrix: _IncidenceMatrix) -> DataFrame:
    """Return `doc_id` and `component_id` for documents with at least one link.

    The first pass multiplies each block with a few leader rows and finds most links in linear time. The second,
    exhaustive pass can then skip tiles between blocks of the same cluster, which are the only tiles that a large
    group of near duplicates produces.
    """
    leader_forest = _build_spanning_forest(_leader_tiles(matrix.rows), matrix.percent)
    rows = _assign_blocks(_relabel_rows(matrix.rows, leader_forest))
    candidate_forest = _build_spanning_forest(
        _candidate_tiles(rows, every_link=False), matrix.percent
    )
    linked = _relabel_rows(rows.select("id", "label"), candidate_forest).join(
        leader_forest.union(candidate_forest), "id", "left_semi"
    )
    return lookup_join(matrix.members, linked, "id").select(
        "doc_id", col("label").alias("component_id")
    )


def _relabel_rows(rows: DataFrame, forest: DataFrame) -> DataFrame:
    components = connected_components(
        forest.selectExpr("label AS source", "root AS target")
    )
    joined = lookup_join(
        rows, components.withColumnRenamed("node", "label"), "label", "left"
    )
    return joined.withColumn("label", coalesce("component", "label")).drop("component")


def _count_links(matrix: _IncidenceMatrix) -> DataFrame:
    tiles = _candidate_tiles(matrix.rows, every_link=True)
    tile_counts = _apply_per_tile(
        tiles,
        partial(_count_tile_neighbors, percent=matrix.percent),
        "id long, partners long",
    )
    totals = tile_counts.groupBy("id").agg(F.sum("partners").alias("n_links"))
    return lookup_join(matrix.members, totals, "id").drop("id")


def _leader_tiles(rows: DataFrame) -> DataFrame:
    """Pair each block with its anchors' leaders: per anchor column, the row with the highest shared fraction."""
    score = struct(col("shared") / col("n_shingles"), -col("id"))
    entries = rows.select(
        "id", score.alias("merit"), explode("columns").alias("anchor")
    )
    leaders = entries.groupBy("anchor").agg(max_by("id", "merit").alias("id"))
    block_anchors = rows.select("block", explode("anchors").alias("anchor"))
    block_leaders = stored(
        lookup_join(block_anchors, leaders, "anchor").select("block", "id").distinct()
    )
    leader_rows = lookup_join(block_leaders, rows.drop("block"), "id")
    return _tile_side(rows, "block", "block", is_left=True).union(
        _tile_side(leader_rows, "block", "block", is_left=False)
    )


def _candidate_tiles(rows: DataFrame, every_link: bool) -> DataFrame:
    """Build tiles for blocks that share a prefix column within its size bounds, keeping only the relevant rows."""
    pairs = _posting_pairs(stored(_build_postings(rows, every_link)))
    forward = record(own=col("here"), partner=col("there"))
    reverse = record(own=col("there"), partner=col("here"))
    # Two postings that both have `leads` set are already paired in both directions.
    directed = pairs.select(
        "column",
        inline(F.slice(array(forward, reverse), 1, expr("IF(there.leads, 1, 2)"))),
    )
    block_pairs = (
        directed.withColumn("block", explode("own.blocks"))
        .withColumn("other", explode("partner.blocks"))
        .groupBy("block", "other")
        .agg(
            collect_set("column").alias("common"), F.min("partner.least").alias("least")
        )
    )
    eligible_prefix = expr(
        "slice(columns, 1, size(filter(reaches, reach -> reach >= least)))"
    )
    tile_rows = rows.join(block_pairs, "block").filter(
        arrays_overlap(eligible_prefix, "common")
    )
    tiles = _tile_side(tile_rows, "block", "other", is_left=True).union(
        _tile_side(tile_rows, "other", "block", is_left=False)
    )
    return tiles if every_link else tiles.filter("left_block <= right_block")


def _build_postings(rows: DataFrame, every_link: bool) -> DataFrame:
    """Build short posting lists of `blocks` per prefix `column`, with the rows' min size (`least`) and max `reach`.

    `leads` is true if the rows' size bound is at least their own size, which must hold for the smaller of two linked
    rows. `settled` is the cluster label if the blocks are known to belong to one cluster and `every_link` is false.
    """
    block_window = Window.partitionBy("block")
    # A single-row block is not settled: it is still unknown whether the documents it represents link to each other.
    is_single_cluster = (
        F.min("label").over(block_window) == F.max("label").over(block_window)
    ) & (count("*").over(block_window) > 1)
    settled = when(is_single_cluster & (not every_link), col("label")).alias("settled")
    prefix = transform(
        "reaches",
        lambda bound, index: record(column=col("columns")[index], reach=bound),
    )
    entries = rows.select(
        "block", "n_shingles", settled, prefix.alias("prefix")
    ).select("*", inline("prefix"))
    stripe = expr(f"block DIV {_BLOCKS_PER_POSTING} AS stripe")
    return entries.groupBy(
        "column", "settled", expr("reach >= n_shingles AS leads"), stripe
    ).agg(
        collect_set("block").alias("blocks"),
        F.min("n_shingles").alias("least"),
        F.max("reach").alias("reach"),
    )


def _posting_pairs(postings: DataFrame) -> DataFrame:
    """Return the posting pairs per `column` that may contain a new link: `here` (with `leads` set) and `there`.

    Each column's self-join is partitioned into a grid sized by its number of postings. One side is replicated across
    a grid row and the other across a grid column, so a hot key is spread over many tasks.
    """
    num_partitions = shuffle_partitions(postings.sparkSession)
    is_open = expr(
        "bool_or(leads) AND (bool_or(settled IS NULL) OR min(settled) < max(settled)) AS is_open"
    )
    grid_size = least(count("*"), lit(isqrt(_CELLS_PER_TASK * num_partitions))).alias(
        "side"
    )
    grids = postings.groupBy("column").agg(is_open, grid_size).filter("is_open")
    with_grid = lookup_join(postings, grids, "column")
    salt = expr("pmod(xxhash64(stripe, settled, leads), side)")
    all_salts = expr("explode(sequence(0, side - 1))")
    posting = struct("blocks", "least", "reach", "leads", "settled")
    join_keys = ["column", "down", "across"]
    left = (
        with_grid.filter("leads")
        .select("column", salt, all_salts, posting)
        .toDF(*join_keys, "here")
    )
    right = with_grid.select("column", all_salts, salt, posting).toDF(
        *join_keys, "there"
    )
    pairs = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys), join_keys
    )
    within_bounds = "here.least <= there.reach AND there.least <= here.reach"
    return pairs.filter(
        f"{within_bounds} AND (here.settled = there.settled) IS NOT TRUE"
    )


def _tile_side(rows: DataFrame, left: str, right: str, is_left: bool) -> DataFrame:
    return rows.selectExpr(
        f"{left} AS left_block",
        f"{right} AS right_block",
        f"{is_left} AS is_left",
        *_ROW_FIELDS,
    )


def _build_spanning_forest(tiles: DataFrame, percent: int) -> DataFrame:
    return stored(
        _apply_per_tile(
            tiles,
            partial(_find_tile_roots, percent=percent),
            "id long, label long, root long",
        )
    )


def _apply_per_tile(
    tiles: DataFrame, summarize: Callable[[pa.Table, pa.Table], pa.Table], schema: str
) -> DataFrame:
    def process_tile(tile: pa.Table) -> pa.Table:
        return summarize(
            tile.filter(tile["is_left"]), tile.filter(pc.invert(tile["is_left"]))
        )

    return tiles.groupBy("left_block", "right_block").applyInArrow(process_tile, schema)


def _compute_links(left: pa.Table, right: pa.Table, percent: int) -> np.ndarray:
    """Return a tile's boolean link matrix. Overlaps are summed over dense panels of the columns both sides share."""
    coo_matrices = [
        [
            np.asarray(values)
            for values in (
                pc.list_parent_indices(columns),
                pc.list_flatten(columns),
                weights,
            )
        ]
        for columns, weights in (
            (side["columns"], pc.list_flatten(side["weights"]))
            for side in (left, right)
        )
    ]
    common_columns = np.intersect1d(coo_matrices[0][1], coo_matrices[1][1])
    overlap = np.zeros((len(left), len(right)))
    for start in range(0, len(common_columns), _PANEL_COLUMNS):
        panel_columns = common_columns[start : start + _PANEL_COLUMNS]
        overlap += (
            _build_dense_panel(len(left), *coo_matrices[0], panel_columns)
            @ np.sign(_build_dense_panel(len(right), *coo_matrices[1], panel_columns)).T
        )
    union = (
        np.add.outer(left["n_shingles"].to_numpy(), right["n_shingles"].to_numpy())
        - overlap
    )
    return 100 * overlap >= percent * union


def _build_dense_panel(
    height: int,
    rows: np.ndarray,
    columns: np.ndarray,
    weights: np.ndarray,
    panel_columns: np.ndarray,
) -> np.ndarray:
    indices = np.searchsorted(panel_columns, columns) % len(panel_columns)
    in_panel = panel_columns[indices] == columns
    panel = np.zeros((height, len(panel_columns)))
    panel[rows[in_panel], indices[in_panel]] = weights[in_panel]
    return panel


def _find_tile_roots(left: pa.Table, right: pa.Table, percent: int) -> pa.Table:
    """Return each linked row with the smallest label in its connected component within the tile."""
    left_indices, right_indices = np.nonzero(_compute_links(left, right, percent))
    right_indices = right_indices + len(left)
    rows = pa.concat_tables((left, right)).select(["id", "label"])
    roots = rows["label"].to_numpy().copy()
    while (roots[left_indices] != roots[right_indices]).any():
        np.minimum.at(roots, left_indices, roots[right_indices])
        np.minimum.at(roots, right_indices, roots[left_indices])
    return rows.append_column("root", pa.array(roots)).take(
        np.union1d(left_indices, right_indices)
    )


def _count_tile_neighbors(left: pa.Table, right: pa.Table, percent: int) -> pa.Table:
    neighbor_counts = right["copies"].to_numpy() - np.equal.outer(
        left["id"].to_numpy(), right["id"].to_numpy()
    )
    return pa.table(
        {
            "id": left["id"],
            "partners": (_compute_links(left, right, percent) * neighbor_counts).sum(
                axis=1
            ),
        }
    )
