"""Double-precision cosine similarity and exact link counts within and across large near-duplicate components.

Two vectors that both lie within half the threshold angle of their component's centroid are linked, by the spherical
triangle inequality. Links inside this *core* are therefore counted without pairwise comparisons, and only
non-core members are compared with the others. A tightly clustered component takes linear time at any size.

By the same inequality, a vector cannot link to any member of a component if its angle to the centroid exceeds the
component's radius plus the threshold angle. Only external vectors within that bound are compared with the members.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.llm.batches import map_batches, map_groups
from haulhouse.llm.frames import checkpoint_to_parquet, tile_columns
from haulhouse.operators.joins import skew_aware_join

BLOCK_ROWS = 1024

# Upper bound on the floating-point rounding differences between matrix products of different shapes.
ROUNDING_TOLERANCE = 1e-12


def l2_normalize(embeddings: pa.Array) -> np.ndarray:
    """Convert same-dimension vectors to a matrix of unit rows. Scaling by the max absolute value avoids overflow."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]


def split_by_dimension(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches by ``embedding`` dimension, yielding (dimension, batch) pairs."""
    for batch in batches:
        dims = batch["embedding"].value_lengths().to_numpy()
        yield from ((int(dim), batch.filter(dims == dim)) for dim in np.unique(dims))


def count_links_within_components(
    members: DataFrame, threshold: float, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return partial ``links`` counts per ``node``: the total ``copies`` of other members with cosine >= ``threshold``.

    ``members`` has one row per ``node``, with its ``component``, its ``copies`` and a finite, non-zero ``embedding``.
    Dimensions must match within a component. ``block_rows`` bounds memory per task and does not affect the result.
    """
    is_core = F.col("core")
    flagged = checkpoint_to_parquet(_with_core_flag(members, threshold))
    component_sizes = flagged.groupBy("component").agg(
        F.ceil(F.count_if(~is_core) / block_rows).alias("outer_blocks"),
        F.ceil(F.count_if(is_core) / block_rows).alias("core_blocks"),
        F.sum(F.when(is_core, F.col("copies"))).alias("core_copies"),
    )
    with_sizes = skew_aware_join(
        flagged, checkpoint_to_parquet(component_sizes), "component", "inner"
    )

    def count_tile_links(chunk: pa.RecordBatch, starts: np.ndarray) -> Iterator[tuple]:
        for start, end in pairwise([*starts.tolist(), len(chunk)]):
            tile = chunk[start:end]
            unit_vectors = l2_normalize(tile["embedding"])
            sides = tile["side"].to_numpy()
            copies = tile["copies"].to_numpy()
            left = np.flatnonzero(sides <= 0)
            right = np.flatnonzero(sides >= 0)
            adjacency = (unit_vectors[left] @ unit_vectors[right].T >= threshold) & (
                left[:, None] != right
            )
            links = np.empty(len(tile), np.int64)
            links[right], links[left] = (
                copies[left] @ adjacency,
                adjacency @ copies[right],
            )
            yield tile["node"], links

    pairwise_counts = map_groups(
        _build_self_join_tiles(with_sizes),
        ["component", "tile"],
        count_tile_links,
        "node long, links long",
        block_rows,
    )
    return pairwise_counts.unionByName(
        with_sizes.filter(is_core).selectExpr("node", "core_copies - copies AS links")
    )


def count_links_across_components(
    vectors: DataFrame, threshold: float, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return partial ``links`` counts per ``node`` for both endpoints of every link leaving a ``crowded`` component.

    ``vectors`` is like the ``members`` of :func:`count_links_within_components`, plus each component's ``scope``;
    links never cross scopes. Each result row counts links between the node's ``component`` and the ``host``
    component. For endpoints inside the host, the two columns are equal.
    """
    columns = ["node", "component", "embedding", "copies"]
    members = vectors.filter("crowded").select(
        *columns, F.col("component").alias("host")
    )
    candidates = skew_aware_join(
        checkpoint_to_parquet(
            _find_cross_component_candidates(vectors, threshold, block_rows)
        ),
        vectors.select(*columns),
        "node",
        "inner",
    )

    def count_tile_links(chunk: pa.RecordBatch, starts: np.ndarray) -> Iterator[tuple]:
        for left, right in _split_tile_sides(chunk, starts):
            adjacency = (
                l2_normalize(left["embedding"]) @ l2_normalize(right["embedding"]).T
                >= threshold
            )
            for source, target, matrix in (left, right, adjacency), (
                right,
                left,
                adjacency.T,
            ):
                links = matrix @ target["copies"].to_numpy()
                yield *source.select(["node", "component", "host"]).filter(
                    links > 0
                ).columns, links[links > 0]

    tiles = _build_cross_join_tiles(members, candidates, "host", block_rows)
    return map_groups(
        tiles,
        ["host", "tile"],
        count_tile_links,
        "node long, component long, host long, links long",
        block_rows,
    )


def _find_cross_component_candidates(
    vectors: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Find each external ``node`` that may link to a crowded ``host``. Of two crowded components, the lower id is host."""

    def angle_upper_bound(cosine: Column) -> Column:
        return F.acos(F.greatest(cosine - ROUNDING_TOLERANCE, F.lit(-1.0)))

    def find_tile_candidates(
        chunk: pa.RecordBatch, starts: np.ndarray
    ) -> Iterator[tuple]:
        for left, right in _split_tile_sides(chunk, starts):
            hosts = left["node"].to_numpy()
            is_crowded = right["crowded"].to_numpy(zero_copy_only=False)
            in_radius = (
                l2_normalize(left["centre"]) @ l2_normalize(right["embedding"]).T
                >= left["bar"].to_numpy()[:, None]
            )
            host_idx, node_idx = np.nonzero(
                in_radius
                & (~is_crowded | (hosts[:, None] < right["component"].to_numpy()))
            )
            yield hosts[host_idx], right["node"].to_numpy()[node_idx]

    members = vectors.filter("crowded").select("scope", "component", "embedding")
    centroids = _compute_centroids(members)
    search_radius = F.least(
        angle_upper_bound(F.min("closeness")) + angle_upper_bound(F.lit(threshold)),
        F.lit(math.pi),
    )
    cutoffs = (
        _with_centroid_similarity(members, centroids)
        .groupBy("scope", "component")
        .agg((F.cos(search_radius) - ROUNDING_TOLERANCE).alias("bar"))
    )
    search_regions = checkpoint_to_parquet(
        skew_aware_join(cutoffs, centroids, "component", "inner").withColumnRenamed(
            "component", "node"
        )
    )
    tiles = _build_cross_join_tiles(
        search_regions, vectors.drop("copies"), "scope", block_rows
    )
    return map_groups(
        tiles,
        ["scope", "tile"],
        find_tile_candidates,
        "host long, node long",
        block_rows,
    )


def _with_core_flag(members: DataFrame, threshold: float) -> DataFrame:
    """Add a ``core`` flag that is true for members within half the threshold angle of their centroid."""
    is_core = F.col("closeness") > math.sqrt((1 + threshold) / 2) + ROUNDING_TOLERANCE
    return (
        _with_centroid_similarity(members, _compute_centroids(members))
        .withColumn("core", is_core)
        .drop("closeness")
    )


def _compute_centroids(members: DataFrame) -> DataFrame:
    """Compute a non-zero ``centre`` per ``component``. Any choice is correct; the mean prunes the most comparisons."""

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for dim, batch in split_by_dimension(batches):
            components, component_idx = np.unique(
                batch["component"].to_numpy(), return_inverse=True
            )
            totals = np.zeros((len(components), dim))
            np.add.at(totals, component_idx, l2_normalize(batch["embedding"]))
            yield np.repeat(components, dim), np.tile(
                np.arange(dim), len(components)
            ), totals.ravel()

    totals = map_batches(
        members.select("component", "embedding"),
        compute_partial_sums,
        "component long, axis long, total double",
    )
    totals = totals.groupBy("component", "axis").agg(F.sum("total").alias("total"))
    vector_sums = totals.groupBy("component").agg(
        F.sort_array(F.collect_list(F.struct("axis", "total"))).total.alias("sum")
    )
    centroid = F.expr(
        "if(exists(sum, total -> total <> 0), sum, array_repeat(1D, size(sum)))"
    )
    return checkpoint_to_parquet(
        vector_sums.select("component", centroid.alias("centre"))
    )


def _with_centroid_similarity(members: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add ``closeness``, the cosine similarity between each member and its component's centroid."""

    def compute_similarities(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, batch in split_by_dimension(batches):
            similarities = np.einsum(
                "ij,ij->i",
                l2_normalize(batch["embedding"]),
                l2_normalize(batch["centre"]),
            )
            yield *batch.drop_columns("centre").columns, similarities

    with_centroids = skew_aware_join(members, centroids, "component", "inner")
    return map_batches(
        with_centroids,
        compute_similarities,
        f"{members.schema.toNullable().toDDL()}, closeness double",
    )


def _build_self_join_tiles(members: DataFrame) -> DataFrame:
    """Replicate members into tiles (block pairs). Outer blocks are numbered first; core blocks pair only with those."""
    is_core = F.col("core")
    outer_blocks = F.col("outer_blocks")
    node_hash = F.xxhash64("node")
    total_blocks = outer_blocks + F.col("core_blocks")
    block_id = F.when(
        is_core, outer_blocks + F.pmod(node_hash, "core_blocks")
    ).otherwise(F.pmod(node_hash, outer_blocks))
    other_block_ids = F.sequence(
        F.lit(0), F.when(is_core, outer_blocks).otherwise(total_blocks) - 1
    )
    replicated = members.filter(outer_blocks > 0).withColumn(
        "other", F.explode(other_block_ids)
    )
    return replicated.select(
        "node",
        "component",
        "embedding",
        "copies",
        *tile_columns(block_id, F.col("other"), total_blocks),
    )


def _build_cross_join_tiles(
    left: DataFrame, right: DataFrame, group_col: str, block_rows: int
) -> DataFrame:
    """Replicate rows into tiles (block pairs) so that each left-right row pair in a group occurs exactly once."""
    combined = left.withColumn("on_left", F.lit(True)).unionByName(
        right.withColumn("on_left", F.lit(False)), True
    )
    is_left, left_blocks, right_blocks, other_block_id = map(
        F.col, ("on_left", "lefts", "rights", "other")
    )
    block_counts = combined.groupBy(group_col).agg(
        F.ceil(F.count_if(is_left) / block_rows).alias("lefts"),
        F.ceil(F.count_if(~is_left) / block_rows).alias("rights"),
    )
    with_counts = skew_aware_join(
        combined,
        checkpoint_to_parquet(
            block_counts.filter((left_blocks > 0) & (right_blocks > 0))
        ),
        group_col,
        "inner",
    )
    replicated = with_counts.withColumn(
        "other",
        F.explode(
            F.sequence(
                F.lit(0), F.when(is_left, right_blocks).otherwise(left_blocks) - 1
            )
        ),
    )
    node_hash = F.xxhash64("node")
    tile_id = F.when(
        is_left, F.pmod(node_hash, left_blocks) * right_blocks + other_block_id
    ).otherwise(other_block_id * right_blocks + F.pmod(node_hash, right_blocks))
    return replicated.select(*combined.columns, tile_id.alias("tile"))


def _split_tile_sides(
    chunk: pa.RecordBatch, starts: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Yield the left and right rows of each cross-join tile, skipping tiles where either side is empty."""
    for start, end in pairwise([*starts.tolist(), len(chunk)]):
        tile = chunk[start:end]
        is_left = tile["on_left"].to_numpy(zero_copy_only=False)
        if is_left.any() and not is_left.all():
            yield tile.filter(is_left), tile.filter(~is_left)
