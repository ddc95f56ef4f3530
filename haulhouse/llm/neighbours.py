"""Near-duplicate embedding detection using NN-descent.

NN-descent assumes that neighbours of neighbours are likely neighbours (Dong, Charikar and Li, "Efficient K-Nearest
Neighbor Graph Construction for Generic Similarity Measures", 2011). Random projection trees initialise each
vector's neighbour list. Each iteration then runs a local join, comparing the vectors that share a pivot, and
keeps the top candidates. A list is *saturated* when all its entries meet the similarity threshold, and its capacity
is then doubled. After convergence, a recall audit against brute-force search decides whether more trees are needed.

Identical vectors are deduplicated first. List capacity is capped, so a large cluster of near-duplicates is
never materialised as all pairs. Only a full list can drop a link, so a component containing one is flagged as
*crowded*: its internal and outgoing links are computed exactly (see :mod:`haulhouse.llm.cosines`), and the
components they connect are merged.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulhouse.llm.batches import map_batches, map_groups
from haulhouse.llm.cosines import (
    BLOCK_ROWS,
    ROUNDING_TOLERANCE,
    split_by_dimension,
    count_links_across_components,
    count_links_within_components,
    l2_normalize,
)
from haulhouse.llm.frames import (
    bounded_sample,
    digest,
    checkpoint_to_parquet,
    with_blocks,
)
from haulhouse.operators.graphs import label_components
from haulhouse.operators.joins import skew_aware_join

_CODE_BITS = 48
_CELL_ROWS = 4096


@dataclass(frozen=True)
class NNDescentConfig:
    """Configuration for the NN-descent search.

    Neighbour lists start with a capacity of ``neighbours`` and double up to ``max_neighbours``. Each forest has
    ``trees`` trees with about ``leaf`` vectors per leaf. Iteration stops when the relative increase in links falls
    below ``min_gain``. The audit runs a brute-force search for at most ``audit_vectors`` sampled vectors and
    requires a recall of at least ``min_recall``.
    """

    threshold: float = 0.98
    neighbours: int = 8
    max_neighbours: int = 64
    trees: int = 8
    leaf: int = 64
    min_gain: float = 0.002
    audit_vectors: int = 2000
    min_recall: float = 0.98


def find_near_duplicate_vectors(
    vectors: DataFrame,
    group_cols: Sequence[str] = (),
    config: NNDescentConfig = NNDescentConfig(),
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity meets the threshold.

    Similarity is computed in double precision, and pairs below the threshold are never linked. Only rows with
    equal, non-null values in ``group_cols`` are compared. Returns one row per input row: ``vec_id``, ``n_links``
    (the number of other rows linked directly), ``component_id`` (the minimum ``vec_id`` in the connected
    component), ``kept`` (whether ``vec_id`` equals ``component_id``) and the audited ``recall``.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked; nor are
    vectors of different dimensions. Duplicate rows link to each other. Null ids are skipped when labelling, so
    ``component_id`` is null only if every id in the component is null. Other columns are ignored.
    Empty input produces empty output.
    """
    scope = digest(*group_cols, F.size("embedding"))
    is_valid = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid &= F.exists("embedding", lambda value: value != 0)
    for col_name in group_cols:
        is_valid &= F.col(col_name).isNotNull()
    dedup_key = F.when(is_valid, digest(*group_cols, "embedding"))
    keyed_vectors = vectors.select(
        "vec_id", dedup_key.alias("identity"), scope.alias("scope"), "embedding"
    )
    distinct_vectors = (
        keyed_vectors.dropna(subset="identity")
        .groupBy("identity", "scope")
        .agg(
            F.first("embedding").alias("embedding"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("least_id"),
        )
    )
    nodes = checkpoint_to_parquet(
        distinct_vectors.sortWithinPartitions("identity").withColumn(
            "node", F.monotonically_increasing_id()
        )
    )

    audit = _Audit(nodes, config)
    graph = _build_neighbour_graph(nodes, audit, config)
    linked_pairs = graph.select("node", F.inline("neighbours")).filter("linked")
    edges = checkpoint_to_parquet(
        linked_pairs.selectExpr(
            "least(node, other) AS src", "greatest(node, other) AS dst"
        ).distinct()
    )
    node_stats = _components_and_links(nodes, graph, edges, config)

    component_min_ids = node_stats.groupBy("component").agg(
        F.min("least_id").alias("name")
    )
    component_id = F.coalesce("name", "vec_id")
    return skew_aware_join(
        keyed_vectors,
        skew_aware_join(node_stats, component_min_ids, "component"),
        "identity",
    ).select(
        "vec_id",
        F.expr("coalesce(links + copies - 1, 0) AS n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        F.lit(audit.recall(node_stats)).alias("recall"),
    )


def _build_neighbour_graph(
    nodes: DataFrame, audit: "_Audit", config: NNDescentConfig
) -> DataFrame:
    """Return the ``neighbours`` of each ``node`` within its ``scope``, and the number of ``links`` among them."""
    cell_bits = max(math.ceil(math.log2(max(nodes.count(), 1) / _CELL_ROWS)), 0)
    graph, seeds = None, count()
    while True:
        candidates = _generate_leaf_candidates(
            nodes, audit.centres, cell_bits, config, next(seeds)
        )
        graph = _merge_neighbour_candidates(candidates, graph, config)
        prev_num_links = -math.inf
        while (
            num_links := graph.agg(F.sum("links")).first()[0] or 0
        ) > prev_num_links * (1 + config.min_gain):
            graph = _merge_neighbour_candidates(
                _generate_pivot_candidates(nodes, graph, config, next(seeds)),
                graph,
                config,
            )
            prev_num_links = num_links
        if audit.list_recall(graph) >= config.min_recall:
            return graph


def _generate_leaf_candidates(
    nodes: DataFrame,
    centroids: dict[int, np.ndarray],
    cell_bits: int,
    config: NNDescentConfig,
    seed: int,
) -> DataFrame:
    """Generate candidate pairs from a new forest. Each tree sorts the vectors by their random hyperplane hash."""

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for dim, batch in split_by_dimension(batches):
            centred = l2_normalize(batch["embedding"]) - centroids.get(dim, 0.0)
            for tree in range(config.trees):
                hyperplanes = np.random.default_rng([seed, tree]).standard_normal(
                    (dim, _CODE_BITS)
                )
                codes = (centred @ hyperplanes > 0) @ (
                    1 << np.arange(_CODE_BITS)
                ) | tree << _CODE_BITS
                yield batch["node"], batch["scope"], codes

    codes = map_batches(
        nodes.select("node", "scope", "embedding"),
        hash_vectors,
        "node long, scope binary, code long",
    )
    cells = codes.withColumn("cell", F.shiftright("code", _CODE_BITS - cell_bits))
    members = with_blocks(
        cells, ["scope", "cell"], F.xxhash64("cell", "node"), _CELL_ROWS
    )
    members = skew_aware_join(
        members,
        nodes.select("node", "embedding", F.lit(-math.inf).alias("bar")),
        "node",
        "inner",
    )
    return _local_joins(members, ["scope", "cell", "block"], ["code", "node"], config)


def _generate_pivot_candidates(
    nodes: DataFrame, graph: DataFrame, config: NNDescentConfig, seed: int
) -> DataFrame:
    """Generate candidate pairs by grouping each pivot with its forward and reverse neighbours.

    Lists that have grown are resampled each iteration. High in-degree pivots are split into blocks.
    """
    hashed_neighbours = F.expr(
        f"transform(neighbours.other, id -> struct(xxhash64({seed}, node, id), id AS other))"
    )
    sampled_edges = graph.select(
        "node",
        F.explode(
            F.slice(F.sort_array(hashed_neighbours), 1, config.neighbours).other
        ).alias("pivot"),
    )
    members = sampled_edges.union(sampled_edges.select("pivot", "node")).union(
        graph.select("node", "node")
    )
    members = with_blocks(
        members, ["pivot"], F.xxhash64(F.lit(seed), "node"), config.leaf
    )
    vectors = nodes.select("node", "embedding").join(
        graph.select("node", "bar"), "node"
    )
    return _local_joins(
        skew_aware_join(members, vectors, "node", "inner"),
        ["pivot", "block"],
        ["node"],
        config,
    )


def _local_joins(
    members: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    config: NNDescentConfig,
) -> DataFrame:
    """Compare each group's members leaf by leaf, returning each node's links and its top-k matches above its ``bar`` cutoff."""

    def compare_leaves(
        batch: pa.RecordBatch, group_starts: np.ndarray
    ) -> Iterator[Iterator]:
        ids = batch["node"].to_numpy()
        cutoffs = batch["bar"].to_numpy()
        embeddings = batch["embedding"]
        candidates = []
        for start, end in pairwise([*group_starts.tolist(), len(batch)]):
            num_leaves = max((end - start) // config.leaf, 1)
            for leaf_start, leaf_end in pairwise(
                start + (end - start) * leaf // num_leaves
                for leaf in range(num_leaves + 1)
            ):
                unit_vectors = l2_normalize(
                    embeddings.slice(leaf_start, leaf_end - leaf_start)
                )
                cosines = np.where(
                    ids[leaf_start:leaf_end, None] == ids[leaf_start:leaf_end],
                    -np.inf,
                    unit_vectors @ unit_vectors.T,
                )
                kth_largest = np.sort(cosines, axis=1)[
                    :, -min(config.neighbours, len(unit_vectors)), None
                ]
                is_improvement = (cosines >= kth_largest) & (
                    cosines > cutoffs[leaf_start:leaf_end, None]
                )
                row_idx, col_idx = np.nonzero(
                    is_improvement | (cosines >= config.threshold)
                )
                candidates.append(
                    (
                        ids[leaf_start + row_idx],
                        ids[leaf_start + col_idx],
                        cosines[row_idx, col_idx],
                    )
                )
        yield map(np.concatenate, zip(*candidates))

    candidates = map_groups(
        members,
        group_cols,
        compare_leaves,
        "node long, other long, cosine double",
        4096,
        order_cols,
    )
    cosine = F.col("cosine")
    return candidates.select(
        "node",
        "other",
        cosine.cast("float"),
        (cosine >= config.threshold).alias("linked"),
    )


def _merge_neighbour_candidates(
    candidates: DataFrame, graph: DataFrame | None, config: NNDescentConfig
) -> DataFrame:
    """Merge candidates into the neighbour lists, doubling each until it is unsaturated or reaches ``max_neighbours``.

    Links rank first, in random order: in a capped list, the nearest ones would all belong to the same cluster and
    could leave two linked clusters disconnected. Tasks limit candidates to ``max_neighbours`` before the shuffle.
    """
    if graph is not None:
        candidates = candidates.unionByName(
            graph.select("node", F.inline("neighbours")).drop("priority")
        )
    priority = F.when(
        F.col("linked"), -2.0 - F.pmod(F.hash("node", "other"), 2**20)
    ).otherwise(-F.col("cosine"))
    rank = F.dense_rank().over(Window.partitionBy("node").orderBy("priority", "other"))
    ranked = candidates.withColumn("priority", priority.cast("float")).withColumn(
        "place", rank
    )
    entries = F.sort_array(
        F.collect_set(F.struct("priority", "other", "cosine", "linked"))
    )
    neighbour_lists = (
        ranked.filter(F.col("place") <= config.max_neighbours)
        .groupBy("node")
        .agg(entries.alias("entries"))
    )

    neighbour_lists = neighbour_lists.withColumn(
        "links", F.size(F.filter("entries", lambda entry: entry.linked))
    )
    capacity = _neighbour_list_capacity(F.col("links"), config)
    cutoff = F.coalesce(F.get("entries", capacity - 1).cosine, F.lit(-math.inf))
    return checkpoint_to_parquet(
        neighbour_lists.select(
            "node",
            F.slice("entries", 1, capacity).alias("neighbours"),
            "links",
            cutoff.alias("bar"),
        )
    )


def _neighbour_list_capacity(num_links: Column, config: NNDescentConfig) -> Column:
    """Return the initial capacity doubled until it exceeds ``num_links``, capped at ``max_neighbours``."""
    doublings = (
        F.floor(F.log2(F.greatest(num_links / config.neighbours, F.lit(0.5))) + 1e-9)
        + 1
    )
    return F.least(
        config.neighbours * F.pow(2, doublings), F.lit(config.max_neighbours)
    ).cast("int")


def _components_and_links(
    nodes: DataFrame, graph: DataFrame, edges: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Compute each node's ``component`` and linked row count (``links``) from the edges, or exactly for crowded components."""
    labels = checkpoint_to_parquet(label_components(edges))
    saturated_nodes = graph.filter(F.col("links") >= config.max_neighbours).select(
        "node"
    )
    labelled_nodes = skew_aware_join(nodes, labels, "node").withColumn(
        "component", F.coalesce("component", "node")
    )
    symmetric_edges = edges.union(edges.select("dst", "src")).toDF("node", "other")
    link_counts = skew_aware_join(
        symmetric_edges,
        nodes.selectExpr("node AS other", "copies AS links"),
        "other",
        "inner",
    ).drop("other")

    if not saturated_nodes.isEmpty():
        crowded_components = (
            skew_aware_join(labels, saturated_nodes, "node", "left_semi")
            .selectExpr("component", "true AS crowded")
            .distinct()
        )
        vectors = checkpoint_to_parquet(
            skew_aware_join(labelled_nodes, crowded_components, "component")
            .fillna({"crowded": False})
            .drop("identity", "least_id")
        )
        crowded_nodes = vectors.filter("crowded").drop("scope", "crowded")
        cross_component_links = checkpoint_to_parquet(
            count_links_across_components(vectors, config.threshold)
        )
        exact_counts = count_links_within_components(
            crowded_nodes, config.threshold
        ).unionByName(cross_component_links.select("node", "links"))
        link_counts = skew_aware_join(
            link_counts, crowded_nodes.select("node"), "node", "left_anti"
        ).unionByName(exact_counts)
        component_edges = cross_component_links.filter("component <> host").selectExpr(
            "component AS src", "host AS dst"
        )
        if not component_edges.isEmpty():
            merged_labels = label_components(component_edges).selectExpr(
                "node AS component", "component AS merged"
            )
            labelled_nodes = skew_aware_join(
                labelled_nodes, merged_labels, "component"
            ).withColumn("component", F.coalesce("merged", "component"))

    node_stats = skew_aware_join(
        labelled_nodes,
        link_counts.groupBy("node").agg(F.sum("links").alias("links")),
        "node",
    ).fillna({"links": 0})
    return checkpoint_to_parquet(
        node_stats.select(
            "node", "identity", "component", "least_id", "copies", "links"
        )
    )


class _Audit:
    """Estimates recall on a bounded sample of nodes, using ground-truth link counts from a brute-force search.

    Links within rounding tolerance of the threshold are excluded; otherwise the search might never terminate.
    """

    def __init__(self, nodes: DataFrame, config: NNDescentConfig):
        corpus = nodes.select(
            "node", F.xxhash64("scope").alias("scope"), "embedding", "copies"
        )
        sampled_nodes = bounded_sample(nodes.select("node"), config.audit_vectors)
        batches = (
            corpus.join(F.broadcast(sampled_nodes), "node")
            .toArrow()
            .sort_by("node")
            .combine_chunks()
            .to_batches()
        )
        queries = {
            dim: (
                batch["node"].to_numpy(),
                batch["scope"].to_numpy(),
                l2_normalize(batch["embedding"]),
            )
            for dim, batch in split_by_dimension(batches)
        }

        def count_exact_links(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            blocks = (
                batch.slice(offset, BLOCK_ROWS)
                for batch in batches
                for offset in range(0, len(batch), BLOCK_ROWS)
            )
            for dim, block in split_by_dimension(blocks):
                if dim in queries:
                    ids, scopes, unit_vectors = queries[dim]
                    is_linked = (
                        unit_vectors @ l2_normalize(block["embedding"]).T
                        >= config.threshold + ROUNDING_TOLERANCE
                    )
                    is_linked &= scopes[:, None] == block["scope"].to_numpy()
                    is_linked &= ids[:, None] != block["node"].to_numpy()
                    yield ids, is_linked.sum(axis=1), is_linked @ block[
                        "copies"
                    ].to_numpy()

        partial_counts = map_batches(
            corpus, count_exact_links, "node long, links long, copies long"
        ).filter("links > 0")
        totals = partial_counts.groupBy("node").sum("links", "copies").collect()
        self._listable = {
            node: min(links, config.max_neighbours) for node, links, _ in totals
        }
        self._linked_rows = {node: copies for node, _, copies in totals}
        self.centres = {
            dim: unit_vectors.mean(axis=0)
            for dim, (_, _, unit_vectors) in queries.items()
        }

    def list_recall(self, graph: DataFrame) -> float:
        """Return recall over the links that fit in the neighbour lists, which is all that more trees can improve."""
        return self._mean_share(graph, self._listable)

    def recall(self, node_stats: DataFrame) -> float:
        """Return the recall of the final counts over all linked rows, with no per-node cap."""
        return self._mean_share(node_stats, self._linked_rows)

    @staticmethod
    def _mean_share(link_counts: DataFrame, expected: dict[int, int]) -> float:
        """Return recall macro-averaged over the sampled nodes, so that large clusters do not mask missed pairs."""
        if not expected:
            return 1.0
        actual = (
            link_counts.filter(f"node IN ({', '.join(map(str, expected))})")
            .select("node", "links")
            .collect()
        )
        return sum(
            min(links / expected[node], 1.0) for node, links in sorted(actual)
        ) / len(expected)
