"""Near-duplicate document detection using SimHash and multi-index hashing.

A fingerprint has two 32-bit segments. If two fingerprints differ in at most 4 bits, then their
first segments differ in at most 2 or their second in at most 1. It is therefore enough to enumerate those
small Hamming balls, look up candidates in one table per segment, and verify the full Hamming distances
(Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012).

Shuffling every probe would move hundreds of rows per document. Instead the tables are sharded into
cells: a probe that flips two bits leaves two of a segment's four bytes unchanged, so it stays inside the
cell keyed by those bytes. Each fingerprint is replicated to eight cells, and all probing is local to a cell.

The search is exact. Fingerprints are deduplicated first, skewed cells are split into tiles, and each cell
returns a spanning forest of its edges, so a large group of duplicates never expands into all its pairs.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.llm.batches import (
    map_groups,
    make_text_udf,
    chunk_slices,
    concat_ranges,
    run_ids,
    run_starts,
)
from haulhouse.llm.frames import (
    document_key,
    join_documents,
    checkpoint_to_parquet,
    with_tiles,
)
from haulhouse.operators.graphs import label_components
from haulhouse.operators.joins import skew_aware_join

SHINGLE_SEED = 42
SEGMENT_BITS = 32

_SPLIT_BYTES = 2**20
_PAIR_BATCH_SIZE = 2**20


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text as a long.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is 1 if it is set in more
    than half of the shingles' XXH64 hashes, duplicates included. A text with too few words is a single
    shingle. A null text, or one without words, has the fingerprint 0.
    """
    return make_text_udf(
        lambda texts: [_simhash(text, shingle_words) for text in texts], "long"
    )(text)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_cell_rows: int = 2**18,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per row of ``docs``: its ``key`` (see :func:`document_key`), ``doc_id``, ``fingerprint``,
    ``group`` (the component's minimum fingerprint) and ``component_id`` (the component's minimum ``doc_id``).
    Null and empty texts share the fingerprint 0 and so form one group. Duplicate rows are in the same
    group. Null ids are ignored, so ``component_id`` is null only if all ids in the group are null.
    Empty input gives empty output. ``max_cell_rows`` bounds per-task memory and does not affect the result.
    """
    fingerprints = docs.select(
        document_key().alias("key"),
        "doc_id",
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    fingerprints = checkpoint_to_parquet(fingerprints)
    components = label_components(
        build_hamming_forest(
            fingerprints.select("fingerprint"), max_distance, max_cell_rows
        )
    )
    joined = skew_aware_join(
        fingerprints, components.toDF("fingerprint", "group"), "fingerprint"
    )
    grouped = joined.withColumn("group", F.coalesce("group", "fingerprint"))
    return skew_aware_join(
        grouped,
        grouped.groupBy("group").agg(F.min("doc_id").alias("component_id")),
        "group",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns: the one with the lowest id, nulls last."""
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    representatives = (
        groups.filter("doc_id <=> component_id")
        .groupBy("group")
        .agg(F.min("key").alias("key"))
    )
    return join_documents(docs, representatives.select("key"), "left_semi", once=True)


def build_hamming_forest(
    fingerprints: DataFrame, max_distance: int, max_cell_rows: int = 2**18
) -> DataFrame:
    """Return edges ``src``, ``dst`` with the same connected components as all ``fingerprint`` pairs within ``max_distance``."""
    indexes = _build_indexes(max_distance)
    cells = [
        F.struct(
            F.lit(index_id).alias("index"),
            F.col("fingerprint").bitwiseAND(index.cell_mask).alias("cell"),
        )
        for index_id, index in enumerate(indexes)
    ]
    entries = fingerprints.distinct().select("fingerprint", F.inline(F.array(*cells)))
    tiles = with_tiles(
        entries, ["index", "cell"], F.xxhash64("fingerprint"), max_cell_rows
    )

    def find_edges(batch: pa.RecordBatch, tile_starts: np.ndarray) -> Iterator[tuple]:
        values, nodes = np.unique(batch["fingerprint"].to_numpy(), return_inverse=True)
        forest = _UnionFind(values.view(np.uint64), max_distance)
        tile_ids = run_ids(tile_starts, len(batch))
        index_ids = batch["index"].to_numpy()
        for index_id in np.unique(index_ids):
            in_index = index_ids == index_id
            forest.probe(indexes[index_id], nodes[in_index], tile_ids[in_index])
        non_roots = np.flatnonzero(forest.roots != np.arange(len(values)))
        yield values[non_roots], values[forest.roots[non_roots]]

    return map_groups(
        tiles,
        ["index", "cell", "tile"],
        find_edges,
        "src long, dst long",
        portion_rows=2**14,
    )


def _simhash(text: str, shingle_words: int) -> int:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _shingles(text.encode().lower(), shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        n_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def _shingles(data: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield an iterator of shingles for each 1 MiB chunk of text. ``bytes.split`` splits on ASCII whitespace only."""
    overlap = []
    partial_word = b""
    has_shingles = False
    for start in range(0, len(data), _SPLIT_BYTES):
        chunk = partial_word + data[start : start + _SPLIT_BYTES]
        words = overlap + chunk.split()
        partial_word = (
            words.pop()
            if start + _SPLIT_BYTES < len(data) and not chunk[-1:].isspace()
            else b""
        )
        if len(words) >= shingle_words:
            has_shingles = True
            yield map(
                b" ".join,
                zip(*(islice(words, offset, None) for offset in range(shingle_words))),
            )
        overlap = words[max(len(words) - shingle_words + 1, 0) :]
    if overlap and not has_shingles:
        yield iter([b" ".join(overlap)])


class _SegmentIndex(NamedTuple):
    """A sharding scheme for a segment's table, with the XOR masks of the Hamming ball that stay inside a cell."""

    shift: int
    cell_mask: int
    flips: list[int]


def _build_indexes(max_distance: int) -> list[_SegmentIndex]:
    indexes = []
    for shift, radius in (0, max_distance // 2), (
        SEGMENT_BITS,
        (max_distance - 1) // 2,
    ):
        if radius < 0:
            continue
        blocks = np.array_split(np.arange(SEGMENT_BITS), max(2 * radius, 1))
        for varying_blocks in combinations(blocks, radius):
            bits = [1 << int(bit) for block in varying_blocks for bit in block]
            flips = [
                sum(flipped)
                for count in range(radius + 1)
                for flipped in combinations(bits, count)
            ]
            cell_mask = np.uint64((2**SEGMENT_BITS - 1 - sum(bits)) << shift)
            indexes.append(_SegmentIndex(shift, int(cell_mask.view(np.int64)), flips))
    return indexes


class _UnionFind:
    """Union-find over the fingerprints in a batch of cells, tracking the current root of each."""

    def __init__(self, fingerprints: np.ndarray, max_distance: int):
        self.fingerprints = fingerprints
        self.max_distance = max_distance
        self.roots = np.arange(len(fingerprints))

    def probe(self, index: _SegmentIndex, nodes: np.ndarray, cells: np.ndarray) -> None:
        """Build a lookup table of the segments in ``cells``, probe the Hamming ball around each, and union the matches."""
        segments = (self.fingerprints[nodes] >> np.uint64(index.shift)).astype(
            np.uint32
        )
        keys = cells << SEGMENT_BITS | segments
        order = np.argsort(keys)
        nodes, keys = nodes[order], keys[order]
        starts = run_starts(keys)
        table = keys[starts]
        sizes = np.diff(starts, append=len(keys))
        for flip in index.flips:
            probes = table ^ flip
            positions = np.minimum(np.searchsorted(table, probes), len(table) - 1)
            queries = np.flatnonzero((table[positions] == probes) & (probes >= table))
            if not len(queries):
                continue
            matches = positions[queries]
            roots = self.roots[nodes]
            min_roots = np.minimum.reduceat(roots, starts)
            max_roots = np.maximum.reduceat(roots, starts)
            unmerged = (min_roots[queries] != max_roots[matches]) | (
                max_roots[queries] != min_roots[matches]
            )
            queries, matches = queries[unmerged], np.repeat(
                matches[unmerged], sizes[queries[unmerged]]
            )
            query_nodes = nodes[concat_ranges(starts[queries], sizes[queries])]
            for chunk in chunk_slices(sizes[matches], _PAIR_BATCH_SIZE):
                counts = sizes[matches[chunk]]
                self._verify(
                    np.repeat(query_nodes[chunk], counts),
                    nodes[concat_ranges(starts[matches[chunk]], counts)],
                )

    def _verify(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the candidate pairs whose full Hamming distance is at most ``max_distance``."""
        within_distance = (
            np.bitwise_count(self.fingerprints[left] ^ self.fingerprints[right])
            <= self.max_distance
        )
        left = self.roots[left[within_distance]]
        right = self.roots[right[within_distance]]
        while (unmerged := left != right).any():
            left, right = left[unmerged], right[unmerged]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents
            left, right = self.roots[left], self.roots[right]
