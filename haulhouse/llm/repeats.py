"""Exact substring deduplication using a depth-limited, most-significant-digit (MSD) radix sort of all suffixes.

Suffixes are sorted by their first ``window`` bytes only; those still tied at that depth are exactly
the duplicate windows. One row per suffix would be many times the size of the corpus, so the
leading digits are chosen to keep adjacent suffixes together:

1. The first digit of a window is its *core*: the substring starting at its minimiser. It depends only on the
   window's bytes, so equal windows hash to the same bucket. Consecutive windows usually share a core and
   are shuffled as a single *run*. As in any MSD radix sort, a singleton bucket needs no further work, so
   bytes are fetched only for the other buckets.
2. A skewed bucket, too large for one task, is split in further distributed passes, each on a longer core. The
   final core is the whole window, so each bucket then has one distinct member. Nothing is capped or dropped.
3. Tasks finish sorting each bucket locally, comparing the raw bytes eight at a time.

The same sort finds duplicate word sequences. Each word is then encoded as one fixed-width *symbol*,
and windows, offsets and positions are measured in symbols instead of bytes.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.llm.batches import (
    map_batches,
    map_groups,
    concat_ranges,
    run_ids,
    run_starts,
    split_batches_by_bytes,
)
from haulhouse.llm.characters import GOLDEN_RATIO_64
from haulhouse.llm.frames import (
    document_key,
    join_documents,
    checkpoint_to_parquet,
    text_or_empty,
)
from haulhouse.operators.joins import skew_aware_join

SPANS_SCHEMA = "array<struct<start: int, end: int>>"

_DIGIT_BYTES = 8
_FAN_OUT = 4
_WINDOW_BATCH_SIZE = 2**16
_WORD_HASH_BYTES = 6


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 400,
    max_bucket_runs: int = 4096,
    report_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` UTF-8 bytes that occurs more than once.

    Adds ``removed``, the maximal removed byte ranges (end exclusive), and ``remaining``, the other bytes;
    existing columns with those names are replaced. ``remaining`` is binary because a removal may split a character.
    All occurrences are removed, including the first. They may overlap and may be in the same text, but never
    span texts. A null text is treated as empty, and a text shorter than ``window`` is unchanged. Each row is a
    document regardless of its id, so duplicate rows match each other. Empty input gives empty output.
    ``max_bucket_runs`` bounds per-task memory and does not affect the result.

    A duplicate passage of many short words can still be too short to remove. Setting ``report_words`` also adds the
    column ``repeated_words`` (see :func:`find_duplicate_word_spans`); it has no effect on what is removed.
    """
    spans = find_duplicate_spans(docs, window, max_bucket_runs)
    if report_words is not None:
        spans = spans.join(
            find_duplicate_word_spans(docs, report_words, max_bucket_runs),
            "key",
            "full",
        )
    coalesced_cols = {
        name: F.coalesce(name, F.array().cast(SPANS_SCHEMA))
        for name in spans.columns
        if name != "key"
    }
    docs_with_spans = join_documents(docs, spans, "left").withColumns(coalesced_cols)
    return docs_with_spans.withColumn(
        "remaining", _remove_spans(text_or_empty().cast("binary"), F.col("removed"))
    )


def find_duplicate_spans(
    docs: DataFrame, window: int = 400, max_bucket_runs: int = 4096
) -> DataFrame:
    """Return the ``removed`` byte ranges of each document with duplicates, by ``key`` (see :func:`document_key`)."""
    if window < _DIGIT_BYTES:
        raise ValueError(f"window must be at least {_DIGIT_BYTES} bytes")
    return _find_duplicate_window_spans(
        docs, bytes, 1, window, max_bucket_runs
    ).withColumnRenamed("spans", "removed")


def find_duplicate_word_spans(
    docs: DataFrame, min_words: int, max_bucket_runs: int = 4096
) -> DataFrame:
    """Return ``repeated_words``, the maximal ranges of word positions, for each document with duplicates, by ``key``.

    The ranges cover every sequence of ``min_words`` words that also occurs elsewhere, in the same text or another.
    Words are split on ASCII whitespace, whose type and amount are ignored. They are compared by
    48-bit hashes, so two different words collide with a probability of one in 2**48.
    """
    if min_words < _DIGIT_BYTES:
        raise ValueError(f"a passage must have at least {_DIGIT_BYTES} words")
    spans = _find_duplicate_window_spans(
        docs, _encode_word_hashes, _WORD_HASH_BYTES, min_words, max_bucket_runs
    )
    return spans.withColumnRenamed("spans", "repeated_words")


def _encode_word_hashes(text: bytes) -> bytes:
    """Encode a text by concatenating the truncated hash of each word."""
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, text.split())), "S8")
    return hashes.astype(f"S{_WORD_HASH_BYTES}").tobytes()


def _find_duplicate_window_spans(
    docs: DataFrame,
    encode: Callable[[bytes], bytes],
    width: int,
    window: int,
    max_bucket_runs: int,
) -> DataFrame:
    """Return the ``spans`` covered by duplicate windows, by ``key``. ``encode`` maps a text to ``width``-byte symbols."""
    n_offsets = _minimiser_offsets(window)
    texts = docs.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("data")
    )
    runs = _split_skewed_buckets(
        _find_candidate_runs(texts, encode, width, window, n_offsets),
        width,
        window,
        n_offsets,
        max_bucket_runs,
    )

    def find_duplicates(
        batch: pa.RecordBatch, bucket_starts: np.ndarray
    ) -> Iterator[tuple]:
        rows, starts, ends = _find_duplicates_in_buckets(
            batch, bucket_starts, width, window
        )
        yield batch["bucket"].take(rows), batch["run"].take(rows), starts, ends

    distinct_runs = runs.groupBy("bucket", "run", "lead", "bytes").agg(
        F.sum(F.size("starts")).alias("copies")
    )
    run_spans = map_groups(
        distinct_runs,
        ["bucket"],
        find_duplicates,
        "bucket long, run binary, begin int, end int",
        portion_rows=512,
    )
    occurrences = skew_aware_join(
        runs.select("bucket", "run", "key", "starts"),
        run_spans,
        ["bucket", "run"],
        "inner",
    )
    spans = occurrences.withColumn(
        "spans",
        F.expr("transform(starts, at -> struct(at + begin AS start, at + end AS end))"),
    )
    return checkpoint_to_parquet(
        spans.groupBy("key").agg(
            _merge_spans(F.flatten(F.collect_set("spans"))).alias("spans")
        )
    )


def _minimiser_offsets(window: int) -> int:
    """Return how many leading positions of a window are minimiser candidates: a power of two that leaves a long core."""
    return 1 << min(window * 2 // 3, window - _DIGIT_BYTES + 1).bit_length() - 1


def _radix_digits(data: bytes) -> np.ndarray:
    """Return a zero-copy view of the eight bytes at each position as a uint64."""
    return np.ndarray(len(data) - _DIGIT_BYTES + 1, "<u8", data, strides=1)


def _iter_minimiser_runs(
    data: bytes, width: int, window: int, n_offsets: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the bucket, first window, window count and core position of each run in a text."""
    core_length = window - n_offsets + 1
    n_windows = len(data) // width - window + 1
    for base in range(0, n_windows, _WINDOW_BATCH_SIZE):
        end = min(base + _WINDOW_BATCH_SIZE, n_windows) + n_offsets - 1
        ranks = _radix_digits(data)[::width][base:end] * np.uint64(GOLDEN_RATIO_64)
        ranks &= np.uint64(0xFFFFFFFF00000000)
        ranks |= np.arange(base, end, dtype=np.uint64)
        for level in range(n_offsets.bit_length() - 1):
            ranks = np.minimum(ranks[: -(1 << level)], ranks[1 << level :])
        starts = run_starts(ranks)
        core_starts = ranks[starts].astype(np.uint32).tolist()
        starts = starts.tolist()
        for core_start, start, next_start in zip(
            core_starts, starts, [*starts[1:], len(ranks)]
        ):
            bucket = (
                xxhash.xxh3_64_intdigest(
                    data[core_start * width : (core_start + core_length) * width]
                )
                >> 1
            )
            yield bucket, base + start, next_start - start, core_start


def _find_candidate_runs(
    texts: DataFrame,
    encode: Callable[[bytes], bytes],
    width: int,
    window: int,
    n_offsets: int,
) -> DataFrame:
    """Return the runs whose ``bucket`` contains more than one run. This is the first pass of the sort.

    Each run has its ``bytes``, the offset ``lead`` of its core within them, and its ``starts`` in document ``key``.
    Bucket sizes are computed from just two hashes per run. A collision in either only fetches a few extra runs.
    """

    def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator:
        for batch in split_batches_by_bytes(batches, "data", 2**22):
            rows = [
                (text_hash, bucket, n_runs)
                for text_hash, data in zip(*batch.to_pydict().values())
                for bucket, n_runs in Counter(
                    run[0]
                    for run in _iter_minimiser_runs(
                        encode(data), width, window, n_offsets
                    )
                ).items()
            ]
            if rows:
                yield zip(*rows)

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator:
        for batch in split_batches_by_bytes(batches, "data"):
            rows = []
            for key, data, buckets in zip(*batch.to_pydict().values()):
                symbols, bucket_set, starts_by_run = (
                    encode(data),
                    set(buckets),
                    defaultdict(list),
                )
                for bucket, start, n_windows, core_start in _iter_minimiser_runs(
                    symbols, width, window, n_offsets
                ):
                    if bucket in bucket_set:
                        end = start + n_windows + window - 1
                        starts_by_run[
                            bucket,
                            core_start - start,
                            symbols[start * width : end * width],
                        ].append(start)
                rows += [(*run, key, starts) for run, starts in starts_by_run.items()]
            if rows:
                yield zip(*rows)

    hashed_texts = texts.filter(F.length("data") >= window).withColumn(
        "owner", F.xxhash64("data")
    )
    counts = checkpoint_to_parquet(
        map_batches(
            hashed_texts.select("owner", "data"),
            count_runs,
            "owner long, bucket long, runs int",
        )
    )
    shared_buckets = (
        counts.groupBy("bucket")
        .agg(F.sum("runs").alias("runs"))
        .filter("runs > 1")
        .select("bucket")
    )
    candidate_buckets = skew_aware_join(counts, shared_buckets, "bucket", "left_semi")
    candidate_buckets = checkpoint_to_parquet(
        candidate_buckets.groupBy("owner").agg(F.collect_set("bucket").alias("buckets"))
    )
    candidate_texts = skew_aware_join(
        hashed_texts, candidate_buckets, "owner", "inner"
    ).select("key", "data", "buckets")
    runs = map_batches(
        candidate_texts,
        extract_runs,
        "bucket long, lead int, bytes binary, key binary, starts array<int>",
    )
    return _checkpoint_runs(runs)


def _checkpoint_runs(runs: DataFrame) -> DataFrame:
    """Checkpoint runs with a digest column ``run``, so that steps which only need their identity can skip ``bytes``."""
    return checkpoint_to_parquet(
        runs.withColumn("run", F.unhex(F.substring(F.sha2("bytes", 256), 1, 32)))
    )


def _split_skewed_buckets(
    runs: DataFrame, width: int, window: int, n_offsets: int, max_bucket_runs: int
) -> DataFrame:
    """Split buckets in repeated distributed passes until none has more than ``max_bucket_runs`` distinct runs."""
    unskewed_runs = []
    while n_offsets > 1:
        bucket_sizes = runs.groupBy("bucket").agg(
            F.count_distinct(F.xxhash64("run")).alias("size")
        )
        skewed = checkpoint_to_parquet(
            bucket_sizes.filter(F.col("size") > max_bucket_runs).select("bucket")
        )
        if skewed.isEmpty():
            break
        unskewed_runs.append(skew_aware_join(runs, skewed, "bucket", "left_anti"))
        n_offsets = max(n_offsets // _FAN_OUT, 1)
        runs = _checkpoint_runs(
            _rebucket_by_extended_core(
                skew_aware_join(runs, skewed, "bucket", "left_semi"),
                width,
                window,
                n_offsets,
            )
        )
    return reduce(DataFrame.unionByName, unskewed_runs, runs)


def _rebucket_by_extended_core(
    runs: DataFrame, width: int, window: int, n_offsets: int
) -> DataFrame:
    """Split runs into parts of at most ``n_offsets`` windows, and rebucket each by the bytes its windows must share.

    A window's part is determined by the offset of its core, so equal windows stay in the same bucket.
    """
    lead = F.col("lead")
    part = F.col("part")
    last_window = (F.length("bytes") / width).cast("int") - window
    parts = F.sequence(
        ((lead - last_window) / n_offsets).cast("int"), (lead / n_offsets).cast("int")
    )
    core_start = lead - part * n_offsets
    split_runs = runs.withColumn("part", F.explode(parts)).withColumn(
        "first", F.greatest(core_start - n_offsets + 1, F.lit(0))
    )
    first = F.col("first")
    last = F.least(core_start, last_window)
    extended_core = F.substring(
        "bytes", core_start * width + 1, (window - n_offsets + 1) * width
    )
    return split_runs.select(
        F.xxhash64("bucket", part, extended_core).alias("bucket"),
        (core_start - first).alias("lead"),
        F.substring("bytes", first * width + 1, (last - first + window) * width).alias(
            "bytes"
        ),
        "key",
        F.transform("starts", lambda start: start + first).alias("starts"),
    )


def _find_duplicates_in_buckets(
    runs: pa.RecordBatch, bucket_starts: np.ndarray, width: int, window: int
) -> tuple[np.ndarray, ...]:
    """Return the row, start symbol and end of each span of duplicate windows, given complete buckets of distinct runs."""
    run_bytes = runs["bytes"].to_pylist()
    lengths = np.fromiter(map(len, run_bytes), np.int64) // width
    run_offsets = np.cumsum(lengths) - lengths
    window_counts = lengths - window + 1
    suffixes = concat_ranges(run_offsets, window_counts)
    rows = np.repeat(np.arange(len(run_bytes)), window_counts)
    core_offsets = (run_offsets + runs["lead"].to_numpy())[rows] - suffixes
    first_digits = run_ids(bucket_starts, len(run_bytes))[rows] * window + core_offsets

    is_duplicate = np.zeros(lengths.sum() + 1, bool)
    is_duplicate[
        1
        + _find_tied_suffixes(
            b"".join(run_bytes), suffixes * width, first_digits, window * width
        )
        // width
    ] = True
    is_duplicate[1 + suffixes[runs["copies"].to_numpy()[rows] > 1]] = True
    starts, ends = (
        np.flatnonzero(is_duplicate[1:] != is_duplicate[:-1]).reshape(-1, 2).T
    )
    span_rows = np.searchsorted(run_offsets, starts, side="right") - 1
    return (
        span_rows,
        starts - run_offsets[span_rows],
        ends - run_offsets[span_rows] + window - 1,
    )


def _find_tied_suffixes(
    data: bytes, suffixes: np.ndarray, groups: np.ndarray, depth: int
) -> np.ndarray:
    """Radix sort suffixes within their ``groups`` by their first ``depth`` bytes, and return those still tied.

    A suffix is dropped as soon as it is unique, and only the groups that a digit splits are reordered.
    """
    digits = _radix_digits(data)
    order = np.argsort(groups)
    suffixes, groups = suffixes[order], groups[order]
    is_group_start = np.r_[True, groups[1:] != groups[:-1], True]
    for position in [
        *range(0, depth - _DIGIT_BYTES, _DIGIT_BYTES),
        depth - _DIGIT_BYTES,
    ]:
        suffixes, is_group_start = _drop_singletons(suffixes, is_group_start)
        digit = digits[suffixes + position]
        split_points = np.flatnonzero((digit[1:] != digit[:-1]) & ~is_group_start[1:-1])
        if len(split_points):
            bounds = np.flatnonzero(is_group_start)
            group_ids = np.unique(
                np.searchsorted(bounds, split_points, side="right") - 1
            )
            sizes = bounds[group_ids + 1] - bounds[group_ids]
            members = concat_ranges(bounds[group_ids], sizes)
            sorted_members = members[
                np.lexsort((digit[members], np.repeat(group_ids, sizes)))
            ]
            suffixes[members], digit[members] = (
                suffixes[sorted_members],
                digit[sorted_members],
            )
            is_group_start[1:-1] |= digit[1:] != digit[:-1]
    return _drop_singletons(suffixes, is_group_start)[0]


def _drop_singletons(
    suffixes: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_tied = ~(is_group_start[:-1] & is_group_start[1:])
    return suffixes[is_tied], np.append(is_group_start[:-1][is_tied], True)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into sorted, maximal spans."""

    def merge(span_lists: pa.Array) -> pa.Array:
        flat_spans = span_lists.flatten()
        rows = span_lists.value_parent_indices().to_numpy()
        starts, ends = (
            np.sort(rows << 32 | flat_spans.field(name).to_numpy())
            for name in ("start", "end")
        )
        gaps = starts[1:] > ends[:-1]
        starts = starts[np.r_[True, gaps]]
        ends = ends[np.r_[gaps, True]]
        merged = pa.StructArray.from_arrays(
            [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(starts >> 32, np.arange(len(span_lists) + 1)), merged
        )

    return F.arrow_udf(merge, SPANS_SCHEMA)(spans)


def _remove_spans(data: Column, spans: Column) -> Column:
    """Remove the byte ranges in ``spans`` from ``data``. The ranges must be sorted and disjoint."""

    def remove_from_text(text: bytes, text_spans: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in text_spans)]
        ends = [*(span["start"] for span in text_spans), len(text)]
        return b"".join(text[start:end] for start, end in zip(starts, ends))

    def remove_from_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        remaining = (
            remove_from_text(text.as_py(), text_spans.as_py())
            for text, text_spans in zip(texts, span_lists)
        )
        return pa.array(remaining, pa.binary(), size=len(texts))

    return F.arrow_udf(remove_from_batch, "binary")(data, spans)
