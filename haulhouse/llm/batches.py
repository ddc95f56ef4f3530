"""Helpers for processing rows in Python in bounded Arrow chunks, plus shared NumPy array utilities."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

# Sized so that arrays derived from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 2**18


def make_text_udf(
    func: Callable[[list[str]], Iterable],
    return_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to lists of strings. Nulls are passed as empty strings.

    The UDF is marked nondeterministic only to keep Spark from re-evaluating it for a filter on its result.
    """
    result_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(result_type)

    def apply(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        chunks = (
            texts[chunk_slice].fill_null("").to_pylist()
            for chunk_slice in chunk_slices(sizes, chunk_bytes)
        )
        results = [pa.array(list(func(chunk)), arrow_type) for chunk in chunks]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(apply, result_type).asNondeterministic()


def map_batches(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterable], return_ddl: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain sequences of columns."""
    schema = StructType.fromDDL(return_ddl)
    arrow_schema = to_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in func(batches)
        )

    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable],
    return_ddl: str,
    portion_rows: int,
    sort_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to chunks of about ``portion_rows`` rows, each holding one or more complete groups.

    ``func`` receives a chunk and the start offset of each group, and yields sequences of columns.
    The caller must ensure that group sizes are bounded and that ``group_cols`` contain no nulls.
    """

    def find_group_starts(batch: pa.RecordBatch) -> np.ndarray:
        key_changes = [
            pc.not_equal(batch[name][1:], batch[name][:-1]).to_numpy(
                zero_copy_only=False
            )
            for name in group_cols
        ]
        return np.flatnonzero(np.r_[True, np.any(key_changes, axis=0)])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator:
        pending = []
        for batch in batches:
            for offset in range(0, len(batch), portion_rows):
                chunk = pa.concat_batches([*pending, batch.slice(offset, portion_rows)])
                starts = find_group_starts(chunk)
                pending = [chunk.slice(starts[-1])]
                if len(starts) > 1:
                    yield from func(chunk.slice(0, starts[-1]), starts[:-1])
        for last_group in pending:
            yield from func(last_group, np.zeros(1, np.int64))

    return map_batches(
        df.repartition(*group_cols).sortWithinPartitions(*group_cols, *sort_cols),
        apply,
        return_ddl,
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``chunk_bytes`` bytes of ``column``."""
    for batch in batches:
        yield from (
            batch[chunk_slice]
            for chunk_slice in chunk_slices(
                pc.binary_length(batch[column]).fill_null(0).to_numpy(), chunk_bytes
            )
        )


def chunk_slices(sizes: Sequence[int], limit: int) -> Iterator[slice]:
    """Return consecutive slices covering all items. Excluding its last item, each totals less than ``limit``."""
    weights = np.asarray(sizes, np.int64) + 1
    starts = run_starts((np.cumsum(weights) - weights) // limit)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def run_ids(starts: np.ndarray, length: int) -> np.ndarray:
    """Return the run index for each of ``length`` positions."""
    return np.repeat(np.arange(len(starts)), np.diff(starts, append=length))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
