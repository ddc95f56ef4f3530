"""Represent texts as code point arrays for vectorised tokenisation of whole batches."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from haulhouse.llm.batches import CHUNK_BYTES, chunk_slices

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers."""
    mixed = values * np.uint64(GOLDEN_RATIO_64)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(GOLDEN_RATIO_64)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def is_ideograph(code_points: np.ndarray) -> np.ndarray:
    """Return a mask of code points in the blocks and planes of CJK ideographs, which are written without spaces."""
    return (code_points >= 0x3400) & (
        (code_points <= 0x9FFF) | (code_points >= 0x20000)
    )


class TextChunks(NamedTuple):
    """Text chunks concatenated into one code point array, with a space before each chunk and after the last."""

    points: np.ndarray
    starts: np.ndarray  # start index of each chunk in ``points``
    rows: np.ndarray  # index of each chunk's source text
    offsets: np.ndarray  # start offset of each chunk in its source text


def pieces(
    texts: Sequence[str],
    length: int = CHUNK_BYTES,
    overlap: int = 0,
    portion: int = CHUNK_BYTES,
    gap: int = 1,
) -> Iterator[TextChunks]:
    """Split texts evenly into chunks of at most ``length`` characters, in batches of about ``portion`` characters.

    Every text produces at least one chunk, and each chunk extends a further ``overlap`` characters into the next.
    ``gap`` is the number of spaces before each chunk. Array sizes stay bounded regardless of text length.
    """
    spans = []
    for row, text in enumerate(texts):
        num_chunks = max(1, -(-len(text) // length))
        stride = -(-len(text) // num_chunks)
        spans += [
            (row, stride * i, min(stride * (i + 1) + overlap, len(text)))
            for i in range(num_chunks)
        ]
    rows, offsets, ends = np.array(spans, np.int64).reshape(-1, 3).T
    sizes = np.maximum(ends - offsets, 0)
    separator = " " * gap
    for batch_slice in chunk_slices(sizes + gap, portion):
        joined = (
            separator
            + separator.join(
                [texts[row][start:end] for row, start, end in spans[batch_slice]]
            )
            + " "
        )
        starts = np.cumsum(sizes[batch_slice] + gap) - sizes[batch_slice]
        yield TextChunks(
            np.frombuffer(joined.encode("utf-32-le"), np.uint32),
            starts,
            rows[batch_slice],
            offsets[batch_slice],
        )


class Alphabet:
    """Maps code points to symbols using a lookup table that grows on demand."""

    def __init__(self, symbol_of: Callable[[str], int], dtype: type):
        self._symbol_of = symbol_of
        self._table = np.empty(0, dtype)

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        missing = range(len(self._table), int(code_points.max()) + 1)
        if missing:
            new_symbols = np.fromiter(
                map(self._symbol_of, map(chr, missing)), self._table.dtype
            )
            self._table = np.concatenate([self._table, new_symbols])
        return self._table.take(code_points)


class WordHasher:
    """Splits symbols into words (runs of non-zero symbols) and computes a 64-bit polynomial hash of each."""

    def __init__(self):
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def __call__(
        self, symbols: np.ndarray, is_standalone: np.ndarray | None = None
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and hash of every word. ``symbols`` must begin and end with 0.

        Symbols flagged in the ``is_standalone`` mask are treated as single-symbol words.
        """
        if len(symbols) > len(self._powers):
            self._powers = np.cumprod(
                np.full(2 * len(symbols), GOLDEN_RATIO_64, np.uint64)
            )
            self._inverse_powers = np.cumprod(
                np.full(2 * len(symbols), pow(GOLDEN_RATIO_64, -1, 2**64), np.uint64)
            )
        in_word = symbols != 0
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        if is_standalone is not None and is_standalone.any():
            splits = np.flatnonzero(
                in_word[1:] & in_word[:-1] & (is_standalone[1:] | is_standalone[:-1])
            )
            boundaries = np.sort(np.concatenate([boundaries, splits, splits]))
        before_idx = boundaries[::2]
        last_idx = boundaries[1::2]
        prefix_sums = symbols * self._powers[: len(symbols)]
        np.cumsum(prefix_sums, out=prefix_sums)
        return (
            before_idx + 1,
            last_idx + 1,
            mix64(
                (prefix_sums[last_idx] - prefix_sums[before_idx])
                * self._inverse_powers[before_idx]
            ),
        )
