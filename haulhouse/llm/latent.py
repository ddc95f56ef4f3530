"""Latent semantic analysis (LSA) of TF-IDF passages using distributed randomised SVD.

The passage-term matrix is never materialised or shuffled. Each pass tokenises the texts within their
partitions and multiplies their rows by a thin dense matrix, so tasks emit only fixed-size partial sums
(Halko, Martinsson and Tropp, "Finding Structure with Randomness", 2011).
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.llm.batches import (
    map_batches,
    concat_ranges,
    run_starts,
    split_batches_by_bytes,
)
from haulhouse.llm.characters import (
    Alphabet,
    TextChunks,
    WordHasher,
    is_ideograph,
    pieces,
)
from haulhouse.llm.frames import most_frequent, checkpoint_to_parquet

PASSAGE_WORDS = 32

_OVERSAMPLING = 16
_MAX_DAMPING = 12
_SUM_BATCH_SIZE = 2**14

# Stop word threshold: terms that occur in more than 1 in 12 passages of both the corpus and the queries.
_MIN_IDF = 2.5

# IDF smoothing: added to the passage count so that a tiny corpus does not turn every term into a stop word.
_UNSEEN_PASSAGES = 100


class TokenBatch(NamedTuple):
    """Tokens for a batch of text chunks: lowercased alphanumeric runs and single ideographs."""

    pieces: TextChunks
    firsts: np.ndarray  # index of each chunk's first token
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def stretches(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Split chunks into passages of ``length`` tokens. Return each passage's token offset and chunk index."""
        counts = -(-np.diff(self.firsts, append=len(self.hashes)) // length)
        chunk_ids = np.repeat(np.arange(len(counts)), counts)
        return (
            self.firsts[chunk_ids]
            + concat_ranges(np.zeros_like(counts), counts) * length,
            chunk_ids,
        )


class Tokeniser:
    """Tokenises texts into :class:`TokenBatch` objects of bounded size."""

    def __init__(self):
        self._alphabet = Alphabet(
            lambda character: ord(character.lower()[0]) * character.isalnum(), np.uint32
        )
        self._hasher = WordHasher()

    def __call__(
        self, texts: Sequence[str], **chunk_options: int
    ) -> Iterator[TokenBatch]:
        for chunks in pieces(texts, **chunk_options):
            starts, ends, hashes = self._hasher(
                self._alphabet(chunks.points), is_ideograph(chunks.points)
            )
            yield TokenBatch(
                chunks,
                np.searchsorted(starts, chunks.starts),
                starts,
                ends,
                hashes.view(np.int64),
            )

    def hashes(self, text: str) -> np.ndarray:
        """Return the token hashes of a single text, without chunking."""
        return next(self([text], length=len(text) + 1)).hashes


@dataclass(frozen=True)
class LatentSpace:
    """IDF-weighted term vectors. A passage embedding is the sum of its tokens' vectors."""

    terms: pd.Index
    vectors: np.ndarray
    tokeniser: Tokeniser = field(default_factory=Tokeniser, repr=False)

    def embed(self, tokens: TokenBatch, offsets: np.ndarray) -> np.ndarray:
        """Embed the consecutive passages that start at the given token ``offsets``."""
        return _sum_rows(self.vectors, *self._entries(tokens, offsets))

    def gram(self, text_batches: Iterable[Sequence[str]]) -> np.ndarray:
        """Compute ``(A V)^T (A V)``, where ``A`` is the passage-term count matrix and ``V`` the term vectors."""
        total = np.zeros((self.vectors.shape[1],) * 2)
        for tokens in (
            tokens for texts in text_batches for tokens in self.tokeniser(texts)
        ):
            embeddings = self.embed(tokens, tokens.stretches(PASSAGE_WORDS)[0])
            total += embeddings.T @ embeddings
        return total

    def spread(self, text_batches: Iterable[Sequence[str]]) -> np.ndarray:
        """Compute ``A^T (A V)``: for each term, the sum of the embeddings of the passages that contain it."""
        total = np.zeros_like(self.vectors)
        for tokens in (
            tokens for texts in text_batches for tokens in self.tokeniser(texts)
        ):
            term_ids, counts = self._entries(tokens, tokens.stretches(PASSAGE_WORDS)[0])
            embeddings = _sum_rows(self.vectors, term_ids, counts)
            postings = np.sort(
                term_ids << 32 | np.repeat(np.arange(len(counts)), counts)
            )
            starts = run_starts(postings >> 32)
            occurrences = np.diff(starts, append=len(term_ids))
            total[postings[starts] >> 32] += _sum_rows(
                embeddings, postings & 0xFFFFFFFF, occurrences
            )
        return total

    def _entries(
        self, tokens: TokenBatch, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the passages as sparse rows: in-vocabulary term indices and the entry count per passage."""
        term_ids = self.terms.get_indexer(tokens.hashes)
        in_vocab = np.flatnonzero(term_ids >= 0)
        return term_ids[in_vocab], np.diff(
            np.searchsorted(in_vocab, offsets), append=len(in_vocab)
        )


def fit_latent_space(
    corpus: DataFrame,
    queries: Sequence[str],
    rank: int = 96,
    corpus_terms: int = 2048,
    power_iterations: int = 0,
) -> LatentSpace:
    """Fit the top ``rank`` right singular vectors of all TF-IDF passages in ``corpus.text`` and ``queries``.

    The queries get the same total weight as the corpus, so they stay distinguishable at any corpus size.
    The vocabulary is the query terms plus up to ``corpus_terms`` of the most frequent other terms, which
    bounds the size of every matrix collected to the driver. At least one query must contain a token.

    Coordinates are whitened (divided by their singular values) so that a passage's language does not dominate
    its topic. The scaling is clipped, since it would otherwise suppress heavily duplicated items as well.
    """
    texts_df = corpus.select("text").dropna()
    terms, idf, corpus_energy, query_energy = _compute_term_weights(
        texts_df, queries, corpus_terms
    )

    def compute_weighted_product(
        product_fn: Callable[..., np.ndarray], basis: np.ndarray
    ) -> np.ndarray:
        vectors = (idf[:, None] * basis).astype(np.float32, order="C")
        space = LatentSpace(terms, vectors)
        query_product = product_fn(LatentSpace(terms, vectors), [queries])
        corpus_product = _sum_over_tasks(
            texts_df, lambda batches: product_fn(space, batches), query_product.shape
        )
        return corpus_product / corpus_energy + query_product / query_energy

    basis = np.random.default_rng(0).standard_normal(
        (len(terms), min(rank + _OVERSAMPLING, len(terms)))
    )
    for _ in range(1 + power_iterations):
        basis = np.linalg.qr(
            idf[:, None] * compute_weighted_product(LatentSpace.spread, basis)
        ).Q
    eigvals, eigvecs = np.linalg.eigh(compute_weighted_product(LatentSpace.gram, basis))
    min_eigval = max(eigvals[-rank:][0], 1e-4)
    components = (
        basis
        @ eigvecs[:, -rank:]
        / np.sqrt(np.clip(eigvals[-rank:], min_eigval, _MAX_DAMPING * min_eigval))
    )
    return LatentSpace(terms, (idf[:, None] * components).astype(np.float32, order="C"))


class _TermWeights(NamedTuple):
    """The vocabulary, its IDF, and the total squared TF-IDF weight of the corpus and of the queries."""

    terms: pd.Index
    idf: np.ndarray
    corpus_energy: float
    query_energy: float


def _passage_counts(
    tokeniser: Tokeniser, texts: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Count the passages that contain each term. The sentinel term 0 holds the total passage count."""
    passage_terms = []
    for tokens in tokeniser(texts):
        offsets, _ = tokens.stretches(PASSAGE_WORDS)
        padded = np.zeros((len(offsets), PASSAGE_WORDS + 1), np.int64)
        padded[
            np.arange(PASSAGE_WORDS + 1)
            < np.diff(offsets, append=len(tokens.hashes))[:, None]
        ] = tokens.hashes
        padded.sort(axis=1)
        passage_terms += [padded[:, 0], padded[:, 1:][padded[:, 1:] != padded[:, :-1]]]
    return np.unique(np.concatenate(passage_terms), return_counts=True)


def _compute_term_weights(
    texts_df: DataFrame, queries: Sequence[str], corpus_terms: int
) -> _TermWeights:
    """Build the vocabulary and IDF. Rare query terms keep their IDF even if heavily duplicated in the corpus."""
    query_terms, query_counts = _passage_counts(Tokeniser(), queries)

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        tokeniser = Tokeniser()
        query_index = pd.Index(query_terms)
        for texts in _iter_text_batches(batches, 2**23):
            terms, counts = _passage_counts(tokeniser, texts)
            yield terms, query_index.get_indexer(terms) >= 0, counts

    counts_df = map_batches(
        texts_df, count_terms, "term long, asked boolean, passages long"
    )
    counts_df = checkpoint_to_parquet(
        counts_df.groupBy("term", "asked").agg(F.sum("passages").alias("passages"))
    )
    vocab_df = counts_df.filter("asked").union(
        most_frequent(counts_df.filter("NOT asked"), "passages", corpus_terms)
    )
    corpus_counts = vocab_df.toArrow().to_pandas().set_index("term").passages
    freqs = (
        pd.DataFrame(
            {"corpus": corpus_counts, "queries": pd.Series(query_counts, query_terms)}
        )
        .sort_index()
        .fillna(0)
    )
    totals, freqs = freqs.loc[0], freqs.drop(0)
    raw_idf = np.log((totals + _UNSEEN_PASSAGES) / (freqs + 1))
    idf = np.maximum(
        raw_idf.corpus, raw_idf.queries.where(freqs.queries > 0, 0)
    ).to_numpy()
    is_informative = idf >= min(_MIN_IDF, np.median(idf))
    energies = np.maximum(
        idf[is_informative] ** 2 @ freqs.to_numpy()[is_informative], 1
    )
    return _TermWeights(freqs.index[is_informative], idf[is_informative], *energies)


def _iter_text_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = 2**20
) -> Iterator[list[str]]:
    return (
        batch["text"].to_pylist()
        for batch in split_batches_by_bytes(batches, "text", batch_bytes)
    )


def _sum_over_tasks(
    texts_df: DataFrame,
    compute_fn: Callable[[Iterable[list[str]]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the per-task matrices. They are shuffled in slices, and reducers keep a running sum per slice."""

    def emit_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        values = compute_fn(_iter_text_batches(batches)).astype(np.float32).ravel()
        for start in range(0, len(values), _SUM_BATCH_SIZE):
            if (part := values[start : start + _SUM_BATCH_SIZE]).any():
                yield [start], [part.tobytes()]

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        sums = {}
        for batch in batches:
            for start, part in zip(batch["start"].to_pylist(), batch["part"]):
                sums[start] = sums.get(start, np.float64(0)) + np.frombuffer(
                    part.as_buffer(), np.float32
                )
        yield from (([start], [part.tobytes()]) for start, part in sums.items())

    slices_df = map_batches(
        texts_df, emit_slices, "start long, part binary"
    ).repartition("start")
    total = np.zeros(shape)
    for start, part in map_batches(
        slices_df, sum_slices, "start long, part binary"
    ).collect():
        total.ravel()[start : start + _SUM_BATCH_SIZE] = np.frombuffer(part)
    return total


def _sum_rows(
    matrix: np.ndarray, indices: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Compute a segment sum: output row i sums the ``matrix`` rows at the next ``counts[i]`` entries of ``indices``.

    Segments are summed together, longest first, so each step is one gather and one add. Long segments are split.
    """
    if counts.max(initial=0) > PASSAGE_WORDS:
        splits = -(-counts // PASSAGE_WORDS)
        remaining = (
            np.repeat(counts, splits)
            - concat_ranges(np.zeros_like(splits), splits) * PASSAGE_WORDS
        )
        return _sum_rows(
            _sum_rows(matrix, indices, np.minimum(remaining, PASSAGE_WORDS)),
            np.arange(len(remaining)),
            splits,
        )
    order = np.argsort(-counts.astype(np.int8), kind="stable")
    starts = (np.cumsum(counts) - counts)[order]
    sums = np.zeros((len(counts), matrix.shape[1]), matrix.dtype)
    gathered = np.empty_like(sums)
    for step, num_active in enumerate(
        len(counts) - np.cumsum(np.bincount(counts))[:-1]
    ):
        sums[:num_active] += matrix.take(
            indices[starts[:num_active] + step], 0, gathered[:num_active], "clip"
        )
    gathered[order] = sums
    return gathered
