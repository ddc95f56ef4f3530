"""Detect benchmark contamination in a corpus, including paraphrased items.

Documents and items are split into overlapping passages and compared by cosine similarity in a latent
semantic space (see :mod:`haulhouse.llm.latent`). Each candidate is then verified at the token level,
using its longest common subsequence (LCS) with the item, the presence of the item's answer nearby,
and n-gram overlap to catch reordered phrases.

The benchmark is shipped to the executors in bounded blocks, at most one per job. The search does not
shuffle text; only a multi-block benchmark needs a single join to combine the results.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.llm.batches import CHUNK_BYTES, make_text_udf
from haulhouse.llm.frames import digest, checkpoint_to_parquet
from haulhouse.llm.latent import (
    PASSAGE_WORDS,
    LatentSpace,
    Tokeniser,
    TokenBatch,
    fit_latent_space,
)

_STRIDE = PASSAGE_WORDS // 2
_CLOSING_WORDS = 3
_QUERY_BATCH_SIZE = 2048


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for candidate retrieval and leak verification.

    A passage is a candidate if its cosine similarity to an item passage is at least ``min_cosine`` and its
    projection onto that passage's vector is at least ``min_reach`` of the vector's norm. Without the projection
    check, a single shared rare word would be enough to match.

    A candidate is a leak if any of the following holds:

    - ``min_share`` of the item's words appear in order within a window under twice the item's length.
    - ``min_share_with_answer`` of them do, and the answer is also present.
    - ``min_share`` of them appear in phrases of at least ``phrase_words`` words, in any order.
    - ``excerpt_words`` consecutive words match exactly.

    Items with fewer than ``min_item_words`` words are too short to be conclusive and are skipped.
    """

    min_cosine: float = 0.35
    min_reach: float = 0.3
    min_share: float = 0.7
    min_share_with_answer: float = 0.5
    phrase_words: int = 4
    excerpt_words: int = 13
    min_item_words: int = 5


class Leak(NamedTuple):
    """A benchmark item matched in a document, spanning code points ``start`` to ``end`` (exclusive)."""

    item_id: Any
    kind: str  # verbatim, paraphrase, answer, reordered or excerpt
    share: float  # fraction of the item's words in the longest common subsequence
    answer_found: bool
    cosine: float
    start: int
    end: int


def find_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Add a ``leaks`` column with the best :class:`Leak` per item found in ``text``, by descending ``share``.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer``, which defaults to the item's last three words.
    Matching ignores case and punctuation. Options are ``rules`` (:class:`LeakRules`), ``block_characters``
    (the approximate size of a benchmark block; each block gets its own latent space, fitted on all of ``docs``)
    and those of :func:`fit_latent_space`.

    Null or empty documents and items never match. Duplicate items count once, while duplicate documents
    each get a result. An empty benchmark yields no leaks, and empty ``docs`` yields no rows.
    An existing ``leaks`` column is replaced.
    """
    input_df = docs.drop("leaks")
    searched_df, leaks = _search_benchmark_blocks(input_df, benchmark, **options)
    return searched_df.select(input_df["*"], leaks.alias("leaks"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs`` in which :func:`find_leaks` finds no leaks, unchanged."""
    searched_df, leaks = _search_benchmark_blocks(docs, benchmark, **options)
    return searched_df.filter(F.size(leaks) == 0).select(docs["*"])


def _search_benchmark_blocks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    block_characters: int = 2**22,
    **space_options: int,
) -> tuple[DataFrame, Column]:
    """Return ``docs`` joined to the results of all but the last block, and an expression for all of a row's leaks."""
    answer = (
        F.col("answer").cast("string")
        if "answer" in benchmark.columns
        else F.lit(None).cast("string")
    )
    items_df = (
        benchmark.select("item_id", "text", answer.alias("answer"))
        .dropna(subset="text")
        .distinct()
    )
    return_type = (
        f"array<struct<item_id: {items_df.schema['item_id'].dataType.simpleString()}, kind: string, share: double,"
        " answer_found: boolean, cosine: double, start: int, end: int>>"
    )
    empty_leaks = F.array().cast(return_type)
    previous_df, leaks = None, empty_leaks
    for block_idx, block in enumerate(
        _blocks(items_df, block_characters, max(rules.min_item_words, 1))
    ):
        if block_idx:
            previous_df = _checkpoint_findings(docs, leaks, previous_df)
        index = _BenchmarkIndex(
            fit_latent_space(docs, [item.text for item in block], **space_options),
            block,
            rules,
        )
        leaks = make_text_udf(index, return_type, 4 * CHUNK_BYTES)("text")
    if previous_df is not None:
        docs = docs.join(previous_df, digest("text") == previous_df["key"], "left")
        leaks = F.concat(F.coalesce(previous_df["leaks"], empty_leaks), leaks)
    return docs, F.array_sort(
        leaks, lambda left, right: F.signum(right["share"] - left["share"]).cast("int")
    )


def _blocks(
    items_df: DataFrame, block_characters: int, min_words: int
) -> Iterator[list["_Item"]]:
    """Yield the items with at least ``min_words`` words, collecting one block at a time to the driver."""
    total_chars = (
        items_df.agg(F.sum(F.length(F.concat_ws("", "text", "answer")))).first()[0] or 0
    )
    num_blocks = math.ceil(total_chars / block_characters)
    tokeniser = Tokeniser()
    for block_idx in range(num_blocks):
        rows = items_df.filter(
            F.pmod(F.xxhash64(*items_df.columns), num_blocks) == block_idx
        ).collect()
        items = [_Item.of(tokeniser, *row) for row in sorted(rows, key=repr)]
        if valid_items := [item for item in items if len(item.words) >= min_words]:
            yield valid_items


def _checkpoint_findings(
    docs: DataFrame, leaks: Column, previous_df: DataFrame | None
) -> DataFrame:
    """Merge a block's ``leaks`` with ``previous_df`` and checkpoint one row per contaminated text, keyed by digest."""
    matches_df = docs.select("text", leaks.alias("leaks")).filter("size(leaks) > 0")
    deduplicated_df = matches_df.groupBy(digest("text").alias("key")).agg(
        F.max("leaks").alias("leaks")
    )
    combined_df = (
        deduplicated_df
        if previous_df is None
        else deduplicated_df.unionByName(previous_df)
    )
    return checkpoint_to_parquet(
        combined_df.groupBy("key").agg(
            F.flatten(F.sort_array(F.collect_list("leaks"))).alias("leaks")
        )
    )


def longest_common_subsequence(
    first: Sequence[int], second: Sequence[int]
) -> tuple[int, int]:
    """Return the LCS length and the length of the shortest prefix of ``second`` that achieves it.

    Uses the bit-parallel algorithm (Hyyrö, 2004): a DP row is packed into an integer, so each token takes one step.
    """
    position_masks = {}
    for pos, token in enumerate(first):
        position_masks[token] = position_masks.get(token, 0) | 1 << pos
    full_mask = row = (1 << len(first)) - 1
    lcs_length = prefix_length = 0
    for consumed, token in enumerate(second, 1):
        if matched := row & position_masks.get(token, 0):
            row = (row + matched) | (row - matched)
            if row > full_mask:
                row = row & full_mask
                lcs_length = lcs_length + 1
                prefix_length = consumed
    return lcs_length, prefix_length


class _Item(NamedTuple):
    item_id: Any
    text: str
    words: list[int]
    answer: tuple[int, ...]

    @classmethod
    def of(
        cls, tokeniser: Tokeniser, item_id: Any, text: str, answer: str | None
    ) -> "_Item":
        words = tokeniser.hashes(text).tolist()
        return cls(
            item_id,
            text,
            words,
            tuple(tokeniser.hashes(answer or "").tolist() or words[-_CLOSING_WORDS:]),
        )


class _BenchmarkIndex:
    """Search index over the normalised passage embeddings of one benchmark block."""

    def __init__(self, space: LatentSpace, items: list[_Item], rules: LeakRules):
        self._space = space
        self._items = items
        self._rules = rules
        self._longest = max(len(item.text) for item in items)
        self._shortest_quote = min(rules.phrase_words, rules.excerpt_words)
        parts = []
        for tokens in Tokeniser()([item.text for item in items], length=self._longest):
            vectors, starts, piece_ids = self._passages(tokens)
            parts.append(
                (
                    vectors,
                    tokens.pieces.rows[piece_ids],
                    starts - tokens.firsts[piece_ids],
                )
            )
        vectors, self._owners, self._offsets = map(np.concatenate, zip(*parts))
        self._lengths = np.maximum(np.linalg.norm(vectors, axis=1), 1e-12)
        self._directions = vectors / self._lengths[:, None]

    def __call__(self, texts: list[str]) -> Iterator[list[Leak]]:
        best_leaks = [{} for _ in texts]
        for tokens in self._space.tokeniser(texts, overlap=2 * self._longest):
            bounds = [*tokens.firsts.tolist(), len(tokens.hashes)]
            ranked_candidates = sorted(
                self._candidates(tokens).items(), key=lambda candidate: -candidate[1]
            )
            for (piece_id, item_idx, item_start), cosine in ranked_candidates:
                doc_leaks = best_leaks[tokens.pieces.rows[piece_id]]
                best_share = doc_leaks[item_idx].share if item_idx in doc_leaks else 0.0
                if best_share < 1.0 and (
                    leak := self._check(
                        tokens,
                        bounds[piece_id : piece_id + 2],
                        item_idx,
                        item_start,
                        cosine,
                    )
                ):
                    offset = int(
                        tokens.pieces.offsets[piece_id] - tokens.pieces.starts[piece_id]
                    )
                    if leak.share > best_share:
                        doc_leaks[item_idx] = leak._replace(
                            start=leak.start + offset, end=leak.end + offset
                        )
        return (
            [doc_leaks[item_idx] for item_idx in sorted(doc_leaks)]
            for doc_leaks in best_leaks
        )

    @cached_property
    def _phrases(self) -> list[set[tuple[int, ...]]]:
        """Per-item n-gram sets that prefilter reordered and excerpt matches. Computed lazily in each task."""
        return [set(_ngrams(item.words, self._shortest_quote)) for item in self._items]

    def _passages(
        self, tokens: TokenBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the embedding, start token and piece index of each passage, with 50% overlap between passages."""
        starts, piece_ids = tokens.stretches(_STRIDE)
        vectors = self._space.embed(tokens, starts)
        vectors[:-1] += vectors[1:] * (piece_ids[1:] == piece_ids[:-1])[:, None]
        is_first = starts == tokens.firsts[piece_ids]
        is_last = np.diff(piece_ids, append=-1) != 0
        keep_mask = is_first | ~is_last
        return vectors[keep_mask], starts[keep_mask], piece_ids[keep_mask]

    def _candidates(self, tokens: TokenBatch) -> dict[tuple[int, int, int], float]:
        """Return the best cosine similarity per (piece, item, estimated start token rounded down to a stride)."""
        vectors, starts, piece_ids = self._passages(tokens)
        candidates = {}
        for batch_start in range(0, len(self._lengths), _QUERY_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _QUERY_BATCH_SIZE)
            projections = vectors @ self._directions[batch].T
            match_indices = np.flatnonzero(
                projections >= self._rules.min_reach * self._lengths[batch]
            )
            passages, queries = np.divmod(match_indices, projections.shape[1])
            cosines = projections[passages, queries] / np.linalg.norm(
                vectors[passages], axis=1
            )
            start_strides = (
                starts[passages]
                - self._offsets[batch][queries]
                - tokens.firsts[piece_ids[passages]]
            ) // _STRIDE
            keys = zip(
                piece_ids[passages].tolist(),
                self._owners[batch][queries].tolist(),
                (start_strides * _STRIDE).tolist(),
            )
            for key, cosine in zip(keys, cosines.tolist()):
                if cosine >= candidates.get(key, self._rules.min_cosine):
                    candidates[key] = cosine
        return candidates

    def _check(
        self,
        tokens: TokenBatch,
        bounds: list[int],
        item_idx: int,
        item_start: int,
        cosine: float,
    ) -> Leak | None:
        """Verify a candidate by aligning the item with the tokens around ``item_start``, relative to ``bounds[0]``.

        Most candidates only share a topic with the item, so exact upper bounds on the LCS prune them before alignment.
        """
        item, rules = self._items[item_idx], self._rules
        item_length = len(item.words)
        margin = PASSAGE_WORDS + _STRIDE + item_length // 2
        region_start = bounds[0] + max(item_start - margin, 0)
        region = tokens.hashes[
            region_start : min(
                bounds[0] + item_start + item_length + margin + len(item.answer),
                bounds[1],
            )
        ].tolist()

        vocabulary = set(region)
        overlap = sum(map(vocabulary.__contains__, item.words))
        if overlap < min(
            rules.min_share_with_answer * item_length, rules.excerpt_words
        ):
            return None
        has_shared_ngram = not self._phrases[item_idx].isdisjoint(
            _ngrams(region, self._shortest_quote)
        )
        is_reordered = (
            has_shared_ngram
            and len(_shared_ngram_positions(item.words, region, rules.phrase_words))
            / item_length
            >= rules.min_share
        )
        is_excerpt = has_shared_ngram and bool(
            _shared_ngram_positions(item.words, region, rules.excerpt_words)
        )
        if not (is_reordered or is_excerpt):
            has_answer = vocabulary.issuperset(item.answer) and item.answer in _ngrams(
                region, len(item.answer)
            )
            threshold = rules.min_share_with_answer if has_answer else rules.min_share
            if (
                overlap / item_length < threshold
                or longest_common_subsequence(item.words, region)[0] / item_length
                < threshold
            ):
                return None

        lcs_length, start, end = _find_best_lcs_window(item.words, region)
        share = lcs_length / item_length
        answer_found = item.answer in _ngrams(
            region[start : end + _STRIDE + len(item.answer)], len(item.answer)
        )
        if share >= rules.min_share:
            kind = (
                "verbatim" if lcs_length == item_length == end - start else "paraphrase"
            )
        elif answer_found and share >= rules.min_share_with_answer:
            kind = "answer"
        elif is_reordered:
            positions = _shared_ngram_positions(region, item.words, rules.phrase_words)
            kind = "reordered"
            start = min(positions)
            end = max(positions) + 1
        elif is_excerpt:
            kind = "excerpt"
        else:
            return None
        span = int(tokens.starts[region_start + start]), int(
            tokens.ends[region_start + end - 1]
        )
        return Leak(item.item_id, kind, share, answer_found, round(cosine, 3), *span)


def _find_best_lcs_window(
    item_words: list[int], region: list[int]
) -> tuple[int, int, int]:
    """Return the length, start and end of the best LCS over sliding windows under twice the item's length."""
    vocabulary = set(item_words)
    best_length = 0
    best_start = 0
    best_end = 0
    for start in range(0, len(region), -(-len(item_words) // 4)):
        window = region[start : start + len(item_words) * 7 // 4]
        if sum(map(vocabulary.__contains__, window)) > best_length:
            lcs_length, prefix_length = longest_common_subsequence(item_words, window)
            if lcs_length > best_length:
                best_length = lcs_length
                best_end = start + prefix_length
                best_start = (
                    best_end
                    - longest_common_subsequence(
                        item_words[::-1], window[prefix_length - 1 :: -1]
                    )[1]
                )
    return best_length, best_start, best_end


def _shared_ngram_positions(
    words: list[int], other_words: list[int], n: int
) -> set[int]:
    """Return the positions in ``words`` covered by an n-gram that also occurs in ``other_words``."""
    other_ngrams = set(_ngrams(other_words, n))
    indexed_ngrams = enumerate(_ngrams(words, n))
    return {
        pos
        for start, ngram in indexed_ngrams
        if ngram in other_ngrams
        for pos in range(start, start + n)
    }


def _ngrams(words: list[int], n: int) -> Iterator[tuple[int, ...]]:
    return zip(*[words[offset:] for offset in range(n)])
