"""License notice detection using conditional compression.

Text compresses much better with a dictionary that contains the same wording. Each block with a legal
cue word is compressed using each template as a zstandard raw dictionary, and templates are ranked by
bytes saved. Compression cannot distinguish version 2 from version 3, so candidates are then verified
in rank order by word-level alignment. A template is skipped only if it cannot match or cannot outscore
the best match so far. No shuffle is required.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from itertools import pairwise
from typing import NamedTuple

import zstandard
from pyspark.sql import DataFrame

from haulhouse.llm.batches import make_text_udf
from haulhouse.llm.license_texts import CUES, DECISIVE_WORDS, TEMPLATES, LicenseTemplate

NOTICES_SCHEMA = (
    "array<struct<license: string, start: int, end: int, saved_bytes: int, similarity: double,"
    " differences: array<struct<expected: string, found: string>>>>"
)

_WORD = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
_SENTENCE_END = re.compile(
    r"[.!?](?<!\b[vV]\.)\s|\n\s*\n"
)  # "v. 2.0" is not a sentence boundary

# Maximum number of characters a notice can extend without a cue.
_CUE_RADIUS = 400

# Number of words after a match to check for an additional clause.
_CLAUSE_WORDS = 40


class Notice(NamedTuple):
    """A license notice spanning code points ``[start, end)``, with its differences from the template."""

    license: str
    start: int
    end: int
    saved_bytes: int
    similarity: float
    differences: list[tuple[str, str]]


@dataclass
class LicenseScanner:
    """Matches ``templates`` against the text blocks around ``cues``.

    All templates are checked in order of compression rank. A template matches if the fraction of differing
    words is at most ``tolerance``, ignoring case and punctuation, and no version or decisive word differs.
    """

    templates: Sequence[LicenseTemplate] = TEMPLATES
    cues: Sequence[str] = CUES
    tolerance: float = 0.15
    _dictionaries: list["_Dictionary"] = field(
        default_factory=list, init=False, repr=False
    )

    def scan(self, text: str) -> list[Notice]:
        """Return the notices in ``text`` in order. Overlaps resolve to the highest similarity-weighted length."""
        candidates = [
            notice
            for start, end in self._blocks(text)
            for notice in self._notices(text, start, end)
        ]
        notices = []
        for notice in sorted(candidates, key=lambda notice: notice.start):
            if not notices or notice.start >= notices[-1].end:
                notices.append(notice)
            else:
                notices[-1] = max(
                    notices[-1], notice, key=lambda n: (n.end - n.start) * n.similarity
                )
        return notices

    def _blocks(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield spans of sentences with cues. Long spans are split with an overlap longer than any notice."""
        lowered = text.encode(
            "ascii", "replace"
        ).lower()  # unlike str.lower, this preserves character offsets
        offsets = sorted(
            offset
            for cue in self.cues
            for offset in _find_occurrences(lowered, cue.encode())
        )
        if not offsets:
            return
        splits = [
            i
            for i, (prev, curr) in enumerate(pairwise(offsets), 1)
            if curr - prev > _CUE_RADIUS
        ]
        overlap = 2 * max(len(template.text) for template in self.templates)
        for start_idx, end_idx in pairwise([0, *splits, len(offsets)]):
            low, high = max(offsets[start_idx] - _CUE_RADIUS, 0), min(
                offsets[end_idx - 1] + _CUE_RADIUS, len(text)
            )
            start = max(
                [
                    low,
                    *(
                        boundary.end()
                        for boundary in _SENTENCE_END.finditer(
                            text, low, offsets[start_idx]
                        )
                    ),
                ]
            )
            end = (
                boundary.end()
                if (boundary := _SENTENCE_END.search(text, offsets[end_idx - 1], high))
                else high
            )
            for block_start in range(start, max(end - overlap, start + 1), overlap):
                yield block_start, min(block_start + 2 * overlap, end)

    def _notices(self, text: str, start: int, end: int) -> Iterator[Notice]:
        """Yield the best match in a block, then search the remaining text on either side of it."""
        stack = [list(_WORD.finditer(text, start, end))]
        while stack:
            tokens = stack.pop()
            words = [token[0].lower().replace("licence", "license") for token in tokens]
            if best := self._best(words):
                match, dictionary, saved_bytes = best
                span = tokens[match.first].start(), tokens[match.last - 1].end()
                yield Notice(
                    dictionary.license,
                    *span,
                    saved_bytes,
                    match.similarity,
                    match.differences,
                )
                stack += [
                    segment
                    for segment in (tokens[: match.first], tokens[match.last :])
                    if len(segment) > 1
                ]

    def _best(self, words: list[str]) -> tuple["_Alignment", "_Dictionary", int] | None:
        """Return the highest-scoring match, if any. A template's word count is an upper bound on its score."""
        best = None
        best_score = -math.inf
        vocabulary = set(words)
        for entry, saved_bytes in self._ranked(words):
            if len(entry.words) <= best_score or len(
                entry.vocabulary - vocabulary
            ) > self.tolerance * len(entry.words):
                continue
            match = _align(entry.words, words, self.tolerance)
            if (
                match
                and match.score > best_score
                and entry.unless.isdisjoint(words[match.last :][:_CLAUSE_WORDS])
            ):
                best = (match, entry, saved_bytes)
                best_score = match.score
        return best

    def _ranked(self, words: list[str]) -> list[tuple["_Dictionary", int]]:
        """Rank templates by bytes saved, weighted by the fraction of their maximum possible saving.

        Without the weighting, a long template would outrank a one-line notice on common English words alone.
        """
        if (
            not self._dictionaries
        ):  # compressors cannot be pickled, so build them lazily in each task
            self._dictionaries = [
                _Dictionary(LicenseTemplate("", "")),
                *map(_Dictionary, self.templates),
            ]
        data = " ".join(words).encode()
        baseline, *dictionaries = self._dictionaries
        baseline_size = baseline.compressed_size(data)
        savings = [
            (dictionary, baseline_size - dictionary.compressed_size(data))
            for dictionary in dictionaries
        ]
        return sorted(
            savings, key=lambda pair: -pair[1] * abs(pair[1]) / pair[0].own_size
        )


def find_licenses(docs: DataFrame, **options) -> DataFrame:
    """Add a ``licenses`` column listing each :class:`Notice` in ``text``. ``options`` go to :class:`LicenseScanner`.

    Null and empty texts have no notices. Ties between templates are broken by compression savings, then
    by template order. Rows are processed independently, so duplicate rows, null ids and empty input need
    no special handling. An existing ``licenses`` column is overwritten.
    """
    scanner = LicenseScanner(**options)
    return docs.withColumn(
        "licenses",
        make_text_udf(lambda texts: map(scanner.scan, texts), NOTICES_SCHEMA)("text"),
    )


class _Dictionary:
    """A tokenised template and a compressor that uses it as a dictionary."""

    # Zstandard does not match the last bytes of its input or dictionary, so both are padded.
    _TAIL = bytes(range(1, 17))

    def __init__(self, template: LicenseTemplate):
        self.license = template.license
        self.words = _WORD.findall(template.text.lower())
        self.vocabulary = frozenset(self.words)
        self.unless = frozenset(template.unless)
        content = " ".join(self.words).encode()
        raw_dict = zstandard.ZstdCompressionDict(
            content + self._TAIL[::-1], dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compressor = zstandard.ZstdCompressor(level=5, dict_data=raw_dict)
        self.own_size = len(zstandard.compress(content, 5))

    def compressed_size(self, data: bytes) -> int:
        """Return the size in bytes of ``data`` compressed with the template dictionary."""
        return len(self._compressor.compress(bytes(32) + data + self._TAIL))


class _Alignment(NamedTuple):
    score: int
    first: int
    last: int
    similarity: float
    differences: list[tuple[str, str]]


def _find_occurrences(data: bytes, cue: bytes) -> Iterator[int]:
    offset = -1
    while (offset := data.find(cue, offset + 1)) >= 0:
        yield offset


def _align(
    expected: list[str], words: list[str], tolerance: float
) -> _Alignment | None:
    """Align a template with ``words``. Return None if the edits exceed ``tolerance`` or the meaning changes."""
    max_edits = int(tolerance * len(expected))
    blocks = SequenceMatcher(
        None, expected, words, autojunk=False
    ).get_matching_blocks()[:-1]
    splits = [
        i
        for i, (prev, curr) in enumerate(pairwise(blocks), 1)
        if curr.b - prev.b - prev.size > max_edits
    ]
    chains = [
        blocks[start_idx:end_idx]
        for start_idx, end_idx in pairwise([0, *splits, len(blocks)])
    ]
    chain = max(chains, key=lambda chain: sum(block.size for block in chain))
    if not chain:
        return None
    gaps = [
        (expected[prev.a + prev.size : curr.a], words[prev.b + prev.size : curr.b])
        for prev, curr in pairwise(chain)
    ]
    gaps = [
        (expected[: chain[0].a], []),
        *gaps,
        (expected[chain[-1].a + chain[-1].size :], []),
    ]
    start = chain[0].b
    end = chain[-1].b + chain[-1].size
    edits = sum(max(len(deleted), len(inserted)) for deleted, inserted in gaps)
    is_negated = expected[0] == "under" and not {"not", "never"}.isdisjoint(
        words[max(start - 3, 0) : start]
    )
    if edits > max_edits or is_negated or any(_changes_meaning(*gap) for gap in gaps):
        return None
    differences = [
        (" ".join(deleted), " ".join(inserted))
        for deleted, inserted in gaps
        if deleted or inserted
    ]
    score = sum(block.size for block in chain) - edits
    return _Alignment(score, start, end, 1 - edits / len(expected), differences)


def _changes_meaning(expected: list[str], found: list[str]) -> bool:
    """Return whether a difference involves a decisive word or drops a number from the template."""
    missing = set(expected) - set(found)
    return not DECISIVE_WORDS.isdisjoint(set(expected) ^ set(found)) or any(
        word[0].isdigit() for word in missing
    )
