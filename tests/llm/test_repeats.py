"""Test duplicate substring detection against brute-force sliding window counts."""

import hashlib
import random
import re
from collections import Counter

import pytest

from haulhouse.llm.queries import repeated_passages
from haulhouse.llm.repeats import remove_duplicate_substrings
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    load_sample_table,
    write_corpus,
)
from tests.support import sort_nulls_first, records, collect_tuples


def brute_force_repeats(
    texts: list[str | None], window: int
) -> list[tuple[list[tuple], bytes]]:
    corpus = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[i : i + window])
        for data in corpus
        for i in range(len(data) - window + 1)
    )
    results = []
    for data in corpus:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if counts[hash(data[i : i + window])] > 1:
                duplicate_mask[i : i + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def brute_force_word_repeats(texts: list[str | None], window: int) -> list[list[tuple]]:
    corpus = [tuple(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for text in texts]
    counts = Counter(
        words[i : i + window]
        for words in corpus
        for i in range(len(words) - window + 1)
    )
    results = []
    for words in corpus:
        duplicate_mask = bytearray(len(words))
        for i in range(len(words) - window + 1):
            if counts[words[i : i + window]] > 1:
                duplicate_mask[i : i + window] = b"x" * window
        results.append([match.span() for match in re.finditer(b"x+", duplicate_mask)])
    return results


@pytest.mark.parametrize("window, bucket_runs", [(8, 4096), (21, 4096), (50, 2)])
def test_byte_spans_match_brute_force_regardless_of_bucket_size(
    spark, window, bucket_runs
):
    rng = random.Random(window)
    parts = ["a", "b", "é", "ab" * 9, generate_text(4, 1), generate_text(12, 2)]
    texts = [
        "".join(rng.choices(parts, k=rng.randrange(25))) + generate_text(5, seed)
        for seed in range(120)
    ]
    texts += [
        "z" * window,
        "y" * (window + 1),
        "x" * (window - 1),
        "x" * (window - 1),
        "",
        None,
    ]
    rows = records(
        remove_duplicate_substrings(
            create_documents_df(spark, texts), window, bucket_runs
        ).orderBy("doc_id")
    )
    actual = [
        ([tuple(span.values()) for span in row["removed"]], row["remaining"])
        for row in rows
    ]
    assert actual == brute_force_repeats(texts, window)


def test_digests_match_brute_force_for_sample_long_and_duplicate_rows(spark, tmp_path):
    long_text = generate_text(25_000, "long")
    rows = [
        (row["doc_id"], row["text"])
        for row in load_sample_table("documents", "sf0.001")
    ]
    rows += [
        (900, long_text),
        (901, f"<{long_text[65_300:65_700]}>"),
        (902, f"<{long_text[1000:1399]}>"),
        (None, long_text[-450:]),
    ]
    rows += [(903, generate_text(90, 3))] * 2 + [
        (903, generate_text(90, 4)),
        (None, None),
    ]
    expected = [
        (
            doc_id,
            size := len((text or "").encode()),
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for (doc_id, text), (spans, remaining) in zip(
            rows, brute_force_repeats([text for _, text in rows], 400)
        )
    ]
    word_spans = brute_force_word_repeats([text for _, text in rows], 51)
    expected = [
        (*row, sum(end - start for start, end in spans))
        for row, spans in zip(expected, word_spans)
    ]
    assert collect_tuples(
        repeated_passages(spark, write_corpus(tmp_path, documents=rows))
    ) == sort_nulls_first(expected)
    assert [row[2] for row in expected[-8:-5]] == [850, 400, 0]


def test_counts_repeats_over_fifty_words_even_if_too_short_to_remove(spark, tmp_path):
    over_limit = [f"a{i}" for i in range(51)]
    at_limit = [f"b{i}" for i in range(50)]
    passages = [
        " ".join(over_limit),
        " ".join(over_limit),
        " \n".join(over_limit),
        " ".join(at_limit),
        " ".join(at_limit),
        "",
    ]
    texts = [
        f"{generate_text(80, doc_id)} before{doc_id} {passage} after{doc_id}"
        for doc_id, passage in enumerate(passages)
    ]
    expected = [
        (doc_id, len(text), 0, 0, hashlib.sha256(text.encode()).hexdigest(), word_count)
        for doc_id, (text, word_count) in enumerate(zip(texts, [51, 51, 51, 0, 0, 0]))
    ]
    assert (
        collect_tuples(
            repeated_passages(spark, write_corpus(tmp_path, documents=enumerate(texts)))
        )
        == expected
    )


@pytest.mark.parametrize("words, bucket_runs", [(8, 4096), (51, 2)])
def test_word_spans_match_brute_force_regardless_of_bucket_size(
    spark, words, bucket_runs
):
    rng = random.Random(words)
    parts = [
        "a ",
        "b\t",
        "é\r\n",
        "a\u00a0b ",
        "a b " * 9,
        f"{generate_text(7, 1)} ",
        f"{generate_text(30, 2)}  ",
    ]
    texts = [
        "".join(rng.choices(parts, k=rng.randrange(25))) + generate_text(5, seed)
        for seed in range(120)
    ]
    texts += [
        "z " * words,
        "y " * (words + 1),
        "x " * (words - 1),
        "x " * (words - 1),
        " " * 500,
        "",
        None,
    ]
    result_df = remove_duplicate_substrings(
        create_documents_df(spark, texts), 10_000, bucket_runs, report_words=words
    ).orderBy("doc_id")
    spans = [
        [tuple(span.values()) for span in row["repeated_words"]]
        for row in records(result_df)
    ]
    assert spans == brute_force_word_repeats(texts, words)
