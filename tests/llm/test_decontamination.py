"""Test detection of benchmark items injected into synthetic text, and check search steps against brute force."""

import random
import re

import numpy as np
import pytest

from haulhouse.llm.decontamination import (
    longest_common_subsequence,
    drop_contaminated,
    find_leaks,
)
from haulhouse.llm.latent import Tokeniser, fit_latent_space
from haulhouse.llm.queries import benchmark_leaks
from tests.llm.corpus import create_documents_df, generate_text, load_sample_table
from tests.support import collect_dict, get_data_dir, create_df, collect_tuples


def surround_with_filler(passage: str, seed: object) -> str:
    return f"{generate_text(150, ('before', seed))} {passage} {generate_text(150, ('after', seed))}"


def replace_words(text: str, offsets: set[int], of: int) -> str:
    return " ".join(
        f"new{i}" if i % of in offsets else word for i, word in enumerate(text.split())
    )


def test_longest_common_subsequence_matches_dynamic_programming_reference():
    rng = random.Random(4)
    for _ in range(300):
        left, right = (
            [rng.randrange(5) for _ in range(rng.randrange(40))] for _ in range(2)
        )
        row = [0] * (len(right) + 1)
        for left_token in left:
            prev_row, row = row, [0]
            for i, right_token in enumerate(right):
                row.append(
                    prev_row[i] + 1
                    if left_token == right_token
                    else max(prev_row[i + 1], row[-1])
                )
        assert longest_common_subsequence(left, right) == (row[-1], row.index(row[-1]))


def test_latent_space_spans_passages_when_rank_is_sufficient(spark):
    texts = [" ".join(f"w{topic}x{word}" for word in range(20)) for topic in range(6)]
    space = fit_latent_space(
        create_documents_df(spark, texts[:5] * 4).repartition(3), texts[5:], rank=6
    )
    topics = np.array(
        [np.isin(space.terms, Tokeniser().hashes(text)) for text in texts], float
    )
    basis = np.linalg.qr(space.vectors).Q
    assert topics @ basis @ basis.T == pytest.approx(topics, abs=1e-4)


@pytest.mark.parametrize("block_characters", [2**22, 25_000])
def test_detects_verbatim_paraphrase_answer_and_excerpt_leaks(spark, block_characters):
    items = [generate_text(120 if i == 3 else 40, ("item", i)) for i in range(150)]
    texts = [
        surround_with_filler(items[0].upper().replace(" ", ",\n"), 0),
        surround_with_filler(replace_words(items[1], {2}, of=5), 1),
        surround_with_filler(
            f"{replace_words(items[2], {1, 3}, of=5)} it is answer 2", 2
        ),
        surround_with_filler(" ".join(items[3].split()[40:75]), 3),
        f"{generate_text(45_000, 'long')} {items[4]} {generate_text(45_000, 'long')}",
        surround_with_filler(replace_words(items[2], {1, 3}, of=5), 5),
        surround_with_filler(" ".join(sorted(items[6].split())), 6),
        *(generate_text(300, seed) for seed in range(100)),
        None,
    ]
    rows = [(i, text, f"answer {i}") for i, text in enumerate(items)]
    benchmark = create_df(
        spark,
        "item_id int, text string, answer string",
        rows * 2 + [(200, None, None), (201, "", None)],
    )
    leaks_by_doc = collect_dict(
        find_leaks(
            create_documents_df(spark, texts),
            benchmark,
            block_characters=block_characters,
        ),
        "doc_id",
        "leaks",
    )
    actual = {
        doc_id: [(leak["item_id"], leak["kind"]) for leak in leaks]
        for doc_id, leaks in leaks_by_doc.items()
        if leaks
    }
    expected_kinds = ["verbatim", "paraphrase", "answer", "excerpt", "verbatim"]
    assert actual == {i: [(i, kind)] for i, kind in enumerate(expected_kinds)}
    assert texts[4][leaks_by_doc[4][0]["start"] : leaks_by_doc[4][0]["end"]] == items[4]


def test_drop_contaminated_applies_all_blocks_with_one_block_per_job(spark):
    items = [generate_text(40, ("item", i)) for i in range(30)]
    clean_rows = [
        (None, None),
        (None, ""),
        *((i, generate_text(100, i)) for i in range(20)),
    ]
    contaminated_rows = [(None, surround_with_filler(item, item)) for item in items] * 2
    docs = create_df(
        spark,
        "doc_id long, text string, key int, leaks int",
        [(*row, 1, 2) for row in clean_rows + contaminated_rows],
    )
    benchmark = create_df(spark, "item_id int, text string", enumerate(items))
    clean_docs = drop_contaminated(
        docs, benchmark, block_characters=len("".join(items)) // 3 + 1
    )
    assert (
        clean_docs._jdf.queryExecution().optimizedPlan().toString().count("apply(text")
        == 1
    )
    assert collect_tuples(clean_docs) == [(*row, 1, 2) for row in clean_rows]


def test_detects_reordered_phrases_short_excerpts_and_unsegmented_text(spark):
    rng = random.Random(6)

    def generate_cjk_text(num_chars: int) -> str:
        return "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(num_chars))

    items = [generate_text(40, ("item", i)) for i in range(100)] + [
        generate_cjk_text(30)
    ]
    words = [item.split() for item in items]
    reordered = " ".join(
        word for start in range(35, -1, -5) for word in words[0][start : start + 5]
    )
    texts = [
        surround_with_filler(reordered, 0),
        generate_cjk_text(200) + items[-1] + generate_cjk_text(200),
        surround_with_filler(" ".join(words[2][20:26] + words[2][:6]), 2),
        generate_cjk_text(400),
        *(
            surround_with_filler(" ".join(words[i][i % 27 :][:13]), i)
            for i in range(4, 54)
        ),
    ]
    benchmark = create_df(spark, "item_id int, text string", enumerate(items))
    leaks_by_doc = collect_dict(
        find_leaks(create_documents_df(spark, texts), benchmark), "doc_id", "leaks"
    )
    matches = [
        [
            (leak["kind"], texts[doc_id][leak["start"] : leak["end"]])
            for leak in leaks_by_doc[doc_id]
        ]
        for doc_id in range(4)
    ]
    assert matches == [[("reordered", reordered)], [("verbatim", items[-1])], [], []]
    assert (
        sum(
            [leak["item_id"] for leak in leaks_by_doc[doc_id]] == [doc_id]
            for doc_id in range(4, 54)
        )
        >= 45
    )


@pytest.mark.parametrize("other_items", [0, 150])
def test_detects_short_item_with_high_document_frequency(spark, other_items):
    item = generate_text(12, "popular")
    texts = [
        f"{generate_text(20 + seed % 17, seed)} {item * (seed % 3 == 0)} {generate_text(20, -seed)}"
        for seed in range(600)
    ]
    rows = [
        (None, item),
        *((str(i), generate_text(40, ("item", i))) for i in range(other_items)),
    ]
    result = find_leaks(
        create_documents_df(spark, texts),
        create_df(spark, "item_id string, text string", rows),
    )
    assert {
        doc_id
        for doc_id, leaks in collect_dict(result, "doc_id", "leaks").items()
        if leaks
    } == set(range(0, 600, 3))


def test_sample_contamination_flags_match_13_gram_overlap(spark):
    def get_word_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(get_word_ngrams(row["text"]) for row in load_sample_table("benchmark"))
    )
    expected = {
        row["doc_id"]: bool(get_word_ngrams(row["text"]) & benchmark_ngrams)
        for row in load_sample_table("documents")
    }
    assert (
        collect_dict(
            benchmark_leaks(spark, get_data_dir("sf0.01")), "doc_id", "contaminated"
        )
        == expected
    )
