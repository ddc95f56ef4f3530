"""Test SimHash fingerprints against a reference implementation and the index against an all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from haulhouse.llm.queries import simhash_groups
from haulhouse.llm.simhash import drop_near_duplicates, build_hamming_forest
from tests.llm.corpus import generate_text, load_sample_table, write_corpus
from tests.support import create_df, collect_tuples


def simhash(text: str | None) -> int:
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    bits = "".join(
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    )
    return sum(
        (2 * bits[63 - bit :: 64].count("1") > len(shingles)) << bit
        for bit in range(64)
    )


def reference_component_labels(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def test_groups_match_brute_force(spark, tmp_path):
    texts = [row["text"] for row in load_sample_table("documents", "sf0.001")]
    texts += [
        None,
        "",
        " \t\n",
        "One",
        "one\x0btwo",
        "É a b\x1cc d e",
        generate_text(170_000, "long"),
    ]
    texts += [
        f"{generate_text(400, 'base')} {generate_text(3, seed)}" for seed in range(30)
    ]
    fingerprints = [simhash(text) for text in texts]
    ids = range(len(texts))
    component_ids = reference_component_labels(
        ids,
        [
            (a, b)
            for a, b in combinations(ids, 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
        ],
    )
    groups_df = simhash_groups(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    assert collect_tuples(groups_df) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in ids
    ]


@pytest.mark.parametrize(
    "distance, cell_rows", [(4, 1000), (4, 10), (1, 1000), (3, 1000), (6, 1000)]
)
def test_hamming_forest_components_match_brute_force(spark, distance, cell_rows):
    rng = random.Random(distance)

    def flip_bits(value: int, num_bits: int, num_positions: int = 64) -> int:
        return value ^ sum(
            1 << bit * 64 // num_positions
            for bit in rng.sample(range(num_positions), num_bits)
        )

    centres = [rng.getrandbits(64) for _ in range(300)]
    fingerprints = {
        *centres,
        *(flip_bits(centre, distance + i % 2) for i, centre in enumerate(centres)),
    }
    fingerprints |= {
        flip_bits(centres[0], rng.randrange(9), num_positions=24) for _ in range(200)
    }
    expected_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    ]
    fingerprints_df = create_df(
        spark,
        "fingerprint long",
        [(value - (value >> 63 << 64),) for value in fingerprints],
    )
    forest = [
        (src % 2**64, dst % 2**64)
        for src, dst in collect_tuples(
            build_hamming_forest(fingerprints_df, distance, cell_rows)
        )
    ]
    assert reference_component_labels(
        fingerprints, forest
    ) == reference_component_labels(fingerprints, expected_edges)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(300, seed) for seed in range(3))
    rows = [
        (2, text_a, "b"),
        (2, text_a, "a"),
        (2, text_a, "a"),
        (5, text_a.upper(), "c"),
        (None, text_a, "d"),
    ]
    rows += [
        (2, text_b, "e"),
        (None, text_c, "f"),
        (None, text_c, "f"),
        (7, None, "g"),
        (8, "", "h"),
    ]
    deduplicated_df = drop_near_duplicates(
        create_df(spark, "doc_id long, text string, key string", rows)
    )
    assert deduplicated_df.columns == ["doc_id", "text", "key"]
    assert collect_tuples(deduplicated_df, "doc_id", "key") == [
        (None, "f"),
        (2, "a"),
        (2, "e"),
        (7, "g"),
    ]
