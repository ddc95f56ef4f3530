"""Test that each pipeline stage filters or transforms the output of the previous stage."""

import re

import corpus_pipeline
from haulhouse.llm.frames import checkpoint_to_parquet
from haulhouse.llm.queries import read_table
from tests.llm.corpus import SCHEMAS, load_sample_table
from tests.llm.test_personal_data import by_pattern
from tests.support import collect_dict, get_data_dir


def test_each_stage_output_on_sample_documents(spark):
    data_dir = get_data_dir("sf0.01")
    stage_dfs = [read_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(checkpoint_to_parquet(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.columns == SCHEMAS["documents"].names for df in stage_dfs[:-1])
    raw, filtered, deduplicated, decontaminated, redacted, mixed = (
        collect_dict(df, "doc_id", "text") for df in stage_dfs
    )

    low_quality_ids = {
        doc_id
        for doc_id, text in raw.items()
        if re.search(r"!! |\| |[#$%&*]{3}|( \S+)\1{7}", text)
    }
    assert filtered.items() <= raw.items() and len(
        low_quality_ids ^ (raw.keys() - filtered.keys())
    ) <= 0.01 * len(raw)

    assert deduplicated.items() < filtered.items() and len(
        set(deduplicated.values())
    ) == len(deduplicated) > 0.8 * len(filtered)

    benchmark_items = [row["text"] for row in load_sample_table("benchmark")]
    contaminated_ids = {
        doc_id
        for doc_id, text in deduplicated.items()
        if any(item in text for item in benchmark_items)
    }
    assert deduplicated.keys() - decontaminated.keys() == contaminated_ids != set()

    assert redacted.keys() == decontaminated.keys() and not any(
        map(by_pattern, redacted.values())
    )
    assert all(
        redacted[doc_id] == text
        for doc_id, text in decontaminated.items()
        if not re.search("[0-9@]", text)
    )
    assert stage_dfs[4].filter("n_chars <> length(text)").isEmpty()

    word_counts = [
        sum(len(row.text.split()) for row in df.collect()) for df in stage_dfs[-2:]
    ]
    assert (
        mixed.items() <= redacted.items()
        and 1.47 < word_counts[1] / word_counts[0] < 1.53
    )
