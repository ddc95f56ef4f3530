"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import get_data_dir, create_df

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
}

# Column names used by the operators, which could collide with input columns.
CONFLICTING_COLUMNS = """key document data size count copy copies rate target score quality language leaks licenses secrets spans
personal_data removed remaining fingerprint group component_id node scope identity held_out""".split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu an el in or us".split()


def generate_text(num_words: int, seed: object) -> str:
    """Generate ``num_words`` random words of one to four syllables each."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return create_df(spark, "doc_id long, text string", enumerate(texts))


def load_sample_table(name: str, scale: str = "sf0.01") -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{get_data_dir(scale)}/{name}.parquet").to_pylist()


def write_corpus(
    output_dir: Path, clashing: bool = False, **tables: Iterable[tuple]
) -> str:
    """Write all four tables as Parquet. Omitted tables are empty, and short rows are padded with nulls."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in tables.get(name, [])], schema
        )
        for extra_column in (
            sorted({*CONFLICTING_COLUMNS, "label"} - {*schema.names})
            if clashing
            else []
        ):
            table = table.append_column(extra_column, pa.repeat("theirs", len(table)))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
