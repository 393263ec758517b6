"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyward.sources.datasets import create_arrow_dataframe

_SYLLABLES = "ba be do fi ga hu ka le mi no pa qui ra se to vu wä xe yo zé".split()
_FUNCTION_WORDS = "the of and to in is".split()

# Column names that the operators use internally.
CLASHING_COLUMNS = """
    kept score size copies digest block start key body row batch tile group shingles token_ids label content page
    n_words n_tokens n_bytes target ticket payload place component_id
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "\x00",
    "naïve 日本語 🙂 é",
    "a b c\u0085d\x1ce",
    "  two  Words\n",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate ``num_words`` synthetic words, about a third of them function words, with random line breaks."""

    def generate_word() -> str:
        return (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.33
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        )

    return "".join(
        generate_word() + (".\n" if rng.random() < 0.03 else " ")
        for _ in range(num_words)
    ).strip()


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, insertions and deletions."""
    words = split_words(text)
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + 1] = split_words(generate_text(rng, rng.randint(0, 2)))
    return " ".join(words)


def make_partitioned_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that expose column name collisions."""
    extra_columns = {name: lit("clash") for name in CLASHING_COLUMNS}
    return (
        create_arrow_dataframe(spark, rows, schema)
        .withColumns(extra_columns)
        .repartition(3)
    )


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame, using each text's index as its ``doc_id``."""
    return make_partitioned_df(spark, list(enumerate(texts)))


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))
