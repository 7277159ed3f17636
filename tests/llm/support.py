"""Test data and helpers for the corpus tests. All texts, addresses and numbers in these tests are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import to_arrow_table, sort_rows, get_query_plan

DOCS_SCHEMA = "doc_id long, text string"
CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}
_SYLLABLES = ("an", "er", "in", "on", "th", "st", "re", "ou", "ly", "ed", "ñe", "ü")


def prose(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
    )


# Null, empty and blank texts, a very long text and a very long word, duplicate rows, and duplicate and null IDs.
EDGE_CASE_DOCS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n"),
    (904, prose(904, 120_000)),
    (905, "x" * 30_000),
    (906, prose(906)),
    (906, prose(906)),
    (906, prose(907)),
    (None, prose(908)),
    (None, None),
    (-5, "ÉCOLE Straße İ 𝒜𝒷 中文 mixed\x00nul\x1c end."),
]


def write_corpus(folder: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    for name, schema in CORPUS_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, ()), StructType.fromDDL(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def run_corpus_sql(corpus_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in CORPUS_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'"
            )
        return sort_rows(connection.sql(sql).fetchall())


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns, plus one whose name needs quoting."""
    return df.withColumns({name: F.lit("extra") for name in (*names, "odd.name")})


def has_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", get_query_plan(df)))
