"""Synthetic texts, tables and helpers for the corpus tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airshed.plans.definitions import build_sql_definition
from tests.comparison import assert_same_rows, create_df, collect_rows

SYLLABLES = "an ber co del en fa gri hu in ko lé mu nö or pa que ris sto tu ve".split()
COMMON_WORDS = "the of and to in a is that for it".split()


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)

    def generate_word() -> str:
        synthetic_word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        return rng.choice(COMMON_WORDS) if rng.random() < 0.3 else synthetic_word

    lengths = (min(9, num_words - start) for start in range(0, num_words, 9))
    return " ".join(
        " ".join(generate_word() for _ in range(n)).capitalize() + "." for n in lengths
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  words ",
    "É Σ İ ß K",
    "null\x00byte and\x1cseparator\u00a0and\u2003 wide  \u3000 spaces",
    "漢字かな交じり文 🙂🙂 e\u0301",
    "it's they'RE 'll  12345 3.14 <|endoftext|>\n\n\n  x",
    "a" * 5000,
    generate_text(0, 100_000),
]
# Edge-case texts, then duplicate rows, one ID with two different texts, and rows with null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(100, generate_text(1))] * 3,
    (101, generate_text(2)),
    (101, generate_text(3)),
    (None, generate_text(3)),
    (None, generate_text(4)),
    (None, None),
]
# Intermediate and output column names used by the operators, for testing name collisions.
CONFLICTING_COLUMN_NAMES = """
    key content bucket lane count label lot score fingerprint node component kept text_hash row
    number entities kind length piece start ids rest copy word term token rule verdict host rank
""".split()


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, rows, "doc_id long, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def lower_ascii(text: str | None) -> bytes:
    return (text or "").encode().lower()


def assert_matches_sql(result_df: DataFrame, name: str, **tables: DataFrame) -> None:
    """Assert that the rows match the named SQL definition, ignoring extra result columns."""
    with duckdb.connect() as connection:
        for table_name, df in tables.items():
            connection.register(table_name, df.toArrow())
        expected = connection.sql(build_sql_definition(name))
        assert_same_rows(
            collect_rows(result_df.select(*expected.columns)), expected.fetchall()
        )
