"""Small test corpora. All texts, names and identifiers are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farehouse.sources.literals import create_literal_df

SYLLABLES = {
    "en": "th er on an re he in ed nd ha".split(),
    "de": "sch ein ung ver ich ge keit ü zu pf".split(),
    "fr": "eau que ou ai ré è oi ment le ç".split(),
}

# Column names the operators use internally, including one duplicate and a case variant of an input column.
CONFLICTING_COLUMN_NAMES = (
    *"kept kept key size count salt row node part before offset origin copies text_key other_doc_id".split(),
    *"words lines content_hash normalised score spans repeat carried_0 col TEXT".split(),
)


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


EDGE_CASE_DOCS = [
    Doc(1, None),
    Doc(2, "", None, None),
    Doc(3, " \t\n\x0b\x0c\r"),
    Doc(4, "one"),
    Doc(5, "ÄB  Cd\x1fe f\u0085g 😀 𠀀\x00 ▁ <s>", "de", "Ünï"),
    Doc(6, "12 34 -- 56!"),
    Doc(None, generate_text(1, 60)),
    Doc(None, generate_text(2, 60), source=None),
    Doc(7, generate_text(2, 60)),
    Doc(8, generate_text(3, 60), source="books"),
    Doc(8, generate_text(3, 60), source="books"),
    Doc(8, generate_text(4, 60, "fr"), "fr"),
    Doc(9, generate_text(3, 60).replace(" ", " \n")),
    Doc(-10, "\n".join([generate_text(5, 7)] * 6 + ["", " ", " "])),
    Doc(2**62, generate_text(6, 40_000, "de"), "de", "books"),
    Doc(11, "a" * 150_000),
    Doc(12, "la " * 40_000, "fr"),
]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from the rows and append extra columns to test for name collisions."""
    base_df = create_literal_df(spark, rows, StructType.fromDDL(schema))
    return base_df.select(
        "*", *(F.lit("clash").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def create_corpus_df(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    return table(spark, docs, "doc_id long, text string, lang string, source string")


def as_docs(df: DataFrame) -> list[Doc]:
    """Collect a DataFrame as documents, asserting that all columns from `create_corpus_df` are preserved."""
    assert df.columns == [*Doc._fields, *CONFLICTING_COLUMN_NAMES]
    rows = df.collect()
    assert all(set(row[len(Doc._fields) :]) == {"clash"} for row in rows)
    return [Doc(*row[: len(Doc._fields)]) for row in rows]


def read_docs(extract_dir: str) -> list[Doc]:
    return [
        Doc(**row)
        for row in pq.read_table(Path(extract_dir, "documents.parquet"))
        .select(Doc._fields)
        .to_pylist()
    ]
