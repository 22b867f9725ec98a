"""Small synthetic corpora and reference implementations for the operator tests."""

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34",
    "Ünï cödé 🚗\x00 日本語\x1f",
    "a" * 70_000,
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_text(seed: int, n_words: int, alphabet: str = "abcdefghij") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def mutate(
    items: Sequence[str], max_edits: int, alphabet: Sequence[str], rng: random.Random
) -> list[str]:
    """Insert, delete or replace up to ``max_edits`` items."""
    items = list(items)
    for _ in range(max_edits):
        pos = rng.randint(0, len(items))
        items[pos : pos + rng.randint(0, 1)] = rng.choices(
            alphabet, k=rng.randint(0, 1)
        )
    return items


def make_documents_table(rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from ``(doc_id, text[, lang[, source]])`` rows."""
    records = [
        {**dict(zip(DOCUMENT_SCHEMA.names, row)), "n_chars": len(row[1] or "")}
        for row in rows
    ]
    return pa.Table.from_pylist(records, DOCUMENT_SCHEMA)


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_documents_table(rows)).coalesce(2)


def run_sql(data_dir: str, statement: str, **parameters) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.execute(statement, parameters).fetchall()


def levenshtein(first: Sequence, second: Sequence) -> int:
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(second, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]
