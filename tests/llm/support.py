"""Helpers for building small synthetic corpora."""

import random
from itertools import product

import duckdb
import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Naïve\u00a0café 日本語 🙂\x00 x",
    "a b " * 40,
]

_SYLLABLES = ("ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo", "wen", "dor", "pla", "é")
_WORDS = ["".join(parts) for n in (1, 2, 3) for parts in product(_SYLLABLES, repeat=n)]
_WEIGHTS = [1 / (rank + 20) for rank in range(len(_WORDS))]


def make_words(seed, count: int) -> list[str]:
    return random.Random(seed).choices(_WORDS, _WEIGHTS, k=count)


def make_prose(seed, count: int = 120) -> str:
    """Generate ``count`` synthetic words as ten-word sentences, one per line."""
    words = make_words(seed, count)
    return "\n".join(
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    )


def make_df(spark, schema: pa.Schema, rows):
    """Create a DataFrame from tuples, padding short tuples with nulls."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(3)


def make_documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text, lang, source)`` tuples."""
    return make_df(spark, DOCUMENT_SCHEMA, rows)


def make_numbered_documents(spark, texts):
    return make_documents(spark, enumerate(texts))


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with those an operator uses internally."""
    return df.selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in (*names, "row", "a.b")]
    )


def run_duckdb(statement: str, **tables) -> pa.Table:
    """Run SQL in DuckDB against Spark DataFrames."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(statement).to_arrow_table()
