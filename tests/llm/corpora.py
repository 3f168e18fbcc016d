"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
import re

import duckdb
import pyarrow as pa

from shelfrank.llm.corpus import TABLES
from tests.support import table

# Edge-case texts that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "\0",
    "123 456",
    "Ünï 𝔘 nbsp İ\x0bV\x1cW",
    "same same",
    "same same",
]

# Input column names that could collide with an operator's internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "size",
    "score",
    "kept",
    "count",
    "spans",
    "digest",
    "host",
    "position",
    "n_words",
    "a.b",
]


def make_documents(spark, texts, langs=("en",), sources=("web",), ids=None):
    """Build a documents table. IDs start at 0 by default; languages and sources are assigned round-robin."""
    rows = [
        (
            doc_id,
            text,
            langs[i % len(langs)],
            sources[i % len(sources)],
            None if text is None else len(text),
        )
        for i, (doc_id, text) in enumerate(zip(ids or range(len(texts)), texts))
    ]
    return table(spark, rows, TABLES["documents"])


def with_conflicting_columns(rows):
    return rows.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def make_random_text(n_words, seed, vocab_size=100_000):
    """Generate a text of random words, each five to seven letters long."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocab_size) for _ in range(n_words))
    return " ".join(
        "".join(random.Random(n).choices("abcdefghij", k=5 + n % 3)) for n in word_ids
    )


def replace_words(text, positions, seed):
    """Replace the words at the given positions with unique placeholders."""
    words = text.split()
    for position in positions:
        words[position] = f"edit{seed}at{position}"
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def run_sql(sql, **tables):
    """Run a SQL query over the given DataFrames in DuckDB and return an Arrow table."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return pa.table(connection.sql(sql))


def get_physical_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()
