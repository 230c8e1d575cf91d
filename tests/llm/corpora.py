"""Small test corpora in invented languages. All text is synthetic."""

import re
from pathlib import Path
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm.text import WORD_PATTERN
from staylake.session import create_local_df

DOCUMENT_COLUMNS = {
    "doc_id": "long",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "long",
}
SYLLABLES = {
    "north": "ka ri to mu ne sa ko li pa vu".split(),
    "south": "esh orb und alt ing ulf ach erz oth ist".split(),
    "east": "жа ми ру те до ля су не во ки".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "key row node group block found score size count kept n_words spans label host part copy a.b".split()


def generate_text(rng: Random, n_words: int, lang: str = "north") -> str:
    """Generate `n_words` random words, twelve per line."""
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples of ID, text and optionally language and source."""
    full_rows = [
        (*row, *("north", "web")[len(row) - 2 :], row[1] and len(row[1]) or None)
        for row in rows
    ]
    return create_local_df(spark, full_rows, DOCUMENT_COLUMNS)


def create_documents_from_texts(
    spark: SparkSession, texts: list[str | None]
) -> DataFrame:
    return documents(spark, list(enumerate(texts)))


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank texts, duplicate rows and IDs, and a text over chunk size."""
    rng = Random(99)
    duplicate_row = (1003, generate_text(rng, 70), "north", "web")
    return [
        (1000, None, "north", "web"),
        (1001, "", None, "web"),
        (1002, " \t\r\n\x0b\x0c", "north", None),
        duplicate_row,
        duplicate_row,
        (1003, generate_text(rng, 80), "north", "web"),
        (None, generate_text(rng, 60), "north", "web"),
        (None, None, None, None),
        (1004, "É 😀 \x00 <A> ß", "south", "web"),
        (1005, generate_text(rng, 160_000), "north", "web"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.create_map(F.lit(name), F.lit(1)).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
        ),
    )


def assert_conflicting_columns_preserved(result: DataFrame, source: DataFrame) -> None:
    assert result.dtypes[: len(source.columns)] == source.dtypes
    assert all(
        row[name] == {name: 1}
        for row in result.drop("text").collect()
        for name in CONFLICTING_COLUMN_NAMES
    )


def run_corpus_sql(data_dir: Path, sql: str) -> list[tuple]:
    """Run DuckDB SQL over the exported corpus and return the rows."""
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
    return connection.execute(sql).fetchall()
