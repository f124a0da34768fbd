"""Small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    " lead and trail \n",
    "It's we'll I'M 12345 3.14 x_y-z",
    "ΟΔΟΣ İstanbul STRAßE Ǆ K",
    "e\u0301 a \u0301b\u00a0 c\u2003  \u3000d \x1c e\x85 f",
    "日本語のテキスト 🙂👍🏽 \x00 � \U0010ffff",
    "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|> <s></s><unk> <0x41> ▁ ▁▁x ▁ y </w>",
    "line;\r\n\r\n        indented\n" + " " * 40 + "far",
    "a" * 301 + " " + "ab" * 200 + " " + "!" * 99,
]


def random_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate random words without digits. Texts from different seeds share no long passage."""
    word_ids = random.Random(seed).choices(range(vocab_size), k=n_words)
    return " ".join(map(str, word_ids)).translate(
        str.maketrans("0123456789", "aeioustnrl")
    )


# Several times larger than the amount of text a task processes at once.
LONG_TEXT = "\n".join([random_text(1000, 60_000)] * 16) + " the very end"


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame of documents from a single source, with ids starting at 0."""
    rows = [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    return table(spark, "doc_id long, text string, source string", rows)


def make_edge_case_documents(
    spark: SparkSession, texts: list[str | None], *colliding_columns: str
) -> DataFrame:
    """Create `documents` with extra columns, plus two duplicates and a null-id copy of the last."""
    rows = [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    rows += [rows[-1], rows[-1], (None, texts[-1], None)]
    extra_columns = {
        name: lit("mine") for name in ("_spare", "document", "a.b", *colliding_columns)
    }
    return table(spark, "doc_id long, text string, source string", rows).withColumns(
        extra_columns
    )


def write_corpus(corpus_dir: Path, **tables: DataFrame | pa.Table) -> str:
    """Write each table to `corpus_dir` as a Parquet file and return the directory path."""
    for name, data in tables.items():
        data = data.toArrow() if isinstance(data, DataFrame) else data
        pq.write_table(data, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def read_sample_texts(data_dir: Path) -> dict[int, str]:
    """Return the texts in a sample directory, keyed by document id."""
    rows = pq.read_table(data_dir / "documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def run_reference_sql(query: str, data_dir: Path | str) -> list[dict]:
    """Run a reference SQL query in DuckDB over a corpus directory and return its rows."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    result = connection.execute(query)
    columns = [column for column, *_ in result.description]
    return [dict(zip(columns, row)) for row in result.fetchall()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of `df` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
