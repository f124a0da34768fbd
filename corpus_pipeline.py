"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage takes a session, the previous stage's output and the corpus directory. All stages but the
last preserve the input columns, including extra columns of any name. The quality rules drop null
and empty texts and near-duplicate removal drops duplicate rows, but every stage also accepts such
input when run on its own. Long texts are not truncated, and empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from lodgelens.llm.decontamination import decontaminate
from lodgelens.llm.jobs import classify_toxicity, encode_and_decode
from lodgelens.llm.line_frequency import apply_quality_rules
from lodgelens.llm.simhash import drop_near_duplicates
from lodgelens.llm.tables import read_corpus_table, read_documents
from lodgelens.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the labelled documents."""
    classified_df = classify_toxicity(
        _wrap_rows(docs), read_corpus_table(spark, sf_dir, "labels")
    )
    return classified_df.where("kept").select("original.*")


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and drop documents that are short, repetitive or lose too much text."""
    return _unwrap_cleaned_rows(
        apply_quality_rules(_wrap_rows(docs, "source")).where("kept")
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest."""
    scanned_df = decontaminate(
        _wrap_rows(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _unwrap_cleaned_rows(scanned_df.where(~col("contaminated")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token `ids`, packed as little-endian uint32, and their digests."""
    return encode_and_decode(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_poor),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_benchmark_text),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the corpus, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_rows(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select an operator's inputs and nest the row in `original` so outputs can't overwrite it."""
    return docs.select("doc_id", "text", *extra_columns, struct("*").alias("original"))


def _unwrap_cleaned_rows(result_df: DataFrame) -> DataFrame:
    """Restore the original rows with `clean_text` as `text`, updating `n_chars` if it changed."""
    row = col("original").withField("text", col("clean_text"))
    if "n_chars" in result_df.schema["original"].dataType.names:
        text_changed = col("clean_text") != col("text")
        length = when(text_changed, F.length("clean_text")).otherwise(
            col("original.n_chars")
        )
        row = row.withField("n_chars", length)
    return result_df.select(row.alias("cleaned")).select("cleaned.*")
