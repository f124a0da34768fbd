"""Jobs that run each operator over the full tables of a corpus folder with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
)

from lodgelens.llm.bpe import round_trip_texts
from lodgelens.llm.columns import join_on_document_key
from lodgelens.llm.decontamination import decontaminate
from lodgelens.llm.licence_templates import BASE_PHRASES, NOTICES
from lodgelens.llm.licences import LicenceIndex
from lodgelens.llm.line_frequency import apply_quality_rules
from lodgelens.llm.ppm import PpmModel
from lodgelens.llm.simhash import near_duplicate_groups
from lodgelens.llm.tables import read_corpus_table, read_documents
from lodgelens.llm.token_counts import count_tokens
from lodgelens.llm.token_store import TokenStore, write_token_store
from lodgelens.llm.toxicity import fit_chain
from lodgelens.llm.unigram import UnigramModel
from lodgelens.llm.vocabularies import resolve_tokenizer_path
from lodgelens.workspace import working_folder

ENCODING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2


def token_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token ids, then fetch each by key and return its offset and checksum.

    Without an `output_dir`, the store is temporary and lasts only as long as the application.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    store_dir = f"{output_dir}/token_shards" if output_dir else working_folder(spark)
    tokenizer_path = resolve_tokenizer_path(ENCODING_TOKENIZER)
    store = write_token_store(documents, store_dir, tokenizer_path, EOS_TOKEN_ID)
    fetched_df = TokenStore.open(store.folder).fetch(
        documents.select("doc_id"), packed=True
    )
    return fetched_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document on its quality signals and its share of per-source boilerplate."""
    return apply_quality_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        size("removed_lines").cast("long").alias("n_removed_lines"),
        "removed_chars",
        "depleted",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )


def classify_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a classifier chain on `spam` (`quality` of 0) then `toxic`; reject on `toxic` only."""
    categories_df = labels.select(
        "doc_id", (col("quality") == 0).alias("spam"), "toxic"
    )
    chain = fit_chain(documents, categories_df, ["spam", "toxic"])
    return chain.classify(documents, rejecting=["toxic"])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents and predict toxicity for every document."""
    labels = read_corpus_table(spark, data_dir, "labels")
    classified_df = classify_toxicity(read_documents(spark, data_dir), labels)
    return classified_df.select(
        "doc_id", (~col("kept")).alias("toxic"), "kept", "p_toxic", "p_spam"
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and the positions of base phrase matches."""
    documents = read_documents(spark, data_dir)
    scanned_df = LicenceIndex.build(documents, BASE_PHRASES + NOTICES).scan(documents)
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_PHRASES)
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).cast("long").alias("first_word"),
        array_max(base_matches["start"]).cast("long").alias("last_word"),
        array_join(array_sort(array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train PPM and unigram models on a 90% split and score every document with both."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 10 == 0, lit(True))
    train_df = documents.where(~is_held_out)
    unigram_model = UnigramModel.fit(train_df)
    ppm_model = PpmModel.fit(train_df, lower=True)
    scores_df = unigram_model.document_scores(documents).join(
        ppm_model.document_scores(documents), "document"
    )
    return join_on_document_key(documents, scores_df).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(unigram_model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "bits_per_byte",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed a 4,096-token context window."""
    counts_df = count_tokens(
        read_documents(spark, data_dir), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", "over_limit", "n_whole_tokens"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontaminate(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def encode_and_decode(documents: DataFrame) -> DataFrame:
    """Return each document's packed `ids` with SHA-256 digests of the ids and the decoded text."""
    tokenizer_path = resolve_tokenizer_path(ENCODING_TOKENIZER)
    return round_trip_texts(documents, tokenizer_path).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests for comparison with other tokenizers."""
    return encode_and_decode(read_documents(spark, data_dir)).drop("ids")
