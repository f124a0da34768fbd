"""A smoothed unigram language model, used as a baseline for stronger models."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log10
from xxhash import xxh3_64_intdigest

from lodgelens.llm.batches import to_list
from lodgelens.llm.key_sums import count_keys, sum_over_keys
from lodgelens.llm.words import WHITE_SPACE, split_words
from lodgelens.workspace import materialize

# End-of-text token. Words never contain a space, so it can't collide with one.
_END_TOKEN = b" "


class UnigramModel(NamedTuple):
    """Training token `counts` keyed by 64-bit hash, with the total and distinct token counts.

    Texts are split on ASCII whitespace, A-Z is lowercased, and each text gets one end token.
    """

    counts: DataFrame
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(cls, documents: DataFrame) -> "UnigramModel":
        """Count the tokens in every `text`. A null or empty text contributes only the end token."""
        counts_df = materialize(count_keys(documents, _iter_token_hashes))
        n_tokens, n_distinct = counts_df.agg(F.sum("count"), count("*")).first()
        return cls(counts_df, n_tokens or 0, n_distinct)

    def document_scores(
        self, documents: DataFrame, smoothing: float = 0.1
    ) -> DataFrame:
        """Return `n_tokens`, `n_known` and the log10 probability `unigram_score` per `document`.

        Uses additive smoothing: `smoothing` is added to every count, including that of a single
        class for out-of-vocabulary tokens.
        """
        smoothed_total = self.n_tokens + smoothing * (self.n_distinct + 1)
        sums_df = sum_over_keys(
            documents,
            _iter_token_hashes,
            self.counts.withColumn(
                "value", log10((col("count") + smoothing) / smoothed_total)
            ),
            lambda unseen_df: unseen_df.withColumn(
                "value", lit(math.log10(smoothing / smoothed_total))
            ),
        )
        return sums_df.select(
            "document",
            col("n_keys").alias("n_tokens"),
            (col("n_keys") - col("n_unseen")).alias("n_known"),
            col("total").alias("unigram_score"),
        )


def _iter_token_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    words = split_words(texts, WHITE_SPACE, lower=True)
    dict_encoded = words.values.cast(pa.binary()).dictionary_encode()
    tokens = [*to_list(dict_encoded.dictionary), _END_TOKEN]
    hashes = np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens)).view(
        np.int64
    )
    yield hashes[dict_encoded.indices.to_numpy()], words.bounds
    yield np.full(len(texts), hashes[-1]), np.arange(len(texts) + 1)
