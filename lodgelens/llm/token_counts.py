"""Exact token counting that skips BPE merges for words known to encode as a single token."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lodgelens.llm.batches import (
    make_arrow_udf,
    lengths_to_offsets,
    share,
    to_struct_array,
    to_list,
)
from lodgelens.llm.columns import sanitize_text, with_struct_fields
from lodgelens.llm.vocabularies import (
    JsonTokenizer,
    PieceCache,
    PieceTokenizer,
    load_tokenizer,
)


def find_whole_tokens(tokenizer: JsonTokenizer | PieceTokenizer) -> list[str]:
    """Return the vocabulary strings that encode to exactly one token on their own.

    Vocabulary membership is not enough: the merges may produce a different segmentation, and the
    strings of control and byte tokens are treated as plain text. Each string is therefore encoded
    once to check.
    """
    candidates = tokenizer.vocabulary_strings()
    return [
        piece
        for piece, ids in zip(candidates, tokenizer.encode(candidates))
        if len(ids) == 1
    ]


class TokenCounter:
    """Counts whole tokens by lookup and runs BPE merges only on the remaining pre-tokens."""

    def __init__(self, tokenizer_path: str) -> None:
        self.tokenizer = tokenizer = load_tokenizer(tokenizer_path)
        self.whole = pa.array(find_whole_tokens(tokenizer), pa.string())
        self.merged_lengths = PieceCache(
            lambda pieces: list(map(len, tokenizer.encode(pieces)))
        )

    def count(self, texts: pa.Array) -> pa.StructArray:
        """Return `n_bytes`, `n_tokens` and `n_whole_tokens` for each text."""
        pieces = self.tokenizer.cut(texts)
        dict_encoded = pieces.values.dictionary_encode()
        is_whole = pc.is_in(dict_encoded.dictionary, self.whole).to_numpy(
            zero_copy_only=False
        )
        token_counts = np.ones(len(is_whole), np.int64)
        token_counts[~is_whole] = self.merged_lengths(
            to_list(dict_encoded.dictionary.filter(~is_whole))
        )

        def sum_per_text(piece_values: np.ndarray) -> np.ndarray:
            return np.diff(
                lengths_to_offsets(piece_values[dict_encoded.indices.to_numpy()])[
                    pieces.bounds
                ]
            )

        return to_struct_array(
            n_bytes=pc.binary_length(texts).cast(pa.int64()),
            n_tokens=sum_per_text(token_counts),
            n_whole_tokens=sum_per_text(is_whole),
        )


def count_tokens(
    documents: DataFrame, tokenizer_path: str, limit: int = 4096
) -> DataFrame:
    """Count the tokens in each `text`, matching the output of the tokenizer's own library.

    Adds `n_bytes`, `n_tokens`, `n_whole_tokens` (tokens counted without merging) and `over_limit`
    (more than `limit` tokens), replacing existing columns with those names. BOS and EOS tokens are
    not counted, so a null or empty text has zero tokens. Rows are processed independently without a
    shuffle: duplicates are preserved, texts are never truncated, and empty input gives empty output.
    """
    counter = share(documents.sparkSession, TokenCounter(tokenizer_path))
    count_udf = make_arrow_udf(
        lambda texts: counter.value.count(texts),
        "n_bytes long, n_tokens long, n_whole_tokens long",
    )
    with_counts = with_struct_fields(documents, count_udf(sanitize_text()))
    return with_counts.withColumn("over_limit", col("n_tokens") > limit)
