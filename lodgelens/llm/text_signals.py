"""Per-document text quality signals: length, symbol counts and repetition."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lodgelens.llm.batches import (
    make_arrow_udf,
    lengths_to_offsets,
    to_struct_array,
    to_list,
)
from lodgelens.llm.columns import sanitize_text, with_struct_fields
from lodgelens.llm.words import WHITE_SPACE, TokenizedTexts, split_words

# Characters that are rare in prose and common in markup and spam.
SYMBOLS = b"#*$%&|<>"

SIGNALS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def with_text_signals(documents: DataFrame) -> DataFrame:
    """Add five count columns computed over the full `text`, all 0 if it is null or empty.

    Words are split on ASCII whitespace. `n_words` counts the words, `word_chars` their code points,
    and `n_symbols` the characters in `SYMBOLS`. `n_dup_lines` counts non-blank lines that duplicate
    an earlier line, and `n_repeat_words` the words covered by a trigram that repeats in the text.
    """
    signals_udf = make_arrow_udf(
        lambda texts: to_struct_array(**compute_signals(texts)), SIGNALS_SCHEMA
    )
    return with_struct_fields(documents, signals_udf(sanitize_text()))


def compute_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the `SIGNALS_SCHEMA` fields for a batch of texts, keyed by field name."""
    words = split_words(texts, WHITE_SPACE)
    encoded = to_list(texts.cast(pa.binary()))
    return {
        "n_words": words.counts(),
        "word_chars": np.diff(
            lengths_to_offsets(pc.utf8_length(words.values).to_numpy())[words.bounds]
        ),
        "n_symbols": np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in encoded]
        ),
        "n_dup_lines": np.array([_count_duplicate_lines(text) for text in encoded]),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    encoded = words.values.dictionary_encode()
    text_indices = words.owners()
    word_ids = encoded.indices.to_numpy()
    vocab_size = len(encoded.dictionary)
    # A text index and three word ids may overflow 64 bits, so map the bigrams to dense ids first.
    bigrams = (text_indices[:-2] * vocab_size + word_ids[:-2]) * vocab_size + word_ids[
        1:-1
    ]
    _, bigrams = np.unique(bigrams, return_inverse=True)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    trigrams = (bigrams * vocab_size + word_ids[2:])[starts]
    _, trigram_ids, counts = np.unique(
        trigrams, return_inverse=True, return_counts=True
    )
    repeated_starts = starts[counts[trigram_ids] > 1]
    covered = np.zeros(len(word_ids), bool)
    for shift in range(3):
        covered[repeated_starts + shift] = True
    return np.diff(lengths_to_offsets(covered)[words.bounds])
