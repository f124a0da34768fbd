"""Vectorized word splitting for batches of texts, without creating a Python object per word."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lodgelens.llm.batches import (
    from_buffer,
    lengths_to_offsets,
    offsets_to_parent_indices,
    to_buffer,
)

# Regex character classes of ASCII word separators.
WHITE_SPACE = r"[\x20\x09-\x0D]"
NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

# Sentinel byte that never occurs in valid UTF-8.
_SEPARATOR_BYTE = b"\xff"


class TokenizedTexts(NamedTuple):
    """The flattened words of a batch of texts. Text i has `values[bounds[i]:bounds[i + 1]]`."""

    values: pa.StringArray
    bounds: np.ndarray
    byte_starts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return offsets_to_parent_indices(self.bounds)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)


def split_words(
    texts: pa.Array, separator_pattern: str, lower: bool = False
) -> TokenizedTexts:
    """Split texts on the character class `separator_pattern`. If `lower` is set, lowercase A-Z."""
    data, offsets = to_buffer(texts)
    byte_table = bytes(range(256)).lower() if lower else bytes(range(256))
    translated = data.translate(
        re.sub(separator_pattern.encode(), _SEPARATOR_BYTE, byte_table)
    )

    in_word = np.frombuffer(translated, np.uint8) != _SEPARATOR_BYTE[0]
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = in_word[:-1] & in_word[1:]
    is_continuation[offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1

    values = from_buffer(
        translated.translate(None, _SEPARATOR_BYTE),
        lengths_to_offsets(ends - starts),
        pa.string(),
    )
    return TokenizedTexts(values, np.searchsorted(starts, offsets), starts)
