"""Tests for counting tokens and bigrams within the segmentation task."""

import pytest

from lodgelens.operators import segmentation, word_discovery, word_lists
from lodgelens.operators.segmentation import Segmenter
from tests.support import table, collect_tuples, words


@pytest.mark.parametrize("broadcast_entries", [0, 10])
def test_token_and_bigram_counts_respect_text_boundaries(
    spark, monkeypatch, broadcast_entries
):
    monkeypatch.setattr(word_lists, "BROADCAST_ENTRIES", broadcast_entries)
    monkeypatch.setattr(segmentation, "SLICE_BYTES", 20)
    texts = table(
        spark, "text string", zip(["a b đ đ, đ", None, "đ đ 5 e", "", "A b", "e_ đ"])
    )
    segmenter = Segmenter(words(spark, "a_b"))

    bigram_counts = dict(
        collect_tuples(segmenter.count(texts, word_discovery._count_bigrams))
    )
    assert bigram_counts == {"a_b đ": 1, "đ đ": 2, "a_b ": 1, "đ ": 2, " đ": 3}
    compound_counts = dict(
        collect_tuples(segmenter.count(texts, word_discovery._count_compound_tokens))
    )
    assert compound_counts == {"a_b": 1, "A_b": 1, "e_": 1}
