"""Tests for batch segmentation against the single-text implementation. All texts are synthetic."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lodgelens.operators import segmentation
from lodgelens.operators.segmentation import (
    Lexicon,
    join_compounds_batch,
    join_compounds,
)

SYMBOLS = [*"aAb_,Σİ \t\n\xa0\x1c\x00\u0301\u2000", "a ", "b ", "a b "]
text_lists = st.lists(
    st.none() | st.lists(st.sampled_from(SYMBOLS), max_size=20).map("".join)
)
entries = st.lists(
    st.lists(st.sampled_from("aab,σ"), min_size=1, max_size=5).map("_".join)
)


def lexicon_to_arrays(lexicon: Lexicon) -> list[pa.Array]:
    return [pa.array(sorted(part), pa.string()) for part in lexicon]


@given(text_lists, entries)
@settings(deadline=None, database=None, max_examples=300)
def test_batch_segmentation_matches_single_text_segmentation(batch, lexicon_entries):
    lexicon = Lexicon.of(lexicon_entries)
    actual = join_compounds_batch(
        pa.array(["a b", *batch], pa.string())[1:], *lexicon_to_arrays(lexicon)
    )
    expected = [join_compounds(text, lexicon) for text in batch]
    assert [tuple(row.values()) for row in actual.to_pylist()] == expected


def test_repeated_syllable_is_tokenized_once(monkeypatch):
    calls, cut_pieces = [], segmentation.cut_pieces
    monkeypatch.setattr(
        segmentation, "cut_pieces", lambda t: calls.append(t) or cut_pieces(t)
    )
    join_compounds_batch(
        pa.array(["a b, a", "b, a a"] * 50), *lexicon_to_arrays(Lexicon.of(["a_b"]))
    )
    assert calls == ["a", "b,"]
