import random

import pytest

from lodgelens.operators import word_lists
from lodgelens.operators.analyzers import (
    PlainAnalyzer,
    ReviewAnalyzer,
    SegmentedWordAnalyzer,
)
from lodgelens.operators.segmentation import Segmenter
from lodgelens.operators.word_discovery import discover_words
from tests.awkward import decomposed
from tests.support import table, collect_tuples, words


@pytest.fixture(params=["broadcast", "joined"])
def either_list_size(request, monkeypatch):
    """Run once with broadcast word lists and once with the join fallback for oversized lists."""
    if request.param == "joined":
        monkeypatch.setattr(word_lists, "BROADCAST_ENTRIES", 1)


def make_numbered_texts(spark, *texts):
    return table(spark, "no int, text string", enumerate(texts))


def test_segmenter_uses_left_to_right_longest_match(spark, either_list_size):
    lexicon = words(
        spark, "a_b", "a_b", "b_c", "a_b_c_d", "p_q_r_s_t", "X_y", "khách_sạn", "1_/_2"
    )
    cases = {
        "A b c": ("A_b c", 2, 1),
        "a\xa0b\r\nc\td b c": ("a_b_c_d b_c", 2, 2),
        "a_b c d": ("a_b_c_d", 1, 1),
        "a_b": ("a_b", 1, 0),
        "a, b!😊": ("a , b ! 😊", 5, 0),
        "p q r s t X y": ("p q r s t X y", 7, 0),
        "1/2": ("1_/_2", 1, 1),
        decomposed("KHÁCH sạn"): ("KHÁCH_sạn", 1, 1),
        " \n": ("", 0, 0),
        None: ("", 0, 0),
    }
    segmented = Segmenter(lexicon).segment(make_numbered_texts(spark, *cases))
    assert [row[1:] for row in collect_tuples(segmented)] == list(cases.values())


def test_plain_segmented_and_review_analyzers_on_same_text(spark, either_list_size):
    texts = make_numbered_texts(
        spark, "Khách sạn và KHÁCH SẠN, rất là ở 24/7 b2b! ٣xyz Gần", "và", ""
    )
    stop_words = words(spark, "và", "rất_là", "Gần")
    segmenter = Segmenter(words(spark, "khách_sạn", "rất_là"))

    def count_terms(analyzer):
        return dict(collect_tuples(analyzer.postings(texts), "term", "tf"))

    singletons = dict.fromkeys(["rất", "là", "24", "b2b", "٣xyz", "gần"], 1)
    assert count_terms(PlainAnalyzer(stop_words)) == {
        "khách": 2,
        "sạn": 2,
        **singletons,
    }
    singletons = dict.fromkeys(["ở", "bb", "!", "٣xyz", "gần"], 1)
    assert count_terms(SegmentedWordAnalyzer(stop_words, segmenter)) == {
        "khách_sạn": 2,
        **singletons,
    }
    assert collect_tuples(ReviewAnalyzer(stop_words, segmenter).clean_texts(texts)) == [
        (0, "khách_sạn khách_sạn xyz gần", 4),
        (1, "", 0),
        (2, "", 0),
    ]


def test_discovers_out_of_vocabulary_compounds(spark):
    rng = random.Random(3)
    syllables = [a + b + c for a in "bdkmnt" for b in "aeiôư" for c in "cmnptx"]
    compounds = [
        "_".join(rng.sample(syllables, rng.choice([2, 2, 2, 3]))) for _ in range(200)
    ]
    known = compounds[:150]
    held_out = set(compounds[150:])
    sentences = [
        " ".join(rng.choices(syllables + compounds, k=15)) for _ in range(1500)
    ]
    duplicates = sentences[:1] * 700
    texts = make_numbered_texts(
        spark, *(text.replace("_", " ") for text in sentences + duplicates), None, ""
    )

    discovered = {
        word
        for (word,) in collect_tuples(
            discover_words(texts, words(spark, *known)), "word"
        )
    }

    assert len(discovered & held_out) >= 0.9 * len(held_out)
    assert len(discovered & held_out) >= 0.95 * len(discovered)
    trigrams = [word.split("_") for word in known if word.count("_") == 2]
    fragments = {
        "_".join(trigram[start : start + 2]) for trigram in trigrams for start in (0, 1)
    }
    assert fragments and not discovered & (fragments - held_out)
