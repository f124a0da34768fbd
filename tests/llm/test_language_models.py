import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from lodgelens.llm import jobs, key_sums
from lodgelens.llm.ppm import END, START, PpmModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    random_text,
    write_corpus,
)
from tests.support import assert_same_rows, collect_tuples


class SequentialPpm:
    """Reference PPMC implementation that processes bytes sequentially with explicit exclusion sets."""

    def __init__(self, texts: list[bytes], order: int) -> None:
        self.order = order
        self.counts = defaultdict(Counter)
        self.probability = cache(self.probability)
        for context, byte in (step for text in texts for step in self.steps(text)):
            for start in range(order + 1):
                self.counts[context[start:]][byte] += 1
                if self.counts[context[start:]][byte] > 1:
                    break

    def steps(self, text: bytes) -> list[tuple[bytes, int]]:
        padded = START * self.order + text + END
        return [(padded[i : i + self.order], byte) for i, byte in enumerate(text + END)]

    def probability(self, context: bytes, byte: int) -> float:
        probability, excluded = 1.0, set()
        for byte_counts in filter(
            None, (self.counts[context[start:]] for start in range(self.order + 1))
        ):
            total = sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            if byte in byte_counts:
                return probability * byte_counts[byte] / total
            probability *= len(byte_counts) / total
            excluded |= set(byte_counts)
        return probability / (256 - len(excluded))

    def score(self, text: bytes) -> float:
        return sum(math.log10(self.probability(*step)) for step in self.steps(text))


def encode_texts(texts: list[str | None]) -> list[bytes]:
    return [(text or "").encode() for text in texts]


def test_sequential_model_probabilities_sum_to_one():
    model = SequentialPpm([b"abracadabra", b"cab"], 2)
    for context in (b"ab", b"ra", b"zz", b"za", START * 2):
        assert sum(
            model.probability(context, byte) for byte in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "broadcast_keys"), [(2, 1 << 20), (6, 0)])
def test_edge_case_scores_match_sequential_model(
    spark, monkeypatch, order, broadcast_keys
):
    monkeypatch.setattr(key_sums, "BROADCAST_KEYS", broadcast_keys)
    train_texts = [*EDGE_CASE_TEXTS[:8], random_text(1, 300, 40), "abracadabra"]
    texts = [*EDGE_CASE_TEXTS, random_text(2, 200, 60)]
    model = PpmModel.fit(
        make_edge_case_documents(spark, train_texts, "key", "count"), order
    )
    reference = SequentialPpm(encode_texts(train_texts + train_texts[-1:] * 3), order)
    scored_df = model.score(
        make_edge_case_documents(spark, texts, "score", "total", "row_no")
    )
    expected = [
        (doc_id, reference.score(text), "mine")
        for doc_id, text in enumerate(encode_texts(texts))
    ]
    expected += [expected[-1], expected[-1], (None, *expected[-1][1:])]
    assert_same_rows(collect_tuples(scored_df, "doc_id", "score", "total"), expected)


def test_scores_very_long_text_without_truncation(spark):
    repeats = 1_500_000
    df = documents(spark, ["ab" * repeats])
    # "b" is followed by "a" or the end marker; "a" and the start marker each have a single successor.
    expected = math.log10(1 / 2) + repeats * math.log10(repeats / (repeats + 1))
    expected += (repeats - 1) * math.log10((repeats - 1) / (repeats + 2)) - math.log10(
        repeats + 2
    )
    assert PpmModel.fit(df, 1).score(df).first()["score"] == pytest.approx(expected)


def test_untrained_model_uses_eight_bits_per_byte(spark):
    model = PpmModel.fit(documents(spark, []))
    assert model.score(documents(spark, ["héllo"])).first()[
        "code_bits"
    ] == pytest.approx(7 * 8)
    assert model.score(documents(spark, [])).collect() == []


def test_job_is_exact_when_only_some_keys_are_broadcast(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(key_sums, "BROADCAST_KEYS", 50)
    monkeypatch.setattr(key_sums, "_PENDING_COUNTS", 100)
    texts = [*EDGE_CASE_TEXTS, *(random_text(seed, 40, 600) for seed in range(40))]
    lowercase_texts = [text.lower() for text in encode_texts(texts)]
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in range(len(texts))
    ]
    train_texts = [
        text for text, is_held_out in zip(lowercase_texts, held_out) if not is_held_out
    ]
    counts = Counter(token for text in train_texts for token in [*text.split(), None])
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    ppm = SequentialPpm(train_texts, 4)
    expected = []
    for doc_id, text in enumerate(lowercase_texts):
        token_counts = [counts[token] for token in [*text.split(), None]]
        unigram_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        token_stats = len(token_counts), sum(map(bool, token_counts)), counts.total()
        expected.append(
            (doc_id, held_out[doc_id], *token_stats, unigram_score, ppm.score(text))
        )
    data_dir = write_corpus(tmp_path, documents=documents(spark, texts))
    result_df = jobs.language_model_scores(spark, data_dir)
    assert_same_rows(collect_tuples(result_df.drop("bits_per_byte")), expected)
