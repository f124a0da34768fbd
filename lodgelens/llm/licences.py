"""Detect licence notices using a positional inverted index of their rarest words.

Documents are processed entirely with built-in Spark expressions, and the scan is a projection: it
needs no shuffle and no Python workers on the executors.
"""

import json
import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_remove,
    array_sort,
    coalesce,
    concat,
    explode,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    lit,
    lower,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from lodgelens.llm.columns import bind_once, sanitize_text, with_struct_fields
from lodgelens.llm.licence_templates import BASE_PHRASES, NOTICES, LicenceTemplate
from lodgelens.llm.words import NOT_ALPHANUMERIC

# Number of rare template words that must appear at the expected offsets before verification.
ANCHOR_WORDS = 3
# Inserted or deleted words may shift the rest of a notice by up to this many positions.
SLACK_WORDS = 8

_KELVIN_SIGN = "\N{KELVIN SIGN}"
_POSTINGS_SCHEMA = "map<string, array<struct<template: int, offset: int>>>"
_TEMPLATES_SCHEMA = """array<struct<
    label: string, n_anchors: int, lead: int, length: int, anchored: array<string>,
    key_phrases: array<string>, weights: array<struct<word: string, share: double>>>>"""


class LicenceIndex:
    """An inverted index of licence templates, keyed by their highest-IDF key phrase words.

    All anchors of a template come from a single key phrase. Every match contains that phrase
    verbatim, so the index has no false negatives regardless of the corpus used to compute IDF.
    """

    def __init__(
        self, templates: Sequence[LicenceTemplate], idf: Mapping[str, float]
    ) -> None:
        self.postings: dict[str, list[dict]] = defaultdict(list)
        self.templates: list[dict] = []
        for template_idx, template in enumerate(templates):
            words = _tokenize_template(template.text)
            phrases = [
                _tokenize_template(phrase) for phrase in template.key_phrases
            ] or [words]
            if not all(
                phrase and _join_with_padding(phrase) in _join_with_padding(words)
                for phrase in phrases
            ):
                raise ValueError(
                    f"The key phrases of {template.label} must be words of its text."
                )
            anchor_phrase = max(
                phrases, key=lambda phrase: sorted(map(idf.get, phrase), reverse=True)
            )
            anchors = sorted(
                enumerate(anchor_phrase), key=lambda entry: -idf[entry[1]]
            )[:ANCHOR_WORDS]
            for offset, word in anchors:
                self.postings[word].append({"template": template_idx, "offset": offset})
            weights = {word: idf[word] for word in words}
            total_weight = sum(weights.values())
            self.templates.append(
                {
                    "label": template.label,
                    "n_anchors": len(anchors),
                    "lead": _join_with_padding(words)
                    .partition(_join_with_padding(anchor_phrase))[0]
                    .count(" "),
                    "length": len(words),
                    "anchored": anchor_phrase,
                    "key_phrases": list(map(_join_with_padding, phrases)),
                    "weights": [
                        {"word": w, "share": weight / total_weight}
                        for w, weight in weights.items()
                    ],
                }
            )

    @classmethod
    def build(
        cls,
        corpus: DataFrame,
        templates: Sequence[LicenceTemplate] = BASE_PHRASES + NOTICES,
    ) -> "LicenceIndex":
        """Build the index using inverse document frequencies computed over the whole corpus.

        Only one count per template word is shuffled and collected.
        """
        vocabulary = sorted(
            {word for _, text, _ in templates for word in _tokenize_template(text)}
        )
        # Words are never empty, so an empty-string sentinel counts the documents in the same pass.
        doc_terms = array_append(
            array_intersect(_words(sanitize_text()), lit(vocabulary)), ""
        )
        counts_df = (
            corpus.select(explode(doc_terms).alias("word")).groupBy("word").count()
        )
        doc_freq = defaultdict(int, map(tuple, counts_df.collect()))
        n_documents = doc_freq[""]
        idf = {
            word: 1 + math.log((1 + n_documents) / (1 + doc_freq[word]))
            for word in vocabulary
        }
        return cls(templates, idf)

    def scan(self, documents: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Add `n_words`, `matches`, `labels` and `score`, overwriting those columns if present.

        Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A match
        must contain all key phrases of a template. It records the `template` index, its `label`,
        the zero-based `start` position of the anchor phrase, and a `score`: the IDF-weighted
        fraction of the template's words found nearby. All matches scoring at least `min_score` are
        listed by position, including overlapping ones. `labels` holds their sorted distinct labels,
        and `score` holds their maximum score.

        Texts with no match, including null or empty ones, get no labels and a score of 0. Each text
        is scanned in full and independently, so each input row produces one output row.
        """

        def find_matches(words: Column) -> Column:
            verified = transform(
                self._candidates(words),
                lambda candidate: self._verify(words, candidate),
            )
            matches = F.filter(verified, lambda match: match["score"] >= min_score)
            return struct(
                size(words).cast("long").alias("n_words"), matches.alias("matches")
            )

        return with_struct_fields(
            documents, bind_once(_words(sanitize_text()), find_matches)
        ).withColumns(
            {
                "labels": array_sort(array_distinct("matches.label")),
                "score": coalesce(array_max("matches.score"), lit(0.0)),
            }
        )

    def _candidates(self, words: Column) -> Column:
        """Return the (`start`, `template`) candidates where all of a template's anchors align."""
        postings = _nested_literal(self.postings, _POSTINGS_SCHEMA)

        def get_anchor_hits(position: Column) -> Column:
            return transform(
                postings[words[position]],
                lambda posting: struct(
                    (position - posting["offset"]).alias("start"),
                    posting["template"].alias("template"),
                ),
            )

        def filter_aligned_hits(sorted_hits: Column) -> Column:
            return F.filter(
                sorted_hits,
                lambda hit, i: get(
                    sorted_hits, i + self._template(hit)["n_anchors"] - 1
                )
                == hit,
            )

        anchor_positions = transform(
            words, lambda word, i: when(word.isin(*self.postings), i)
        )
        anchor_hits = flatten(
            transform(array_compact(anchor_positions), get_anchor_hits)
        )
        return bind_once(sort_array(anchor_hits), filter_aligned_hits)

    def _verify(self, words: Column, candidate: Column) -> Column:
        """Verify and score a candidate match. The score is null if a key phrase is missing."""
        template = self._template(candidate)
        start = candidate["start"]
        region_start = greatest(start - template["lead"] - SLACK_WORDS, lit(0))
        region_end = start - template["lead"] + template["length"] + SLACK_WORDS

        def score_region(region: Column) -> Column:
            padded_text = concat(lit(" "), array_join(region, " "), lit(" "))
            matched_weights = F.filter(
                template["weights"], lambda w: array_contains(region, w["word"])
            )
            coverage = aggregate(
                matched_weights, lit(0.0), lambda acc, w: acc + w["share"]
            )
            has_all_phrases = forall(
                template["key_phrases"], lambda phrase: padded_text.contains(phrase)
            )
            return when(has_all_phrases, F.round(coverage, 6))

        candidate_phrase = _slice_words(
            words, start, start + size(template["anchored"])
        )
        score = when(
            candidate_phrase == template["anchored"],
            bind_once(_slice_words(words, region_start, region_end), score_region),
        )
        return struct(
            start.alias("start"),
            candidate["template"].alias("template"),
            template["label"].alias("label"),
            score.alias("score"),
        )

    def _template(self, candidate: Column) -> Column:
        return _nested_literal(self.templates, _TEMPLATES_SCHEMA)[candidate["template"]]


def _words(text: Column) -> Column:
    """Split text into lowercase words. Only ASCII words can match, so lowercasing others is safe."""
    # The Kelvin sign is the only non-ASCII character that lowercases to pure ASCII.
    lowercased = lower(
        replace(text, lit(_KELVIN_SIGN), lit("\N{REPLACEMENT CHARACTER}"))
    )
    return array_remove(split(lowercased, f"{NOT_ALPHANUMERIC}+"), "")


def _slice_words(words: Column, start: Column, end: Column) -> Column:
    """Return the words in [`start`, `end`). Unlike `slice`, this avoids copying the whole array."""
    return array_compact(transform(sequence(start, end - 1), lambda i: get(words, i)))


def _nested_literal(value: object, schema: str) -> Column:
    """Build a nested literal from JSON, which the optimizer parses only once."""
    return from_json(lit(json.dumps(value)), schema)


def _tokenize_template(text: str) -> list[str]:
    if not text.isascii():
        raise ValueError(f"Templates must be ASCII: {text!r}")
    return re.findall("[a-z0-9]+", text.lower())


def _join_with_padding(words: Sequence[str]) -> str:
    return f" {' '.join(words)} "
