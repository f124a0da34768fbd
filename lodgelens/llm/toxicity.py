"""Multi-label toxicity classification with a chain of linear classifiers.

See Read et al., "Classifier Chains", 2011. Each category's model takes a text's word features and
the predicted probabilities of the preceding categories. Training uses out-of-fold probabilities,
from models that never saw the example, so later models learn how reliable they are on unseen text.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    exists,
    explode,
    first,
    greatest,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from lodgelens.llm.batches import make_arrow_udf, to_list_array, share, to_struct_array
from lodgelens.llm.columns import sanitize_text, with_struct_fields
from lodgelens.llm.logistic import Inputs, LinearModel, fit_logistic
from lodgelens.llm.words import NOT_ALPHANUMERIC, split_words
from lodgelens.workspace import materialize, working_space

# Word prefixes of these lengths are added as features to cover inflected forms.
STEM_LENGTHS = (4, 5)

_NOT_PUNCTUATION = r"[^\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]"
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pM\pN]"


class ChainSettings(NamedTuple):
    """Training settings for a classifier chain.

    Training uses at most `max_examples` labelled documents, sampled by id hash, and at most
    `max_features` features. These limits bound how much data is collected and broadcast. A feature
    must be positively associated with a category, with a log-likelihood ratio of at least
    `min_evidence`.
    """

    max_examples: int = 25_000
    max_features: int = 30_000
    min_evidence: float = 9.0
    folds: int = 3
    penalty: float = 0.05


class ClassifierChain(NamedTuple):
    """One linear model per category, over a shared vocabulary of `features`."""

    categories: Sequence[str]
    features: pa.StringArray
    models: Sequence[LinearModel]

    def probabilities(self, texts: pa.Array) -> pa.StructArray:
        """Predict the probability of every category for each text."""
        text_indices, feature_ids, _ = _extract_features(texts, self.features)
        inputs = Inputs(text_indices, feature_ids, np.ones((len(texts), 1)))
        predictions = {}
        for category, model in zip(self.categories, self.models):
            predictions[f"p_{category}"] = model.probabilities(inputs)
            inputs = inputs.with_column(predictions[f"p_{category}"])
        return to_struct_array(**predictions)

    def classify(
        self,
        documents: DataFrame,
        rejecting: Sequence[str] | None = None,
        threshold: float = 0.5,
    ) -> DataFrame:
        """Add `p_<category>` columns and a `kept` flag, replacing columns with those names.

        A document is kept unless one of the `rejecting` categories (default: all) has a probability
        above `threshold`. Features are binary and position-independent, so a long text doesn't
        dilute an insult. A null or empty text is scored as a text with no features. Rows are
        classified independently without a shuffle, with one output row per input row.
        """
        chain_bc = share(documents.sparkSession, self)
        predict_udf = make_arrow_udf(
            lambda texts: chain_bc.value.probabilities(texts),
            ", ".join(f"`p_{category}` double" for category in self.categories),
        )
        probability_cols = [
            col(f"`p_{category}`") for category in rejecting or self.categories
        ]
        scored_df = with_struct_fields(documents, predict_udf(sanitize_text()))
        return scored_df.withColumn(
            "kept", array_max(array(*probability_cols)) <= threshold
        )


@working_space()
def fit_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings = ChainSettings(),
) -> ClassifierChain:
    """Fit a classifier chain over `categories`, in order. Each is a 0/1 column of `labels`.

    Labels are joined to documents on `doc_id`, so rows with a null id are dropped. A null label
    excludes the document from that category only. For duplicate ids, a positive label takes
    precedence and the first text in sort order is used. Null texts are treated as empty, long texts
    aren't truncated, and other columns are ignored. With no training examples every probability is
    0.5, so the default threshold rejects nothing.
    """
    examples_df = materialize(
        _sample_training_examples(documents, labels, categories, settings)
    )
    features, feature_masks = _select_features(examples_df, len(categories), settings)

    vocabulary_bc = share(documents.sparkSession, features)
    feature_ids_udf = make_arrow_udf(
        lambda texts: _build_feature_lists(texts, vocabulary_bc.value), "array<int>"
    )
    sample = examples_df.select(
        "doc_id", "fold", "targets", feature_ids_udf("text").alias("features")
    )
    sample = sample.toArrow().sort_by("doc_id")
    feature_lists = sample["features"].combine_chunks()
    inputs = Inputs(
        pc.list_parent_indices(feature_lists).to_numpy(),
        feature_lists.flatten().to_numpy(),
        np.ones((len(sample), 1)),
    )
    targets = pc.list_flatten(sample["targets"]).to_numpy().reshape(-1, len(categories))
    models = fit_chain_models(
        inputs, targets, sample["fold"].to_numpy(), feature_masks, settings.penalty
    )
    return ClassifierChain(tuple(categories), features, models)


def fit_chain_models(
    inputs: Inputs,
    targets: np.ndarray,
    folds: np.ndarray,
    feature_masks: np.ndarray,
    penalty: float,
) -> list[LinearModel]:
    """Fit one model per column of `targets`, using out-of-fold predictions of earlier columns.

    `feature_masks[category, fold]` marks the features selected with that fold held out, and
    `feature_masks[category, -1]` marks those selected on all examples.
    """
    models = []
    for category_idx, target in enumerate(targets.T):
        *fold_masks, full_mask = feature_masks[category_idx]
        models.append(fit_logistic(inputs, target, full_mask, penalty))
        if category_idx + 1 < targets.shape[1]:
            oof_predictions = np.empty(len(target))
            for fold, fold_mask in enumerate(fold_masks):
                held_out = folds == fold
                model = fit_logistic(
                    inputs, np.where(held_out, np.nan, target), fold_mask, penalty
                )
                oof_predictions[held_out] = model.probabilities(inputs)[held_out]
            inputs = inputs.with_column(oof_predictions)
    return models


def _sample_training_examples(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings,
) -> DataFrame:
    """Return the training sample with `doc_id`, `text`, per-category `targets` and `fold`."""
    targets = [
        F.max((col(category).cast("double") > 0).cast("double"))
        for category in categories
    ]
    sampled_labels_df = materialize(
        labels.groupBy("doc_id")
        .agg(array(*targets).alias("targets"))
        .where(exists("targets", lambda target: target.isNotNull()))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(settings.max_examples)
    )
    return (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id")
        .agg(F.min(sanitize_text()).alias("text"), first("targets").alias("targets"))
        # Assign duplicate texts to the same fold to prevent leakage into out-of-fold predictions.
        .withColumn("fold", pmod(xxhash64("text"), lit(settings.folds)))
    )


def _select_features(
    examples_df: DataFrame, n_categories: int, settings: ChainSettings
) -> tuple[pa.StringArray, np.ndarray]:
    """Return the features associated with any category, and their masks for `fit_chain_models`."""
    indicator_cols = {}
    for category_idx in range(n_categories):
        for held_out_fold in range(settings.folds + 1):
            target = when(col("fold") != held_out_fold, col("targets")[category_idx])
            indicator_cols[f"seen_{len(indicator_cols) // 2}"] = (
                target.isNotNull().cast("long")
            )
            indicator_cols[f"positive_{len(indicator_cols) // 2}"] = coalesce(
                target.cast("long"), lit(0)
            )
    flagged_df = examples_df.withColumns(indicator_cols)
    sum_exprs = [coalesce(F.sum(name), lit(0)).alias(name) for name in indicator_cols]
    totals = flagged_df.agg(*sum_exprs).first()
    llr_exprs = [
        _log_likelihood_ratio(
            col(f"positive_{model_idx}"),
            col(f"seen_{model_idx}"),
            (totals[f"positive_{model_idx}"] + 0.5) / (totals[f"seen_{model_idx}"] + 1),
        )
        for model_idx in range(len(indicator_cols) // 2)
    ]

    feature_names_udf = make_arrow_udf(_build_feature_lists, "array<string>")
    selected_rows = (
        flagged_df.select(
            explode(feature_names_udf("text")).alias("feature"), *indicator_cols
        )
        .groupBy("feature")
        .agg(*sum_exprs)
        .select("feature", array(*llr_exprs).alias("evidence"))
        .where(array_max("evidence") >= settings.min_evidence)
        .orderBy(array_max("evidence").desc(), "feature")
        .limit(settings.max_features)
        .collect()
    )
    feature_masks = (
        np.array([row.evidence for row in selected_rows]) >= settings.min_evidence
    )
    feature_masks = feature_masks.T.reshape(
        n_categories, settings.folds + 1, len(selected_rows)
    )
    return pa.array([row.feature for row in selected_rows], pa.string()), feature_masks


def _log_likelihood_ratio(
    n_positive: Column, n_total: Column, base_rate: float
) -> Column:
    """Return the log-likelihood ratio of a feature's positive rate to `base_rate`, or 0 if lower."""
    n_negative = n_total - n_positive
    positive_term = n_positive * log(n_positive / (n_total * base_rate))
    negative_term = n_negative * log(
        greatest(n_negative, lit(1)) / (n_total * (1 - base_rate))
    )
    return when(
        n_positive > n_total * base_rate, positive_term + negative_term
    ).otherwise(0.0)


def _extract_features(
    texts: pa.Array, vocabulary: pa.Array | None
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the distinct (text index, feature id) pairs as two arrays, plus the vocabulary.

    Features are lowercased words, their stems, and runs of ASCII punctuation. If `vocabulary` is
    None, it is built from the texts.
    """
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " ")
    token_groups = [
        split_words(texts, NOT_ALPHANUMERIC),
        split_words(texts, _NOT_PUNCTUATION),
    ]
    text_indices = np.concatenate([tokens.owners() for tokens in token_groups])
    dict_encoded = pa.concat_arrays(
        [tokens.values for tokens in token_groups]
    ).dictionary_encode()
    stems = (
        pc.utf8_slice_codeunits(dict_encoded.dictionary, 0, length)
        for length in STEM_LENGTHS
    )
    forms = [
        dict_encoded.dictionary,
        *(pc.binary_join_element_wise(stem, "…", "") for stem in stems),
    ]
    forms = pa.concat_arrays(forms)
    if vocabulary is None:
        vocabulary = forms.unique()

    feature_ids = pc.index_in(forms, vocabulary).fill_null(-1).to_numpy()
    feature_ids = feature_ids.reshape(1 + len(STEM_LENGTHS), -1)[
        :, dict_encoded.indices.to_numpy()
    ]
    form_indices, token_indices = np.nonzero(feature_ids >= 0)
    pairs = np.sort(
        text_indices[token_indices] << 32 | feature_ids[form_indices, token_indices]
    )
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs.astype(np.int32), vocabulary


def _build_feature_lists(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> pa.ListArray:
    """Return each text's features as indices into `vocabulary`, or as strings if it is None."""
    text_indices, feature_ids, feature_names = _extract_features(texts, vocabulary)
    features = feature_names.take(feature_ids) if vocabulary is None else feature_ids
    return to_list_array(
        features, np.searchsorted(text_indices, np.arange(len(texts) + 1))
    )
