import random

import numpy as np
from pyspark.sql.functions import col

from lodgelens.llm import jobs
from lodgelens.llm.logistic import Inputs, fit_logistic
from lodgelens.llm.tables import read_corpus_table, read_documents
from lodgelens.llm.toxicity import ChainSettings, fit_chain, fit_chain_models
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    get_physical_plan,
    random_text,
)
from tests.support import table, collect_tuples


def test_logistic_fit_recovers_empirical_positive_rates():
    # The positive rate is 3/4 for examples with the feature and 1/4 for those without it.
    inputs = Inputs(np.arange(4), np.zeros(4, int), np.ones((9, 1)))
    targets = np.array([1, 1, 1, 0, 1, 0, 0, 0, np.nan])
    model = fit_logistic(inputs, targets, np.array([True]), penalty=0)
    assert np.allclose(model.probabilities(inputs), [0.75] * 4 + [0.25] * 5)


def test_downstream_model_trains_on_out_of_fold_predictions():
    n = 600
    labels = np.random.default_rng(1).integers(0, 2, n).astype(float)
    targets = np.column_stack([labels, labels])
    folds = np.arange(n) % 3
    feature_masks = np.stack([np.ones((4, n), bool), np.zeros((4, n), bool)])

    def fit_upstream_weight(features: np.ndarray) -> float:
        inputs = Inputs(np.arange(n), features, np.ones((n, 1)))
        return fit_chain_models(inputs, targets, folds, feature_masks, 0.05)[1].dense[1]

    assert fit_upstream_weight(labels.astype(int)) > 5
    # With a unique feature per example, the first model overfits and has no out-of-fold signal.
    assert fit_upstream_weight(np.arange(n)) < 1


def test_three_category_chain_classifies_edge_case_rows(spark):
    rng, texts, labels = random.Random(1), [], []
    for doc_id in range(500):
        # The abusive words are made-up test data.
        is_insult = rng.random() < 0.15
        is_threat = rng.random() < 0.1
        texts.append(
            random_text(doc_id, 30) + " grobnik" * is_insult + " zapyou" * is_threat
        )
        labels.append(
            (
                doc_id,
                int(is_insult),
                int(is_threat) if doc_id % 9 else None,
                is_insult | is_threat,
            )
        )
    labels += [(None, 1, 1, True), (9999, 1, 1, True), labels[0], (500, 0, 0, False)]
    labels_df = table(
        spark, "doc_id long, insult int, threat int, toxic boolean", labels
    )
    settings = ChainSettings(max_examples=400)
    train_df = make_edge_case_documents(spark, [*texts, None], "targets", "fold")
    chain = fit_chain(train_df, labels_df, ["insult", "threat", "toxic"], settings)
    assert all(chain.models[2].dense[1:] > 0)

    toxic_texts = [f"{LONG_TEXT} “GROBNIK”", "I will zapyou."]
    classified_df = chain.classify(
        make_edge_case_documents(
            spark, [*toxic_texts, *EDGE_CASE_TEXTS], "p_toxic", "kept"
        )
    )
    plan = get_physical_plan(classified_df.where("kept"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    actual = collect_tuples(
        classified_df.selectExpr("kept", "doc_id", "p_insult > 0.5", "p_threat > 0.5")
    )
    assert actual[:2] == [(False, 0, True, False), (False, 1, False, True)]
    assert [row[0] for row in actual[2:]] == [True] * (len(EDGE_CASE_TEXTS) + 3)


def test_keeps_all_documents_when_labels_are_empty(spark):
    labels_df = table(spark, "doc_id long, quality int, toxic int", [])
    classified_df = jobs.classify_toxicity(
        documents(spark, ["some text", None]), labels_df
    )
    assert collect_tuples(classified_df, "p_toxic", "kept") == [(0.5, True)] * 2


def test_high_recall_and_few_false_positives_on_held_out_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    labels_df = read_corpus_table(spark, data_dir, "labels")
    is_held_out = col("doc_id") % 5 == 0
    classified_df = jobs.classify_toxicity(
        read_documents(spark, data_dir), labels_df.where(~is_held_out)
    )
    outcomes = collect_tuples(
        classified_df.join(labels_df.where(is_held_out), "doc_id"), "toxic", "kept"
    )
    true_positives = outcomes.count((1, False))
    false_negatives = outcomes.count((1, True))
    assert true_positives >= 0.9 * (true_positives + false_negatives)
    assert outcomes.count((0, False)) <= 0.01 * len(outcomes)
