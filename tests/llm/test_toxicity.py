"""The toxic terms in these tests are synthetic."""

import numpy as np
import pytest

from shoptrail.llm.queries import toxicity_scores
from shoptrail.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.builders import collect_by_key, make_df
from tests.llm.corpus import prose, read_rows, make_documents_df

LABEL_SCHEMA = "doc_id BIGINT, toxic INT"
TOXIC_WORDS = ("grxzw", "vyqphk")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{prose(i)} {TOXIC_WORDS[i % 2] * (i % 5 == 0)} {prose(i + 500)}"
        for i in range(300)
    ]
    return fit_toxicity_model(
        make_documents_df(spark, texts),
        make_df(spark, LABEL_SCHEMA, [(i, int(i % 5 == 0)) for i in range(300)]),
    )


def score_texts(spark, model, *texts):
    results = collect_by_key(
        score_toxicity(make_documents_df(spark, texts), model),
        "doc_id",
        "toxicity",
        "offending_sentences",
    )
    return [results[i] for i in range(len(texts))]


def test_locates_toxic_sentences_from_document_level_labels(spark, model):
    text = f"😀 {prose(1_000, 9_000)} You GRXZW, you! {prose(1_001, 18)}\nsuch a vyqphk"
    ((score, sentences),) = score_texts(spark, model, text)
    assert [text[span["start"] : span["end"]] for span in sentences] == [
        "You GRXZW, you",
        "such a vyqphk",
    ]
    assert score > 0.95


def test_sentence_scores_combine_by_noisy_or(spark, model):
    baseline, first, second, both = (
        1 - result[0]
        for result in score_texts(spark, model, "", "a grxz", "vyqp", "a grxz. vyqp")
    )
    assert both == pytest.approx(first * second / baseline)


def test_clean_texts_of_any_length_are_not_flagged(spark, model):
    results = score_texts(
        spark, model, None, "", "?!", prose(2_000), prose(2_001, 20_000)
    )
    assert all(score < 0.5 and not sentences for score, sentences in results)
    assert results[0] == results[1] == results[2]


def test_detects_toxic_word_that_only_cooccurred_with_another_in_training(spark):
    insults = [
        f"grxzw. {prose(i, 9)} {'vyqphk' * (i % 2)}" * (i % 5 == 0) for i in range(300)
    ]
    texts = [
        f"{prose(i)} {insult} {prose(i + 500)}" for i, insult in enumerate(insults)
    ]
    labels_df = make_df(
        spark,
        LABEL_SCHEMA,
        [(i, int(bool(insult))) for i, insult in enumerate(insults)],
    )
    fitted_model = fit_toxicity_model(make_documents_df(spark, texts), labels_df)
    (toxic_score, _), (clean_score, _) = score_texts(
        spark, fitted_model, f"{prose(1_000)} vyqphk", prose(1_001, 200_000)
    )
    assert toxic_score > 0.9 and clean_score < 0.1


def test_model_without_toxic_examples_flags_nothing(spark):
    untrained_model = fit_toxicity_model(
        make_documents_df(spark, ["a"]), make_df(spark, LABEL_SCHEMA, [])
    )
    assert score_texts(spark, untrained_model, "grxzw. " * 50_000)[0][0] < 0.5


def test_held_out_precision_and_recall(spark, large_shop_dir):
    predictions = collect_by_key(
        toxicity_scores(spark, large_shop_dir).filter("held_out"), "doc_id", "predicted"
    )
    labels = read_rows(large_shop_dir, "labels", "doc_id", "toxic")
    y_true, y_pred = np.array(
        [
            (toxic, predictions[doc_id])
            for doc_id, toxic in labels
            if doc_id in predictions
        ]
    ).T
    assert y_true[y_pred == 1].mean() > 0.95 and y_pred[y_true == 1].mean() > 0.8
