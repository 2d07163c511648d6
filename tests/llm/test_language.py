from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm.arrays import lengths_to_offsets
from shoptrail.llm.crf import Posterior
from shoptrail.llm.features import SubwordConfig
from shoptrail.llm.language import fit_language_model, identify_languages
from shoptrail.llm.sampling import (
    SampleLimit,
    stratified_sample,
    label_counts,
    collect_training_texts,
)
from tests.builders import collect_by_key, make_df, collect_rows
from tests.llm.corpus import prose, make_documents_df

# Three synthetic languages with mostly overlapping alphabets.
ALPHABETS = {"aa": "aeimnrstkw", "bb": "aeimnrstéq", "cc": "aeimnrstжю"}


def generate_text(language, seed, num_words=60):
    return prose(seed, num_words, ALPHABETS[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(language, seed), language)
        for seed, language in enumerate(list(ALPHABETS) * 30)
    ]
    rows += [
        (100, "123", "digits"),
        (101, None, "aa"),
        (102, generate_text("aa", 0), None),
    ]
    return fit_language_model(
        make_df(spark, "doc_id BIGINT, text STRING, lang STRING", rows)
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    offsets = lengths_to_offsets([3, 0, 1, 5, 3, 0])
    emissions = rng.normal(size=(6, 3))
    transitions = rng.normal(size=(3, 3))
    word_ids = rng.integers(6, size=12)
    marginals = np.zeros((12, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        paths = [np.array(path, int) for path in product(range(3), repeat=end - start)]
        scores = [
            emissions[word_ids[start:end], path].sum()
            + transitions[path[:-1], path[1:]].sum()
            for path in paths
        ]
        for path, probability in zip(paths, np.exp(scores) / np.exp(scores).sum()):
            marginals[np.arange(start, end), path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    posterior = Posterior(emissions, transitions, word_ids, offsets)
    assert posterior.marginals == pytest.approx(marginals, abs=1e-5)
    assert posterior.expected_transitions() == pytest.approx(
        transition_counts, abs=1e-5
    )


def test_subword_features_are_case_insensitive_and_batch_independent():
    config = SubwordConfig(prefixes=(2,), suffixes=(3,), ngrams=(2,))
    single = config.features(pa.array(["éclat"]))
    batched = config.features(pa.array(["x", "ÉCLAT", "long"]))
    assert (
        len(set(single.slots)) == 7
        and single.slots.tolist() == batched.slots[batched.words == 1].tolist()
    )


def test_model_learns_to_favour_self_transitions(model):
    assert model.languages == list(ALPHABETS)
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()


def test_span_accuracy_on_unseen_code_switched_texts(model):
    rng, is_correct = np.random.default_rng(1), []
    for seed in range(1_000, 1_200, 5):
        languages = rng.choice(list(ALPHABETS), 4)
        passages = [
            generate_text(language, seed + i, rng.integers(5, 30)) + " "
            for i, language in enumerate(languages)
        ]
        true_labels = np.repeat(languages, list(map(len, passages)))
        for span in model.label(pa.array(["".join(passages)]))[2][0].as_py():
            is_correct += list(
                true_labels[span["start"] : span["end"]] == span["language"]
            )
    assert np.mean(is_correct) > 0.95


def test_detection_uses_full_text_and_span_offsets_are_code_points(spark, model):
    prefix = f"😀 {generate_text('cc', 500, 1_000)} жюж"
    suffix = f"kwk {generate_text('aa', 501, 3_000)}"
    labelled_df = identify_languages(
        make_documents_df(spark, [f"{prefix} {suffix}", None, "", "42 ?!"]), model
    )
    result = collect_by_key(
        labelled_df, "doc_id", "language", "language_score", "language_spans"
    )
    assert [result[doc_id] for doc_id in (1, 2, 3)] == [("und", 0, [])] * 3
    language, score, spans = result[0]
    assert (language, score) == ("aa", pytest.approx(0.75, abs=0.02))
    assert spans[0]["start"] == 2 and ("cc", len(prefix)) in [
        (span["language"], span["end"]) for span in spans
    ]


def test_training_sample_respects_limits_and_keeps_rare_labels(spark):
    rows = [(i, "short", str(i)) for i in range(500)] + [
        (i, "long", f"{i:01000}") for i in range(500)
    ]
    labelled_df = make_df(
        spark, "doc_id BIGINT, label STRING, text STRING", rows + [(1, "rare", "x")] * 3
    )
    counts = label_counts(labelled_df)
    limit = SampleLimit(documents=90, text_bytes=15_000)
    labels = collect_rows(
        collect_training_texts(
            stratified_sample(labelled_df, counts, limit), counts, limit
        ),
        "label",
    )
    assert (labels.count("long"), labels.count("rare")) == (
        5,
        1,
    ) and 15 <= labels.count("short") <= 30
