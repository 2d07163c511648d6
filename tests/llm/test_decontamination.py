import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shoptrail.llm.arrays import lengths_to_offsets
from shoptrail.llm.automaton import ROOT, AhoCorasickAutomaton
from shoptrail.llm.decontamination import find_contamination
from tests.builders import collect_by_key, make_df
from tests.llm.corpus import make_documents_df


@given(
    st.lists(st.lists(st.integers(1, 3), min_size=1, max_size=6)),
    st.integers(0, 99),
    st.integers(0, 400),
)
def test_automaton_finds_all_pattern_occurrences(patterns, seed, length):
    text = np.random.default_rng(seed).choice(4, size=length, p=[0.04, 0.5, 0.3, 0.16])
    offsets = lengths_to_offsets(list(map(len, patterns)))
    automaton = AhoCorasickAutomaton(
        np.array(sum(patterns, []), int), offsets[:-1], np.diff(offsets)
    )
    (ends, states), matches = automaton.scan(text), set()
    while len(ends):
        matches |= set(zip(ends, states))
        states = automaton.shorter_matches(states)
        ends = ends[states != ROOT]
        states = states[states != ROOT]
    assert matches == {
        (start + len(pattern) - 1, state)
        for pattern, state in zip(patterns, automaton.pattern_states)
        for start in range(length)
        if text[start : start + len(pattern)].tolist() == pattern
    }


@pytest.mark.parametrize("automaton_text_bytes", [10_000, 30])
def test_finds_questions_and_answers_at_original_offsets(spark, automaton_text_bytes):
    items = [
        (2, "What is the capital of France?", "Paris"),
        (10, "capital of", None),
        (3, "of France or Spain", ""),
    ]
    texts = [
        "😀 So... WHAT is\n the (capital) of_France or not? paris!",
        "What is",
        "the capital. Parisian",
        None,
    ]
    result = find_contamination(
        make_documents_df(spark, texts).coalesce(1),
        make_df(spark, "item_id INT, question STRING, answer STRING", items),
        fields=["question", "answer"],
        window=3,
        automaton_text_bytes=automaton_text_bytes,
    )
    result = collect_by_key(
        result, "doc_id", "n_words", "n_hit", "item_ids", "contaminated", "hits"
    )
    assert [result[doc_id] for doc_id in (1, 2, 3)] == [
        (num_words, 0, [], False, []) for num_words in (2, 3, 0)
    ]
    *summary, hits = result[0]
    assert summary == [11, 8, ["10", "2", "3"], True]
    assert [texts[0][hit["start"] : hit["end"]] for hit in hits] == [
        "WHAT is\n the (capital) of_France or",
        "paris",
    ]
