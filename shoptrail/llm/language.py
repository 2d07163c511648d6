"""Language identification for code-switched text, with a linear-chain conditional random field over words.

A word's features are its affixes, character n-grams and lexicon membership. Learned transitions use context to
disambiguate words shared by several languages, and forward-backward inference gives each word's posterior.
Labels exist only at document level, so training sequences are built by concatenating passages from different
documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoptrail.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    to_struct_lists,
    row_sums,
)
from shoptrail.llm.batches import BATCH_BYTES, whole_text, with_arrow_columns
from shoptrail.llm.crf import Posterior
from shoptrail.llm.features import Features, SubwordConfig
from shoptrail.llm.sampling import (
    SampleLimit,
    stratified_sample,
    label_counts,
    collect_training_texts,
)
from shoptrail.llm.texts import Texts, Words

DEFAULT_SAMPLE_LIMIT = SampleLimit(documents=4_000, text_bytes=8 * 2**20)
UNDETERMINED = "und"

_SUBWORD_CONFIG = SubwordConfig(
    prefixes=(2, 3, 4), suffixes=(2, 3, 4), ngrams=(1, 2, 3)
)

# Minimum number of occurrences in a language's sample for a word to be included in its lexicon.
_LEXICON_MIN_COUNT = 3

# Each training step builds a mini-batch of sequences, each concatenated from a few passages of random length.
_TRAINING_STEPS = 120
_SEQUENCES_PER_STEP = 128
_PASSAGES_PER_SEQUENCE = 3
_MAX_PASSAGE_WORDS = 40
_LEARNING_RATE = 0.15
_TRANSITION_LEARNING_RATE = 0.5


def _tokenize_words(strings: pa.Array) -> Words:
    texts = Texts.of(strings)
    return texts.words(texts.classes(str.isalpha).view(bool))


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters, with one lexicon, one row of feature `weights` and one row of `transitions` per language."""

    languages: list[str]
    lexicons: list[pa.Array]
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, vocabulary: pa.Array) -> Features:
        subwords = _SUBWORD_CONFIG.features(vocabulary)
        lowercased = pc.utf8_lower(vocabulary)
        lexicon_matches = [
            np.flatnonzero(pc.is_in(lowercased, lexicon)) for lexicon in self.lexicons
        ]
        lexicon_slots = np.repeat(
            _SUBWORD_CONFIG.slots + np.arange(len(lexicon_matches)),
            list(map(len, lexicon_matches)),
        )
        return Features(
            np.concatenate([subwords.words, *lexicon_matches]),
            np.append(subwords.slots, lexicon_slots),
            subwords.size,
        )

    def emissions(self, features: Features) -> np.ndarray:
        return np.column_stack([features.scores(weights) for weights in self.weights])

    def label(self, strings: pa.Array) -> list:
        words = _tokenize_words(strings)
        if not self.languages or not len(words):
            return [[value] * len(strings) for value in (UNDETERMINED, 0.0, [])]
        vocabulary, word_ids = words.vocabulary()
        chunks = (
            vocabulary[offset : offset + 2**15]
            for offset in range(0, len(vocabulary), 2**15)
        )
        emissions = np.concatenate(
            [self.emissions(self.features(chunk)) for chunk in chunks]
        )
        marginals = Posterior(
            emissions, self.transitions, word_ids, words.bounds
        ).marginals
        names = pa.array([*self.languages, UNDETERMINED])
        word_counts = np.diff(words.bounds)
        proportions = (
            row_sums(marginals, words.bounds) / np.maximum(word_counts, 1)[:, None]
        )
        doc_labels = np.where(
            word_counts > 0, proportions.argmax(axis=1), len(self.languages)
        )

        word_labels = marginals.argmax(axis=1)
        span_offsets = np.union1d(
            words.bounds, np.flatnonzero(word_labels[1:] != word_labels[:-1]) + 1
        )
        span_rows, start, end = words.spans(span_offsets[:-1], span_offsets[1:])
        spans = to_struct_lists(
            span_rows,
            len(strings),
            start=start,
            end=end,
            language=names.take(word_labels[span_offsets[:-1]]),
        )
        return [names.take(doc_labels), proportions.max(axis=1).clip(0, 1), spans]


def _train(
    model: LanguageModel, vocabulary: pa.Array, corpora: list[np.ndarray]
) -> None:
    """Train `model` in place with AdaGrad, maximising the conditional likelihood of synthetic sequences.

    `corpora` holds one array of word ids per language.
    """
    rng = np.random.default_rng(0)
    num_languages = len(corpora)
    corpus_ids = np.concatenate(corpora)
    corpus_offsets = lengths_to_offsets(list(map(len, corpora)))
    weight_accumulator = np.full_like(model.weights, 1e-2)
    transition_accumulator = np.ones_like(model.transitions)
    for _ in range(_TRAINING_STEPS):
        languages = rng.integers(
            num_languages, size=_SEQUENCES_PER_STEP * _PASSAGES_PER_SEQUENCE
        )
        lengths = rng.integers(1, _MAX_PASSAGE_WORDS + 1, size=len(languages))
        labels = np.repeat(languages, lengths)
        sequence_offsets = lengths_to_offsets(lengths)[::_PASSAGES_PER_SEQUENCE]
        positions = (
            concat_ranges(rng.integers(2**40, size=len(languages)), lengths)
            % np.diff(corpus_offsets)[labels]
        )
        unique_ids, word_ids = np.unique(
            corpus_ids[corpus_offsets[labels] + positions], return_inverse=True
        )
        features = model.features(vocabulary.take(unique_ids))
        posterior = Posterior(
            model.emissions(features), model.transitions, word_ids, sequence_offsets
        )

        slots, slot_indices = np.unique(features.slots, return_inverse=True)
        features = Features(features.words, slot_indices, features.size)
        for language, marginal in enumerate(posterior.marginals.T):
            gradient = features.totals(
                np.bincount(word_ids, (labels == language) - marginal), len(slots)
            )
            weight_accumulator[language, slots] += gradient**2
            model.weights[language, slots] += (
                _LEARNING_RATE * gradient / np.sqrt(weight_accumulator[language, slots])
            )

        next_positions = np.setdiff1d(np.arange(len(labels)), sequence_offsets)
        observed_transitions = np.bincount(
            labels[next_positions - 1] * num_languages + labels[next_positions],
            minlength=num_languages**2,
        ).reshape(num_languages, num_languages)
        gradient = observed_transitions - posterior.expected_transitions()
        transition_accumulator += gradient**2
        model.transitions[:] += (
            _TRANSITION_LEARNING_RATE * gradient / np.sqrt(transition_accumulator)
        )


def _fit(strings: pa.Array, labels: pa.Array) -> LanguageModel:
    words = _tokenize_words(pc.utf8_lower(strings))
    labels = labels.dictionary_encode()
    vocabulary, word_ids = words.vocabulary()
    word_labels = np.repeat(labels.indices.to_numpy(), np.diff(words.bounds))
    unique_labels = np.unique(word_labels)
    corpora = [word_ids[word_labels == language] for language in unique_labels]
    model = LanguageModel(
        labels.dictionary.take(unique_labels).to_pylist(),
        [
            vocabulary.take(np.flatnonzero(np.bincount(corpus) >= _LEXICON_MIN_COUNT))
            for corpus in corpora
        ],
        np.zeros(
            (len(unique_labels), _SUBWORD_CONFIG.slots + len(unique_labels)), np.float32
        ),
        np.zeros((len(unique_labels), len(unique_labels))),
    )
    if corpora:
        _train(model, vocabulary, corpora)
    return model


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    sample_limit: SampleLimit = DEFAULT_SAMPLE_LIMIT,
) -> LanguageModel:
    """Fit a language identification model on a sample of the labelled documents, bounded by `sample_limit`.

    `doc_id` is used only for sampling. Rows with no label or no letters are ignored, and texts are deduplicated.
    """
    labelled_df = docs.select(
        "doc_id",
        col(label_col).cast("string").alias("label"),
        col(text_col).alias("text"),
    )
    counts = label_counts(labelled_df) or {UNDETERMINED: 1}
    examples = collect_training_texts(
        stratified_sample(labelled_df, counts, sample_limit), counts, sample_limit
    )
    return _fit(examples["text"].combine_chunks(), examples["label"].combine_chunks())


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Predict the language of every word in the full text, and add these columns:

    - `language`: the language with the largest expected proportion of words. `language_score` is that proportion.
    - `language_spans`: runs of words with the same most likely `language`, with `start` and exclusive `end` in
      code points.

    Words are runs of letters. If the text has no words or the model has no languages, the result is `und` with
    score 0 and no spans. Ties are broken by language name, in ascending order.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = """
        language STRING, language_score DOUBLE,
        language_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT, language: STRING>>"""
    # Forward-backward stores a few values per word and language, so use smaller batches for more languages.
    batch_bytes = 8 * BATCH_BYTES // max(len(model.languages), 4)
    return with_arrow_columns(
        docs,
        schema,
        lambda texts: broadcast_model.value.label(texts),
        whole_text(text_col),
        batch_bytes=batch_bytes,
    )
