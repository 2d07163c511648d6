"""Toxicity detection with multiple-instance learning: train on document labels and identify the toxic sentences.

Each sentence's toxicity is a logistic function of its word features. A document is toxic if any of its sentences is
(noisy-OR). Weights are constrained to be non-negative, so padding with benign text cannot mask toxic content.

A single toxic term is enough to explain a label, so the likelihood gives little signal for terms that co-occur with
others. Each weight is therefore regularised towards a prior based on how overrepresented its feature is in toxic
documents.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoptrail.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    to_struct_lists,
    row_sums,
)
from shoptrail.llm.batches import BATCH_BYTES, rebatch, whole_text, with_arrow_columns
from shoptrail.llm.features import Features, SubwordConfig
from shoptrail.llm.sampling import (
    SampleLimit,
    stratified_sample,
    label_counts,
    collect_training_texts,
)
from shoptrail.llm.texts import Texts
from shoptrail.operators.skew import lookup_join

DEFAULT_SAMPLE_LIMIT = SampleLimit(documents=6_000, text_bytes=16 * 2**20)
THRESHOLD = 0.5

# 63-bit hashes avoid collisions between benign and toxic words. The model stores only the few slots it uses.
_SUBWORD_CONFIG = SubwordConfig(prefixes=(4, 5, 6, 7), suffixes=(5,), bits=63)

# Sentence-ending characters in Latin, East Asian, Arabic and Indic scripts.
_SENTENCE_TERMINATORS = "\n.!?…。！？؟।"
_OTHER, _IN_WORD, _ENDS_SENTENCE = range(3)

# A feature is selected only if its rate in toxic documents is at least this multiple of its rate in clean ones.
_MIN_FEATURE_RATE_RATIO = 3

# Priors use the count minus this many standard errors, because a rare word can look predictive by chance.
_STANDARD_ERRORS = 3

_TRAINING_STEPS = 300
_LEARNING_RATE = 0.3
_L1_PENALTY = 0.3
_PRIOR_STRENGTH = 0.5


def _character_class(character: str) -> int:
    return (
        _IN_WORD
        if character.isalnum()
        else _ENDS_SENTENCE if character in _SENTENCE_TERMINATORS else _OTHER
    )


class _Sentences:
    """A batch split into sentences. Sentence `i` starts at word `word_bounds[i]`, text `i` at sentence `bounds[i]`."""

    def __init__(self, strings: pa.Array) -> None:
        texts = Texts.of(strings)
        classes = texts.classes(_character_class)
        self.words = texts.words(classes == _IN_WORD)
        is_sentence_start = np.zeros(len(self.words) + 1, bool)
        is_sentence_start[self.words.bounds] = True
        is_sentence_start[
            np.searchsorted(
                self.words.starts, np.flatnonzero(classes == _ENDS_SENTENCE)
            )
        ] = True
        self.word_bounds = np.flatnonzero(is_sentence_start)
        self.bounds = np.searchsorted(self.word_bounds, self.words.bounds)
        vocabulary, self.spellings = self.words.vocabulary()
        self.features = _SUBWORD_CONFIG.features(vocabulary)

    def distinct_words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, vocabulary index) pairs as two arrays."""
        return np.divmod(
            pc.unique(
                offsets_to_row_indices(self.words.bounds) << 32 | self.spellings
            ).to_numpy(),
            2**32,
        )


def _hazard(logits: np.ndarray | float) -> np.ndarray:
    """Return the softplus of the logits, `-log(1 - p)`, which is additive under noisy-OR."""
    return np.logaddexp(0, logits)


def _hazard_to_probability(hazards: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazards)


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR model: `weights` for feature `slots`, a sentence `bias`, and `leak`, the background toxicity logit."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float

    def score(self, strings: pa.Array) -> list:
        sentences = _Sentences(strings)
        word_scores = sentences.features.among(self.slots).scores(self.weights)[
            sentences.spellings
        ]
        # Subtract the baseline hazard, so that length alone cannot make a clean text score as toxic.
        hazards = _hazard(
            self.bias + row_sums(word_scores, sentences.word_bounds)
        ) - _hazard(self.bias)
        scores = _hazard_to_probability(
            row_sums(hazards, sentences.bounds) + _hazard(self.leak)
        )
        doc_indices = offsets_to_row_indices(sentences.bounds)
        max_hazards = np.zeros(len(strings))
        np.maximum.at(max_hazards, doc_indices, hazards)
        flagged = np.flatnonzero(
            (_hazard_to_probability(hazards) >= THRESHOLD)
            | (scores[doc_indices] >= THRESHOLD) & (hazards == max_hazards[doc_indices])
        )
        span_doc_indices, start, end = sentences.words.spans(
            sentences.word_bounds[flagged], sentences.word_bounds[flagged + 1]
        )
        return [
            scores,
            to_struct_lists(
                span_doc_indices,
                len(strings),
                start=start,
                end=end,
                score=_hazard_to_probability(hazards[flagged]),
            ),
        ]


def _iter_sentence_batches(
    strings: pa.Array, is_toxic: np.ndarray
) -> Iterator[tuple[_Sentences, np.ndarray]]:
    for batch in rebatch(
        [pa.StructArray.from_arrays([strings, is_toxic], ["text", "toxic"])],
        BATCH_BYTES,
    ):
        yield _Sentences(batch.field("text")), np.asarray(batch.field("toxic"))


def _select_features(
    strings: pa.Array, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slots of features that recur and are overrepresented in toxic documents, and their prior weights.

    Each prior is the log of a conservative estimate of how far the feature exceeds the minimum rate ratio.
    """
    slots = np.empty(0, np.int64)
    for sentences, _ in _iter_sentence_batches(
        strings.filter(is_toxic), is_toxic[is_toxic]
    ):
        slots = pc.unique(np.append(slots, sentences.features.slots)).to_numpy()
    feature_counts = np.zeros((2, len(slots)))
    word_totals = np.ones(2)
    for sentences, labels in _iter_sentence_batches(strings, is_toxic):
        features, (doc_indices, vocab_indices) = (
            sentences.features.among(slots),
            sentences.distinct_words(),
        )
        for label in (0, 1):
            doc_frequencies = np.bincount(
                vocab_indices[labels[doc_indices] == label], minlength=features.size
            )
            feature_counts[label] += features.totals(doc_frequencies, len(slots))
            word_totals[label] += doc_frequencies.sum()
    min_count_ratio = _MIN_FEATURE_RATE_RATIO * word_totals[1] / word_totals[0]
    is_selected = feature_counts[1] >= np.maximum(
        min_count_ratio * feature_counts[0], 2
    )
    clean_counts, toxic_counts = feature_counts[:, is_selected]
    # The square root of a Poisson count has a standard error of one half.
    count_lower_bounds = (
        np.maximum(np.sqrt(toxic_counts) - _STANDARD_ERRORS / 2, 0) ** 2
    )
    return slots[is_selected], np.log(
        np.maximum(count_lower_bounds / (min_count_ratio * (clean_counts + 1)), 1)
    )


def _stack_features(
    matrices: Sequence[Features], slot_offsets: Iterable[int]
) -> Features:
    row_offsets = lengths_to_offsets([matrix.size for matrix in matrices])
    empty = np.empty(0, np.int64)
    return Features(
        np.concatenate(
            [
                empty,
                *(
                    matrix.words + offset
                    for matrix, offset in zip(matrices, row_offsets)
                ),
            ]
        ),
        np.concatenate(
            [
                empty,
                *(
                    matrix.slots + offset
                    for matrix, offset in zip(matrices, slot_offsets)
                ),
            ]
        ),
        row_offsets[-1],
    )


class _NoisyOrLoss:
    """Weighted noisy-OR loss over a training sample, as a function of the weights of the given feature `slots`."""

    def __init__(
        self,
        strings: pa.Array,
        is_toxic: np.ndarray,
        sample_weights: np.ndarray,
        slots: np.ndarray,
    ) -> None:
        self.slots = slots
        self.toxic = is_toxic
        self.importance = sample_weights
        feature_matrices = []
        sentence_matrices = []
        sentence_counts = []
        for sentences, _ in _iter_sentence_batches(strings, is_toxic):
            feature_matrices.append(sentences.features.among(self.slots))
            word_indices = np.flatnonzero(
                np.isin(sentences.spellings, feature_matrices[-1].words)
            )
            # The sentence-by-word matrix uses the same sparse format as the word-by-feature matrix.
            sentence_indices = (
                np.searchsorted(sentences.word_bounds, word_indices, "right") - 1
            )
            sentence_matrices.append(
                Features(
                    sentence_indices,
                    sentences.spellings[word_indices],
                    sentences.bounds[-1],
                )
            )
            sentence_counts.extend(np.diff(sentences.bounds))
        self.features = _stack_features(feature_matrices, repeat(0))
        self.bounds = lengths_to_offsets(sentence_counts)
        self.sentences = _stack_features(
            sentence_matrices,
            lengths_to_offsets([matrix.size for matrix in feature_matrices]),
        )

    def gradient(self, parameters: np.ndarray) -> np.ndarray:
        """Return the gradient of the loss. `parameters` is `[bias, leak, *weights]`, with one weight per slot."""
        bias = parameters[0]
        leak = parameters[1]
        weights = parameters[2:]
        hazards = _hazard(bias + self.sentences.scores(self.features.scores(weights)))
        doc_hazards = row_sums(hazards, self.bounds) + _hazard(leak)
        doc_grads = self.importance * np.where(
            self.toxic, -np.exp(-doc_hazards) / _hazard_to_probability(doc_hazards), 1
        )
        sentence_grads = np.repeat(
            doc_grads, np.diff(self.bounds)
        ) * _hazard_to_probability(hazards)
        weight_grads = self.features.totals(
            self.sentences.totals(sentence_grads, self.features.size), len(self.slots)
        )
        return np.concatenate(
            [
                [
                    sentence_grads.sum(),
                    doc_grads.sum() * _hazard_to_probability(_hazard(leak)),
                ],
                weight_grads,
            ]
        )


def _fit(strings: pa.Array, is_toxic: np.ndarray, toxic_rate: float) -> ToxicityModel:
    """Minimise the regularised loss with projected Adam, reweighting the sample to match the true `toxic_rate`.

    Each weight has an L2 penalty on its distance from its prior, plus an L1 penalty if that prior is zero.
    """
    clean_weight = (
        (1 - toxic_rate) / toxic_rate * (is_toxic.sum() + 1) / ((~is_toxic).sum() + 1)
    )
    slots, prior = _select_features(strings, is_toxic)
    loss = _NoisyOrLoss(strings, is_toxic, np.where(is_toxic, 1, clean_weight), slots)
    parameters = np.concatenate([[-6.0, -6.0], np.zeros(len(slots))])
    first_moment, second_moment = np.zeros((2, len(parameters)))
    for step in range(1, _TRAINING_STEPS + 1):
        gradient = loss.gradient(parameters)
        gradient[2:] += _PRIOR_STRENGTH * (parameters[2:] - prior) + _L1_PENALTY * (
            prior == 0
        )
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 0.1)
        )
        parameters -= _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
        np.maximum(parameters[2:], 0, out=parameters[2:])
    is_nonzero = parameters[2:] > 0
    return ToxicityModel(
        slots[is_nonzero], parameters[2:][is_nonzero], *parameters[:2].tolist()
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    sample_limit: SampleLimit = DEFAULT_SAMPLE_LIMIT,
) -> ToxicityModel:
    """Train on a stratified sample, capped by `sample_limit`, of documents whose `doc_id` is labelled 0 or 1.

    Other label values are ignored, and a text counts once per distinct label. If there are no toxic examples, the
    model flags nothing as toxic.
    """
    valid_labels = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .distinct()
    )
    counts = {0: 1, 1: 1} | label_counts(valid_labels)
    texts = docs.select("doc_id", col(text_col).alias("text"))
    examples = collect_training_texts(
        lookup_join(
            texts, stratified_sample(valid_labels, counts, sample_limit), ["doc_id"]
        ),
        counts,
        sample_limit,
    )
    return _fit(
        examples["text"].combine_chunks(),
        examples["label"].to_numpy() == 1,
        counts[1] / sum(counts.values()),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add `toxicity`, the probability that any sentence in the full text is toxic, and `offending_sentences`.

    `offending_sentences` lists the sentences that reach the threshold on their own or, if only the document does, its
    highest-scoring ones. Each has a `score` and the `start` and exclusive `end` of its words as code point offsets.
    Null or empty text gets the leak probability.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "toxicity DOUBLE, offending_sentences ARRAY<STRUCT<start: BIGINT, end: BIGINT, score: DOUBLE>>"
    return with_arrow_columns(
        docs,
        schema,
        lambda strings: broadcast_model.value.score(strings),
        whole_text(text_col),
    )
