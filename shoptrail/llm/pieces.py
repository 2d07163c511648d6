"""Pre-tokenize texts for byte-level BPE, which merges only within words, numbers, punctuation and whitespace."""

import re
from collections.abc import Collection

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from shoptrail.llm.arrays import concat_ranges
from shoptrail.llm.texts import Texts

# Suffixes that complete a pre-token starting with an apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# One character from each class that forms runs: letters, numbers and punctuation. The fourth class is whitespace.
_CLASS_REPRESENTATIVES = "a1!"
_WHITESPACE_CLASS = len(_CLASS_REPRESENTATIVES)

_PRE_TOKENIZER = ByteLevel(add_prefix_space=False)


def _character_class(character: str) -> int:
    """Classify a character using the `tokenizers` library, whose Unicode version may differ from Python's."""
    for class_id, representative in enumerate(_CLASS_REPRESENTATIVES):
        if len(_PRE_TOKENIZER.pre_tokenize_str(representative + character)) == 1:
            return class_id
    return _WHITESPACE_CLASS


def _find_occurrences(texts: Texts, strings: Collection[bytes]) -> np.ndarray:
    """Return the start and end offsets of the leftmost-longest matches of `strings` in each text."""
    data, spans = texts.data.tobytes(), []
    if present := sorted(
        (string for string in strings if string in data), key=len, reverse=True
    ):
        pattern = re.compile(b"|".join(map(re.escape, present)))
        for start, end in zip(texts.bounds[:-1].tolist(), texts.bounds[1:].tolist()):
            spans += (match.span() for match in pattern.finditer(data, start, end))
    return np.array(spans, np.int64).reshape(-1, 2)


def pretoken_offsets(texts: Texts, added_tokens: Collection[bytes] = ()) -> np.ndarray:
    """Return the start offset of each pre-token, followed by the end offset of the last one.

    A pre-token is a contraction, or a run of one character class with at most one leading space. Each string in
    `added_tokens` is kept as a single pre-token.
    """
    data = texts.data
    classes = texts.classes(_character_class)
    added_spans = _find_occurrences(texts, added_tokens)
    hard_boundaries = np.zeros(len(data) + 1, bool)
    hard_boundaries[texts.bounds] = hard_boundaries[added_spans] = True
    boundaries = hard_boundaries.copy()
    boundaries[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before non-whitespace. A plain space becomes the next pre-token's prefix.
    is_last_whitespace = (classes == _WHITESPACE_CLASS) & (
        boundaries[1:] > hard_boundaries[1:]
    )
    is_prefix_space = is_last_whitespace & (data == ord(" "))
    boundaries[:-1] |= is_prefix_space
    boundaries[1:] &= ~is_prefix_space
    whitespace_offsets = np.flatnonzero(is_last_whitespace > is_prefix_space)
    while (is_continuation_byte := data[whitespace_offsets] >> 6 == 0b10).any():
        whitespace_offsets -= is_continuation_byte
    boundaries[whitespace_offsets] = True

    apostrophes = np.flatnonzero((data == ord("'")) & boundaries[:-1])
    for suffix in _CONTRACTIONS:
        starts = apostrophes
        for offset, byte in enumerate(suffix, 1):
            starts = starts[~hard_boundaries[starts + offset]]
            starts = starts[data[starts + offset] == byte]
        boundaries[starts + 1], boundaries[starts + 1 + len(suffix)] = False, True

    boundaries[
        concat_ranges(added_spans[:, 0] + 1, added_spans[:, 1] - added_spans[:, 0] - 1)
    ] = False
    return np.flatnonzero(boundaries)
