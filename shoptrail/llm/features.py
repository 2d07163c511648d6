"""Subword feature hashing, for linear models whose size is independent of the vocabulary."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptrail.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from shoptrail.llm.texts import Texts, code_points

# 2**64 divided by the golden ratio. It is odd, so it is invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Features:
    """A sparse word-by-feature matrix in COO format with `size` rows: word `words[i]` has feature `slots[i]`."""

    words: np.ndarray
    slots: np.ndarray
    size: int

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of the feature weights for each word."""
        return np.bincount(self.words, weights[self.slots], self.size)

    def totals(self, values: np.ndarray, num_slots: int) -> np.ndarray:
        """Return, for each feature slot, the sum of `values` over the words that have that feature."""
        return np.bincount(self.slots, values[self.words], num_slots)

    def among(self, selected_slots: np.ndarray) -> "Features":
        """Filter to the distinct `selected_slots`, reindexing each feature by its position in that array."""
        indices = (
            pc.index_in(self.slots, pa.array(selected_slots)).fill_null(-1).to_numpy()
        )
        return Features(self.words[indices >= 0], indices[indices >= 0], self.size)


@dataclass(frozen=True)
class SubwordConfig:
    """Prefix, suffix and n-gram lengths, in characters, to extract in addition to the whole lowercased word."""

    prefixes: Sequence[int] = ()
    suffixes: Sequence[int] = ()
    ngrams: Sequence[int] = ()
    bits: int = 18

    @property
    def slots(self) -> int:
        return 1 << self.bits

    def _parts(
        self, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the word indices, start offsets and end offsets of the subwords of each feature type."""
        starts = offsets[:-1]
        ends = offsets[1:]
        char_to_word = offsets_to_row_indices(offsets)
        yield np.arange(len(starts)), starts, ends
        for length in self.prefixes:
            word_ids = np.flatnonzero(ends - starts >= length)
            yield word_ids, starts[word_ids], starts[word_ids] + length
        for length in self.suffixes:
            word_ids = np.flatnonzero(ends - starts >= length)
            yield word_ids, ends[word_ids] - length, ends[word_ids]
        for length in self.ngrams:
            ngram_starts = np.flatnonzero(
                np.arange(len(char_to_word)) + length <= ends[char_to_word]
            )
            yield char_to_word[ngram_starts], ngram_starts, ngram_starts + length

    def features(self, vocabulary: pa.Array) -> Features:
        """Extract features from non-empty words, hashing each subword in O(1) with a polynomial rolling hash."""
        lowercased = pc.utf8_lower(vocabulary)
        char_codes = code_points(Texts.of(lowercased).data)
        prefix_sums = np.zeros(len(char_codes) + 1, np.uint64)
        np.cumsum(
            char_codes * np.cumprod(np.full(len(char_codes), _HASH_BASE, np.uint64)),
            out=prefix_sums[1:],
        )
        inverse_powers = np.cumprod(
            np.full(len(char_codes), pow(_HASH_BASE, -1, 2**64), np.uint64)
        )
        words, slots = [], []
        for feature_type, (word_ids, starts, ends) in enumerate(
            self._parts(lengths_to_offsets(pc.utf8_length(lowercased).to_numpy()))
        ):
            hashes = (
                (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
                + (feature_type << 32)
            ) * _HASH_BASE
            words.append(word_ids)
            slots.append((hashes ^ hashes >> 32) * _HASH_BASE >> 64 - self.bits)
        return Features(
            np.concatenate(words), np.concatenate(slots).view(np.int64), len(vocabulary)
        )
