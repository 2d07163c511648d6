"""Vectorised tokenisation over a single UTF-8 buffer per batch, which avoids creating a Python object per word."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from shoptrail.llm.arrays import to_binary_array

_NUM_CODE_POINTS = 0x110000
_UNCLASSIFIED = 255


@cache
def _class_table(classify: Callable[[str], int]) -> np.ndarray:
    table = np.full(_NUM_CODE_POINTS, _UNCLASSIFIED, np.uint8)
    table[:256] = [classify(chr(codepoint)) for codepoint in range(256)]
    return table


def code_points(utf8: np.ndarray) -> np.ndarray:
    return np.frombuffer(utf8.tobytes().decode().encode("utf-32-le"), np.uint32)


@dataclass(frozen=True)
class Texts:
    """A batch of UTF-8 texts. Text `i` is `data[bounds[i] : bounds[i + 1]]`; positions are byte offsets in `data`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Texts":
        """Create a batch from an Arrow string or binary array, treating nulls as empty strings."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = strings.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def classes(self, classify: Callable[[str], int]) -> np.ndarray:
        """Return the character class (0 to 254) of each byte. `classify` is called once per character per process."""
        table = _class_table(classify)
        classes = np.frombuffer(
            bytearray(self.data).translate(table[:256].tobytes()), np.uint8
        )
        non_ascii_positions = np.flatnonzero(self.data >= 0x80)
        codepoints = code_points(self.data[non_ascii_positions])
        for codepoint in np.unique(
            codepoints[table[codepoints] == _UNCLASSIFIED]
        ).tolist():
            table[codepoint] = classify(chr(codepoint))
        classes[non_ascii_positions] = np.repeat(
            table[codepoints], 2 + (codepoints >= 0x800) + (codepoints >= 0x10000)
        )
        return classes

    def words(self, word_mask: np.ndarray) -> "Words":
        """Split each text into words, defined as contiguous runs of bytes where `word_mask` is true."""
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(word_mask > continues_word[:-1])
        ends = np.flatnonzero(word_mask > continues_word[1:]) + 1
        return Words(self, starts, ends, np.searchsorted(starts, self.bounds))

    def offsets(
        self, text_indices: np.ndarray, *positions: np.ndarray
    ) -> list[np.ndarray]:
        """Convert each array of byte positions to code point offsets from the start of the corresponding texts."""
        continuation_positions, text_starts = (
            np.flatnonzero(self.data.view(np.int8) < -0x40),
            self.bounds[text_indices],
        )
        text_starts = text_starts - np.searchsorted(continuation_positions, text_starts)
        return [
            pos - np.searchsorted(continuation_positions, pos) - text_starts
            for pos in positions
        ]


@dataclass(frozen=True)
class Words:
    """Start and end byte positions of the words in `texts`. Text `i` contains words `bounds[i] : bounds[i + 1]`."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.texts.data)
        )
        encoded = (
            to_binary_array(self.texts.data, offsets)
            .take(np.arange(0, 2 * len(self), 2))
            .dictionary_encode()
        )
        return encoded.dictionary.cast(pa.large_string()), encoded.indices.to_numpy()

    def spans(self, start: np.ndarray, stop: np.ndarray) -> list[np.ndarray]:
        """Return the text index and the start and end code point offsets of each word range `[start, stop)`."""
        text_indices = self.owners(start)
        return [
            text_indices,
            *self.texts.offsets(text_indices, self.starts[start], self.ends[stop - 1]),
        ]
