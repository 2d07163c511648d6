"""Detect benchmark contamination in training documents with an Aho-Corasick automaton.

Text is tokenized into words (runs of ASCII letters, digits and any non-ASCII characters), and A to Z are
lowercased. Every sliding window of words in a benchmark question or answer becomes a pattern. The automaton is
broadcast, so each document is scanned once without a shuffle.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_sort,
    array_union,
    col,
    concat_ws,
    explode,
    lit,
    octet_length,
    pmod,
    size,
    xxhash64,
)

from shoptrail.llm.arrays import concat_ranges, to_struct_lists
from shoptrail.llm.automaton import SEPARATOR, ROOT, AhoCorasickAutomaton
from shoptrail.llm.batches import whole_text, with_arrow_columns
from shoptrail.llm.texts import Texts, Words
from shoptrail.sources.scratch import materialize

WINDOW_WORDS = 10

# Maximum benchmark text per automaton. The automaton uses about 35 times this much memory in every Python worker.
AUTOMATON_TEXT_BYTES = 4 * 2**20

_MATCHES_SCHEMA = (
    "ARRAY<STRUCT<start: BIGINT, end: BIGINT, first_word: BIGINT, n_words: BIGINT>>"
)


def _is_word_character(character: str) -> bool:
    return character.isalnum() or not character.isascii()


def _tokenize_words(strings: pa.Array) -> tuple[Words, pa.Array, np.ndarray]:
    """Return the words, their lowercased vocabulary, and each word's index in that vocabulary."""
    texts = Texts.of(strings)
    words = texts.words(texts.classes(_is_word_character).view(bool))
    vocabulary, word_ids = words.vocabulary()
    return words, pc.ascii_lower(vocabulary), word_ids


def _merge_overlapping_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort half-open ranges by start and merge those that overlap."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = starts[1:] >= max_stops[:-1]
    return starts[is_group_start], max_stops[np.roll(is_group_start, -1)]


class _WindowIndex:
    """An automaton over benchmark word windows, with a mapping from each window to its source items."""

    def __init__(self, benchmark: pa.Table, window: int) -> None:
        words, vocabulary, word_ids = _tokenize_words(
            benchmark["text"].combine_chunks()
        )
        self.alphabet = vocabulary.unique()
        word_counts = np.diff(words.bounds)
        window_counts = np.where(
            word_counts > 0, np.maximum(word_counts - window + 1, 1), 0
        )
        starts = concat_ranges(words.bounds[:-1], window_counts)
        lengths = np.repeat(np.minimum(word_counts, window), window_counts)
        self.automaton = AhoCorasickAutomaton(
            self._letters(vocabulary)[word_ids], starts, lengths
        )
        items = (
            benchmark["item_id"]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
        )
        self.item_ids = items.dictionary
        self.sources = np.unique(
            self.automaton.pattern_states << 32
            | np.repeat(items.indices.to_numpy(), window_counts)
        )

    def _letters(self, vocabulary: pa.Array) -> np.ndarray:
        return (
            pc.index_in(vocabulary, self.alphabet).fill_null(SEPARATOR - 1).to_numpy()
            + 1
        )

    def _items(
        self, row_indices: np.ndarray, states: np.ndarray, num_rows: int
    ) -> pa.Array:
        """Return the item ids of each text's matched windows, including shorter windows that are their suffixes."""
        row_item_keys = np.empty(0, np.int64)
        while len(states):
            row_indices, states = np.divmod(
                np.unique(row_indices << 32 | states), 2**32
            )
            low, high = self.sources.searchsorted([states << 32, states + 1 << 32])
            item_indices = self.sources[concat_ranges(low, high - low)] & 0xFFFFFFFF
            row_item_keys = np.union1d(
                row_item_keys, np.repeat(row_indices, high - low) << 32 | item_indices
            )
            states = self.automaton.shorter_matches(states)
            row_indices = row_indices[states != ROOT]
            states = states[states != ROOT]
        offsets = np.searchsorted(row_item_keys >> 32, np.arange(num_rows + 1))
        return pa.ListArray.from_arrays(
            offsets, self.item_ids.take(row_item_keys & 0xFFFFFFFF)
        )

    def scan(self, strings: pa.Array, previous_hits: pa.Array) -> list:
        """Return each text's word count, its hits merged with `previous_hits`, and the item ids from this scan."""
        words, vocabulary, word_ids = _tokenize_words(strings)
        text_ends = words.bounds[1:]
        match_ends, states = self.automaton.scan(
            np.insert(self._letters(vocabulary)[word_ids], text_ends, SEPARATOR)
        )
        match_rows = np.searchsorted(text_ends + np.arange(len(text_ends)), match_ends)
        word_stops = match_ends - match_rows + 1

        previous = previous_hits.flatten()
        previous_starts = np.repeat(
            words.bounds[:-1], previous_hits.value_lengths()
        ) + previous.field("first_word")
        word_starts, word_stops = _merge_overlapping_ranges(
            np.concatenate(
                [word_stops - self.automaton.depths[states], previous_starts]
            ),
            np.concatenate([word_stops, previous_starts + previous.field("n_words")]),
        )
        hit_rows, start, end = words.spans(word_starts, word_stops)
        hits = to_struct_lists(
            hit_rows,
            len(strings),
            start=start,
            end=end,
            first_word=word_starts - words.bounds[hit_rows],
            n_words=word_stops - word_starts,
        )
        return [
            np.diff(words.bounds),
            hits,
            self._items(match_rows, states, len(strings)),
        ]


def _scan_for_overlaps(
    docs: DataFrame, text_col: str, benchmark: DataFrame, window: int
) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        _WindowIndex(benchmark.toArrow(), window)
    )

    def scan_batch(
        strings: pa.Array, hits: pa.Array, previous_item_ids: pa.Array
    ) -> list:
        n_words, hits, item_ids = broadcast_index.value.scan(strings, hits)
        return [
            n_words,
            hits,
            pa.StructArray.from_arrays(
                [previous_item_ids, item_ids], ["earlier", "now"]
            ),
        ]

    schema = f"n_words BIGINT, hits {_MATCHES_SCHEMA}, item_ids STRUCT<earlier: ARRAY<STRING>, now: ARRAY<STRING>>"
    scanned_df = with_arrow_columns(
        docs, schema, scan_batch, whole_text(text_col), "hits", "item_ids"
    )
    return scanned_df.withColumn(
        "item_ids", array_union("item_ids.earlier", "item_ids.now")
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    *,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Add columns describing each document's overlap with the benchmark `fields`, such as question and answer.

    - `n_words` and `n_hit`: the total and matched word counts. `contaminated` is true if any window matches.
    - `hits`: one entry per run of overlapping matches, with its `start` and exclusive `end` in code points of
      the original text, and its `first_word` and `n_words`.
    - `item_ids`: the sorted ids, as strings, of the benchmark items with a matching window.

    A field with fewer than `window` words is a single window. Null and empty texts have no words, in both inputs.
    Rows sharing an `item_id` are one item. An item with a null id produces hits but is omitted from `item_ids`.

    The benchmark size is computed eagerly. A benchmark larger than `automaton_text_bytes` is hash-partitioned into
    chunks of about that size. Each chunk needs its own pass over the documents, and the result is the same.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    passages_df = benchmark.select(
        col("item_id").cast("string"),
        explode(array(*map(whole_text, fields))).alias("text"),
    )
    total_bytes = (
        passages_df.agg(
            F.sum(octet_length(concat_ws(" ", "item_id", "text")) + 1)
        ).first()[0]
        or 1
    )
    num_chunks = math.ceil(total_bytes / automaton_text_bytes)
    result_df = docs.withColumns(
        {
            "hits": array().cast(_MATCHES_SCHEMA),
            "item_ids": array().cast("array<string>"),
        }
    )
    for chunk_id in range(num_chunks):
        chunk_df = passages_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_chunks)) == chunk_id
        ).distinct()
        result_df = _scan_for_overlaps(
            materialize(result_df) if chunk_id else result_df,
            text_col,
            chunk_df,
            window,
        )
    n_hit = aggregate("hits.n_words", lit(0).cast("long"), lambda acc, x: acc + x)
    return result_df.withColumns(
        {
            "item_ids": array_sort(array_compact("item_ids")),
            "n_hit": n_hit,
            "contaminated": size("hits") > 0,
        }
    )
