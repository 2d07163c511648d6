"""Byte-level BPE encoding and decoding with a pair occurrence index.

Each task concatenates the distinct pre-tokens of its texts and indexes the positions of every mergeable adjacent
pair. It applies the merges that occur in ascending rank order, each at all its positions at once, and adds newly
created pairs to the index. No shuffle is required.
"""

import heapq
import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shoptrail.llm.arrays import to_binary_array, flatten_lists
from shoptrail.llm.batches import whole_text, with_arrow_columns
from shoptrail.llm.pieces import pretoken_offsets
from shoptrail.llm.texts import Texts

# Maximum bytes of text per index. Larger partitions are indexed in batches, with identical results.
INDEX_BYTES = 8 * 2**20

_NONE = -1


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary file character: visible Latin-1 maps to itself, the rest to U+0100 onward."""
    extra_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(extra_code_points)
        )
        for byte in range(256)
    ]


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        model.get("type") != "BPE" or pre_tokenizer.get("type") != "ByteLevel",
        config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(name)
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    )
    if any(unsupported_options):
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, prefix space, dropout or word marks"
        )


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: the bytes of each token id, and `merges` as (left, right, merged) id rows in rank order."""

    spellings: pa.Array
    byte_ids: np.ndarray
    merges: np.ndarray
    added: dict[bytes, int]

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a Hugging Face `tokenizers` JSON file. The file only needs to exist on the driver."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        vocab = config["model"]["vocab"]
        byte_chars = _bytes_to_unicode()
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            int,
        ).reshape(-1, 3)
        added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        byte_decoder = {ord(char): byte for byte, char in enumerate(byte_chars)}
        id_to_bytes = {
            token_id: token.translate(byte_decoder).encode("latin-1", "replace")
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {token_id: content for content, token_id in added.items()}
        token_bytes = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.large_binary(),
        )
        creation_ranks = np.full(len(token_bytes), _NONE)
        ranks = np.arange(len(merges))
        np.maximum.at(creation_ranks, merges[:, 2], ranks)
        if (creation_ranks[merges[:, :2]] >= ranks[:, None]).any():
            raise ValueError(
                "every merge must come after the merges that make its two parts"
            )
        return cls(
            token_bytes,
            np.array([vocab[char] for char in byte_chars], np.int32),
            merges,
            added,
        )

    def __len__(self) -> int:
        return len(self.spellings)

    def encode(self, strings: pa.Array, match_added: bool = True) -> pa.Array:
        """Encode each string as a list of token ids."""
        texts = Texts.of(strings)
        added = self.added if match_added else {}
        offsets = pretoken_offsets(texts, added)
        pretokens = to_binary_array(texts.data, offsets).dictionary_encode()
        tokens = Texts.of(
            _PairIndex(self, pretokens.dictionary, added)
            .merged()
            .take(pretokens.indices)
        )
        ids = tokens.data.view(np.int32)
        return pa.ListArray.from_arrays(
            tokens.bounds[np.searchsorted(offsets, texts.bounds)] // ids.itemsize, ids
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to a string."""
        ids, offsets = flatten_lists(id_lists)
        tokens = Texts.of(
            self.spellings.take(pa.array(ids, mask=(ids < 0) | (ids >= len(self))))
        )
        text_bytes = to_binary_array(tokens.data, tokens.bounds[offsets])
        try:
            return text_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in text_bytes.to_pylist()],
                pa.string(),
            )


class _PairIndex:
    """Pre-token symbols as doubly linked lists, with an index from each merge rank to its pair's start positions.

    Deletion is lazy: a position invalidated by an adjacent merge stays indexed and is skipped when its rank is applied.
    """

    def __init__(
        self, vocabulary: Vocabulary, pretokens: pa.Array, added: dict[bytes, int]
    ) -> None:
        flattened = Texts.of(pretokens)
        self.merges = vocabulary.merges
        self.bounds = flattened.bounds
        self.symbols = vocabulary.byte_ids[flattened.data]
        pair_keys = self.merges[:, 0] << 32 | self.merges[:, 1]
        self.key_ranks = np.argsort(pair_keys).astype(
            np.min_scalar_type(len(pair_keys))
        )
        self.keys = np.append(pair_keys[self.key_ranks], np.iinfo(np.int64).max)
        self.after = np.arange(1, len(self.symbols) + 1, dtype=np.int32)
        self.before = self.after - 2
        self.after[self.bounds[1:] - 1] = self.before[self.bounds[:-1]] = _NONE
        for content, token_id in added.items():
            if (pretoken_index := pc.index(pretokens, content).as_py()) >= 0:
                start, end = self.bounds[pretoken_index : pretoken_index + 2]
                self.symbols[start:end] = self.after[start:end] = _NONE
                self.symbols[start] = token_id
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []
        pair_positions = np.flatnonzero(self.after != _NONE)
        for chunk in np.array_split(pair_positions, len(pair_positions) // 2**18 + 1):
            self._list_pairs(chunk)

    def _list_pairs(self, positions: np.ndarray) -> None:
        """Index each position under the merge rank of the pair that starts there, skipping unmergeable pairs."""
        pair_keys = (
            self.symbols[positions].astype(np.int64) << 32
            | self.symbols[self.after[positions]]
        )
        key_indices = self.keys.searchsorted(pair_keys)
        is_mergeable = self.keys[key_indices] == pair_keys
        ranks = self.key_ranks[key_indices[is_mergeable]]
        if not len(ranks):
            return
        order = ranks.argsort(kind="stable")
        ranks = ranks[order]
        positions = positions[is_mergeable][order]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(positions)]
        ):
            if rank not in self.positions:
                self.positions[rank] = []
                heapq.heappush(self.active, rank)
            self.positions[rank].append(positions[start:end])

    def _apply(self, rank: int) -> None:
        left_id, right_id, merged_id = self.merges[rank].tolist()
        positions = np.concatenate(self.positions.pop(rank))
        positions = positions[
            (self.symbols[positions] == left_id)
            & (self.symbols[self.after[positions]] == right_id)
        ]
        if not len(positions):
            return
        if left_id == right_id:
            # Pairs overlap in a run of identical symbols, so merge every other pair, starting from the left.
            positions, indices = np.sort(positions), np.arange(len(positions))
            overlaps = np.append(False, self.after[positions[:-1]] == positions[1:])
            positions = positions[
                (indices - np.maximum.accumulate(np.where(overlaps, 0, indices))) % 2
                == 0
            ]
        right_positions = self.after[positions]
        next_positions = self.after[positions] = self.after[right_positions]
        has_next = next_positions != _NONE
        self.before[next_positions[has_next]] = positions[has_next]
        self.symbols[positions] = self.symbols[right_positions] = _NONE
        # A left neighbor set to _NONE was also just merged and indexes the shared pair itself, so skip it.
        prev_positions = self.before[positions]
        prev_positions = prev_positions[
            (prev_positions != _NONE) & (self.symbols[prev_positions] != _NONE)
        ]
        self.symbols[positions] = merged_id
        self._list_pairs(np.concatenate([prev_positions, positions[has_next]]))

    def merged(self) -> pa.Array:
        """Apply all merges, and return the 32-bit token ids of each pre-token as bytes."""
        while self.active:
            self._apply(heapq.heappop(self.active))
        remaining = np.flatnonzero(self.symbols != _NONE)
        return to_binary_array(
            self.symbols[remaining], np.searchsorted(remaining, self.bounds)
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    *,
    match_added: bool = True,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Tokenize the full text into a `token_ids` column. Null or empty text yields an empty array.

    An added token that appears literally in the text, such as the end-of-text token, is encoded as its id. With
    `match_added=False` it is treated as ordinary text, so untrusted documents cannot inject control tokens.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [broadcast_vocab.value.encode(texts, match_added)]

    return with_arrow_columns(
        docs,
        "token_ids ARRAY<INT>",
        encode_batch,
        whole_text(text_col),
        batch_bytes=index_bytes,
    )


def decode(
    encoded_df: DataFrame, vocabulary: Vocabulary, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a `decoded_text` column, including the literal text of added tokens.

    Null arrays decode to an empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    broadcast_vocab = encoded_df.sparkSession.sparkContext.broadcast(vocabulary)
    return with_arrow_columns(
        encoded_df,
        "decoded_text STRING",
        lambda ids: [broadcast_vocab.value.decode(ids)],
        token_ids_col,
    )


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Run `encode` and `decode` in a single UDF, since chaining them would use two Python workers per task.

    Also adds `token_bytes`, the ids as little-endian unsigned 32-bit integers.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def round_trip_batch(texts: pa.Array) -> list[pa.Array]:
        id_lists = broadcast_vocab.value.encode(texts)
        ids, offsets = flatten_lists(id_lists)
        return [
            id_lists,
            to_binary_array(ids.astype("<u4"), offsets),
            broadcast_vocab.value.decode(id_lists),
        ]

    schema = "token_ids ARRAY<INT>, token_bytes BINARY, decoded_text STRING"
    # Use smaller batches because the worker holds three output columns in memory instead of one.
    return with_arrow_columns(
        docs,
        schema,
        round_trip_batch,
        whole_text(text_col),
        batch_bytes=INDEX_BYTES // 2,
    )
