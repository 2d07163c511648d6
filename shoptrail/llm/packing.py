"""Pack tokenized documents into fixed-length sequences with best-fit decreasing, and store them as binary rows.

A document is split only if it is longer than a sequence, into full sequences plus a remainder. Each task packs
its own partition in pools of a few million tokens, which fills the sequences almost completely without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    flatten,
    monotonically_increasing_id,
    struct,
)

from shoptrail.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    flatten_lists,
    offsets_to_row_indices,
    concat_ranges,
)
from shoptrail.llm.batches import prepare_workers, rebatch, with_arrow_columns
from shoptrail.llm.texts import Texts
from shoptrail.sources import files

POOL_TOKENS = 4 * 2**20

_LAYOUT_FILE = "_layout.json"


@dataclass(frozen=True)
class PackingLayout:
    """Format of packed sequences: `length` token ids, each less than `vocabulary_size`.

    `end_id` is both the end-of-document token and the padding token.
    """

    length: int
    vocabulary_size: int
    end_id: int

    def __post_init__(self) -> None:
        if self.length < 1 or not 0 <= self.end_id < self.vocabulary_size:
            raise ValueError(
                "the length must be positive and the end id must be in the vocabulary"
            )

    @property
    def dtype(self) -> np.dtype:
        """Storage type for token ids and positions: little-endian uint16 if they fit, otherwise uint32."""
        return np.dtype(
            "<u2" if max(self.vocabulary_size, self.length) <= 2**16 else "<u4"
        )

    def matrix(self, column: pa.Array) -> np.ndarray:
        """Decode a batch of `input_ids` or `position_ids` into a matrix with one row per sequence."""
        return Texts.of(column).data.view(self.dtype).reshape(-1, self.length)


class _FreeSpaceIndex:
    """Open sequences indexed by free space. A segment tree marks which ranges of free space contain a sequence."""

    def __init__(self, length: int) -> None:
        self.leaves = 1 << length.bit_length()
        self.occupied = [False] * (2 * self.leaves)
        self.with_room: dict[int, list[int]] = defaultdict(list)

    def add(self, sequence: int, free_space: int) -> None:
        self.with_room[free_space].append(sequence)
        node = self.leaves + free_space
        while node and not self.occupied[node]:
            self.occupied[node] = True
            node //= 2

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for `size` and return it with its free space, or return None if none fits."""
        node = self.leaves + size
        while not self.occupied[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.occupied[2 * node])
        free_space = node - self.leaves
        sequence = self.with_room[free_space].pop()
        self.occupied[node] = bool(self.with_room[free_space])
        while node := node // 2:
            self.occupied[node] = self.occupied[2 * node] or self.occupied[2 * node + 1]
        return sequence, free_space


def best_fit_decreasing(
    sizes: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack segments into sequences, and return each segment's sequence index and start offset.

    Sizes must be between 1 and `length`. Segments of equal size are placed in input order.
    """
    sequences, starts = np.zeros((2, len(sizes)), np.int64)
    open_sequences = _FreeSpaceIndex(length)
    num_sequences = 0
    order = np.argsort(-sizes, kind="stable")
    for segment, size in zip(order.tolist(), sizes[order].tolist()):
        sequence, free_space = open_sequences.take_tightest(size) or (
            num_sequences,
            length,
        )
        num_sequences = max(num_sequences, sequence + 1)
        sequences[segment], starts[segment] = sequence, length - free_space
        if free_space > size:
            open_sequences.add(sequence, free_space - size)
    return sequences, starts


def _pack_pool(
    doc_ids: pa.Array,
    doc_numbers: pa.Array,
    token_id_lists: pa.Array,
    layout: PackingLayout,
) -> pa.RecordBatch:
    token_ids, offsets = flatten_lists(token_id_lists)
    if (
        len(token_ids)
        and not 0 <= token_ids.min() <= token_ids.max() < layout.vocabulary_size
    ):
        raise ValueError(f"token ids must be from 0 to {layout.vocabulary_size - 1}")
    token_ids = np.insert(token_ids.astype(layout.dtype), offsets[1:], layout.end_id)
    offsets = offsets + np.arange(len(offsets))

    segment_counts = -(-np.diff(offsets) // layout.length)
    doc_indices = offsets_to_row_indices(lengths_to_offsets(segment_counts))
    doc_offsets = concat_ranges(0, segment_counts) * layout.length
    sizes = np.minimum(np.diff(offsets)[doc_indices] - doc_offsets, layout.length)
    sequences, starts = best_fit_decreasing(sizes, layout.length)

    row_offsets = np.arange(sequences.max() + 2) * layout.length
    input_ids = np.full(row_offsets[-1], layout.end_id, layout.dtype)
    position_ids = np.zeros(row_offsets[-1], layout.dtype)
    position_range = np.arange(layout.length, dtype=layout.dtype)
    for source, target, size in np.column_stack(
        [offsets[doc_indices] + doc_offsets, row_offsets[sequences] + starts, sizes]
    ).tolist():
        input_ids[target : target + size] = token_ids[source : source + size]
        position_ids[target : target + size] = position_range[:size]

    order = np.lexsort((starts, sequences))
    segment_offsets = lengths_to_offsets(np.bincount(sequences))
    cu_seqlens = np.insert((starts + sizes)[order], segment_offsets[:-1], 0).astype(
        np.int32
    )
    return pa.record_batch(
        {
            "input_ids": to_binary_array(input_ids, row_offsets).cast(pa.binary()),
            "position_ids": to_binary_array(position_ids, row_offsets).cast(
                pa.binary()
            ),
            "cu_seqlens": pa.ListArray.from_arrays(
                segment_offsets + np.arange(len(segment_offsets)), cu_seqlens
            ),
            "doc_ids": pa.ListArray.from_arrays(
                segment_offsets, doc_ids.take(doc_indices[order])
            ),
            "doc_numbers": pa.ListArray.from_arrays(
                segment_offsets, doc_numbers.take(doc_indices[order])
            ),
            "doc_offsets": pa.ListArray.from_arrays(
                segment_offsets, doc_offsets[order]
            ),
        }
    )


def write_packed(
    tokenized_df: DataFrame,
    layout: PackingLayout,
    path: str,
    pool_tokens: int = POOL_TOKENS,
) -> None:
    """Pack the `token_ids` of each `doc_id` and write the sequences as Parquet to a new directory. The columns are:

    - `sequence_id`: unique, but not consecutive.
    - `input_ids` and `position_ids`: one binary-encoded matrix row each. Positions restart at 0 in every segment.
    - `cu_seqlens`: cumulative segment lengths, starting at 0. Tokens after the last segment are padding.
    - `doc_ids`, `doc_offsets` and `doc_numbers`: one entry per segment. Offsets are in tokens, and `doc_numbers`
      is a surrogate key that distinguishes duplicate ids.

    Every input row is packed, even if its id is null or duplicated. A row with no tokens is packed as just the end
    id. Null tokens are dropped, other columns are ignored, and an out-of-vocabulary token id raises an error.
    """
    spark = tokenized_df.sparkSession
    prepare_workers(spark)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool in rebatch(
            (batch.to_struct_array() for batch in batches),
            pool_tokens * pa.int32().byte_width,
        ):
            yield _pack_pool(*pool.flatten(), layout)

    schema = f"""
        input_ids BINARY, position_ids BINARY, cu_seqlens ARRAY<INT>,
        doc_ids ARRAY<{tokenized_df.schema["doc_id"].dataType.simpleString()}>,
        doc_numbers ARRAY<BIGINT>, doc_offsets ARRAY<BIGINT>"""
    # Rows are numbered, packed and written in the same task, so a retry replaces all of its generated ids together.
    numbered_df = tokenized_df.select(
        "doc_id", monotonically_increasing_id(), col("token_ids").cast("array<int>")
    )
    sequences_df = numbered_df.mapInArrow(pack_partition, schema).select(
        monotonically_increasing_id().alias("sequence_id"), "*"
    )
    sequences_df.write.option("compression", "zstd").parquet(path)
    files.write_json(spark, f"{path}/{_LAYOUT_FILE}", asdict(layout))


def read_packed(spark: SparkSession, path: str) -> tuple[DataFrame, PackingLayout]:
    """Read the sequences and layout written by `write_packed`."""
    layout = files.read_json(spark, f"{path}/{_LAYOUT_FILE}")
    if layout is None:
        raise FileNotFoundError(f"{path} holds no complete set of packed sequences")
    return spark.read.parquet(path), PackingLayout(**layout)


def unpack(sequences_df: DataFrame, layout: PackingLayout) -> DataFrame:
    """Reconstruct the original (`doc_id`, `token_ids`) rows from packed sequences."""

    def decode_input_ids(column: pa.Array) -> list[pa.Array]:
        return [
            pa.ListArray.from_arrays(
                np.arange(len(column) + 1) * layout.length,
                layout.matrix(column).ravel(),
            )
        ]

    segments_df = with_arrow_columns(
        sequences_df, "ids ARRAY<INT>", decode_input_ids, "input_ids"
    ).selectExpr(
        """inline(transform(doc_numbers, (number, at) -> struct(
            number AS number, doc_ids[at] AS doc_id, doc_offsets[at] AS offset,
            slice(ids, cu_seqlens[at] + 1, cu_seqlens[at + 1] - cu_seqlens[at]) AS ids)))"""
    )
    concatenated_ids = flatten(array_sort(collect_list(struct("offset", "ids")))["ids"])
    documents_df = segments_df.groupBy("number", "doc_id").agg(
        concatenated_ids.alias("ids")
    )
    return documents_df.selectExpr(
        "doc_id", "slice(ids, 1, size(ids) - 1) AS token_ids"
    )
