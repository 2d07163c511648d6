"""SimHash near-duplicate detection using exact, tiled Hamming distance comparison.

Distinct fingerprints are split into tiles, each with a single popcount. The Hamming distance between two
fingerprints is at least the difference of their popcounts, so only tiles whose popcounts are within the radius are
paired. A task compares all fingerprints in a tile pair using XOR and popcount.

To keep the work proportional to the corpus size, fingerprints are first hashed into buckets (the `lane` column).
Two fingerprints within the radius match on at least one of `radius + 1` bit bands, so they share that band's bucket.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from shoptrail.llm.batches import (
    prepare_workers,
    spare_name,
    whole_text,
    with_arrow_columns,
)
from shoptrail.operators.components import connected_components, find_component_roots
from shoptrail.operators.skew import lookup_join
from shoptrail.sources.scratch import materialize

SHINGLE_SEED = 42

# Number of tile rows compared at once, small enough for the intermediate arrays to stay in the CPU cache.
_STRIP_ROWS = 16

# Maximum number of shingles per chunk, so that the per-bit vote counts fit in a uint16.
_MAX_VOTES_PER_CHUNK = 2**16 - 1


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. Texts match if their fingerprints are within a Hamming distance of `radius`.

    `shingle_words` is the number of words per shingle. `tile_rows` is the maximum tile size and `lane_rows` is the
    target bucket size; these two only affect performance, not results.
    """

    shingle_words: int = 3
    radius: int = 2
    tile_rows: int = 4_096
    lane_rows: int = 65_536

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.tile_rows, self.lane_rows) < 1
            or not 0 <= self.radius < 64
        ):
            raise ValueError("sizes must be positive, and the radius from 0 to 63")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _MAX_VOTES_PER_CHUNK):
        votes += (
            np.unpackbits(hashes[start : start + _MAX_VOTES_PER_CHUNK].view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * votes > len(hashes)).view(np.int64).item()


def with_fingerprints(
    docs: DataFrame, text_col: str = "text", config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Add a 64-bit SimHash `fingerprint` column.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles, counting duplicates. Text is
    lowercased (ASCII only) and split on ASCII whitespace. A text shorter than the shingle size is treated as a
    single shingle, and null or blank text gets fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [
            [
                _fingerprint(text, config.shingle_words)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        ]

    return with_arrow_columns(
        docs, "fingerprint BIGINT", compute_fingerprints, whole_text(text_col)
    )


def _build_tiles(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    num_buckets = max(math.ceil(fingerprints.count() / config.lane_rows), 1)
    num_bands = config.radius + 1
    band_masks = np.array(
        [
            sum(1 << bit for bit in range(band, 64, num_bands))
            for band in range(num_bands)
        ],
        np.uint64,
    )
    bucket_ids = (
        band * num_buckets
        + pmod(xxhash64(col("fingerprint").bitwiseAND(mask)), lit(num_buckets))
        for band, mask in enumerate(band_masks.view(np.int64).tolist())
    )
    bucketed_df = fingerprints.select(
        explode(array(*bucket_ids)).alias("lane"),
        bit_count("fingerprint").alias("population"),
        "fingerprint",
    )
    # Range partitioning spreads a skewed bucket across many tasks and tiles.
    sorted_df = bucketed_df.repartitionByRange(
        *bucketed_df.columns
    ).sortWithinPartitions(*bucketed_df.columns)
    chunked_df = sorted_df.withColumn(
        "run", expr(f"monotonically_increasing_id() DIV {config.tile_rows}")
    )
    tiles = chunked_df.groupBy("lane", "population", "run").agg(
        collect_list("fingerprint").alias("members")
    )
    return tiles.select(
        monotonically_increasing_id().alias("tile"), "lane", "population", "members"
    )


def candidate_tile_pairs(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each pair of tiles that share a bucket and have popcounts within the radius, exactly once.

    The popcount of the `lighter` tile is less than or equal to that of the `heavier` tile.
    """
    tiles = materialize(_build_tiles(fingerprints, config))
    left_df = tiles.selectExpr(
        "tile AS lighter_tile",
        "lane",
        "population AS own_population",
        f"explode(sequence(population, population + {config.radius})) AS population",
    )
    right_df = tiles.selectExpr("tile AS heavier_tile", "lane", "population")
    # Join only tile IDs by bucket, then attach the fingerprints by tile ID, to spread a skewed bucket across tasks.
    pairs = left_df.join(right_df, ["lane", "population"])
    pairs = pairs.filter("own_population < population OR lighter_tile <= heavier_tile")
    for side in ("lighter", "heavier"):
        pairs = pairs.join(
            tiles.selectExpr(f"tile AS {side}_tile", f"members AS {side}"),
            f"{side}_tile",
        )
    return pairs.select("lighter", "heavier")


def _compare_tiles(
    left_tile: np.ndarray, right_tile: np.ndarray, radius: int
) -> np.ndarray:
    """Return a spanning forest of the matches between two tiles: a 2 x N array, at most one edge per fingerprint."""
    # View as unsigned, because NumPy counts the bits of a signed integer's absolute value.
    left = left_tile.view(np.uint64)
    right = right_tile.view(np.uint64)
    match_indices = [
        start * len(right)
        + np.flatnonzero(
            np.bitwise_count(left[start : start + _STRIP_ROWS, None] ^ right) <= radius
        )
        for start in range(0, len(left), _STRIP_ROWS)
    ]
    rows, columns = np.divmod(np.concatenate(match_indices), len(right_tile))
    edges = np.stack([left_tile[rows], right_tile[columns]])
    edges = edges[:, edges[0] != edges[1]]
    nodes, roots = find_component_roots(*edges)
    return np.concatenate(edges)[np.stack([nodes, roots])[:, nodes != roots]]


def spanning_edges(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges (`a`, `b`) that give the same connected components as all pairs within the radius.

    The input must be deduplicated on `fingerprint`.
    """
    prepare_workers(fingerprints.sparkSession)

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            tiles = (
                (tile.values.to_numpy() for tile in column) for column in batch.columns
            )
            edges = [
                _compare_tiles(left_tile, right_tile, config.radius)
                for left_tile, right_tile in zip(*tiles)
            ]
            yield pa.record_batch(list(np.concatenate(edges, axis=1)), ["a", "b"])

    return candidate_tile_pairs(fingerprints, config).mapInArrow(
        compare_batches, "a BIGINT, b BIGINT"
    )


def _group_representatives(
    df: DataFrame, key_col: str, config: SimHashConfig
) -> DataFrame:
    """Map each `fingerprint` in a multi-row duplicate group to the group's minimum `key_col`, as `leader`."""
    distinct_df = materialize(
        df.groupBy("fingerprint").agg(
            F.min(key_col).alias("leader"), count("*").alias("copies")
        )
    )
    components = connected_components(
        spanning_edges(distinct_df, config)
    ).withColumnRenamed("node", "fingerprint")
    duplicates_df = distinct_df.join(components, "fingerprint", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    duplicates_df = materialize(
        duplicates_df.selectExpr(
            "fingerprint", "leader", "coalesce(component, fingerprint) AS component"
        )
    )
    representatives = materialize(
        duplicates_df.groupBy("component").agg(F.min("leader").alias("leader"))
    )
    return materialize(
        lookup_join(duplicates_df.drop("leader"), representatives, ["component"]).drop(
            "component"
        )
    )


def near_duplicate_groups(
    docs: DataFrame, text_col: str = "text", config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum ID in its connected component.

    Fingerprints are deduplicated before comparison, and fingerprint 0 is matched like any other. Duplicate input
    rows are preserved in the output. `component_id` is null only if every ID in the group is null.
    """
    fingerprints = materialize(
        with_fingerprints(docs, text_col, config).select("doc_id", "fingerprint")
    )
    joined_df = lookup_join(
        fingerprints,
        _group_representatives(fingerprints, "doc_id", config),
        ["fingerprint"],
        "left",
    )
    return joined_df.selectExpr(
        "doc_id", "fingerprint", "coalesce(leader, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, text_col: str = "text", config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per `near_duplicate_groups` group, choosing one with the minimum `doc_id`."""
    key_col = spare_name("key")
    keep_col = spare_name("stays")
    row_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64(text_col).alias("content")
    )
    keyed_df = docs.withColumn(key_col, row_key)
    fingerprints = materialize(
        with_fingerprints(keyed_df, text_col, config).select(key_col, "fingerprint")
    )
    duplicates_df = lookup_join(
        fingerprints,
        _group_representatives(fingerprints, key_col, config),
        ["fingerprint"],
    )
    keep_flags = duplicates_df.groupBy(
        key_col, (col(key_col) == col("leader")).alias(keep_col)
    ).count()
    # Flags are only needed for rows to drop and for representatives whose own key is duplicated.
    keep_flags = materialize(
        keep_flags.filter(f"NOT {keep_col} OR count > 1").drop("count")
    )
    flagged_df = lookup_join(keyed_df, keep_flags, [key_col], "left")
    deduplicated_df = flagged_df.filter(isnull(keep_col))
    if not keep_flags.filter(keep_col).isEmpty():
        deduplicated_df = deduplicated_df.union(
            flagged_df.filter(keep_col).dropDuplicates([key_col])
        )
    return deduplicated_df.drop(key_col, keep_col)
