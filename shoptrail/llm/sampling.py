"""Deterministic, size-limited sampling of labelled texts for training classifiers."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from shoptrail.llm.batches import whole_text

MAX_LABELS = 1_000

_HASH_BUCKETS = 2**53


@dataclass(frozen=True)
class SampleLimit:
    """The maximum `documents` and `text_bytes` in a training sample, split equally across labels.

    Texts are never truncated, so a label's last document may exceed that label's byte quota.
    """

    documents: int
    text_bytes: int


def label_counts(labelled_df: DataFrame) -> dict:
    """Return the row count for each non-null `label`."""
    counts = dict(
        labelled_df.filter("label IS NOT NULL")
        .groupBy("label")
        .count()
        .orderBy("label")
        .take(MAX_LABELS + 1)
    )
    if len(counts) > MAX_LABELS:
        raise ValueError(f"a classifier takes at most {MAX_LABELS} labels")
    return counts


def stratified_sample(
    labelled_df: DataFrame, counts: dict, limit: SampleLimit
) -> DataFrame:
    """Sample approximately as many rows per `label` as `limit` allows, hashing `doc_id` to avoid a shuffle."""
    fractions = (
        (label, limit.documents / len(counts) / count)
        for label, count in counts.items()
    )
    fraction_map = create_map(*(lit(value) for entry in fractions for value in entry))
    return labelled_df.filter(
        pmod(xxhash64("doc_id"), lit(_HASH_BUCKETS)) / _HASH_BUCKETS
        < fraction_map[col("label")]
    )


def collect_training_texts(
    candidates: DataFrame, counts: dict, limit: SampleLimit
) -> pa.Table:
    """Collect the distinct (`label`, `text`) pairs from the output of `stratified_sample`, up to `limit`."""
    deduplicated = candidates.select(
        "label", whole_text("text").alias("text")
    ).distinct()
    preceding_window = (
        Window.partitionBy("label")
        .orderBy(xxhash64("text"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within_limit = (
        F.count("*").over(preceding_window) < limit.documents / len(counts)
    ) & (
        zeroifnull(F.sum(octet_length("text")).over(preceding_window))
        < limit.text_bytes / len(counts)
    )
    sample = (
        deduplicated.withColumn("fits", within_limit)
        .filter("fits")
        .drop("fits")
        .toArrow()
    )
    return sample.sort_by([("label", "ascending"), ("text", "ascending")])
