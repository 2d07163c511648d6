"""Incremental secret scanning backed by a ledger of content-addressed blobs.

Every version of every path is identified by the SHA-256 of its text. The ledger records which rule versions each
blob has been scanned with, and their findings. A run scans only the (blob, rule version) pairs missing from the
ledger, then joins the findings back to all paths. The ledger stores offsets, never the secrets themselves.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    flatten,
    inline,
    lit,
    sha2,
    size,
    struct,
    transform,
    unhex,
    xxhash64,
)

from shoptrail.llm.batches import spare_name, whole_text, with_arrow_columns
from shoptrail.llm.secret_rules import DEFAULT_RULES, SecretRule
from shoptrail.operators.skew import lookup_join
from shoptrail.sources import files
from shoptrail.sources.scratch import empty_table, materialize, scope

PLACEHOLDER = "[SECRET]"

_FINDINGS_SCHEMA = (
    "findings ARRAY<STRUCT<rule_version: STRING, start: BIGINT, end: BIGINT>>"
)
_ENTRY_SCHEMA = f"blob_id BINARY, rule_versions ARRAY<STRING>, {_FINDINGS_SCHEMA}"


def blob_id(text_col: str) -> Column:
    """Return the SHA-256 content hash of a text column, treating null as the empty string."""
    return unhex(sha2(coalesce(col(text_col).cast("string"), lit("")), 256))


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each `text` with its pending `rule_versions` and add a `findings` column."""

    def scan_batch(texts: pa.Array, pending_versions: pa.Array) -> list[list]:
        findings: list[list[tuple]] = [[] for _ in range(len(texts))]
        for version, rule in {rule.version: rule for rule in rules}.items():
            row_indices = (
                pc.list_parent_indices(pending_versions)
                .filter(pc.equal(pending_versions.flatten(), version))
                .to_numpy()
            )
            for i, start, end in rule.spans(
                texts if len(row_indices) == len(texts) else texts.take(row_indices)
            ):
                findings[row_indices[i]].append((version, start, end))
        return [findings]

    return with_arrow_columns(
        blobs, _FINDINGS_SCHEMA, scan_batch, whole_text("text"), "rule_versions"
    )


@dataclass(frozen=True)
class BlobLedger:
    """An append-only Parquet table at `path`, which need not exist yet, and the active `rules`.

    Entries are independent of each other, so interrupted, repeated or concurrent runs leave the ledger valid.
    """

    spark: SparkSession
    path: str
    rules: Sequence[SecretRule] = DEFAULT_RULES

    def __post_init__(self) -> None:
        if not self.rules or len(set(self.rules)) < len(self.rules):
            raise ValueError("a ledger needs at least one rule, and each rule once")

    def _versions(self) -> Column:
        return lit([rule.version for rule in self.rules])

    def entries(self) -> DataFrame:
        """Return one row per blob scan: `blob_id`, the `rule_versions` applied, and their `findings`."""
        if not files.exists(self.spark, self.path):
            return empty_table(self.spark, _ENTRY_SCHEMA)
        return self.spark.read.schema(_ENTRY_SCHEMA).parquet(self.path)

    def _catch_up(self, blob_refs: DataFrame, contents: DataFrame) -> None:
        """Scan the pending (blob, rule version) pairs and append the results to the ledger.

        Both inputs have a `blob_id` and a path hash (`holder`) per version. `contents` also has the `text`.
        """
        scan_history = (
            self.entries()
            .groupBy("blob_id")
            .agg(flatten(collect_set("rule_versions")).alias("seen"))
        )
        blobs = blob_refs.groupBy("blob_id").agg(
            F.min("holder").alias("reader"), count("*").alias("copies")
        )
        pending_versions = array_except(self._versions(), coalesce("seen", array()))
        blobs = materialize(
            blobs.join(scan_history, "blob_id", "left").select(
                "blob_id", "reader", "copies", pending_versions.alias("due")
            )
        )
        is_pending = size("due") > 0
        is_repeat = (col("copies") > 1) | (size("due") < len(self.rules))
        pending_count, repeat_count = blobs.agg(
            count_if(is_pending), count_if(is_repeat)
        ).first()
        if not pending_count:
            return
        # Join against the smaller set: pending blobs, or repeats (duplicated or previously scanned blobs).
        # This avoids shuffling the texts as long as either set is small.
        lookup_filter, join_type = (
            (is_pending, "inner")
            if pending_count <= repeat_count
            else (is_repeat, "left")
        )
        to_scan = lookup_join(
            contents, blobs.filter(lookup_filter).drop("copies"), ["blob_id"], join_type
        )
        to_scan = to_scan.filter("reader IS NULL OR reader = holder")
        scanned = _scan_blobs(
            to_scan.withColumn("rule_versions", coalesce("due", self._versions())),
            self.rules,
        )
        scanned.select("blob_id", "rule_versions", "findings").distinct().write.mode(
            "append"
        ).parquet(self.path)

    def _with_secrets(self, df: DataFrame, blob_col: str, output_col: str) -> DataFrame:
        """Add the active rules' findings as `output_col`, joining on `blob_col`."""
        findings = self.entries().select(
            col("blob_id").alias(blob_col), inline("findings")
        )
        findings = findings.withColumn(
            "rule", array_position(self._versions(), col("rule_version"))
        ).filter("rule > 0")
        kinds = lit([rule.kind for rule in self.rules])
        secrets = transform(
            array_sort(collect_set(struct("start", "rule", "end"))),
            lambda span: struct(
                kinds[span.rule - 1].alias("kind"),
                span.start.alias("start"),
                span.end.alias("end"),
            ),
        )
        joined = lookup_join(
            df,
            materialize(findings.groupBy(blob_col).agg(secrets.alias(output_col))),
            [blob_col],
            "left",
        )
        return joined.withColumn(output_col, coalesce(output_col, array()))

    def record(
        self,
        df: DataFrame,
        path_cols: Sequence[str] = ("doc_id",),
        text_col: str = "text",
    ) -> DataFrame:
        """Scan new (blob, rule version) pairs and return each row's `path_cols` and `blob_id`.

        `path_cols` identify a version, such as repository, file and commit. Each blob is scanned from only one path.
        """
        blob_refs = materialize(
            df.select(*path_cols, blob_id(text_col).alias("blob_id"))
        )
        path_hash = xxhash64(*path_cols).alias("holder")
        contents = df.select(
            blob_id(text_col).alias("blob_id"), path_hash, col(text_col).alias("text")
        )
        with scope(self.spark):
            self._catch_up(blob_refs.select("blob_id", path_hash), contents)
        return blob_refs

    def scan(
        self,
        df: DataFrame,
        path_cols: Sequence[str] = ("doc_id",),
        text_col: str = "text",
    ) -> DataFrame:
        """Call `record` and add each row's `secrets`, sorted by start offset and then by rule order.

        Each secret has a `kind`, `start` and exclusive `end` in code points. All rows are returned, even duplicates
        and those with null paths. Null and empty texts have no secrets, and findings of inactive rules are ignored.
        """
        with_secrets = self._with_secrets(
            self.record(df, path_cols, text_col), "blob_id", "secrets"
        )
        return with_secrets.select(*path_cols, "blob_id", "secrets")

    def redact(
        self,
        df: DataFrame,
        path_cols: Sequence[str] = ("doc_id",),
        text_col: str = "text",
    ) -> DataFrame:
        """Call `record` and replace each run of overlapping secrets with `PLACEHOLDER`. Null texts stay null."""
        self.record(df, path_cols, text_col)
        blob_col, secrets_col, masked_col = map(
            spare_name, ("blob", "secrets", "masked")
        )
        with_secrets = self._with_secrets(
            df.withColumn(blob_col, blob_id(text_col)), blob_col, secrets_col
        )
        with_secrets = with_arrow_columns(
            with_secrets,
            f"{masked_col} STRING",
            _mask_texts,
            whole_text(text_col),
            secrets_col,
        )
        return with_secrets.withColumn(text_col, coalesce(masked_col, text_col)).drop(
            blob_col, secrets_col, masked_col
        )


def _mask_text(text: str, secrets: Sequence[dict]) -> str:
    parts, cursor = [], 0
    for secret in secrets:
        if secret["start"] >= cursor:
            parts += text[cursor : secret["start"]], PLACEHOLDER
        cursor = max(cursor, secret["end"])
    return "".join(parts) + text[cursor:]


def _mask_texts(texts: pa.Array, secrets: pa.Array) -> list[list[str | None]]:
    """Return each text with its secrets masked, or null if it has none.

    This runs in Python because Spark's `substr` would rescan the text for each secret.
    """
    masked: list[str | None] = [None] * len(texts)
    for row in pc.indices_nonzero(secrets.value_lengths()).to_pylist():
        masked[row] = _mask_text(texts[row].as_py(), secrets[row].as_py())
    return [masked]
