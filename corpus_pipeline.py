"""Convert raw documents to token ids: drop toxic, duplicate and contaminated documents, mask secrets, and tokenize.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

The data directory contains `documents`, `labels` and `benchmark`. Every stage but the last preserves its input
schema, including extra columns, and empty input produces empty output. Null text is treated as an empty string.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, struct, when, zeroifnull

from shoptrail.llm.decontamination import find_contamination
from shoptrail.llm.inputs import load_vocabulary, read_corpus_table
from shoptrail.llm.queries import tokenize_round_trip, train_toxicity_model
from shoptrail.llm.secret_ledger import BlobLedger
from shoptrail.llm.simhash import drop_near_duplicates
from shoptrail.llm.toxicity import THRESHOLD, score_toxicity
from shoptrail.session import build_session
from shoptrail.sources import files
from shoptrail.sources.scratch import create_scoped_scratch_dir, scope


def _wrap_as_struct(docs: DataFrame) -> DataFrame:
    """Nest each row in a `document` struct so that columns added by an operator cannot overwrite input columns."""
    return docs.select(struct("*").alias("document"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a model on the toxicity labels and keep the documents that score below the threshold."""
    scored_df = score_toxicity(
        _wrap_as_struct(docs),
        train_toxicity_model(spark, docs, sf_dir),
        "document.text",
    )
    return scored_df.filter(col("toxicity") < THRESHOLD).select("document.*")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash near-duplicate cluster. All blank texts form one cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with a benchmark item."""
    flagged_df = find_contamination(
        _wrap_as_struct(docs),
        read_corpus_table(spark, sf_dir, "benchmark"),
        "document.text",
    )
    return flagged_df.filter("NOT contaminated").select("document.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, keeping all rows. Recompute `n_chars` where the text changed."""
    versions_df = _wrap_as_struct(docs).select(
        "document", "document.doc_id", "document.text"
    )
    masked_df = BlobLedger(spark, create_scoped_scratch_dir(spark, "ledger")).redact(
        versions_df
    )
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(col("text") != col("document.text"), length("text")).otherwise(
            col("document.n_chars")
        )
        document = document.withField("n_chars", n_chars)
    return masked_df.select(document.alias("document")).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids`, its token count, and digests of the ids and the decoded text."""
    return tokenize_round_trip(docs, load_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages in order. Each stage writes Parquet under `output_dir`, which the next stage reads.

    Reusing the `output_dir` of an interrupted run resumes after its last completed stage. The default is a
    scratch directory.
    """
    output_dir = output_dir or create_scoped_scratch_dir(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        stage_dir = f"{output_dir}/{stage_number}_{name}"
        if not files.glob_paths(spark, f"{stage_dir}/attempt_*/_SUCCESS"):
            attempt = len(files.glob_paths(spark, f"{stage_dir}/attempt_*")) + 1
            with scope(spark):
                stage(spark, docs, sf_dir).write.parquet(
                    f"{stage_dir}/attempt_{attempt}"
                )
        docs = spark.read.parquet(
            files.glob_paths(spark, f"{stage_dir}/attempt_*/_SUCCESS")[0].removesuffix(
                "/_SUCCESS"
            )
        )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder of the input tables")
    parser.add_argument(
        "output_dir",
        help="a new folder for the stages' results, or that of a stopped run",
    )
    args = parser.parse_args()
    tokens_df = run(build_session(), args.data_dir, args.output_dir)
    doc_count, token_count = tokens_df.agg(
        count("*"), zeroifnull(F.sum("n_tokens"))
    ).first()
    print(f"{doc_count} documents, {token_count} tokens")


if __name__ == "__main__":
    main()
