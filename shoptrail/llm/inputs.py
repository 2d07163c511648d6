"""Readers for the corpus tables and the tokenizer file."""

import os

from pyspark.sql import DataFrame, SparkSession

from shoptrail.llm.bpe import Vocabulary
from shoptrail.sources.inputs import input_path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_TEXT = b"<|endoftext|>"


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of a corpus table: `documents`, `labels`, `benchmark`, `pages` or `embeddings`."""
    return spark.read.parquet(input_path(data_dir, table))


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level vocabulary from `tokenizer_dir`, defaulting to the `TOKENIZER_DIR` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise ValueError(
            f"give the folder of {TOKENIZER_FILE}, or set {TOKENIZER_DIR_ENV_VAR} to it"
        )
    return Vocabulary.load(f"{tokenizer_dir}/{TOKENIZER_FILE}")
