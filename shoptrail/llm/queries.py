"""Queries that run each corpus operator on its full input table, given a Spark session and a data directory."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    element_at,
    isnotnull,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
    unhex,
)

from shoptrail.llm import bpe, language, neighbours, packing, toxicity
from shoptrail.llm.batches import whole_text
from shoptrail.llm.decontamination import find_contamination
from shoptrail.llm.inputs import END_OF_TEXT, load_vocabulary, read_corpus_table
from shoptrail.llm.secret_ledger import BlobLedger
from shoptrail.llm.secret_rules import BASE_RULES, REPORT_RULES
from shoptrail.llm.sharding import assign_shards
from shoptrail.llm.simhash import near_duplicate_groups
from shoptrail.llm.site_templates import extract_main_text
from shoptrail.sources.scratch import (
    create_scoped_scratch_dir,
    materialize_with_cleanup,
)

BENCHMARK_OVERLAP_SQL = Path(__file__).with_name("benchmark_overlap.sql")

SEQUENCE_LENGTH = 2_048
NUM_SHARDS = 24

# Storage overhead per document, in addition to its text.
_RECORD_BYTES = 8


def _in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC32 of `doc_id` assigns a document to `fold`. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def tokenize_round_trip(docs: DataFrame, vocabulary: bpe.Vocabulary) -> DataFrame:
    """Return each document's token count, SHA-256 digests of its token ids and decoded text, and `token_ids`."""
    return bpe.encode_and_decode(docs, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("token_bytes", 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
        "token_ids",
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests for checking that the tokenizer round trip is lossless."""
    return tokenize_round_trip(
        read_corpus_table(spark, data_dir, "documents"), load_vocabulary(tokenizer_dir)
    ).drop("token_ids")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    index = materialize_with_cleanup(spark, lambda: neighbours.build_index(embeddings))
    results = neighbours.search(index, embeddings.filter("vec_id % 100 = 0"))
    return results.selectExpr("query_id", "rank", "id AS vec_id", "distance AS score")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing its site's template."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_template_blocks"
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    destination: str | None = None,
) -> DataFrame:
    """Pack all documents into training sequences, write them to `destination` or a scratch directory, and read back."""
    vocabulary = load_vocabulary(tokenizer_dir)
    destination = (
        destination or f"{create_scoped_scratch_dir(spark, 'packed')}/sequences"
    )
    layout = packing.PackingLayout(
        SEQUENCE_LENGTH, len(vocabulary), vocabulary.added[END_OF_TEXT]
    )
    encoded = bpe.encode(
        read_corpus_table(spark, data_dir, "documents"), vocabulary, match_added=False
    )
    packing.write_packed(encoded, layout, destination)
    sequences, _ = packing.read_packed(spark, destination)
    return sequences.withColumn("n_tokens", element_at("cu_seqlens", -1))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(4, 2)
    model = language.fit_language_model(docs.filter(~is_held_out & isnotnull("doc_id")))
    return language.identify_languages(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("language").alias("lang_pred"),
        col("language_score").alias("score"),
        size("language_spans").alias("n_spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Fit a toxicity model on `docs` using the labels in `data_dir`, holding out a fifth of them."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return toxicity.fit_toxicity_model(docs, labels.filter(~_in_fold(5, 0)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and number of offending sentences."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(
        docs, train_toxicity_model(spark, docs, data_dir)
    ).select(
        "doc_id",
        _in_fold(5, 0).alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        size("offending_sentences").alias("n_offending_sentences"),
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Report the secrets in each document. Pass the `ledger_dir` of an earlier run to scan incrementally."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    ledger = BlobLedger(
        spark, ledger_dir or create_scoped_scratch_dir(spark, "ledger"), REPORT_RULES
    )
    base_kinds = [rule.kind for rule in BASE_RULES]
    return ledger.scan(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, ordered by text digest. Identical texts share a shard."""
    content = whole_text("text").cast("binary")
    doc_sizes = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("long") + _RECORD_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
        unhex(sha2(content, 256)).alias("digest"),
    )
    return assign_shards(doc_sizes, NUM_SHARDS, col("digest"), col("size")).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and the benchmark items they match."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
