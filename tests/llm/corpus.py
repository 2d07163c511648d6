"""Builders for small corpus tables. All texts, addresses and credentials are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources.inputs import input_path
from tests.builders import make_arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
}

# The operators' output and intermediate column names, added to inputs to test for name collisions.
CLASHING_COLUMNS = """
    blob_id blocks component contaminated count dimension document end fingerprint hits holder host id item_ids key
    label language leader n_words page row score secrets shard size slot token_ids toxicity vector""".split()


def prose(seed: int, num_words: int = 60, alphabet: str = "abcdeilmnorstu") -> str:
    """Generate sentences of random words from a vocabulary that depends only on `alphabet`."""
    vocab_rng = random.Random(alphabet)
    text_rng = random.Random(seed)
    vocabulary = [
        "".join(vocab_rng.choices(alphabet, k=vocab_rng.randint(2, 8)))
        for _ in range(400)
    ]
    return " ".join(
        text_rng.choice(vocabulary) + "." * (i % 9 == 8) for i in range(num_words)
    )


def document(doc_id: int | None, text: str | None, lang: str | None = "en") -> tuple:
    return doc_id, text, lang, lang and "web", text and len(text) or 0


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return make_df(spark, "doc_id BIGINT, text STRING", enumerate(texts))


def write_corpus(
    data_dir: Path, clashing: bool = False, **tables: Iterable[Sequence]
) -> str:
    """Write all five corpus tables as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        table = make_arrow_table(schema, tables.get(name, ()))
        for column in CLASHING_COLUMNS if clashing else ():
            table = table.append_column(column, pa.repeat("extra", len(table)))
        pq.write_table(table, input_path(str(data_dir), name))
    return str(data_dir)


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(input_path(data_dir, table_name), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls in every column, blank and very long texts, duplicate rows and duplicate ids."""
    long_text = prose(1, 120_000)
    question = prose(2, 14)
    texts = [
        None,
        "",
        " \n\t",
        "123 ...",
        "one",
        long_text,
        long_text + " more",
        "日本語 😀 é <|endoftext|>",
        "x" * 50_000,
    ]
    texts += [
        f"Ünï {question.upper()} end",
        "née password = 'hunter2hunter2' " + "ab12" * 8,
        prose(3),
        prose(3),
    ]
    documents = [document(doc_id, text) for doc_id, text in enumerate(texts)]
    documents += [
        documents[-1],
        documents[10],
        document(4, prose(4), None),
        document(None, prose(5)),
        (None,) * 5,
    ]
    page = (1, "http://a.example/1", "<p>caf&eacute;")
    return {
        "documents": documents,
        "labels": [
            (4, 1),
            (4, 1),
            (4, 0),
            (0, 1),
            (11, 0),
            (5, 0),
            (7, None),
            (None, 1),
            (99, 0),
            (8, 7),
        ],
        "benchmark": [
            (1, question),
            (1, question),
            (10, "One"),
            (2, "one"),
            (3, None),
            (4, "?!"),
            (None, "123"),
        ],
        "pages": [
            page,
            page,
            (2, None, f"<p>{long_text}"),
            (3, "", ""),
            (None, "::", "<<a <!--"),
            (4, page[1], None),
        ],
        "embeddings": [
            (0, [1, 0]),
            (0, [1, 0]),
            (100, None),
            (None, [1, 1]),
            (3, [1, 0]),
            (4, [1, None]),
            (5, []),
        ],
    }
