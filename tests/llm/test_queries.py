"""Check each corpus query on typical, edge-case and empty tables against brute-force results or invariants."""

import zlib
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pytest

from shoptrail.llm import queries
from shoptrail.sources.inputs import input_path
from tests.builders import collect_rows
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.corpus import read_rows

pytestmark = pytest.mark.parametrize(
    "corpus", ["plain_corpus", "odd_corpus", "empty_corpus"]
)


@pytest.fixture(scope="module")
def results(request, spark):
    """Submit the selected tests' queries to a thread pool up front and yield the futures, keyed by test.

    Each query is looked up by test name: ``test_<name>`` runs ``queries.<name>``.
    """
    tests = [item for item in request.session.items if item.module is request.module]

    def run_query(test, data_dir):
        return getattr(queries, test.originalname.removeprefix("test_"))(
            spark, data_dir
        ).toArrow()

    pool = ThreadPoolExecutor(5)
    yield {
        test: pool.submit(
            run_query, test, request.getfixturevalue(test.callspec.params["corpus"])
        )
        for test in tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, results):
    return results[request.node].result()


@pytest.fixture
def data_dir(request, corpus):
    return request.getfixturevalue(corpus)


@pytest.fixture
def docs(data_dir):
    return [
        (doc_id, text or "")
        for doc_id, text in read_rows(data_dir, "documents", "doc_id", "text")
    ]


def is_in_fold(doc_id, num_folds, fold):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == fold


def test_token_digests(result, docs, library_tokenizer):
    encodings = library_tokenizer.encode_batch(
        [text for _, text in docs], add_special_tokens=False
    )
    assert Counter(collect_rows(result)) == Counter(
        (
            doc_id,
            len(encoding.ids),
            sha256(np.array(encoding.ids, "<u4").tobytes()),
            sha256(text),
        )
        for (doc_id, text), encoding in zip(docs, encodings)
    )


def test_nearest_neighbours(result, data_dir, corpus):
    assert result.column_names == ["query_id", "rank", "vec_id", "score"]
    if corpus != "plain_corpus":
        assert collect_rows(result) == [(0, 1, 3, 0.0)] * (corpus == "odd_corpus")
        return
    ids, vectors = map(
        np.array, zip(*read_rows(data_dir, "embeddings", "vec_id", "embedding"))
    )
    exact = {
        (ids[query_index], vec_id): distance
        for query_index in np.flatnonzero(ids % 100 == 0)
        for distance, vec_id in brute_force.nearest(ids, vectors, query_index)
    }
    hits = [
        exact.get((query_id, vec_id)) == pytest.approx(score, rel=1e-12)
        for query_id, _, vec_id, score in collect_rows(result)
    ]
    assert len(hits) == len(exact) and np.mean(hits) >= 0.95


def test_main_texts(result, data_dir, corpus):
    pages = read_rows(data_dir, "pages", "page_id", "url", "html")
    assert Counter(collect_rows(result, "page_id", "url")) == Counter(
        page[:2] for page in pages
    )
    assert all(
        len(text) == n_chars
        for text, n_chars in collect_rows(result, "text", "n_chars")
    )
    texts = dict(collect_rows(result, "page_id", "text"))
    if corpus == "odd_corpus":
        assert texts == {
            1: "café",
            2: pages[2][2].removeprefix("<p>"),
            3: "",
            4: "",
            None: "<",
        }
    else:
        assert texts == {
            page_id: brute_force.extract_article_text(html)
            for page_id, _, html in pages
        }


def test_packed_sequences(result, docs, vocabulary):
    segments = defaultdict(list)
    for row in result.to_pylist():
        ids = np.frombuffer(row["input_ids"], "<u2")
        assert len(ids) == queries.SEQUENCE_LENGTH
        parts = np.split(ids, row["cu_seqlens"][1:])
        for doc_number, doc_id, offset, part in zip(
            row["doc_numbers"], row["doc_ids"], row["doc_offsets"], parts
        ):
            segments[doc_number, doc_id].append(
                (offset, b"".join(vocabulary.spellings.take(part).to_pylist()))
            )
    decoded_docs = [
        (doc_id, b"".join(part for _, part in sorted(parts)))
        for (_, doc_id), parts in segments.items()
    ]
    assert Counter(decoded_docs) == Counter(
        (doc_id, f"{text}<|endoftext|>".encode()) for doc_id, text in docs
    )


def test_document_languages(result, docs, data_dir, corpus):
    actual = Counter(
        (doc_id, held_out, lang == "und")
        for doc_id, held_out, lang, *_ in collect_rows(result)
    )
    assert actual == Counter(
        (doc_id, is_in_fold(doc_id, 4, 2), not any(map(str.isalpha, text)))
        for doc_id, text in docs
    )
    assert all(0 <= score <= 1 for score in collect_rows(result, "score"))
    if corpus == "plain_corpus":
        labels = dict(read_rows(data_dir, "documents", "doc_id", "lang"))
        assert (
            np.mean(
                [
                    labels[doc_id] == lang
                    for doc_id, held_out, lang, *_ in collect_rows(result)
                    if held_out
                ]
            )
            > 0.96
        )


def test_simhash_groups(result, docs):
    fingerprints = [brute_force.fingerprint(text) for _, text in docs]
    assert Counter(collect_rows(result)) == Counter(
        (
            doc_id,
            f"{fingerprint:016x}",
            min({docs[member][0] for member in group} - {None}, default=None),
        )
        for (doc_id, _), fingerprint, group in zip(
            docs, fingerprints, brute_force.components(fingerprints, 2)
        )
    )


def test_toxicity_scores(result, docs, data_dir, corpus):
    assert Counter(collect_rows(result, "doc_id", "held_out")) == Counter(
        (doc_id, is_in_fold(doc_id, 5, 0)) for doc_id, _ in docs
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for score, predicted in collect_rows(result, "score", "predicted")
    )
    if corpus == "plain_corpus":
        labels = read_rows(data_dir, "labels", "doc_id", "toxic")
        predictions = dict(collect_rows(result, "doc_id", "predicted"))
        assert (
            np.mean(
                [
                    predictions[doc_id] == toxic
                    for doc_id, toxic in labels
                    if is_in_fold(doc_id, 5, 0)
                ]
            )
            > 0.95
        )


def test_secret_findings(result, docs):
    def build_expected_row(doc_id, text):
        secrets = brute_force.find_baseline_secrets(text, whole_match=True)
        counts = Counter(kind for kind, *_ in secrets)
        findings = ",".join("{}:{}:{}".format(*secret) for secret in secrets)
        return (
            doc_id,
            counts["assign"],
            counts["access"],
            counts["hex"],
            sha256(findings),
            findings,
        )

    assert Counter(collect_rows(result)) == Counter(
        build_expected_row(*doc) for doc in docs
    )


def test_balanced_shards(result, docs):
    assert Counter(
        collect_rows(result, "doc_id", "size", "text_crc32", "law", "grown_shard")
    ) == Counter(
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in docs
    )
    group_sizes = Counter()
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for _, text in docs:
        group_sizes[sha256(text)] += len(text.encode()) + 8
    for shard, slot, size in collect_rows(result, "shard", "slot", "size"):
        shard_sizes[shard] += size
        slots_by_shard[shard].append(slot)
    assert sorted(shard_sizes) == list(range(min(len(group_sizes), queries.NUM_SHARDS)))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len(set(collect_rows(result, "text_crc32", "shard"))) == len(group_sizes)
    ordered_sizes = [group_sizes[digest] for digest in sorted(group_sizes)]
    assert max(shard_sizes.values(), default=0) == brute_force.min_max_shard_size(
        ordered_sizes, queries.NUM_SHARDS
    )


def test_benchmark_overlap(result, data_dir, corpus):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(input_path(data_dir, table)).project(
                "#1, #2"
            ).create_view(table)
        assert_same_rows(
            result,
            connection.sql(queries.BENCHMARK_OVERLAP_SQL.read_text()).to_arrow_table(),
        )
    assert any(collect_rows(result, "contaminated")) or corpus == "empty_corpus"
