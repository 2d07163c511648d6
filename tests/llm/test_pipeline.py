"""The toxic term and the password in these tests are synthetic."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.builders import collect_by_key, list_data_files, collect_rows
from tests.faults import stopping_at
from tests.llm.corpus import CLASHING_COLUMNS, document, prose, write_corpus


def read_stage_results(output_dir):
    return [
        pq.read_table(marker.parent)
        for marker in sorted(output_dir.glob("*/*/_SUCCESS"))
    ]


def test_interrupted_run_resumes_and_each_stage_handles_expected_documents(
    spark, tmp_path, library_tokenizer
):
    texts = {
        i: f"{prose(i)} {'grxzw' * (i % 4 == 0)} {prose(i + 500)}" for i in range(120)
    }
    toxic_ids = set(range(0, 120, 4))
    question = prose(1_000, 20)
    long_text = prose(1_001, 20_000)
    texts |= {
        200: texts[1],
        201: long_text,
        202: f"{long_text} end",
        203: f"{prose(203)} {question}",
    }
    texts[204] = f"{prose(204)} password: hunter2hunter2"
    data_dir = write_corpus(
        tmp_path,
        documents=[document(*entry) for entry in texts.items()],
        labels=[(i, int(i in toxic_ids)) for i in range(100)],
        benchmark=[(1, question)],
    )
    with stopping_at(corpus_pipeline, "find_contamination", lambda *_: True):
        corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))
    files_before_resume = list_data_files(tmp_path / "out")
    tokens = collect_by_key(
        corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")),
        "doc_id",
        "token_ids",
    )
    assert files_before_resume < list_data_files(tmp_path / "out")

    stages = read_stage_results(tmp_path / "out")
    stage_ids = [set(texts), *(set(collect_rows(stage, "doc_id")) for stage in stages)]
    assert [before - after for before, after in zip(stage_ids, stage_ids[1:])] == [
        toxic_ids,
        {200, 202},
        {203},
        set(),
        set(),
    ]
    texts[204] = f"{prose(204)} password: [SECRET]"
    assert collect_by_key(stages[3], "doc_id", "text", "n_chars") == {
        i: (texts[i], len(texts[i])) for i in tokens
    }
    assert all(
        library_tokenizer.decode(ids) == texts[doc_id] for doc_id, ids in tokens.items()
    )


@pytest.mark.parametrize("corpus", ["odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_schema_and_returns_subset_of_input_rows(
    request, spark, corpus, name
):
    data_dir = request.getfixturevalue(corpus)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir)
    assert result_df.dtypes == docs_df.dtypes
    unchanged_cols = (
        ["doc_id", "lang", "source", *CLASHING_COLUMNS]
        if name == "secret_scan"
        else docs_df.columns
    )
    before = Counter(collect_rows(docs_df, *unchanged_cols))
    after = Counter(collect_rows(result_df, *unchanged_cols))
    assert (
        after == before
        if name == "secret_scan"
        else after <= before and bool(after) == bool(before)
    )
