"""Tests for CSV extracts and their manifest, using Python's csv and hashlib as references."""

import csv
import hashlib
from pathlib import Path

import pytest

from shoptrail import DEFAULT_WINDOW
from shoptrail.plans import publish
from shoptrail.queries.catalog import expand_sql_references
from shoptrail.queries.publishing import extract_manifest
from shoptrail.sources import extracts, manifest
from tests.builders import (
    collect_by_key,
    list_data_files,
    make_df,
    timestamp_at,
    collect_rows,
)
from tests.compare import assert_same_rows, run_sql

SCHEMA = "number BIGINT, name STRING, at TIMESTAMP, amount DOUBLE"

# Synthetic product names that cover CSV quoting and escaping edge cases.
NAMES = (
    "a,b",
    'say "hi"',
    '"',
    "back\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    " lead ",
    "\t",
    "#hash",
    "🎁",
    "name",
    None,
)
ROWS = [
    (number, name, timestamp_at(number / 1e6), number / 3)
    for number, name in enumerate(NAMES)
]


def read_csv_records(path: Path) -> list[list[str]]:
    with path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file))[1:]


def put(path: Path, text: str) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_text(text)
    return str(path.parent)


def test_extract_round_trips_special_characters_and_is_sorted_across_files(
    spark, tmp_path
):
    df = make_df(spark, SCHEMA, ROWS)
    path = str(tmp_path / "names")
    extracts.write_extract(df.union(df), path, max_rows_per_file=1)
    extracts.write_extract(df, path, ["-number"], max_rows_per_file=4)
    records = [
        record
        for file in sorted(list_data_files(path))
        for record in read_csv_records(file)
    ]
    assert [record[1] or None for record in records] == list(reversed(NAMES))
    loaded_df = extracts.read_extract(spark, path, SCHEMA)
    assert_same_rows(loaded_df, df)
    for sort_key, out_of_order_count in (("-number", 0), ("number", len(ROWS) - 1)):
        assert collect_rows(
            extracts.inspect_extract(loaded_df, [sort_key]), "out_of_order_rows"
        ) == [out_of_order_count]


def test_columns_are_resolved_by_name(spark, tmp_path):
    path = put(tmp_path / "sales.csv", "note,amount,number\nx,,7\n")
    assert collect_rows(
        extracts.read_extract(spark, path, "number BIGINT, amount DOUBLE")
    ) == [(7, None)]


def test_invalid_extracts_raise_errors_naming_the_extract(spark, tmp_path):
    with pytest.raises(extracts.MissingExtractError, match="absent does not exist"):
        extracts.read_extract(spark, str(tmp_path / "absent"), SCHEMA)
    with pytest.raises(
        extracts.MissingColumnsError,
        match="narrow lacks the required columns at, amount",
    ):
        extracts.read_extract(
            spark, put(tmp_path / "narrow" / "1.csv", "name,number\na,1\n"), SCHEMA
        )
    with pytest.raises(extracts.EmptyExtractError, match="bare has no data rows"):
        extracts.read_extract(
            spark, put(tmp_path / "bare" / "1.csv", "number,name,at,amount\n"), SCHEMA
        )


def test_type_mismatch_raises_instead_of_returning_null(spark, tmp_path):
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        extracts.read_extract(
            spark, put(tmp_path / "1.csv", "number\nseven\n"), "number BIGINT"
        ).collect()


def test_manifest_records_row_count_and_checksum_per_file(spark, tmp_path):
    extracts.write_extract(
        make_df(spark, SCHEMA, ROWS),
        str(tmp_path / "names"),
        ["number"],
        max_rows_per_file=5,
    )
    extracts.write_extract(make_df(spark, SCHEMA, []), str(tmp_path / "nothing"))
    data_files = list_data_files(tmp_path)
    manifest_df = manifest.write_manifest(spark, str(tmp_path), DEFAULT_WINDOW)
    assert collect_by_key(
        manifest_df, "path", "source_query", "row_count", "sha256", "window_end"
    ) == {
        str(file.relative_to(tmp_path)): (
            file.parent.name,
            len(read_csv_records(file)),
            hashlib.sha256(file.read_bytes()).hexdigest(),
            DEFAULT_WINDOW.end,
        )
        for file in data_files
    }
    summary = collect_by_key(
        manifest.summarize_manifest(manifest_df),
        "source_query",
        "row_count",
        "file_count",
    )
    assert summary == {"names": (len(ROWS), 3), "nothing": (0, 1)}


def test_verify_manifest_classifies_each_mismatch_type(spark, tmp_path):
    root = str(tmp_path)
    for name in ("ok", "missing", "changed", "miscounted"):
        put(tmp_path / name / "1.csv", "number\n1\n")
    manifest_df = manifest.write_manifest(spark, root, DEFAULT_WINDOW)
    manifest_df = manifest_df.selectExpr(
        "path",
        "extract",
        "sha256",
        "row_count + int(extract = 'miscounted') AS row_count",
    )
    (tmp_path / "missing" / "1.csv").unlink()
    put(tmp_path / "changed" / "1.csv", "number\n2\n")
    put(tmp_path / "extra" / "1.csv", "number\n1\n")
    verification_df = manifest.verify_manifest(
        manifest.compute_file_stats(spark, root), manifest_df
    )
    statuses = ("ok", "missing", "changed", "miscounted", "extra")
    assert collect_by_key(verification_df, "extract", "status") == {
        status: status for status in statuses
    }
    with pytest.raises(
        manifest.StaleManifestError, match="1 changed, 1 extra, 1 miscounted, 1 missing"
    ):
        manifest.require_valid_manifest(verification_df, root)


def test_manifest_row_counts_match_source_queries(spark, messy_dir):
    sql_name_overrides = {
        "dq_results": "check_results",
        "mart_conversion_comparisons": "conversion_estimates",
    }
    count_queries = (
        f"SELECT '{name}', count(*) FROM ${sql_name_overrides.get(name, name)}"
        for name in publish.EXTRACTS
    )
    expected = dict(
        collect_rows(
            run_sql(expand_sql_references(" UNION ALL ".join(count_queries)), messy_dir)
        )
    )
    assert (
        collect_by_key(extract_manifest(spark, messy_dir), "source_query", "row_count")
        == expected
    )


def test_dashboard_requires_scorecard_and_logs_missing_charts(spark, tmp_path, caplog):
    with pytest.raises(extracts.MissingExtractError):
        publish.read_published_cards(spark, str(tmp_path))
    put(
        tmp_path / "user_type_performance" / "1.csv",
        "user_type,revenue_usd\nNew Session,5\n",
    )
    assert collect_rows(publish.read_published_series(spark, str(tmp_path))) == [
        ("Customer Segment", 1, "New Session", 5.0)
    ]
    assert "weekly_trend does not exist" in caplog.text
