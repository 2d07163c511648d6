from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from shoptrail.sources import scratch
from shoptrail.sources.warehouse import Layout, MissingTableError, Warehouse
from tests.builders import collect_by_key, list_data_files, make_df, collect_rows
from tests.faults import stopping_at

MON, TUE, WED = (date(2020, 11, day) for day in (2, 3, 4))


@pytest.fixture
def warehouse(spark):
    return Warehouse.temporary(spark, in_catalog=True).with_layouts(
        {"visits": Layout("day", ("key",))}
    )


def visits(spark, **day_by_key):
    return make_df(
        spark, "day DATE, key STRING", [(day, key) for key, day in day_by_key.items()]
    )


def assert_visits(warehouse, **day_by_key):
    assert collect_by_key(warehouse.read("visits"), "key", "day") == day_by_key
    assert (
        collect_by_key(
            warehouse.spark.table(f"{warehouse.namespace}.visits"), "key", "day"
        )
        == day_by_key
    )


def test_replace_removes_stale_partitions_in_dynamic_overwrite_mode(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    warehouse = Warehouse.temporary(session, in_catalog=True).with_layouts(
        {"visits": Layout("day")}
    )
    warehouse.replace("visits", visits(session, a=MON, b=TUE))
    assert warehouse.replace("visits", visits(session, c=TUE)).columns == ["day", "key"]
    assert_visits(warehouse, c=TUE)


def test_rows_are_clustered_within_files(spark, warehouse):
    warehouse.replace("visits", visits(spark, c=MON, a=MON, b=MON))
    assert [
        collect_rows(pq.read_table(path), "key")
        for path in list_data_files(warehouse.path("visits"))
    ] == [["a", "b", "c"]]


def test_upsert_moves_rows_and_leaves_other_partitions_untouched(spark, warehouse):
    warehouse.replace("visits", visits(spark, a=TUE, b=WED))
    unchanged_files = list_data_files(f"{warehouse.path('visits')}/day={WED}")
    for _ in range(2):
        warehouse.upsert("visits", visits(spark, a=MON, c=MON), "key")
        assert_visits(warehouse, a=MON, b=WED, c=MON)
    assert unchanged_files and unchanged_files <= list_data_files(
        warehouse.path("visits")
    )


def test_locate_finds_row_in_least_likely_candidate_partition(spark, warehouse):
    warehouse.replace("visits", visits(spark, a=WED, b=TUE))
    updates_df = visits(spark, a=MON).withColumn("places", lit([MON, TUE, WED]))
    assert warehouse.locate("visits", updates_df, "key", "places") == {MON, WED}


def test_compact_rewrites_only_partitions_over_append_limit_and_clears_staged_rows(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("shoptrail.sources.warehouse.MAX_APPENDS", 1)
    warehouse.append("visits", visits(spark, a=MON, b=TUE))
    warehouse.append("visits", visits(spark, a=MON, c=MON))
    unchanged_files = list_data_files(f"{warehouse.path('visits')}/day={TUE}")
    warehouse.compact("visits", [MON, TUE, WED])
    assert_visits(warehouse, a=MON, b=TUE, c=MON)
    assert len(list_data_files(warehouse.path("visits")) - unchanged_files) == 1
    assert spark.read.parquet(f"{warehouse.path('visits')}/_pending/rows").isEmpty()


def test_next_write_recovers_interrupted_partition_swap(spark, warehouse):
    warehouse.replace("visits", visits(spark, a=TUE, b=TUE))
    with stopping_at(Warehouse, "recover", lambda *_: True):
        warehouse.replace_partitions("visits", visits(spark, a=MON, b=TUE), [MON, TUE])
    # Simulate the worst case: a crash after the old files are deleted but before the new ones are in place.
    for path in list_data_files(warehouse.path("visits")):
        path.unlink()
    warehouse.upsert("visits", visits(spark, c=WED), "key")
    assert_visits(warehouse, a=MON, b=TUE, c=WED)


def test_read_raises_after_failed_replace(spark, warehouse):
    warehouse.replace("visits", visits(spark, a=MON))
    with stopping_at(Warehouse, "declare", lambda *_: True):
        warehouse.replace("visits", visits(spark, b=TUE))
    with pytest.raises(MissingTableError):
        warehouse.read("visits")


def test_replace_rejects_overwriting_table_with_itself(spark, warehouse):
    stored_df = warehouse.replace("visits", visits(spark, a=MON))
    with pytest.raises(ValueError, match="by itself"):
        warehouse.replace("visits", stored_df)
    assert_visits(warehouse, a=MON)


def test_replace_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "visits").mkdir()
    (tmp_path / "visits" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        Warehouse(spark, "occupied", str(tmp_path)).replace(
            "visits", visits(spark, a=MON)
        )
    assert (tmp_path / "visits" / "notes.txt").read_text() == "keep"


@pytest.mark.parametrize("name", ["", "../up", "a.b", "a`b"])
def test_rejects_table_names_that_escape_namespace(warehouse, name):
    with pytest.raises(ValueError, match="must start with a letter"):
        warehouse.path(name)


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_dirs(spark):
    outer_dir = Path(scratch.create_scoped_scratch_dir(spark, "outside"))
    with scratch.scope(spark):
        inner_dir = Path(scratch.create_scoped_scratch_dir(spark, "inside"))
        assert inner_dir.exists() and inner_dir.parent == Path(
            spark.conf.get(scratch.CHECKPOINT_DIR_KEY)
        )
    assert outer_dir.exists() and not inner_dir.exists()
