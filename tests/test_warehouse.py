"""Tests for atomic warehouse commits and shared scratch storage."""

from __future__ import annotations

from collections import Counter
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from spendmart.session import run_concurrently
from spendmart.sources import files, monthly
from spendmart.sources import warehouse as warehouses
from spendmart.sources.literals import literal_table
from spendmart.sources.monthly import MonthlyTable
from spendmart.sources.scratch import materialize, materialize_result, get_shared_folder
from spendmart.sources.warehouse import Snapshot, Warehouse
from tests.builders import get_file_mtimes, count_parquet_rows
from tests.compare import collect_row_counts, get_formatted_plan


def test_reader_keeps_its_snapshot_when_table_is_replaced(spark, warehouse):
    warehouse.publish({"numbers": spark.range(3), "others": spark.range(1)})
    old_df = warehouse.read("numbers")
    old_mtimes = get_file_mtimes(warehouse.root)
    old_folders = warehouse.current().folders("numbers")
    warehouse.publish({"numbers": spark.range(5)})
    Path(warehouse.root, "numbers", "notes of a colleague").mkdir()

    assert (old_df.count(), warehouse.read("numbers").count()) == (3, 5)
    assert warehouse.read("others").count() == 1
    assert old_mtimes.items() <= get_file_mtimes(warehouse.root).items()
    assert warehouse.unused_folders() == old_folders


def test_failed_transaction_commits_nothing(spark, warehouse):
    with pytest.raises(ZeroDivisionError), warehouse.next_release() as release:
        release.write("numbers", spark.range(3))
        raise ZeroDivisionError
    with pytest.raises(LookupError, match="no table numbers"):
        warehouse.read("numbers")


def test_write_conflict_fails_later_commit(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.next_release() as stale_release:
        stale_release.write("numbers", spark.range(1))
        warehouse.publish({"numbers": spark.range(2)})
    assert warehouse.read("numbers").count() == 2


def test_environments_are_isolated(spark, tmp_path):
    Warehouse.for_environment(spark, str(tmp_path), "development").publish(
        {"t": spark.range(1)}
    )
    assert (
        Warehouse.for_environment(spark, str(tmp_path), "production").current().tables
        == {}
    )
    with pytest.raises(ValueError, match="environment"):
        Warehouse.for_environment(spark, str(tmp_path), "prod")


def test_merge_writes_only_affected_keys(spark, warehouse):
    table = MonthlyTable("visits", keys=("key",), month_of="last_day")

    def upsert_visits(*rows):
        with warehouse.next_release() as release:
            table.accumulate(
                release,
                literal_table(spark, rows, "key int, last_day date"),
                lambda df: df.groupBy("key").agg(F.max("last_day").alias("last_day")),
            )
        return release

    first_release = upsert_visits(
        (1, "2025-01-05"), (2, "2025-02-05"), (3, None), (4, "2025-03-05")
    )
    second_release = upsert_visits((1, "2025-03-06"), (3, "2025-03-07"), (5, None))

    assert dict(second_release.read("visits").collect()) == {
        **{1: date(2025, 3, 6), 2: date(2025, 2, 5), 3: date(2025, 3, 7)},
        **{4: date(2025, 3, 5), 5: None},
    }
    assert second_release.read("visits").count() == 5
    assert second_release.folders("visits") == first_release.folders("visits")
    assert count_parquet_rows(warehouse.root) == 4 + 3
    assert warehouse.unused_folders() == []

    warehouse.fold_patches()
    assert collect_row_counts(warehouse.read("visits")) == collect_row_counts(
        second_release.read("visits")
    )
    assert "Join" not in get_formatted_plan(warehouse.read("visits"))
    assert set(second_release.patch_folders("visits")) < set(warehouse.unused_folders())


def test_tables_and_views_stay_consistent_across_patch_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouses, "MAX_PATCHES", 2)

    def make_df(*rows):
        return literal_table(spark, rows, "key int, value string")

    warehouse.publish({"t": make_df((1, "a"), (1, "copy"), (2, "b"), (None, "no key"))})
    warehouse.register_views("patched")
    steps = [
        (make_df((1, "c")), make_df((2, None)), {1: "c"}),
        (make_df((2, "back"), (3, "d")), make_df((1, None)), {2: "back", 3: "d"}),
        (make_df((3, "e")), None, {2: "back", 3: "e"}),
    ]
    for upserts_df, deletes_df, expected in steps:
        with warehouse.next_release() as release:
            release.patch("t", ["key"], upserts_df, deletes_df)
        expected_counts = Counter([*expected.items(), (None, "no key")])
        assert (
            collect_row_counts(warehouse.read("t"))
            == collect_row_counts(spark.table("patched.t"))
            == expected_counts
        )
    assert len(release.patch_folders("t")) == 1


def test_folders_referenced_by_stale_view_are_not_marked_unused(
    spark, warehouse, monkeypatch
):
    first_release = warehouse.publish({"numbers": spark.range(1)})
    warehouse.register_views("stale")
    with monkeypatch.context() as patch:
        patch.setattr(Snapshot, "point_views", lambda *_: None)
        warehouse.publish({"numbers": spark.range(2)})
    assert warehouse.unused_folders() == []
    warehouse.register_views("stale")
    assert warehouse.unused_folders() == first_release.folders("numbers")


def test_appends_preserve_all_rows_and_respect_folder_limit(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(monthly, "MAX_FOLDERS_PER_MONTH", 2)
    table = MonthlyTable("visits", keys=("key",), month_of="day")
    visit_dfs = [
        literal_table(spark, [(key, "2025-01-05")], "key int, day date")
        for key in range(6)
    ]
    warehouse.publish({"visits": visit_dfs[0]})
    for visit_df in visit_dfs[1:]:
        with warehouse.next_release() as release:
            table.append(release, visit_df)
    assert sorted(row.key for row in warehouse.read("visits").collect()) == list(
        range(6)
    )
    assert len(release.folders("visits")) <= 2


def test_view_reflects_table_overwritten_with_no_rows(spark, warehouse):
    table = MonthlyTable("visits", keys=("day",), month_of="day")
    for days in (["2025-01-05", "2025-02-05"], []):
        with warehouse.next_release() as release:
            table.replace(
                release, literal_table(spark, [(day,) for day in days], "day date")
            )
        warehouse.register_views("site")
        assert spark.table("site.visits").count() == len(days)


def test_intermediate_results_are_written_to_shared_folder(spark):
    paths = materialize(spark.range(3), "test").inputFiles()
    assert paths and all(
        get_shared_folder(spark).removeprefix("file:") in path for path in paths
    )


def test_job_cleans_up_only_its_own_scratch_tables(spark, warehouse):
    def exists_on_disk(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    def build_intermediate():
        intermediate_dfs.append(materialize(spark.range(3), "test"))
        return intermediate_dfs[-1]

    intermediate_dfs = []
    result_df = materialize_result(spark, build_intermediate, "test")
    with warehouse.next_release() as release:
        intermediate_dfs += run_concurrently(
            spark, lambda _: materialize(result_df, "test"), range(2)
        )
        release.write("numbers", intermediate_dfs[-1])
    assert [exists_on_disk(df) for df in (result_df, *intermediate_dfs)] == [
        True,
        False,
        False,
        False,
    ]
    files.delete_temporary_folder(spark, warehouse.root)
    assert warehouse.read("numbers").count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    mock_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "/shared"}, sparkContext=context
    )
    assert get_shared_folder(mock_spark) == "/shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
