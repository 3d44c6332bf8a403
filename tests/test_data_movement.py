"""Tests for the data that jobs shuffle, broadcast and write. All test data is synthetic."""

from __future__ import annotations

import re
from datetime import date
from itertools import groupby
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import count, spark_partition_id

from spendmart.audits.contents import profile_columns
from spendmart.functions.dates import CREATED_AT, UPDATED_AT
from spendmart.models import spend
from spendmart.models.dimensions import CalendarOptions
from spendmart.models.star import FACT, StarSchema
from spendmart.operators import lookups, spreading
from spendmart.plans import deliveries
from spendmart.plans.build import build_star, rebuild_star
from spendmart.plans.catalog import refresh_catalog
from spendmart.plans.export import read_extract
from spendmart.plans.publish import publish_if_sound
from spendmart.plans.reporting import refresh_reporting
from spendmart.sources import files
from spendmart.sources.feeds import read_stored_feeds
from spendmart.sources.literals import literal_table
from spendmart.sources.warehouse import Warehouse
from tests.builders import AS_OF, line, make_feeds, make_inbox, raw_row
from tests.compare import collect_row_counts, get_formatted_plan

CHARGES = [
    raw_row(10 * day + campaign, campaign=campaign, day=f"2025-03-0{day}")
    for day in range(1, 7)
    for campaign in range(1, 6)
]


def get_operator_input_columns(operator: str, plans: list[str]) -> list[set[str]]:
    """Return the input columns of each occurrence of `operator` in the physical plans."""
    matches = re.findall(rf"\(\d+\) {operator}\nInput \[\d+\]: (.*)", "\n".join(plans))
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in matches]


def operator_receives_columns(operator: str, plans: list[str], *columns: str) -> bool:
    """Return whether any single occurrence of `operator` has all of `columns` as input."""
    return any(
        set(columns) <= inputs for inputs in get_operator_input_columns(operator, plans)
    )


def collect_tables(star: StarSchema) -> list:
    return [
        collect_row_counts(table.drop(CREATED_AT, UPDATED_AT))
        for table in star.tables().values()
    ]


@pytest.fixture
def no_batch_is_small(monkeypatch) -> None:
    monkeypatch.setattr(lookups, "MAX_RECURRING_BROADCAST_ROWS", -1, raising=False)


def test_large_delivery_does_not_broadcast_keys(
    spark, warehouse, written_plans, request
):
    def deliver(*lines: tuple) -> None:
        deliveries.apply_delivery(make_inbox(spark, lines), warehouse, date(2026, 1, 2))

    deliveries.initialize_star(
        make_feeds(spark, [*CHARGES, raw_row(None)]), warehouse, AS_OF
    )
    deliver(
        line(1, 11, "2026-01-02 08:00:00"), line(2, 12, "2026-01-02 08:00:00", cost=3)
    )
    request.getfixturevalue("no_batch_is_small")
    written_plans.clear()
    deliver(
        line(3, 11, "2026-01-02 09:00:00", campaign=2, name="Bulbs", day="2025-03-01")
    )

    broadcast_columns = set().union(
        *get_operator_input_columns("BroadcastExchange", written_plans)
    )
    assert broadcast_columns and not broadcast_columns & {"id", "raw_id", "campaign_sk"}
    rebuilt_star = build_star(read_stored_feeds(warehouse), Warehouse.temporary(spark))
    assert collect_tables(StarSchema.read(warehouse.current())) == collect_tables(
        rebuilt_star
    )


def test_read_matching_applies_patches(spark, warehouse, no_batch_is_small):
    def make_df(*rows: tuple):
        return literal_table(spark, rows, "id int, colour string")

    with warehouse.next_release() as release:
        release.write(
            "t", make_df((1, "red"), (2, "red"), (3, "red"), (3, "red"), (None, "red"))
        )
        release.patch("t", ["id"], make_df((1, "blue"), (4, "red"), (5, "blue")))
        release.patch(
            "t", ["id"], make_df((4, "blue"), (5, "red")), gone=make_df((2, None))
        )
    red_df = release.read_matching("t", make_df((0, "red")).select("colour"))
    assert collect_row_counts(red_df) == {
        (3, "red"): 2,
        (None, "red"): 1,
        (5, "red"): 1,
    }
    by_id_df = release.read_matching(
        "t", make_df((1, ""), (2, ""), (4, ""), (None, "")).select("id")
    )
    assert collect_row_counts(by_id_df) == {(1, "blue"): 1, (4, "blue"): 1}


def test_audited_build_does_not_shuffle_surrogate_keys_with_dates(
    spark, warehouse, written_plans
):
    attempt = publish_if_sound(make_feeds(spark, CHARGES), warehouse, AS_OF)
    assert attempt.published and attempt.built.fact.count() == len(CHARGES)
    assert not operator_receives_columns(
        "Exchange", written_plans, "campaign_sk", "ad_date"
    )
    assert {"_hash", "count"} in get_operator_input_columns("Exchange", written_plans)


def test_skewed_campaign_has_correct_totals(spark, warehouse, monkeypatch):
    skewed_rows = [raw_row(i or None, campaign=None) for i in range(20)]
    feeds = make_feeds(spark, [*CHARGES, *skewed_rows])
    monkeypatch.setattr(spend, "MIN_FLOOD_ROWS", 10)
    totals_df = build_star(feeds, warehouse).fact.select(
        "total_ad_cost", "number_of_records"
    )
    assert collect_row_counts(totals_df) == {(10, 1): len(CHARGES), (200, 19): 1}


def test_extract_is_not_shuffled_after_joining_campaign_names(
    spark, warehouse, tmp_path, monkeypatch
):
    plans, original_csv = [], DataFrameWriter.csv

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_formatted_plan(writer._df))
        original_csv(writer, path)

    monkeypatch.setattr(DataFrameWriter, "csv", record_and_write)
    extract_path = str(tmp_path / "extract")
    refresh_reporting(make_feeds(spark, CHARGES), warehouse, extract_path, AS_OF)
    assert not operator_receives_columns(
        "Exchange", plans, "campaign_name", "total_ad_cost"
    )
    assert (
        sum(
            "total_ad_cost" in columns
            for columns in get_operator_input_columns("Exchange", plans)
        )
        == 1
    )
    assert read_extract(Warehouse(spark, extract_path)).count() == len(CHARGES)


@pytest.mark.parametrize(
    ("rows", "days", "n_extracted"),
    [
        ([], [], 0),
        ([raw_row(1, day=None)], [], 0),
        (
            [
                raw_row(None, None, campaign=None, name=None, day="2025-03-01"),
                *[raw_row(1, name="Earlier name", cost=None, day="2025-03-04")] * 2,
                raw_row(2, day=None),
            ],
            [1, 2, 3, 4],
            2,
        ),
    ],
    ids=["empty", "undated", "odd"],
)
def test_refresh_does_not_scan_charges_for_date_dimension(
    spark, warehouse, tmp_path, written_plans, rows, days, n_extracted
):
    extract_path = str(tmp_path / "extract")
    calendar = CalendarOptions(days=None)
    refresh_reporting(
        make_feeds(spark, rows), warehouse, extract_path, AS_OF, calendar=calendar
    )
    dates_df = StarSchema.read(warehouse.current()).dates
    assert collect_row_counts(dates_df.select("full_date")) == {
        (date(2025, 3, day),): 1 for day in days
    }
    assert read_extract(Warehouse(spark, extract_path)).count() == n_extracted
    assert not any("ReadSchema: struct<ad_date:date>" in plan for plan in written_plans)


def test_failed_and_retried_builds_do_not_shuffle_names_with_dates(
    spark, warehouse, written_plans, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    feeds = make_feeds(spark, CHARGES)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "publish_text", raise_connection_error)
        build_star(feeds, warehouse, AS_OF)
    assert build_star(feeds, warehouse, AS_OF).fact.count() == len(CHARGES)
    date_shuffles = [
        cols
        for cols in get_operator_input_columns("Exchange", written_plans)
        if "ad_date" in cols
    ]
    assert (
        date_shuffles
        == [{"campaign_id", "platform", "ad_date", "ad_cost", "raw_id"}] * 2
    )


def test_build_avoids_charge_name_sort_and_writes_daily_spend_once(
    spark, warehouse, written_plans
):
    assert build_star(make_feeds(spark, CHARGES), warehouse, AS_OF).fact.count() == len(
        CHARGES
    )
    assert operator_receives_columns("Sort", written_plans, "campaign_name")
    assert not operator_receives_columns(
        "Sort", written_plans, "campaign_name", "raw_id"
    )
    assert sum("number_of_records" in plan for plan in written_plans) == 1


def test_monotonic_ids_and_timestamps_are_materialized_compactly(spark):
    charges_df = spark.range(50_000, numPartitions=1).selectExpr(
        "id AS raw_id",
        "TIMESTAMP_NTZ '2025-03-04' + make_dt_interval(0, 0, 0, id) AS synced_timestamp",
        "'7' AS campaign_id",
        "'Radio' AS platform",
    )
    stored_df = spend.materialize_spend(charges_df)
    assert stored_df.drop("campaign_sk").collect() == charges_df.collect()
    assert (
        sum(Path(urlparse(uri).path).stat().st_size for uri in stored_df.inputFiles())
        < 10_000
    )


def test_profile_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr("spendmart.operators.spreading.ROWS_PER_TASK", 100)
    df = spark.range(2000).selectExpr(
        "'Radio' AS platform",
        "CASE WHEN id < 1200 THEN id WHEN id < 1700 THEN 77 END AS raw_id",
    )
    profile_df = profile_columns(df, ["raw_id"])
    assert re.search(
        r"hashpartitioning\(.*, 20\), REPARTITION_BY_NUM",
        get_formatted_plan(profile_df),
    )
    assert profile_df.collect() == [
        ("Radio", "raw_id", 2000, 300, 1200, "0", "1199", "77", 501)
    ]


def test_rebuild_joins_only_changed_rows(spark, warehouse):
    build_star(make_feeds(spark, CHARGES), warehouse, AS_OF)
    new_rows = [
        *CHARGES[:-1],
        raw_row(98, campaign=1, cost=5),
        raw_row(99, campaign=9, cost=None),
    ]
    changes_df = rebuild_star(make_feeds(spark, new_rows), warehouse, AS_OF)
    assert sorted(changes_df.select("change", "old_total", "new_total").collect()) == [
        ("added", None, None),
        ("changed", 10, 15),
        ("removed", 10, None),
    ]
    assert (
        sum(
            pq.read_metadata(urlparse(uri).path).num_rows
            for uri in changes_df.inputFiles()
        )
        == 4
    )


def test_catalog_build_clusters_fact_rows_by_campaign(spark, many_slices, tmp_path):
    spark.sql(f"CREATE DATABASE charges LOCATION '{tmp_path}'")
    for spec, raw_df in make_feeds(spark, CHARGES).items():
        raw_df.write.saveAsTable(f"charges.{spec.raw_table}", "parquet")
    refresh_catalog(spark, "charges", "charge_marts", AS_OF)
    keys = spark.table(f"charge_marts.{FACT}").select("campaign_sk").collect()
    assert [len(list(group)) for _, group in groupby(keys)] == [6] * 5


@pytest.mark.parametrize("rows_per_core", [200, 400])
def test_shuffle_input_partition_size_stays_bounded_as_input_grows(
    spark, monkeypatch, rows_per_core
):
    partition_sizes = []

    def record_and_repartition(df, *args):
        partition_sizes.extend(
            n for _, n in df.groupBy(spark_partition_id()).count().collect()
        )
        return spreading.spread(df, *args)

    monkeypatch.setattr(spend, "spread", record_and_repartition)
    for module in (spend, spreading):
        monkeypatch.setattr(module, "ROWS_PER_SCAN_TASK", 50, raising=False)
    n_rows = rows_per_core * spark.sparkContext.defaultParallelism
    charges_df = spark.range(n_rows, numPartitions=1).selectExpr(
        "nullif(id % 7, 0) AS raw_id",
        "string(nullif(id % 11, 0)) AS campaign_id",
        "'Radio' AS platform",
        "DATE '2025-03-01' + int(nullif(id % 5, 0)) AS ad_date",
        "CAST(nullif(id % 3, 0) AS DECIMAL(10, 2)) AS ad_cost",
    )
    stored_df = spend.materialize_spend(charges_df)
    campaign_counts_df = stored_df.groupBy(*spend.CAMPAIGN_PARTS).agg(
        count("*").alias("n_rows")
    )
    daily_df = spend.clustered_daily_spend(stored_df, campaign_counts_df)

    assert sum(partition_sizes) == n_rows and max(partition_sizes) == 50
    expected_df = spend.daily_spend(spend.with_campaign_key(charges_df))
    assert collect_row_counts(daily_df) == collect_row_counts(
        expected_df.select(*daily_df.columns)
    )


def test_scan_in_small_tasks_reads_each_file_once_regardless_of_name(spark, tmp_path):
    for i, name in enumerate(["a b", "a!", "a%20b", "A", "z"]):
        pq.write_table(pa.table({"id": [i, i, None]}), tmp_path / f"{name}.parquet")
    stored_df = spark.read.parquet(str(tmp_path))
    scanned_df = spreading.scan_in_small_tasks(stored_df, 10**12)
    assert scanned_df.rdd.getNumPartitions() <= 5
    for df in (stored_df, stored_df.union(stored_df), spark.range(3)):
        assert collect_row_counts(
            spreading.scan_in_small_tasks(df, 10**12)
        ) == collect_row_counts(df)
