"""Tests for full builds: rebuilds, failure recovery, quality gates, file layout and exports."""

from __future__ import annotations

import csv
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col

from spendmart.functions.dates import WeekStyle
from spendmart.models.dimensions import CalendarOptions
from spendmart.models.fact import FACT_KEYS
from spendmart.models.star import DATES, FACT, StarSchema
from spendmart.plans.build import build_star, describe_star, rebuild_star
from spendmart.plans.export import export_extract, build_flat_extract, read_extract
from spendmart.plans.layout import publish_for_lookups
from spendmart.plans.publish import publish_if_sound
from spendmart.snapshot import load_star
from spendmart.sources import files
from spendmart.sources.feeds import FeedSpec
from spendmart.sources.folders import HOLIDAY_SCHEMA, RAW_SCHEMA
from spendmart.sources.literals import literal_table
from spendmart.sources.warehouse import Snapshot, Warehouse
from tests.builders import AS_OF, get_file_mtimes, make_feeds, make_star, md5, raw_row
from tests.compare import collect_row_counts

NEXT_DAY = AS_OF + timedelta(1)


def collect_tables(target: Warehouse) -> dict:
    return {
        name: collect_row_counts(df)
        for name, df in StarSchema.read(target.current()).tables().items()
    }


def test_all_tables_share_default_build_timestamp(spark, warehouse):
    star = build_star(make_feeds(spark, [raw_row(1)]), warehouse)
    timestamps = {
        ts
        for df in star.tables().values()
        for row in collect_row_counts(df)
        for ts in row[-2:]
    }
    assert len(timestamps) == 1


def test_build_can_extend_calendar_and_flag_holidays(spark, warehouse):
    feeds = make_feeds(
        spark, [raw_row(1, day="2020-01-01"), raw_row(2, day="2025-03-03")]
    )
    holidays = literal_table(spark, [("2025-03-03", "national", None)], HOLIDAY_SCHEMA)
    star = build_star(
        feeds, warehouse, calendar=CalendarOptions(days=None, holidays=holidays)
    )
    days = star.campaign_days("year", "is_holiday").select("year", "is_holiday")
    assert sorted(days.collect()) == [(2020, False), (2025, True)]


def test_rebuild_reports_changes_and_matches_fresh_build(spark, warehouse):
    initial_rows = [
        raw_row(1, day=day) for day in ("2024-01-02", "2025-01-01", "2025-12-31")
    ]
    late_rows = [raw_row(4, day="2024-01-01"), raw_row(5, day="2024-01-02", cost=5)]
    assert rebuild_star(make_feeds(spark, initial_rows), warehouse, AS_OF).count() == 3

    changes = rebuild_star(
        make_feeds(spark, initial_rows + late_rows), warehouse, NEXT_DAY
    )
    assert sorted(collect_row_counts(changes.drop("campaign_sk"))) == [
        (date(2024, 1, 1), "added", None, 10, None, 1),
        (date(2024, 1, 2), "changed", 10, 15, 1, 2),
        (date(2025, 12, 31), "removed", 10, None, 1, None),
    ]
    fresh_warehouse = Warehouse.temporary(spark)
    build_star(make_feeds(spark, late_rows + initial_rows), fresh_warehouse, NEXT_DAY)
    assert collect_tables(warehouse) == collect_tables(fresh_warehouse)


def test_rebuild_reuses_previous_build_options(spark, warehouse):
    rows = [raw_row(1, day="2020-01-01"), raw_row(2, day="2025-03-03", cost=500)]
    holidays = literal_table(spark, [("2025-03-03", "national", None)], HOLIDAY_SCHEMA)
    calendar = CalendarOptions(None, WeekStyle(short_names=True), holidays)
    build_star(
        make_feeds(spark, rows), warehouse, AS_OF, calendar=calendar, strict=True
    )

    assert rebuild_star(make_feeds(spark, rows), warehouse, NEXT_DAY).collect() == []
    assert warehouse.read(DATES).where("is_holiday").select("day_name").collect() == [
        ("Mon",)
    ]
    with pytest.raises(Exception, match="unreadable values"):
        rebuild_star(make_feeds(spark, [raw_row(1, cost="n/a")]), warehouse)
    changes = rebuild_star(
        make_feeds(spark, rows), warehouse, calendar=CalendarOptions()
    )
    assert changes.select("change", "old_total").collect() == [("removed", 500)]


def test_star_schema_has_documented_column_types(spark, warehouse):
    star = build_star(make_feeds(spark, [raw_row(1)]), warehouse)
    types = [[data_type for _, data_type in df.dtypes] for df in star.tables().values()]
    assert {tuple(table[-2:]) for table in types} == {("timestamp_ntz",) * 2}
    assert [table[:-2] for table in types] == [
        ["string"] * 4,
        ["string"] * 3,
        ["string", "date", "int", "int", "int", "int", "string", "boolean", "boolean"],
        ["string", "string", "string", "decimal(20,2)", "bigint"],
    ]


def test_build_can_be_retried_without_cleanup_after_fact_write_failure(
    spark, warehouse, monkeypatch
):
    build_star(make_feeds(spark, [raw_row(1)]), warehouse, AS_OF)
    tables_before = collect_tables(warehouse)
    updated_feeds = make_feeds(
        spark, [raw_row(n, campaign=n, cost=n) for n in range(9)]
    )
    original_write = Snapshot.write

    def fail_during_fact_write(snapshot, table, df):
        if table == FACT:
            df = df.where(assert_true(col("total_ad_cost") != 8, "power cut").isNull())
        original_write(snapshot, table, df)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(Snapshot, "write", fail_during_fact_write)
        build_star(updated_feeds, warehouse, NEXT_DAY)
    assert len(warehouse.unused_folders()) == 4
    assert collect_tables(warehouse) == tables_before
    assert (FACT, 1, 10, AS_OF) in collect_row_counts(describe_star(warehouse))

    fresh_warehouse = Warehouse.temporary(spark)
    for target in (warehouse, fresh_warehouse):
        build_star(updated_feeds, target, NEXT_DAY)
    assert collect_tables(warehouse) == collect_tables(fresh_warehouse)


def test_failed_quality_gate_leaves_target_files_unchanged(spark, warehouse):
    passed = publish_if_sound(make_feeds(spark, [raw_row(1)]), warehouse, AS_OF)
    assert passed.published
    assert collect_tables(warehouse) == {
        name: collect_row_counts(df) for name, df in passed.built.tables().items()
    }

    mtimes_before = get_file_mtimes(warehouse.root)
    negative_cost_feeds = make_feeds(
        spark, [raw_row(1), raw_row(2, campaign=8, cost=-1)]
    )
    blocked = publish_if_sound(negative_cost_feeds, warehouse, NEXT_DAY)
    assert not blocked.published
    assert blocked.report.totals == {"pass": 76, "warn": 0, "error": 1}
    assert get_file_mtimes(warehouse.root) == mtimes_before
    assert (FACT, 1, False, 2, 1) in collect_row_counts(blocked.summary())


@pytest.mark.parametrize(("can_move", "n_writes"), [(True, 1), (False, 2)])
def test_gated_publish_copies_tables_only_across_file_systems(
    spark, warehouse, written_plans, monkeypatch, can_move, n_writes
):
    if not can_move:
        monkeypatch.setattr(files, "move_folder", lambda *_: False)
    assert publish_if_sound(make_feeds(spark, [raw_row(1)]), warehouse, AS_OF).published
    assert sum("dbt_updated_at" in plan for plan in written_plans) == 4 * n_writes
    assert (FACT, 1, 10, AS_OF) in collect_row_counts(describe_star(warehouse))


def test_new_platform_requires_only_a_feed_spec(spark, warehouse):
    radio_spec = FeedSpec(
        "Radio Ads", "Broadcast spots", "ref", "title", "fee", "aired", "integer"
    )
    raw_df = literal_table(
        spark, [raw_row(1, spec=radio_spec, campaign="012")], RAW_SCHEMA
    )
    assert publish_if_sound(
        {**make_feeds(spark), radio_spec: raw_df}, warehouse, AS_OF
    ).published
    keys = warehouse.read(FACT).select("campaign_sk", "platform_sk")
    assert keys.collect() == [(md5("12-Radio Ads"), md5("Radio Ads"))]


def test_clustered_layout_enables_file_skipping_on_every_key(
    spark, configure, medium_dir, warehouse
):
    star = load_star(spark, medium_dir, with_names=True)
    configure({"spark.sql.files.maxRecordsPerFile": "100"})
    published_star = publish_for_lookups(star, warehouse)
    assert collect_tables(warehouse) == {
        name: collect_row_counts(df) for name, df in star.tables().items()
    }

    (folder,) = warehouse.current().folders(FACT)
    row_groups = [
        pq.read_metadata(path).row_group(0) for path in Path(folder).glob("*.parquet")
    ]
    lookup_row = published_star.fact.where(
        col("platform_sk") == md5("TikTok Ads")
    ).first()
    for index, key in enumerate(FACT_KEYS):
        column_stats = [group.column(index).statistics for group in row_groups]
        assert sum(
            stats.min <= lookup_row[key] <= stats.max for stats in column_stats
        ) < 0.4 * len(row_groups)


def test_export_overwrites_previous_extract_and_round_trips(spark, warehouse):
    export_extract(make_star(spark, [(1, "2024-05-01", 1)]), warehouse)
    # Synthetic names that are often corrupted by a CSV round trip.
    names = [
        None,
        "",
        "NULL",
        "\\N",
        " a ",
        '",',
        'a\\"',
        "\\",
        "a\r\nb\r",
        "\n",
        "\0",
        "#😀",
    ]
    rows = [raw_row(i, campaign=i, name=name) for i, name in enumerate(names)]
    star = build_star(make_feeds(spark, rows), warehouse, AS_OF)
    folder = Path(export_extract(star, warehouse))
    assert collect_row_counts(read_extract(warehouse)) == collect_row_counts(
        build_flat_extract(star)
    )

    (csv_path,) = folder.glob("*/*.csv")
    assert csv_path.parent.name == "spend_month=2025-03"
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        exported = {
            int(row["campaign_id"]): row["campaign_name"]
            for row in csv.DictReader(csv_file)
        }
    assert exported == {i: name or "" for i, name in enumerate(names)}
