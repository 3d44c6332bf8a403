"""Tests for incremental jobs, including idempotency and recovery from failures."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, variant_get, when

from spendmart.functions.dates import CREATED_AT, UPDATED_AT
from spendmart.models.dimensions import CalendarOptions
from spendmart.models.spend import spend_rows
from spendmart.models.star import StarSchema
from spendmart.plans import daily_spend, deliveries, raw_tables
from spendmart.plans.build import build_star
from spendmart.plans.campaigns import read_campaigns, upsert_campaigns
from spendmart.plans.daily_spend import DAILY_SPEND
from spendmart.plans.raw_tables import REJECTS
from spendmart.sources import files
from spendmart.sources.feeds import (
    GOOGLE_ADS,
    filter_feeds,
    read_feeds,
    read_stored_feeds,
    union_feeds,
)
from spendmart.sources.folders import PARSED_RAW_SCHEMA, read_inbox
from spendmart.sources.warehouse import Warehouse
from tests.builders import (
    AS_OF,
    line,
    make_feeds,
    make_inbox,
    raw_row,
    count_parquet_rows,
)
from tests.compare import collect_row_counts

LATER = "2026-01-02 08:00:00"


def stored_rows(target: Warehouse):
    return collect_row_counts(union_feeds(read_stored_feeds(target)))


def read_stored_totals(target: Warehouse):
    return collect_row_counts(target.read(DAILY_SPEND.name).drop("last_batch"))


def compute_full_load_totals(spark, feeds):
    temp_warehouse = Warehouse.temporary(spark)
    daily_spend.load_daily_spend(feeds, temp_warehouse)
    return read_stored_totals(temp_warehouse)


@pytest.fixture
def die_before_publishing(monkeypatch):
    """Return a runner that lets a job write all of its files, then fails it at the publish step."""

    def raise_connection_error(*_):
        raise ConnectionError

    def run(job, *args):
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(files, "publish_text", raise_connection_error)
            job(*args)

    return run


def test_landing_stores_parsed_payloads_and_overwrites_on_rerun(spark, warehouse):
    invalid_time_line = line(3, 2, "2026-01-32 08:00:00")
    inbox_df = make_inbox(
        spark, [line(1, 1, LATER), line(2, None, LATER), invalid_time_line]
    )
    for _ in range(2):
        raw_tables.land_lines(inbox_df, warehouse)
    landed_df = warehouse.read(GOOGLE_ADS.raw_table)
    assert (landed_df.schema, landed_df.count()) == (PARSED_RAW_SCHEMA, 2)
    assert warehouse.read(REJECTS.name).collect() == [(*invalid_time_line, "sync_time")]


@pytest.mark.parametrize(
    "cost_keys", [("cost", "Cost"), ("Cost",), ("cost", "", "a.b c")]
)
def test_landing_preserves_case_sensitive_and_special_payload_keys(
    spark, warehouse, cost_keys
):
    # Variant shredding stores keys present in most rows as separate Parquet columns.
    amounts = ["1.005", "-2", '"3.5"', "99999999.995", "1e2", "null"]
    payloads = [f'{{"{key}": {amount}}}' for key in cost_keys for amount in amounts]
    lines = [(*line(i, i, LATER)[:-1], payload) for i, payload in enumerate(payloads)]
    raw_tables.land_lines(make_inbox(spark, lines), warehouse)
    json_feeds = make_feeds(
        spark, [(i, LATER, payload) for i, payload in enumerate(payloads)]
    )
    assert collect_row_counts(
        spend_rows(read_stored_feeds(warehouse))
    ) == collect_row_counts(spend_rows(json_feeds))


def test_landed_feeds_can_be_compacted(spark, warehouse):
    versions = [
        line(1, 1, LATER, cost=1),
        line(2, 1, LATER, cost=2),
        line(3, None, LATER, cost=3),
    ]
    raw_tables.land_lines(make_inbox(spark, versions), warehouse)
    raw_tables.compact_feeds(read_stored_feeds(warehouse), warehouse)
    cost = variant_get("raw_payload", "$.cost", "int")
    compacted_df = warehouse.read(GOOGLE_ADS.raw_table).select(cost, "n_versions")
    assert sorted(compacted_df.collect()) == [(2, 2), (3, 1)]


def test_landed_feeds_can_be_upserted(spark, warehouse):
    raw_tables.land_lines(
        make_inbox(spark, [line(1, 1, LATER), line(2, 2, LATER)]), warehouse
    )
    updates = [line(3, 2, "2026-02-01 08:00:00", cost=20), line(4, 3, LATER, cost=30)]
    raw_tables.upsert_lines(make_inbox(spark, updates), warehouse)
    cost = variant_get("raw_payload", "$.cost", "int")
    stored_df = warehouse.read(GOOGLE_ADS.raw_table).select("id", cost, "action")
    assert sorted(stored_df.collect()) == [
        (1, 10, "kept"),
        (2, 20, "updated"),
        (3, 30, "inserted"),
    ]


def test_repeated_compaction_removes_no_rows(spark, awkward_dir, warehouse):
    raw_tables.compact_feeds(read_feeds(spark, awkward_dir), warehouse)
    compacted_df = union_feeds(read_stored_feeds(warehouse))
    raw_tables.compact_feeds(read_stored_feeds(warehouse), warehouse)
    assert stored_rows(warehouse) == collect_row_counts(
        compacted_df.withColumn("n_versions", lit(1))
    )


def test_upsert_is_atomic_and_idempotent(spark, warehouse, die_before_publishing):
    feeds = make_feeds(spark, [raw_row(1), raw_row(1), raw_row(2, LATER)])
    raw_tables.store_feeds(feeds, warehouse)
    before = stored_rows(warehouse)
    inbox_df = make_inbox(
        spark, [line(n, row_id, LATER) for n, row_id in enumerate([1, 2, 3, None])]
    )

    die_before_publishing(raw_tables.upsert_lines, inbox_df, warehouse)
    assert stored_rows(warehouse) == before
    for _ in range(2):
        raw_tables.upsert_lines(inbox_df, warehouse)
        actions = sorted((row[1], row[-1]) for row in stored_rows(warehouse).elements())
        assert actions == [(1, "updated"), (2, "kept"), (3, "inserted")]
        assert [row.reason for row in warehouse.read(REJECTS.name).collect()] == [
            "null_id"
        ]


def test_out_of_order_batches_match_full_load(
    spark, awkward_dir, warehouse, die_before_publishing
):
    feeds = read_feeds(spark, awkward_dir)
    batch_id = when(col("id") < 500, 1).when(col("id") < 5700, 2).otherwise(3)
    batches = {n: filter_feeds(feeds, batch_id == n) for n in (1, 2, 3)}

    die_before_publishing(daily_spend.merge_batch, batches[3], warehouse, 3)
    applied = [
        daily_spend.merge_batch(batches[n], warehouse, n) for n in (3, 1, 3, 2, 1)
    ]
    assert applied == [True, True, False, True, False]
    assert read_stored_totals(warehouse) == compute_full_load_totals(spark, feeds)


def test_backfill_overwrites_only_its_date_range(spark, warehouse):
    days = [date(2025, 5, 31), *(date(2025, 6, day) for day in (9, 10, 11, 12, 13))]
    daily_spend.load_daily_spend(
        make_feeds(spark, [raw_row(1, day=d) for d in days]), warehouse
    )
    may_partition_paths = warehouse.current().folders(DAILY_SPEND.name, ["2025-05"])

    revised = make_feeds(
        spark, [raw_row(1, day=day, cost=20) for day in days if day.day != 11]
    )
    for _ in range(2):
        daily_spend.backfill(revised, warehouse, date(2025, 6, 10), date(2025, 6, 12))
        stored_df = warehouse.read(DAILY_SPEND.name).select(
            F.day("ad_date"), "total_ad_cost"
        )
        assert sorted(stored_df.collect()) == [
            (9, 10),
            (10, 20),
            (12, 20),
            (13, 10),
            (31, 10),
        ]
    assert (
        warehouse.current().folders(DAILY_SPEND.name, ["2025-05"])
        == may_partition_paths
    )


def test_out_of_range_dates_share_two_partitions_and_can_be_backfilled(
    spark, warehouse
):
    years = (1, 1970, 1999, 2100, 9999)

    def make_feeds_with_cost(cost: int):
        return make_feeds(
            spark, [raw_row(1, day=date(year, 1, 1), cost=cost) for year in years]
        )

    daily_spend.load_daily_spend(make_feeds_with_cost(10), warehouse)
    daily_spend.backfill(
        make_feeds_with_cost(20), warehouse, date(1970, 1, 1), date(1970, 1, 1)
    )
    stored_df = warehouse.read(DAILY_SPEND.name).select(
        F.year("ad_date"), "total_ad_cost"
    )
    assert sorted(stored_df.collect()) == [
        (year, 20 if year == 1970 else 10) for year in years
    ]
    assert len(warehouse.current().folders(DAILY_SPEND.name)) == 2


def test_corrections_retract_previous_values(spark, warehouse):
    rows = [
        raw_row(1, day="2025-03-01"),
        raw_row(2, cost=None),
        raw_row(3),
        raw_row(4, campaign=8),
    ]
    feeds = make_feeds(spark, rows)
    raw_tables.store_feeds(feeds, warehouse)
    daily_spend.load_daily_spend(feeds, warehouse)
    date_update = line(1, 1, LATER, day="2025-04-01")
    cost_update = line(2, 3, LATER, cost=None)
    name_update = line(3, 4, LATER, campaign=8, name="Bulbs")
    inbox_df = make_inbox(spark, [date_update, cost_update, name_update])

    changes_df = daily_spend.apply_corrections(inbox_df, warehouse)
    assert sorted(collect_row_counts(changes_df.drop("campaign_sk"))) == [
        (date(2025, 3, 1), "delete", 10, None, 1, None),
        (date(2025, 3, 3), "update", 10, None, 2, 2),
        (date(2025, 4, 1), "insert", None, 10, None, 1),
    ]


def test_corrections_are_idempotent_and_match_full_load(spark, awkward_dir, warehouse):
    feeds = read_feeds(spark, awkward_dir)
    inbox_df = read_inbox(spark, awkward_dir)
    raw_tables.store_feeds(feeds, warehouse)
    daily_spend.load_daily_spend(feeds, warehouse)
    assert daily_spend.apply_corrections(inbox_df, warehouse).count() > 0
    assert daily_spend.apply_corrections(inbox_df, warehouse).count() == 0
    assert read_stored_totals(warehouse) == compute_full_load_totals(
        spark, read_stored_feeds(warehouse)
    )


def test_delivery_has_bounded_write_amplification(spark, warehouse):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(700)]
    feeds = make_feeds(
        spark, [raw_row(n, f"{day} 23:00", day=day) for n, day in enumerate(days)]
    )
    raw_tables.store_feeds(feeds, warehouse)
    daily_spend.load_daily_spend(feeds, warehouse)
    before = count_parquet_rows(warehouse.root)

    monthly_corrections = [
        line(n, n, LATER, day=days[n], cost=11) for n in range(0, 700, 28)
    ]
    daily_spend.apply_corrections(make_inbox(spark, monthly_corrections), warehouse)
    # Each correction writes a raw row, a daily total and a change log entry.
    assert count_parquet_rows(warehouse.root) - before == 3 * len(monthly_corrections)
    assert read_stored_totals(warehouse) == compute_full_load_totals(
        spark, read_stored_feeds(warehouse)
    )

    daily_spend.backfill(feeds, warehouse, days[20], days[40])
    totals = dict(
        warehouse.read(DAILY_SPEND.name).select("ad_date", "total_ad_cost").collect()
    )
    assert [totals[days[n]] for n in (0, 28, 56, 84)] == [11, 10, 11, 11]
    assert warehouse.read(DAILY_SPEND.name).count() == len(days)


def test_star_matches_full_rebuild_after_each_delivery(
    spark, warehouse, die_before_publishing
):
    def collect_tables(star: StarSchema) -> list:
        return [
            collect_row_counts(df.drop(CREATED_AT, UPDATED_AT))
            for df in star.tables().values()
        ]

    calendar = CalendarOptions(days=10)
    day = date(2026, 1, 2)
    rows = [
        raw_row(1, campaign=1, day="2025-03-01"),
        raw_row(2, campaign=2, day="2025-03-05", name="Old name"),
        raw_row(3, campaign=2, day="2025-03-06", name="New name"),
        raw_row(4, campaign=3, day="2025-03-12"),
    ]
    deliveries.initialize_star(
        make_feeds(spark, rows), warehouse, AS_OF, calendar=calendar
    )
    # Remove campaign 1 and the first date, revert campaign 2's name, and bring 12 March into range.
    removals = [
        line(1, 1, LATER, campaign=3, day=None),
        line(2, 3, LATER, day="2025-03-06"),
    ]
    earlier_start = [
        line(3, 5, LATER, campaign=4, day="2025-02-24"),
        line(4, None, LATER),
    ]

    die_before_publishing(
        deliveries.apply_delivery, make_inbox(spark, removals), warehouse, day
    )
    for lines in (removals, earlier_start):
        deliveries.apply_delivery(make_inbox(spark, lines), warehouse, day)
        feeds = read_stored_feeds(warehouse)
        rebuilt_star = build_star(feeds, Warehouse.temporary(spark), calendar=calendar)
        assert collect_tables(StarSchema.read(warehouse.current())) == collect_tables(
            rebuilt_star
        )
    release_before_replay = warehouse.current()
    deliveries.apply_delivery(make_inbox(spark, earlier_start), warehouse, day)
    assert warehouse.current() == release_before_replay


def test_campaign_upsert_maintains_audit_timestamps(spark, warehouse):
    first_run, second_run, third_run = (AS_OF + timedelta(days) for days in range(3))
    initial_rows = [raw_row(i, campaign=i) for i in (1, 2, 3)]
    upsert_campaigns(make_feeds(spark, initial_rows), warehouse, first_run)
    incoming_rows = [
        raw_row(4, LATER, campaign=1, name=None),
        raw_row(5, LATER, campaign=2),
        raw_row(6, str(datetime(2024, 1, 1)), campaign=3, name="Replayed"),
        raw_row(7, LATER, campaign=4, name=None),
    ]
    for as_of in (second_run, third_run):
        upsert_campaigns(make_feeds(spark, incoming_rows), warehouse, as_of)
        assert sorted(
            read_campaigns(warehouse).drop("campaign_sk", "platform").collect()
        ) == [
            ("1", None, first_run, second_run),
            ("2", "Seeds", first_run, first_run),
            ("3", "Seeds", first_run, first_run),
            ("4", None, second_run, second_run),
        ]
