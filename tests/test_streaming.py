"""Tests that streaming output is independent of batching, arrival order and restarts."""

from __future__ import annotations

import random
import shutil
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import count, day, input_file_name, length

from spendmart.models.spend import spend_rows
from spendmart.sources import files
from spendmart.sources.feeds import GOOGLE_ADS, STANDARD_FEEDS, read_feeds
from spendmart.sources.folders import (
    INBOX_SCHEMA,
    INBOX_TABLE,
    RAW_SCHEMA,
    read_table,
    table_path,
)
from spendmart.sources.warehouse import Warehouse
from spendmart.streaming import rows, summaries
from spendmart.streaming.runner import stream_feeds, stream_inbox
from tests.builders import line, raw_row, count_parquet_rows, write_file
from tests.compare import collect_row_counts


class LandingZone:
    """Simulates file arrivals in a streaming source directory."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = str(folder)
        self.arrivals = 0

    def deliver(
        self, table_rows, table=GOOGLE_ADS.raw_table, schema=RAW_SCHEMA
    ) -> None:
        self.arrivals += 1
        path = Path(table_path(self.folder, table), f"{self.arrivals}.parquet")
        # Streams ignore hidden files, so writing to one and renaming it prevents partial reads.
        hidden_path = path.with_name(f".{path.name}")
        write_file(hidden_path, table_rows, schema)
        hidden_path.rename(path)

    def deliver_third(self, data_dir: str, split_index: int) -> None:
        """Write one of three random splits of each standard feed to the landing zone."""
        for spec in STANDARD_FEEDS:
            feed_rows = read_table(
                self.spark, data_dir, spec.raw_table, RAW_SCHEMA
            ).collect()
            random.Random(7).shuffle(feed_rows)
            self.deliver(feed_rows[split_index::3], spec.raw_table)

    def run(self, job, target, specs=(GOOGLE_ADS,), files_per_batch=1) -> None:
        feeds = stream_feeds(self.spark, self.folder, specs, files_per_batch)
        job(feeds, target).awaitTermination()


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path / "landing")


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (summaries.track_daily_spend, summaries.LIVE_DAILY_SPEND.name),
        (summaries.track_campaigns, summaries.LIVE_CAMPAIGNS.name),
        (summaries.monitor_defects, summaries.DAILY_DEFECTS),
        (summaries.track_sync_runs, summaries.SYNC_RUNS),
        (rows.append_first_deliveries, rows.FIRST_DELIVERIES.name),
    ],
)
def test_batching_and_restarts_do_not_affect_output(
    spark, awkward_dir, landing, warehouse, job, table
):
    for split_indices in ((0, 1), (2,)):
        for split_index in split_indices:
            landing.deliver_third(awkward_dir, split_index)
        landing.run(job, warehouse, STANDARD_FEEDS)
    single_batch_warehouse = Warehouse.temporary(spark)
    landing.run(job, single_batch_warehouse, STANDARD_FEEDS, files_per_batch=3)

    assert (warehouse.current().number, single_batch_warehouse.current().number) == (
        3,
        1,
    )
    assert collect_row_counts(warehouse.read(table)) == collect_row_counts(
        single_batch_warehouse.read(table)
    )


def test_every_raw_row_is_appended_exactly_once(spark, awkward_dir, landing, tmp_path):
    output_path = str(tmp_path / "spend_rows")
    for split_indices in ((0, 1), (2,), ()):
        for split_index in split_indices:
            landing.deliver_third(awkward_dir, split_index)
        landing.run(rows.append_spend_rows, output_path, STANDARD_FEEDS)
    assert collect_row_counts(spark.read.parquet(output_path)) == collect_row_counts(
        spend_rows(read_feeds(spark, awkward_dir))
    )


@pytest.mark.parametrize("after_publishing", [False, True])
def test_failed_batch_replay_is_idempotent(
    landing, warehouse, monkeypatch, after_publishing
):
    publish_text = files.publish_text

    def fail_publish(*args):
        if after_publishing:
            publish_text(*args)
        raise ConnectionError("power cut")

    landing.deliver([raw_row(1)])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(files, "publish_text", fail_publish)
        landing.run(summaries.track_daily_spend, warehouse)
    landing.deliver([raw_row(2, cost=5)])
    landing.run(summaries.track_daily_spend, warehouse)

    (daily_spend,) = warehouse.read(summaries.LIVE_DAILY_SPEND.name).collect()
    assert (daily_spend.total_ad_cost, daily_spend.number_of_records) == (15, 2)


def test_stream_rejects_tables_ahead_of_checkpoint(landing, warehouse):
    with warehouse.next_release() as release:
        release.notes[f"{summaries.SYNC_RUNS}_last_batch"] = 5
    landing.deliver([raw_row(1)])
    with pytest.raises(StreamingQueryException, match="older than the tables"):
        landing.run(summaries.track_sync_runs, warehouse)


def test_stream_rejects_tables_copied_without_checkpoint(
    spark, landing, warehouse, tmp_path
):
    landing.deliver([raw_row(1)])
    landing.run(summaries.track_sync_runs, warehouse)
    warehouse_copy = Warehouse(spark, str(tmp_path / "copy"))
    shutil.copytree(
        warehouse.root,
        warehouse_copy.root,
        ignore=shutil.ignore_patterns("_checkpoints"),
    )
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        landing.run(summaries.track_sync_runs, warehouse_copy)


def test_running_stream_picks_up_new_files(spark, landing, warehouse):
    landing.deliver([raw_row(1)])
    feeds = stream_feeds(spark, landing.folder, [GOOGLE_ADS])
    query = summaries.monitor_defects(feeds, warehouse, every="100 milliseconds")
    try:
        query.processAllAvailable()
        landing.deliver([raw_row(2, cost=-1)])
        query.processAllAvailable()
    finally:
        query.stop()
    (daily_defects,) = warehouse.read(summaries.DAILY_DEFECTS).collect()
    assert (daily_defects.n_rows, daily_defects.negative_rows, daily_defects.alert) == (
        2,
        1,
        True,
    )


def test_small_batch_writes_only_affected_rows(spark, landing, warehouse):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(400)]
    parquet_row_counts = []
    for row_ids in (range(400), range(0, 400, 40)):
        landing.deliver([raw_row(n, day=days[n]) for n in row_ids])
        lines = [line(n, n, f"{days[n]} 08:00:00") for n in row_ids]
        landing.deliver(lines, INBOX_TABLE, INBOX_SCHEMA)
        landing.run(summaries.track_daily_spend, warehouse)
        rows.upsert_latest_lines(
            stream_inbox(spark, landing.folder), warehouse
        ).awaitTermination()
        parquet_row_counts.append(count_parquet_rows(warehouse.root))
    assert parquet_row_counts == [2 * 400, 2 * 410]
    tables = (summaries.LIVE_DAILY_SPEND.name, rows.LATEST_LINES.name)
    assert [warehouse.read(table).count() for table in tables] == [400, 400]


def test_large_batch_rewrites_affected_partitions_without_patching(
    landing, warehouse, no_lookup_is_small, written_plans
):
    table = summaries.LIVE_DAILY_SPEND.name
    landing.deliver(
        [raw_row(1, day="2025-02-01"), raw_row(2), raw_row(3, day="2025-03-09")]
    )
    landing.run(summaries.track_daily_spend, warehouse)
    february_dirs = warehouse.current().folders(table, ["2025-02"])
    landing.deliver([raw_row(4, cost=5), raw_row(None, day="2025-04-02", cost=None)])
    landing.run(summaries.track_daily_spend, warehouse)

    snapshot = warehouse.current()
    assert (snapshot.patch_folders(table), snapshot.folders(table, ["2025-02"])) == (
        [],
        february_dirs,
    )
    assert not any("BroadcastExchange" in plan for plan in written_plans)
    totals_df = snapshot.read(table).select(
        day("ad_date"), "total_ad_cost", "number_of_records"
    )
    assert sorted(totals_df.collect()) == [
        (1, 10, 1),
        (2, None, 0),
        (3, 15, 2),
        (9, 10, 1),
    ]


def test_late_arriving_row_merges_two_sync_runs(landing, warehouse):
    runs_by_batch = []
    for times in (("08:00", "09:00"), ("08:30",)):
        landing.deliver(
            [raw_row(1, None), *(raw_row(1, f"2025-03-04 {time}") for time in times)]
        )
        landing.run(summaries.track_sync_runs, warehouse)
        runs = warehouse.read(summaries.SYNC_RUNS).collect()
        runs_by_batch.append(
            sorted((run.run_start.hour, run.run_end.hour, run.n_rows) for run in runs)
        )
    assert runs_by_batch == [[(8, 8, 1), (9, 9, 1)], [(8, 9, 3)]]


def test_drops_only_exact_duplicates(landing, warehouse):
    row_id, synced_at, payload = original = raw_row(1)
    near_duplicates = [
        (2, synced_at, payload),
        (row_id, None, payload),
        (row_id, synced_at, payload + " "),
    ]
    blank_rows = [(None, None, None), (None, None, "null"), (None, None, "")]
    for batch in (
        [original, original, blank_rows[0]],
        [raw_row(3, "2035-01-01")],
        [],
        [original],
    ):
        landing.deliver(batch)
    landing.run(rows.append_first_deliveries, warehouse)
    landing.deliver([original, *near_duplicates, *blank_rows])
    landing.run(rows.append_first_deliveries, warehouse)
    assert warehouse.read(rows.FIRST_DELIVERIES.name).count() == 2 + len(
        near_duplicates
    ) + len(blank_rows)


def test_unique_rows_are_written_without_shuffle(landing, warehouse):
    for start_id in (0, 100):
        landing.deliver([raw_row(start_id + offset) for offset in range(20)])
    landing.run(rows.append_first_deliveries, warehouse, files_per_batch=2)
    stored_df = warehouse.read(rows.FIRST_DELIVERIES.name).withColumn(
        "file", input_file_name()
    )
    file_stats_df = stored_df.groupBy("file").agg(
        F.min("raw_id"), F.max("raw_id"), count("*")
    )
    assert sorted(file_stats_df.drop("file").collect()) == [(0, 19, 20), (100, 119, 20)]


def test_short_hash_collisions_do_not_drop_distinct_rows(
    landing, warehouse, monkeypatch
):
    monkeypatch.setattr(
        rows,
        "_with_short_hash",
        lambda df: df.withColumn("_hash", length("fingerprint")),
    )
    for row_ids in ((1, 1, 2), (2, 3, 4, 4)):
        landing.deliver([raw_row(row_id) for row_id in row_ids])
    landing.run(rows.append_first_deliveries, warehouse)
    stored_rows = warehouse.read(rows.FIRST_DELIVERIES.name).collect()
    assert sorted(row.raw_id for row in stored_rows) == [1, 2, 3, 4]


def test_upsert_of_stale_line_only_increments_count(spark, landing, warehouse):
    new_ts = "2026-01-02 08:00:00"
    old_ts = "2025-11-02 08:00:00"
    batches = [
        [line(5, 1, new_ts), line(1, 2, old_ts), line(2, None, new_ts)],
        [
            line(9, 1, old_ts),
            line(4, 1, new_ts),
            line(6, 2, new_ts),
            line(3, 1, new_ts, platform="Bing"),
        ],
    ]
    for lines in batches:
        landing.deliver(lines, INBOX_TABLE, INBOX_SCHEMA)
        rows.upsert_latest_lines(
            stream_inbox(spark, landing.folder), warehouse
        ).awaitTermination()

    latest_df = warehouse.read(rows.LATEST_LINES.name).drop("platform", "payload_text")
    synced_at = datetime.fromisoformat(new_ts)
    assert sorted(latest_df.collect()) == [(1, 5, synced_at, 3), (2, 6, synced_at, 2)]
    rejected_df = warehouse.read(rows.LINES_SET_ASIDE.name).select("line_id", "reason")
    assert sorted(rejected_df.collect()) == [(2, "null_id"), (3, "platform")]
