"""End-to-end tests that invoke the CLI as a scheduler would."""

from __future__ import annotations

import dataclasses
import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from spendmart.cli import main
from spendmart.models.star import DATES, FACT, PLATFORMS, STAR_TABLES
from spendmart.plans.daily_spend import DAILY_SPEND
from spendmart.plans.export import read_extract
from spendmart.sources.feeds import PODCAST_ADS, STANDARD_FEEDS
from spendmart.sources.folders import RAW_SCHEMA, table_path
from spendmart.sources.warehouse import Warehouse
from spendmart.streaming.summaries import LIVE_DAILY_SPEND
from tests.builders import line, make_feeds, raw_row, write_file, write_tables


@pytest.fixture
def run(spark, capsys):
    """Run a CLI command and return its exit status and last line of output."""

    def invoke(command: str) -> tuple[int, str]:
        status = main(command.split(), spark)
        return status, capsys.readouterr().out.strip().rpartition("\n")[2]

    return invoke


def test_pipeline_from_ingestion_to_published_extract(spark, run, small_dir, tmp_path):
    landed, clean, marts = (tmp_path / name for name in ("landed", "clean", "marts"))
    prod_args = f"--warehouse {marts} --target production"
    as_of = "--as-of 2026-01-06"
    assert run(f"land --source {small_dir} --warehouse {landed}") == (0, "")

    status, _ = run(f"publish --source {landed}/development {prod_args} {as_of}")
    assert status == 1 and not marts.exists()

    run(f"quarantine --source {landed}/development --warehouse {clean} {as_of}")
    for command in ("publish", "check"):
        result = run(f"{command} --source {clean}/development {prod_args} {as_of}")
        assert result == (0, "77 pass, 0 warn, 0 error")
    assert set(Warehouse(spark, f"{marts}/production").current().tables) == set(
        STAR_TABLES
    )

    run(f"report spend_by_platform {prod_args}")
    run(f"views marts {prod_args}")
    (total_share,) = spark.sql(
        "SELECT sum(spend_share) FROM marts.spend_by_platform"
    ).first()
    assert total_share == pytest.approx(1)

    _, extract_path = run(f"export {prod_args}")
    assert list(Path(extract_path).glob("spend_month=*/*.csv"))
    assert run(f"unused {prod_args}") == (0, "")
    run(f"cluster {prod_args}")
    assert run(f"unused {prod_args}")[1].startswith(str(marts))


def test_build_with_additional_feed_and_shorter_calendar(spark, small_dir, tmp_path):
    feed_json = json.dumps(dataclasses.asdict(PODCAST_ADS))
    args = f"build --source {small_dir} --warehouse {tmp_path} --days 30".split()
    assert main([*args, "--add-feed", feed_json], spark) == 0
    target = Warehouse.for_environment(spark, str(tmp_path), "development")
    assert (target.read(PLATFORMS).count(), target.read(DATES).count()) == (4, 30)


def test_compact_merge_upsert_and_backfill_daily_spend(spark, run, tmp_path):
    inputs = write_tables(
        tmp_path / "inputs",
        raw_google_ads=[raw_row(1), raw_row(1), raw_row(2)],
        sync_inbox=[line(1, 2, "2026-01-02 08:00:00", cost=3)],
    )
    target = Warehouse.for_environment(spark, str(tmp_path), "development")
    input_args = f"--source {inputs} --warehouse {tmp_path}"
    in_place_args = f"--source {target.root} --warehouse {tmp_path}"

    run(f"compact {input_args}")
    assert run(f"merge 1 {in_place_args}") == (0, "")
    assert run(f"merge 1 {in_place_args}") == (0, "batch 1 was applied before")
    for command in (
        f"upsert {input_args}",
        f"backfill 2025-03-01 2025-03-31 {in_place_args}",
    ):
        run(command)
        assert [
            row.total_ad_cost for row in target.read(DAILY_SPEND.name).collect()
        ] == [13]


def test_stream_stops_after_processing_available_data(spark, run, tmp_path):
    for spec in STANDARD_FEEDS:
        folder = Path(table_path(f"{tmp_path}/landing", spec.raw_table))
        write_file(folder / "first.parquet", [raw_row(1, spec=spec)], RAW_SCHEMA)
    assert run(
        f"stream daily_spend --source {tmp_path}/landing --warehouse {tmp_path}"
    ) == (0, "")
    assert (
        Warehouse(spark, f"{tmp_path}/development").read(LIVE_DAILY_SPEND.name).count()
        == 3
    )


def test_catalog_points_to_latest_successful_build(spark, run):
    def append_raw_rows(*rows) -> None:
        for spec, raw_df in make_feeds(spark, rows).items():
            raw_df.write.saveAsTable(
                f"synced.{spec.raw_table}", "parquet", mode="append"
            )

    def query_catalog_totals() -> tuple:
        return spark.newSession().sql(f"""
            SELECT (SELECT sum(ad_cost) FROM served.stg_google_ads),
                (SELECT sum(total_ad_cost) FROM served.{FACT})
        """).first()

    spark.sql("CREATE DATABASE synced")
    append_raw_rows(raw_row(1, day="2020-01-01"))
    assert run("catalog synced served --days all") == (0, "")
    append_raw_rows(raw_row(2, cost=5))
    assert query_catalog_totals() == (15, 10)
    assert run("catalog synced served --gated") == (0, "77 pass, 0 warn, 0 error")
    append_raw_rows(raw_row(3, cost=-1))
    assert run("catalog synced served --gated")[0] == 1
    assert query_catalog_totals() == (14, 15)


def test_refresh_preserves_extract_path_calendar_and_holidays(spark, run, tmp_path):
    holidays = [(date(2025, 3, 3), "national", None)]
    first_source = write_tables(
        tmp_path / "first",
        raw_google_ads=[raw_row(1, day="2019-05-05")],
        holiday_calendar=holidays,
    )
    second_source = write_tables(
        tmp_path / "second", raw_google_ads=[raw_row(1, day="2020-01-01"), raw_row(2)]
    )
    refresh_command = f"refresh {tmp_path}/extract --warehouse {tmp_path} --source"
    run(
        f"{refresh_command} {first_source} --days all --holidays {table_path(first_source, 'holiday_calendar')}"
    )
    run(f"{refresh_command} {second_source}")
    extract = read_extract(Warehouse(spark, f"{tmp_path}/extract"))
    months = sorted(extract.select("spend_month", "is_holiday").collect())
    assert months == [("2020-01", False), ("2025-03", True)]


def test_pipeline_from_incremental_load_to_budget_pacing(spark, run, tmp_path):
    inputs = write_tables(
        tmp_path / "inputs",
        raw_google_ads=[raw_row(1, cost=70), raw_row(2, day="2025-03-04", cost=-5)],
        sync_inbox=[line(1, 2, "2026-01-02 08:00:00", day="2025-03-04", cost=-50)],
        campaign_budgets=[(1, "Google Ads", "7", date(2025, 3, 9), Decimal(60), None)],
    )
    for command in ("start", "deliver 2026-01-02", "pacing 2025-03-10"):
        assert run(f"{command} --source {inputs} --warehouse {tmp_path}") == (0, "")
    run(f"fold --warehouse {tmp_path}")
    snapshot = Warehouse.for_environment(spark, str(tmp_path), "development").current()
    assert snapshot.read("budget_pacing").first()[4:] == (
        60,
        20,
        62,
        date(2025, 3, 3),
        "at_risk",
    )
    assert (snapshot.patch_folders(FACT), snapshot.read(FACT).count()) == ([], 2)


def test_quarantine_replay_releases_each_repaired_row_once(spark, run, tmp_path):
    row_id, synced_at, payload = raw_row(2, cost=5)
    wrong_case_row = (row_id, synced_at, " " + payload.replace('"cost"', '"Cost"'))
    rows = [raw_row(1), wrong_case_row, wrong_case_row, raw_row(3, cost=None)]
    inputs = write_tables(tmp_path / "inputs", raw_google_ads=rows)
    run(f"quarantine --source {inputs} --warehouse {tmp_path}")
    replay_command = f"replay cost=Cost --warehouse {tmp_path}"
    assert [run(replay_command)[1] for _ in range(2)] == [
        "1 held, 1 released, 1 superseded",
        "1 held",
    ]

    target = Warehouse.for_environment(spark, str(tmp_path), "development")
    run(f"build --source {target.root} --warehouse {tmp_path}")
    assert [row.total_ad_cost for row in target.read(FACT).collect()] == [15]
    payload_by_outcome = dict(
        target.read("quarantine").select("outcome", "raw_payload").collect()
    )
    assert payload_by_outcome == {"superseded": wrong_case_row[2], "held": rows[3][2]}
