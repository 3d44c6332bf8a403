"""Tests for table scans and edge cases when applying a delivery. All test data is synthetic."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from spendmart.functions.dates import CREATED_AT, UPDATED_AT
from spendmart.models.dimensions import CalendarOptions
from spendmart.models.star import FACT, StarSchema
from spendmart.operators import lookups
from spendmart.plans.build import build_star
from spendmart.plans.deliveries import (
    FACT_CHANGES,
    SPEND_ROWS,
    apply_delivery,
    initialize_star,
)
from spendmart.sources.feeds import GOOGLE_ADS, read_stored_feeds
from spendmart.sources.warehouse import Warehouse
from tests.builders import AS_OF, line, make_feeds, make_inbox, raw_row
from tests.compare import collect_row_counts

LATER = "2026-01-02 08:00:00"


def start(target: Warehouse, rows: list[tuple], **options) -> None:
    initialize_star(
        {GOOGLE_ADS: make_feeds(target.spark, rows)[GOOGLE_ADS]},
        target,
        AS_OF,
        **options,
    )


def deliver(
    target: Warehouse, lines: list[tuple], day: date = date(2026, 1, 2)
) -> None:
    inbox_df = make_inbox(target.spark, lines).withColumn("delivery_date", lit(day))
    apply_delivery(inbox_df, target, day, specs=[GOOGLE_ADS])


def collect_tables(star: StarSchema) -> dict:
    return {
        name: collect_row_counts(df.drop(CREATED_AT, UPDATED_AT))
        for name, df in star.tables().items()
    }


def test_delivery_scans_spend_rows_twice_and_never_scans_fact_table(
    warehouse, written_plans, configure
):
    def count_scans(table: str) -> int:
        (path,) = warehouse.current().folders(table)
        return sum(
            path in match
            for match in re.findall("Location: .*", "".join(written_plans))
        )

    configure({"spark.sql.maxMetadataStringLength": "2000"})
    start(warehouse, [raw_row(1), raw_row(2, day="2025-03-04")])
    written_plans.clear()
    deliver(warehouse, [line(1, 1, LATER, cost=3), line(2, 3, LATER, name="Bulbs")])
    assert (count_scans(SPEND_ROWS), count_scans(FACT)) == (2, 0)


@pytest.mark.parametrize(("days", "max_broadcast"), [(10, -1), (None, 100)])
def test_edge_case_corrections_match_full_rebuild(
    spark, warehouse, monkeypatch, days, max_broadcast
):
    monkeypatch.setattr(lookups, "MAX_RECURRING_BROADCAST_ROWS", max_broadcast)
    calendar = CalendarOptions(days=days)
    rows = [
        *[raw_row(1, campaign=1, cost=5)] * 2,
        *(raw_row(2, campaign=2, cost=0), raw_row(None, campaign=2, cost=None)),
        *(
            raw_row(3, campaign=3, name="Newer"),
            raw_row(None, None, campaign=3, name=None),
        ),
        *(raw_row(4, campaign=4, cost=1), raw_row(5, campaign=4, cost=2)),
        raw_row(6, None, campaign=None, name=None),
        raw_row(7, campaign=5, day="2025-03-12"),
        raw_row(8, campaign=6, day=None),
        *(raw_row(9, campaign=8, name="Older"), raw_row(10, campaign=8, name="Newer")),
    ]
    first_delivery = [
        # Two duplicates are replaced by one row, and a zero cost becomes null.
        *(line(1, 1, LATER, campaign=1), line(2, 2, LATER, campaign=2, cost=None)),
        # Only a row with a null id remains in campaign 3, so it supplies the campaign name.
        line(3, 3, LATER, campaign=9, name=None),
        # These updates leave the totals unchanged.
        *(line(4, 4, LATER, campaign=4, cost=2), line(5, 5, LATER, campaign=4, cost=1)),
        line(6, 6, LATER, campaign=None, name=None),
        # The row supplying campaign 8's name moves; the insert with that name is too old to apply.
        line(7, 10, LATER, campaign=9, day="2025-03-20"),
        line(8, 11, "2025-01-01 08:00:00", campaign=8, name="Newer"),
        # Campaign 6 is removed, and the date dimension starts earlier.
        line(9, 8, LATER, campaign=1, day="2025-03-01"),
    ]
    boundary_row_id = 10 if days is None else 8
    second_delivery = [
        line(10, boundary_row_id, "2026-01-03 08:00:00", campaign=None, day=None)
    ]

    start(warehouse, rows, calendar=calendar)
    before = collect_tables(StarSchema.read(warehouse.current()))
    for day, lines in {
        date(2026, 1, 2): first_delivery,
        date(2026, 1, 3): second_delivery,
    }.items():
        deliver(warehouse, lines, day)
        feeds = read_stored_feeds(warehouse, [GOOGLE_ADS])
        expected = collect_tables(
            build_star(feeds, Warehouse.temporary(spark), calendar=calendar)
        )
        assert collect_tables(StarSchema.read(warehouse.current())) == expected
        changes_df = warehouse.read(FACT_CHANGES).where(col("day") == day).drop("day")
        assert set(collect_row_counts(changes_df)) == {
            row[:2] for row in expected[FACT] - before[FACT]
        }
        before = expected


def test_delivery_populates_empty_star_schema(warehouse):
    start(warehouse, [])
    deliver(warehouse, [line(1, 1, LATER, campaign=None, name=None, cost=None)])
    tables = StarSchema.read(warehouse.current()).tables()
    assert [df.count() for df in tables.values()] == [1, 1, 730, 1]
