"""Generate small input tables of edge cases: ties, nulls, boundary values and malformed text.

All data is synthetic, including the deliberately malformed payloads.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from spendmart.sources.feeds import PODCAST_ADS, STANDARD_FEEDS, FeedSpec
from tests.builders import payload, write_tables

_FIRST_DAY = date(2024, 1, 1)
_SPECS = (*STANDARD_FEEDS, PODCAST_ADS)

_IDS = [
    7,
    7,
    7,
    "7",
    "007",
    8,
    9,
    -3,
    "-3",
    "a1",
    "A1",
    "a1 ",
    "",
    7.5,
    True,
    None,
    2**63,
]
_NAMES = [
    *[
        "Leads North",
        "Leads North",
        "leads_north",
        "SIGNUPS | South",
        "Trials - West",
        "ſignups",
    ],
    *[
        'say "hi", twice',
        "two\nlines\r\n",
        " padded ",
        "back\\slash",
        "NULL",
        "",
        None,
        2025,
    ],
    *["￮ last in 16 bits", "😀 beyond 16 bits", "é", "é", "{braces}"],
]
_COSTS = [
    *[
        10,
        10,
        12.5,
        0,
        -4.2,
        -10,
        "3.5",
        1.005,
        -1.005,
        -0.004,
        99999999.99,
        99999999.995,
    ],
    *["12,50", "$3.10", "", " 3 ", None, True, {"value": 1}, [1]],
]
_DAYS = [
    *[
        "2024-01-01",
        "2024-02-29",
        "2024-12-30",
        "2024-12-31",
        "2025-01-01",
        "2025-06-09",
    ],
    *[
        "2025-06-10",
        "2025-07-20",
        "2025-07-21",
        "2025-12-15",
        "2025-12-30",
        "2025-12-31",
    ],
    *["2026-01-01", "2026-01-02", "2025-12-15T23:30:00-08:00", "2025-12-15 00:00:00"],
    *["2025-02-30", "15/12/2025", "2025-1-5", "2025", "", 1766966400, None],
]
_SYNC_TIMES = [
    *["2024-03-02 23:59:59.999999", "2024-03-03 00:00:00", "2024-03-10 01:45:00"],
    *[
        "2024-03-10 02:15:00",
        "2024-03-10 02:45:00.000001",
        "2024-03-11 14:45:00.000001",
    ],
    *[
        "2024-03-13 02:45:00.000002",
        "2024-03-14 02:45:00.000002",
        "2025-06-30 23:59:59",
    ],
    *[
        "2025-07-01 00:00:00",
        "2025-11-01 00:00:00",
        "2025-12-01 00:00:00",
        "2025-12-16 00:00:00",
    ],
    *["2025-12-31 00:00:00", "2025-12-31 10:00:00", None],
]
# Synthetic, deliberately malformed payloads.
_BROKEN_PAYLOADS = [
    *[
        None,
        "",
        " ",
        "null",
        "{}",
        "[]",
        "7",
        '"text"',
        '{"cost": 1',
        "upstream timeout",
    ],
    *[
        '{"cost": 1, "cost": 2}',
        '{"cost": 1} trailing',
        '[{"cost": 1}]',
        '{"Cost": 1, "a.b": 2}',
    ],
]


def write_edge_case_tables(folder: Path) -> str:
    rng = random.Random(20)
    return write_tables(
        folder,
        **{
            spec.raw_table: _make_edge_case_rows(rng, spec)
            + _make_time_series_rows(rng, spec)
            for spec in _SPECS
        },
        raw_revenue=_make_revenue_rows(rng),
        sync_inbox=_make_inbox_rows(rng),
        holiday_calendar=_make_holiday_rows(),
        campaign_budgets=_make_budget_rows(rng),
    )


def _make_edge_case_payload(rng: random.Random, spec: FeedSpec) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(_BROKEN_PAYLOADS)
    return payload(
        spec, *(rng.choice(values) for values in (_IDS, _NAMES, _COSTS, _DAYS))
    )


def _make_edge_case_rows(rng: random.Random, spec: FeedSpec) -> list[tuple]:
    rows = []
    for _ in range(250):
        row_id = (
            rng.choice([None, *range(20)])
            if rng.random() < 0.3
            else rng.randrange(2000)
        )
        sync_time = rng.choice(_SYNC_TIMES)
        rows.append(
            (
                row_id,
                sync_time and datetime.fromisoformat(sync_time),
                _make_edge_case_payload(rng, spec),
            )
        )
    return rows + rng.sample(rows, 25)


def _make_time_series_rows(rng: random.Random, spec: FeedSpec) -> list[tuple]:
    """Build daily rows for one campaign with gaps, spikes and credits, and one with a flat fee."""
    rows = []
    for offset in range(660, 730):
        day = _FIRST_DAY + timedelta(offset)
        sync_time = datetime.combine(day + timedelta(1), datetime.min.time())
        if rng.random() < 0.6:
            cost = rng.choice([10, 10, 10, 10.01, 11, 30, 30.01, 95, 0, -5, None])
            rows.append(
                (
                    5000 + offset,
                    sync_time,
                    payload(spec, 100, "Steady leads", cost, day),
                )
            )
        rows.append(
            (6000 + offset, sync_time, payload(spec, 101, "Flat fee", 19.99, day))
        )
    return rows


def _make_revenue_rows(rng: random.Random) -> list[tuple]:
    platforms = [*(spec.platform for spec in _SPECS), "google ads", None]
    revenue_payloads = [
        json.dumps(
            {
                "platform": rng.choice(platforms),
                "campaign_id": rng.choice([*_IDS, *["100", "101"] * 5]),
                "revenue": rng.choice(_COSTS),
                "order_date": rng.choice([*_DAYS, "2025-11-15", "2025-10-31"]),
            }
        )
        for _ in range(600)
    ]
    return [
        (None, None, raw_payload)
        for raw_payload in (*revenue_payloads, *_BROKEN_PAYLOADS)
    ]


def _make_inbox_rows(rng: random.Random) -> list[tuple]:
    sync_times = [
        *["2026-01-02 08:00:00", "2026-01-02 08:00:00", "2026-01-03 08:00:00"],
        *["2025-12-31 10:00:00", "2025-07-01 00:00:00", "2024-03-10 02:30:00"],
        *["2026-01-32 08:00:00", "2026-01-02T08:00:00", "2026-01-02", "", None],
    ]
    lines = []
    for line_id in range(400):
        spec = rng.choice(_SPECS)
        platform = rng.choice([*[spec.platform] * 12, f"{spec.platform} ", "", None])
        row_id = rng.choice([None, *range(25), *range(6720, 6735), *range(9000, 9010)])
        raw_payload = _make_edge_case_payload(rng, spec)
        lines.append(
            (
                line_id,
                date(2026, 1, 2),
                platform,
                row_id,
                rng.choice(sync_times),
                raw_payload,
            )
        )
    return [*lines, (400, date(2026, 1, 3), None, 1, sync_times[0], "{}")]


def _make_budget_rows(rng: random.Random) -> list[tuple]:
    column_values = (
        [*(spec.platform for spec in _SPECS), "google ads", None],
        ["7", "007", "100", "100", "101", "101", "a1 ", "unspent", None],
        [
            date(2025, 11, 1),
            date(2025, 11, 30),
            date(2025, 12, 31),
            date(2026, 1, 1),
            None,
        ],
        [*map(Decimal, ["0", "-1", "19.99", "299.85", "400", "619.69", "5000"]), None],
        [
            datetime(2025, 10, 1),
            datetime(2025, 12, 15, 23, 59),
            datetime(2025, 12, 16),
            None,
        ],
    )
    return [(row_id, *map(rng.choice, column_values)) for row_id in range(900)]


def _make_holiday_rows() -> list[tuple]:
    return [
        (date(2024, 1, 1), "national", "First Day"),
        (date(2025, 12, 8), "national", None),
        (date(2025, 12, 15), "national", "Second Name"),
        (date(2025, 12, 15), "national", "Second Name"),
        (date(2025, 12, 15), "national", "First Name"),
        (date(2025, 12, 16), "coast", "Regional Day"),
        (date(2025, 12, 17), "National", "Wrong Case"),
        (date(2030, 1, 1), "national", "Out of Range"),
        (None, "national", "Undated"),
    ]
