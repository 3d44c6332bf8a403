"""Tests comparing campaign name matching with a brute-force reference implementation."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from spendmart.matching.queries import campaign_families, similar_campaign_names
from spendmart.models.queries import dim_campaigns
from spendmart.snapshot import load_spend
from tests import brute_force
from tests.builders import raw_row, write_tables
from tests.compare import assert_scalable_plan, collect_row_counts


@pytest.fixture
def renames_dir(tmp_path) -> str:
    """Write a feed where a rename links campaigns 1 to 3; blank names and null ids add no links."""
    names = [
        (1, "Rain Jackets | Leads North"),
        *[(2, "rain_jackets_leads_north"), (2, "Rain Jackets - Leads North 2")],
        *[(3, " RAIN JACKETS LEADS NORTH 2|"), (4, "Rain Jackets Leads Nort")],
        *[(5, "Été"), (6, "été"), (7, "_|_"), (8, ""), (9, None), (10, None)],
        *[(None, "Été"), (None, "été")],
    ]
    rows = [
        raw_row(
            row_id, campaign=campaign, name=name, cost=None if campaign == 9 else 1.5
        )
        for row_id, (campaign, name) in enumerate(names)
    ]
    return write_tables(tmp_path, raw_google_ads=rows + rows[:2])


@pytest.mark.parametrize("folder", ["renames_dir", "empty_dir", "medium_dir"])
def test_similar_names_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    campaigns = dim_campaigns(spark, data_dir).dropna().collect()
    counts = Counter(brute_force.clean_name(row.campaign_name) for row in campaigns)
    expected_pairs = Counter(
        (a, b, similarity, counts[a], counts[b])
        for a, b, similarity in brute_force.similar_pairs(counts, 0.8)
    )
    result_df = similar_campaign_names(spark, data_dir)
    assert_scalable_plan(result_df)
    actual_pairs = collect_row_counts(result_df)
    assert actual_pairs <= expected_pairs
    assert len(actual_pairs) >= 0.99 * len(expected_pairs)


@pytest.mark.parametrize(
    "folder", ["renames_dir", "empty_dir", "awkward_dir", "medium_dir"]
)
def test_campaign_families_match_connected_components(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows_by_campaign = defaultdict(list)
    campaigns_by_name = defaultdict(set)
    for row in load_spend(spark, data_dir).dropna(subset="campaign_id").collect():
        rows_by_campaign[row.campaign_sk].append(row)
        name = brute_force.clean_name(row.campaign_name or "")
        campaigns_by_name[name or row.campaign_sk].add(row.campaign_sk)

    expected = Counter()
    for family in brute_force.components(campaigns_by_name.values()):
        rows = [row for campaign in family for row in rows_by_campaign[campaign]]
        costs = [row.ad_cost for row in rows if row.ad_cost is not None]
        platforms = {row.platform for row in rows}
        summary = (
            min(family),
            len(family),
            len(platforms),
            sum(costs) if costs else None,
        )
        expected.update((campaign, *summary) for campaign in family)
    assert collect_row_counts(campaign_families(spark, data_dir)) == expected
