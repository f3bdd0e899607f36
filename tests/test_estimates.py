"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from loadwright.plans.activity import queries as activity
from loadwright.plans.activity.expected_sql import EXACT_PLAYERS
from loadwright.plans.activity.players import (
    estimate_distinct_players,
    store_player_sketches,
)
from loadwright.plans.calculations import queries as calculations
from loadwright.plans.calculations.expected_sql import EXACT_INPUT_CARDINALITY
from loadwright.plans.rounds import queries as rounds
from loadwright.plans.rounds.expected_sql import EXACT_SESSION_SIZES, SORTED_STAKES
from tests.support import create_df, run_sql, values


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_counts_are_close(estimated, exact, exact_columns):
    estimates_by_key = {
        tuple(row[:exact_columns]): row[exact_columns:] for row in estimated
    }
    assert len(estimates_by_key) == len(estimated) == len(exact)
    for row in exact:
        assert estimates_by_key[row[:exact_columns]] == pytest.approx(
            row[exact_columns:], rel=0.05, abs=2
        )


def test_player_estimates(spark, data_dir):
    _, exact = run_sql(data_dir, EXACT_PLAYERS)
    assert_counts_are_close(
        activity.estimated_players(spark, data_dir).collect(), exact, exact_columns=4
    )


def test_input_cardinality(spark, data_dir):
    _, exact = run_sql(data_dir, EXACT_INPUT_CARDINALITY)
    assert_counts_are_close(
        calculations.input_cardinality(spark, data_dir).collect(),
        exact,
        exact_columns=3,
    )


def test_stake_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    stakes = {
        (tenant, measure): amounts
        for tenant, measure, amounts in run_sql(data_dir, SORTED_STAKES)[1]
    }
    actual = {row[:3]: row for row in rounds.stake_quantiles(spark, data_dir).collect()}
    assert len(actual) == 4 * len(stakes)
    for key, amounts in stakes.items():
        rows = [actual[(*key, percentile)] for percentile in (50, 90, 95, 99)]
        assert [row.estimate for row in rows] == sorted(row.estimate for row in rows)
        for row in rows:
            quantile = row.percent_level / 100
            value_count = len(amounts)
            assert row.value_count == value_count and row.estimate in amounts
            assert (
                bisect_left(amounts, row.estimate)
                <= (quantile + 0.002) * value_count + 1
            )
            assert (
                bisect_right(amounts, row.estimate)
                >= (quantile - 0.002) * value_count - 1
            )


def test_heavy_hitter_sessions(spark, data_dir):
    exact_counts = {
        row[:2]: row[2:] for row in run_sql(data_dir, EXACT_SESSION_SIZES)[1]
    }
    actual = {row[:2]: row for row in rounds.heavy_sessions(spark, data_dir).collect()}
    assert {
        key
        for key, (day_rounds, session_rounds) in exact_counts.items()
        if session_rounds >= 0.01 * day_rounds
    } <= set(actual)
    for key, row in actual.items():
        day_rounds, session_rounds = exact_counts[key]
        assert (
            row.day_rounds == day_rounds
            and session_rounds >= 0.005 * day_rounds
            and abs(row.estimated_rounds - session_rounds) <= 0.005 * day_rounds
        )


def test_refreshes_sketches_for_a_single_day(spark, target):
    def create_activity_df(*visits):
        rows = [
            {"site_id": 1, "player_id": player, "table_date": date(2025, 3, day)}
            for day, player in visits
        ]
        return create_df(spark, "fact_overview", rows)

    store_player_sketches(create_activity_df((1, 1), (2, 2)), target)
    sketches_df = store_player_sketches(
        create_activity_df((1, 7), (2, 1), (2, 3)), target, [date(2025, 3, 2)]
    ).read()
    overall_df = estimate_distinct_players(sketches_df).filter(
        "period_type = 'all' AND site_id IS NULL"
    )
    assert values(overall_df, "row_count", "players") == [(3, 2)]
