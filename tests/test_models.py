"""Each model must return the expected rows on any dataset and beat a simple baseline on held-out weeks."""

from collections import Counter, defaultdict
from datetime import date
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loadwright.models import expected_sql, queries
from loadwright.models.churn import score_churn
from loadwright.models.forecast import forecast_players
from loadwright.models.qualification import score_leads
from loadwright.models.recommendations import recommend_games
from loadwright.models.segments import segment_players
from loadwright.sources.datasets import load
from tests.support import at, to_multiset, create_df, run_sql, values


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def area_under_curve(label_score_pairs):
    labels, scores = map(np.array, zip(*label_score_pairs))
    ranks = pd.Series(scores).rank().to_numpy()
    positive_count = labels.sum()
    return (ranks[labels].mean() - (positive_count + 1) / 2) / (
        len(labels) - positive_count
    )


def test_lead_scores(spark, data_dir, large_dir):
    actual = queries.lead_scores(spark, data_dir).collect()
    _, expected = run_sql(data_dir, expected_sql.LEAD_OUTCOMES_WITH_CHANNEL_RATE_SQL)
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        row[:2] for row in expected
    )
    assert all(0 <= row.score <= 1 for row in actual)
    if data_dir == large_dir:
        assert area_under_curve(row[1:] for row in actual) > area_under_curve(
            row[1:] for row in expected
        )


def test_holdout_labels_do_not_leak_into_lead_scores(spark):
    persons_df = create_df(
        spark,
        "dim_persons",
        [{"person_id": n, "source_id": f"channel {n}"} for n in (0, 1)],
    )

    def compute_scores(holdout_status):
        training_records = [
            (n, ["QUALIFIED", "UNQUALIFIED"][n % 2], "2024-12-02") for n in range(20)
        ]
        rows = [
            {
                "lead_id": n,
                "person_id": n % 2,
                "status": status,
                "kafka_created": at(day),
            }
            for n, status, day in [
                *training_records,
                (20, holdout_status, "2025-01-06"),
                (21, holdout_status, "2025-01-06"),
            ]
        ]
        scored_df = score_leads(
            create_df(spark, "fact_leads", rows), persons_df, date(2025, 1, 1)
        )
        return dict(values(scored_df, "lead_id", "score"))

    scores = compute_scores("QUALIFIED")
    assert scores[20] > 0.5 > scores[21]
    assert compute_scores("UNQUALIFIED") == pytest.approx(scores)


def test_churn_scores(spark, data_dir, large_dir):
    actual = queries.churn_scores(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in actual) == to_multiset(
        run_sql(data_dir, expected_sql.CHURN_OUTCOMES_SQL)[1]
    )
    assert all(0 <= row.score <= 1 for row in actual)
    if data_dir == large_dir:
        baseline_auc = area_under_curve(
            (row.has_churned, row.idle_days) for row in actual
        )
        assert (
            area_under_curve((row.has_churned, row.score) for row in actual)
            > baseline_auc
        )


def test_future_activity_does_not_leak_into_churn_scores(spark, sample_dir):
    activity_df = load(spark, sample_dir, "fact_overview")
    cutoff = queries.CHURN_CUTOFF
    pre_cutoff_scores_df = score_churn(
        activity_df.where(F.col("table_date") < cutoff), cutoff
    )
    full_data_scores = dict(
        values(score_churn(activity_df, cutoff), "player_id", "score")
    )
    assert dict(values(pre_cutoff_scores_df, "player_id", "score")) == pytest.approx(
        full_data_scores, abs=1e-5
    )


def test_player_segments(spark, data_dir, large_dir):
    actual = sorted(
        queries.player_segments(spark, data_dir).collect(),
        key=lambda row: (row.bets, row.player_id),
    )
    assert to_multiset(row[:4] for row in actual) == to_multiset(
        run_sql(data_dir, expected_sql.PLAYER_TOTALS_SQL)[1]
    )
    if data_dir == large_dir:
        features = np.log1p(np.array([row[1:4] for row in actual], dtype=float))
        features, segments = (features - features.mean(0)) / features.std(0), np.array(
            [row.segment for row in actual]
        )
        centroids = np.array(
            [features[segments == segment].mean(0) for segment in range(4)]
        )
        nearest_segments = ((features[:, None] - centroids) ** 2).sum(2).argmin(1)
        baseline_sse = sum(
            ((quartile - quartile.mean(0)) ** 2).sum()
            for quartile in np.array_split(features, 4)
        )
        assert (nearest_segments == segments).mean() >= 0.97
        assert ((features - centroids[segments]) ** 2).sum() <= baseline_sse
        assert list(centroids.sum(1)) == sorted(centroids.sum(1))


def test_players_with_identical_features_share_a_segment(spark):
    rows = [
        {"player_id": player, "rounds": 7, "table_date": date(2025, 1, 1)}
        for player in range(3)
    ]
    assert values(
        segment_players(create_df(spark, "fact_overview", rows)), "segment"
    ) == [0, 0, 0]


def test_game_recommendations(spark, data_dir, large_dir):
    training_games = defaultdict(set)
    holdout_games = defaultdict(set)
    recommended = defaultdict(list)
    for player, game, is_training in run_sql(data_dir, expected_sql.FIRST_PLAYS_SQL)[1]:
        (training_games if is_training else holdout_games)[player].add(game)
    for player, rank, game in sorted(
        queries.game_recommendations(spark, data_dir).collect()
    ):
        recommended[player].append(game)
        assert rank == len(recommended[player])
    player_counts = Counter(game for games in training_games.values() for game in games)
    games_by_popularity = sorted(
        player_counts, key=lambda game: (-player_counts[game], game)
    )
    unplayed = {
        player: [game for game in games_by_popularity if game not in games]
        for player, games in training_games.items()
    }
    assert set(recommended) <= set(training_games)
    for player, games in unplayed.items():
        assert (
            len(set(recommended[player]) & set(games))
            == len(recommended[player])
            == min(10, len(games))
        )
    if data_dir == large_dir:
        hits = sum(
            bool(holdout_games[player] & set(recommended[player]))
            for player in training_games
        )
        assert hits > 1.5 * sum(
            bool(holdout_games[player] & set(unplayed[player][:10]))
            for player in training_games
        )


@pytest.mark.parametrize(
    "plays, expected", [([(1, 7)], []), ([(1, 7), (2, 8)], [(1, 8), (2, 7)])]
)
def test_recommendations_from_a_tiny_catalogue(spark, plays, expected):
    activity_df = create_df(
        spark,
        "fact_overview",
        [{"player_id": player, "game_id": game} for player, game in plays],
    )
    assert values(recommend_games(activity_df), "player_id", "game_id") == expected


def test_activity_forecast(spark, data_dir, large_dir):
    forecast_rows = queries.activity_forecast(spark, data_dir).collect()
    _, expected = run_sql(data_dir, expected_sql.ACTUAL_PLAYERS_WITH_RECENT_MEAN_SQL)
    assert to_multiset(row[:3] for row in forecast_rows) == to_multiset(
        row[:3] for row in expected
    )
    assert all(row.forecast_players >= 0 for row in forecast_rows)
    if data_dir == large_dir:
        model_error, baseline_error = (
            sum(abs(r[2] - r[3]) for r in rows if r[2] is not None)
            for rows in (forecast_rows, expected)
        )
        assert model_error < baseline_error


def test_missing_days_do_not_lower_the_forecast(spark):
    days = [date(2025, 2, day) for day in (1, 2, 3, 10, 11)]
    rows = [
        {"setup": 1, "player_id": player, "table_date": day}
        for day in days
        for player in range(5)
    ]
    forecast_df = forecast_players(
        create_df(spark, "fact_overview", rows), date(2025, 2, 18), horizon_days=2
    )
    assert (
        values(forecast_df, "actual_players", "forecast_players") == [(None, 5.0)] * 2
    )
