from datetime import date
from decimal import Decimal

import pytest

from loadwright.errors import ConstraintError
from loadwright.plans.activity import export
from loadwright.plans.activity.export import (
    export_activity,
    export_history,
    export_stale_months,
    get_months_to_export,
)
from loadwright.plans.activity.outputs import MonthlyOutputs, compute_control_totals
from loadwright.sources.datasets import DAILY_ACTIVITY_SCHEMA
from loadwright.sources.shards import FileShards
from tests.support import create_df, values

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))


@pytest.fixture
def daily_tables(spark, tmp_path_factory):
    def write_shards(players_per_day):
        data_dir = tmp_path_factory.mktemp("days")
        for day, player_ids in players_per_day.items():
            rows = [
                {"player_id": player_id, "bets": Decimal(9), "bets_eur": Decimal(2)}
                for player_id in player_ids
            ]
            create_df(spark, DAILY_ACTIVITY_SCHEMA, rows).write.parquet(
                f"{data_dir}/fact_overview_{day}"
            )
        return FileShards(spark, f"{data_dir}/fact_overview_{{}}")

    return write_shards


@pytest.mark.parametrize(
    "day, months",
    [(1, [FEBRUARY, MARCH]), (5, [FEBRUARY, MARCH]), (6, [MARCH]), (31, [MARCH])],
)
def test_auto_mode_includes_previous_month_for_first_five_days(day, months):
    assert get_months_to_export("auto", today=date(2025, 3, day)) == months


def test_mode_accepts_single_letter_alias():
    dates = {"start": JANUARY, "end": JANUARY, "today": date(2025, 3, 9)}
    assert [get_months_to_export(mode, **dates) for mode in "am"] == [
        [MARCH],
        [JANUARY],
    ]
    with pytest.raises(ValueError):
        get_months_to_export("automatic", **dates)


def test_exports_one_directory_per_month_with_display_column_names(
    spark, target, daily_tables
):
    outputs = MonthlyOutputs(target)
    export_activity(
        daily_tables({"20250202": [1, 1], "20250131": [2]}),
        outputs,
        mode="auto",
        today=date(2025, 2, 9),
    )
    [month_dir] = outputs.open(spark).folders()
    exported_df = spark.read.parquet(month_dir)
    assert month_dir.endswith("common_fact_overview_202502")
    assert len(exported_df.columns) == 28
    assert values(exported_df, "player_id", "Bets Local", "Bets") == [(1, 9, 2)] * 2


def test_overwrites_only_exported_months(spark, target, daily_tables):
    outputs = MonthlyOutputs(target)
    initial_shards = daily_tables({"20250105": [1], "20250205": [2], "20250305": [3]})
    export_activity(
        initial_shards, outputs, mode="range", start=date(2025, 1, 20), end=MARCH
    )
    assert export_activity(
        daily_tables({"20250331": [4]}), outputs, mode="auto", today=MARCH
    ) == [MARCH]
    assert values(outputs.read(spark), "file_month", "player_id") == [
        ("202501", 1),
        ("202502", 2),
        ("202503", 4),
    ]


def test_restart_skips_completed_months(spark, target, daily_tables):
    outputs = MonthlyOutputs(target)
    shards = daily_tables({"20250105": [1], "20250301": [2, None], "20250302": [2]})
    assert export_history(
        shards, outputs, JANUARY, MARCH, months_per_step=1, max_steps=1
    ) == [JANUARY]
    assert export_history(shards, outputs, JANUARY, MARCH) == [MARCH]
    totals = values(
        compute_control_totals(spark, outputs),
        "file_month",
        "days_loaded",
        "days_missing",
        "row_count",
        "players",
    )
    assert totals == [("202501", 1, 30, 1, 1), ("202503", 2, 29, 3, 1)]


@pytest.mark.parametrize("first_run", ["history", "auto"])
def test_partial_month_is_reexported(spark, target, daily_tables, first_run):
    outputs = MonthlyOutputs(target)
    initial_activity = {"20250105": [1]}
    mid_month = date(2025, 1, 20)
    if first_run == "history":
        export_history(daily_tables(initial_activity), outputs, JANUARY, mid_month)
    else:
        export_activity(
            daily_tables(initial_activity), outputs, mode="auto", today=mid_month
        )
    shards = daily_tables(initial_activity | {"20250125": [2], "20250205": [3]})
    assert [
        export_history(shards, outputs, JANUARY, date(2025, 2, 28)) for _ in range(2)
    ] == [[JANUARY, FEBRUARY], []]
    assert values(outputs.read(spark), "player_id") == [1, 2, 3]


def test_publishes_one_view_per_month(spark, target, daily_tables):
    outputs = MonthlyOutputs(target, views="months.{}")
    export_history(
        daily_tables({"20250105": [1], "20250205": [2]}), outputs, JANUARY, FEBRUARY
    )
    export_history(
        daily_tables({"20250205": [2], "20250206": [3]}),
        MonthlyOutputs(target),
        JANUARY,
        MARCH,
    )
    january_df, february_df = (
        spark.table(f"months.common_fact_overview_20250{month}") for month in (1, 2)
    )
    assert (
        values(january_df, "player_id"),
        values(february_df, "player_id"),
        len(february_df.columns),
    ) == ([1], [2, 3], 28)


def test_only_stale_months_are_reexported(spark, target, daily_tables):
    outputs = MonthlyOutputs(target)
    export_history(
        daily_tables({"20250105": [1], "20250205": [2]}), outputs, JANUARY, MARCH
    )
    corrected_shards = daily_tables({"20250105": [1], "20250205": [7], "20250301": [3]})
    assert [
        export_stale_months(corrected_shards, outputs, JANUARY, MARCH) for _ in range(2)
    ] == [[FEBRUARY, MARCH], []]
    assert values(outputs.read(spark), "player_id") == [1, 3, 7]


def test_month_with_row_count_mismatch_is_not_published(
    spark, target, daily_tables, monkeypatch
):
    require_equal_counts = export._require_equal_counts
    monkeypatch.setattr(
        export,
        "_require_equal_counts",
        lambda source_df, stored: require_equal_counts(
            source_df.union(source_df), stored
        ),
    )
    with pytest.raises(ConstraintError, match="202503"):
        export_activity(
            daily_tables({"20250301": [1]}),
            MonthlyOutputs(target),
            mode="auto",
            today=MARCH,
        )
    assert not MonthlyOutputs(target).open(spark).exists
