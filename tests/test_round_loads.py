from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from loadwright.errors import ConstraintError
from loadwright.plans.rounds.backfill import backfill_rounds
from loadwright.plans.rounds.reload import delete_rounds, reload_rounds
from loadwright.plans.rounds.repair import repair_drift
from loadwright.plans.rounds.runs import (
    run_pending_reloads,
    get_daily_row_counts,
    log_reload,
    open_run_log,
)
from loadwright.plans.rounds.table import (
    BY_DAY,
    add_validity_flag,
    append_rounds,
    to_target_schema,
    open_rounds,
)
from loadwright.plans.rounds.tenants import Tenant, to_comma_lists, pair_tenants
from loadwright.plans.rounds.upsert import upsert_rounds
from loadwright.plans.rounds.validation import validate_sources
from loadwright.sources.datasets import LOADED_ROUNDS_SCHEMA
from loadwright.sources.shards import FileShards
from loadwright.sources.tables import Table
from tests.support import at, create_df, values

TENANTS = [Tenant("north", 1), Tenant("south", 2)]
TODAY = date(2025, 3, 3)
LONG_TYPE = "x" * 31


def make_round(round_no, time, **overrides):
    return {
        "round_no": round_no,
        "created_at": time and at(time),
        "tenant": "north",
        "setup": 1,
        **overrides,
    }


@pytest.fixture
def source(spark):
    return lambda *rounds: create_df(spark, "tenant_rounds", rounds)


@pytest.fixture
def stored(spark, target):
    return lambda *columns: values(
        open_rounds(spark, target).read(), *(columns or ["round_no"])
    )


@pytest.fixture
def reload(target):
    defaults = {
        "tenants": "north, south",
        "setups": "1,2",
        "mode": "auto",
        "start": date(2025, 2, 1),
        "today": TODAY,
    }
    return lambda source, **options: reload_rounds(source, target, **defaults | options)


def test_comma_lists_are_trimmed_and_paired():
    assert pair_tenants(" north ,south", "1, 2 ") == TENANTS


@pytest.mark.parametrize(
    "tenants", [[], TENANTS, [Tenant(' a, "b" ', -1), Tenant("", 2)]]
)
def test_tenants_round_trip_through_comma_lists(tenants):
    assert pair_tenants(*to_comma_lists(tenants)) == tenants


@pytest.mark.parametrize(
    "names, setups",
    [("a,b", "1"), ("a", "1,2"), ("a,,b", "1,2,3"), ("a,a", "1,2"), ("a", "x")],
)
def test_pair_tenants_rejects_invalid_lists(names, setups):
    with pytest.raises(ValueError):
        pair_tenants(names, setups)


def test_first_reload_creates_table_from_recent_days(source, reload, stored):
    reload(
        source(
            make_round(1, "2025-02-28T23:59"),
            make_round(2, "2025-03-01"),
            make_round(3, "2025-03-04"),
            make_round(4, None),
        )
    )
    assert stored("round_no", "round_date", "is_valid") == [(2, date(2025, 3, 1), True)]


def test_lookback_is_per_tenant_and_crosses_midnight(source, target, reload, stored):
    existing_rounds = [
        make_round(1, "2025-03-01T23:57:59"),
        make_round(2, "2025-03-01T23:58"),
        make_round(3, "2025-03-02T00:03"),
    ]
    append_rounds(
        to_target_schema(
            source(*existing_rounds, make_round(4, "2025-03-03T10:00", setup=2))
        ),
        target,
    )
    south_fields = {"tenant": "south", "setup": 2}
    report = reload(
        source(
            make_round(20, "2025-03-01T23:58"),
            make_round(30, "2025-03-03T09:54", **south_fields),
        )
    )
    assert stored() == [1, 20]
    assert {r.tenant: (r.window_start, r.deleted, r.inserted) for r in report} == {
        "north": (at("2025-03-01T23:58"), 2, 1),
        "south": (at("2025-03-03T09:55"), 1, 0),
    }


def test_range_reload_rewrites_only_changed_partitions_and_is_idempotent(
    spark, source, target, reload, stored
):
    existing_rounds = [
        make_round(1, "2025-02-09"),
        make_round(2, "2025-02-10"),
        make_round(3, "2025-02-11", setup=None),
    ]
    table_before = append_rounds(
        to_target_schema(
            source(*existing_rounds, make_round(4, "2025-02-12T23:59:59.9995"))
        ),
        target,
    )
    source_df = source(
        make_round(5, "2025-02-12T23:59:59.999"),
        make_round(6, "2025-02-12T23:59:59.9995"),
    )
    for _ in range(2):
        reload(source_df, mode="range", start=date(2025, 2, 10), end=date(2025, 2, 12))
        assert stored() == [1, 3, 4, 5]
    table_after = open_rounds(spark, target)
    unchanged_partitions = ["2025-02-09", "2025-02-11"]
    assert table_after.partitions == [*unchanged_partitions, "2025-02-12"]
    assert table_after.folders(unchanged_partitions) == table_before.folders(
        unchanged_partitions
    )


def test_long_types_are_quarantined_and_foreign_setups_reported(
    spark, source, target, reload, stored
):
    reload(
        source(
            make_round(1, "2025-03-02", round_type=LONG_TYPE),
            make_round(2, "2025-03-02", setup=2),
        )
    )
    table = open_rounds(spark, target)
    assert stored("round_no", "setup") == [(2, 2)]
    assert values(
        table.side_table("quarantine").read(), "round_no", "broken_rules"
    ) == [(1, ["long_type"])]
    assert values(
        table.side_table("foreign_setup").read(), "round_no", "listed_setup"
    ) == [(2, 1)]


def test_failed_reload_leaves_table_unchanged(
    spark, source, target, reload, stored, tmp_path
):
    append_rounds(to_target_schema(source(make_round(1, "2025-03-02"))), target)
    with pytest.raises(ConstraintError, match="north"):
        reload(source(make_round(2, "2025-03-02", setup=2)), strict=True)
    with pytest.raises(AnalysisException):
        reload(FileShards(spark, f"{tmp_path}/absent/{{}}"))
    with pytest.raises(ValueError, match="end date"):
        reload(source(), mode="range")
    assert stored() == [1]


def test_non_file_source_is_read_only_once(spark, source, reload, stored):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    source_df = source(
        make_round(1, "2025-03-02", round_type=LONG_TYPE),
        make_round(2, "2025-03-02", setup=2),
    )
    reload(source_df.coalesce(1).mapInArrow(count_rows, source_df.schema))
    assert (stored(), rows_read.value) == ([2], 2)


def test_log_reload_records_row_counts_per_tenant(spark, source, target, reload):
    report = reload(source(make_round(1, "2025-03-02")))
    log_reload(open_rounds(spark, target), at("2025-03-03T06:00"), report)
    runs_df = open_run_log(spark, target).read()
    assert values(runs_df, "tenant", "rows_inserted", "rows_after") == [
        ("north", 1, 1),
        ("south", 0, 0),
    ]


def test_pending_reloads_skip_logged_runs_and_miss_rows_older_than_lookback(
    spark, source, target, stored
):
    source_df = source(
        make_round(1, "2025-03-03T05:00", committed_at=at("2025-03-03T06:00")),
        make_round(2, "2025-03-03T04:55", committed_at=at("2025-03-03T07:00")),
        make_round(3, "2025-03-03T04:54", committed_at=at("2025-03-03T07:00")),
    )
    morning = at("2025-03-03T06:00")
    evening = at("2025-03-03T18:00")
    assert run_pending_reloads(
        source_df, target, TENANTS, date(2025, 2, 1), [morning]
    ) == [morning]
    assert run_pending_reloads(
        source_df, target, TENANTS, date(2025, 2, 1), [evening, morning]
    ) == [evening]
    assert stored() == [1, 2]
    assert open_run_log(spark, target).read().count() == 4


def test_repair_replaces_only_drifted_days_and_setups(source, target, stored):
    unchanged_rounds = [
        make_round(1, "2025-03-01"),
        make_round(2, "2025-03-02", tenant="south", setup=2),
    ]
    existing_df = source(
        *unchanged_rounds,
        make_round(3, "2025-03-02", win=Decimal(1)),
        make_round(4, "2025-03-03"),
    )
    append_rounds(
        to_target_schema(existing_df).withColumn("is_valid", F.lit(False)), target
    )
    source_df = source(*unchanged_rounds, make_round(3, "2025-03-02", win=Decimal(2)))
    repaired = [
        repair_drift(source_df, target, TENANTS, date(2025, 3, 1), TODAY)
        for _ in range(2)
    ]
    assert repaired == [[(date(2025, 3, 2), 1), (TODAY, 1)], []]
    assert stored("round_no", "debit", "is_valid") == [
        (1, None, False),
        (2, None, False),
        (3, 2, True),
    ]


def test_repair_preserves_validity_flags_of_unchanged_rows_in_drifted_day(
    source, target, stored
):
    unchanged_round = make_round(1, "2025-03-02")
    stale_round = make_round(2, "2025-03-02", win=Decimal(1))
    append_rounds(
        to_target_schema(source(unchanged_round, stale_round)).withColumn(
            "is_valid", F.lit(False)
        ),
        target,
    )
    repair_drift(
        source(unchanged_round, unchanged_round, stale_round | {"win": Decimal(2)}),
        target,
        TENANTS,
        date(2025, 3, 1),
        TODAY,
    )
    assert stored("round_no", "debit", "is_valid") == [
        (1, None, False),
        (1, None, True),
        (2, 2, True),
    ]


def test_tenants_with_same_setup_share_reload_window_and_row_count(
    spark, source, target
):
    early_commit = {"committed_at": at("2025-03-03")}
    source_df = source(
        make_round(1, "2025-03-02T10:00", **early_commit),
        make_round(2, "2025-03-02T12:00", tenant="south", **early_commit),
    )
    tenants = [Tenant("north", 1), Tenant("south", 1)]
    run_times = [at("2025-03-03T06:00"), at("2025-03-03T18:00")]
    run_pending_reloads(source_df, target, tenants, date(2025, 2, 1), run_times)
    second_run_df = (
        open_run_log(spark, target).read().filter("hour(run_at) = 18").drop("run_at")
    )
    window_start = at("2025-03-02T11:55")
    assert sorted(second_run_df.collect()) == [
        ("north", window_start, 1, 0, 2),
        ("south", window_start, 1, 1, 2),
    ]


def test_daily_row_counts_scan_only_changed_partitions(source, target, monkeypatch):
    get_daily_row_counts(
        append_rounds(
            to_target_schema(
                source(make_round(1, "2025-02-01"), make_round(2, "2025-03-02"))
            ),
            target,
        )
    )
    table = append_rounds(to_target_schema(source(make_round(3, "2025-03-02"))), target)
    days_read = []
    monkeypatch.setattr(
        table, "read", lambda days: days_read.extend(days) or Table.read(table, days)
    )
    assert values(get_daily_row_counts(table), "count") == [1, 2]
    assert days_read == ["2025-03-02"]


def test_delete_is_idempotent(spark, source, target, stored):
    append_rounds(
        to_target_schema(
            source(make_round(1, "2025-02-15T11:59"), make_round(2, "2025-02-16"))
        ),
        target,
    )
    time_range = at("2025-02-15T12:00"), at("2025-02-16")
    assert [delete_rounds(spark, target, TENANTS, *time_range) for _ in range(2)] == [
        1,
        0,
    ]
    assert stored() == [1]
    assert open_rounds(spark, target).version == 2


def test_validity_flag_is_added_once(spark, source, target, stored):
    Table(spark, target, LOADED_ROUNDS_SCHEMA, BY_DAY).write(
        to_target_schema(source(make_round(1, "2025-02-15")))
    )
    assert [add_validity_flag(spark, target) for _ in range(2)] == [True, False]
    invalid_round = {"round_no": 2, "round_date": date(2025, 2, 15), "is_valid": False}
    append_rounds(create_df(spark, "staged_rounds", [invalid_round]), target)
    assert stored("round_no", "is_valid") == [(1, True), (2, False)]


def test_interrupted_backfill_resumes_with_pending_days(spark, source, target, stored):
    source_df = source(
        *[make_round(1, "2025-03-01T23:59:59.9995")] * 2,
        make_round(2, "2025-03-03"),
        make_round(3, None),
        make_round(4, "2025-03-03", round_type=LONG_TYPE),
        make_round(5, "2025-03-03", tenant="stray"),
    )
    days = [date(2025, 3, day) for day in (1, 2, 3)]
    assert (
        backfill_rounds(
            source_df, target, TENANTS, days[0], TODAY, days_per_step=1, max_steps=1
        )
        == days[:1]
    )
    assert backfill_rounds(source_df, target, TENANTS, days[0], TODAY) == days[1:]
    assert backfill_rounds(source_df, target, TENANTS, days[0], TODAY) == []
    assert stored() == [1, 1, 2]
    assert values(
        open_rounds(spark, target).side_table("quarantine").read(), "round_no"
    ) == [3, 4]


def test_extending_backfill_range_completes_previous_end_day(
    spark, source, target, stored
):
    source_df = source(
        make_round(1, "2025-03-02T23:59:59.9995"),
        make_round(2, "2025-03-02", round_type=LONG_TYPE),
    )
    first_day = date(2025, 3, 1)
    second_day = date(2025, 3, 2)
    backfill_rounds(source_df, target, TENANTS, first_day, second_day)
    assert stored() == []
    assert [
        backfill_rounds(source_df, target, TENANTS, first_day, TODAY) for _ in range(2)
    ] == [[second_day, TODAY], []]
    assert stored() == [1]
    assert values(
        open_rounds(spark, target).side_table("quarantine").read(), "round_no"
    ) == [2]


def test_backfill_does_not_overwrite_live_table(source, target):
    append_rounds(to_target_schema(source(make_round(1, "2025-03-02"))), target)
    with pytest.raises(ValueError, match="reload a range"):
        backfill_rounds(source(), target, TENANTS, date(2025, 3, 1), TODAY)


def test_backfill_cannot_resume_with_different_tenants(source, target):
    backfill_rounds(source(), target, TENANTS[:1], TODAY, TODAY)
    with pytest.raises(ValueError, match="other tenants"):
        backfill_rounds(source(), target, TENANTS, TODAY, TODAY)


def test_upsert_keeps_latest_committed_version_and_is_idempotent(
    source, target, stored
):
    existing_rounds = (
        [make_round(1, "2025-03-02", id=b"a")] * 2
        + [make_round(2, "2025-03-02")] * 2
        + [make_round(3, "2025-03-01", id=b"a")]
    )
    append_rounds(to_target_schema(source(*existing_rounds)), target)
    updates_df = source(
        make_round(
            4, "2025-03-02", id=b"a", committed_at=at("2025-03-03"), win=Decimal(1)
        ),
        make_round(5, "2025-03-02", id=b"a", committed_at=at("2025-03-02")),
    )
    for _ in range(2):
        upsert_rounds(updates_df, target, TENANTS)
        assert stored() == [2, 2, 3, 4]


def test_strict_validation_raises_after_writing_clean_and_quarantined_rows(
    spark, source, target
):
    source_df = source(
        make_round(1, "2025-03-02", id=b"a"),
        make_round(2, "2025-03-04", id=b"b", setup=2),
    )
    with pytest.raises(ConstraintError, match="foreign_setup"):
        validate_sources(source_df, TENANTS, target, TODAY, strict=True)
    assert values(
        spark.read.parquet(target), "verdict", "round_no", "broken_rules"
    ) == [
        ("clean", 1, []),
        ("quarantine", 2, ["foreign_setup", "future_created_at"]),
    ]
