"""Streaming tests that stop and restart the query after each input batch."""

from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from loadwright.plans.activity.outputs import MonthlyOutputs
from loadwright.plans.calculations.pivot import filled_cells
from loadwright.plans.leads.metrics import build_kpi_matrix
from loadwright.plans.rounds.tenants import Tenant
from loadwright.sources.datasets import DAILY_ACTIVITY_SCHEMA, load
from loadwright.sources.tables import Table
from loadwright.streaming import feeds
from loadwright.streaming.activity import ingest_daily_tables
from loadwright.streaming.agents import track_daily_records
from loadwright.streaming.calculations import track_calculations
from loadwright.streaming.feeds import FileFeed
from loadwright.streaming.leads import (
    read_first_contacts,
    track_first_contacts,
    track_metrics,
)
from loadwright.streaming.rounds import ingest_rounds, track_totals, track_visits
from tests.support import at, to_multiset, make_document, create_df, values


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "landing").mkdir()
    return FileFeed(str(tmp_path / "landing"))


@pytest.fixture
def deliver(spark, feed):
    def process_batches(schema, start_query, *batches):
        for records in batches:
            create_df(spark, schema, records).write.mode("append").parquet(feed.path)
            start_query().awaitTermination()

    return process_batches


def make_round(time, **overrides):
    return {
        "tenant": "north",
        "session_id": b"s",
        "created_at": time and at(f"2025-03-{time}"),
        **overrides,
    }


def test_ingest_deduplicates_redelivered_rounds(
    spark, feed, target, deliver, monkeypatch
):
    monkeypatch.setattr(feeds, "MAX_APPENDS", 1)
    record = make_round("01T10:00", round_no=1)
    deliver(
        "tenant_rounds",
        lambda: ingest_rounds(spark, feed, target, [Tenant("north", 1)]),
        [
            record,
            record,
            make_round(None, round_no=2),
            make_round("01T10:00", tenant="stray"),
        ],
        [record | {"committed_at": at("2025-03-03")}, record | {"win": Decimal(1)}],
    )
    table = Table(spark, target)
    assert values(table.read(), "round_no", "debit") == [(1, None), (1, 1)]
    assert values(table.side_table("quarantine").read(), "round_no") == [2]
    assert len(table.folders()) == 1


def test_crash_after_write_does_not_double_count_totals(
    spark, feed, target, deliver, monkeypatch
):
    def start_query():
        return track_totals(spark, feed, target)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ZeroDivisionError"
    ):
        patch.setattr(Table, "compact", lambda *_: 1 / 0)
        deliver(
            "tenant_rounds",
            start_query,
            [
                make_round("01T10:04:59.999999"),
                make_round("03T10:05"),
                make_round(None),
            ],
        )
    start_query().awaitTermination()
    deliver("tenant_rounds", start_query, [make_round("01T10:00", win=Decimal(3))])
    assert values(Table(spark, target).read(), "window_start", "rounds", "max_win") == [
        (at("2025-03-01T10:00"), 2, 3),
        (at("2025-03-03T10:05"), 1, None),
    ]
    assert not Path(f"{target}/checkpoint/state").exists()


def test_stream_with_grace_period_vacuums_superseded_files(
    spark, feed, target, deliver, monkeypatch
):
    monkeypatch.setattr(feeds, "BATCHES_BETWEEN_FREEING", 1)
    zero_grace_feed = FileFeed(feed.path, grace=timedelta(0))
    deliver(
        "tenant_rounds",
        lambda: track_totals(spark, zero_grace_feed, target),
        [make_round("01T10:00")],
        [make_round("01T10:01")],
    )
    assert values(Table(spark, target).read_all_versions(), "rounds") == [2]


def test_table_rejects_writes_from_different_checkpoint(spark, feed, target, deliver):
    outputs = MonthlyOutputs(target)
    outputs.open(spark).write(marks={feeds.LAST_BATCH: ("another query", 0)})
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        deliver(
            DAILY_ACTIVITY_SCHEMA,
            lambda: ingest_daily_tables(spark, feed, outputs),
            [{}],
        )


def test_late_round_merges_two_visits_across_midnight(spark, feed, target, deliver):
    deliver(
        "tenant_rounds",
        lambda: track_visits(spark, feed, target),
        [
            make_round("01T23:20"),
            make_round("02T00:20"),
            make_round("02T00:50:00.000001"),
        ],
        [make_round(None)],
        [make_round("01T23:50", total_bet=Decimal(2))],
    )
    assert values(Table(spark, target).read(), "ended_at", "rounds", "credits") == [
        (at("2025-03-02T00:20"), 3, 2),
        (at("2025-03-02T00:50:00.000001"), 1, 0),
    ]


def test_streaming_metrics_match_full_rebuild_after_crash(
    spark, awkward_dir, feed, target, monkeypatch
):
    leads_df = load(spark, awkward_dir, "fact_leads")
    persons_df = load(spark, awkward_dir, "dim_persons")
    leads_df.repartition(2).write.mode("append").parquet(feed.path)
    single_file_feed = FileFeed(feed.path, files_per_batch=1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ZeroDivisionError"
    ):
        patch.setattr(Table, "compact", lambda *_: 1 / 0)
        track_metrics(single_file_feed, persons_df, target).awaitTermination()
    track_metrics(single_file_feed, persons_df, target).awaitTermination()
    assert to_multiset(Table(spark, target).read().collect()) == to_multiset(
        build_kpi_matrix(leads_df, persons_df).collect()
    )


def test_streaming_metrics_preserve_zeros_nulls_and_duplicates_across_empty_batches(
    spark, feed, target, deliver
):
    persons_df = create_df(
        spark,
        "dim_persons",
        [*[{"person_id": 1, "country": "a"}] * 2, {"person_id": 1}, {"country": "b"}],
    )
    open_message = {"lead_id": 1, "person_id": 1, "status": "OPEN"}
    null_lead_message = {"status": "open"}
    deliver(
        "fact_leads",
        lambda: track_metrics(feed, persons_df, target),
        [],
        [open_message, null_lead_message],
        [],
        [open_message],
    )
    monthly_df = (
        Table(spark, target)
        .read()
        .filter("period_type = 'year-month' AND period_date IS NULL")
    )
    assert values(monthly_df, "country", "kpi_name", "kpi_value") == [
        (None, "count_leads_generated", "2"),
        (None, "count_leads_open", "2"),
        (None, "count_unknown", "0"),
        ("a", "count_leads_generated", "4"),
        ("a", "count_leads_open", "4"),
    ]


def test_first_batch_preserves_fifth_weeks_and_weeks_spanning_two_months(
    spark, feed, target, deliver
):
    persons_df = create_df(spark, "dim_persons", [{"person_id": 1, "country": "a"}] * 2)
    days = [
        "1969-12-31",
        "2024-02-29",
        "2024-07-01",
        "2024-07-29",
        "2024-10-07",
        "2024-12-31",
        "2025-01-01",
        None,
    ]
    templates = [{"lead_id": 1, "person_id": 1, "status": "OPEN"}, {"status": ""}, {}]
    messages = [
        {**template, "kafka_created": day and at(day)}
        for day in days
        for template in templates
    ] * 2
    deliver("fact_leads", lambda: track_metrics(feed, persons_df, target), messages)
    expected_df = build_kpi_matrix(create_df(spark, "fact_leads", messages), persons_df)
    assert to_multiset(Table(spark, target).read().collect()) == to_multiset(
        expected_df.collect()
    )


def test_micro_batch_rewrites_only_affected_week_and_month_partitions(
    spark, feed, target, deliver
):
    persons_df = create_df(spark, "dim_persons", [])
    first_batch = [
        {"lead_id": 1, "kafka_created": at(day)} for day in ("2025-01-01", "2025-01-31")
    ]
    second_batch = [*[{"lead_id": 1, "kafka_created": at("2025-02-01")}] * 2, {}]
    deliver(
        "fact_leads",
        lambda: track_metrics(feed, persons_df, target),
        first_batch,
        second_batch,
    )
    table = Table(spark, target)
    assert to_multiset(table.read().collect()) == to_multiset(
        build_kpi_matrix(
            create_df(spark, "fact_leads", first_batch + second_batch), persons_df
        ).collect()
    )
    assert [folder.rpartition("=")[2] for folder in table.superseded_folders()] == [
        "year-week_2025-01-27"
    ]


def test_first_contact_is_matched_to_open_event_in_any_arrival_order(
    spark, feed, target, deliver
):
    def make_message(lead_id, status, time):
        return {"lead_id": lead_id, "status": status, "kafka_created": at(time)}

    deliver(
        "fact_leads",
        lambda: track_first_contacts(spark, feed, target),
        [
            make_message(1, "CONTACTED", "2025-03-01"),
            make_message(2, "OPEN", "2025-02-28"),
            make_message(3, "OPEN", "2025-02-28"),
        ],
        [
            *[make_message(1, "OPEN", "2025-03-01")] * 2,
            make_message(2, "CONTACTED", "2025-03-01"),
            make_message(3, "CONTACTED", "2025-03-01T00:00:00.000001"),
        ],
    )
    wait_times = values(
        read_first_contacts(spark, target), "lead_id", "wait_seconds", "is_overdue"
    )
    assert wait_times == [(1, 0, False), (2, 86400, False), (3, None, True)]


def test_older_agent_message_does_not_overwrite_newer_one(spark, feed, target, deliver):
    def make_message(time, offset):
        return {
            "id": 1,
            "k_partition": 0,
            "kafka_topic": "agents",
            "k_timestamp": time,
            "kafka_offset": offset,
        }

    latest_message = make_message("2025-03-01 12:00:00.000", 1)
    late_batch = [
        latest_message,
        make_message("2025-03-01 11:00:00.000", 2),
        make_message("noon", 3),
    ]
    deliver(
        "raw_sales_agent",
        lambda: track_daily_records(spark, feed, target),
        [latest_message],
        late_batch,
    )
    assert values(Table(spark, target).read(), "kafka_offset") == [1]
    assert values(
        Table(spark, target).side_table("quarantine").read(), "kafka_offset"
    ) == [3]


def test_running_stream_processes_files_as_they_arrive(spark, feed, target):
    query = track_daily_records(
        spark, FileFeed(feed.path, interval="100 milliseconds"), target
    )
    try:
        for day in ("2025-03-02", "2025-03-01"):
            message = {"id": 1, "k_partition": 0, "k_timestamp": f"{day} 12:00:00.000"}
            create_df(spark, "raw_sales_agent", [message]).write.mode("append").parquet(
                feed.path
            )
            query.processAllAvailable()
    finally:
        query.stop()
    track_daily_records(spark, feed, target).awaitTermination()
    assert Table(spark, target).partitions == ["2025-03-01", "2025-03-02"]
    assert any(progress.numInputRows for progress in query.recentProgress)


def test_calculations_keep_latest_save_across_batches(spark, feed, target, tmp_path):
    batches = [
        [
            make_document(oid, "2025-02-01", {"A.b": "2", "a b": "3"})
            for oid in ("newer", "older", "tied")
        ],
        [
            make_document("newer", "2025-03-01", {"c": "4"}),
            make_document("older", "2025-01-01", {"A.b": "0"}),
            make_document("tied", "2025-02-01", {"A.b": "1"}),
            "{made up and cut off",
        ],
    ]
    for batch_index, json_lines in enumerate(batches):
        (tmp_path / "landing" / f"{batch_index}.json").write_text("\n".join(json_lines))
        track_calculations(spark, feed, target).awaitTermination()
    cells = values(
        filled_cells(Table(spark, target).read()),
        "calculation_oid",
        "input_name",
        "input_value",
    )
    assert cells == [("newer", "c", "4"), ("older", "a_b", "23"), ("tied", "a_b", "13")]
    assert Table(spark, target).side_table("quarantine").read().count() == 1


def test_saves_with_invalid_inputs_are_quarantined_without_failing_stream(
    spark, feed, target, tmp_path
):
    invalid_inputs = [
        {"Created Date": "x"},
        {f"name {index}": 0 for index in range(10_001)},
    ]
    json_lines = [
        make_document(str(oid), "2025-02-01", inputs)
        for oid, inputs in enumerate([*invalid_inputs, {"x": 1}])
    ]
    (tmp_path / "landing" / "saves.json").write_text("\n".join(json_lines))
    track_calculations(spark, feed, target).awaitTermination()
    table = Table(spark, target)
    assert values(table.read(), "calculation_oid", "x") == [("2", "1")]
    assert values(table.side_table("quarantine").read(), "flaw") == [
        "reserved_input_name",
        "too_many_inputs",
    ]


def test_one_save_rewrites_one_bucket(spark, feed, target, tmp_path):
    for day, oids in {"2025-02-01": range(40), "2025-02-02": [7]}.items():
        json_lines = [make_document(str(oid), day, {"x": day}) for oid in oids]
        (tmp_path / "landing" / f"{day}.json").write_text("\n".join(json_lines))
        track_calculations(spark, feed, target, buckets=4).awaitTermination()
    table = Table(spark, target)
    assert (
        len(table.folders()),
        len(table.superseded_folders()),
        table.read().count(),
    ) == (4, 1, 40)


@pytest.mark.parametrize(
    "source, track",
    [("raw_sales_agent", track_daily_records), ("fact_leads", track_first_contacts)],
)
def test_one_message_rewrites_one_day_partition(
    spark, feed, target, deliver, source, track
):
    def make_message(day):
        time = f"2025-03-{day} 12:00:00.000"
        lead_message = {"lead_id": day, "status": "OPEN", "kafka_created": at(time)}
        return (
            lead_message
            if source == "fact_leads"
            else {"id": day, "k_partition": 0, "k_timestamp": time}
        )

    deliver(
        source,
        lambda: track(spark, feed, target),
        [make_message(day) for day in (10, 11, 12)],
        [make_message(11)],
    )
    assert [
        folder.rpartition("/")[2]
        for folder in Table(spark, target).superseded_folders()
    ] == ["day=2025-03-11"]


def test_out_of_order_daily_tables_are_ingested_into_correct_month(spark, feed, target):
    outputs = MonthlyOutputs(target)
    for player_id, day in enumerate(["20250302", "20250228", "20250301"]):
        create_df(
            spark, DAILY_ACTIVITY_SCHEMA, [{"player_id": player_id}]
        ).write.parquet(f"{feed.path}/fact_overview_{day}")
        ingest_daily_tables(
            spark, FileFeed(f"{feed.path}/fact_overview_*"), outputs
        ).awaitTermination()
    assert values(outputs.read(spark), "file_month", "player_id") == [
        ("202502", 1),
        ("202503", 0),
        ("202503", 2),
    ]
