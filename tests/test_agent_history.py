from datetime import date

from pyspark.sql import functions as F

from loadwright.plans.agents.history import build_staging, compute_daily_history
from loadwright.plans.agents.incremental import merge_messages
from loadwright.plans.agents.messages import parse_valid_messages
from loadwright.sources.datasets import load
from tests.support import to_multiset, create_df, values


def create_raw_agent_df(spark, *records):
    topic_partition = {"kafka_topic": "agents", "k_partition": 0}
    rows = [
        {
            "id": agent_id,
            "k_timestamp": timestamp,
            "kafka_offset": offset,
            **topic_partition,
        }
        for agent_id, timestamp, offset in records
    ]
    return create_df(spark, "raw_sales_agent", rows)


def noon(month, day):
    return f"2025-{month:02d}-{day:02d} 12:00:00.000"


def test_only_one_duplicate_of_last_daily_message_carries_forward(spark, target):
    raw_df = create_raw_agent_df(
        spark,
        (1, noon(3, 1), 1),
        *[(2, noon(3, 1), 2)] * 3,
        (1, noon(3, 3), 0),
        (3, "yesterday", 4),
    )
    table = build_staging(raw_df, target)
    march_1 = date(2025, 3, 1)
    march_3 = date(2025, 3, 3)
    assert values(table.read(), "date_start", "id", "date_end") == [
        (march_1, 1, march_1),
        (march_1, 2, march_1),
        (march_1, 2, march_1),
        (march_1, 2, march_3),
        (march_3, 1, None),
    ]
    assert values(
        table.side_table("repeated_keys").read(), "id", "date_end", "copies"
    ) == [(2, march_1, 2)]
    assert values(table.side_table("quarantine").read(), "k_timestamp") == ["yesterday"]


def test_late_message_splits_validity_period_without_rewriting_older_partitions(
    spark, target
):
    table_before = merge_messages(
        create_raw_agent_df(
            spark, (1, noon(1, 1), 1), (1, noon(1, 9), 2), (1, noon(3, 1), 3)
        ),
        target,
    )
    table_after = merge_messages(create_raw_agent_df(spark, (1, noon(2, 1), 4)), target)
    assert values(table_after.read(), "kafka_offset", "date_end") == [
        (1, date(2025, 1, 9)),
        (2, date(2025, 2, 1)),
        (3, None),
        (4, date(2025, 3, 1)),
    ]
    assert table_after.folders(["202501"]) == table_before.folders(["202501"]) != []


def test_merge_quarantines_malformed_rows_once(spark, target):
    for _ in range(2):
        table = merge_messages(
            create_raw_agent_df(spark, (1, noon(1, 1), 1), (1, "yesterday", 2)), target
        )
    assert values(table.side_table("quarantine").read(), "k_timestamp") == ["yesterday"]


def test_out_of_order_and_replayed_merges_match_full_rebuild(
    spark, awkward_dir, as_if_large, target
):
    raw_df = load(spark, awkward_dir, "raw_sales_agent")
    for batch in (2, 0, 1, 0):
        table = merge_messages(
            raw_df.filter(F.col("kafka_offset") % 3 == batch), target
        )
    assert to_multiset(table.read().collect()) == to_multiset(
        compute_daily_history(parse_valid_messages(raw_df)).collect()
    )
