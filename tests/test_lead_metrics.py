from datetime import date

from pyspark.sql import functions as F

from loadwright.plans.leads.metrics import (
    ATTRIBUTES,
    build_partitioned_metrics,
    build_metrics,
    build_kpi_matrix,
    read_with_refresh_flag,
    refresh_periods,
    refresh_persons,
)
from loadwright.sources.datasets import load
from loadwright.sources.small import union_all
from tests.support import at, to_multiset, create_df, values

KNOWN_STATUSES_SQL = "'OPEN', 'CONTACTED', 'QUALIFIED', 'UNQUALIFIED'"
METRIC_FILTERS = {
    "count_leads_generated": "true",
    "count_leads_open": "status = 'OPEN'",
    "count_leads_contacted": "status = 'CONTACTED'",
    "count_leads_qualified": "status = 'QUALIFIED'",
    "count_leads_unqualified": "status = 'UNQUALIFIED'",
    "count_unknown": f"status NOT IN ({KNOWN_STATUSES_SQL})",
}


def messages(spark, *records):
    rows = [
        {
            "lead_id": lead_id,
            "status": status,
            "kafka_created": timestamp and at(timestamp),
        }
        for lead_id, status, timestamp in records
    ]
    return create_df(spark, "fact_leads", rows)


def test_single_pass_matches_separate_counts_per_kpi_and_period(spark, awkward_dir):
    leads_df = load(spark, awkward_dir, "fact_leads")
    persons_df = load(spark, awkward_dir, "dim_persons")
    expected_df = union_all(
        leads_df.join(persons_df, "person_id", "left")
        .filter(condition)
        .groupBy(
            F.date_trunc(period, "kafka_created").cast("date").alias("period_date"),
            *ATTRIBUTES,
        )
        .agg(F.count("lead_id").cast("string").alias("kpi_value"))
        .withColumns({"kpi_name": F.lit(kpi), "period_type": F.lit(f"year-{period}")})
        for kpi, condition in METRIC_FILTERS.items()
        for period in ("week", "month")
    )
    assert to_multiset(
        build_kpi_matrix(leads_df, persons_df).select(*expected_df.columns).collect()
    ) == to_multiset(expected_df.collect())


def test_null_status_is_not_unknown_and_null_lead_id_is_not_counted(spark):
    leads_df = messages(spark, (1, None, "2025-03-02"), (None, "open", "2025-03-02"))
    weekly_df = build_kpi_matrix(
        leads_df, create_df(spark, "dim_persons", [{}])
    ).filter("period_type = 'year-week'")
    assert values(weekly_df, "kpi_name", "kpi_value", "period_date") == [
        ("count_leads_generated", "1", date(2025, 2, 24)),
        ("count_unknown", "0", date(2025, 2, 24)),
    ]


def test_rebuild_overwrites_entire_table(spark, target):
    persons_df = create_df(spark, "dim_persons", [])
    build_metrics(messages(spark, (1, None, "2024-01-01")), persons_df, target)
    table = build_metrics(messages(spark, (1, None, "2024-07-01")), persons_df, target)
    assert values(table.read(), "period_date") == [date(2024, 7, 1)] * 2


def test_refresh_rewrites_only_affected_periods_and_is_idempotent(spark, target):
    persons_df = create_df(spark, "dim_persons", [])
    existing_df = messages(
        spark,
        (1, None, "2025-01-01"),
        (2, None, "2025-01-31"),
        (3, None, "2025-02-28"),
        (4, None, None),
    )
    new_df = messages(
        spark, (5, None, "2025-02-01"), (6, None, None), (7, None, "2023-06-15")
    )
    unaffected_partitions = [
        "year-month_2025-01-01",
        "year-week_2024-12-30",
        "year-week_2025-02-24",
    ]
    folders = build_partitioned_metrics(existing_df, persons_df, target).folders(
        unaffected_partitions
    )
    expected = to_multiset(
        build_kpi_matrix(existing_df.union(new_df), persons_df).collect()
    )
    for _ in range(2):
        table = refresh_periods(existing_df.union(new_df), persons_df, new_df, target)
        assert to_multiset(table.read().collect()) == expected
    assert len(folders) == 3 and table.folders(unaffected_partitions) == folders
    assert (
        table.partitions_of(read_with_refresh_flag(table).filter("NOT refreshed"))
        == unaffected_partitions
    )


def refreshed_periods(table):
    return table.partitions_of(read_with_refresh_flag(table).filter("refreshed"))


def test_refresh_flag_marks_only_periods_from_latest_refresh(spark, target):
    persons_df = create_df(spark, "dim_persons", [])
    july_df = messages(spark, (1, None, "2024-07-01"))
    april_df = messages(spark, (2, None, "2024-04-01"))
    build_partitioned_metrics(messages(spark), persons_df, target)
    refresh_periods(july_df, persons_df, july_df, target)
    table = refresh_periods(july_df.union(april_df), persons_df, april_df, target)
    assert refreshed_periods(table) == ["year-month_2024-04-01", "year-week_2024-04-01"]
    assert (
        refreshed_periods(
            refresh_periods(
                july_df.union(april_df), persons_df, messages(spark), target
            )
        )
        == []
    )


def test_person_change_recomputes_only_periods_with_their_messages(spark, target):
    timestamp_by_person = {
        1: "2024-01-01",
        2: "2024-04-01",
        3: None,
        None: "2024-07-01",
    }
    rows = [
        {
            "lead_id": 1,
            "person_id": person_id,
            "kafka_created": timestamp and at(timestamp),
        }
        for person_id, timestamp in timestamp_by_person.items()
    ]
    leads_df = create_df(spark, "fact_leads", rows)
    unchanged_rows = [{"person_id": 1}, {"person_id": 3}]
    before_df = create_df(
        spark, "dim_persons", [*unchanged_rows, {"person_id": 2, "country": "a"}]
    )
    after_df = create_df(
        spark,
        "dim_persons",
        [
            *unchanged_rows,
            {"person_id": 2, "country": "A"},
            {"person_id": 3},
            {"country": "b"},
        ],
    )
    build_partitioned_metrics(leads_df, before_df, target)
    table = refresh_persons(leads_df, before_df, after_df, target)
    assert to_multiset(table.read().collect()) == to_multiset(
        build_kpi_matrix(leads_df, after_df).collect()
    )
    assert refreshed_periods(table) == [
        "year-month",
        "year-month_2024-04-01",
        "year-week",
        "year-week_2024-04-01",
    ]
    assert len(table.superseded_folders()) == 4


def test_deleting_duplicated_person_moves_counts_to_null_attributes(spark, target):
    leads_df = create_df(
        spark,
        "fact_leads",
        [*[{"lead_id": 1, "person_id": 1}] * 2, {"person_id": 1, "status": ""}, {}],
    )
    before_df = create_df(spark, "dim_persons", [{"person_id": 1, "country": ""}] * 2)
    after_df = create_df(spark, "dim_persons", [])

    def read_weekly_metrics(table):
        return values(table.read(["year-week"]), "country", "kpi_name", "kpi_value")

    assert read_weekly_metrics(
        build_partitioned_metrics(leads_df, before_df, target)
    ) == [
        (None, "count_leads_generated", "0"),
        ("", "count_leads_generated", "4"),
        ("", "count_unknown", "0"),
    ]
    for _ in range(2):
        table = refresh_persons(leads_df, before_df, after_df, target)
        assert read_weekly_metrics(table) == [
            (None, "count_leads_generated", "2"),
            (None, "count_unknown", "0"),
        ]


def test_refreshing_week_across_month_boundary_skips_unaffected_month(spark, target):
    events = [
        (1, "2025-01-01"),
        (2, "2024-12-31"),
        (2, "2024-12-02"),
        (None, "2024-12-30"),
        (2, None),
    ] * 2
    rows = [
        {
            "lead_id": 1,
            "person_id": person_id,
            "kafka_created": timestamp and at(timestamp),
        }
        for person_id, timestamp in events
    ]
    leads_df = create_df(spark, "fact_leads", rows)
    before_df = create_df(spark, "dim_persons", [{"person_id": 1}])
    after_df = create_df(spark, "dim_persons", [{"person_id": 1, "country": "a"}] * 2)
    assert to_multiset(
        build_partitioned_metrics(leads_df, before_df, target).read().collect()
    ) == to_multiset(build_kpi_matrix(leads_df, before_df).collect())
    table = refresh_persons(leads_df, before_df, after_df, target)
    assert to_multiset(table.read().collect()) == to_multiset(
        build_kpi_matrix(leads_df, after_df).collect()
    )
    assert refreshed_periods(table) == ["year-month_2025-01-01", "year-week_2024-12-30"]
