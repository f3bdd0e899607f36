"""Tests for the physical plan properties that determine scalability."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from loadwright.operators import sizes, skew
from loadwright.operators.joins import lookup_join
from loadwright.operators.latest import get_latest_records
from loadwright.operators.ordered import Ordering
from loadwright.plans.agents.history import build_staging
from loadwright.plans.agents.messages import parse_valid_messages
from loadwright.plans.calculations.changes import read_change_feed
from loadwright.plans.calculations.documents import parse_saves, stage_documents
from loadwright.plans.calculations.last_values import get_latest_entries
from loadwright.plans.calculations.merge import (
    MergeWindow,
    backfill_calculations,
    merge_calculations,
)
from loadwright.plans.calculations.pivot import get_latest_sparse_rows, to_sparse_rows
from loadwright.plans.calculations.table import open_wide
from loadwright.plans.leads.metrics import (
    build_partitioned_metrics,
    build_kpi_matrix,
    refresh_persons,
)
from loadwright.plans.rounds.audits import reconcile
from loadwright.plans.rounds.estimates import estimate_stake_quantiles
from loadwright.plans.rounds.table import append_rounds, to_target_schema
from loadwright.plans.rounds.tenants import Tenant, read_sources
from loadwright.plans.rounds.windows import ReloadWindows
from loadwright.sources.datasets import SOURCE_ROUNDS_SCHEMA, load
from loadwright.sources.scratch import Scratch
from loadwright.sources.shards import FileShards
from loadwright.sources.tables import Table
from loadwright.streaming.calculations import open_streamed_wide, track_calculations
from loadwright.streaming.feeds import FileFeed
from loadwright.streaming.leads import track_metrics
from loadwright.streaming.rounds import read_duplicate_candidates
from tests.conditions import session_settings
from tests.support import (
    at,
    make_document,
    documents,
    create_df,
    get_executed_plan,
    values,
)

ROW_COUNT = 600_000
RELOAD_WINDOWS = ReloadWindows(
    {
        Tenant("north", 1): at("2025-03-01T10:00"),
        Tenant("south", 2): at("2025-03-02T11:00"),
    },
    end=at("2025-03-03"),
    first_day=date(2025, 3, 1),
)


@pytest.fixture
def skewed(spark):
    """Return rows where a third have key 0. Each row advances `time` by a second and `burst` by a microsecond."""
    time_expr = "TIMESTAMP_NTZ '2025-03-01' + id * INTERVAL 1 SECOND AS time"
    burst_expr = "TIMESTAMP_NTZ '2025-03-01' + id * INTERVAL 1 MICROSECOND AS burst"
    return spark.range(ROW_COUNT, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0L, id) AS key", time_expr, burst_expr
    )


@pytest.fixture
def unaided(spark):
    """Disable automatic broadcast joins and adaptive query execution."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def written_joins(monkeypatch):
    """Record the join strategies of all Parquet writes, treating even small batches as too large to broadcast."""
    original_write = DataFrameWriter.parquet
    strategies = set()

    def spy_write(writer, *args, **options):
        original_write(writer, *args, **options)
        strategies.update(get_join_strategies(writer._df))

    monkeypatch.setattr(sizes, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return strategies


@pytest.fixture
def written_shuffles(monkeypatch, capsys):
    """Record the input columns of each shuffle in the plans of all Parquet writes."""
    original_write = DataFrameWriter.parquet
    shuffles = []

    def spy_write(writer, *args, **options):
        original_write(writer, *args, **options)
        writer._df.explain("formatted")
        for columns in re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out):
            shuffles.append(set(re.findall(r"(\w+)#", columns)))

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return shuffles


def get_join_strategies(df):
    return set(re.findall(r"\w+Join\b", get_executed_plan(df)))


def get_max_task_row_fraction(df, required_column):
    task_stats = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("rows"), F.max(required_column))
        .collect()
    )
    return max(task.rows for task in task_stats) / ROW_COUNT


def test_lookup_join_spreads_hot_key_across_tasks(spark, skewed, unaided):
    lookup_df = spark.range(ROW_COUNT).selectExpr("id AS key", "-id AS value")
    assert get_max_task_row_fraction(skewed.join(lookup_df, "key"), "value") > 1 / 3
    assert (
        get_max_task_row_fraction(lookup_join(skewed, lookup_df, ["key"]), "value")
        < 1 / 6
    )


def test_shuffle_join_spreads_hot_key_across_tasks(spark, skewed, unaided):
    lookup_df = spark.range(ROW_COUNT).selectExpr("id AS key", "-id AS value")
    assert (
        get_max_task_row_fraction(
            lookup_join(skewed, lookup_df, ["key"], shuffle=True), "value"
        )
        < 1 / 6
    )


def test_large_micro_batch_does_not_broadcast_stored_rows(
    spark, target, tmp_path, written_joins
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for day, oids in {"2025-02-01": "ab", "2025-02-02": "bc"}.items():
        (landing_dir / f"{day}.json").write_text(
            "\n".join(make_document(oid, day, {"x": day[-1]}) for oid in oids)
        )
        track_calculations(
            spark, FileFeed(str(landing_dir)), target, buckets=1
        ).awaitTermination()
    stored_df = open_streamed_wide(spark, target).read()
    assert values(stored_df, "calculation_oid", "x") == [
        ("a", "1"),
        ("b", "2"),
        ("c", "2"),
    ]
    assert written_joins == {"SortMergeJoin"}


def test_large_merge_does_not_broadcast_batch_or_stored_rows(
    spark, target, written_joins
):
    for run_no, oids in enumerate(["ab", "bc"], 1):
        day = date(2025, 2, run_no)
        export_df = documents(
            spark, [make_document(oid, str(day), {"x": run_no}) for oid in oids]
        )
        merge_calculations(
            export_df, target, mode="range", start=day, end=day, run_no=run_no
        )
    changes_df = read_change_feed(open_wide(spark, target), after_batch=1)
    assert values(changes_df, "calculation_oid", "merge_action") == [
        ("b", "update"),
        ("c", "insert"),
    ]
    assert written_joins == {"SortMergeJoin"}


def test_large_backfill_finds_and_merges_stored_rows_without_broadcast(
    spark, target, written_joins, monkeypatch
):
    original_partitions_of = Table.partitions_of
    lookup_strategies = set()

    def spy_partitions_of(table, df):
        lookup_strategies.update(get_join_strategies(df))
        return original_partitions_of(table, df)

    monkeypatch.setattr(Table, "partitions_of", spy_partitions_of)
    history_df = documents(
        spark,
        [
            make_document("a", "2025-01-02", {"x": 1}),
            make_document("a", "2025-02-02", {"y": 2}),
        ],
    )
    backfill_calculations(history_df, target, date(2025, 1, 1), date(2025, 2, 28))
    assert values(open_wide(spark, target).read(), "x", "y") == [("1", "2")]
    assert lookup_strategies == written_joins == {"SortMergeJoin"}


@pytest.mark.parametrize(
    "time", ["time", "if(key = 0, burst, time)"], ids=["spread out", "within a second"]
)
def test_window_spreads_hot_key_across_tasks(skewed, unaided, time):
    df = skewed.selectExpr("key", f"{time} AS time")

    def get_max_fraction(ordering):
        return get_max_task_row_fraction(
            ordering.with_previous(df, {"before": "time"}), "before"
        )

    assert get_max_fraction(Ordering(["key"], ["time"])) > 1 / 3
    assert get_max_fraction(Ordering.of(df, ["key"], ["time"])) < 1 / 6


def test_latest_records_are_selected_before_shuffle(skewed):
    pre_shuffle_plan = get_executed_plan(
        get_latest_records(skewed.filter("key < 9"), ["key"], ["time"])
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_metrics_scan_each_input_once_and_prune_unused_columns(spark, awkward_dir):
    plan = get_executed_plan(
        build_kpi_matrix(
            load(spark, awkward_dir, "fact_leads"),
            load(spark, awkward_dir, "dim_persons"),
        )
    )
    assert plan.count("FileScan") == 2
    assert "agent_id" not in plan


def test_metrics_shuffle_persons_once(
    spark, awkward_dir, target, written_shuffles, unaided
):
    build_partitioned_metrics(
        load(spark, awkward_dir, "fact_leads"),
        load(spark, awkward_dir, "dim_persons"),
        target,
    )
    assert sum({"person_id", "country"} <= columns for columns in written_shuffles) == 1


def test_duplicates_of_hot_person_key_are_aggregated_before_join(
    spark, skewed, unaided
):
    persons_df = create_df(spark, "dim_persons", []).unionByName(
        skewed.selectExpr("key AS person_id"), True
    )
    statuses = {0: "OPEN", 1: "CONTACTED", None: "QUALIFIED"}
    leads_df = create_df(
        spark,
        "fact_leads",
        [{"lead_id": 1, "person_id": key, "status": statuses[key]} for key in statuses],
    )
    weekly_df = build_kpi_matrix(leads_df, persons_df).filter(
        "period_type = 'year-week'"
    )
    assert values(weekly_df, "kpi_name", "kpi_value") == [
        ("count_leads_contacted", "1"),
        ("count_leads_generated", "200002"),
        ("count_leads_open", "200000"),
        ("count_leads_qualified", "1"),
    ]
    assert "partial_count" in get_executed_plan(weekly_df).partition("Join")[2]


def test_streaming_metrics_do_not_shuffle_unpivoted_kpis(
    spark, awkward_dir, target, tmp_path, written_shuffles
):
    landing_dir = str(tmp_path / "landing")
    persons_df = load(spark, awkward_dir, "dim_persons")
    load(spark, awkward_dir, "fact_leads").repartition(2).write.parquet(landing_dir)
    track_metrics(
        FileFeed(landing_dir, files_per_batch=1), persons_df, target
    ).awaitTermination()
    shuffled_columns = set().union(*written_shuffles)
    assert "period_date" in shuffled_columns and "kpi_name" not in shuffled_columns


def test_micro_batch_is_aggregated_and_merged_in_one_shuffle(
    spark, awkward_dir, target, tmp_path, written_shuffles
):
    landing_dir = str(tmp_path / "landing")
    persons_df = load(spark, awkward_dir, "dim_persons")
    for _ in range(2):
        load(spark, awkward_dir, "fact_leads").write.mode("append").parquet(landing_dir)
        written_shuffles.clear()
        track_metrics(FileFeed(landing_dir), persons_df, target).awaitTermination()
        assert (
            sum(
                "period_date" in columns and "task" not in columns
                for columns in written_shuffles
            )
            == 1
        )


def test_only_first_batch_is_aggregated_by_month(
    spark, awkward_dir, target, tmp_path, written_shuffles
):
    landing_dir = str(tmp_path / "landing")
    persons_df = load(spark, awkward_dir, "dim_persons")
    load(spark, awkward_dir, "fact_leads").repartition(2).write.parquet(landing_dir)
    track_metrics(
        FileFeed(landing_dir, files_per_batch=1), persons_df, target
    ).awaitTermination()
    sum_shuffles = [
        columns for columns in written_shuffles if {"period_date", "sum"} <= columns
    ]
    assert ["period_type" in columns for columns in sum_shuffles] == [False, True]


def test_partitioned_metrics_do_not_shuffle_unpivoted_kpis(
    spark, awkward_dir, target, written_shuffles
):
    leads_df = load(spark, awkward_dir, "fact_leads")
    persons_df = load(spark, awkward_dir, "dim_persons")
    build_partitioned_metrics(leads_df, persons_df, target)
    assert refresh_persons(
        leads_df, persons_df, load(spark, awkward_dir, "dim_persons_next"), target
    ).superseded_folders()
    shuffled_columns = set().union(*written_shuffles)
    assert "period_date" in shuffled_columns and "kpi_name" not in shuffled_columns


def test_build_and_refresh_aggregate_months_and_weeks_together(
    spark, awkward_dir, target, written_shuffles
):
    leads_df = load(spark, awkward_dir, "fact_leads")
    persons_df = load(spark, awkward_dir, "dim_persons")
    build_partitioned_metrics(leads_df, persons_df, target)
    refresh_persons(
        leads_df, persons_df, load(spark, awkward_dir, "dim_persons_next"), target
    )
    sum_shuffles = [
        columns for columns in written_shuffles if {"period_date", "sum"} <= columns
    ]
    assert ["period_type" in columns for columns in sum_shuffles] == [False, False]


def test_inputs_are_parsed_once_after_merge_window_filter(spark, awkward_dir):
    window = MergeWindow(date(2025, 1, 1), date(2025, 2, 1))
    plan = get_executed_plan(
        parse_saves(load(spark, awkward_dir, "calculations")).filter(window.covers())
    )
    assert (
        plan.count("from_json"),
        plan.count("ArrowEvalPython"),
        plan.count("RLIKE"),
    ) == (1, 1, 1)
    assert plan.index("from_json") < plan.index("2025-01-01")


def test_staging_repartitions_documents_only_when_fewer_files_than_cores(
    spark, awkward_dir, target, written_shuffles
):
    few_files_df = load(spark, awkward_dir, "calculations")
    num_cores = spark.sparkContext.defaultParallelism
    few_files_df.repartition(num_cores).write.parquet(target)
    many_files_df = spark.read.parquet(target)
    for export_df, expect_shuffle in (
        (many_files_df, False),
        (few_files_df, len(few_files_df.inputFiles()) < num_cores),
    ):
        written_shuffles.clear()
        stage_documents(export_df, Scratch(spark))
        assert bool(written_shuffles) == expect_shuffle
    assert "Exchange" in get_executed_plan(parse_saves(many_files_df))


def test_older_saves_are_dropped_before_single_shuffle(spark, awkward_dir):
    plan = get_executed_plan(
        get_latest_sparse_rows(
            Scratch(spark).keep(parse_saves(load(spark, awkward_dir, "calculations")))
        )
    )
    assert (
        plan.count("Exchange") == 1
        and "WindowGroupLimit" in plan.partition("Exchange")[2]
    )


def test_latest_entries_to_sparse_rows_shuffles_once_before_explode(spark, awkward_dir):
    plan = get_executed_plan(
        to_sparse_rows(
            get_latest_entries(
                Scratch(spark).keep(
                    parse_saves(load(spark, awkward_dir, "calculations"))
                )
            )
        )
    )
    assert (
        plan.count("Exchange") == 1 and "Generate" not in plan.partition("Exchange")[2]
    )


def test_hot_calculation_key_is_reduced_before_shuffle(skewed):
    inputs_expr = "array(struct('x' AS name, string(time) AS value)) AS inputs"
    saves_df = skewed.selectExpr(
        "key AS calculation_oid",
        "burst AS created_date",
        "time AS last_modified_date",
        inputs_expr,
    )
    latest_df = get_latest_entries(saves_df.filter("calculation_oid < 2"))
    assert values(latest_df, "calculation_oid", "value") == [
        (0, "2025-03-07 22:39:57"),
        (1, "2025-03-01 00:00:01"),
    ]
    assert "WindowGroupLimit" in get_executed_plan(latest_df).rpartition("Exchange")[2]


def test_only_amounts_needed_for_quantiles_are_shuffled(spark, awkward_dir, unaided):
    plan = get_executed_plan(
        estimate_stake_quantiles(load(spark, awkward_dir, "tenant_rounds"))
    )
    assert re.search("BroadcastHashJoin.*LeftSemi", plan.partition("partial_min")[2])


def test_ingest_pushes_down_daily_time_ranges_of_batch(spark, target, capsys):
    def create_rounds_df(*times):
        return to_target_schema(
            create_df(
                spark,
                "tenant_rounds",
                [{"created_at": at(f"2025-03-{time}")} for time in times],
            )
        )

    table = append_rounds(create_rounds_df("01T08:00", "02T08:00"), target)
    read_duplicate_candidates(
        table, create_rounds_df("01T10:00", "01T11:00", "02T12:00")
    ).explain("formatted")
    [pushed_filters] = re.findall("PushedFilters.*", capsys.readouterr().out)
    assert all(
        f"(created_at,2025-03-{time})" in pushed_filters
        for time in ("01T10:00", "01T11:00", "02T12:00")
    )


def test_agent_staging_materializes_at_most_one_offset_per_day(
    spark, sample_dir, target, monkeypatch
):
    original_keep, materialized_dfs = Scratch.keep, []
    monkeypatch.setattr(
        Scratch,
        "keep",
        lambda scratch, df: materialized_dfs.append(df) or original_keep(scratch, df),
    )
    days_df = (
        build_staging(load(spark, sample_dir, "raw_sales_agent"), target)
        .read()
        .select("date_start")
        .distinct()
    )
    [materialized_df] = materialized_dfs
    assert (
        parse_valid_messages(materialized_df).select("kafka_offset").distinct().count()
        <= days_df.count()
    )


def test_key_exceeding_task_row_limit_is_hot_regardless_of_row_fraction(
    spark, monkeypatch
):
    df = spark.range(10 * ROW_COUNT).selectExpr("if(id % 100 = 0, 0L, id) AS key")
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 10)
    assert not skew.HotKeys.of(df, ["key"])
    monkeypatch.setattr(skew, "TASK_ROWS", 30_000)
    assert len(skew.HotKeys.of(df, ["key"]).hashes) == 1


def test_reconcile_uses_one_shuffle_and_no_join(spark, awkward_dir):
    plan = get_executed_plan(
        reconcile(
            load(spark, awkward_dir, "tenant_rounds"),
            load(spark, awkward_dir, "staged_rounds"),
        )
    )
    assert (plan.count("Exchange"), plan.count("Join")) == (1, 0)


def test_reload_window_is_pushed_down_per_tenant(spark, tmp_path, capsys):
    for tenant in RELOAD_WINDOWS.starts:
        create_df(spark, SOURCE_ROUNDS_SCHEMA, []).write.parquet(
            str(tmp_path / tenant.name)
        )
    RELOAD_WINDOWS.extract(
        read_sources(FileShards(spark, f"{tmp_path}/{{}}"), list(RELOAD_WINDOWS.starts))
    ).explain("formatted")
    north_filters, south_filters = re.findall(
        "PushedFilters.*", capsys.readouterr().out
    )
    assert (
        "GreaterThanOrEqual(created_at,2025-03-01T10:00)" in north_filters
        and "03-02" not in north_filters
    )
    assert "GreaterThanOrEqual(created_at,2025-03-02T11:00)" in south_filters


def test_rows_outside_reload_windows_are_not_shuffled(spark, awkward_dir):
    assert "Exchange" not in get_executed_plan(
        RELOAD_WINDOWS.outside(load(spark, awkward_dir, "staged_rounds"))
    )
