"""Tests for calculation loads. All documents, including the malformed ones, are synthetic."""

from datetime import date

import pytest

from loadwright.errors import ConstraintError, TooManyRowsError
from loadwright.plans.calculations import merge as merging
from loadwright.plans.calculations import pivot
from loadwright.plans.calculations.changes import read_change_feed
from loadwright.plans.calculations.documents import read_documents
from loadwright.plans.calculations.last_values import build_wide
from loadwright.plans.calculations.merge import (
    backfill_calculations,
    merge_calculations,
)
from loadwright.plans.calculations.purge import purge_deleted
from loadwright.plans.calculations.table import open_wide
from loadwright.sources.datasets import load
from tests.support import at, to_multiset, make_document, documents, values

TODAY = date(2025, 3, 3)
FIRST_DAY = date(2024, 11, 1)
NOT_APPLICABLE = "not applicable"
VALID_DOCUMENT = make_document("a", "2025-01-01", {"x": "placeholder"})


@pytest.fixture
def merge(spark, target):
    defaults = {"mode": "auto", "start": FIRST_DAY, "today": TODAY}
    return lambda *docs, **options: merge_calculations(
        documents(spark, docs), target, **defaults | options
    )


@pytest.fixture
def stored(spark, target):
    return lambda *columns: values(
        open_wide(spark, target).read(), "calculation_oid", *columns
    )


def test_initial_load_reads_text_files_and_orders_columns(
    spark, target, stored, tmp_path
):
    inputs = [
        ("b", None),
        ("A.b", "y"),
        ("a b", "x"),
        ("a_b", "x"),
        ("No-Claims", ""),
        ("c", "2"),
        ("c", "10"),
    ]
    (tmp_path / "export.json").write_text(
        make_document("a", "2025-01-01", inputs) + "\n{oops\n"
    )
    export_df = read_documents(spark, str(tmp_path / "export.json"))
    report = merge_calculations(
        export_df, target, mode="auto", start=FIRST_DAY, today=TODAY
    )
    table = open_wide(spark, target)
    assert (report.status, report.quarantined) == (
        "Update from 2024-11-01 to 2025-03-04 Completed",
        1,
    )
    assert (
        table.schema.names[3:] == report.new_columns == ["a_b", "b", "c", "no__claims"]
    )
    assert stored(*report.new_columns) == [("a", "xy", "unknown", "10", NOT_APPLICABLE)]
    assert values(table.side_table("quarantine").read(), "json_string", "flaw") == [
        ("{oops", "not_json_object")
    ]


def test_supports_arbitrary_input_names_as_columns(spark, target, merge):
    names = [
        "${x}",
        "*",
        "`",
        "it's",
        "a\\",
        "a\nb",
        "a,b=c",
        "/*",
        "0",
        "_metadata",
        "old",
        "name",
        "value",
        "🚗",
    ]
    for day in ("2025-01-01", "2025-02-01"):
        merge(make_document("a", day, {name: name + day for name in names}))
    unpivoted_rows = values(
        pivot.unpivot_wide(open_wide(spark, target).read()), "input_name", "input_value"
    )
    assert unpivoted_rows == sorted((name, name + "2025-02-01") for name in names)


def test_merge_updates_only_columns_present_in_batch(spark, target, merge, stored):
    merge(
        make_document("a", "2025-01-05", {"old": "1", "both": "1"}),
        make_document("b", "2024-11-05", {"old": "2"}),
    )
    november_dirs = open_wide(spark, target).folders(["202411"])
    report = merge(
        make_document("a", "2025-02-01", {"new": "3"}),
        make_document("c", "2025-01-05", {"both": "4"}),
        make_document("d", "2025-01-04T23:59:59.999", {"too early": "5"}),
    )
    assert (report.window.start, report.new_columns) == (date(2025, 1, 5), ["new"])
    assert stored("old", "both", "new") == [
        ("a", "1", NOT_APPLICABLE, "3"),
        ("b", "2", NOT_APPLICABLE, NOT_APPLICABLE),
        ("c", NOT_APPLICABLE, "4", NOT_APPLICABLE),
    ]
    assert open_wide(spark, target).folders(["202411"]) == november_dirs


def test_range_merge_preserves_newer_rows_and_is_idempotent(merge, stored):
    merge(
        make_document("a", "2025-01-11", {"x": "newer"}),
        make_document("b", "2025-01-10T12:00", {"x": "in range"}),
    )
    corrected_docs = [
        make_document(oid, "2024-12-05", {"x": "repaired"}) for oid in "ab"
    ]
    for _ in range(2):
        report = merge(
            *corrected_docs,
            mode="range",
            start=date(2024, 12, 1),
            end=date(2025, 1, 10),
        )
        assert stored("x") == [("a", "newer"), ("b", "repaired")]
    assert report.status == "Update from 2024-12-01 to 2025-01-11 Completed"


def test_empty_or_rejected_batch_leaves_table_unchanged(
    spark, target, merge, monkeypatch
):
    merge(VALID_DOCUMENT)
    merge(
        make_document("a", "2025-03-04", {"x": "tomorrow"}),
        make_document("a", "2025-03-01", {}),
    )
    with pytest.raises(ConstraintError, match="created_date"):
        merge(make_document("a", "2025-02-01", {"Created Date": "x", "new": "y"}))
    monkeypatch.setattr(pivot, "MAX_INPUT_NAMES", 1)
    with pytest.raises(TooManyRowsError):
        merge(make_document("a", "2025-02-01", {"one": 1, "two": 2}))
    assert open_wide(spark, target).version == 1


def test_interrupted_backfill_resumes_at_first_unmerged_month(spark, target, stored):
    docs = [
        make_document("a", "2024-11-02", {"x": "1"}),
        make_document("a", "2025-01-02", {"y": "2"}),
        "{oops",
    ]
    history_df = documents(spark, docs)
    date_range = (FIRST_DAY, date(2025, 1, 15))
    assert backfill_calculations(history_df, target, *date_range, max_months=1) == [
        FIRST_DAY
    ]
    assert backfill_calculations(history_df, target, *date_range) == [
        date(2024, 12, 1),
        date(2025, 1, 1),
    ]
    assert backfill_calculations(history_df, target, *date_range) == []
    assert stored("last_modified_date", "x", "y") == [("a", at("2025-01-02"), "1", "2")]
    assert values(
        open_wide(spark, target).side_table("quarantine").read(), "json_string"
    ) == ["{oops"]


def test_extended_backfill_reprocesses_partial_month(spark, target, stored):
    earlier_doc = make_document("a", "2025-01-05", {"x": "1"})
    later_doc = make_document("a", "2025-01-25", {"x": "2"})
    january = date(2025, 1, 1)
    february = date(2025, 2, 1)
    backfill_calculations(
        documents(spark, [earlier_doc, "{oops"]), target, january, date(2025, 1, 10)
    )
    export_df = documents(spark, [earlier_doc, later_doc, "{oops"])
    assert [
        backfill_calculations(export_df, target, january, february) for _ in range(2)
    ] == [[january, february], []]
    assert stored("x") == [("a", "2")]
    assert open_wide(spark, target).side_table("quarantine").read().count() == 1


def test_merge_is_idempotent_and_rewrites_only_changed_partitions(spark, target, merge):
    docs = [
        make_document("a", "2024-12-05", {"x": 1}),
        make_document("b", "2025-01-05", {"x": 1}),
        "{oops",
        "{oops",
        None,
    ]
    full_range_options = {"mode": "range", "end": TODAY}
    merge(*docs, **full_range_options)
    table_before = open_wide(spark, target)
    assert merge(*docs, **full_range_options).quarantined == 3
    assert (open_wide(spark, target).version, table_before.superseded_folders()) == (
        1,
        [],
    )
    merge(
        *docs, make_document("b", "2025-01-06", {"x": 2}), "{oops", **full_range_options
    )
    assert open_wide(spark, target).superseded_folders() == table_before.folders(
        ["202501"]
    )
    assert values(table_before.side_table("quarantine").read(), "json_string") == [
        None,
        *["{oops"] * 3,
    ]


def test_change_feed_contains_only_committed_changes(spark, target, merge, monkeypatch):
    def collect_changes(after_batch=0):
        return values(
            read_change_feed(open_wide(spark, target), after_batch),
            "run_no",
            "merge_action",
            "changed_columns",
        )

    merge(make_document("a", "2025-01-01", {"x": 1, "y": ""}), run_no=1)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(merging, "rebuild_keys", lambda *_, **__: 1 / 0)
        merge(make_document("a", "2025-01-02", {"x": 2}), run_no=2)
    assert collect_changes() == [(1, "insert", "x")]
    merge(make_document("a", "2025-01-03", {"x": 1, "y": 3, "z": 4}), run_no=3)
    assert collect_changes(after_batch=1) == [(3, "update", "y,z")]


def test_purge_keeps_malformed_and_newer_calculations_and_enforces_delete_limit(
    spark, target, merge, stored
):
    older_docs = [
        make_document(oid, "2025-01-01", {"x": 1}) for oid in ("kept", "flawed", "gone")
    ]
    merge(*older_docs, make_document("newer", "2025-03-03", {"x": 1}))
    export_df = documents(
        spark, [older_docs[0], older_docs[1].replace("created", "made")]
    )
    with pytest.raises(ConstraintError, match="at most 0"):
        purge_deleted(export_df, target, TODAY, at_most=0)
    assert [purge_deleted(export_df, target, TODAY) for _ in range(2)] == [1, 0]
    assert stored() == ["flawed", "kept", "newer"]


@pytest.mark.parametrize("is_large", [False, True], ids=["small", "as if large"])
def test_last_values_handle_ties_duplicates_and_nulls(spark, target, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    docs = [
        *[make_document("a", "2025-01-01", {"x": "old", "y": None})] * 3,
        make_document("a", "2025-01-02", [("x", "2"), ("x", "1"), ("X", "3")]),
        make_document("a", "2025-01-02", {"x": "2"}, created="2024-12-01"),
        make_document("b", "2025-01-02", {"x": ""}),
        make_document("c", "2025-01-02", {}),
        make_document(None, "2025-01-02", {"x": "no id"}),
        None,
    ]
    wide_df = build_wide(documents(spark, docs), target).read()
    assert values(wide_df, *wide_df.columns) == [
        ("a", at("2024-11-01"), at("2025-01-01"), NOT_APPLICABLE, "unknown"),
        ("a", at("2024-11-01"), at("2025-01-02"), "13", NOT_APPLICABLE),
        ("b", at("2024-11-01"), at("2025-01-02"), NOT_APPLICABLE, NOT_APPLICABLE),
    ]


def test_last_values_and_quarantine_are_independent_of_file_count(
    spark, awkward_dir, tmp_path
):
    source_df = load(spark, awkward_dir, "calculations").union(
        documents(spark, [None, ""])
    )
    single_file_path = str(tmp_path / "few")
    multi_file_path = str(tmp_path / "many")
    results = []
    for path, num_files in (
        (single_file_path, 1),
        (multi_file_path, spark.sparkContext.defaultParallelism),
    ):
        source_df.union(source_df).repartition(num_files).write.parquet(path)
        table = build_wide(spark.read.parquet(path), f"{path}-wide")
        results.append(
            [
                to_multiset(output_table.read().collect())
                for output_table in (table, table.side_table("quarantine"))
            ]
        )
    assert all(results[0]) and results[0] == results[1]
