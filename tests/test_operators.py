"""Compare the operators with brute-force Python implementations on skewed data with one hot key."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import pairwise
from random import Random
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from loadwright.functions.amounts import subtract_amounts, add_amounts
from loadwright.functions.times import from_epoch_millis, seconds_between, week_start
from loadwright.operators.calendars import (
    build_calendar,
    compute_daily_running_totals,
    months_between,
)
from loadwright.operators.checksums import find_mismatched_groups
from loadwright.operators.graphs import connected_components, find_roots
from loadwright.operators.intervals import merge_intervals
from loadwright.operators.joins import asof_join, lookup_join, prefilter_by_keys
from loadwright.operators.latest import get_latest_records, get_latest_records_with_ties
from loadwright.operators.ordered import Ordering
from loadwright.operators.quantiles import lower_median
from loadwright.operators.sequences import find_sequence_gaps
from loadwright.operators.skew import HotKeys
from loadwright.sources.small import create_local_df
from tests.conditions import non_utc_time_zone
from tests.support import at, to_multiset, values

START = at("2025-03-01")
MINUTE = timedelta(minutes=1)


def generate_series(seed, size=200):
    """Generate (position, nullable value) pairs for each key, with unique positions in ascending order."""
    rng, series = Random(seed), defaultdict(dict)
    for _ in range(size):
        series[rng.choice([0, 0, 0, 0, 1, 2, 3, 4])][rng.randrange(-150, 150)] = (
            rng.choice([None, *range(9)])
        )
    return {key: sorted(points.items()) for key, points in series.items()} | {
        5: [(0, 1)]
    }


def series_to_dataframe(spark, series):
    rows = [(key, *point) for key, points in series.items() for point in points]
    return create_local_df(spark, rows, "key int, position int, value int")


@pytest.fixture(
    params=[([], 1), ([0, 1, 5], 1), ([0, 1, 5], 16), ([0, 1, 5], 4096)], ids=str
)
def ordering(spark, request):
    hot_keys, block_width = request.param
    hashes_df = create_local_df(spark, [[key] for key in hot_keys], "key int").select(
        F.xxhash64("key").alias("hash")
    )
    return Ordering(
        ["key"],
        ["position"],
        HotKeys(values(hashes_df, "hash")),
        range(-150, 150, block_width),
    )


def test_lag_and_lead_do_not_depend_on_hot_keys_or_block_size(spark, ordering):
    series = generate_series(1)
    result_df = ordering.with_previous(
        series_to_dataframe(spark, series), {"before": "value"}
    )
    result_df = ordering.with_next(result_df, {"after": "value"})
    expected = []
    for key, points in series.items():
        padded = [None, *(value for _, value in points), None]
        expected += [
            (key, *point, padded[i], padded[i + 2]) for i, point in enumerate(points)
        ]
    assert to_multiset(result_df.collect()) == to_multiset(expected)


def test_running_aggregates_do_not_depend_on_hot_keys_or_block_size(spark, ordering):
    series = generate_series(2)
    result_df = ordering.with_earlier(
        series_to_dataframe(spark, series),
        counts={"sum": "value"},
        maxima={"top": "value"},
    )
    expected = []
    for key, points in series.items():
        for i, point in enumerate(points):
            preceding = [value for _, value in points[:i] if value is not None]
            expected.append(
                (
                    key,
                    *point,
                    sum(preceding),
                    sum(v or 0 for _, v in points),
                    max(preceding, default=None),
                )
            )
    assert to_multiset(result_df.collect()) == to_multiset(expected)


def test_find_sequence_gaps(spark, as_if_large):
    series = generate_series(3, size=500)
    df = series_to_dataframe(spark, series)
    expected = [
        (key, a + 1, b - 1)
        for key, points in series.items()
        for (a, _), (b, _) in pairwise(points)
        if b - a > 1
    ]
    assert to_multiset(
        find_sequence_gaps(df.union(df), ["key"], "position").collect()
    ) == to_multiset(expected)


def test_lower_median(spark):
    series = generate_series(4)
    df = series_to_dataframe(spark, series).withColumn(
        "wait", F.floor(F.col("position") / 7) * 5000
    )
    expected = [
        (key, median_low(position // 7 * 5000 for position, _ in points))
        for key, points in series.items()
    ]
    assert to_multiset(
        lower_median(df, ["key"], "wait", "median").collect()
    ) == to_multiset(expected)


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join(spark, as_if_large, forward):
    def create_timestamped_df(series):
        rows = [
            (key, START + position * 7 * MINUTE, position)
            for key, points in series.items()
            for position, _ in points
        ]
        return create_local_df(spark, rows, "key int, time timestamp_ntz, position int")

    events = generate_series(5)
    states = generate_series(6, size=25)
    joined_df = asof_join(
        create_timestamped_df(events),
        create_timestamped_df(states),
        ["key"],
        "time",
        "state",
        forward,
    )
    expected = []
    for key, points in events.items():
        for position, _ in points:
            candidates = [
                p
                for p, _ in states.get(key, [])
                if (p >= position if forward else p <= position)
            ]
            expected.append(
                (key, position, (min if forward else max)(candidates, default=None))
            )
    assert to_multiset(
        joined_df.select("key", "position", "state.position").collect()
    ) == to_multiset(expected)


def test_merge_intervals(spark):
    series = generate_series(7, size=120)
    max_gap = 4 * MINUTE
    intervals = [
        (key, START + p * MINUTE, START + (p + (v or 0)) * MINUTE, 1)
        for key in series
        for p, v in series[key]
    ]
    expected = []
    for key, start, end, n in intervals:
        if expected and expected[-1][0] == key and start <= expected[-1][2] + max_gap:
            _, start, previous_end, previous_n = expected.pop()
            end, n = max(end, previous_end), n + previous_n
        expected.append((key, start, end, n))
    df = create_local_df(
        spark, intervals, "key int, start timestamp_ntz, end timestamp_ntz, n int"
    )
    assert to_multiset(
        merge_intervals(df, ["key"], "start", "end", max_gap, ["n"]).collect()
    ) == to_multiset(expected)


def test_detects_hot_key_with_one_third_of_rows(spark):
    skewed_df = spark.range(600_000).selectExpr("if(id % 3 = 0, 0L, id) AS key")
    assert HotKeys.of(skewed_df, ["key"]).hashes == values(
        spark.range(1).select(F.xxhash64("id").alias("hash")), "hash"
    )
    assert not HotKeys.of(spark.range(600_000), ["id"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_with_hot_keys_matches_standard_join(spark, as_if_large, how):
    keys = [1] * 20 + [2] * 20 + [None] * 20 + [3, 4, 4, 5]
    df = create_local_df(spark, enumerate(keys), "n int, key int")
    lookup_df = create_local_df(
        spark,
        [(1, "hot"), (4, "cold"), (None, "null"), (6, "unused")],
        "key int, name string",
    )
    assert len(HotKeys.of(df, ["key"]).hashes) == 3
    assert to_multiset(
        lookup_join(df, lookup_df, ["key"], how).collect()
    ) == to_multiset(df.join(lookup_df, "key", how).collect())


def test_prefilter_applies_only_for_small_batches(spark):
    large_df = spark.range(2_000_000)
    assert values(prefilter_by_keys(large_df, spark.range(3), ["id"]), "id") == [
        0,
        1,
        2,
    ]
    assert prefilter_by_keys(large_df, large_df, ["id"]) is large_df


def test_checksums_detect_duplicates_and_moved_nulls_but_ignore_row_order(spark):
    schema = "part string, a int, b int"
    left = [
        ("same", 1, 2),
        ("same", 3, None),
        ("moved", 1, None),
        ("copies", 1, 1),
        ("copies", 1, 1),
        ("copies", 2, 2),
    ]
    right = [
        ("same", 3, None),
        ("same", 1, 2),
        ("moved", None, 1),
        ("copies", 1, 1),
        *[("copies", 2, 2)] * 2,
    ]
    dfs = create_local_df(spark, left, schema), create_local_df(
        spark, [*right, (None, 0, 0)], schema
    )
    assert values(find_mismatched_groups(*dfs, ["part"], ["a", "b"]), "part") == [
        None,
        "copies",
        "moved",
    ]


def test_latest_records_rank_nulls_lowest_and_optionally_keep_ties(spark):
    df = create_local_df(
        spark,
        [(1, 5, "a"), (1, 5, "b"), (1, 5, None), (1, 4, "z")],
        "key int, time int, name string",
    )
    assert values(get_latest_records(df, ["key"], ["time", "name"]), "name") == ["b"]
    assert values(get_latest_records_with_ties(df, ["key"], "time"), "name") == [
        None,
        "a",
        "b",
    ]


def test_connected_components_of_shuffled_chain_star_and_cycle(spark):
    nodes = Random(8).sample(range(-100, 100), 90)
    chain = nodes[:50]
    star = nodes[50:80]
    cycle = nodes[80:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise([*cycle, cycle[0]]),
        (500, 500),
    ]
    components_df = connected_components(
        create_local_df(spark, edges * 2, "left bigint, right bigint")
    )
    assert to_multiset(components_df.collect()) == to_multiset(
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
    )


def test_find_roots_handles_long_chains_and_cycles(spark):
    chain = [(n, n - 1) for n in range(1, 40)]
    other_edges = [
        (100, None),
        (200, 200),
        (300, 301),
        (301, 302),
        (302, 300),
        (303, 302),
    ]
    roots_df = find_roots(
        create_local_df(spark, chain + other_edges, "node bigint, parent bigint")
    )
    expected = (
        [(n, 1, n - 1) for n, _ in chain]
        + [(100, 100, 0)]
        + [(n, None, None) for n, _ in other_edges[1:]]
    )
    assert to_multiset(roots_df.collect()) == to_multiset(expected)


def test_daily_running_totals_include_earlier_deltas_and_ignore_later_ones(spark):
    deltas = [
        ("a", date(2025, 2, 1), 2),
        ("a", date(2025, 3, 3), -1),
        ("a", date(2025, 4, 1), 9),
        ("a", None, 9),
    ]
    df = create_local_df(spark, deltas, "key string, day date, step int")
    totals_df = compute_daily_running_totals(
        df, ["key"], "day", {"level": F.col("step")}, date(2025, 3, 1), date(2025, 3, 4)
    )
    assert [total for _, total in values(totals_df, "day", "level")] == [2, 2, 1, 1]


def test_calendars(spark):
    assert (
        build_calendar(spark, date(2024, 2, 28), date(2024, 3, 1), "day").count() == 3
    )
    assert build_calendar(spark, date(2024, 3, 2), date(2024, 3, 1), "day").count() == 0
    assert months_between(date(2024, 12, 31), date(2025, 1, 1)) == [
        date(2024, 12, 1),
        date(2025, 1, 1),
    ]


def test_time_functions_ignore_the_session_time_zone(spark):
    dst_boundary_times = at("2025-03-09T01:00"), at("2025-03-09T04:00:00.5")
    df = create_local_df(
        spark, [dst_boundary_times], "a timestamp_ntz, b timestamp_ntz"
    )
    with non_utc_time_zone(spark):
        result_df = df.select(
            seconds_between("a", "b"),
            seconds_between("b", "a"),
            week_start("a"),
            from_epoch_millis(F.lit(1741487400001)),
            F.array(
                *(
                    F.year(from_epoch_millis(F.lit(extreme_millis)))
                    for extreme_millis in (253402300800000, 2**62, -(2**62))
                )
            ),
        )
        *dst_results, extreme_years = result_df.first()
        assert dst_results == [
            10800,
            -10801,
            date(2025, 3, 3),
            at("2025-03-09T02:30:00.001"),
        ]
        assert extreme_years == [10_000, 294_247, -290_308]


def test_amount_arithmetic_preserves_decimal_scale(spark):
    df = create_local_df(
        spark,
        [(Decimal("1"), Decimal("0.0000000001"))],
        "a decimal(38,10), b decimal(38,10)",
    )
    result_df = df.select(add_amounts("a", "b"), subtract_amounts("a", "b"))
    assert tuple(result_df.first()) == (
        Decimal("1.0000000001"),
        Decimal("0.9999999999"),
    )
    assert Counter(dtype for _, dtype in result_df.dtypes) == {"decimal(38,10)": 2}
