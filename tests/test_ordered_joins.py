"""Tests for as-of joins, overlap joins and crossing counts against brute-force references."""

import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    get_executed_operators,
    observation,
    report,
    collect_rows,
    settings,
    format_rows,
    write_sources,
)
from wagebasket.defaults import STAPLES
from wagebasket.operators import broadcasts
from wagebasket.operators.asof import asof_join
from wagebasket.operators.blocks import sorted_blocks
from wagebasket.operators.crossings import (
    count_crossings,
    weight_of_earlier_lower_ranks,
)
from wagebasket.operators.intervals import overlap_join, with_sessions
from wagebasket.operators.overlap_totals import overlap_totals, running_totals
from wagebasket.operators.skew import MIN_HOT_ROWS_SETTING, salted_join
from wagebasket.operators.span_sets import intersect_spans, merge_spans, subtract_spans
from wagebasket.plans import matching

SMALL_PARTITIONS_CONF = {
    MIN_HOT_ROWS_SETTING: 5,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}
NESTED_LOOP_OPERATORS = {"CartesianProduct", "BroadcastNestedLoopJoin"}


@pytest.fixture(params=[{}, SMALL_PARTITIONS_CONF], ids=["whole", "cut"])
def either_route(request, spark, monkeypatch):
    if request.param:
        monkeypatch.setattr(broadcasts, "MAX_BROADCAST_BYTES", 0)
    with settings(spark, request.param):
        yield


def generate_skewed_rows(seed: int, num_rows: int) -> list[tuple]:
    """Generate (key, time, value) rows with skewed keys and times, nulls, ties and duplicates."""
    rng = random.Random(seed)
    keys = rng.choices(
        [*["hot"] * 12, *["warm"] * 4, None, f"only {seed}", *"abcde"], k=num_rows
    )
    times = [rng.choice([30, None, *rng.choices(range(-20, 200), k=4)]) for _ in keys]
    rows = [(key, time, rng.randint(0, 60)) for key, time in zip(keys, times)]
    return rows + rows[:20]


def get_max_partition_share(df) -> float:
    sizes = [
        size for _, size in collect_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


def test_sorted_blocks_are_balanced_and_ordered_under_key_and_time_skew(spark):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 > 0, 0, id) AS key", "if(id % 2 = 0, 7, id % 1000) AS time", "id"
    )
    with settings(spark, {MIN_HOT_ROWS_SETTING: 1000}):
        [blocks] = sorted_blocks(df, ["key"], ["time", "id"])
    assignments = collect_rows(
        df.select("*", *blocks[1:]).toDF(*"abcdef").orderBy("a", "b", "c")
    )
    assert blocks.count >= 32
    assert (
        max(Counter(row[3] for row in assignments).values()) < 2 * 60_000 / blocks.count
    )
    assert all(first <= block <= last for *_, block, first, last in assignments)
    hot_key_blocks = [row[3] for row in assignments if row[0] == 0]
    assert hot_key_blocks == sorted(hot_key_blocks)


@pytest.mark.parametrize(
    "direction, inclusive, tolerance, pick",
    [
        ("backward", True, None, "closest"),
        ("backward", False, 3, "closest"),
        ("forward", True, 0, "closest"),
        ("forward", False, None, "closest"),
        ("nearest", True, 40, "closest"),
        ("backward", True, None, "greatest"),
        ("forward", False, None, "greatest"),
    ],
)
def test_asof_join_matches_brute_force(
    spark, either_route, direction, inclusive, tolerance, pick
):
    left = generate_skewed_rows(1, 600)
    right = generate_skewed_rows(2, 70)
    signs = {"backward": {-1}, "forward": {1}, "nearest": {-1, 1}}[direction]

    def find_match(key, time) -> tuple:
        candidates = [
            (abs(ts - time), ts, -value)
            for right_key, ts, value in right
            if None not in (key, time, ts) and right_key == key
            if np.sign(ts - time) in signs or (inclusive and ts == time)
        ]
        if pick == "greatest":
            return max(
                ((-value, ts) for _, ts, value in candidates), default=(None, None)
            )
        matches = sorted(
            row for row in candidates if tolerance is None or row[0] <= tolerance
        )
        return (-matches[0][2], matches[0][1]) if matches else (None, None)

    joined_df = asof_join(
        spark.createDataFrame(left, "key string, time long, row long"),
        spark.createDataFrame(right, "key string, time int, value long").selectExpr(
            "*", "time at"
        ),
        *(["key"], "time", ["value", "at"], direction, inclusive, tolerance, pick),
    )
    assert_same_rows(joined_df, [(*row, *find_match(*row[:2])) for row in left])


def test_asof_join_forward_fills_across_all_blocks_of_a_single_series(spark):
    time_expr = "timestamp_ntz'2020-01-01' + make_dt_interval(0, int(id % 3 * id / 2)) AS moment"
    left = spark.range(4000).selectExpr(time_expr, "id", "map(id, id) AS `odd.name`")
    right = spark.sql("SELECT timestamp_ntz'2020-01-01' AS moment, 'only' AS news")
    with settings(spark, SMALL_PARTITIONS_CONF):
        joined_df = asof_join(
            left, right, [], "moment", ["news"], tolerance=timedelta(hours=3997)
        )
        assert joined_df.columns == [*left.columns, "news"]
        assert format_rows(joined_df.filter("news IS NULL"), "id") == ["3998"]
        assert get_max_partition_share(joined_df.filter("news IS NOT NULL")) < 0.3


@pytest.mark.parametrize(
    "options",
    [
        {"direction": "sideways"},
        {"direction": "nearest", "inclusive": False},
        {"pick": "greatest", "tolerance": 1},
        {"values": ["ID"]},
    ],
)
def test_asof_join_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError):
        asof_join(
            spark.range(1), spark.range(1), [], "id", **{"values": ["x"]} | options
        )


@pytest.mark.parametrize("keys", [["key"], []])
def test_overlap_join_matches_brute_force(spark, either_route, keys):
    def generate_spans(seed: int) -> list[tuple]:
        lengths = [-3, 0, 1, 1, 2, 4, 5, 16, 17, 90, 10**4, 2**62]
        rows = generate_skewed_rows(seed, 150)
        spans = [(key, ts, ts and ts + lengths[n % 12]) for key, ts, n in rows]
        return [*spans, ("a", -(2**62) - 5, 2**62 - 9 + seed * 2), ("hot", 0, None)]

    left, right = generate_spans(1), generate_spans(2)
    expected = [
        (key, start, end, r_start, r_end, min(end, r_end) - max(start, r_start))
        for key, start, end in left
        for r_key, r_start, r_end in right
        if None not in (start, end, r_start, r_end)
        and max(start, r_start) < min(end, r_end)
        if not keys or (key is not None and key == r_key)
    ]
    right_df = spark.createDataFrame(right, "key string, first long, beyond long")
    joined_df = overlap_join(
        spark.createDataFrame(left, "key string, start long, end long"),
        right_df.select(*keys, "first", "beyond"),
        *(keys, ("start", "end"), ("first", "beyond")),
    )
    assert not NESTED_LOOP_OPERATORS & {
        node.nodeName() for node in get_executed_operators(joined_df)
    }
    assert_same_rows(joined_df, expected)


def test_overlap_join_matches_points_to_spans_with_microsecond_precision(spark):
    start = datetime(1969, 12, 31, 23)
    tick = timedelta(microseconds=1)
    end = start + timedelta(hours=2)
    timestamps = [(start - tick,), (start,), (end - tick,), (end,), (None,)]
    points_df = spark.createDataFrame(timestamps, "at timestamp_ntz")
    spans_df = spark.createDataFrame(
        [(start, end)], "opens timestamp_ntz, closes timestamp_ntz"
    )
    joined_df = overlap_join(points_df, spans_df, [], "at", ("opens", "closes"))
    assert_same_rows(joined_df.select("at", "overlap"), [(start, 1), (end - tick, 1)])
    assert (
        overlap_join(
            points_df, spans_df.limit(0), [], "at", ("opens", "closes")
        ).collect()
        == []
    )


def test_overlap_join_raises_when_span_far_exceeds_max_length(spark):
    spans_df = spark.sql("SELECT 0 AS start, 1000 AS end")
    with pytest.raises(Exception, match="longer than the stated 10"):
        overlap_join(spans_df, spark.range(5), [], ("start", "end"), "id", 10).collect()


def test_running_totals_match_brute_force(spark, either_route):
    rows = generate_skewed_rows(4, 400)

    def compute_total(key, time) -> int:
        group = [(ts, amount) for row_key, ts, amount in rows if row_key == key]
        return sum(
            n for ts, n in group if ts is None or (time is not None and ts <= time)
        )

    df = spark.createDataFrame(rows, "block string, key long, order long")
    expected = [(key, time, compute_total(key, time)) for key, time, _ in rows]
    assert_same_rows(running_totals(df, ["block"], "key", ["order"]), expected)


@pytest.mark.parametrize("keys", [["key"], []])
def test_overlap_totals_match_brute_force(spark, either_route, keys):
    def generate_spans(seed: int) -> list[tuple]:
        lengths = [-3, 0, 1, 1, 2, 5, 17, 90, 2**60]
        rows = generate_skewed_rows(seed, 150)
        spans = [
            (key, ts, ts and ts + lengths[n % 9], n - 9 if n else None)
            for key, ts, n in rows
        ]
        return [*spans, ("a", -(2**63), 2**63 - 1, 7), ("hot", 0, None, 1)]

    def compute_totals(key, start, end) -> tuple:
        overlaps = [
            (min(end, r_end) - max(start, r_start), weight or 0)
            for r_key, r_start, r_end, weight in right
            if None not in (start, end, r_start, r_end)
            and max(start, r_start) < min(end, r_end)
            if not keys or (key is not None and key == r_key)
        ]
        return (
            len(overlaps),
            sum(n for n, _ in overlaps),
            sum(n * weight for n, weight in overlaps),
        )

    left = generate_spans(1)
    right = generate_spans(2)
    span_cols = ("tick", "start")
    schema = "key string, tick long, start long, sign long"
    input_dfs = (spark.createDataFrame(side, schema) for side in (left, right))
    totals_df = overlap_totals(*input_dfs, keys, span_cols, span_cols, ["sign"])
    assert Counter(collect_rows(totals_df)) == Counter(
        (*row, *compute_totals(*row[:3])) for row in left
    )


def test_overlap_totals_for_points_have_microsecond_precision(spark):
    start = datetime(2020, 1, 1)
    tick = timedelta(microseconds=1)
    rate = Decimal("123456789012.000001")
    points_df = spark.createDataFrame(
        [(start + n * tick,) for n in range(-1, 3)], "at timestamp_ntz"
    )
    schema = "opens timestamp_ntz, closes timestamp_ntz, rate decimal(18,6)"
    rates_df = spark.createDataFrame([(start, start + 2 * tick, rate)], schema)
    for right_df, expected in (
        (rates_df, [0, rate, rate, 0]),
        (rates_df.limit(0), [0] * 4),
    ):
        totals_df = overlap_totals(
            points_df, right_df, [], "at", ("opens", "closes"), ["rate"]
        )
        assert [row.rate_total for row in totals_df.orderBy("at").collect()] == expected


def test_overlap_totals_reject_inexact_weights_and_column_name_collisions(spark):
    df = spark.sql("SELECT 1 AS at, 0.5D AS share, 0.1234567 AS fine, 1 AS at_total")
    for weight_col, error in (
        ("share", TypeError),
        ("fine", TypeError),
        ("at", ValueError),
    ):
        with pytest.raises(error):
            overlap_totals(df, df, [], "at", "at", [weight_col])


def test_overlap_totals_use_balanced_partitions_when_all_spans_overlap(spark):
    size = 100_000
    spans_df = spark.range(size).selectExpr("id", f"id + {size} AS end")
    span_cols = ("id", "end")
    with settings(spark, SMALL_PARTITIONS_CONF | {MIN_HOT_ROWS_SETTING: 5000}):
        totals_df = overlap_totals(spans_df, spans_df, [], span_cols, span_cols)
        assert (
            get_max_partition_share(totals_df.filter(F.col("overlapping") == size))
            < 0.3
        )
        summary = totals_df.agg(F.min("overlapping"), F.sum("overlap")).first()
    assert tuple(summary) == (size, (2 * size**3 + size) // 3)


@pytest.mark.parametrize("operation", ["merge", "intersect", "subtract"])
def test_span_set_operations_match_brute_force(spark, either_route, operation):
    def generate_spans(seed: int) -> list[tuple]:
        return [
            (key, ts, ts and ts + n % 7 - 1)
            for key, ts, n in generate_skewed_rows(seed, 200)
        ]

    def is_covered(key: str, time: int) -> bool:
        n_left, n_right = (
            sum(
                row[0] == key and row[1] <= time < row[2]
                for row in side
                if None not in row
            )
            for side in sides
        )
        rules = {
            "merge": n_left > 1,
            "intersect": n_left and n_right,
            "subtract": n_left and not n_right,
        }
        return bool(rules[operation])

    sides = (generate_spans(1), generate_spans(2))
    expected = []
    for key in {row[0] for row in sides[0]}:
        for covered, run in groupby(
            range(-30, 220), lambda time: is_covered(key, time)
        ):
            times = list(run)
            expected += [(key, times[0], times[-1] + 1)] * covered
    left, right = (
        spark.createDataFrame(side, "key string, end int, sign long") for side in sides
    )
    span_cols = ("end", "sign")
    if operation == "merge":
        result_df = merge_spans(left, ["key"], span_cols, min_depth=2)
    else:
        set_op = intersect_spans if operation == "intersect" else subtract_spans
        result_df = set_op(left, right, ["key"], span_cols, span_cols)
    assert len(expected) > 10
    assert_same_rows(result_df, expected)


def test_span_sets_merge_adjacent_spans_and_preserve_microsecond_gaps(spark):
    ts = [datetime(2020, 1, 1) + timedelta(microseconds=n) for n in range(5)]
    rows = [(ts[0], ts[1]), (ts[1], ts[2]), (ts[3], ts[4])]
    span_cols = ("opens", "closes")
    spans_df = spark.createDataFrame(rows, "opens timestamp_ntz, closes timestamp_ntz")
    result_df = subtract_spans(spans_df, spans_df.limit(0), [], span_cols, span_cols)
    assert_same_rows(result_df, [(ts[0], ts[2]), (ts[3], ts[4])])
    assert merge_spans(spans_df.limit(0), [], span_cols).collect() == []
    with pytest.raises(ValueError):
        merge_spans(spans_df, [], span_cols, min_depth=0)


def test_span_sets_use_balanced_partitions_for_a_single_series(spark):
    size, span_cols = 50_000, ("start", "end")
    full_span_df = spark.sql(f"SELECT 0L AS start, {3 * size}L AS end")
    gaps_df = spark.range(size).selectExpr("3 * id AS start", "3 * id + 1 AS end")
    with settings(spark, SMALL_PARTITIONS_CONF | {MIN_HOT_ROWS_SETTING: 2000}):
        remaining_df = subtract_spans(full_span_df, gaps_df, [], span_cols, span_cols)
        assert get_max_partition_share(remaining_df.filter("end = start + 2")) < 0.3
        assert collect_rows(remaining_df.groupBy(F.expr("end - start")).count()) == [
            (2, size)
        ]


def test_salted_join_distributes_a_key_skewed_on_both_sides(spark):
    left, right = (
        spark.range(300).selectExpr("int(id / 200) key", f"id {x}") for x in "ab"
    )
    with settings(spark, SMALL_PARTITIONS_CONF):
        long_key_df = right.withColumn("key", F.col("key").cast("long"))
        joined_df = salted_join(left, long_key_df, ["key"], F.col("a"), F.col("b"))
        assert joined_df.count() == joined_df.distinct().count() == 200**2 + 100**2
        assert get_max_partition_share(joined_df) < 0.3


def test_sessions_merge_spans_within_max_gap(spark):
    spans = [
        (1, 0, 0),
        (1, 3, 20),
        (1, 3, 20),
        (1, 5, 6),
        (1, 23, 23),
        (1, 27, 30),
        (2, 24, 24),
    ]
    sessions_df = with_sessions(
        spark.createDataFrame(spans, [*"kab"]), ["k"], "a", "b", max_gap=3
    )
    session_bounds = [(0, 23)] * 5 + [(27, 30), (24, 24)]
    assert_same_rows(
        sessions_df, [(*span, *bounds) for span, bounds in zip(spans, session_bounds)]
    )


@given(st.integers(1, 70).flatmap(lambda size: st.permutations(range(size))))
def test_weight_of_earlier_lower_ranks_matches_brute_force(ranks):
    weights = [1 + rank * 7 % 5 for rank in ranks]
    expected = [
        sum(w for r, w in zip(ranks[:i], weights) if r < rank)
        for i, rank in enumerate(ranks)
    ]
    assert (
        weight_of_earlier_lower_ranks(np.array(ranks), np.array(weights)).tolist()
        == expected
    )


@pytest.mark.parametrize("keys", [["row"], []])
def test_count_crossings_matches_brute_force(spark, either_route, keys):
    rows = generate_skewed_rows(3, 700) + [("hot", 30, 30)] * 200
    valid_rows = [row for row in rows if None not in row[not keys :]]
    expected = []
    for key, old, new in valid_rows:
        group = [(x, y) for row_key, x, y in valid_rows if row_key == key or not keys]
        passed = sum(x > old and y < new for x, y in group)
        passed_by = sum(x < old and y > new for x, y in group)
        expected.append((key, old, new, len(group) - 1, passed, passed_by))
    df = spark.createDataFrame(rows, "row string, after long, before long")
    assert_same_rows(count_crossings(df, keys, "after", "before"), expected)


def test_count_crossings_shuffles_each_row_of_a_large_group_about_once(spark):
    size = 200_000
    with settings(spark, {MIN_HOT_ROWS_SETTING: 10_000}):
        counts_df = count_crossings(
            spark.range(size).selectExpr("id", "-id AS new"), [], "id", "new"
        )
        mismatched_df = counts_df.filter(
            f"passed_by <> id OR passed + id <> {size - 1}"
        )
        exchanges = [
            node
            for node in get_executed_operators(mismatched_df)
            if node.nodeName() == "Exchange"
        ]
    shuffled_rows = sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges
    )
    assert size <= shuffled_rows < 1.01 * size
    assert mismatched_df.collect() == []


def test_report_joins_to_latest_price_as_of_its_load_time(spark, tmp_path):
    def loaded_on(day: int) -> dict:
        return {"loaded_at": datetime(2010, 3, day)}

    source = write_sources(
        tmp_path,
        categories=[(1, STAPLES[0].upper())],
        regions=[("N", "North"), ("M", "North")],
        employers=[(1, "M")],
        payroll=[
            *(report(n, 100, **loaded_on(n)) for n in (1, 2, 2, 4)),
            report(9, 100, employer=2),
        ],
        price_obs=[
            observation(1, 8, "2010-02-01", **loaded_on(2)),
            observation(2, 5, "2010-01-01", **loaded_on(3)),
            observation(3, 1, "2010-03-01", **loaded_on(5)),
        ],
    )
    prices_df = matching.prices_known_at_report(spark, source)
    milk_df = prices_df.filter(F.col("foodstuff") == STAPLES[0]).orderBy("payroll_id")
    expected = ["1 North None None", "2 North 1 13", "4 North 1 13", "9 None None None"]
    assert (
        format_rows(milk_df, "payroll_id", "region", "obs_id", "quantity") == expected
    )


def test_pay_period_prices_are_weighted_by_overlap_days(spark, tmp_path):
    prices = [(1, 99, "2010-03-22"), (2, 10, "2010-03-22"), (3, 20, "2010-04-11")]
    source = write_sources(
        tmp_path,
        payroll=[report(quarter, 1000, quarter=quarter) for quarter in range(1, 6)],
        price_obs=[observation(*row) for row in prices],
    )
    assert format_rows(
        matching.pay_period_prices(spark, source).orderBy("payroll_quarter")
    ) == [
        "1 2010 1 1 10 10.00 1000 100",
        "1 2010 2 2 91 18.90 1000 53",
        "1 2010 3 1 9 20.00 1000 50",
    ]


def test_outlet_price_premiums_compare_outlets_on_overlapping_days(spark, tmp_path):
    rows = [
        observation(1, 12, "2010-01-01", outlet=1),
        observation(2, 10, "2010-01-01", outlet=2),
        observation(3, 40, "2010-03-02", outlet=2),
        observation(4, 99, "2010-12-01", outlet=3),
    ]
    premiums_df = matching.outlet_price_premiums(
        spark, write_sources(tmp_path, price_obs=rows * 2)
    )
    expected = ["1 2010 1 2 90 -40.00 0.00", "2 2010 2 2 150 133.33 60.00"]
    assert format_rows(premiums_df.orderBy("outlet_id")) == expected


def test_regional_price_gaps_cover_days_priced_only_in_other_regions(spark, tmp_path):
    def make_regional_observation(
        obs_id: int, price: int, day: str, region: str
    ) -> dict:
        return observation(obs_id, price, day, outlet=ord(region)) | {
            "region_code": region
        }

    rows = [
        make_regional_observation(1, 10, "2010-01-01", "N"),
        make_regional_observation(2, 10, "2010-12-01", "N"),
        make_regional_observation(3, 20, "2010-03-01", "S"),
        make_regional_observation(4, 30, "2010-04-11", "S"),
        make_regional_observation(5, 99, "2010-08-01", "?"),
    ]
    source = write_sources(
        tmp_path, price_obs=rows, regions=[("N", "North"), ("S", "South")]
    )
    assert format_rows(matching.regional_price_gaps(spark, source)) == [
        "1 North 2010-04-01 100 29.00"
    ]


def test_span_sets_without_skew_shuffle_once_and_skip_materialization(spark):
    spans_df = spark.range(90).selectExpr(
        "id % 3 AS key", "id AS start", "id + 3 AS end"
    )
    merged_df = merge_spans(spans_df, ["key"], ("start", "end"))
    node_names = [node.nodeName() for node in get_executed_operators(merged_df)]
    assert node_names.count("Exchange") == 1 and not any(
        "parquet" in name for name in node_names
    )
    assert_same_rows(merged_df, [(key, key, 90 + key) for key in range(3)])
