"""Test the generic operators against brute-force results, with about half the rows on one key."""

import random
import statistics
from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import combinations

import pytest

from tests.comparing import assert_same_rows
from wardhouse.operators.components import connected_components
from wardhouse.operators.cooccurrence import count_cooccurrences
from wardhouse.operators.joins import join_children, join_many_to_many, lookup
from wardhouse.operators.ordered import KeyOrder, running_max, running_min, running_sum
from wardhouse.operators.ranking import (
    exact_medians,
    with_count_rank,
    with_fraction_below,
)
from wardhouse.operators.temporal import (
    join_covering,
    join_latest,
    join_next,
    with_trailing_totals,
)

KEYS = ["hot"] * 5 + ["a", "b", "c", "", None]
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@pytest.fixture(params=[1, 13], ids=["one_slice", "many_slices"])
def chance(request, settings):
    settings({"spark.sql.shuffle.partitions": str(request.param)})
    return random.Random(request.param)


@pytest.fixture
def numbers(chance):
    return [
        (chance.choice(KEYS), pos, chance.choice([None, 1, 2, 5, 9]))
        for pos in range(200)
    ]


def create_values_df(spark, rows):
    return spark.createDataFrame(rows, "key string, at int, value bigint")


def get_values_before_and_after(rows, key, position):
    """Return a key's values before and after the given position."""
    key_rows = [(pos, value) for row_key, pos, value in rows if row_key == key]
    return [v for pos, v in key_rows if pos < position], [
        v for pos, v in key_rows if pos > position
    ]


def random_timestamp(chance):
    """Return a timestamp around the epoch, or None. Ties and one-microsecond gaps are common."""
    if chance.random() < 0.05:
        return None
    return EPOCH + timedelta(
        hours=chance.randint(-20, 20), microseconds=chance.choice([0, 0, 1, -1])
    )


@pytest.fixture
def probes(chance):
    return [
        (chance.choice(KEYS), random_timestamp(chance), probe_id)
        for probe_id in range(200)
    ]


def create_probes_df(spark, rows):
    return spark.createDataFrame(rows, "key string, time timestamp, probe int")


@pytest.mark.parametrize("sliced", [True, False])
def test_lag_and_lead(spark, numbers, sliced):
    key_order = KeyOrder(["key"], ["at"], sliced)
    lagged_df = key_order.with_previous(
        create_values_df(spark, numbers), previous="value"
    )
    result_df = key_order.with_next(lagged_df, next="value")
    expected = []
    for row in numbers:
        earlier, later = get_values_before_and_after(numbers, *row[:2])
        expected.append(
            (*row, earlier[-1] if earlier else None, later[0] if later else None)
        )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("sliced", [True, False])
def test_running_aggregates(spark, numbers, sliced):
    aggregates = {
        "sum_before": running_sum("value"),
        "sum_after": running_sum("value", after=True),
        "max_before": running_max("value"),
        "min_after": running_min("value", after=True),
    }
    expected = []
    for row in numbers:
        earlier, later = (
            list(filter(None, values))
            for values in get_values_before_and_after(numbers, *row[:2])
        )
        extremes = max(earlier, default=None), min(later, default=None)
        expected.append((*row, sum(earlier), sum(later), *extremes))
    key_order = KeyOrder(["key"], ["at"], sliced)
    assert_same_rows(
        key_order.with_running(create_values_df(spark, numbers), **aggregates), expected
    )


def test_as_of_joins(spark, chance, probes):
    events = [
        (chance.choice(KEYS), random_timestamp(chance), event_id)
        for event_id in range(80)
    ]
    events_df = spark.createDataFrame(events, "key string, marked timestamp, mark int")
    expected_latest, expected_next = [], []
    for key, time, probe_id in probes:
        key_events = [
            (ts, event_id)
            for k, ts, event_id in events
            if None not in (key, time, ts) and k == key
        ]
        expected_latest.append(
            (
                probe_id,
                max((e for e in key_events if e[0] <= time), default=(0, None))[1],
            )
        )
        expected_next.append(
            (
                probe_id,
                min((e for e in key_events if e[0] > time), default=(0, None))[1],
            )
        )
    join_args = create_probes_df(spark, probes), events_df, ["key"], "time", "marked"
    assert_same_rows(join_latest(*join_args).select("probe", "mark"), expected_latest)
    assert_same_rows(join_next(*join_args).select("probe", "mark"), expected_next)


def test_interval_join_handles_nested_empty_and_reversed_intervals(
    spark, chance, probes
):
    intervals = [
        (chance.choice(KEYS), random_timestamp(chance), random_timestamp(chance), n)
        for n in range(70)
    ]
    intervals += [
        (key, time, time, 100 + probe_id) for key, time, probe_id in probes[:10]
    ]
    expected = []
    for key, time, probe_id in probes:
        matches = [
            (start, -label)
            for row_key, start, end, label in intervals
            if None not in (key, time, start, end)
            and row_key == key
            and start <= time <= end
        ]
        expected.append((probe_id, -max(matches)[1] if matches else None))
    intervals_df = spark.createDataFrame(
        intervals, "key string, start timestamp, end timestamp, label int"
    )
    joined_df = join_covering(
        create_probes_df(spark, probes),
        intervals_df,
        ["key"],
        "time",
        ("start", "end"),
        "label",
    )
    assert_same_rows(joined_df.select("probe", "label"), expected)


def test_trailing_totals_are_unaffected_by_large_values_outside_window(
    spark, chance, probes
):
    window_size = timedelta(hours=7)
    readings = [
        (chance.choice(KEYS), random_timestamp(chance), chance.random())
        for _ in range(200)
    ]
    readings.append(("hot", EPOCH - timedelta(hours=20), 1e300))
    expected = []
    for key, time, probe_id in probes:
        window_values = [
            value
            for row_key, ts, value in readings
            if None not in (key, time, ts)
            and row_key == key
            and time - window_size <= ts < time
        ]
        expected.append((probe_id, len(window_values), sum(window_values, 0.0)))
    readings_df = spark.createDataFrame(
        readings, "key string, time timestamp, value double"
    )
    totals_df = with_trailing_totals(
        create_probes_df(spark, probes),
        readings_df,
        ["key"],
        "time",
        "value",
        window_size,
    )
    assert_same_rows(totals_df.drop("key", "time"), expected)


def test_medians_ranks_and_fraction_below(spark, numbers):
    numbers = [row for row in numbers if row[2]] + [
        ("even", 0, 1),
        ("even", 1, 4),
        ("one", 0, 3),
    ]
    df = create_values_df(spark, numbers)
    values_by_key = {
        key: [value for k, _, value in numbers if k == key] for key, _, _ in numbers
    }
    assert_same_rows(
        exact_medians(df, ["key"], "value"),
        [
            (key, float(statistics.median(values)))
            for key, values in values_by_key.items()
        ],
    )
    assert_same_rows(
        with_count_rank(df, ["key"], "value", "rank"),
        [
            (*row, 1 + sum(value > row[2] for value in values_by_key[row[0]]))
            for row in numbers
        ],
    )
    assert_same_rows(
        with_fraction_below(df.filter("key IS NOT NULL"), ["key"], "value", "share"),
        [
            (*row, statistics.fmean(value < row[2] for value in values_by_key[row[0]]))
            for row in numbers
            if row[0] is not None
        ],
    )


def test_join_operators_match_native_joins(spark, numbers):
    child_df = create_values_df(spark, numbers)
    parent_df = spark.createDataFrame(
        [("hot", 1), ("", 2), (None, 3), ("alone", 4)], "key string, n int"
    )
    assert_same_rows(
        lookup(child_df, parent_df, ["key"]),
        child_df.join(parent_df, "key", "left").collect(),
    )
    expected_df = parent_df.join(child_df, "key", "left")
    assert_same_rows(
        join_children(parent_df, child_df, ["key"]).select(expected_df.columns),
        expected_df.collect(),
    )
    other_df = child_df.toDF("key", "other_at", "other_value").filter("other_at < 60")
    assert_same_rows(
        join_many_to_many(child_df, other_df, ["key"]),
        child_df.join(other_df, "key").collect(),
    )


def test_cooccurrence_counts_with_skewed_basket_sizes(spark, chance):
    basket_items = [
        (chance.choice([0, chance.randrange(30)]), chance.randrange(27))
        for _ in range(200)
    ]
    baskets = [
        sorted({item for b, item in basket_items if b == basket_id})
        for basket_id in range(30)
    ]
    expected = Counter(pair for items in baskets for pair in combinations(items, 2))
    counts_df = count_cooccurrences(
        spark.createDataFrame(basket_items, "b int, i int"), "b", "i"
    )
    assert_same_rows(counts_df, [(*pair, count) for pair, count in expected.items()])


def test_connected_components_handles_long_chains_and_high_degree_values(spark):
    chain = random.Random(3).sample(range(200), 200)
    memberships = [
        (item, pos + offset) for pos, item in enumerate(chain) for offset in (0, 1)
    ]
    memberships += [(item, -1) for item in range(1000, 1300)] + [(5000, -2), (5000, -2)]
    components_df = connected_components(
        spark.createDataFrame(memberships, "item int, value int"),
        "item",
        "value",
        "least",
    )
    expected = [(item, 0) for item in range(1, 200)] + [
        (item, 1000) for item in range(1001, 1300)
    ]
    assert_same_rows(components_df, expected)
