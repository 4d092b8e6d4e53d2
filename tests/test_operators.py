"""Compare iterative and order-dependent operators with brute-force results on edge cases rare in flight data."""

from datetime import datetime, timedelta
from itertools import groupby, pairwise
from random import Random
from statistics import stdev

import pytest

from tests.building import table
from tests.comparing import assert_rows_equal
from tierlake.operators.distributions import correlations
from tierlake.operators.graph import earliest_arrivals, hop_counts, page_rank
from tierlake.operators.profile import describe
from tierlake.operators.sequences import collapse_runs, daily_overlap_peaks

START = datetime(1969, 12, 29)
HOUR = timedelta(hours=1)


@pytest.mark.parametrize("block", [HOUR, 5 * HOUR, timedelta(days=1000)])
def test_collapse_runs_is_independent_of_block_size(spark, block):
    rng, events, expected = Random(2), [], []
    for key in "ab":
        colours = [
            colour
            for colour in rng.choices([0, 1, None], k=30)
            for _ in range(rng.choice([1, 1, 2, 12]))
        ]
        key_events = [
            (key, START + n * HOUR, colour, n) for n, colour in enumerate(colours)
        ]
        runs = [list(run) for _, run in groupby(key_events, lambda event: event[2])]
        next_starts = [run[0][1] for run in runs[1:]] + [None]
        for run, next_start in zip(runs, next_starts):
            expected.append(
                (
                    key,
                    run[0][1],
                    run[-1][1],
                    len(run),
                    sum(event[3] for event in run),
                    next_start,
                )
            )
        events += key_events
    df = table(
        spark,
        "key string, at timestamp_ntz, colour int, n int",
        rng.sample(events, len(events)),
    )
    runs_df = collapse_runs(
        df,
        "key",
        "at",
        lambda a, b: a["colour"].eqNullSafe(b["colour"]),
        ["n"],
        2,
        block,
    )
    assert_rows_equal(
        runs_df.select("key", "first.at", "last.at", "n_events", "n", "next_start"),
        [run for run in expected if run[3] > 1],
    )


def test_overlap_peaks_include_open_intervals_from_previous_days(spark):
    rng = Random(3)
    starts = [START + rng.randrange(150) * HOUR for _ in range(80)]
    intervals = [
        ("a", start, start + rng.choice([1, 2, 24, 70]) * HOUR) for start in starts
    ]
    expected = []
    for day, daily_starts in groupby(sorted(starts), datetime.date):
        overlaps = [
            (sum(begin <= ts < end for _, begin, end in intervals), ts)
            for ts in daily_starts
        ]
        expected.append(
            ("a", day, len(overlaps), *max(overlaps, key=lambda overlap: overlap[0]))
        )
    df = table(
        spark, "key string, begin timestamp_ntz, finish timestamp_ntz", intervals
    )
    assert_rows_equal(daily_overlap_peaks(df, "key", "begin", "finish"), expected)


@pytest.mark.parametrize(
    "edges",
    [
        [(1, 2, 3), (1, 3, 1), (2, 1, 1), (4, 3, 2), (4, 5, 2)],
        [(1, 2, 1), (2, 3, 1), (3, 2, 5)],
    ],
)
def test_page_rank_with_and_without_dangling_nodes(spark, work, edges):
    nodes = {node for edge in edges for node in edge[:2]}
    out_weights = {
        node: sum(weight for src, _, weight in edges if src == node) for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(7):
        base = (
            0.15 + 0.85 * sum(scores[node] for node in nodes if not out_weights[node])
        ) / len(nodes)
        scores = {
            v: base
            + sum(0.85 * scores[s] * w / out_weights[s] for s, d, w in edges if d == v)
            for v in nodes
        }
    assert_rows_equal(
        page_rank(
            table(spark, "src int, dst int, weight bigint", edges), work, iterations=7
        ),
        scores.items(),
    )


def test_hop_counts_on_long_cycle(spark, work):
    size = 70
    edges = table(
        spark,
        "src int, dst int",
        [(n, (n + 1) % size) for n in range(size)] + [(0, 0), (0, 1)],
    )
    assert_rows_equal(
        hop_counts(edges, work),
        [(a, b, (b - a) % size) for a in range(size) for b in range(size) if a != b],
    )


def test_earliest_arrivals_prefers_faster_multi_hop_route_to_direct_flight(spark, work):
    legs = [
        (a, b, START + 2 * n * HOUR, START + (2 * n + 1) * HOUR)
        for n, (a, b) in enumerate(pairwise("ABCDEFGH"))
    ]
    slow_direct = ("A", "H", START, START + 99 * HOUR)
    departs_before_start = ("A", "X", START - HOUR, START)
    missed_connection = (
        "B",
        "Y",
        START + 2 * HOUR - timedelta(microseconds=1),
        START + 3 * HOUR,
    )
    return_flight = ("B", "A", START + 5 * HOUR, START + 6 * HOUR)
    schema = "src string, dst string, departure timestamp_ntz, arrival timestamp_ntz"
    timetable = table(
        spark,
        schema,
        [*legs, slow_direct, departs_before_start, missed_connection, return_flight],
    )
    assert_rows_equal(
        earliest_arrivals(timetable, work, "A", START, HOUR),
        [(b, arrival) for _, b, _, arrival in legs],
    )


def test_describe_handles_strings_nan_and_large_integers(spark):
    nan, large_id = float("nan"), 2**62
    rows = [
        ("10", 1.0, large_id, None),
        ("9", nan, large_id + 1, None),
        ("x", 3.0, large_id + 2, None),
    ]
    assert_rows_equal(
        describe(table(spark, "`a.text` string, x double, id bigint, never int", rows)),
        [
            ("a.text", 3, 9.5, 0.5**0.5, None, None, "10", "x"),
            ("x", 3, nan, nan, 1.0, nan, None, None),
            (
                "id",
                3,
                float(large_id),
                1.0,
                float(large_id),
                float(large_id),
                None,
                None,
            ),
            ("never", 0, None, None, None, None, None, None),
        ],
    )


def test_correlation_is_null_for_constant_column(spark):
    df = table(
        spark, "a int, b int, c double", [(n, -2 * n, 0.1) for n in range(49)]
    ).repartition(7)
    assert_rows_equal(
        correlations(df, "cab"),
        [("a", "b", 49, -1.0), ("a", "c", 49, None), ("b", "c", 49, None)],
    )


@pytest.mark.parametrize("step", [1, -1])
def test_grouped_stddev_is_numerically_stable_across_magnitudes(spark, step):
    groups = {
        "low": [1, 2, 3],
        "high": [2**62 - 1, 2**62, 2**62 + 4],
        None: [-(2**63), 2**63 - 1],
    }
    rows = [(name, value) for name, values in groups.items() for value in values][
        ::step
    ]
    stats_df = describe(table(spark, "origin string, id bigint", rows), by=["origin"])
    assert_rows_equal(
        stats_df.select("origin", "stddev"),
        [(name, stdev(values)) for name, values in groups.items()],
    )
