"""Test operators that partition large groups against brute-force results."""

import itertools
import random
import statistics

import numpy as np
import pytest

from marketloom.operators.components import connected_components
from marketloom.operators.correlations import peer_correlations
from marketloom.operators.ranking import exact_median, with_rank
from marketloom.sources.catalog import ENTITIES
from tests.builders import frame, prices, series
from tests.comparison import assert_rows_equal

RNG = random.Random(1)
GROUPS = {
    "wide": [RNG.gauss(0, 1) * 10 ** RNG.randint(-200, 200) for _ in range(301)],
    "narrow": [1 + RNG.random() * 1e-9 for _ in range(200)],
    "tied": [RNG.choice([-1.0, -0.0, 0.0, 0.0, 1.0, None]) for _ in range(400)],
    "far apart": [-8.0, 5e-324, 1e300, 1.7e308],
    "two halves": [1.0] * 50 + [2.0] * 50,
    "single": [3.0],
    "nulls": [None, None],
    **{f"pair {index}": [1.0, 2.0] for index in range(100)},
}


@pytest.fixture(
    params=[1, 7, 60], ids=lambda num_partitions: f"{num_partitions} ranges"
)
def grouped(spark, setting, request):
    setting("spark.sql.shuffle.partitions", request.param)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(name, value) for name, values in GROUPS.items() for value in values]
    return spark.createDataFrame(rows, "name string, value double")


def test_with_rank_matches_brute_force(grouped):
    expected = [
        (
            name,
            value,
            (
                None
                if value is None
                else 1 + sum(other > value for other in values if other is not None)
            ),
        )
        for name, values in GROUPS.items()
        for value in values
    ]
    assert_rows_equal(with_rank(grouped, ["name"], "value", "rank"), expected)


def test_exact_median_matches_brute_force(grouped):
    non_null_groups = {
        name: [value for value in values if value is not None]
        for name, values in GROUPS.items()
    }
    expected = {
        name: statistics.median(values)
        for name, values in non_null_groups.items()
        if values
    }
    assert (
        dict(exact_median(grouped, ["name"], "value", "median").collect()) == expected
    )
    global_median = statistics.median(itertools.chain(*non_null_groups.values()))
    assert exact_median(grouped, [], "value", "median").first().median == global_median


def test_connected_components_on_long_chain_star_and_cycle(spark):
    chain = [(node, node + 1) for node in range(600)]
    star = [(1000, leaf) for leaf in range(1001, 1300)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (2000, 2000)]
    edges_df = spark.createDataFrame(
        [*chain, *star, *cycle, (3000, 3000)], "node long, neighbour long"
    )
    nodes_by_component = {}
    for node, component in connected_components(edges_df).collect():
        nodes_by_component.setdefault(component, []).append(node)
    expected = [list(range(601)), list(range(1000, 1300)), [2000, 2001, 2002]]
    assert sorted(map(sorted, nodes_by_component.values())) == expected


@pytest.mark.parametrize("block_size", [1, 4, 1000])
def test_correlations_are_independent_of_block_size(spark, block_size):
    rng = random.Random(2)
    closes = {
        f"T{index}": {
            day: rng.uniform(9, 11)
            for day in range(rng.randrange(300), 320)
            if rng.random() < 0.9
        }
        for index in range(11)
    }
    closes["TWIN"] = closes["T1"]
    # This ticker has a constant, nonzero return over the days it shares with most peers.
    closes["DOUBLING"] = {-2: 5.0, -1: 1.0} | {
        day: 2.0 ** (day + 1) for day in range(320)
    }
    returns = {
        ticker: {
            day: history[day] / history[prev_day] - 1
            for prev_day, day in itertools.pairwise(history)
        }
        for ticker, history in closes.items()
    }
    expected = []
    for ticker, ticker_returns in returns.items():
        peers = []
        for peer, peer_returns in returns.items():
            pairs = np.array(
                [
                    (ticker_returns[day], peer_returns[day])
                    for day in ticker_returns.keys() & peer_returns.keys()
                ]
            )
            if peer != ticker and len(pairs) >= 30 and np.ptp(pairs, axis=0).all():
                peers.append((peer, len(pairs), float(np.corrcoef(pairs.T)[0, 1])))
        top_peers = sorted(peers, key=lambda entry: (-round(entry[2], 12), entry[0]))[
            :3
        ]
        expected += [(ticker, rank, *entry) for rank, entry in enumerate(top_peers, 1)]

    prices_df = prices(
        spark,
        *[
            series(ticker, history, adj_close=history.values())
            for ticker, history in closes.items()
        ],
    )
    entities_df = frame(
        spark,
        ENTITIES,
        [(cik, ticker, None, "Semi") for cik, ticker in enumerate(closes)],
    )
    assert_rows_equal(
        peer_correlations(prices_df, entities_df, 3, 30, block_size), expected
    )


def test_correlation_is_numerically_stable_for_near_constant_returns_at_min_days(spark):
    noise = np.array([0, 1, 3, 2]) * 1e-9
    closes = {"A": np.cumprod([1, *(1.7 + noise)]), "B": np.array([1, 2, 3, 9, 10.0])}
    expected = float(
        np.corrcoef([values[1:] / values[:-1] - 1 for values in closes.values()])[0, 1]
    )
    prices_df = prices(
        spark,
        *[
            series(ticker, adj_close=values.tolist())
            for ticker, values in closes.items()
        ],
    )
    entities_df = frame(
        spark, ENTITIES, [(1, "A", None, "Semi"), (2, "B", None, "Semi")]
    )
    result_df = peer_correlations(prices_df, entities_df, min_days=4)
    assert_rows_equal(
        result_df, [("A", 1, "B", 4, expected), ("B", 1, "A", 4, expected)]
    )
