"""Check Spark physical plans for scan pruning, shuffle counts and single-task bottlenecks."""

import re

import pytest

from marketloom import Warehouse, plans
from marketloom.sources.catalog import PRICES

QUERIES = plans.get_queries()
ANALYSIS_QUERY_NAMES = [
    name
    for name, query in QUERIES.items()
    if re.search("screens|research|fundamentals", query.__module__)
]


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def as_if_large(setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.maxMetadataStringLength", "2000")


@pytest.fixture(scope="module")
def by_year(spark, sample_market):
    warehouse = Warehouse(spark, sample_market, buckets=2).working_copy()
    warehouse.create_tables([PRICES])
    return warehouse.root


@pytest.mark.parametrize(
    ("name", "column"),
    [("price_change_screen", "close"), ("volume_surge_screen", "volume")],
)
def test_screen_uses_single_scan_with_column_and_partition_pruning(
    spark, by_year, name, column
):
    plan = get_physical_plan(QUERIES[name](spark, by_year))
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert re.search(r"PartitionFilters: \[[^\]]*year#\d+ >= 2025", plan)
    assert re.search(r"PushedFilters: \[[^\]]*dt,2025-11-17", plan)
    assert re.search(rf"ReadSchema: struct<ticker:string,dt:date,{column}:\w+>", plan)


def test_ticker_lookup_uses_predicate_pushdown_without_shuffle(spark, by_year):
    plan = get_physical_plan(QUERIES["recent_prices"](spark, by_year, "zqvx"))
    assert (
        "EqualTo(ticker,ZQVX)" in plan
        and "TakeOrderedAndProject" in plan
        and "Exchange" not in plan
    )
    assert re.search(r"PartitionFilters: \[[^\]]*bucket#\d+ = [01]", plan)


@pytest.mark.parametrize(
    ("source", "pruned"),
    [
        ("fact_price_daily WHERE ticker = :ticker", r"bucket#\d+ = [01]"),
        ("fact_price_daily WHERE dt = '2025-11-17'", r"year#\d+ <=> 2025"),
        ("fact_price_daily_partitioned WHERE year > 2023", r"year#\d+ > 2023"),
    ],
)
def test_sql_over_views_prunes_partitions(
    spark, by_year, sample_market, source, pruned
):
    statement = f"SELECT * FROM {source}"
    partitioned_df, baseline_df = (
        QUERIES["sql_over_views"](spark, root, statement)
        for root in (by_year, sample_market)
    )
    assert re.search(
        rf"PartitionFilters: \[[^\]]*{pruned}", get_physical_plan(partitioned_df)
    )
    assert partitioned_df.count() == baseline_df.count() > 0


def test_peer_revenue_semi_joins_facts_before_aggregation(spark, sample_market):
    plan = get_physical_plan(QUERIES["peer_revenue"](spark, sample_market))
    assert re.search(
        r"(?s)HashAggregate\(keys=\[accn#\d+\], functions=\[partial_max.*Join \[accn[^\n]*LeftSemi",
        plan,
    )


def test_daily_feature_ranking_avoids_price_rescan_and_join_on_values(
    spark, sample_market
):
    plan = get_physical_plan(QUERIES["daily_features"](spark, sample_market))
    assert PRICES.name not in plan and not re.search(r"Join \[[^\]]*return_20", plan)


def test_concept_lookup_prunes_to_one_year(spark, sample_market):
    plan = get_physical_plan(QUERIES["partitioned_fact_store"](spark, sample_market))
    assert re.search(r"PartitionFilters: \[[^\]]*year#\d+ = 2024", plan)


@pytest.mark.parametrize(
    "name", ["recent_prices_by_ticker", "price_summary", "top_movers"]
)
def test_top_n_applies_window_group_limit_before_shuffle(spark, by_year, name):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_physical_plan(QUERIES[name](spark, by_year))
    )


@pytest.mark.parametrize(
    "name",
    [
        "moving_average",
        "moving_average_crossings",
        "exponential_moving_average",
        "split_events",
        "price_summary",
    ],
)
def test_ticker_windows_share_one_shuffle(spark, by_year, name):
    assert get_physical_plan(QUERIES[name](spark, by_year)).count("Exchange") == 1


def test_key_check_uses_salted_two_stage_aggregation(spark, tiny_market):
    *branches, _ = get_physical_plan(
        QUERIES["offending_keys"](spark, tiny_market)
    ).split("FileScan")
    assert len(branches) == 8
    for branch in branches:
        _, final_shuffle, salted_shuffle = branch.split("Exchange")
        assert (
            re.search(r"input_partition#\d+, \d+\), REPARTITION_BY_NUM", salted_shuffle)
            and "Aggregate" not in salted_shuffle
        )
        assert "REPARTITION_BY_NUM" in final_shuffle and "Aggregate" in final_shuffle


@pytest.mark.parametrize(
    "name",
    ["decode_price_payloads", "decode_profile_payloads", "flatten_company_facts"],
)
def test_json_is_parsed_once(spark, sample_market, name):
    assert (
        get_physical_plan(QUERIES[name](spark, sample_market)).count("from_json") == 1
    )


@pytest.mark.parametrize("name", ANALYSIS_QUERY_NAMES)
def test_analysis_queries_avoid_cross_joins_and_python_udfs(spark, tiny_market, name):
    plan = get_physical_plan(QUERIES[name](spark, tiny_market))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    for join_keys in re.findall(r"BroadcastHashJoin \[.*?\], \[(.*?)\]", plan):
        assert re.match(
            "dt|start_date|month_start", join_keys
        ), "only frames that the calendar bounds are broadcast"
