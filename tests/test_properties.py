"""Tests for invariants that hold for any input and session configuration."""

from hypothesis import given, settings
from hypothesis import strategies as st

from marketloom import Warehouse
from marketloom.operators.screens import PriceMove, price_change_screen
from marketloom.plans import filings, loading, research, streams, universe
from marketloom.sources import storage
from marketloom.sources.catalog import NUMERIC_FACTS
from tests.builders import day, frame, prices, series
from tests.comparison import assert_matches_sql, assert_rows_equal

property_test_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)

FACT_COLUMNS = ("fact_id", "cik", "period_end", "value")
FACT_VALUES = st.tuples(
    *map(st.sampled_from, [[None, 1, 2], [None, day(0), day(400)], [None, 0.0, 1.5]])
)
CLOSES = st.sampled_from([None, -1.0, 0.0, 1.0, 1.1, 2.0])


@property_test_settings
@given(
    st.lists(st.dictionaries(st.integers(0, 5), FACT_VALUES), min_size=2, max_size=3)
)
def test_upsert_matches_dict_update_semantics(spark, batches):
    table, expected = (
        Warehouse(spark, storage.new_folder_path(spark), buckets=2).table(
            NUMERIC_FACTS
        ),
        {},
    )
    for batch in batches:
        rows = [
            dict(zip(FACT_COLUMNS, (key, *values))) for key, values in batch.items()
        ]
        table.upsert(frame(spark, NUMERIC_FACTS, rows))
        expected |= batch
    assert_rows_equal(
        table.read().select(*FACT_COLUMNS),
        [(key, *values) for key, values in expected.items()],
    )


@property_test_settings
@given(
    st.lists(st.tuples(CLOSES, CLOSES), min_size=5),
    st.lists(st.floats(-3, 3), min_size=4, max_size=4),
)
def test_widening_a_band_only_adds_rows(spark, closes, bounds):
    prices_df = prices(
        spark, *[series(f"T{i}", close=pair) for i, pair in enumerate(closes)]
    )
    lowest, low, high, highest = sorted(bounds)
    move = PriceMove(day(0), day(1))
    narrow, wide = (
        set(price_change_screen(prices_df, move, band).collect())
        for band in [(low, high), (lowest, highest)]
    )
    assert narrow <= wide


def test_results_do_not_depend_on_session_settings(spark, setting, odd_market):
    setting("spark.sql.session.timeZone", "Pacific/Chatham")
    setting("spark.sql.ansi.enabled", "false")
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.shuffle.partitions", "7")
    sql_by_query = {
        universe.file_freshness: universe.FILE_FRESHNESS_SQL,
        loading.refresh_prices: loading.REFRESH_PRICES_SQL,
        research.daily_features: research.DAILY_FEATURES_SQL,
        filings.upsert_filings: filings.UPSERT_FILINGS_SQL,
        streams.stream_fetch_outcomes: streams.FETCH_OUTCOMES_SQL,
    }
    for query, statement in sql_by_query.items():
        assert_matches_sql(query(spark, odd_market), statement, odd_market)
