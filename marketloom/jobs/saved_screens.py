"""Query screen results saved as CSV by this library or another tool."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from marketloom.sources.exports import read_result_csv
from marketloom.sources.views import run_sql
from marketloom.sources.warehouse import Warehouse

SAVED_SCREEN_VIEW = "saved_screen"

# Example user query: daily bars for a price screen's top gainers, through the screen's end date.
TOP_GAINERS_SQL = f"""
    WITH leaders AS (
        SELECT * FROM {SAVED_SCREEN_VIEW} WHERE pct_change >= :min_change ORDER BY pct_change DESC, ticker LIMIT :leaders
    )
    SELECT rank, ticker, pct_change, dt, close, volume,
           try_divide(close - start_price, start_price) AS change_from_start
    FROM (SELECT *, row_number() OVER (ORDER BY pct_change DESC, ticker) AS rank FROM leaders)
    JOIN fact_price_daily_partitioned USING (ticker)
    WHERE year >= year(:since) AND dt BETWEEN :since AND end_date
"""


def query_saved_screen(
    warehouse: Warehouse,
    path: str,
    parameters: Mapping[str, Any],
    statement: str = TOP_GAINERS_SQL,
) -> DataFrame:
    """Register the CSV file or folder at ``path`` as the ``saved_screen`` temp view and run ``statement``.

    Warehouse tables are also available. The default statement takes the parameters ``min_change``, ``leaders``
    and ``since``.
    """
    read_result_csv(warehouse.spark, path).createOrReplaceTempView(SAVED_SCREEN_VIEW)
    return run_sql(warehouse, statement, parameters)
