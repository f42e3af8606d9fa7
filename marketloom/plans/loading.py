"""Plans for loading vendor responses and raw price files into the price table."""

from pyspark.sql import DataFrame, SparkSession

from marketloom.functions.dates import Day
from marketloom.jobs import prices as jobs
from marketloom.operators import price_responses, raw_bars
from marketloom.operators.price_responses import HISTORY_START
from marketloom.plans import sql_parts as sql
from marketloom.plans.standard import RUN_DAY
from marketloom.plans.universe import PRICE_WORKLIST_SQL
from marketloom.sources.catalog import (
    LISTINGS,
    PRICE_HISTORIES,
    PRICE_RESPONSES,
    PRICES,
    RAW_BARS,
)
from marketloom.sources.warehouse import Warehouse

RESPONSE_OUTCOMES_SQL = f"""
    SELECT response_id, upper(ticker) AS ticker, fetched_at, status, json_extract(payload, '$[*]') AS bars,
           CASE WHEN status IS NULL THEN 'timeout'
                WHEN status <> 200 THEN 'http_error'
                WHEN payload IS NULL THEN 'malformed'
                WHEN len(bars) = 0 THEN 'empty'
                WHEN list_distinct(json_type(payload, '$[*]')) <> ['OBJECT'] THEN 'malformed'
                ELSE 'ok' END AS outcome
    FROM (SELECT DISTINCT *, {sql.json_of_type("body", "ARRAY")} AS payload FROM price_responses)
"""
RESPONSE_BARS_SQL = f"""
    SELECT response_id, position, ticker, fetched_at AS landed_at, bar ->> '$.date' AS date,
           {sql.parse_iso_date("left(date, 10)")} AS dt,
           {sql.json_number("bar", "open")} AS open, {sql.json_number("bar", "high")} AS high,
           {sql.json_number("bar", "low")} AS low, {sql.json_number("bar", "close")} AS close,
           {sql.json_number("bar", "adjClose")} AS adj_close, {sql.json_integer("bar", "volume")} AS volume,
           {sql.json_number("bar", "divCash")} AS divcash
    FROM (
        SELECT response_id, ticker, fetched_at, unnest(bars) AS bar, (generate_subscripts(bars, 1) - 1)::INT AS position
        FROM ({RESPONSE_OUTCOMES_SQL}) WHERE outcome = 'ok'
    )
"""


def decode_price_payloads(
    spark: SparkSession, folder: str, start: Day = HISTORY_START, end: Day | None = None
) -> DataFrame:
    """Parse successful price responses into typed bars within the given date range."""
    return price_responses.decode_price_payloads(
        Warehouse(spark, folder).read(PRICE_RESPONSES), start, end
    )


DECODE_PRICE_PAYLOADS_SQL = f"""
    SELECT response_id, position, {sql.PRICE_COLUMNS} FROM ({RESPONSE_BARS_SQL}) WHERE dt >= '2000-01-01'
"""


def failing_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Return tickers whose latest price requests failed, as candidates to retry or remove from the listings."""
    return price_responses.failing_tickers(
        Warehouse(spark, folder).read(PRICE_RESPONSES)
    )


FAILING_TICKERS_SQL = f"""
    SELECT ticker, last_success_at, count(*) AS failures, max(fetched_at) AS last_attempt_at,
           last(outcome ORDER BY fetched_at, response_id) AS last_outcome,
           last(status ORDER BY fetched_at, response_id) AS last_status
    FROM (
        SELECT *, max(fetched_at) FILTER (outcome = 'ok') OVER (PARTITION BY ticker) AS last_success_at
        FROM ({RESPONSE_OUTCOMES_SQL})
        QUALIFY bool_and(outcome <> 'ok') OVER (PARTITION BY ticker ORDER BY fetched_at DESC, response_id DESC)
    ) GROUP BY 1, 2
"""


def land_price_history(
    spark: SparkSession, folder: str, start: Day = HISTORY_START
) -> DataFrame:
    """Save each ticker's latest successful response as its raw price history and return the saved bars."""
    source = Warehouse(spark, folder)
    warehouse = source.working_copy()
    jobs.land_price_history(source.read(PRICE_RESPONSES), warehouse, start)
    return warehouse.read(PRICE_HISTORIES).drop("landed_at", "other_fields")


LATEST_HISTORIES_SQL = f"""(
    FROM ({RESPONSE_BARS_SQL}) WHERE dt IS NULL OR dt >= '2000-01-01'
    QUALIFY rank() OVER (PARTITION BY ticker ORDER BY landed_at DESC, response_id DESC) = 1
)"""
LAND_PRICE_HISTORY_SQL = f"""
    SELECT ticker, date, open, high, low, close, adj_close AS adjclose, volume, divcash FROM {LATEST_HISTORIES_SQL}
"""


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write a report of each raw file's load status, log the totals, and return the report."""
    source = Warehouse(spark, folder)
    return jobs.write_load_report(
        raw_bars.load_report(source.read(RAW_BARS)), source.working_copy()
    ).rows


LOAD_REPORT_SQL = f"""
    SELECT file_name, landed_at, ticker, count(*) AS row_count, count(*) - count(dt) AS bad_rows,
           if(bad_rows > 0, 'rejected', 'loaded') AS status
    FROM {sql.FILE_BARS} GROUP BY 1, 2, 3
"""


def conform_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return all rows from the raw price files with a ticker, a date and the price table's column names."""
    return raw_bars.conform_bars(Warehouse(spark, folder).read(RAW_BARS))


CONFORM_BARS_SQL = f"SELECT * FROM {sql.FILE_BARS}"


def load_price_table(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert bars from the raw files that pass validation and return the price table."""
    source = Warehouse(spark, folder)
    warehouse = source.working_copy()
    jobs.load_price_table(source.read(RAW_BARS, missing_ok=True), warehouse)
    jobs.get_price_table_status(warehouse)
    return warehouse.read(PRICES)


LOAD_PRICE_TABLE_SQL = sql.upsert(
    sql.DEDUPLICATED_BARS, "fact_price_daily", "ticker, dt"
)


def refresh_prices(
    spark: SparkSession, folder: str, run_day: Day = RUN_DAY
) -> DataFrame:
    """Run the daily price refresh end to end and return the price table."""
    source = Warehouse(spark, folder)
    warehouse = source.working_copy()
    raw_bars_df = source.read(RAW_BARS, missing_ok=True)
    jobs.refresh_prices(
        source.read(LISTINGS),
        source.read(PRICE_RESPONSES),
        raw_bars_df,
        warehouse,
        run_day,
    )
    return warehouse.read(PRICES)


REFRESH_PRICES_SQL = f"""
    WITH fetched AS (FROM {LATEST_HISTORIES_SQL} SEMI JOIN ({PRICE_WORKLIST_SQL}) USING (ticker)),
    files AS (
        FROM {sql.FILE_BARS} ANTI JOIN fetched USING (ticker)
        UNION ALL SELECT ticker || '.parquet', landed_at, {sql.PRICE_COLUMNS} FROM fetched
    )
    {sql.upsert(sql.deduplicate_bars(sql.accepted("files")), "fact_price_daily", "ticker, dt")}
"""
