"""Data quality audits of raw bars and key integrity checks on warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from marketloom.jobs.integrity import (
    check_unique_keys,
    get_foreign_keys,
    get_raw_bar_key,
    get_unique_keys,
)
from marketloom.operators import integrity, quality
from marketloom.plans import sql_parts as sql
from marketloom.sources.catalog import (
    CONCEPTS,
    ENTITIES,
    FILINGS,
    NUMERIC_FACTS,
    PRICES,
    RAW_BARS,
    UNITS,
)
from marketloom.sources.warehouse import Warehouse


def bar_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw bars with missing or invalid values per ticker."""
    return quality.bar_quality_report(Warehouse(spark, folder).read(RAW_BARS))


BAR_QUALITY_REPORT_SQL = f"""
    SELECT ticker, count(*) AS row_count, count(DISTINCT dt) AS distinct_days, count(*) - count(dt) AS bad_dates,
           count(*) - count(open + high + low + close + adj_close) AS null_prices,
           count(*) FILTER (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR adj_close <= 0) AS nonpositive_prices,
           count(*) FILTER (high < low OR high < open OR high < close OR low > open OR low > close) AS out_of_range,
           count(*) FILTER (volume IS NULL OR volume < 0) AS bad_volumes
    FROM {sql.FILE_BARS} GROUP BY ticker
"""


def approx_landing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct ticker and bar counts per year across the overlapping landed files."""
    return quality.approx_landing_summary(Warehouse(spark, folder).read(RAW_BARS))


EXACT_LANDING_SUMMARY_SQL = f"""
    SELECT year(dt)::INT AS year, count(*) AS total_rows, min(dt) AS earliest_date, max(dt) AS latest_date,
           count(DISTINCT ticker) AS num_tickers, count(DISTINCT (ticker, dt)) AS num_bars
    FROM {sql.FILE_BARS} WHERE dt IS NOT NULL GROUP BY 1
"""


def load_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report how loading the landed files would change each ticker's rows, without modifying any table."""
    warehouse = Warehouse(spark, folder)
    return quality.load_change_audit(warehouse.read(RAW_BARS), warehouse.prices())


LOAD_CHANGE_AUDIT_SQL = f"""
    WITH incoming AS {sql.DEDUPLICATED_BARS}
    SELECT ticker, count(*) FILTER (kind = 1) AS inserted, count(*) FILTER (kind = 2) AS changed,
           count(*) FILTER (kind = 3) AS unchanged, count(*) FILTER (kind = 4) AS untouched
    FROM (
        SELECT ticker, 1 AS kind FROM incoming ANTI JOIN fact_price_daily USING (ticker, dt)
        UNION ALL
        SELECT ticker, 2 FROM (FROM incoming EXCEPT FROM fact_price_daily) SEMI JOIN fact_price_daily USING (ticker, dt)
        UNION ALL
        SELECT ticker, 3 FROM (FROM incoming INTERSECT FROM fact_price_daily)
        UNION ALL
        SELECT ticker, 4 FROM fact_price_daily ANTI JOIN incoming USING (ticker, dt)
    ) GROUP BY ticker
"""


def bar_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return bars whose close or volume the vendor revised between deliveries."""
    return quality.bar_revisions(Warehouse(spark, folder).read(RAW_BARS))


BAR_REVISIONS_SQL = f"""
    WITH delivered AS (
        FROM {sql.accepted(sql.FILE_BARS)}
        QUALIFY row_number() OVER (PARTITION BY ticker, dt, landed_at ORDER BY {sql.BAR_TIEBREAK_ORDER}) = 1
    ),
    compared AS (
        SELECT *, (close IS DISTINCT FROM lag(close) OVER w OR volume IS DISTINCT FROM lag(volume) OVER w)
                  AND row_number() OVER w > 1 AS revised
        FROM delivered WINDOW w AS (PARTITION BY ticker, dt ORDER BY landed_at)
    )
    SELECT ticker, dt, count(*) AS versions, count(*) FILTER (revised) AS revisions,
           first(close ORDER BY landed_at) AS first_close, last(close ORDER BY landed_at) AS last_close,
           first(volume ORDER BY landed_at) AS first_volume, last(volume ORDER BY landed_at) AS last_volume
    FROM compared GROUP BY ticker, dt HAVING revisions > 0
"""


def _get_unique_keys(warehouse: Warehouse) -> list[integrity.UniqueKey]:
    table_keys = get_unique_keys(
        warehouse, (PRICES, ENTITIES, FILINGS, CONCEPTS, UNITS, NUMERIC_FACTS)
    )
    return [*table_keys, get_raw_bar_key(warehouse.read(RAW_BARS))]


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count null and duplicate keys in the warehouse tables and raw bars, and report the offending values."""
    warehouse = Warehouse(spark, folder)
    return check_unique_keys(_get_unique_keys(warehouse), warehouse.working_copy())


_LANDED_KEYS = f"""(
    SELECT if(ends_with(file_name, '.parquet'), upper(left(file_name, -8)), NULL) AS ticker,
           {sql.parse_iso_date("left(date, 10)")} AS dt
    FROM raw_bars
)"""
_KEY_COUNTS = {
    f"'{table}' AS table_name, '{key}' AS key_name": f"""(
        SELECT to_json(struct_pack({key}))::VARCHAR AS key_value,
               {" OR ".join(f"{column} IS NULL" for column in key.split(","))} AS has_null, count(*) AS occurrences
        FROM {_LANDED_KEYS if table == "raw_bars" else table} GROUP BY {key}
    )"""
    for table, key in [
        ("fact_price_daily", "ticker,dt"),
        ("dim_entity", "cik"),
        ("dim_filing", "accn"),
        ("dim_concept", "concept_id"),
        ("dim_unit", "unit_id"),
        ("dim_unit", "unit_key"),
        ("fact_numeric", "fact_id"),
        ("raw_bars", "ticker,dt"),
    ]
}
KEY_VIOLATIONS_SQL = " UNION ALL ".join(f"""
    SELECT {label}, coalesce(sum(occurrences), 0)::BIGINT AS row_count,
           coalesce(sum(occurrences) FILTER (has_null), 0)::BIGINT AS null_key_rows,
           count(*) FILTER (NOT has_null AND occurrences > 1) AS repeated_keys,
           coalesce(sum(occurrences - 1) FILTER (NOT has_null), 0)::BIGINT AS surplus_rows
    FROM {counts}
    """ for label, counts in _KEY_COUNTS.items())


def offending_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the null and duplicate key values counted by ``key_violations``."""
    return integrity.offending_keys(_get_unique_keys(Warehouse(spark, folder)))


OFFENDING_KEYS_SQL = " UNION ALL ".join(f"""
    SELECT {label}, key_value, occurrences, if(has_null, 'null_key', 'repeated_key') AS status
    FROM {counts} WHERE has_null OR occurrences > 1
    """ for label, counts in _KEY_COUNTS.items())


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return star schema rows whose foreign key has no matching parent row."""
    return integrity.orphan_keys(get_foreign_keys(Warehouse(spark, folder)))


ORPHAN_KEYS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{child}.{column}' AS relation, {child_key}::VARCHAR AS child_key, {column}::VARCHAR AS missing_key
    FROM {child} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {parent})
    """
    for child, child_key, column, parent in [
        ("dim_filing", "accn", "cik", "dim_entity"),
        ("fact_numeric", "fact_id", "accn", "dim_filing"),
        ("fact_numeric", "fact_id", "concept_id", "dim_concept"),
        ("fact_numeric", "fact_id", "unit_id", "dim_unit"),
    ]
)
