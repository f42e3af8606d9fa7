"""Shared DuckDB SQL expressions and subqueries."""

from collections.abc import Sequence

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
PRICE_COLUMNS = "ticker, dt, open, high, low, close, adj_close, volume"
BAR_TIEBREAK_ORDER = ", ".join(
    f"{name} DESC NULLS LAST" for name in PRICE_COLUMNS.split(", ")[2:]
)


def parse_iso_date(expr: str) -> str:
    """Build an expression that parses a yyyy-mm-dd string as a date, or returns null if it is invalid."""
    is_iso_date = (
        rf"regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND ({expr}) NOT LIKE '0000%'"
    )
    return f"CASE WHEN {is_iso_date} THEN TRY_CAST({expr} AS DATE) END"


def strip_whitespace(expr: str) -> str:
    """Build an expression that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def json_of_type(expr: str, json_type: str) -> str:
    """Build an expression that returns ``expr`` if it is valid JSON of the given type, otherwise null."""
    return f"CASE WHEN json_type(CASE WHEN json_valid({expr}) THEN {expr} END) = '{json_type}' THEN {expr} END"


def json_number(json_expr: str, key: str) -> str:
    """Build an expression that returns the value of ``key`` if it is a JSON number, otherwise null."""
    is_number = f"json_type({json_expr}, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN ({json_expr} ->> '$.{key}')::DOUBLE END"


def json_integer(json_expr: str, key: str) -> str:
    """Build an expression that returns the value of ``key`` if it is a JSON integer, otherwise null."""
    is_integer = f"json_type({json_expr}, '$.{key}') IN ('BIGINT', 'UBIGINT')"
    return (
        f"CASE WHEN {is_integer} THEN TRY_CAST({json_expr} ->> '$.{key}' AS BIGINT) END"
    )


def hash_id(expr: str) -> str:
    """Build an expression for the first 64 bits of the MD5 hash of ``expr``, as a signed integer."""
    unsigned = f"('0x' || left(md5({expr}), 16))::UBIGINT::HUGEINT"
    return f"(({unsigned} + {2**63}) % {2**64} - {2**63})::BIGINT"


def universe(funds: Sequence[str]) -> str:
    """Build a subquery of distinct, normalized tickers from the listings and ``funds``."""
    return f"""(
        SELECT DISTINCT translate(upper({strip_whitespace("symbol")}), '^.', '--') AS ticker
        FROM (SELECT symbol FROM listings UNION ALL SELECT unnest({list(funds)}))
        WHERE ticker <> ''
    )"""


def accepted(file_bars: str) -> str:
    """Build a subquery that keeps only bars from files in which every date is valid."""
    return f"(FROM {file_bars} QUALIFY bool_and(dt IS NOT NULL) OVER (PARTITION BY file_name, landed_at))"


def deduplicate_bars(bars: str) -> str:
    """Build a subquery that keeps the most recently landed bar per ticker and date."""
    return f"""(
        SELECT {PRICE_COLUMNS} FROM {bars}
        QUALIFY row_number() OVER (PARTITION BY ticker, dt ORDER BY landed_at DESC, {BAR_TIEBREAK_ORDER}) = 1
    )"""


def upsert(source: str, target: str, key: str) -> str:
    """Build a query that returns all ``source`` rows, plus the ``target`` rows whose key is not in ``source``."""
    return f"""
        SELECT * EXCLUDE (priority)
        FROM (SELECT *, 1 AS priority FROM {source} UNION ALL SELECT *, 2 FROM {target})
        QUALIFY priority = min(priority) OVER (PARTITION BY {key})
    """


def moving_averages(bars: str) -> str:
    """Build a query for the 20-bar moving average of the closing price."""
    return f"""
        SELECT ticker, dt, close, avg(close) OVER (PARTITION BY ticker ORDER BY dt ROWS 19 PRECEDING) AS ma_20
        FROM {bars}
    """


def volume_ratios(bars: str, recent: tuple[str, str], baseline: tuple[str, str]) -> str:
    """Build a subquery of recent and baseline mean volumes and their ratio, for tickers with a positive baseline."""

    def avg_volume_sql(start: str, end: str) -> str:
        date_filter = f"dt BETWEEN '{start}' AND '{end}'"
        return f"(SELECT ticker, avg(volume) AS mean, count(*) AS days FROM {bars} WHERE {date_filter} GROUP BY 1)"

    return f"""(
        SELECT ticker, recent.mean AS avg_volume_xy, baseline.mean AS avg_volume_zw,
               recent.mean / baseline.mean AS actual_ratio, recent.days AS days_xy, baseline.days AS days_zw
        FROM {avg_volume_sql(*recent)} recent JOIN {avg_volume_sql(*baseline)} baseline USING (ticker)
        WHERE baseline.mean > 0
    )"""


FILE_BARS = f"""(
    SELECT file_name, landed_at, upper(left(file_name, -8)) AS ticker, {parse_iso_date("left(date, 10)")} AS dt,
           open, high, low, close, adjclose AS adj_close, volume
    FROM raw_bars WHERE ends_with(file_name, '.parquet')
)"""
DEDUPLICATED_BARS = deduplicate_bars(accepted(FILE_BARS))

DAILY_RETURNS = """(
    SELECT ticker, dt, adj_close / lag(adj_close) OVER (PARTITION BY ticker ORDER BY dt) - 1 AS r
    FROM fact_price_daily WHERE adj_close > 0
    QUALIFY r IS NOT NULL
)"""
TICKER_COMPANIES = """(
    SELECT ticker, cik, industry FROM dim_entity QUALIFY cik = min(cik) OVER (PARTITION BY ticker)
)"""

VALID_PROFILES = f"""(
    SELECT upper(ticker) AS ticker, profile ->> '$.name' AS name,
           {json_number("profile", "marketCapitalization")} AS market_cap, body, fetched_at, response_id
    FROM (SELECT DISTINCT *, {json_of_type("body", "OBJECT")} AS profile FROM profile_responses WHERE status = 200)
    WHERE json_type(profile, '$.name') = 'VARCHAR' AND name <> ''
)"""
