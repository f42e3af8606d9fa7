"""Plans for the quarterly mart and for analyses of the star schema, alone or joined with prices."""

from pyspark.sql import DataFrame, SparkSession

from marketloom.functions.dates import Day
from marketloom.operators import fundamentals, mart, valuation
from marketloom.plans import sql_parts as sql
from marketloom.plans.standard import LAST_CLOSE_DATE, TICKER
from marketloom.sources.catalog import CONCEPTS, FILINGS, MART, NUMERIC_FACTS, UNITS
from marketloom.sources.warehouse import Warehouse

_METRICS = """
    max(value) FILTER (concept = 'EntityCommonStockSharesOutstanding') AS shares_out,
    max(value) FILTER (concept = 'EarningsPerShareDiluted') AS eps_diluted,
    max(value) FILTER (concept = 'Revenues') AS revenue,
    max(value) FILTER (concept = 'NetIncomeLoss') AS net_income
"""
_STORED_STAR = ("fact_numeric", "dim_filing", "dim_entity", "dim_concept")


def _long_form_sql(facts: str, filings: str, entities: str, concepts: str) -> str:
    return f"""
        SELECT fact_id, cik, ticker, fy, fp, period_end, name AS concept, value
        FROM (FROM {filings} WHERE form IN ('10-Q', '10-K'))
        JOIN {entities} USING (cik)
        JOIN (SELECT fact_id, accn, concept_id, value FROM {facts}) USING (accn)
        JOIN {concepts} USING (concept_id)
    """


def mart_sql(facts: str, filings: str, entities: str, concepts: str) -> str:
    """Build the mart query from the given table names or subqueries."""
    long_form = _long_form_sql(facts, filings, entities, concepts)
    return f"SELECT cik, ticker, fy, fp, period_end, {_METRICS} FROM ({long_form}) GROUP BY ALL"


def quarterly_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return all numeric facts from 10-Q and 10-K filings in long format."""
    return mart.quarterly_facts(Warehouse(spark, folder).star())


QUARTERLY_FACTS_SQL = _long_form_sql(*_STORED_STAR)


def mart_quarterly(spark: SparkSession, folder: str) -> DataFrame:
    """Build the wide quarterly mart and register it as a temporary view under the mart's table name."""
    mart_df = mart.mart_quarterly(Warehouse(spark, folder).star())
    mart_df.createOrReplaceTempView(MART.name)
    return mart_df


MART_QUARTERLY_SQL = mart_sql(*_STORED_STAR)


def metric_history(
    spark: SparkSession, folder: str, ticker: str = TICKER, metric: str = "shares_out"
) -> DataFrame:
    """Return the time series of a mart metric for one ticker."""
    return mart.get_metric_history(Warehouse(spark, folder).star(), ticker, metric)


METRIC_HISTORY_SQL = f"""
    SELECT period_end, shares_out FROM ({MART_QUARTERLY_SQL}) WHERE ticker = 'ZQVX' ORDER BY period_end NULLS LAST
"""


def peer_revenue(
    spark: SparkSession,
    folder: str,
    industry: str = "Semi",
    fy: int = 2025,
    fp: str = "Q2",
) -> DataFrame:
    """Return revenue by company for the given industry and fiscal period."""
    return mart.peer_revenue(Warehouse(spark, folder).star(), industry, fy, fp)


PEER_REVENUE_SQL = f"""
    SELECT ticker, revenue FROM ({MART_QUARTERLY_SQL})
    WHERE fy = 2025 AND fp = 'Q2' AND cik IN (SELECT cik FROM dim_entity WHERE industry = 'Semi')
    ORDER BY revenue DESC NULLS LAST, ticker NULLS LAST
"""


def partitioned_fact_store(
    spark: SparkSession,
    folder: str,
    namespace: str = "us-gaap",
    concept: str = "Revenues",
    year: int = 2024,
) -> DataFrame:
    """Write the numeric facts partitioned by year and read one concept back from a single year partition."""
    source = Warehouse(spark, folder)
    fact_table = source.working_copy().table(NUMERIC_FACTS)
    fact_table.create()
    facts = fact_table.scan().drop(
        "created_at", "bucket", *NUMERIC_FACTS.provenance.names
    )
    return mart.get_concept_facts(
        facts, source.read(CONCEPTS), namespace, concept, year
    )


PARTITIONED_FACT_STORE_SQL = """
    SELECT * EXCLUDE (created_at), year(period_end)::INT AS year FROM fact_numeric
    WHERE year = 2024 AND concept_id IN (SELECT concept_id FROM dim_concept WHERE ns = 'us-gaap' AND name = 'Revenues')
"""


def current_period_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Return each filing's current-period metrics, excluding prior-year and YTD values the mart may select."""
    source = Warehouse(spark, folder)
    return fundamentals.current_period_figures(source.star(), source.read(UNITS))


CURRENT_PERIOD_FIGURES_SQL = f"""
    WITH reports AS (
        SELECT accn, cik, ticker, form, fy, fp, (
            SELECT max(fact.period_end) FROM fact_numeric fact
            WHERE fact.accn = report.accn AND period_start IS NOT NULL AND (fact.period_end > filed_date) IS NOT TRUE
        ) AS own_end
        FROM dim_filing report JOIN dim_entity USING (cik) WHERE form IN ('10-Q', '10-K')
    ), facts AS (
        SELECT accn, form, own_end, name AS concept, period_end, period_end - period_start AS days, value,
               trim(split_part(unit_key, '/', 1)) AS currency
        FROM reports JOIN fact_numeric USING (accn) JOIN dim_concept USING (concept_id)
        LEFT JOIN dim_unit USING (unit_id)
    ), amounts AS (
        SELECT accn, currency, {_METRICS} FROM facts
        WHERE concept IN ('EarningsPerShareDiluted', 'Revenues', 'NetIncomeLoss') AND period_end = own_end
              AND if(form = '10-K', days BETWEEN 350 AND 380, days BETWEEN 75 AND 120)
        GROUP BY 1, 2
    ), counts AS (
        SELECT accn, value FROM facts
        WHERE concept = 'EntityCommonStockSharesOutstanding' AND period_end >= coalesce(own_end, period_end)
        QUALIFY row_number() OVER (PARTITION BY accn ORDER BY period_end DESC, value DESC NULLS LAST) = 1
    )
    SELECT accn, cik, ticker, form, fy, fp, own_end AS period_end, currency, value AS shares_out,
           eps_diluted, revenue, net_income
    FROM reports LEFT JOIN amounts USING (accn) LEFT JOIN counts USING (accn)
"""


def trailing_twelve_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return each company's quarterly revenue and net income, with derived Q4 values and TTM totals."""
    source = Warehouse(spark, folder)
    return fundamentals.trailing_twelve_months(
        *map(source.read, (NUMERIC_FACTS, FILINGS, CONCEPTS))
    )


TRAILING_TWELVE_MONTHS_SQL = """
    WITH latest AS (
        SELECT fact.cik, name AS concept, unit_id, period_start, fact.period_end, value,
               CASE WHEN fact.period_end - period_start BETWEEN 75 AND 120 THEN 'quarter'
                    WHEN fact.period_end - period_start BETWEEN 350 AND 380 THEN 'year' END AS kind
        FROM fact_numeric fact JOIN dim_concept USING (concept_id) JOIN dim_filing USING (accn)
        WHERE name IN ('Revenues', 'NetIncomeLoss') AND kind IS NOT NULL
              AND fact.cik IS NOT NULL AND unit_id IS NOT NULL AND value IS NOT NULL AND filed_date IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY fact.cik, name, unit_id, kind, fact.period_end
            ORDER BY filed_date DESC, accn DESC, fact_id DESC
        )
    ), years AS (
        SELECT cik, concept, unit_id, whole.period_start, whole.period_end, whole.value - sum(part.value) AS rest,
               list(part.period_start ORDER BY part.period_end) AS starts,
               list(part.period_end ORDER BY part.period_end) AS ends
        FROM latest whole JOIN latest part USING (cik, concept, unit_id)
        WHERE whole.kind = 'year' AND part.kind = 'quarter'
              AND part.period_end BETWEEN whole.period_start AND whole.period_end
        GROUP BY 1, 2, 3, 4, 5, whole.value
    ), quarters AS (
        SELECT * EXCLUDE (kind), false AS derived FROM latest WHERE kind = 'quarter'
        UNION ALL SELECT cik, concept, unit_id, ends[3] + 1, period_end, rest, true FROM years
        WHERE starts = [period_start, ends[1] + 1, ends[2] + 1] AND ends[3] < period_end
    ), linked AS (
        SELECT *, period_start - 1 = lag(period_end) OVER (PARTITION BY cik, concept, unit_id ORDER BY period_end)
                   AS adjoins
        FROM quarters
    )
    SELECT * EXCLUDE (adjoins),
           if(count_if(adjoins) OVER (series ROWS 2 PRECEDING) = 3, sum(value) OVER (series ROWS 3 PRECEDING), NULL)
               AS ttm_value
    FROM linked WINDOW series AS (PARTITION BY cik, concept, unit_id ORDER BY period_end)
"""


def revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute year-over-year revenue growth for each company and fiscal period."""
    return fundamentals.revenue_growth(Warehouse(spark, folder).star())


_FISCAL_REVENUE = f"""(
    SELECT cik, ticker, fy, fp, max(value) AS revenue FROM ({QUARTERLY_FACTS_SQL})
    WHERE concept = 'Revenues' AND value IS NOT NULL AND fy IS NOT NULL AND fp IS NOT NULL GROUP BY ALL
)"""
REVENUE_GROWTH_SQL = f"""
    WITH revenues AS {_FISCAL_REVENUE}
    SELECT *, if(prior_revenue > 0, (revenue - prior_revenue) / prior_revenue, NULL) AS growth
    FROM revenues LEFT JOIN (SELECT cik, fy + 1 AS fy, fp, revenue AS prior_revenue FROM revenues) USING (cik, fy, fp)
"""


def peer_revenue_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each company's revenue rank and share within its industry for each fiscal period."""
    return fundamentals.peer_revenue_ranks(Warehouse(spark, folder).star())


PEER_REVENUE_RANKS_SQL = f"""
    SELECT cik, ticker, industry, fy, fp, revenue, count(*) OVER peers AS num_peers,
           rank() OVER (peers ORDER BY revenue DESC) AS revenue_rank,
           if(sum(revenue) OVER peers > 0, revenue / sum(revenue) OVER peers, NULL) AS revenue_share
    FROM {_FISCAL_REVENUE} JOIN (SELECT cik, industry FROM dim_entity WHERE industry IS NOT NULL) USING (cik)
    WINDOW peers AS (PARTITION BY industry, fy, fp)
"""


def restated_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return facts whose reported value differs across a company's filings."""
    source = Warehouse(spark, folder)
    return fundamentals.restated_facts(source.read(NUMERIC_FACTS), source.read(FILINGS))


RESTATED_FACTS_SQL = """
    SELECT cik, concept_id, unit_id, period_start, period_end, count(*) AS reports,
           count(DISTINCT value) AS distinct_values,
           first(accn ORDER BY filed_date, accn, fact_id) AS first_accn,
           first(value ORDER BY filed_date, accn, fact_id) AS first_value,
           last(accn ORDER BY filed_date, accn, fact_id) AS latest_accn,
           last(value ORDER BY filed_date, accn, fact_id) AS latest_value
    FROM fact_numeric JOIN (SELECT accn, filed_date FROM dim_filing) USING (accn)
    WHERE COLUMNS(['cik', 'concept_id', 'unit_id', 'period_end', 'value', 'filed_date']) IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5 HAVING distinct_values > 1
"""


def approx_concept_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct company and filing counts per concept and year, to help choose mart metrics."""
    source = Warehouse(spark, folder)
    return fundamentals.approx_concept_coverage(
        source.read(NUMERIC_FACTS), source.read(CONCEPTS)
    )


EXACT_CONCEPT_COVERAGE_SQL = """
    SELECT concept_id, ns, name, year(period_end)::INT AS year, count(*) AS num_facts,
           count(DISTINCT cik) AS num_companies, count(DISTINCT accn) AS num_filings
    FROM fact_numeric JOIN dim_concept USING (concept_id) WHERE period_end IS NOT NULL GROUP BY ALL
"""


def prices_with_fundamentals(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each daily bar to the latest 10-Q or 10-K filed before its date."""
    source = Warehouse(spark, folder)
    return valuation.prices_with_fundamentals(source.prices(), source.star())


_FILING_METRICS = f"""(
    SELECT accn, {_METRICS}
    FROM fact_numeric JOIN (SELECT concept_id, name AS concept FROM dim_concept) USING (concept_id) GROUP BY accn
)"""
PRICES_WITH_FUNDAMENTALS_SQL = f"""
    SELECT *, close * shares_out AS market_value
    FROM (
        SELECT ticker, dt, close, company.cik, accn
        FROM fact_price_daily
        LEFT JOIN {sql.TICKER_COMPANIES} company USING (ticker)
        LEFT JOIN (FROM dim_filing WHERE form IN ('10-Q', '10-K')) report
            ON report.cik = company.cik AND filed_date < dt
        QUALIFY row_number() OVER (PARTITION BY ticker, dt ORDER BY filed_date DESC, accn DESC) = 1
    ) LEFT JOIN {_FILING_METRICS} USING (accn)
"""


def peer_valuation(
    spark: SparkSession, folder: str, day: Day = LAST_CLOSE_DATE
) -> DataFrame:
    """Compare each company's P/E ratio with its industry median on the given date."""
    source = Warehouse(spark, folder)
    return valuation.peer_valuation(source.prices(), source.star(), day)


PEER_VALUATION_SQL = f"""
    SELECT cik, ticker, industry, close, eps_diluted, close / eps_diluted AS pe_ratio,
           median(pe_ratio) OVER (PARTITION BY industry) AS industry_median_pe,
           pe_ratio / industry_median_pe AS relative_pe
    FROM (
        FROM dim_filing WHERE form = '10-K' AND filed_date < '2025-11-17'
        QUALIFY row_number() OVER (PARTITION BY cik ORDER BY filed_date DESC, accn DESC) = 1
    )
    JOIN {_FILING_METRICS} USING (accn) JOIN dim_entity USING (cik) JOIN fact_price_daily USING (ticker)
    WHERE dt = '2025-11-17' AND industry IS NOT NULL AND close > 0 AND eps_diluted > 0
"""


def filing_reaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the price change and volume ratio around each 10-Q or 10-K filing date."""
    source = Warehouse(spark, folder)
    return valuation.filing_reaction(source.prices(), source.star())


FILING_REACTION_SQL = """
    SELECT accn, ticker, filed_date, max(dt) FILTER (is_before) AS before_dt, min(dt) FILTER (is_after) AS after_dt,
           arg_min(adj_close, dt) FILTER (is_after) / arg_max(adj_close, dt) FILTER (is_before) - 1 AS pct_change,
           if(avg(baseline) > 0, avg(reaction) / avg(baseline), NULL) AS volume_ratio
    FROM (
        SELECT *, adj_close > 0 AND filed_date - dt BETWEEN 1 AND 7 AS is_before,
               adj_close > 0 AND dt - filed_date BETWEEN 1 AND 7 AS is_after,
               if(filed_date - dt BETWEEN 1 AND 28, volume, NULL) AS baseline,
               if(dt - filed_date BETWEEN 0 AND 6, volume, NULL) AS reaction
        FROM dim_filing JOIN dim_entity USING (cik) JOIN fact_price_daily USING (ticker)
        WHERE form IN ('10-Q', '10-K')
    )
    GROUP BY 1, 2, 3 HAVING before_dt IS NOT NULL AND after_dt IS NOT NULL
"""
